"""Batch jobs that read, transform and write tables. The caller supplies each job's paths."""
