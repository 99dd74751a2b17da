"""Structured Streaming jobs. Each checkpoints its progress and resumes from the checkpoint on restart."""
