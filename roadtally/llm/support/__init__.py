"""Shared utilities for the corpus operators: text batching, array helpers and compact shuffles."""
