"""Batch jobs that write files or tables."""
