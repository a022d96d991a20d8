"""Batch jobs that read from and write to tables."""
