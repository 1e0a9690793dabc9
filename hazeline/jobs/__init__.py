"""Batch jobs that write the lake tables. Each is idempotent, so it is safe to rerun with the same input."""
