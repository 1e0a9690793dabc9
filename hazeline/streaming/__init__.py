"""Structured Streaming jobs that keep the lake tables up to date.

Every ``start_*`` function takes ``every_seconds``: ``None`` processes all available data and stops, while
a number sets the micro-batch trigger interval. A restarted job resumes from its checkpoint.
"""
