"""Data sources and storage: input tables, streams, JSON landing files and the lake."""
