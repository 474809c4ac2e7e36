"""Structured Streaming jobs: log ingestion, request scoring and the drift monitor.

Every job keeps its progress in a checkpoint folder and writes its output so
that a replayed micro-batch replaces, rather than repeats, what it wrote.
"""
