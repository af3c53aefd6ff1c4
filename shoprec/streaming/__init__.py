"""Structured Streaming versions of the ingest, preference and recommend jobs.

Every query keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off; file sinks commit each micro-batch exactly once.
"""
