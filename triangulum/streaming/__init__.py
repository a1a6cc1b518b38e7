"""Structured Streaming jobs: edge-file ingestion and the follow change feed.

Every job reads files with a fixed schema (never inferred), records its progress in a
checkpoint folder, and writes through a sink that is exactly-once under restarts: the file
sink's commit log, or ``foreachBatch`` merges that are idempotent per micro-batch.
"""
