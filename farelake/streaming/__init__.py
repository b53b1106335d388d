"""Structured Streaming ingestion of landing files, and the jobs that follow it.

Streams here are plain file-to-file queries with a checkpoint: Spark's file
source records which files it took and the file sink commits each
micro-batch once, so a stopped and restarted stream takes every landing file
exactly once. Work that must merge or recompute (deduplicated silver, gold,
window counts) runs after a stream run as an idempotent batch job over the
dates the new micro-batches touched.
"""
