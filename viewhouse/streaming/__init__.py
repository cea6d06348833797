"""Structured Streaming versions of the marts, the ingest and the fact load.

Each stream reads new Parquet files from a folder as they arrive, keeps its
progress in a checkpoint folder, and writes every micro-batch to the
warehouse with an idempotent write: replaying a batch after a failure
rewrites the same rows, so a restart neither loses nor repeats data.
"""
