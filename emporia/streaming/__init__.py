"""Structured Streaming versions of the incremental loads.

Each stream picks up landed Parquet files as they appear, keeps its
progress in a checkpoint under the lake root, and applies every micro-batch
with the same idempotent batch operators the batch jobs use, so a restart
neither loses nor doubles a landing run.
"""
