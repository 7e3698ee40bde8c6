"""Structured Streaming jobs.

Every stream runs foreachBatch into Parquet tables under a checkpoint, with
writes that a retried batch repeats exactly (each batch overwrites only the
partitions it owns), so a restart neither loses nor doubles a batch."""
