"""Structured Streaming forms of the jobs.

Each ``start_*`` function takes a streaming DataFrame of raw input and the
folders for output and checkpoint, and returns the started query (or
queries). State is bounded by watermarks; outputs are written either by
Spark's exactly-once file sink or by ``foreachBatch`` into keyed tables whose
upserts are replay-safe, so a restart from the checkpoint neither loses nor
repeats a row.
"""

__all__ = [
]
