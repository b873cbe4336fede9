"""Structured Streaming jobs over order lines arriving in a landing folder.

Files land in arrival order; the file source picks them up oldest first, so micro-batches
follow arrival, and rows inside a batch are ordered by (ingest_ts, ``_ord``). Every query
checkpoints its progress; sinks are either Spark's exactly-once file sink or a
``TableStore`` table committed once per micro-batch id, so a replayed batch changes nothing.
"""
