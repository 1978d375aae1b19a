"""Structured Streaming jobs that incrementally update stored tables.

Samples can arrive days late and must not be dropped, so no job uses a watermark. State bounded by
fleet size (one row per instance) lives in Spark's state store. State that grows over time lives in
the stored table itself, and each micro-batch rewrites only the partitions with changed rows.
All sinks are idempotent, so replaying a batch after a restart produces the same table.
"""
