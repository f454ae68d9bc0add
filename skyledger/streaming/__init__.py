"""Structured Streaming jobs over activity deliveries.

Deliveries land as Parquet files in a landing folder; each job reads the
folder as a stream with the declared activity schema, keeps its state in a
checkpoint folder on shared storage, and can be stopped and restarted at any
point without losing or double counting rows.
"""

from skyledger.streaming.jobs import (
    activity_stream,
    run_stream_dedup,
    run_stream_monthly_totals,
    run_incremental_upsert,
    read_latest_snapshot,
    read_target,
)

__all__ = [
    "activity_stream",
    "run_stream_dedup",
    "run_stream_monthly_totals",
    "run_incremental_upsert",
    "read_latest_snapshot",
    "read_target",
]
