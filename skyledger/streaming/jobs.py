"""Streaming jobs: exact de-duplication, monthly totals and the incremental
member-month upsert.

State is keyed so that no state entry grows with a hot account: the row
de-duplication is keyed by the whole row, member presence by member-month.
Late rows are never dropped (there is no watermark): every delivery, however
late, updates its own month, and the state grows with distinct rows and
member-months. It is kept in RocksDB, on the executors' disks rather than in
their memory. The upsert has no state but its target.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger import schemas
from skyledger.operators.prepare import ACTIVITY_KEY
from skyledger.session import cluster_settings
from skyledger.sources import sinks

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

ACTIVITY_COLUMNS = [f.name for f in schemas.FLIGHT_ACTIVITY.fields]


def activity_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Activity deliveries in ``landing`` as a stream (declared schema)."""
    reader = spark.readStream.schema(schemas.FLIGHT_ACTIVITY)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB; the session's own setting stays."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, cluster_settings()[STATE_STORE])
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def _finish(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# --------------------------------------------------------------------------- #
# Exact de-duplication


def dedup_rows(stream: DataFrame) -> DataFrame:
    """Each distinct row once: all eleven columns compared, NULLs equal."""
    return stream.dropDuplicates(ACTIVITY_COLUMNS)


def run_stream_dedup(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Process every delivery available now, appending new distinct rows to
    a Parquet sink. The sink's commit log and the checkpoint make the output
    exactly once across restarts."""
    writer = (
        dedup_rows(activity_stream(spark, landing, files_per_batch))
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    with _state_on_disk(spark):
        query = writer.start()
    return _finish(query)


# --------------------------------------------------------------------------- #
# Monthly totals


def monthly_totals(stream: DataFrame) -> DataFrame:
    """Per (year, month): distinct rows, distinct members, flights (NULL as 0)
    and distance. Two keyed de-duplications feed one aggregate: row
    de-duplication for the sums, member-month de-duplication for the member
    count (a distinct count is not available on streams)."""
    rows = dedup_rows(stream).select(
        "year",
        "month",
        F.lit(1).cast("bigint").alias("r"),
        F.lit(0).cast("bigint").alias("m"),
        F.coalesce(F.col("total_flights"), F.lit(0)).cast("bigint").alias("f"),
        F.col("distance").cast("bigint").alias("d"),
    )
    members = (
        stream.where(F.col("loyalty_number").isNotNull())
        .select("year", "month", "loyalty_number")
        .dropDuplicates(["year", "month", "loyalty_number"])
        .select(
            "year",
            "month",
            F.lit(0).cast("bigint").alias("r"),
            F.lit(1).cast("bigint").alias("m"),
            F.lit(0).cast("bigint").alias("f"),
            F.lit(0).cast("bigint").alias("d"),
        )
    )
    return (
        rows.unionByName(members)
        .groupBy("year", "month")
        .agg(
            F.sum("r").alias("activity_rows"),
            F.sum("m").alias("members"),
            F.sum("f").alias("total_flights"),
            F.sum("d").alias("total_distance"),
        )
    )


def run_stream_monthly_totals(
    spark: SparkSession, landing: str, snapshots: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Keep the monthly totals current. Each micro-batch writes the complete
    table (one row per month, a fixed-size result) to its own snapshot
    folder, so a replayed batch rewrites the same folder."""

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{snapshots}/batch_id={batch_id}")

    writer = (
        monthly_totals(activity_stream(spark, landing, files_per_batch))
        .writeStream.outputMode("complete")
        .foreachBatch(write_snapshot)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    with _state_on_disk(spark):
        query = writer.start()
    return _finish(query)


def read_latest_snapshot(spark: SparkSession, snapshots: str) -> DataFrame:
    all_snapshots = spark.read.parquet(snapshots)
    latest = all_snapshots.agg(F.max("batch_id")).first()[0]
    return all_snapshots.where(F.col("batch_id") == F.lit(latest)).drop("batch_id")


# --------------------------------------------------------------------------- #
# Incremental upsert of member-months


def winner_order(prefix: str = "") -> list:
    """Latest ``loaded_at`` wins; ties go to the largest total_flights, then
    distance, flights_booked and points (NULL lowest), then the remaining
    columns so that the choice is always deterministic."""
    first = ["loaded_at", "total_flights", "distance", "flights_booked", "points_accumulated"]
    rest = [c for c in ACTIVITY_COLUMNS if c not in first and c not in ACTIVITY_KEY]
    return [F.col(prefix + c).alias(c) for c in first + rest]


def latest_versions(rows: DataFrame) -> DataFrame:
    """One winning row per member-month: a max over an ordered struct, which
    Spark aggregates partially map-side."""
    best = rows.groupBy(*ACTIVITY_KEY).agg(F.max(F.struct(*winner_order())).alias("w"))
    return best.select(*[F.col(c) if c in ACTIVITY_KEY else F.col(f"w.{c}").alias(c) for c in ACTIVITY_COLUMNS])


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """The member-month table that ``run_incremental_upsert`` keeps in ``target``."""
    return spark.read.schema(schemas.FLIGHT_ACTIVITY).parquet(target).select(*ACTIVITY_COLUMNS)


def merge_into_target(rows: DataFrame, target: str, staged: str) -> None:
    """Merge deliveries into the stored member-months, rewriting only the months they touch.

    The new months are complete in ``staged`` before any of the target is replaced. A
    merge that stops earlier has changed nothing; one that stops later finds
    ``staged`` again and replaces the same months. ``staged`` must therefore name
    the delivery, and is removed at the end if this call has written it.
    """
    spark = rows.sparkSession
    ended = sinks.is_written(spark, staged)
    if not ended:
        months = rows.select("year", "month").distinct().collect()  # as many as the calendar has
        if not months:
            return
        if sinks.exists(spark, target):
            touched = reduce(lambda a, b: a | b, ((F.col("year") == m.year) & (F.col("month") == m.month) for m in months))
            rows = rows.unionByName(read_target(spark, target).where(touched))
        # few files for a small month, more for a large one
        merged = latest_versions(rows).hint("rebalance", "year", "month")
        merged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("year", "month").parquet(staged)
    writer = read_target(spark, staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("year", "month").parquet(target)
    if not ended:
        sinks.remove_own(spark, staged)


def run_incremental_upsert(
    spark: SparkSession,
    landing: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Merge deliveries into the member-month table in ``target``.

    Rows without a member id go to the quarantine sink. The checkpoint records which
    deliveries are merged, so a restart resumes where it stopped; merging one twice
    changes nothing, as a re-delivered row cannot change a winner. No state is
    kept besides the table, and reading it costs no more after many deliveries.
    """
    stream = activity_stream(spark, landing, files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_target(batch, target, f"{checkpoint}/staged/batch_{batch_id}")

    merged = (
        stream.where(F.col("loyalty_number").isNotNull())
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{checkpoint}/merge")
        .trigger(availableNow=True)
        .start()
    )
    # the two queries share the source and run side by side
    quarantined = (
        stream.where(F.col("loyalty_number").isNull())
        .writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    return _finish(quarantined), _finish(merged)
