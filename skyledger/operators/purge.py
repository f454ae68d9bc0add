"""Removal of members who left longer ago than their data may be kept."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import month_index
from skyledger.operators.joins import bounded_broadcast
from skyledger.session import run_concurrently


def departed_members(history: DataFrame, as_of: dt.date, retention_months: int) -> DataFrame:
    """Ids of members who cancelled more than ``retention_months`` calendar months before ``as_of``."""
    left = month_index("cancellation_year", "cancellation_month")
    return history.where(left < as_of.year * 12 + as_of.month - retention_months).select("loyalty_number").distinct()


def purge_table(table: DataFrame, departed: DataFrame, path: str) -> tuple[int, int, int, int]:
    """Write ``table`` without the rows of ``departed`` to ``path``, which must be new.

    Returns the rows before, removed and after, and the members removed. All are counted
    where they are: in the table, and in the written copy. Raises if a departed member
    is left in the copy, or a row is missing from it.
    """
    table.join(departed, "loyalty_number", "left_anti").select(*table.columns).write.mode("errorifexists").parquet(path)
    written = table.sparkSession.read.parquet(path)
    per_member = table.join(departed, "loyalty_number", "left_semi").groupBy("loyalty_number").count()
    removed, members = per_member.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    before, after = table.count(), written.count()
    if before != removed + after or written.join(departed, "loyalty_number", "left_semi").head(1):
        raise RuntimeError(f"{path} is not purged: {before} rows before, {removed} to remove, {after} after")
    return before, removed, after, members


def purge_departed_members(tables: dict[str, DataFrame], history: DataFrame, folder: str, as_of: dt.date, retention_months: int) -> DataFrame:
    """Write each of ``tables`` to ``folder`` without departed members; one row of counts per table.

    The ids are broadcast if they are few, so that raw activity need not be shuffled.
    """
    departed, _ = bounded_broadcast(departed_members(history, as_of, retention_months), "departed_members")
    counts = run_concurrently({name: (lambda n=name, t=table: purge_table(t, departed, f"{folder}/{n}.parquet")) for name, table in tables.items()})
    spark = history.sparkSession
    columns = "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint, members_removed bigint"
    return spark.createDataFrame([(name, *counts[name]) for name in tables], columns)
