"""Tasks that read raw activity keep none of it in memory, however much they read."""

import datetime as dt

from pyspark.sql import functions as F

from skyledger.operators import prepare, replay
from skyledger.session import run_folder
from skyledger.sources import sinks
from skyledger.sources.tables import read_table


def reading_stage(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)[1]


def test_rows_are_dealt_out_before_they_are_compared(spark, sf0001):
    activity = read_table(spark, sf0001, "flight_activity")
    for cleaned in (prepare.merge_duplicate_activity(activity), replay._changes(activity, [dt.date(2024, 1, 1)], 6)):
        assert "Scan" in reading_stage(cleaned)
        assert "Aggregate" not in reading_stage(cleaned)


def test_partitioned_write_deals_rows_out_in_limited_parts(spark):
    rows = spark.range(1_200_000, numPartitions=8).select("id", F.when(F.col("id") % 12 == 0, 2023).otherwise(2024).alias("year"), F.rand(1).alias("noise"))  # made up for the test
    limit = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "2m")
    try:
        folder = f"{run_folder(spark, 'test_partitioned_write')}/rows"
        assert sinks.write_parquet(rows, folder, ["year"]) == 1_200_000
    finally:
        spark.conf.set(limit, before)
    written = spark.read.parquet(folder).select("year", F.input_file_name().alias("file"))
    files = written.groupBy("year").agg(F.count_distinct("file").alias("files"), F.count("*").alias("rows"))
    found = {r.year: (r.files, r.rows) for r in files.collect()}
    assert found[2023][1] == 100_000 and found[2024][1] == 1_100_000
    assert found[2023][0] < found[2024][0]  # by size, not a file for each year from every reading task
