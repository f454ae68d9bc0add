"""Sinks and the CSV extract reader."""

import os

import pytest
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.sources import sinks
from skyledger.sources.csv_extract import read_customer_summary_csv


def test_bulk_load_lines_escape_and_parse_back(spark):
    # made-up text values with the characters that need escaping
    df = spark.createDataFrame(
        [(1, "tab\there", 90.0, "back\\slash"), (2, "new\nline\rcr", 73800000.0, None), (3, None, None, "plain")],
        "id bigint, a string, x double, b string",
    )
    lines = [r["line"] for r in sinks.bulk_load_lines(df).orderBy("line").collect()]
    assert lines[0] == "1\ttab\\there\t90.0\tback\\\\slash"
    assert lines[1] == "2\tnew\\nline\\rcr\t73800000.0\t\\N"
    assert lines[2] == "3\t\\N\t\\N\tplain"
    assert all(line.count("\t") == 3 for line in lines)


def test_plain_double_text(spark):
    values = [0.1, 1234.5, 73800000.0, 0.30000000000000004, 1e-7, -2.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = [r[0] for r in df.select(sinks.plain_double_text(F.col("x"))).collect()]
    assert out == ["0.1", "1234.5", "73800000.0", "0.30000000000000004", "0.0000001", "-2.5"]
    assert [float(s) for s in out] == values


def test_single_csv_replaces_file(spark, tmp_path):
    target = str(tmp_path / "out.csv")
    df = spark.range(5).select(F.col("id"), (F.col("id") * 2).alias("twice"))
    assert sinks.write_single_csv(df.repartition(3), target) == 5
    assert sinks.write_single_csv(df.where("id < 2"), target) == 2
    assert os.path.isfile(target)
    with open(target) as fh:
        assert fh.read().splitlines() == ["id,twice", "0,0", "1,2"]
    assert [p for p in os.listdir(tmp_path) if "staging" in p] == []


def test_csv_extract_roundtrip_and_header_check(spark, tmp_path, sf001):
    raw = spark.read.parquet(f"{sf001}/customer_summary.parquet")
    path = str(tmp_path / "extract")
    raw.coalesce(1).write.option("header", "true").csv(path)
    back = read_customer_summary_csv(spark, path)
    assert back.schema == schemas.CUSTOMER_SUMMARY
    assert back.count() == raw.count()
    assert back.where(F.isnan("total_distance_km")).count() == 0
    assert back.where(F.col("total_distance_km").isNull()).count() == raw.where(F.isnan("total_distance_km")).count()

    swapped = str(tmp_path / "swapped")
    cols = raw.columns
    raw.select(cols[1], cols[0], *cols[2:]).coalesce(1).write.option("header", "true").csv(swapped)
    with pytest.raises(Exception):
        read_customer_summary_csv(spark, swapped).collect()

    header_only = tmp_path / "header_only"
    header_only.mkdir()
    (header_only / "part-0.csv").write_text(",".join(cols) + "\n")
    assert read_customer_summary_csv(spark, str(header_only)).count() == 0
