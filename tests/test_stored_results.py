"""What the batches write comes back as it was computed."""

import datetime as dt
import os
import time
import uuid

import pytest
from pyspark.sql import functions as F
from skyledger.sources import sinks


@pytest.fixture
def elsewhere():
    """The driver in another time zone than the session."""
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    yield
    os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
    time.tzset()


def _rows(df, columns):
    return sorted((tuple(str(v) for v in r) for r in df.select(*[F.col(c).cast("string") for c in columns]).collect()))


def test_csv_and_json_keep_text_as_it_is(spark, tmp_path):
    # made-up texts with all that a CSV file can garble
    texts = [" padded ", "", None, 'quo"te', '"', "back\\slash\\", "a,b", "line\nbreak", "tab\t", "\\N", "Vega "]
    df = spark.createDataFrame([(i, t, None if i % 2 else 0.5) for i, t in enumerate(texts)], "id long, text string, x double")
    sinks.write_csv_folder(df.repartition(3), str(tmp_path / "folder"))
    sinks.write_single_csv(df, str(tmp_path / "one.csv"))
    for path in ("folder", "one.csv"):
        back = sinks.read_csv(spark, str(tmp_path / path), df.schema)
        assert sorted(back.collect()) == sorted(df.collect()), path
    sinks.write_json_records(df, str(tmp_path / "json"))
    assert spark.read.text(str(tmp_path / "json")).where("value LIKE '%\"text\":null%'").count() == 1
