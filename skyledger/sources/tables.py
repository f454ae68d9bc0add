"""Reading the programme's tables from a folder of Parquet tables.

Each table is read with its declared schema, so Parquet column pruning and
filter pushdown reach the scan and no inference pass is spent.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger import schemas
from skyledger.functions.numeric import nan_to_null


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema.

    In the summary extracts NaN means "missing" and is turned into NULL.
    """
    schema = schemas.TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(tables_dir, name))
    if name in schemas.EXTRACTS:
        df = df.select(
            *[
                nan_to_null(F.col(f.name)).alias(f.name)
                if isinstance(f.dataType, T.DoubleType)
                else F.col(f.name)
                for f in schema.fields
            ]
        )
    return df


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).flight_activity``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def flight_activity(self) -> DataFrame:
        return self.read("flight_activity")

    @cached_property
    def loyalty_history(self) -> DataFrame:
        return self.read("loyalty_history")

    @cached_property
    def customer_summary(self) -> DataFrame:
        return self.read("customer_summary")

    @cached_property
    def monthly_trends(self) -> DataFrame:
        return self.read("monthly_trends")

    @cached_property
    def loyalty_card_performance(self) -> DataFrame:
        return self.read("loyalty_card_performance")

    @cached_property
    def calendar(self) -> DataFrame:
        return self.read("calendar")
