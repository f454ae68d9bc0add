"""Reading delivered CSV extracts with their declared schema.

A declared schema binds CSV columns by position, so a reordered delivery
would silently swap columns; ``enforceSchema=false`` makes Spark check the
header's names and order against the schema and fail instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger import schemas
from skyledger.functions.numeric import nan_to_null


def read_csv_extract(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV extract with a header. With a declared ``schema`` the header
    must match it by name and order; without one, types are inferred (an
    extra pass over the file, kept for ad-hoc reads)."""
    if schema is None:
        return spark.read.option("header", "true").option("inferSchema", "true").option("nanValue", "NaN").csv(path)
    df = (
        spark.read.option("header", "true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .option("nanValue", "NaN")
        .schema(schema)
        .csv(path)
    )
    return df.select(
        *[
            nan_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
            for f in schema.fields
        ]
    )


def read_customer_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_extract(spark, path, schemas.CUSTOMER_SUMMARY)
