"""File and database sinks.

Writes go through Spark's writers, one task per partition. Single-file CSV
output is opt-in: it funnels the result through one task, so it is meant for
small report tables only.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` has ended."""
    return exists(spark, f"{path}/_SUCCESS")


def exists(spark: SparkSession, path: str) -> bool:
    fs, place = _fs(spark, path)
    return fs.exists(place)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written in this run."""
    fs, folder = _fs(spark, path)
    fs.delete(folder, True)


def counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a row counter that is filled while the frame is written, so a
    write and its row count cost one pass."""
    obs = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


#: Text goes out as it is: quotes are doubled, nothing is trimmed, and an empty
#: text is quoted while NULL is not.
CSV_FORMAT = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Read back what ``write_csv_folder`` or ``write_single_csv`` wrote, value for value.

    Texts may hold line breaks, so each file is read by one task.
    """
    # with a null text that no field has, only an unquoted empty field is NULL
    reader = spark.read.options(**CSV_FORMAT, multiLine="true", nullValue="\0", lineSep="\n")
    return reader.option("header", header).schema(schema).csv(path)


def write_csv_folder(df: DataFrame, path: str, header: bool = True) -> int:
    """Replace ``path`` with a CSV folder (one file per partition). Returns rows."""
    out, obs = counted(df, "csv")
    out.write.mode("overwrite").options(**CSV_FORMAT).option("header", header).csv(path)
    return int(obs.get["rows"])


def write_single_csv(df: DataFrame, path: str, header: bool = True) -> int:
    """Write one named CSV file with a header, replacing an existing file.

    Spark writes one part file into a staging folder next to the target; the
    part file is then renamed over the target and the staging folder, made by
    this call, is removed.
    """
    spark = df.sparkSession
    staging = f"{path}.staging-{uuid.uuid4().hex}"
    out, obs = counted(df.repartition(1), "csv1")  # only the writing is left to one task
    out.write.mode("overwrite").options(**CSV_FORMAT).option("header", header).csv(staging)
    fs, stage_path = _fs(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(stage_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    gateway = spark.sparkContext._gateway
    options = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    ctx.rename(parts[0], target, options)
    fs.delete(stage_path, True)
    return int(obs.get["rows"])


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Replace ``path`` with a Parquet dataset, optionally partitioned.

    A partitioned write sorts all rows of a task in memory, so rows are first dealt
    out in parts of limited size: few files for a small partition, more for a large one.
    """
    out, obs = counted(df, "parquet")
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = out.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def write_json_records(df: DataFrame, path: str) -> int:
    """Replace ``path`` with JSON records, one object per line; NULL fields are written as null."""
    out, obs = counted(df, "json")
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return int(obs.get["rows"])


def write_text(lines: DataFrame, path: str) -> int:
    """Replace ``path`` with a text folder of the frame's single string column."""
    out, obs = counted(lines, "text")
    out.write.mode("overwrite").text(path)
    return int(obs.get["rows"])


# --------------------------------------------------------------------------- #
# Bulk-load text: tab separated, no header or quotes, backslash escapes


def _escape_text(col: Column) -> Column:
    escaped = F.regexp_replace(col, r"\\", r"\\\\")
    escaped = F.regexp_replace(escaped, "\t", r"\\t")
    escaped = F.regexp_replace(escaped, "\n", r"\\n")
    return F.regexp_replace(escaped, "\r", r"\\r")


def plain_double_text(col: Column) -> Column:
    """Shortest round-trip decimal text without exponent (90.0, 1234.5,
    73800000.0). Spark's double-to-decimal cast goes through the shortest
    decimal form, so trailing zeros are the only thing to strip; a value the
    38-digit decimal cannot hold falls back to Spark's own double text."""
    as_dec = col.try_cast("decimal(38,18)").cast("string")
    stripped = F.regexp_replace(F.regexp_replace(as_dec, r"0+$", ""), r"\.$", ".0")
    exact = stripped.try_cast("double") == col
    return F.when(F.coalesce(exact, F.lit(False)), stripped).otherwise(col.cast("string"))


def bulk_load_field(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = plain_double_text(col)
    elif isinstance(dtype, T.DateType):
        text = F.date_format(col, "yyyy-MM-dd")
    elif isinstance(dtype, T.StringType):
        text = _escape_text(col)
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(r"\N"))


def bulk_load_lines(df: DataFrame) -> DataFrame:
    """One tab-separated line per row, NULL as ``\\N``."""
    fields = [bulk_load_field(F.col(f.name), f.dataType) for f in df.schema.fields]
    return df.select(F.concat_ws("\t", *fields).alias("line"))


# --------------------------------------------------------------------------- #
# JDBC


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    truncate: bool = True,
    batchsize: int = 10000,
    num_partitions: int | None = None,
) -> int:
    """Replace a database table's rows. With ``truncate`` the table and its
    keys are kept; partitions write in parallel with batched inserts, at most
    ``num_partitions`` connections at a time."""
    out, obs = counted(df, "jdbc")
    writer = out.write.mode("overwrite").option("truncate", str(truncate).lower()).option("batchsize", batchsize)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    writer.jdbc(url, table, properties=dict(properties or {}))
    return int(obs.get["rows"])


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table or ``(query) alias``. With a numeric
    ``partition_column`` and its bounds the read is split into
    ``num_partitions`` parallel range queries instead of one connection."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions or spark.sparkContext.defaultParallelism,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)
