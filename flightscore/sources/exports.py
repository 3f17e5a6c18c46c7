"""Sinks: CSV exports for people and spreadsheets, Parquet stores partitioned by day.

CSV exports are written sorted (a range-partitioned global sort, so part files come
out in order) and read back by header name with the declared types: a CSV schema
given to the reader would bind by position instead. Day-partitioned stores are
written with dynamic partition overwrite, so a run replaces exactly the days it
writes, each day's folder swapping in whole at job commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightscore.functions.features import DAY

# Codes are compared exactly as stored, so CSV must not trim surrounding spaces.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv_export(df: DataFrame, path: str, order: list) -> None:
    """Write `df` as CSV with a header, globally ordered by `order`, replacing `path`."""
    (df.orderBy(*order).write.mode("overwrite").option("header", True)
     .options(**KEEP_SPACES).csv(path))


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export back, every column by its header name and cast to `schema`."""
    raw = spark.read.option("header", True).option("inferSchema", False).options(**KEEP_SPACES).csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"export at {path} lacks columns {missing}")
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_day_partitions(df: DataFrame, path: str) -> None:
    """Write `df` as Parquet partitioned by day, replacing only the days present in `df`.

    Rows are gathered by day first, so a day is a few files of fair size, and a very large
    day is split over several tasks.
    """
    (df.hint("rebalance", F.col(DAY)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(DAY).parquet(path))


def folder_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether a path, which may hold wildcards, matches anything in its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return found is not None and len(found) > 0


def read_day_partitions(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The columns of `schema` from a day-partitioned store; empty if no day is stored yet."""
    empty = spark.createDataFrame([], schema)
    if not folder_exists(spark, f"{path}/{DAY}=*"):
        return empty
    return spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in empty.schema])
