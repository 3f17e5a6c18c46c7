"""Exactly-once changelog sink for streaming aggregations in update mode.

Each micro-batch writes the rows it changed to `<path>/epoch=<batch id>`, replacing
that folder if the batch is replayed after a restart, so a batch is never applied
twice. The current table is the latest row per key across epochs, read on demand.
The stream's progress lives in its checkpoint folder, so a restarted query resumes
where it stopped.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightscore.functions.features import DAY
from flightscore.sources.exports import folder_exists


def write_epoch(batch: DataFrame, path: str, epoch_id: int) -> None:
    batch.write.mode("overwrite").parquet(os.path.join(path, f"epoch={epoch_id}"))


def run_available(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
                  output_mode: str = "update") -> None:
    """Process everything the sources hold now, then stop (a restartable batch of work)."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def latest_per_key(spark: SparkSession, path: str, key_cols: list[str], value_cols: list[str],
                   schema: T.StructType) -> DataFrame:
    """The newest changelog row of every key."""
    if not folder_exists(spark, f"{path}/epoch=*"):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(path)
    newest = log.groupBy(*key_cols).agg(
        F.max_by(F.struct(*value_cols), F.col("epoch")).alias("_v"))
    return newest.select(*key_cols, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream with a declared schema. A table stored as a
    folder streams its files as they land; a table stored as one file is picked out of
    its parent folder by name."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def stage_stream(spark: SparkSession, path: str, schema: T.StructType, out_dir: str, name: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Copy what a streamed table holds now to a staged table, each row once even after a
    restart, and return all that is staged. A table with a day is staged by day."""
    staged = os.path.join(out_dir, "staged", name)
    by_day = [DAY] if DAY in schema.names else []

    def write(batch: DataFrame, epoch: int) -> None:
        rows = batch.hint("rebalance", *[F.col(c) for c in by_day])
        rows.write.mode("overwrite").partitionBy(*by_day).parquet(os.path.join(staged, f"epoch={epoch}"))

    run_available(stream_table(spark, path, schema, files_per_batch),
                  os.path.join(out_dir, "_checkpoints", f"stage_{name}"), write, output_mode="append")
    return spark.read.schema(schema).parquet(staged).select(*schema.names)
