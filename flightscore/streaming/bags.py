"""Per-flight bag totals kept current while bag records stream in.

A streaming aggregation: each micro-batch is partially aggregated per flight before
the shuffle, so the hub shuttle's very large groups arrive at the state store as a
few partial counts per task, and the state holds two counters per flight.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flightscore.functions.features import KEY
from flightscore.operators.totals import bag_totals
from flightscore.sources.tables import BAGS, table_path
from flightscore.streaming.changelog import latest_per_key, run_available, stream_table, write_epoch


def streaming_bag_totals(spark: SparkSession, tables_dir: str, out_dir: str,
                         files_per_batch: int | None = None) -> DataFrame:
    log = os.path.join(out_dir, "bag_totals_changelog")
    stream = stream_table(spark, table_path(tables_dir, "bags"), BAGS, files_per_batch)
    run_available(bag_totals(stream), os.path.join(out_dir, "_checkpoints", "bag_totals"),
                  lambda df, epoch: write_epoch(df, log, epoch))
    schema = bag_totals(spark.createDataFrame([], BAGS)).schema
    return latest_per_key(spark, log, KEY, ["total_bags", "transfer_bags"], schema)
