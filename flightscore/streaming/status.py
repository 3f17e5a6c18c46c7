"""Flight status feed as a stream: current status per flight, and the flight table
with actual times updated from the feed.

Both rest on one aggregation per flight key whose aggregates do not care about
arrival order or re-delivery: the latest message is the max of (received_at,
update_id, ...), the message count is the size of the set of update ids. So late,
out-of-order and repeated messages give the same final rows, and the state per key
is a handful of messages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightscore.functions.features import ACTUAL_DEP, DAY, KEY
from flightscore.operators.versions import InputFiles, content_sum, current, on_days, outdated, record
from flightscore.sources.exports import read_day_partitions, write_day_partitions
from flightscore.sources.tables import FLIGHT_UPDATES, FLIGHTS, conform, table_path
from flightscore.streaming.changelog import latest_per_key, run_available, stage_stream, stream_table, write_epoch

ACTUAL_ARR = "actual_arrival_datetime_local"
STATUS_COLUMNS = ["status", "received_at", "update_id", "message_count", "first_received_at"]


def _keyed(updates: DataFrame) -> DataFrame:
    return updates.where(F.col("company_id").isNotNull() & F.col("flight_number").isNotNull()
                         & F.col(DAY).isNotNull())


def status_aggregate(updates: DataFrame) -> DataFrame:
    """Per flight: last message by (received_at, update_id), distinct messages, first arrival."""
    last = F.max(F.struct("received_at", "update_id", "status")).alias("_last")
    return (_keyed(updates).groupBy(*KEY)
            .agg(last, F.size(F.collect_set("update_id")).cast("long").alias("message_count"),
                 F.min("received_at").alias("first_received_at"))
            .select(*KEY, F.col("_last.status").alias("status"), F.col("_last.received_at").alias("received_at"),
                    F.col("_last.update_id").alias("update_id"), "message_count", "first_received_at"))


def times_aggregate(updates: DataFrame) -> DataFrame:
    """Per flight: status of the last message, and the times of the last messages that
    carry a departure and an arrival time."""
    order = [F.col("received_at"), F.col("update_id")]
    dep = F.max(F.when(F.col(ACTUAL_DEP).isNotNull(), F.struct(*order, F.col(ACTUAL_DEP).alias("t"))))
    arr = F.max(F.when(F.col(ACTUAL_ARR).isNotNull(), F.struct(*order, F.col(ACTUAL_ARR).alias("t"))))
    return (_keyed(updates).groupBy(*KEY)
            .agg(F.max(F.struct(*order, F.col("status").alias("s"))).alias("_l"), dep.alias("_d"), arr.alias("_a"))
            .select(*KEY, F.col("_l.s").alias("last_status"), F.col("_d.t").alias("departure"),
                    F.col("_a.t").alias("arrival")))


def apply_status(flights: DataFrame, state: DataFrame) -> DataFrame:
    """Flights with actual times replaced by the feed: cleared when the last message is
    CANCELLED, else the latest carried time, else the flight's own value."""
    j = flights.join(state, KEY, "left")
    cancelled = F.coalesce(F.col("last_status") == "CANCELLED", F.lit(False))
    dep = F.when(cancelled, F.lit(None)).otherwise(F.coalesce(F.col("departure"), F.col(ACTUAL_DEP)))
    arr = F.when(cancelled, F.lit(None)).otherwise(F.coalesce(F.col("arrival"), F.col(ACTUAL_ARR)))
    cols = [dep.cast("timestamp_ntz").alias(c) if c == ACTUAL_DEP else arr.cast("timestamp_ntz").alias(c)
            if c == ACTUAL_ARR else F.col(c) for c in flights.columns]
    return j.select(*cols)


def flight_status_latest(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Run the feed through the status aggregation and return the current status table."""
    log = os.path.join(out_dir, "status_changelog")
    stream = stream_table(spark, table_path(tables_dir, "flight_updates"), FLIGHT_UPDATES)
    run_available(status_aggregate(stream), os.path.join(out_dir, "_checkpoints", "status"),
                  lambda df, epoch: write_epoch(df, log, epoch))
    schema = status_aggregate(spark.createDataFrame([], FLIGHT_UPDATES)).schema
    return latest_per_key(spark, log, KEY, STATUS_COLUMNS, schema)


def flight_status_upsert(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Merge the feed into a stored copy of the flight table, partitioned by day.

    New messages are staged by day as they came. Then each day whose flights or messages
    changed since it was last merged is merged again, so new flights enter, late messages
    count, withdrawn days go, and a stopped run is made good by the next. Messages for unknown
    flights are listed, whole, in `unknown_flight_messages`. Without any change nothing is written.
    """
    store, merged = os.path.join(out_dir, "flights"), os.path.join(out_dir, "merged_days")
    files = InputFiles(spark, [table_path(tables_dir, n) for n in ("flights", "flight_updates")], "status", os.path.join(out_dir, "merged_files"))
    if not files.unchanged():
        flights = conform(spark.read.parquet(table_path(tables_dir, "flights")), "flights")
        messages = stage_stream(spark, table_path(tables_dir, "flight_updates"), FLIGHT_UPDATES, out_dir, "flight_updates")
        heard = messages.groupBy(F.col(DAY).alias("_day")).agg(F.count(F.lit(1)).alias("_messages"))
        days = flights.groupBy(DAY).agg(content_sum(*flights.columns).alias("_rows"))
        now = days.join(heard, F.col(DAY).eqNullSafe(F.col("_day")), "left").select(DAY, F.xxhash64("_rows", "_messages").alias("version"))
        todo = outdated(spark, now, merged)
        write_day_partitions(apply_status(on_days(flights, todo), times_aggregate(on_days(messages, todo))), store)
        record(todo, merged)
        messages.join(flights.select(*KEY).distinct(), KEY, "left_anti").write.mode("overwrite").parquet(
            os.path.join(out_dir, "unknown_flight_messages"))
        files.note()
    return current(spark, read_day_partitions(spark, store, FLIGHTS), merged)
