"""Delayed flights whose status messages stop, found while the feed runs.

The stream keeps, per flight, when messages were received and with what status: a handful of
values that do not depend on the order of arrival. Silences follow from them at any moment,
measured against the newest message of the whole feed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightscore.functions.features import KEY
from flightscore.sources.tables import FLIGHT_UPDATES, table_path
from flightscore.streaming.changelog import latest_per_key, run_available, stream_table, write_epoch

WAITING = "DELAYED"


def received(updates: DataFrame) -> DataFrame:
    """Per flight, the moments of its messages, and the first moment with another status than delayed."""
    return updates.groupBy(*KEY).agg(
        F.collect_set("received_at").alias("moments"), F.min(F.when(F.col("status") != WAITING, F.col("received_at"))).alias("released"))


def silences(flights: DataFrame, hours: int = 4) -> DataFrame:
    """Moments after which a waiting flight has no message for more than `hours`.

    `flights` is the result of `received`. A flight waits as long as all its messages say
    that it is delayed. `resumed_at` is null while the silence lasts.
    """
    newest = flights.agg(F.max(F.array_max("moments"))).scalar()
    pairs = F.transform("_sorted", lambda t, i: F.struct(t.alias("silent_since"), F.get("_sorted", i + 1).alias("resumed_at")))
    moments = (flights.withColumn("_sorted", F.sort_array("moments")).withColumn("_pairs", pairs)
               .select(*KEY, "released", F.inline("_pairs")))
    waiting = F.col("released").isNull() | (F.col("silent_since") < F.col("released"))
    quiet = F.coalesce("resumed_at", newest) > F.col("silent_since") + F.make_dt_interval(hours=F.lit(hours))
    return moments.where(waiting & quiet).select(*KEY, "silent_since", "resumed_at")


def silent_flights(spark: SparkSession, tables_dir: str, out_dir: str, hours: int = 4, files_per_batch: int | None = None) -> DataFrame:
    """Read the feed as far as it has come and return all silences so far.

    After every micro-batch the silences known by then are written to `silences`, so they can
    be acted on while the stream still runs. A restarted run goes on where the last one stopped.
    """
    log = os.path.join(out_dir, "received_changelog")
    schema = received(spark.createDataFrame([], FLIGHT_UPDATES)).schema

    def known() -> DataFrame:
        return silences(latest_per_key(spark, log, KEY, ["moments", "released"], schema), hours)

    def publish(changed: DataFrame, epoch: int) -> None:
        write_epoch(changed, log, epoch)
        known().write.mode("overwrite").parquet(os.path.join(out_dir, "silences"))

    stream = stream_table(spark, table_path(tables_dir, "flight_updates"), FLIGHT_UPDATES, files_per_batch)
    run_available(received(stream), os.path.join(out_dir, "_checkpoints", "silence"), publish)
    return known()
