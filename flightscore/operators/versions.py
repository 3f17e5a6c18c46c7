"""Which stored days are out of date.

A stored result of a day is current while the inputs of that day are those it was made
from. `day_versions` condenses these inputs to one number a day; a store keeps the number
beside its rows, and a day whose number is absent or differs is made anew. So a stopped run
resumes, and rows that arrive late reach every day they count for. A day that the inputs no
longer have gets a null version, and `current` leaves it out.

Inputs whose files are still those of the last finished run need no reading at all, see
`InputFiles`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightscore.functions.features import ACTUAL_DEP, DAY, DEST, KEY
from flightscore.operators.totals import ROUTE, airport_flags, ssr_totals
from flightscore.sources.exports import folder_exists, read_day_partitions, write_day_partitions
from flightscore.sources.storage import materialize
from flightscore.sources.tables import Inputs

VERSION = f"{DAY} date, version long"
#: What the features take from bookings and bags.
BOOKING = [*KEY, "total_pax", "lap_child_count", "basic_economy_ind", "is_child", "is_stroller_user"]
BAG = [*KEY, "bag_tag_unique_number", "bag_type"]


def content_sum(*columns: str):
    """A number that depends on the rows of a group, repeats included, but not on their order."""
    return F.sum(F.xxhash64(*columns).cast("decimal(20,0)"))


def day_versions(inputs: Inputs, lookback: int = 0) -> DataFrame:
    """One version per non-null day of the flights.

    It covers the day's flights with their requests and destinations' countries, the content of
    its bookings and bags, and the departures of the `lookback` days before.
    """
    countries = airport_flags(inputs.airports).withColumnRenamed("airport_iata_code", DEST)
    flights = (inputs.flights.where(F.col(DAY).isNotNull()).join(ssr_totals(inputs.pnr_remarks), "flight_number", "left")
               .join(countries, DEST, "left"))
    days = flights.groupBy(DAY).agg(
        content_sum(*sorted(flights.columns)).alias("_own"),
        content_sum(*ROUTE, "scheduled_departure_datetime_local", ACTUAL_DEP).alias("_departures"))
    for name, rows, columns in [("_bookings", inputs.pnr_flights, BOOKING), ("_bags", inputs.bags, BAG)]:
        days = days.join(rows.groupBy(DAY).agg(content_sum(*columns).alias(name)), DAY, "left")
    # One row per calendar day, so a single task is enough for the window.
    before = Window.orderBy(F.unix_date(DAY)).rangeBetween(-lookback, -1)
    past = F.sum("_departures").over(before) if lookback else F.lit(0)
    return days.select(DAY, F.xxhash64("_own", "_bookings", "_bags", past).alias("version"))


def outdated(spark: SparkSession, versions: DataFrame, store: str, last_day=None) -> DataFrame:
    """The days, with their versions, that `store` lacks or holds in another version.

    A stored day that `versions` lacks has been withdrawn; it comes with a null version. With
    `last_day`, later days are left as they are. The null day is a day like any other.
    """
    known = read_day_partitions(spark, store, VERSION)
    if last_day is not None:
        up_to = F.col(DAY) <= F.to_date(F.lit(str(last_day)))
        versions, known = versions.where(up_to), known.where(up_to)
    known = known.select(F.col(DAY).alias("_day"), F.col("version").alias("_known"))
    both = versions.select(DAY, "version", F.lit(True).alias("_now")).join(known, F.col(DAY).eqNullSafe(F.col("_day")), "full")
    return materialize(both.where(~F.col("version").eqNullSafe(F.col("_known")))
                       .select(F.when(F.col("_now"), F.col(DAY)).otherwise(F.col("_day")).alias(DAY), "version"))


def on_days(df: DataFrame, days: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of `df` on the listed days (or, with left_anti, on other days); a null day is a day too."""
    return df.join(F.broadcast(days.select(F.col(DAY).alias("_day"))), F.col(DAY).eqNullSafe(F.col("_day")), how)


def record(versions: DataFrame, store: str) -> None:
    """Note versions as stored; call it once the days' rows are written."""
    write_day_partitions(versions, store)


def current(spark: SparkSession, rows: DataFrame, store: str) -> DataFrame:
    """The stored `rows` without days that were withdrawn from the inputs."""
    return on_days(rows, read_day_partitions(spark, store, VERSION).where("version IS NULL"), "left_anti")


class InputFiles:
    """The files of the input tables, compared with those of the last finished run.

    Only names, sizes and times of change are read. `note` keeps them under `store` for the next run.
    """

    def __init__(self, spark: SparkSession, paths: list[str], purpose: str, store: str) -> None:
        self.spark, self.store = spark, store
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
        self.state = files.select("path", "length", "modificationTime").withColumn("purpose", F.lit(purpose)).agg(
            F.sum(F.xxhash64("path", "length", "modificationTime", "purpose").cast("decimal(38,0)")).alias("state"))
        self.found = self.state.first()["state"]

    def unchanged(self) -> bool:
        """Whether the last run that finished had the same files and the same purpose."""
        if not folder_exists(self.spark, self.store):
            return False
        noted = self.spark.read.schema(self.state.schema).parquet(self.store).first()
        return noted is not None and noted["state"] == self.found

    def note(self) -> None:
        self.spark.createDataFrame([(self.found,)], self.state.schema).coalesce(1).write.mode("overwrite").parquet(self.store)
