"""What happens around a departure at its station: aircraft alongside, and the delay before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightscore.functions.features import ACTUAL_DEP, KEY, ORIGIN, SCHED_DEP, delay_minutes
from flightscore.functions.ranking import running_sums, store_ordered
from flightscore.sources.storage import materialize

GROUND = "scheduled_ground_time_minutes"


def _micros(time: Column) -> Column:
    """Local wall-clock time as a number of microseconds."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), time)


def ramp_congestion(flights: DataFrame) -> DataFrame:
    """For each flights row, how many other aircraft stand at the station during its turn.

    An aircraft stands there for its ground time, up to but not including its scheduled
    departure. Two stand alongside if these times overlap, so of all aircraft of the station
    those are left out that come when this one has gone or are gone when it comes. Both
    numbers are running counts over the station's arrivals and departures; no pairs are made,
    and a station with most of the traffic is spread over many tasks. Equal rows are one
    aircraft. A row without station, departure or positive ground time gets null.
    """
    stands = F.col(ORIGIN).isNotNull() & F.col(SCHED_DEP).isNotNull() & (F.col(GROUND) > 0)
    shown = [*KEY, ORIGIN, SCHED_DEP]
    end = _micros(F.col(SCHED_DEP))
    standing = flights.where(stands).select(*shown, F.col(GROUND), (end - F.col(GROUND) * 60_000_000).alias("_from"), end.alias("_to"))
    moment = lambda at, come, go: F.struct(F.col(at).alias("_at"), F.lit(come).alias("_come"), F.lit(go).alias("_go"))
    moments = F.inline(F.array(moment("_from", 1, 0), moment("_to", 0, 1)))
    counts = (standing.dropDuplicates([*shown, GROUND]).select(ORIGIN, moments)
              .groupBy(ORIGIN, "_at").agg(F.sum("_come").alias("_come"), F.sum("_go").alias("_go")))
    running = materialize(running_sums(store_ordered(counts, [ORIGIN], "_at"), [ORIGIN], "_at", {"_came": "_come", "_gone": "_go"}))
    # Those that came before this one leaves, less those gone when it comes, less itself.
    at_end = running.select(ORIGIN, F.col("_at").alias("_to"), "_came")
    at_start = running.select(ORIGIN, F.col("_at").alias("_from"), (F.col("_gone") + F.col("_go")).alias("_gone"))
    counted = (standing.join(at_end, [ORIGIN, "_to"]).join(at_start, [ORIGIN, "_from"])
               .select(*shown, (F.col("_came") - F.col("_gone") - 1).cast("long").alias("aircraft_alongside")))
    others = flights.where(~F.coalesce(stands, F.lit(False))).select(*shown, F.lit(None).cast("long").alias("aircraft_alongside"))
    return counted.unionByName(others)


def _latest_two(rows: DataFrame, groups: list[str], order: list[str]) -> DataFrame:
    """Add `_last`, the last event `_e` before each row, and `_other`, the last one of another flight.

    `_e` is null on rows that are no events. On an event, `_other` already counts the event
    as the last one.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    rows = rows.withColumn("_last", F.last("_e", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    turned = F.when(F.col("_e").isNotNull() & ~F.col("_last.key").eqNullSafe(F.col("_e.key")), F.col("_last"))
    return (rows.withColumn("_turned", turned)
            .withColumn("_other", F.last("_turned", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))).drop("_turned"))


def delay_spillover(flights: DataFrame) -> DataFrame:
    """For each flights row, the last aircraft to leave its station before it and that one's delay.

    Departures and the rows that ask are put in order of time and cut into slices, so a
    station with most of the traffic covers many tasks. Every slice hands on its last
    departure, and the last one of another flight: a flight is no forerunner of itself. Of
    several aircraft that left at one moment the most delayed counts. Both columns are null
    for a row without station or scheduled departure, and where nobody left before.
    """
    shown = [*KEY, ORIGIN, SCHED_DEP]
    asks = F.col(ORIGIN).isNotNull() & F.col(SCHED_DEP).isNotNull()
    event = F.struct(F.col(ACTUAL_DEP).alias("left"), delay_minutes().alias("delay"), F.struct(*KEY).alias("key"))
    left = flights.where(F.col(ORIGIN).isNotNull() & delay_minutes().isNotNull()).select(
        *shown, F.col(ACTUAL_DEP).alias("_at"), F.lit(1).alias("_kind"), event.alias("_e"))
    asked = flights.where(asks).select(*shown, F.col(SCHED_DEP).alias("_at"), F.lit(0).alias("_kind"),
                                       F.lit(None).cast(left.schema["_e"].dataType).alias("_e"))
    # Rows that ask come before departures of the same moment.
    rows = _latest_two(store_ordered(left.unionByName(asked), [ORIGIN], "_at"), [ORIGIN, "_part"], ["_at", "_kind", "_e"])

    ends = rows.where("_kind = 1").groupBy(ORIGIN, "_part").agg(F.max(F.struct("_e", "_other")).alias("_end"))
    every = rows.select(ORIGIN, "_part").distinct().join(ends, [ORIGIN, "_part"], "left")
    # One row per station and slice: first what the slice takes over, then what it hands on.
    steps = every.select(ORIGIN, "_part", F.posexplode(F.array(F.lit(None), F.col("_end._other"), F.col("_end._e"))).alias("_step", "_e"))
    taken = (_latest_two(steps, [ORIGIN], ["_part", "_step"]).where("_step = 0")
             .select(ORIGIN, "_part", F.col("_last").alias("_earlier"), F.col("_other").alias("_earlier_other")))
    known = F.array("_last", "_other", "_earlier", "_earlier_other")
    own = F.struct(*KEY)
    first = F.get(F.filter(known, lambda e: e.isNotNull() & ~e["key"].eqNullSafe(own)), F.lit(0))
    found = (rows.where("_kind = 0").join(F.broadcast(taken), [ORIGIN, "_part"]).withColumn("_found", first)
             .select(*shown, F.col("_found.left").alias("previous_departure"), F.col("_found.delay").alias("previous_delay")))
    others = flights.where(~asks).select(*shown, F.lit(None).cast("timestamp_ntz").alias("previous_departure"),
                                         F.lit(None).cast("double").alias("previous_delay"))
    return found.unionByName(others)
