"""Per-flight feature formulas as Column expressions.

Two scoring profiles exist. The `batch` profile ranks every day of a history at
once and reads a flight's own delay; the `daily` profile scores one day before
departure and reads the route's trailing delay instead. Their formulas differ in
the details noted on each function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightscore.functions.numeric import flag, ratio

# The flight key: company, flight number, local departure day.
KEY = ["company_id", "flight_number", "scheduled_departure_date_local"]
DAY = "scheduled_departure_date_local"
ORIGIN = "scheduled_departure_station_code"
DEST = "scheduled_arrival_station_code"
SCHED_DEP = "scheduled_departure_datetime_local"
ACTUAL_DEP = "actual_departure_datetime_local"

# The twelve difficulty features, in the order that breaks ties for the primary driver.
FEATURES = [
    "ground_time_pressure",
    "insufficient_ground_time",
    "load_factor",
    "family_complexity",
    "bags_per_pax",
    "transfer_bag_pct",
    "ssr_intensity",
    "historical_delay",
    "is_peak_hour",
    "aircraft_size",
    "is_international",
    "high_stress_flight",
]

# Hours counted as the morning (6-9) and evening (16-20) peaks, inclusive.
PEAK_HOURS = [6, 7, 8, 9, 16, 17, 18, 19, 20]

HOME_COUNTRY = "US"


def flight_key(company: str = "company_id", number: str = "flight_number", day: str = DAY) -> Column:
    """company_number_yyyy-MM-dd; null when any part is null (concat propagates nulls)."""
    return F.concat(
        F.col(company), F.lit("_"), F.col(number).cast("string"), F.lit("_"),
        F.date_format(F.col(day), "yyyy-MM-dd"),
    )


def delay_minutes(sched: str = SCHED_DEP, actual: str = ACTUAL_DEP) -> Column:
    """Signed departure delay in minutes of local wall-clock times; null if either is null."""
    return F.timestamp_diff("SECOND", F.col(sched), F.col(actual)).cast("double") / F.lit(60.0)


def departure_hour(sched: str = SCHED_DEP) -> Column:
    return F.hour(F.col(sched)).cast("int")


def is_peak_hour(hour: Column) -> Column:
    return flag(hour.isin(PEAK_HOURS))


def ground_time_pressure(ground: str = "scheduled_ground_time_minutes",
                         turn: str = "minimum_turn_minutes", clip: bool = True) -> Column:
    """turn / ground when ground > 0 (null if turn is null), else 2.0.

    The batch profile limits the ratio to [0, 2]; the daily profile does not. The clip
    is a `when` chain because least/greatest would turn a null into a bound.
    """
    g, t = F.col(ground), F.col(turn)
    raw = t.cast("double") / g.cast("double")
    if clip:
        raw = F.when(raw > 2.0, F.lit(2.0)).when(raw < 0.0, F.lit(0.0)).otherwise(raw)
    return F.when(g > 0, raw).otherwise(F.lit(2.0))


def insufficient_ground_time(ground: str = "scheduled_ground_time_minutes",
                             turn: str = "minimum_turn_minutes") -> Column:
    return flag(F.col(ground) < F.col(turn))


def ground_time_buffer(ground: str = "scheduled_ground_time_minutes",
                       turn: str = "minimum_turn_minutes") -> Column:
    return F.col(ground) - F.col(turn)


def family_complexity(lap: Column, children: Column, strollers: Column) -> Column:
    """lap children + 0.5 x children + 0.7 x stroller users.

    Evaluated exactly as (10 a + 5 b + 7 c) / 10 in decimal and then converted, so two
    flights with the same true value always tie.
    """
    tenths = lap * 10 + children * 5 + strollers * 7
    return (tenths.cast("decimal(38,0)") / F.lit(10).cast("decimal(38,0)")).cast("double")


def aircraft_size_batch(seats: str = "total_seats") -> Column:
    """1: (0, 50]; 2: (50, 150]; 3: (150, 300]; 4: (300, 1000]; anything else 2."""
    s = F.col(seats)
    return (F.when((s > 0) & (s <= 50), 1).when((s > 50) & (s <= 150), 2)
            .when((s > 150) & (s <= 300), 3).when((s > 300) & (s <= 1000), 4)
            .otherwise(2).cast("int"))


def aircraft_size_daily(seats: str = "total_seats") -> Column:
    """<= 50: 1; <= 150: 2; <= 300: 3; otherwise (or null) 4."""
    s = F.col(seats)
    return F.when(s <= 50, 1).when(s <= 150, 2).when(s <= 300, 3).otherwise(4).cast("int")


def high_stress(load: Column, pressure: Column, peak: Column) -> Column:
    """Full (load > 0.85), short of ground time (pressure > 1) and in a peak hour."""
    return flag((load > 0.85) & (pressure > 1.0) & (peak == 1))


def per_passenger_batch(count: Column, pax: Column) -> Column:
    """count / (pax + 1): the batch reading of bags and requests per passenger."""
    return ratio(count, pax + 1)
