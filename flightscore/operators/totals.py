"""Flight-grain totals built from the child tables, plus the airport lookup.

Bookings and bags are the large tables; every total here is a grouped aggregate
with a map-side partial step, so a flight with a huge number of bag rows (the hub
shuttle) collapses to one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightscore.functions.features import (
    ACTUAL_DEP, DAY, DEST, HOME_COUNTRY, KEY, ORIGIN, SCHED_DEP,
)

ROUTE = ["company_id", "flight_number", ORIGIN, DEST]


def _key_present(cols: list[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def passenger_totals(pnr: DataFrame) -> DataFrame:
    """Per flight key: summed passengers, lap children and basic economy, and the number
    of booking rows flagged exactly 'Y' as child or stroller user. Nothing is
    de-duplicated; rows with a null key part are ignored."""
    return (pnr.where(_key_present(KEY)).groupBy(*KEY).agg(
        F.coalesce(F.sum("total_pax"), F.lit(0)).cast("long").alias("total_pax"),
        F.coalesce(F.sum("lap_child_count"), F.lit(0)).cast("long").alias("lap_child_count"),
        F.coalesce(F.sum("basic_economy_ind"), F.lit(0)).cast("long").alias("basic_economy_ind"),
        F.count_if(F.col("is_child") == "Y").cast("long").alias("is_child"),
        F.count_if(F.col("is_stroller_user") == "Y").cast("long").alias("is_stroller_user"),
    ))


PASSENGER_TOTALS_SQL = """
SELECT company_id, flight_number, scheduled_departure_date_local,
       CAST(COALESCE(SUM(total_pax), 0) AS BIGINT) AS total_pax,
       CAST(COALESCE(SUM(lap_child_count), 0) AS BIGINT) AS lap_child_count,
       CAST(COALESCE(SUM(basic_economy_ind), 0) AS BIGINT) AS basic_economy_ind,
       CAST(COUNT(*) FILTER (WHERE is_child = 'Y') AS BIGINT) AS is_child,
       CAST(COUNT(*) FILTER (WHERE is_stroller_user = 'Y') AS BIGINT) AS is_stroller_user
FROM pnr_flights
WHERE company_id IS NOT NULL AND flight_number IS NOT NULL
  AND scheduled_departure_date_local IS NOT NULL
GROUP BY company_id, flight_number, scheduled_departure_date_local
"""


def bag_totals(bags: DataFrame) -> DataFrame:
    """Per flight key: rows with a tag (not a distinct count) and rows whose type is
    exactly 'Transfer' (tagged or not)."""
    return (bags.where(_key_present(KEY)).groupBy(*KEY).agg(
        F.count("bag_tag_unique_number").cast("long").alias("total_bags"),
        F.count_if(F.col("bag_type") == "Transfer").cast("long").alias("transfer_bags"),
    ))


BAG_TOTALS_SQL = """
SELECT company_id, flight_number, scheduled_departure_date_local,
       CAST(COUNT(bag_tag_unique_number) AS BIGINT) AS total_bags,
       CAST(COUNT(*) FILTER (WHERE bag_type = 'Transfer') AS BIGINT) AS transfer_bags
FROM bags
WHERE company_id IS NOT NULL AND flight_number IS NOT NULL
  AND scheduled_departure_date_local IS NOT NULL
GROUP BY company_id, flight_number, scheduled_departure_date_local
"""


def ssr_totals(remarks: DataFrame) -> DataFrame:
    """Per flight number (all dates and companies): requests with non-null text."""
    return (remarks.where(F.col("flight_number").isNotNull()).groupBy("flight_number")
            .agg(F.count("special_service_request").cast("long").alias("total_ssr")))


SSR_TOTALS_SQL = """
SELECT flight_number, CAST(COUNT(special_service_request) AS BIGINT) AS total_ssr
FROM pnr_remarks WHERE flight_number IS NOT NULL GROUP BY flight_number
"""


def delay_seconds() -> F.Column:
    return F.timestamp_diff("SECOND", F.col(SCHED_DEP), F.col(ACTUAL_DEP))


def trailing_route_delay(flights: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Mean departure delay per (company, number, origin, dest) over departed flights
    with day in [as_of - days, as_of - 1]. Null route parts form their own groups.

    The mean is summed in whole seconds and divided once, so the same flights always
    give the same value whichever way the sum is split across tasks.
    """
    d = F.to_date(F.lit(str(as_of)))
    window = flights.where(
        (F.col(DAY) >= F.date_sub(d, days)) & (F.col(DAY) <= F.date_sub(d, 1))
        & F.col(ACTUAL_DEP).isNotNull())
    return (window.groupBy(*ROUTE)
            .agg(F.sum(delay_seconds()).alias("_s"), F.count(delay_seconds()).alias("_n"))
            .select(*ROUTE, (F.col("_s").cast("double") / (F.col("_n") * 60.0)).alias("avg_historical_delay")))


TRAILING_ROUTE_DELAY_SQL = """
SELECT company_id, flight_number, scheduled_departure_station_code,
       scheduled_arrival_station_code,
       AVG(EXTRACT(EPOCH FROM actual_departure_datetime_local - scheduled_departure_datetime_local) / 60.0)
         AS avg_historical_delay
FROM flights
WHERE scheduled_departure_date_local BETWEEN DATE '{as_of}' - INTERVAL 30 DAY AND DATE '{as_of}' - INTERVAL 1 DAY
  AND actual_departure_datetime_local IS NOT NULL
GROUP BY ALL
"""


def route_history_coverage(flights: DataFrame, days: int = 30) -> DataFrame:
    """Per route and day, on how many of the `days` days before a flight of the route departed.

    It tells how far the route's mean delay can be trusted. A route with a null part has no
    history, as in the daily features, so it gets 0.
    """
    per_day = (flights.where(F.col(DAY).isNotNull()).groupBy(*ROUTE, DAY)
               .agg(F.max(F.col(ACTUAL_DEP).isNotNull().cast("long")).alias("_departed")))
    w = Window.partitionBy(*ROUTE).orderBy(F.unix_date(F.col(DAY))).rangeBetween(-days, -1)
    covered = F.when(_key_present(ROUTE), F.sum("_departed").over(w))
    return per_day.select(*ROUTE, DAY, F.coalesce(covered, F.lit(0)).alias("days_with_departure"))


def trailing_route_delay_all_days(flights: DataFrame, days: int = 30) -> DataFrame:
    """For every (route, day) present in `flights` with all route parts non-null, the
    trailing mean delay of the `days` days before that day (null when none departed).

    Rows are first summed per (route, day), then a range window over each route adds
    up the preceding days. A route has at most one row per calendar day, so its window
    partition stays small however many flights the data holds.
    """
    per_day = (flights.where(_key_present(ROUTE) & F.col(DAY).isNotNull())
               .groupBy(*ROUTE, DAY)
               .agg(F.sum(F.when(F.col(ACTUAL_DEP).isNotNull(), delay_seconds())).alias("_s"),
                    F.count(F.when(F.col(ACTUAL_DEP).isNotNull(), delay_seconds())).alias("_n")))
    w = (Window.partitionBy(*ROUTE).orderBy(F.unix_date(F.col(DAY)))
         .rangeBetween(-days, -1))
    return per_day.select(
        *ROUTE, DAY,
        (F.sum("_s").over(w).cast("double") / (F.sum("_n").over(w) * 60.0)).alias("avg_historical_delay"))


def active_remarks(remarks: DataFrame, flights: DataFrame, as_of) -> DataFrame:
    """Remarks whose flight number operates on `as_of` (a semi join: each remark once)."""
    today = flights.where(F.col(DAY) == F.to_date(F.lit(str(as_of)))).select("flight_number")
    return remarks.join(today, "flight_number", "left_semi").select(
        "record_locator", "pnr_creation_date", "flight_number", "special_service_request")


ACTIVE_REMARKS_SQL = """
SELECT record_locator, pnr_creation_date, flight_number, special_service_request
FROM pnr_remarks r
WHERE flight_number IN (SELECT flight_number FROM flights
                        WHERE scheduled_departure_date_local = DATE '{as_of}')
"""


def airport_flags(airports: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """One row per distinct non-null airport code with both readings of "abroad":
    `abroad_batch` (some row's country differs from home or is null) and
    `abroad_daily` (some row has a non-null country other than home).

    Grouping by code means a code listed twice can never duplicate flights in a join.
    The table has one row per airport code, a set that does not grow with traffic.
    """
    country = F.col("iso_country_code")
    return (airports.where(F.col("airport_iata_code").isNotNull())
            .groupBy("airport_iata_code")
            .agg(F.max(F.when(country.isNull() | (country != home), 1).otherwise(0)).alias("abroad_batch"),
                 F.max(F.when(country.isNotNull() & (country != home), 1).otherwise(0)).alias("abroad_daily")))


def international_flags(flights: DataFrame, airports: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Flights with `is_international` (batch reading) and `is_international_daily`."""
    codes = airport_flags(airports, home).withColumnRenamed("airport_iata_code", DEST)
    return (flights.join(codes, DEST, "left")
            .withColumn("is_international", F.coalesce("abroad_batch", F.lit(0)).cast("int"))
            .withColumn("is_international_daily", F.coalesce("abroad_daily", F.lit(0)).cast("int"))
            .drop("abroad_batch", "abroad_daily"))


INTERNATIONAL_FLAG_SQL = """
WITH codes AS (
  SELECT airport_iata_code,
         MAX(CASE WHEN iso_country_code IS NULL OR iso_country_code <> 'US' THEN 1 ELSE 0 END) AS b,
         MAX(CASE WHEN iso_country_code IS NOT NULL AND iso_country_code <> 'US' THEN 1 ELSE 0 END) AS d
  FROM airports WHERE airport_iata_code IS NOT NULL GROUP BY airport_iata_code)
SELECT f.company_id, f.flight_number, f.scheduled_departure_date_local,
       f.scheduled_arrival_station_code,
       CAST(COALESCE(c.b, 0) AS INTEGER) AS is_international,
       CAST(COALESCE(c.d, 0) AS INTEGER) AS is_international_daily
FROM flights f LEFT JOIN codes c ON f.scheduled_arrival_station_code = c.airport_iata_code
"""
