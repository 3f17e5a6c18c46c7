"""Flight-grain feature tables for the two scoring profiles.

Both start from the flight rows (repeated rows kept) and attach totals that were
aggregated to flight grain first, so bookings and bags never multiply each other in
a join. The two key joins share the same hash partitioning on the flight key, so the
flights side is shuffled once for both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightscore.functions import features as fx
from flightscore.functions.features import ACTUAL_DEP, DAY, DEST, FEATURES, KEY, ORIGIN, SCHED_DEP
from flightscore.functions.numeric import ratio
from flightscore.operators.totals import (
    ROUTE, airport_flags, bag_totals, passenger_totals, ssr_totals,
    trailing_route_delay, trailing_route_delay_all_days,
)
from flightscore.sources.tables import Inputs

PAX_COLS = ["total_pax", "lap_child_count", "basic_economy_ind", "is_child", "is_stroller_user"]
BAG_COLS = ["total_bags", "transfer_bags"]

BATCH_FEATURE_COLUMNS = [*KEY, ORIGIN, DEST, SCHED_DEP, "delay_minutes", "hour",
                         "total_pax", "total_bags", "transfer_bags", "total_ssr", *FEATURES]

DAILY_FEATURE_COLUMNS = [*KEY, ORIGIN, DEST, SCHED_DEP, ACTUAL_DEP,
                         "total_pax", "total_bags", "total_ssr", *FEATURES]


def _attach_totals(flights: DataFrame, pnr: DataFrame, bags: DataFrame, remarks: DataFrame,
                   airports: DataFrame) -> DataFrame:
    """Flights with raw (possibly missing) totals `_pax`, `_bags`, `_ssr` and the airport
    flags; `_has_pax` / `_has_bags` tell whether any child row matched."""
    pax = passenger_totals(pnr).withColumn("_has_pax", F.lit(True))
    bag = bag_totals(bags).withColumn("_has_bags", F.lit(True))
    ssr = ssr_totals(remarks)
    codes = airport_flags(airports).withColumnRenamed("airport_iata_code", DEST)
    return (flights.join(pax, KEY, "left").join(bag, KEY, "left")
            .join(ssr, "flight_number", "left").join(codes, DEST, "left"))


def batch_feature_table(inputs: Inputs) -> DataFrame:
    """Every flights row with all its columns, the delay, hour, the eight totals
    (0 when missing) and the twelve `batch` features, in one projection."""
    base = _attach_totals(inputs.flights, inputs.pnr_flights, inputs.bags,
                          inputs.pnr_remarks, inputs.airports)

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    pax, bags, transfers, ssr = zero("total_pax"), zero("total_bags"), zero("transfer_bags"), zero("total_ssr")
    delay = fx.delay_minutes()
    hour = fx.departure_hour()
    pressure = fx.ground_time_pressure(clip=True)
    load = ratio(pax, F.col("total_seats") + 1)
    peak = fx.is_peak_hour(hour)
    totals = {c: zero(c).alias(c) for c in [*PAX_COLS, *BAG_COLS, "total_ssr"]}
    flight_cols = [c for c in inputs.flights.columns]
    return base.select(
        *flight_cols, *totals.values(),
        delay.alias("delay_minutes"), hour.alias("hour"),
        pressure.alias("ground_time_pressure"),
        fx.insufficient_ground_time().alias("insufficient_ground_time"),
        load.alias("load_factor"),
        fx.family_complexity(zero("lap_child_count"), zero("is_child"), zero("is_stroller_user")).alias("family_complexity"),
        fx.per_passenger_batch(bags, pax).alias("bags_per_pax"),
        ratio(transfers, bags + 1).alias("transfer_bag_pct"),
        fx.per_passenger_batch(ssr, pax).alias("ssr_intensity"),
        F.coalesce(delay, F.lit(0.0)).alias("historical_delay"),
        peak.alias("is_peak_hour"),
        fx.aircraft_size_batch().alias("aircraft_size"),
        F.coalesce(F.col("abroad_batch"), F.lit(0)).cast("int").alias("is_international"),
        fx.high_stress(load, pressure, peak).alias("high_stress_flight"),
    )


def batch_features(inputs: Inputs) -> DataFrame:
    """The `batch` feature table: one row per flights row, totals and the 12 features."""
    return batch_feature_table(inputs).select(*BATCH_FEATURE_COLUMNS)


def _daily_formulas(df: DataFrame, keep: list[str] = ()) -> DataFrame:
    """The `daily` feature formulas over flights carrying raw totals and `historical_delay`."""
    pax_raw, bags_raw = F.col("total_pax"), F.col("total_bags")
    has_pax, has_bags = F.col("_has_pax").isNotNull(), F.col("_has_bags").isNotNull()
    pax = F.coalesce(pax_raw, F.lit(0))
    bags = F.coalesce(bags_raw, F.lit(0))
    transfers = F.coalesce(F.col("transfer_bags"), F.lit(0))
    ssr = F.coalesce(F.col("total_ssr"), F.lit(0))
    hour = fx.departure_hour()
    load = ratio(pax, F.col("total_seats"))
    pressure = fx.ground_time_pressure(clip=False)
    peak = fx.is_peak_hour(hour)
    out = df.select(
        *KEY, ORIGIN, DEST, SCHED_DEP, ACTUAL_DEP,
        pax.cast("long").alias("total_pax"), bags.cast("long").alias("total_bags"),
        ssr.cast("long").alias("total_ssr"),
        pressure.alias("ground_time_pressure"),
        fx.insufficient_ground_time().alias("insufficient_ground_time"),
        load.alias("load_factor"),
        fx.family_complexity(F.coalesce(F.col("lap_child_count"), F.lit(0)),
                             F.coalesce(F.col("is_child"), F.lit(0)),
                             F.coalesce(F.col("is_stroller_user"), F.lit(0))).alias("family_complexity"),
        F.when(has_pax, ratio(bags, pax_raw)).otherwise(bags.cast("double")).alias("bags_per_pax"),
        F.when(has_bags, ratio(transfers, bags_raw)).otherwise(F.lit(0.0)).alias("transfer_bag_pct"),
        F.when(has_pax, ratio(ssr, pax_raw)).otherwise(ssr.cast("double")).alias("ssr_intensity"),
        F.coalesce(F.col("avg_historical_delay"), F.lit(0.0)).alias("historical_delay"),
        peak.alias("is_peak_hour"),
        fx.aircraft_size_daily().alias("aircraft_size"),
        F.coalesce(F.col("abroad_daily"), F.lit(0)).cast("int").alias("is_international"),
        fx.high_stress(load, pressure, peak).alias("high_stress_flight"),
        *keep,
    )
    return out


def daily_features(inputs: Inputs, as_of) -> DataFrame:
    """The `daily` feature table for the flights of day `as_of` (usable before departure).

    Bookings and bags are filtered to that day before aggregating, and the filter
    reaches the Parquet scans; remarks carry no date and are read whole.
    """
    d = F.to_date(F.lit(str(as_of)))
    on_day = F.col(DAY) == d
    flights = inputs.flights.where(on_day)
    base = _attach_totals(flights, inputs.pnr_flights.where(on_day), inputs.bags.where(on_day),
                          inputs.pnr_remarks, inputs.airports)
    hist = trailing_route_delay(inputs.flights, as_of)
    base = base.join(hist, ROUTE, "left")
    return _daily_formulas(base)


def daily_features_all_days(inputs: Inputs, first_day=None, last_day=None,
                            keep: list[str] | None = None, days: DataFrame | None = None) -> DataFrame:
    """The `daily` feature table for every non-null day at once (optionally only days in
    [first_day, last_day], or only the days listed in the one-column table `days`), each
    day with its own 30-day lookback. Equal, row for row, to `daily_features` run day
    by day. `keep` names extra flight columns to carry."""
    in_range = F.col(DAY).isNotNull()
    if first_day is not None:
        in_range = in_range & (F.col(DAY) >= F.to_date(F.lit(str(first_day))))
    if last_day is not None:
        in_range = in_range & (F.col(DAY) <= F.to_date(F.lit(str(last_day))))

    def pick(df: DataFrame) -> DataFrame:
        df = df.where(in_range)
        return df if days is None else df.join(days.select(DAY), DAY, "left_semi")

    flights = pick(inputs.flights)
    base = _attach_totals(flights, pick(inputs.pnr_flights), pick(inputs.bags),
                          inputs.pnr_remarks, inputs.airports)
    past = inputs.flights
    if first_day is not None:
        past = past.where(F.col(DAY) >= F.date_sub(F.to_date(F.lit(str(first_day))), 30))
    if last_day is not None:
        past = past.where(F.col(DAY) <= F.to_date(F.lit(str(last_day))))
    base = base.join(trailing_route_delay_all_days(past), [*ROUTE, DAY], "left")
    return _daily_formulas(base, keep or [])


# Check SQL (DuckDB dialect) for the batch feature table, used by the tests as an
# independent statement of what `batch_features` returns.
BATCH_FEATURES_SQL = """
WITH pax AS (
  SELECT company_id, flight_number, scheduled_departure_date_local,
         SUM(total_pax) AS p, SUM(lap_child_count) AS lap,
         COUNT(*) FILTER (WHERE is_child = 'Y') AS ch,
         COUNT(*) FILTER (WHERE is_stroller_user = 'Y') AS st
  FROM pnr_flights
  WHERE company_id IS NOT NULL AND flight_number IS NOT NULL AND scheduled_departure_date_local IS NOT NULL
  GROUP BY 1, 2, 3),
bg AS (
  SELECT company_id, flight_number, scheduled_departure_date_local,
         COUNT(bag_tag_unique_number) AS b, COUNT(*) FILTER (WHERE bag_type = 'Transfer') AS t
  FROM bags
  WHERE company_id IS NOT NULL AND flight_number IS NOT NULL AND scheduled_departure_date_local IS NOT NULL
  GROUP BY 1, 2, 3),
ssr AS (SELECT flight_number, COUNT(special_service_request) AS s FROM pnr_remarks
        WHERE flight_number IS NOT NULL GROUP BY 1),
ap AS (SELECT airport_iata_code,
              MAX(CASE WHEN iso_country_code IS NULL OR iso_country_code <> 'US' THEN 1 ELSE 0 END) AS abroad
       FROM airports WHERE airport_iata_code IS NOT NULL GROUP BY 1),
j AS (
  SELECT f.*, COALESCE(pax.p, 0) AS total_pax, COALESCE(pax.lap, 0) AS lap,
         COALESCE(pax.ch, 0) AS ch, COALESCE(pax.st, 0) AS st,
         COALESCE(bg.b, 0) AS total_bags, COALESCE(bg.t, 0) AS transfer_bags,
         COALESCE(ssr.s, 0) AS total_ssr, COALESCE(ap.abroad, 0) AS abroad,
         CAST(date_diff('second', f.scheduled_departure_datetime_local, f.actual_departure_datetime_local) AS DOUBLE) / 60 AS delay_minutes,
         CAST(hour(f.scheduled_departure_datetime_local) AS INTEGER) AS hour
  FROM flights f
  LEFT JOIN pax USING (company_id, flight_number, scheduled_departure_date_local)
  LEFT JOIN bg USING (company_id, flight_number, scheduled_departure_date_local)
  LEFT JOIN ssr USING (flight_number)
  LEFT JOIN ap ON f.scheduled_arrival_station_code = ap.airport_iata_code),
k AS (
  SELECT *,
    CASE WHEN scheduled_ground_time_minutes > 0 THEN
           CASE WHEN minimum_turn_minutes IS NULL THEN NULL
                ELSE LEAST(GREATEST(CAST(minimum_turn_minutes AS DOUBLE) / scheduled_ground_time_minutes, 0.0), 2.0) END
         ELSE 2.0 END AS ground_time_pressure,
    CASE WHEN scheduled_ground_time_minutes < minimum_turn_minutes THEN 1 ELSE 0 END AS insufficient_ground_time,
    CASE WHEN total_seats + 1 = 0 THEN NULL ELSE CAST(total_pax AS DOUBLE) / (total_seats + 1) END AS load_factor,
    CAST(lap + 0.5 * ch + 0.7 * st AS DOUBLE) AS family_complexity,
    CAST(total_bags AS DOUBLE) / (total_pax + 1) AS bags_per_pax,
    CAST(transfer_bags AS DOUBLE) / (total_bags + 1) AS transfer_bag_pct,
    CAST(total_ssr AS DOUBLE) / (total_pax + 1) AS ssr_intensity,
    COALESCE(delay_minutes, 0.0) AS historical_delay,
    CASE WHEN hour BETWEEN 6 AND 9 OR hour BETWEEN 16 AND 20 THEN 1 ELSE 0 END AS is_peak_hour,
    CASE WHEN total_seats > 0 AND total_seats <= 50 THEN 1 WHEN total_seats > 50 AND total_seats <= 150 THEN 2
         WHEN total_seats > 150 AND total_seats <= 300 THEN 3 WHEN total_seats > 300 AND total_seats <= 1000 THEN 4
         ELSE 2 END AS aircraft_size,
    CAST(abroad AS INTEGER) AS is_international
  FROM j)
SELECT company_id, flight_number, scheduled_departure_date_local, scheduled_departure_station_code,
       scheduled_arrival_station_code, scheduled_departure_datetime_local, delay_minutes, hour,
       CAST(total_pax AS BIGINT) AS total_pax, CAST(total_bags AS BIGINT) AS total_bags,
       CAST(transfer_bags AS BIGINT) AS transfer_bags, CAST(total_ssr AS BIGINT) AS total_ssr,
       ground_time_pressure, insufficient_ground_time, load_factor, family_complexity, bags_per_pax,
       transfer_bag_pct, ssr_intensity, historical_delay, is_peak_hour, aircraft_size, is_international,
       CASE WHEN load_factor > 0.85 AND ground_time_pressure > 1 AND is_peak_hour = 1 THEN 1 ELSE 0 END
         AS high_stress_flight
FROM k
"""


# Check SQL (DuckDB dialect) for the daily feature table of every day: the trailing
# route delay is a range self-join of the flights instead of a running window.
DAILY_FEATURES_ALL_DAYS_SQL = """
WITH pax AS (
  SELECT company_id, flight_number, scheduled_departure_date_local,
         SUM(total_pax) AS p, COALESCE(SUM(lap_child_count), 0) AS lap,
         COUNT(*) FILTER (WHERE is_child = 'Y') AS ch,
         COUNT(*) FILTER (WHERE is_stroller_user = 'Y') AS st
  FROM pnr_flights
  WHERE company_id IS NOT NULL AND flight_number IS NOT NULL AND scheduled_departure_date_local IS NOT NULL
  GROUP BY 1, 2, 3),
bg AS (
  SELECT company_id, flight_number, scheduled_departure_date_local,
         COUNT(bag_tag_unique_number) AS b, COUNT(*) FILTER (WHERE bag_type = 'Transfer') AS t
  FROM bags
  WHERE company_id IS NOT NULL AND flight_number IS NOT NULL AND scheduled_departure_date_local IS NOT NULL
  GROUP BY 1, 2, 3),
ssr AS (SELECT flight_number, COUNT(special_service_request) AS s FROM pnr_remarks
        WHERE flight_number IS NOT NULL GROUP BY 1),
ap AS (SELECT airport_iata_code,
              MAX(CASE WHEN iso_country_code IS NOT NULL AND iso_country_code <> 'US' THEN 1 ELSE 0 END) AS abroad
       FROM airports WHERE airport_iata_code IS NOT NULL GROUP BY 1),
rd AS (SELECT DISTINCT company_id, flight_number, scheduled_departure_station_code AS o,
                       scheduled_arrival_station_code AS a, scheduled_departure_date_local AS d
       FROM flights
       WHERE company_id IS NOT NULL AND flight_number IS NOT NULL AND scheduled_departure_station_code IS NOT NULL
         AND scheduled_arrival_station_code IS NOT NULL AND scheduled_departure_date_local IS NOT NULL),
hist AS (
  SELECT rd.company_id, rd.flight_number, rd.o, rd.a, rd.d,
         AVG(CAST(date_diff('second', h.scheduled_departure_datetime_local, h.actual_departure_datetime_local) AS DOUBLE) / 60) AS hd
  FROM rd JOIN flights h
    ON h.company_id = rd.company_id AND h.flight_number = rd.flight_number
   AND h.scheduled_departure_station_code = rd.o AND h.scheduled_arrival_station_code = rd.a
   AND h.scheduled_departure_date_local BETWEEN rd.d - INTERVAL 30 DAY AND rd.d - INTERVAL 1 DAY
   AND h.actual_departure_datetime_local IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5),
j AS (
  SELECT f.*, pax.p AS pax_raw, COALESCE(pax.p, 0) AS total_pax, COALESCE(pax.lap, 0) AS lap,
         COALESCE(pax.ch, 0) AS ch, COALESCE(pax.st, 0) AS st, bg.b AS bags_raw,
         COALESCE(bg.b, 0) AS total_bags, COALESCE(bg.t, 0) AS transfer_bags,
         COALESCE(ssr.s, 0) AS total_ssr, COALESCE(ap.abroad, 0) AS abroad, COALESCE(hist.hd, 0.0) AS historical_delay,
         pax.company_id IS NOT NULL AS has_pax, bg.company_id IS NOT NULL AS has_bags,
         CAST(hour(f.scheduled_departure_datetime_local) AS INTEGER) AS hour
  FROM flights f
  LEFT JOIN pax USING (company_id, flight_number, scheduled_departure_date_local)
  LEFT JOIN bg USING (company_id, flight_number, scheduled_departure_date_local)
  LEFT JOIN ssr USING (flight_number)
  LEFT JOIN ap ON f.scheduled_arrival_station_code = ap.airport_iata_code
  LEFT JOIN hist ON hist.company_id = f.company_id AND hist.flight_number = f.flight_number
    AND hist.o = f.scheduled_departure_station_code AND hist.a = f.scheduled_arrival_station_code
    AND hist.d = f.scheduled_departure_date_local
  WHERE f.scheduled_departure_date_local IS NOT NULL),
k AS (
  SELECT *,
    CASE WHEN scheduled_ground_time_minutes > 0 THEN CAST(minimum_turn_minutes AS DOUBLE) / scheduled_ground_time_minutes
         ELSE 2.0 END AS ground_time_pressure,
    CASE WHEN scheduled_ground_time_minutes < minimum_turn_minutes THEN 1 ELSE 0 END AS insufficient_ground_time,
    CASE WHEN total_seats = 0 THEN NULL ELSE CAST(total_pax AS DOUBLE) / total_seats END AS load_factor,
    CAST(lap + 0.5 * ch + 0.7 * st AS DOUBLE) AS family_complexity,
    CASE WHEN NOT has_pax THEN CAST(total_bags AS DOUBLE) WHEN pax_raw = 0 THEN NULL
         ELSE CAST(total_bags AS DOUBLE) / pax_raw END AS bags_per_pax,
    CASE WHEN NOT has_bags THEN 0.0 WHEN bags_raw = 0 THEN NULL
         ELSE CAST(transfer_bags AS DOUBLE) / bags_raw END AS transfer_bag_pct,
    CASE WHEN NOT has_pax THEN CAST(total_ssr AS DOUBLE) WHEN pax_raw = 0 THEN NULL
         ELSE CAST(total_ssr AS DOUBLE) / pax_raw END AS ssr_intensity,
    CASE WHEN hour BETWEEN 6 AND 9 OR hour BETWEEN 16 AND 20 THEN 1 ELSE 0 END AS is_peak_hour,
    CASE WHEN total_seats <= 50 THEN 1 WHEN total_seats <= 150 THEN 2 WHEN total_seats <= 300 THEN 3 ELSE 4 END
      AS aircraft_size,
    CAST(abroad AS INTEGER) AS is_international
  FROM j)
SELECT company_id, flight_number, scheduled_departure_date_local, scheduled_departure_station_code,
       scheduled_arrival_station_code, scheduled_departure_datetime_local, actual_departure_datetime_local,
       CAST(total_pax AS BIGINT) AS total_pax, CAST(total_bags AS BIGINT) AS total_bags,
       CAST(total_ssr AS BIGINT) AS total_ssr, ground_time_pressure, insufficient_ground_time, load_factor,
       family_complexity, bags_per_pax, transfer_bag_pct, ssr_intensity, historical_delay, is_peak_hour,
       aircraft_size, is_international,
       CASE WHEN load_factor > 0.85 AND ground_time_pressure > 1 AND is_peak_hour = 1 THEN 1 ELSE 0 END
         AS high_stress_flight
FROM k
"""


def _over_batch_features(select: str) -> str:
    return f"WITH bf AS ({BATCH_FEATURES_SQL}) {select}"


# Check SQL for the single-feature queries, each a projection of the batch features.
LOAD_FACTOR_SQL = _over_batch_features(
    "SELECT company_id, flight_number, scheduled_departure_date_local, total_pax, load_factor FROM bf")
FAMILY_COMPLEXITY_SQL = _over_batch_features(
    "SELECT company_id, flight_number, scheduled_departure_date_local, family_complexity FROM bf")
BAGGAGE_RATIOS_SQL = _over_batch_features(
    "SELECT company_id, flight_number, scheduled_departure_date_local, total_bags, transfer_bags, "
    "bags_per_pax, transfer_bag_pct FROM bf")
SSR_INTENSITY_SQL = _over_batch_features(
    "SELECT company_id, flight_number, scheduled_departure_date_local, total_ssr, ssr_intensity FROM bf")
HIGH_STRESS_FLAG_SQL = _over_batch_features(
    "SELECT company_id, flight_number, scheduled_departure_date_local, high_stress_flight FROM bf")
DEPARTURE_DELAY_SQL = _over_batch_features(
    "SELECT company_id, flight_number, scheduled_departure_date_local, delay_minutes, historical_delay FROM bf")
PEAK_HOUR_FLAG_SQL = _over_batch_features(
    "SELECT company_id, flight_number, scheduled_departure_date_local, hour, is_peak_hour FROM bf")
AIRCRAFT_SIZE_CLASS_SQL = _over_batch_features(
    "SELECT company_id, flight_number, scheduled_departure_date_local, aircraft_size FROM bf")

GROUND_TIME_FEATURES_SQL = """
SELECT company_id, flight_number, scheduled_departure_date_local,
  CASE WHEN scheduled_ground_time_minutes > 0 THEN
         CASE WHEN minimum_turn_minutes IS NULL THEN NULL
              ELSE LEAST(GREATEST(CAST(minimum_turn_minutes AS DOUBLE) / scheduled_ground_time_minutes, 0.0), 2.0) END
       ELSE 2.0 END AS ground_time_pressure,
  CASE WHEN scheduled_ground_time_minutes < minimum_turn_minutes THEN 1 ELSE 0 END AS insufficient_ground_time,
  scheduled_ground_time_minutes - minimum_turn_minutes AS ground_time_buffer
FROM flights
"""

FLIGHT_KEY_SQL = """
SELECT company_id, flight_number, scheduled_departure_date_local,
       company_id || '_' || CAST(flight_number AS VARCHAR) || '_' || strftime(scheduled_departure_date_local, '%Y-%m-%d')
         AS flight_key
FROM flights
"""
