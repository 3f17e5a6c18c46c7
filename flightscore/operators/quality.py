"""Data-quality checks on the inputs: repeated keys, orphans, airport conflicts and
unmatched codes, plus approximate one-pass summaries for very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightscore.functions import features as fx
from flightscore.functions.features import DAY, DEST, KEY


def flight_key_duplicates(flights: DataFrame) -> DataFrame:
    """Keys with more than one row, and how many different whole rows they hold.

    Two aggregations: whole rows first (nulls compare equal in grouping), then keys,
    so no group ever materializes its rows."""
    per_row = flights.groupBy(*flights.columns).agg(F.count(F.lit(1)).alias("_c"))
    return (per_row.groupBy(*KEY).agg(F.sum("_c").cast("long").alias("row_count"),
                                      F.count(F.lit(1)).cast("long").alias("distinct_rows"))
            .where(F.col("row_count") > 1))


def orphan_child_rows(flights: DataFrame, pnr: DataFrame, bags: DataFrame, remarks: DataFrame) -> DataFrame:
    """Child rows pointing at no flight (a null key part never matches).

    Child rows are counted per key before the join, so each table is read once and a flight
    with very many rows is one row in the join."""
    def count(df, name):
        on = df.columns
        known = flights.select(*on).distinct().withColumn("_known", F.lit(True))
        rows = df.groupBy(*on).agg(F.count(F.lit(1)).alias("_c")).join(known, on, "left")
        return rows.agg(F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_c"))), F.lit(0)).alias("orphan_rows"),
                        F.coalesce(F.sum("_c"), F.lit(0)).alias("total_rows")).select(
            F.lit(name).alias("table_name"), "orphan_rows", "total_rows")

    return (count(pnr.select(*KEY), "pnr_flights").unionByName(count(bags.select(*KEY), "bags"))
            .unionByName(count(remarks.select("flight_number"), "pnr_remarks")))


def airport_code_conflicts(airports: DataFrame) -> DataFrame:
    return (airports.groupBy("airport_iata_code").agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.count_distinct("iso_country_code").cast("long").alias("country_count"),
        F.max(F.col("iso_country_code").isNull()).alias("has_null_country"))
        .where(F.col("row_count") > 1))


def _clean(c):
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def unknown_destinations(flights: DataFrame, airports: DataFrame) -> DataFrame:
    codes = airports.select(F.col("airport_iata_code").alias(DEST)).where(F.col(DEST).isNotNull()).distinct()
    cleaned = (airports.select(_clean(F.col("airport_iata_code")).alias("_clean")).where(F.col("_clean").isNotNull())
               .distinct().withColumn("_hit", F.lit(True)))
    dests = (flights.where(F.col(DEST).isNotNull()).groupBy(DEST)
             .agg(F.count(F.lit(1)).cast("long").alias("flight_count")))
    unknown = dests.join(codes, DEST, "left_anti").withColumn("_clean", _clean(F.col(DEST)))
    return (unknown.join(cleaned, "_clean", "left")
            .select(F.col(DEST).alias("destination"), "flight_count",
                    F.coalesce(F.col("_hit"), F.lit(False)).alias("matches_after_cleanup")))


# ---------------------------------------------------------------- approximate summaries


APPROX_THRESHOLDS = [("bags_per_pax", 0.75), ("ssr_intensity", 0.75), ("load_factor", 0.80),
                     ("historical_delay", 0.80)]


def approx_feature_quantiles(features: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate global thresholds from one aggregation pass of quantile sketches."""
    a = features.agg(*[F.percentile_approx(f, q, accuracy).alias(f"v{i}") for i, (f, q) in enumerate(APPROX_THRESHOLDS)],
                     *[F.count(f).alias(f"n{i}") for i, (f, _) in enumerate(APPROX_THRESHOLDS)])
    return a.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(q).alias("quantile"), F.col(f"v{i}").cast("double").alias("value"),
                 F.col(f"n{i}").cast("long").alias("n_values"))
        for i, (f, q) in enumerate(APPROX_THRESHOLDS)])))


def approx_distinct_bookings(pnr: DataFrame) -> DataFrame:
    """Per flight: booking rows and distinct locators.

    A flight has too few bookings for a sketch to save anything. They are counted exactly, by
    flight and locator first, so repeated rows shrink before the shuffle."""
    keyed = pnr.where(F.col("company_id").isNotNull() & F.col("flight_number").isNotNull() & F.col(DAY).isNotNull())
    per_locator = keyed.groupBy(*KEY, "record_locator").agg(F.count(F.lit(1)).alias("_c"))
    return per_locator.groupBy(*KEY).agg(F.sum("_c").alias("booking_rows"),
                                         F.count("record_locator").alias("distinct_locators_estimate"))


def approx_daily_delay_quantiles(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    d = flights.select(DAY, fx.delay_minutes().alias("d")).where(F.col(DAY).isNotNull() & F.col("d").isNotNull())
    return d.groupBy(DAY).agg(F.count(F.lit(1)).cast("long").alias("n_delays"),
                              F.percentile_approx("d", [0.5, 0.9], accuracy).alias("_q")).select(
        DAY, "n_delays", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def heavy_bag_flights(bags: DataFrame, support: float = 0.001) -> DataFrame:
    """Flights holding at least `support` of all bag rows, with their row counts.

    One scan: per-key counts combine map-side (a hot flight becomes one partial row per
    task), and the grand total comes from summing those same partial counts, so the
    bag table is read once. The counts are exact, which satisfies any looser bound.
    """
    per_key = bags.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_c"))
    total = per_key.agg(F.sum("_c").alias("_n"))
    # The test for whole keys rests on the count too. On its own it would move into one of the
    # two reads of `per_key`, and they could no longer share a scan.
    whole = F.col("company_id").isNotNull() & F.col("flight_number").isNotNull() & F.col(DAY).isNotNull()
    return (per_key.crossJoin(F.broadcast(total)).where(F.when(whole, F.col("_c")) >= F.col("_n") * support)
            .select(*KEY, F.col("_c").cast("long").alias("bag_rows_estimate")))


# Check SQL (DuckDB dialect) for the data-quality checks.
FLIGHT_KEY_DUPLICATES_SQL = """
SELECT company_id, flight_number, scheduled_departure_date_local,
       CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(DISTINCT (company_id, flight_number, scheduled_departure_date_local,
         scheduled_departure_station_code, scheduled_arrival_station_code, scheduled_departure_datetime_local,
         scheduled_arrival_datetime_local, actual_departure_datetime_local, actual_arrival_datetime_local,
         total_seats, fleet_type, carrier, scheduled_ground_time_minutes, minimum_turn_minutes)) AS BIGINT)
         AS distinct_rows
FROM flights GROUP BY 1, 2, 3 HAVING COUNT(*) > 1
"""

ORPHAN_CHILD_ROWS_SQL = """
SELECT 'pnr_flights' AS table_name,
       CAST(COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM flights f WHERE f.company_id = p.company_id
         AND f.flight_number = p.flight_number
         AND f.scheduled_departure_date_local = p.scheduled_departure_date_local)) AS BIGINT) AS orphan_rows,
       CAST(COUNT(*) AS BIGINT) AS total_rows FROM pnr_flights p
UNION ALL
SELECT 'bags', CAST(COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM flights f WHERE f.company_id = b.company_id
         AND f.flight_number = b.flight_number
         AND f.scheduled_departure_date_local = b.scheduled_departure_date_local)) AS BIGINT),
       CAST(COUNT(*) AS BIGINT) FROM bags b
UNION ALL
SELECT 'pnr_remarks', CAST(COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM flights f
         WHERE f.flight_number = r.flight_number)) AS BIGINT), CAST(COUNT(*) AS BIGINT) FROM pnr_remarks r
"""

AIRPORT_CODE_CONFLICTS_SQL = """
SELECT airport_iata_code, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(DISTINCT iso_country_code) AS BIGINT) AS country_count,
       bool_or(iso_country_code IS NULL) AS has_null_country
FROM airports GROUP BY 1 HAVING COUNT(*) > 1
"""

UNKNOWN_DESTINATIONS_SQL = """
SELECT scheduled_arrival_station_code AS destination, CAST(COUNT(*) AS BIGINT) AS flight_count,
       upper(trim(scheduled_arrival_station_code)) IN (SELECT upper(trim(airport_iata_code)) FROM airports
                                                      WHERE airport_iata_code IS NOT NULL) AS matches_after_cleanup
FROM flights
WHERE scheduled_arrival_station_code IS NOT NULL
  AND scheduled_arrival_station_code NOT IN (SELECT airport_iata_code FROM airports WHERE airport_iata_code IS NOT NULL)
GROUP BY 1
"""


def column_report(table: DataFrame, name: str) -> DataFrame:
    """One row per column of `table`: its type, the rows, the non-null values and how many of them differ.

    All columns are counted in one pass: equal values of a column shrink to one row before
    they are shuffled. An empty table has its columns with zeros.
    """
    types = {f.name: f.dataType.simpleString() for f in table.schema}
    cells = table.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), F.lit(1).alias("n"))
                                            for c in types])))
    none = table.sparkSession.createDataFrame([(c, None, 0) for c in types], "column_name string, value string, n int")
    values = cells.unionByName(none).groupBy("column_name", "value").agg(F.sum("n").alias("n"))
    return values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled_values"),
        F.count("value").alias("distinct_values")).select(
        F.lit(name).alias("table_name"), "column_name", F.element_at(F.create_map(*[F.lit(x) for kv in types.items() for x in kv]), F.col("column_name"))
        .alias("data_type"), "row_count", "filled_values", "distinct_values")
