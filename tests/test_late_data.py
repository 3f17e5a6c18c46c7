"""Stores and streams whose inputs grow between runs end up equal to one fresh run."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from flightscore.functions.features import ACTUAL_DEP, DAY, FEATURES, KEY
from flightscore.plans import jobs, runs
from flightscore.sources.tables import read_table, table_path
from flightscore.streaming import status

TABLES = ["flights", "pnr_flights", "pnr_remarks", "bags", "airports", "flight_updates", "flights_raw"]


@pytest.fixture(scope="module")
def small() -> str:
    return os.path.join(data_root(), "sf0.001")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def folder() -> str:
    return tempfile.mkdtemp(prefix="flightscore-test-")


def copy_tables(spark, source, **changed):
    """A folder with the tables of `source`, some of them changed by a function."""
    target = folder()
    for name in TABLES:
        rows_in = spark.read.parquet(table_path(source, name))
        changed.get(name, lambda df: df)(rows_in).write.parquet(table_path(target, name))
    return target


def add_rows(spark, source, target, name, condition):
    spark.read.parquet(table_path(source, name)).where(condition).write.mode("append").parquet(table_path(target, name))


def test_earlier_days_refresh_the_scores_of_later_ones(spark, small):
    late = copy_tables(spark, small, flights=lambda df: df.where(f"{DAY} >= '2025-01-01'"))
    out = folder()
    runs.incremental_daily_scoring(spark, late, out)
    full = runs.incremental_daily_scoring(spark, small, out)
    assert rows(full) == rows(jobs.daily_scores(spark, small).select(*full.columns))


def test_corrected_rows_refresh_their_days(spark, small):
    """Corrections leave the number of rows as it was."""
    out = folder()
    runs.incremental_daily_scoring(spark, small, out)
    for change in [{"pnr_flights": lambda df: df.withColumn("total_pax", F.col("total_pax") + F.col("flight_number") % 3)},
                   {"bags": lambda df: df.withColumn("bag_type", F.when(F.col("flight_number") % 2 == 0, "Transfer").otherwise("Origin"))},
                   {"airports": lambda df: df.withColumn("iso_country_code", F.lit("US"))}]:
        corrected = copy_tables(spark, small, **change)
        again = runs.incremental_daily_scoring(spark, corrected, out)
        assert rows(again) == rows(jobs.daily_scores(spark, corrected).select(*again.columns))


def test_mornings_on_a_growing_table_equal_a_fresh_run(spark, small):
    """Each morning, flights are known up to the next day, and only earlier days have departed."""
    def at(day):
        departed = F.when(F.col(DAY) < day, F.col(ACTUAL_DEP))
        known = F.col(DAY) <= F.date_add(F.lit(day).cast("date"), 1)
        return copy_tables(spark, small, flights=lambda df: df.where(known).withColumn(ACTUAL_DEP, departed))

    out = folder()
    runs.morning_report_run(spark, at("2025-01-26"), "2025-01-26", out)
    second = at("2025-01-28")
    runs.morning_report_run(spark, second, "2025-01-28", out)
    for name, report in [("weekly_trend", jobs.weekly_trend), ("route_patterns", jobs.route_patterns)]:
        published = spark.read.parquet(os.path.join(out, "reports", "2025-01-28", name))
        assert rows(published) == rows(report(spark, second, "2025-01-28"))


def test_days_streamed_in_parts_are_published_when_complete(spark, small):
    parts = copy_tables(spark, small, bags=lambda df: df.where("bag_tag_unique_number < '5'"))
    out = folder()
    assert runs.streaming_daily_scores(spark, parts, out, complete_through="2000-01-01").isEmpty()
    add_rows(spark, small, parts, "bags", "bag_tag_unique_number >= '5' OR bag_tag_unique_number IS NULL")
    streamed = runs.streaming_daily_scores(spark, parts, out, complete_through="2100-01-01")
    want = jobs.batch_scores(spark, small).where(F.col(DAY).isNotNull()).select(*streamed.columns)
    assert rows(streamed) == rows(want)


def test_status_merge_takes_in_new_flights_and_messages(spark, small):
    parts = copy_tables(spark, small, flights=lambda df: df.where("flight_number % 3 > 0"),
                        flight_updates=lambda df: df.where("update_id % 2 = 0"))
    out = folder()
    status.flight_status_upsert(spark, parts, out)
    add_rows(spark, small, parts, "flights", "NOT coalesce(flight_number % 3 > 0, false)")
    add_rows(spark, small, parts, "flight_updates", "update_id % 2 = 1")
    merged = status.flight_status_upsert(spark, parts, out)
    flights, updates = read_table(spark, small, "flights"), read_table(spark, small, "flight_updates")
    assert rows(merged) == rows(status.apply_status(flights, status.times_aggregate(updates)))
    unknown = spark.read.parquet(os.path.join(out, "unknown_flight_messages"))
    assert rows(unknown.select("update_id")) == rows(updates.join(flights, KEY, "left_anti").select("update_id"))


def test_reading_raw_files_again_replaces_their_lines(spark, small):
    out = folder()
    typed = runs.raw_flights_ingest(spark, small, out)
    runs.raw_flights_ingest(spark, small, out)
    assert spark.read.parquet(os.path.join(out, "flights")).count() == typed.count()


@pytest.mark.parametrize("run", [runs.daily_feature_run, runs.daily_scoring_run, runs.incremental_daily_scoring,
                                 runs.morning_report_run, runs.streaming_daily_scores, runs.flight_status_upsert])
def test_no_flights_give_an_empty_table_with_the_usual_columns(spark, small, run):
    empty = copy_tables(spark, small, flights=lambda df: df.limit(0))
    result = run(spark, empty)
    assert set(KEY) < set(result.columns)
    assert result.isEmpty()


def test_daily_drivers_add_up_to_the_difficult_flights(spark, small):
    counts = dict(runs.daily_driver_counts(spark, small).collect())
    daily = jobs.daily_scores(spark, small)
    assert sum(counts.values()) == daily.where("difficulty_class = 'Difficult'").count()
    assert set(counts) <= set(FEATURES)


def test_route_history_counts_days_with_a_departure(spark):
    schema = "company_id string, flight_number long, scheduled_departure_station_code string, " \
             f"scheduled_arrival_station_code string, {DAY} string, {ACTUAL_DEP} string"
    made_up = [("XA", 1, "HUB", "AAA", "2025-01-01", "x"), ("XA", 1, "HUB", "AAA", "2025-01-01", "x"),
               ("XA", 1, "HUB", "AAA", "2025-01-02", None), ("XA", 1, "HUB", "AAA", "2025-01-31", "x"),
               ("XA", 1, "HUB", "AAA", "2025-02-01", None), ("XA", 2, "HUB", None, "2025-01-01", "x"),
               ("XA", 2, "HUB", None, "2025-01-02", "x")]
    flights = spark.createDataFrame(made_up, schema).withColumn(DAY, F.to_date(DAY))
    found = jobs.totals.route_history_coverage(flights)
    assert rows(found.select("flight_number", F.col(DAY).cast("string"), "days_with_departure")) == [
        (1, "2025-01-01", 0), (1, "2025-01-02", 1), (1, "2025-01-31", 1), (1, "2025-02-01", 1),
        (2, "2025-01-01", 0), (2, "2025-01-02", 0)]
