"""Scheduled runs that write their results: exports, day-partitioned stores and the
morning operational run.

Every run takes `(spark, tables_dir)` and an optional `out_dir`. Without one it writes
to a fresh folder under the session's checkpoint folder (a shared location on a
cluster). Each returns what it stored, read back from storage.
"""

from __future__ import annotations

import os
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightscore.functions.features import DAY, FEATURES, KEY
from flightscore.operators import features as feat
from flightscore.operators import assistance, forecast, models, planning, reports, scoring
from flightscore.operators.quality import column_report
from flightscore.operators.versions import InputFiles, current, day_versions, outdated, record
from flightscore.plans import jobs
from flightscore.sources.exports import (
    read_csv_export, read_day_partitions, write_csv_export, write_day_partitions,
)
from flightscore.sources.storage import materialize, work_dir
from flightscore.sources import raw
from flightscore.sources.tables import SCORING_INPUTS, Inputs, load_inputs, read_csv_table, read_table, table_path
from flightscore.streaming import bags as bags_stream
from flightscore.streaming import daily as daily_stream
from flightscore.streaming import silence, status

SCORE_EXPORT_COLUMNS = [*KEY, "scheduled_departure_station_code", "scheduled_arrival_station_code",
                        "scheduled_departure_datetime_local", *FEATURES, "difficulty_score", "daily_rank",
                        "daily_percentile", "difficulty_class", "primary_driver"]

DETAIL_EXPORT_COLUMNS = [
    *KEY, "scheduled_departure_station_code", "scheduled_arrival_station_code",
    "scheduled_departure_datetime_local", "scheduled_arrival_datetime_local", "actual_departure_datetime_local",
    "actual_arrival_datetime_local", "delay_minutes", "total_seats", "fleet_type", "carrier",
    "scheduled_ground_time_minutes", "minimum_turn_minutes", "hour", *FEATURES,
    "total_pax", "lap_child_count", "is_child", "basic_economy_ind", "is_stroller_user", "total_bags",
    "transfer_bags", "total_ssr", "difficulty_score", "daily_rank", "daily_percentile", "difficulty_class",
    "primary_driver", "data_completeness"]

def export_order() -> list:
    """Day, then daily rank, then key; rows without a day or rank last."""
    return [F.asc_nulls_last(c) for c in [DAY, "daily_rank", "company_id", "flight_number"]]

DAILY_SCORED_COLUMNS = [*feat.DAILY_FEATURE_COLUMNS, *scoring.RESULT_COLUMNS]
DAILY_FEATURES = """
    company_id string, flight_number long, scheduled_departure_date_local date,
    scheduled_departure_station_code string, scheduled_arrival_station_code string,
    scheduled_departure_datetime_local timestamp_ntz, actual_departure_datetime_local timestamp_ntz,
    total_pax long, total_bags long, total_ssr long, ground_time_pressure double, insufficient_ground_time int,
    load_factor double, family_complexity double, bags_per_pax double, transfer_bag_pct double,
    ssr_intensity double, historical_delay double, is_peak_hour int, aircraft_size int, is_international int,
    high_stress_flight int"""
DAILY_SCORED = f"""{DAILY_FEATURES},
    difficulty_score double, daily_rank int, daily_percentile double, difficulty_class string"""
INCREMENTAL_COLUMNS = [*KEY, *scoring.RESULT_COLUMNS]


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or work_dir(spark, name)


def _export_batch(spark: SparkSession, tables_dir: str, out: str,
                  scored: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    scored = scored if scored is not None else materialize(jobs.scored_table(load_inputs(spark, tables_dir)))
    scores, detail = scored.select(*SCORE_EXPORT_COLUMNS), scored.select(*DETAIL_EXPORT_COLUMNS)
    write_csv_export(scores, os.path.join(out, "scores"), export_order())
    write_csv_export(detail, os.path.join(out, "detail"), export_order())
    return (read_csv_export(spark, os.path.join(out, "scores"), scores.schema),
            read_csv_export(spark, os.path.join(out, "detail"), detail.schema))


def batch_scoring_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      scored: DataFrame | None = None) -> DataFrame:
    """Score every flight with the batch profile and write the 23-column score export
    and the 42-column detail export (both replaced on a rerun); returns the score export.
    A stored `scored` table of the same inputs is exported as it is."""
    return _export_batch(spark, tables_dir, _out(spark, out_dir, "batch-scoring"), scored)[0]


def scored_detail_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """As `batch_scoring_run`, returning the 42-column detail export read back."""
    return _export_batch(spark, tables_dir, _out(spark, out_dir, "batch-scoring"))[1]


def _stored_scores(spark: SparkSession, out: str) -> DataFrame:
    stored = read_day_partitions(spark, os.path.join(out, "scored"), DAILY_SCORED)
    return current(spark, stored, os.path.join(out, "versions"))


def _stored_features(spark: SparkSession, out: str) -> DataFrame:
    return read_day_partitions(spark, os.path.join(out, "features"), DAILY_FEATURES)


def _write_features(inputs: Inputs, out: str, days: DataFrame | None = None) -> None:
    write_day_partitions(feat.daily_features_all_days(inputs, days=days), os.path.join(out, "features"))


def _score_stored(spark: SparkSession, out: str, days: DataFrame | None = None) -> None:
    stored = _stored_features(spark, out)
    if days is not None:
        stored = stored.join(days, DAY, "left_semi")
    scored = scoring.rank_daily(materialize(scoring.with_row_id(stored))).select(*DAILY_SCORED_COLUMNS)
    write_day_partitions(scored, os.path.join(out, "scored"))


def daily_feature_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the daily-profile features of every day and store them partitioned by day."""
    out = _out(spark, out_dir, "daily")
    _write_features(load_inputs(spark, tables_dir), out)
    return _stored_features(spark, out)


def daily_scoring_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the stored daily features day by day and store the scores by day."""
    out = _out(spark, out_dir, "daily")
    if _stored_features(spark, out).isEmpty():
        _write_features(load_inputs(spark, tables_dir), out)
    _score_stored(spark, out)
    return _stored_scores(spark, out)


def _refresh_scores(spark: SparkSession, inputs: Inputs, paths: list[str], out: str, last_day=None) -> None:
    """Score the days up to `last_day` whose stored scores are absent or out of date.

    The rows of `inputs` are read only if a file under `paths`, where they lie, has changed
    since the last run that finished.
    """
    files = InputFiles(spark, paths, f"scores up to {last_day}", os.path.join(out, "scored_files"))
    if files.unchanged():
        return
    store = os.path.join(out, "versions")
    todo = outdated(spark, day_versions(inputs, lookback=30), store, last_day)
    present = todo.where("version IS NOT NULL")
    if not present.isEmpty():
        _write_features(inputs, out, present)
        _score_stored(spark, out, present)
    record(todo, store)
    files.note()


def _refresh_from(spark: SparkSession, tables_dir: str, out: str, last_day=None) -> None:
    _refresh_scores(spark, load_inputs(spark, tables_dir), [table_path(tables_dir, n) for n in SCORING_INPUTS], out, last_day)


def incremental_daily_scoring(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              last_day=None) -> DataFrame:
    """Score only the days (up to `last_day`, if given) that the stored scored table lacks.

    A stored day counts as lacking once its own inputs, or the departures of the 30 days
    before it, have changed, and days that the inputs no longer have are left out. So the order in which days arrive does not matter. Each day's
    partition is swapped in whole at commit, so a stopped run leaves every day either
    complete or absent, and the next run picks up the rest.
    """
    out = _out(spark, out_dir, "daily")
    _refresh_from(spark, tables_dir, out, last_day)
    return _stored_scores(spark, out).select(*INCREMENTAL_COLUMNS)


def status_rescoring_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the status feed into the stored flight table, then score again every day whose
    flights or whose 30 days of history changed with it.

    The result is the daily scores of all days over the merged flights. A run without new
    messages or other new inputs writes nothing.
    """
    out = _out(spark, out_dir, "rescoring")
    merged = os.path.join(out, "status")
    inputs = replace(load_inputs(spark, tables_dir), flights=status.flight_status_upsert(spark, tables_dir, merged))
    paths = [os.path.join(merged, "flights"), os.path.join(merged, "merged_days"), *[table_path(tables_dir, n) for n in SCORING_INPUTS[1:]]]
    _refresh_scores(spark, inputs, paths, out)
    return _stored_scores(spark, out)


def morning_report_run(spark: SparkSession, tables_dir: str, as_of: str = jobs.DEFAULT_AS_OF,
                       out_dir: str | None = None) -> DataFrame:
    """The morning run for `as_of`: bring the stored scores of all days up to the next one
    up to date, then publish the five reports from them. Days that were stored before they
    departed are scored again. Rerunning the same date leaves the store as after one run."""
    out = _out(spark, out_dir, "daily")
    tomorrow = jobs._as_of_plus(as_of, 1)
    _refresh_from(spark, tables_dir, out, tomorrow)
    stored = _stored_scores(spark, out)
    up_to = stored.where(F.col(DAY) <= F.to_date(F.lit(tomorrow)))
    published = {
        "top_alerts": reports.top_alerts(up_to, as_of),
        "ops_dashboard": reports.ops_dashboard(up_to, as_of),
        "weekly_trend": reports.weekly_trend(up_to, as_of),
        "route_patterns": reports.route_patterns(up_to, as_of),
        "next_day_risks": reports.next_day_risks(up_to, as_of),
    }
    for name, df in published.items():
        df.write.mode("overwrite").parquet(os.path.join(out, "reports", as_of, name))
    return stored.where(F.col(DAY).between(F.to_date(F.lit(as_of)), F.to_date(F.lit(tomorrow))))


def daily_driver_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the main driver of every departure under the daily profile, by day, and count
    the Difficult departures per driver."""
    store = os.path.join(_out(spark, out_dir, "daily-drivers"), "drivers")
    table = materialize(scoring.with_row_id(feat.daily_features_all_days(load_inputs(spark, tables_dir))))
    drivers = scoring.rank_daily(table).select(*KEY, "difficulty_class", "primary_driver")
    write_day_partitions(drivers, store)
    return (read_day_partitions(spark, store, drivers.schema).where(F.col("difficulty_class") == "Difficult")
            .groupBy("primary_driver").agg(F.count(F.lit(1)).alias("difficult_flights")))


def write_predictions(spark: SparkSession, predictions: DataFrame, out: str) -> DataFrame:
    """Write the predictions export under `out`, by day and flight, and read it back."""
    path = os.path.join(out, "predictions")
    write_csv_export(predictions, path, [F.col(DAY), F.col("flight_number")])
    return read_csv_export(spark, path, predictions.schema)


def delay_risk_forecast(spark: SparkSession, tables_dir: str, as_of: str = jobs.DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """The probability of a late departure for every flight from `as_of` on, from the stored daily features."""
    return forecast.delay_risk(daily_feature_run(spark, tables_dir, out_dir), as_of)


def daily_score_backtest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How well the stored daily scores foresaw each day's delays."""
    return forecast.score_backtest(daily_scoring_run(spark, tables_dir, out_dir))


def support_team_plan(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Support teams for the Difficult departures of the stored daily scores."""
    return planning.support_team_plan(daily_scoring_run(spark, tables_dir, out_dir))


def ground_time_fixes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How the stored daily score of each tight turn would change with its minimum turn time."""
    return planning.ground_time_fixes(daily_scoring_run(spark, tables_dir, out_dir))


def assistance_by_departure(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Special service requests per departure; those of no departure are written to `unassigned_requests`."""
    remarks, bookings = read_table(spark, tables_dir, "pnr_remarks"), read_table(spark, tables_dir, "pnr_flights")
    assistance.unassigned_requests(remarks, bookings).write.mode("overwrite").parquet(
        os.path.join(_out(spark, out_dir, "assistance"), "unassigned_requests"))
    return assistance.assistance_by_departure(remarks, bookings)


def holdout_predictions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit both classifiers, export their predictions for the test week and return the export."""
    holdout = models.Holdout(jobs._scored(spark, tables_dir))
    return write_predictions(spark, models.holdout_predictions(holdout), _out(spark, out_dir, "predictions"))


# ---------------------------------------------------------------- text exports


def csv_import_run(spark: SparkSession, exports_dir: str, out_dir: str | None = None) -> DataFrame:
    """Import the five scoring inputs from CSV exports (`<table>.csv`, a file or folder each).

    The typed tables replace those of an earlier import as a whole. An export that lacks a
    column or has an unreadable departure day fails the run before any stored table is
    touched. Returns what arrived in every column: its type, the table's rows, the values
    that are not null and how many of them differ.
    """
    out = _out(spark, out_dir, "csv-import")
    typed = {n: materialize(read_csv_table(spark, os.path.join(exports_dir, f"{n}.csv"), n)) for n in SCORING_INPUTS}
    for name, table in typed.items():
        table.write.mode("overwrite").parquet(table_path(out, name))
    return reduce(DataFrame.unionByName, [column_report(read_table(spark, out, n), n) for n in SCORING_INPUTS])


def raw_flights_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type the text flight exports, add the usable lines to a flight store and write the
    unusable ones to a quarantine folder; returns the typed lines. The store is kept by
    export file, so reading a file again replaces its lines. A file without any usable line is
    kept as one row without a line number."""
    out = _out(spark, out_dir, "raw-ingest")
    raw_lines = read_table(spark, tables_dir, "flights_raw")
    typed = raw.ingest_flights(raw_lines)
    stored = typed.unionByName(raw.unusable_files(raw_lines), allowMissingColumns=True)
    (stored.hint("rebalance", F.col("source_file")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_file").parquet(os.path.join(out, "flights")))
    raw.quarantined_lines(raw_lines).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return typed


def raw_flights_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines of the text exports whose departure day is unusable, written with file and line."""
    out = _out(spark, out_dir, "raw-ingest")
    q = raw.quarantined_lines(read_table(spark, tables_dir, "flights_raw"))
    q.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "quarantine"))


# ---------------------------------------------------------------- streams


def flight_status_latest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return status.flight_status_latest(spark, tables_dir, _out(spark, out_dir, "status"))


def flight_status_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return status.flight_status_upsert(spark, tables_dir, _out(spark, out_dir, "status-upsert"))


def streaming_bag_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return bags_stream.streaming_bag_totals(spark, tables_dir, _out(spark, out_dir, "bag-stream"))


def streaming_daily_scores(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           complete_through=None) -> DataFrame:
    return daily_stream.streaming_daily_scores(spark, tables_dir, _out(spark, out_dir, "daily-stream"),
                                               complete_through)


def silent_flights(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return silence.silent_flights(spark, tables_dir, _out(spark, out_dir, "silence"))
