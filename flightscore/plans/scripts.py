"""End-to-end runs of the whole analysis, each returning a long table of what it
produced: (section, item, value) with numbers as doubles and text as `text`.

They chain the jobs of `flightscore.plans` on one persisted scored table, so the
expensive scoring runs once per run.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightscore.functions.features import DAY, DEST
from flightscore.operators import insights, models, profiles
from flightscore.plans import jobs, runs
from flightscore.sources.storage import materialize, work_dir
from flightscore.sources.tables import input_row_counts, load_inputs

LONG = "section string, item string, value double, text string"


def long_table(df: DataFrame, section: str, item_cols: list[str], value_col: str | None = None,
               text_col: str | None = None) -> DataFrame:
    """Flatten a small result into (section, item, value, text)."""
    item = F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in item_cols]) \
        if item_cols else F.lit("")
    return df.select(F.lit(section).alias("section"), item.alias("item"),
                     (F.col(value_col).cast("double") if value_col else F.lit(None).cast("double")).alias("value"),
                     (F.col(text_col).cast("string") if text_col else F.lit(None).cast("string")).alias("text"))


def wide_to_long(df: DataFrame, section: str) -> DataFrame:
    """A one-row table of figures as (section, column name, value)."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(section).alias("section"), F.lit(c).alias("item"), F.col(c).cast("double").alias("value"),
                 F.lit(None).cast("string").alias("text")) for c in df.columns])))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def presentation_stats_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers behind the three presentation charts."""
    scored = materialize(jobs._scored(spark, tables_dir))
    return _union([
        long_table(insights.primary_driver_counts(scored, 5), "top_primary_drivers", ["primary_driver"],
                   "difficult_flights"),
        long_table(insights.difficult_destination_counts(scored), "difficult_destinations", ["destination"],
                   "difficult_flights"),
        long_table(insights.delay_by_class(scored), "delay_by_class", ["difficulty_class"], "avg_delay_minutes"),
    ])


def appendix_statistics_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every appendix figure's numbers and the summary table, from the detail export."""
    out = out_dir or work_dir(spark, "appendix")
    detail = runs.scored_detail_export(spark, tables_dir, out)
    scored = materialize(detail)
    return _union([
        long_table(insights.load_factor_histogram(scored), "load_factor_histogram", ["bin"], "flight_count"),
        long_table(insights.feature_correlation_matrix(scored), "correlation", ["row_feature", "col_feature"],
                   "correlation"),
        long_table(insights.hourly_pattern(scored), "hourly_mean_score", ["hour"], "avg_difficulty_score"),
        long_table(insights.class_distribution(scored), "class_distribution", ["difficulty_class"], "flight_count"),
        wide_to_long(insights.delay_trend_fit(scored), "delay_trend"),
        long_table(insights.delay_box_stats(scored), "delay_median_by_class", ["difficulty_class"], "median"),
        # The detail export carries no feature ranks; its one rank column is the daily rank.
        long_table(insights.rank_variance(scored, ["daily_rank"]), "rank_variance", ["feature"], "variance"),
        long_table(insights.primary_driver_counts(scored, 10), "top_primary_drivers", ["primary_driver"],
                   "difficult_flights"),
        wide_to_long(insights.summary_stats(scored), "summary"),
    ])


def _simplified_reports(detail: DataFrame, day: DataFrame) -> list[DataFrame]:
    """The five report checks over one day of the detail export, in their short forms."""
    today = detail.join(day, DAY, "left_semi")
    diff = F.col("difficulty_class") == "Difficult"
    alerts = (today.where(diff).orderBy("daily_rank", "company_id", "flight_number").limit(10)
              .select(F.to_json(F.struct("daily_rank", "flight_number",
                                         F.concat(F.col("scheduled_departure_station_code"), F.lit(" -> "),
                                                  F.col(DEST)).alias("route"),
                                         F.date_format("scheduled_departure_datetime_local", "HH:mm").alias("time"),
                                         "difficulty_score", "primary_driver")).alias("text")))
    dash = today.agg(F.count(F.lit(1)).alias("total_flights"), F.count_if(diff).alias("difficult_flights"),
                     F.avg("difficulty_score").alias("avg_score"),
                     F.sum("insufficient_ground_time").alias("tight_turns"))
    week = F.floor((F.dayofyear(DAY) + 6 - F.weekday(DAY)) / 7)
    weekly = (detail.groupBy(F.format_string("%d-%02d", F.year(DAY), week.cast("int")).alias("week"))
              .agg(F.count(F.lit(1)).alias("flights"), F.count_if(diff).alias("difficult"),
                   F.avg("difficulty_score").alias("avg_score")).orderBy(F.desc("week"))
              .select(F.to_json(F.struct("*")).alias("text")))
    routes = (detail.groupBy(F.col(DEST).alias("destination"))
              .agg(F.count(F.lit(1)).alias("flights"), F.avg("difficulty_score").alias("avg_score"),
                   F.count_if(diff).alias("difficult"), F.avg("load_factor").alias("avg_load"))
              .where("flights >= 5").orderBy(F.desc("avg_score"), "destination").limit(10)
              .select(F.to_json(F.struct("*")).alias("text")))
    tomorrow = detail.join(day.select(F.date_add(DAY, 1).alias(DAY)), DAY, "left_semi")
    risks = (tomorrow.where(diff).orderBy(F.desc("difficulty_score"), "company_id", "flight_number").limit(5)
             .select(F.to_json(F.struct(
                 "flight_number", "difficulty_score",
                 F.to_json(F.struct(F.coalesce(F.col("insufficient_ground_time") == 1, F.lit(False)).alias("tight"),
                                    F.coalesce(F.col("load_factor") > 0.9, F.lit(False)).alias("high_load"),
                                    F.coalesce(F.col("is_peak_hour") == 1, F.lit(False)).alias("peak"))).alias("risks")
             )).alias("text")))
    return [long_table(alerts, "q3_alerts", [], None, "text"), wide_to_long(dash, "q4_dashboard"),
            long_table(weekly, "q5_weekly", [], None, "text"), long_table(routes, "q6_routes", [], None, "text"),
            long_table(risks, "q7_next_day", [], None, "text")]


def sql_report_check_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pick the busiest day of the detail export and run the five short report checks."""
    out = out_dir or work_dir(spark, "report-check")
    detail = materialize(runs.scored_detail_export(spark, tables_dir, out))
    day = insights.busiest_day(detail).select(DAY)
    return _union([long_table(insights.busiest_day(detail), "busiest_day", [DAY], "flight_count"),
                   *_simplified_reports(detail, day)])


def ml_validation_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      scored: DataFrame | None = None) -> DataFrame:
    """Holdout models, cross-validation, impact, baselines and confusion matrix; the
    predictions export is written under `out_dir`."""
    out = out_dir or work_dir(spark, "ml-validation")
    scored = scored if scored is not None else jobs._scored(spark, tables_dir)
    # The holdout models train while the folds do.
    with ThreadPoolExecutor(max_workers=1) as pool:
        validated = pool.submit(models.cross_validation, scored)
        holdout = models.Holdout(scored)
        cross_validation = validated.result()
    preds = materialize(models.holdout_predictions(holdout))
    runs.write_predictions(spark, preds, out)
    label = (F.col("difficulty_class") == "Difficult").cast("int")
    return _union([
        holdout.accuracy("rf_predicted_difficult").transform(lambda d: wide_to_long(d, "random_forest_holdout")),
        holdout.accuracy("gb_predicted_difficult").transform(lambda d: wide_to_long(d, "gradient_boosting_holdout")),
        long_table(models.classification_report(preds, label, F.col("rf_predicted_difficult")),
                   "rf_classification_report_f1", ["row_label"], "f1"),
        long_table(models.feature_importance(holdout), "rf_importance", ["feature"], "rf_importance"),
        long_table(cross_validation, "cross_validation_mean", ["model"], "mean_accuracy"),
        wide_to_long(insights.business_impact(scored), "business_impact"),
        long_table(insights.baseline_comparison(scored), "baseline_accuracy", ["baseline"], "accuracy"),
        wide_to_long(models.confusion_matrix(preds, label, F.col("rf_predicted_difficult")), "rf_confusion"),
    ])


def main_analysis_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole analysis: load, profile, score and export, insights, model validation
    and recommendations."""
    out = out_dir or work_dir(spark, "main-analysis")
    inputs = load_inputs(spark, tables_dir)
    scored = materialize(jobs.scored_table(inputs))
    runs.batch_scoring_run(spark, tables_dir, out, scored)
    return _union([
        long_table(input_row_counts(spark, tables_dir), "rows_loaded", ["table_name"], "row_count"),
        wide_to_long(profiles.delay_profile(inputs.flights), "delay_profile"),
        wide_to_long(profiles.ground_time_profile(inputs.flights), "ground_time_profile"),
        wide_to_long(profiles.baggage_profile(inputs.bags), "baggage_profile"),
        wide_to_long(profiles.passenger_profile(inputs.flights, inputs.pnr_flights), "passenger_profile"),
        wide_to_long(profiles.ssr_profile(inputs.flights, inputs.pnr_flights, inputs.pnr_remarks), "ssr_profile"),
        long_table(insights.destination_difficulty(scored), "hardest_destinations", ["destination"],
                   "avg_difficulty_score"),
        long_table(insights.driver_prevalence(scored), "driver_prevalence", ["driver"], "share"),
        long_table(insights.hourly_pattern(scored), "hourly_mean_score", ["hour"], "avg_difficulty_score"),
        long_table(insights.class_performance(scored), "class_mean_delay", ["difficulty_class"], "avg_delay_minutes"),
        ml_validation_run(spark, tables_dir, out, scored),
        long_table(insights.recommendations(scored), "recommendations", ["seq", "category", "priority"],
                   "affected_flights", "issue"),
    ])
