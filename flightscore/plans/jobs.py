"""Runnable jobs: each reads the input tables from a directory and returns a DataFrame.

Every function here takes `(spark, tables_dir)`, where `tables_dir` holds one Parquet
table per input (`flights.parquet`, `bags.parquet`, ...). They are the entry points a
scheduler or notebook calls; the logic lives in `flightscore.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightscore.functions import features as fx
from flightscore.functions.features import DEST, KEY
from flightscore.operators import features as feat
from flightscore.operators import forecast, insights, models, profiles, quality, reports, scoring, shifts, stations, totals
from flightscore.sources.storage import materialize
from flightscore.sources.tables import Inputs, input_row_counts, load_inputs, read_table

# The operational "today" used when no date is given: a Monday with 30 days of history
# before it and a next day after it in the stored flight history.
DEFAULT_AS_OF = "2025-01-27"


def _inputs(spark: SparkSession, tables_dir: str) -> Inputs:
    return load_inputs(spark, tables_dir)


# ---------------------------------------------------------------- loading


def load_input_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the five scoring inputs, read by column name with declared types."""
    return input_row_counts(spark, tables_dir)


# ---------------------------------------------------------------- totals and features


def passenger_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.passenger_totals(read_table(spark, tables_dir, "pnr_flights"))


def bag_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.bag_totals(read_table(spark, tables_dir, "bags"))


def ssr_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.ssr_totals(read_table(spark, tables_dir, "pnr_remarks"))


def trailing_route_delay(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return totals.trailing_route_delay(read_table(spark, tables_dir, "flights"), as_of)


def active_remarks(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return totals.active_remarks(read_table(spark, tables_dir, "pnr_remarks"),
                                 read_table(spark, tables_dir, "flights"), as_of)


def route_history_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.route_history_coverage(read_table(spark, tables_dir, "flights"))


def international_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    flights = read_table(spark, tables_dir, "flights")
    return totals.international_flags(flights, read_table(spark, tables_dir, "airports")).select(
        *KEY, DEST, "is_international", "is_international_daily")


def batch_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.batch_features(_inputs(spark, tables_dir))


def daily_features(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return feat.daily_features(_inputs(spark, tables_dir), as_of)


def _flight_columns(spark: SparkSession, tables_dir: str, *cols) -> DataFrame:
    return read_table(spark, tables_dir, "flights").select(*KEY, *cols)


def flight_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flight_columns(spark, tables_dir, fx.flight_key().alias("flight_key"))


def departure_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = fx.delay_minutes()
    return _flight_columns(spark, tables_dir, d.alias("delay_minutes"),
                           F.coalesce(d, F.lit(0.0)).alias("historical_delay"))


def ground_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flight_columns(spark, tables_dir,
                           fx.ground_time_pressure(clip=True).alias("ground_time_pressure"),
                           fx.insufficient_ground_time().alias("insufficient_ground_time"),
                           fx.ground_time_buffer().alias("ground_time_buffer"))


def peak_hour_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = fx.departure_hour()
    return _flight_columns(spark, tables_dir, h.alias("hour"), fx.is_peak_hour(h).alias("is_peak_hour"))


def aircraft_size_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flight_columns(spark, tables_dir, fx.aircraft_size_batch().alias("aircraft_size"))


def _batch_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.batch_feature_table(_inputs(spark, tables_dir))


def load_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _batch_table(spark, tables_dir).select(*KEY, "total_pax", "load_factor")


def family_complexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _batch_table(spark, tables_dir).select(*KEY, "family_complexity")


def baggage_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _batch_table(spark, tables_dir).select(*KEY, "total_bags", "transfer_bags", "bags_per_pax",
                                                  "transfer_bag_pct")


def ssr_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _batch_table(spark, tables_dir).select(*KEY, "total_ssr", "ssr_intensity")


def high_stress_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _batch_table(spark, tables_dir).select(*KEY, "high_stress_flight")


# ---------------------------------------------------------------- scoring


def _rankable(table: DataFrame) -> DataFrame:
    """The table with a row id fixed in storage, as ranking needs it."""
    return materialize(scoring.with_row_id(table))


def scored_table(inputs: Inputs) -> DataFrame:
    """Full batch scoring: every column of the feature table, the 12 ranks and the results."""
    table = _rankable(feat.batch_feature_table(inputs))
    scored = scoring.rank_batch(table).withColumn("data_completeness", scoring.data_completeness(table))
    return scored.drop(scoring.ROW_ID)


def batch_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship: difficulty score, dense daily rank, percentile, class and driver."""
    return scored_table(_inputs(spark, tables_dir)).select(
        *feat.BATCH_FEATURE_COLUMNS, *scoring.BATCH_SCORE_COLUMNS)


def feature_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ranked_features(spark, tables_dir).select(*KEY, *scoring.RANK_COLUMNS)


def _ranked_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    features = feat.batch_feature_table(_inputs(spark, tables_dir)).select(*KEY, *fx.FEATURES)
    return scoring.feature_ranks(_rankable(features))


def primary_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ranked_features(spark, tables_dir).select(*KEY, "primary_driver")


def data_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = feat.batch_feature_table(_inputs(spark, tables_dir))
    return table.select(*KEY, scoring.data_completeness(table).alias("data_completeness"))


def daily_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily-profile scores of every day, each day with its own lookback and ranking."""
    inputs = _inputs(spark, tables_dir)
    table = _rankable(feat.daily_features_all_days(inputs))
    return scoring.rank_daily(table).select(*feat.DAILY_FEATURE_COLUMNS, *scoring.RESULT_COLUMNS)


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch-scored table, written once so every report over it starts from a leaf."""
    return materialize(scored_table(_inputs(spark, tables_dir)))


# ---------------------------------------------------------------- daily profile


def daily_scores_from(spark: SparkSession, tables_dir: str, first_day=None, last_day=None) -> DataFrame:
    """Daily-profile scores for the days in [first_day, last_day] (either end open)."""
    inputs = _inputs(spark, tables_dir)
    table = _rankable(feat.daily_features_all_days(inputs, first_day, last_day))
    return scoring.rank_daily(table).select(*feat.DAILY_FEATURE_COLUMNS, *scoring.RESULT_COLUMNS)


def _as_of_plus(as_of: str, days: int) -> str:
    import datetime as _dt
    return (_dt.date.fromisoformat(str(as_of)) + _dt.timedelta(days=days)).isoformat()


def top_alerts(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.top_alerts(daily_scores_from(spark, tables_dir, as_of, as_of), as_of)


def ops_dashboard(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.ops_dashboard(daily_scores_from(spark, tables_dir, as_of, as_of), as_of)


def weekly_trend(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.weekly_trend(daily_scores_from(spark, tables_dir, _as_of_plus(as_of, -56)), as_of)


def route_patterns(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.route_patterns(daily_scores_from(spark, tables_dir, _as_of_plus(as_of, -30)), as_of)


def next_day_risks(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    nxt = _as_of_plus(as_of, 1)
    return reports.next_day_risks(daily_scores_from(spark, tables_dir, nxt, nxt), as_of)


def profile_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch and daily classes of the same flight rows, compared per day."""
    inputs = _inputs(spark, tables_dir)
    flights = materialize(scoring.with_row_id(inputs.flights))
    tagged = Inputs(flights, inputs.pnr_flights, inputs.pnr_remarks, inputs.bags, inputs.airports)
    batch = scoring.rank_batch(materialize(feat.batch_feature_table(tagged)))
    # The flight row id doubles as the row id of both scored tables.
    daily = scoring.rank_daily(materialize(feat.daily_features_all_days(tagged, keep=[scoring.ROW_ID])))
    return reports.profile_agreement(batch, daily, scoring.ROW_ID)


# ---------------------------------------------------------------- stations and routes


def ramp_congestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.ramp_congestion(read_table(spark, tables_dir, "flights"))


def passenger_forecast(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return forecast.passenger_forecast(read_table(spark, tables_dir, "flights"), read_table(spark, tables_dir, "pnr_flights"), as_of)


def delay_spillover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.delay_spillover(read_table(spark, tables_dir, "flights"))


def delay_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shifts.delay_level_shifts(read_table(spark, tables_dir, "flights"))


# ---------------------------------------------------------------- profiles


def delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.delay_profile(read_table(spark, tables_dir, "flights"))


def ground_time_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.ground_time_profile(read_table(spark, tables_dir, "flights"))


def baggage_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.baggage_profile(read_table(spark, tables_dir, "bags"))


def passenger_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.passenger_profile(read_table(spark, tables_dir, "flights"),
                                      read_table(spark, tables_dir, "pnr_flights"))


def ssr_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.ssr_profile(read_table(spark, tables_dir, "flights"), read_table(spark, tables_dir, "pnr_flights"),
                                read_table(spark, tables_dir, "pnr_remarks"))


# ---------------------------------------------------------------- insights over batch scores


def destination_difficulty(spark, tables_dir):
    return insights.destination_difficulty(_scored(spark, tables_dir))


def driver_prevalence(spark, tables_dir):
    return insights.driver_prevalence(_scored(spark, tables_dir))


def primary_driver_counts(spark, tables_dir):
    return insights.primary_driver_counts(_scored(spark, tables_dir))


def hourly_pattern(spark, tables_dir):
    return insights.hourly_pattern(_scored(spark, tables_dir))


def class_performance(spark, tables_dir):
    return insights.class_performance(_scored(spark, tables_dir))


def recommendations(spark, tables_dir):
    return insights.recommendations(_scored(spark, tables_dir))


def difficult_destination_counts(spark, tables_dir):
    return insights.difficult_destination_counts(_scored(spark, tables_dir))


def delay_by_class(spark, tables_dir):
    return insights.delay_by_class(_scored(spark, tables_dir))


def class_distribution(spark, tables_dir):
    return insights.class_distribution(_scored(spark, tables_dir))


def load_factor_histogram(spark, tables_dir):
    return insights.load_factor_histogram(_scored(spark, tables_dir))


def feature_correlation_matrix(spark, tables_dir):
    return insights.feature_correlation_matrix(_scored(spark, tables_dir))


def delay_trend_fit(spark, tables_dir):
    return insights.delay_trend_fit(_scored(spark, tables_dir))


def delay_box_stats(spark, tables_dir):
    return insights.delay_box_stats(_scored(spark, tables_dir))


def rank_variance(spark, tables_dir):
    return insights.rank_variance(_scored(spark, tables_dir))


def summary_stats(spark, tables_dir):
    return insights.summary_stats(_scored(spark, tables_dir))


def repeat_difficult_flights(spark, tables_dir):
    return insights.repeat_difficult_flights(_scored(spark, tables_dir))


def weekly_driver_trend(spark, tables_dir):
    return insights.weekly_driver_trend(_scored(spark, tables_dir))


def busiest_day(spark, tables_dir):
    return insights.busiest_day(_scored(spark, tables_dir))


def business_impact(spark, tables_dir):
    return insights.business_impact(_scored(spark, tables_dir))


def impact_sensitivity(spark, tables_dir):
    return insights.impact_sensitivity(_scored(spark, tables_dir))


def baseline_comparison(spark, tables_dir):
    return insights.baseline_comparison(_scored(spark, tables_dir))


# ---------------------------------------------------------------- data quality and sketches


def flight_key_duplicates(spark, tables_dir):
    return quality.flight_key_duplicates(read_table(spark, tables_dir, "flights"))


def orphan_child_rows(spark, tables_dir):
    flights, pnr, bags, remarks = (read_table(spark, tables_dir, n)
                                   for n in ["flights", "pnr_flights", "bags", "pnr_remarks"])
    return quality.orphan_child_rows(flights, pnr, bags, remarks)


def airport_code_conflicts(spark, tables_dir):
    return quality.airport_code_conflicts(read_table(spark, tables_dir, "airports"))


def unknown_destinations(spark, tables_dir):
    return quality.unknown_destinations(read_table(spark, tables_dir, "flights"),
                                        read_table(spark, tables_dir, "airports"))


def approx_feature_quantiles(spark, tables_dir):
    return quality.approx_feature_quantiles(feat.batch_features(_inputs(spark, tables_dir)))


def approx_distinct_bookings(spark, tables_dir):
    return quality.approx_distinct_bookings(read_table(spark, tables_dir, "pnr_flights"))


def approx_daily_delay_quantiles(spark, tables_dir):
    return quality.approx_daily_delay_quantiles(read_table(spark, tables_dir, "flights"))


def approx_heavy_bag_flights(spark, tables_dir):
    return quality.heavy_bag_flights(read_table(spark, tables_dir, "bags"))


# ---------------------------------------------------------------- model validation


def training_table(spark, tables_dir):
    return models.training_table(_scored(spark, tables_dir))


def temporal_split(spark, tables_dir):
    return models.temporal_split(models.training_table(_scored(spark, tables_dir))).select(*KEY, "split", "label")


def standardize_features(spark, tables_dir):
    split = models.temporal_split(models.training_table(_scored(spark, tables_dir)))
    return models.standardize(split).select(*KEY, "split", *fx.FEATURES)


def random_forest_model(spark, tables_dir):
    return models.Holdout(_scored(spark, tables_dir), fit=("forest",)).accuracy("rf_predicted_difficult")


def gradient_boosting_model(spark, tables_dir):
    return models.Holdout(_scored(spark, tables_dir), fit=("boosting",)).accuracy("gb_predicted_difficult")


def _rf_holdout(spark, tables_dir):
    preds = models.Holdout(_scored(spark, tables_dir), fit=("forest",)).predictions
    return preds, F.col("label"), F.col("rf_predicted_difficult")


def classification_report(spark, tables_dir):
    return models.classification_report(*_rf_holdout(spark, tables_dir))


def confusion_matrix(spark, tables_dir):
    return models.confusion_matrix(*_rf_holdout(spark, tables_dir))


def feature_importance(spark, tables_dir):
    return models.feature_importance(models.Holdout(_scored(spark, tables_dir)))


def cross_validation(spark, tables_dir):
    return models.cross_validation(_scored(spark, tables_dir))
