"""Batch and daily scoring against independent SQL statements, however a day is spread over partitions."""

from __future__ import annotations

import pytest

from conftest import check_against_sql
from flightscore.operators.features import BATCH_FEATURES_SQL, DAILY_FEATURES_ALL_DAYS_SQL
from flightscore.operators.scoring import BATCH_SCORES_SQL, DAILY_SCORES_SQL
from flightscore.plans import jobs
from flightscore.sources.tables import load_inputs
from flightscore.operators import features as feat


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_batch_features_match_sql(spark, which, request):
    d = request.getfixturevalue(which)
    check_against_sql(spark, jobs.batch_features(spark, d), d, BATCH_FEATURES_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_batch_scores_match_sql(spark, which, request, partitions):
    d = request.getfixturevalue(which)
    check_against_sql(spark, jobs.batch_scores(spark, d), d, BATCH_SCORES_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_daily_features_match_sql(spark, which, request):
    d = request.getfixturevalue(which)
    table = feat.daily_features_all_days(load_inputs(spark, d))
    check_against_sql(spark, table.select(*feat.DAILY_FEATURE_COLUMNS), d, DAILY_FEATURES_ALL_DAYS_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_daily_scores_match_sql(spark, which, request, partitions):
    d = request.getfixturevalue(which)
    check_against_sql(spark, jobs.daily_scores(spark, d), d, DAILY_SCORES_SQL)


def test_one_day_features_equal_all_days_form(spark, sf001):
    inputs = load_inputs(spark, sf001)
    day = "2025-01-27"
    one = feat.daily_features(inputs, day).select(*feat.DAILY_FEATURE_COLUMNS)
    every = (feat.daily_features_all_days(inputs).where(f"scheduled_departure_date_local = DATE'{day}'")
             .select(*feat.DAILY_FEATURE_COLUMNS))
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, every.collect()), key=repr)
