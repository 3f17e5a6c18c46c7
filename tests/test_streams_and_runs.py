"""Streams against their batch equivalents, stored runs, text ingest and sketch bounds."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from flightscore.functions.features import KEY
from flightscore.operators import quality, totals
from flightscore.plans import jobs, runs
from flightscore.sources.tables import read_table, table_path
from flightscore.streaming import bags as bags_stream
from flightscore.streaming import status


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _scattered_copy(spark, src_dir, name, parts=6, repeat_some=False):
    """A copy of one table split over several files in shuffled order (arrival order
    differs from the original); optionally with some rows delivered twice."""
    d = tempfile.mkdtemp(prefix="flightscore-stream-")
    df = spark.read.parquet(table_path(src_dir, name))
    if repeat_some:
        df = df.unionByName(df.sample(fraction=0.1, seed=7))
    df.orderBy(F.rand(11)).repartition(parts).write.parquet(table_path(d, name))
    return d


def test_streaming_bag_totals_equal_batch(spark, sf001):
    d = _scattered_copy(spark, sf001, "bags")
    out = tempfile.mkdtemp(prefix="flightscore-out-")
    streamed = bags_stream.streaming_bag_totals(spark, d, out, files_per_batch=1)
    assert _rows(streamed.select(*KEY, "total_bags", "transfer_bags")) == _rows(
        totals.bag_totals(read_table(spark, sf001, "bags")))


def test_status_feed_ignores_order_and_redelivery(spark, sf001):
    d = _scattered_copy(spark, sf001, "flight_updates", repeat_some=True)
    out = tempfile.mkdtemp(prefix="flightscore-out-")
    streamed = status.flight_status_latest(spark, d, out)
    batch = status.status_aggregate(read_table(spark, sf001, "flight_updates"))
    assert _rows(streamed) == _rows(batch.select(*streamed.columns))


def test_status_upsert_matches_batch_merge(spark, sf001):
    out = tempfile.mkdtemp(prefix="flightscore-out-")
    merged = status.flight_status_upsert(spark, sf001, out)
    flights = read_table(spark, sf001, "flights")
    want = status.apply_status(flights, status.times_aggregate(read_table(spark, sf001, "flight_updates")))
    assert _rows(merged) == _rows(want)


def test_score_export_round_trip_and_rerun(spark, sf001):
    out = tempfile.mkdtemp(prefix="flightscore-out-")
    first = runs.batch_scoring_run(spark, sf001, out)
    want = jobs.batch_scores(spark, sf001).select(*first.columns)
    assert [(f.name, f.dataType) for f in first.schema] == [(f.name, f.dataType) for f in want.schema]
    assert _rows(first) == _rows(want)
    again = runs.batch_scoring_run(spark, sf001, out)
    assert again.count() == want.count()


def test_incremental_scoring_resumes_without_duplicates(spark, sf001):
    out = tempfile.mkdtemp(prefix="flightscore-out-")
    partial = runs.incremental_daily_scoring(spark, sf001, out, last_day="2024-12-20")
    assert partial.agg(F.max("scheduled_departure_date_local")).first()[0].isoformat() <= "2024-12-20"
    full = runs.incremental_daily_scoring(spark, sf001, out)
    again = runs.incremental_daily_scoring(spark, sf001, out)
    want = jobs.daily_scores(spark, sf001).select(*full.columns)
    assert _rows(full) == _rows(want)
    assert again.count() == full.count()


def test_raw_lines_land_in_exactly_one_place(spark, sf001):
    raw = read_table(spark, sf001, "flights_raw")
    out = tempfile.mkdtemp(prefix="flightscore-out-")
    typed = runs.raw_flights_ingest(spark, sf001, out)
    held = runs.raw_flights_quarantine(spark, sf001, out)
    lines = raw.where(F.col("company_id").isNull() | (F.col("company_id") != "company_id"))
    keys = ["source_file", "line_number"]
    assert typed.count() + held.count() == lines.count()
    assert typed.select(*keys).join(held.select(*keys), keys).count() == 0
    assert os.path.isdir(os.path.join(out, "quarantine"))


def test_heavy_bag_flights_bounds(spark, sf001):
    bags = read_table(spark, sf001, "bags")
    n = bags.count()
    exact = {tuple(r[:3]): r[3] for r in totals.bag_totals(bags).select(*KEY, "total_bags").collect()}
    counts = {tuple(r[:3]): r[3] for r in bags.groupBy(*KEY).count().collect() if None not in r[:3]}
    heavy = {tuple(r[:3]): r[3] for r in quality.heavy_bag_flights(bags).collect()}
    for k, c in counts.items():
        if c >= 0.001 * n:
            assert k in heavy
        if c < 0.0005 * n:
            assert k not in heavy
    for k, est in heavy.items():
        assert counts[k] - 0.0005 * n <= est <= counts[k]
    assert exact


def test_distinct_bookings_estimate_bounds(spark, sf001):
    pnr = read_table(spark, sf001, "pnr_flights")
    est = quality.approx_distinct_bookings(pnr)
    exact = pnr.groupBy(*KEY).agg(F.count_distinct("record_locator").alias("x"))
    j = est.join(exact, KEY).select(((F.col("distinct_locators_estimate") - F.col("x")) / F.col("x")).alias("e"),
                                    "distinct_locators_estimate", "booking_rows")
    rows = j.collect()
    assert all(r.distinct_locators_estimate <= r.booking_rows for r in rows)
    assert all(abs(r.e) <= 0.15 for r in rows)
    assert sum(abs(r.e) <= 0.05 for r in rows) >= 0.95 * len(rows)


def test_streamed_daily_scores_equal_batch(spark, sf001):
    out = tempfile.mkdtemp(prefix="flightscore-out-")
    streamed = runs.streaming_daily_scores(spark, sf001, out)
    batch = jobs.batch_scores(spark, sf001).where(F.col("scheduled_departure_date_local").isNotNull())
    assert _rows(streamed) == _rows(batch.select(*streamed.columns))
    assert runs.streaming_daily_scores(spark, sf001, out).count() == streamed.count()


def test_morning_run_is_idempotent(spark, sf001):
    out = tempfile.mkdtemp(prefix="flightscore-out-")
    first = _rows(runs.morning_report_run(spark, sf001, "2025-01-27", out))
    stored = spark.read.parquet(os.path.join(out, "scored")).count()
    second = _rows(runs.morning_report_run(spark, sf001, "2025-01-27", out))
    assert first == second
    assert spark.read.parquet(os.path.join(out, "scored")).count() == stored
    alerts = spark.read.parquet(os.path.join(out, "reports", "2025-01-27", "top_alerts"))
    assert _rows(alerts) == _rows(jobs.top_alerts(spark, sf001, "2025-01-27"))


def test_approx_quantiles_within_stated_bounds(spark, sf001):
    import math

    from flightscore.functions import features as fx
    from flightscore.operators import features as feat
    from flightscore.sources.tables import load_inputs

    table = feat.batch_features(load_inputs(spark, sf001))
    for r in quality.approx_feature_quantiles(table).collect():
        vals = sorted(x[0] for x in table.select(r.feature).where(F.col(r.feature).isNotNull()).collect())
        n = len(vals)
        assert r.n_values == n
        lo = vals[max(0, math.floor(r.quantile * n - 0.01 * n) - 1)]
        hi = vals[min(n - 1, math.ceil(r.quantile * n + 0.01 * n) - 1)]
        assert lo <= r.value <= hi
    flights = read_table(spark, sf001, "flights")
    delays = flights.select("scheduled_departure_date_local", fx.delay_minutes().alias("d")).where("d IS NOT NULL")
    by_day = {}
    for row in delays.collect():
        by_day.setdefault(row[0], []).append(row[1])
    for r in quality.approx_daily_delay_quantiles(flights).collect():
        vals = sorted(by_day[r.scheduled_departure_date_local])
        n = len(vals)
        assert r.n_delays == n
        for q, v in [(0.5, r.p50), (0.9, r.p90)]:
            a = min(max(math.ceil((q - 0.01) * n), 1), n)
            b = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert vals[a - 1] <= v <= vals[b - 1]


def test_scores_at_hand_are_exported_without_scoring_again(spark, sf001, tmp_path):
    scored = jobs._scored(spark, sf001)
    exported = runs.batch_scoring_run(spark, str(tmp_path / "no tables"), str(tmp_path / "out"), scored)
    assert exported.count() == scored.count() > 0
