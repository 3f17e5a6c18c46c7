"""Hand-worked cases on small tables made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from flightscore.functions.features import FEATURES
from flightscore.operators import scoring
from flightscore.plans import jobs
from flightscore.sources.storage import materialize
from flightscore.sources.tables import SCHEMAS

DAY = dt.date(2025, 1, 6)


def _flight(i, **over):
    base = dict(company_id="XA", flight_number=i, scheduled_departure_date_local=DAY,
                scheduled_departure_station_code="HUB", scheduled_arrival_station_code="AAA",
                scheduled_departure_datetime_local=dt.datetime(2025, 1, 6, 12, 0),
                scheduled_arrival_datetime_local=dt.datetime(2025, 1, 6, 14, 0),
                actual_departure_datetime_local=dt.datetime(2025, 1, 6, 12, 0),
                actual_arrival_datetime_local=dt.datetime(2025, 1, 6, 14, 0),
                total_seats=100, fleet_type="F1", carrier="Mainline",
                scheduled_ground_time_minutes=60, minimum_turn_minutes=30)
    base.update(over)
    return base


def write_tables(spark, flights, pnr=(), bags=(), remarks=(), airports=(("AAA", "US"),)) -> str:
    """Write made-up tables in the input layout and return their folder."""
    d = tempfile.mkdtemp(prefix="flightscore-case-")
    rows = {"flights": [tuple(r[f.name] for f in SCHEMAS["flights"].fields) for r in flights],
            "pnr_flights": list(pnr), "bags": list(bags), "pnr_remarks": list(remarks), "airports": list(airports)}
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(d, f"{name}.parquet"))
    return d


def _ranked(spark, values, col="family_complexity"):
    """A one-day feature table where only `col` varies, ranked by both profiles."""
    rows = []
    for i, v in enumerate(values):
        r = {f: 1.0 for f in FEATURES}
        for f in ["insufficient_ground_time", "is_peak_hour", "aircraft_size", "is_international",
                  "high_stress_flight"]:
            r[f] = 1
        r[col] = v
        rows.append((f"K{i}", DAY, *[r[f] for f in FEATURES]))
    schema = "k string, scheduled_departure_date_local date, " + ", ".join(
        f"{f} {'int' if f in ('insufficient_ground_time', 'is_peak_hour', 'aircraft_size', 'is_international', 'high_stress_flight') else 'double'}"
        for f in FEATURES)
    table = materialize(scoring.with_row_id(spark.createDataFrame(rows, schema)))
    return table


def test_feature_rank_examples(spark, partitions):
    t = _ranked(spark, [10.0, 20.0, 20.0, None, 40.0], "load_factor")
    b = {r.k: r.load_factor_rank for r in scoring.rank_batch(t).collect()}
    assert [b[f"K{i}"] for i in range(5)] == [0.25, 0.625, 0.625, 0.5, 1.0]
    d = {r.k: r.difficulty_score for r in scoring.rank_daily(t).collect()}
    # Only one feature varies, so the daily score is 100 x its percent rank / 12.
    assert [round(d[f"K{i}"] * 12 / 100, 9) for i in range(5)] == [0.0, 0.25, 0.25, 1.0, 0.75]
    # The batch score is 100 x the mean of the twelve ranks; the eleven constant
    # features tie five ways, so each ranks (0 + 6 / 2) / 5 = 0.6.
    s = {r.k: r.difficulty_score for r in scoring.rank_batch(t).collect()}
    assert abs(s["K0"] - 100 * (11 * 0.6 + 0.25) / 12) < 1e-9
    c = {r.k: r.family_complexity_rank for r in scoring.rank_batch(_ranked(spark, [3.0] * 4)).collect()}
    assert set(c.values()) == {0.625}


def test_daily_rank_dense_and_with_gaps(spark):
    t = _ranked(spark, [90.0, 80.0, 80.0, 70.0])
    b = {r.k: r.daily_rank for r in scoring.rank_batch(t).collect()}
    d = {r.k: r.daily_rank for r in scoring.rank_daily(t).collect()}
    assert [b[f"K{i}"] for i in range(4)] == [1, 2, 2, 3]
    assert [d[f"K{i}"] for i in range(4)] == [1, 2, 2, 4]


def test_lone_flight_and_missing_day(spark):
    d = write_tables(spark, [_flight(1), _flight(2, scheduled_departure_date_local=None)])
    rows = {r.flight_number: r for r in jobs.batch_scores(spark, d).collect()}
    assert rows[1].difficulty_score == 100.0 and rows[1].difficulty_class == "Easy"
    assert rows[2].difficulty_score == 50.0 and rows[2].daily_rank is None and rows[2].difficulty_class == "Easy"
    assert rows[2].primary_driver == "ground_time_pressure"
    daily = jobs.daily_scores(spark, d).collect()
    assert [(r.flight_number, r.difficulty_score, r.difficulty_class) for r in daily] == [(1, 0.0, "Difficult")]


def test_ground_time_seats_and_peak_cases(spark):
    pairs = [(60, 30), (10, 50), (0, 30), (None, 30), (60, None)]
    flights = [_flight(i, scheduled_ground_time_minutes=g, minimum_turn_minutes=t) for i, (g, t) in enumerate(pairs)]
    d = write_tables(spark, flights)
    got = {r.flight_number: (r.ground_time_pressure, r.insufficient_ground_time)
           for r in jobs.ground_time_features(spark, d).collect()}
    assert [got[i] for i in range(5)] == [(0.5, 0), (2.0, 1), (2.0, 1), (2.0, 0), (None, 0)]
    daily = {r.flight_number: r.ground_time_pressure for r in jobs.daily_features(spark, d, "2025-01-06").collect()}
    assert [daily[i] for i in range(5)] == [0.5, 5.0, 2.0, 2.0, None]

    seats = [0, 50, 51, 150, 151, 300, 301, 1001, None]
    d = write_tables(spark, [_flight(i, total_seats=s) for i, s in enumerate(seats)])
    got = {r.flight_number: r.aircraft_size for r in jobs.aircraft_size_class(spark, d).collect()}
    assert [got[i] for i in range(9)] == [2, 1, 2, 2, 3, 3, 4, 2, 2]
    daily = {r.flight_number: r.aircraft_size for r in jobs.daily_features(spark, d, "2025-01-06").collect()}
    assert [daily[i] for i in range(9)] == [1, 1, 2, 2, 3, 3, 4, 4, 4]

    times = [(5, 59), (6, 0), (9, 59), (10, 0), (16, 0), (20, 59), (21, 0)]
    flights = [_flight(i, scheduled_departure_datetime_local=dt.datetime(2025, 1, 6, h, m)) for i, (h, m) in enumerate(times)]
    flights.append(_flight(len(times), scheduled_departure_datetime_local=None))
    d = write_tables(spark, flights)
    got = {r.flight_number: r.is_peak_hour for r in jobs.peak_hour_flag(spark, d).collect()}
    assert [got[i] for i in range(8)] == [0, 1, 1, 0, 1, 1, 0, 0]


def test_load_bags_and_international_cases(spark):
    flights = [_flight(1, total_seats=99), _flight(2, total_seats=0), _flight(3, total_seats=None),
               _flight(4, scheduled_arrival_station_code="CCC"), _flight(5, scheduled_arrival_station_code="NUL"),
               _flight(6, scheduled_arrival_station_code="ZZZ")]
    pnr = [("L00001", "XA", n, DAY, DAY, p, 0, 0, "N", "N") for n, p in [(1, 99), (2, 5), (3, 5), (4, 0)]]
    bags = [(f"{n}{i:09d}", "XA", n, DAY, DAY, "Origin") for n in (1, 4, 5) for i in range(6)]
    airports = [("AAA", "US"), ("CCC", "CA"), ("NUL", None)]
    d = write_tables(spark, flights, pnr, bags, airports=airports)
    load = {r.flight_number: r.load_factor for r in jobs.load_factor(spark, d).collect()}
    assert (load[1], load[2], load[3]) == (0.99, 5.0, None)
    daily = {r.flight_number: r for r in jobs.daily_features(spark, d, "2025-01-06").collect()}
    assert (daily[1].load_factor, daily[2].load_factor, daily[3].load_factor) == (1.0, None, None)
    # Six bags with 0 passengers (booked) and with no booking row at all.
    assert daily[4].bags_per_pax is None and daily[5].bags_per_pax == 6.0
    batch = {r.flight_number: r.bags_per_pax for r in jobs.baggage_ratios(spark, d).collect()}
    assert batch[4] == 6.0 and batch[5] == 6.0
    intl = {r.flight_number: (r.is_international, r.is_international_daily)
            for r in jobs.international_flag(spark, d).collect()}
    assert intl[1] == (0, 0) and intl[4] == (1, 1) and intl[5] == (1, 0) and intl[6] == (0, 0)


def test_trailing_delay_window_edges(spark):
    def past(days_before, delay):
        day = DAY - dt.timedelta(days=days_before)
        dep = dt.datetime.combine(day, dt.time(12, 0))
        return _flight(7, scheduled_departure_date_local=day, scheduled_departure_datetime_local=dep,
                       actual_departure_datetime_local=dep + dt.timedelta(minutes=delay))
    flights = [_flight(7, actual_departure_datetime_local=dt.datetime(2025, 1, 6, 12, 7)),
               past(31, 100), past(30, 20), past(1, 10)]
    d = write_tables(spark, flights)
    daily = jobs.daily_features(spark, d, "2025-01-06").collect()
    assert [r.historical_delay for r in daily] == [15.0]
    batch = [r.historical_delay for r in jobs.batch_features(spark, d).where(F.col("scheduled_departure_date_local") == DAY).collect()]
    assert batch == [7.0]


def test_csv_input_parsing(spark):
    """Made-up CSV lines: a bad time becomes null, a bad day fails the read."""
    from flightscore.sources.tables import read_csv_table
    header = ",".join(f.name for f in SCHEMAS["flights"].fields)
    good = "XA,1,2025-01-06,HUB,AAA,2025-01-06 12:00:00,not a time,,,100,F1,Mainline,60,30"
    d = tempfile.mkdtemp(prefix="flightscore-csv-")
    with open(os.path.join(d, "f.csv"), "w") as fh:
        fh.write(header + "\n" + good + "\n")
    row = read_csv_table(spark, d, "flights").first()
    assert row.scheduled_departure_datetime_local == dt.datetime(2025, 1, 6, 12, 0)
    assert row.scheduled_arrival_datetime_local is None and row.total_seats == 100
    bad = tempfile.mkdtemp(prefix="flightscore-csv-")
    with open(os.path.join(bad, "f.csv"), "w") as fh:
        fh.write(header + "\n" + good.replace("2025-01-06,HUB", "06/13/2025,HUB") + "\n")
    with pytest.raises(Exception):
        read_csv_table(spark, bad, "flights").collect()


def test_missing_required_column_fails(spark):
    """A made-up flights table without its seat column must not load."""
    d = write_tables(spark, [_flight(1)])
    broken = tempfile.mkdtemp(prefix="flightscore-case-")
    for name in ["pnr_flights", "bags", "pnr_remarks", "airports"]:
        spark.read.parquet(os.path.join(d, f"{name}.parquet")).write.parquet(os.path.join(broken, f"{name}.parquet"))
    spark.read.parquet(os.path.join(d, "flights.parquet")).drop("total_seats").write.parquet(
        os.path.join(broken, "flights.parquet"))
    assert [tuple(r) for r in jobs.load_input_tables(spark, d).collect()][0] == (1, "flights", 1)
    with pytest.raises(ValueError):
        jobs.load_input_tables(spark, broken)
