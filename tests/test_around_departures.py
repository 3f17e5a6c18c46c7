"""What happens around a departure, against plain Python over rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightscore.operators.assistance import assistance_by_departure, unassigned_requests
from flightscore.operators.forecast import delay_risk, score_backtest
from flightscore.operators.shifts import delay_level_shifts, level_cuts
from flightscore.operators.stations import delay_spillover, ramp_congestion
from flightscore.sources.tables import FLIGHT_UPDATES, FLIGHTS, PNR_FLIGHTS, PNR_REMARKS
from flightscore.streaming.silence import received, silences, silent_flights

START = dt.datetime(2025, 1, 1)
DAY = dt.timedelta(days=1)


def table(spark, schema, rows):
    """Rows given as dictionaries; absent columns are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def traffic(seed, n=400):
    """Flights of two stations, most of them of one, with ties, repeats, nulls and turns across midnight."""
    rng, rows = random.Random(seed), []
    for _ in range(n):
        at = START + dt.timedelta(minutes=15 * rng.randrange(3 * 96))
        left = None if rng.random() < 0.1 else at + dt.timedelta(minutes=15 * rng.randrange(-2, 6))
        rows.append(dict(company_id=rng.choice(["XA", "XB", None]), flight_number=rng.randrange(8),
                         scheduled_departure_date_local=rng.choice([at.date(), None]),
                         scheduled_departure_station_code=rng.choice(["HUB"] * 6 + ["hub", None]),
                         scheduled_departure_datetime_local=None if rng.random() < 0.05 else at, actual_departure_datetime_local=left,
                         scheduled_ground_time_minutes=rng.choice([15, 30, 45, 300, 0, -5, None])))
    return rows + rows[:20]


def test_congestion_counts_overlapping_turns(spark, partitions):
    rows = traffic(1)
    columns = ["company_id", "flight_number", "scheduled_departure_date_local", "scheduled_departure_station_code",
               "scheduled_departure_datetime_local"]
    turns = {}
    for r in rows:
        station, end, ground = r["scheduled_departure_station_code"], r["scheduled_departure_datetime_local"], r["scheduled_ground_time_minutes"]
        if station and end and (ground or 0) > 0:
            turns[tuple(r[c] for c in columns) + (ground,)] = (station, end - dt.timedelta(minutes=ground), end)
    want = []
    for r in rows:
        own = tuple(r[c] for c in columns) + (r["scheduled_ground_time_minutes"],)
        near = None
        if own in turns:
            station, start, end = turns[own]
            near = sum(k != own and s == station and a < end and b > start for k, (s, a, b) in turns.items())
        want.append(own[:-1] + (near,))
    got = ramp_congestion(table(spark, FLIGHTS, rows)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert ramp_congestion(table(spark, FLIGHTS, [])).count() == 0


def test_spillover_takes_the_last_departure_of_another_flight(spark, partitions):
    rows = traffic(2)
    key = lambda r: (r["company_id"], r["flight_number"], r["scheduled_departure_date_local"])
    want = []
    for r in rows:
        station, at = r["scheduled_departure_station_code"], r["scheduled_departure_datetime_local"]
        before = [(o["actual_departure_datetime_local"], (o["actual_departure_datetime_local"] - o["scheduled_departure_datetime_local"]) / dt.timedelta(minutes=1))
                  for o in rows if station and at and o["scheduled_departure_station_code"] == station and key(o) != key(r)
                  and o["actual_departure_datetime_local"] and o["scheduled_departure_datetime_local"] and o["actual_departure_datetime_local"] < at]
        want.append((*key(r), station, at, *max(before, default=(None, None))))
    got = delay_spillover(table(spark, FLIGHTS, rows)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert delay_spillover(table(spark, FLIGHTS, [])).count() == 0


def cheapest_cuts(values):
    """The least cost over all ways to cut a short series, by recursion."""
    m, price = len(values), 2 * np.var(values) * np.log(len(values))

    def best(i):
        whole = (((values[i:] - values[i:].mean()) ** 2).sum(), 0, [])
        return min([whole, *((((values[i:j] - values[i:j].mean()) ** 2).sum() + price + c, n + 1, [j, *cuts])
                             for j in range(i + 7, m - 6) for c, n, cuts in [best(j)])])

    return best(0)[2]


@pytest.mark.parametrize("seed", range(12))
def test_cuts_have_the_least_cost(seed):
    rng = np.random.default_rng(seed)
    values = rng.normal(0, 3, 30) + np.repeat(rng.integers(0, 30, 3), 10)
    assert level_cuts(values) == cheapest_cuts(values) == level_cuts(values + 1000)
    assert level_cuts(np.full(30, 12.3)) == []


def test_a_lasting_change_of_delay_is_found(spark):
    route = dict(company_id="XA", flight_number=1, scheduled_departure_station_code="HUB", scheduled_arrival_station_code="AAA")
    def flight(day, minutes, **other):
        at = START + day * DAY
        return route | dict(scheduled_departure_date_local=at.date(), scheduled_departure_datetime_local=at,
                            actual_departure_datetime_local=at + dt.timedelta(minutes=minutes)) | other
    rows = [flight(d, (5 if d < 10 else 45) + d % 2) for d in range(20)] + [flight(3, 6)]
    rows += [flight(d, 10, flight_number=2) for d in range(40)] + [flight(d, 40 * (d > 6), flight_number=3) for d in range(13)]
    rows += [flight(d, d, scheduled_arrival_station_code=None) for d in range(30)]
    assert [tuple(r) for r in delay_level_shifts(table(spark, FLIGHTS, rows)).collect()] == [
        ("XA", 1, "HUB", "AAA", dt.date(2025, 1, 11), 5.5, 45.5)]


def test_requests_reach_every_departure_of_their_booking_once(spark):
    day, made = dt.date(2025, 1, 1), dt.date(2024, 12, 1)
    booking = dict(record_locator="AAAAAA", company_id="XA", flight_number=1, scheduled_departure_date_local=day, pnr_creation_date=made)
    bookings = [booking, booking, booking | {"scheduled_departure_date_local": day + DAY}, booking | {"record_locator": "BBBBBB", "pnr_creation_date": None}]
    remark = dict(record_locator="AAAAAA", flight_number=1, pnr_creation_date=made, special_service_request="Wheelchair")
    remarks = [remark, remark, remark | {"special_service_request": "  WHEELCHAIR "}, remark | {"special_service_request": None},
               remark | {"record_locator": "BBBBBB", "pnr_creation_date": None, "special_service_request": "pet"},
               remark | {"record_locator": "aaaaaa"}, remark | {"pnr_creation_date": None, "special_service_request": "pet"}]
    remarks, bookings = table(spark, PNR_REMARKS, remarks), table(spark, PNR_FLIGHTS, bookings)
    assert sorted(map(tuple, assistance_by_departure(remarks, bookings).collect())) == [
        ("XA", 1, day, "PET", 1), ("XA", 1, day, "WHEELCHAIR", 3), ("XA", 1, day + DAY, "WHEELCHAIR", 3)]
    assert sorted(map(tuple, unassigned_requests(remarks, bookings).collect())) == [("PET", 1), ("WHEELCHAIR", 1)]


def test_backtest_of_a_day_with_ties(spark):
    rng = random.Random(3)
    day = START.date()
    rows = [(day, float(rng.randrange(5)), rng.choice(["Difficult", "Easy"]), START, START + dt.timedelta(minutes=5 * rng.randrange(8))) for _ in range(60)]
    rows += [(day, 9.0, "Easy", START, None), (day + DAY, 1.0, "Easy", START, START), (day + DAY, 2.0, "Easy", START, START)]
    scored = spark.createDataFrame(rows, "scheduled_departure_date_local date, difficulty_score double, difficulty_class string, "
                                   "scheduled_departure_datetime_local timestamp_ntz, actual_departure_datetime_local timestamp_ntz")
    first, second = score_backtest(scored).orderBy("scheduled_departure_date_local").collect()
    scores, delays = np.array([r[1] for r in rows[:60]]), np.array([(r[4] - r[3]).seconds / 60 for r in rows[:60]])
    mean_rank = lambda x: np.array([(x < v).sum() + ((x == v).sum() + 1) / 2 for v in x])
    late, hard = delays > 15, np.array([r[2] == "Difficult" for r in rows[:60]])
    want = (60, late.sum(), hard.sum(), (late & hard).sum(), (late & hard).sum() / hard.sum(), (late & hard).sum() / late.sum(),
            delays[hard].mean(), delays[~hard].mean(), np.corrcoef(mean_rank(scores), mean_rank(delays))[0, 1])
    assert tuple(first)[1:] == pytest.approx(want, abs=1e-9)
    assert tuple(second)[1:] == (2, 0, 0, 0, None, None, None, 0.0, None)


def daily_features(spark, n=3000):
    """Flights over thirty days that are late mainly when their turn is tight."""
    x = F.pmod(F.xxhash64("id"), F.lit(1000)) / 1000
    late = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1000)) / 1000 < x * x
    start = F.lit(START).cast("timestamp_ntz")
    from flightscore.functions.features import FEATURES
    return spark.range(n).select(
        F.lit("XA").alias("company_id"), F.col("id").alias("flight_number"), F.date_add(F.lit(START.date()), (F.col("id") % 30).cast("int"))
        .alias("scheduled_departure_date_local"), start.alias("scheduled_departure_datetime_local"),
        F.when(late, start + F.expr("interval 1 hour")).otherwise(start).alias("actual_departure_datetime_local"),
        *[(x if f == "ground_time_pressure" else F.when(F.col("id") % 7 > 0, 1.0) if f == "load_factor" else F.lit(0.0)).alias(f) for f in FEATURES])


def test_risk_is_calibrated_and_learned_from_earlier_days_only(spark):
    table_ = daily_features(spark)
    got = {r["flight_number"]: r["delay_risk"] for r in delay_risk(table_, "2025-01-20").collect()}
    late = {r["flight_number"]: float(r["late"]) for r in table_.select(
        "flight_number", (F.col("actual_departure_datetime_local") > F.col("scheduled_departure_datetime_local")).alias("late")).collect()}
    assert len(got) == 1100
    share = np.mean([v for k, v in late.items() if k not in got])
    assert np.mean([(p - late[k]) ** 2 for k, p in got.items()]) < np.mean([(share - late[k]) ** 2 for k in got]) - 0.03
    later = F.when(F.col("scheduled_departure_date_local") < "2025-01-20", F.col("actual_departure_datetime_local"))
    changed = delay_risk(table_.withColumn("actual_departure_datetime_local", later), "2025-01-20")
    assert {r["flight_number"]: r["delay_risk"] for r in changed.collect()} == pytest.approx(got, abs=1e-12)
    assert {r["delay_risk"] for r in delay_risk(table_, "2025-01-01").collect()} == {None}


def messages(*rows):
    return [dict(update_id=i, company_id="XA", flight_number=n, scheduled_departure_date_local=START.date(), source_system="x", status=status,
                 received_at=START.replace(tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)) for i, (n, hour, status) in enumerate(rows)]


FEED = [(1, 0, "DELAYED"), (1, 4, "DELAYED"), (1, 9, "DEPARTED"), (1, 20, "DELAYED"), (2, 0, "DELAYED"), (2, 0, "CANCELLED"), (3, 15, "DELAYED"),
        (3, 15, "DELAYED"), (4, 16, "DELAYED"), (5, 1, "DELAYED"), (5, 6, "DELAYED")]
QUIET = [(1, 4, 9), (3, 15, None), (5, 1, 6), (5, 6, None)]


def hours(rows):
    since = lambda t: t and round((t - START).total_seconds() / 3600)
    return sorted((r["flight_number"], since(r["silent_since"]), since(r["resumed_at"])) for r in rows)


def test_silences_of_waiting_flights(spark):
    assert hours(silences(received(table(spark, FLIGHT_UPDATES, messages(*FEED)))).collect()) == QUIET


def test_silences_do_not_depend_on_arrival_and_are_published_underway(spark, tmp_path):
    rows = messages(*FEED)
    random.Random(4).shuffle(rows)
    for k in range(0, len(rows), 4):
        table(spark, FLIGHT_UPDATES, rows[k:k + 4]).coalesce(1).write.mode("append").parquet(str(tmp_path / "in" / "flight_updates.parquet"))
        silent_flights(spark, str(tmp_path / "in"), str(tmp_path / "out"), files_per_batch=1)
    again = silent_flights(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert hours(again.collect()) == hours(spark.read.parquet(str(tmp_path / "out" / "silences")).collect()) == QUIET
    assert os.path.exists(tmp_path / "out" / "_checkpoints")
