"""Support teams, longer turns and passenger forecasts, against plain Python over rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flightscore.functions.features import FEATURES
from flightscore.operators.forecast import passenger_forecast
from flightscore.operators.planning import ground_time_fixes, support_team_plan
from flightscore.operators.scoring import rank_daily, with_row_id
from flightscore.sources.storage import materialize
from flightscore.sources.tables import FLIGHTS, PNR_FLIGHTS

TODAY = dt.date(2025, 1, 27)
DAY = dt.timedelta(days=1)
KEY = "company_id string, flight_number long, scheduled_departure_date_local date"


def test_teams_go_to_the_hardest_departures(spark, partitions):
    rng, rows = random.Random(2), []
    for _ in range(600):
        day = TODAY + rng.randrange(2) * DAY
        at = None if rng.random() < 0.05 else dt.datetime.combine(day, dt.time()) + dt.timedelta(minutes=10 * rng.randrange(144))
        rows.append((rng.choice(["XA", "XB"]), rng.randrange(400), day, rng.choice(["HUB"] * 5 + ["hub", None]), at,
                     rng.randrange(1, 90), rng.choice(["Difficult"] * 4 + ["Medium"])))
    df = spark.createDataFrame(rows, f"{KEY}, scheduled_departure_station_code string, scheduled_departure_datetime_local timestamp_ntz, "
                                     "daily_rank int, difficulty_class string")
    best = {}
    for c, n, day, station, at, rank, kind in rows:
        if kind == "Difficult" and station and at:
            best[c, n, day] = min(best.get((c, n, day), (99, at, station)), (rank, at, station))
    want, busy = {}, {}
    for (c, n, day), (rank, at, station) in sorted(best.items(), key=lambda x: (x[1][0], x[1][1], x[0])):
        free = [t for t in range(1, 6) if all(abs(at - b) >= dt.timedelta(hours=1) for b in busy.get((station, day, t), []))]
        want[c, n, day] = (station, at, rank, free[0] if free else None)
        if free:
            busy.setdefault((station, day, free[0]), []).append(at)
    got = {tuple(r[:3]): tuple(r[3:]) for r in support_team_plan(df).collect()}
    assert got == want and None in {r[3] for r in want.values()}
    assert support_team_plan(df.limit(0)).count() == 0


def test_a_longer_turn_is_placed_among_the_other_flights(spark, partitions):
    rng, rows = random.Random(4), []
    for n in range(60):
        day = TODAY + (n % 3 > 0) * DAY if n else TODAY - DAY
        tight = int(rng.random() < 0.4 or n == 0)
        pressure = rng.choice([None, 1.25, 1.5, 2.0]) if tight else rng.choice([None, 0.5, 0.75, 1.0])
        values = dict.fromkeys(FEATURES, 0.0) | {f: float(rng.randrange(4)) for f in FEATURES}
        values |= {"ground_time_pressure": pressure, "insufficient_ground_time": tight, "high_stress_flight": tight * rng.randrange(2)}
        rows.append(("XA", n, day, *[values[f] for f in FEATURES]))
    types = {"insufficient_ground_time": "int", "high_stress_flight": "int"}
    schema = KEY + "".join(f", {f} {types.get(f, 'double')}" for f in FEATURES)

    def scores(rows):
        done = rank_daily(materialize(with_row_id(spark.createDataFrame(rows, schema))))
        return {r["flight_number"]: (r["difficulty_score"], r["daily_rank"], r["difficulty_class"]) for r in done.collect()}

    scored = rank_daily(materialize(with_row_id(spark.createDataFrame(rows, schema))))
    before = scores(rows)
    got = {r["flight_number"]: tuple(r[3:]) for r in ground_time_fixes(scored).collect()}
    place = lambda f: 3 + FEATURES.index(f)
    assert set(got) == {r[1] for r in rows if r[place("insufficient_ground_time")]}
    value = lambda r, f: float("inf") if r[place(f)] is None else r[place(f)]
    for own in (r for r in rows if r[1] in got):
        others = [r for r in rows if r[2] == own[2] and r[1] != own[1]]
        new = [*own]
        new[place("ground_time_pressure")], new[place("insufficient_ground_time")], new[place("high_stress_flight")] = 1.0, 0, 0
        below = sum(value(r, f) < value(new, f) for f in FEATURES for r in others)
        score = 100 * below / 12 / len(others) if others else 0.0
        rank = 1 + sum(before[r[1]][0] > score + 1e-9 for r in others)
        share = (rank - 1) / max(1, len(others))
        assert got[own[1]][:3] == before[own[1]]
        assert got[own[1]][3:] == (pytest.approx(score), rank, "Difficult" if share <= 0.2 else "Medium" if share <= 0.7 else "Easy")
        assert got[own[1]][3] <= before[own[1]][0] and got[own[1]][4] >= before[own[1]][1]


def test_passenger_forecast_learns_from_the_past_only(spark):
    rng, flights, bookings = random.Random(6), [], []
    for n in range(400):
        day = TODAY + (n % 20 - 14) * DAY
        flights += [("XA", n, day)] * (1 + n % 2)
        for _ in range(rng.randrange(10, 60)):
            bookings.append(("XA", n, day, None if rng.random() < 0.02 else day - rng.randrange(1, 11) * DAY, rng.choice([1, 2, None])))
    flights.append(("XB", 1, TODAY + DAY))
    table = lambda schema, columns, rows: spark.createDataFrame(
        [tuple(dict(zip(columns, r)).get(c) for c in schema.names) for r in rows], schema)
    columns = ["company_id", "flight_number", "scheduled_departure_date_local", "pnr_creation_date", "total_pax"]
    flown = table(FLIGHTS, columns, flights)

    def forecast(rows):
        return {tuple(r[:3]): tuple(r[3:]) for r in passenger_forecast(flown, table(PNR_FLIGHTS, columns, rows), TODAY).collect()}

    known = [b for b in bookings if b[3] is None or b[3] <= TODAY]
    got = forecast(bookings)
    assert got == forecast(known)
    booked, final = Counter(), Counter()
    for rows, total in ((known, booked), (bookings, final)):
        for *key, _, pax in rows:
            total[tuple(key)] += pax or 0
    assert {k: v[0] for k, v in got.items()} == {k: booked[k] for k in {f for f in flights if f[2] > TODAY}}
    error = lambda i: sum(abs(v[i] - final[k]) for k, v in got.items()) / len(got)
    assert error(1) < 0.6 * error(0) + 0.5 and all(v[1] >= v[0] for v in got.values())
    assert set(forecast([]).values()) == {(0, 0.0)}
    assert passenger_forecast(flown.limit(0), table(PNR_FLIGHTS, columns, bookings), TODAY).count() == 0
