"""Reports over five made-up scored flights, with nulls and ties; all results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from flightscore.operators import insights

D1, D2 = dt.date(2025, 1, 6), dt.date(2025, 1, 7)
COLUMNS = ("company_id string, flight_number long, scheduled_departure_date_local date, scheduled_arrival_station_code string, hour int, "
           "difficulty_score double, difficulty_class string, daily_rank int, primary_driver string, delay_minutes double, "
           "load_factor double, ground_time_pressure double, insufficient_ground_time int, is_international int")
FLIGHTS = [
    ("XA", 1, D1, "AAA", 8, 80.0, "Difficult", 1, "load_factor", 30.0, 0.9, 1.5, 1, 1),
    ("XA", 2, D1, "AAA", 8, 60.0, "Medium", 2, "ssr_intensity", 10.0, 0.5, 0.5, 0, 0),
    ("XA", 3, D1, "BBB", 9, 20.0, "Easy", 3, "aircraft_size", None, None, None, 0, 0),
    ("XA", 1, D2, "BBB", None, 80.0, "Difficult", 1, "load_factor", 50.0, 0.7, 1.0, 1, 0),
    ("XA", 2, D2, None, 9, 40.0, "Easy", 2, "aircraft_size", -5.0, 0.5, 0.5, 0, 0),
]
ROOT_200 = 200**0.5

WANT = {
    "destination_difficulty": [("AAA", 70, 14.14, 2, 0.5, 20, 0.7, 1), ("BBB", 50, 42.43, 2, 0.5, 50, 0.7, 1)],
    "primary_driver_counts": [("load_factor", 2)],
    "hourly_pattern": [(8, 70, ROOT_200, 0.5), (9, 30, ROOT_200, 0)],
    "class_performance": [("Difficult", 40, 14.14, 2, 0.8, 1.25), ("Easy", -5, None, 2, 0.5, 0.5), ("Medium", 10, None, 1, 0.5, 0.5)],
    "difficult_destination_counts": [("AAA", 1), ("BBB", 1)],
    "delay_by_class": [(1, "Easy", -5), (2, "Medium", 10), (3, "Difficult", 40)],
    "class_distribution": [("Difficult", 2, 40), ("Easy", 2, 40), ("Medium", 1, 20)],
    "delay_trend_fit": [(1275 / 1100, 21.25 - 65 * 1275 / 1100, 4)],
    "delay_box_stats": [("Difficult", 2, 35, 40, 45, 10, 30, 50, 0), ("Easy", 1, -5, -5, -5, 0, -5, -5, 0), ("Medium", 1, 10, 10, 10, 0, 10, 10, 0)],
    "summary_stats": [(5, 2, 1, 2, 56, 21.25, 40, 0.65, 2, 1)],
    "repeat_difficult_flights": [("XA", 1, 2, 2, 1, 80), ("XA", 2, 2, 0, 0, 50), ("XA", 3, 1, 0, 0, 20)],
    "weekly_driver_trend": [(D1, "load_factor", 2, 1)],
    "busiest_day": [(D1, 3)],
    "business_impact": [(0.4, 40, 84_680, 677_440, 50_808_000)],
    "impact_sensitivity": [(0.1, 25_404_000), (0.15, 38_106_000), (0.2, 50_808_000), (0.25, 63_510_000)],
}


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(FLIGHTS, COLUMNS).coalesce(2).cache()


@pytest.mark.parametrize("report", WANT)
def test_report(scored, report):
    got = sorted(map(tuple, getattr(insights, report)(scored).collect()))
    assert len(got) == len(WANT[report])
    for row, want in zip(got, WANT[report]):
        assert [pytest.approx(w) if isinstance(w, (int, float)) else w for w in want] == [*row]
