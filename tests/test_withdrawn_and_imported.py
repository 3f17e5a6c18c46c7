"""Stores follow inputs that lose days, leave alone what has not changed, and import CSV without loss."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from conftest import data_root
from flightscore.functions.features import DAY
from flightscore.plans import jobs, runs
from flightscore.sources.tables import SCHEMAS, SCORING_INPUTS, read_csv_table, read_table, table_path
from flightscore.streaming import status
from test_late_data import copy_tables, folder, rows


@pytest.fixture(scope="module")
def small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def shorter(spark, small) -> str:
    """The tables without the flights of one day."""
    return copy_tables(spark, small, flights=lambda df: df.where(f"NOT coalesce({DAY} = '2025-01-27', false)"))


def files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if "checkpoints" not in d}


def test_withdrawn_days_leave_the_scores(spark, small, shorter):
    run, out = runs.incremental_daily_scoring, folder()
    assert run(spark, small, out).count() > run(spark, shorter, out).count()
    assert rows(run(spark, shorter, out)) == rows(run(spark, shorter, folder()))
    assert rows(run(spark, small, out)) == rows(run(spark, small, folder()))


def test_withdrawn_days_leave_the_merged_flights(spark, small, shorter):
    tables, out = copy_tables(spark, small), folder()
    before = runs.flight_status_upsert(spark, tables, out).count()
    read_table(spark, shorter, "flights").write.mode("overwrite").parquet(table_path(tables, "flights"))
    merged = runs.flight_status_upsert(spark, tables, out)
    assert merged.count() < before and rows(merged) == rows(runs.flight_status_upsert(spark, tables, folder()))


def test_morning_reports_leave_withdrawn_days_out(spark, small, shorter):
    out, fresh = folder(), folder()
    runs.morning_report_run(spark, small, "2025-01-27", out)
    again = runs.morning_report_run(spark, shorter, "2025-01-27", out)
    assert {r[0] for r in again.select(DAY).collect()} <= {dt.date(2025, 1, 28)}
    runs.morning_report_run(spark, shorter, "2025-01-27", fresh)
    published = [rows(spark.read.parquet(os.path.join(path, "reports", "2025-01-27", "route_patterns"))) for path in (out, fresh)]
    assert published[0] == published[1]


def test_rescoring_equals_fresh_scores_over_the_merged_flights(spark, small):
    """Half of the messages come later; then nothing new comes."""
    parts = copy_tables(spark, small, flight_updates=lambda df: df.where("update_id % 2 = 0"))
    out = folder()
    runs.status_rescoring_run(spark, parts, out)
    rest = spark.read.parquet(table_path(small, "flight_updates")).where("update_id % 2 = 1")
    rest.write.mode("append").parquet(table_path(parts, "flight_updates"))
    got = runs.status_rescoring_run(spark, parts, out)
    merged = status.apply_status(read_table(spark, small, "flights"), status.times_aggregate(read_table(spark, small, "flight_updates")))
    fresh = copy_tables(spark, small, flights=lambda df: merged)
    want = rows(jobs.daily_scores(spark, fresh).select(got.columns))
    assert rows(got) == want
    before = files(out)
    assert rows(runs.status_rescoring_run(spark, parts, out)) == want and files(out) == before


def test_a_file_without_usable_lines_loses_its_old_ones(spark, small):
    lines = spark.read.parquet(table_path(small, "flights_raw"))
    name = lines.groupBy("source_file").count().orderBy(F.desc("count"), "source_file").first()[0]
    day = F.when(F.col("source_file") != name, F.col(DAY)).otherwise("soon")
    broken = copy_tables(spark, small, flights_raw=lambda df: df.withColumn(DAY, day))
    out = folder()
    runs.raw_flights_ingest(spark, small, out)
    runs.raw_flights_ingest(spark, broken, out)
    stored = spark.read.parquet(os.path.join(out, "flights")).where("line_number IS NOT NULL")
    assert stored.where(F.col("source_file") == name).count() == 0
    assert stored.count() == runs.raw_flights_ingest(spark, broken, folder()).count()


def export(path, name, lines, columns=None):
    """A CSV export made up for the test."""
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, f"{name}.csv"), "w", newline="") as f:
        f.write("\n".join([",".join(columns or SCHEMAS[name].names), *lines]) + "\n")


@pytest.fixture
def exports(tmp_path):
    path = str(tmp_path / "exports")
    for name in SCORING_INPUTS:
        export(path, name, [])
    export(path, "pnr_remarks", ['1,"a, ""b""\nc\r\n d ",AAA,2025-01-01', '2,"",NA,soon', "3,, x ,"],
           ["flight_number", "special_service_request", "record_locator", "pnr_creation_date"])
    return path


def test_csv_keeps_text_and_replaces_the_stored_tables(spark, exports):
    out = folder()
    for _ in range(2):
        report = {(r[0], r[1]): tuple(r)[2:] for r in runs.csv_import_run(spark, exports, out).collect()}
    stored = read_table(spark, out, "pnr_remarks").orderBy("flight_number").collect()
    assert [tuple(r) for r in stored] == [("AAA", dt.date(2025, 1, 1), 1, 'a, "b"\nc\r\n d '), ("NA", None, 2, ""), (" x ", None, 3, None)]
    assert report["pnr_remarks", "special_service_request"] == ("string", 3, 2, 2)
    assert report["pnr_remarks", "pnr_creation_date"] == ("date", 3, 1, 1)
    assert report["flights", "actual_departure_datetime_local"] == ("timestamp_ntz", 0, 0, 0) and len(report) == 36


def test_bad_exports_fail_and_leave_the_stored_tables(spark, exports):
    out = folder()
    runs.csv_import_run(spark, exports, out)
    export(exports, "bags", ["1,XA,1,someday,2025-01-01,Origin"])
    with pytest.raises(PySparkException):
        runs.csv_import_run(spark, exports, out)
    export(exports, "bags", [], ["company_id"])
    with pytest.raises(ValueError, match="bag_tag_unique_number"):
        runs.csv_import_run(spark, exports, out)
    assert read_table(spark, out, "pnr_remarks").count() == 3


def test_large_csv_files_are_read_in_parts(spark, tmp_path):
    """Made-up exports: one file of plain and quoted records, and one with a line break inside a text."""
    path, columns = str(tmp_path / "pnr_remarks.csv"), SCHEMAS["pnr_remarks"].names
    export(path, "plain", [f'R{i},2025-01-01,{i},"a, ""{i}"""' for i in range(5000)], columns)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        table = read_csv_table(spark, path, "pnr_remarks")
        assert table.rdd.getNumPartitions() > 5
        texts = {r.flight_number: r.special_service_request for r in table.collect()}
        assert texts == {i: f'a, "{i}"' for i in range(5000)}
        export(path, "broken", ['X,2025-01-01,-1,"b', 'c,""d"""', 'Y,2025-01-01,-2,e'], columns)
        table = read_csv_table(spark, path, "pnr_remarks")
        assert table.rdd.getNumPartitions() > 5
        assert {r.flight_number: r.special_service_request for r in table.collect()} == texts | {-1: 'b\nc,"d"', -2: "e"}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
