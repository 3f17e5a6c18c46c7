"""Typed loading of flight rows that arrive as text exports.

Every value is parsed with a strict layout check first and a non-failing cast second,
so an odd value becomes null instead of failing the job, and a line whose departure
day is unusable is set aside (quarantined) rather than loaded with a null key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightscore.sources.tables import FLIGHTS

TIME_COLUMNS = [f.name for f in FLIGHTS.fields if f.dataType.typeName() == "timestamp_ntz"]
NUMBER_COLUMNS = [f.name for f in FLIGHTS.fields if f.dataType.typeName() == "long"]
DAY_COLUMN = "scheduled_departure_date_local"

DAY_LAYOUT = r"^\d{4}-\d{2}-\d{2}$"
TIME_LAYOUT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}(:\d{2})?)$"
NUMBER_LAYOUT = r"^-?\d+(\.0)?$"


def _not_header(raw: DataFrame) -> DataFrame:
    return raw.where(F.coalesce(F.col("company_id") != "company_id", F.lit(True)))


def parsed_day(text: F.Column) -> F.Column:
    """A real calendar date written yyyy-MM-dd, else null."""
    return F.when(text.rlike(DAY_LAYOUT), F.try_to_date(text, "yyyy-MM-dd"))


def parsed_time(text: F.Column) -> F.Column:
    """A real local time written yyyy-MM-dd HH:mm:ss or yyyy-MM-ddTHH:mm[:ss], else null."""
    return F.when(text.rlike(TIME_LAYOUT), F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"))


def parsed_number(text: F.Column) -> F.Column:
    """An integer, optionally with a '.0' suffix, ignoring surrounding spaces; else null."""
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_LAYOUT), F.regexp_replace(t, r"\.0$", "").try_cast("long"))


def ingest_flights(raw: DataFrame) -> DataFrame:
    """Typed flight rows from text lines whose day is usable (source_file, line_number,
    then the flights columns)."""
    lines = _not_header(raw)
    day = parsed_day(F.col(DAY_COLUMN))
    cols = []
    for f in FLIGHTS.fields:
        c = F.col(f.name)
        if f.name == DAY_COLUMN:
            v = day
        elif f.name in TIME_COLUMNS:
            v = parsed_time(c).cast("timestamp_ntz")
        elif f.name in NUMBER_COLUMNS:
            v = parsed_number(c)
        else:
            v = F.when(c != "", c)
        cols.append(v.cast(f.dataType).alias(f.name))
    return lines.where(day.isNotNull()).select("source_file", "line_number", *cols)


def quarantined_lines(raw: DataFrame) -> DataFrame:
    """Non-header lines whose departure day is empty, missing or not a yyyy-MM-dd date."""
    lines = _not_header(raw)
    return lines.where(parsed_day(F.col(DAY_COLUMN)).isNull()).select(
        "source_file", "line_number", F.col(DAY_COLUMN).alias("raw_day"))


def unusable_files(raw: DataFrame) -> DataFrame:
    """The names of files without a usable line."""
    usable = F.max(parsed_day(F.col(DAY_COLUMN)).isNotNull() & F.coalesce(F.col("company_id") != "company_id", F.lit(True)))
    return raw.groupBy("source_file").agg(usable.alias("usable")).where("NOT usable").select("source_file")
