"""The airline input tables: declared schemas and typed, by-name reading.

Every table is read by column name and cast to its declared type, so a file whose
columns come in another order, or with extra columns, reads the same; a missing
required column fails the read instead of yielding nulls.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, D = T.StringType(), T.LongType(), T.DateType()
NTZ, TS = T.TimestampNTZType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FLIGHTS = _schema(
    ("company_id", S), ("flight_number", L), ("scheduled_departure_date_local", D),
    ("scheduled_departure_station_code", S), ("scheduled_arrival_station_code", S),
    ("scheduled_departure_datetime_local", NTZ), ("scheduled_arrival_datetime_local", NTZ),
    ("actual_departure_datetime_local", NTZ), ("actual_arrival_datetime_local", NTZ),
    ("total_seats", L), ("fleet_type", S), ("carrier", S),
    ("scheduled_ground_time_minutes", L), ("minimum_turn_minutes", L),
)
PNR_FLIGHTS = _schema(
    ("record_locator", S), ("company_id", S), ("flight_number", L),
    ("scheduled_departure_date_local", D), ("pnr_creation_date", D), ("total_pax", L),
    ("lap_child_count", L), ("basic_economy_ind", L), ("is_child", S), ("is_stroller_user", S),
)
PNR_REMARKS = _schema(
    ("record_locator", S), ("pnr_creation_date", D), ("flight_number", L),
    ("special_service_request", S),
)
BAGS = _schema(
    ("bag_tag_unique_number", S), ("company_id", S), ("flight_number", L),
    ("scheduled_departure_date_local", D), ("bag_tag_issue_date", D), ("bag_type", S),
)
AIRPORTS = _schema(("airport_iata_code", S), ("iso_country_code", S))
FLIGHT_UPDATES = _schema(
    ("update_id", L), ("received_at", TS), ("company_id", S), ("flight_number", L),
    ("scheduled_departure_date_local", D), ("status", S),
    ("actual_departure_datetime_local", NTZ), ("actual_arrival_datetime_local", NTZ),
    ("source_system", S),
)
FLIGHTS_RAW = _schema(("source_file", S), ("line_number", L),
                      *[(f.name, S) for f in FLIGHTS.fields])

SCHEMAS: dict[str, T.StructType] = {
    "flights": FLIGHTS,
    "pnr_flights": PNR_FLIGHTS,
    "pnr_remarks": PNR_REMARKS,
    "bags": BAGS,
    "airports": AIRPORTS,
    "flight_updates": FLIGHT_UPDATES,
    "flights_raw": FLIGHTS_RAW,
}

# The five tables the scoring reads, in reporting order.
SCORING_INPUTS = ["flights", "pnr_flights", "pnr_remarks", "bags", "airports"]

# Columns a table cannot do without; any other declared column may be absent and reads as null.
REQUIRED: dict[str, list[str]] = {
    "flights": [f.name for f in FLIGHTS.fields],
    "pnr_flights": ["record_locator", "company_id", "flight_number", "scheduled_departure_date_local",
                    "total_pax", "lap_child_count", "basic_economy_ind", "is_child",
                    "is_stroller_user"],
    "pnr_remarks": ["flight_number", "special_service_request"],
    "bags": ["company_id", "flight_number", "scheduled_departure_date_local",
             "bag_tag_unique_number", "bag_type"],
    "airports": ["airport_iata_code", "iso_country_code"],
    "flight_updates": [f.name for f in FLIGHT_UPDATES.fields],
    "flights_raw": [f.name for f in FLIGHTS_RAW.fields],
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


#: CSV options that keep text as it is.
KEEP_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: What the reader puts in for a missing value. With the default, a quoted empty text would be null as well.
NO_VALUE = "\0no value\0"
#: A line that is one whole record: every field is free of quotes or quoted from end to end.
FIELD = r'''(?:"[^"\r]*+(?:""[^"\r]*+)*+"|[^",\r]*+)'''
WHOLE_RECORD = rf"^(?!\s+$){FIELD}(?:,{FIELD})*+\r?$"
STRICT_COLUMNS = {"scheduled_departure_date_local"}


def conform(df: DataFrame, name: str, lenient: bool = False) -> DataFrame:
    """Select the declared columns of table `name` by name and cast them to their types.

    With `lenient`, text that does not parse becomes null, except the departure day,
    which identifies the flight: a bad day still fails the read."""
    schema = SCHEMAS[name]
    present = set(df.columns)
    missing = [c for c in REQUIRED[name] if c not in present]
    if missing:
        raise ValueError(f"table {name} lacks required columns {missing}")

    def typed(f: T.StructField):
        if f.name not in present:
            return F.lit(None).cast(f.dataType)
        if lenient and f.name not in STRICT_COLUMNS:
            return F.col(f.name).try_cast(f.dataType)
        return F.col(f.name).cast(f.dataType)

    return df.select(*[typed(f).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table `name` stored as Parquet under directory `base`."""
    return conform(spark.read.parquet(table_path(base, name)), name)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a CSV export with a header: every column as text, then typed by name.

    Quoted text may hold commas, line breaks and doubled quotes, and a quoted empty text is
    not null. A column that is missing, or files of one export whose columns differ in order,
    fail the read, as does an unreadable departure day; other unreadable values become null.
    Files are read in parts by several tasks. Only a file with a line break inside its text, where
    no part could tell where a record begins, is read by one task.
    """
    reader = (spark.read.option("header", True).option("inferSchema", False).option("enforceSchema", False)
              .option("escape", '"').option("nullValue", NO_VALUE).options(**KEEP_TEXT))
    file = F.col("_metadata.file_path")
    lines = spark.read.option("lineSep", "\n").text(path)
    broken = [r[0] for r in lines.where(~F.col("value").rlike(WHOLE_RECORD)).select(file).distinct().collect()]
    raw = reader.option("multiLine", False).csv(path)
    if broken:
        whole = reader.option("multiLine", True).csv(path)
        raw = raw.where(~file.isin(broken)).unionByName(whole.where(file.isin(broken)))
    missing = [c for c in SCHEMAS[name].names if c not in raw.columns]
    if missing:
        raise ValueError(f"the export of {name} lacks columns {missing}")
    return conform(raw, name, lenient=True)


@dataclass(frozen=True)
class Inputs:
    """The five scoring inputs as DataFrames."""

    flights: DataFrame
    pnr_flights: DataFrame
    pnr_remarks: DataFrame
    bags: DataFrame
    airports: DataFrame


def load_inputs(spark: SparkSession, base: str) -> Inputs:
    return Inputs(*(read_table(spark, base, n) for n in SCORING_INPUTS))


def input_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """One row per scoring input: (seq, table_name, row_count), repeated rows included.

    The five counts are one union of global aggregates, so Spark runs them as a single job.
    """
    parts = [
        read_table(spark, base, n).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(i).alias("seq"), F.lit(n).alias("table_name"), "row_count")
        for i, n in enumerate(SCORING_INPUTS, start=1)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
