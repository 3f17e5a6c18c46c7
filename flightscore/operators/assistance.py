"""Special service requests of single departures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightscore.functions.features import DAY, KEY

BOOKING = ["record_locator", "flight_number", "pnr_creation_date"]


def _same_booking(a: str, b: str) -> F.Column:
    return ((F.col(f"{a}.record_locator") == F.col(f"{b}.record_locator")) & (F.col(f"{a}.flight_number") == F.col(f"{b}.flight_number"))
            & F.col(f"{a}.pnr_creation_date").eqNullSafe(F.col(f"{b}.pnr_creation_date")))


def _requests(remarks: DataFrame) -> DataFrame:
    """Remarks with a request, equal ones of a booking counted, in upper case and without outer spaces."""
    request = F.upper(F.trim("special_service_request")).alias("request")
    return (remarks.where(F.col("special_service_request").isNotNull())
            .groupBy(*BOOKING, request).agg(F.count(F.lit(1)).alias("requests")).alias("r"))


def assistance_by_departure(remarks: DataFrame, bookings: DataFrame) -> DataFrame:
    """Number of requests per departure and kind of request.

    Remarks name no day. The booking they belong to does: it has the same locator, flight
    number and creation date, where two missing dates are equal. A booking on several
    departures counts for each of them, and a repeated booking row only once.
    """
    links = bookings.select(*BOOKING, "company_id", DAY).distinct().alias("b")
    return (_requests(remarks).join(links, _same_booking("r", "b"))
            .groupBy(*[F.col(f"b.{c}").alias(c) for c in KEY], "request").agg(F.sum("requests").alias("requests")))


def unassigned_requests(remarks: DataFrame, bookings: DataFrame) -> DataFrame:
    """Requests whose booking is on no departure: one row per kind with their number."""
    found = _requests(remarks).join(bookings.select(*BOOKING).alias("b"), _same_booking("r", "b"), "left_anti")
    return found.groupBy("request").agg(F.sum("requests").alias("requests"))
