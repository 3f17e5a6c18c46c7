"""Days from which a route's usual delay changed for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightscore.functions.features import DAY
from flightscore.operators.totals import ROUTE, delay_seconds

#: Days that a level lasts at least, and what a cut must save: so many variances times ln(days).
LEAST_DAYS, PENALTY = 7, 2.0


def level_cuts(values: np.ndarray) -> list[int]:
    """Where to cut a series so that the squared deviations from the segments' means, plus the
    price of the cuts, are least. Of equal solutions the one with fewest, then earliest cuts.

    Worked out from the end: `cost[i]` is the least cost of the series from `i` on.
    """
    m = len(values)
    centred = values - values.mean()
    sums, squares = np.concatenate([[0], np.cumsum(centred)]), np.concatenate([[0], np.cumsum(centred**2)])
    price, slack = PENALTY * squares[m] / m * np.log(m), 1e-9 * squares[m]
    if np.ptp(values) <= 1e-9 * max(1.0, np.abs(values).max()):
        return []
    cost, cuts, following = np.full(m + 1, np.inf), np.zeros(m + 1, int), np.full(m + 1, m)
    for i in range(m - LEAST_DAYS, -1, -1):
        ends = np.append(np.arange(i + LEAST_DAYS, m - LEAST_DAYS + 1), m)
        within = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = within + np.where(ends < m, price + cost[ends], 0)
        number = np.where(ends < m, 1 + cuts[ends], 0)
        good = np.flatnonzero(total <= total.min() + slack)
        best = min(good, key=lambda k: (number[k], ends[k]))
        cost[i], cuts[i], following[i] = total[best], number[best], ends[best]
    found, at = [], following[0]
    while at < m:
        found.append(int(at))
        at = following[at]
    return found


def delay_level_shifts(flights: DataFrame) -> DataFrame:
    """One row per lasting change of a route's mean daily delay: the first day of the new level
    and the mean delay of the levels before and after it.

    Flights shrink to one row per route and day first, so a group holds at most one row per
    calendar day. Rows without a day or with a null in the route, and days without a known
    delay, are left out. A route needs twice LEAST_DAYS days.
    """
    present = F.expr(" AND ".join(f"{c} IS NOT NULL" for c in [*ROUTE, DAY]))
    daily = (flights.where(present).groupBy(*ROUTE, DAY).agg((F.sum(delay_seconds()) / (60.0 * F.count(delay_seconds()))).alias("delay"))
             .where("delay IS NOT NULL"))

    def shifts(route: pd.DataFrame) -> pd.DataFrame:
        route = route.sort_values(DAY, ignore_index=True)
        cuts = level_cuts(route["delay"].to_numpy()) if len(route) >= 2 * LEAST_DAYS else []
        means = [float(part.mean()) for part in np.split(route["delay"].to_numpy(), cuts)]
        return route.loc[cuts, [*ROUTE, DAY]].rename(columns={DAY: "shift_date"}).assign(delay_before=means[:-1], delay_after=means[1:])

    columns = ", ".join(f"{c} {flights.schema[c].dataType.simpleString()}" for c in ROUTE)
    return daily.groupBy(*ROUTE).applyInPandas(shifts, f"{columns}, shift_date date, delay_before double, delay_after double")
