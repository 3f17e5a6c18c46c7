"""What can be done about hard departures: teams to assign, and turns to lengthen."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightscore.functions.features import DAY, FEATURES, KEY, ORIGIN, SCHED_DEP
from flightscore.functions.ranking import count_around
from flightscore.operators.scoring import difficulty_class
from flightscore.sources.storage import materialize

#: Support teams of a station, and the minutes before a departure that one is needed for.
TEAMS, TEAM_MINUTES = 5, 60
SERVED_BY = ["daily_rank", SCHED_DEP, "company_id", "flight_number"]


def support_team_plan(scored: DataFrame, teams: int = TEAMS, minutes: int = TEAM_MINUTES) -> DataFrame:
    """Give each station's Difficult departures of a day a support team, hardest first.

    A departure gets the lowest numbered team that is free for all of the `minutes` before it,
    or null. Of a flight's several rows the hardest counts. Rows without a station or a
    scheduled departure are left out.

    Of the departures of one moment only the first `teams` can get a team: they get different
    ones, or there was none left. So a station and day sends at most that many rows for each
    minute of its schedule to one task, however many flights it has.
    """
    shown = [*KEY, ORIGIN, SCHED_DEP, "daily_rank"]
    hard = scored.where((F.col("difficulty_class") == "Difficult") & F.col(ORIGIN).isNotNull() & F.col(SCHED_DEP).isNotNull())
    one = hard.groupBy(*KEY).agg(F.min(F.struct("daily_rank", SCHED_DEP, ORIGIN)).alias("_row"))
    departures = materialize(one.select(*KEY, f"_row.{ORIGIN}", f"_row.{SCHED_DEP}", "_row.daily_rank"))
    place = F.row_number().over(Window.partitionBy(ORIGIN, DAY, SCHED_DEP).orderBy(*SERVED_BY))
    need = pd.Timedelta(minutes=minutes)

    def assign(day: pd.DataFrame) -> pd.DataFrame:
        day = day.sort_values(SERVED_BY)
        busy: list[list[pd.Timestamp]] = [[] for _ in range(teams)]
        given = []
        for at in day[SCHED_DEP]:
            free = next((k for k, taken in enumerate(busy) if all(abs(at - t) >= need for t in taken)), None)
            if free is not None:
                busy[free].append(at)
            given.append(free)
        return day.assign(team=pd.array([None if k is None else k + 1 for k in given], dtype="Int32"))[[*KEY, "team"]]

    schema = ", ".join(f"{c} {departures.schema[c].dataType.simpleString()}" for c in KEY) + ", team int"
    planned = departures.withColumn("_place", place).where(F.col("_place") <= teams).drop("_place").groupBy(ORIGIN, DAY).applyInPandas(assign, schema)
    return departures.join(planned, KEY, "left").select(*shown, "team")


def ground_time_fixes(scored: DataFrame) -> DataFrame:
    """For each departure with too little ground time, its difficulty had it just the minimum.

    Its turn pressure would be 1, and neither the flag for insufficient ground time nor the
    one for high stress would be set. All other rows of the day stay as they are, so the new
    values are placed among theirs. `scored` is the table of daily scores.
    """
    pressure, tight, stress = "ground_time_pressure", "insufficient_ground_time", "high_stress_flight"
    # One row per calendar day.
    days = scored.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("_n"), F.count(pressure).alias("_known"), F.count_if(F.col(pressure) < 1).alias("_easy"),
        F.count_if(F.col(tight) == 0).alias("_not_tight"), F.count_if(F.col(stress) == 0).alias("_not_stressed"))
    # The sum of the row's twelve places, of which the score is a multiple.
    places = F.round(F.col("difficulty_score") * (F.col("_n") - 1) * len(FEATURES) / 100).cast("long")
    results = ["difficulty_score", "daily_rank", "difficulty_class"]
    rows = materialize(scored.join(F.broadcast(days), DAY).select(*KEY, *results, pressure, tight, stress, *days.columns[1:], places.alias("_places")))

    changed = count_around(rows.where(F.col(tight) == 1), rows.select(DAY, pressure), [DAY], pressure)
    own = lambda condition: F.coalesce(condition, F.lit(False)).cast("long")
    lost = (F.coalesce("n_below", "_known") + F.col("_not_tight") + F.when(F.col(stress) == 1, F.col("_not_stressed")).otherwise(0))
    gained = F.col("_easy") - own(F.col(pressure) < 1)
    changed = changed.withColumn("_new", F.col("_places") - lost + gained).drop("n_below", "n_above")
    higher = F.col("n_above") - own(F.col("_places") > F.col("_new"))
    placed = count_around(changed, rows.select(DAY, F.col("_places").alias("_new")), [DAY], "_new").withColumn("_higher", higher)
    several = F.col("_n") > 1
    return placed.select(
        *KEY, *results,
        F.when(several, F.col("_new") * 100.0 / ((F.col("_n") - 1) * len(FEATURES))).otherwise(0.0).alias("new_score"),
        (F.col("_higher") + 1).cast("int").alias("new_rank"),
        difficulty_class(F.when(several, F.col("_higher").cast("double") / (F.col("_n") - 1)).otherwise(0.0)).alias("new_class"))
