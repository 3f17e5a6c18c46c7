"""Within-day ranking of the twelve features into a 0-100 difficulty score.

`batch` profile: each feature's rank is its average-of-ties percentile within the day
((below + (equal + 1) / 2) / non-null count, 0.5 for a null); the score is 100 x the
mean rank; the daily rank is dense by score; the percentile is again average-of-ties;
the class cuts at 0.20 and 0.70.

`daily` profile: each feature's rank is a percent rank (nulls rank last), the score is
100 x their mean, the daily rank has gaps and the percentile is a percent rank.

Scores are summed as exact integers over a common denominator per day, so two
flights whose rank sums are equal always get the same score and the same daily rank.
Every statistic comes from `attach_rank_stats`, which spreads a day over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightscore.functions.features import DAY, FEATURES
from flightscore.functions.ranking import attach_rank_stats
from flightscore.sources.storage import materialize

CLASS_CUTS = (0.20, 0.70)
# Only these batch features can be null; every other one is always filled.
BATCH_NULLABLE = ("ground_time_pressure", "load_factor")
RESULT_COLUMNS = ["difficulty_score", "daily_rank", "daily_percentile", "difficulty_class"]


def difficulty_class(percentile: Column, cuts: tuple[float, float] = CLASS_CUTS) -> Column:
    """'Difficult' up to the first cut, 'Medium' up to the second, else 'Easy' (also for null)."""
    return (F.when(percentile <= cuts[0], "Difficult").when(percentile <= cuts[1], "Medium")
            .otherwise("Easy"))


ROW_ID = "_row_id"


def with_row_id(df: DataFrame) -> DataFrame:
    """Tag rows with an id. Call on a table just before it is materialized, so the ids
    are written with the rows and never recomputed differently."""
    return df.withColumn(ROW_ID, F.monotonically_increasing_id())


def _feature_standings(table: DataFrame, features: list[str], standing: Column) -> DataFrame:
    """For each row with a day: its id, day and for every feature `_r{i}`, the `standing` computed
    from the rank statistics of the value, and `_c{i}`, the day's non-null count; also `_n`, the
    day's rows.

    All features go through one pipeline in long form (day, feature, value), so the
    statistics cost one set of shuffles however many features there are; the long rows
    then pivot back to one row per id.
    """
    entries = F.array(*[F.struct(F.lit(i).alias("_f"), F.col(c).cast("double").alias("_v"))
                        for i, c in enumerate(features)])
    dated = table.where(F.col(DAY).isNotNull())
    ranked = attach_rank_stats(dated.select(ROW_ID, DAY, F.inline(entries)), [DAY, "_f"], "_v", ROW_ID)
    per_row = ranked.select(ROW_ID, DAY, "_f", standing.alias("_s")).groupBy(ROW_ID).agg(
        F.first(DAY).alias(DAY), *[F.expr(f"max(if(_f = {i}, _s, null)) AS _r{i}") for i in range(len(features))])
    # One row per calendar day: a century has 36,525.
    days = dated.groupBy(DAY).agg(F.count(F.lit(1)).alias("_n"), *[F.count(f).alias(f"_c{i}") for i, f in enumerate(features)])
    return per_row.join(F.broadcast(days), DAY)


def _score_standing(scores: DataFrame) -> DataFrame:
    """Store the narrow table `scores` and add `_higher` (rows of the day with a larger `_z`),
    `_equal` and `_dhigher` (distinct larger values)."""
    ranked = attach_rank_stats(materialize(scores), [DAY], "_z", ROW_ID)
    return ranked.select(*scores.columns, F.expr("n_values - n_below - n_equal AS _higher"), F.expr("n_equal AS _equal"),
                         F.expr("n_distinct - distinct_below - 1 AS _dhigher"))


def _batch_ranks(table: DataFrame, features: list[str], nullable: tuple[str, ...]) -> DataFrame:
    """The row id, `<feature>_rank` of every feature, the exact sum of ranks `_z` over the day's
    denominator `_den`, and the feature that ranks highest, for each row with a day."""
    df = _feature_standings(table, features, F.col("n_below") * 2 + F.col("n_equal") + 1)
    # A rank is a fraction over twice the non-null count. The common denominator of a day is the
    # product of its row count and the counts of the features that can be null.
    counts = {f: f"cast(greatest(_c{features.index(f)}, 1) AS decimal(38,0))" for f in nullable} | {"": "cast(_n AS decimal(38,0))"}

    def scaled(i: int, f: str) -> str:
        own = f if f in nullable else ""
        others = "".join(f" * {c}" for g, c in counts.items() if g != own)
        return f"cast(coalesce(cast(_r{i} AS decimal(38,0)), {counts[own]}){others} AS decimal(38,0))"

    ranks = [f"coalesce(_r{i} / (2.0D * greatest(_c{i}, 1)), 0.5D) AS {f}_rank" for i, f in enumerate(features)]
    df = df.selectExpr(ROW_ID, DAY, "_n", *ranks, f"array({', '.join(scaled(i, f) for i, f in enumerate(features))}) AS _scaled",
                       f"cast({' * '.join(counts.values())} * {2 * len(features)} AS double) AS _den")
    names = ", ".join(f"'{f}'" for f in features)
    return df.selectExpr(ROW_ID, DAY, "_n", *[f"{f}_rank" for f in features], "_den",
                         "aggregate(_scaled, cast(0 AS decimal(38,0)), (a, x) -> cast(a + x AS decimal(38,0))) AS _z",
                         f"element_at(array({names}), cast(array_position(_scaled, array_max(_scaled)) AS int)) AS primary_driver")


def feature_ranks(table: DataFrame, features: list[str] = FEATURES, nullable: tuple[str, ...] = BATCH_NULLABLE) -> DataFrame:
    """Add `<feature>_rank` for every feature and `primary_driver`, without scores.

    `table` must carry a row id (`with_row_id`) fixed by materializing it. Rows without a day
    have ranks of 0.5 and the first feature as driver.
    """
    return _with_ranks(table, _batch_ranks(table, features, nullable), features)


def _with_ranks(table: DataFrame, ranks: DataFrame, features: list[str]) -> DataFrame:
    filled = {f"{f}_rank": 0.5 for f in features} | {"primary_driver": features[0]}
    return table.join(ranks.drop(DAY), ROW_ID, "left").fillna(filled)


def rank_batch(table: DataFrame, features: list[str] = FEATURES,
               nullable: tuple[str, ...] = BATCH_NULLABLE) -> DataFrame:
    """Add `<feature>_rank` for every feature and the five batch results.

    `table` must carry a row id (`with_row_id`) fixed by materializing it. Only row ids and
    scores are ranked and stored; the wide table is joined once, at the end.
    """
    standing = _score_standing(_batch_ranks(table, features, nullable)).selectExpr(
        ROW_ID, DAY, *[f"{f}_rank" for f in features], "cast(_z AS double) * 100.0D / _den AS difficulty_score",
        "cast(_dhigher + 1 AS int) AS daily_rank", "(_higher + (_equal + 1) / 2.0D) / _n AS daily_percentile", "primary_driver")
    out = _with_ranks(table, standing, features).fillna({"difficulty_score": 50.0})
    return out.withColumn("difficulty_class", difficulty_class(F.col("daily_percentile")))


def rank_daily(table: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Add the `daily` results: percent-rank score, rank with gaps, percentile, class, and the
    feature that ranks highest (the first of equals).

    Rows with a null day are dropped: the daily profile always scores a named day.
    `table` must carry a row id (`with_row_id`) fixed by materializing it.
    """
    standings = _feature_standings(table, features, F.col("n_below"))
    terms = ", ".join(f"coalesce(_r{i}, _c{i})" for i in range(len(features)))
    names = ", ".join(f"'{f}'" for f in features)
    scores = standings.selectExpr(ROW_ID, DAY, "_n", f"array({terms}) AS _terms").selectExpr(
        ROW_ID, DAY, "_n", "aggregate(_terms, 0L, (a, x) -> a + x) AS _z",
        f"element_at(array({names}), cast(array_position(_terms, array_max(_terms)) AS int)) AS primary_driver")
    results = _score_standing(scores).selectExpr(
        ROW_ID, f"if(_n > 1, _z * 100.0D / ((_n - 1) * {len(features)}), 0.0D) AS difficulty_score",
        "cast(_higher + 1 AS int) AS daily_rank", "if(_n > 1, _higher / cast(_n - 1 AS double), 0.0D) AS daily_percentile", "primary_driver")
    return table.join(results, ROW_ID).withColumn("difficulty_class", difficulty_class(F.col("daily_percentile")))


def data_completeness(df: DataFrame) -> Column:
    """Share of total_pax, total_bags, total_ssr and delay_minutes that are present."""
    parts = [F.col(c).isNotNull().cast("int") for c in ["total_pax", "total_bags", "total_ssr", "delay_minutes"]]
    return (parts[0] + parts[1] + parts[2] + parts[3]).cast("double") / 4.0


BATCH_SCORE_COLUMNS = RESULT_COLUMNS + ["primary_driver"]
RANK_COLUMNS = [f"{f}_rank" for f in FEATURES]


def _batch_scores_sql(with_ranks: bool = False) -> str:
    from flightscore.operators.features import BATCH_FEATURES_SQL
    rank_terms = []
    for f in FEATURES:
        # Average of the row numbers of a tie group, over the day's non-null count.
        rank_terms.append(
            f"CASE WHEN {f} IS NULL OR scheduled_departure_date_local IS NULL THEN 0.5 ELSE "
            f"AVG(rn_{f}) OVER (PARTITION BY scheduled_departure_date_local, {f}) / "
            f"COUNT({f}) OVER (PARTITION BY scheduled_departure_date_local) END AS {f}_rank")
    row_numbers = ", ".join(
        f"CASE WHEN {f} IS NOT NULL THEN ROW_NUMBER() OVER (PARTITION BY scheduled_departure_date_local, "
        f"{f} IS NULL ORDER BY {f}) END AS rn_{f}" for f in FEATURES)
    rank_sum = " + ".join(f"{f}_rank" for f in FEATURES)
    greatest = ", ".join(f"{f}_rank" for f in FEATURES)
    driver = " ".join(f"WHEN {f}_rank = mx THEN '{f}'" for f in FEATURES)
    extra = "".join(f", {f}_rank" for f in FEATURES) if with_ranks else ""
    return f"""
WITH feat AS ({BATCH_FEATURES_SQL}),
numbered AS (SELECT *, {row_numbers} FROM feat),
ranked AS (SELECT *, {", ".join(rank_terms)} FROM numbered),
scored AS (SELECT *, 100.0 * ({rank_sum}) / 12 AS difficulty_score, GREATEST({greatest}) AS mx FROM ranked),
standing AS (
  SELECT *,
    CASE WHEN scheduled_departure_date_local IS NOT NULL THEN
      DENSE_RANK() OVER (PARTITION BY scheduled_departure_date_local ORDER BY round(difficulty_score, 9) DESC) END AS daily_rank,
    CASE WHEN scheduled_departure_date_local IS NOT NULL THEN
      (COUNT(*) OVER (PARTITION BY scheduled_departure_date_local ORDER BY round(difficulty_score, 9) DESC
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       - (COUNT(*) OVER (PARTITION BY scheduled_departure_date_local, round(difficulty_score, 9)) - 1) / 2.0)
      / COUNT(*) OVER (PARTITION BY scheduled_departure_date_local) END AS daily_percentile
  FROM scored)
SELECT company_id, flight_number, scheduled_departure_date_local, scheduled_departure_station_code,
       scheduled_arrival_station_code, scheduled_departure_datetime_local, delay_minutes, hour, total_pax,
       total_bags, transfer_bags, total_ssr, {", ".join(FEATURES)},
       difficulty_score, CAST(daily_rank AS INTEGER) AS daily_rank, CAST(daily_percentile AS DOUBLE) AS daily_percentile,
       CASE WHEN daily_percentile <= 0.2 THEN 'Difficult' WHEN daily_percentile <= 0.7 THEN 'Medium' ELSE 'Easy' END
         AS difficulty_class,
       CASE {driver} END AS primary_driver{extra}
FROM standing
"""


# Check SQL (DuckDB dialect) for `batch_scores`: ranks are written as the mean row
# number of each tie group, a different route to the same average-of-ties percentile.
BATCH_SCORES_SQL = _batch_scores_sql()


def _daily_scores_sql() -> str:
    from flightscore.operators.features import DAILY_FEATURES_ALL_DAYS_SQL
    terms = " + ".join(
        f"(CASE WHEN {f} IS NULL THEN COUNT({f}) OVER (PARTITION BY scheduled_departure_date_local) "
        f"ELSE RANK() OVER (PARTITION BY scheduled_departure_date_local ORDER BY {f}) - 1 END)"
        for f in FEATURES)
    return f"""
WITH feat AS ({DAILY_FEATURES_ALL_DAYS_SQL}),
summed AS (SELECT *, {terms} AS r, COUNT(*) OVER (PARTITION BY scheduled_departure_date_local) AS n FROM feat),
scored AS (SELECT *, CASE WHEN n > 1 THEN 100.0 * r / (12 * (n - 1)) ELSE 0.0 END AS difficulty_score FROM summed),
standing AS (SELECT *, RANK() OVER (PARTITION BY scheduled_departure_date_local ORDER BY r DESC) AS rk FROM scored)
SELECT company_id, flight_number, scheduled_departure_date_local, scheduled_departure_station_code,
       scheduled_arrival_station_code, scheduled_departure_datetime_local, actual_departure_datetime_local,
       total_pax, total_bags, total_ssr, {", ".join(FEATURES)},
       CAST(difficulty_score AS DOUBLE) AS difficulty_score, CAST(rk AS INTEGER) AS daily_rank,
       CASE WHEN n > 1 THEN CAST(rk - 1 AS DOUBLE) / (n - 1) ELSE 0.0 END AS daily_percentile,
       CASE WHEN (CASE WHEN n > 1 THEN CAST(rk - 1 AS DOUBLE) / (n - 1) ELSE 0.0 END) <= 0.2 THEN 'Difficult'
            WHEN (CASE WHEN n > 1 THEN CAST(rk - 1 AS DOUBLE) / (n - 1) ELSE 0.0 END) <= 0.7 THEN 'Medium'
            ELSE 'Easy' END AS difficulty_class
FROM standing
"""


# Check SQL (DuckDB dialect) for `daily_scores`: percent ranks written with RANK and
# the null rule spelled out, over the range-join statement of the daily features.
DAILY_SCORES_SQL = _daily_scores_sql()


def _key_sql(select: str) -> str:
    return f"WITH s AS ({_batch_scores_sql(with_ranks=True)}) {select}"


# Check SQL for the per-row outputs of batch scoring.
FEATURE_RANKS_SQL = _key_sql(
    "SELECT company_id, flight_number, scheduled_departure_date_local, "
    + ", ".join(f"{f}_rank" for f in FEATURES) + " FROM s")
PRIMARY_DRIVER_SQL = _key_sql(
    "SELECT company_id, flight_number, scheduled_departure_date_local, primary_driver FROM s")
DATA_COMPLETENESS_SQL = _key_sql(
    "SELECT company_id, flight_number, scheduled_departure_date_local, "
    "(3 + CASE WHEN delay_minutes IS NULL THEN 0 ELSE 1 END) / 4.0 AS data_completeness FROM s")
RANK_VARIANCE_SQL = _key_sql(" UNION ALL ".join(
    f"SELECT '{f}' AS feature, VAR_SAMP({f}_rank) AS variance FROM s" for f in FEATURES))
