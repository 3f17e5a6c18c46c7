"""Exact ranks within a group, without a whole group or a frequent value in one task.

A plain `Window.partitionBy(day).orderBy(x)` sends every flight of a day to one task.
`value_rank_stats` gives the same exact answer from distinct values:

1. rows shrink to (group, value, count) with a partial aggregate, so heavy ties
   (a 0/1 flag, the same load factor on a thousand flights) collapse map-side;
2. the distinct values are range-partitioned in (group, value) order, so a large group
   covers several partitions and small groups share one;
3. cumulative counts run inside each partition, and a small table of totals per group and
   partition supplies the offsets of the partitions before.

`attach_rank_stats` brings the results back to the rows. Values that many rows share are
looked up in a broadcast table; only the others are joined by value.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightscore.sources.storage import materialize

# A value held by more than one in so many rows is frequent. There are fewer frequent values
# than this number, whatever the size of the table, so they can be broadcast.
FREQUENT_ONE_IN = 10_000
STATS = ["n_below", "n_equal", "distinct_below", "n_values", "n_distinct"]


def _all_present(columns: Sequence[str]) -> Column:
    return reduce(and_, [F.col(c).isNotNull() for c in columns])


def _value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    keys = [*group_cols, value_col]
    return df.where(_all_present(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_equal"), F.lit(1).alias("_one"))


def store_ordered(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Store `df` in order of group and value, with the number of each row's partition.

    It is written once, so that a value keeps its partition wherever the table is used.
    """
    return materialize(df.repartitionByRange(*group_cols, value_col).withColumn("_part", F.spark_partition_id()))


def running_sums(ordered: DataFrame, group_cols: Sequence[str], value_col: str,
                 before: dict[str, str], overall: dict[str, str] | None = None) -> DataFrame:
    """Sums over the smaller values of a group, and over the whole group, for groups of any size.

    `ordered` comes from `store_ordered` and has one row per group and value. `before` and
    `overall` map new columns to the columns they sum up.
    """
    g, overall = list(group_cols), overall or {}
    in_part = Window.partitionBy(*g, "_part").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*g).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per group and partition it covers.
    sums = ordered.groupBy(*g, "_part").agg(*[F.sum(c).alias(f"_sum_{c}") for c in {*before.values(), *overall.values()}])
    parts = sums.select(*g, "_part", *[F.sum(f"_sum_{c}").over(earlier).alias(f"_before_{n}") for n, c in before.items()],
                        *[F.sum(f"_sum_{c}").over(Window.partitionBy(*g)).cast("long").alias(n) for n, c in overall.items()])
    inside = ordered.select("*", *[F.sum(c).over(in_part).alias(f"_inside_{n}") for n, c in before.items()])
    zero = F.lit(0)
    return inside.join(parts, [*g, "_part"]).select(
        *[c for c in ordered.columns if c != "_part"], *overall,
        *[(F.coalesce(f"_before_{n}", zero) + F.coalesce(f"_inside_{n}", zero)).cast("long").alias(n) for n in before])


def _standing(counts: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    stats = running_sums(counts, group_cols, value_col, {"n_below": "n_equal", "distinct_below": "_one"},
                         {"n_values": "n_equal", "n_distinct": "_one"})
    return stats.select(*group_cols, value_col, *STATS)


def value_rank_stats(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """For each distinct non-null value of `value_col` within each group return

    - ``n_below``: rows of the group with a smaller value,
    - ``n_equal``: rows with exactly this value,
    - ``distinct_below``: distinct smaller values,
    - ``n_values`` and ``n_distinct``: non-null rows and distinct values of the group.

    Columns: the group columns, `value_col`, then those five. Rows with a null group key or a
    null value are left out.
    """
    return _standing(store_ordered(_value_counts(df, group_cols, value_col), group_cols, value_col), group_cols, value_col)


def attach_rank_stats(df: DataFrame, group_cols: Sequence[str], value_col: str, row_id: str) -> DataFrame:
    """Add the five columns of `value_rank_stats` to the rows of `df`.

    They are null on rows whose value or group is null. `df` is read twice, so it should be
    a stored table or a projection of one; `row_id` names a column that differs between rows.
    """
    keys = [*group_cols, value_col]
    counts = store_ordered(_value_counts(df, group_cols, value_col), group_cols, value_col)
    stats = _standing(counts, group_cols, value_col)
    total = counts.agg(F.sum("n_equal")).scalar()
    frequent = stats.where(F.col("n_equal") * FREQUENT_ONE_IN > total).select(*keys, F.struct(*STATS).alias("_frequent"))
    # Always 1. A literal would be folded out of the join condition, and with it the second key.
    one = F.least("n_equal", F.lit(1))
    rare = stats.select(*keys, one.alias("_deal"), F.struct(*STATS).alias("_rare"))

    # Rows that need no second look-up are dealt out by their id and meet no partner there.
    searched = F.col("_frequent").isNull() & _all_present(keys)
    dealt = df.join(F.broadcast(frequent), keys, "left").withColumn(
        "_deal", F.when(searched, F.lit(1).cast("long")).otherwise(2 + F.pmod(F.hash(row_id), F.lit(1_000_000))))
    found = F.coalesce("_frequent", "_rare")
    return dealt.join(rare, [*keys, "_deal"], "left").select(*df.columns, *[found[c].alias(c) for c in STATS])


def count_around(df: DataFrame, among: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Add `n_below` and `n_above`: how many rows of `among` in the same group have a smaller or
    a larger value than the row of `df`. Both are null where the group or the value is.

    `among` has the group columns and `value_col`. `df` is read twice.
    """
    keys = [*group_cols, value_col]
    both = among.select(*keys, F.lit(1).alias("_n")).unionByName(df.select(*keys, F.lit(0).alias("_n")))
    counts = both.where(_all_present(keys)).groupBy(*keys).agg(F.sum("_n").alias("_n"))
    placed = running_sums(store_ordered(counts, group_cols, value_col), group_cols, value_col, {"n_below": "_n"}, {"_all": "_n"})
    return df.join(placed.select(*keys, "n_below", (F.col("_all") - F.col("n_below") - F.col("_n")).alias("n_above")), keys, "left")


def exact_quantiles(df: DataFrame, value_col: str, quantiles: dict[str, float],
                    group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics (position
    q x (n - 1) among the n non-null values, 0-based), per group or overall.

    Built on `value_rank_stats`, so no single aggregation buffer has to hold every
    distinct value: only the one or two values at each wanted position are kept.
    Returns the group columns and one column per entry of `quantiles`; a group with no
    non-null value is absent (callers left-join it).
    """
    g = list(group_cols)
    src = df.select(*g, value_col)
    if not g:
        src = src.withColumn("_all", F.lit(0))
        g_stats = ["_all"]
    else:
        g_stats = g
    stats = value_rank_stats(src, g_stats, value_col)

    def holds(k):
        return (F.col("n_below") <= k) & (k < F.col("n_below") + F.col("n_equal"))

    aggs = []
    for name, q in quantiles.items():
        pos = F.lit(q) * (F.col("n_values") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [F.max(F.when(holds(lo), F.col(value_col))).alias(f"_lo_{name}"),
                 F.max(F.when(holds(hi), F.col(value_col))).alias(f"_hi_{name}"),
                 F.max(pos - lo).alias(f"_fr_{name}")]
    out = stats.groupBy(*g_stats).agg(*aggs)
    cols = [F.col(f"_lo_{n}").cast("double") + F.col(f"_fr_{n}") * (F.col(f"_hi_{n}") - F.col(f"_lo_{n}"))
            for n in quantiles]
    return out.select(*g, *[c.alias(n) for c, n in zip(cols, quantiles)])
