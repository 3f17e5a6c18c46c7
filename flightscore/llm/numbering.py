"""Gapless positions within groups of any size, without a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_positions(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add `name`, a position from 0 without gaps within each value of `group`.

    A group is dealt by a hash of the `order` columns into as many parts as the session
    has shuffle partitions. Rows are numbered inside their part and moved up by the
    rows of the parts before it, so even a group that holds most of the table is
    numbered by many tasks. `order` should tell rows apart; rows equal in all of it
    share a part and are numbered in any order. `df` is read twice, so pass a stored
    table or a cheap plan.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_in")).count()
              .withColumnRenamed("_in", "_part")
              .withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0)))
              .withColumnRenamed("_part", "_in").drop("count"))
    within = Window.partitionBy(group, "_part").orderBy(*order)
    return (dealt.withColumn("_row", F.row_number().over(within) - 1)
            .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_in")))
            .withColumn(name, F.col("_before") + F.col("_row"))
            .drop("_part", "_row", "_group", "_in", "_before"))


def with_group_total(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Add `name`, the sum of `value` over all rows with the same `group`; nulls are one group.

    Groups that hold more than one row in 1,000 are looked up in a broadcast table, which has
    fewer than 1,000 rows; only the rows of smaller groups are joined by key. `df` is read
    several times, so pass a stored table.
    """
    totals = df.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(name), F.count(F.lit(1)).alias("_rows"))
    large = F.broadcast(totals.filter(F.col("_rows") > df.count() / 1000))
    same = F.col(group).eqNullSafe(F.col("_group"))
    rare = df.join(large, same, "left_anti").join(totals, same)
    return df.join(large, same).unionByName(rare).drop("_group", "_rows")
