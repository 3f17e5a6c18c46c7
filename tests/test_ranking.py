"""Exact ranks when one value fills most of a day."""

from __future__ import annotations

import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from flightscore.functions.ranking import STATS, attach_rank_stats, exact_quantiles
from flightscore.sources.storage import materialize


def _busy_day(spark):
    """30,000 rows of one day; nine in ten share a value, ten are null, the others are in pairs."""
    value = F.when(F.col("id") % 10 > 0, 5000).when(F.col("id") < 100, None).otherwise(F.floor(F.col("id") / 20))
    return materialize(spark.range(30_000).select("id", F.lit("monday").alias("day"), value.alias("value")))


def test_ranks_of_a_day_with_one_frequent_value(spark, partitions):
    rows = _busy_day(spark)
    got = attach_rank_stats(rows, ["day"], "value", "id")
    up, day = Window.partitionBy("day").orderBy(F.asc_nulls_last("value")), Window.partitionBy("day")
    want = rows.select("*", (F.rank().over(up) - 1).alias("n_below"),
                       F.count("value").over(Window.partitionBy("day", "value")).alias("n_equal"),
                       (F.dense_rank().over(up) - 1).alias("distinct_below"),
                       F.count("value").over(day).alias("n_values"),
                       F.size(F.collect_set("value").over(day)).alias("n_distinct"))
    want = want.select("id", "day", "value", *[F.when(F.col("value").isNotNull(), F.col(c)).alias(c) for c in STATS])
    assert got.select(want.columns).orderBy("id").collect() == want.orderBy("id").collect()


def test_frequent_values_meet_no_join_key(spark):
    """Rows with a frequent or null value are dealt out, so no join key holds many rows."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = attach_rank_stats(_busy_day(spark), ["day"], "value", "id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    by_value = [line for line in plan.splitlines() if "SortMergeJoin" in line and "value" in line]
    assert by_value and all(re.search(r"SortMergeJoin \[[^]]*_deal", line) for line in by_value)


def test_exact_quantiles_interpolate(spark, partitions):
    rows = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 4.0), ("a", 8.0), ("a", None), ("b", 3.0)], "g string, x double")
    got = exact_quantiles(rows, "x", {"median": 0.5, "q3": 0.75}, ["g"])
    assert sorted(map(tuple, got.collect())) == [("a", 3.0, 5.0), ("b", 3.0, 3.0)]
