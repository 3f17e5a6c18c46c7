"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightscore.sources.storage import materialize


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """One star step: link each node's neighbours to the smallest node beside it.

    The large-star step looks at all neighbours and moves the larger ones; the small-star
    step looks at smaller neighbours only. The smallest neighbour comes from a partial
    aggregate, so a node with very many links is no hot group; its links are then spread
    by the join.
    """
    if larger_only:
        sides = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = sides.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root"))
    moved = sides.join(least, F.col("a") == F.col("node"))
    if larger_only:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            least.select(F.col("node").alias("a"), F.col("root").alias("b")))
    return moved.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node that it is linked with, for each linked node but the roots.

    `links` has two columns `a` and `b` of whole numbers. Large-star and small-star steps
    alternate until every component is a star; the number of steps grows with the
    logarithm of the longest path. Each round is stored, so a lost executor costs one round.
    """
    state = F.struct(F.count("*"), F.expr("coalesce(bit_xor(xxhash64(a, b)), 0)"))
    links = materialize(links.select("a", "b").filter("a <> b").distinct())
    before = None
    while True:
        links = materialize(_to_smallest(_to_smallest(links, True), False))
        now = links.select(state).first()[0]
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
