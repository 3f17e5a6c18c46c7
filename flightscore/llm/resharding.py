"""Move documents between shards until their sizes are near equal, moving as few bytes as can be.

A shard consists of blocks of documents. The sizes of the old shards and the capacities of
the new ones make a transport problem, whose minimum-cost flow says how many bytes go from
where to where. Blocks, and parts of the last ones, are then chosen to fill these transfers,
and only shards that gain or lose documents are written again.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of a shard. With the number of shards it bounds the plan, whatever the data size.
BLOCKS = 1024
#: Parts of a block that is split.
PARTS = 64


class Block(NamedTuple):
    shard: int
    block: int
    rows: int
    size: int


def cheapest_flow(supply: list[int], capacity: list[int], cost: list[list[int]]) -> list[list[int]]:
    """Bytes to send from each source to each target at the least total cost.

    Successive shortest paths: each round sends as much as fits along the cheapest chain of
    new transfers and taken-back ones.
    """
    n, m = len(supply), len(capacity)
    flow = [[0] * m for _ in range(n)]
    left, room = list(supply), list(capacity)
    while any(left):
        reach = [0 if x else None for x in left] + [None] * m
        came: list[int | None] = [None] * (n + m)
        for _ in range(n + m):
            changed = False
            for i in range(n):
                for j in range(m):
                    if reach[i] is not None and (reach[n + j] is None or reach[i] + cost[i][j] < reach[n + j]):
                        reach[n + j], came[n + j], changed = reach[i] + cost[i][j], i, True
                    if flow[i][j] and reach[n + j] is not None and (reach[i] is None or reach[n + j] - cost[i][j] < reach[i]):
                        reach[i], came[i], changed = reach[n + j] - cost[i][j], n + j, True
            if not changed:
                break
        target = min((j for j in range(m) if room[j]), key=lambda j: reach[n + j])
        chain, at = [], n + target
        while came[at] is not None:
            chain.append((came[at], at))
            at = came[at]
        sent = min([left[at], room[target], *(flow[b][a - n] for a, b in chain if a >= n)])
        for a, b in chain:
            if a < n:
                flow[a][b - n] += sent
            else:
                flow[b][a - n] -= sent
        left[at] -= sent
        room[target] -= sent
    return flow


def fair_sizes(sizes: list[int], total: int) -> list[int]:
    """How many bytes each of the new shards should hold, given its present size.

    Shards within a 1/BLOCKS of the fair share stay as they are, unless that would put the
    others further from it; so a balanced table is not written again for a few bytes.
    """
    shards = len(sizes)
    near = lambda size: abs(size * shards - total) * BLOCKS <= total
    keep = [near(size) for size in sizes]
    rest, others = total - sum(size for size, k in zip(sizes, keep) if k), keep.count(False)
    if rest and not (others and near(rest / others)):
        keep, rest, others = [False] * shards, total, shards
    share, extra = divmod(rest, others) if others else (0, 0)
    order = [j for j in range(shards) if not keep[j]]
    return [size if k else share + (order.index(j) < extra) for j, (size, k) in enumerate(zip(sizes, keep))]


def transfers(blocks: list[Block], shards: int) -> dict[int, dict[int, int]]:
    """The bytes that each old shard should send to each new one, itself included."""
    olds = sorted({b.shard for b in blocks} | set(range(shards)))
    supply = [sum(b.size for b in blocks if b.shard == s) for s in olds]
    flow = cheapest_flow(supply, fair_sizes(supply[:shards], sum(supply)), [[int(s != j) for j in range(shards)] for s in olds])
    return {s: {j: x for j, x in enumerate(sends) if x} for s, sends in zip(olds, flow)}


def fill(blocks: list[Block], wanted: dict[int, dict[int, int]], whole: bool) -> dict[Block, int]:
    """Deal blocks, the largest first, to the new shard where most is still wanted.

    `wanted` is lowered by what was dealt. With `whole`, blocks larger than all that is wanted
    are left out; there are fewer of them than transfers.
    """
    goes = {}
    for b in sorted(blocks, key=lambda b: (-b.size, b)):
        room = wanted[b.shard]
        to = max(room, key=lambda j: (room[j], j == b.shard, -j))
        if room[to] >= b.size or not whole:
            goes[b] = to
            room[to] -= b.size
    return goes


def reshard(docs: DataFrame, old_shard: Column, shards: int = 16) -> tuple[DataFrame, set[int]]:
    """Deal `docs` (doc_id, text) into shards 0 to `shards` - 1 of near equal size.

    A document counts the UTF-8 bytes of its text plus 1; a null text has none. Returns all
    columns with `size`, `shard` and `slot` (gapless from 0 within the shard), and the shards
    that changed. `old_shard` gives each row's present shard, from 0; null counts as 0. Columns
    of `docs` that are named like the new ones are replaced.

    Blocks that no transfer has room for are split into PARTS, which fill what is left of the
    transfers. So the balance does not depend on how many shards there were.
    """
    kept = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(BLOCKS * PARTS)).cast("int")
    placed = (docs.withColumn("_old", F.coalesce(old_shard, F.lit(0)).cast("int")).select(*kept, "_old")
              .withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1)
              .withColumn("_part", part).withColumn("_block", F.expr(f"cast(_part div {PARTS} as int)")))
    found = placed.groupBy("_old", "_block").agg(F.count("*"), F.sum("size")).collect()  # at most BLOCKS a shard
    blocks = [Block(*row) for row in found]
    wanted = transfers(blocks, shards)
    goes = fill(blocks, wanted, whole=True)
    plan = {(b.shard, b.block): [(b, to)] for b, to in goes.items()}
    if split := [(b.shard, b.block) for b in blocks if b not in goes]:
        chosen = docs.sparkSession.createDataFrame(split, "_from int, _in int")
        parts = (placed.join(F.broadcast(chosen), (F.col("_old") == F.col("_from")) & (F.col("_block") == F.col("_in")), "left_semi")
                 .groupBy("_old", "_part").agg(F.count("*"), F.sum("size")).collect())  # at most PARTS a block
        for b, to in fill([Block(*row) for row in parts], wanted, whole=False).items():
            plan.setdefault((b.shard, b.block // PARTS), [None] * PARTS)[b.block % PARTS] = (b, to)
    start, rows, changed = [0] * shards, [], set()
    for (old, block), dealt in sorted(plan.items(), key=lambda x: x[0]):
        places = []
        for unit in dealt:
            if unit is not None:
                b, to = unit
                unit = (to, start[to])
                start[to] += b.rows
                changed |= {x for x in (old, to) if old != to and x < shards}
            places.append(unit)
        rows.append((old, block, places))
    targets = docs.sparkSession.createDataFrame(rows, "_from int, _in int, _places array<struct<shard:int,start:long>>")
    rank = F.expr("row_number() over (partition by shard, _start order by doc_id, text)")
    return (placed.join(F.broadcast(targets), (F.col("_old") == F.col("_from")) & (F.col("_block") == F.col("_in")))
            .withColumn("_place", F.expr(f"_places[if(size(_places) = 1, 0, _part % {PARTS})]"))
            .withColumn("shard", F.col("_place.shard")).withColumn("_start", F.col("_place.start"))
            .withColumn("slot", F.col("_start") + rank - 1)
            .select(*kept, "size", "shard", "slot"), changed)


def rewrite(resharded: DataFrame, changed: set[int], folder: str) -> DataFrame:
    """Write the changed shards as Parquet folders `shard=N` and return all shards as they are now.

    Shards that kept all their blocks are not written; their rows still come from the source.
    """
    spark = resharded.sparkSession
    if not changed:
        return resharded
    resharded.filter(F.col("shard").isin(sorted(changed))).write.partitionBy("shard").parquet(folder)
    written = spark.read.schema(resharded.schema).parquet(folder).select(*resharded.columns)
    return written.union(resharded.filter(~F.col("shard").isin(sorted(changed))))
