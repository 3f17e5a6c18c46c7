"""Near-duplicate texts by SimHash fingerprints and covering locality-sensitive hashing.

Each of the 64 bit positions carries a label of radius + 1 bits, and each non-zero vector
of that length makes one mask: the positions whose label has an odd product with it. Up to
`radius` labels never span the whole space, so for any set of that many differing bits one
mask avoids them all. Fingerprints within the radius therefore always agree under some mask.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from flightscore.llm.components import components
from flightscore.sources.storage import materialize

BITS = 64
#: Shingles hashed at a time, which bounds a worker's memory for texts of any length.
BLOCK = 1 << 16
#: Fingerprints compared in one group; larger groups are dealt again by further masks.
GROUP = 2048


def simhash(text: str | None, words_per_shingle: int) -> int:
    """The fingerprint of a text as a signed 64-bit number; zero for a text without words.

    A-Z are lower-cased; words are runs of anything but ASCII white space. A bit is set
    if it is set in over half the XXH64 hashes (seed 42) of all shingles.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - words_per_shingle + 1)
    set_bits = np.zeros(BITS, np.int64)
    for start in range(0, n, BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + words_per_shingle]), 42)
                           for i in range(start, min(n, start + BLOCK))], ">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n).view(">i8")[0])


def fingerprint(text: Column, words_per_shingle: int = 3) -> Column:
    @arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), words_per_shingle) for t in texts], pa.int64())

    return of(text)


def covering_masks(radius: int, deal: int = 0) -> list[int]:
    """Masks of which at least one misses any `radius` bits; `deal` varies which bits go together."""
    top = 1 << (radius + 1)
    labels = 1 + np.random.default_rng(deal).permutation(BITS) % (top - 1)
    return [sum(1 << i for i, label in enumerate(labels.tolist()) if (label & v).bit_count() % 2) for v in range(1, top)]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def spanning_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within the radius that connect what all such links would connect."""
    links, rest = [], prints
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            # Of a signed number, bitwise_count would count the bits of its absolute value.
            near = np.bitwise_count((rest ^ at).view(np.uint64)) <= radius
            if near.any():
                reached.extend(rest[near])
                links += [(int(at), int(x)) for x in rest[near]]
                rest = rest[~near]
    return links


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links `a`, `b` between distinct fingerprints (column `fp`) that connect every pair within `radius`.

    Fingerprints that agree under a mask form a group. A group of over GROUP is dealt again
    with a second and a third set of masks, each of which covers every pair once more; since
    its members are distinct and then differ in a few positions only, it becomes small. No
    group is cut and no pair is skipped.
    """
    @arrow_udf("array<struct<a:long,b:long>>")
    def inside(groups: pa.Array) -> pa.Array:
        return pa.array([[{"a": a, "b": b} for a, b in spanning_links(g.values.to_numpy(), radius)] for g in groups],
                        pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    def keyed(df: DataFrame, masks: list[int], before: Column) -> DataFrame:
        return (df.select("fp", before.alias("before"),
                          F.explode(F.array(*[F.lit(_signed(m)).cast("long") for m in masks])).alias("next"))
                .select("fp", F.col("before").bitwiseOR(F.col("next")).alias("mask"))
                .distinct().withColumn("key", F.col("fp").bitwiseAND(F.col("mask"))))

    links, left, deals = None, keyed(prints, covering_masks(radius), F.lit(0).cast("long")), 3
    for deal in range(1, deals + 1):
        sizes = (left.groupBy(F.col("mask").alias("m"), F.col("key").alias("k")).agg(F.count("*").alias("n")).filter("n > 1"))
        met = materialize(left.join(sizes, (F.col("mask") == F.col("m")) & (F.col("key") == F.col("k")))
                          .select("fp", "mask", "key", "n"))
        large = met.filter(F.col("n") > GROUP) if deal < deals else met.limit(0)
        small = met.filter(F.col("n") <= GROUP) if deal < deals else met
        found = (small.groupBy("mask", "key").agg(F.collect_list("fp").alias("group"))
                 .select(F.inline(inside("group"))).distinct())
        links = found if links is None else links.union(found)
        if large.isEmpty():
            break
        left = keyed(large, covering_masks(radius, deal), F.col("mask"))
    return links


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, radius: int = 3) -> DataFrame:
    """doc_id, fp (64-bit fingerprint) and component_id for each row of `docs` (doc_id, text).

    Rows are linked when their fingerprints differ in at most `radius` bits; component_id is
    the smallest doc_id reachable over links. Equal fingerprints collapse before any search,
    so thousands of copies cost as much as one text. Texts without words have fingerprint
    zero and are linked like others. A component whose ids are all null has a null id.
    """
    prints = materialize(docs.select("doc_id", fingerprint(F.col("text"), words_per_shingle).alias("fp")))
    distinct = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("least_id")))
    roots = components(near_links(distinct.select("fp"), radius))
    rooted = (distinct.join(roots, F.col("fp") == F.col("node"), "left")
              .select("fp", "least_id", F.coalesce("root", "fp").alias("root")))
    named = materialize(rooted.groupBy("root").agg(F.min("least_id").alias("component_id")))
    ids = rooted.join(named, "root").select(F.col("fp").alias("_fp"), "component_id")
    return prints.join(ids, F.col("fp") == F.col("_fp")).select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest doc_id.

    Repeated rows with that id count as copies too. Rows without an id cannot be chosen by
    it, so they stay. The columns of `docs` are unchanged.
    """
    keep = (near_duplicates(docs, words_per_shingle, radius).filter("doc_id = component_id")
            .select(F.col("doc_id").alias("_keep")).distinct())
    named = (docs.join(keep, F.col("doc_id") == F.col("_keep"))
             .withColumn("_copy", F.expr("row_number() over (partition by _keep order by xxhash64(text))"))
             .filter("_copy = 1").select(*[docs[c] for c in docs.columns]))
    return named.union(docs.filter("doc_id is null"))
