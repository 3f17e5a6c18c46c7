"""Vectors compressed to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

All arithmetic is on integers, so a codebook does not depend on how the rows are spread over
tasks. The parts of a batch form a trie: sorted and without repetitions, parts that begin alike
share the distances to all entries over their common beginning. At a leaf the distances are
complete; the nearest entry is taken there and the part is added to it as often as it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Components stay below this size, so that squared distances fit 64 bits.
LARGEST_COMPONENT = 2**28
#: Leaves of the trie that are visited at a time.
LEAVES = 128


def nearest(leaves: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of `book` to each row, and its squared distance; ties go to the first entry.

    `leaves` are sorted and distinct. They are visited depth first, LEAVES at a time: a level
    adds one component to the distances of the level above, once for all leaves below a node.
    """
    entry, error = np.empty(len(leaves), np.int64), np.empty(len(leaves), np.int64)
    columns = np.ascontiguousarray(book.T)
    for low in range(0, len(leaves), LEAVES):
        some = leaves[low:low + LEAVES]
        sums, node = np.zeros((1, len(book)), np.int64), np.zeros(len(some), np.int64)
        for component, entries in zip(some.T, columns):
            new = np.ones(len(some), bool)
            new[1:] = (node[1:] != node[:-1]) | (component[1:] != component[:-1])
            gap = component[new, None] - entries
            if len(gap) > len(sums):  # otherwise no node branches here
                sums = sums[node[new]]
            gap *= gap
            sums += gap
            node = np.cumsum(new) - 1
        entry[low:low + LEAVES], error[low:low + LEAVES] = sums.argmin(axis=1), sums.min(axis=1)
    return entry, error


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(vectors), -1)


def _distinct(part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows in order, the place of each row among them, and how often each occurs."""
    order = np.lexsort(part.T[::-1])
    ordered = part[order]
    new = np.ones(len(part), bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    place = np.empty(len(part), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place, np.bincount(place)


def usable(vectors: DataFrame, column: str, length: int | None = None) -> DataFrame:
    """Rows whose vector can be coded: not null, of that length, and no component too large."""
    size = F.size(column)
    fits = F.forall(column, lambda v: F.abs(v) < LARGEST_COMPONENT)
    return vectors.filter(F.col(column).isNotNull() & fits & (size == length if length else size > 0))


def moved(vectors: DataFrame, column: str, books: np.ndarray) -> np.ndarray:
    """One round: every part goes to its nearest entry, and entries move to the mean of theirs.

    `books` has the shape (parts, entries, width). Means are rounded down; an entry without
    parts stays. Tasks send one sum per entry, whatever number of vectors they read.
    """
    n_parts, n_entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_parts, n_entries, width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                for total, part, book in zip(totals, np.split(_matrix(batch.column(0)), n_parts, axis=1), books):
                    leaves, _, copies = _distinct(part)
                    weighted = np.column_stack([leaves, np.ones_like(copies)]) * copies[:, None]
                    np.add.at(total, nearest(leaves, book)[0], weighted)
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals.ravel()[place])], ["place", "total"])

    sums = vectors.select(column).mapInArrow(add, "place long, total long")
    # At most one row for each component of the codebooks.
    rows = sums.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    totals = np.zeros(n_parts * n_entries * (width + 1), object)
    for place, total in rows:
        totals[place] = int(total)
    totals = totals.reshape(n_parts, n_entries, width + 1)
    used = totals[:, :, -1] > 0
    after = books.copy()
    after[used] = (totals[used][:, :-1] // totals[used][:, -1:]).astype(np.int64)
    return after


def train(vectors: DataFrame, column: str, order: str, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks for `parts` equal consecutive parts of the integer vectors in `column`.

    They start from the `entries` rows that come first by `order` (all, if there are fewer) and
    are moved `rounds` times over the whole table. The first row sets the length of a vector,
    which must be a multiple of `parts`; rows of another length take no part, nor do rows
    without a vector. An empty table gives codebooks without entries. `vectors` is read once a
    round, so pass a stored table.
    """
    known = usable(vectors, column)
    first = known.orderBy(F.asc_nulls_last(order), column).select(column).limit(entries).collect()
    if not first:
        return np.empty((parts, 0, 0), np.int64)
    length = len(first[0][0])
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    start = np.array([r[0] for r in first if len(r[0]) == length], np.int64)
    books = np.stack(np.split(start, parts, axis=1))
    for _ in range(rounds):
        books = moved(usable(vectors, column, length), column, books)
    return books


def code(vector: Column, books: np.ndarray) -> Column:
    """Struct of `code`, the entry of each part as two hex digits, and `error`, the squared distance.

    `vector` must be usable with these codebooks of at most 256 entries.
    """
    digits = np.array([f"{i:02x}" for i in range(256)])

    @arrow_udf("struct<code:string,error:long>")
    def coded(vectors: pa.Array) -> pa.Array:
        text, errors = np.full(len(vectors), "", object), np.zeros(len(vectors), np.int64)
        if len(vectors):
            for part, book in zip(np.split(_matrix(vectors), len(books), axis=1), books):
                leaves, place, _ = _distinct(part)
                entry, error = nearest(leaves, book)
                text += digits[entry[place]].astype(object)
                errors += error[place]
        return pa.StructArray.from_arrays([pa.array(text, pa.string()), pa.array(errors)], ["code", "error"])

    return coded(vector)
