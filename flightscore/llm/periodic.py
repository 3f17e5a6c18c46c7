"""Passages that repeat themselves: word sequences with a period, found by block convolution.

A run is a stretch of words that equals itself some words later, at least three times over.
Runs are searched at dyadic scales. At each scale the text is cut into blocks, and a number
theoretic transform gives the sum of squared differences between a block and every place of
the text that follows. Where the sum is zero the block comes back, and the distance is the
period of a run that might lie there. Comparing words on both sides tells how far it reaches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

#: A prime whose transforms reach 2**21 places, and a generator of its multiplicative group.
PRIME, GENERATOR = 11 * 2**21 + 1, 3
#: Words of the smallest and the largest block. Longer periods are sought in further windows.
SMALLEST, LARGEST = 8, 2**20
#: Words a worker searches at a time, unless a single text is longer.
WORDS = 2**19
#: Values that a worker transforms at a time.
VALUES = 2**20
LEAST_WORDS, LEAST_PERIODS = 24, 3


def residue(x: np.ndarray) -> np.ndarray:
    """The representative of least size modulo PRIME; exact for integers below 2**53."""
    return x - np.rint(x * (1 / PRIME)) * PRIME


@lru_cache(maxsize=None)
def powers(order: int, rows: int, columns: int, inverse: bool) -> np.ndarray:
    """w ** (i * j) for a root of unity w of that order."""
    root = pow(GENERATOR, (PRIME - 1) // order * (-1 if inverse else 1), PRIME)
    table = np.ones(order)
    for i in range(1, order):
        table[i] = table[i - 1] * root % PRIME
    return residue(table[np.outer(np.arange(rows), np.arange(columns)) % order])


def transform(x: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number theoretic transform of each row; the inverse is not divided by its length.

    Up to 64 places it is a product of matrices. Longer rows are laid out in 64 lines, which
    are transformed down, turned, and transformed along. Products stay below 2**53, so
    floating point numbers hold them exactly.
    """
    n = x.shape[-1]
    if n <= 64:
        return residue(x @ powers(n, n, n, inverse))
    lines = x.reshape(*x.shape[:-1], 64, n // 64)
    down = residue(np.swapaxes(lines, -1, -2) @ powers(64, 64, 64, inverse))
    turned = residue(np.swapaxes(down, -1, -2) * powers(n, 64, n // 64, inverse))
    return np.swapaxes(transform(turned, inverse), -1, -2).reshape(x.shape)


def distances(words: np.ndarray, starts: np.ndarray, block: int, first: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks come back: pairs of a block's start and a distance from `first` to `first` + `block`.

    Words become small numbers, so few that the sum of squares stays below PRIME. Equal words
    always give zero; different words may do so by chance.
    """
    kinds = int((PRIME // block) ** 0.5)
    found = []
    for some in np.array_split(starts, -(-len(starts) * 2 * block // VALUES)):
        def values(at: np.ndarray, n: int) -> np.ndarray:
            places = at[:, None] + np.arange(n)
            known = words[np.minimum(places, len(words) - 1)] * 0x9E3779B97F4A7C1 >> 20
            return np.where(places < len(words), known % (kinds - 1) + 1, 0).astype(np.float64)

        a, b = values(some, block), values(some + first, 2 * block)
        padded = np.concatenate([a[:, :1], np.zeros_like(a), a[:, :0:-1]], axis=1)
        products = transform(residue(transform(padded) * transform(b)), inverse=True)[:, :block + 1]
        sums = np.concatenate([np.zeros((len(b), 1)), np.cumsum(b * b, axis=1)], axis=1)
        squares = (a * a).sum(axis=1)[:, None] + sums[:, block:] - sums[:, :block + 1]
        share = pow(2 * block, -1, PRIME)
        row, shift = np.nonzero(residue(squares - 2 * residue(products * share)) == 0)
        found.append((some[row], first + shift))
    return tuple(np.concatenate(x) for x in zip(*found))


def reach(words: np.ndarray, at: int, distance: int, step: int) -> int:
    """How many words from `at`, going by `step` 1 or -1, equal the word `distance` later."""
    done, size = 0, 64
    limit = len(words) - distance - at if step > 0 else at + 1
    while done < limit:
        size = min(2 * size, limit - done)
        low = at + done if step > 0 else at - done - size + 1
        same = (words[low:low + size] == words[low + distance:low + distance + size])[::step]
        if not same.all():
            return done + int(np.argmin(same))
        done += size
    return done


def runs(words: np.ndarray) -> np.ndarray:
    """All runs of a sequence of word numbers: rows of start, length and period, in that order.

    The period is the smallest one, the length at least LEAST_WORDS and LEAST_PERIODS periods,
    and no neighbouring word continues the run. Equal numbers are equal words.
    """
    n = len(words)
    found: dict[tuple[int, int], int] = {}
    order = np.argsort(words, kind="stable")
    again = np.full(n, n, np.int64)  # words until the same word comes next
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    covered = np.zeros(n, np.int64)  # how far a run reaches that covers this word
    block, first = SMALLEST, 0
    while LEAST_PERIODS * max(first, 1) <= n:
        starts = np.arange(0, n - block - first + 1, block)
        if len(starts):
            # A block comes back only if each of its words does.
            farthest = again[:len(starts) * block].reshape(-1, block).max(axis=1)
            starts = starts[(farthest <= first + block) & (covered[starts] < starts + first + 2 * block)]
        places, apart = distances(words, starts, block, first) if len(starts) else (starts, starts)
        # Inside a run of shorter period a block comes back at multiples of it: the same run again.
        fresh = (apart > 0) & (covered[places] < places + apart + block)
        extended: dict[int, int] = {}  # by distance: the end of the last stretch that was compared
        for at, distance in zip(places[fresh].tolist(), apart[fresh].tolist()):
            if at + block + distance <= extended.get(distance, 0):
                continue
            start = at - reach(words, at - 1, distance, -1)
            end = at + reach(words, at, distance, 1) + distance
            extended[distance] = end
            if end - start >= max(LEAST_WORDS, LEAST_PERIODS * distance):
                found[start, end] = min(distance, found.get((start, end), distance))
                if distance <= LARGEST:
                    covered[start:end] = np.maximum(covered[start:end], end)
        first += block  # periods up to here are done
        block = min(first, LARGEST)
    return np.array(sorted((a, b - a, q) for (a, b), q in found.items()), np.int64).reshape(-1, 3)


def _parts(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of each text, for some texts at a time."""
    part, held = [], 0
    for text in texts.cast(pa.binary()):
        words = (text.as_py() or b"").split()
        if held and held + len(words) > WORDS:
            yield part
            part, held = [], 0
        part.append(words)
        held += len(words)
    yield part


def repeated_passages(text: Column) -> Column:
    """The runs of each text and the text without their repetitions.

    A struct of `runs`, an array of (start, length, period) in words from 0, and `collapsed`:
    the words joined by single spaces, of each run only the first period. Words are what ASCII
    white space separates. A null or empty text has no runs and collapses to an empty text.
    """
    @arrow_udf("struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>")
    def search(texts: pa.Array) -> pa.Array:
        ends, found, collapsed = [0], [], []
        for docs in _parts(texts):
            sizes = np.array([len(words) for words in docs])
            firsts = np.concatenate([[0], np.cumsum(sizes)])
            flat = [w for words in docs for w in words]
            number = {w: i for i, w in enumerate(dict.fromkeys(flat))}
            # Words of different texts are different, so that no run goes from one into the next.
            words = np.fromiter(map(number.__getitem__, flat), np.int64, len(flat)) + np.repeat(np.arange(len(docs)) * len(number), sizes)
            rows = runs(words)
            dropped = np.zeros(len(flat) + 1, np.int64)
            np.add.at(dropped, rows[:, 0] + rows[:, 2], 1)
            np.add.at(dropped, rows[:, 0] + rows[:, 1], -1)
            dropped = np.cumsum(dropped) > 0
            cuts = np.searchsorted(rows[:, 0], firsts)
            for k, words in enumerate(docs):
                a, b = cuts[k], cuts[k + 1]
                if b > a:
                    words = [w for w, gone in zip(words, dropped[firsts[k]:firsts[k + 1]].tolist()) if not gone]
                collapsed.append(b" ".join(words).decode())
                found.append(rows[a:b] - [firsts[k], 0, 0])
                ends.append(ends[-1] + b - a)
        table = np.concatenate(found) if found else np.empty((0, 3), np.int64)
        spans = pa.StructArray.from_arrays([pa.array(table[:, i]) for i in range(3)], ["start", "length", "period"])
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans), pa.array(collapsed, pa.string())],
                                          ["runs", "collapsed"])

    return search(text)
