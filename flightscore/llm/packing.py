"""Pack tokenised documents into fixed-length training sequences.

The plan is made from the histogram of piece lengths, which has at most `capacity`
entries whatever the size of the corpus: best-fit decreasing over counts fills many
equal sequences in one step. Pieces then take the planned slots by joining on their
rank within their length. Only light columns are ranked; token ids join their slots last.
"""

from __future__ import annotations

import json
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from flightscore.llm.numbering import with_positions
from flightscore.sources.storage import materialize

#: How the tokenizer splits text, with single alternatives joined.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+$|\s+(?!\S)|\s"""
PIECE = "piece int, start long, length int, ids array<int>"
#: Token ids that a worker gathers before it hands them on.
TOKENS = 2**20
#: Characters from which on a text may hold more white space in a row than tiktoken can split.
LONG_TEXT = 500_000
#: Ranks covered by one join key; plan rows are cut at its multiples.
RANKS_PER_KEY = 4096


def _byte_letters() -> dict[str, int]:
    """The printable stand-in of each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def _encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer file; its ids ascend in the order of its merges."""
    letters = _byte_letters()
    spec = json.loads(tokenizer_json)
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("from-file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def _tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return tokenizer


def token_ids(text: str, tokenizer_json: str) -> np.ndarray:
    """The ids of a text of any length. tiktoken is the faster of two libraries that agree."""
    if len(text) < LONG_TEXT:
        return np.array(_encoding(tokenizer_json).encode_ordinary(text), np.int32)
    return np.array(_tokenizer(tokenizer_json).encode(text, add_special_tokens=False).ids, np.int32)


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The pieces of each text of `docs` (doc_id, text): doc_id, piece, start, length, ids.

    A document is its token ids and then `end_id`. Only documents longer than
    `capacity` are cut: every piece is full but the first, which takes the remainder.
    A null text counts as empty and still has its `end_id`. Strings that look like
    special tokens are ordinary text. Texts may be of any length and content.
    """
    shipped = text_to_workers(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], np.int32)
        for batch in batches:
            rows, ids, held = [], [], 0
            for row, text in enumerate(batch.column("text")):
                ids += [token_ids(text.as_py() or "", shipped.value), end]
                n = len(ids[-2]) + 1
                ends = [*range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(row, k, a, b - a) for k, (a, b) in enumerate(zip([0, *ends[:-1]], ends))]
                held += n
                if held >= TOKENS or row == batch.num_rows - 1:
                    row_numbers, piece, start, length = np.array(rows).T
                    offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(row_numbers)), pa.array(piece.astype(np.int32)), pa.array(start),
                         pa.array(length.astype(np.int32)), pa.ListArray.from_arrays(offsets, np.concatenate(ids))],
                        ["doc_id", "piece", "start", "length", "ids"])
                    rows, ids, held = [], [], 0

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {PIECE}")


def checksum(ids: Column) -> Column:
    """The CRC-32 of token ids, each taken as four bytes with the lowest first."""
    @arrow_udf("long")
    def of(arrays: pa.Array) -> pa.Array:
        return pa.array([crc32(a.values.to_numpy().astype("<i4", copy=False)) for a in arrays], pa.int64())

    return of(ids)


def text_to_workers(content: str):
    """Broadcast one tokenizer file (a few MB), so that workers need no copy on their disks."""
    from pyspark.sql import SparkSession

    return SparkSession.active().sparkContext.broadcast(content)


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a length histogram.

    Returns runs (length, first_rank, pieces, first_sequence, per_sequence, offset): the
    pieces of that length with ranks from `first_rank` go, `per_sequence` at a time, into
    consecutive sequences, the first of each at `offset`. Sequences with the same free
    space are kept as ranges, so the work depends on the number of lengths only.
    """
    runs, sequences = [], 0
    room: dict[int, list[tuple[int, int]]] = {}  # free space: ranges (first sequence, how many)
    spaces: list[int] = []

    def put_back(free: int, first: int, n: int) -> None:
        if n and free:
            if free not in room:
                room[free] = []
                insort(spaces, free)
            room[free].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                free = spaces[at]
                first, n = room[free].pop()
                if not room[free]:
                    del room[free], spaces[at]
            else:
                free, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            per = free // length
            full = min(n, left // per)
            rest = left - full * per if full < n else 0
            if full:
                runs.append((length, rank, full * per, first, per, capacity - free))
                put_back(free - per * length, first, full)
            if rest:
                runs.append((length, rank + full * per, rest, first + full, rest, capacity - free))
                put_back(free - rest * length, first + full, 1)
            put_back(free, first + full + bool(rest), n - full - bool(rest))
            rank, left = rank + full * per + rest, left - full * per - rest
    return runs


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add `sequence_id` and `offset` to a stored table of pieces.

    `pieces` needs `doc_id`, `piece`, `start`, `length` (1 to `capacity`) and `ids_hash`, by
    which it is ranked; other columns stay. Sequences are gapless from offset 0. An empty
    table gives an empty result. Repeated rows each take a slot of their own.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    schema = "_length int, _first long, _pieces long, _sequence long, _per long, _offset long"
    plan = (spark.createDataFrame(plan_slots(counts, capacity), schema)
            .withColumn("_key", F.explode(F.expr(
                f"sequence(_first div {RANKS_PER_KEY}, (_first + _pieces - 1) div {RANKS_PER_KEY})"))))
    ranked = with_positions(pieces, "length", ["doc_id", "piece", "start", "ids_hash"], "_rank")
    at = F.col("_rank") - F.col("_first")
    return (ranked.withColumn("_rank_key", F.expr(f"_rank div {RANKS_PER_KEY}"))
            .join(plan, (F.col("length") == F.col("_length")) & (F.col("_rank_key") == F.col("_key"))
                  & (at >= 0) & (at < F.col("_pieces")))
            .withColumn("sequence_id", F.col("_sequence") + F.expr("(_rank - _first) div _per"))
            .withColumn("offset", F.col("_offset") + at % F.col("_per") * F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 2048) -> DataFrame:
    """Tokenise, cut and pack a table with `doc_id` and `text`.

    Returns doc_id, piece, start, length, ids, sequence_id, offset: a training sequence is
    the `ids` of its pieces in order of `offset`. Tokenising runs once; its result is stored
    before it is counted and ranked.
    """
    pieces = materialize(token_pieces(docs, tokenizer_json, capacity)
                         .withColumn("ids_hash", F.xxhash64("ids")).withColumn("row", F.monotonically_increasing_id()))
    slots = pack(pieces.drop("ids"), capacity).select(F.col("row").alias("_row"), "sequence_id", "offset")
    return pieces.join(slots, F.col("row") == F.col("_row")).select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids", "sequence_id", "offset")
