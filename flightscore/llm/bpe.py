"""Byte-level BPE as a lazily determinised finite-state transducer.

The last token of every prefix of a piece is fixed by the prefix alone: it is the one token
that ends there and may follow the last token of the text before it. So a piece can be read
once from left to right, keeping only the prefixes that a token still under way starts from.
What the encodings of all these prefixes share is final and is emitted at once; a token waits
for as many bytes as the longest token has at most. These situations are the states. They and
their transitions are worked out when a text first needs them, and then reused.
"""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s"""
#: States, pieces and token pairs that a worker keeps; beyond it that table starts anew.
KEPT_STATES, KEPT_PIECES, KEPT_PAIRS = 250_000, 500_000, 700_000
#: Bytes that are read without determinising at most.
SHORT = 64
#: Rank of a pair that never merges.
NEVER = 1 << 60


class State:
    """`threads`: for each live start of a token, its place in the trie of tokens and the tokens
    before it that are not yet emitted; `last`: the token emitted last."""

    __slots__ = ("arcs", "last", "threads")

    def __init__(self, last: int, threads: tuple) -> None:
        self.last, self.threads, self.arcs = last, threads, {}


class Transducer:
    """Encode and decode by a table of token ranks, as merging the lowest rank first would."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.decimals = {i: str(i) for i in self.tokens}
        self.split = regex.compile(SPLIT_PATTERN)
        self.edges: dict[int, int] = {}  # trie of tokens: node and byte to the next node and the token that ends there
        nodes = 1
        for token, i in ranks.items():
            node = 0
            for byte in token:
                edge = node << 8 | byte
                if edge not in self.edges:
                    self.edges[edge] = nodes << 32
                    nodes += 1
                node = self.edges[edge] >> 32
            self.edges[edge] += i + 1
        self.made_of: dict[int, tuple[int, int] | None] = {}
        self.unreachable: set[int] = set()
        self.pieces: dict[str, list[int]] = {}
        self.pairs: dict[int, bool] = {}
        self.states: dict[tuple, State] = {}
        self.forget()

    def forget(self) -> None:
        for state in self.states.values():
            state.arcs.clear()  # states refer to each other in circles
        self.start = State(-1, ((0, ()),))
        self.states = {(-1, self.start.threads): self.start}

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one: what is left of its bytes when the pair of
        lowest rank is joined again and again. None for a single byte."""
        if token not in self.made_of:
            data = self.tokens[token]
            parts = [data[i:i + 1] for i in range(len(data))]
            while len(parts) > 2:
                rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == NEVER:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.made_of[token] = (self.ranks[parts[0]], self.ranks[parts[-1]]) if len(parts) > 1 else None
            self.unreachable |= {token} if len(parts) > 2 else set()
        return self.made_of[token]

    def follows(self, before: int, token: int) -> bool:
        """Whether `token` can stand after `before` (-1: at the start) in an encoding.

        Merges are undone from the latest to the earliest. The two tokens stand unless parts
        that face each other at some time would have merged first; of equal merges the left
        one comes first.
        """
        known = self.pairs.get(before + 1 << 32 | token)
        if known is None:
            self.halves(token)
            known = token not in self.unreachable
            left, right, limit = before, token, NEVER
            while known and before >= 0:
                known = self.ranks.get(self.tokens[left] + self.tokens[right], NEVER) >= limit
                of_left, of_right = self.halves(left), self.halves(right)
                if of_left and (left > right or not of_right):
                    limit, left = left, of_left[1]
                elif of_right:
                    limit, right = right + 1, of_right[0]
                else:
                    break
            self.pairs[before + 1 << 32 | token] = known
        return known

    def advance(self, threads: Iterable, last: int, byte: int) -> list[tuple[int, tuple[int, ...]]]:
        """Read one byte: tokens under way that go on, and the text so far as a new start.

        Exactly one token can end here; with what came before it, it encodes all text so far.
        """
        edges, pairs = self.edges, self.pairs
        onward, whole = [], None
        for node, pending in threads:
            hit = edges.get(node << 8 | byte)
            if hit is not None:
                onward.append((hit >> 32, pending))
                token = (hit & 0xFFFFFFFF) - 1
                if whole is None and token >= 0:
                    before = pending[-1] if pending else last
                    stands = pairs.get(before + 1 << 32 | token)
                    if self.follows(before, token) if stands is None else stands:
                        whole = (*pending, token)
        onward.append((0, whole))
        return onward

    def step(self, state: State, byte: int) -> tuple[State, tuple[int, ...]]:
        """Determinise one transition: the next state and the tokens that became final."""
        threads, last, final = self.advance(state.threads, state.last, byte), state.last, ()
        whole = threads[-1][1]
        if threads[0][1]:
            shared = 0
            while shared < len(whole) and all([len(p) > shared and p[shared] == whole[shared] for _, p in threads]):
                shared += 1
            if shared:
                final, last = whole[:shared], whole[shared - 1]
                threads = [(node, p[shared:]) for node, p in threads]
        key = (last, tuple(threads))
        after = self.states.get(key)
        if after is None:
            after = self.states[key] = State(*key)
        state.arcs[byte] = arc = (after, final)
        return arc

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one match of the split pattern.

        A transition is determinised when it is needed for the second time. At the first time
        the short rest of a piece is read with the threads themselves, since most rare words
        never come back.
        """
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        state, out = self.start, []
        for at, byte in enumerate(piece):
            arc = state.arcs.get(byte)
            if arc is None:
                if byte not in state.arcs and len(piece) - at <= SHORT:
                    state.arcs[byte] = None
                    threads = state.threads
                    for byte in piece[at:]:
                        threads = self.advance(threads, state.last, byte)
                    out += threads[-1][1]
                    return out
                arc = self.step(state, byte)
            state, final = arc
            if final:
                out += final
        out += state.threads[-1][1]
        return out

    def encode(self, text: str) -> list[int]:
        """The ids of a text; each match of the split pattern is encoded by itself."""
        out: list[int] = []
        for piece in self.split.findall(text):
            ids = self.pieces.get(piece)
            if ids is None:
                if len(self.states) > KEPT_STATES:
                    self.forget()
                if len(self.pieces) > KEPT_PIECES:
                    self.pieces.clear()
                if len(self.pairs) > KEPT_PAIRS:
                    self.pairs.clear()
                ids = self.encode_piece(piece.encode("utf-8", "replace"))
                if len(piece) <= 32:
                    self.pieces[piece] = ids
            out += ids
        return out

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def decode_stream(self, chunks: Iterable[list[int]]) -> Iterator[str]:
        """Text as chunks of ids arrive: each part ends with a whole character.

        An incremental UTF-8 decoder keeps the bytes of an unfinished character for the next
        chunk; bytes that no character can hold become U+FFFD.
        """
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in chunks:
            yield decoder.decode(self.decode(ids))
        yield decoder.decode(b"", final=True)


def chunked(ids: list[int], size: int = 4096) -> Iterator[list[int]]:
    return (ids[i:i + size] for i in range(0, len(ids), size))


@contextmanager
def no_cycle_search() -> Iterator[None]:
    """Python would look through all kept states for garbage again and again; there is none."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


@lru_cache(maxsize=2)
def transducer(rank_file: bytes) -> Transducer:
    """From the content of a rank file: a base64 token and its rank on each line."""
    return Transducer({base64.b64decode(t): int(i) for t, i in map(bytes.split, rank_file.splitlines()) if t})


def token_ids(text: Column, rank_file: bytes) -> Column:
    """The ids of each text as array<int>; null and empty texts give an empty array."""
    shipped = SparkSession.active().sparkContext.broadcast(rank_file)  # about 1 MB

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        coder = transducer(shipped.value)
        with no_cycle_search():
            return pa.array([coder.encode(t.as_py() or "") for t in texts], pa.list_(pa.int32()))

    return encode(text)


def decoded_text(ids: Column, rank_file: bytes) -> Column:
    """The text of each array of ids, read back token by token; null for null."""
    shipped = SparkSession.active().sparkContext.broadcast(rank_file)

    @arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        coder = transducer(shipped.value)
        return pa.array([None if r.as_py() is None else "".join(coder.decode_stream(chunked(r.as_py()))) for r in rows], pa.string())

    return decode(ids)


def round_trip(text: Column, rank_file: bytes) -> Column:
    """Struct (n_tokens, ids_sha256, decoded_sha256) of encoding a text and decoding its ids.

    ids_sha256 is taken over the decimal ids joined by commas. Both directions run in one
    pass, so the ids of a long text never leave the worker.
    """
    shipped = SparkSession.active().sparkContext.broadcast(rank_file)

    @arrow_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
    def digest(texts: pa.Array) -> pa.Array:
        coder = transducer(shipped.value)
        out = []
        with no_cycle_search():
            for t in texts:
                ids = coder.encode(t.as_py() or "")
                decoded = hashlib.sha256()
                for part in coder.decode_stream(chunked(ids)):
                    decoded.update(part.encode())
                out.append((len(ids), hashlib.sha256(",".join(map(coder.decimals.__getitem__, ids)).encode()).hexdigest(), decoded.hexdigest()))
        return pa.StructArray.from_arrays(
            [pa.array([x[k] for x in out], kind) for k, kind in enumerate((pa.int64(), pa.string(), pa.string()))],
            ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)
