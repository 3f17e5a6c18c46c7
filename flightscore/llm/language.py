"""Language identification by averaged hashed subword embeddings and a linear softmax.

Each text becomes the mean embedding of its hashed subwords (letter groups inside words,
with word ends marked). A small network on top is trained by stochastic gradient descent
in numpy on a bounded sample of labelled rows. Its confidence is calibrated on sampled
rows it did not learn from, and texts below the calibrated threshold are rejected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

UNDETERMINED = "und"
BUCKETS = 1 << 16
SIZES = (2, 3, 4)
#: Bytes hashed at a time, which bounds a worker's memory for texts of any length.
BLOCK = 1 << 20
#: Every byte that is no letter separates words; bytes over 127 belong to letters.
TO_WORDS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


class LanguageModel(NamedTuple):
    """Class scores of each hashed subword, after the embedding and the linear layer."""

    languages: list[str]
    subword_scores: np.ndarray  # (BUCKETS + 1, languages); the last row is for no subword
    bias: np.ndarray
    temperature: float
    reject_below: float


def subwords(text: str) -> np.ndarray:
    """Hashed subwords of a text in order of size and place; BUCKETS marks a place without one."""
    data = np.frombuffer((" " + text.lower() + " ").encode("utf-8", "replace").translate(TO_WORDS), np.uint8)
    gap, found = data == 32, []
    for size in SIZES:
        n = len(data) - size + 1
        if n < 1:
            continue
        h = np.full(n, size, np.uint32)
        skip = gap[:n] & gap[1:n + 1]
        for k in range(size):
            h = (h ^ data[k:n + k]) * np.uint32(16777619)
            if 0 < k < size - 1:
                skip = skip | gap[k:n + k]
        found.append(np.where(skip, BUCKETS, (h ^ (h >> np.uint32(15))) & np.uint32(BUCKETS - 1)))
    return np.concatenate(found) if found else np.empty(0, np.int64)


def blocks(text: str):
    """The text in blocks of bounded size that end between words where there is a space."""
    start = 0
    while len(text) - start > BLOCK:
        end = text.rfind(" ", start + BLOCK // 2, start + BLOCK)
        end = end if end > 0 else start + BLOCK
        yield text[start:end]
        start = end
    yield text[start:]


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(rows: np.ndarray, labels: list[str], dims: int = 16, epochs: int = 12, rate: float = 0.5,
        seed: int = 7) -> LanguageModel:
    """Train on subword samples, one row of hashes per text, and calibrate on every fifth row."""
    languages = sorted(set(labels))
    y = np.array([languages.index(x) for x in labels])
    rng = np.random.default_rng(seed)
    embed = np.vstack([rng.uniform(-1 / dims, 1 / dims, (BUCKETS, dims)), np.zeros((1, dims))])
    weight, bias = np.zeros((dims, len(languages))), np.zeros(len(languages))
    held = np.arange(len(y)) % 5 == 4 if len(y) >= 50 else np.zeros(len(y), bool)
    learn, counts = np.flatnonzero(~held), np.maximum((rows != BUCKETS).sum(axis=1), 1)
    steps, step = epochs * -(-len(learn) // 16), 0
    for _ in range(epochs):
        order = rng.permutation(learn)
        for at in range(0, len(order), 16):
            pick = order[at:at + 16]
            mean = embed[rows[pick]].sum(axis=1) / counts[pick, None]
            error = _softmax(mean @ weight + bias)
            error[np.arange(len(pick)), y[pick]] -= 1
            lr = rate * (1 - step / steps)
            back = error @ weight.T / counts[pick, None]
            weight -= lr * mean.T @ error
            bias -= lr * error.mean(axis=0)
            np.add.at(embed, rows[pick], -lr * 10 * back[:, None, :])
            embed[BUCKETS] = 0
            step += 1
    check = np.flatnonzero(held) if held.any() else learn
    logits = embed[rows[check]].sum(axis=1) / counts[check, None] @ weight + bias
    temperature = min(np.geomspace(0.5, 10, 31),
                      key=lambda t: -np.log(_softmax(logits / t)[np.arange(len(check)), y[check]] + 1e-12).sum())
    sure = _softmax(logits / temperature)
    right = sure.max(axis=1)[sure.argmax(axis=1) == y[check]]
    reject = min(0.5, float(np.quantile(right, 0.001))) if len(right) else 0.0
    return LanguageModel(languages, (embed @ weight).astype(np.float32), bias, float(temperature), reject)


def train(docs: DataFrame, rows_per_language: int = 1500, subwords_per_row: int = 256) -> LanguageModel | None:
    """Fit a model on rows of `docs` (text, lang) that have a language and a letter.

    About `rows_per_language` rows of each language are drawn by a hash of the text, and
    each sends `subwords_per_row` subwords spaced evenly over its whole text, so what
    reaches the driver is bounded by these two parameters. Returns None without labels.
    """
    @arrow_udf("array<int>")
    def spread(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts:
            text = t.as_py()
            found = np.concatenate([subwords(b) for b in blocks(text)]) if has_letter(text) else np.empty(0, np.int64)
            found = found[found != BUCKETS]
            out.append(found[np.linspace(0, len(found) - 1, min(len(found), subwords_per_row)).astype(int)]
                       .astype(np.int32) if len(found) else None)
        return pa.array(out, pa.list_(pa.int32()))

    labelled = docs.filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, rows_per_language / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    sample = (labelled.filter(draw < share[F.col("lang")])
              .select("lang", spread("text").alias("s")).filter("s is not null")
              .limit(2 * rows_per_language * len(sizes)).collect())
    if not sample:
        return None
    sample.sort(key=lambda r: (hash(tuple(r["s"])), r["lang"]))
    rows = np.full((len(sample), subwords_per_row), BUCKETS)
    for i, r in enumerate(sample):
        rows[i, :len(r["s"])] = r["s"]
    return fit(rows, [r["lang"] for r in sample])


def classify(text: str | None, model: LanguageModel | None) -> tuple[str, float, bool]:
    """(language, calibrated confidence, accepted) of one whole text."""
    if model is None or not has_letter(text):
        return UNDETERMINED, 0.0, False
    total, n = np.zeros(len(model.languages)), 0
    for block in blocks(text):
        found = subwords(block)
        total += model.subword_scores[found].sum(axis=0, dtype=np.float64)
        n += int((found != BUCKETS).sum())
    sure = _softmax((total / max(n, 1) + model.bias) / model.temperature)
    best = int(sure.argmax())
    return model.languages[best], float(sure[best]), bool(sure[best] >= model.reject_below)


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """Struct (lang, score, accepted) for a text column.

    A null text and one without a letter are `und`, score 0 and rejected; so is every
    text when there was no labelled row to learn from.
    """
    from pyspark.sql import SparkSession

    shipped = SparkSession.active().sparkContext.broadcast(model)  # under 100 bytes a bucket

    @arrow_udf("struct<lang:string,score:double,accepted:boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [classify(t.as_py(), shipped.value) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[k] for f in found], kind) for k, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))],
            ["lang", "score", "accepted"])

    return predict(text)
