"""Jobs over whole tables: each takes a session and the folder that holds the tables.

Tokenizer files are read from the folder in TOKENIZER_DIR unless a folder is given.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightscore.llm import bpe, language, packing, quality, resharding, secret_scan, simhash, topk, url_filter, vector_codes, warc
from flightscore.llm.numbering import with_group_total
from flightscore.sources.storage import materialize, work_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from a model that never saw the held-out fifth.

    A row is held out if the CRC-32 of its doc_id as text is divisible by 5; rows without an
    id are neither held out nor learned from.
    """
    docs = table(spark, tables_dir, "documents")
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    model = language.train(docs.filter(part != 0))
    return (docs.select("doc_id", F.coalesce(part == 0, F.lit(False)).alias("held_out"),
                        language.language_of(F.col("text"), model).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.accepted"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one (by vec_id), by inner product."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", topk.quantized(F.col("embedding")).alias("vector"))
    return topk.top_k(vectors.filter("vec_id % 100 = 0"), vectors, 10)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces in training sequences of at most 2048 tokens, with a
    checksum of each piece's ids."""
    packed = packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json").decode())
    return packed.select("doc_id", "piece", "start", "length", packing.checksum(F.col("ids")).alias("ids_crc32"), "sequence_id", "offset")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes, starting from the files of the table.

    The table's files, dealt by a hash of their names, are the old shards. Changed shards are
    written, and the result is read back from what is stored.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", F.col("_metadata.file_name").alias("file"))
    placed, changed = resharding.reshard(docs, F.pmod(F.xxhash64("file"), F.lit(16)))
    stored = resharding.rewrite(placed.drop("file"), changed, work_dir(spark, "shards"))
    return stored.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash of every document over three-word shingles and its group of near duplicates."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), words_per_shingle=3, radius=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Secrets in every document: counts, all spans, and a digest of the base rules' spans.

    With a `ledger_dir`, contents that an earlier run with the same folder scanned are not
    scanned again.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    ledger = secret_scan.extended(docs, ledger_dir or work_dir(spark, "secret-ledger"))
    base = F.array(*map(F.lit, ("assign", "access", "hex")))
    found = secret_scan.by_path(docs, secret_scan.findings(ledger)).select("doc_id", "secrets")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(listed(F.filter("secrets", lambda s: F.array_contains(base, s["kind"]))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and the verdict on every document."""
    return quality.assess(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words", "n_lines")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back from them."""
    folder = work_dir(spark, "archives")
    warc.write_archives(table(spark, tables_dir, "pages"), folder)
    records = warc.read_archives(spark, folder)
    light = records.select("page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), "payload_digest", "record_type")
    return warc.resolve_revisits(materialize(light))


def tokenizer_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    trip = bpe.round_trip(F.col("text"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return table(spark, tables_dir, "documents").select("doc_id", trip.alias("t")).select("doc_id", "t.*")


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as four codes of one byte, with its error and the error of all vectors of its label."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", "label", topk.quantized(F.col("embedding")).alias("vector"))
    stored = materialize(vector_codes.usable(vectors, "vector"))
    books = vector_codes.train(stored, "vector", order="vec_id")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = materialize(vector_codes.usable(stored, "vector", books.shape[0] * books.shape[2]).select(
        "vec_id", "label", vector_codes.code(F.col("vector"), books).alias("c")).select("vec_id", "label", "c.*"))
    return with_group_total(coded, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


#: Verdict, host and path of the addresses that are decided beforehand.
ADDRESS_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's address allowed or blocked, by ADDRESS_RULES or by rules mined from `labels`.

    A labelled page counts as unwanted if its text is toxic or of low quality; a label's doc_id
    is the page_id of the page that holds the text.
    """
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    labels = table(spark, tables_dir, "labels").select("doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("unwanted"))
    labelled = materialize(pages.join(labels, F.col("page_id") == F.col("doc_id")).select("url", "unwanted"))
    index = url_filter.filed(url_filter.mine(labelled), labelled)
    return url_filter.judge(pages, ADDRESS_RULES, index).select("page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence")
