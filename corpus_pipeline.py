"""Prepare a table of documents for training: filter, deduplicate, redact and pack.

Each stage takes the session, the documents that the stage before it left, and the folder of
the tables. All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightscore.llm import jobs, language, packing, quality, secret_scan, simhash
from flightscore.sources.storage import materialize, work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules; null and empty texts fail them."""
    return quality.keep_good(docs)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is clear.

    The model learns from the labelled documents that reached this stage. Without any label
    there is nothing to judge by, and all documents stay.
    """
    model = language.train(docs)
    return docs if model is None else docs.filter(language.language_of(F.col("text"), model)["accepted"])


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest doc_id."""
    return simhash.drop_near_duplicates(docs, words_per_shingle=3, radius=3)


def secret_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts by a mark; n_chars follows the new text where it changed.

    If the session setting `flightscore.secret.ledger` names a folder, contents that earlier
    runs scanned are not scanned again.
    """
    ledger = secret_scan.extended(docs, spark.conf.get("flightscore.secret.ledger", None) or work_dir(spark, "secret-ledger"))
    found = secret_scan.by_path(docs, secret_scan.findings(ledger))
    text = secret_scan.redacted(F.col("text"), F.col("secrets"))
    clean = found.withColumn("_text", text)
    changed = {"text": F.col("_text"), "n_chars": F.when(F.size("secrets") > 0, F.length("_text")).otherwise(F.col("n_chars"))
               .cast(docs.schema["n_chars"].dataType)}
    return clean.select(*[changed.get(c, F.col(c)).alias(c) for c in docs.columns])


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents in training sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json").decode())


STAGES = [
    ("quality_rules", quality_rules),
    ("language_id", language_id),
    ("near_duplicates", near_duplicates),
    ("secret_redaction", secret_redaction),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`; each stage's result is stored and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
