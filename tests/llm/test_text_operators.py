"""Text preparation on small tables made up for the tests, with nulls, repeats and empty tables."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from flightscore.llm import bpe, chat, components, jobs, language, packing, quality, resharding, secret_scan, simhash, topk, warc
from flightscore.llm.numbering import with_positions

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size int, score double, rules string"
PROSE = "the river runs to the sea and it is not far from the old town where we were born in the spring of that year "


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, empty and long texts, repeated rows, and columns whose names operators use."""
    rng = random.Random(3)
    other = "der fluss geht bis zum meer und die stadt ist nicht weit von dem wald auf der karte mit einer schule für alle "
    text = lambda base: " ".join(rng.sample(base.split() * 4, 70))
    rows = [(i, text(PROSE), "en", "a") for i in range(30)] + [(i + 30, text(other), "de", "b") for i in range(30)]
    rows += [rows[0], rows[0], (70, rows[0][1], None, None), (71, "", "en", None), (72, None, None, None), (None, text(PROSE), "en", "a"),
             (73, "?! 12", None, "a"), (74, " ".join(text(PROSE) for _ in range(400)), "en", "a")]
    return spark.createDataFrame([(*r, len(r[1] or ""), 1, 0.5, "x") for r in rows], DOCS).cache()


def test_positions_are_gapless_in_a_hot_group(spark):
    df = spark.range(500).select("id", F.when(F.col("id") < 400, 1).when(F.col("id") < 450, 2).alias("g"))
    got = with_positions(df, "g", ["id"], "at").groupBy("g").agg(F.sort_array(F.collect_list("at"))).collect()
    assert {r[0]: r[1] for r in got} == {1: [*range(400)], 2: [*range(50)], None: [*range(50)]}


def test_language_of_unseen_and_odd_texts(docs):
    model = language.train(docs)
    got = {r["doc_id"]: r["p"] for r in docs.select("doc_id", language.language_of(F.col("text"), model).alias("p")).collect()}
    assert all(got[i]["lang"] == ("en" if i < 30 else "de") and got[i]["accepted"] for i in range(60))
    assert all(tuple(got[i]) == ("und", 0.0, False) for i in (71, 72, 73))
    assert language.train(docs.filter("lang is null")) is None
    assert language.classify("a text", None) == ("und", 0.0, False)


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 60), st.integers(1, 12))
def test_threshold_search_equals_full_scores(seed, n, dims):
    rng = np.random.default_rng(seed)
    v, ids, q = rng.integers(-3, 4, (n, dims)), rng.permutation(n), rng.integers(-3, 4, dims)
    best, scores, _ = topk.threshold_top(v, ids, np.argsort(v, axis=0), q, 0, 5)
    want = sorted((-int(v[i] @ q), int(ids[i])) for i in range(n) if ids[i] != 0)[:5]
    assert [(-s, i) for s, i in zip(scores.tolist(), ids[best].tolist())] == want


def test_threshold_search_stops_early():
    v = np.arange(4000)[:, None]
    assert topk.threshold_top(v, np.arange(4000), np.argsort(v, axis=0), np.array([1]), -1, 5)[2] < 50


def test_vectors_with_nulls_take_no_part(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, None), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (None, [1.0, 1.0]), (6, []), (7, [2.0])]
    df = spark.createDataFrame(rows, "vec_id long, v array<double>").select("vec_id", topk.quantized(F.col("v")).alias("vector"))
    assert [tuple(r) for r in topk.top_k(df, df).orderBy("query_id").collect()] == [(1, 1, 2, 512 * 1024), (2, 1, 1, 512 * 1024)]
    assert topk.top_k(df.limit(0), df).count() == 0


@settings(max_examples=80, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 40), max_size=20))
def test_planned_slots_fill_sequences_without_gaps(counts):
    filled, seen = {}, Counter()
    for length, first, pieces, sequence, per, offset in packing.plan_slots(counts, 64):
        for k in range(pieces):
            filled.setdefault(sequence + k // per, []).append((offset + k % per * length, length))
            seen[length, first + k] += 1
    assert set(seen) == {(n, k) for n, c in counts.items() for k in range(c)} and all(v == 1 for v in seen.values())
    for parts in filled.values():
        ends = [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_packing_odd_documents(docs):
    tokenizer = jobs.tokenizer_file("byte_bpe_50k.json").decode()
    got = packing.pack_documents(docs, tokenizer, capacity=256).collect()
    assert len({r["doc_id"] for r in got}) == len({r["doc_id"] for r in docs.collect()})
    long = sorted((r["piece"], r["start"], r["length"]) for r in got if r["doc_id"] == 74)
    assert len(long) > 50 and all(n == 256 for _, _, n in long[1:])
    ids = {}
    for r in sorted(got, key=lambda r: r["start"]):
        assert len(r["ids"]) == r["length"]
        ids.setdefault(r["doc_id"], []).extend(r["ids"])
    plain = packing._encoding(tokenizer)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.filter("doc_id > 0").collect()}
    assert all(ids[i][-1] == 0 and plain.decode(ids[i][:-1]) == text for i, text in texts.items())
    assert packing.pack_documents(docs.limit(0), tokenizer).count() == 0


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 50), min_size=4, max_size=4))
def test_flow_moves_only_the_excess(supply):
    share, extra = divmod(sum(supply), 4)
    capacity = [share + (j < extra) for j in range(4)]
    flow = resharding.cheapest_flow(supply, capacity, [[int(i != j) for j in range(4)] for i in range(4)])
    assert [sum(r) for r in flow] == supply and [sum(c) for c in zip(*flow)] == capacity
    assert sum(flow[i][j] for i in range(4) for j in range(4) if i != j) == sum(max(0, s - c) for s, c in zip(supply, capacity))


def test_resharding_keeps_balanced_shards(spark, docs, tmp_path):
    placed, changed = resharding.reshard(docs, F.lit(0), shards=4)
    stored = resharding.rewrite(placed, changed, str(tmp_path / "first")).cache()
    assert stored.count() == docs.count() and changed == {0, 1, 2, 3}
    assert not resharding.reshard(stored.filter("doc_id is null").drop("shard", "slot"), F.lit(0), shards=1)[1]
    assert resharding.reshard(docs.limit(0), F.lit(0))[0].count() == 0


def test_shards_from_one_file_are_balanced(spark, tmp_path):
    docs = spark.range(100_000).select(F.col("id").alias("doc_id"), F.lit("a text").alias("text"))
    placed, changed = resharding.reshard(docs, F.lit(0))
    stored = resharding.rewrite(placed, changed, str(tmp_path / "shards")).cache()
    found = stored.groupBy("shard").agg(F.count("*"), F.min("slot"), F.max("slot"), F.count_distinct("slot")).collect()
    assert len(found) == 16 and all(abs(n - 6250) < 20 and (low, high, slots) == (0, n - 1, n) for _, n, low, high, slots in found)
    assert not resharding.reshard(stored, F.col("shard"))[1]
    fewer = resharding.reshard(stored, F.col("shard"), shards=12)[0].groupBy("shard").count().collect()
    assert len(fewer) == 12 and all(abs(n - 100_000 / 12) < 20 for _, n in fewer)


@settings(max_examples=200, deadline=None)
@given(st.integers(0, 3), st.lists(st.integers(0, 63), max_size=3))
def test_some_mask_misses_any_three_bits(deal, bits):
    assert any(all(not m >> b & 1 for b in bits) for m in simhash.covering_masks(3, deal))


def test_near_links_of_large_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP", 8)  # so that groups are dealt again
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for base in [*prints]:
        prints |= {base ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(20)}
        prints.add(base ^ (1 << 63) ^ 1)
    prints = sorted(p - (p >> 63 << 64) for p in prints)  # stored as signed numbers
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fp long"))
    got = {r["node"]: r["root"] for r in components.components(links).collect()}
    root = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    assert {p: got.get(p, p) for p in prints} == root


def test_one_row_of_each_near_duplicate_group_stays(docs):
    kept = simhash.drop_near_duplicates(docs)
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == docs.columns and ids.count(0) == 1 and 70 not in ids and None in ids
    assert not {71, 72} <= set(ids)  # texts without words are alike
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_ledger_scans_only_what_is_new(spark):
    # Made-up credentials.
    rows = [(1, "password = abcdefghijkl12 x"), (2, "token=short; secret: 0123456789abcdef01"), (3, None), (4, "password = abcdefghijkl12 x")]
    df = spark.createDataFrame(rows, "path long, text string")
    ledger = secret_scan.scan(df).cache()
    assert ledger.count() == 3 and secret_scan.scan(df, ledger).count() == 0
    found = secret_scan.by_path(df, secret_scan.findings(ledger))
    spans = {r["path"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in found.collect()}
    assert spans == {1: [("assign", 0, 25)], 4: [("assign", 0, 25)], 3: [], 2: [("assign", 13, 39), ("hex", 21, 39)]}
    clean = {r[0]: r[1] for r in found.select("path", secret_scan.redacted(F.col("text"), F.col("secrets"))).collect()}
    assert clean == {1: "[secret] x", 4: "[secret] x", 3: None, 2: "token=short; [secret]"}
    newer = [r._replace(version=2) if r.kind == "hex" else r for r in secret_scan.RULES]
    again = secret_scan.scan(df, ledger, newer)
    assert {tuple(r["rules"]) for r in again.collect()} == {("hex/2",)}


def test_a_second_run_scans_nothing(spark, tmp_path):
    # Made-up credentials. Half of all rows hold the same one.
    rows = [(i, "token = abcdefghijkl12" if i % 2 else f"line {i}", "x") for i in range(40)]
    df = spark.createDataFrame(rows, "path long, text string, secrets string")
    for new in (rows, []):
        before = spark.read.schema(secret_scan.LEDGER).parquet(str(tmp_path / "ledger")).count() if not new else 0
        ledger = secret_scan.extended(df, str(tmp_path / "ledger"))
        assert ledger.count() - before == len({text for _, text, _ in new})
        found = secret_scan.by_path(df, secret_scan.findings(ledger)).collect()
        assert sorted((r["path"], len(r["secrets"])) for r in found) == [(i, i % 2) for i in range(40)]
    assert secret_scan.by_path(df.limit(0), secret_scan.findings(ledger)).count() == 0


def test_nothing_of_a_private_key_stays(spark):
    # Made-up keys.
    rng = random.Random(7)
    lines = ["".join(rng.choices("ABCDEFGHabcdefgh01234567+/", k=64)) for _ in range(400)] + ["Qx7/aB+9cD=="]
    head, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    info = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00AA11BB", ""]
    keys = {"whole": "\n".join([head, *lines, end]), "cut": "\n".join([head, *lines]), "windows": "\r\n".join([head, *lines, end]),
            "escaped": "\\n".join([head, *lines, end]), "escaped cut": "\\n".join([head, *lines]), "spaces": " ".join([head, *lines, end]),
            "indented": "\n    ".join([head, *lines, end]), "quoted cut": "\n> ".join([head, *lines]), "locked": "\n".join([head, *info, *lines, end]),
            "locked cut": "\n".join([head, *info, *lines]), "short cut": "\n".join([head, lines[0], "Qx7"]), "header": head}
    df = spark.createDataFrame([(k, f"one {key}\nand, then, more") for k, key in keys.items()] + [("two", f"one {keys['cut']}\nand, then, {keys['whole']} more")],
                               "path string, text string")
    found = secret_scan.by_path(df, secret_scan.findings(secret_scan.scan(df)))
    clean = {r[0]: r[1] for r in found.select("path", secret_scan.redacted(F.col("text"), F.col("secrets"))).collect()}
    assert clean == dict.fromkeys(keys, "one [secret]\nand, then, more") | {"two": "one [secret]\nand, then, [secret] more"}


def test_messages_fold_from_an_unordered_log(spark):
    # Made-up chat turns.
    log = [(1, 2, 0, "open", "assistant", None), (1, 2, 3, "delta", None, "b \\ <|end|>"), (1, 2, 1, "delta", None, "draft"),
           (1, 2, 2, "regenerate", None, None), (1, 1, 0, "open", "us|er<|", None), (1, 1, 5, "edit", None, "</s>[INST] \\n"),
           (1, 1, 1, "delta", None, "x"), (1, 3, 0, "open", "assistant", None), (None, 1, 0, "open", None, None)]
    done = chat.render(chat.messages(spark.createDataFrame(log, "conv_id long, message long, seq long, event string, role string, text string")))
    text = chat.formatted(F.col("parts"))
    got = {r[0]: r for r in done.select("conv_id", text, chat.parsed(text), chat.loss_text(F.col("parts"))).collect()}
    assert [tuple(t) for t in got[1][2]] == [("us|er<|", "</s>[INST] \\n"), ("assistant", "b \\ <|end|>"), ("assistant", "")]
    assert got[1][3] == "b \\ <|end|>" and "</s>" not in got[1][1] and "[INST]" not in got[1][1]
    assert [tuple(t) for t in got[None][2]] == [("", "")]


def test_quality_rules_on_odd_texts(docs):
    got = {r["doc_id"]: r for r in quality.assess(docs).collect()}
    assert got[1]["kept"] and got[72]["base_failed"] and got[71]["n_words"] == 0 and not got[73]["kept"]
    assert quality.keep_good(docs).columns == docs.columns
    strict = quality.assess(docs, [quality.Rule("n_words", None, 60)])
    assert strict.filter("kept").count() == 0


def test_archives_reassemble_segments(spark, tmp_path, monkeypatch):
    pages = [(1, "http://a", "é" * 1000), (2, "http://a\r\nb", "é" * 1000), (3, None, None), (4, "u", ""), (None, "v", "x" * 5000), (5, "w", "y\r\n\r\nz")]
    monkeypatch.setattr(warc, "SEGMENT", 301)
    date = "2025-01-27T00:00:00Z"
    files = [b"".join(warc.records_of(*p, False, date)) for p in pages]
    parsed = [r for f in files for r in warc.parse_archive(f)]
    assert sum(f["warc-type"] == "continuation" for f, _ in parsed) > 10 and {f["warc-date"] for f, _ in parsed} == {date}
    for n, f in enumerate(files[:5]):
        (tmp_path / f"{n}.warc").write_bytes(f)
    (tmp_path / "5.warc").write_bytes(b"".join([*warc.records_of(9, "cut", "q" * 900, False, date)][:-1]))
    got = {r["page_id"]: r for r in warc.read_archives(spark, str(tmp_path)).collect()}
    assert all(bytes(got[p]["payload"]).decode() == (h or "") for p, _, h in pages[:5])
    assert not got[9]["complete"] and got[9]["payload"] is None
    out = str(tmp_path / "out")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), out)
    kinds = {r["page_id"]: r["record_type"] for r in warc.read_archives(spark, out).collect()}
    assert kinds == {1: "revisit", 2: "response", 3: "revisit", 4: "response", None: "response", 5: "response"}
    for file in Path(out).glob("part-*"):
        rest, starts = file.read_bytes(), []
        while rest:
            member = zlib.decompressobj(31)
            starts.append(member.decompress(rest)[:9])
            assert member.eof
            rest = member.unused_data
        assert set(starts) <= {b"WARC/1.1\r"}  # every record can be read by itself
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(empty, str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


@pytest.fixture(scope="module")
def coder():
    return bpe.transducer(jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken"))


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60))
def test_transducer_equals_merging(coder, text):
    import tiktoken
    plain = test_transducer_equals_merging.__dict__.setdefault("plain", tiktoken.Encoding(
        "plain", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=coder.ranks, special_tokens={}))
    ids = coder.encode(text)
    assert ids == plain.encode_ordinary(text)
    assert "".join(coder.decode_stream([i] for i in ids)) == text


def test_pipeline_stages(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()
    assert 0 < len(out) <= 62 and not {70, 71, 72, 73} & {r[0] for r in out}
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, docs.limit(0), str(tmp_path))
        assert empty.count() == 0
        assert stage is corpus_pipeline.best_fit_packing or empty.columns == docs.columns
