"""Periodic passages, vector codes and address rules on small rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightscore.llm import jobs, packing, periodic, url_filter, vector_codes
from flightscore.llm.numbering import with_group_total


def runs_by_comparison(words):
    """Every stretch in which words `q` apart are equal, for every period `q`."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - start >= max(24, 3 * q):
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


@settings(max_examples=150, deadline=None)
@given(st.integers(0, 10**6), st.integers(0, 300), st.sampled_from([1, 2, 5, 1000]), st.integers(0, 3))
def test_runs_equal_a_comparison_of_all_periods(seed, n, kinds, planted):
    rng = np.random.default_rng(seed)
    words = rng.integers(0, kinds, n)
    for _ in range(planted if n > 3 else 0):
        start = int(rng.integers(0, n - 2))
        period = int(rng.integers(1, max(2, (n - start) // 3 + 1)))
        for i in range(start, int(rng.integers(start, n))):
            words[i] = words[start + (i - start) % period]
    assert [tuple(r) for r in periodic.runs(words).tolist()] == runs_by_comparison(words.tolist())


def test_long_periods_are_found_in_further_windows(monkeypatch):
    monkeypatch.setattr(periodic, "LARGEST", 32)
    words = np.concatenate([np.arange(50), np.tile(np.arange(300), 4)])
    assert periodic.runs(words).tolist() == [[50, 1200, 300]]


def test_transform_of_long_rows_is_undone_by_its_inverse():
    rows = np.random.default_rng(1).integers(0, 1000, (2, 8192)).astype(float)
    back = periodic.transform(periodic.transform(rows), inverse=True) * pow(8192, -1, periodic.PRIME)
    assert (periodic.residue(periodic.residue(back) - rows) == 0).all()


def test_repeated_passages_of_odd_texts(spark, monkeypatch):
    song = " ".join(f"w{i}" for i in range(10))
    texts = [None, "", " \n ", "one two", " ".join([song] * 4) + "\tend", "la " * 100, song, song, song, "é\u00a0x " * 30]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").coalesce(1)
    got = [(tuple(map(tuple, r["runs"])), r["collapsed"]) for r in rows.select(periodic.repeated_passages(F.col("text")).alias("r"))
           .select("r.*").collect()]
    assert got == [((), ""), ((), ""), ((), ""), ((), "one two"), (((0, 40, 10),), song + " end"), (((0, 100, 1),), "la"),
                   ((), song), ((), song), ((), song), (((0, 30, 1),), "é\u00a0x")]
    assert rows.limit(0).select(periodic.repeated_passages(F.col("text"))).count() == 0


@pytest.mark.parametrize("text", ["x" + " " * 2_000_000 + "y", "x" + "\n" * 2_000_000 + "y", "x " * 260_000])
def test_very_long_white_space_is_packed(spark, text):
    file = jobs.tokenizer_file("byte_bpe_50k.json").decode()
    want = [*Tokenizer.from_str(file).encode(text, add_special_tokens=False).ids, 0]
    pieces = packing.token_pieces(spark.createDataFrame([(1, text), (2, "a")], "doc_id long, text string"), file).collect()
    assert [i for p in pieces if p["doc_id"] == 1 for i in p["ids"]] == want
    assert [len(p["ids"]) for p in pieces if p["doc_id"] == 2] == [2]


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 400), st.integers(1, 20), st.integers(1, 5))
def test_nearest_entries_equal_all_distances(seed, n, entries, width):
    rng = np.random.default_rng(seed)
    leaves, book = np.unique(rng.integers(-3, 4, (n, width)), axis=0), rng.integers(-3, 4, (entries, width))
    all_distances = ((leaves[:, None] - book) ** 2).sum(axis=2)
    entry, error = vector_codes.nearest(leaves, book)
    assert entry.tolist() == all_distances.argmin(axis=1).tolist() and error.tolist() == all_distances.min(axis=1).tolist()


def test_codebooks_move_to_rounded_means(spark):
    rows = [(1, [0, 0]), (2, [10, 10]), (3, [1, 9]), (4, [-2, 9]), (5, [-2, 9]), (6, None), (7, [1]), (8, [2**40, 0])]
    vectors = spark.createDataFrame(rows, "id long, v array<long>")
    books = vector_codes.train(vectors, "v", order="id", parts=2, entries=2, rounds=1)
    # First part: 0, 1, -2, -2 have the mean -3/4; second part: 10, 9, 9, 9 the mean 37/4.
    assert books.tolist() == [[[-1], [10]], [[0], [9]]]
    coded = vector_codes.usable(vectors, "v", 2).select("id", vector_codes.code(F.col("v"), books).alias("c")).select("id", "c.*")
    assert [tuple(r) for r in coded.orderBy("id").collect()] == [(1, "0000", 1), (2, "0101", 1), (3, "0001", 4), (4, "0001", 1), (5, "0001", 1)]
    assert vector_codes.train(vectors.limit(0), "v", order="id").shape == (4, 0, 0)


def test_group_totals_of_large_small_and_null_groups(spark):
    rows = [(g, 1) for g in [1] * 3000 + [None] * 2000 + list(range(2, 1500))]
    got = with_group_total(spark.createDataFrame(rows, "g int, x int"), "g", "x", "total").collect()
    assert len(got) == len(rows) and {(r["g"], r["total"]) for r in got} == {(1, 3000), (None, 2000), *((g, 1) for g in range(2, 1500))}


def test_parts_of_addresses(spark):
    urls = ["HTTP://WWW.Ümlaut.Example:80/A/b.html?x=1#y", "a://b?c://d/e", "a://b#c/d", "no address", "", None]
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "i int, url string").orderBy("i")
    got = rows.select(url_filter.host(F.col("url")), url_filter.path(F.col("url"))).collect()
    assert [tuple(r) for r in got] == [("www.Ümlaut.example:80", "/A/b.html"), ("b", ""), ("b", ""), ("", ""), ("", ""), ("", "")]


def test_mined_rules_block_what_stated_rules_leave_open(spark):
    # Made up for the test: one site is unwanted wherever it appears, the others are not.
    labelled = [(f"http://www.cheap-pills.example.com/en/{i}.html", True) for i in range(15)]
    labelled += [(f"http://www.site{i % 7}.example.com/en/{i}.html", i % 10 == 0) for i in range(100)] + [(None, True), ("http://a.b/", None)]
    labelled = spark.createDataFrame(labelled, "url string, unwanted boolean")
    rules = url_filter.mine(labelled)
    assert rules.count() > 1 and rules.filter(~F.array_contains("tokens", "host3=cheap-pills")).count() == 0
    index = url_filter.filed(rules, labelled).cache()
    assert [[list(r["tokens"]) for r in row["rules"]] for row in index.collect()] == [[["host3=cheap-pills"]]]
    pages = [(1, "https://cheap-pills.example.com/fr/", "x"), (2, "https://cheap-pills.example.net/en/1", "x"), (3, "https://m.example.net/de/", "x"),
             (4, "http://xexample.com/de/", "x"), (5, "http://net", "x"), (6, None, None), (1, "https://cheap-pills.example.com/fr/", "x")]
    pages = spark.createDataFrame(pages, "page_id int, url string, host string")
    got = url_filter.judge(pages, jobs.ADDRESS_RULES, index).select("page_id", "host", "rule", "verdict", "mined_rule").collect()
    assert sorted(map(tuple, got)) == [
        (1, "cheap-pills.example.com", None, "block", "host3=cheap-pills"), (1, "cheap-pills.example.com", None, "block", "host3=cheap-pills"),
        (2, "cheap-pills.example.net", "example.net/en/", "allow", None), (3, "m.example.net", "net/", "block", None),
        (4, "xexample.com", None, "allow", None), (5, "net", None, "allow", None), (6, "", None, "allow", None)]
    none = url_filter.filed(url_filter.mine(labelled.limit(0)), labelled.limit(0))
    assert {r["verdict"] for r in url_filter.judge(pages, [("allow", "a", "/")], none).collect()} == {"allow"}
