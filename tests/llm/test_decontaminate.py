"""Benchmark passages against a search of every window."""

import random
import re

import numpy as np

from adlens.llm import decontaminate
from adlens.llm.decontaminate import contamination, phrases_of, suffix_array, without_benchmark


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, window):
    windows = {}
    for item, text in items:
        w = words(text)
        for at in range(max(1, len(w) - window + 1) if w else 0):
            windows.setdefault(tuple(w[at:at + window]), set()).update([] if item is None else [item])
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for window_words, its in windows.items():
            for at in range(len(w) - len(window_words) + 1):
                if tuple(w[at:at + len(window_words)]) == window_words:
                    hit.update(range(at, at + len(window_words)))
                    found |= its
        out.append((doc, len(w), sorted(hit), sorted(found)))
    return sorted(out, key=str)


def test_same_words_as_a_search_of_every_window(spark, monkeypatch):
    rng = random.Random(5)
    make = lambda n: " ".join(rng.choices(["a", "B", "c", "é", "d1"], k=n))
    items = [(k, make(rng.choice([2, 6, 9]))) for k in range(12)] + [(None, make(7)), (3, make(8)), (50, None), (51, "?!"), (52, "a")]
    docs = [(k, make(rng.choice([0, 1, 5, 60]))) for k in range(40)] + [(900, None), (901, ""), (902, "a, a; b " * 2000), (902, make(60))]
    docs += [(1000 + k, text) for k, (_, text) in enumerate(docs[:10])]
    documents = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, items int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (decontaminate.BLOCK_CHARS, 60):  # in one pass and in several
        monkeypatch.setattr(decontaminate, "BLOCK_CHARS", block)
        got = [(r.doc_id, r.n_words, [w for s in r.spans for w in range(s.first, s.end)], r["items"])
               for r in contamination(documents, benchmark, 5).collect()]
        assert sorted(got, key=str) == brute(docs, items, 5)
    assert contamination(documents.limit(0), benchmark).collect() == []
    assert not any(r.spans for r in contamination(documents, benchmark.limit(0)).collect())


def test_passages_are_cut_and_the_rest_stays(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"Before, {item.title()}! After.", 9), (2, "clean  text", 11), (3, None, None), (4, item, 1)],
                                 "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in without_benchmark(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()}
    assert got == {1: ("Before, ! After.", 16), 2: ("clean  text", 11), 3: (None, None), 4: ("", 0)}


def test_overlapping_passages_are_cut_whole_from_a_benchmark_in_blocks(spark, monkeypatch):
    words = [f"w{k}" for k in range(60)]
    items = [(k, " ".join(words[4 * k:4 * k + 12])) for k in range(12)]
    docs = spark.createDataFrame([(1, "before " + " ".join(words[:56]) + " after", 0)], "doc_id long, text string, n_chars long")
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 60)
    got = without_benchmark(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert got.columns == docs.columns and [tuple(r) for r in got.collect()] == [(1, "before  after", 13)]


def test_suffixes_are_sorted():
    rng = np.random.default_rng(1)
    for text in (rng.integers(0, 3, 400), np.zeros(100, np.int64), np.tile([1, 2, 3], 50), np.arange(5) + (1 << 22)):
        expected = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        assert suffix_array(text).tolist() == expected


def test_no_windows_without_words():
    assert len(phrases_of([(1, None), (2, " ... ")], 10).rows) == 0
