"""Runs of repeated words against a search through all periods."""

from __future__ import annotations

import random

import numpy as np

from adlens.llm import runs
from adlens.llm.batches import word_hashes


def all_runs(words, least):
    """Every run, found by comparing words that lie each possible period apart."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(least, 2 * q):
                    found.setdefault((start, i - start), q)  # the smallest period comes first
                start = i - q + 1
    return sorted((a, n, q) for (a, n), q in found.items())


def texts(rng):
    for size in [0, 1, 2, 3, 8, 20, 60, 150] * 12:
        words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(size)]
        if rng.random() < 0.5 and size > 8:
            at, period = rng.randrange(size - 4), rng.randint(1, 9)
            words[at:] = [words[at:at + period][k % len(words[at:at + period])] for k in range(size - at)]
        yield words


def test_automaton_finds_every_run():
    for words in texts(random.Random(1)):
        for least in (2, 12):
            assert runs.periodic_runs(words, least) == all_runs(words, least), words


def test_stretches_hold_every_run():
    rng = random.Random(2)
    many = [[*w, *range(100, 100 + rng.randrange(30)), *w] for w in texts(rng)]
    hashes, bounds = word_hashes([" ".join(map(str, w)).encode() for w in many])
    found = [[] for _ in many]
    joined = [w for words in many for w in words]
    for a, b in runs.repeating_stretches(hashes, bounds):
        k = int(np.searchsorted(bounds, a, side="right")) - 1
        assert b <= bounds[k + 1]
        found[k] += [(a - bounds[k] + s, n, q) for s, n, q in runs.periodic_runs(joined[a:b])]
    assert [sorted(f) for f in found] == [all_runs(w, 12) for w in many]


def test_ordinary_text_stays_out_of_the_automaton():
    line = "one line that two far apart places of a text share"
    text = f"{line} {' '.join(map(str, range(300)))} {line}".encode()
    assert runs.repeating_stretches(*word_hashes([text, b"", text])) == []


def test_texts_keep_one_period(spark):
    rows = [(1, "a b  c\n" * 5 + "end"), (2, None), (3, " \t "), (None, "ha " * 30), (4, "A a " * 3), (1, "a b  c\n" * 5 + "end"),
            (5, "very " * 20_000 + "long")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, runs int")
    got = sorted((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.text) for r in runs.with_runs(docs).collect())
    assert got == [(0, 30, [(0, 30, 1)], "ha"), (1, 16, [(0, 15, 3)], "a b c end"), (1, 16, [(0, 15, 3)], "a b c end"), (2, 0, [], ""),
                   (3, 0, [], ""), (4, 6, [], "A a A a A a"), (5, 20_001, [(0, 20_000, 1)], "very long")]
    assert runs.with_runs(docs.limit(0)).count() == 0
