"""Fingerprints: next documents, edits and the search for near ones."""

import hashlib
import random

import pytest

from adlens.config import scratch_path
from adlens.llm.fingerprints import fingerprint_robustness, near_counts, near_fingerprints, with_edited


def test_edits_take_the_next_document_s_opening(spark):
    rng = random.Random(4)
    rows = [(7 * k - 20, " ".join(rng.choices(["é", "one", "2", "seven\n", ""], k=rng.choice([0, 1, 3, 40])))) for k in range(60)]
    rows[5], rows[6], rows[7] = (rows[5][0], None), (rows[6][0], ""), (rows[7][0], "long " * 30_000)
    rng.shuffle(rows)
    got = {r.doc_id: r for r in fingerprint_robustness(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, a string")).collect()}
    rows.sort()
    assert len(got) == len(rows)
    for k, (doc, text) in enumerate(rows):
        text, after = text or "", rows[(k + 1) % len(rows)]
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + (after[1] or "")[:quarter]
        r = got[doc]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        bits = lambda a, b: 1 - (int(a, 16) ^ int(b, 16)).bit_count() / 128
        assert r.near_edited == bits(r.fingerprint, r.edited_fingerprint)
        assert r.near_next == bits(r.fingerprint, got[after[0]].fingerprint)


def test_equal_texts_have_equal_fingerprints_and_odd_rows_have_some(spark):
    rows = [(1, "a b c"), (2, "a b c"), (2, "a b c"), (None, "a b c"), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = fingerprint_robustness(docs).collect()
    assert len({r.fingerprint for r in got if r.n_chars}) == 1
    assert sorted((r.doc_id for r in got), key=str) == [1, 2, 9, None]
    assert fingerprint_robustness(docs.limit(0)).collect() == []


def test_search_finds_every_fingerprint_in_the_radius(spark):
    rng = random.Random(1)
    prints = set()
    while len(prints) < 400:
        x = rng.getrandbits(128)
        for flips in (0, 1, 3, 6, 7, 9):
            prints.add(x ^ sum(1 << b for b in rng.sample(range(128), flips)))
    prints = sorted(prints)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    rows = [(signed(p >> 64), signed(p & (1 << 64) - 1)) for p in prints]
    everything = spark.createDataFrame(rows, "a long, b long")
    got = [(tuple(r.query), tuple(r.found)) for r in near_fingerprints(everything, everything.limit(100)).collect()]
    asked = {tuple(r) for r in everything.limit(100).collect()}
    expected = {(q, f) for q, x in zip(rows, prints) if q in asked for f, y in zip(rows, prints) if (x ^ y).bit_count() <= 6}
    assert len(got) == len(set(got)) and set(got) == expected
    with pytest.raises(ValueError):
        near_fingerprints(everything, everything, radius=8)


def test_edited_texts_are_near(spark):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(2000)]
    rows = []
    for k in range(100):
        words = rng.choices(vocabulary, k=200)
        edited = list(words)
        for at in range(20, 200, 40):  # 25 of 196 runs of five words change: a Jaccard similarity of 0.77
            edited[at] = rng.choice(vocabulary)
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(edited))]
    near = [r.n_near for r in near_counts(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()]
    assert len(near) == 100 and max(near) == 1 and sum(near) >= 90


def test_texts_are_shuffled_once_for_their_edits(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "e f g h"), (2, "i j k l"), (None, "m n o p")], "doc_id long, text string")
    docs.write.parquet(path := scratch_path(spark, "texts"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows, _ = with_edited(spark.read.parquet(path))
        got = sorted((r.text, r.edited) for r in rows.collect())
        plan = rows._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == [("a b c d", "a b c i"), ("e f g h", "e f g a"), ("i j k l", "i j k a"), ("m n o p", "m n o ")]
    assert "ReusedExchange" in plan
