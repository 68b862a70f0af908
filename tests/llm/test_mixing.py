"""Mixing: shares of every stretch, and that no row is lost."""

import numpy as np
import pytest

from adlens.llm import mixing
from adlens.llm.mixing import in_mixed_order, mixed, schedule


def test_no_source_strays_a_whole_block():
    for weights in ([1], [3, 1], [333, 1, 1, 40, 625], [7] * 13, [np.pi, np.e, 0.001, 30], np.array([3e4, 8e3, 900, 400, 77]) ** 0.9):
        weights = np.array(weights) / np.sum(weights)
        slots = schedule(weights, np.maximum(weights * 100_000, 1).astype(int))
        ran = np.cumsum(slots[:, None] == np.arange(len(weights)), 0)
        assert len(slots) > 90_000
        assert (np.abs(ran - np.arange(1, len(slots) + 1)[:, None] * weights) < 1).all()


def test_blocks_grow_with_the_mixture(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLOTS", 50)
    docs = spark.range(1000).selectExpr("id AS doc_id", "IF(id % 4 = 0, 'a', 'b') AS source")
    got = mixed(docs, {"a": 1, "b": 3}, 1).collect()
    assert {r.doc_id for r in got} == set(range(1000)) and len({r.mix_position for r in got}) == len(got) < 1060


def test_every_row_plays_where_the_plain_schedule_puts_it(spark):
    rows = [(k, "ab"[k % 3 == 0]) for k in range(90)]
    got = mixed(spark.createDataFrame(rows, "doc_id long, source string"), {"a": 2, "b": 1}, 1).collect()
    slots = schedule(np.array([2, 1]), np.array([60, 30]))
    assert ["ab"[s] for s in slots] == [r.source for r in sorted(got, key=lambda r: r.mix_position)]


def test_every_row_plays_and_stretches_hold_their_shares(spark):
    rows = [(k, "big" if k % 10 else "small" if k % 20 else None) for k in range(2000)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, source string, slot string, mix_position int")
    got = sorted(mixed(docs.drop("mix_position"), {"big": 2, "small": 1, None: 1}, 4).collect(), key=lambda r: r.mix_position)
    assert {r.doc_id for r in got} == set(range(2000))
    assert len({r.mix_position for r in got}) == len(got)
    assert sum(r.mix_epoch == 0 for r in got) == 2000
    for end in range(400, len(got), 333):
        for source, share in (("big", 0.5), ("small", 0.25), (None, 0.25)):
            assert abs(sum(r.source == source for r in got[:end]) - share * end) < 12
    ordered = in_mixed_order(docs, {"big": 2, "small": 1, None: 1}, 4)
    assert ordered.columns == docs.columns and [r.doc_id for r in ordered.collect()] == [r.doc_id for r in got]


def test_odd_tables(spark):
    schema = "doc_id long, source string"
    assert mixed(spark.createDataFrame([], schema)).collect() == []
    got = mixed(spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (2, None)], schema)).collect()
    assert sum(r.mix_epoch == 0 for r in got) == 4
    with pytest.raises(ValueError):
        mixed(spark.createDataFrame([(1, "a")], schema), {"b": 1.0})


def test_large_mixtures_shuffle_the_texts_twice(spark):
    """By source and bucket, and into their final order; looking up the schedule moves no text."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        docs = spark.createDataFrame([(k, "ab"[k % 3 == 0], "x") for k in range(50)], "doc_id long, source string, text string")
        plan = in_mixed_order(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("SortMergeJoin") == 1 and "hashpartitioning(number" not in plan
