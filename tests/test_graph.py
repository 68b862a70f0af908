"""Connected components against a union-find, on small graphs and the stored person graph."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adlens.operators.graph import ComponentsDidNotConverge, connected_components
from adlens.sources.tables import read_table


def _union_find(vertices, edges):
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for v in vertices:
        find(v)
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def _labels(spark, vertices, edges, dtype="bigint", max_rounds=100):
    v = spark.createDataFrame([(x,) for x in vertices], f"id {dtype}")
    e = spark.createDataFrame(edges, f"src {dtype}, dst {dtype}")
    return {r["id"]: r["component"] for r in connected_components(v, e, max_rounds).collect()}


def test_chained_stars_join_and_others_stay_apart(spark):
    got = _labels(spark, [], [(30, 3), (30, 4), (30, 11), (40, 11), (40, 12), (50, 8), (50, 41)])
    comps = {}
    for v, c in got.items():
        comps.setdefault(c, set()).add(v)
    assert comps == {3: {3, 4, 11, 12, 30, 40}, 8: {8, 41, 50}}


def test_empty_isolated_self_loop_and_cycle(spark):
    assert _labels(spark, [], []) == {}
    assert _labels(spark, [4], []) == {4: 4}
    assert _labels(spark, [3], [(3, 3)]) == {3: 3}
    cycle = [(1, 2), (2, 3), (3, 4), (4, 1), (4, 2), (2, 1)]
    assert _labels(spark, [9], cycle) == {1: 1, 2: 1, 3: 1, 4: 1, 9: 9}


def test_long_chain_and_hub(spark):
    chain = [(i, i + 1) for i in range(1000, 0, -1)]
    got = _labels(spark, [], chain)
    assert set(got.values()) == {1} and len(got) == 1001
    hub = [(0, i) for i in range(1, 3000)] + [(5000 + i, 5001 + i) for i in range(50)]
    got = _labels(spark, [], hub)
    assert got == _union_find([], hub)


def test_strings_that_hash_alike_stay_apart(spark):
    got = _labels(spark, ["AD: Aa", "AD: BB"], [("AD: Aa", "x"), ("AD: BB", "y")], dtype="string")
    assert got == {"AD: Aa": "AD: Aa", "x": "AD: Aa", "AD: BB": "AD: BB", "y": "AD: BB"}


def test_round_limit_raises(spark):
    chain = [(i, i + 1) for i in range(1, 200)]
    with pytest.raises(ComponentsDidNotConverge):
        _labels(spark, [], chain, max_rounds=1)


def test_person_graph_matches_union_find(spark, sf_dir):
    vertices = read_table(spark, sf_dir, "person_vertices")
    edges = read_table(spark, sf_dir, "person_edges")
    got = {r["id"]: r["component"] for r in connected_components(vertices, edges).collect()}
    expected = _union_find([r["id"] for r in vertices.collect()],
                           [(r["src"], r["dst"]) for r in edges.collect()])
    assert got == expected


def test_person_jobs(spark, sf_dir):
    from adlens.plans import persons
    labels = {r["id"]: r["component"] for r in persons.person_components(spark, sf_dir).collect()}
    attached = persons.attach_component(spark, sf_dir).collect()
    stored = read_table(spark, sf_dir, "person_vertices").collect()
    assert len(attached) == len(stored)
    assert all(labels[r["id"]] == r["component"] for r in attached)
    members = persons.component_members(spark, sf_dir).collect()
    assert sum(len(r["members"]) for r in members) == len(stored)
    for r in members:
        ids = [m["id"] for m in r["members"]]
        assert ids == sorted(ids)
        assert all(labels[i] == r["component"] for i in ids)


EDGE_LISTS = st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), max_size=80)


@settings(max_examples=4, deadline=None)
@given(EDGE_LISTS, st.lists(st.integers(0, 60), max_size=10))
def test_random_graphs_match_union_find(spark, edges, extra_vertices):
    got = _labels(spark, extra_vertices, edges)
    assert got == _union_find(extra_vertices, edges)


def test_text_ids_are_labelled_by_the_smallest_text(spark):
    edges = [("b", "é"), ("é", "10"), ("9", "Z"), ("9", "9"), ("lone", "lone"), ("b", None), ("10", "b"), ("10", "b")]
    got = _labels(spark, ["x", None, "b"], edges, "string")
    assert got == {"b": "10", "é": "10", "10": "10", "9": "9", "Z": "9", "lone": "lone", "x": "x"}
