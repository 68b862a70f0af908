"""Connected components with alternating large-star and small-star rounds.

The algorithm (Kiveris et al., "Connected Components in MapReduce and
Beyond", SoCC 2014) keeps an undirected edge set, stored with ``src > dst``,
and rewires it round by round until every component is a star whose centre is
its smallest vertex. Each step is one ``groupBy().agg(min)`` plus one join, so
a hub vertex of huge degree is reduced by partial aggregation and its join
partition is split by adaptive skew handling; no neighbourhood is ever
collected into one row. It needs O(log^2 n) rounds where label propagation
needs as many rounds as the graph's diameter. Both steps of a round are
checkpointed to the shared checkpoint folder, which cuts the lineage and lets a
lost executor be recovered from the last step instead of from the input.

Text IDs are numbered in their own order first. The rounds then shuffle and hash
integers, and the smallest number of a component is that of its smallest ID.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.config import checkpoint_dir

MAX_ROUNDS = 100

log = logging.getLogger(__name__)


class ComponentsDidNotConverge(RuntimeError):
    """Raised instead of returning partial labels."""


def _oriented(edges: DataFrame) -> DataFrame:
    """Distinct undirected edges as ``src > dst``; self-loops dropped."""
    hi, lo = F.greatest("src", "dst"), F.least("src", "dst")
    return edges.where(F.col("src") != F.col("dst")).select(hi.alias("src"), lo.alias("dst")).distinct()


def _smallest_lower_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src").agg(F.min("dst").alias("m"))


def large_star(edges: DataFrame) -> DataFrame:
    """Connect every vertex to the smallest vertex of each larger neighbour's neighbourhood."""
    m = _smallest_lower_neighbour(edges).withColumnRenamed("src", "node")
    joined = edges.join(m, edges["dst"] == m["node"], "left")
    # Each edge maps to exactly one edge; the repeats this creates are removed
    # by the small-star step that always follows.
    return joined.select(F.col("src"), F.coalesce(F.col("m"), F.col("dst")).alias("dst"))


def small_star(edges: DataFrame) -> DataFrame:
    """Connect a vertex and all its smaller neighbours to the smallest of them."""
    m = _smallest_lower_neighbour(edges)
    joined = edges.join(m, "src")
    pairs = F.array(F.struct(F.col("src").alias("a"), F.col("m").alias("b")),
                    F.struct(F.col("dst").alias("a"), F.col("m").alias("b")))
    out = joined.select(F.inline(pairs)).where(F.col("a") != F.col("b"))
    return out.select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct()


def is_star_forest(edges: DataFrame) -> bool:
    """True when every ``src`` has one ``dst`` and no ``dst`` is itself a ``src``."""
    roles = edges.select(F.col("src").alias("node"), F.lit(1).alias("child"), F.lit(0).alias("parent")).unionByName(
        edges.select(F.col("dst").alias("node"), F.lit(0).alias("child"), F.lit(1).alias("parent")))
    per_node = roles.groupBy("node").agg(F.sum("child").alias("c"), F.max("parent").alias("p"))
    return per_node.where((F.col("c") > 1) | ((F.col("c") >= 1) & (F.col("p") == 1))).isEmpty()


def star_edges(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """The converged ``(src, dst)`` stars: each non-centre vertex with its component's centre."""
    checkpoint_dir(edges.sparkSession)
    current = _oriented(edges)
    for rounds in range(1, max_rounds + 1):
        current = small_star(large_star(current).checkpoint()).checkpoint()
        if is_star_forest(current):
            log.info("connected components converged after %d rounds", rounds)
            return current
    raise ComponentsDidNotConverge(f"connected components did not converge in {max_rounds} rounds")


def _ends(edges: DataFrame) -> DataFrame:
    """Column ``id``: every vertex of ``edges``, once or more."""
    ends = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    return ends.where(F.col("id").isNotNull())


def _star_edges_of_texts(edges: DataFrame, max_rounds: int) -> DataFrame:
    """``star_edges`` for text IDs, run on their numbers."""
    names = _ends(edges).distinct().orderBy("id").select("id", F.monotonically_increasing_id().alias("n")).checkpoint()
    src, dst = names.toDF("src", "a"), names.toDF("dst", "b")
    numbered = edges.where("src <> dst").join(src, "src").join(dst, "dst").select(F.col("a").alias("src"), F.col("b").alias("dst"))
    stars = star_edges(numbered.checkpoint(), max_rounds).toDF("a", "b")
    return stars.join(src, "a").join(dst, "b").select("src", "dst")


def connected_components(vertices: DataFrame | None, edges: DataFrame, max_rounds: int = MAX_ROUNDS,
                         store_input: bool = True) -> DataFrame:
    """``(id, component)`` for every vertex and edge endpoint; component = smallest ID reachable.

    ``vertices`` holds column ``id`` (or is None); ``edges`` holds ``src`` and
    ``dst``, read as undirected. Repeated edges and self-loops change nothing; an
    isolated vertex labels itself. With ``store_input`` the distinct input
    edges are checkpointed first, so an expensive edge source (edges derived
    from the log) is computed once; a stored edge table can skip that and be
    scanned twice instead.
    """
    checkpoint_dir(edges.sparkSession)
    distinct_edges = edges.select("src", "dst").distinct()
    if store_input:
        distinct_edges = distinct_edges.checkpoint()
    find = _star_edges_of_texts if dict(edges.dtypes)["src"] == "string" else star_edges
    labels = find(distinct_edges, max_rounds).toDF("id", "component")
    ends = _ends(distinct_edges)
    everyone = ends if vertices is None else vertices.select("id").where("id IS NOT NULL").unionByName(ends)
    # A component's smallest vertex has no label of its own.
    return everyone.distinct().join(labels, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def component_members(vertices: DataFrame, edges: DataFrame, max_rounds: int = MAX_ROUNDS,
                      store_input: bool = True) -> DataFrame:
    """``(component, members)``: each component's vertex rows as structs sorted by ``id``.

    ``vertices`` holds ``id`` and any attribute columns. Edge endpoints without
    a vertex row still join components but are not members. One output row
    holds a whole component, so a component's size bounds that row.
    """
    labels = connected_components(vertices, edges, max_rounds, store_input)
    labelled = vertices.join(labels, "id")
    members = F.sort_array(F.collect_list(F.struct(*vertices.columns)))
    return labelled.groupBy("component").agg(members.alias("members"))


def core_numbers(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``(id, neighbours, core)`` of every vertex that has a neighbour.

    ``core`` is the greatest k for which the vertex belongs to a set in which
    everyone has k neighbours. Each vertex starts with its number of neighbours
    and takes, round by round, the greatest h for which h neighbours have at
    least h (Lu et al., Nature Communications 2016). A hub's neighbours are
    counted by value, so no neighbourhood is ever collected.
    """
    checkpoint_dir(edges.sparkSession)
    one_way = _oriented(edges)
    links = one_way.unionByName(one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).checkpoint()
    cores = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("neighbours")).withColumn("core", F.col("neighbours")).checkpoint()
    at_least = Window.partitionBy("src").orderBy(F.desc("core"))
    for _ in range(max_rounds):
        counts = links.join(cores.select(F.col("id").alias("dst"), "core"), "dst").groupBy("src", "core").agg(F.count(F.lit(1)).alias("n"))
        lower = counts.select("src", F.least("core", F.sum("n").over(at_least)).alias("h")).groupBy(F.col("src").alias("id")).agg(F.max("h").alias("h"))
        new = cores.join(lower, "id").select("id", "neighbours", F.least("h", "core").alias("core"), (F.col("h") < F.col("core")).alias("changed")).checkpoint()
        cores = new.drop("changed")
        if new.where("changed").isEmpty():
            return cores
    raise ComponentsDidNotConverge(f"core numbers did not settle in {max_rounds} rounds")
