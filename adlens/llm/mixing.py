"""Interleaves sources so that every stretch of the output holds its target weights.

The schedule is proportionate-fair: block k of a source with weight w may not
run before floor(k / w) and is due by ceil((k + 1) / w). Of the blocks that may
run, the one due first does. No source is then ever a whole block ahead of its
share or behind it. The schedule is worked out for the whole mixture, and every
row looks up its own place in it.
"""

from __future__ import annotations

import heapq
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.sources.tables import read_table

#: Default target weight of a source: its rows to this power. Under 1, small sources gain.
POWER = 0.9
#: Least rows of a block. Blocks grow with the mixture, which has at most about SLOTS of them.
BLOCK_ROWS, SLOTS = 16, 1 << 20
#: Rows that are put in order together.
BUCKET_ROWS = 5_000


def schedule(weights: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Which source runs in each slot, until every source has had its number of blocks."""
    # Slots between two blocks; ``near`` keeps rounding from moving a whole number to the next.
    gaps, near = (weights.sum() / weights).tolist(), 1e-6
    left = {source: int(n) for source, n in enumerate(blocks) if n}
    waiting = [(0, source, 0) for source in range(len(gaps))]  # (release, source, block)
    ready: list[tuple[int, int, int]] = []  # (deadline, source, block)
    slots: list[int] = []
    while left:
        while waiting and waiting[0][0] <= len(slots):
            _, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (ceil((block + 1) * gaps[source] - near), source, block))
        _, source, block = heapq.heappop(ready)
        slots.append(source)
        if left.get(source) == block + 1:
            del left[source]
        heapq.heappush(waiting, (int((block + 1) * gaps[source] + near), source, block + 1))
    return np.array(slots, np.int64)


def _placed(documents: DataFrame, weights: dict[str | None, float] | None, block_rows: int) -> DataFrame:
    """``(row, position, epoch)``: every row with its places in the mixture."""
    spark = documents.sparkSession
    rows = documents.select(F.struct("*").alias("row"), F.col("source").isNull().alias("none"),
                            F.coalesce(F.col("source").cast("string"), F.lit("")).alias("name"),
                            F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(
                                F.xxhash64(*(F.col(f"`{c}`") for c in documents.columns))).alias("hash"))
    counts = rows.groupBy("none", "name").agg(F.count(F.lit(1)).alias("n")).toPandas()  # a row for each source
    counts = counts.sort_values(["none", "name"]).reset_index(drop=True)
    if not len(counts):
        return rows.select("row", F.lit(0).cast("long").alias("position"), F.lit(0).cast("long").alias("epoch"))
    names = [None if none else name for none, name in zip(counts["none"], counts["name"])]
    if weights is not None and (missing := [n for n in names if weights.get(n, 0) <= 0]):
        raise ValueError(f"no positive weight for sources {missing[:5]}")
    n = counts["n"].to_numpy()
    shares = n ** POWER if weights is None else np.array([weights[x] for x in names], float)
    shares = shares / shares.sum()
    block_rows = max(block_rows, int(np.ceil((n / shares).max() / SLOTS)))
    blocks = -(-n // block_rows)
    slots = schedule(shares, blocks)
    order, turns = np.argsort(slots, kind="stable"), np.bincount(slots, minlength=len(n))
    firsts = np.repeat(np.cumsum(turns) - turns, turns)
    plan = spark.createDataFrame(pd.DataFrame({"number": slots[order], "turn": np.arange(len(slots)) - firsts, "slot": order}),
                                 "number long, turn long, slot long")
    sources = spark.createDataFrame(pd.DataFrame({
        "none": counts["none"], "name": counts["name"], "number": np.arange(len(n)), "blocks": blocks, "turns": turns}),
        "none boolean, name string, number long, blocks long, turns long")

    key = ["none", "name", "bucket"]
    rows = rows.withColumn("bucket", F.pmod("hash", F.lit(-(-int(n.sum()) // BUCKET_ROWS))))
    before = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "before", F.sum("n").over(Window.partitionBy("none", "name").orderBy("bucket")) - F.col("n")).drop("n")
    place = F.row_number().over(Window.partitionBy(*key).orderBy("hash", "row.doc_id")) - 1 + F.col("before")
    # Both tables are bounded, so they go to the texts and not the texts to them.
    rows = rows.join(before, key).withColumn("place", place).join(F.broadcast(sources), ["none", "name"])
    played = F.expr(f"sequence(place div {block_rows}, turns - 1, blocks)")
    rows = rows.select("row", "place", "number", F.posexplode(played).alias("epoch", "turn")).join(F.broadcast(plan), ["number", "turn"])
    return rows.select("row", F.expr(f"slot * {block_rows} + place % {block_rows}").alias("position"), F.col("epoch").cast("long").alias("epoch"))


def mixed(documents: DataFrame, weights: dict[str | None, float] | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``documents`` (``doc_id``, ``source``, ...) with ``mix_position`` and ``mix_epoch``, in no order.

    Reading by ``mix_position`` gives the mixture. Every row appears at least
    once; a source whose weight exceeds its share starts over as often as
    needed, and ``mix_epoch`` counts its rounds. ``weights`` names a positive
    weight for each source; left out, it follows from the row counts. NULL is a
    source of its own. Repeated rows stay. Within a source, rows are shuffled
    by a hash. Columns that already have one of the two names are replaced.
    """
    rows = _placed(documents, weights, block_rows)
    kept = [F.col("row").getField(c).alias(c) for c in documents.columns if c not in ("mix_position", "mix_epoch")]
    return rows.select(*kept, F.col("position").alias("mix_position"), F.col("epoch").alias("mix_epoch"))


def in_mixed_order(documents: DataFrame, weights: dict[str | None, float] | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The mixture as rows of ``documents``, sorted across partitions so that files keep its order."""
    rows = _placed(documents, weights, block_rows)
    return rows.repartitionByRange("position").sortWithinPartitions("position").select("row.*")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document with its source and its places in the mixture."""
    return mixed(read_table(spark, tables_dir, "documents").select("doc_id", "source"))
