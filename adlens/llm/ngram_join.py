"""Exact Jaccard self-join of documents on word n-grams, as connected groups.

Two documents link when their sets of distinct n-grams have a Jaccard
similarity of at least ``percent`` / 100. The join works on distinct sets, so
exact copies link without being compared:

1. A set can only link if other sets hold at least ``ceil(t * n)`` of its n-grams.
   The n-grams of many sets travel in packs of short hashes to find out, and
   most sets of an ordinary corpus drop out here.
2. Every n-gram gets a rarity level from a count over the sets that are left. A
   set sorted rarest first must share one of its first ``n - ceil(t * n) + 1``
   n-grams with every set it links to, so only those prefix n-grams are
   shuffled.
3. In each group of sets with a common prefix n-gram, every set is compared
   with one leader: first the smallest set, which is most like a shared core,
   then others picked by a hash, while groups are large. That is linear in the
   group. Sets that are already in the leader's component are not compared again.
4. Pairs that share a prefix n-gram and are in different components even then
   are all compared, so no link that matters is lost.

A pair passes length, positional and suffix filters first and is verified once:
one of its sets travels to the other, in pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.llm.batches import mixed, slices, stored, utf8, word_hashes
from adlens.operators.graph import connected_components
from adlens.sources.tables import read_table

WORDS = 5
PERCENT = 75
#: N-grams that one task packs together, and those of the corpus that meet in one bucket.
PACK, BUCKET = 1 << 19, 1 << 20
#: Counters of the n-gram frequency sketch; its size does not depend on the corpus.
SKETCH = 1 << 18
#: Cells of a set's summary for the suffix filter.
CELLS = 64
#: Rows of one prefix n-gram that one task may get; a more frequent one is split.
GROUP_ROWS = 1 << 20
#: Leaders that a group is compared with at most before the rest is compared pair by pair,
LEADERS = 5
#: and pairs of sets for each row that are few enough to compare at once.
PAIRS_A_ROW = 30
#: N-grams of a set that travel in one row, and sets that one task compares with another.
PIECE, MEMBERS = 1024, 50_000

#: 64-bit words of the filter that tells which texts a join may need; its size does not depend on the corpus.
FILTER = 1 << 18

#: Odd factors, one for each word of an n-gram.
_FACTORS = np.random.default_rng(7).integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Each text's distinct word n-grams as sorted hashes; a shorter text is one n-gram, no words none."""
    hashes, bounds = word_hashes([t.lower() for t in texts])
    n = max(0, len(hashes) - words + 1)
    grams = np.zeros(n, np.uint64)
    for k in range(words):
        grams += hashes[k:k + n] * _FACTORS[k]
    grams = mixed(grams)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= words:
            out.append(np.unique(grams[a:b - words + 1]))
        elif b > a:
            own = (hashes[a:b] * _FACTORS[:b - a]).sum(keepdims=True) + np.uint64(b - a)
            out.append(mixed(own))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _bucket(grams: np.ndarray) -> np.ndarray:
    return (grams & np.uint64(SKETCH - 1)).astype(np.int64)


def _own_rows(counts: np.ndarray) -> np.ndarray:
    """How often the most frequent n-gram of each counter occurs, about: what it holds beyond most counters."""
    return np.maximum(counts - int(np.median(counts)), 0)


def _summary(grams: np.ndarray) -> bytes:
    """How many of the set's n-grams fall in each cell; overlaps can't exceed the smaller counts."""
    return np.bincount((grams >> np.uint64(58)).astype(np.int64), minlength=CELLS).astype("<u4").tobytes()


def _set_id(grams: np.ndarray) -> int | None:
    """One 64-bit value for a set; equal sets share it, an empty set has none."""
    return int((mixed(grams) * _FACTORS[0]).sum().astype(np.int64)) if len(grams) else None


def _profiles(words: int):
    """(doc_id, text_hash, text) to one row a document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = shingle_sets(utf8(part.column("text")), words)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_hash"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([_summary(s) for s in sets], pa.binary())],
                names=["doc_id", "text_hash", "n", "set_id", "summary"])

    return run, "doc_id long, text_hash long, n long, set_id long, summary binary"


def _packed(words: int, percent: int, buckets: int):
    """Texts to packs of n-grams, one for each bucket, after a row (``bucket`` below 0) about the pack's sets.

    That row holds the sets' ids, and how many of each set's n-grams must still
    be found in other packs. In the others, ``at`` is the number of the set that
    holds an n-gram, or the number of sets where several do.
    """
    def rows(pack: int, sets: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(s) for s in sets])
        grams, at = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(grams)
        grams, at = grams[order], at[order]
        fresh = np.append(True, grams[1:] != grams[:-1])
        alone = fresh & np.append(fresh[1:], True)
        left = -(-percent * sizes // 100) - np.bincount(at[~alone], minlength=len(sets))
        at = np.where(alone, at, len(sets)).astype(np.min_scalar_type(len(sets)))[fresh]
        grams = grams[fresh]
        bucket = (grams >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        cuts, short = list(zip(starts.tolist(), [*starts[1:].tolist(), len(grams)])), grams.astype("<u4")
        ids = np.array([_set_id(s) for s in sets], "<i8")
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(cuts) + 1, pack)), pa.array(np.append(-1 - pack, bucket[starts].astype(np.int64))),
             pa.array([ids.tobytes(), *(short[a:b].tobytes() for a, b in cuts)], pa.binary()),
             pa.array([left.astype("<i8").tobytes(), *(at[a:b].tobytes() for a, b in cuts)], pa.binary())],
            names=["pack", "bucket", "grams", "at"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, sets, size, seen = TaskContext.get().partitionId() << 32, [], 0, set()
        for part in slices(batches, "text"):
            for grams in shingle_sets(utf8(part.column("text")), words):
                if len(grams) and (own := _set_id(grams)) not in seen:
                    seen.add(own)
                    sets.append(grams)
                    size += len(grams)
            if size >= PACK:
                yield rows(pack, sets)
                pack, sets, size = pack + 1, [], 0
        if sets:
            yield rows(pack, sets)

    return run, "pack long, bucket long, grams binary, at binary"


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs in order of their buckets to the numbers of the sets whose n-grams another pack holds too."""
    def replies(bucket: int, packs: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
        grams = np.frombuffer(b"".join(g for _, g, _ in packs), "<u4")
        order = np.argsort(grams, kind="stable")
        same = grams[order][1:] == grams[order][:-1]
        twice = np.zeros(len(grams), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        found, start = [], 0
        for _, g, at in packs:
            n = len(g) // 4
            found.append(np.frombuffer(at, f"<u{len(at) // n}")[twice[start:start + n]].astype("<u4").tobytes())
            start += n
        return pa.RecordBatch.from_arrays(
            [pa.array([p for p, _, _ in packs], pa.int64()), pa.array([bucket] * len(packs), pa.int64()),
             pa.array([None] * len(packs), pa.binary()), pa.array(found, pa.binary())], names=["pack", "bucket", "grams", "at"])

    now, packs = None, []
    for batch in batches:
        about = pc.less(batch.column("bucket"), 0)
        yield batch.filter(about)
        for pack, bucket, grams, at in zip(*(c.to_pylist() for c in batch.filter(pc.invert(about)).columns)):
            if bucket != now and packs:
                yield replies(now, packs)
                packs = []
            now = bucket
            packs.append((pack, grams, at))
    if packs:
        yield replies(now, packs)


def _linkable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each pack's row about its sets, then all replies to it, to the ids of the sets that may link."""
    ids, left = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        for grams, at in zip(batch.column("grams").to_pylist(), batch.column("at").to_pylist()):
            if grams is None:
                left -= np.bincount(np.frombuffer(at, "<u4"), minlength=len(ids) + 1)[:-1]
            else:
                yield pa.RecordBatch.from_arrays([pa.array(ids[left <= 0])], names=["set_id"])
                ids, left = np.frombuffer(grams, "<i8"), np.frombuffer(at, "<i8").copy()
    yield pa.RecordBatch.from_arrays([pa.array(ids[left <= 0])], names=["set_id"])


def _sketch(words: int):
    """Texts to how many n-grams fall on each counter, once for each partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SKETCH, np.int64)
        for part in slices(batches, "text"):
            counts += np.bincount(_bucket(np.concatenate(shingle_sets(utf8(part.column("text")), words))), minlength=SKETCH)
        seen = np.flatnonzero(counts)
        for at in range(0, len(seen), 1 << 16):
            cut = seen[at:at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(cut), pa.array(counts[cut])], names=["bucket", "rows"])

    return run, "bucket long, rows long"


def _prefixes(words: int, percent: int, counts):
    """Texts to their rarest n-grams, a row each. ``part`` is over 0 where a frequent one is split.

    ``at`` holds the set's size in its upper half and the n-gram's place in the lower.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Counts are compared on a coarse scale, where chance differences vanish.
        level = (10 * np.log2(counts.value + 1.0)).astype(np.uint16)
        parts, seen = _own_rows(counts.value) // GROUP_ROWS, set()
        for part in slices(batches, "text"):
            rows = []
            for grams in shingle_sets(utf8(part.column("text")), words):
                own = _set_id(grams)
                if own not in seen and (n := len(grams)):
                    seen.add(own)
                    keep = n - -(-percent * n // 100) + 1
                    first = grams[np.argsort(level[_bucket(grams)], kind="stable")[:keep]]
                    split = parts[_bucket(first)]
                    rows.append((first.view(np.int64), np.where(split > 0, 1 + own % (split + 1), 0),
                                 np.full(keep, own), (n << 32) + np.arange(keep)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)],
                                                 names=["gram", "part", "set_id", "at"])

    return run, "gram long, part long, set_id long, at long"


def _suffix_filter(percent: int):
    """Drops pairs whose cell counts leave too small an overlap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u4").reshape(-1, CELLS).astype(np.int64)
                    for c in ("summary_a", "summary_b"))
            keep = (100 + percent) * np.minimum(a, b).sum(1) >= percent * (a.sum(1) + b.sum(1))
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run, "a long, b long"


def _travelling(words: int):
    """Texts, with the sets that theirs is compared with, to the pieces of their sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            for own, visits, grams in zip(part.column("set_id").to_pylist(), part.column("visits").to_pylist(),
                                          shingle_sets(utf8(part.column("text")), words)):
                pieces = [grams[k:k + PIECE].astype("<u8").tobytes() for k in range(0, len(grams), PIECE)]
                together = max(1, PIECE // len(pieces))
                for k in range(0, len(visits), together):
                    rows = [(v["a"], v["part"], v["a"] != own, own, len(grams), j, piece)
                            for v in visits[k:k + together] for j, piece in enumerate(pieces)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["a", "part", "guest", "b", "n", "piece", "grams"])

    return run, "a long, part long, guest boolean, b long, n long, piece long, grams binary"


def _verify(percent: int):
    """Pieces of sets, each group's own set first, to the pairs (a, b) that are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, own, size, guest, both = None, np.zeros(0, np.uint64), 0, None, 0

        def similar() -> list[tuple[int, int]]:
            return [(group[0], guest[0])] if guest and 100 * both >= percent * (size + guest[1] - both) else []

        for batch in batches:
            found = []
            for a, part, away, b, n, piece, data in zip(*(c.to_pylist() for c in batch.columns)):
                grams = np.frombuffer(data, "<u8")
                if not away:
                    found += similar()
                    # A repeated row sends the same pieces again.
                    if piece == 0:
                        own = grams
                    elif len(own) == piece * PIECE:
                        own = np.append(own, grams)
                    group, size, guest = (a, part), n, None
                    continue
                if guest != (b, n):
                    found += similar()
                    guest, both, seen = (b, n), 0, -1
                if piece > seen:
                    at = np.minimum(np.searchsorted(own, grams), len(own) - 1)
                    both, seen = both + int((own[at] == grams).sum()), piece
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])
        last = similar()
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in last], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return run, "a long, b long"


def _close_pairs(sets: DataFrame, pairs: DataFrame, known: DataFrame | None, percent: int) -> DataFrame:
    """The pairs (a, b), the smaller set first, that pass all filters and are not ``known``."""
    n, n2 = F.shiftright("at", 32), F.shiftright("at2", 32)
    # From the first n-gram that both share on, at most this many can be common.
    most = F.least(n - F.col("at").bitwiseAND(2**32 - 1), n2 - F.col("at2").bitwiseAND(2**32 - 1))
    close = (100 * F.least(n, n2) >= percent * F.greatest(n, n2)) & ((100 + percent) * most >= percent * (n + n2))
    one, two = F.struct(n, "set_id"), F.struct(n2, "set_id2")
    pairs = pairs.where(close).select(F.when(one < two, F.col("set_id")).otherwise(F.col("set_id2")).alias("a"),
                                      F.when(one < two, F.col("set_id2")).otherwise(F.col("set_id")).alias("b")).distinct()
    if known is not None:
        pairs = pairs.join(known, ["a", "b"], "left_anti")
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("summary").alias(f"summary_{side}")), side)
    return stored(pairs.select("a", "b", "summary_a", "summary_b").mapInArrow(*_suffix_filter(percent)), "pairs")


def _flagged(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` with ``maybe``: false only where no row of ``wanted`` has the same ``text_hash``.

    Joins with a small part of the texts then need not shuffle all of them.
    """
    word = F.shiftright("text_hash", 6).bitwiseAND(FILTER - 1).alias("word")
    bits = wanted.groupBy(word).agg(F.expr("bit_or(shiftleft(1L, int(text_hash & 63)))").alias("bits"))
    found = rows.select("*", word).join(F.broadcast(bits), "word", "left")
    return found.withColumn("maybe", F.expr("coalesce(bit_get(bits, int(text_hash & 63)) = 1, false)")).drop("word", "bits")


def _linkable_sets(docs: DataFrame, profiles: DataFrame, words: int, percent: int) -> DataFrame:
    """``(set_id, summary, text_hash, doc_id)`` of the sets that hold enough n-grams of other sets to link with any."""
    sets = profiles.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct("text_hash", "doc_id")).alias("first"), F.first("summary").alias("summary"))
    total = profiles.agg(F.sum("n").alias("n")).first()["n"] or 0
    packs = docs.select("text").mapInArrow(*_packed(words, percent, 1 + total // BUCKET))
    replies = packs.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_repeated, packs.schema)
    found = replies.repartition("pack").sortWithinPartitions("pack", "bucket").mapInArrow(_linkable, "set_id long").distinct()
    # Stored, so that Spark knows its size when it plans the joins with it.
    return stored(found.join(sets, "set_id").select("set_id", "summary", "first.*"), "linkable")


def _candidates(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """``(set_id, text)`` of the sets."""
    near, first = _flagged(docs, sets).where("maybe"), sets.drop("summary")
    same = near["text_hash"].eqNullSafe(first["text_hash"]) & near["doc_id"].eqNullSafe(first["doc_id"])
    return stored(near.join(first, same).select("set_id", "text"), "candidates")


def _merged(shared: DataFrame) -> DataFrame:
    """The groups ``(gram, set_id, at)`` with one for all n-grams that the same sets share.

    ``at`` is a set's first place among them, so the positional filter stays safe.
    """
    same = F.bit_xor(F.xxhash64("set_id")).over(Window.partitionBy("gram"))
    return shared.select(same.alias("gram"), "set_id", "at").groupBy("gram", "set_id").agg(F.min("at").alias("at"))


def _linked(texts: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of sets that are similar enough."""
    parts = pairs.groupBy("a").agg(F.expr(f"1 + count(*) div {MEMBERS}").alias("parts"))
    guests = pairs.join(parts, "a").select(F.col("b").alias("set_id"), "a", F.pmod(F.xxhash64("b"), "parts").alias("part"))
    hosts = parts.select(F.col("a").alias("set_id"), "a", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"))
    visits = guests.unionByName(hosts).groupBy("set_id").agg(F.collect_list(F.struct("a", "part")).alias("visits"))
    pieces = texts.join(visits, "set_id").select("set_id", "visits", "text").mapInArrow(*_travelling(words))
    pieces = pieces.repartition("a", "part").sortWithinPartitions("a", "part", "guest", "b", "piece")
    return stored(pieces.mapInArrow(*_verify(percent)), "links")


def _grouped(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``(doc_id, text_hash, n, group)`` of each row; ``group`` is NULL where a text has no words."""
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    profiles = stored(docs.mapInArrow(*_profiles(words)), "ngram-profiles")
    sets = _linkable_sets(docs, profiles, words, percent)
    texts = _candidates(docs, sets)
    counts = np.zeros(SKETCH, np.int64)
    found = texts.select("text").mapInArrow(*_sketch(words)).groupBy("bucket").agg(F.sum("rows").alias("rows")).toPandas()
    counts[found["bucket"]] = found["rows"]
    # So many parts keep the group of the most frequent n-gram small.
    split = F.lit(1 + int(_own_rows(counts).max()) // GROUP_ROWS)
    counts = spark.sparkContext.broadcast(counts)

    def with_leader(rows: DataFrame, *order) -> DataFrame:
        first = Window.partitionBy("gram", "part").orderBy(*order, "set_id")
        return rows.withColumns({f"{c}2": F.first(c).over(first) for c in rows.columns if c not in ("gram", "part")})

    size = F.shiftright("at", 32)
    prefixes = texts.select("text").mapInArrow(*_prefixes(words, percent, counts))
    led = stored(with_leader(prefixes, size).where("set_id <> set_id2 or part > 0"), "prefixes")
    # The leaders of a split n-gram's parts meet in one more group.
    heads = led.where("part > 0 and set_id = set_id2").withColumn("part", F.lit(0).cast("long")).select(*prefixes.columns).distinct()
    pairs = led.where("set_id <> set_id2").unionByName(with_leader(heads, size).where("set_id <> set_id2"))
    side = pairs.select("gram", F.col("set_id2").alias("set_id"), F.col("at2").alias("at"))
    shared = stored(_merged(pairs.select(*side.columns).unionByName(side).distinct()), "shared")
    known = _close_pairs(sets, pairs, None, percent)
    links = _linked(texts, known, words, percent)
    for turn in range(1, LEADERS + 1):
        labels = stored(connected_components(None, links.toDF("src", "dst")), "labels").withColumnRenamed("id", "set_id")
        labelled = shared.join(labels, "set_id", "left").select(*side.columns, F.coalesce("component", "set_id").alias("label"))
        groups = labelled.groupBy("gram").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count(F.lit(1)).alias("rows"))
        # Groups that still hold several components are all that is left to do.
        shared = stored(labelled.join(groups.where("low <> high").select("gram", "low", "rows"), "gram"), "apart")
        left = shared.agg(F.count(F.lit(1)).alias("rows"), F.sum("rows").alias("pairs")).first()
        if not left["rows"]:
            break
        if turn == LEADERS or left["pairs"] <= PAIRS_A_ROW * left["rows"]:
            other = shared.select("gram", *(F.col(c).alias(f"{c}2") for c in ("set_id", "at", "label")))
            pairs = shared.where("label <> low").join(other, "gram").where("label <> label2")
        else:
            led = shared.withColumn("part", F.pmod(F.xxhash64("set_id", F.lit(-turn)), split))
            pairs = with_leader(led, F.xxhash64("set_id", F.lit(turn))).where("label <> label2")
        new = _close_pairs(sets, pairs, known, percent)
        known, links = known.unionByName(new), links.unionByName(_linked(texts, new, words, percent))
        if turn == LEADERS or left["pairs"] <= PAIRS_A_ROW * left["rows"]:
            labels = connected_components(None, links.toDF("src", "dst")).withColumnRenamed("id", "set_id")
            break
        shared = shared.select(*side.columns)
    return profiles.join(labels, "set_id", "left").select("doc_id", "text_hash", "n", F.coalesce("component", "set_id").alias("group"))


def linked_groups(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of each row of ``documents`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's
    own included. A text without words, or NULL, has no n-grams and no links.
    A row without a ``doc_id`` links like any other; its group may have no
    ``component_id``. Repeated rows stay and share a component. Other columns
    are ignored.
    """
    grouped = _grouped(documents, words, percent)
    least = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "group", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document with its n-gram count and near-duplicate group."""
    return linked_groups(read_table(spark, tables_dir, "documents"))


def without_near_duplicates(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest ``doc_id``, NULL last.

    Texts without words are in no group. Of rows that agree in ``doc_id`` and
    text, one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")
    rows = stored(_grouped(documents, words, percent).groupBy("doc_id", "text_hash", "group").agg(F.count(F.lit(1)).alias("n")), "grouped")
    first = rows.where("group is not null").groupBy("group").agg(F.min(key).alias("first"))
    # What becomes of a row that does not simply stay.
    fates = rows.join(first, "group", "left").withColumn("dropped", F.coalesce(F.col("first") != key, F.lit(False))).where("dropped or n > 1")
    fates = stored(fates.select(F.struct("doc_id", "text_hash").alias("key"), "dropped"), "not-kept")
    text_hash = F.xxhash64("text").alias("text_hash")
    row = documents.select(F.struct("*").alias("row"), F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_hash).alias("key"), text_hash)
    row = _flagged(row, fates.select("key.text_hash"))
    near = row.where("maybe")
    once = near.join(fates.where("not dropped"), "key", "left_semi").dropDuplicates(["key"])
    return row.where("not maybe").unionByName(near.join(fates, "key", "left_anti")).unionByName(once).select("row.*")
