"""Finds benchmark passages in documents with an FM-index of each shard of text.

A task indexes a shard (a few MB of documents) as a sequence of word numbers:
the Burrows-Wheeler transform in a wavelet matrix, plus every sixteenth suffix
position. All windows of the benchmark are then looked up together, by
backward search. Matches are located through the sampled positions and merged
into spans of words to remove. No text is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from adlens.config import scratch_path
from adlens.llm.batches import slices, utf8
from adlens.sources.tables import read_table

#: Consecutive words of an item that count as a leak.
WINDOW = 10
#: Text that one index covers.
SHARD_BYTES = 4 << 20
#: Benchmark text looked up at a time; a larger benchmark takes several passes.
BLOCK_CHARS = 20_000_000
#: Every so-manieth suffix position is kept.
SAMPLE = 16

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_BLANK = bytes(c if _WORD.match(bytes([c])) else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters; A-Z in lower case."""
    return text.lower().translate(_BLANK).split()


class Phrases(NamedTuple):
    """Distinct windows: word numbers padded on the left, lengths, and the items of each."""

    words: dict[bytes, int]
    rows: np.ndarray
    lengths: np.ndarray
    items: list[list[int]]


def phrases_of(items: list[tuple[int | None, str | None]], window: int) -> Phrases:
    """The windows of (item_id, text) pairs. An item without an ID still has windows, but is not named."""
    words: dict[bytes, int] = {}
    found: dict[tuple[int, ...], set[int]] = {}
    for item, text in items:
        ids = [words.setdefault(w, len(words)) for w in words_of((text or "").encode())]
        for at in range(max(1, len(ids) - window + 1) if ids else 0):
            found.setdefault(tuple(ids[at:at + window]), set()).update([] if item is None else [item])
    rows = np.full((len(found), window), -1, np.int64)
    for row, phrase in zip(rows, found):
        row[window - len(phrase):] = phrase
    return Phrases(words, rows, (rows >= 0).sum(1), [sorted(x) for x in found.values()])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling over what is still tied."""
    n = len(text)
    padded = np.append(text, [0, 0]).astype(np.int64) + 1
    padded[n:] = 0
    depth = 3 if padded.max() < 1 << 21 else 1
    key = (padded[:n] << 42) | (padded[1:n + 1] << 21) | padded[2:] if depth == 3 else padded[:n]
    order = np.argsort(key)
    key, places = key[order], np.arange(n)
    fresh, rank = np.append(True, key[1:] != key[:-1]), np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, places, 0))
    while len(tied := np.flatnonzero(~(fresh & np.append(fresh[1:], True)))):
        some = order[tied]
        after = np.where(some + depth < n, rank[np.minimum(some + depth, n - 1)] + 1, 0)
        key = rank[some] * (n + 1) + after
        sort = np.argsort(key)
        order[tied], key = some[sort], key[sort]
        fresh[tied] = np.append(True, key[1:] != key[:-1])
        rank[order[tied]] = np.maximum.accumulate(np.where(fresh[tied], tied, 0))
        depth *= 2
    return order


class _Bits:
    """A bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.append(np.pad(packed, (0, -len(packed) % 8)).view(np.uint64), np.uint64(0))
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class ShardIndex:
    """An FM-index over the word numbers of several documents."""

    def __init__(self, docs: list[list[bytes]]):
        numbers: dict[bytes, int] = {}
        for doc in docs:
            for word in doc:
                numbers.setdefault(word, len(numbers))
        self.numbers = numbers
        self.counts = np.array([len(d) for d in docs], np.int64)
        self.begins = np.cumsum(self.counts + 1) - self.counts - 1
        total = int((self.counts + 1).sum())
        # Each document ends in a mark of its own, so no match and no tie runs on into the next.
        text = np.empty(total, np.int64)
        inside = np.ones(total, bool)
        inside[self.begins + self.counts] = False
        text[~inside] = np.arange(len(docs))
        text[inside] = np.fromiter((numbers[w] for d in docs for w in d), np.int64, total - len(docs)) + len(docs)
        order = suffix_array(text)
        marks = len(docs)
        self.last = np.maximum(text[order - 1] - marks + 1, 0)  # all marks count as symbol 0 here
        symbols = np.maximum(text - marks + 1, 0)
        self.first = np.append(0, np.cumsum(np.bincount(symbols, minlength=len(numbers) + 1)))
        self.levels, rest = [], self.last
        for bit in range(int(len(numbers)).bit_length() - 1, -1, -1):
            ones = (rest >> bit & 1).astype(bool)
            self.levels.append((bit, _Bits(ones), len(rest) - int(ones.sum())))
            rest = np.concatenate([rest[~ones], rest[ones]])
        kept = (order % SAMPLE == 0) | np.isin(order, self.begins)
        self.kept, self.kept_at, self.samples = kept, _Bits(kept), order[kept]

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at

    def step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where rows before ``at`` that follow ``symbol`` end among the rows starting with it."""
        return self.first[symbol] + self._down(symbol, at) - self._down(symbol, np.zeros_like(at))

    def find(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """Every match as (phrase, position in the shard)."""
        symbol = np.array([self.numbers.get(w, -1) + 1 for w in phrases.words] + [-1], np.int64)
        rows = symbol[phrases.rows]
        which = np.flatnonzero((rows != 0).all(1))
        low, high = np.zeros(len(which), np.int64), np.full(len(which), len(self.last), np.int64)
        for column in range(rows.shape[1] - 1, -1, -1):
            s = rows[which, column]
            on = s > 0
            low[on], high[on] = self.step(s[on], low[on]), self.step(s[on], high[on])
            left = low < high
            which, low, high = which[left], low[left], high[left]
        count = high - low
        phrase = np.repeat(which, count)
        row = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        steps = np.zeros(len(row), np.int64)
        while len(away := np.flatnonzero(~self.kept[row])):
            row[away] = self.step(self.last[row[away]], row[away])
            steps[away] += 1
        return phrase, self.samples[self.kept_at.ones(row)] + steps


def leaks(texts: list[bytes], phrases: Phrases) -> list[tuple[int, np.ndarray, list[int]]]:
    """For each text: its word count, merged spans (first word, end) and the items found in it."""
    index = ShardIndex([words_of(t) for t in texts])
    phrase, at = index.find(phrases)
    change = np.zeros(int((index.counts + 1).sum()) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + phrases.lengths[phrase], -1)
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False)).reshape(-1, 2)
    doc_of = np.searchsorted(index.begins, edges[:, 0], side="right") - 1
    cuts, items = np.searchsorted(doc_of, np.arange(len(texts) + 1)), [set() for _ in texts]
    pairs = np.unique(np.stack([np.searchsorted(index.begins, at, side="right") - 1, phrase], 1), axis=0)
    for doc, k in pairs.tolist():
        items[doc].update(phrases.items[k])
    return [(int(n), edges[a:b] - begin, sorted(found))
            for n, begin, a, b, found in zip(index.counts, index.begins, cuts[:-1], cuts[1:], items)]


def _blocks(benchmark: DataFrame, window: int) -> Iterator:
    """The benchmark's windows as broadcasts of bounded size."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        yield spark.sparkContext.broadcast(phrases_of([tuple(r) for r in rows], window))


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, n_words, spans, items)`` of each row of ``documents`` (``doc_id``, ``text``).

    ``spans`` are merged runs of words (``first``, ``end``) that lie in a window
    of some item of ``benchmark`` (``item_id``, ``text``); ``items`` lists those
    items. An item shorter than ``window`` words is one window; one without
    words has none. NULL has no words. Repeated rows stay.
    """
    kinds = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()),
                       ("spans", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.int64()))])

    def search(phrases):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "text", SHARD_BYTES):
                found = leaks(utf8(part.column("text")), phrases.value)
                spans = [[{"first": a, "end": b} for a, b in s.tolist()] for _, s, _ in found]
                items = [i for _, _, i in found]
                if "spans" in part.schema.names:  # found in earlier parts of the benchmark
                    spans = [_merged(a + b) for a, b in zip(part.column("spans").to_pylist(), spans)]
                    items = [sorted({*a, *b}) for a, b in zip(part.column("items").to_pylist(), items)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text"), pa.array([n for n, _, _ in found], pa.int64()),
                                                  pa.array(spans, kinds.field("spans").type), pa.array(items, pa.list_(pa.int64()))], schema=kinds)
        return run

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    for k, phrases in enumerate(_blocks(benchmark, window)):
        if k:
            rows.write.parquet(path := scratch_path(rows.sparkSession, "contamination"))
            rows = rows.sparkSession.read.parquet(path)
        rows = rows.mapInArrow(search(phrases), "doc_id long, text string, n_words long, "
                               "spans array<struct<first: long, end: long>>, items array<long>")
    return rows.drop("text")


def _merged(spans: list[dict]) -> list[dict]:
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: s["first"]):
        if out and span["first"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], span["end"])
        else:
            out.append(dict(span))
    return out


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document with how much of it repeats benchmark items, and a digest of which."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.first)")
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def cut(text: bytes, spans: np.ndarray) -> bytes:
    """The text without its spans of words."""
    if not len(spans):
        return text
    places = [m.span() for m in _WORD.finditer(text.lower())]
    kept, at = [], 0
    for first, end in spans.tolist():
        kept.append(text[at:places[first][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]])


def without_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` with benchmark passages cut from ``text`` and ``n_chars`` set to match; no row goes.

    Texts without a passage stay as they are, NULL included.
    """
    spans_type = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
    kept = "benchmark spans"

    def remove(phrases, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "text", SHARD_BYTES):
                texts = utf8(part.column("text"))
                found = [s for _, s, _ in leaks(texts, phrases.value)]
                if kept in part.schema.names or not last:
                    spans = [[{"first": a, "end": b} for a, b in s.tolist()] for s in found]
                    if kept in part.schema.names:  # found in earlier parts of the benchmark
                        spans = [_merged(a + b) for a, b in zip(part.column(kept).to_pylist(), spans)]
                        part = part.drop_columns([kept])
                    if not last:
                        yield part.append_column(kept, pa.array(spans, spans_type))
                        continue
                    found = [np.array([(s["first"], s["end"]) for s in own]) for own in spans]
                if any(map(len, found)):
                    for name, value in (("text", lambda t: t), ("n_chars", len)):
                        if name in part.schema.names:
                            k, old = part.schema.get_field_index(name), part.column(name).to_pylist()
                            new = [value(cut(t, s).decode()) if len(s) else o for t, s, o in zip(texts, found, old)]
                            part = part.set_column(k, part.schema.field(k), pa.array(new, part.schema.field(k).type))
                yield part
        return run

    # Texts are cut once, after all parts of the benchmark have been looked up in them.
    schema, blocks = documents.schema, list(_blocks(benchmark, window))
    between = StructType([*schema.fields, StructField(kept, ArrayType(StructType([StructField("first", LongType()), StructField("end", LongType())])))])
    for k, phrases in enumerate(blocks, 1):
        documents = documents.mapInArrow(remove(phrases, k == len(blocks)), schema if k == len(blocks) else between)
    return documents
