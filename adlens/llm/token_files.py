"""Token ids of documents in shard files, with Elias-Fano coded document boundaries.

A shard is one row of a Parquet table: the ids of many documents end to end,
and where each document ends. The boundaries take about two bits a document
plus the low bits of the average length, and a select structure reads any one
of them without unpacking the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.config import scratch_path
from adlens.llm.batches import slices
from adlens.llm.subwords import encoder as encoder_of
from adlens.llm.subwords import tokenizer_json
from adlens.sources.tables import read_table

END = 0
#: Text bytes that go to one shard.
SHARD_BYTES = 4 << 20
#: Ones of the high bits between two entries of the select structure.
SELECT_EVERY = 256


class EliasFano:
    """A non-decreasing sequence of integers from 0 on, in near-minimal space."""

    def __init__(self, size: int, low_bits: int, low: bytes, high: bytes, select: bytes):
        self.size, self.low_bits = size, low_bits
        self.low, self.high, self.select = low, high, select

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        size, most = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (most // max(size, 1)).bit_length() - 1)
        low = np.packbits((values[:, None] >> np.arange(low_bits) & 1).astype(np.uint8).ravel(), bitorder="little")
        places = (values >> low_bits) + np.arange(size)
        high = np.zeros(int(places[-1]) + 1 if size else 0, np.uint8)
        high[places] = 1
        return cls(size, low_bits, low.tobytes(), np.packbits(high, bitorder="little").tobytes(),
                   places[::SELECT_EVERY].astype("<u4").tobytes())

    def __getitem__(self, i: int) -> int:
        """The i-th value, read from the bits near it alone."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        at = int(np.frombuffer(self.select, "<u4", 1, i // SELECT_EVERY * 4)[0])
        left, byte = i % SELECT_EVERY, at // 8
        bits = self.high[byte] >> at % 8 << at % 8
        while (count := bits.bit_count()) <= left:
            left, byte = left - count, byte + 1
            bits = self.high[byte]
        for _ in range(left):
            bits &= bits - 1
        place = byte * 8 + (bits & -bits).bit_length() - 1
        first = i * self.low_bits
        window = int.from_bytes(self.low[first // 8:(first + self.low_bits + 7) // 8], "little")
        return (place - i << self.low_bits) | (window >> first % 8 & (1 << self.low_bits) - 1)

    def all(self) -> np.ndarray:
        """All values at once."""
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        low = np.unpackbits(np.frombuffer(self.low, np.uint8), count=self.size * self.low_bits, bitorder="little")
        low = low.reshape(self.size, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return (places - np.arange(self.size) << self.low_bits) | low


SHARD_SCHEMA = ("part long, shard long, n_tokens long, width int, ids binary, doc_ids array<long>, "
                "low_bits int, low binary, high binary, selects binary")


def write_tokens(documents: DataFrame, path: str, tokenizer: str | None = None, order: list[Column] | None = None,
                 end: int = END) -> None:
    """Write the ids of every text, each followed by ``end``, as a shard table at ``path``.

    Documents follow ``order``, by default ascending ``doc_id`` (NULL first).
    NULL and empty texts hold the end id alone; repeated rows are all written.
    """
    definition = documents.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, partition = encoder_of(definition.value), TaskContext.get().partitionId()
        stop = np.array([end], encoder.kind).tobytes()
        for k, part in enumerate(slices(batches, "text", SHARD_BYTES)):
            ids = [x + stop for x in encoder.encode([t or "" for t in part.column("text").to_pylist()])]
            ends = EliasFano.of(np.cumsum([len(x) for x in ids]) // encoder.kind.itemsize)
            row = {"part": partition, "shard": k, "n_tokens": sum(map(len, ids)) // encoder.kind.itemsize,
                   "width": encoder.kind.itemsize, "ids": b"".join(ids), "doc_ids": part.column("doc_id").to_pylist(),
                   "low_bits": ends.low_bits, "low": ends.low, "high": ends.high, "selects": ends.select}
            yield pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int64()), ("shard", pa.int64()), ("n_tokens", pa.int64()), ("width", pa.int32()), ("ids", pa.binary()),
                ("doc_ids", pa.list_(pa.int64())), ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary()),
                ("selects", pa.binary())]))

    keys = [F.col("doc_id")] if order is None else order
    names = [f"order_{k}" for k in range(len(keys))]
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *(k.alias(n) for k, n in zip(keys, names)))
    rows = rows.repartitionByRange(*names).sortWithinPartitions(*names).select("doc_id", "text")
    # Small row groups keep a reader's memory low.
    rows.mapInArrow(run, SHARD_SCHEMA).write.option("parquet.block.size", 16 << 20).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of each written document.

    ``start`` counts the ids of all documents before it. ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).withColumn(
        "before_part", F.sum("n").over(Window.orderBy("part")) - F.col("n"))  # one row for each task that wrote
    earlier = Window.partitionBy("part").orderBy("shard")
    begins = shards.select("part", "shard", "n_tokens").withColumn("before", F.sum("n_tokens").over(earlier) - F.col("n_tokens"))
    begins = begins.join(parts, "part").select("part", "shard", (F.col("before") + F.col("before_part")).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                ends = EliasFano(len(row["doc_ids"]), row["low_bits"], row["low"], row["high"], row["selects"]).all()
                ids, starts = np.frombuffer(row["ids"], f"<u{row['width']}"), np.append(0, ends[:-1])
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ends), row["part"])), pa.array(np.full(len(ends), row["shard"])), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(starts), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    names=["part", "shard", "doc_id", "start", "n_tokens", "ids_crc32"])

    docs = shards.drop("n_tokens").mapInArrow(run, "part long, shard long, doc_id long, start long, n_tokens long, ids_crc32 long")
    return docs.join(begins, ["part", "shard"]).select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def token_table(spark: SparkSession, tables_dir: str, path: str | None = None, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of every stored document in ascending ``doc_id`` order and read the files back."""
    path = path or scratch_path(spark, "tokens")
    write_tokens(read_table(spark, tables_dir, "documents"), path, tokenizer)
    return read_tokens(spark, path)
