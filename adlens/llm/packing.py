"""Packs token ids of documents into sequences of equal length, with few cuts and no padding.

A document fills whole sequences first. What is left of each one is packed by
minimum bin slack: every sequence takes the longest rest and then those whose
lengths come closest to filling it, found by a subset-sum search over the
counts of all lengths. If no choice fills it, one more rest is cut to size.

Tasks pack their own rows in blocks of bounded size, so nothing is shuffled.
The end of a block is dealt to sequences of a power of two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.batches import slices
from adlens.llm.subwords import encoder as encoder_of
from adlens.llm.subwords import tokenizer_json
from adlens.sources.tables import read_table

LENGTH = 2048
END = 1
#: Text bytes packed together.
BLOCK_BYTES = 4 << 20
#: Pieces handed on at once.
BATCH_PIECES = 2_000


def best_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to ``room`` without passing it.

    Bit s of a step's set tells whether the lengths up to that step can sum to s.
    """
    sums, steps = 1, []
    for length in sorted(counts, reverse=True):
        if length > room:
            continue
        steps.append((length, sums))
        more = sums
        for _ in range(min(counts[length], room // length)):
            more = more << length & (2 << room) - 1
            if not more & ~sums:
                break
            sums |= more
        if sums >> room:
            break
    left, taken = sums.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> left & 1:
            left -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


def pack(sizes: list[int], length: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, end) that hold every token of documents with these sizes once.

    All are ``length`` long but the last few, whose lengths are falling powers of two.
    """
    sequences, rests = [], {}
    for k, size in enumerate(sizes):
        whole = size - size % length
        sequences += [[(k, at, at + length)] for at in range(0, whole, length)]
        if size > whole:
            rests.setdefault(size - whole, []).append((k, whole, size))
    # Longest first, which best_fill then sorts in next to no time.
    counts = {n: len(rests[n]) for n in sorted(rests, reverse=True)}

    def take(n: int) -> tuple[int, int, int]:
        counts[n] -= 1
        if not counts[n]:
            del counts[n]
        return rests[n].pop()

    while counts:
        longest = max(counts)
        sequence, room = [take(longest)], length - longest
        for n, times in best_fill(counts, room).items():
            sequence += [take(n) for _ in range(times)]
            room -= n * times
        if room and counts:  # every rest is longer than the room
            k, start, end = take(max(counts))
            sequence.append((k, start, start + room))
            left = end - start - room
            rests.setdefault(left, []).append((k, start + room, end))
            counts[left] = counts.get(left, 0) + 1
            room = 0
        if not room:
            sequences.append(sequence)
            continue
        for bit in reversed(range((length - room).bit_length())):
            if not (length - room) >> bit & 1:
                continue
            part, free = [], 1 << bit
            while free:
                k, start, end = sequence.pop()
                part.append((k, start, min(end, start + free)))
                free -= part[-1][2] - start
                if part[-1][2] < end:
                    sequence.append((k, part[-1][2], end))
            sequences.append(part)
    return sequences


def packed(documents: DataFrame, length: int = LENGTH, end: int = END, tokenizer: str | None = None) -> DataFrame:
    """``(sequence_id, offset, doc_id, start, doc_tokens, ids)``: the pieces of all sequences.

    ``ids`` holds a piece's ids as little-endian unsigned 32-bit integers,
    ``start`` the number of its document's ids before it, ``offset`` that of its
    sequence's. Each document is followed by ``end``, which ``doc_tokens`` counts.
    NULL and empty texts hold ``end`` alone. Rows without a ``doc_id`` and
    repeated rows are packed like any other; other columns are ignored.
    """
    definition = documents.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))
    kinds = {"sequence_id": pa.int64(), "offset": pa.int64(), "doc_id": pa.int64(), "start": pa.int64(), "doc_tokens": pa.int64()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = encoder_of(definition.value), TaskContext.get().partitionId() << 33
        stop = np.array([end], encoder.kind).tobytes()
        for block in slices(batches, "text", BLOCK_BYTES):
            ids = [np.frombuffer(x + stop, encoder.kind) for x in encoder.encode([t or "" for t in block.column("text").to_pylist()])]
            doc_ids, rows, data = block.column("doc_id").to_pylist(), [], []
            for sequence in pack([len(x) for x in ids], length):
                offset = 0
                for k, a, b in sequence:
                    rows.append((number, offset, doc_ids[k], a, len(ids[k])))
                    data.append(ids[k][a:b].astype("<u4").tobytes())
                    offset += b - a
                number += 1
                if len(rows) >= BATCH_PIECES:
                    yield _batch(kinds, rows, data)
                    rows, data = [], []
            yield _batch(kinds, rows, data)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, ", ".join(f"{name} long" for name in kinds) + ", ids binary")


def _batch(kinds: dict[str, pa.DataType], rows: list[tuple], data: list[bytes]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in kinds]
    return pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(columns, kinds.values())), pa.array(data, pa.binary())],
                                      names=[*kinds, "ids"])


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of the stored documents with its place in its sequence and a checksum of its ids."""
    pieces = packed(read_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", F.expr("CAST(length(ids) div 4 AS BIGINT)").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
