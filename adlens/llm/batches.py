"""Helpers that the text operators share, most of them for Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from adlens.config import scratch_path

#: Text bytes handled at once; bounds a task's memory whatever a batch holds.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows from a table in the shared scratch folder."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with at most ``limit`` bytes of ``column`` (or one row)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        if not len(sizes):
            continue
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> list[bytes]:
    """Each text as UTF-8 bytes; NULL as empty."""
    return [b"" if x is None else x for x in column.cast(pa.binary()).to_pylist()]


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for each 64-bit value, one to one (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of all texts, and where each text's words begin (with the end).

    Words are split at ASCII white space. A word's hash is a polynomial in its
    bytes, read off running sums over the joined texts.
    """
    joined = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    if len(_powers[0]) <= len(joined):
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            _powers[k] = np.cumprod(np.append(np.uint64(1), np.full(len(joined) * 5 // 4, base, np.uint64)))
    edges = np.flatnonzero(np.diff(~_SPACE[joined], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    sums = np.append(np.uint64(0), np.cumsum(_CODES[joined] * _powers[0][:len(joined)]))
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    return mixed((sums[ends] - sums[starts]) * _powers[1][starts]), np.searchsorted(starts, begins)
