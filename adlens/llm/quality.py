"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own character and word statistics
and those of the lines beside it. Forward-backward gives each line's
probability of being bad; their mean, weighted by line length, becomes the
document's score through a logistic curve fitted to the document labels.

Labels exist for documents, not for lines. Training therefore starts with all
lines of a bad document called bad, then lets the model say which of them are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.batches import slices, utf8
from adlens.sources.tables import read_table

#: The model is fitted on at most this many labelled documents, of at most so many characters each.
TRAIN_DOCUMENTS = 4000
TRAIN_CHARS = 20_000
GOOD_FROM = 0.7

#: Byte classes: lower case, upper case, digits, blanks, full stops and commas,
#: other sentence marks, other symbols, bytes of non-ASCII letters.
_CLASS = np.full(256, 6, np.uint8)
for _k, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r",
                             b".,", b"'\"-:;?()", b"", bytes(range(128, 256)))):
    _CLASS[list(_bytes)] = _k
_CLASSES = 8


class Model(NamedTuple):
    """Line weights (bad against good), transition scores and the document curve."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float
    shift: float


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, each line's length in bytes, and how many lines each text has."""
    joined = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(joined == 10)
    starts = np.append(0, ends[:-1] + 1)
    lengths = ends - starts
    kinds = _CLASS[joined]
    shares = np.stack([np.add.reduceat(kinds == k, starts, dtype=np.int64) for k in range(_CLASSES)], 1).astype(np.float32)
    shares[:, 6] -= 1  # the line's own end
    size = np.maximum(lengths, 1)[:, None]
    shares /= size
    inside = (kinds != 3) & (joined != 10)
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    first, last = edges[::2], edges[1::2]
    line_of = np.searchsorted(ends, first)
    words = np.bincount(line_of, minlength=len(ends)).astype(np.float32)
    again = np.zeros(len(ends), np.float32)
    if len(first) > 1:
        # Equal neighbours have equal length and equal byte sums weighted by place.
        weighted = np.cumsum(np.append(0, joined.astype(np.int64)))
        squares = np.cumsum(np.append(0, joined.astype(np.int64) ** 2))
        key = np.stack([last - first, weighted[last] - weighted[first], squares[last] - squares[first], joined[first]], 1)
        same = (key[1:] == key[:-1]).all(1) & (line_of[1:] == line_of[:-1])
        again = np.bincount(line_of[1:][same], minlength=len(ends)).astype(np.float32)
    count = np.maximum(words, 1)
    own = np.concatenate([shares, np.sqrt(np.abs(shares)), np.stack([
        again / count, np.sqrt(again / count), np.minimum(lengths / count, 30) / 10, np.log1p(lengths) / 5, lengths == 0], 1)], 1)
    per_text = np.array([t.count(b"\n") + 1 for t in texts], np.int64)
    opening = np.cumsum(per_text) - per_text
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[opening], after[opening + per_text - 1] = 0, 0
    features = np.concatenate([own, before, after, np.ones((len(own), 1))], 1).astype(np.float32)
    return features, lengths, per_text


def _marginals(scores: np.ndarray, moves: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being bad, and the expected number of each move, by forward-backward.

    All documents advance together, the longest ones alone in the end.
    """
    order = np.argsort(-counts, kind="stable")
    begins = (np.cumsum(counts) - counts)[order]
    lines = counts[order]
    emit = np.exp(np.stack([np.zeros_like(scores), scores], 1) - np.maximum(scores, 0)[:, None])
    step = np.exp(moves)
    ahead, behind = np.empty_like(emit), np.ones_like(emit)
    active = len(lines)
    state = np.full((len(lines), 2), 0.5)
    for t in range(int(lines[0])):
        active = int(np.searchsorted(-lines, -t, side="left"))
        at = begins[:active] + t
        state = (state[:active] @ step if t else state[:active]) * emit[at]
        state /= state.sum(1, keepdims=True)
        ahead[at] = state
    expected = np.zeros((2, 2))
    for t in range(int(lines[0]) - 2, -1, -1):
        active = int(np.searchsorted(-lines, -(t + 1), side="left"))
        at = begins[:active] + t
        future = behind[at + 1] * emit[at + 1]
        both = ahead[at][:, :, None] * step * future[:, None, :]
        expected += (both / both.sum((1, 2), keepdims=True)).sum(0)
        back = future @ step.T
        behind[at] = back / back.sum(1, keepdims=True)
    joint = ahead * behind
    return joint[:, 1] / joint.sum(1), expected


def _bad_share(bad: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Mean probability of a document's lines, weighted by length."""
    begins, weight = np.cumsum(counts) - counts, lengths + 1e-3
    return np.add.reduceat(bad * weight, begins) / np.add.reduceat(weight, begins)


def _odds(share: np.ndarray) -> np.ndarray:
    return np.log((share + 1e-3) / (1 - share + 1e-3))


def fit(texts: list[bytes], good: np.ndarray, rounds: int = 3, steps: int = 120) -> Model:
    """Fit the field and the document curve; without both labels every text scores the same."""
    if not len(texts):
        return Model(np.zeros(1), np.zeros((2, 2)), 0.0, 0.0)
    features, lengths, counts = line_features(texts)
    of = np.repeat(np.arange(len(counts)), counts)
    target = (~good[of]).astype(np.float64)
    weights, moves = np.zeros(features.shape[1]), np.zeros((2, 2))
    inner = np.flatnonzero(of[1:] == of[:-1])
    bad = target
    for _ in range(rounds):
        seen = np.zeros((2, 2))
        np.add.at(seen, (target[inner].round().astype(int), target[inner + 1].round().astype(int)), 1)
        mean, spread = np.zeros(len(weights) + 4), np.zeros(len(weights) + 4)
        for step in range(1, steps + 1):
            bad, expected = _marginals(features @ weights, moves, counts)
            slope = np.concatenate([features.T @ (target - bad) / len(target) - 1e-4 * weights,
                                    ((seen - expected) / len(target) - 1e-3 * moves).ravel()])
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
            move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
            weights, moves = weights + move[:-4], moves + move[-4:].reshape(2, 2)
        # In a bad document, lines that look like those of good ones become good; its worst line stays bad.
        worst = np.maximum.reduceat(bad, np.cumsum(counts) - counts)[of]
        target = np.where(good[of], 0.0, (bad >= np.minimum(worst, 0.5)).astype(float))
    x = _odds(_bad_share(bad, lengths, counts))
    slope, shift = -1.0, 0.0
    for _ in range(50):  # Newton steps of a one-feature logistic regression
        p = 1 / (1 + np.exp(-np.clip(slope * x + shift, -30, 30)))
        w, e = p * (1 - p) + 1e-6, good - p
        h = np.array([[(w * x * x).sum() + 1, (w * x).sum()], [(w * x).sum(), w.sum() + 1e-3]])
        d = np.linalg.solve(h, [(e * x).sum() - slope, e.sum()])
        slope, shift = slope + np.clip(d[0], -1, 1), shift + np.clip(d[1], -1, 1)
    return Model(weights, moves, float(slope), float(shift))


def score(model: Model, texts: list[bytes]) -> np.ndarray:
    """Probability that each text is good."""
    if len(model.weights) == 1:
        return np.full(len(texts), 0.5)
    features, lengths, counts = line_features(texts)
    bad, _ = _marginals(features @ model.weights, model.moves, counts)
    return 1 / (1 + np.exp(-np.clip(model.slope * _odds(_bad_share(bad, lengths, counts)) + model.shift, -30, 30)))


def train(documents: DataFrame, labels: DataFrame, max_documents: int = TRAIN_DOCUMENTS, max_chars: int = TRAIN_CHARS) -> Model:
    """Fit on a bounded sample: the ``max_documents`` labelled documents with the smallest hash of ``doc_id``.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad; others are ignored).
    Documents of over ``max_chars`` characters are left out of the fit, not of the scoring.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_documents)
    texts = documents.select("doc_id", "text").where((F.col("text") != "") & (F.length("text") <= max_chars))
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality").limit(max_documents).toPandas()
    rows = rows.sort_values(["doc_id", "text"])
    return fit([t.encode() for t in rows["text"]], rows["quality"].to_numpy() == 1)


def scored(documents: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)`` of every row; NULL and empty texts are scored as one empty line."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score(model, utf8(part.column("text"))))],
                                             names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def held_out() -> F.Column:
    """The quarter of documents whose labels are kept for measuring."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document with its quality score; labels of the held-out quarter are never read."""
    documents = read_table(spark, tables_dir, "documents")
    model = train(documents, read_table(spark, tables_dir, "labels").where(~held_out()))
    return scored(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", F.when(F.col("score") >= GOOD_FROM, 1).otherwise(0).alias("predicted"))


def good_documents(documents: DataFrame, model: Model) -> DataFrame:
    """The rows of ``documents`` whose text scores as good, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield part.filter(pa.array(score(model, utf8(part.column("text"))) >= GOOD_FROM))

    return documents.mapInArrow(run, documents.schema)
