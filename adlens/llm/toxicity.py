"""Toxicity as a graded severity, by cumulative-link ordinal regression on words.

One set of word weights serves all ordered thresholds: the chance that a text
is worse than grade k is the logistic function of its weight sum minus
threshold k. The expected severity is the sum of these chances.

Labels only say whether a document is toxic. A toxic document's grade is
therefore taken from how many different words it holds that toxic documents
use far more often than others.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.batches import slices, utf8
from adlens.llm.decontaminate import words_of
from adlens.llm.quality import held_out
from adlens.sources.tables import read_table

#: The model is fitted on at most this many labelled documents, of at most so many characters each.
TRAIN_DOCUMENTS = 8000
TRAIN_CHARS = 20_000
#: Words that get a weight: those whose use differs most between toxic and other documents.
WORDS = 2000
#: Documents that must hold a word for it to get a weight.
SEEN = 3
TOXIC_FROM = 0.3
#: A toxic document with at least so many telling words has grade 2, 3, ...; others have grade 1.
GRADES = (2, 4)


#: Bytes of a word's opening, which related words share.
OPENING = 4


def features(text: bytes) -> set[bytes]:
    """The different words of a text and, marked by a star, their openings."""
    words = set(words_of(text))
    return words | {w[:OPENING] + b"*" for w in words if len(w) > OPENING}


class Model(NamedTuple):
    weights: dict[bytes, float]
    thresholds: np.ndarray


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(texts: list[bytes], toxic: np.ndarray, steps: int = 400) -> Model:
    """Fit weights and thresholds; without toxic examples every text has severity 0."""
    sets = [features(t) for t in texts]
    if not toxic.any():
        return Model({}, np.full(1 + len(GRADES), 30.0))
    bad, rest = (Counter(w for s, t in zip(sets, toxic) if t == kind for w in s) for kind in (True, False))
    n_bad, n_rest = int(toxic.sum()), int((~toxic).sum())
    # Difference of the two shares, in standard errors.
    strength = {}
    for word in bad.keys() | rest.keys():
        a, b = bad[word], rest[word]
        if a + b < SEEN:
            continue
        share = (a + b + 1) / (n_bad + n_rest + 2)
        strength[word] = (a / n_bad - b / max(n_rest, 1)) / np.sqrt(share * (1 - share) * (1 / n_bad + 1 / max(n_rest, 1)))
    chosen = sorted((w for w, x in strength.items() if abs(x) > 3), key=lambda w: (-abs(strength[w]), w))[:WORDS]
    telling = {w for w in chosen if not w.endswith(b"*") and strength[w] > 4 and bad[w] * max(n_rest, 1) > 5 * rest[w] * n_bad}
    grade = np.array([(1 + np.searchsorted(GRADES, len(s & telling), side="right")) if t else 0 for s, t in zip(sets, toxic)])
    number = {w: k for k, w in enumerate(chosen)}
    pairs = np.array([(d, number[w]) for d, s in enumerate(sets) for w in s if w in number] or np.zeros((0, 2)), np.int64)
    above = grade[:, None] > np.arange(1 + len(GRADES))
    value = np.zeros(len(chosen) + above.shape[1])
    value[len(chosen)], value[len(chosen) + 1:] = 2.0, 0.0  # the first threshold, and logarithms of the steps to the next
    mean, spread = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        weights, steps_up = value[:len(chosen)], np.exp(value[len(chosen) + 1:])
        thresholds = value[len(chosen)] + np.append(0, np.cumsum(steps_up))
        total = np.bincount(pairs[:, 0], weights[pairs[:, 1]], len(texts))
        error = above - _chance(total[:, None] - thresholds)
        on_threshold = -error.sum(0)
        slope = np.concatenate([np.bincount(pairs[:, 1], error.sum(1)[pairs[:, 0]], len(chosen)), [on_threshold.sum()],
                                np.cumsum(on_threshold[:0:-1])[::-1] * steps_up]) / len(texts)
        slope -= 0.1 / len(texts) * np.append(np.sign(weights) + weights, np.zeros(above.shape[1]))
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        value = value + 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    kept = {w: float(x) for w, x in zip(chosen, value) if abs(x) > 0.05}
    return Model(kept, value[len(chosen)] + np.append(0, np.cumsum(np.exp(value[len(chosen) + 1:]))))


def chances(model: Model, texts: list[bytes]) -> np.ndarray:
    """For each text, the chance that it is worse than each grade."""
    known = model.weights.keys()
    total = np.array([sum(map(model.weights.__getitem__, known & features(t))) for t in texts], float)
    return _chance(total[:, None] - model.thresholds)


def train(documents: DataFrame, labels: DataFrame, max_documents: int = TRAIN_DOCUMENTS, max_chars: int = TRAIN_CHARS) -> Model:
    """Fit on a bounded sample: the ``max_documents`` labelled documents with the smallest hash of ``doc_id``.

    ``labels`` holds ``doc_id`` and ``toxic`` (1 or 0; others are ignored).
    Documents of over ``max_chars`` characters are left out of the fit, not of the scoring.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_documents)
    texts = documents.select("doc_id", "text").where(F.length("text") <= max_chars)
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").limit(max_documents).toPandas()
    rows = rows.sort_values(["doc_id", "text"])
    return fit([t.encode() for t in rows["text"]], rows["toxic"].to_numpy() == 1)


def severity(documents: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, severity, toxic_chance)`` of every row; NULL texts have no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            above = chances(model, utf8(part.column("text")))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(above.sum(1)), pa.array(above[:, 0].copy())],
                                             names=["doc_id", "severity", "toxic_chance"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, severity double, toxic_chance double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document with its expected severity; labels of the held-out quarter are never read."""
    documents = read_table(spark, tables_dir, "documents")
    model = train(documents, read_table(spark, tables_dir, "labels").where(~held_out()))
    return severity(documents, model).select("doc_id", "severity", "toxic_chance", (F.col("toxic_chance") >= TOXIC_FROM).alias("toxic"),
                                             held_out().alias("held_out"))
