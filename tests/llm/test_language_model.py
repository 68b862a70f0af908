"""Language scores: exact word frequencies, and a model whose chances add up."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from adlens.llm import language_model
from adlens.llm.language_model import fit, language_scores, score


def test_learns_an_order_and_scores_texts_apart():
    rng = np.random.default_rng(1)
    texts = [np.array([k % 5 for k in range(a, a + 70)]) for a in rng.integers(0, 5, 60)]
    net = fit(texts, 6, steps=150)
    ordered, mixed = np.arange(60) % 5, rng.integers(0, 5, 60)
    assert score(net, [ordered])[0] > score(net, [mixed])[0] + 10
    both = score(net, [ordered, mixed, np.zeros(0, int)])
    assert np.allclose(both, [score(net, [t])[0] for t in (ordered, mixed, np.zeros(0, int))])


def test_one_step_distribution_is_proper():
    net = fit([np.arange(400) % 77, np.arange(290)], 300, steps=20)
    *_, odds = language_model._attention(net, np.full((1, language_model.WINDOW), 3), 0)
    classes = odds[-1] / odds[-1].sum()
    seen = np.bincount(net.classes, minlength=len(classes)) > 0
    inside = np.bincount(net.classes, np.exp(net.share[net.classes[3]]), len(classes))
    assert np.allclose(inside[seen], 1, atol=1e-3) and np.isclose(classes.sum(), 1)


def test_word_scores_match_a_count_in_python(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 5)
    monkeypatch.setattr(language_model, "STEPS", 5)
    rng = random.Random(2)
    rows = [(k, " ".join(rng.choices(["The", "the", "é", "a\tb", "x,", *map(str, range(20))], k=rng.choice([0, 1, 30])))) for k in range(50)]
    rows += [(60, None), (None, "the  end"), (61, "word " * 20_000), (1, "again"), (1, "again")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int")
    words = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").replace("\t", " ").split(" ")
    for training in (F.coalesce(F.col("doc_id") % 2 == 0, F.lit(False)), F.lit(False)):
        learned = {r.doc_id for r in docs.where(training).collect()}
        counts, ends = Counter(), 0
        for doc, text in rows:
            if doc in learned:
                counts.update(w for w in words(text) if w)
                ends += 1
        total, distinct = sum(counts.values()) + ends, len(counts) + (ends > 0)
        expected = []
        for doc, text in rows:
            own = [counts[w] for w in words(text) if w] + [ends]
            expected.append((str(doc), len(own), sum(c > 0 for c in own), total, round(sum(math.log10((c + 0.5) / (total + 0.5 * (distinct + 1))) for c in own), 4)))
        got = language_scores(docs, training).collect()
        assert all(r.score < 0 for r in got)
        assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == sorted(expected)
    assert language_scores(docs.limit(0), F.lit(True)).collect() == []


def test_all_training_text_counts_whatever_its_length(spark, monkeypatch):
    monkeypatch.setattr(language_model, "STEPS", 3)
    rng = np.random.default_rng(5)
    texts = [rng.integers(0, 90, n).astype("<u2") for n in [*rng.integers(0, 12, 2500), 30_000]]
    rows = spark.createDataFrame([(t.tobytes(),) for t in texts], "ids binary").repartition(5)
    spread, whole = language_model.train(rows, 100, np.dtype("<u2")), fit(texts, 100, steps=3)
    assert (spread.classes == whole.classes).all() and np.allclose(spread.share, whole.share, atol=1e-5)
    assert np.isfinite(score(spread, texts[:50])).all()


def test_learns_from_a_long_document(spark, monkeypatch):
    monkeypatch.setattr(language_model, "STEPS", 100)
    words = "one two three four five six seven".split()
    mixed = random.Random(3).choices(words, k=140)
    docs = spark.createDataFrame([(0, " ".join(words * 1000)), (1, " ".join(words * 20)), (2, " ".join(mixed))], "doc_id long, text string")
    got = {r.doc_id: r.score for r in language_scores(docs, F.col("doc_id") == 0).collect()}
    assert got[1] > got[2] + 50


def test_slopes_match_small_steps():
    """Every kind of weight, against the loss written as a plain loop over places."""
    rng = np.random.default_rng(4)
    size, w = 40, rng.normal(size=language_model._ENDS[-1]).astype(np.float32) * np.float32(0.3)
    features, classes = rng.normal(size=(size, language_model.SIZE)).astype(np.float32), rng.integers(0, 9, size)
    windows = rng.integers(0, size, (2, language_model.WINDOW + 1))

    def loss(flat):
        p, total = language_model._named(flat.astype(float)), 0
        for ids in windows:
            x = [features[i] @ p["features"] + p["class"][classes[i]] + p["place"][k] for k, i in enumerate(ids[:-1])]
            for k in range(len(x)):
                looks = [math.exp(x[k] @ p["query"] @ (y @ p["key"]) / language_model.SIZE**0.5) for y in x[:k + 1]]
                h = x[k] + sum(a * (y @ p["value"]) for a, y in zip(looks, x)) / sum(looks)
                odds = np.exp(np.concatenate([h, np.maximum(h @ p["hidden"] + p["hidden_shift"], 0), [1]]) @ p["out"])
                total -= math.log(odds[classes[ids[k + 1]]] / odds.sum())
        return total / windows[:, 1:].size

    slopes, begin = language_model._slopes(language_model._named(w), windows, features, classes), 0
    for end in language_model._ENDS:
        at = begin + np.abs(slopes[begin:end]).argmax()
        step = np.zeros(len(w))
        step[at] = 1e-4
        assert np.isclose((loss(w + step) - loss(w - step)) / 2e-4, slopes[at], rtol=0.01, atol=1e-5)
        begin = end


def test_common_words_are_bounded(spark):
    counts = spark.createDataFrame([(k, n) for k, n in enumerate([9, 8, 7, 4, 4, 1, 1])], "word long, n long")
    assert [language_model.common_words(counts, limit).count() for limit in (0, 1, 2, 4, 5, 6, 7)] == [0, 0, 2, 2, 5, 5, 7]
