"""Document quality on made-up prose and junk."""

import random

import numpy as np

from adlens.llm import quality


def made_up(rng, good):
    lines = [" ".join("".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) for _ in range(rng.randint(3, 20))) + "." for _ in range(rng.randint(1, 8))]
    if not good:
        junk = [" ".join(w + "$$#" for w in line.split()) for line in lines[:3]]
        lines[rng.randrange(len(lines)):1] = junk
    return "\n".join(lines)


def test_learns_which_lines_are_bad(spark):
    rng = random.Random(3)
    labels = [rng.random() < 0.7 for _ in range(400)]
    texts = [made_up(rng, good).encode() for good in labels]
    model = quality.fit(texts[:250], np.array(labels[:250]))
    scores = quality.score(model, texts[250:])
    assert np.mean((scores >= quality.GOOD_FROM) == np.array(labels[250:])) > 0.97
    together = quality.score(model, texts[250:])
    assert np.allclose(together, [quality.score(model, [t])[0] for t in texts[250:]])


def test_marginals_match_a_sum_over_all_labellings():
    rng = np.random.default_rng(0)
    scores, moves, counts = rng.normal(size=9), rng.normal(size=(2, 2)), np.array([4, 1, 4])
    got, _ = quality._marginals(scores, moves, counts)
    at = 0
    for n in counts:
        weights = {}
        for code in range(2**n):
            path = [code >> k & 1 for k in range(n)]
            weights[tuple(path)] = np.exp(sum(scores[at + k] * y for k, y in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        for k in range(n):
            assert np.isclose(got[at + k], sum(w for p, w in weights.items() if p[k]) / sum(weights.values()))
        at += n


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (None, "a b c.", "x"), (3, "\n\n", None), (4, "word " * 50_000, "x"), (4, "a\nb", "x")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(4, 1), (3, 0), (3, None), (9, 1)], "doc_id long, quality int")
    for model in (quality.train(docs, labels), quality.train(docs, labels.limit(0))):
        rows = quality.scored(docs, model).collect()
        assert len(rows) == 6 and all(0 <= r.score <= 1 for r in rows)
        assert quality.good_documents(docs, model).columns == docs.columns
    assert quality.scored(docs.limit(0), model).collect() == []
