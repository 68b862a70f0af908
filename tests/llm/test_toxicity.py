"""Severity on made-up texts; mild words stand in for insults."""

import random

import numpy as np

from adlens.llm import toxicity


def made_up(rng, insults):
    words = ["".join(rng.choices("etaoinshr", k=rng.randint(2, 6))) for _ in range(rng.randint(5, 60))]
    for _ in range(insults):
        words.insert(rng.randrange(len(words)), rng.choice(["Dunce!", "oaf", "nitwit", "ninny", "twerp"]))
    return " ".join(words).encode()


def test_more_insults_mean_more_severity():
    rng = random.Random(6)
    insults = [rng.choice([0, 0, 0, 1, 3, 8]) for _ in range(900)]
    texts = [made_up(rng, n) for n in insults]
    model = toxicity.fit(texts[:600], np.array(insults[:600]) > 0)
    assert (np.diff(model.thresholds) > 0).all()
    above, held = toxicity.chances(model, texts[600:]), np.array(insults[600:])
    assert ((above[:, 0] >= toxicity.TOXIC_FROM) == (held > 0)).mean() > 0.97
    means = [above.sum(1)[held == n].mean() for n in (0, 1, 3, 8)]
    assert means == sorted(means)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (None, "oaf", 0), (3, "oaf " * 50_000, 0), (3, "fine", 0)], "doc_id long, text string, severity int")
    labels = spark.createDataFrame([(3, 1), (2, 0), (1, None), (8, 1)], "doc_id long, toxic int")
    for model in (toxicity.train(docs, labels), toxicity.train(docs, labels.limit(0))):
        rows = toxicity.severity(docs, model).collect()
        assert len(rows) == 5 and all(0 <= r.severity <= 3 for r in rows)
    assert toxicity.severity(docs.limit(0), model).collect() == []
