"""The n-gram join against a comparison of every pair."""

import random

from adlens.llm import ngram_join
from adlens.llm.ngram_join import linked_groups, without_near_duplicates


def brute(rows, words=5, percent=75):
    sets = []
    for _, text in rows:
        w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate({c: " " for c in range(9, 14)}).split(" ")
        w = [x for x in w if x]
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc, _), g in zip(rows, group):
        least[g] = min(least.get(g, doc), doc)
    return sorted((doc, len(s), least[g]) for (doc, _), s, g in zip(rows, sets, group))


def made_up_texts(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(300)]
    shared = rng.choices(vocabulary, k=40)
    texts = []
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([3, 8, 30, 120]))
        if rng.random() < 0.4:
            base = base + shared
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return texts


def test_same_groups_as_comparing_every_pair(spark):
    long = [f"v{k}" for k in range(3000)]  # sets of several pieces
    rows = list(enumerate([*made_up_texts(1), " ".join(long), " ".join(long[:2500]), " ".join(long[900:])], 100))
    got = linked_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == brute(rows)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one  TWO"), (6, "one two three"), (7, "É a b c d e"), (8, "é a b c d e"),
            (9, "x " * 70_000), (10, "x x x x x x"), (4, "One two"), (11, "a b c d e f")]
    docs = spark.createDataFrame([(*r, "n", 1) for r in rows], "doc_id long, text string, set_id string, component_id int")
    assert sorted(map(tuple, linked_groups(docs).collect())) == brute(rows)
    assert linked_groups(docs.limit(0)).collect() == []
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 6, 7, 8, 9, 11]


def test_one_row_of_each_group_stays(spark):
    rows = [(None, "a b c d e f", 1), (3, "a b c d e f", 2), (None, None, 3), (None, "g h i j k l", 4), (None, "g h i j k l", 5),
            (7, "m n o p q r", 6), (7, "m n o p q r", 6), (7, "m n o p q r", 6), (7, "s t u v w x", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int")
    assert sorted(map(tuple, linked_groups(docs.limit(3)).collect()), key=str) == [(3, 2, 3), (None, 0, None), (None, 2, 3)]
    assert sorted(r.key for r in without_near_duplicates(docs).collect()) in ([2, 3, 4, 6, 7], [2, 3, 5, 6, 7])


def test_split_groups_and_many_leaders_find_the_same(spark, monkeypatch):
    """With small limits, sets meet in several parts and groups are led in turns."""
    for name, value in {"PAIRS_A_ROW": 0, "MEMBERS": 2}.items():
        monkeypatch.setattr(ngram_join, name, value)
    rows = list(enumerate(made_up_texts(3), 100))
    got = linked_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == brute(rows)


def test_only_sets_that_may_link_are_compared(spark, monkeypatch):
    """A phrase that many texts hold makes no candidates; enough common n-grams do, in one pack or several."""
    phrase = " ".join(f"p{k}" for k in range(12))
    apart = [" ".join(f"t{i}w{k}" for k in range(40)) + " " + phrase for i in range(20)]
    close = [" ".join(f"c{k}" for k in range(n)) for n in (60, 56)]
    rows = spark.createDataFrame(list(enumerate([close[0], *apart, close[1]])), "doc_id long, text string").repartition(3, "doc_id")
    seen = []
    real = ngram_join._candidates
    monkeypatch.setattr(ngram_join, "_candidates", lambda *a: seen.append(real(*a)) or seen[-1])
    groups = {r.doc_id: r.component_id for r in linked_groups(rows).collect()}
    assert groups == {k: k for k in range(21)} | {21: 0}
    assert sorted(r.text for r in seen[0].collect()) == sorted(close)


def test_ngrams_of_the_same_sets_are_one_group(spark):
    rows = [(1, 7, 5), (1, 8, 3), (2, 7, 4), (2, 8, 6), (3, 7, 1), (3, 9, 1)]
    merged = ngram_join._merged(spark.createDataFrame(rows, "gram long, set_id long, at long")).collect()
    assert sorted((r.set_id, r["at"]) for r in merged) == [(7, 1), (7, 4), (8, 3), (9, 1)]


def test_texts_that_a_join_does_not_need_are_told_apart(spark):
    rows = spark.range(2000).selectExpr("id", "xxhash64(id) AS text_hash")
    flagged = ngram_join._flagged(rows, rows.where("id % 100 = 0").select("text_hash")).collect()
    assert len(flagged) == 2000 and all(r.maybe for r in flagged if r.id % 100 == 0)
    assert sum(r.maybe for r in flagged) < 30
