"""Secret scans against Python's regular expressions. All keys and passwords are made up for the test."""

import random
import re

from adlens.llm.secrets import ASSIGN, cutoffs, secrets


def base_spans(text):
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(spans + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_base_kinds_match_a_scan_in_python(spark):
    key, digest = "AKIA" + "B2C4" * 4, "0123456789abcdef" * 2
    texts = [None, "", "password=abc", f"💡 Token : '{digest}' and api_key={key}", "secret: token : \"abcdef123\"", f"{key}{key} AKIAAKIA{key}",
             "passwd==abcdef", digest * 3000, f"é{digest}g{digest}", "API-KEY=abcdef apikey = 'ab/+=.-_'", "PASSWORD:\tabcdefgh", f"{digest} " * 300]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)] + [(None, digest, 0), (3, texts[3], 0)], "doc_id long, text string, kind int")
    got = secrets(docs).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        text = digest if r.doc_id is None else texts[r.doc_id]
        assert [(s.start, s.kind, s.end) for s in r.spans if s.kind < 3] == base_spans(text), text
    assert secrets(docs.limit(0)).collect() == []


def test_random_strings_are_told_from_words(spark):
    rng = random.Random(8)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(alphabet, k=rng.randint(33, 60))) for _ in range(200)]
    words = ["-".join(rng.choices(["Training", "the", "model", "evening", "seen", "Tree"], k=9)) for _ in range(200)]
    rows = [(k, f"see {t} there") for k, t in enumerate(keys + words)]
    found = {r.doc_id for r in secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.spans}
    assert len([k for k in found if k < 200]) > 170
    assert len([k for k in found if k >= 200]) < 10


def test_few_or_copied_random_strings_pass(spark):
    # Alone in its class; five in a class; and one copied often among twenty others.
    rows = [(62, k, k, k) for k in range(3, 50)] + [(36, 5, s, s) for s in (4, 12, 20, 30, 44)]
    rows += [(26, 5, 10, 0)] * 3000 + [(26, 5, s, s) for s in range(4, 50, 2)]
    # Many tokens that are hardly random still need proof.
    rows += [(10, 5, k % 20, k) for k in range(400)]
    least = {(r.letters, r["size"]): r.least for r in cutoffs(spark.createDataFrame(rows, "letters int, size int, step int, hash long")).collect()}
    assert all(least[62, k] <= k for k in range(3, 50)) and least[36, 5] <= 4 and least[26, 5] <= 4
    assert least.get((10, 5), 50) > 18


def test_few_leaked_keys_are_found_however_often_copied(spark):
    rng = random.Random(6)
    keys = ["".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789", k=40)) for _ in range(6)]  # made up for the test
    rows = [(k, f"see {key} there") for k, key in enumerate(keys) for _ in range(1 + 20 * k)]
    found = {r.doc_id for r in secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.spans}
    assert len(found) >= 5
