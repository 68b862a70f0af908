"""URL verdicts: parsing, rules, word splitting and learning from the rules."""

import math
import random
import re
from collections import Counter
from itertools import combinations

from adlens.llm.urls import Splitter, judged, parsed


def test_parts_and_rules(spark):
    rows = {"HTTP://A.Example.ORG/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/"), "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1"),
            "http://example.org/en/2": ("example.org", "/en/2", "org/"), "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
            "http://example.org": ("example.org", "", None), "http://É.com?/fr/": ("É.com", "", None), "x://com/fr/://org/": ("com", "/fr/://org/", "com/fr/"),
            "example.org/es/": ("", "", None), "http://\nexample.org/es/": ("\nexample.org", "/es/", "org/"), None: ("", "", None), "": ("", "", None)}
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(rows)], "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in parsed(pages).collect()}
    assert got == dict(enumerate(rows.values()))


def test_most_likely_split():
    counts = {"new": 9, "news": 7, "sport": 5, "s": 1, "port": 6, "or": 8, "t": 1, "p": 1, "spor": 1}
    splitter, total = Splitter(counts), sum(counts.values()) + 1
    for name in ("newsport", "newssport", "sportnews"):
        cuts = [[name[a:b] for a, b in zip((0, *c), (*c, len(name)))] for k in range(len(name)) for c in combinations(range(1, len(name)), k)]
        best = min((sum(math.log(total / counts[w]) for w in c), c) for c in cuts if all(w in counts for w in c))
        assert splitter.split(name) == best[1]
    assert "".join(splitter.split("xxnewsé")) == "xxnewsé" and splitter.split("") == []


def test_words_of_decided_urls_decide_the_rest(spark):
    rng = random.Random(3)
    good, bad = ["garden", "school", "music"], ["casino", "poker", "jackpot"]
    pages = []
    for k in range(200):
        words, rule = rng.choice([(good, "com/fr/"), (bad, "com/de/")])
        pages.append((k, f"http://{''.join(rng.choices(words, k=2))}.{rule}{k}", " ".join(f"<p title='x'>{w}</p>" for w in rng.choices(good + bad, k=20)), 0))
    pages += [(900, "http://gardenmusic.net/a", None, 0), (901, "http://pokercasino.net/a", "", 0), (902, None, None, 0), (902, None, None, 0)]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string, host int")
    got = judged(docs).collect()
    verdicts = {r.page_id: r.verdict for r in got}
    assert len(got) == len(pages) and (verdicts[900], verdicts[901]) == ("allow", "block")
    assert judged(docs.limit(0)).collect() == []


def test_odds_match_a_count_in_python(spark):
    rng = random.Random(8)
    words = ["garden", "gar", "den", "é", "a", "poker", "pok", "er", "rare"]
    pages = [(k, f"http://{''.join(rng.choices(words, k=2))}-{rng.choice(words)}.{rng.choice(['com', 'org', 'net'])}{rng.choice(['/fr/', '/de/', '/', ''])}{rng.choice(['X', '12', 'x+y%'])}",
              " ".join(rng.choices(words, k=9))) for k in range(150)]
    pages += [(200, None, None), (201, "http://" + "poker" * 400 + ".net/", "<b>Unique</b>"), (202, "http://unique.net/X", None), (202, "http://unique.net/X", None)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    splitter = Splitter(Counter(w for *_, html in pages for w in re.sub("<[^>]*>", " ", html or "").lower().split()))
    urls = {r.page_id: r for r in parsed(frame).collect()}
    of = {k: [("host", w) for label in re.findall(r"[^._-]+", r.host) for w in splitter.split(label)]
          + [("path", f"{len(w)} digits" if w.isdigit() else w) for w in re.findall(r"[^/._+%-]+", r.path.lower())] for k, r in urls.items()}
    seen = {d: Counter(w for k, *_ in pages if urls[k].decided == d for w in of[k]) for d in ("block", "allow")}
    n = {d: sum(urls[k].decided == d for k, *_ in pages) for d in seen}
    known = set(seen["block"]) | set(seen["allow"])
    total = {d: sum(c.values()) + len(known) for d, c in seen.items()}
    chance = lambda w, d: (seen[d][w] + 1) / total[d]
    expected = sorted((k, round(math.log(n["block"] / n["allow"]) + sum(math.log(chance(w, "block") / chance(w, "allow")) for w in of[k] if w in known), 6)) for k, *_ in pages)
    assert sorted((r.page_id, round(r.block_odds, 6)) for r in judged(frame).collect()) == expected
