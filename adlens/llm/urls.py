"""Allows or blocks URLs: by rules where one fits, else by the words of host and path.

Host names run words together. A unigram model of page text splits them at the
most likely places (Viterbi), and a multinomial naive Bayes model scores host
and path words. It learns from the URLs that the rules decide.

Each distinct host label is split once, with the counts of the words inside it.
Each distinct host and path is scored once, from its words' weights. Counts and
weights are joined, whatever their number.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.batches import stored
from adlens.sources.tables import read_table

#: Host with path prefix, and what it decides; the longest that fits wins.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: The longest word looked for in a host: no part of a host name between dots may be longer.
LONGEST = 63

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def parsed(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, decided)``; host and path are empty without a ``://``, rule may be NULL."""
    part = lambda k: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    urls = pages.select("page_id", F.translate(part(1), _UPPER, _UPPER.lower()).alias("host"), part(2).alias("path"))
    rule = decided = F.lit(None).cast("string")
    for name in sorted(rules, key=len):
        host, slash, path = name.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        rule, decided = F.when(fits, F.lit(name)).otherwise(rule), F.when(fits, F.lit(rules[name])).otherwise(decided)
    return urls.select("*", rule.alias("rule"), decided.alias("decided"))


class Splitter:
    """Splits a name into the words that make it most likely; ``total`` counts all words, also those left out of ``counts``."""

    def __init__(self, counts: dict[str, int], total: int | None = None):
        total = (sum(counts.values()) if total is None else total) + 1
        self.cost = {w: math.log(total / n) for w, n in counts.items()}
        self.longest = max(map(len, counts), default=1)
        #: An unknown letter costs more than any known word.
        self.unknown = math.log(total) + 5

    def split(self, name: str) -> list[str]:
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            options = ((best[at][0] + self.cost[name[at:end]], at) for at in range(max(0, end - self.longest), end) if name[at:end] in self.cost)
            best.append(min(options, default=(best[end - 1][0] + self.unknown, end - 1)))
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1]:end])
            end = best[end][1]
        return words[::-1]


def page_words(pages: DataFrame) -> DataFrame:
    """``(word, n)``: how often each word occurs in all page texts, tags left out."""
    text = F.regexp_replace(F.coalesce("html", F.lit("")), r"<[^>]*>", " ")
    words = pages.select(F.explode(F.split(F.lower(text), r"[^\p{L}\p{N}]+")).alias("word")).where("word <> ''")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def split_labels(labels: DataFrame, counts: DataFrame) -> DataFrame:
    """``(label, words)`` for distinct non-empty texts ``label``, by the ``(word, n)`` of ``counts``."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # Labels that share a hash only see each other's words, which they do not contain.
    begun = labels.select("label", F.explode(F.expr("sequence(1, length(label))")).alias("at")).selectExpr(
        "xxhash64(label) AS hash", f"substr(label, at, {LONGEST}) AS rest")
    inside = begun.select("hash", "rest", F.explode(F.expr("sequence(1, length(rest))")).alias("size")).selectExpr("hash", "left(rest, size) AS word")
    known = inside.distinct().join(counts, "word").groupBy("hash").agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("known"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [Splitter(dict(k or ()), total).split(x) for x, k in zip(batch["label"].to_pylist(), batch["known"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(words, pa.list_(pa.string()))], names=["label", "words"])

    return labels.withColumn("hash", F.xxhash64("label")).join(known, "hash", "left").select("label", "known").mapInArrow(run, "label string, words array<string>")


def url_words(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """``(part, name, word, block, allow)``: each word of each distinct host and path, as often as it stands there.

    ``block`` and ``allow`` count the URLs with that host or path that a rule
    decides so. A number in a path counts by its length.
    """
    decided = [F.count_if(F.coalesce(F.col("decided") == d, F.lit(False))).alias(d) for d in ("block", "allow")]
    hosts, paths = (urls.groupBy(F.col(part).alias("name")).agg(*decided) for part in ("host", "path"))
    labels = hosts.select("*", F.explode(F.expr(r"regexp_extract_all(name, '[^._-]+', 0)")).alias("label"))
    split = split_labels(labels.select("label").distinct(), counts)
    in_hosts = labels.join(split, "label").select(F.lit("host").alias("part"), "name", F.explode("words").alias("word"), "block", "allow")
    in_paths = paths.select(F.lit("path").alias("part"), "name", F.explode(F.expr(r"regexp_extract_all(lower(name), '[^/._+%-]+', 0)")).alias("word"), "block", "allow")
    number = F.concat(F.length("word").cast("string"), F.lit(" digits"))
    return in_hosts.unionByName(in_paths.withColumn("word", F.when(F.col("word").rlike(r"^\p{Nd}+$"), number).otherwise(F.col("word"))))


def judged(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, block_odds)`` of each row of ``pages`` (``page_id``, ``url``, ``html``).

    ``verdict`` is the rule's, or else ``block`` where the model's log odds are
    above 0. A NULL or malformed URL has no words and gets the more common
    verdict. So does every URL where the rules decide none, or all alike.
    """
    urls = parsed(pages, rules)
    block, allow = urls.agg(*(F.count_if(F.coalesce(F.col("decided") == d, F.lit(False))) for d in ("block", "allow"))).first()
    if block and allow:
        words = stored(url_words(urls, stored(page_words(pages), "page-words")), "url-words")
        seen = words.groupBy("part", "word").agg(F.sum("block").alias("b"), F.sum("allow").alias("a")).where("a + b > 0")
        all_block, all_allow = seen.agg(*(F.coalesce(F.sum(c), F.lit(0)) + F.count(F.lit(1)) for c in ("b", "a"))).first()
        weights = seen.select("part", "word", F.log((F.col("b") + 1) / (F.col("a") + 1) * (all_allow / max(all_block, 1))).alias("weight"))
        odds = words.join(weights, ["part", "word"]).groupBy("part", "name").agg(F.sum("weight").alias("odds"))
        for part in ("host", "path"):
            urls = urls.join(odds.where(F.col("part") == part).select(F.col("name").alias(part), F.col("odds").alias(f"{part}_odds")), part, "left")
        # Rounded, as sums of the same weights in another order differ in their last digits.
        odds = F.round(math.log(block / allow) + F.coalesce("host_odds", F.lit(0.0)) + F.coalesce("path_odds", F.lit(0.0)), 9)
    else:
        odds = F.lit(1.0 if block else -1.0)
    scored = urls.withColumn("block_odds", odds)
    verdict = F.coalesce("decided", F.when(F.col("block_odds") > 0, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "block_odds")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored page's URL, judged."""
    return judged(read_table(spark, tables_dir, "pages"))
