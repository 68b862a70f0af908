"""Finds secrets in texts: known forms, and tokens that look like random strings.

Known forms are patterns. Any other long token is tested for randomness in the
alphabet it seems to be written in: are its characters spread evenly
(chi-squared), do high and low ones alternate as chance would have it (runs),
and does one predict the next (serial correlation)? The three results combine
into one p-value, which is uniform for random strings and near 0 for words.

The cut-off controls false discoveries. Among tokens of one alphabet and
similar length, p-values above one half come almost only from random strings.
Their number tells how many random strings there are, and so what share of the
tokens above any cut-off is not random. The lowest cut-off that keeps this
share small is used, give or take what chance does to small numbers: a lone
random string passes too. Copies of a token count once. Everything is built
from DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.config import scratch_path
from adlens.sources.tables import read_table

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Pattern of each kind of match, in the order in which kinds are listed.
KINDS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": r"[A-Za-z0-9+/_-]{20,}",
}
ASSIGNED_CHARS = 6
#: Largest share of reported random tokens that may be something else.
FALSE_SHARE = 0.1
_STEPS = 50
#: Where too few tokens tell, one is random from this p-value step on; 94 % of random strings are.
_FIXED = 3

_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
#: Alphabets from narrow to wide; a token is read in the first that covers it.
ALPHABETS = [
    ("^[0-9]+$", _DIGITS), ("^[0-9a-f]+$", _DIGITS + "abcdef"), ("^[0-9A-F]+$", _DIGITS + "ABCDEF"), ("^[a-z]+$", _LOWER),
    ("^[A-Z]+$", _LOWER.upper()), ("^[A-Z2-7]+$", _LOWER.upper() + "234567"), ("^[0-9a-z]+$", _DIGITS + _LOWER),
    ("^[0-9A-Z]+$", _DIGITS + _LOWER.upper()), ("^[A-Za-z]+$", _LOWER.upper() + _LOWER), ("^[0-9A-Za-z]+$", _DIGITS + _LOWER.upper() + _LOWER),
    ("", _LOWER.upper() + _LOWER + _DIGITS + "+/-_"),
]


def matches(documents: DataFrame) -> DataFrame:
    """``(row, doc_id, kind, start, end, token)`` of every pattern match, in characters; ``end`` is exclusive.

    A text without matches gives one row with NULLs. ``row`` tells input rows apart.
    """
    found = []
    for k, (kind, pattern) in enumerate(KINDS.items()):
        # The pieces between the matches tell where each match starts.
        zipped = F.arrays_zip(F.split("text", pattern, -1).alias("gap"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("token"))
        own = F.transform(zipped, lambda x, i: F.struct(F.lit(k).alias("kind"), i.alias("at"), F.char_length(x["gap"]).alias("gap"), x["token"].alias("token")))
        found.append(F.when(F.col("text").rlike(pattern), own).otherwise(F.array().cast("array<struct<kind:int,at:int,gap:int,token:string>>")))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                             F.monotonically_increasing_id().alias("row"))
    rows = texts.select("row", "doc_id", F.inline_outer(F.concat(*found)))
    length = F.coalesce(F.char_length("token"), F.lit(0))
    end = F.sum(F.col("gap") + length).over(Window.partitionBy("row", "kind").orderBy("at"))
    return rows.select("row", "doc_id", "kind", (end - length).alias("start"), end.alias("end"), "token")


def randomness(token: str = "token") -> dict[str, F.Column]:
    """Columns to add one after the other. The last, ``p``, says how well the token passes for a random string."""
    alphabet = F.lit(ALPHABETS[-1][1])
    for pattern, letters in reversed(ALPHABETS[:-1]):
        alphabet = F.when(F.col(token).rlike(pattern), F.lit(letters)).otherwise(alphabet)
    return {"alphabet": alphabet, "letters": F.length("alphabet"), "n": F.length(token).cast("double"),
            "codes": F.expr(f"transform(split({token}, ''), c -> double(instr(alphabet, c) - 1))"),
            "squares": F.expr(f"aggregate(array_distinct(split({token}, '')), 0D, (s, c) -> s + power(n - length(replace({token}, c, '')), 2))"),
            "mean": F.expr("aggregate(codes, 0D, (s, c) -> s + c) / n"),
            "spread": F.expr("aggregate(codes, 0D, (s, c) -> s + (c - mean) * (c - mean))"),
            "high": F.expr("double(size(filter(codes, c -> c >= letters / 2)))"),
            "steps": F.expr("zip_with(slice(codes, 1, size(codes) - 1), slice(codes, 2, size(codes) - 1), (x, y) -> struct(x as x, y as y))"),
            "runs": F.expr("1D + size(filter(steps, s -> (s.x >= letters / 2) <> (s.y >= letters / 2)))"),
            "serial": F.expr("aggregate(steps, 0D, (t, s) -> t + (s.x - mean) * (s.y - mean)) / nullif(spread, 0D)"),
            # Each statistic as a standard normal value; NULL where all characters fall together.
            "uneven": F.expr("(letters / n * squares - n - (letters - 1)) / sqrt(2 * (letters - 1) * (n - 1) / n)"),
            "expected": F.expr("2 * high * (n - high) / n + 1"),
            "restless": F.expr("(runs - expected) / sqrt(nullif((expected - 1) * (expected - 2) / (n - 1), 0D))"),
            "linked": F.expr("(serial + 1 / n) * sqrt(n)"),
            # Fisher's sum of three p-values; the normal tail is taken from its logistic approximation.
            "tail": F.expr("transform(array(uneven, abs(restless), abs(linked)), (z, i) -> "
                           "ln(greatest(if(i = 0, 1, 2) / (1 + exp(1.5976 * least(z, 12) + 0.07056 * power(least(z, 12), 3))), 1e-300)))"),
            "half": F.expr("-aggregate(tail, 0D, (s, x) -> s + coalesce(x, -50D))"),
            "p": F.expr("exp(-half) * (1 + half + half * half / 2)")}


def cutoffs(tested: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """``(letters, size, least)``: the lowest p-value step that counts as random for an alphabet and length class.

    ``tested`` has these classes, the ``step`` and a ``hash`` of each token.
    """
    steps = tested.select("letters", "size", "step", "hash").distinct().groupBy("letters", "size", "step").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("letters", "size")
    above = F.sum("n").over(group.orderBy(F.desc("step")))
    random = 2 * F.sum(F.expr(f"if(step >= {_STEPS // 2}, n, 0)")).over(group) * (1 - F.col("step") / _STEPS)
    kept = steps.select("letters", "size", "step", above.alias("above"), random.alias("random"))
    # Of n random tokens, twice those in the upper half are n, with a standard deviation of the root of n.
    chance = F.when(F.col("step") >= _FIXED, 2 * F.sqrt("above")).otherwise(0)
    return kept.where(F.col("random") + chance >= (1 - false_share) * F.col("above")).groupBy("letters", "size").agg(F.min("step").alias("least"))


def secrets(documents: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """``(doc_id, spans)`` of each row of ``documents`` (``doc_id``, ``text``).

    ``spans`` lists (``start``, ``kind``, ``end``) by start, then by kind as in
    ``KINDS``, its number standing for the kind. Base kinds are reported as
    matched; kind ``random`` only where the tests say so, also where a base
    kind lies in the same place. NULL texts are empty and have no spans.
    """
    spark, path = documents.sparkSession, scratch_path(documents.sparkSession, "secret-matches")
    matches(documents).write.parquet(path)
    found = spark.read.parquet(path)
    wide = len(KINDS) - 1
    tested = found.where(f"kind = {wide} and token is not null")
    for name, column in randomness().items():
        tested = tested.withColumn(name, column)
    tested = tested.select("row", "start", "end", "letters", F.xxhash64("token").alias("hash"), F.expr("int(log2(n))").alias("size"),
                           F.expr(f"int(least(p, 0.999999) * {_STEPS})").alias("step"))
    tested.write.parquet(path := scratch_path(spark, "secret-tests"))
    tested = spark.read.parquet(path)
    passed = tested.join(cutoffs(tested, false_share), ["letters", "size"]).where("step >= least").select("row", "start", F.lit(wide).alias("kind"), F.lit(True).alias("passed"))
    value = F.char_length(F.regexp_extract("token", ASSIGN, 2))
    # After the last match of a kind comes a gap without a token.
    keep = (F.col("kind").isin(1, 2) & F.col("token").isNotNull()) | ((F.col("kind") == 0) & (value >= ASSIGNED_CHARS)) | F.col("passed")
    spans = found.join(passed, ["row", "start", "kind"], "left").groupBy("row", "doc_id").agg(
        F.sort_array(F.collect_list(F.when(keep, F.struct("start", "kind", "end")))).alias("spans"))
    return spans.select("doc_id", "spans")


def found_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document with the number of secrets of each base kind and all spans."""
    names = "array(" + ", ".join(f"'{k}'" for k in KINDS) + ")"
    text = lambda spans: f"array_join(transform({spans}, s -> concat_ws(':', {names}[s.kind], s.start, s.end)), ',')"
    counts = [F.expr(f"bigint(size(filter(spans, s -> s.kind = {k})))").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *counts[:3], F.expr(f"sha2({text('filter(spans, s -> s.kind < 3)')}, 256)").alias("base_sha256"),
        F.expr(text("spans")).alias("spans"), counts[3])
