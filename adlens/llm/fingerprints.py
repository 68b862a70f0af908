"""SimHash fingerprints of texts, and a search for fingerprints that differ in few bits.

Each pair of neighbouring words is hashed to 128 bits and votes, with its
length as weight, for or against every bit of its text's fingerprint. Long
rare words thus count for more than short common ones. Everything is built
from DataFrame expressions: two votes share one 64-bit sum, so counting a pair
takes 64 additions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.config import scratch_path
from adlens.sources.tables import read_table

#: Each fingerprint is cut into so many blocks for the search.
BLOCKS = 8
#: Two fingerprints are near when they differ in at most this many bits.
RADIUS = 6
#: Radius and blocks of the search for near duplicates, on fingerprints of single words. An edit moves those less than
#: fingerprints of pairs, and nearly all texts that share three quarters of their 5-word runs lie within the radius.
EDIT_RADIUS, EDIT_BLOCKS = 14, 16
_HALF, _BITS = 32, 64


def _votes() -> list:
    """Sums over rows (a, b, weight): one column holds the votes for bit j and bit j + 32 of a half."""
    lane = "((shiftrightunsigned({h}, {j}) & 4294967297L) * weight)"
    return [F.expr(f"sum({lane.format(h=h, j=j)})").alias(f"{h}{j}") for h in ("a", "b") for j in range(_HALF)]


def _half(h: str) -> str:
    """The 64 bits that won more than half of ``total``, as SQL."""
    low = [f"if(2 * ({h}{j} & 4294967295L) > total, {1 << j}L, 0L)" for j in range(_HALF)]
    high = [f"if(2 * shiftrightunsigned({h}{j}, 32) > total, shiftleft(1L, {j + _HALF}), 0L)" for j in range(_HALF)]
    return " | ".join(low + high)


def simhash(rows: DataFrame, keys: list[str], text: str, pairs: bool = True) -> DataFrame:
    """``keys`` with ``fingerprint_a`` and ``fingerprint_b``, the halves of the fingerprint of column ``text``.

    ``keys`` are integer columns that tell the rows apart; equal rows become
    one. An empty text has no votes and a fingerprint of zeros. Without
    ``pairs``, each word votes alone.
    """
    words = rows.select(*keys, F.split(text, " ").alias("words"))
    after = F.expr("slice(words, 2, size(words))") if pairs else F.array().cast("array<string>")
    features = words.select(*keys, F.inline(F.arrays_zip(F.col("words").alias("w"), after.alias("v"))).alias("w", "v"))
    hashed = features.select(*keys, F.xxhash64("w", "v").alias("a"), F.expr("octet_length(w) + coalesce(octet_length(v), 0)").cast("long").alias("weight"))
    hashed = hashed.select("*", F.xxhash64("a").alias("b"))
    votes = hashed.groupBy(*keys).agg(F.sum("weight").alias("total"), *_votes())
    return votes.select(*keys, F.expr(_half("a")).alias("fingerprint_a"), F.expr(_half("b")).alias("fingerprint_b"))


def likeness(a: tuple[str, str], b: tuple[str, str]) -> F.Column:
    """Share of equal bits of two fingerprints, each given by the columns of its halves."""
    return F.expr(f"1 - (bit_count({a[0]} ^ {b[0]}) + bit_count({a[1]} ^ {b[1]})) / 128D")


def hex_digits(a: str, b: str) -> F.Column:
    return F.lower(F.concat(F.lpad(F.hex(a), 16, "0"), F.lpad(F.hex(b), 16, "0")))


def following(ids: DataFrame) -> DataFrame:
    """``ids`` (``doc_id``, distinct) with ``next_id``, the next larger one; the smallest follows the largest.

    Rows are sorted in ranges. Only the first of each range is compared across ranges.
    """
    ids.repartitionByRange("doc_id").select("*", F.spark_partition_id().alias("part")).write.parquet(
        path := scratch_path(ids.sparkSession, "id-ranges"))
    ranges = ids.sparkSession.read.parquet(path)
    firsts = ranges.groupBy("part").agg(F.min("doc_id").alias("first"))  # a row for each range
    all_ranges = Window.orderBy("part")
    wrapped = F.coalesce(F.lead("first").over(all_ranges), F.min("first").over(all_ranges))
    after = firsts.select("part", wrapped.alias("after"))
    inside = F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return ranges.withColumn("inside", inside).join(after, "part").select(*ids.columns, F.coalesce("inside", "after").alias("next_id"))


def with_edited(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows (``doc_id``, ``text``, ``edited``), and each ``doc_id`` with its ``next_id``.

    ``edited`` swaps the last quarter of the characters for the opening of the
    next document. NULL texts are empty. Without a ``doc_id`` nothing follows,
    and the last quarter is dropped. Of several rows with the next ``doc_id``,
    the opening that sorts last is taken.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("full"))
    sizes = docs.where("id is not null").groupBy(F.col("id").alias("doc_id")).agg(F.expr("max(char_length(full) div 4)").alias("quarter"))
    order = following(sizes)
    wanted = order.select(F.col("next_id").alias("id"), F.col("doc_id").alias("before"), "quarter")
    # Two left joins on the same key read the texts in the same way, so Spark shuffles them once for both.
    openings = docs.join(wanted, "id", "left").select(F.coalesce("before", "id").alias("id"), F.expr("left(full, int(quarter))").alias("opening"))
    openings = openings.groupBy("id").agg(F.max("opening").alias("opening"))
    edited = F.expr("concat(left(full, int(char_length(full) - char_length(full) div 4)), "
                    "left(coalesce(opening, ''), int(char_length(full) div 4)))")
    return docs.join(openings, "id", "left").select(F.col("id").alias("doc_id"), F.col("full").alias("text"), edited.alias("edited")), order


def fingerprint_robustness(documents: DataFrame) -> DataFrame:
    """Each text's fingerprint beside those of its edited text and of the next document.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (NULL without a
    ``doc_id``). Rows that are equal in ``doc_id`` and both texts come out once.
    """
    rows, order = with_edited(documents)
    digest = F.sha2("edited", 256)
    # The digest travels as four integers, which a hash aggregate can hold.
    parts = {f"sha{k}": F.conv(F.substring(digest, 16 * k + 1, 16), 16, -10).cast("long") for k in range(4)}
    keys = ["doc_id", "n_chars", *parts]
    rows = rows.select("doc_id", F.char_length("text").cast("long").alias("n_chars"), *(c.alias(n) for n, c in parts.items()),
                       F.explode(F.array(F.struct(F.lit(0).alias("is_edited"), F.col("text").alias("value")),
                                         F.struct(F.lit(1).alias("is_edited"), F.col("edited").alias("value")))).alias("x"))
    both = simhash(rows.select(*keys, "x.is_edited", "x.value"), [*keys, "is_edited"], "value")
    pick = lambda half, edited: F.expr(f"max(if(is_edited = {edited}, fingerprint_{half}, null))")
    both = both.groupBy(*keys).agg(pick("a", 0).alias("a"), pick("b", 0).alias("b"), pick("a", 1).alias("edited_a"), pick("b", 1).alias("edited_b"))
    both.write.parquet(path := scratch_path(documents.sparkSession, "fingerprints"))
    both = documents.sparkSession.read.parquet(path)
    after = both.where("doc_id is not null").groupBy(F.col("doc_id").alias("next_id")).agg(F.min(F.struct("n_chars", "a", "b")).alias("x"))
    after = after.select("next_id", F.col("x.a").alias("next_a"), F.col("x.b").alias("next_b"))
    joined = both.join(order.select("doc_id", "next_id"), "doc_id", "left").join(after, "next_id", "left")
    return joined.select(
        "doc_id", "n_chars", F.lower(F.concat(*(F.lpad(F.hex(n), 16, "0") for n in parts))).alias("edited_sha256"),
        hex_digits("a", "b").alias("fingerprint"), hex_digits("edited_a", "edited_b").alias("edited_fingerprint"),
        likeness(("a", "b"), ("edited_a", "edited_b")).alias("near_edited"), likeness(("a", "b"), ("next_a", "next_b")).alias("near_next"))


def near_fingerprints(prints: DataFrame, queries: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """All pairs (``query``, ``found``) of fingerprints that differ in at most ``radius`` bits.

    Both inputs hold distinct fingerprints as columns ``a`` and ``b``; the
    result holds them as structs. Within the radius, at least ``blocks -
    radius`` blocks are equal. There is one table for each choice of so many
    blocks, keyed by their bits, and a pair is read from the first table that
    holds it.
    """
    width, equal = 128 // blocks, blocks - radius
    if equal < 1 or 128 % blocks or 64 % width:
        raise ValueError("blocks must divide 128 into equal parts and exceed the radius")
    cut = [f"shiftrightunsigned({{s}}{'a' if k * width < 64 else 'b'}, {k * width % 64}) & {(1 << width) - 1}L" for k in range(blocks)]
    tables = list(combinations(range(blocks), equal))
    spread = lambda s: "array(" + ", ".join(f"xxhash64({n}, {', '.join(cut[k].format(s=s) for k in t)})" for n, t in enumerate(tables)) + ")"
    left = queries.select(F.col("a").alias("q_a"), F.col("b").alias("q_b")).select("*", F.posexplode(F.expr(spread("q_"))).alias("tab", "key"))
    right = prints.select(F.col("a").alias("p_a"), F.col("b").alias("p_b")).select("*", F.posexplode(F.expr(spread("p_"))).alias("tab", "key"))
    same = "array(" + ", ".join(f"({c.format(s='q_')}) = ({c.format(s='p_')})" for c in cut) + ")"
    # The first table of a pair is that of its first equal blocks.
    first = f"slice(filter(transform({same}, (x, k) -> if(x, k, -1)), k -> k >= 0), 1, {equal})"
    names = "array(" + ", ".join(f"array({', '.join(map(str, t))})" for t in tables) + ")"
    close = F.expr(f"bit_count(q_a ^ p_a) + bit_count(q_b ^ p_b) <= {radius}")
    return left.join(right, ["tab", "key"]).where(close).where(F.expr(f"get({names}, tab) = {first}")).select(
        F.struct(F.col("q_a").alias("a"), F.col("q_b").alias("b")).alias("query"), F.struct(F.col("p_a").alias("a"), F.col("p_b").alias("b")).alias("found"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document with its fingerprint and how far an edit moves it."""
    return fingerprint_robustness(read_table(spark, tables_dir, "documents"))


def near_counts(documents: DataFrame, every: int) -> DataFrame:
    """``(doc_id, n_near)``: how many other ``documents`` are near each one whose ``doc_id`` ``every`` divides."""
    spark = documents.sparkSession
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    simhash(docs, ["doc_id"], "text", pairs=False).toDF("doc_id", "a", "b").write.parquet(path := scratch_path(spark, "fingerprints"))
    prints = spark.read.parquet(path)
    asked = prints.where(F.col("doc_id") % every == 0)
    sizes = prints.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    near = near_fingerprints(sizes, asked.select("a", "b").distinct(), EDIT_RADIUS, EDIT_BLOCKS)
    near = near.select("query.*", F.col("found.a").alias("f_a"), F.col("found.b").alias("f_b"))
    counts = near.join(sizes.toDF("f_a", "f_b", "n"), ["f_a", "f_b"]).groupBy("a", "b").agg(F.sum("n").alias("n"))
    return asked.join(counts, ["a", "b"]).select("doc_id", (F.col("n") - 1).alias("n_near"))


def fingerprint_neighbours(spark: SparkSession, tables_dir: str, every: int = 20) -> DataFrame:
    """How many stored documents lie within the radius of each document whose ``doc_id`` ``every`` divides."""
    return near_counts(read_table(spark, tables_dir, "documents"), every)
