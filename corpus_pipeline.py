"""A training corpus from raw documents: quality filter, near-duplicate removal,
benchmark decontamination, source mixing and token files.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.config import scratch_path
from adlens.llm import decontaminate, mixing, ngram_join, quality, token_files
from adlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = quality.train(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels").where(~quality.held_out()))
    return quality.good_documents(docs, model)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.without_near_duplicates(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return decontaminate.without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Interleave the sources by target weight; small sources repeat."""
    return mixing.in_mixed_order(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token files in the order in which ``docs`` is stored, and return their document table."""
    try:
        # Spark numbers its part files; past 99,999 of them their names no longer sort.
        part = F.expr("try_cast(regexp_extract(_metadata.file_name, 'part-([0-9]+)', 1) AS BIGINT)")
        stored = docs.select("doc_id", "text", part.alias("part"), F.col("_metadata.file_name").alias("file"),
                             F.col("_metadata.row_index").alias("row"))
        order = [F.col("part"), F.col("file"), F.col("row")]
    except AnalysisException:  # not read from files: no stored order
        stored, order = docs, None
    path = scratch_path(spark, "tokens")
    token_files.write_tokens(stored, path, order=order)
    return token_files.read_tokens(spark, path)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("decontamination", cut_benchmark),
    ("mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each reads what the one before has written."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, tables_dir)
