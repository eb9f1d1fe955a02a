"""Prepare a corpus for training: documents in, token ids out.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the stages before it kept.  All but the last return the columns of ``documents``.

1. ``quality``: documents that the quality classifier rejects go.
2. ``line_dedup``: line runs that an earlier document already has are cut out.
3. ``near_dedup``: one document of each group of SimHash near-duplicates stays.
4. ``decontamination``: passages of the benchmark are cut out.
5. ``tokens``: texts are encoded.

Where a stage changes texts, ``n_chars`` is counted anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm import decontamination, line_dedup, quality, simhash, token_encoding
from threadlens.llm.scratch import stored


def _as_documents(changed: DataFrame, docs: DataFrame) -> DataFrame:
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast("long"))
    return changed.select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    model = quality.fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality.score_quality(docs, model).where(F.col("score") >= quality.KEEP_SCORE).select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return _as_documents(line_dedup.delete_repeated_lines(docs), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    found = decontamination.find_contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return _as_documents(decontamination.remove_contamination(found), docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return token_encoding.encode(docs, token_encoding.rank_file()).drop("text")


STAGES = [
    ("quality", keep_good),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus_{name}")
    return docs
