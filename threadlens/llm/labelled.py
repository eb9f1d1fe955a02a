"""Labelled documents for fitting classifiers, bounded in number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def fold(doc_id: Column) -> Column:
    """A document's fold, 0 to 4, from its id; fold 0 is held out from fitting."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % FOLDS).cast("int")


def training_documents(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``doc_id, text, label, fold`` of at most ``max_rows`` labelled documents
    outside fold 0, picked by a hash of the id.

    Labels that are null are left out.  The picked ids are few by that bound,
    so they are broadcast to the documents.
    """
    usable = labels.where(F.col(label).isNotNull() & (fold(F.col("doc_id")) != 0))
    usable = usable.select("doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"])
    share = min(1.0, 0.98 * max_rows / max(1, usable.count()))
    picked = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).limit(max_rows)
    found = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    return found.withColumn("fold", fold(F.col("doc_id")))
