"""Carry deletions that the feeds show later into the stored raw tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.plans.runs import PARTITIONS, read_raw
from threadlens.sources import lake

# Bodies that the forum shows in place of a removed text; of tied fetches the last one here counts.
MARKERS = ["[removed]", "[deleted]"]
NO_WORDS = "['']"


def deletions(feed: DataFrame, body: str) -> DataFrame:
    """``id, no_author, marker`` of the feed objects whose latest fetch shows a
    deleted author or a removed body (``marker``, else NULL).

    If several fetches tie as the latest, a deletion in any of them counts.
    """
    removed = F.coalesce(F.array_position(F.array(*map(F.lit, MARKERS)), F.col(body)), F.lit(0))
    latest = lambda flag: F.max(F.struct("fetched_at", "ups", flag.alias("flag")))["flag"]
    found = feed.groupBy("id").agg(
        latest(F.col("author.name").isNull()).alias("no_author"), latest(removed).alias("removed")
    )
    marker = F.when(F.col("removed") > 0, F.get(F.array(*map(F.lit, MARKERS)), (F.col("removed") - 1).cast("int")))
    return found.where(F.col("no_author") | (F.col("removed") > 0)).select("id", "no_author", marker.alias("marker"))


def _replace(spark: SparkSession, warehouse_dir: str, table: str, gone: DataFrame, on: dict[str, str], new: dict[str, Column]) -> None:
    """Set the columns ``new`` in the rows of ``table`` that match ``gone``, rewriting only runs that change."""
    stored = read_raw(spark, warehouse_dir, table)
    match = [stored[column] == gone[key] for column, key in on.items()]
    joined = stored.join(gone, match, "left")
    changes = F.lit(False)
    for column, value in new.items():
        changes = changes | ~value.eqNullSafe(F.col(column))
    runs = joined.where(changes).select(*PARTITIONS).distinct()
    purged = joined.select(*[new.get(c, F.col(c)).alias(c) for c in stored.columns]).join(runs, PARTITIONS, "left_semi")
    # All rows are read before the new files take the place of the old ones.
    laid_out = purged.select(*stored.columns).repartitionByRange(*PARTITIONS, next(iter(on)))
    lake.write_parquet(laid_out, f"{warehouse_dir}/{table}", partition_by=PARTITIONS, dynamic=True)


def purge_deleted_content(
    spark: SparkSession, post_feed: DataFrame, comment_feed: DataFrame, warehouse_dir: str
) -> DataFrame:
    """Remove from the stored raw tables what the feeds' latest fetches show as deleted.

    Names of deleted accounts become NULL, removed texts become the forum's
    marker, and the sentiment words of removed texts are emptied.  Purging again
    changes nothing.  Returns the stored comments.
    """
    gone = {"submission": deletions(post_feed, "selftext"), "comment": deletions(comment_feed, "body")}
    for kind, rows in gone.items():
        author, text = f"{kind}_author", f"{kind}_text"
        new = {
            author: F.when(~F.coalesce("no_author", F.lit(False)), F.col(author)),
            text: F.coalesce(F.concat(F.lit("['"), F.col("marker"), F.lit("']")), F.col(text)),
        }
        _replace(spark, warehouse_dir, f"raw_{kind}s", rows, {f"{kind}_id": "id"}, new)
    parts = [rows.where("marker IS NOT NULL").select(F.lit(kind).alias("kind"), "id") for kind, rows in gone.items()]
    new = {c: F.when(F.col("id").isNotNull(), F.lit(NO_WORDS)).otherwise(F.col(c)) for c in ("positive_words", "negative_words")}
    _replace(
        spark, warehouse_dir, "raw_sentiments", parts[0].unionByName(parts[1]),
        {"reddit_obj_id": "id", "reddit_obj_type": "kind"}, new,
    )
    return read_raw(spark, warehouse_dir, "raw_comments")
