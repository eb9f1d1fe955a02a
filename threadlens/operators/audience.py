"""Daily audience summaries that can be merged for any range of days.

A summary holds a HyperLogLog sketch of the day's authors, which has a fixed
size whatever the day's activity.  Merged sketches count an author once, however many
days they were active, so a range of days never needs the feed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.time import epoch_to_timestamp, utc_day
from threadlens.operators.activity import comments_per_post_key

# 2 ** 14 registers: a standard error of 0.8%.
SKETCH_BITS = 14


def daily_audience(post_feed: DataFrame, comment_feed: DataFrame) -> DataFrame:
    """``community, day, n_comments, authors`` (a sketch) for every day with comments."""
    per_post = comments_per_post_key(
        post_feed,
        comment_feed,
        ["author", "created_utc"],
        [utc_day(epoch_to_timestamp(F.col("created_utc"))).alias("day"), F.col("author.name").alias("author")],
        [F.count(F.lit(1)).alias("n")],
    )
    return per_post.groupBy("community", "day").agg(
        F.sum("n").alias("n_comments"), F.hll_sketch_agg("author", SKETCH_BITS).alias("authors")
    )


def audience_of_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Comments and estimated distinct authors of each range.

    ``ranges`` has ``community, last_day, days``: the given number of days up to and
    including the last.  Days without comments add nothing; a range without any has zeros.
    """
    days = ranges.select("*", F.explode(F.sequence(F.date_sub("last_day", F.col("days") - 1), "last_day")).alias("day"))
    found = days.join(summaries, ["community", "day"], "left").groupBy("community", "last_day", "days")
    authors = F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("authors")), F.lit(0)).alias("approx_authors")
    return found.agg(F.coalesce(F.sum("n_comments"), F.lit(0)).alias("n_comments"), authors)


def trailing_ranges(summaries: DataFrame, lengths: tuple[int, ...]) -> DataFrame:
    """For every length, a range that ends on each day from a community's first to its last."""
    spans = summaries.groupBy("community").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = spans.select("community", F.explode(F.sequence("first", "last")).alias("last_day"))
    return days.select("*", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("days"))
