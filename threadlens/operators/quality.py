"""Data tests and audits over staging views, raw run tables and feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.keys import row_digest
from threadlens.operators.joins import bounded_broadcast


def _key_nulls(df: DataFrame, model: str, key: str) -> DataFrame:
    return df.agg(F.count_if(F.col(key).isNull()).cast("long").alias("failures")).select(
        F.lit(model).alias("model"), F.lit(key).alias("column_name"), "failures"
    )


def key_null_failures(stg_subs: DataFrame, stg_comms: DataFrame, stg_sents: DataFrame) -> DataFrame:
    """One row per staging key with the number of NULL keys (0 for an empty view)."""
    return (
        _key_nulls(stg_subs, "stg_submissions", "post_id")
        .unionByName(_key_nulls(stg_comms, "stg_comments", "reply_id"))
        .unionByName(_key_nulls(stg_sents, "stg_sentiments", "sentiment_id"))
    )


def _key_profile(df: DataFrame, model: str, key: str) -> DataFrame:
    # Collapse identical rows first (by a digest of the other columns, so no
    # text is shuffled); a key then conflicts when more than one distinct row
    # carries it.  Every step is an aggregation that combines map-side.
    others = [F.col(c) for c in df.columns if c != key]
    per_row = df.groupBy(key, row_digest(*others).alias("d")).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_row.groupBy(key).agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("variants"))
    has_key = F.col(key).isNotNull()
    return per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.count_if(has_key).cast("long").alias("n_keys"),
        F.count_if(has_key & (F.col("rows") > 1)).cast("long").alias("repeated_keys"),
        F.count_if(has_key & (F.col("variants") > 1)).cast("long").alias("conflicting_keys"),
    ).select(F.lit(model).alias("model"), F.lit(key).alias("column_name"), "*")


def key_uniqueness(stg_subs: DataFrame, stg_comms: DataFrame, stg_sents: DataFrame) -> DataFrame:
    return (
        _key_profile(stg_subs, "stg_submissions", "post_id")
        .unionByName(_key_profile(stg_comms, "stg_comments", "reply_id"))
        .unionByName(_key_profile(stg_sents, "stg_sentiments", "sentiment_id"))
    )


# Feed validation -----------------------------------------------------------

BLANK = r"^[\t\n\x0B\f\r ]*$"


def _created_after_fetch() -> Column:
    return F.col("created_utc") > F.unix_micros(F.col("fetched_at")) / F.lit(1_000_000.0)


def comment_feed_rules(comment_feed: DataFrame, post_feed: DataFrame) -> DataFrame:
    """Every comment feed row with one boolean column per feed rule it breaks.

    Rule columns: missing_post, created_after_fetch, self_parent,
    missing_parent, parent_other_post, null_body.
    """
    # Unknown posts are found on distinct post ids first; that set is usually
    # small, so it is broadcast (after a bounded count) and the comment rows
    # never shuffle by post id, the key a megathread skews.
    named = comment_feed.select(F.col("submission_id").alias("unknown_post")).distinct()
    unknown = named.join(post_feed.select(F.col("id").alias("unknown_post")), "unknown_post", "left_anti")
    parents = comment_feed.groupBy(F.col("id").alias("parent_id")).agg(
        F.min("submission_id").alias("parent_min_post"), F.max("submission_id").alias("parent_max_post")
    )
    rows = comment_feed.join(
        bounded_broadcast(unknown), comment_feed["submission_id"].eqNullSafe(F.col("unknown_post")), "left"
    )
    # Top-level comments have no parent.  A key made from their own id, which no
    # comment has, spreads them over all tasks instead of sending them to one.
    parent_key = F.coalesce(comment_feed["parent_comment_id"], F.concat(F.lit("\u0000"), comment_feed["id"]))
    rows = rows.join(parents, parent_key == parents["parent_id"], "left")
    has_parent = F.col("parent_comment_id").isNotNull()
    parent_found = F.col("parent_id").isNotNull()
    return rows.select(
        *comment_feed.columns,
        (F.col("unknown_post").isNotNull() | F.col("submission_id").isNull()).alias("missing_post"),
        F.coalesce(_created_after_fetch(), F.lit(False)).alias("created_after_fetch"),
        F.coalesce(F.col("parent_comment_id") == F.col("id"), F.lit(False)).alias("self_parent"),
        (has_parent & ~parent_found).alias("missing_parent"),
        (
            parent_found
            & (
                ~F.col("parent_min_post").eqNullSafe(F.col("submission_id"))
                | ~F.col("parent_max_post").eqNullSafe(F.col("submission_id"))
            )
        ).alias("parent_other_post"),
        F.col("body").isNull().alias("null_body"),
    )


COMMENT_RULES = ["missing_post", "created_after_fetch", "self_parent", "missing_parent", "parent_other_post", "null_body"]
POST_RULES = ["created_after_fetch", "blank_title", "negative_votes", "bad_url", "id_conflict"]


def by_outcome(flagged: DataFrame, rules: list[str], columns: list[str]) -> DataFrame:
    """``columns`` with ``rule`` and ``outcome``: a row that breaks no rule once, as
    ``clean``; any other once for each rule it breaks, as ``quarantine``."""
    broken = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in rules]))
    outcome = F.when(F.col("rule").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    return flagged.select(*columns, F.explode_outer(broken).alias("rule")).withColumn("outcome", outcome)


def post_feed_rules(post_feed: DataFrame) -> DataFrame:
    """Every post feed row with one boolean column per feed rule it breaks.

    ``id_conflict`` looks at all fetches of the id through a window on id;
    a post is fetched a bounded number of times (once per run at most), so
    no window partition grows with the data.
    """
    by_id = Window.partitionBy("id")
    created_differs = F.min("created_utc").over(by_id) != F.max("created_utc").over(by_id)
    author_differs = (F.min("author").over(by_id) != F.max("author").over(by_id)) | (
        (F.count("author").over(by_id) > 0) & (F.count("author").over(by_id) < F.count(F.lit(1)).over(by_id))
    )
    url_ok = F.col("url").startswith("http://") | F.col("url").startswith("https://")
    return post_feed.select(
        *post_feed.columns,
        F.coalesce(_created_after_fetch(), F.lit(False)).alias("created_after_fetch"),
        (F.col("title").isNull() | F.col("title").rlike(BLANK)).alias("blank_title"),
        F.coalesce((F.col("ups") < 0) | (F.col("downs") < 0), F.lit(False)).alias("negative_votes"),
        (~F.coalesce(url_ok, F.lit(False))).alias("bad_url"),
        F.coalesce(created_differs | author_differs, F.lit(False)).alias("id_conflict"),
    )


# Run-load audits -----------------------------------------------------------

RAW_TABLE_KEYS = {
    "raw_submissions": ["submission_id"],
    "raw_comments": ["comment_id"],
    "raw_sentiments": ["reddit_obj_type", "reddit_obj_id"],
}


def doubled_run_loads(raw: dict[str, DataFrame]) -> DataFrame:
    """(table, community, run) loads whose rows outnumber their distinct keys."""
    parts = []
    for name, keys in RAW_TABLE_KEYS.items():
        df = raw[name]
        per_key = df.groupBy("community", "run_id", *keys).agg(F.count(F.lit(1)).alias("n"))
        agg = per_key.groupBy("community", "run_id").agg(
            F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_keys")
        )
        parts.append(
            agg.select(
                F.lit(name).alias("table_name"),
                "community",
                "run_id",
                "n_rows",
                "n_keys",
                (F.col("n_rows") - F.col("n_keys")).alias("extra_rows"),
            )
        )
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.where(F.col("extra_rows") > 0)


def run_load_audit(raw_submissions: DataFrame, raw_comments: DataFrame, raw_sentiments: DataFrame) -> DataFrame:
    """Per loaded (community, run): objects, sentiment rows, unscored and orphan objects.

    All three tables are tagged and unioned, then aggregated per object and
    per run: no join, two map-side combined aggregations.
    """
    objects = raw_submissions.select(
        "community", "run_id", F.lit("submission").alias("t"), F.col("submission_id").alias("oid"),
        F.lit(True).alias("obj"), F.lit(False).alias("sent"),
    ).unionByName(
        raw_comments.select(
            "community", "run_id", F.lit("comment").alias("t"), F.col("comment_id").alias("oid"),
            F.lit(True).alias("obj"), F.lit(False).alias("sent"),
        )
    )
    sents = raw_sentiments.select(
        "community", "run_id", F.col("reddit_obj_type").alias("t"), F.col("reddit_obj_id").alias("oid"),
        F.lit(False).alias("obj"), F.lit(True).alias("sent"),
    )
    per_object = objects.unionByName(sents).groupBy("community", "run_id", "t", "oid").agg(
        F.max("obj").alias("obj"), F.max("sent").alias("sent")
    )
    post = F.col("t") == "submission"
    comment = F.col("t") == "comment"
    return per_object.groupBy("community", "run_id").agg(
        F.count_if(post & F.col("obj")).cast("long").alias("n_posts"),
        F.count_if(comment & F.col("obj")).cast("long").alias("n_comments"),
        F.count_if(F.col("sent")).cast("long").alias("n_sentiments"),
        F.count_if(post & F.col("obj") & ~F.col("sent")).cast("long").alias("unscored_posts"),
        F.count_if(comment & F.col("obj") & ~F.col("sent")).cast("long").alias("unscored_comments"),
        F.count_if(F.col("sent") & ~F.col("obj")).cast("long").alias("orphan_sentiments"),
    )


def feed_raw_reconciliation(raw_submissions: DataFrame, post_feed: DataFrame) -> DataFrame:
    """Each stored (community, run, post) against the feed fetches landed by the run's end.

    An as-of lookup without a range join: feed fetches are first reduced to
    one row per (post, landing day) (the run's cut-off, midnight after its
    run day, falls on a day boundary), then unioned with the stored rows and
    carried forward by a running window per post over those day rows, whose
    number is bounded by the days in the data, not by the rows.
    """
    stored = raw_submissions.groupBy("community", "run_id", "submission_id").agg(
        F.max("submission_upvotes").alias("raw_upvotes")
    )
    fetch_days = post_feed.groupBy(
        F.col("id").alias("submission_id"), F.to_date(F.col("fetched_at")).alias("day")
    ).agg(F.count(F.lit(1)).alias("n"), F.max("ups").alias("max_ups"))
    events = fetch_days.select(
        "submission_id", "day", F.lit(0).alias("kind"), "n", "max_ups",
        F.lit(None).cast("string").alias("community"), F.lit(None).cast("string").alias("run_id"),
        F.lit(None).cast("long").alias("raw_upvotes"),
    ).unionByName(
        stored.select(
            "submission_id", F.to_date(F.col("run_id"), "yyyyMMdd").alias("day"), F.lit(1).alias("kind"),
            F.lit(None).cast("long").alias("n"), F.lit(None).cast("long").alias("max_ups"),
            "community", "run_id", "raw_upvotes",
        )
    )
    upto = Window.partitionBy("submission_id").orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("submission_id")
    carried = events.select(
        "*",
        F.coalesce(F.sum("n").over(upto), F.lit(0)).cast("long").alias("feed_rows"),
        F.max("max_ups").over(upto).alias("feed_max_ups"),
        F.coalesce(F.sum("n").over(whole), F.lit(0)).alias("all_rows"),
    ).where(F.col("kind") == 1)
    status = (
        F.when(F.col("all_rows") == 0, F.lit("missing_in_feed"))
        .when(F.col("feed_rows") == 0, F.lit("not_yet_fetched"))
        .otherwise(F.lit("ok"))
    )
    return carried.select(
        "community", "run_id", "submission_id", status.alias("status"), "feed_rows", "raw_upvotes", "feed_max_ups"
    )
