"""Activity analytics over the latest state of posts and comments.

Conventions shared by every function here: posts and comments are distinct
ids at their latest fetch; a post's community is its lower-cased subreddit
and a comment's community is that of its post; days and weeks are UTC.

Scale notes: comments are joined to posts on the post id, where one
megathread may hold a large share of all comments.  Wherever the result
allows it, comments are first reduced per (post, output key), e.g. per
(post, day, author), so the hot post reaches the join as a few summary rows
rather than as its comments.  The post side has one row per post, so
adaptive execution either broadcasts it (when its measured size is small)
or splits what remains of a hot partition (skew join).  Per-group
aggregations combine map-side before their shuffle, so a hot community, day
or author never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.text import REMOVED_BODIES, is_removed_body, normalize_body, url_host
from threadlens.functions.time import epoch_to_timestamp, iso_weekday, iso_week_monday, month_start, utc_day
from threadlens.operators.feed_state import latest_by, latest_comments, latest_posts, post_communities

SESSION_GAP_SECONDS = 1800


def _created(c: str = "created_utc") -> Column:
    return epoch_to_timestamp(F.col(c))


def posts_activity(post_feed: DataFrame) -> DataFrame:
    """(kind, id, community, author, created_utc) of every post."""
    return latest_posts(post_feed, ["author", "created_utc"]).select(
        F.lit("post").alias("kind"),
        "id",
        "community",
        F.col("author.name").alias("author"),
        "created_utc",
    )


def comments_per_post_key(
    post_feed: DataFrame,
    comment_feed: DataFrame,
    columns: list[str],
    keys: list[Column],
    aggs: list[Column],
    keep_unknown_posts: bool = False,
) -> DataFrame:
    """Latest comments reduced per (post, ``keys``) with ``aggs``, then given
    their post's community (NULL for unknown posts if ``keep_unknown_posts``).

    ``columns`` names the comment feed columns the keys and aggregates read.
    Reducing before the join is what keeps a megathread from reaching the
    join as millions of rows.
    """
    comments = latest_comments(comment_feed, ["submission_id", *columns])
    reduced = comments.groupBy("submission_id", *keys).agg(*aggs)
    how = "left" if keep_unknown_posts else "inner"
    return reduced.join(post_communities(post_feed), "submission_id", how)


def daily_counts(post_feed: DataFrame, comment_feed: DataFrame) -> DataFrame:
    """Posts, comments and distinct active authors per (community, day)."""
    posts = posts_activity(post_feed).select(
        "community", utc_day(_created()).alias("day"), "author", F.lit(1).alias("n_posts"), F.lit(0).alias("n_comments")
    )
    comments = comments_per_post_key(
        post_feed,
        comment_feed,
        ["author", "created_utc"],
        [utc_day(_created()).alias("day"), F.col("author.name").alias("author")],
        [F.count(F.lit(1)).alias("n_comments")],
    ).select("community", "day", "author", F.lit(0).alias("n_posts"), "n_comments")
    return posts.unionByName(comments).groupBy("community", "day").agg(
        F.sum("n_posts").cast("long").alias("n_posts"),
        F.sum("n_comments").cast("long").alias("n_comments"),
        F.count_distinct("author").cast("long").alias("n_active_authors"),
    )


def rolling_7d_activity(post_feed: DataFrame, comment_feed: DataFrame) -> DataFrame:
    """Trailing seven-day post and comment counts per community for every day.

    The day grid (every community with a post, every day between the
    earliest and latest creation day in either feed) is generated with
    ``sequence`` per community, not by joining two sets crosswise; it has
    one row per community and day, so the window over it stays small.
    """
    counts = daily_counts(post_feed, comment_feed)
    days = post_feed.select(utc_day(_created()).alias("d")).unionByName(
        comment_feed.select(utc_day(_created()).alias("d"))
    )
    first_day = days.agg(F.min("d")).scalar()
    last_day = days.agg(F.max("d")).scalar()
    grid = (
        latest_posts(post_feed, [])
        .select("community")
        .distinct()
        .select("community", F.explode(F.sequence(first_day, last_day, F.expr("INTERVAL 1 DAY"))).alias("day"))
    )
    dense = grid.join(counts, ["community", "day"], "left").select(
        "community",
        "day",
        F.coalesce(F.col("n_posts"), F.lit(0)).alias("n_posts"),
        F.coalesce(F.col("n_comments"), F.lit(0)).alias("n_comments"),
    )
    w = Window.partitionBy("community").orderBy("day").rowsBetween(-6, 0)
    return dense.select(
        "community",
        "day",
        F.sum("n_posts").over(w).cast("long").alias("posts_7d"),
        F.sum("n_comments").over(w).cast("long").alias("comments_7d"),
    )


def hourly_activity_pattern(post_feed: DataFrame, comment_feed: DataFrame) -> DataFrame:
    """Comment counts per community, ISO weekday and UTC hour."""
    ts = _created()
    per_post = comments_per_post_key(
        post_feed,
        comment_feed,
        ["created_utc"],
        [iso_weekday(ts).alias("weekday"), F.hour(ts).cast("int").alias("hour")],
        [F.count(F.lit(1)).alias("n")],
    )
    return per_post.groupBy("community", "weekday", "hour").agg(F.sum("n").cast("long").alias("n_comments"))


def author_activity(post_feed: DataFrame, comment_feed: DataFrame) -> DataFrame:
    """Per author: posts, comments, communities touched, first and last activity."""
    posts = posts_activity(post_feed).select(
        "author", "community", F.lit(1).alias("n_posts"), F.lit(0).alias("n_comments"),
        F.col("created_utc").alias("first_utc"), F.col("created_utc").alias("last_utc"),
    )
    comments = comments_per_post_key(
        post_feed,
        comment_feed,
        ["author", "created_utc"],
        [F.col("author.name").alias("author")],
        [F.count(F.lit(1)).alias("n_comments"), F.min("created_utc").alias("first_utc"), F.max("created_utc").alias("last_utc")],
        keep_unknown_posts=True,
    ).select("author", "community", F.lit(0).alias("n_posts"), "n_comments", "first_utc", "last_utc")
    rows = posts.unionByName(comments).where(F.col("author").isNotNull())
    return rows.groupBy("author").agg(
        F.sum("n_posts").cast("long").alias("n_posts"),
        F.sum("n_comments").cast("long").alias("n_comments"),
        F.count_distinct("community").cast("long").alias("n_communities"),
        epoch_to_timestamp(F.min("first_utc")).alias("first_seen"),
        epoch_to_timestamp(F.max("last_utc")).alias("last_seen"),
    )


def _comment_post_pairs(post_feed: DataFrame, comment_feed: DataFrame) -> DataFrame:
    """Latest comments counted per (post, creation second), joined to their
    post's latest fetch (unknown posts dropped).

    Counting per creation second first bounds what a megathread sends to the
    join by the seconds in the data rather than by its comments.
    """
    posts = latest_posts(post_feed, ["created_utc"]).select(
        F.col("id").alias("submission_id"), "community", F.col("created_utc").alias("post_created_utc")
    )
    comments = (
        latest_comments(comment_feed, ["submission_id", "created_utc"])
        .groupBy("submission_id", F.col("created_utc").alias("comment_created_utc"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return comments.join(posts, "submission_id")


def first_response_time(post_feed: DataFrame, comment_feed: DataFrame) -> DataFrame:
    """Seconds from each post to its first comment, and its comment count."""
    posts = latest_posts(post_feed, ["created_utc"]).select(F.col("id").alias("submission_id"), "community", "created_utc")
    per_post = (
        latest_comments(comment_feed, ["submission_id", "created_utc"])
        .groupBy("submission_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("created_utc").alias("first_comment_utc"))
    )
    joined = posts.join(per_post, "submission_id", "left")
    return joined.select(
        "submission_id",
        "community",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_comments"),
        F.floor(F.col("first_comment_utc") - F.col("created_utc")).cast("long").alias("first_response_seconds"),
    )


AGE_BUCKETS = [(0, "before_post"), (3600, "<1h"), (21600, "1-6h"), (86400, "6-24h"), (604800, "1-7d")]


def comment_age_profile(post_feed: DataFrame, comment_feed: DataFrame) -> DataFrame:
    """How soon after its post each comment arrives, bucketed, per community."""
    pairs = _comment_post_pairs(post_feed, comment_feed)
    delay = F.col("comment_created_utc") - F.col("post_created_utc")
    bucket = F.when(delay < AGE_BUCKETS[0][0], F.lit(AGE_BUCKETS[0][1]))
    for bound, name in AGE_BUCKETS[1:]:
        bucket = bucket.when(delay < bound, F.lit(name))
    bucket = bucket.otherwise(F.lit(">7d"))
    counts = pairs.groupBy("community", bucket.alias("bucket")).agg(F.sum("n").cast("long").alias("n_comments"))
    w = Window.partitionBy("community")
    return counts.select(
        "community", "bucket", "n_comments", (F.col("n_comments") / F.sum("n_comments").over(w)).alias("share")
    )


def late_comments(post_feed: DataFrame, comment_feed: DataFrame, days: int = 7) -> DataFrame:
    """Posts with comments made more than ``days`` after the post."""
    pairs = _comment_post_pairs(post_feed, comment_feed)
    delay = F.col("comment_created_utc") - F.col("post_created_utc")
    per_post = pairs.groupBy("submission_id").agg(
        F.sum("n").cast("long").alias("n_comments"),
        F.sum(F.when(delay > F.lit(days * 86400), F.col("n")).otherwise(F.lit(0))).cast("long").alias("n_late"),
        (F.max(delay) / F.lit(86400.0)).alias("max_delay_days"),
    )
    return per_post.where(F.col("n_late") > 0)


def deleted_content_share(post_feed: DataFrame, comment_feed: DataFrame) -> DataFrame:
    """Deleted authors and removed bodies among comments per community and day."""
    deleted_author = F.col("author").isNull()
    removed = F.coalesce(is_removed_body(F.col("body")), F.lit(False))
    per_post = comments_per_post_key(
        post_feed,
        comment_feed,
        ["author", "body", "created_utc"],
        [utc_day(_created()).alias("day")],
        [
            F.count(F.lit(1)).alias("n"),
            F.count_if(deleted_author).alias("n_deleted"),
            F.count_if(removed).alias("n_removed"),
            F.count_if(deleted_author | removed).alias("n_either_post"),
        ],
        keep_unknown_posts=True,
    )
    agg = per_post.groupBy("community", "day").agg(
        F.sum("n").cast("long").alias("n_comments"),
        F.sum("n_deleted").cast("long").alias("n_deleted_author"),
        F.sum("n_removed").cast("long").alias("n_removed_body"),
        F.sum("n_either_post").alias("n_either"),
    )
    return agg.select(
        "community",
        "day",
        "n_comments",
        "n_deleted_author",
        "n_removed_body",
        (F.col("n_either") / F.col("n_comments")).alias("deleted_share"),
    )


def link_domain_share(post_feed: DataFrame) -> DataFrame:
    """Outside hosts linked by each community's link posts, with their share."""
    posts = latest_posts(post_feed, ["url"])
    own_page = F.coalesce(F.col("url").contains(F.concat(F.lit("/comments/"), F.col("id"))), F.lit(False))
    links = posts.where(~own_page).select("community", url_host(F.col("url")).alias("host"))
    counts = links.groupBy("community", "host").agg(F.count(F.lit(1)).cast("long").alias("n_posts"))
    w = Window.partitionBy("community")
    return counts.select("community", "host", "n_posts", (F.col("n_posts") / F.sum("n_posts").over(w)).alias("share"))


def top_posts_per_community_day(post_feed: DataFrame, k: int = 3) -> DataFrame:
    """Each community's ``k`` most upvoted posts of each day (ties: smaller id)."""
    posts = latest_posts(post_feed, ["created_utc"]).withColumn("day", utc_day(_created()))
    w = Window.partitionBy("community", "day").orderBy(F.col("ups").desc(), F.col("id").asc())
    ranked = posts.select("community", "day", F.row_number().over(w).alias("rank"), F.col("id").alias("submission_id"), "ups")
    return ranked.where(F.col("rank") <= k).select(
        "community", "day", F.col("rank").cast("int"), "submission_id", "ups"
    )


def weekly_top_posters(post_feed: DataFrame, k: int = 5) -> DataFrame:
    """Most active posting authors per ISO week (ties: author in binary order)."""
    posts = posts_activity(post_feed).where(F.col("author").isNotNull())
    counts = posts.groupBy(iso_week_monday(_created()).alias("week"), "author").agg(
        F.count(F.lit(1)).cast("long").alias("n_posts")
    )
    w = Window.partitionBy("week").orderBy(F.col("n_posts").desc(), F.col("author").asc())
    ranked = counts.select("week", F.row_number().over(w).alias("rank"), "author", "n_posts")
    return ranked.where(F.col("rank") <= k).select("week", F.col("rank").cast("int"), "author", "n_posts")


def author_communities(post_feed: DataFrame, comment_feed: DataFrame) -> DataFrame:
    """Distinct pairs of an author and a community they post or comment in."""
    posts = posts_activity(post_feed).select("author", "community")
    comments = comments_per_post_key(
        post_feed, comment_feed, ["author"], [F.col("author.name").alias("author")], [F.count(F.lit(1)).alias("n")]
    ).select("author", "community")
    return posts.unionByName(comments).where(F.col("author").isNotNull()).distinct()


def community_author_overlap(post_feed: DataFrame, comment_feed: DataFrame) -> DataFrame:
    """Authors shared by each pair of communities, and their Jaccard index.

    Pairs are formed inside each author's sorted list of communities, so an
    author contributes at most C(n, 2) pairs for the n communities they are
    active in; no join pairs up rows.
    """
    ac = author_communities(post_feed, comment_feed)
    sizes = ac.groupBy("community").agg(F.count(F.lit(1)).alias("n_authors"))
    lists = ac.groupBy("author").agg(F.array_sort(F.collect_list("community")).alias("cs"))
    # Two explodes, so that pairs stream out row by row and no row holds them all.
    firsts = lists.select("cs", F.posexplode("cs").alias("i", "community_a"))
    rest = F.slice("cs", F.col("i") + 2, F.size("cs"))
    pairs = firsts.select("community_a", F.explode(rest).alias("community_b"))
    shared = pairs.groupBy("community_a", "community_b").agg(F.count(F.lit(1)).cast("long").alias("shared_authors"))
    sa = sizes.select(F.col("community").alias("community_a"), F.col("n_authors").alias("na"))
    sb = sizes.select(F.col("community").alias("community_b"), F.col("n_authors").alias("nb"))
    # The per-community sizes are an aggregate with one row per community;
    # adaptive execution broadcasts them once their measured size is known.
    out = shared.join(sa, "community_a").join(sb, "community_b")
    return out.select(
        "community_a",
        "community_b",
        "shared_authors",
        (F.col("shared_authors") / (F.col("na") + F.col("nb") - F.col("shared_authors"))).alias("jaccard"),
    )


def author_cohort_retention(post_feed: DataFrame, comment_feed: DataFrame) -> DataFrame:
    """Monthly cohorts of new authors and their activity in later months."""
    posts = latest_posts(post_feed, ["author", "created_utc"]).select(F.col("author.name").alias("author"), "created_utc")
    comments = latest_comments(comment_feed, ["author", "created_utc"]).select(
        F.col("author.name").alias("author"), "created_utc"
    )
    active = (
        posts.unionByName(comments)
        .where(F.col("author").isNotNull())
        .select("author", month_start(_created()).alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("author").agg(F.min("month").alias("cohort_month"))
    last_month = active.agg(F.max("month")).scalar()
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("long").alias("cohort_size"))
    grid = sizes.select(
        "cohort_month",
        "cohort_size",
        F.explode(
            F.sequence(F.lit(0), F.months_between(last_month, F.col("cohort_month")).cast("int"))
        ).alias("months_after"),
    )
    activity = (
        active.join(cohorts, "author")
        .select(
            "cohort_month", F.months_between(F.col("month"), F.col("cohort_month")).cast("int").alias("months_after")
        )
        .groupBy("cohort_month", "months_after")
        .agg(F.count(F.lit(1)).cast("long").alias("active_authors"))
    )
    out = grid.join(activity, ["cohort_month", "months_after"], "left")
    n = F.coalesce(F.col("active_authors"), F.lit(0)).cast("long")
    return out.select(
        "cohort_month",
        F.col("months_after").cast("int"),
        "cohort_size",
        n.alias("active_authors"),
        (n / F.col("cohort_size")).alias("retention"),
    )


def author_sessions(comment_feed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Split each author's comments into sessions separated by more than ``gap_seconds``.

    A prolific author (a bot, say) can hold a large share of all comments, so
    no step orders a whole author in one task.  Comments are bucketed by
    (author, UTC hour) and ordered only inside their bucket; a session start
    found there is *internal* when the gap to the previous comment of the
    same bucket is too long.  Whether a bucket's first comment starts a
    session, and which session is open when a bucket begins, come from a
    window over the per-bucket summary, which has one row per active
    author-hour, and are joined back once.
    """
    c = latest_comments(comment_feed, ["author", "created_utc"]).where(F.col("author.name").isNotNull()).select(
        F.col("author.name").alias("author"),
        F.col("created_utc").alias("t"),
        F.floor(F.col("created_utc") / F.lit(3600.0)).cast("long").alias("bucket"),
    )
    in_bucket = Window.partitionBy("author", "bucket").orderBy("t")
    gap = F.col("t") - F.lag("t").over(in_bucket)
    internal = F.when(gap > F.lit(gap_seconds), F.col("t"))
    c = c.select(
        "author",
        "bucket",
        "t",
        F.max(internal).over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("open_start"),
    )

    summary = c.groupBy("author", "bucket").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.max("open_start").alias("last_internal")
    )
    by_author = Window.partitionBy("author").orderBy("bucket")
    prev_last = F.lag("last_t").over(by_author)
    summary = summary.select(
        "author",
        "bucket",
        "first_t",
        "last_internal",
        (prev_last.isNull() | ((F.col("first_t") - prev_last) > F.lit(gap_seconds))).alias("first_starts"),
    )
    last_start = F.coalesce(F.col("last_internal"), F.when(F.col("first_starts"), F.col("first_t")))
    summary = summary.select(
        "author",
        "bucket",
        F.when(F.col("first_starts"), F.col("first_t"))
        .otherwise(F.last(last_start, ignorenulls=True).over(by_author.rowsBetween(Window.unboundedPreceding, -1)))
        .alias("entry_start"),
    )

    joined = c.join(summary, ["author", "bucket"])
    session_t = F.coalesce(F.col("open_start"), F.col("entry_start"))
    sessions = joined.groupBy("author", session_t.alias("session_t")).agg(
        F.max("t").alias("end_t"), F.count(F.lit(1)).cast("long").alias("n_comments")
    )
    return sessions.select(
        "author",
        epoch_to_timestamp(F.col("session_t")).alias("session_start"),
        epoch_to_timestamp(F.col("end_t")).alias("session_end"),
        "n_comments",
    )


def repeated_comment_bodies(comment_feed: DataFrame, min_comments: int = 3, min_authors: int = 2) -> DataFrame:
    """Comment texts posted again and again by several accounts."""
    c = latest_by(comment_feed.select("id", "fetched_at", "ups", "body", "author"), ["id"], ["fetched_at", "ups", "body"])
    norm = normalize_body(F.col("body"))
    rows = c.select(norm.alias("normalized_body"), F.col("author.name").alias("author")).where(
        F.col("normalized_body").isNotNull() & ~F.col("normalized_body").isin("", *REMOVED_BODIES)
    )
    groups = rows.groupBy("normalized_body").agg(
        F.count(F.lit(1)).cast("long").alias("n_comments"), F.count_distinct("author").cast("long").alias("n_authors")
    )
    return groups.where((F.col("n_comments") >= min_comments) & (F.col("n_authors") >= min_authors))
