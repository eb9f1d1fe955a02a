"""Reply trees: depth and root of every comment, thread shapes, reply edges.

A comment names its parent comment (NULL for a top-level comment).  Chains
can be arbitrarily long, so depth is resolved by pointer jumping: every
unresolved comment holds a pointer to an ancestor and the number of hops to
it; each round replaces the pointer with the ancestor's own pointer (doubling
the reach) or, when the ancestor is resolved, finishes the comment.  Chains of
length L finish in O(log L) rounds of one join each.  In every round at least
one comment of each loop-free chain finishes (the unresolved comment nearest
the top always points at a resolved one), so a round that finishes nothing
leaves only comments on or behind a loop, which get NULL depth and root.

Lineage is cut after every round with a reliable checkpoint in the session's
shared checkpoint folder, so a lost executor never replays earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.feed_state import latest_comments
from threadlens.session import ensure_checkpoint_dir


def _initial_state(nodes: DataFrame, payload: list[str]) -> DataFrame:
    top = F.col("parent_comment_id").isNull()
    return nodes.select(
        *payload,
        "id",
        F.col("parent_comment_id").alias("ptr"),
        F.when(top, F.lit(None)).otherwise(F.lit(1)).cast("long").alias("dist"),
        F.when(top, F.lit(1)).cast("long").alias("depth"),
        F.when(top, F.col("id")).alias("root"),
        top.alias("done"),
    )


def _jump(state: DataFrame, payload: list[str]) -> DataFrame:
    open_ = state.where(~F.col("done"))
    finished = state.where(F.col("done"))
    target = state.select(
        F.col("id").alias("t_id"),
        F.col("ptr").alias("t_ptr"),
        F.col("dist").alias("t_dist"),
        F.col("depth").alias("t_depth"),
        F.col("root").alias("t_root"),
        F.col("done").alias("t_done"),
    )
    j = open_.join(target, open_["ptr"] == target["t_id"], "left")
    missing = F.col("t_id").isNull()
    resolved = missing | F.col("t_done")
    stepped = j.select(
        *payload,
        "id",
        F.when(resolved, F.lit(None).cast("string")).otherwise(F.col("t_ptr")).alias("ptr"),
        F.when(resolved, F.lit(None).cast("long")).otherwise(F.col("dist") + F.col("t_dist")).alias("dist"),
        F.when(missing, F.lit(None).cast("long")).when(F.col("t_done"), F.col("t_depth") + F.col("dist")).alias(
            "depth"
        ),
        F.when(missing, F.lit(None).cast("string")).when(F.col("t_done"), F.col("t_root")).alias("root"),
        resolved.alias("done"),
    )
    return finished.unionByName(stepped)


def resolve_depths(nodes: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """(payload..., id, depth, root_comment_id) for nodes ``(id, parent_comment_id, payload...)``
    with unique ids.  Payload columns ride along unchanged, so callers need
    not join the result back to the nodes.

    Rounds end when nothing is open or a round settles no comment.
    """
    payload = list(payload or [])
    ensure_checkpoint_dir(nodes.sparkSession)
    state = _initial_state(nodes, payload).checkpoint()
    open_count = state.where(~F.col("done")).count()
    while open_count:
        state = _jump(state, payload).checkpoint()
        still_open = state.where(~F.col("done")).count()
        if still_open == open_count:
            break
        open_count = still_open
    # Whatever is still open sits on a loop or behind one.
    return state.select(
        *payload,
        "id",
        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("root")).alias("root_comment_id"),
    )


def reply_tree_depth(comment_feed: DataFrame) -> DataFrame:
    """Depth and top-level ancestor of every comment (NULL on a broken chain or loop)."""
    nodes = latest_comments(comment_feed, ["submission_id", "parent_comment_id"]).select(
        "id", "submission_id", "parent_comment_id"
    )
    depths = resolve_depths(nodes, payload=["submission_id"])
    return depths.select(F.col("id").alias("comment_id"), "submission_id", "depth", "root_comment_id")


def thread_shape(comment_feed: DataFrame) -> DataFrame:
    """Size, breadth, depth and participants of each post's comment thread."""
    nodes = latest_comments(comment_feed, ["submission_id", "parent_comment_id", "author"]).select(
        "id", "submission_id", "parent_comment_id", F.col("author.name").alias("author")
    )
    t = resolve_depths(nodes, payload=["submission_id", "author"])
    return t.groupBy("submission_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_comments"),
        F.count_if(F.col("depth") == 1).cast("long").alias("n_top_level"),
        F.max("depth").cast("int").alias("max_depth"),
        F.count_if(F.col("depth").isNull()).cast("long").alias("n_unresolved"),
        F.count_distinct("author").cast("long").alias("n_authors"),
    )


def author_reply_edges(comment_feed: DataFrame) -> DataFrame:
    """Who replies to whom: distinct replies per (replier, replied_to) author pair."""
    c = latest_comments(comment_feed, ["parent_comment_id", "author"]).select(
        "id", "parent_comment_id", F.col("author.name").alias("author")
    )
    # Replies are counted per (parent, replier) before the join, so a comment
    # with a huge number of replies reaches the join as one row per replier.
    replies = (
        c.where(F.col("parent_comment_id").isNotNull() & F.col("author").isNotNull())
        .groupBy("parent_comment_id", F.col("author").alias("replier"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    parents = c.where(F.col("author").isNotNull()).select(
        F.col("id").alias("parent_comment_id"), F.col("author").alias("replied_to")
    )
    edges = replies.join(parents, "parent_comment_id")
    return edges.groupBy("replier", "replied_to").agg(F.sum("n").cast("long").alias("n_replies"))
