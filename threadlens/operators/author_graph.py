"""Who answers whom: influence of authors and the circles they form.

An answer is a comment by one author on a comment or post of another.  Answers are
counted per pair of authors before anything else, so the graph has one weighted edge
for each pair, however busy a thread is.

Iterative steps write their state to the session's shared scratch folder; a lost
executor never replays earlier steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.feed_state import latest_comments, latest_posts
from threadlens.sources.lake import stored

DAMPING = 0.85
STEPS_PER_WRITE = 8
LARGEST_CHANGE = 1e-4
MAX_ROUNDS = 30


def author_answers(post_feed: DataFrame, comment_feed: DataFrame) -> DataFrame:
    """``answerer, answered, n``: answers between different authors.

    A top-level comment answers the author of its post.  Answers to texts that the
    feeds don't hold, and those of or to deleted accounts, are left out.
    """
    comments = latest_comments(comment_feed, ["submission_id", "parent_comment_id", "author"]).select(
        "id", "submission_id", "parent_comment_id", F.col("author.name").alias("author")
    )
    posts = latest_posts(post_feed, ["author"]).select("id", F.col("author.name").alias("author"))
    # One row per text and answering author, so a much-answered text reaches the join reduced.
    is_top = F.col("parent_comment_id").isNull()
    target = F.coalesce("parent_comment_id", "submission_id").alias("id")
    answers = comments.where("author IS NOT NULL").groupBy(is_top.alias("is_top"), target, F.col("author").alias("answerer"))
    answers = answers.agg(F.count("*").alias("n"))
    texts = comments.select("id", "author", F.lit(False).alias("is_top")).unionByName(posts.withColumn("is_top", F.lit(True)))
    texts = texts.where("author IS NOT NULL").withColumnRenamed("author", "answered")
    pairs = answers.join(texts, ["is_top", "id"]).where("answerer <> answered")
    return pairs.groupBy("answerer", "answered").agg(F.sum("n").alias("n"))


def author_influence(answers: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``author, influence, n_answers, n_answerers`` for everyone in ``answers``.

    An author passes ``damping`` of their influence on to those they answer, in
    proportion to the answers; authors who never answer pass theirs to all alike.
    What all get alike only scales the result, so we solve ``u = 1 + damping * passed
    on u`` and scale ``u`` to a sum of 1.  Steps only ever raise ``u`` from 1 on; they
    end when STEPS_PER_WRITE of them raise none by more than LARGEST_CHANGE, and less
    than half of that is then missing.
    """
    answers = stored(answers, "author_answers")
    given = answers.groupBy(F.col("answerer").alias("author")).agg(F.sum("n").alias("given"))
    shares = answers.join(given.withColumnRenamed("author", "answerer"), "answerer")
    shares = stored(shares.select("answerer", "answered", (damping * F.col("n") / F.col("given")).alias("share")), "answer_shares")
    received = answers.groupBy(F.col("answered").alias("author")).agg(F.sum("n").alias("n_answers"), F.count("*").alias("n_answerers"))

    # Nobody answers the others, so they stay at 1.
    rank = received.select("author", F.lit(1.0).alias("rank"))
    change = 1.0
    while change > LARGEST_CHANGE:
        start = rank.select("author", F.col("rank").alias("start"))
        for _ in range(STEPS_PER_WRITE):
            before = rank.select(F.col("author").alias("answerer"), "rank")
            passed = shares.join(before, "answerer", "left").groupBy(F.col("answered").alias("author"))
            rank = passed.agg((1 + F.sum(F.col("share") * F.coalesce("rank", F.lit(1.0)))).alias("rank"))
        rank = stored(rank.join(start, "author").select("author", "rank", (F.col("rank") / F.col("start") - 1).alias("change")), "author_ranks")
        change = rank.agg(F.max("change")).first()[0] or 0.0

    authors = given.join(received, "author", "full").join(rank.select("author", "rank"), "author", "left")
    authors = authors.withColumn("rank", F.coalesce("rank", F.lit(1.0)))
    total = authors.agg(F.sum("rank")).first()[0] or 1.0
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_answers", "n_answerers")]
    return authors.select("author", (F.col("rank") / total).alias("influence"), *counts)


def _connected(links: DataFrame, authors: DataFrame) -> DataFrame:
    """``author, circle``: the smallest author that links (``a, b``, both ways) lead to."""
    named = stored(authors.select("author", F.col("author").alias("circle")), "circle_names")
    while True:
        beside = links.join(named.select(F.col("author").alias("b"), "circle"), "b").groupBy(F.col("a").alias("author"))
        least = named.join(beside.agg(F.min("circle").alias("near")), "author", "left")
        least = least.select("author", F.col("circle").alias("old"), F.least("circle", "near").alias("via"))
        # The author reached may know of a smaller one already.
        further = named.select(F.col("author").alias("via"), F.col("circle").alias("beyond"))
        named = stored(least.join(further, "via").select("author", "old", F.least("via", "beyond").alias("circle")), "circle_names")
        if named.where("circle <> old").isEmpty():
            return named.select("author", "circle")


def author_circles(answers: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``author, circle, n_authors, n_answers, n_inside``: circles of authors who answer one another.

    Everyone starts with a label of their own and takes, round by round, the label
    with which they exchange most answers.  Their own label counts as much as their
    closest partner, so two authors don't swap labels for ever; ties go to a fixed
    random order of labels.  Rounds end when no label changes, or after
    ``max_rounds``.  Authors with one label form a circle as far as answers connect them.
    """
    both = answers.select(F.col("answerer").alias("a"), F.col("answered").alias("b"), "n")
    both = both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"), "n"))
    both = stored(both.groupBy("a", "b").agg(F.sum("n").alias("n")), "exchanges")
    closest = both.groupBy(F.col("a").alias("author")).agg(F.max("n").alias("n"))
    labels = stored(closest.select("author", F.col("author").alias("label"), F.col("n").alias("closest")), "circle_labels")
    for _ in range(max_rounds):
        offered = both.join(labels.select(F.col("author").alias("b"), "label"), "b").select(F.col("a").alias("author"), "label", "n")
        offered = offered.unionByName(labels.select("author", "label", F.col("closest").alias("n")))
        offered = offered.groupBy("author", "label").agg(F.sum("n").alias("n"))
        best = offered.groupBy("author").agg(F.max(F.struct("n", F.xxhash64("label"), "label")).alias("best"))
        labels = labels.withColumnRenamed("label", "old").join(best, "author").select("author", F.col("best.label").alias("label"), "closest", "old")
        labels = stored(labels, "circle_labels")
        if labels.where("label <> old").isEmpty():
            break
        labels = labels.drop("old")
    of = labels.select("author", "label")
    inside = both.join(of.toDF("a", "of_a"), "a").join(of.toDF("b", "of_b"), "b").where("of_a = of_b")
    circles = stored(_connected(inside.select("a", "b"), labels), "circles")
    sides = both.join(circles.toDF("a", "of_a"), "a").join(circles.toDF("b", "of_b"), "b")
    counts = sides.groupBy(F.col("a").alias("author"), F.col("of_a").alias("circle")).agg(
        F.sum("n").alias("n_answers"), F.sum(F.when(F.col("of_a") == F.col("of_b"), F.col("n")).otherwise(0)).alias("n_inside")
    )
    sizes = circles.groupBy("circle").agg(F.count("*").alias("n_authors"))
    return counts.join(sizes, "circle").select("author", "circle", "n_authors", "n_answers", "n_inside")
