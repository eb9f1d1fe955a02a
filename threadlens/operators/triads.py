"""Triads: three authors of whom each pair has answered one another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.sources.lake import stored


def triads(answers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pairs ``a, b`` (a before b) that have answered in either direction, and the triads ``x, y, z`` among them.

    Each pair is kept by its author with fewer partners (ties by name), and a triad
    is found from the author who keeps two of its pairs.  So nobody keeps more than
    about the square root of twice the number of pairs, not even an author whom all
    others answer, and the candidates stay few.
    """
    pairs = answers.select(F.least("answerer", "answered").alias("a"), F.greatest("answerer", "answered").alias("b"))
    pairs = stored(pairs.distinct(), "author_pairs")
    partners = partner_counts(pairs)
    of_a = partners.select(F.col("author").alias("a"), F.col("n_partners").alias("n_a"))
    of_b = partners.select(F.col("author").alias("b"), F.col("n_partners").alias("n_b"))
    a_keeps = F.col("n_a") <= F.col("n_b")
    kept = pairs.join(of_a, "a").join(of_b, "b").select(
        F.when(a_keeps, F.col("a")).otherwise(F.col("b")).alias("x"), F.when(a_keeps, F.col("b")).otherwise(F.col("a")).alias("y")
    )
    kept = stored(kept, "kept_pairs")
    candidates = kept.join(kept.withColumnRenamed("y", "z"), "x").where("y < z")
    closing = pairs.select(F.col("a").alias("y"), F.col("b").alias("z"))
    return pairs, candidates.join(closing, ["y", "z"]).select("x", "y", "z")


def partner_counts(pairs: DataFrame) -> DataFrame:
    """``author, n_partners`` of everyone in ``pairs``."""
    return pairs.select(F.explode(F.array("a", "b")).alias("author")).groupBy("author").agg(F.count("*").alias("n_partners"))


def author_triads(answers: DataFrame) -> DataFrame:
    """``author, n_partners, n_triads, closure`` for everyone who answers or is answered.

    ``closure`` is the share of pairs of an author's partners who have answered one
    another too: near 1 in a circle of friends, near 0 around an announcer.  It is
    NULL for authors with a single partner.
    """
    pairs, found = triads(answers)
    members = found.select(F.explode(F.array("x", "y", "z")).alias("author")).groupBy("author").agg(F.count("*").alias("n_triads"))
    n = F.col("n_partners")
    return (
        partner_counts(pairs)
        .join(members, "author", "left")
        .withColumn("n_triads", F.coalesce("n_triads", F.lit(0)).cast("long"))
        .withColumn("closure", F.when(n > 1, 2 * F.col("n_triads") / (n * (n - 1))))
        .select("author", "n_partners", "n_triads", "closure")
    )
