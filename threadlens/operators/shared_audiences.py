"""Sets of communities that the same authors are active in."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.sources.lake import stored

MIN_COMMUNITIES = 3
MIN_SHARE = 0.01
RESULT = "communities array<string>, n_authors long, share double, lift double"


def shared_audiences(memberships: DataFrame, min_communities: int = MIN_COMMUNITIES, min_share: float = MIN_SHARE) -> DataFrame:
    """``communities, n_authors, share, lift`` of every set of communities with a common audience.

    ``memberships`` holds pairs ``author, community``.  A set counts the authors active
    in all its communities, among others perhaps.  It is reported from
    ``min_communities`` on if these are at least ``min_share`` of all authors.
    ``lift`` compares their share with the one that authors who chose each community
    by chance would give: above 1 the communities attract one another.

    Sets grow from frequent smaller ones along pattern trees, so the work follows the
    sets that are found and not all that are possible.
    """
    known = memberships.where("author IS NOT NULL AND community IS NOT NULL")
    baskets = stored(known.groupBy("author").agg(F.collect_set("community").alias("items")), "author_baskets")
    total = baskets.count()
    if total == 0:
        return memberships.sparkSession.createDataFrame([], RESULT)
    frequent = stored(FPGrowth(itemsCol="items", minSupport=min_share).fit(baskets).freqItemsets, "frequent_sets")
    single = frequent.where(F.size("items") == 1).select(F.col("items")[0].alias("community"), F.col("freq").alias("n_members"))
    sets = frequent.where(F.size("items") >= min_communities).select(F.array_sort("items").alias("communities"), "freq")
    members = sets.select("communities", "freq", F.explode("communities").alias("community")).join(single, "community")
    by_chance = F.product(F.col("n_members") / total)
    return members.groupBy("communities", "freq").agg(by_chance.alias("by_chance")).select(
        "communities",
        F.col("freq").alias("n_authors"),
        (F.col("freq") / total).alias("share"),
        (F.col("freq") / total / F.col("by_chance")).alias("lift"),
    )

