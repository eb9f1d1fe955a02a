"""Keep one row per key: the latest fetch of a feed object, or the newest run.

Feeds land the same post or comment many times (one row per fetch, plus
verbatim repeats), and each daily run reloads every object it still sees.
Both reduce to "per key, the row that is greatest by an ordering".  We
express that as an aggregation of ``max(struct(ordering..., rest...))`` rather
than a ``row_number`` window: the aggregate is partial, so each task reduces
its rows to one per key before the shuffle (repeated fetches that share a
task collapse early) instead of shuffling every fetch, and appending the
remaining columns to the struct makes the choice deterministic when the
ordering ties.  Callers pass only the columns they need, which keeps the
struct, and therefore the Parquet scan, narrow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PICK = "__tl_pick"


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per ``keys``, the row that is greatest by ``order`` then by all other columns.

    Columns keep their names and order; the result has one row per key.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    picked = F.max(F.struct(*[F.col(c) for c in order + rest])).alias(_PICK)
    out = df.groupBy(*keys).agg(picked)
    return out.select(*[F.col(k) for k in keys], *[F.col(f"{_PICK}.{c}").alias(c) for c in order + rest]).select(
        *df.columns
    )


def latest_fetch(feed: DataFrame, tie_breaks: Sequence[str] = ("ups",)) -> DataFrame:
    """Each feed id at its latest fetch: greatest fetched_at, then the tie-breaks."""
    return latest_by(feed, ["id"], ["fetched_at", *tie_breaks])


def latest_run(raw: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each key's row from the newest run that holds it (run ids are yyyyMMdd).

    Doubled loads of a run are identical rows, so they yield one row.
    """
    return latest_by(raw, keys, ["run_id"])


RAW_KEYS = {
    "raw_submissions": ["submission_id"],
    "raw_comments": ["comment_id"],
    "raw_sentiments": ["reddit_obj_type", "reddit_obj_id"],
}


def latest_snapshot(raw: DataFrame, table: str) -> DataFrame:
    """Deduplicate a raw table to the newest run per object key."""
    return latest_run(raw, RAW_KEYS[table])
