"""The one-job warehouse build, the post history and the purge of deleted content."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, check, rows_of_spark
from threadlens.oracle import reference_sql
from threadlens.operators.staging import stg_comments, stg_sentiments, stg_submissions
from threadlens.plans import history, purge, runs, warehouse
from threadlens.sources import lake, schemas, tables


def test_null_key_skips_the_facts_that_read_the_view(spark, small_dir, tmp_out):
    warehouse.warehouse_build(spark, small_dir, output_dir=tmp_out)
    before = spark.read.parquet(f"{tmp_out}/fact_comment").count()
    comments = stg_comments(tables.raw_comments(spark, small_dir))
    staged = {
        "stg_submissions": stg_submissions(tables.raw_submissions(spark, small_dir)),
        "stg_comments": comments.withColumn("reply_id", F.lit(None).cast("string")),
        "stg_sentiments": stg_sentiments(tables.raw_sentiments(spark, small_dir)),
    }
    report = warehouse.warehouse_build(spark, small_dir, output_dir=tmp_out, staged=staged)
    found = {r["model"]: (r["n_rows"], r["failures"], r["status"]) for r in report.collect()}
    bad = comments.count()
    assert found["fact_comment"] == found["fact_engagement"] == (None, bad, "skipped")
    assert found["fact_submission"][1:] == (0, "built") and found["stg_comments"] == (bad, bad, "built")
    assert spark.read.parquet(f"{tmp_out}/fact_comment").count() == before


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_history_matches_reference_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    check(warehouse.post_history(spark, tables_dir), tables_dir, reference_sql("post_history"))


def _post(run_id, post, title, upvotes=1):
    return ("c", run_id, post, None, title, "['']", upvotes, 0, dt.datetime(2026, 1, 1), "u")


def test_history_of_runs_added_one_by_one(spark, tmp_out):
    # Made-up posts: one returns to an earlier title, one misses a run, one is loaded twice.
    rows = [
        _post("20260101", "a", "x"), _post("20260102", "a", "X"), _post("20260103", "a", "x"), _post("20260104", "a", "x"),
        _post("20260101", "b", "y"), _post("20260103", "b", "y"), _post("20260104", "b", "y", 2),
        _post("20260102", "d", "z"), _post("20260102", "d", "z"),
    ]
    raw = spark.createDataFrame(rows, schemas.RAW_SUBMISSIONS)
    history.create(spark, tmp_out)
    for day in (1, 2, 2, 3, 4, 4):
        history.add_runs(spark, tmp_out, raw.where(F.col("run_id") == f"2026010{day}"))
    found = history.versions(spark, tmp_out).select("submission_id", "version", "valid_from", "valid_to", "submission_title")
    assert sorted(map(tuple, found.collect())) == [
        ("a", 1, "20260101", "20260102", "x"), ("a", 2, "20260102", "20260103", "X"), ("a", 3, "20260103", None, "x"),
        ("b", 1, "20260101", "20260104", "y"), ("b", 2, "20260104", None, "y"), ("d", 1, "20260102", None, "z"),
    ]


def test_history_keeps_other_communities(spark, tmp_out):
    # Made-up posts of two communities, whose runs of the same days are added one after the other.
    rows = [_post(f"2026010{day}", post, f"{post}{day // 2}") for day in (1, 2, 3) for post in "ab"]
    rows = [("d" if r[2] == "b" else r[0], *r[1:]) for r in rows]
    raw = spark.createDataFrame(rows, schemas.RAW_SUBMISSIONS)
    for path, parts in ((f"{tmp_out}/apart", ("c", "d", "c")), (f"{tmp_out}/together", ("c,d",))):
        history.create(spark, path)
        for communities in parts:
            for day in (1, 2, 3):
                run = raw.where(F.col("community").isin(communities.split(",")) & (F.col("run_id") == f"2026010{day}"))
                history.add_runs(spark, path, run)
    apart, together = (rows_of_spark(history.versions(spark, f"{tmp_out}/{p}")) for p in ("apart", "together"))
    assert len(together) == 4
    assert_same_rows(apart, together)


def test_purge_follows_the_latest_fetch_and_is_repeatable(spark, tmp_out):
    # Made-up comments: removed text, deleted account, a deletion undone, one the feed doesn't hold.
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    feed = [
        ("removed", "p", None, ("ann",), "text", 1, 0, 0.0, t1), ("removed", "p", None, ("ann",), "[removed]", 1, 0, 0.0, t2),
        ("removed", "p", None, ("ann",), "[deleted]", 1, 0, 0.0, t2),
        ("account", "p", None, None, "text", 1, 0, 0.0, t1),
        ("undone", "p", None, None, "[deleted]", 1, 0, 0.0, t1), ("undone", "p", None, ("ann",), "text", 1, 0, 0.0, t2),
    ]
    comments = [("c", "20260103", "p", i, "ann", "['text']", 1, 0, t1, "u") for i in ("removed", "account", "undone", "other")]
    scores = [("c", "20260103", i, "comment", 0.5, "Positive", "['good']", "['']") for i in ("removed", "account")]
    data = {
        "raw_comments": (comments, schemas.RAW_COMMENTS), "raw_submissions": ([], schemas.RAW_SUBMISSIONS),
        "raw_sentiments": (scores, schemas.RAW_SENTIMENTS),
    }
    for table, (rows, schema) in data.items():
        lake.write_parquet(spark.createDataFrame(rows, schema), f"{tmp_out}/{table}", partition_by=runs.PARTITIONS)
    landed = spark.createDataFrame(feed, schemas.COMMENT_FEED)
    for _ in range(2):
        purged = purge.purge_deleted_content(spark, spark.createDataFrame([], schemas.POST_FEED), landed, tmp_out)
        assert {r["comment_id"]: (r["comment_author"], r["comment_text"]) for r in purged.collect()} == {
            "removed": ("ann", "['[deleted]']"), "account": (None, "['text']"), "undone": ("ann", "['text']"), "other": ("ann", "['text']"),
        }
        words = runs.read_raw(spark, tmp_out, "raw_sentiments").select("reddit_obj_id", "positive_words")
        assert dict(map(tuple, words.collect())) == {"removed": "['']", "account": "['good']"}
