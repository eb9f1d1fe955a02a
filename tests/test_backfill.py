"""Replayed daily runs and learned upstream labels."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, check, rows_of_spark
from tests.test_plans import plan_text
from threadlens.oracle import reference_sql
from threadlens.plans import backfill, labelling
from threadlens.sources import lake, schemas, tables

SCHEMAS = {"submissions": schemas.RAW_SUBMISSIONS, "comments": schemas.RAW_COMMENTS, "sentiments": schemas.RAW_SENTIMENTS}


@pytest.mark.parametrize("folder", ["small_dir", "sf_dir", "odd_dir"])
def test_backfill_matches_runs_replayed_one_by_one(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    check(backfill.backfill_daily_runs(spark, tables_dir), tables_dir, reference_sql("backfill_daily_runs"))


def test_narrower_repeat_equals_a_fresh_backfill(spark, small_dir, tmp_out):
    # The first days of the feeds are enough.
    for table in ("post_feed", "comment_feed"):
        early = spark.read.parquet(f"{small_dir}/{table}.parquet").where("fetched_at < '2026-01-06'")
        early.coalesce(1).write.parquet(f"{tmp_out}/{table}.parquet")
    spark.read.parquet(f"{small_dir}/sentiment_lexicon.parquet").write.parquet(f"{tmp_out}/sentiment_lexicon.parquet")
    backfill.backfill_daily_runs(spark, tmp_out, lake_dir=f"{tmp_out}/twice")
    # A run of a community that the feed doesn't hold is none of the replayed ones.
    other = spark.createDataFrame([("else/where", "20260105", "p", "a", "t", "x", 1, 0, None, "u")], schemas.RAW_SUBMISSIONS)
    lake.write_parquet(other, f"{tmp_out}/twice/submissions", mode="append", partition_by=["community", "run_id"])
    again = backfill.backfill_daily_runs(spark, tmp_out, num_days=0.2, lake_dir=f"{tmp_out}/twice").where("community <> 'else/where'")
    fresh = backfill.backfill_daily_runs(spark, tmp_out, num_days=0.2, lake_dir=f"{tmp_out}/fresh")
    assert_same_rows(rows_of_spark(again), rows_of_spark(fresh))
    for table, schema in SCHEMAS.items():
        stored, wanted = (
            spark.read.schema(schema).parquet(f"{tmp_out}/{d}/{table}").where("community <> 'else/where'").select(schema.fieldNames())
            for d in ("twice", "fresh")
        )
        assert_same_rows(rows_of_spark(stored), rows_of_spark(wanted))
    assert spark.read.schema(schemas.RAW_SUBMISSIONS).parquet(f"{tmp_out}/twice/submissions").where("community = 'else/where'").count() == 1


def test_learned_labels_beat_the_commonest_label(spark, data_root):
    rows = labelling.learn_upstream_labels(spark, f"{data_root}/sf0.1").where("held_out").cache()
    missed = rows.where("predicted_label <> upstream_label").count()
    commonest = rows.groupBy("upstream_label").count().agg(F.max("count")).first()[0]
    assert missed <= (rows.count() - commonest) / 2


def test_texts_stay_out_of_ranks_and_periods(spark, small_dir):
    posts = backfill.replayed_posts(tables.post_feed(spark, small_dir))
    comments = backfill.replayed_comments(tables.comment_feed(spark, small_dir), posts)
    for plan, text in ((plan_text(posts), "selftext"), (plan_text(comments), "body")):
        windows = [step for step in plan.split("\n\n") if ") Window\n" in step]
        assert windows and not any(text in step for step in windows)


def test_replayed_rows_without_keys_or_times(spark):
    # Made-up fetches: without community, id, creation or fetch time, repeated, and with texts that change.
    day = lambda d, hour=12: dt.datetime(2026, 1, d, hour)
    at = dt.datetime(2026, 1, 1, tzinfo=dt.UTC).timestamp()
    fetches = [
        ("p", "S", "one", at, day(1)), ("p", "S", "one", at, day(1)), ("p", "s", "two", at, day(1, 13)), ("p", "s", "three", at, day(3)), ("p", "s", "never", at, None),
        ("q", None, "no community", at, day(2)), (None, "s", "no id", at, day(3)), ("r", "s", "no creation", None, day(1)), ("o", "s", None, at - 20 * 86_400, day(1)),
    ]
    feed = [(i, sub, None, "t", text, 1, 0, made, "u", 0, seen) for i, sub, text, made, seen in fetches]
    posts = backfill.replayed_posts(spark.createDataFrame(feed, schemas.POST_FEED))
    found = [(r.community, r.day.day, r.submission_id, r.submission_text) for r in posts.collect()]
    want = [("s", 2, "p", "two"), ("s", 3, "p", "two"), ("s", 4, "p", "three"), (None, 3, "q", "no community"), (None, 4, "q", "no community"), ("s", 4, None, "no id")]
    assert sorted(found, key=str) == sorted(want, key=str)

    answers = [
        ("a", "p", None, "old", day(1)), ("a", "p", None, "old", day(1)), ("a", "p", None, "new", day(2)), ("b", "p", "a", "reply", day(1)), ("c", "gone", None, "x", day(1)),
        ("d", "p", None, "never", None), (None, "p", None, "no id", day(3)), ("e", None, None, "no post", day(1)), ("f", "q", None, None, day(3)),
    ]
    feed = [(i, post, parent, None, text, 1, 0, at, seen) for i, post, parent, text, seen in answers]
    comments = backfill.replayed_comments(spark.createDataFrame(feed, schemas.COMMENT_FEED), posts)
    found = [(r.community, r.day.day, r.comment_id, r.comment_text) for r in comments.collect()]
    want = [("s", 2, "a", "old"), ("s", 3, "a", "new"), ("s", 4, "a", "new"), ("s", 4, None, "no id"), (None, 4, "f", None)]
    assert sorted(found, key=str) == sorted(want, key=str)
