"""Rows that ordinary tables seldom hold.  All of them are made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from threadlens.functions.keys import decimal_key_text, row_digest
from threadlens.operators import quality
from threadlens.operators.activity import community_author_overlap
from threadlens.operators.facts import fact_submission
from threadlens.plans import runs, warehouse
from threadlens.sources import lake, schemas
from threadlens.streaming.common import table_stream


def test_rows_a_few_microseconds_apart_differ(spark):
    times = [dt.datetime(2026, 1, 1, 0, 0, 0, us) for us in (100, 150, 150)]
    frame = spark.createDataFrame([("a", t) for t in times], "id string, fetched_at timestamp")
    assert frame.select(row_digest("id", "fetched_at")).distinct().count() == 2


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_score_text_does_not_depend_on_the_session(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        scores = spark.createDataFrame([("0",), ("-0.63",), ("0.000000001",), ("-1",), (None,)], "s string")
        found = [r[0] for r in scores.select(decimal_key_text(F.col("s").cast("decimal(38,9)"))).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert found == ["0.000000000", "-0.630000000", "0.000000001", "-1.000000000", None]


def _posts(spark, rows):
    full = [("c", run, i, "a", "t", "['x']", 1, 0, day, "u") for run, i, day in rows]
    return spark.createDataFrame(full, schemas.TABLES["raw_submissions"])


def test_merged_fact_equals_the_full_build(spark, tmp_out):
    first, second = dt.datetime(2026, 1, 1, 5), dt.datetime(2026, 1, 2, 5)
    posts = _posts(spark, [("20260103", "moved", first), ("20260104", "moved", second), ("20260104", "late", second)])
    scores = [("c", "20260103", i, "submission", 0.5, "Positive", "['']", "['']") for i in ("moved", "late")]
    sentiments = spark.createDataFrame(scores, schemas.TABLES["raw_sentiments"])
    old, new = F.col("run_id") < "20260104", F.col("run_id") == "20260104"
    lake.write_day_partitioned(
        fact_submission(posts.where(old), sentiments.where(old)), tmp_out, "submission_created_time", "sentiment_label"
    )
    want = sorted(fact_submission(posts, sentiments).collect())
    for _ in range(2):
        merged = runs.merge_run_into_fact_submission(
            spark, tmp_out, posts.where(new), sentiments.where(new), sentiments.where(old)
        )
        assert sorted(merged.select(*fact_submission(posts, sentiments).columns).collect()) == want


def test_top_level_comments_have_no_missing_parent(spark):
    at = dt.datetime(2026, 1, 1)
    rows = [("c1", "p", None), ("c2", "p", "c1"), ("c3", "p", "gone"), ("c4", "q", None)]
    comments = spark.createDataFrame(
        [(i, p, parent, ("a",), "b", 1, 0, 0.0, at) for i, p, parent in rows], schemas.TABLES["comment_feed"]
    )
    posts = spark.createDataFrame([("p",)], "id string")
    found = quality.comment_feed_rules(comments, posts).select("id", "missing_parent", "missing_post").collect()
    assert {r.id: (r.missing_parent, r.missing_post) for r in found} == {
        "c1": (False, False), "c2": (False, False), "c3": (True, False), "c4": (False, True),
    }


def test_tables_stream_as_a_file_and_as_a_folder(spark, tmp_out):
    frame = spark.range(50).selectExpr("cast(id as string) id")
    frame.repartition(3).write.parquet(f"{tmp_out}/folder.parquet")
    frame.coalesce(1).write.parquet(f"{tmp_out}/one")
    import glob
    import shutil

    shutil.copy(glob.glob(f"{tmp_out}/one/part-*.parquet")[0], f"{tmp_out}/file.parquet")
    for name in ("folder", "file"):
        stream = table_stream(spark, tmp_out, name, frame.schema)
        query = stream.writeStream.format("memory").queryName(f"seen_{name}").trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table(f"seen_{name}").count() == 50
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        table_stream(spark, tmp_out, "missing", frame.schema)


def test_null_key_stops_the_facts_that_depend_on_it(spark, small_dir, monkeypatch):
    broken = lambda s, d: spark.createDataFrame([(None,)], "reply_id string")
    monkeypatch.setattr(warehouse, "stg_comments_view", broken)
    for job in (warehouse.fact_comment, warehouse.fact_engagement):
        with pytest.raises(runs.StagingKeyTestFailed):
            job(spark, small_dir)
    assert warehouse.fact_submission(spark, small_dir).count() > 0


def test_every_pair_of_an_authors_communities_counts(spark, small_dir):
    from threadlens.sources import tables

    posts, comments = tables.post_feed(spark, small_dir), tables.comment_feed(spark, small_dir)
    assert all(r.community_a < r.community_b for r in community_author_overlap(posts, comments).collect())
