"""Run snapshots, run scoring, CSV round trips and fact merges."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of_spark
from threadlens.operators.facts import FACT_SUBMISSION_COLUMNS, fact_submission
from threadlens.oracle import reference_sql
from threadlens.plans import runs
from threadlens.sources import lake, schemas, tables

JOBS = {
    "fetch_run_snapshot": runs.fetch_run_snapshot,
    "snapshot_run_comments": runs.snapshot_run_comments,
    "score_run_sentiments": runs.score_run_sentiments,
    "snapshot_csv_round_trip": runs.snapshot_csv_round_trip,
}


def test_rerun_replaces_the_run(spark, small_dir, tmp_out):
    first = runs.snapshot_run_comments(spark, small_dir, lake_dir=tmp_out).count()
    again = runs.snapshot_run_comments(spark, small_dir, lake_dir=tmp_out).count()
    assert first == again
    files = spark.read.schema(runs._with_partitions(schemas.COMMENTS)).options(**lake.CSV_READ_OPTIONS).csv(
        f"{tmp_out}/comments"
    )
    assert files.count() == first


def test_cap_and_age_window(spark, small_dir, tmp_out):
    feed = tables.post_feed(spark, small_dir)
    run = runs.default_run(feed)
    few = runs.fetch_run_snapshot(spark, small_dir, cap=2, num_days=10_000, lake_dir=tmp_out)
    assert few.count() == 2
    old = runs.fetch_run_snapshot(
        spark, small_dir, community=run.community, as_of=run.as_of, cap=10_000, num_days=0, lake_dir=tmp_out
    )
    assert old.where(F.col("submission_created_time") < F.lit(run.as_of)).count() == 0


def test_awkward_titles_survive_csv(spark, tmp_out):
    # Made-up rows with commas, quotes, newlines, outer spaces, emoji and numeric-looking ids.
    rows = [
        ("c", "20260102", "0123", None, '  a, "b"\nc  ', "", 1, 0, dt.datetime(2026, 1, 1, 1, 2, 3, 4), "u"),
        ("c", "20260102", "x1", "", "é 😀", "it's", -2, 3, dt.datetime(2026, 1, 1), "https://e/x"),
    ]
    df = spark.createDataFrame(rows, schemas.RAW_SUBMISSIONS)
    path = f"{tmp_out}/s"
    lake.write_csv(df.select(*[c for c in df.columns if c not in runs.PARTITIONS], *runs.PARTITIONS), path, runs.PARTITIONS)
    back = spark.read.schema(runs._with_partitions(schemas.SUBMISSIONS)).options(**lake.CSV_READ_OPTIONS).csv(path)
    back = lake.coalesce_text(back).select(*df.columns)
    expect = [tuple(r) for r in df.collect()]
    expect[1] = expect[1][:3] + (None,) + expect[1][4:]
    assert sorted(rows_of_spark(back), key=str) == sorted(expect, key=str)


def test_merge_run_into_fact(spark, sf_dir, tmp_out):
    subs = tables.raw_submissions(spark, sf_dir)
    sents = tables.raw_sentiments(spark, sf_dir)
    runs_sorted = [r[0] for r in subs.select("run_id").distinct().orderBy("run_id").collect()]
    r = runs_sorted[len(runs_sorted) // 2]
    before = F.col("run_id") < r
    fact_dir = f"{tmp_out}/fact_submission"
    lake.write_day_partitioned(fact_submission(subs.where(before), sents.where(before)), fact_dir,
                               "submission_created_time", "sentiment_label")
    this = F.col("run_id") == r
    merged = runs.merge_run_into_fact_submission(spark, fact_dir, subs.where(this), sents.where(this))
    upto = F.col("run_id") <= r
    expect = fact_submission(subs.where(upto), sents.where(upto)).select(*FACT_SUBMISSION_COLUMNS)
    assert sorted(rows_of_spark(merged), key=str) == sorted(rows_of_spark(expect), key=str)
    again = runs.merge_run_into_fact_submission(spark, fact_dir, subs.where(this), sents.where(this))
    assert sorted(rows_of_spark(again), key=str) == sorted(rows_of_spark(expect), key=str)


def test_reading_a_run_lists_no_other_run(spark, tmp_out):
    # Awkward names are escaped in folder names.
    for community in ("a/b=c", "other"):
        rows = spark.createDataFrame([("p", None, "t", community, 1, 0, None, "u")], schemas.SUBMISSIONS)
        runs.write_run_file(rows, tmp_out, "submissions", community, "20260102")
    found = runs.read_run_file(spark, tmp_out, "submissions", "a/b=c", "20260102")
    assert found.first()["submission_text"] == "a/b=c"
    assert not any("other" in line for line in found.inputFiles())
