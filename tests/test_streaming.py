"""Streaming jobs: final results, several micro-batches, restarts and replays."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import check, rows_of_spark
from threadlens.oracle import reference_sql
from threadlens.plans import streams
from threadlens.sources import schemas
from threadlens.streaming import jobs

JOBS = {
    "stream_feed_dedup": streams.stream_feed_dedup,
    "stream_comment_counts": streams.stream_comment_counts,
    "stream_post_state_upsert": streams.stream_post_state_upsert,
    "stream_hourly_sentiment": streams.stream_hourly_sentiment,
    "stream_vote_surges": streams.stream_vote_surges,
}


@pytest.fixture(scope="module")
def split_feeds(spark, odd_dir):
    """The odd feeds cut into several files in shuffled order, landing in batches."""
    import tempfile

    folder = tempfile.mkdtemp(prefix="threadlens-feeds-", dir="/tmp")
    for name in ["post_feed", "comment_feed"]:
        df = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        df.orderBy(F.rand(7)).repartition(6).write.parquet(f"{folder}/{name}.parquet")
    os.symlink(f"{odd_dir}/sentiment_lexicon.parquet", f"{folder}/sentiment_lexicon.parquet")
    return folder


def test_replayed_batch_replaces_its_output(spark, split_feeds, tmp_out):
    streams.stream_comment_counts(spark, split_feeds, work_dir=tmp_out, max_files_per_trigger=2)
    before = sorted(rows_of_spark(streams.stream_comment_counts(spark, split_feeds, work_dir=tmp_out)), key=str)
    # Forget that the last batch was committed, as after a crash between its
    # write and its commit; the restart replays it into the same partition.
    commits = sorted(os.listdir(f"{tmp_out}/checkpoint/commits"), key=lambda n: int(n) if n.isdigit() else -1)
    last = [n for n in commits if n.isdigit()][-1]
    os.remove(f"{tmp_out}/checkpoint/commits/{last}")
    if os.path.exists(f"{tmp_out}/checkpoint/commits/.{last}.crc"):
        os.remove(f"{tmp_out}/checkpoint/commits/.{last}.crc")
    after = sorted(rows_of_spark(streams.stream_comment_counts(spark, split_feeds, work_dir=tmp_out)), key=str)
    assert before == after


def test_ingest_landed_runs_exactly_once(spark, odd_dir, tmp_out):
    from threadlens.streaming.jobs import ingest_landed_runs

    raw = spark.read.parquet(f"{odd_dir}/raw_comments.parquet")
    runs = sorted(r[0] for r in raw.select("run_id").distinct().collect())
    landing, sink, ck = f"{tmp_out}/landing", f"{tmp_out}/sink", f"{tmp_out}/ck"
    # Runs land in two waves; the job is run after each and once more with nothing new.
    half = runs[len(runs) // 2]
    raw.where(F.col("run_id") < half).write.mode("append").partitionBy("community", "run_id").parquet(landing)
    ingest_landed_runs(spark, landing, sink, ck, max_files_per_trigger=7)
    raw.where(F.col("run_id") >= half).write.mode("append").partitionBy("community", "run_id").parquet(landing)
    ingest_landed_runs(spark, landing, sink, ck, max_files_per_trigger=7)
    out = ingest_landed_runs(spark, landing, sink, ck)
    assert sorted(rows_of_spark(out), key=str) == sorted(rows_of_spark(raw.select(*out.columns)), key=str)


def test_compaction_keeps_tables_and_later_batches(spark, odd_dir, split_feeds, tmp_out):
    from threadlens.streaming import jobs

    cases = [
        (streams.stream_comment_counts, jobs.compact_comment_counts, jobs.comment_counts_table),
        (streams.stream_post_state_upsert, jobs.compact_post_state, jobs.post_state_table),
        (streams.stream_hourly_sentiment, jobs.compact_scored_comments, jobs.hourly_sentiment_table),
    ]
    for i, (job, compact, table) in enumerate(cases):
        work = f"{tmp_out}/{i}"
        before = sorted(rows_of_spark(job(spark, split_feeds, work_dir=work, max_files_per_trigger=2)), key=str)
        assert compact(spark, f"{work}/changes") is not None
        assert sorted(rows_of_spark(table(spark, f"{work}/changes")), key=str) == before
        # A restart after compaction still sees the same table.
        after = sorted(rows_of_spark(job(spark, split_feeds, work_dir=work)), key=str)
        assert after == before


def test_batches_after_compaction_are_folded_in(spark, odd_dir, tmp_out):
    from threadlens.streaming import jobs

    feed = spark.read.parquet(f"{odd_dir}/comment_feed.parquet")
    source = f"{tmp_out}/tables"
    os.makedirs(source)
    os.symlink(f"{odd_dir}/sentiment_lexicon.parquet", f"{source}/sentiment_lexicon.parquet")
    first, second = feed.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(f"{source}/comment_feed.parquet")
    work = f"{tmp_out}/work"
    streams.stream_comment_counts(spark, source, work_dir=work)
    jobs.compact_comment_counts(spark, f"{work}/changes")
    second.write.mode("append").parquet(f"{source}/comment_feed.parquet")
    check(streams.stream_comment_counts(spark, source, work_dir=work), odd_dir, reference_sql("stream_comment_counts"))


def test_late_fetch_splits_a_surge(spark, tmp_out):
    # Made-up fetches of one post: hours since midnight and upvotes.
    def land(*fetches):
        rows = [("p", "s", None, "t", "", ups, 0, 0.0, "u", 0, dt.datetime(2026, 1, 1, hour)) for hour, ups in fetches]
        spark.createDataFrame(rows, schemas.POST_FEED).write.mode("append").parquet(f"{tmp_out}/post_feed.parquet")
        found = streams.stream_vote_surges(spark, tmp_out, work_dir=f"{tmp_out}/work")
        return sorted((r.started_at.hour, r.ended_at.hour, r.ups_gain, r.peak_rate) for r in found.collect())

    assert land((0, 1), (1, 2)) == []
    assert land((5, 10), (5, 9)) == [(1, 5, 8, 2.0)]
    assert land((6, 15)) == [(1, 6, 13, 5.0)]
    jobs.compact_vote_surges(spark, f"{tmp_out}/work/changes")
    assert land((3, 9), (3, 9)) == [(1, 3, 7, 3.5), (5, 6, 5, 5.0)]
    assert land((1, 9)) == [(0, 1, 8, 8.0), (5, 6, 5, 5.0)]
