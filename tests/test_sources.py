"""Readers and sinks: landed JSON feeds, fixed schemas and partition replacement."""

import contextlib
import io

from pyspark.sql import functions as F

from tests.oracle import rows_of_spark
from threadlens.sources import lake, schemas, tables


def test_landed_json_feeds_read_with_fixed_schema(spark, odd_dir, tmp_out):
    for kind, name in [("post", "post_feed"), ("comment", "comment_feed")]:
        feed = tables.read_table(spark, odd_dir, name)
        feed.write.json(f"{tmp_out}/{name}")
        back = tables.read_feed_json(spark, f"{tmp_out}/{name}", kind)
        assert back.schema == (schemas.POST_FEED if kind == "post" else schemas.COMMENT_FEED)
        assert sorted(rows_of_spark(back), key=str) == sorted(rows_of_spark(feed), key=str)


def test_ids_that_look_numeric_stay_strings(spark, tmp_out):
    # Made-up run rows whose ids look like numbers.
    rows = [("0123", "20260102"), ("1e5", "20260103")]
    spark.createDataFrame(rows, "submission_id string, run_id string").write.parquet(f"{tmp_out}/t.parquet")
    back = spark.read.schema("submission_id string, run_id string").parquet(f"{tmp_out}/t.parquet")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_replace_partition_empties_it_for_an_empty_run(spark, tmp_out):
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    lake.replace_partition(df, f"{tmp_out}/t", {"community": "c/x", "run_id": "20260101"})
    lake.replace_partition(df.where(F.lit(False)), f"{tmp_out}/t", {"community": "c/x", "run_id": "20260101"})
    back = spark.read.schema("k string, v int, community string, run_id string").parquet(f"{tmp_out}/t")
    assert back.count() == 0
    lake.replace_partition(df, f"{tmp_out}/t", {"community": "c/x", "run_id": "20260101"})
    got = spark.read.schema("k string, v int, community string, run_id string").parquet(f"{tmp_out}/t").collect()
    assert [(r["k"], r["community"], r["run_id"]) for r in got] == [("a", "c/x", "20260101")]


def test_day_partitioned_fact_prunes_days(spark, small_dir, tmp_out):
    from threadlens.plans import warehouse

    warehouse.fact_submission(spark, small_dir, output_dir=tmp_out)
    fs = lake.read_day_partitioned(spark, f"{tmp_out}/fact_submission", schemas.FACT_SUBMISSION, keep_day=True)
    day = fs.select("created_date").orderBy("created_date").first()[0]
    pruned = fs.where(F.col("created_date") == F.lit(day))
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        pruned.explain()
    assert "PartitionFilters: [isnotnull(created_date" in plan.getvalue()
    expect = fs.where(F.to_date("submission_created_time") == F.lit(day)).count()
    assert pruned.count() == expect > 0
