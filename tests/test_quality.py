"""Validation and audits compared with their reference SQL."""

import pytest

from tests.oracle import check
from threadlens.oracle import reference_sql
from threadlens.plans import quality

JOBS = {
    "comment_feed_validation": quality.comment_feed_validation,
    "post_feed_validation": quality.post_feed_validation,
    "doubled_run_loads": quality.doubled_run_loads,
    "run_load_audit": quality.run_load_audit,
    "feed_raw_reconciliation": quality.feed_raw_reconciliation,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf_dir, name):
    check(JOBS[name](spark, sf_dir), sf_dir, reference_sql(name))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_odd_tables(spark, odd_dir, name):
    check(JOBS[name](spark, odd_dir), odd_dir, reference_sql(name))


def test_clean_and_quarantine_partition_the_feed(spark, odd_dir, tmp_out):
    quarantined = quality.comment_feed_validation(spark, odd_dir, output_dir=tmp_out)
    clean = quality.clean_feed_rows(spark, tmp_out)
    feed = spark.read.parquet(f"{odd_dir}/comment_feed.parquet")
    bad = quarantined.select("id", "fetched_at").distinct()
    assert clean.join(bad, ["id", "fetched_at"], "left_semi").count() == 0
    assert clean.count() + feed.join(bad, ["id", "fetched_at"], "left_semi").count() == feed.count()
