"""Reply trees compared with a step-by-step recursive walk in SQL."""

import pytest
from pyspark.sql import Row
from threadlens.operators.threads import resolve_depths
from threadlens.oracle import reference_sql
from threadlens.plans import threads

JOBS = {
    "reply_tree_depth": threads.reply_tree_depth,
    "thread_shape": threads.thread_shape,
    "author_reply_edges": threads.author_reply_edges,
}


def test_long_chain_loop_and_broken_link(spark):
    chain = [Row(id="c0", parent_comment_id=None)] + [
        Row(id=f"c{i}", parent_comment_id=f"c{i - 1}") for i in range(1, 300)
    ]
    loop = [Row(id="l1", parent_comment_id="l2"), Row(id="l2", parent_comment_id="l1"), Row(id="l3", parent_comment_id="l2")]
    selfish = [Row(id="s1", parent_comment_id="s1")]
    broken = [Row(id="b1", parent_comment_id="gone"), Row(id="b2", parent_comment_id="b1")]
    nodes = spark.createDataFrame(chain + loop + selfish + broken, "id string, parent_comment_id string")
    got = {r["id"]: (r["depth"], r["root_comment_id"]) for r in resolve_depths(nodes).collect()}
    assert got["c0"] == (1, "c0")
    assert got["c299"] == (300, "c0")
    assert all(got[k] == (None, None) for k in ["l1", "l2", "l3", "s1", "b1", "b2"])
