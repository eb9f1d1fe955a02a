"""End-to-end golden checks on a small hand-built forum.

All rows here are made up for the test.  Expected values were worked out by
hand from the scoring rules and the fact definitions.
"""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from threadlens.functions.time import run_id_of
from threadlens.operators import facts, quality, reports
from threadlens.operators.runs import select_run_comments, select_run_posts, tag_run
from threadlens.operators.sentiment_reports import score_run_texts
from threadlens.operators.staging import stg_comments, stg_sentiments, stg_submissions
from threadlens.plans import runs
from threadlens.sources import lake, schemas

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 1, 16, tzinfo=UTC)
LEXICON = [
    ("best", "polar", 100), ("good", "polar", 70), ("ha", "polar", 70), ("ea", "polar", 40), ("ble", "polar", 20),
    ("slow", "polar", -30), ("sh", "polar", -30), ("nd", "polar", -60), ("bad", "polar", -70),
    ("stupid", "polar", -80), ("very", "intensifier", 130), ("as", "intensifier", 130),
    ("not", "negator", -50), ("no", "negator", -50), ("by", "negator", -50),
]
POSTS = [
    ("p1", "alice", "Very good, not bad", 10, dt.datetime(2024, 1, 10, 12, 0, 0)),
    ("p2", "bob", "It's [slow]", 4, dt.datetime(2024, 1, 10, 23, 59, 59)),
    ("p3", "alice", "", 7, dt.datetime(2024, 1, 1, 0, 0, 0)),
    ("x1", None, "good bad", 0, dt.datetime(2024, 1, 11, 0, 0, 0)),
    ("p5", "carol", "good", 99, dt.datetime(2023, 12, 31, 23, 59, 59)),
]
COMMENTS = [
    ("c1", "p1", "bob", "very best", 3, dt.datetime(2024, 1, 10, 12, 5, 0)),
    ("c2", "p1", None, "not very good", -1, dt.datetime(2024, 1, 10, 13, 0, 0)),
    ("c3", "p1", "carol", "good good slow", 0, dt.datetime(2024, 1, 11, 9, 0, 0)),
    ("x1", "p2", "alice", "bad", 1, dt.datetime(2024, 1, 11, 10, 0, 0)),
    ("c5", "p5", "bob", "[deleted]", 0, dt.datetime(2024, 1, 12, 0, 0, 0)),
]


def _epoch(t):
    return t.replace(tzinfo=UTC).timestamp()


def post_feed(spark, posts=POSTS):
    rows = [
        Row(id=i, subreddit="demo", author=None if a is None else Row(name=a), title=i, selftext=b, ups=u, downs=0,
            created_utc=_epoch(t), url=f"https://example.com/{i}", num_comments=0, fetched_at=AS_OF)
        for i, a, b, u, t in posts
    ]
    return spark.createDataFrame(rows, schemas.POST_FEED)


def comment_feed(spark, comments=COMMENTS, parents=None):
    parents = parents or {}
    rows = [
        Row(id=i, submission_id=p, parent_comment_id=parents.get(i), author=None if a is None else Row(name=a), body=b,
            ups=u, downs=0, created_utc=_epoch(t), fetched_at=AS_OF)
        for i, p, a, b, u, t in comments
    ]
    return spark.createDataFrame(rows, schemas.COMMENT_FEED)


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, schemas.SENTIMENT_LEXICON)


@pytest.fixture(scope="module")
def run_rows(spark, lexicon):
    posts = select_run_posts(post_feed(spark), "demo", AS_OF)
    comments = select_run_comments(comment_feed(spark), posts, AS_OF)
    sents = score_run_texts(posts, comments, lexicon)
    return posts, comments, sents


def _raw(run_rows, run_ids):
    posts, comments, sents = run_rows
    tagged = [(tag_run(posts, "demo", r), tag_run(comments, "demo", r), tag_run(sents, "demo", r)) for r in run_ids]
    out = list(tagged[0])
    for more in tagged[1:]:
        out = [a.unionByName(b) for a, b in zip(out, more)]
    return out


def test_selection_window_and_scores(run_rows):
    posts, comments, sents = run_rows
    assert sorted(r["submission_id"] for r in posts.collect()) == ["p1", "p2", "p3", "x1"]
    assert sorted(r["comment_id"] for r in comments.collect()) == ["c1", "c2", "c3", "x1"]
    got = {(r["reddit_obj_type"], r["reddit_obj_id"]): r for r in sents.collect()}
    expect = {
        ("submission", "p1"): (0.63, "Positive", "not, very", ""),
        ("submission", "p2"): (-0.3, "Negative", "", "slow"),
        ("submission", "p3"): (0.0, "Neutral", "", ""),
        ("submission", "x1"): (0.0, "Neutral", "good", "bad"),
        ("comment", "c1"): (1.0, "Positive", "very", ""),
        ("comment", "c2"): (-0.455, "Negative", "", "not"),
        ("comment", "c3"): (0.366666667, "Positive", "good", "slow"),
        ("comment", "x1"): (-0.7, "Negative", "", "bad"),
    }
    assert set(got) == set(expect)
    for key, (score, label, pos, neg) in expect.items():
        r = got[key]
        assert r["sentiment_score"] == pytest.approx(score, abs=1e-9)
        assert (r["sentiment_label"], r["positive_words"], r["negative_words"]) == (label, pos, neg)


def test_keys_and_staged_text(spark, run_rows):
    subs, comms, sents = _raw(run_rows, ["20240116"])
    posts = {r["submission_id"]: r for r in stg_submissions(subs).collect()}
    assert posts["p1"]["post_id"] == "7459d85cc60bef7360e771a0dbe7c84c"
    assert posts["p1"]["submission_text"] == "Very good not bad"
    assert posts["p2"]["submission_text"] == "Its slow"
    replies = {r["comment_id"]: r for r in stg_comments(comms).collect()}
    assert replies["c1"]["reply_id"] == "eecc9e0e061f1b5f26d64d9ad498fa93"
    staged = {(r["reddit_obj_type"], r["reddit_obj_id"]): r for r in stg_sentiments(sents).collect()}
    assert staged[("submission", "p1")]["sentiment_id"] == "e8e524c9335475f7827c91be02d48d5f"


def test_engagement_and_reports(spark, run_rows):
    subs, comms, sents = _raw(run_rows, ["20240116"])
    eng = facts.fact_engagement(subs, comms)
    got = {r["submission_id"]: (r["num_comments"], r["upvote_comment_ratio"]) for r in eng.collect()}
    assert got == {"p1": (3, pytest.approx(10 / 3)), "p2": (1, 4.0), "p3": (0, None), "x1": (0, None)}
    top = [(r["submission_author"], r["num_posts"]) for r in reports.top_posters(subs).orderBy("rank").collect()]
    assert top == [("alice", 2), ("bob", 1)]
    fs = facts.fact_submission(subs, sents)
    fc = facts.fact_comment(comms, sents)
    over = {(r["day"], r["kind"]): r["avg_score"] for r in reports.sentiment_over_time(fs, fc).collect()}
    assert over[(dt.date(2024, 1, 1), "submission")] == 0.0
    assert over[(dt.date(2024, 1, 10), "submission")] == pytest.approx(0.165)
    assert over[(dt.date(2024, 1, 11), "submission")] == 0.0
    corr = reports.upvotes_vs_comments(eng, k=2).first()
    assert corr["n"] == 4 and corr["pearson_r"] == pytest.approx(0.717258, abs=1e-6) and corr["top_k_overlap"] == 1


def test_repeated_runs_with_and_without_dedupe(spark, run_rows):
    subs, comms, sents = _raw(run_rows, ["20240116", "20240117"])
    assert facts.fact_submission(subs, sents, dedupe=False).count() == 16
    assert facts.fact_comment(comms, sents, dedupe=False).count() == 16
    plain = facts.fact_engagement(subs, comms, dedupe=False)
    assert plain.count() == 8
    assert {r["num_comments"] for r in plain.where(F.col("submission_id") == "p1").collect()} == {6}
    later = F.col("run_id") == "20240117"
    bumped = subs.withColumn(
        "submission_upvotes",
        F.when(later & (F.col("submission_id") == "p1"), F.lit(12)).otherwise(F.col("submission_upvotes")),
    )
    assert facts.fact_submission(bumped, sents).count() == 4
    assert facts.fact_comment(comms, sents).count() == 4
    deduped = {r["submission_id"]: r for r in facts.fact_engagement(bumped, comms).collect()}
    assert len(deduped) == 4
    assert (deduped["p1"]["num_comments"], deduped["p1"]["upvote_comment_ratio"]) == (3, 4.0)


def test_unscored_post_and_unknown_post_comment(spark, run_rows):
    subs, comms, sents = _raw(run_rows, ["20240116"])
    no_p2 = sents.where(~((F.col("reddit_obj_type") == "submission") & (F.col("reddit_obj_id") == "p2")))
    p2 = facts.fact_submission(subs, no_p2).where(F.col("submission_id") == "p2").first()
    assert [p2[c] for c in facts.SENTIMENT_COLUMNS] == [None] * 4
    orphan = spark.createDataFrame(
        [("demo", "20240116", "zz", "c9", "dan", "['hi']", 1, 0, dt.datetime(2024, 1, 12), "https://example.com/zz")],
        schemas.RAW_COMMENTS,
    )
    assert facts.fact_comment(comms.unionByName(orphan), sents).where(F.col("comment_id") == "c9").count() == 1
    before = sorted(facts.fact_engagement(subs, comms).collect())
    assert sorted(facts.fact_engagement(subs, comms.unionByName(orphan)).collect()) == before


def test_replies_and_cap(spark):
    feed = comment_feed(spark, COMMENTS + [("r1", "p1", "dan", "good", 2, dt.datetime(2024, 1, 12))], {"r1": "c1"})
    posts = select_run_posts(post_feed(spark), "demo", AS_OF)
    assert select_run_comments(feed, posts, AS_OF).where(F.col("submission_id") == "p1").count() == 3
    assert select_run_comments(feed, posts, AS_OF, include_replies=True).where(F.col("submission_id") == "p1").count() == 4
    capped = select_run_posts(post_feed(spark), "demo", AS_OF, cap=2)
    assert sorted(r["submission_id"] for r in capped.collect()) == ["p2", "x1"]


def test_constant_upvotes_give_null_correlation(spark, run_rows):
    subs, comms, _ = _raw(run_rows, ["20240116"])
    same = subs.withColumn("submission_upvotes", F.lit(5).cast("long"))
    assert reports.upvotes_vs_comments(facts.fact_engagement(same, comms)).first()["pearson_r"] is None


def test_null_key_fails_the_key_test(spark, run_rows):
    subs, comms, sents = _raw(run_rows, ["20240116"])
    broken = stg_submissions(subs).withColumn(
        "post_id", F.when(F.col("submission_id") == "p1", F.lit(None)).otherwise(F.col("post_id"))
    )
    failures = {r["model"]: r["failures"] for r in quality.key_null_failures(broken, stg_comments(comms), stg_sentiments(sents)).collect()}
    assert failures == {"stg_submissions": 1, "stg_comments": 0, "stg_sentiments": 0}


def test_daily_run_end_to_end_and_rerun(spark, lexicon, tmp_out):
    run = runs.Run(community="demo", as_of=AS_OF)
    assert run.run_id == run_id_of(AS_OF) == "20240116"
    first = runs.daily_run(spark, post_feed(spark), comment_feed(spark), lexicon, tmp_out, run)
    rows = sorted(rows_of(first))
    again = runs.daily_run(spark, post_feed(spark), comment_feed(spark), lexicon, tmp_out, run)
    assert sorted(rows_of(again)) == rows
    assert len(rows) == 4
    raw = runs.read_raw(spark, tmp_out, "raw_submissions")
    assert raw.count() == 4


def test_empty_feeds_give_empty_facts(spark, lexicon, tmp_out):
    run = runs.Run(community="demo", as_of=AS_OF)
    out = runs.daily_run(spark, post_feed(spark, []), comment_feed(spark, []), lexicon, tmp_out, run)
    assert out.count() == 0
    assert out.columns == facts.FACT_ENGAGEMENT_COLUMNS
    fs = lake.read_day_partitioned(spark, f"{tmp_out}/fact_submission", schemas.FACT_SUBMISSION)
    assert fs.count() == 0 and fs.columns == facts.FACT_SUBMISSION_COLUMNS


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_null_key_stops_only_dependent_facts(spark, lexicon, tmp_out):
    import os

    run = runs.Run(community="demo", as_of=AS_OF)
    runs.daily_run(spark, post_feed(spark), comment_feed(spark), lexicon, tmp_out, run)
    subs = runs.read_raw(spark, tmp_out, "raw_submissions")
    staged = {
        "stg_submissions": stg_submissions(subs),
        "stg_comments": stg_comments(runs.read_raw(spark, tmp_out, "raw_comments")).withColumn(
            "reply_id", F.lit(None).cast("string")
        ),
        "stg_sentiments": stg_sentiments(runs.read_raw(spark, tmp_out, "raw_sentiments")),
    }
    stamp = {n: os.path.getmtime(f"{tmp_out}/{n}") for n in ["fact_submission", "fact_comment", "fact_engagement"]}
    with pytest.raises(runs.StagingKeyTestFailed, match="stg_comments"):
        runs.build_facts(spark, tmp_out, staged=staged)
    assert os.path.getmtime(f"{tmp_out}/fact_submission") > stamp["fact_submission"]
    assert os.path.getmtime(f"{tmp_out}/fact_comment") == stamp["fact_comment"]
    assert os.path.getmtime(f"{tmp_out}/fact_engagement") == stamp["fact_engagement"]
