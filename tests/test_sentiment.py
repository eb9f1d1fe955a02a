"""Lexicon scoring: worked examples and comparison with the reference SQL."""

import datetime as dt

import pytest
from threadlens.operators import trends
from threadlens.operators.sentiment import phrases, score_texts
from threadlens.oracle import reference_sql
from threadlens.plans import sentiment
from threadlens.sources import schemas

JOBS = {
    "text_sentiment_scores": sentiment.text_sentiment_scores,
    "sentiment_assessments": sentiment.sentiment_assessments,
    "top_sentiment_words": sentiment.top_sentiment_words,
    "scorer_agreement": sentiment.scorer_agreement,
    "sentiment_by_community_week": sentiment.sentiment_by_community_week,
    "mood_shift_alerts": sentiment.mood_shift_alerts,
    "trending_terms": sentiment.trending_terms,
}

# A small lexicon for worked examples; odd entries stand for common fragments.
LEXICON = [
    ("best", "polar", 100), ("good", "polar", 70), ("slow", "polar", -30), ("bad", "polar", -70),
    ("stupid", "polar", -80), ("very", "intensifier", 130), ("as", "intensifier", 130),
    ("not", "negator", -50), ("no", "negator", -50),
]

TEXTS = [
    ("p1", "Very good, not bad"),
    ("p2", "It's [slow]"),
    ("p3", ""),
    ("x1", "good bad"),
    ("c1", "very best"),
    ("c2", "not very good"),
    ("c3", "good good slow"),
    ("n0", None),
    ("z1", "Zürich is GOOD,good"),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "word string, kind string, weight int")


def test_worked_scores(spark, lexicon):
    texts = spark.createDataFrame(TEXTS, "id string, text string")
    got = {r["id"]: r for r in score_texts(texts, ["id"], "text", lexicon).collect()}
    assert len(got) == len(TEXTS)
    assert got["p1"]["sentiment_score"] == pytest.approx(0.63)
    assert (got["p1"]["positive_words"], got["p1"]["negative_words"]) == ("not, very", "")
    assert got["p2"]["sentiment_score"] == pytest.approx(-0.3) and got["p2"]["negative_words"] == "slow"
    assert (got["p3"]["sentiment_score"], got["p3"]["sentiment_label"]) == (0.0, "Neutral")
    assert (got["x1"]["sentiment_label"], got["x1"]["positive_words"], got["x1"]["negative_words"]) == (
        "Neutral",
        "good",
        "bad",
    )
    assert got["c1"]["sentiment_score"] == pytest.approx(1.0)
    assert got["c2"]["sentiment_score"] == pytest.approx(-0.455) and got["c2"]["negative_words"] == "not"
    assert got["c3"]["sentiment_score"] == pytest.approx(0.366666667)
    assert (got["n0"]["sentiment_score"], got["n0"]["positive_words"]) == (0.0, "")
    # The comma is deleted before tokenizing, so "GOOD,good" is one unknown token.
    assert got["z1"]["sentiment_score"] == 0.0


def test_phrase_rows(spark, lexicon):
    texts = spark.createDataFrame([("a", "not very good and good")], "id string, text string")
    rows = sorted(phrases(texts, ["id"], "text", lexicon).collect(), key=lambda r: r["position"])
    assert [(r["position"], r["head"], r["polar_word"], r["polarity"]) for r in rows] == [
        (3, "not", "good", -455000),
        (5, "good", "good", 700000),
    ]


def test_score_does_not_depend_on_partitioning(spark, sf_dir):
    a = sentiment.text_sentiment_scores(spark, sf_dir)
    b = a.repartition(3)
    assert sorted(a.collect()) == sorted(b.collect())


def test_trending_terms_of_odd_rows(spark, lexicon):
    # Made-up rows: comments and posts without community, id, text, time or post, and a comment that moved.
    monday, day = 1_767_571_200.0, 86_400.0  # 2026-01-05
    first, later = dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 2)
    posts = spark.createDataFrame(
        [(i, sub, None, "t", "", 1, 0, monday, "u", 0, at) for i, sub, at in [("p", "S", first), ("p", "s", later), ("q", None, first), ("r", "s", first)]],
        schemas.POST_FEED,
    )
    rows = [
        ("1", "p", "old", monday, first), ("2", "p", None, monday + day, first), ("3", "p", "new good good", monday + 7 * day, first),
        ("4", "r", "new old", monday + 8 * day, first), ("4", "r", "new old", monday + 8 * day, first), (None, "p", "new", monday + 7 * day, first),
        ("5", "p", "new", None, first), ("6", "gone", "new", monday + 7 * day, first), ("7", None, "new", monday + 7 * day, first),
        ("8", "q", "x", monday, first), ("9", "q", "y", monday + 7 * day, first), ("10", "p", "z", monday + 7 * day, first), ("10", "q", "z", monday + 7 * day, later),
        ("11", "p", "alone", monday + 28 * day, first),
    ]
    comments = spark.createDataFrame([(i, p, None, None, body, 1, 0, t, at) for i, p, body, t, at in rows], schemas.COMMENT_FEED)
    found = sorted(map(tuple, trends.trending_terms(posts, comments, lexicon).collect()), key=lambda r: r[2])
    week = dt.date(2026, 1, 12)
    assert found == [
        ("s", week, 1, "new", 2, 1.0, 0.0, 1.0, pytest.approx(0.35)),
        ("s", week, 2, "good", 1, 0.5, 0.0, 0.5, pytest.approx(0.7)),
    ]
