"""The pretrained polarity lexicon: worked phrases and a word-by-word reading of the same rules."""

import random
import re

import pytest

from threadlens.operators.polarity import score_polarity
from threadlens.plans.sentiment import pretrained_model_sentiment

# A small lexicon made up for the tests.
LEXICON = [
    ("good", 70, 60, 100, "plain"), ("bad", -70, 66, 100, "plain"), ("best", 100, 30, 100, "plain"),
    ("very", 20, 30, 130, "modifier"), ("really", 20, 20, 125, "modifier"), ("so", 0, 0, 50, "modifier"),
    ("not", 0, 0, 100, "negation"), ("can't", 0, 0, 100, "negation"),
]
SCHEMA = "word string, polarity int, subjectivity int, intensity int, role string"

WORKED = {
    "good": (0.7, "good", ""),
    "Very GOOD": (0.91, "very", ""),
    "very best": (1.0, "very", ""),
    "not good": (-0.35, "", "not"),
    "not a good": (-0.35, "", "not"),
    "not the good": (0.7, "good", ""),
    "not very good": (-0.269231, "", "not"),
    "really not good": (-0.4375, "", "really"),
    "really is a good": (0.875, "really", ""),
    "really that good": (0.45, "good, really", ""),
    "good! bad": (0.0875, "good", "bad"),
    "best!!!": (1.0, "best", ""),
    "I can’t bad": (0.35, "can't", ""),
    "node": (0.0, "", ""),
    "": (0.0, "", ""),
    None: (0.0, "", ""),
}


def read_aloud(text):
    """Mean polarity of a text, its words taken one after the other."""
    lexicon = {w: (p / 100, i / 100, role) for w, p, _, i, role in LEXICON}
    values, carried, negation = [], None, False
    for word in re.findall(r"[a-z]+(?:'[a-z]+)*|!", text):
        polarity, intensity, role = lexicon.get(word, (0, 1, "unknown"))
        if role in ("plain", "modifier"):
            if carried is None:
                values.append([0, 1])
            values[-1][0] = max(-1, min(1, polarity * (carried or 1)))
            if negation:
                values[-1][1], intensity = -0.5, 1 / intensity
            carried, negation = intensity if role == "modifier" else None, False
        elif role == "negation":
            if carried is None:
                negation = True
            else:
                values[-1][1] = -0.5
        elif word == "!":
            if values:
                values[-1][0] = max(-1, min(1, values[-1][0] * 1.25))
        else:
            negation = negation and len(word) == 1
            carried = carried if len(word) <= 2 else None
    return sum(p * sign for p, sign in values) / max(len(values), 1)


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, SCHEMA)


def test_worked_phrases(spark, lexicon):
    texts = spark.createDataFrame([(str(i), t) for i, t in enumerate(WORKED)], "word string, polarity string")
    got = {int(r["word"]): r for r in score_polarity(texts, ["word"], "polarity", lexicon).collect()}
    assert len(got) == len(WORKED)
    for i, (text, (score, positive, negative)) in enumerate(WORKED.items()):
        assert got[i]["sentiment_score"] == pytest.approx(score, abs=1e-6), text
        assert (got[i]["positive_words"], got[i]["negative_words"]) == (positive, negative), text


def test_equals_a_word_by_word_reading(spark, lexicon):
    rng = random.Random(5)
    words = [w for w, *_ in LEXICON] * 2 + ["a", "is", "the", "node", "!"] * 2
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 25))) for _ in range(600)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(7)
    got = {r["id"]: r["sentiment_score"] for r in score_polarity(rows, ["id"], "text", lexicon).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i] == pytest.approx(read_aloud(text), abs=2e-6), text


def test_every_stored_object_is_scored_once(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        scores = pretrained_model_sentiment(spark, folder).collect()
        stored = spark.read.parquet(f"{folder}/raw_submissions.parquet").select("submission_id").distinct().count()
        stored += spark.read.parquet(f"{folder}/raw_comments.parquet").select("comment_id").distinct().count()
        assert len(scores) == len({(r["reddit_obj_type"], r["reddit_obj_id"]) for r in scores}) == stored
        assert {r["sentiment_label"] for r in scores} == {"Positive", "Neutral", "Negative"}


def test_only_the_texts_are_shuffled(spark, small_dir):
    plan = pretrained_model_sentiment(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    after_explode = plan[: plan.index("Generate")]
    assert "Exchange hashpartitioning" not in after_explode
