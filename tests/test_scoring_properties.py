"""The Spark scorer against a direct Python reading of the scoring rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from threadlens.operators.sentiment import phrases, score_texts

LEXICON = {
    "good": ("polar", 70), "bad": ("polar", -70), "best": ("polar", 100), "worst": ("polar", -100),
    "meh": ("polar", 0), "very": ("intensifier", 130), "super": ("intensifier", 150),
    "not": ("negator", -50), "hardly": ("negator", -40), "don't": ("negator", -50),
}
WORDS = list(LEXICON) + ["the", "it's", "Zürich", "gm", "x"]
SEPARATORS = [" ", ", ", ",", "\n", "! ", "  ", "'", "-"]
TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


def brute_force(text):
    tokens = TOKEN.findall((text or "").replace(",", "").lower())
    found = []
    for i, tok in enumerate(tokens):
        kind, w = LEXICON.get(tok, (None, None))
        if kind != "polar":
            continue
        prev1 = tokens[i - 1] if i >= 1 else None
        prev2 = tokens[i - 2] if i >= 2 else None
        intens = LEXICON.get(prev1, (None, None))
        v = w * (intens[1] if intens[0] == "intensifier" else 100)
        v = max(-10000, min(10000, v))
        before = prev2 if intens[0] == "intensifier" else prev1
        neg = LEXICON.get(before, (None, None))
        v *= neg[1] if neg[0] == "negator" else 100
        head = before if neg[0] == "negator" else prev1 if intens[0] == "intensifier" else tok
        found.append((i + 1, head, tok, v))
    total = sum(v for *_, v in found)
    score = total / (len(found) * 1e6) if found else 0.0
    label = "Positive" if total > 0 else "Neutral" if total == 0 else "Negative"
    pos = ", ".join(sorted({h for _, h, _, v in found if v > 0}))
    neg = ", ".join(sorted({h for _, h, _, v in found if v < 0}))
    return found, (score, label, pos, neg)


texts = st.lists(
    st.one_of(
        st.none(),
        st.lists(st.tuples(st.sampled_from(WORDS), st.sampled_from(SEPARATORS), st.booleans()), max_size=12).map(
            lambda parts: "".join((w.upper() if up else w) + sep for w, sep, up in parts)
        ),
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_scores_and_phrases_match_the_rules(spark, values):
    lexicon = spark.createDataFrame([(w, k, v) for w, (k, v) in LEXICON.items()], "word string, kind string, weight int")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(values)], "id int, text string")
    scored = {r["id"]: r for r in score_texts(df, ["id"], "text", lexicon).collect()}
    found = {}
    for r in phrases(df, ["id"], "text", lexicon).collect():
        found.setdefault(r["id"], []).append((r["position"], r["head"], r["polar_word"], r["polarity"]))
    assert len(scored) == len(values)
    for i, text in enumerate(values):
        expect_phrases, (score, label, pos, neg) = brute_force(text)
        assert sorted(found.get(i, [])) == expect_phrases
        r = scored[i]
        assert abs(r["sentiment_score"] - score) <= 1e-12
        assert -1.0 <= r["sentiment_score"] <= 1.0
        assert (r["sentiment_label"], r["positive_words"], r["negative_words"]) == (label, pos, neg)
