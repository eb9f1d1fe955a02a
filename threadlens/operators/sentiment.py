"""Lexicon sentiment scoring as a Spark job.

The lexicon is a table ``(word, kind, weight)``, unique on ``word``, where
``kind`` is ``polar``, ``intensifier`` or ``negator`` and weights are in
hundredths.  Scoring rules:

* Tokens are the maximal runs of Unicode letters, optionally followed by one
  apostrophe and more letters, in the lower-cased text with commas deleted.
* Every polar token (weight w) makes one phrase.  If the token right before
  it is an intensifier (weight i), v = w * i, else v = w * 100; v is clamped
  to [-10000, 10000].  If the token before the phrase (before its
  intensifier, if any) is a negator (weight n), v = v * n, else v = v * 100.
  v is an integer in millionths.
* The phrase's head is the negator if any, else the intensifier, else the
  polar word.
* A text's score is sum(v) / (phrases * 1e6), or 0.0 without phrases; its
  positive and negative words are the distinct heads of phrases with v > 0
  and v < 0, ascending, joined by ', '.

Plan: each text's tokens are zipped with the same array shifted by one and
by two, so one ``posexplode`` yields (token, previous, one before) rows
without a window or shuffle.  Polar tokens are kept by a broadcast join with
the (size-checked) lexicon, the two look-behinds resolved by two more
broadcast joins on the few surviving rows, and the phrases are summed per
text in one aggregation that combines map-side.  Summing integers keeps the score free of rounding residue, so the
label follows the sign of the sum exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.labels import join_words, sentiment_label
from threadlens.functions.text import strip_commas
from threadlens.operators.joins import BROADCAST_ROW_LIMIT

TOKEN_PATTERN = r"\p{L}+(?:'\p{L}+)?"
PHRASE_LIMIT = 10_000
NEUTRAL_WEIGHT = 100


def tokens(text: Column) -> Column:
    """Lower-cased tokens of a text column, commas deleted first."""
    return F.regexp_extract_all(F.lower(strip_commas(F.coalesce(text, F.lit("")))), F.lit(TOKEN_PATTERN), 0)


def _lexicon_parts(lexicon: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, bool]:
    """Polar, intensifier and negator lookups, broadcast when the lexicon's
    size is proven small (one bounded count), shuffle-joined otherwise; and
    whether it is small."""
    small = lexicon.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT

    def part(kind: str, word: str, weight: str) -> DataFrame:
        df = lexicon.where(F.col("kind") == F.lit(kind)).select(F.col("word").alias(word), F.col("weight").alias(weight))
        return F.broadcast(df) if small else df

    return part("polar", "tok", "w"), part("intensifier", "prev1", "iw"), part("negator", "neg_tok", "nw"), small


def _candidates(texts: DataFrame, keys: list[str], text_col: str, lexicon: DataFrame, anchors: bool) -> DataFrame:
    """Phrase rows of every text, plus (with ``anchors``) one row per text
    whose ``polarity`` is NULL, so texts without phrases keep a row.

    Anchors ride along in the same explode as the tokens (as a trailing NULL
    element), so no second pass over the texts is needed to find texts
    without phrases.
    """
    toks = tokens(F.col(text_col))
    n = F.size(toks)
    none = F.lit(None).cast("string")
    # The same tokens shifted right by one and by two, cut to the same length,
    # so zipping them gives (token, previous, one before) without padding.
    prev1 = F.slice(F.concat(F.array(none), toks), 1, n)
    prev2 = F.slice(F.concat(F.array(none, none), toks), 1, n)
    elements = F.arrays_zip(toks.alias("tok"), prev1.alias("prev1"), prev2.alias("prev2"))
    if anchors:
        anchor = F.struct(none.alias("tok"), none.alias("prev1"), none.alias("prev2"))
        elements = F.concat(elements, F.array(anchor))
    exploded = texts.select(*keys, F.posexplode(elements).alias("idx", "t")).select(
        *keys,
        (F.col("idx") + 1).cast("int").alias("position"),
        F.col("t.tok").alias("tok"),
        F.col("t.prev1").alias("prev1"),
        F.col("t.prev2").alias("prev2"),
    )
    polar, intens, negs, small = _lexicon_parts(lexicon)

    def look_up(rows: DataFrame, part: DataFrame, word: str) -> DataFrame:
        if small:
            return rows.join(part, word, "left")
        # A shuffle would send all rows without a word to one task, so they are dealt by text.
        # Tokens have no spaces, so what stands in for them matches nothing.
        spread = F.coalesce(F.col(word), F.concat(F.lit(" "), F.xxhash64(*keys).cast("string")))
        return rows.withColumn("sought", spread).join(part.withColumnRenamed(word, "sought"), "sought", "left").drop("sought")

    if anchors:
        found = look_up(exploded, polar, "tok").where(F.col("w").isNotNull() | F.col("tok").isNull())
    else:
        found = exploded.join(polar, "tok", "inner")
    found = look_up(found, intens, "prev1")
    found = found.withColumn("neg_tok", F.when(F.col("iw").isNotNull(), F.col("prev2")).otherwise(F.col("prev1")))
    found = look_up(found, negs, "neg_tok")

    base = F.col("w").cast("long") * F.coalesce(F.col("iw"), F.lit(NEUTRAL_WEIGHT)).cast("long")
    # greatest/least skip NULLs, so anchor rows (no polar word) are guarded.
    clamped = F.least(F.greatest(base, F.lit(-PHRASE_LIMIT)), F.lit(PHRASE_LIMIT))
    polarity = F.when(F.col("w").isNotNull(), clamped * F.coalesce(F.col("nw"), F.lit(NEUTRAL_WEIGHT)).cast("long"))
    head = F.when(F.col("nw").isNotNull(), F.col("neg_tok")).when(F.col("iw").isNotNull(), F.col("prev1")).otherwise(
        F.col("tok")
    )
    return found.select(
        *keys,
        "position",
        head.alias("head"),
        F.col("tok").alias("polar_word"),
        polarity.cast("long").alias("polarity"),
    )


def phrases(texts: DataFrame, keys: Sequence[str], text_col: str, lexicon: DataFrame) -> DataFrame:
    """One row per sentiment-bearing phrase of each text.

    Output: ``keys``, ``position`` (1-based index of the polar token),
    ``head``, ``polar_word`` and ``polarity`` (v, a bigint in millionths).
    """
    return _candidates(texts, list(keys), text_col, lexicon, anchors=False)


def score_texts(texts: DataFrame, keys: Sequence[str], text_col: str, lexicon: DataFrame) -> DataFrame:
    """Score every text: ``keys``, sentiment_score, sentiment_label, positive_words, negative_words.

    ``keys`` must be unique in ``texts``.  Every input text gets one row;
    empty or NULL text scores 0.0, Neutral, with empty word lists.  One
    aggregation on the keys; each text's rows come from one input row, so
    the partial aggregation completes each text before the shuffle.
    """
    keys = list(keys)
    rows = _candidates(texts, keys, text_col, lexicon, anchors=True)
    agg = rows.groupBy(*keys).agg(
        F.sum("polarity").alias("total"),
        F.count("polarity").alias("n"),
        F.collect_set(F.when(F.col("polarity") > 0, F.col("head"))).alias("pos"),
        F.collect_set(F.when(F.col("polarity") < 0, F.col("head"))).alias("neg"),
    )
    score = F.when(F.col("n") > 0, F.col("total").cast("double") / (F.col("n").cast("double") * F.lit(1e6))).otherwise(
        F.lit(0.0)
    )
    return agg.select(
        *keys,
        score.alias("sentiment_score"),
        sentiment_label(F.coalesce(F.col("total"), F.lit(0))).alias("sentiment_label"),
        join_words(F.col("pos")).alias("positive_words"),
        join_words(F.col("neg")).alias("negative_words"),
    )
