"""Sentiment by a pretrained polarity lexicon with modifiers, negations and exclamation marks.

The lexicon is a table ``(word, polarity, subjectivity, intensity, role)``,
unique on ``word``, numbers in hundredths.  A ``modifier`` has a polarity of its
own and multiplies that of the next known word by its intensity; a ``negation``
has none and turns a phrase around.  Other words of a text are unknown.

* A known word (``plain`` or ``modifier``) begins a phrase, unless the known
  word before it is a modifier and all unknown words between are of one or two
  letters: then it joins that phrase ("really is a good").
* The last word of a phrase decides: its polarity and subjectivity, times the
  intensity of the word it joined, held within -1 to 1.
* A negation belongs to the phrase of a modifier that it could have joined
  ("really not good"), else to the next phrase if only one-letter words lie
  between ("not a good").  A negation before a modifier also inverts the
  modifier's intensity: "not very good" is milder than "not good".
* A negated phrase counts -0.5 times its polarity.
* Each exclamation mark after a phrase, up to the next known word, raises its
  polarity by a quarter, within -1 to 1.
* A text's score is the mean over its phrases, 0.0 without any.

Plan: words are exploded, met by the broadcast lexicon, and cut into segments,
each a known word and all up to the next.  Every window and aggregation after
that groups by the text's keys, so texts that arrive partitioned by them (as
from a reduction per key) are shuffled no more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.labels import join_words, sentiment_label
from threadlens.operators.joins import bounded_broadcast

# A word with its contractions, or one exclamation mark.
WORD_PATTERN = r"[\p{L}\p{N}]+(?:'\p{L}+)*|!"

NEGATED = -0.5
EXCLAIMED = 1.25
MILLION = 1_000_000


def _within_one(value: Column) -> Column:
    # NULL stays NULL: greatest and least would skip it.
    return F.when(value.isNotNull(), F.least(F.greatest(value, F.lit(-1.0)), F.lit(1.0)))


def _segments(texts: DataFrame, keys: list[str], text_col: str, lexicon: DataFrame) -> DataFrame:
    """One row per known word of a text, with what lies between it and the next known word.

    Segment 0 holds what stands before the first known word; every text has it or another.
    """
    plain_text = F.translate(F.lower(F.coalesce(F.col(text_col), F.lit(""))), "’", "'")
    words = texts.select(*keys, F.posexplode_outer(F.regexp_extract_all(plain_text, F.lit(WORD_PATTERN), 0)).alias("pos", "word"))
    marked = words.join(bounded_broadcast(lexicon), "word", "left")

    negation = F.coalesce(F.col("role") == "negation", F.lit(False))
    known = F.col("role").isNotNull() & ~negation
    unknown_length = F.when(F.col("role").isNull(), F.length("word"))
    so_far = Window.partitionBy(*keys).orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def of_known(column: str) -> Column:
        return F.max(F.when(known, F.col(column))).alias(column)

    return (
        marked.withColumn("segment", F.count_if(known).over(so_far))
        .groupBy(*keys, "segment")
        .agg(
            of_known("word"),
            of_known("polarity"),
            of_known("subjectivity"),
            of_known("intensity"),
            F.coalesce(F.bool_or(F.col("role") == "modifier"), F.lit(False)).alias("modifies"),
            F.min(F.when(negation, F.col("pos"))).alias("first_negation"),
            F.max(F.when(negation, F.struct("pos", "word"))).alias("last_negation"),
            F.min(F.when(unknown_length > 2, F.col("pos"))).alias("modifier_ends"),
            F.max(F.when(unknown_length > 1, F.col("pos"))).alias("negation_ends"),
            F.count_if(F.col("word") == "!").alias("exclamations"),
        )
    )


def _phrases(segments: DataFrame, keys: list[str]) -> DataFrame:
    """One row per phrase: head, polarity and subjectivity in millionths; NULL ones for segment 0."""
    in_order = Window.partitionBy(*keys).orderBy("segment")
    reaches_next = F.col("modifies") & F.col("modifier_ends").isNull()
    pending = F.when(
        ~reaches_next & (F.col("last_negation.pos") > F.coalesce("negation_ends", F.lit(-1))), F.col("last_negation.word")
    )
    negated_inside = F.col("modifies") & (
        F.col("first_negation") < F.coalesce("modifier_ends", F.lit(2**31 - 1))
    )
    linked = (
        segments.withColumn("joins", F.coalesce(F.lag(reaches_next).over(in_order), F.lit(False)))
        .withColumn("negation", F.lag(pending).over(in_order))
        .withColumn("negated", F.coalesce(negated_inside, F.lit(False)) | F.col("negation").isNotNull())
        .withColumn("strength", F.col("intensity") / 100)
        .withColumn("strength", F.when(F.col("negation").isNotNull(), 1 / F.col("strength")).otherwise(F.col("strength")))
        .withColumn("factor", F.when(F.col("joins"), F.lag("strength").over(in_order)).otherwise(F.lit(1.0)))
        .withColumn("phrase", F.count_if(~F.col("joins")).over(in_order))
    )
    raised = _within_one(F.col("polarity") / 100 * F.col("factor")) * F.pow(F.lit(EXCLAIMED), F.col("exclamations"))
    whole = linked.groupBy(*keys, "phrase").agg(
        F.min_by(F.coalesce("negation", "word"), "segment").alias("head"),
        F.max_by(_within_one(raised), "segment").alias("polarity"),
        F.max_by(_within_one(F.col("subjectivity") / 100 * F.col("factor")), "segment").alias("subjectivity"),
        F.bool_or("negated").alias("negated"),
    )
    # Whole millionths add up to the same sum in any order.
    signed = F.col("polarity") * F.when(F.col("negated"), F.lit(NEGATED)).otherwise(F.lit(1.0))
    return whole.select(
        *keys,
        "phrase",
        "head",
        F.round(signed * MILLION).cast("long").alias("polarity"),
        F.round(F.col("subjectivity") * MILLION).cast("long").alias("subjectivity"),
    )


def score_polarity(texts: DataFrame, keys: Sequence[str], text_col: str, lexicon: DataFrame) -> DataFrame:
    """Score every text: ``keys``, sentiment_score, sentiment_label, positive_words, negative_words, subjectivity.

    ``keys`` must be unique in ``texts``.  The word lists hold the first word of
    each positive and negative phrase.  NULL, empty and unknown texts score 0.0,
    Neutral.
    """
    keys = list(keys)
    # Own names keep key columns apart from those of the words.
    own = [f"_key{i}" for i in range(len(keys))]
    named = texts.select(*[F.col(k).alias(o) for k, o in zip(keys, own)], F.col(text_col).alias("_text"))
    found = _phrases(_segments(named, own, "_text", lexicon), own)
    summed = found.groupBy(*own).agg(
        F.coalesce(F.sum("polarity"), F.lit(0)).alias("total"),
        F.coalesce(F.sum("subjectivity"), F.lit(0)).alias("subjective"),
        F.greatest(F.count("polarity"), F.lit(1)).alias("n"),
        F.collect_set(F.when(F.col("polarity") > 0, F.col("head"))).alias("pos"),
        F.collect_set(F.when(F.col("polarity") < 0, F.col("head"))).alias("neg"),
    )
    return summed.select(
        *[F.col(o).alias(k) for k, o in zip(keys, own)],
        (F.col("total") / F.col("n") / MILLION).alias("sentiment_score"),
        sentiment_label(F.col("total")).alias("sentiment_label"),
        join_words(F.col("pos")).alias("positive_words"),
        join_words(F.col("neg")).alias("negative_words"),
        (F.col("subjective") / F.col("n") / MILLION).alias("subjectivity"),
    )
