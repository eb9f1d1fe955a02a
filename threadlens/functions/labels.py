"""Sentiment labels and word-list formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "Positive"
NEUTRAL = "Neutral"
NEGATIVE = "Negative"


def sentiment_label(score: Column) -> Column:
    """Above 0 is Positive, exactly 0 Neutral, anything else Negative."""
    return F.when(score > 0, F.lit(POSITIVE)).when(score == 0, F.lit(NEUTRAL)).otherwise(F.lit(NEGATIVE))


def join_words(words: Column) -> Column:
    """Sorted distinct words joined by ', '; no words gives ''."""
    return F.coalesce(F.array_join(F.array_sort(F.array_distinct(words)), ", "), F.lit(""))
