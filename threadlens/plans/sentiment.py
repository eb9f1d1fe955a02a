"""Lexicon sentiment jobs over the comment feed and the raw run tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators import sentiment_reports as reports
from threadlens.operators import trends
from threadlens.operators.polarity import score_polarity
from threadlens.sources import tables


def text_sentiment_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon score, label and word lists of every comment's latest body."""
    return reports.text_sentiment_scores(tables.comment_feed(spark, tables_dir), tables.sentiment_lexicon(spark, tables_dir))


def sentiment_assessments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sentiment-bearing phrase in every comment, with head and polarity."""
    return reports.sentiment_assessments(tables.comment_feed(spark, tables_dir), tables.sentiment_lexicon(spark, tables_dir))


def top_sentiment_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Words that most often lead positive and negative phrases."""
    return reports.top_sentiment_words(
        tables.comment_feed(spark, tables_dir), tables.sentiment_lexicon(spark, tables_dir), k
    )


def scorer_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the upstream scorer's labels agree with the lexicon's."""
    return reports.scorer_agreement(
        tables.raw_submissions(spark, tables_dir),
        tables.raw_comments(spark, tables_dir),
        tables.raw_sentiments(spark, tables_dir),
        tables.sentiment_lexicon(spark, tables_dir),
    )


def pretrained_model_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every stored post and comment body by the pretrained polarity lexicon.

    Each object is scored once, with the text of its newest run.
    """
    texts = reports.latest_run_texts(tables.raw_submissions(spark, tables_dir), tables.raw_comments(spark, tables_dir))
    return score_polarity(texts, ["reddit_obj_type", "reddit_obj_id"], "text", tables.polarity_lexicon(spark, tables_dir))


def sentiment_by_community_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly comment sentiment per community."""
    return reports.sentiment_by_community_week(
        tables.post_feed(spark, tables_dir),
        tables.comment_feed(spark, tables_dir),
        tables.sentiment_lexicon(spark, tables_dir),
    )


def mood_shift_alerts(
    spark: SparkSession, tables_dir: str, window_days: int = 28, min_days: int = 14, threshold: float = 3.0
) -> DataFrame:
    """Days on which a community's mood breaks from the preceding four weeks."""
    return trends.mood_shift_alerts(
        tables.post_feed(spark, tables_dir),
        tables.comment_feed(spark, tables_dir),
        tables.sentiment_lexicon(spark, tables_dir),
        window_days,
        min_days,
        threshold,
    )


def trending_terms(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Words that gained most in each community from one week to the next, and the mood around them."""
    return trends.trending_terms(
        tables.post_feed(spark, tables_dir), tables.comment_feed(spark, tables_dir), tables.sentiment_lexicon(spark, tables_dir), k
    )
