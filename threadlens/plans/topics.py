"""Find what the communities talk about, and follow each topic's volume and mood by week."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.time import epoch_to_timestamp
from threadlens.operators.feed_state import latest_comments
from threadlens.operators.sentiment import score_texts, tokens
from threadlens.session import new_run_dir
from threadlens.sources import lake, tables

TOPICS = 10
VOCABULARY = 1 << 15  # bounds the word list and the model on the driver
LEAST_COMMENTS = 3  # a rarer word says nothing about a topic
GREATEST_SHARE = 0.15  # a word in more comments than this belongs to no topic
TRAINING_TEXTS = 20_000  # texts in each training step
STEPS = 40
REMOVED = ["[deleted]", "[removed]"]


def topic_words(texts: DataFrame) -> list[str]:
    """The commonest words of ``texts`` (``terms``) that are neither too rare nor too common, at most ``VOCABULARY``."""
    counts = texts.select(F.explode(F.array_distinct("terms")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    most = GREATEST_SHARE * texts.count()
    useful = counts.where((F.col("n") >= LEAST_COMMENTS) & (F.col("n") <= most))
    return [r.word for r in useful.orderBy(F.desc("n"), "word").limit(VOCABULARY).collect()]


def fit_topics(texts: DataFrame, k: int = TOPICS) -> PipelineModel | None:
    """Learn ``k`` topics from ``terms``; None if no word can be used.

    Each step learns from a random part of the texts, so that training takes as long on any number of them."""
    words = topic_words(texts)
    if not words:
        return None
    counter = CountVectorizerModel.from_vocabulary(words, inputCol="terms", outputCol="counts")
    counts = lake.stored(counter.transform(texts).select("counts"), "word_counts")  # read in every step
    share = min(1.0, TRAINING_TEXTS / max(1, counts.count()))
    topics = LDA(
        k=k,
        featuresCol="counts",
        topicDistributionCol="shares",
        optimizer="online",
        maxIter=STEPS,
        subsamplingRate=share,
        # Early steps move far; with the default offset the topics would hardly leave their random start.
        learningOffset=2.0,
        learningDecay=0.51,
        # A comment is short and mostly about one thing.
        docConcentration=[0.05],
        topicConcentration=0.05,
        optimizeDocConcentration=False,
        seed=1,
    )
    return PipelineModel([counter, topics.fit(counts)])


def leading_words(spark: SparkSession, model: PipelineModel, n: int = 20) -> DataFrame:
    """``topic, place, word, weight`` of each topic's ``n`` weightiest words."""
    counter, topics = model.stages
    found = topics.describeTopics(n).select((F.col("topic") + 1).alias("topic"), F.posexplode(F.arrays_zip("termIndices", "termWeights")))
    names = spark.createDataFrame(list(enumerate(counter.vocabulary)), "termIndices int, word string")
    found = found.select("topic", (F.col("pos") + 1).alias("place"), "col.termIndices", F.col("col.termWeights").alias("weight"))
    return found.join(names, "termIndices").select("topic", "place", "word", "weight")


def label_topics(model: PipelineModel | None, texts: DataFrame) -> DataFrame:
    """Append ``topic`` (from 1) and ``weight``, its share of the text; both null for texts without any of the model's words."""
    if model is None:
        return texts.withColumns({"topic": F.lit(None).cast("int"), "weight": F.lit(None).cast("double")})
    shares = vector_to_array("shares")
    found = model.transform(texts).withColumn("weight", F.when(F.aggregate(shares, F.lit(0.0), lambda a, x: a + x) > 0, F.array_max(shares)))
    return found.withColumn("topic", F.array_position(shares, F.col("weight")).cast("int")).select(*texts.columns, "topic", "weight")


def weekly_topics(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``topic, week, n_comments, avg_score`` of labelled comments (``comment_id, body, created_time, topic``)."""
    labelled = comments.where(F.col("topic").isNotNull())
    scores = score_texts(labelled.select("comment_id", "body"), ["comment_id"], "body", lexicon)
    weeks = labelled.select("comment_id", "topic", F.date_trunc("week", "created_time").cast("date").alias("week"))
    return (
        weeks.join(scores.select("comment_id", "sentiment_score"), "comment_id")
        .groupBy("topic", "week")
        .agg(F.count("*").alias("n_comments"), F.avg("sentiment_score").alias("avg_score"))
    )


def discussion_topics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn the topics of all comments and label each comment with the one that fits best.

    Below ``out_dir`` (a fresh folder by default) it writes ``model``, which labels later
    comments without training, ``leading_words`` of each topic, the labelled ``comments``,
    and ``weeks`` with each topic's comments and mean lexicon score.
    """
    out = out_dir or new_run_dir(spark, "discussion_topics")
    comments = latest_comments(tables.comment_feed(spark, tables_dir), ["body", "created_utc"]).select(
        F.col("id").alias("comment_id"), "body", epoch_to_timestamp(F.col("created_utc")).alias("created_time")
    )
    terms = F.when(F.col("body").isin(REMOVED), F.array().cast("array<string>")).otherwise(tokens(F.col("body")))
    texts = lake.stored(comments.withColumn("terms", terms), "comment_words")
    model = fit_topics(texts)
    if model is not None:
        model.write().overwrite().save(f"{out}/model")
        lake.write_parquet(leading_words(spark, model), f"{out}/leading_words")
    lake.write_parquet(label_topics(model, texts).drop("terms"), f"{out}/comments")
    labelled = spark.read.parquet(f"{out}/comments")
    lake.write_parquet(weekly_topics(labelled, tables.sentiment_lexicon(spark, tables_dir)), f"{out}/weeks")
    return labelled.select("comment_id", "topic", "weight")
