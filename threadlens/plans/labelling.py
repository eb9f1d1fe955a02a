"""Learn the upstream scorer's labels from comments it has scored, and label those it never saw."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.text import unwrap_list_text
from threadlens.operators.latest import latest_by
from threadlens.operators.sentiment import tokens
from threadlens.operators.sentiment_reports import comment_texts
from threadlens.session import new_run_dir
from threadlens.sources import tables

FEATURES = 1 << 15


def labelled_comments(raw_comments: DataFrame, raw_sentiments: DataFrame) -> DataFrame:
    """``comment_id, text, upstream_label, held_out`` of the stored comments that
    the upstream scorer has labelled, each from its newest run."""
    texts = latest_by(raw_comments.select("comment_id", "run_id", "comment_text"), ["comment_id"], ["run_id"])
    labels = upstream_labels(raw_sentiments)
    return texts.join(labels, "comment_id").select(
        "comment_id",
        unwrap_list_text(F.col("comment_text")).alias("text"),
        "upstream_label",
        F.right(F.md5("comment_id"), F.lit(1)).isin("0", "1", "2").alias("held_out"),
    )


def upstream_labels(raw_sentiments: DataFrame) -> DataFrame:
    """The newest upstream label of every scored comment."""
    scored = raw_sentiments.where(F.col("reddit_obj_type") == "comment")
    scored = scored.select(F.col("reddit_obj_id").alias("comment_id"), "run_id", F.col("sentiment_label").alias("upstream_label"))
    return latest_by(scored, ["comment_id"], ["run_id"]).drop("run_id")


def fit_labels(examples: DataFrame) -> PipelineModel:
    """Fit a multinomial logistic regression on hashed words.

    The penalty drives the weights of words without mood to zero."""
    label = StringIndexer(inputCol="upstream_label", outputCol="label").fit(examples)
    stages = [
        HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES),
        LogisticRegression(family="multinomial", regParam=0.001, elasticNetParam=1.0, maxIter=80),
        IndexToString(inputCol="prediction", outputCol="predicted_label", labels=label.labels),
    ]
    return Pipeline(stages=stages).fit(label.transform(examples.withColumn("terms", tokens(F.col("text")))))


def predict_labels(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Append ``predicted_label`` to rows with a ``text``."""
    found = model.transform(texts.withColumn("terms", tokens(F.col("text"))))
    return found.select(*texts.columns, "predicted_label")


def learn_upstream_labels(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train on the labelled comments that are not held out, store the model, then
    label the held-out comments and all feed comments without an upstream label.

    Later runs can load the model from ``model_dir`` with ``PipelineModel.load``.
    """
    sentiments = tables.raw_sentiments(spark, tables_dir)
    examples = labelled_comments(tables.raw_comments(spark, tables_dir), sentiments)
    unseen = comment_texts(tables.comment_feed(spark, tables_dir)).join(upstream_labels(sentiments), "comment_id", "left_anti")
    unseen = unseen.select(
        "comment_id", F.col("body").alias("text"), F.lit(None).cast("string").alias("upstream_label"), F.lit(False).alias("held_out")
    )
    path = model_dir or new_run_dir(spark, "upstream_labels")
    fit_labels(examples.where(~F.col("held_out"))).write().overwrite().save(path)
    rows = examples.where("held_out").unionByName(unseen)
    return predict_labels(PipelineModel.load(path), rows).select("comment_id", "held_out", "upstream_label", "predicted_label")
