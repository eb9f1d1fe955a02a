"""The stored history of posts: every version with its period of validity.

Only the row that starts a version is stored, in the partition of the community
and run it came from.  A version's number and the end of its validity follow from the
versions beside it, so they are worked out on reading, and adding a run never
rewrites what earlier runs stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.functions.keys import row_digest
from threadlens.operators.latest import latest_by
from threadlens.sources import lake, schemas

PARTITIONS = ["community", "valid_from"]
VALUES = [f.name for f in schemas.RAW_SUBMISSIONS.fields if f.name not in ("run_id", "submission_id")]
STORED = T.StructType(
    [f for f in schemas.RAW_SUBMISSIONS.fields if f.name != "run_id"]
    + [T.StructField("digest", T.StringType()), T.StructField("valid_from", T.StringType())]
)


def create(spark: SparkSession, history_dir: str) -> None:
    """Make an empty history unless there is one."""
    lake.write_parquet(spark.createDataFrame([], STORED), history_dir, mode="append", partition_by=PARTITIONS)


def stored(spark: SparkSession, history_dir: str) -> DataFrame:
    """The rows that start a version."""
    # Run ids are digits; without the schema they would be read as numbers.
    return spark.read.schema(STORED).parquet(history_dir)


def add_runs(spark: SparkSession, history_dir: str, runs: DataFrame) -> None:
    """Add one or several loaded runs, given as raw post rows, to the history.

    Each post's rows are compared with the one before, the first with the
    version stored before these runs.  A run's partition is replaced, so adding
    the newest run again changes nothing.  A community's runs must be added in
    order; those of other communities may come before or after.
    """
    first = runs.agg(F.min("run_id")).first()[0]
    if first is None:
        return
    # Copies of a run's row count once.
    rows = latest_by(runs, ["submission_id", "run_id"], []).withColumnRenamed("run_id", "valid_from")
    rows = rows.withColumn("digest", row_digest(*[F.col(c) for c in VALUES]))
    before = stored(spark, history_dir).where(F.col("valid_from") < first)
    before = before.groupBy("submission_id").agg(F.max_by("digest", "valid_from").alias("stored_digest"))
    by_post = Window.partitionBy("submission_id").orderBy("valid_from")
    seen = rows.join(before, "submission_id", "left")
    previous = F.coalesce(F.lag("digest").over(by_post), F.col("stored_digest"))
    starts = seen.withColumn("previous", previous).where(~F.col("digest").eqNullSafe(F.col("previous")))
    lake.write_parquet(
        starts.select(*STORED.fieldNames()).repartitionByRange(*PARTITIONS, "submission_id"),
        history_dir, partition_by=PARTITIONS, dynamic=True,
    )


def versions(spark: SparkSession, history_dir: str) -> DataFrame:
    """Every version of every post; the current one has no ``valid_to``."""
    by_post = Window.partitionBy("submission_id").orderBy("valid_from")
    return stored(spark, history_dir).select(
        "submission_id",
        F.row_number().over(by_post).alias("version"),
        "valid_from",
        F.lead("valid_from").over(by_post).alias("valid_to"),
        *VALUES,
    )
