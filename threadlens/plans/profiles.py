"""Watch the daily loads: profile every run of the raw tables once and compare it with the run before."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.operators.latest import latest_by
from threadlens.operators.profiles import RUN, compare_runs, profile_runs
from threadlens.session import new_run_dir
from threadlens.sources import lake, tables
from threadlens.streaming.common import read_changelog, write_batch
from threadlens.streaming.jobs import next_batch_id

RAW_TABLES = ["raw_submissions", "raw_comments", "raw_sentiments"]
PROFILE_KEY = ["table_name", *RUN, "column_name"]
PROFILES = T.StructType(
    [T.StructField(c, T.StringType()) for c in PROFILE_KEY]
    + [T.StructField(c, T.LongType()) for c in ["n_rows", "n_null", "n_empty", "n_distinct"]]
    + [T.StructField(c, T.StringType()) for c in ["min_value", "max_value"]]
    + [T.StructField("batch_id", T.LongType())]
)


def stored_profiles(spark: SparkSession, profiles_dir: str) -> DataFrame:
    """The newest stored profile of every run and column."""
    return latest_by(read_changelog(spark, profiles_dir, PROFILES), PROFILE_KEY, ["batch_id"]).drop("batch_id")


def _unprofiled(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Rows of the runs that have no profile, or had another number of rows when profiled."""
    sizes = rows.groupBy(*RUN).agg(F.count("*").alias("n_rows"))
    new = sizes.join(known.select(*RUN, "n_rows").distinct(), [*RUN, "n_rows"], "left_anti")
    # Stored, so that Spark knows the size of this short list when it plans the join.
    return rows.join(lake.stored(new.select(*RUN), "runs_to_profile"), RUN, "left_semi")


def profile_loaded_runs(spark: SparkSession, tables_dir: str, profiles_dir: str | None = None, again: bool = False) -> DataFrame:
    """Profiles of all runs, each compared with the community's run before.

    With the ``profiles_dir`` of an earlier call only new runs, and runs that were loaded
    once more, are profiled.  ``again`` profiles all, e.g. after rows were changed in place.
    """
    path = profiles_dir or new_run_dir(spark, "run_profiles")
    known = stored_profiles(spark, path)
    found = []
    for name in RAW_TABLES:
        rows = tables.read_table(spark, tables_dir, name)
        if profiles_dir and not again:
            rows = _unprofiled(rows, known.where(F.col("table_name") == name))
        found.append(profile_runs(rows).select(F.lit(name).alias("table_name"), "*"))
    write_batch(reduce(DataFrame.unionByName, found), path, next_batch_id(spark, path))
    return compare_runs(stored_profiles(spark, path))
