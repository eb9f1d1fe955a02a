"""Column profiles of the raw tables' runs, and how each run differs from the one before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN = ["community", "run_id"]
EMPTY_TEXTS = ["", "['']"]


def _measures(column: T.StructField) -> Column:
    value = F.col(column.name)
    empty = F.count_if(value.isin(EMPTY_TEXTS)) if isinstance(column.dataType, T.StringType) else F.lit(0)
    return F.struct(
        F.lit(column.name).alias("column_name"),
        F.count_if(value.isNull()).cast("long").alias("n_null"),
        empty.cast("long").alias("n_empty"),
        F.min(value).cast("string").alias("min_value"),
        F.max(value).cast("string").alias("max_value"),
    )


def _digest(column: T.StructField) -> Column:
    value = F.col(column.name)
    if isinstance(column.dataType, T.DoubleType):
        value = value + F.lit(0.0)  # -0.0 and 0.0 are one value
    return F.struct(F.lit(column.name).alias("column_name"), F.md5(value.cast("string")).alias("value"))


def profile_runs(rows: DataFrame) -> DataFrame:
    """One row per (community, run) of ``rows`` and per other column.

    Distinct values are counted by their digests, so that long texts don't travel.
    """
    columns = [f for f in rows.schema.fields if f.name not in RUN]
    totals = rows.groupBy(*RUN).agg(F.count("*").alias("n_rows"), F.array(*map(_measures, columns)).alias("columns"))
    totals = totals.select(*RUN, "n_rows", F.inline("columns"))
    values = rows.select(*RUN, F.inline(F.array(*map(_digest, columns))))
    distinct = values.groupBy(*RUN, "column_name").agg(F.count_distinct("value").alias("n_distinct"))
    return totals.join(distinct, [*RUN, "column_name"]).select(
        *RUN, "column_name", "n_rows", "n_null", "n_empty", "n_distinct", "min_value", "max_value"
    )


def compare_runs(profiles: DataFrame) -> DataFrame:
    """Add ``prev_run_id``, ``rows_ratio`` and ``null_share_change`` against the community's run before."""
    runs = Window.partitionBy("table_name", "community", "column_name").orderBy("run_id")
    null_share = F.col("n_null") / F.col("n_rows")
    return profiles.select(
        "*",
        F.lag("run_id").over(runs).alias("prev_run_id"),
        (F.col("n_rows") / F.lag("n_rows").over(runs)).alias("rows_ratio"),
        (null_share - F.lag(null_share).over(runs)).alias("null_share_change"),
    )
