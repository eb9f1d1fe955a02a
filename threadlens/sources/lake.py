"""Sinks and their readers: run snapshots as CSV, raw tables and fact tables.

CSV options are fixed so that awkward text survives a round trip: values are
quoted and doubled-quote escaped, outer white space is kept, and multi-line
values are read back whole.  Timestamps are written as UTC text with
microseconds; reading also accepts whole-second text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.session import new_run_dir

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}

# Text columns that CSV cannot tell apart from NULL; read back as ''.
TEXT_COLUMNS = {
    "submission_title",
    "submission_text",
    "comment_text",
    "positive_words",
    "negative_words",
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write CSV with a header; with partition columns and overwrite mode only
    the partitions present in ``df`` are replaced."""
    writer = df.write.mode(mode).options(**CSV_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.csv(path)


def coalesce_text(df: DataFrame) -> DataFrame:
    """Read back NULL body, title and word-list text as '' (CSV cannot tell them apart)."""
    return df.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) if c in TEXT_COLUMNS else F.col(c) for c in df.columns]
    )


# Characters escaped in partition folder names (key=value), as %XX.
_PATH_SPECIAL = set('"#%\'*/:=?\\\x7f{[]^')


def escape_partition_value(value: str) -> str:
    return "".join(f"%{ord(ch):02X}" if ch in _PATH_SPECIAL or ord(ch) < 0x20 else ch for ch in value)


def partition_path(root: str, values: dict[str, str]) -> str:
    """Folder of one partition of a table partitioned by ``values``' keys, in order."""
    return "/".join([root.rstrip("/")] + [f"{k}={escape_partition_value(v)}" for k, v in values.items()])


def replace_partition(df: DataFrame, root: str, values: dict[str, str], fmt: str = "parquet") -> None:
    """Replace one partition's files with ``df`` (without the partition columns).

    Unlike dynamic partition overwrite this also empties the partition when
    ``df`` has no rows, so a rerun that selects nothing still replaces the
    earlier run.
    """
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(partition_path(root, values))
    else:
        writer.format(fmt).save(partition_path(root, values))


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    dynamic: bool = False,
) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_day_partitioned(df: DataFrame, path: str, time_column: str, cluster_column: str) -> None:
    """Rebuild a fact table in full, partitioned by the UTC day of ``time_column``
    with rows clustered by ``cluster_column`` inside each day.

    Range partitioning on (day, cluster column, all other columns) spreads a
    busy day over several tasks instead of sending it to one, and keeps each
    task's output a contiguous, label-ordered slice of a day.
    """
    day = F.to_date(F.col(time_column)).alias("created_date")
    with_day = df.select("*", day)
    laid_out = with_day.repartitionByRange("created_date", cluster_column, *df.columns[:2]).sortWithinPartitions(
        "created_date", cluster_column
    )
    laid_out.write.mode("overwrite").partitionBy("created_date").parquet(path)


def read_day_partitioned(spark: SparkSession, path: str, schema: T.StructType, keep_day: bool = False) -> DataFrame:
    """Read a day-partitioned fact with its fixed schema (an empty fact reads as empty).

    With ``keep_day`` the ``created_date`` partition column is kept, so
    filters on it prune whole days from the scan.
    """
    full = T.StructType(schema.fields + [T.StructField("created_date", T.DateType())])
    df = spark.read.schema(full).parquet(path)
    return df if keep_day else df.select(*schema.fieldNames())


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the session's shared scratch root and read it back.

    This cuts lineage, so iterative jobs survive lost executors.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
