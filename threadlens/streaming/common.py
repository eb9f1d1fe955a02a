"""Stream sources, triggers and idempotent per-batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from threadlens.session import ensure_utc

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large operator state on local disk (RocksDB) rather than in the JVM
    heap, unless the session already chose a state store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if key not in spark.conf.getAll:
        spark.conf.set(key, ROCKSDB_PROVIDER)


def file_stream(
    spark: SparkSession, source: str, schema: T.StructType, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet file stream over ``source`` with a fixed schema."""
    ensure_utc(spark)
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def table_stream(
    spark: SparkSession, tables_dir: str, name: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a table of a tables folder, whether it is a dataset folder or a single file.

    A file stream accepts a single file only through a path pattern, so the
    last letter of the name is written as one.  A missing table is an error.
    """
    ensure_utc(spark)
    root = tables_dir.rstrip("/")
    spark.read.schema(schema).parquet(f"{root}/{name}.parquet")
    pattern = f"{root}/{name[:-1]}[{name[-1]}].parquet"
    return file_stream(spark, pattern, schema, max_files_per_trigger=max_files_per_trigger)


def run_available(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process everything available now, then stop."""
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's output as partition ``batch_id`` of a changelog.

    Overwriting that exact partition makes a replayed batch (after a crash
    between the write and the checkpoint commit) replace its own output
    instead of adding to it.
    """
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={batch_id}")


def read_changelog(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batches of a changelog (empty if no batch has been written)."""
    try:
        return spark.read.schema(schema).parquet(root)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


# Changelog compaction --------------------------------------------------------
#
# A changelog folder holds one partition per micro-batch.  Compaction folds
# every batch so far into a base snapshot written beside it, under
# ``<changelog>_compacted/through=<batch id>``; readers then read the newest
# base plus only the batches after it, so reads stop growing with history.
# Nothing is deleted: older batches and bases stay until retention removes them.


def _base_root(root: str) -> str:
    return f"{root.rstrip('/')}_compacted"


def latest_base(spark: SparkSession, root: str) -> int | None:
    """Greatest batch id folded into a base snapshot, or None."""
    marker = T.StructType([T.StructField("through", T.LongType())])
    bases = read_changelog(spark, _base_root(root), marker)
    top = bases.agg(F.max("through")).first()[0]
    return None if top is None else int(top)


def read_current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest base snapshot plus the batches written after it."""
    through = latest_base(spark, root)
    batches = read_changelog(spark, root, schema)
    if through is None:
        return batches
    base = spark.read.schema(schema).parquet(f"{_base_root(root)}/through={through}")
    return base.unionByName(batches.where(F.col("batch_id") > F.lit(through)))


def compact(spark: SparkSession, root: str, schema: T.StructType, fold) -> int | None:
    """Fold the changelog so far into a new base snapshot; returns its batch id.

    ``fold`` maps the current rows to rows of the same schema (without
    ``batch_id``) holding the same information, e.g. one row per key.
    """
    batches = read_changelog(spark, root, schema)
    top = batches.agg(F.max("batch_id")).first()[0]
    if top is None or top == latest_base(spark, root):
        return latest_base(spark, root)
    current = read_current(spark, root, schema).where(F.col("batch_id") <= F.lit(top))
    folded = fold(current.drop("batch_id")).withColumn("batch_id", F.lit(int(top)).cast("long"))
    folded.select(*schema.fieldNames()).write.mode("overwrite").parquet(f"{_base_root(root)}/through={int(top)}")
    return int(top)


def compact_when_due(spark: SparkSession, root: str, schema: T.StructType, fold) -> int | None:
    """Compact once the batches after the newest base hold as many rows as the base.

    Without a base the first batch counts as one.  Each base is then about twice
    the one before, so all copies together stay in proportion to the table
    however often the job runs.  Returns the newest base's batch id, if any.
    """
    current = read_current(spark, root, schema)
    base = latest_base(spark, root)
    start = base if base is not None else current.agg(F.min("batch_id")).first()[0]
    later = F.col("batch_id") > F.lit(start)
    held, added = current.agg(F.count_if(~later), F.count_if(later)).first()
    return compact(spark, root, schema, fold) if added and added >= held else base
