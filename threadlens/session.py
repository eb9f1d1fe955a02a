"""Session helpers: UTC time zone and a shared scratch folder.

Jobs that write intermediate or output tables need a folder every executor
can reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``;
we read it from the session and never invent a machine-local folder when it
is set.  Only when it is unset (a local session, a test) do we fall back to a
folder under the session's warehouse directory, which is the location Spark
itself uses for managed tables.  On any other master an unset folder is an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_FALLBACK_SUBDIR = "_threadlens_scratch"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: all forum times are UTC instants."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        return None


def scratch_root(spark: SparkSession) -> str:
    """Return the shared folder for this session's written tables.

    Order: ``spark.checkpoint.dir`` from the session config, the context's
    checkpoint folder, then ``<warehouse>/_threadlens_scratch``.  In the last
    case the folder is also registered as the context checkpoint folder so
    that ``DataFrame.checkpoint()`` works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or _context_checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    if not spark.conf.get("spark.master", "local").startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")
    root = f"{warehouse}/{_FALLBACK_SUBDIR}"
    try:
        spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """A fresh, unique folder below the scratch root for one job run."""
    return f"{scratch_root(spark)}/{job_name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: register the shared checkpoint
    folder with the context when the session has not done so."""
    try:
        sc = spark.sparkContext
    except Exception:
        return
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{scratch_root(spark)}/checkpoints")
