"""Session settings and the shared work folder.

Jobs that must write tables (results, quarantine, stream sinks, checkpoints)
put them under the folder the cluster names in ``spark.checkpoint.dir``.  That
setting is read from the running session; it is only filled in when unset, as
in local runs and tests, in which case a folder under the session's warehouse
directory is used.  Each run takes a fresh sub-folder, so nothing ever has to be
cleared.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: wall-clock timestamps are never shifted by a
# session zone, and AQE re-plans joins and coalesces partitions at runtime.
SESSION_DEFAULTS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Coalesce shuffle partitions to the advisory size, not to the core count.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Arrow batches to and from Python tasks carry whole files (archives,
    # fetched bodies); a smaller cap keeps several concurrent tasks in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 * 1024 * 1024),
}

ARROW_BATCH_BYTES = 16 * 1024 * 1024
# Station-file lines compress to a twelfth or less, so this much of a file is some 200 MB of text.
LINES_SPLIT_BYTES = 16 * 1024 * 1024


def build_session(master: str | None = None, app_name: str = "windmark",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the defaults above; ``master`` is only set when given."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false",
                       **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on (idempotent)."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def limit_arrow_batch_bytes(spark: SparkSession, limit: int = ARROW_BATCH_BYTES) -> None:
    """Lower the session's Arrow batch size cap to ``limit`` bytes (never raises it).

    Jobs that pass whole files through ``mapInPandas`` call this, so a session
    with a small heap still holds one batch per concurrent task.
    """
    _lower(spark, "spark.sql.execution.arrow.maxBytesPerBatch", limit)


def limit_split_bytes(spark: SparkSession, limit: int = LINES_SPLIT_BYTES) -> None:
    """Lower the size of the file parts that one task reads to ``limit`` bytes (never raises it).

    Jobs over station-file lines call this, since a task may hold all the text of its part.
    """
    _lower(spark, "spark.sql.files.maxPartitionBytes", limit)


def _lower(spark: SparkSession, key: str, limit: int) -> None:
    found = re.fullmatch(r"(\d+)([kmgt]?)b?", str(spark.conf.get(key, None)).strip().lower())
    if not found or int(found[1]) << 10 * " kmgt".index(found[2] or " ") > limit:
        spark.conf.set(key, str(limit))


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Uses the session's checkpoint directory, or ``spark.checkpoint.dir`` when
    only the setting is present.  When neither is set, sets the checkpoint
    directory to ``<warehouse>/_windmark`` and uses that.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir") or _conf(spark, "spark.checkpoint.dir")
    if not configured:
        warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
        configured = warehouse.rstrip("/") + "/_windmark"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later reads neither repeat the work nor depend on the executors that did it.
    """
    work_dir(df.sparkSession)
    return df.checkpoint()


def local_path(path: str) -> str:
    """A filesystem path for a ``file:`` URI (for writers that run in Python)."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None
