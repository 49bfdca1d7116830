"""Spark session defaults and the shared work folder.

Jobs that persist tables (staging, the mart, incremental loads, streams) write
under the folder named by ``spark.checkpoint.dir``.  On a cluster that setting
must point at shared storage; a local session without it gets a fresh
temporary folder so that tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import math
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "vivero", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    merged = dict(DEFAULT_CONF)
    merged["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    merged.update(conf)
    for key, value in merged.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


#: A task of a shuffle gets about this many rows of the largest table at most.
ROWS_PER_PARTITION = 500_000
#: What a task reads of a large table, from files or from a shuffle.  Rows of orders take few bytes in files.
TASK_SIZE = "16m"
TASK_SIZES = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
_FITTING = threading.Lock()


def fit_shuffles(table: DataFrame) -> None:
    """Let shuffles start with enough partitions for the rows of ``table``.

    With a fixed number of partitions the memory of a task grows with the
    tables.  The number is only ever raised, and adaptive execution joins
    partitions that turn out small.  Unless the session has sizes of its own,
    tasks then also read less at a time, as they keep the groups of all rows
    that they read.
    """
    conf, name = table.sparkSession.conf, "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    wanted = math.ceil(table.count() / ROWS_PER_PARTITION)
    # Tables are also read by several threads at once.
    with _FITTING:
        if wanted > int(conf.get(name, None) or conf.get("spark.sql.shuffle.partitions")):
            conf.set(name, str(wanted))
            for size in TASK_SIZES:
                if conf.get(size, None) is None:
                    conf.set(size, TASK_SIZE)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without the setting gets its own temporary
    folder; on a cluster a missing setting is an error, because a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    root = root or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3, ...) before running jobs that write tables")
    root = tempfile.mkdtemp(prefix="vivero-")
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/vivero/{purpose}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut ``df``'s lineage with a checkpoint in the shared folder, which outlives lost executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared folder and return the written table.

    Later jobs then read the table instead of computing ``df`` again, also
    after executors were lost.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
