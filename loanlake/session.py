"""Session helpers: building a session and finding a shared folder for job output.

Jobs that write intermediate tables or results put them under the folder the cluster names
in `spark.checkpoint.dir`. A local session without that setting gets a private folder,
which is also set as the checkpoint folder so `DataFrame.checkpoint()` works.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


# Settings the jobs are designed for on a cluster. Shuffle partitions start high and adaptive
# execution coalesces them to the advisory size, so one setting serves small and huge runs;
# skewed partitions (the hot industry code, the largest lender) are split; file splits stay
# at a size an executor core reads comfortably. Pass them to the session builder or
# spark-submit; the library itself changes settings only while it writes or starts a stream.
CLUSTER_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session with the cluster settings, sized for one machine (no UI)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("loanlake")
    for key, value in CLUSTER_CONF.items():
        builder = builder.config(key, value)
    return (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.files.maxPartitionBytes", "128m")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


# Folders to which one task writes at the same time. Only a task that meets more sorts the rest of its rows.
OPEN_FOLDERS = 16
OPEN_FOLDERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def writing_unsorted(spark: SparkSession) -> Iterator[None]:
    """Let tasks write rows to their partition folders as they come.

    Spark sorts each task's rows by folder otherwise. A task that holds a large delivered file would keep
    all of it in memory or spill it, though its rows go to one folder. The session's setting is put back.
    """
    usual = spark.conf.get(OPEN_FOLDERS_KEY)
    spark.conf.set(OPEN_FOLDERS_KEY, str(max(OPEN_FOLDERS, int(usual))))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FOLDERS_KEY, usual)


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; a private one only in a local session that names none.

    `spark.checkpoint.dir` cannot be changed on a running session, so a session without it
    gets its checkpoint folder set on the SparkContext instead, which later calls find.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root and not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
    if not root:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loanlake-"))
        root = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root, one per call."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def fresh_name(label: str) -> str:
    """A new catalog-safe table name, one per call."""
    return f"{label}_{uuid.uuid4().hex[:12]}"
