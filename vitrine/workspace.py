"""Where jobs put intermediate and output data.

Jobs that cut lineage or write results use the shared folder the cluster
names in ``spark.checkpoint.dir``.  A local session without one gets a fresh
temporary folder; on a cluster a missing setting is an error, because a
machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def is_local(spark: SparkSession) -> bool:
    """True for a local-mode session (driver and executors in one JVM)."""
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, configured on the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="vitrine-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/vitrine-runs/{name}-{uuid.uuid4().hex[:12]}"


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that it is computed once."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def to_every_task(df: DataFrame) -> DataFrame:
    """A small table marked to be sent to every task in joins, unless the session has turned that off (threshold -1)."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    return df if threshold.startswith("-") else F.broadcast(df)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure the SparkContext has a checkpoint folder (see ``shared_dir``)."""
    shared_dir(spark)


def exists(spark: SparkSession, folder: str) -> bool:
    """Whether a file or folder exists."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def size(spark: SparkSession, folder: str) -> int:
    """Bytes of the files in a folder, 0 if there is none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.getContentSummary(path).getLength() if store.exists(path) else 0


def reveal(spark: SparkSession, hidden: str, folder: str) -> None:
    """Move a finished folder to its place in one step, so readers see all of it or nothing."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    target = path(folder)
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(target.getParent())
    if not store.rename(path(hidden), target):
        raise OSError(f"could not move {hidden} to {folder}")
