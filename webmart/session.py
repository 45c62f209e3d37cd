"""Table access and shared working folders.

Jobs that write (landing folders, raw tables, marts, stream checkpoints) put
their files under the shared folder named by ``spark.checkpoint.dir``. Every
run takes a fresh sub-folder, so a job never touches files it did not make.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from webmart import schema as S


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_raw_events(spark: SparkSession, data_dir: str, name: str = "landed_events") -> DataFrame:
    """Read raw events with the declared 14-column schema, matched by name."""
    return spark.read.schema(S.RAW_SCHEMA).parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_redeliveries(spark: SparkSession, data_dir: str, name: str = "event_redeliveries") -> DataFrame:
    """Read re-exported days: delivery id and arrival time, then the raw columns."""
    return spark.read.schema(S.REDELIVERY_SCHEMA).parquet(os.path.join(data_dir, f"{name}.parquet"))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any file system that Spark reads."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(jvm_path) and files.getFileStatus(jvm_path).isDirectory()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. A local session without it gets a
    fresh folder of its own; a cluster session without it is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    root = tempfile.mkdtemp(prefix="webmart-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable (reliable checkpoints only)."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(shared_root(spark), "checkpoints"))


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    path = os.path.join(shared_root(spark), "webmart", f"{label}-{uuid.uuid4().hex[:12]}")
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
