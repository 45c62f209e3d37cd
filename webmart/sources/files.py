"""The few file operations that Spark has no DataFrame call for, in any file system that Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    files, where = _open(spark, path)
    return files.exists(where)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, sorted; none if there is no such folder."""
    files, where = _open(spark, path)
    return sorted(entry.getPath().getName() for entry in files.listStatus(where)) if files.exists(where) else []


def create(spark: SparkSession, path: str) -> bool:
    """Create an empty file in one step; False if it is there already."""
    files, where = _open(spark, path)
    return not files.exists(where) and files.createNewFile(where)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Give a file another name in one step."""
    files, where = _open(spark, source)
    if not files.rename(where, spark._jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"cannot move {source} to {target}")


def make_folder(spark: SparkSession, path: str) -> None:
    files, where = _open(spark, path)
    files.mkdirs(where)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling run has made itself."""
    files, where = _open(spark, path)
    files.delete(where, True)
