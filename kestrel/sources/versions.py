"""Tables published as whole versions, so that readers always find a complete one.

Each write goes to a new ``v=<number>`` folder under the table's path and counts once Spark has
marked it complete. A failed write leaves the version before it in place. Old versions stay until
a retention job removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _folder(spark: SparkSession, path: str) -> tuple:
    """A Hadoop path and the file system that holds it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def children(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder; none if there is no such folder."""
    folder, files = _folder(spark, path)
    return [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []


def make_folder(spark: SparkSession, path: str) -> None:
    folder, files = _folder(spark, path)
    files.mkdirs(folder)


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Version numbers under ``path``, and whether each is complete."""
    return {int(name[2:]): "_SUCCESS" in children(spark, f"{path}/{name}") for name in children(spark, path) if name.startswith("v=")}


def latest_version(spark: SparkSession, path: str) -> int:
    """The number of the newest complete version of the table at ``path``, 0 if there is none yet."""
    return max((number for number, done in _versions(spark, path).items() if done), default=0)


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the table at ``path``; ``None`` if there is none yet."""
    number = latest_version(spark, path)
    return spark.read.parquet(f"{path}/v={number}") if number else None


def publish(df: DataFrame, path: str) -> None:
    """Write ``df`` as the next version of the table at ``path``. It may read the version before."""
    df.write.parquet(f"{path}/v={max(_versions(df.sparkSession, path), default=0) + 1}")
