"""Where jobs keep intermediate tables, checkpoints and landed increments.

Jobs write only below the shared folder the cluster names in
``spark.checkpoint.dir``. Each run takes a fresh, uniquely named subfolder so
runs never overwrite one another; nothing outside it is ever removed. A
session on a local master that names no folder gets a scratch folder of its
own; a cluster session must name one.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class WorkspaceNotConfigured(RuntimeError):
    """Raised when the session names no shared checkpoint folder."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="viaflux-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise WorkspaceNotConfigured(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` from a table of their own, so that later steps don't compute them again.

    The table lies in the folder that all executors share; losing one costs
    nothing that is already written.
    """
    folder = fresh_folder(rows.sparkSession, purpose)
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def overwrite_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    """Replace the partitions present in ``rows`` in the table at ``path``; others stay.

    Rows are first grouped by partition, so that each gets a few files rather
    than one per task.
    """
    (
        rows.hint("rebalance", *columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )


def _located(spark: SparkSession, path: str) -> tuple:
    """A path and its file system, as the cluster's storage layer knows them."""
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark._jsc.hadoopConfiguration()), located


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, and those above it, where absent."""
    files, folder = _located(spark, path)
    files.mkdirs(folder)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder its final name in one step, so that readers see all of it or nothing."""
    files, folder = _located(spark, source)
    if not files.rename(folder, _located(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def remove_made_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself has just made."""
    files, folder = _located(spark, path)
    files.delete(folder, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    files, located = _located(spark, path)
    return files.exists(located)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """The names of the files and folders directly in a folder; none if it doesn't exist."""
    files, folder = _located(spark, path)
    return [entry.getPath().getName() for entry in files.listStatus(folder)] if files.exists(folder) else []


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing was ever written there."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
