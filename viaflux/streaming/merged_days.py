"""Results per day that micro-batches merge into, without a state store.

A day's rows lie in one folder for each batch that touched the day. A batch
reads the newest version of the days it touches, merges its own rows in and
writes the next version; readers take the newest version of every day. So a
batch costs as much as the days it touches, however long the stream has run,
and rows of any age still count. A batch that runs again after a failure
merges into the same earlier version and replaces its own.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viaflux.workspace import names_in, overwrite_partitions, remove_made_folder


class MergedDays:
    """Versions of every day in ``path``, a folder of its own.

    ``schema`` names the columns, the day (text, ``yyyy-MM-dd``) among them.
    ``merge`` turns rows of several versions into one row per key.
    """

    def __init__(self, spark: SparkSession, path: str, day: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.path = path
        self.day = day
        self.schema = schema
        self._merge = merge
        self._made: set[str] = set()

    def _versions(self, day: str) -> dict[int, str]:
        folder = f"{self.path}/{self.day}={day}"
        return {int(name.split("=")[1]): f"{folder}/{name}" for name in names_in(self.spark, folder)}

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*folders)
        return rows.drop("version")

    def merge_in(self, rows: DataFrame, days: list[str], version: int) -> DataFrame:
        """Merge the rows of one batch into ``days``; returns those days as they now are.

        ``days`` are those of ``rows``, a handful for a minute of new data.
        Versions must grow from batch to batch.
        """
        held = {day: self._versions(day) for day in days}
        before = {day: max((v for v in versions if v < version), default=None) for day, versions in held.items()}
        earlier = self._read([held[day][v] for day, v in before.items() if v is not None])
        merged = self._merge(rows.unionByName(earlier)).withColumn("version", F.lit(version))
        overwrite_partitions(merged, self.path, self.day, "version")
        for day, v in before.items():
            # The version just merged stays for a batch that runs again; those before it are done with.
            for old in [folder for number, folder in held[day].items() if v is not None and number < v]:
                if old in self._made:
                    remove_made_folder(self.spark, old)
                    self._made.discard(old)
            self._made.add(f"{self.path}/{self.day}={day}/version={version}")
        return self.rows(days)

    def rows(self, days: list[str] | None = None) -> DataFrame:
        """The newest version of ``days``, or of all."""
        if days is None:
            days = [name.split("=")[1] for name in names_in(self.spark, self.path) if "=" in name]
        versions = [self._versions(day) for day in days]
        return self._read([found[max(found)] for found in versions if found])
