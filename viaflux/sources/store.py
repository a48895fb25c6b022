"""The stored tables: ``raw`` (one row per transit) and ``aggr`` (per-minute route rollups).

Both live in one catalog database, as Parquet tables partitioned by their
day column (``raw`` by ``D_Date``, ``aggr`` by ``Date``) and, within a day, by
the load that brought the rows (``Load_Id``). Partitioning by day makes every
day-scoped operation touch only that day's files: a day scan reads its
partitions alone, and a day delete drops them.

Batch jobs all write under one load id. Each micro-batch of a live load has
an id of its own and overwrites its own partitions, so a batch that is run
again after a failure adds nothing twice. Replacing a day leaves one load's
partition in place of all that it had. Every job that writes a day in full
can be rerun and leaves the same tables.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from viaflux.schemas import AGGR, AGGR_COLUMNS, RAW, RAW_COLUMNS

RAW_TABLE = "raw"
AGGR_TABLE = "aggr"
QUARANTINE_TABLE = "extract_quarantine"

LOAD_COLUMN = "Load_Id"
BATCH_LOAD = "batch"

_DAY_COLUMN = {RAW_TABLE: "D_Date", AGGR_TABLE: "Date"}
_SCHEMA = {RAW_TABLE: RAW, AGGR_TABLE: AGGR}
_COLUMNS = {RAW_TABLE: RAW_COLUMNS, AGGR_TABLE: AGGR_COLUMNS}


def _laid_out(table: str, rows: DataFrame, load: str) -> DataFrame:
    """Rows of one load in stored column order, ready for a partitioned write.

    Rollup rows leave their aggregate spread over all days, so they are
    rebalanced by day first (adaptive execution splits a heavy day and
    merges light ones) to write a few files per day instead of one per task
    and day. Raw rows are written as they come: shuffling the fact table
    would cost more than the files it saves.
    """
    ordered = rows.select(*_stored_order(table), F.lit(load).alias(LOAD_COLUMN))
    return ordered.hint("rebalance", _DAY_COLUMN[table]) if table == AGGR_TABLE else ordered


def _stored_order(table: str) -> list:
    """Column order of the stored table without its load id: the catalog keeps partition columns last."""
    day = _DAY_COLUMN[table]
    return [c for c in _COLUMNS[table] if c != day] + [day]


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class TransitStore:
    """The ``raw`` and ``aggr`` tables of one dataset (a catalog database).

    ``location``, when given, is where the database keeps its files; the
    tables are managed by the catalog, so dropping a partition or a table
    removes its files.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self.location = location

    # ---- lifecycle ------------------------------------------------------------

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def create(self) -> "TransitStore":
        """Create the database and both tables when absent; existing ones are kept."""
        where = f" LOCATION {_quote(self.location)}" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{where}")
        for table in (RAW_TABLE, AGGR_TABLE):
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_ddl(_SCHEMA[table])}, `{LOAD_COLUMN}` STRING) "
                f"USING parquet PARTITIONED BY (`{_DAY_COLUMN[table]}`, `{LOAD_COLUMN}`)"
            )
        return self

    def drop_table(self, table: str) -> None:
        """Drop one table when it exists."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    # ---- reads ----------------------------------------------------------------

    def table(self, table: str) -> DataFrame:
        """A stored table with its columns in their declared order."""
        return self.spark.table(self.name(table)).select(*_COLUMNS[table])

    def raw(self) -> DataFrame:
        return self.table(RAW_TABLE)

    def aggr(self) -> DataFrame:
        return self.table(AGGR_TABLE)

    def raw_day(self, day: str) -> DataFrame:
        """All raw rows of one day, in time order (pruned to the day's partition)."""
        return self.raw().where(F.col("D_Date") == F.lit(day)).orderBy("T_Time")

    def aggr_day(self, day: str) -> DataFrame:
        """All aggr rows of one day, in minute order, repeated keys kept."""
        return self.aggr().where(F.col("Date") == F.lit(day)).orderBy("Time")

    # ---- writes ---------------------------------------------------------------

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows as they are: nothing is deduplicated."""
        _laid_out(table, rows, BATCH_LOAD).write.insertInto(self.name(table))

    def append_raw(self, rows: DataFrame) -> None:
        self.append(RAW_TABLE, rows)

    def append_aggr(self, rows: DataFrame) -> None:
        self.append(AGGR_TABLE, rows)

    def write_load(self, table: str, rows: DataFrame, load: str) -> None:
        """Add the rows of one load, in place of what the same load left on the same days.

        Writing a load again changes nothing; other loads are untouched.
        """
        self._overwrite(table, _laid_out(table, rows, load))

    def _overwrite(self, table: str, rows: DataFrame) -> None:
        """Write laid-out rows in place of the partitions they fall into.

        ``insertInto`` takes the partition overwrite mode from the session of
        the rows (a stream's batches have their own), not from writer options,
        so the mode is switched to dynamic for this write and restored afterwards.
        """
        key, conf = "spark.sql.sources.partitionOverwriteMode", rows.sparkSession.conf
        previous = conf.get(key)
        conf.set(key, "dynamic")
        try:
            rows.write.insertInto(self.name(table), overwrite=True)
        finally:
            conf.set(key, previous)

    def _partitions(self, table: str) -> list[tuple[str, str]]:
        """The (day, load) of every partition, from the catalog."""
        names = [row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()]
        return [tuple(unquote(part.split("=", 1)[1]) for part in name.split("/")) for name in names]

    def live_days(self) -> list[str]:
        """Days of raw with rows that came from a live load."""
        return sorted({day for day, load in self._partitions(RAW_TABLE) if load != BATCH_LOAD})

    def _drop_partitions(self, table: str, dropped: Callable[[str, str], bool]) -> None:
        """Drop the partitions whose day and load ``dropped`` picks, in one statement."""
        specs = [
            f"PARTITION (`{_DAY_COLUMN[table]}` = {_quote(day)}, `{LOAD_COLUMN}` = {_quote(load)})"
            for day, load in self._partitions(table)
            if dropped(day, load)
        ]
        if specs:
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS {', '.join(specs)}")

    def delete_day(self, day: str, tables=(RAW_TABLE, AGGR_TABLE)) -> None:
        """Remove one day from the given tables; a day without rows changes nothing."""
        for table in tables:
            self._drop_partitions(table, lambda found, load: found == day)

    def replace_days(self, table: str, rows: DataFrame, days: list[str]) -> None:
        """Make ``days`` of ``table`` hold exactly ``rows``, whatever loads they came from before.

        Days with rows are overwritten in one write; what other loads left on
        them is dropped, as are listed days that now have no rows. The write itself
        notes which days had rows, so they are computed once and written once: a
        live source could give other rows when read again.
        """
        found = Observation()
        # The distinct days of the new rows: at most len(days) values.
        seen = F.collect_set(_DAY_COLUMN[table]).alias("days")
        self._overwrite(table, _laid_out(table, rows, BATCH_LOAD).observe(found, seen))
        written = set(found.get["days"])
        self._drop_partitions(table, lambda day, load: day in days and (load != BATCH_LOAD or day not in written))

    # ---- rejected input ---------------------------------------------------------

    def quarantine(self, rows: DataFrame) -> None:
        """Append rejected extract lines (path, line_no, line, reason, n_fields)."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(QUARANTINE_TABLE)} "
            "(`path` STRING, `line_no` BIGINT, `line` STRING, `reason` STRING, `n_fields` INT) USING parquet"
        )
        rows.select("path", "line_no", "line", "reason", "n_fields").write.insertInto(self.name(QUARANTINE_TABLE))

    def quarantined(self) -> DataFrame:
        return self.spark.table(self.name(QUARANTINE_TABLE))
