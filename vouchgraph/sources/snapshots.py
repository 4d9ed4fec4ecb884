"""Dated snapshots of the project's tables.

Each export writes every table into a new folder (Parquet, zstd-compressed)
and then records it in the snapshot catalog, a folder of small JSON entries.
Files are never overwritten or deleted by the export:

* a rerun on the same date records a newer copy, which readers take instead
  of the earlier one;
* dates older than the retention window are recorded as retired and are no
  longer listed or readable through the catalog. Their folders are reported
  by :meth:`SnapshotCatalog.expired_folders` so that the storage's own
  lifecycle rules (or an operator) can reclaim the space.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vouchgraph import schema
from vouchgraph.session import path_join

# Snapshots are kept this many days before the newest export's date.
RETENTION_DAYS = 31
# Compression codec of the exported Parquet files.
CODEC = "zstd"

_ENTRY = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("kind", T.StringType()),  # 'copy' or 'retire'
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("run_id", T.StringType()),
])


class SnapshotCatalog:
    """Snapshots under ``root``: folders of Parquet plus a catalog of entries."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._index: dict[tuple[dt.date, str], str] | None = None

    def _entries(self) -> DataFrame:
        try:
            return self.spark.read.schema(_ENTRY).json(path_join(self.root, "_catalog"))
        except Exception as exc:  # no export recorded yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], _ENTRY)
            raise

    def _record(self, rows: list[tuple]) -> None:
        run = uuid.uuid4().hex
        entries = self.spark.createDataFrame(rows, _ENTRY)
        entries.coalesce(1).write.json(path_join(self.root, "_catalog", f"run={run}"))

    def current(self) -> DataFrame:
        """The live snapshots: the newest copy of each (date, table), retired dates left out."""
        e = self._entries()
        # A retirement covers the copies recorded before it; a date exported again is live again.
        retired = (e.where(F.col("kind") == "retire").groupBy("snapshot_date")
                   .agg(F.max("recorded_at").alias("retired_at")))
        latest = Window.partitionBy("snapshot_date", "table_name").orderBy(F.desc("recorded_at"), F.desc("run_id"))
        return (e.where(F.col("kind") == "copy").join(retired, "snapshot_date", "left")
                .where(F.col("retired_at").isNull() | (F.col("recorded_at") > F.col("retired_at"))).drop("retired_at")
                .withColumn("_k", F.row_number().over(latest)).where(F.col("_k") == 1).drop("_k", "kind"))

    def index(self, refresh: bool = False) -> dict[tuple[dt.date, str], str]:
        """(date, table) -> folder of every live copy; one small row per date and table."""
        if self._index is None or refresh:
            rows = self.current().select("snapshot_date", "table_name", "folder").collect()
            self._index = {(r.snapshot_date, r.table_name): r.folder for r in rows}
        return self._index

    def read(self, snapshot_date: dt.date, table_name: str) -> DataFrame:
        """A table as exported on ``snapshot_date``."""
        folder = self.index().get((snapshot_date, table_name))
        if folder is None:
            raise KeyError(f"no snapshot of {table_name} on {snapshot_date}")
        return self.spark.read.schema(schema.TABLES[table_name]).parquet(folder)

    def export(self, tables: dict[str, DataFrame], snapshot_date: dt.date,
               retention_days: int = RETENTION_DAYS) -> DataFrame:
        """Write every table under ``snapshot_date`` and retire dates older than the window.

        Returns one row per exported table with its row count, counted on the
        written copy.
        """
        run = uuid.uuid4().hex
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = []
        for name, df in tables.items():
            folder = path_join(self.root, snapshot_date.isoformat(), run, name)
            df.write.option("compression", CODEC).parquet(folder)
            count = self.spark.read.parquet(folder).count()
            rows.append((snapshot_date, name, folder, count, "copy", now, run))
        cutoff = snapshot_date - dt.timedelta(days=retention_days)
        old = [r.snapshot_date for r in self.current().where(F.col("snapshot_date") < F.lit(cutoff))
               .select("snapshot_date").distinct().collect()]
        rows += [(d, None, None, None, "retire", now, run) for d in old]
        self._record(rows)
        self._index = None
        return self.spark.createDataFrame([(r[0], r[1], r[3]) for r in rows if r[4] == "copy"],
                                          "snapshot_date date, table_name string, row_count long")

    def expired_folders(self) -> DataFrame:
        """Folders no reader can reach any more: retired dates and superseded same-day copies."""
        e = self._entries().where(F.col("kind") == "copy").select("folder")
        return e.join(self.current().select("folder"), "folder", "left_anti")
