"""A folder of versioned tables, published several at a time.

Plain Parquet has no transactions: overwriting a path that a plan is still
reading fails and can leave the path empty. The store therefore never
overwrites. Each table version is a list of Parquet folders; a publication
writes new folders first and then one manifest entry naming, for every table,
the folders of its new version. Readers take the newest entry, so they see
either the old or the new version of all tables together, never a mix.

Append-only tables (confirmations, status logs) gain one folder per batch; a scheduled job
(``plans.maintenance.merge_batches``) rewrites them as one.
Tables with updates (users) are stored in hash buckets of their key, one
folder per bucket; a batch rewrites only the buckets that hold changed or
new rows and keeps the other bucket folders as they are.

Layout under ``root``::

    _manifest/version=<n>/attempt=<uuid>/part-*.json   one row: tables -> folders, last batches
    data/<table>/<n>-<uuid>/    Parquet written by Spark
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vouchgraph import schema
from vouchgraph.session import path_join

_MANIFEST = T.StructType([
    T.StructField("tables", T.StringType()),
    T.StructField("batches", T.StringType()),
    T.StructField("published_at", T.StringType()),
    T.StructField("buckets", T.IntegerType()),
])
# Hash buckets of tables that receive updates (users). Size them to the data: a
# bucket should hold a few hundred MB, so a cluster-scale users table wants thousands.
DEFAULT_BUCKETS = 64

_BUCKET_FOLDER = re.compile(r"/bucket=(\d+)$")


def _bucket_number(folder: str) -> int | None:
    m = _BUCKET_FOLDER.search(folder)
    return int(m.group(1)) if m else None


def _stream(batch_key: str) -> str:
    return batch_key.rpartition(":")[0]


@dataclass
class Version:
    """One published state: table name -> list of Parquet folders, and each stream's last batch."""

    number: int
    tables: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, str] = field(default_factory=dict)

    def holds(self, batch_key: str | None) -> bool:
        """Whether ``batch_key`` ("<stream>:<batch>") is the batch its stream published last.

        Only that one can be handed in again after a stop.
        """
        return batch_key is not None and self.batches.get(_stream(batch_key)) == batch_key


class TableStore:
    """Versioned tables under one root folder on a file system all executors share.

    ``buckets`` applies to a new store. An existing one keeps the number it was first published
    with, which the rows' places depend on.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self._known: Version | None = None

    # -- reading -----------------------------------------------------------------------------
    def _entry(self, number: int) -> DataFrame | None:
        """The manifest entry of a version, or None if that version was never begun.

        Each write goes to a new attempt folder, so a publication interrupted half-way (its files
        never committed) leaves an entry without rows and does not block the retry.
        """
        try:
            return self.spark.read.schema(_MANIFEST).json(path_join(self.root, "_manifest", f"version={number}"))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def latest(self, refresh: bool = False) -> Version:
        """The newest published version (number -1 and no tables before the first publication).

        The store is written by one writer at a time; the version this object
        last read or published is reused unless ``refresh`` asks to read the
        manifest again (as a reader in another process would).
        """
        if self._known is not None and not refresh:
            return self._known
        self._known = self._read_latest()
        return self._known

    def _read_latest(self) -> Version:
        # Versions are numbered without gaps, so growing and then shrinking steps find the newest
        # in few looks, however many there are.
        last, step = -1, 1
        while self._entry(last + step) is not None:
            last, step = last + step, 2 * step
        while step > 1:
            step //= 2
            if self._entry(last + step) is not None:
                last += step
        for number in range(last, -1, -1):
            row = self._entry(number).orderBy(F.desc("published_at")).first()
            if row:
                self.buckets = row.buckets or self.buckets
                return Version(number, json.loads(row.tables), json.loads(row.batches or "{}"))
        return Version(-1)

    def read_folders(self, name: str, folders: list[str]) -> DataFrame:
        """Read folders of table ``name`` (published or not) under its declared schema."""
        if not folders:
            return self.spark.createDataFrame([], schema.TABLES[name])
        return self.spark.read.schema(schema.TABLES[name]).parquet(*folders)

    def read(self, name: str, version: Version | None = None) -> DataFrame:
        """A table as of ``version`` (default: the newest), under its declared schema."""
        version = version or self.latest()
        paths = version.tables.get(name, [])
        reader = self.spark.read.schema(schema.TABLES[name])
        if not paths:
            return self.spark.createDataFrame([], schema.TABLES[name])
        return reader.parquet(*paths)

    # -- writing -----------------------------------------------------------------------------
    def write_folder(self, name: str, df: DataFrame, version: int, suffix: str = "") -> str:
        """Write ``df`` into a new, not yet published folder of table ``name``; returns the folder."""
        folder = path_join(self.root, "data", name, f"{version:012d}-{uuid.uuid4().hex}{suffix}")
        target = schema.TABLES[name]
        df.select([F.col(f.name).cast(f.dataType) for f in target.fields]).write.parquet(folder)
        return folder

    def upsert_folders(self, name: str, folders: list[str], rows: DataFrame, key: str,
                       number: int, removed: DataFrame | None = None) -> list[str]:
        """Folders of table ``name`` after replacing or adding ``rows`` (whole rows, by ``key``) and
        taking out the keys ``removed``.

        ``folders`` is the table's current folder list. A table not yet
        bucketed is rewritten once into the store's hash buckets; afterwards
        only the buckets that ``rows`` fall into are read, merged and written
        again. The bucket numbers touched by a batch are few small integers.
        """
        self.latest()  # takes over the number of buckets of an existing store
        buckets = self.buckets
        bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
        keys = rows.select(key) if removed is None else rows.select(key).union(removed.select(key))
        touched = sorted(r[0] for r in keys.select(bucket.alias("b")).distinct().collect())
        if not touched:
            return list(folders)
        current = {_bucket_number(f): f for f in folders}
        if folders and None not in current:
            keep = [f for b, f in current.items() if b not in touched]
            old = self.read_folders(name, [current[b] for b in touched if b in current])
        else:
            keep, old, touched = [], self.read_folders(name, folders), list(range(buckets))
        merged = old.join(keys, key, "left_anti").unionByName(rows.select(old.columns))
        root = path_join(self.root, "data", name, f"{number:012d}-{uuid.uuid4().hex}")
        # One task per bucket writes it, so a bucket is one file rather than one per task.
        (merged.withColumn("bucket", bucket).repartition(len(touched), "bucket")
         .write.partitionBy("bucket").parquet(root))
        # Bucket values come from the folder names (a metadata-only query), not from the rows.
        written = [r[0] for r in self.spark.read.parquet(root).select("bucket").distinct().collect()]
        return sorted(keep + [path_join(root, f"bucket={b}") for b in written], key=_bucket_number)

    def next_number(self, base: Version | None = None) -> int:
        return (base or self.latest()).number + 1

    def publish(self, replace: dict[str, DataFrame] | None = None, append: dict[str, DataFrame] | None = None,
                link: dict[str, list[str]] | None = None, append_folders: dict[str, list[str]] | None = None,
                replace_folders: dict[str, list[str]] | None = None, batch_key: str | None = None,
                base: Version | None = None, forget_batches: bool = False) -> Version:
        """Publish a new version.

        ``replace`` rewrites tables, ``append`` adds a folder to tables, and
        ``link`` points tables at existing Parquet folders (for example the
        stored tables a store starts from). ``append_folders`` and
        ``replace_folders`` publish folders already written with
        :meth:`write_folder`. Everything is written before the manifest entry,
        which is the only step readers notice. ``batch_key`` is "<stream>:<batch>".
        With ``forget_batches``, batches published before can be handed in again.
        """
        base = base or self.latest()
        number = base.number + 1
        tables = {k: list(v) for k, v in base.tables.items()}
        for name, paths in (link or {}).items():
            tables[name] = list(paths)
        for name, paths in (replace_folders or {}).items():
            tables[name] = list(paths)
        for name, paths in (append_folders or {}).items():
            tables[name] = tables.get(name, []) + list(paths)
        for name, df in (replace or {}).items():
            tables[name] = [self.write_folder(name, df, number)]
        for name, df in (append or {}).items():
            tables[name] = tables.get(name, []) + [self.write_folder(name, df, number)]
        batches = ({} if forget_batches else base.batches) | ({_stream(batch_key): batch_key} if batch_key else {})
        entry = self.spark.createDataFrame(
            [(json.dumps(tables), json.dumps(batches), dt.datetime.now(dt.timezone.utc).isoformat(), self.buckets)], _MANIFEST)
        entry.coalesce(1).write.json(
            path_join(self.root, "_manifest", f"version={number}", f"attempt={uuid.uuid4().hex}"))
        self._known = Version(number, tables, batches)
        return self._known


def store_from_folder(spark: SparkSession, root: str, data_path: str, tables: list[str]) -> TableStore:
    """A new store whose first version links to ``<table>.parquet`` datasets under ``data_path``."""
    from vouchgraph.sources.tables import table_path

    store = TableStore(spark, root)
    store.publish(link={t: [table_path(data_path, t)] for t in tables})
    return store
