"""Scheduled maintenance: the hourly summary rebuild and the daily snapshot export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vouchgraph.functions.times import as_date
from vouchgraph.operators import snapshots, timeseries
from vouchgraph.plans.ingest import GRAPH_TABLES, new_store
from vouchgraph.session import scratch_dir
from vouchgraph.sources import read_table
from vouchgraph.sources.snapshots import SnapshotCatalog
from vouchgraph.sources.store import TableStore, Version

# Date given to snapshots made by the jobs over a data folder.
DEFAULT_SNAPSHOT_DATE = dt.date(2027, 1, 1)
SNAPSHOT_TABLES = ["users", "confirmations", "monthly_stats"]
# Tables that every batch adds a folder to, and the ending of the folders that several were merged into.
BATCH_TABLES = ["confirmations", "confirmation_status", "signup_status", "event_verified", "digest_events", "digest_days"]
MERGED = "-merged"


def run_monthly_refresh(store: TableStore, batch_key: str | None = None) -> Version:
    """Rebuild the monthly summary from the newest users and confirmations and publish it whole.

    The new summary is written to a new folder and published in one step, so
    readers see the previous summary until the new one is complete.
    """
    base = store.latest()
    if base.holds(batch_key):
        return base
    stats = timeseries.confirmations_by_month(store.read("users", base), store.read("confirmations", base))
    return store.publish(replace={"monthly_stats": stats}, batch_key=batch_key, base=base)


def read_summary(store: TableStore) -> DataFrame:
    """The newest published monthly summary, in month order."""
    return store.read("monthly_stats").orderBy("year_month")


def run_snapshot_export(store: TableStore, snapshots_root: str, snapshot_date: dt.date) -> DataFrame:
    """Export every table of the store's newest version under ``snapshot_date``."""
    version = store.latest()
    tables = {t: store.read(t, version) for t in SNAPSHOT_TABLES if t in version.tables}
    return SnapshotCatalog(store.spark, snapshots_root).export(tables, snapshot_date)


def merge_batches(store: TableStore, least: int = 16) -> Version:
    """Rewrite the folders that batches added to the logs since the last merge, one folder per table.

    The rows are sorted by ``seq``, so that a batch finds the events it needs in few parts of the files.
    Tables with fewer than ``least`` such folders stay as they are.
    """
    base, merged = store.latest(), {}
    for name in BATCH_TABLES:
        folders = base.tables.get(name, [])
        added = [f for f in folders if f.startswith(store.root) and not f.endswith(MERGED)]
        if len(added) >= least:
            rows = store.read_folders(name, added)
            order = "seq" if "seq" in rows.columns else rows.columns[0]
            together = store.write_folder(name, rows.orderBy(order), store.next_number(base), MERGED)
            merged[name] = [f for f in folders if f not in added] + [together]
    if not merged:
        return base
    return store.publish(replace_folders=merged, base=base)


# --- scheduled entry points -------------------------------------------------------------------------

def hourly_refresh(spark: SparkSession, store_root: str) -> Version:
    """Hourly job: rebuild the summary; a retry within the same hour does nothing."""
    hour = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H")
    return run_monthly_refresh(TableStore(spark, store_root), batch_key=f"refresh:{hour}")


def daily_export(spark: SparkSession, store_root: str, snapshots_root: str,
                 snapshot_date: dt.date | None = None) -> DataFrame:
    """Daily job: export today's snapshot (a rerun the same day replaces it)."""
    day = snapshot_date or dt.datetime.now(dt.timezone.utc).date()
    return run_snapshot_export(TableStore(spark, store_root), snapshots_root, day)


# --- jobs over a data folder --------------------------------------------------------------------------

def refresh_monthly_stats(spark: SparkSession, path: str) -> DataFrame:
    """Build and publish the monthly summary from the tables under ``path``."""
    store = new_store(spark, path, "refresh", GRAPH_TABLES)
    return store.read("monthly_stats", run_monthly_refresh(store))


def read_monthly_stats(spark: SparkSession, path: str) -> DataFrame:
    """Read back the published monthly summary in month order."""
    store = new_store(spark, path, "summary", GRAPH_TABLES)
    run_monthly_refresh(store)
    return read_summary(store)


def export_snapshot(spark: SparkSession, path: str, snapshot_date=None) -> DataFrame:
    """Export the tables under ``path`` as a dated snapshot; returns row counts per table."""
    store = new_store(spark, path, "export", GRAPH_TABLES)
    root = scratch_dir(spark, "snapshots")
    return run_snapshot_export(store, root, as_date(snapshot_date, DEFAULT_SNAPSHOT_DATE))


def compare_snapshots(spark: SparkSession, root: str, first: dt.date, second: dt.date) -> DataFrame:
    """Changes between the snapshots of two dates in the snapshot folder ``root``."""
    catalog = SnapshotCatalog(spark, root)
    return snapshots.snapshot_diff(*(catalog.read(day, name) for day in (first, second)
                                     for name in ("users", "confirmations")))


def snapshot_diff(spark: SparkSession, path: str) -> DataFrame:
    """Changes from the stored members and confirmations to those of the later snapshot beside them."""
    return snapshots.snapshot_diff(*(read_table(spark, path, name) for name in (
        "users", "confirmations", "users_later", "confirmations_later")))
