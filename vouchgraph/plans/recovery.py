"""Jobs on dated snapshots: restoring the stored tables, and the history of the members' states."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchgraph.operators import snapshots, timeseries
from vouchgraph.plans.ingest import GRAPH_TABLES, new_store
from vouchgraph.session import materialize, scratch_dir
from vouchgraph.sources import read_table
from vouchgraph.sources.snapshots import SnapshotCatalog
from vouchgraph.sources.store import TableStore, Version

HISTORY = "member_history"
# Dates given to the two states of the members in a data folder.
STORED_DATE, LATER_DATE = dt.date(2026, 10, 1), dt.date(2026, 11, 1)


# --- restoring --------------------------------------------------------------------------------------

def run_restore(store: TableStore, users: DataFrame, confirmations: DataFrame) -> DataFrame:
    """Replace the stored members and confirmations by those of a snapshot: table_name, restored, set_aside.

    Rows that would break the tables' keys are kept in ``users_set_aside`` and ``confirmations_set_aside``
    with the reason. The monthly summary is rebuilt, and everything is published in one version. The logs of
    events judged against the replaced tables start anew, so events that came after the snapshot can be
    ingested again.
    """
    base = store.latest()
    number = store.next_number(base)
    # Written out once; the rows restored and those set aside are read from there.
    users = materialize(snapshots.restorable_users(users), "restore")
    restored = users.where(F.col("reason").isNull())
    confirmations = materialize(snapshots.restorable_confirmations(confirmations, restored), "restore")
    folders = {name: [] for name in base.tables if name not in ("accounts", "blocks", "rename_log")}
    rows = []
    for name, table in (("users", users), ("confirmations", confirmations)):
        kept, aside = F.col("reason").isNull(), f"{name}_set_aside"
        folders[name] = [store.write_folder(name, table.where(kept), number)]
        folders[aside] = [store.write_folder(aside, table.where(~kept), number)]
        rows.append((name, *(store.read_folders(n, folders[n]).count() for n in (name, aside))))
    summary = timeseries.confirmations_by_month(*(store.read_folders(n, folders[n]) for n in GRAPH_TABLES))
    folders["monthly_stats"] = [store.write_folder("monthly_stats", summary, number)]
    store.publish(replace_folders=folders, base=base, forget_batches=True)
    return store.spark.createDataFrame(rows, "table_name string, restored bigint, set_aside bigint")


def restore_from_catalog(spark: SparkSession, store_root: str, snapshots_root: str, day: dt.date) -> DataFrame:
    """Restore the store's tables from the snapshot of ``day``."""
    catalog = SnapshotCatalog(spark, snapshots_root)
    return run_restore(TableStore(spark, store_root), *(catalog.read(day, name) for name in GRAPH_TABLES))


# --- history ----------------------------------------------------------------------------------------

def extend_member_history(store: TableStore, users: DataFrame, day: dt.date) -> Version:
    """Extend the stored history by the snapshot ``users`` of ``day`` and publish it as one version.

    Snapshots come in the order of their days; the latest one may come again, also with other rows, and
    then replaces its earlier copy. States that have ended are never written again: each snapshot adds a folder
    of those that it ended and replaces the folder, the last one, of those that still hold.
    """
    base = store.latest()
    last = base.batches.get(HISTORY, "").rpartition(":")[2]
    if last > day.isoformat():
        raise ValueError(f"the history reaches {last} already; {day} comes too late")
    folders = base.tables.get(HISTORY, [])
    current = store.read_folders(HISTORY, folders[-1:])
    earlier = folders[:-1]
    if last == day.isoformat():
        # Back to the states of the snapshot before.
        reopened = store.read_folders(HISTORY, earlier[-1:]).withColumn("valid_to", F.lit(None).cast("date"))
        current = current.where(F.col("valid_from") < F.lit(day)).unionByName(reopened)
        earlier = earlier[:-1]
    parts = snapshots.extend_history(current, users, day)
    written = [store.write_folder(HISTORY, part, store.next_number(base)) for part in parts]
    return store.publish(replace_folders={HISTORY: earlier + written}, batch_key=f"{HISTORY}:{day}", base=base)


def daily_history(spark: SparkSession, history_root: str, snapshots_root: str, day: dt.date) -> Version:
    """Daily job: extend the history, which has a store of its own, by the snapshot of ``day``."""
    return extend_member_history(TableStore(spark, history_root), SnapshotCatalog(spark, snapshots_root).read(day, "users"), day)


# --- jobs over a data folder --------------------------------------------------------------------------

def restore_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Restore the later snapshot under ``path`` over the stored tables beside it."""
    store = new_store(spark, path, "restore", GRAPH_TABLES)
    return run_restore(store, read_table(spark, path, "users_later"), read_table(spark, path, "confirmations_later"))


def member_history(spark: SparkSession, path: str) -> DataFrame:
    """Every state the members were in, from the stored members and the later snapshot under ``path``."""
    store = TableStore(spark, scratch_dir(spark, "history"))
    for name, day in (("users", STORED_DATE), ("users_later", LATER_DATE)):
        extend_member_history(store, read_table(spark, path, name), day)
    return store.read(HISTORY)
