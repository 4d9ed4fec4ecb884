"""Continuous ingest with Structured Streaming.

Each stream reads raw event files with a fixed schema and hands every
micro-batch to the batch job (``foreachBatch``). State lives in the
versioned table store, not in Spark's state store: the stored graph is the
state the events are judged against, and the status logs make every event
count once. A micro-batch publishes under the key ``<stream>:<batch id>``, so
a batch replayed after a restart from the checkpoint is recognised and
skipped; events already holding a status are skipped too. Old timestamps are
accepted like new ones, so nothing is late and no watermark drops data.

The result doesn't depend on how the events are split into micro-batches or in
which order these come: a late event with a lower ``seq`` takes the place of
the one accepted before, and all tables are corrected with it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vouchgraph import schema
from vouchgraph.operators import ingest
from vouchgraph.plans import ingest as ingest_jobs
from vouchgraph.plans.maintenance import run_monthly_refresh
from vouchgraph.session import path_join, scratch_dir
from vouchgraph.sources.store import TableStore


def _start(spark: SparkSession, source: str, table: str, checkpoint: str, name: str,
           handle: Callable[[DataFrame, str], None], max_files_per_trigger: int | None,
           available_now: bool) -> StreamingQuery:
    reader = spark.readStream.schema(schema.TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def batch(df: DataFrame, batch_id: int) -> None:
        handle(df, f"{name}:{batch_id}")

    writer = reader.parquet(source).writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.queryName(name).start()


def stream_confirmation_events(spark: SparkSession, store: TableStore, source: str, checkpoint: str,
                               threshold: int = ingest.VERIFY_THRESHOLD, refresh_summary: bool = False,
                               digest: bool = False, max_files_per_trigger: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Ingest confirmation event files as they arrive: store accepted edges, verify receivers,
    log every status; optionally rebuild the monthly summary and add to the daily digest."""
    def handle(df: DataFrame, key: str) -> None:
        ingest_jobs.run_confirmation_ingest(store, df, threshold, batch_key=key, digest=digest)
        if refresh_summary:
            run_monthly_refresh(store, batch_key=f"summary-{key}")

    return _start(spark, source, "confirmation_events", checkpoint, "confirmation_events", handle,
                  max_files_per_trigger, available_now)


def stream_signup_events(spark: SparkSession, store: TableStore, source: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Register members from sign-up request files as they arrive."""
    def handle(df: DataFrame, key: str) -> None:
        ingest_jobs.run_signup_registration(store, df, batch_key=key)

    return _start(spark, source, "signup_events", checkpoint, "signup_events", handle,
                  max_files_per_trigger, available_now)


def stream_touch_events(spark: SparkSession, store: TableStore, source: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Apply last-update requests as they arrive, writing the users table after each batch."""
    def handle(df: DataFrame, key: str) -> None:
        ingest_jobs.run_touches(store, df, batch_key=key)

    return _start(spark, source, "user_touches", checkpoint, "user_touches", handle,
                  max_files_per_trigger, available_now)


# --- daily digest -----------------------------------------------------------------------------

def read_digest(store: TableStore) -> DataFrame:
    """The digest so far: the emitted days, and the day that the stream has reached."""
    going_on = store.read("digest_events").join(store.read("digest_reached"), "day", "left_semi")
    return read_complete_days(store).unionByName(ingest.digest_rows(going_on))


def read_complete_days(store: TableStore) -> DataFrame:
    """The emitted rows of the days that are over, each in its last correction."""
    row = F.struct("receiver_name", "n", "giver_names")
    return (store.read("digest_days").groupBy("day", "receiver_id").agg(F.max_by(row, "revision").alias("row"))
            .select("day", "receiver_id", "row.*").where(F.col("n") > 0))


# --- jobs over a data folder --------------------------------------------------------------------

def _events_glob(path: str, table: str) -> str:
    """Every file of an event table: '<table>.parquet' and files landed as '<table>-*.parquet'."""
    return path_join(path, f"{table}*.parquet")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_confirmations(spark: SparkSession, path: str) -> DataFrame:
    """Stream the confirmation events into a fresh store and return every event's status."""
    store = ingest_jobs.new_store(spark, path, "stream-confirmations", ingest_jobs.GRAPH_TABLES)
    _run(stream_confirmation_events(spark, store, _events_glob(path, "confirmation_events"),
                                    scratch_dir(spark, "checkpoint")))
    return store.read("confirmation_status")


def stream_signups(spark: SparkSession, path: str) -> DataFrame:
    """Stream the sign-up requests into a fresh store and return every request's status."""
    store = ingest_jobs.new_store(spark, path, "stream-signups",
                                  ingest_jobs.GRAPH_TABLES + ingest_jobs.DIRECTORY_TABLES)
    _run(stream_signup_events(spark, store, _events_glob(path, "signup_events"), scratch_dir(spark, "checkpoint")))
    return store.read("signup_status")


def stream_touches(spark: SparkSession, path: str) -> DataFrame:
    """Stream the last-update requests and return every member's resulting update time."""
    store = ingest_jobs.new_store(spark, path, "stream-touches", ["users"])
    _run(stream_touch_events(spark, store, _events_glob(path, "user_touches"), scratch_dir(spark, "checkpoint")))
    return store.read("users").select("user_id", "updated_at")


def stream_monthly_stats(spark: SparkSession, path: str) -> DataFrame:
    """Stream the confirmation events, rebuilding the monthly summary after each batch."""
    store = ingest_jobs.new_store(spark, path, "stream-stats", ingest_jobs.GRAPH_TABLES)
    run_monthly_refresh(store)
    _run(stream_confirmation_events(spark, store, _events_glob(path, "confirmation_events"),
                                    scratch_dir(spark, "checkpoint"), refresh_summary=True))
    return store.read("monthly_stats")


def stream_digest(spark: SparkSession, path: str) -> DataFrame:
    """Stream the confirmation events and return the per-day, per-receiver digest of accepted ones."""
    store = ingest_jobs.new_store(spark, path, "stream-digest", ingest_jobs.GRAPH_TABLES)
    _run(stream_confirmation_events(spark, store, _events_glob(path, "confirmation_events"),
                                    scratch_dir(spark, "checkpoint"), digest=True))
    return read_digest(store).select("day", "receiver_id", "receiver_name", "n", "giver_names")
