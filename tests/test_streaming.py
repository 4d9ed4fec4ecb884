"""Streams in several micro-batches, with a restart, end in the same tables as the batch jobs."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vouchgraph.plans.ingest import run_confirmation_ingest, run_signup_registration
from vouchgraph.plans.maintenance import run_monthly_refresh
from vouchgraph.sources import read_table
from vouchgraph.sources.store import store_from_folder
from vouchgraph.streaming import jobs


def _split_into_files(df, folder, prefix, parts):
    """Write ``df`` as ``parts`` files ordered by seq, the way events would land."""
    bounds = df.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col("seq") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("seq") <= edges[i + 1])
        part.coalesce(1).write.parquet(f"{folder}/{prefix}-{i:03d}")
    return folder


def _state(store, *tables):
    return {t: sorted(tuple(r) for r in store.read(t).collect()) for t in tables}


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def test_confirmation_stream_with_restart_equals_batch(spark, small, tmp_dir):
    events = read_table(spark, small, "confirmation_events")
    landing = _split_into_files(events, f"{tmp_dir}/landing", "confirmation_events", 4)
    source = f"{landing}/confirmation_events-*/*.parquet"
    batch = store_from_folder(spark, f"{tmp_dir}/batch", small, ["users", "confirmations"])
    run_confirmation_ingest(batch, events)
    run_monthly_refresh(batch)
    stream = store_from_folder(spark, f"{tmp_dir}/stream", small, ["users", "confirmations"])
    checkpoint = f"{tmp_dir}/checkpoint"
    # First run stops after two files, the second resumes from the checkpoint.
    q = jobs.stream_confirmation_events(spark, stream, source, checkpoint, max_files_per_trigger=1,
                                        refresh_summary=True, digest=True, available_now=False)
    while stream.latest().number < 2:
        q.awaitTermination(1)
    q.stop()
    q = jobs.stream_confirmation_events(spark, stream, source, checkpoint, max_files_per_trigger=1,
                                        refresh_summary=True, digest=True)
    q.awaitTermination()
    assert q.exception() is None
    tables = ("users", "confirmations", "confirmation_status", "monthly_stats")
    assert _state(stream, *tables) == _state(batch, *tables)
    digest = jobs.read_digest(stream)
    accepted = stream.read("confirmation_status").where("status = 'accepted'").count()
    assert digest.agg(F.sum("n")).first()[0] <= accepted
    assert digest.where(F.size("giver_names") != F.col("n")).count() == 0


def test_signup_and_touch_streams_equal_batch(spark, small, tmp_dir):
    signups = read_table(spark, small, "signup_events")
    landing = _split_into_files(signups, f"{tmp_dir}/landing", "signup_events", 3)
    batch = store_from_folder(spark, f"{tmp_dir}/batch", small, ["users", "accounts"])
    run_signup_registration(batch, signups)
    stream = store_from_folder(spark, f"{tmp_dir}/stream", small, ["users", "accounts"])
    q = jobs.stream_signup_events(spark, stream, f"{landing}/signup_events-*/*.parquet", f"{tmp_dir}/ck1",
                                  max_files_per_trigger=1)
    q.awaitTermination()
    assert _state(stream, "users", "signup_status") == _state(batch, "users", "signup_status")
    touches = read_table(spark, small, "user_touches")
    landing = _split_into_files(touches, f"{tmp_dir}/landing2", "user_touches", 3)
    q = jobs.stream_touch_events(spark, stream, f"{landing}/user_touches-*/*.parquet", f"{tmp_dir}/ck2",
                                 max_files_per_trigger=1)
    q.awaitTermination()
    from vouchgraph.operators.ingest import touch_users
    expected = sorted(tuple(r) for r in touch_users(batch.read("users"), touches).collect())
    assert sorted(tuple(r) for r in stream.read("users").collect()) == expected
