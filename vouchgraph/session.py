"""Spark session settings and the shared folder for checkpoints and scratch tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: zone-less timestamps read as written, adaptive
# execution for runtime join choice, partition coalescing and skew splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "vouchgraph",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's defaults.

    On a cluster leave ``master`` unset and let ``spark-submit`` decide; the
    shuffle partition count should then be sized to the data (about
    128-256 MB of shuffle output per partition), which adaptive execution
    coalesces further at runtime.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints and intermediate tables go there so that any executor can read
    them after another one is lost. Only a local-mode session without the
    setting gets a fresh temporary folder; a cluster session without it is an
    error, because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="vouchgraph-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/vouchgraph/{purpose}-{uuid.uuid4().hex}"


def path_join(base: str, *parts: str) -> str:
    """Join path parts with '/', keeping URI schemes such as ``hdfs://`` intact."""
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out


def local_path(path: str) -> str | None:
    """The local file-system path for ``path`` if it is one, else None."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    if "://" in path:
        return None
    return os.path.abspath(path)


def materialize(df, purpose: str):
    """Write ``df`` once to a new Parquet folder in the shared folder and read it back.

    Cuts the lineage like ``checkpoint()`` but computes the plan only once,
    and the copy survives the loss of the executors that computed it.
    """
    folder = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize_by(df, purpose: str, key: str):
    """Like :func:`materialize`, with the rows in hash buckets of ``key``, one for each shuffle partition.

    Joins of such tables by their keys need no shuffle. The catalog only holds the table until it is read back.
    """
    spark, name = df.sparkSession, f"vouchgraph_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").bucketBy(buckets, key).option("path", scratch_dir(spark, purpose)).saveAsTable(name)
    written = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return written
