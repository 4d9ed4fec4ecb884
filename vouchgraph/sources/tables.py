"""Fixed-schema access to the stored tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reading applies the table's declared schema instead of inferring one, so a
file with a missing or retyped column fails early rather than changing the
meaning of a query.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchgraph import schema
from vouchgraph.session import path_join


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in the data folder ``base``."""
    return path_join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table under its declared schema."""
    return spark.read.schema(schema.TABLES[name]).parquet(table_path(base, name))


def conform(df: DataFrame, name: str, renames: dict[str, str] | None = None) -> DataFrame:
    """Bring a DataFrame from any source (JDBC, CSV, another layout) to a table's schema.

    Columns are renamed by ``renames`` (source name -> our name), cast to the
    declared types and put in the declared order; extra columns are dropped.
    """
    for old, new in (renames or {}).items():
        df = df.withColumnRenamed(old, new)
    target = schema.TABLES[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])


@dataclass(frozen=True)
class Graph:
    """The stored graph: members and their directed confirmations."""

    users: DataFrame
    confirmations: DataFrame


@dataclass(frozen=True)
class Directory:
    """The external account directory, read only."""

    accounts: DataFrame
    blocks: DataFrame
    rename_log: DataFrame


def load_graph(spark: SparkSession, base: str) -> Graph:
    return Graph(read_table(spark, base, "users"), read_table(spark, base, "confirmations"))


def load_directory(spark: SparkSession, base: str) -> Directory:
    return Directory(read_table(spark, base, "accounts"), read_table(spark, base, "blocks"),
                     read_table(spark, base, "rename_log"))
