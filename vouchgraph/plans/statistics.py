"""The statistics page: monthly series, yearly sums and averages per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vouchgraph.operators import timeseries
from vouchgraph.sources import load_graph, read_table


def confirmations_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Visible confirmations per calendar month."""
    g = load_graph(spark, path)
    return timeseries.confirmations_by_month(g.users, g.confirmations)


def users_by_month(spark: SparkSession, path: str) -> DataFrame:
    """New visible members per join month, split by current verification."""
    return timeseries.users_by_month(read_table(spark, path, "users"))


def monthly_series(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    """Both chart series on the month spine, gaps filled by 0."""
    g = load_graph(spark, path)
    return timeseries.monthly_series(spark, g.users, g.confirmations, as_of).drop("year")


def yearly_totals(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    """Yearly and overall sums of both chart series."""
    g = load_graph(spark, path)
    return timeseries.yearly_totals(timeseries.monthly_series(spark, g.users, g.confirmations, as_of))


def monthly_report(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    """The statistics table, newest month first."""
    g = load_graph(spark, path)
    return timeseries.monthly_report(timeseries.monthly_series(spark, g.users, g.confirmations, as_of))


def confirmations_per_day(spark: SparkSession, path: str, as_of_dates=None, start_date=None) -> DataFrame:
    """Average visible confirmations per day, for each period start_date .. as_of."""
    g = load_graph(spark, path)
    return timeseries.confirmations_per_day(spark, g.users, g.confirmations, as_of_dates, start_date)
