"""Monthly statistics: the chart series, the month spine, yearly sums and averages.

Counts are aggregated per month (or per day) first. Everything after that
works on calendar-sized data - a few hundred months or a few thousand days -
whatever the number of members and edges.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vouchgraph.functions.times import (
    FIRST_MONTH,
    as_date,
    as_datetime,
    date_literal,
    month_key,
)
from vouchgraph.operators.visibility import visible_confirmations, visible_users

SERIES_USERS = "users"
SERIES_CONFIRMATIONS = "confirmations"


def confirmations_by_month(users: DataFrame, confirmations: DataFrame) -> DataFrame:
    """Visible confirmations per 'yyyy-MM' of their time, with the constant group 0."""
    visible = visible_confirmations(users, confirmations)
    return (visible.groupBy(month_key("confirmed_at").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select("year_month", F.lit(0).alias("grp"), "n"))


def users_by_month(users: DataFrame) -> DataFrame:
    """New visible members per join month and current verified state (grp 1 = verified).

    A null join time gives the month null; that row is kept.
    """
    listed = visible_users(users, False, False)
    return (listed.groupBy(month_key("joined_at").alias("year_month"),
                           F.col("verified_at").isNotNull().cast("int").alias("grp"))
            .agg(F.count(F.lit(1)).alias("n")))


def month_spine(spark: SparkSession, as_of=None, first_month: str = FIRST_MONTH) -> DataFrame:
    """Every month from ``first_month`` to the month of ``as_of``, with its year and the
    number of spine months in that year. Empty when ``as_of`` is before the first month."""
    last = as_datetime(as_of)
    first = dt.date.fromisoformat(first_month + "-01")
    last_month = dt.date(last.year, last.month, 1)
    if last_month < first:
        return spark.createDataFrame([], "year_month string, year int, months_in_year long")
    months = spark.range(1).select(F.explode(F.sequence(
        date_literal(first), date_literal(last_month), F.expr("INTERVAL 1 MONTH"))).alias("m"))
    return (months.select(F.date_format("m", "yyyy-MM").alias("year_month"), F.year("m").alias("year"))
            .withColumn("months_in_year", F.count(F.lit(1)).over(Window.partitionBy("year"))))


def monthly_series(spark: SparkSession, users: DataFrame, confirmations: DataFrame,
                   as_of=None, stored_stats: DataFrame | None = None) -> DataFrame:
    """Both chart series laid on the month spine; missing counts read as 0.

    ``stored_stats`` (year_month, grp, n) replaces the live confirmation counts,
    for example the published monthly summary.
    """
    conf = stored_stats if stored_stats is not None else confirmations_by_month(users, confirmations)
    counts = (users_by_month(users).withColumn("series", F.lit(SERIES_USERS))
              .unionByName(conf.where(F.col("grp") == 0).withColumn("series", F.lit(SERIES_CONFIRMATIONS))))
    wide = (counts.where(F.col("year_month").isNotNull())
            .groupBy("series", "year_month")
            .agg(F.sum(F.when(F.col("grp") == 0, F.col("n"))).alias("grp0"),
                 F.sum(F.when(F.col("grp") == 1, F.col("n"))).alias("grp1")))
    spine = month_spine(spark, as_of).select(
        F.explode(F.array(F.lit(SERIES_USERS), F.lit(SERIES_CONFIRMATIONS))).alias("series"),
        "year_month", "year")
    out = spine.join(wide, ["series", "year_month"], "left").fillna(0, subset=["grp0", "grp1"])
    return out.select("series", "year_month", F.col("grp0").cast("long").alias("grp0"),
                      F.col("grp1").cast("long").alias("grp1"),
                      (F.col("grp0") + F.col("grp1")).cast("long").alias("total"), "year")


def yearly_totals(series: DataFrame) -> DataFrame:
    """Per series: sums per spine year, and one row with year null over all spine months."""
    rolled = series.rollup("series", "year").agg(
        F.sum("grp0").alias("grp0"), F.sum("grp1").alias("grp1"), F.sum("total").alias("total"),
        F.grouping("series").alias("_gs"))
    return rolled.where(F.col("_gs") == 0).select(
        "series", F.col("year").cast("int").alias("year"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("grp0", "grp1", "total")])


def monthly_report(series: DataFrame) -> DataFrame:
    """The statistics table, newest month first, with each year's sums on its months."""
    users = series.where(F.col("series") == SERIES_USERS).select(
        "year_month", "year", F.col("grp0").alias("unverified"), F.col("grp1").alias("verified"),
        F.col("total").alias("new_users"))
    conf = series.where(F.col("series") == SERIES_CONFIRMATIONS).select(
        "year_month", F.col("total").alias("confirmations"))
    joined = users.join(conf, "year_month", "full").fillna(0, subset=["unverified", "verified",
                                                                      "new_users", "confirmations"])
    year = Window.partitionBy(F.substring("year_month", 1, 4))
    cols = ["unverified", "verified", "new_users", "confirmations"]
    return joined.select("year_month", *cols, *[F.sum(c).over(year).alias(f"year_{c}") for c in cols]) \
        .orderBy(F.desc("year_month"))


def per_day_columns(df: DataFrame, as_of=None, start_date=None) -> DataFrame:
    """Add ``days`` since ``start_date`` to ``as_of``'s date and ``per_day`` = n / days,
    rounded to 3 places half to even; null on day zero."""
    as_of_date = as_datetime(as_of).date()
    days = F.datediff(date_literal(as_of_date), date_literal(as_date(start_date)))
    return df.withColumn("days", days).withColumn(
        "per_day", F.bround(F.try_divide(F.col("n").cast("double"), F.col("days")), 3))


def first_days_of_months(first: dt.date, last: dt.date) -> list[dt.date]:
    out, y, m = [], first.year, first.month
    while dt.date(y, m, 1) <= last:
        if dt.date(y, m, 1) >= first:
            out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def confirmations_per_day(spark: SparkSession, users: DataFrame, confirmations: DataFrame,
                          as_of_dates: Iterable[dt.date] | None = None, start_date=None) -> DataFrame:
    """Visible confirmations before each ``as_of`` date, per day since ``start_date``.

    Edges are counted per calendar day, then a running sum over the days and
    the asked dates (a calendar-sized set) gives every cumulative count in one
    pass instead of one count per date.
    """
    if as_of_dates is None:
        as_of_dates = first_days_of_months(dt.date(2008, 3, 1), dt.date(2027, 1, 1))
    asked = spark.createDataFrame([(d,) for d in sorted(set(as_of_dates))], "day date")
    daily = (visible_confirmations(users, confirmations)
             .groupBy(F.to_date("confirmed_at").alias("day")).agg(F.count(F.lit(1)).alias("n")))
    marks = asked.select("day", F.lit(0).cast("long").alias("n"), F.lit(0).alias("kind"))
    rows = daily.select("day", "n", F.lit(1).alias("kind")).unionByName(marks)
    running = Window.orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = rows.withColumn("n", F.sum("n").over(running)).where(F.col("kind") == 0)
    start = date_literal(as_date(start_date))
    return cumulative.select(
        F.col("day").alias("as_of"), F.datediff("day", start).alias("days"), "n",
        F.bround(F.try_divide(F.col("n").cast("double"), F.datediff("day", start)), 3).alias("per_day"))
