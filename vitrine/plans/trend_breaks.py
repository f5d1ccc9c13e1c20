"""Weeks in which a product group's sales lastingly changed level against the year before."""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dates import week_start
from vitrine.workspace import settle

# The functions run in Spark's workers, where this package may not be installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Weeks that a level must last.
SHORTEST = 4
#: What another level must explain, in units of the noise and the logarithm of the weeks.
PENALTY = 4.0
YEAR_WEEKS = 52


def cut_into_levels(values: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[int]:
    """Where each run of the series with the least cost begins.

    The cost is the squared distance of all values from their run's mean, plus, for each
    run, the penalty times ln(n) times half the mean squared step between neighbours.  Of
    equal costs the one with fewest runs is taken.  A series too short to be cut is one run.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    price = penalty * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    centred = values - values.mean()
    sums, squares = np.append(0, np.cumsum(centred)), np.append(0, np.cumsum(centred**2))
    slack = 1e-9 * max(float(squares[-1]), 1e-300)
    best: list[tuple[float, int, int]] = [(0.0, 0, 0)] + [(np.inf, 0, 0)] * n
    for end in range(shortest, n + 1):
        for start in [0, *range(shortest, end - shortest + 1)]:
            if best[start][0] < np.inf and end - start >= shortest:
                spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
                cost, runs = best[start][0] + spread + price, best[start][1] + 1
                if cost < best[end][0] - slack or (cost <= best[end][0] + slack and runs < best[end][1]):
                    best[end] = (cost, runs, start)
    starts, end = [], n
    while end:
        end = best[end][2]
        starts.append(end)
    return starts[::-1]


def _levels(first: dt.date, weeks: int):
    """The levels of one group's weekly sales over ``weeks`` weeks from ``first`` on."""

    def levels(sales: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(weeks)
        at = [(week - first).days // 7 for week in sales["week"]]
        series[at] = sales["sales"]
        change = series[YEAR_WEEKS:] - series[:-YEAR_WEEKS]
        starts = cut_into_levels(change)
        ends = [*starts[1:], len(change)]
        mondays = [first + dt.timedelta(weeks=YEAR_WEEKS + n) for n in range(len(change))]
        rows = [(sales["product_group_name"].iloc[0], mondays[a], mondays[b - 1], change[a:b].mean()) for a, b in zip(starts, ends)]
        return pd.DataFrame(rows, columns=["product_group_name", "start_week", "end_week", "mean_change"])

    return levels


def sales_trend_breaks(accepted_articles: DataFrame) -> DataFrame:
    """One row per product group and run of weeks at one level of sales against 52 weeks before.

    Only whole weeks within the data count, Monday to Sunday; weeks without sales have 0.
    Sales are summed per group and week by Spark, so a group's series is bounded by the
    span of the dates.  The sums are written, so the log is read once.
    """
    schema = "product_group_name string, start_week date, end_week date, mean_change double"
    weekly = accepted_articles.groupBy("product_group_name", week_start("purchase_date").alias("week")).agg(
        F.sum("price").alias("sales"), F.min("purchase_date").alias("first"), F.max("purchase_date").alias("last")
    )
    weekly = settle(weekly, "weekly-group-sales")
    earliest, latest = weekly.agg(F.min("first"), F.max("last")).first()
    if earliest is None:
        return weekly.sparkSession.createDataFrame([], schema)
    first = earliest + dt.timedelta(days=-earliest.weekday() % 7)
    weeks = ((latest - first).days + 1) // 7
    if weeks <= YEAR_WEEKS:
        return weekly.sparkSession.createDataFrame([], schema)
    end = first + dt.timedelta(weeks=weeks)
    # Every group keeps a row, even if all its sales lie outside the whole weeks.
    inside = F.col("week").between(F.lit(first), F.lit(end - dt.timedelta(days=7)))
    rows = weekly.select(
        "product_group_name",
        F.when(inside, F.col("week")).otherwise(F.lit(first)).alias("week"),
        F.when(inside, F.col("sales")).otherwise(0.0).alias("sales"),
    )
    rows = rows.groupBy("product_group_name", "week").agg(F.sum("sales").alias("sales"))
    return rows.groupBy("product_group_name").applyInPandas(_levels(first, weeks), schema)
