"""Samples of fixed size from which the sales of any selection can be estimated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import month_key
from vitrine.functions.sampling import TWO_POW_32, hash_draw, purchase_sample_key
from vitrine.operators.subset import count_copies, expand_copies
from vitrine.schemas import PURCHASE_COLUMNS

#: Steps per doubling in which priorities are counted.
STEPS = 8


def _priority(seed: int, occurrence: Column) -> Column:
    """The row's price divided by its uniform draw."""
    uniform = (hash_draw(purchase_sample_key(seed, occurrence)) + 0.5) / float(TWO_POW_32)
    return F.col("price") / uniform


def _bounds(counts: DataFrame, size: int) -> DataFrame:
    """Per month a priority that more than ``size`` rows reach, null if it has no more.

    Priorities of the first copies are counted in steps, so the counts stay few however
    large a month is.
    """
    steps = counts.groupBy("month", F.floor(F.log2("_first") * STEPS).alias("step")).agg(
        F.count(F.lit(1)).alias("n"), F.min("_first").alias("low")
    )
    reached = F.sum("n").over(Window.partitionBy("month").orderBy(F.desc("step")))
    steps = steps.select("month", F.when(reached > size, F.col("low")).alias("low"))
    return steps.groupBy("month").agg(F.max("low").alias("_bound"))


def fixed_size_sales_sample(rows: DataFrame, size: int = 1000, seed: int = 42) -> DataFrame:
    """``size`` purchase rows per month, each with the sales it stands for and that estimate's variance.

    Priority sampling: a row's priority is its price divided by a uniform draw, and the rows
    of highest priority are kept.  The highest priority left out is the least sales that a
    kept row stands for.  Over any selection by the rows' own columns, the sum of
    ``sales_weight`` estimates the sales without bias, and the sum of ``variance`` its mean
    squared error.

    ``rows`` are accepted purchases with the log's columns; those with a price of 0 or less
    take no part, and repeated rows are drawn apart.  Draws depend on the seed and the
    rows' values only.  A first pass finds a priority that enough rows of a month reach, and
    only rows from there on are ranked, so a month's size doesn't matter.
    """
    counts = count_copies(rows.where("price > 0"))
    counts = counts.withColumn("month", month_key("t_dat")).withColumn("_first", _priority(seed, F.lit(1)))
    bounds = F.broadcast(_bounds(counts, size))
    high = F.coalesce("_bound", F.lit(0.0))
    found = expand_copies(counts.join(bounds, "month", "left").where((F.col("_n") > 1) | (F.col("_first") >= high)))
    drawn = found.select(*PURCHASE_COLUMNS, "_occurrence", month_key("t_dat").alias("month"), _priority(seed, F.col("_occurrence")).alias("_priority"))
    drawn = drawn.join(bounds, "month", "left").where(F.col("_priority") >= high).drop("_bound")
    order = Window.partitionBy("month").orderBy(F.desc("_priority"), *PURCHASE_COLUMNS, "_occurrence")
    highest = drawn.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= size + 1)
    left_out = F.max(F.when(F.col("_place") > size, F.col("_priority"))).over(Window.partitionBy("month"))
    least = F.coalesce(left_out, F.lit(0.0))
    kept = highest.withColumn("_least", least).where(F.col("_place") <= size)
    return kept.select(
        "month",
        *PURCHASE_COLUMNS,
        F.greatest("price", "_least").alias("sales_weight"),
        (F.col("_least") * F.greatest(F.lit(0.0), F.col("_least") - F.col("price"))).alias("variance"),
    )
