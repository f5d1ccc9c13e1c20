"""Dimension builders: calendar, channels, articles and customers.

Articles and customers are deduplicated on the columns the warehouse keeps.
An id left with two different rows is a conflict: joining facts to it would
multiply sales.  Lazily built dimensions fail at execution time with the id
in the message; the star build checks eagerly before writing anything.

Surrogate keys number ids 1..N in ascending order without funnelling the
table through one task: rows are range-partitioned by id, sorted within each
partition, and each partition's keys are offset by the sizes of the
partitions before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import date_key, iso_week, month_name
from vitrine.functions.numeric import whole_number
from vitrine.schemas import ARTICLE_ATTRIBUTES, CHANNELS, D_CHANNEL_SCHEMA
from vitrine.workspace import ensure_checkpoint_dir


class KeyConflictError(ValueError):
    """A business id has more than one distinct row on the kept columns."""


def _attr_struct(attrs: tuple[str, ...] | list[str]) -> Column:
    return F.struct(*[F.col(a) for a in attrs])


def attribute_bounds(df: DataFrame, key: str, attrs: tuple[str, ...] | list[str]) -> DataFrame:
    """Per id, the smallest and largest attribute tuple (``_lo``, ``_hi``) and the raw row count.

    One aggregation with map-side combine, so an id repeated in a third of
    the rows still costs one small partial row per task.
    """
    s = _attr_struct(attrs)
    return df.groupBy(key).agg(
        F.min(s).alias("_lo"), F.max(s).alias("_hi"), F.count(F.lit(1)).alias("_rows")
    )


def distinct_attributes(
    df: DataFrame, key: str, attrs: tuple[str, ...] | list[str], what: str
) -> DataFrame:
    """One row per ``key`` with its attributes; a key with differing rows fails the job.

    Rows equal on every attribute (nulls equal nulls) collapse into one.  The
    failure is raised inside the plan, naming the id, so no separate pass is
    needed.
    """
    bounds = attribute_bounds(df, key, attrs)
    conflict = ~F.col("_lo").eqNullSafe(F.col("_hi"))
    message = F.concat(F.lit(f"conflicting rows for {what} "), F.col(key).cast("string"))
    checked = bounds.where(F.when(conflict, F.raise_error(message)).otherwise(F.lit(True)))
    return checked.select(key, *[F.col(f"_lo.{a}").alias(a) for a in attrs])


def conflicting_keys(df: DataFrame, key: str, attrs: tuple[str, ...] | list[str]) -> DataFrame:
    """Ids whose kept columns disagree between rows."""
    bounds = attribute_bounds(df, key, attrs)
    return bounds.where(~F.col("_lo").eqNullSafe(F.col("_hi"))).select(key)


def raise_on_dimension_conflicts(articles: DataFrame, customers: DataFrame) -> None:
    """Eager check of both dimensions in one job: raise naming up to 20 conflicting ids per table."""
    a = conflicting_keys(article_rows(articles), "article_id", ARTICLE_ATTRIBUTES).select(
        F.lit("article_id").alias("what"), F.col("article_id").cast("string").alias("id")
    )
    c = conflicting_keys(customer_rows(customers), "customer_id", ("age", "postal_code")).select(
        F.lit("customer_id").alias("what"), F.col("customer_id").alias("id")
    )
    found: dict[str, list[str]] = {}
    for r in a.limit(20).unionByName(c.limit(20)).collect():
        found.setdefault(r["what"], []).append(r["id"])
    if found:
        raise KeyConflictError(
            "; ".join(f"conflicting rows for {what}: {sorted(ids)}" for what, ids in sorted(found.items()))
        )


def article_rows(articles: DataFrame) -> DataFrame:
    """The catalogue narrowed to the seven kept columns."""
    return articles.select("article_id", *ARTICLE_ATTRIBUTES)


def customer_rows(customers: DataFrame) -> DataFrame:
    """The register narrowed to id, whole-number age and postal code."""
    return customers.select("customer_id", whole_number("age").alias("age"), "postal_code")


def article_attributes(articles: DataFrame) -> DataFrame:
    """One row per article_id with its six attributes; conflicting ids fail the job."""
    return distinct_attributes(article_rows(articles), "article_id", ARTICLE_ATTRIBUTES, "article_id")


def customer_attributes(customers: DataFrame, attrs: tuple[str, ...] = ("age", "postal_code")) -> DataFrame:
    """One row per customer_id with the chosen attributes; ids whose rows differ on them fail."""
    rows = customer_rows(customers).select("customer_id", *attrs)
    return distinct_attributes(rows, "customer_id", attrs, "customer_id")


def number_rows(df: DataFrame, order_col: str, key_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``key_col`` = position 1..N of each row in ascending ``order_col`` (unique values).

    Range partitioning samples the data to pick boundaries, so the ranged
    rows are checkpointed to the shared folder before the partition sizes are
    counted; both then see the same boundaries even after a lost executor.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = F.spark_partition_id().cast("long")
    ranged = (
        df.repartitionByRange(n, F.col(order_col).asc())
        .sortWithinPartitions(order_col)
        .withColumn("_part", part)
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(part, 33))
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: a bounded, broadcastable table.
    keyed = ranged.join(F.broadcast(offsets), "_part")
    keyed = keyed.withColumn(key_col, (F.col("_offset") + F.col("_pos") + 1).cast("int"))
    return keyed.drop("_part", "_pos", "_offset")


def article_dimension(articles: DataFrame) -> DataFrame:
    """d_article: deduplicated articles with article_key 1..N by ascending article_id."""
    attrs = article_attributes(articles)
    keyed = number_rows(attrs, "article_id", "article_key")
    return keyed.select("article_key", "article_id", *ARTICLE_ATTRIBUTES)


def customer_dimension(customers: DataFrame) -> DataFrame:
    """d_customer: deduplicated customers, whole-number age, customer_key 1..N in binary id order."""
    attrs = customer_attributes(customers)
    keyed = number_rows(attrs, "customer_id", "customer_key")
    return keyed.select("customer_key", "customer_id", "age", "postal_code")


def channel_dimension(spark: SparkSession) -> DataFrame:
    """d_channel: the two sales channels."""
    return spark.createDataFrame(list(CHANNELS), D_CHANNEL_SCHEMA)


def _as_date(value: dt.date | str | None) -> Column:
    if value is None:
        return F.lit(None).cast("date")
    return F.lit(str(value)).cast("date")


def calendar_from_bounds(bounds: DataFrame, start: str = "min_date", end: str = "max_date") -> DataFrame:
    """d_date rows for every day from ``start`` to ``end`` of a one-row bounds frame.

    The calendar grows with the date span, not with the data.  A start after
    the end gives no rows.
    """
    s, e = F.col(start), F.col(end)
    days = F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 DAY")))
    d = F.col("full_date")
    return bounds.select(F.explode(days).alias("full_date")).select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        iso_week(d).alias("week"),
        F.dayofmonth(d).alias("day"),
    )


def date_dimension(
    spark: SparkSession,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    purchases: DataFrame | None = None,
) -> DataFrame:
    """d_date for [start, end], both included.

    A missing bound defaults to the earliest or latest calendar date of a
    non-null t_dat in ``purchases``.
    """
    if (start is None or end is None) and purchases is None:
        raise ValueError("give both calendar bounds or the purchases to derive them from")
    if purchases is not None:
        d = F.to_date("t_dat")
        base = purchases.where(F.col("t_dat").isNotNull()).agg(
            F.min(d).alias("_lo"), F.max(d).alias("_hi")
        )
    else:
        base = spark.range(1)
    bounds = base.select(
        (_as_date(start) if start is not None else F.col("_lo")).alias("min_date"),
        (_as_date(end) if end is not None else F.col("_hi")).alias("max_date"),
    )
    return calendar_from_bounds(bounds)


DATE_DIMENSION_SQL = """
WITH b AS (SELECT min(CAST(t_dat AS DATE)) AS lo, max(CAST(t_dat AS DATE)) AS hi FROM purchases WHERE t_dat IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS full_date FROM b)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       strftime(full_date, '%B') AS month_name, CAST(weekofyear(full_date) AS INTEGER) AS week,
       CAST(day(full_date) AS INTEGER) AS day
FROM d
"""

ARTICLE_DIMENSION_SQL = """
WITH a AS (
  SELECT DISTINCT article_id, product_code, product_type_no, product_group_name,
         graphical_appearance_no, colour_group_name, garment_group_name
  FROM articles
)
SELECT CAST(row_number() OVER (ORDER BY article_id) AS INTEGER) AS article_key, * FROM a
"""

CUSTOMER_DIMENSION_SQL = """
WITH c AS (SELECT DISTINCT customer_id, CAST(round(age) AS INTEGER) AS age, postal_code FROM customers)
SELECT CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS customer_key, customer_id, age, postal_code FROM c
"""
