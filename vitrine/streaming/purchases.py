"""Incremental jobs over the purchase log as it lands.

The log is read as a file stream in arrival order.  Each micro-batch is
classified against the static catalogue and register and writes its output
under ``batch_id=<n>`` with overwrite: when a run stops and restarts from its
checkpoint, Spark replays an unfinished batch with the same id and the same
rows, which simply rewrites the same folder.  Nothing is lost or counted
twice.

Results that span batches (monthly buyers, daily totals, first purchases)
are kept as per-batch partial aggregates and combined on read with an
ordinary distributed aggregation, so distinct counts stay exact and late
rows update their own period however late they land.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.cleanse import classify_purchases
from vitrine.plans.sales import channel_name
from vitrine.schemas import PURCHASES_SCHEMA

LATE_AFTER = "INTERVAL 7 DAYS"


def purchase_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The purchase log under ``source`` (a folder or a glob of Parquet files) as a stream."""
    reader = spark.readStream.schema(PURCHASES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def run_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
):
    """Run ``handle`` on every micro-batch; with ``available_now`` process what has landed and stop."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _accepted_facts(classified: DataFrame) -> DataFrame:
    ok = classified.where(F.col("reason").isNull())
    return ok.select(
        F.to_date("t_dat").alias("purchase_date"),
        "customer_id",
        "article_id",
        F.col("sales_channel_id").cast("int").alias("sales_channel_id"),
        "price",
        "ingest_ts",
    )


class FactAppender:
    """Append accepted rows to a fact store and rejected rows, with their reason, to a quarantine."""

    def __init__(self, articles: DataFrame, customers: DataFrame, facts: str, quarantine: str):
        self.articles, self.customers = articles, customers
        self.facts, self.quarantine = facts, quarantine

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        classified = classify_purchases(batch, self.articles, self.customers).persist()
        try:
            _accepted_facts(classified).write.mode("overwrite").parquet(_batch_path(self.facts, batch_id))
            rejected = classified.where(F.col("reason").isNotNull())
            rejected.write.mode("overwrite").parquet(_batch_path(self.quarantine, batch_id))
        finally:
            classified.unpersist()


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """Everything the micro-batches wrote under ``root``, as one table."""
    return spark.read.parquet(root).drop("batch_id")


class MonthlyKpiPartials:
    """Per batch: sales and units per (month, channel, customer) of accepted rows."""

    def __init__(self, articles: DataFrame, customers: DataFrame, partials: str):
        self.articles, self.customers, self.partials = articles, customers, partials

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        facts = _accepted_facts(classify_purchases(batch, self.articles, self.customers))
        part = facts.groupBy(
            F.date_format("purchase_date", "yyyy-MM").alias("month"), "sales_channel_id", "customer_id"
        ).agg(F.sum("price").alias("sales"), F.count(F.lit(1)).alias("units"))
        part.write.mode("overwrite").parquet(_batch_path(self.partials, batch_id))


def monthly_kpis(partials: DataFrame) -> DataFrame:
    """Combine partials: sales, units and distinct buyers per month and channel."""
    per_buyer = partials.groupBy("month", "sales_channel_id", "customer_id").agg(
        F.sum("sales").alias("sales"), F.sum("units").alias("units")
    )
    agg = per_buyer.groupBy("month", "sales_channel_id").agg(
        F.sum("sales").alias("sales"), F.sum("units").alias("units"), F.count(F.lit(1)).alias("buyers")
    )
    return agg.select(
        "month", channel_name("sales_channel_id").alias("channel_name"), "sales",
        F.col("units").cast("long").alias("units"), "buyers",
    )


class DailyLateCutoff:
    """Per batch: on-time sales and units and late rows per purchase date; late rows to a side output.

    A row is late when it lands more than seven days after the midnight that
    starts its purchase date.
    """

    def __init__(self, articles: DataFrame, customers: DataFrame, partials: str, late: str):
        self.articles, self.customers = articles, customers
        self.partials, self.late = partials, late

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        facts = _accepted_facts(classify_purchases(batch, self.articles, self.customers))
        cutoff = F.col("purchase_date").cast("timestamp_ntz") + F.expr(LATE_AFTER)
        flagged = facts.withColumn("is_late", F.col("ingest_ts") > cutoff).persist()
        try:
            flagged.where("is_late").drop("is_late").write.mode("overwrite").parquet(
                _batch_path(self.late, batch_id)
            )
            on_time = ~F.col("is_late")
            part = flagged.groupBy("purchase_date").agg(
                F.sum(F.when(on_time, F.col("price")).otherwise(F.lit(0.0))).alias("sales"),
                F.count_if(on_time).alias("units"),
                F.count_if("is_late").alias("late_rows"),
            )
            part.write.mode("overwrite").parquet(_batch_path(self.partials, batch_id))
        finally:
            flagged.unpersist()


def daily_late_cutoff(partials: DataFrame) -> DataFrame:
    """Combine partials: on-time sales and units and late rows per purchase date."""
    return partials.groupBy("purchase_date").agg(
        F.sum("sales").alias("sales"),
        F.sum("units").cast("long").alias("units"),
        F.sum("late_rows").cast("long").alias("late_rows"),
    )


class FirstPurchases:
    """Per batch: each customer's earliest landing time and purchase date; new customers emitted once.

    A customer is new in a batch when no earlier batch emitted it.  The check
    reads what earlier batches emitted (one row per customer, so it grows
    with customers, not with batches), so replaying a batch emits the same
    customers again into the same folder.
    """

    def __init__(self, articles: DataFrame, customers: DataFrame, partials: str, emitted: str):
        self.articles, self.customers = articles, customers
        self.partials, self.emitted = partials, emitted

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        facts = _accepted_facts(classify_purchases(batch, self.articles, self.customers))
        part = facts.groupBy("customer_id").agg(
            F.min("ingest_ts").alias("first_seen"), F.min("purchase_date").alias("first_date")
        )
        part.write.mode("overwrite").parquet(_batch_path(self.partials, batch_id))
        mine = spark.read.parquet(_batch_path(self.partials, batch_id))
        if batch_id > 0:
            try:
                earlier = spark.read.parquet(self.emitted).where(F.col("batch_id") < batch_id)
                mine = mine.join(earlier.select("customer_id"), "customer_id", "left_anti")
            except Exception as err:
                if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                    raise
        mine.write.mode("overwrite").parquet(_batch_path(self.emitted, batch_id))


def first_purchases(partials: DataFrame) -> DataFrame:
    """Combine partials: first landing time and earliest purchase date per customer."""
    return partials.groupBy("customer_id").agg(
        F.min("first_seen").alias("first_seen"), F.min("first_date").alias("first_date")
    )


# Reference SQL (DuckDB) of the final results, which do not depend on how
# the log was cut into batches.
_ACCEPTED = """
WITH acc AS (
  SELECT CAST(p.t_dat AS DATE) AS purchase_date, p.customer_id, p.article_id,
         CAST(p.sales_channel_id AS INTEGER) AS sales_channel_id, p.price, p.ingest_ts
  FROM purchases p
  WHERE p.t_dat IS NOT NULL AND p.price IS NOT NULL AND NOT isnan(p.price)
    AND p.sales_channel_id IN (1, 2)
    AND p.customer_id IN (SELECT customer_id FROM customers)
    AND p.article_id IN (SELECT article_id FROM articles)
)"""

STREAM_FACT_APPEND_SQL = _ACCEPTED + """
SELECT purchase_date, customer_id, article_id, sales_channel_id, price, ingest_ts FROM acc
"""

STREAM_MONTHLY_KPIS_SQL = _ACCEPTED + """
SELECT strftime(purchase_date, '%Y-%m') AS month,
       CASE sales_channel_id WHEN 1 THEN 'Store' WHEN 2 THEN 'Online' END AS channel_name,
       sum(price) AS sales, count(*) AS units, count(DISTINCT customer_id) AS buyers
FROM acc GROUP BY 1, 2
"""

STREAM_DAILY_SALES_LATE_CUTOFF_SQL = _ACCEPTED + """,
f AS (SELECT *, ingest_ts > CAST(purchase_date AS TIMESTAMP) + INTERVAL 7 DAY AS is_late FROM acc)
SELECT purchase_date, coalesce(sum(price) FILTER (WHERE NOT is_late), 0.0) AS sales,
       count(*) FILTER (WHERE NOT is_late) AS units, count(*) FILTER (WHERE is_late) AS late_rows
FROM f GROUP BY 1
"""

STREAM_FIRST_PURCHASES_SQL = _ACCEPTED + """
SELECT customer_id, min(ingest_ts) AS first_seen, min(purchase_date) AS first_date FROM acc GROUP BY 1
"""
