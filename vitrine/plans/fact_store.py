"""A month-partitioned fact store that loads, resumes and replaces one month at a time.

Facts are accepted purchase rows stored under one folder per purchase month.
The log is read once per load into a month-split staging area, where the tasks
that checked the rows write them, without a further shuffle; each month
is then written with dynamic partition overwrite, which stages the
month's files and swaps the month folder in as one unit, so a month is
never left half written and rewriting a month replaces it whole.  A commit
log beside the data (``_commits``, ignored by readers of the store) records
each finished month; a restarted load skips committed months and rewrites
any other month from scratch.

The month list is bounded by the calendar span, so iterating over it on the
driver is a loop over a few dozen distributed writes, not over data.
Staging folders are kept (hidden from readers) and can be cleared by the
operator once a load has finished.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators.cleanse import accepted_purchases
from vitrine.workspace import size

FACT_STORE_SCHEMA = T.StructType(
    [
        T.StructField("purchase_date", T.DateType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("article_id", T.LongType()),
        T.StructField("sales_channel_id", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("ingest_ts", T.TimestampNTZType()),
    ]
)
COMMIT_SCHEMA = "month string, committed_at timestamp, open boolean"

# Staged bytes of a month per task, and so per file, that writes it into the store.
BYTES_PER_FILE = 8 << 20


def store_rows(purchases: DataFrame, articles: DataFrame, customers: DataFrame) -> DataFrame:
    """Accepted purchases in the store's layout, with the month to partition by."""
    acc = accepted_purchases(purchases, articles, customers)
    return acc.select(*[f.name for f in FACT_STORE_SCHEMA.fields], "month")


def _month_bounds(month: str) -> tuple[dt.datetime, dt.datetime]:
    year, mon = (int(x) for x in month.split("-"))
    start = dt.datetime(year, mon, 1)
    end = dt.datetime(year + (mon == 12), mon % 12 + 1, 1)
    return start, end


def month_rows(purchases: DataFrame, articles: DataFrame, customers: DataFrame, month: str) -> DataFrame:
    """Accepted rows of one month; the date range is written on t_dat so the scan skips other months."""
    start, end = _month_bounds(month)
    ts = F.col("t_dat")
    lo = F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
    hi = F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz")
    in_month = purchases.where((ts >= lo) & (ts < hi))
    return store_rows(in_month, articles, customers)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The fact store with its month read from the folder names."""
    full = T.StructType(list(FACT_STORE_SCHEMA.fields) + [T.StructField("month", T.StringType())])
    return spark.read.schema(full).option("basePath", store).parquet(store)


def committed_months(spark: SparkSession, store: str) -> set[str]:
    """Months whose last record in the store's commit log says that they are complete."""
    path = f"{store.rstrip('/')}/_commits"
    try:
        log = spark.read.schema(COMMIT_SCHEMA).parquet(path)
        last = log.groupBy("month").agg(F.max(F.struct("committed_at", "open")).alias("last"))
        rows = last.where(~F.coalesce("last.open", F.lit(False))).select("month").collect()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return set()
        raise
    return {r[0] for r in rows}


def _record(spark: SparkSession, store: str, month: str, is_open: bool) -> None:
    """Log that a month is about to be swapped (open) or complete.

    The swap removes the old month before the new one is in place.  A month that a
    stopped run left open doesn't count as committed, so the next load writes it anew.
    """
    row = spark.createDataFrame([(month, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), is_open)], COMMIT_SCHEMA)
    row.write.mode("append").parquet(f"{store.rstrip('/')}/_commits")


def replace_month(rows: DataFrame, store: str, month: str, may_be_empty: bool = True) -> None:
    """Swap ``rows`` (all of one month) into the store as that month's facts.

    The month's previous facts are replaced by Spark's overwrite, whatever
    wrote them.  A month with no rows is overwritten with an empty folder; pass
    ``may_be_empty=False`` for rows known to be non-empty to skip that check.
    """
    part = rows.where(F.col("month") == month)
    if may_be_empty and part.limit(1).count() == 0:
        # No facts this month: replace the month folder with an empty one.
        spark = rows.sparkSession
        empty = spark.createDataFrame([], FACT_STORE_SCHEMA)
        empty.write.mode("overwrite").parquet(f"{store.rstrip('/')}/month={month}")
        return
    (
        part.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(store)
    )


def store_summary(spark: SparkSession, store: str) -> DataFrame:
    """Facts and sales per month of the store."""
    facts = read_store(spark, store)
    return facts.groupBy("month").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("price").alias("sales")
    )


def _stage(rows: DataFrame, store: str) -> tuple[str, DataFrame]:
    """Write rows under one folder per month in the store's hidden staging area; returns its path and the rows read back.

    Each task writes the months it holds, so a month may lie in many small files until it is swapped in.
    """
    staging = f"{store.rstrip('/')}/_staging/{uuid.uuid4().hex[:12]}"
    rows.write.option("compression", "zstd").partitionBy("month").parquet(staging)
    return staging, read_store(rows.sparkSession, staging)


def _staged_month(staged: DataFrame, staging: str, month: str) -> DataFrame:
    """A staged month's rows, with its small files merged into few partitions."""
    files = 1 + size(staged.sparkSession, f"{staging}/month={month}") // BYTES_PER_FILE
    return staged.where(F.col("month") == month).coalesce(files)


def _staged_months(staged: DataFrame) -> list[str]:
    """Month folders of a staged dataset, from its file listing (no data is read)."""
    months = set()
    for path in staged.inputFiles():
        for part in path.split("/"):
            if part.startswith("month="):
                months.add(part[len("month="):])
    return sorted(months)


def load_by_month(
    purchases: DataFrame,
    articles: DataFrame,
    customers: DataFrame,
    store: str,
    max_months: int | None = None,
) -> list[str]:
    """Load every month not yet committed, committing each one after its write.

    The log is read once: accepted rows of the months still missing are staged under one folder per
    month inside the store's hidden ``_staging`` area, then each month is
    swapped into the store from its own staging folder (a partition-pruned
    read) and recorded in the commit log.  ``max_months`` stops after that
    many months in this run (a planned pause); calling again resumes.
    Returns the months loaded in this run.
    """
    spark = purchases.sparkSession
    done = committed_months(spark, store)
    rows = store_rows(purchases, articles, customers).where(~F.col("month").isin(sorted(done)))
    staging, staged = _stage(rows, store)
    todo = [m for m in _staged_months(staged) if m not in done]
    if max_months is not None:
        todo = todo[:max_months]
    for month in todo:
        # Staged month folders exist only for months with rows.
        _record(spark, store, month, True)
        replace_month(_staged_month(staged, staging, month), store, month, may_be_empty=False)
        _record(spark, store, month, False)
    return todo


def months_of(purchases: DataFrame, articles: DataFrame, customers: DataFrame) -> list[str]:
    """Months with at least one accepted row (bounded by the calendar span)."""
    acc = accepted_purchases(purchases, articles, customers)
    return sorted(r[0] for r in acc.select("month").distinct().collect())


def replace_month_facts(
    purchases: DataFrame, articles: DataFrame, customers: DataFrame, store: str, month: str
) -> None:
    """Rebuild one month's facts from the log and swap them in; other months stay as they were.

    The month is staged first, so that the log is joined once and the old facts stay until the new ones are complete.
    """
    spark = purchases.sparkSession
    staging, staged = _stage(month_rows(purchases, articles, customers, month), store)
    _record(spark, store, month, True)
    replace_month(_staged_month(staged, staging, month), store, month)
    _record(spark, store, month, False)


STORE_SUMMARY_SQL_BODY = """
SELECT strftime(CAST(t_dat AS DATE), '%Y-%m') AS month, count(*) AS fact_rows, sum(price) AS sales
FROM purchases p
WHERE p.t_dat IS NOT NULL AND p.price IS NOT NULL AND NOT isnan(p.price)
  AND p.sales_channel_id IN (1, 2)
  AND p.customer_id IN (SELECT customer_id FROM customers)
  AND p.article_id IN (SELECT article_id FROM articles)
GROUP BY 1
"""
