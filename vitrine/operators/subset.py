"""Cutting the raw tables to a consistent subset.

A subset keeps purchase rows by date range, by the default trailing window
or by a seeded random fraction, and keeps only the articles and customers
rows that the kept purchases still reference.  Kept rows pass through
unchanged, dirty values included; ``month`` ('yyyy-MM' of t_dat) is added
for the monthly layout.

Date bounds are found with one small aggregate and then applied as literal
filters, so Parquet row groups (and month partitions of a staged log) are
skipped by the scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dates import month_key
from vitrine.functions.sampling import keep_below, purchase_sample_key
from vitrine.schemas import PURCHASE_COLUMNS

# Occurrence numbers of identical rows are generated in chunks of this size,
# so a group of copies holding a large share of the log is spread over tasks.
OCCURRENCE_CHUNK = 100_000


@dataclass(frozen=True)
class Subset:
    """Kept purchase rows (with ``month``) and the catalogue and register rows they reference.

    The article and customer cuts are derived from the kept rows on demand,
    so a writer can cut them from the purchases it has already written
    instead of recomputing the selection.
    """

    purchases: DataFrame
    all_articles: DataFrame
    all_customers: DataFrame
    # The uncut purchases.  Counting them reads no column, whereas a count taken while
    # the kept rows are computed would keep their date filter from reaching the scan.
    source: DataFrame | None = None

    @property
    def articles(self) -> DataFrame:
        return semi_join_articles(self.all_articles, self.purchases)

    @property
    def customers(self) -> DataFrame:
        return semi_join_customers(self.all_customers, self.purchases)

    def with_purchases(self, kept: DataFrame) -> "Subset":
        """The same cut with its purchases replaced (for example by the rows already written)."""
        return Subset(kept, self.all_articles, self.all_customers, self.source)


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def date_bounds(purchases: DataFrame) -> DataFrame:
    """One row: earliest and latest calendar dates of non-null t_dat (null when none)."""
    ts = purchases.where(F.col("t_dat").isNotNull())
    # to_date is monotone, so the bounds of the raw column give the bounds of the dates.
    return ts.agg(
        F.to_date(F.min("t_dat")).alias("min_date"), F.to_date(F.max("t_dat")).alias("max_date")
    )


DATE_BOUNDS_SQL = """
SELECT min(CAST(t_dat AS DATE)) AS min_date, max(CAST(t_dat AS DATE)) AS max_date
FROM purchases WHERE t_dat IS NOT NULL
"""


def latest_date(purchases: DataFrame) -> dt.date | None:
    """The latest purchase date of the log (one small aggregate)."""
    return date_bounds(purchases).select("max_date").first()[0]


def _midnight(day: dt.date):
    """Midnight starting ``day`` as a zone-less timestamp literal (no session zone involved)."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def filter_date_range(purchases: DataFrame, start=None, end=None) -> DataFrame:
    """Rows whose calendar date of t_dat lies in [start, end]; null dates are never kept."""
    start, end = _as_date(start), _as_date(end)
    cond = F.col("t_dat").isNotNull()
    if start is not None:
        # t_dat >= midnight of start, written on the raw column so it is pushed to the scan.
        cond &= F.col("t_dat") >= _midnight(start)
    if end is not None:
        # Any time of day on the end date is kept.
        cond &= F.col("t_dat") < _midnight(end + dt.timedelta(days=1))
    return purchases.where(cond)


def trailing_window(end: dt.date | None, months: int = 6) -> tuple[dt.date | None, dt.date | None]:
    """Start and end of the last ``months`` calendar months ending on ``end``, clamped to month end."""
    if end is None:
        return None, None
    total = end.year * 12 + (end.month - 1) - months
    year, month0 = divmod(total, 12)
    month = month0 + 1
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    return dt.date(year, month, min(end.day, last_day)), end


def filter_trailing_months(purchases: DataFrame, months: int = 6) -> DataFrame:
    """Rows of the last ``months`` calendar months, ending on the latest purchase date."""
    start, end = trailing_window(latest_date(purchases), months)
    if end is None:
        return purchases.where(F.lit(False))
    return filter_date_range(purchases, start, end)


def _check_fraction(frac: float) -> None:
    if frac is None or not 0.0 <= float(frac) <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {frac!r}")


def with_month(purchases: DataFrame) -> DataFrame:
    """Add ``month``, the 'yyyy-MM' of the purchase date (null without a date)."""
    return purchases.withColumn("month", month_key(F.to_date("t_dat")))


def sample_by_month(purchases: DataFrame, frac: float, seed: int = 42) -> DataFrame:
    """Independent Bernoulli draw of each row at ``frac``, the same in every month.

    Repeatable for the same seed, input and layout; cheap, since it needs no
    shuffle.  Use ``portable_sample`` for a sample that is also independent of
    the layout and of the engine.
    """
    _check_fraction(frac)
    return with_month(purchases.where(F.rand(seed) < F.lit(float(frac))))


def number_copies(purchases: DataFrame) -> DataFrame:
    """The log's six columns with ``_occurrence``: 1, 2, ... among identical rows.

    Copies are first counted per distinct row (map-side combined), then numbered.
    """
    return expand_copies(count_copies(purchases))


def count_copies(purchases: DataFrame) -> DataFrame:
    """The log's distinct rows with ``_n``, how often each occurs."""
    return purchases.groupBy(*PURCHASE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))


def expand_copies(counts: DataFrame) -> DataFrame:
    """Counted rows as often as they occur, numbered by ``_occurrence``.

    The numbers are generated in chunks spread over tasks, so a group of copies is
    never processed by one task alone.
    """
    cols = list(PURCHASE_COLUMNS)
    chunk = F.lit(OCCURRENCE_CHUNK)
    chunks = counts.select(
        *cols, "_n", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / chunk))).alias("_c")
    ).repartition(*cols, "_c")
    first = F.col("_c") * chunk + 1
    last = F.least(F.col("_n"), (F.col("_c") + 1) * chunk)
    return chunks.select(*cols, F.explode(F.sequence(first, last)).alias("_occurrence"))


def portable_sample(purchases: DataFrame, frac: float, seed: int = 42) -> DataFrame:
    """Seeded sample that any engine and any partitioning reproduce exactly.

    Identical rows are drawn independently through their occurrence number.
    """
    _check_fraction(frac)
    rows = number_copies(purchases)
    kept = rows.where(keep_below(purchase_sample_key(seed, "_occurrence"), float(frac)))
    return with_month(kept.drop("_occurrence"))


def portable_sample_sql(frac: float, seed: int = 42) -> str:
    """Reference SQL (DuckDB) of the portable sample."""
    return f"""
WITH numbered AS (
  SELECT p.*, row_number() OVER (PARTITION BY t_dat, customer_id, article_id, price, sales_channel_id, ingest_ts) AS occ
  FROM purchases p
),
keyed AS (
  SELECT *, concat_ws('|', '{seed}',
      coalesce(strftime(t_dat, '%Y-%m-%d %H:%M:%S'), '\\N'),
      coalesce(customer_id, '\\N'),
      coalesce(CAST(article_id AS VARCHAR), '\\N'),
      coalesce(CASE WHEN isnan(price) THEN NULL ELSE CAST(CAST(price AS DECIMAL(18,2)) AS VARCHAR) END, '\\N'),
      coalesce(CAST(sales_channel_id AS VARCHAR), '\\N'),
      coalesce(strftime(ingest_ts, '%Y-%m-%d %H:%M:%S'), '\\N'),
      CAST(occ AS VARCHAR)) AS k
  FROM numbered
)
SELECT t_dat, customer_id, article_id, price, sales_channel_id, ingest_ts,
       strftime(CAST(t_dat AS DATE), '%Y-%m') AS month
FROM keyed
WHERE CAST(('0x' || substr(md5(k), 1, 8)) AS BIGINT) < {float(frac)} * 4294967296
"""


def semi_join_articles(articles: DataFrame, kept: DataFrame) -> DataFrame:
    """Articles rows (all columns, repeats kept) whose article_id occurs in ``kept``.

    Each task reduces its purchases to distinct ids before the shuffle, so an
    article that holds a large share of them costs one row per task.
    """
    ids = kept.select("article_id").distinct()
    return articles.join(ids, "article_id", "left_semi").select(*articles.columns)


def semi_join_customers(customers: DataFrame, kept: DataFrame) -> DataFrame:
    """Customers rows (all columns, repeats kept) whose customer_id equals one in ``kept`` exactly."""
    ids = kept.select("customer_id").distinct()
    return customers.join(ids, "customer_id", "left_semi").select(*customers.columns)


def retained_keys(kept: DataFrame) -> DataFrame:
    """Distinct non-null article ids (as decimal text) and customer ids referenced by ``kept``."""
    a = kept.select(F.lit("article").alias("key_type"), F.col("article_id").cast("string").alias("key_value"))
    c = kept.select(F.lit("customer").alias("key_type"), F.col("customer_id").alias("key_value"))
    return a.unionByName(c).where(F.col("key_value").isNotNull()).distinct()


def subset_by_dates(purchases: DataFrame, articles: DataFrame, customers: DataFrame, start=None, end=None) -> Subset:
    """Rows of [start, end] (each bound optional) with the articles and customers they reference."""
    return Subset(with_month(filter_date_range(purchases, start, end)), articles, customers, purchases)


def subset_trailing(purchases: DataFrame, articles: DataFrame, customers: DataFrame, months: int = 6) -> Subset:
    """Rows of the last ``months`` calendar months with the articles and customers they reference."""
    start, end = trailing_window(latest_date(purchases), months)
    kept = filter_date_range(purchases, start, end) if end is not None else purchases.where(F.lit(False))
    return Subset(with_month(kept), articles, customers, purchases)


def subset_by_fraction(
    purchases: DataFrame, articles: DataFrame, customers: DataFrame, frac: float, seed: int = 42
) -> Subset:
    """A portable seeded sample with the articles and customers it references."""
    return Subset(portable_sample(purchases, frac, seed), articles, customers, purchases)


def subset_dataset(
    purchases: DataFrame,
    articles: DataFrame,
    customers: DataFrame,
    start=None,
    end=None,
    frac: float | None = None,
    seed: int = 42,
) -> Subset:
    """Cut the three tables consistently.

    Give a date range, or a fraction, or neither for the default: the six
    calendar months ending on the latest purchase date.  Giving both a date
    bound and a fraction is an error.
    """
    if (start is not None or end is not None) and frac is not None:
        raise ValueError("choose one mode: a date range or a sampling fraction, not both")
    if frac is not None:
        return subset_by_fraction(purchases, articles, customers, frac, seed)
    if start is not None or end is not None:
        return subset_by_dates(purchases, articles, customers, start, end)
    return subset_trailing(purchases, articles, customers)


def sample_summary(purchases: DataFrame, subset: Subset) -> DataFrame:
    """One row: rows read and kept, articles and customers rows kept."""
    read = purchases.agg(F.count(F.lit(1)).alias("rows_read"))
    return read.select(
        "rows_read",
        subset.purchases.agg(F.count(F.lit(1))).scalar().alias("rows_kept"),
        subset.articles.agg(F.count(F.lit(1))).scalar().alias("articles_kept"),
        subset.customers.agg(F.count(F.lit(1))).scalar().alias("customers_kept"),
    )


def trailing_subset_sql(body: str) -> str:
    """Reference SQL (DuckDB) with a ``kept`` view of the default trailing six-month subset."""
    return """
WITH bounds AS (
  SELECT max(CAST(t_dat AS DATE)) AS hi, CAST(max(CAST(t_dat AS DATE)) - INTERVAL 6 MONTH AS DATE) AS lo
  FROM purchases WHERE t_dat IS NOT NULL
),
kept AS (
  SELECT p.* FROM purchases p, bounds b
  WHERE p.t_dat IS NOT NULL AND CAST(p.t_dat AS DATE) BETWEEN b.lo AND b.hi
)
""" + body


FILTER_DATE_RANGE_ALL_SQL = "SELECT * FROM purchases WHERE t_dat IS NOT NULL"

SUBSET_ALL_DATED_SQL = """
SELECT *, strftime(CAST(t_dat AS DATE), '%Y-%m') AS month FROM purchases WHERE t_dat IS NOT NULL
"""

SUBSET_TRAILING_SQL = trailing_subset_sql(
    "SELECT *, strftime(CAST(t_dat AS DATE), '%Y-%m') AS month FROM kept"
)

RETAINED_KEYS_SQL = trailing_subset_sql("""
SELECT DISTINCT 'article' AS key_type, CAST(article_id AS VARCHAR) AS key_value FROM kept WHERE article_id IS NOT NULL
UNION
SELECT DISTINCT 'customer', customer_id FROM kept WHERE customer_id IS NOT NULL
""")

SEMI_JOIN_ARTICLES_SQL = trailing_subset_sql(
    "SELECT a.* FROM articles a WHERE a.article_id IN (SELECT article_id FROM kept)"
)

SEMI_JOIN_CUSTOMERS_SQL = trailing_subset_sql(
    "SELECT c.* FROM customers c WHERE c.customer_id IN (SELECT customer_id FROM kept)"
)

SAMPLE_SUMMARY_SQL = trailing_subset_sql("""
SELECT (SELECT count(*) FROM purchases) AS rows_read,
       (SELECT count(*) FROM kept) AS rows_kept,
       (SELECT count(*) FROM articles WHERE article_id IN (SELECT article_id FROM kept)) AS articles_kept,
       (SELECT count(*) FROM customers WHERE customer_id IN (SELECT customer_id FROM kept)) AS customers_kept
""")
