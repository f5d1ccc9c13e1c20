"""Sales measures and time-series reports over accepted purchases.

Every function takes the accepted purchases (see
``vitrine.operators.cleanse.accepted_purchases``) and returns a DataFrame.
Aggregations run with map-side partial aggregation; distinct buyer counts
are split by (group, customer) first, so a hot month or channel does not
land in one task.  Windows run only on already aggregated rows whose count
is bounded by the calendar span (days, weeks or months), never on facts.
A series that is compared with itself is written first, so the log is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import (
    iso_week,
    iso_year,
    month_key,
    month_start,
    shift_months,
    week_start,
)
from vitrine.functions.numeric import safe_divide
from vitrine.operators.cleanse import ACCEPTED_SQL_CTE
from vitrine.schemas import CHANNELS
from vitrine.workspace import settle


def channel_name(c: Column | str) -> Column:
    """Channel id to its name ('Store', 'Online'); unknown ids give null."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for _, channel_id, name in CHANNELS:
        expr = F.when(c == channel_id, name) if expr is None else expr.when(c == channel_id, name)
    return expr


def sales_measures(price: str = "price") -> list[Column]:
    """Total sales and units of the rows in a group."""
    return [
        F.sum(price).alias("sales"),
        F.count(F.lit(1)).alias("units"),
    ]


def buyer_rollup(rows: DataFrame, keys: list) -> DataFrame:
    """Sales, units and distinct buyers per ``keys``, in two aggregation steps.

    First per (keys, customer), then per keys, counting one row per buyer.
    Both steps combine map-side, so a hot group or a heavy customer never
    reaches one task as raw rows; it also plans fewer stages than a
    distinct aggregate.
    """
    per_buyer = rows.groupBy(*keys, "customer_id").agg(
        F.sum("price").alias("_sales"), F.count(F.lit(1)).alias("_units")
    )
    return per_buyer.groupBy(*keys).agg(
        F.sum("_sales").alias("sales"),
        F.sum("_units").alias("units"),
        F.count(F.lit(1)).alias("buyers"),
    )


def monthly_sales_by_channel(accepted: DataFrame) -> DataFrame:
    """Sales, units, average price and distinct buyers per month and channel."""
    agg = buyer_rollup(accepted, ["month", "sales_channel_id"])
    return agg.select(
        "month",
        channel_name("sales_channel_id").alias("channel_name"),
        "sales",
        "units",
        safe_divide("sales", "units").alias("avg_price"),
        "buyers",
    )


MONTHLY_SALES_BY_CHANNEL_SQL = "WITH" + ACCEPTED_SQL_CTE + """
SELECT month,
       CASE sales_channel_id WHEN 1 THEN 'Store' WHEN 2 THEN 'Online' END AS channel_name,
       sum(price) AS sales, count(*) AS units, sum(price) / count(*) AS avg_price,
       count(DISTINCT customer_id) AS buyers
FROM accepted GROUP BY month, sales_channel_id
"""


def overview_kpis(accepted: DataFrame, customers: DataFrame) -> DataFrame:
    """One row: sales, units, average price, buyers and the size of the customer base."""
    base = customers.agg(F.count_distinct("customer_id").alias("customer_base"))
    kpis = buyer_rollup(accepted, [])
    # Over no accepted rows the sums are null; units and buyers are counts, so 0.
    return kpis.select(
        "sales",
        F.coalesce("units", F.lit(0)).alias("units"),
        safe_divide("sales", "units").alias("avg_price"),
        "buyers",
        base.scalar().alias("customer_base"),
    )


OVERVIEW_KPIS_SQL = "WITH" + ACCEPTED_SQL_CTE + """
SELECT sum(price) AS sales, count(*) AS units, sum(price) / NULLIF(count(*), 0) AS avg_price,
       count(DISTINCT customer_id) AS buyers,
       (SELECT count(DISTINCT customer_id) FROM customers) AS customer_base
FROM accepted
"""


def month_spine(monthly: DataFrame, col: str = "m") -> DataFrame:
    """Every month start from the first to the last month of ``monthly``."""
    bounds = monthly.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    return bounds.select(
        F.explode(
            F.when(F.col("_lo").isNotNull(), F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH")))
        ).alias(col)
    )


def day_spine(daily: DataFrame, col: str) -> DataFrame:
    """Every day from the first to the last date of ``daily``."""
    bounds = daily.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    return bounds.select(
        F.explode(
            F.when(F.col("_lo").isNotNull(), F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY")))
        ).alias(col)
    )


def monthly_trend(accepted: DataFrame) -> DataFrame:
    """Every calendar month from the first to the last month with sales, empty months
    included, with prior-year sales and year-over-year growth."""
    monthly = accepted.groupBy(month_start("purchase_date").alias("m")).agg(*sales_measures())
    monthly = settle(monthly, "monthly-sales")
    prior = monthly.select(shift_months("m", 12).alias("m"), F.col("sales").alias("prior_year_sales"))
    out = month_spine(monthly).join(monthly, "m", "left").join(prior, "m", "left")
    return out.select(
        month_key("m").alias("month"),
        "sales",
        F.coalesce("units", F.lit(0)).alias("units"),
        safe_divide("sales", "units").alias("avg_price"),
        "prior_year_sales",
        safe_divide(F.col("sales") - F.col("prior_year_sales"), "prior_year_sales").alias("growth"),
    )


MONTHLY_TREND_SQL = "WITH" + ACCEPTED_SQL_CTE + """,
monthly AS (
  SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS m, sum(price) AS sales, count(*) AS units
  FROM accepted GROUP BY 1
),
spine AS (
  SELECT CAST(unnest(generate_series(
           CAST((SELECT min(m) FROM monthly) AS TIMESTAMP),
           CAST((SELECT max(m) FROM monthly) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS m
)
SELECT strftime(s.m, '%Y-%m') AS month, mo.sales, coalesce(mo.units, 0) AS units,
       mo.sales / NULLIF(mo.units, 0) AS avg_price, p.sales AS prior_year_sales,
       (mo.sales - p.sales) / NULLIF(p.sales, 0) AS growth
FROM spine s
LEFT JOIN monthly mo ON mo.m = s.m
LEFT JOIN monthly p ON p.m = CAST(s.m - INTERVAL 12 MONTH AS DATE)
"""


def daily_sales_with_prior_year(accepted: DataFrame) -> DataFrame:
    """Sales per date beside the sales of the same date a year earlier (29 Feb looks up 28 Feb)."""
    daily = settle(accepted.groupBy("purchase_date").agg(F.sum("price").alias("sales")), "daily-sales")
    prior = daily.select(
        F.col("purchase_date").alias("_prior_date"), F.col("sales").alias("prior_year_sales")
    )
    joined = daily.join(prior, shift_months("purchase_date", -12) == F.col("_prior_date"), "left")
    return joined.select("purchase_date", "sales", "prior_year_sales")


DAILY_SALES_WITH_PRIOR_YEAR_SQL = "WITH" + ACCEPTED_SQL_CTE + """,
daily AS (SELECT purchase_date, sum(price) AS sales FROM accepted GROUP BY 1)
SELECT d.purchase_date, d.sales, p.sales AS prior_year_sales
FROM daily d LEFT JOIN daily p ON p.purchase_date = CAST(d.purchase_date - INTERVAL 1 YEAR AS DATE)
"""


def channel_share(accepted: DataFrame, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Per group of ``by`` (overall when empty) and channel: sales and the channel's share."""
    by = list(by)
    agg = accepted.groupBy(*by, "sales_channel_id").agg(F.sum("price").alias("sales"))
    # Aggregated rows: at most two channels per group.
    total = F.sum("sales").over(Window.partitionBy(*by))
    return agg.select(
        *by,
        channel_name("sales_channel_id").alias("channel_name"),
        "sales",
        safe_divide(F.col("sales"), total).alias("share"),
    )


def channel_share_monthly(accepted: DataFrame) -> DataFrame:
    """Per month and channel: sales and the channel's share of the month's sales."""
    return channel_share(accepted, ["month"])


CHANNEL_SHARE_MONTHLY_SQL = "WITH" + ACCEPTED_SQL_CTE + """,
agg AS (SELECT month, sales_channel_id, sum(price) AS sales FROM accepted GROUP BY 1, 2)
SELECT month, CASE sales_channel_id WHEN 1 THEN 'Store' WHEN 2 THEN 'Online' END AS channel_name,
       sales, sales / NULLIF(sum(sales) OVER (PARTITION BY month), 0) AS share
FROM agg
"""


def _indexed(agg: DataFrame, bucket: str) -> DataFrame:
    # At most 53 rows: the unpartitioned window is bounded by the calendar.
    mean = F.avg("sales").over(Window.partitionBy())
    return agg.select(bucket, "sales", safe_divide(F.col("sales"), mean).alias("index"))


def seasonality_by_month(accepted: DataFrame) -> DataFrame:
    """Sales per month of the year over all years, indexed to the mean month."""
    agg = accepted.groupBy(F.month("purchase_date").alias("month_of_year")).agg(
        F.sum("price").alias("sales")
    )
    return _indexed(agg, "month_of_year")


SEASONALITY_BY_MONTH_SQL = "WITH" + ACCEPTED_SQL_CTE + """,
agg AS (SELECT CAST(month(purchase_date) AS INTEGER) AS month_of_year, sum(price) AS sales
        FROM accepted GROUP BY 1)
SELECT month_of_year, sales, sales / NULLIF(avg(sales) OVER (), 0) AS index FROM agg
"""


def seasonality_by_week(accepted: DataFrame) -> DataFrame:
    """Sales per ISO week number over all years, indexed to the mean week."""
    agg = accepted.groupBy(iso_week("purchase_date").alias("week")).agg(F.sum("price").alias("sales"))
    return _indexed(agg, "week")


SEASONALITY_BY_WEEK_SQL = "WITH" + ACCEPTED_SQL_CTE + """,
agg AS (SELECT CAST(weekofyear(purchase_date) AS INTEGER) AS week, sum(price) AS sales
        FROM accepted GROUP BY 1)
SELECT week, sales, sales / NULLIF(avg(sales) OVER (), 0) AS index FROM agg
"""


def weekly_sales(accepted: DataFrame) -> DataFrame:
    """Sales, units and buyers per ISO week (Monday to Sunday)."""
    agg = buyer_rollup(accepted.withColumn("week_start", week_start("purchase_date")), ["week_start"])
    return agg.select(
        iso_year("week_start").alias("iso_year"),
        iso_week("week_start").alias("iso_week"),
        "week_start",
        "sales",
        "units",
        "buyers",
    )


WEEKLY_SALES_SQL = "WITH" + ACCEPTED_SQL_CTE + """
SELECT CAST(isoyear(purchase_date) AS INTEGER) AS iso_year,
       CAST(weekofyear(purchase_date) AS INTEGER) AS iso_week,
       CAST(date_trunc('week', purchase_date) AS DATE) AS week_start,
       sum(price) AS sales, count(*) AS units, count(DISTINCT customer_id) AS buyers
FROM accepted GROUP BY 1, 2, 3
"""


def rolling_28_day_sales(accepted: DataFrame) -> DataFrame:
    """Sales of every day from the first to the last sale (0 when none) with the
    trailing 28-day total."""
    daily = settle(accepted.groupBy("purchase_date").agg(F.sum("price").alias("sales")), "daily-sales")
    days = day_spine(daily, "purchase_date").join(daily, "purchase_date", "left")
    days = days.select("purchase_date", F.coalesce("sales", F.lit(0.0)).alias("sales"))
    # The series has one row per calendar day, so 28 rows are 28 days.
    trailing = Window.orderBy("purchase_date").rowsBetween(-27, 0)
    return days.select("purchase_date", "sales", F.sum("sales").over(trailing).alias("rolling_28"))


ROLLING_28_DAY_SALES_SQL = "WITH" + ACCEPTED_SQL_CTE + """,
daily AS (SELECT purchase_date, sum(price) AS sales FROM accepted GROUP BY 1),
spine AS (
  SELECT CAST(unnest(generate_series(
           CAST((SELECT min(purchase_date) FROM daily) AS TIMESTAMP),
           CAST((SELECT max(purchase_date) FROM daily) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS purchase_date
),
filled AS (
  SELECT s.purchase_date, coalesce(d.sales, 0.0) AS sales
  FROM spine s LEFT JOIN daily d USING (purchase_date)
)
SELECT purchase_date, sales,
       sum(sales) OVER (ORDER BY purchase_date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS rolling_28
FROM filled
"""


def year_to_date_sales(accepted: DataFrame) -> DataFrame:
    """Year-to-date sales at each month's end beside the same period a year earlier."""
    monthly = accepted.groupBy(month_start("purchase_date").alias("m")).agg(
        F.sum("price").alias("sales")
    )
    monthly = settle(monthly, "monthly-sales")
    months = month_spine(monthly).join(monthly, "m", "left")
    to_date = Window.partitionBy(F.year("m")).orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    ytd = months.select("m", F.sum("sales").over(to_date).alias("ytd_sales"))
    prior = ytd.select(shift_months("m", 12).alias("m"), F.col("ytd_sales").alias("prior_ytd_sales"))
    return ytd.join(prior, "m", "left").select(
        month_key("m").alias("month"), "ytd_sales", "prior_ytd_sales"
    )


YEAR_TO_DATE_SALES_SQL = "WITH" + ACCEPTED_SQL_CTE + """,
monthly AS (
  SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS m, sum(price) AS sales
  FROM accepted GROUP BY 1
),
spine AS (
  SELECT CAST(unnest(generate_series(
           CAST((SELECT min(m) FROM monthly) AS TIMESTAMP),
           CAST((SELECT max(m) FROM monthly) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS m
),
ytd AS (
  SELECT s.m, sum(mo.sales) OVER (PARTITION BY year(s.m) ORDER BY s.m
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_sales
  FROM spine s LEFT JOIN monthly mo ON mo.m = s.m
),
prior AS (
  SELECT p.m AS m, (SELECT sum(mo.sales) FROM monthly mo
                    WHERE year(mo.m) = year(p.m) - 1 AND month(mo.m) <= month(p.m)) AS prior_ytd_sales
  FROM spine p
)
SELECT strftime(y.m, '%Y-%m') AS month, y.ytd_sales, p.prior_ytd_sales
FROM ytd y JOIN prior p USING (m)
"""


def late_arrival_report(purchases: DataFrame) -> DataFrame:
    """How late rows land in the log, per purchase month (every row with a date)."""
    d = F.to_date("t_dat")
    landed = F.to_date("ingest_ts")
    rows = purchases.where(F.col("t_dat").isNotNull()).select(
        month_key(d).alias("month"),
        F.datediff(landed, d).alias("lag_days"),
        (landed > F.last_day(d)).alias("after_month"),
    )
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag_days") > 7).alias("late_rows"),
        F.max("lag_days").alias("max_lag_days"),
        F.count_if("after_month").alias("landed_after_month"),
    )


LATE_ARRIVAL_REPORT_SQL = """
SELECT strftime(CAST(t_dat AS DATE), '%Y-%m') AS month, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', CAST(t_dat AS DATE), CAST(ingest_ts AS DATE)) > 7) AS late_rows,
       CAST(max(date_diff('day', CAST(t_dat AS DATE), CAST(ingest_ts AS DATE))) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE CAST(ingest_ts AS DATE) > last_day(CAST(t_dat AS DATE))) AS landed_after_month
FROM purchases WHERE t_dat IS NOT NULL GROUP BY 1
"""
