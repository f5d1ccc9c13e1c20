"""Plan shape: filters reach the scan, no Python runs per row, top-k is limited before the shuffle."""

from __future__ import annotations

import contextlib
import io

from vitrine.operators import cleanse
from vitrine.plans import products, sales
from vitrine.sources.tables import load_inputs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_filters_reach_the_parquet_scan(spark, small_dir):
    i = load_inputs(spark, small_dir)
    plan = _plan(sales.monthly_sales_by_channel(cleanse.accepted_purchases(i.purchases, i.articles, i.customers)))
    assert "PushedFilters: [IsNotNull(t_dat), IsNotNull(price), IsNotNull(customer_id), In(sales_channel_id" in plan
    # Only the needed columns are read from the purchase log.
    assert "ReadSchema: struct<t_dat:timestamp_ntz,customer_id:string,article_id:bigint,price:double,sales_channel_id:tinyint>" in plan


def test_top_k_is_limited_before_the_shuffle(spark, small_dir):
    i = load_inputs(spark, small_dir)
    by_article = cleanse.article_sales(i.purchases, i.articles, i.customers)
    plan = _plan(products.top_articles_per_group(by_article))
    # A partial limit before the exchange and a final one after it.
    assert plan.count("WindowGroupLimit") >= 2
    head = plan.split("\n\n")[0]
    assert head.index("WindowGroupLimit") < head.index("Exchange") < head.rindex("WindowGroupLimit")


def _unpartitioned_windows(plan: str) -> int:
    """Window operators whose specification has no partition expression."""
    count = 0
    for spec in plan.split("windowspecdefinition(")[1:]:
        head = spec.split("specifiedwindowframe")[0]
        items = [x.strip() for x in head.split(",") if x.strip()]
        if not any(" ASC" not in x and " DESC" not in x for x in items):
            count += 1
    return count


# Unpartitioned windows are allowed only over inputs bounded by construction:
# calendar series (months of the year, ISO weeks, days of the span), counts per day and
# visit number, or k ranked rows.
BOUNDED_WINDOW_JOBS = {
    "seasonality_by_month", "seasonality_by_week", "rolling_28_day_sales", "top_postal_codes", "time_to_next_purchase",
}
