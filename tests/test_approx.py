"""Approximate reports stay inside their stated error bounds; the forecast is well formed."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from vitrine.operators import cleanse
from vitrine.plans import approx
from vitrine.sources.tables import load_inputs


def _inputs(spark, small_dir):
    i = load_inputs(spark, small_dir)
    return i, cleanse.accepted_purchases(i.purchases, i.articles, i.customers)


def test_buyers_within_five_percent(spark, small_dir):
    _, acc = _inputs(spark, small_dir)
    exact = {r.month: r.n for r in acc.groupBy("month").agg(F.count_distinct("customer_id").alias("n")).collect()}
    est = {r.month: r.approx_buyers for r in approx.approx_buyers_by_month(acc).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - n) <= 0.05 * n for m, n in exact.items())


def test_quantiles_within_one_percent_of_rank(spark, small_dir):
    i, _ = _inputs(spark, small_dir)
    acc_a = cleanse.accepted_with_articles(i.purchases, i.articles, i.customers)
    prices = {}
    for r in acc_a.select("product_group_name", "price").collect():
        prices.setdefault(r.product_group_name, []).append(r.price)
    for r in approx.approx_price_quantiles_by_group(acc_a).collect():
        values = sorted(prices[r.product_group_name])
        n = len(values)
        got = [r.p25, r.p50, r.p75, r.p95]
        assert got == sorted(got)
        for q, v in zip(approx.QUANTILES, got):
            assert v in values
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_articles_are_exactly_the_one_percent_club(spark, small_dir):
    _, acc = _inputs(spark, small_dir)
    total = acc.count()
    units = {r.article_id: r["count"] for r in acc.groupBy("article_id").count().collect()}
    got = {r.article_id: r.approx_units for r in approx.approx_heavy_articles(acc).collect()}
    assert set(got) == {a for a, u in units.items() if u >= 0.01 * total}
    assert all(got[a] == units[a] for a in got)


def test_forecast_shape(spark, small_dir):
    i, _ = _inputs(spark, small_dir)
    acc_a = cleanse.accepted_with_articles(i.purchases, i.articles, i.customers)
    rows = approx.sales_forecast_by_group(acc_a).collect()
    groups = {r.product_group_name for r in acc_a.select("product_group_name").distinct().collect()}
    assert {r.product_group_name for r in rows} == groups
    last = acc_a.agg(F.max("month")).first()[0]
    for r in rows:
        assert r.forecast >= 0 and r.trend_forecast >= 0
        assert r.forecast_month > last
        assert 1 <= r.history_months <= approx.TREND_MONTHS


def test_forecast_held_out_accuracy(spark):
    import os

    from conftest import DATA_ROOT

    i = load_inputs(spark, os.path.join(DATA_ROOT, "sf0.01"))
    acc_a = cleanse.accepted_with_articles(i.purchases, i.articles, i.customers)
    actual_by_month = {}
    for r in acc_a.groupBy("month", "product_group_name").agg(F.sum("price").alias("s")).collect():
        actual_by_month.setdefault(r.month, {})[r.product_group_name] = r.s
    months = sorted(actual_by_month)
    forecast_err, naive_err = [], []
    for held in months[-6:-1]:
        rows = {r.product_group_name: r for r in approx.sales_forecast_by_group(acc_a.where(F.col("month") < held)).collect()}
        actual = actual_by_month[held]
        assert all(r.forecast_month == held for r in rows.values())
        forecast_err.append(sum(abs(rows[g].forecast - a) / a for g, a in actual.items()) / len(actual))
        naive_err.append(sum(abs(rows[g].last_month_sales - a) / a for g, a in actual.items()) / len(actual))
    mean_forecast = sum(forecast_err) / len(forecast_err)
    assert mean_forecast <= sum(naive_err) / len(naive_err)
    assert mean_forecast < 0.3
