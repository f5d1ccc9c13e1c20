"""Expected values on the hand-written fixture (see fixture_tables)."""

from __future__ import annotations

import datetime as dt

import pytest

import fixture_tables as fx
from vitrine.operators import cleanse, dimensions, subset
from vitrine.plans import products, sales


@pytest.fixture(scope="module")
def tables(spark):
    return fx.inputs(spark)


@pytest.fixture(scope="module")
def accepted(tables):
    return cleanse.accepted_purchases(*tables)


def test_date_bounds(tables):
    row = subset.date_bounds(tables[0]).first()
    assert (row.min_date, row.max_date) == (dt.date(2019, 2, 28), dt.date(2020, 8, 31))


def test_trailing_window_clamps_to_month_end(tables):
    assert subset.trailing_window(dt.date(2020, 8, 31), 6)[0] == dt.date(2020, 2, 29)
    assert subset.trailing_window(dt.date(2024, 8, 31), 6)[0] == dt.date(2024, 2, 29)
    kept = subset.filter_trailing_months(tables[0], 6)
    assert kept.count() == 8


def test_semi_joins_after_trailing_subset(tables):
    cut = subset.subset_dataset(*tables)
    assert sorted(r.article_id for r in cut.articles.collect()) == [101, 102, 103, 103]
    assert sorted(r.customer_id for r in cut.customers.collect()) == ["c1", "c3", "c4"]


def test_surrogate_keys_follow_ids(tables):
    keys = [(r.article_key, r.article_id) for r in dimensions.article_dimension(tables[1]).orderBy("article_key").collect()]
    assert keys == [(1, 101), (2, 102), (3, 103), (4, 104)]
    ckeys = [(r.customer_key, r.customer_id, r.age) for r in dimensions.customer_dimension(tables[2]).orderBy("customer_key").collect()]
    assert ckeys == [(1, "c1", 25), (2, "c2", None), (3, "c3", 41), (4, "c4", 67), (5, "c5", 30)]


def test_kpis(tables, accepted):
    row = sales.overview_kpis(accepted, tables[2]).first()
    assert row.sales == pytest.approx(157.0)
    assert row.units == 9
    assert row.avg_price == pytest.approx(157 / 9)
    assert row.buyers == 4
    assert row.customer_base == 5


def test_top_product_groups(tables):
    rows = products.top_categories(cleanse.article_sales(*tables))
    groups = [(r.label, r.sales) for r in rows.where("attribute = 'product_group_name'").orderBy("rank").collect()]
    assert groups == [("Bottoms", 90.0), ("Tops", 62.0), ("Accessories", 5.0)]


def test_channel_share(accepted):
    rows = accepted.groupBy("sales_channel_id").sum("price").collect()
    total = sum(r[1] for r in rows)
    share = {r[0]: r[1] / total for r in rows}
    assert share[1] == pytest.approx(37 / 157)
    assert share[2] == pytest.approx(120 / 157)
    monthly = sales.channel_share_monthly(accepted).groupBy("month").sum("share").collect()
    assert all(r[1] == pytest.approx(1.0) for r in monthly)


def test_quarantine_reasons_in_order(spark):
    # Made-up rows, each failing at a different check (upper case and a trailing
    # space make an id unknown).
    rows = [
        (None, None, 999, None, 3),
        ("2020-01-01", None, 999, float("nan"), 3),
        ("2020-01-01", "C1", 999, 1.0, 3),
        ("2020-01-01", "c1 ", 101, 1.0, 1),
        ("2020-01-01", "c1", 999, 1.0, 3),
        ("2020-01-01", "c1", 101, 1.0, None),
        ("2020-01-01", "c1", 101, 1.0, 2),
    ]
    p = fx.purchases(spark, rows)
    q = cleanse.quarantine(p, fx.articles(spark), fx.customers(spark))
    reasons = sorted(r.reason for r in q.collect())
    assert reasons == sorted(
        ["missing_date", "missing_price", "unknown_customer", "unknown_customer", "unknown_article", "unknown_channel"]
    )
    acc = cleanse.accepted_purchases(p, fx.articles(spark), fx.customers(spark))
    assert acc.count() + q.count() == p.count()


def test_kpis_without_accepted_rows(spark):
    p = fx.purchases(spark, [("2020-01-01", "nobody", 101, 1.0, 1)])
    acc = cleanse.accepted_purchases(p, fx.articles(spark), fx.customers(spark))
    row = sales.overview_kpis(acc, fx.customers(spark)).first()
    assert (row.sales, row.units, row.avg_price, row.buyers, row.customer_base) == (None, 0, None, 0, 5)
