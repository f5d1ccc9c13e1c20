"""Properties that must hold whatever the data: conservation, keys, nesting, layout independence."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from vitrine.operators import cleanse, dimensions, subset
from vitrine.plans import sales
from vitrine.sources.tables import load_inputs


def test_accepted_plus_quarantined_equals_input(spark, odd_dir):
    i = load_inputs(spark, odd_dir)
    acc = cleanse.accepted_purchases(i.purchases, i.articles, i.customers).count()
    bad = cleanse.quarantine(i.purchases, i.articles, i.customers).count()
    assert acc + bad == i.purchases.count()


def test_keys_are_one_to_n(spark, small_dir):
    i = load_inputs(spark, small_dir)
    for dim, key, ident in (
        (dimensions.article_dimension(i.articles), "article_key", "article_id"),
        (dimensions.customer_dimension(i.customers), "customer_key", "customer_id"),
    ):
        rows = dim.select(key, ident).collect()
        keys = sorted(r[0] for r in rows)
        assert keys == list(range(1, len(rows) + 1))
        by_key = [r[1] for r in sorted(rows)]
        assert by_key == sorted(by_key)


def test_keys_do_not_depend_on_partitioning(spark, small_dir):
    i = load_inputs(spark, small_dir)
    a = dimensions.customer_dimension(i.customers).select("customer_key", "customer_id")
    b = dimensions.number_rows(
        dimensions.customer_attributes(i.customers.repartition(3)), "customer_id", "customer_key", partitions=5
    ).select("customer_key", "customer_id")
    assert sorted(a.collect()) == sorted(b.collect())


def test_shares_sum_to_one(spark, small_dir):
    i = load_inputs(spark, small_dir)
    acc = cleanse.accepted_purchases(i.purchases, i.articles, i.customers)
    sums = sales.channel_share_monthly(acc).groupBy("month").agg(F.sum("share").alias("s")).collect()
    assert all(math.isclose(r.s, 1.0) for r in sums)
    idx = sales.seasonality_by_month(acc).agg(F.avg("index")).first()[0]
    assert math.isclose(idx, 1.0)


def test_portable_sample_nested_and_layout_free(spark, odd_dir):
    p = load_inputs(spark, odd_dir).purchases
    small = subset.portable_sample(p, 0.05, seed=7)
    large = subset.portable_sample(p, 0.2, seed=7)
    assert small.exceptAll(large).count() == 0
    again = subset.portable_sample(p.repartition(11), 0.2, seed=7)
    assert large.exceptAll(again).count() == 0 and again.exceptAll(large).count() == 0
    assert subset.portable_sample(p, 0.0).count() == 0
    assert subset.portable_sample(p, 1.0).count() == p.count()


def test_bernoulli_sample_within_bounds(spark, small_dir):
    p = load_inputs(spark, small_dir).purchases
    frac = 0.3
    kept = {r.month: r["count"] for r in subset.sample_by_month(p, frac, 5).groupBy("month").count().collect()}
    total = {r.month: r["count"] for r in subset.with_month(p).groupBy("month").count().collect()}
    for month, n in total.items():
        k = kept.get(month, 0)
        assert abs(k - n * frac) <= 4 * math.sqrt(n * frac * (1 - frac)) + 1
    # Kept rows are input rows unchanged: a sub-multiset of the input.
    kept_rows = subset.sample_by_month(p, frac, 5).drop("month")
    assert kept_rows.exceptAll(p).count() == 0


def test_portable_sample_chunks_copies(spark, scratch, monkeypatch):
    import fixture_tables as fx
    from compare import assert_same_rows, duckdb_result

    # Made-up repeat purchases: nine and five identical rows besides the fixture.
    rows = fx.PURCHASE_ROWS + [("2020-05-05", "c1", 101, 3.0, 1)] * 9 + [("2020-05-06", "c2", 102, 4.0, 2)] * 5
    p = fx.purchases(spark, rows)
    whole = subset.portable_sample(p, 0.5, seed=3)
    monkeypatch.setattr(subset, "OCCURRENCE_CHUNK", 2)
    chunked = subset.portable_sample(p, 0.5, seed=3)
    assert whole.exceptAll(chunked).count() == 0 and chunked.exceptAll(whole).count() == 0
    for name, df in (("purchases", p), ("articles", fx.articles(spark)), ("customers", fx.customers(spark))):
        df.toPandas().to_parquet(f"{scratch}/{name}.parquet", index=False)
    assert_same_rows(chunked, duckdb_result(scratch, subset.portable_sample_sql(0.5, 3)))
