"""Restartable loads: month-by-month fact store, streaming restarts, warehouse reruns."""

from __future__ import annotations


import fixture_tables as fx
from vitrine.operators import cleanse
from vitrine.plans import fact_store
from vitrine.streaming import purchases as S


def _summary(df):
    return sorted((r.month, r.fact_rows, round(r.sales, 6)) for r in df.collect())


def test_fact_load_resumes_after_a_stop(spark, scratch):
    p, a, c = fx.inputs(spark)
    store = f"{scratch}/store"
    first = fact_store.load_by_month(p, a, c, store, max_months=2)
    assert len(first) == 2
    rest = fact_store.load_by_month(p, a, c, store)
    assert not set(first) & set(rest)
    assert fact_store.load_by_month(p, a, c, store) == []
    once = f"{scratch}/once"
    fact_store.load_by_month(p, a, c, once)
    assert _summary(fact_store.store_summary(spark, store)) == _summary(fact_store.store_summary(spark, once))


def test_replace_month_fixes_a_doubled_month(spark, scratch):
    p, a, c = fx.inputs(spark)
    store = f"{scratch}/store"
    fact_store.load_by_month(p, a, c, store)
    expected = _summary(fact_store.store_summary(spark, store))
    # Corrupt the store: append March 2020 a second time.
    march = fact_store.month_rows(p, a, c, "2020-03")
    march.write.mode("append").partitionBy("month").parquet(store)
    assert _summary(fact_store.store_summary(spark, store)) != expected
    fact_store.replace_month_facts(p, a, c, store, "2020-03")
    assert _summary(fact_store.store_summary(spark, store)) == expected
    fact_store.replace_month_facts(p, a, c, store, "2020-03")
    assert _summary(fact_store.store_summary(spark, store)) == expected


def test_a_month_without_purchases_is_emptied(spark, scratch):
    p, a, c = fx.inputs(spark)
    store = f"{scratch}/store"
    fact_store.load_by_month(p, a, c, store)
    others = [row for row in _summary(fact_store.store_summary(spark, store)) if row[0] != "2020-03"]
    fact_store.replace_month_facts(p.where("month(t_dat) <> 3"), a, c, store, "2020-03")
    assert _summary(fact_store.store_summary(spark, store)) == others


def test_stream_restart_neither_loses_nor_duplicates(spark, scratch):
    p, a, c = fx.inputs(spark)
    landing = f"{scratch}/landing"
    ordered = p.orderBy("ingest_ts").collect()
    half = len(ordered) // 2
    spark.createDataFrame(ordered[:half], p.schema).coalesce(1).write.parquet(f"{landing}/part-1")
    work = f"{scratch}/work"
    source = f"{landing}/*"
    handler = S.FactAppender(a, c, f"{work}/facts", f"{work}/quarantine")
    S.run_batches(S.purchase_stream(spark, source, 1), handler, f"{work}/_checkpoint")
    spark.createDataFrame(ordered[half:], p.schema).coalesce(1).write.parquet(f"{landing}/part-2")
    S.run_batches(S.purchase_stream(spark, source, 1), handler, f"{work}/_checkpoint")
    facts = S.read_batches(spark, f"{work}/facts")
    expected = cleanse.accepted_purchases(p, a, c).select(*facts.columns)
    assert facts.exceptAll(expected).count() == 0 and expected.exceptAll(facts).count() == 0
    assert S.read_batches(spark, f"{work}/quarantine").count() == 3
    # Replaying a batch rewrites its own folder only.
    handler(spark.read.parquet(f"{landing}/part-2"), 1)
    assert S.read_batches(spark, f"{work}/facts").count() == expected.count()


def test_first_purchases_emit_each_customer_once(spark, scratch):
    p, a, c = fx.inputs(spark)
    landing = f"{scratch}/landing"
    for i, row in enumerate(p.orderBy("ingest_ts").collect()):
        spark.createDataFrame([row], p.schema).coalesce(1).write.parquet(f"{landing}/part-{i:03d}")
    work = f"{scratch}/work"
    S.run_batches(
        S.purchase_stream(spark, f"{landing}/*", 3),
        S.FirstPurchases(a, c, f"{work}/partials", f"{work}/emitted"),
        f"{work}/_checkpoint",
    )
    emitted = [r.customer_id for r in S.read_batches(spark, f"{work}/emitted").collect()]
    assert sorted(emitted) == ["c1", "c2", "c3", "c4"]
    firsts = {r.customer_id: r.first_date.isoformat() for r in S.first_purchases(S.read_batches(spark, f"{work}/partials")).collect()}
    assert firsts == {"c1": "2019-02-28", "c2": "2019-03-15", "c3": "2020-02-29", "c4": "2020-03-20"}
