"""Loads that stop half way or are refused, and figures worked out by hand on the fixture."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

import pytest

import fixture_tables as fx
from vitrine.functions.numeric import whole_number
from vitrine.jobs import quality as quality_jobs
from vitrine.jobs import star as star_jobs
from vitrine.jobs import streaming as stream_jobs
from vitrine.operators import cleanse, subset
from vitrine.plans import fact_store, products
from vitrine.schemas import PURCHASES_SCHEMA
from vitrine.sources.tables import conform


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The fixture as a data folder; its purchases lie in twelve files."""
    root = str(tmp_path_factory.mktemp("retail"))
    p, a, c = fx.inputs(spark)
    p.repartition(12).write.parquet(f"{root}/purchases.parquet")
    a.write.parquet(f"{root}/articles.parquet")
    c.write.parquet(f"{root}/customers.parquet")
    return root


def test_a_stream_takes_all_landed_files_at_once(spark, folder, scratch):
    facts = stream_jobs.stream_fact_append(spark, folder, work_dir=f"{scratch}/all")
    assert facts.count() == 9
    assert [x for x in os.listdir(f"{scratch}/all/facts") if x.startswith("batch_id=")] == ["batch_id=0"]


def test_a_month_lost_in_its_swap_is_loaded_again(spark, scratch, monkeypatch):
    p, a, c = fx.inputs(spark)
    store = f"{scratch}/store"
    fact_store.load_by_month(p, a, c, store)
    want = sorted(map(tuple, fact_store.store_summary(spark, store).collect()))

    def stop_after_removal(rows, store, month, may_be_empty=True):
        os.rename(f"{store}/month={month}", f"{scratch}/removed")
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(fact_store, "replace_month", stop_after_removal)
        with pytest.raises(InterruptedError):
            fact_store.replace_month_facts(p, a, c, store, "2020-03")
    assert fact_store.load_by_month(p, a, c, store) == ["2020-03"]
    assert sorted(map(tuple, fact_store.store_summary(spark, store).collect())) == want


def test_the_quarantine_is_written(spark, folder, scratch):
    got = quality_jobs.quarantine_bad_purchases(spark, folder, out_dir=f"{scratch}/bad")
    assert got.columns == ["t_dat", "customer_id", "article_id", "price", "sales_channel_id", "ingest_ts", "reason"]
    reasons = sorted(r.reason for r in spark.read.parquet(f"{scratch}/bad").collect())
    assert reasons == ["unknown_article", "unknown_channel", "unknown_customer"]


def test_the_load_audit_counts_written_facts(spark, folder, scratch):
    got = star_jobs.load_staged_months(spark, folder, out_dir=f"{scratch}/load")
    # From 29 February to 31 August 2020; the last three purchases of August can't be loaded.
    assert sorted(map(tuple, got.collect())) == [("2020-02", 1, 1), ("2020-03", 3, 3), ("2020-08", 4, 1)]
    assert tuple(spark.read.parquet(f"{scratch}/load/audit/total").first()) == (8, 5)


def test_equal_sales_tie_whatever_the_order_of_prices(spark):
    day = dt.datetime(2020, 1, 1)
    rows = [(day, "c1", 101, x, 1, day) for x in (0.1, 0.2, 0.3)] + [(day, "c1", 103, x, 1, day) for x in (0.3, 0.2, 0.1)]
    p = spark.createDataFrame([(*r[:4], r[4], r[5]) for r in rows], PURCHASES_SCHEMA).coalesce(1)
    top = products.top_categories(cleanse.article_sales(p, *fx.inputs(spark)[1:]))
    groups = top.where("attribute = 'product_group_name'").orderBy("rank")
    assert [r.label for r in groups.collect()] == ["Accessories", "Tops"]


def test_seasons_of_colours_and_garments(spark):
    by_month = cleanse.article_sales(*fx.inputs(spark), "month")
    got = {(r.attribute, r.label): tuple(r)[2:] for r in products.season_matrix_by_attribute(by_month).collect()}
    assert got == {
        ("colour_group_name", "Black"): (22.0, 45.0, None, None),
        ("colour_group_name", "Blue"): (30.0, 20.0, 40.0, None),
        ("garment_group_name", "Jersey"): (22.0, 40.0, None, None),
        ("garment_group_name", "Denim"): (30.0, 20.0, 40.0, None),
        ("garment_group_name", "Bags"): (None, 5.0, None, None),
    }


def test_a_subset_reads_only_its_window(spark, folder):
    p = spark.read.parquet(f"{folder}/purchases.parquet")
    _, a, c = fx.inputs(spark)
    cut = subset.subset_trailing(p, a, c)
    assert "GreaterThanOrEqual(t_dat" in _plan(cut.purchases)
    for side in (cut.articles, cut.customers):
        plan = _plan(side)
        assert "HashAggregate" in plan[: plan.index("Join")] or "HashAggregate" in plan
        assert "LeftSemi" in plan


def test_text_ids_keep_every_digit_and_nan_ages_are_unknown(spark):
    rows = spark.createDataFrame(
        [("2020-01-01 00:00:00", "c", "9007199254740993", "1.5", "1", None, "x"), (None, None, "25.0", None, None, None, "y")],
        "t_dat string, customer_id string, article_id string, price string, sales_channel_id string, ingest_ts string, more string",
    )
    got = conform(rows, PURCHASES_SCHEMA).collect()
    assert [r.article_id for r in got] == [9007199254740993, 25] and [r.more for r in got] == ["x", "y"]
    ages = spark.createDataFrame([(float("nan"),), (None,), (25.0,)], "age double").select(whole_number("age"))
    assert [r[0] for r in ages.collect()] == [None, None, 25]


def test_categories_rank_by_prices_with_many_decimals(spark):
    # Made-up prices that differ in the sixth decimal and beyond.
    rows = [("2020-01-01", "c1", 101, 1.000001, 1), ("2020-01-01", "c1", 102, 1.000002, 1), ("2020-01-01", "c1", 103, 1.0000021, 1)]
    sales = cleanse.article_sales(fx.purchases(spark, rows), fx.articles(spark), fx.customers(spark))
    top = {r["rank"]: r["label"] for r in products.top_categories(sales).collect() if r["attribute"] == "product_group_name"}
    assert top == {1: "Accessories", 2: "Bottoms", 3: "Tops"}
