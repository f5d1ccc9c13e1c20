"""Reports that use the log's sums several times read the log once, and what they gather stays small."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import fixture_tables as fx
import pytest
from pyspark.sql import functions as F

from vitrine.jobs import reports, sales
from vitrine.jobs import star as star_jobs
from vitrine.operators import cleanse
from vitrine.plans import buyer_periods, fact_store, repairs, returning, slices, weighted_sample


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _reads_the_log(df) -> bool:
    return "purchases.parquet" in _plan(df)


@pytest.mark.parametrize(
    "job",
    [
        sales.monthly_trend,
        sales.daily_sales_with_prior_year,
        sales.year_to_date_sales,
        sales.rolling_28_day_sales,
        reports.sales_forecast_by_group,
        reports.sales_trend_breaks,
        reports.approx_heavy_articles,
    ],
    ids=lambda job: job.__name__,
)
def test_all_comparisons_use_the_written_sums(spark, small_dir, job):
    assert not _reads_the_log(job(spark, small_dir))


def test_repurchase_histories_use_the_written_visits(spark, small_dir, monkeypatch):
    seen = []
    histories = returning._histories
    monkeypatch.setattr(returning, "_histories", lambda visits, dates: seen.append(visits) or histories(visits, dates))
    reports.repurchase_scores(spark, small_dir)
    assert seen and not any(_reads_the_log(visits) for visits in seen)


def test_variants_of_customer_ids_are_never_broadcast(spark):
    # Ids made up for the test.
    register = fx.customers(spark, [(c, "ACTIVE", 30.0, "1") for c in ("abcdef", "abXdef", "", "x", "zzzzzz")])
    asked = ("abcdeg", "bcdef", "abcdeff", "ABCDEF", "y", "zzz")
    log = fx.purchases(spark, [("2020-01-01", c, 101, 1.0, 1) for c in asked])
    found = repairs.suggest_customer_repairs(log, register)
    assert "Broadcast" not in _plan(found)
    assert {tuple(r)[:3] for r in found.collect()} == {
        ("abcdeg", "abcdef", 1), ("bcdef", "abcdef", 1), ("abcdeff", "abcdef", 1), ("ABCDEF", "abcdef", 0),
        ("ABCDEF", "abXdef", 1), ("y", "x", 1), ("y", "", 1),
    }


def test_only_high_priorities_are_ranked_for_a_sample(spark):
    day = dt.datetime(2020, 1, 1)
    log = spark.range(3000).select(
        F.lit(day).cast("timestamp_ntz").alias("t_dat"),
        F.col("id").cast("string").alias("customer_id"),
        F.lit(1).cast("long").alias("article_id"),
        F.lit(2.0).alias("price"),
        F.lit(1).cast("byte").alias("sales_channel_id"),
        F.lit(day).cast("timestamp_ntz").alias("ingest_ts"),
    )
    counts = weighted_sample.count_copies(log).select(
        F.lit("2020-01").alias("month"), weighted_sample._priority(42, F.lit(1)).alias("_first")
    )
    bound = weighted_sample._bounds(counts, 20).first()["_bound"]
    priorities = sorted((r["_first"] for r in counts.collect()), reverse=True)
    assert priorities[40] < bound <= priorities[20]
    sample = weighted_sample.fixed_size_sales_sample(log, 20).collect()
    assert len(sample) == 20
    assert all(r["sales_weight"] == pytest.approx(priorities[20]) for r in sample)


@pytest.fixture()
def large_tables(spark):
    """Joins as planned for tables too large for Spark to send them to every task by itself."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_accepted_purchases_meet_the_catalogue_unshuffled(spark, large_tables):
    assert "BroadcastHashJoin" in _plan(cleanse.accepted_purchases(*fx.inputs(spark)))


def test_stored_facts_meet_the_catalogue_unshuffled(spark, large_tables):
    assert "BroadcastHashJoin" in _plan(fact_store.month_rows(*fx.inputs(spark), "2020-03"))


def test_buyers_are_dealt_out_before_dates_are_repeated_per_slice(spark):
    rows = cleanse.accepted_with_articles(*fx.inputs(spark))
    held = buyer_periods._held(rows.unionByName(rows))
    assert held.rdd.getNumPartitions() == 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert held.count() == rows.select("customer_id", "purchase_date", "sales_channel_id", "product_group_name").distinct().count()


def test_tasks_that_sum_slices_grow_in_number_with_the_log(spark, large_tables, monkeypatch):
    usual, log = int(spark.conf.get("spark.sql.shuffle.partitions")), fx.inputs(spark)
    accepted = cleanse.accepted_purchases(*log).count()
    monkeypatch.setattr(slices, "PURCHASES_PER_TASK", 2, raising=False)
    plan = _plan(slices.measures_by_attribute(*log))
    # The last shuffles by buyer, one for each side of the join, are those whose rows are summed per slice.
    parts = [int(n) for n in re.findall(r"Arguments: hashpartitioning\(customer_id#\d+, (\d+)\)", plan)]
    assert parts.count(usual + -(-accepted // 2)) == 2


def test_a_new_store_knows_its_latest_month_without_the_log(spark, scratch, monkeypatch):
    for name, table in zip(("purchases", "articles", "customers"), fx.inputs(spark), strict=True):
        table.write.parquet(f"{scratch}/{name}.parquet")
    swapped, replace = [], fact_store.replace_month_facts
    monkeypatch.setattr(fact_store, "months_of", lambda *_: pytest.fail("the log was read again for its months"))
    monkeypatch.setattr(fact_store, "replace_month_facts", lambda *args: swapped.append(args[-1]) or replace(*args))
    months = [r["month"] for r in star_jobs.replace_month_facts(spark, scratch).collect()]
    assert swapped == [max(months)] == ["2020-08"]


def test_stored_facts_are_not_shuffled_by_month(spark, scratch, large_tables, monkeypatch):
    log = fx.inputs(spark)
    frame, plans = type(log[0]), []
    write = frame.write.fget
    monkeypatch.setattr(frame, "write", property(lambda self: plans.append(_plan(self)) or write(self)))
    fact_store.load_by_month(*log, f"{scratch}/store")
    fact_store.replace_month_facts(*log, f"{scratch}/store", "2020-03")
    joined = [plan for plan in plans if "LeftSemi" in plan]
    # One write for the load and one for the rebuilt month join the log; what they wrote is then swapped in.
    assert len(joined) == 2
    assert {key for plan in joined for key in re.findall(r"hashpartitioning\((\w+)#", plan)} == {"article_id", "customer_id"}
