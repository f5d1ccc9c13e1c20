"""Scores, times between visits and buyers of any period, by hand and against plain counts."""

from __future__ import annotations

import datetime as dt
import random

import pytest

import fixture_tables as fx
from vitrine.operators.cleanse import accepted_purchases, accepted_with_articles
from vitrine.plans import buyer_periods, returning


def _purchases(spark, rows):
    """Accepted purchases from (customer, days after 2023-01-01) pairs made up for the test."""
    start = dt.date(2023, 1, 1)
    data = [(c, start + dt.timedelta(days=d), 10.0, 1 + d % 2) for c, d in rows]
    return spark.createDataFrame(data, "customer_id string, purchase_date date, price double, sales_channel_id int")


def test_curve_by_hand(spark):
    # a returns after 10 days, b after 20, c not within the 30 days that are left, d bought on the last day.
    rows = [("a", 0), ("a", 0), ("a", 10), ("b", 0), ("b", 20), ("c", 0), ("d", 30)]
    found = {(r["visit"], r["days"]): tuple(r)[2:] for r in returning.time_to_next_purchase(_purchases(spark, rows)).collect()}
    assert found == {(1, 10): (3, 1, pytest.approx(2 / 3)), (1, 20): (2, 1, pytest.approx(1 / 3))}


def test_curve_of_later_visits(spark):
    rows = [("a", d) for d in (0, 1, 2, 3, 4, 5, 7)]
    found = {(r["visit"], r["days"]): tuple(r)[2:] for r in returning.time_to_next_purchase(_purchases(spark, rows)).collect()}
    assert found[4, 1] == (1, 1, 0.0)
    # The fifth visit and all later ones: gaps of 1 and 2 days, and a last one that just began.
    assert found[5, 1] == (2, 1, 0.5) and found[5, 2] == (1, 1, 0.0)
    assert returning.time_to_next_purchase(_purchases(spark, rows).limit(0)).count() == 0


def _habits(spark):
    """Half of the buyers come every 20 days or so, the others once a year."""
    rng = random.Random(2)
    rows = []
    for n in range(200):
        step = 20 if n % 2 else 350
        day = rng.randrange(step)
        while day < 720:
            rows.append((f"c{n}", day))
            day += rng.randrange(step // 2, step * 3 // 2)
    return _purchases(spark, rows)


def test_scores_tell_regular_buyers_and_ignore_later_rows(spark):
    accepted, cutoff = _habits(spark), dt.date(2024, 9, 20)
    scores = returning.repurchase_scores(accepted, cutoff).collect()
    quality = returning.score_quality(returning.repurchase_scores(accepted, cutoff)).first()
    assert quality["ranking_quality"] > 0.9
    assert quality["mean_score"] == pytest.approx(quality["share_bought"], abs=0.15)
    earlier = returning.repurchase_scores(accepted.where("purchase_date <= '2024-09-20'"), cutoff).collect()
    assert {r["customer_id"]: r["score"] for r in earlier} == pytest.approx({r["customer_id"]: r["score"] for r in scores})
    assert not any(r["bought"] for r in earlier)


def test_scores_without_history(spark):
    rows = _purchases(spark, [("a", 0), ("b", 100)])
    assert [tuple(r) for r in returning.repurchase_scores(rows).collect()] == [("a", 0.5, False)]
    assert returning.repurchase_scores(rows.limit(0)).count() == 0
    assert returning.score_quality(returning.repurchase_scores(rows)).first()["ranking_quality"] is None


def test_buyers_of_any_range_equal_a_distinct_count(spark, scratch):
    accepted = accepted_with_articles(*fx.inputs(spark))
    summary = buyer_periods.summarise_buyers(accepted, f"{scratch}/summary")
    rows = accepted.collect()
    rng = random.Random(4)
    for _ in range(12):
        start = dt.date(2019, 1, 1) + dt.timedelta(days=rng.randrange(600))
        end = start + dt.timedelta(days=rng.randrange(400))
        inside = [r for r in rows if start <= r["purchase_date"] <= end]
        wanted: dict = {}
        for r in inside:
            channel = {1: "Store", 2: "Online"}[r["sales_channel_id"]]
            for key in (("all", None), ("channel_name", channel), ("product_group_name", r["product_group_name"])):
                wanted.setdefault(key, set()).add(r["customer_id"])
        found = {(r["slice"], r["value"]): r["buyers"] for r in buyer_periods.buyers_between(summary, start, end).collect()}
        assert found == {key: len(ids) for key, ids in wanted.items()}


def test_buyer_summary_of_no_purchases(spark, scratch):
    summary = buyer_periods.summarise_buyers(accepted_with_articles(*fx.inputs(spark)).limit(0), f"{scratch}/none")
    assert buyer_periods.buyers_any_period(summary).count() == 0


def test_accepted_rows_keep_the_buyer(spark):
    assert accepted_purchases(*fx.inputs(spark)).count() == 9
