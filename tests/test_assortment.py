"""Sliced measures, article life and basket rules worked out by hand, and loads from CSV files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import fixture_tables as fx
from vitrine.operators.cleanse import accepted_purchases, accepted_with_articles
from vitrine.operators.dimensions import KeyConflictError
from vitrine.plans import assortment, increments, slices


def test_measures_of_a_leap_year_spring(spark):
    rows = slices.measures_by_attribute(*fx.inputs(spark), dt.date(2020, 2, 28), dt.date(2020, 3, 31)).collect()
    found = {(r["attribute"], r["value"]): tuple(r)[2:] for r in rows}
    # 28 and 29 February both move back to 28 February 2019, whose sale of 10 counts once.
    assert found["year", "2020"] == (77.0, 5, 15.4, 4, 40.0, 2, 2, 0.5)
    assert found["month", "2"] == (42.0, 2, 21.0, 2, 10.0, 1, 1, 0.5)
    assert found["colour_group_name", "Black"] == (47.0, 4, 11.75, 3, 20.0, 2, 1, pytest.approx(1 / 3))
    assert found["channel_name", "Online"] == (60.0, 3, 20.0, 2, 20.0, 0, 2, 1.0)
    assert found["age", None] == (30.0, 1, 30.0, 1, 10.0, 0, 1, 1.0)
    assert ("product_type_no", "4") not in found


def test_measures_of_no_purchases(spark):
    p, a, c = fx.inputs(spark)
    assert slices.measures_by_attribute(p.where("price > 1000"), a, c).count() == 0


def test_article_life(spark):
    p, a, c = fx.inputs(spark)
    rows = {r["article_id"]: tuple(r)[1:] for r in assortment.article_lifecycle(accepted_purchases(p, a, c), a).collect()}
    assert rows[101] == (dt.date(2019, 2, 28), dt.date(2020, 3, 1), 5, 62.0, 2, 15.0, 3)
    assert rows[104] == (None, None, 0, 0.0, 0, None, 0)
    assert sorted(rows) == [101, 102, 103, 104]


def test_rules_between_product_types(spark):
    _, a, c = fx.inputs(spark)
    day = "2020-05-01"
    # Baskets: {1, 2, 3}, {1, 2}, {1} and {3}.
    bought = [("c1", 101), ("c1", 101), ("c1", 102), ("c1", 103), ("c2", 101), ("c2", 102), ("c3", 101), ("c4", 103)]
    p = fx.purchases(spark, [(day, who, what, 1.0, 1) for who, what in bought])
    joined = accepted_with_articles(p, a, c)
    rules = {(r["antecedent"], r["consequent"]): tuple(r)[2:] for r in assortment.product_type_rules(joined).collect()}
    assert len(rules) == 9
    assert rules["1", 2] == (2, 0.5, pytest.approx(2 / 3), pytest.approx(4 / 3))
    assert rules["1,2", 3] == (1, 0.25, 0.5, 1.0)
    often = assortment.product_type_rules(joined, one_in=2).collect()
    assert {(r["antecedent"], r["consequent"]) for r in often} == {("1", 2), ("2", 1)}
    assert assortment.product_type_rules(joined.where("false")).count() == 0


def test_a_star_grows_without_renumbering(spark, scratch):
    p, a, c = fx.inputs(spark)
    root, cutoff = f"{scratch}/star", dt.datetime(2020, 3, 1)
    facts = increments.load_in_two(p, a, c, root, cutoff)
    assert facts.count() == 9
    keys = {r["article_id"]: r["article_key"] for r in increments.read_table(spark, root, "d_article").collect()}
    assert keys == {101: 1, 102: 2, 103: 3, 104: 4}
    days = increments.read_table(spark, root, "d_date")
    assert days.count() == days.distinct().count() == (dt.date(2020, 8, 31) - dt.date(2019, 2, 28)).days + 1
    assert increments.load_in_two(p, a, c, root, cutoff).count() == 9
    # An article that would sort first gets the next key; one that changed is refused.
    new = fx.articles(spark, [(7, "late", 10, 1, "Tops", 1, "Black", "Jersey")])
    sale = fx.purchases(spark, [("2018-01-01", "c1", 7, 3.0, 1)])
    assert increments.add_batch(sale, new, c, root, "late")
    added = increments.read_table(spark, root, "f_transactions").where("date_key = 20180101")
    assert [r["article_key"] for r in added.collect()] == [5]
    with pytest.raises(KeyConflictError):
        increments.add_batch(sale, new.withColumn("colour_group_name", F.lit("Red")), c, root, "changed")
