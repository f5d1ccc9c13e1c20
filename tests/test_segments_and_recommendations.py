"""Segments against their definition, and recommendations on habits made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random

import fixture_tables as fx
from vitrine.operators.cleanse import accepted_with_articles
from vitrine.plans import segments

START = dt.date(2023, 1, 1)


def _accepted(spark, rows):
    """Accepted purchases from (customer, article, group, days after the start, price)."""
    data = [(c, a, g, START + dt.timedelta(days=d), p) for c, a, g, d, p in rows]
    return spark.createDataFrame(
        data, "customer_id string, article_id long, product_group_name string, purchase_date date, price double"
    )


def _rank(value, values):
    return (sum(v < value for v in values) + sum(v == value for v in values) / 2) / len(values)


def test_buyers_are_in_the_nearest_segment(spark):
    rng = random.Random(3)
    rows = []
    for n in range(300):
        for _ in range(rng.choice([1, 1, 2, 5, 20])):
            rows.append((f"c{n}", 1, "Tops", rng.randrange(400), rng.randrange(100, 90_000) / 100))
    found = segments.customer_segments(_accepted(spark, rows)).collect()
    latest = max(r[3] for r in rows)
    by_customer: dict = {}
    for c, _, _, day, price in rows:
        by_customer.setdefault(c, []).append((day, price))
    assert len(found) == len(by_customer)
    for r in found:
        own = by_customer[r["customer_id"]]
        assert r["recency_days"] == latest - max(d for d, _ in own) and r["visits"] == len({d for d, _ in own})
        assert math.isclose(r["spend"], sum(p for _, p in own))

    measures = [[r["recency_days"], r["visits"], round(r["spend"] * 100)] for r in found]
    columns = list(zip(*measures))
    points = [[_rank(v, column) for v, column in zip(m, columns)] for m in measures]
    members = {k: [p for p, r in zip(points, found) if r["segment"] == k] for k in range(1, 6)}
    centres = {k: [sum(x) / len(own) for x in zip(*own)] for k, own in members.items()}
    nearer = sum(min(centres, key=lambda k: math.dist(p, centres[k])) != r["segment"] for p, r in zip(points, found))
    assert nearer <= 0.01 * len(found)
    spends = [centres[k][2] for k in range(1, 6)]
    assert spends == sorted(spends, reverse=True)


def test_segments_of_few_or_equal_buyers(spark):
    same = _accepted(spark, [(f"c{n}", 1, "Tops", 5, 10.0) for n in range(8)])
    assert {tuple(r)[1:] for r in segments.customer_segments(same).collect()} == {(0, 1, 10.0, 1)}
    two = _accepted(spark, [("a", 1, "Tops", 0, 10.0), ("b", 1, "Tops", 9, 20.0), ("b", 1, "Tops", 9, 20.0)])
    assert {tuple(r) for r in segments.customer_segments(two).collect()} == {("b", 0, 1, 40.0, 1), ("a", 9, 1, 10.0, 2)}
    none = segments.customer_segments(same.limit(0))
    assert none.columns == ["customer_id", "recency_days", "visits", "spend", "segment"] and none.count() == 0


def _habits(spark):
    """Customers who buy an article of their own every week, and one of 14 popular ones every four weeks."""
    rows = []
    for n in range(300):
        for week in range(20):
            rows.append((f"c{n}", 100 + n % 30, "Tops" if n % 2 else "Bottoms", 7 * week, 10.0))
        rows += [(f"c{n}", 1 + (n + k) % 14, "Tops", 28 * k + n % 28, 5.0) for k in range(5)]
    people = [(f"c{n}", "ACTIVE", 20.0 + n % 40, "x") for n in range(300)] + [("new", None, None, None)] * 2
    return _accepted(spark, rows), fx.customers(spark, people)
