"""Price episodes, weighted samples, id repairs and trend breaks against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest

import fixture_tables as fx
from vitrine.operators.cleanse import accepted_purchases
from vitrine.plans import prices, repairs, trend_breaks, weighted_sample


def test_episodes_by_hand(spark):
    rows = [
        ("2020-01-01", "c1", 101, 10.0, 1),
        ("2020-01-01", "c1", 101, 8.0, 1),
        ("2020-01-03", "c2", 101, 8.0, 1),
        ("2020-01-03", "c2", 101, 8.0, 1),
        ("2020-01-03", "c2", 101, 10.0, 1),
        ("2020-02-01", "c2", 101, 10.0, 2),
        ("2020-02-02", "c2", 101, 8.0, 2),
    ]
    accepted = accepted_purchases(fx.purchases(spark, rows), fx.articles(spark), fx.customers(spark))
    found = sorted(tuple(r)[1:] for r in prices.price_episodes(accepted).collect())
    day = dt.date
    # On 1 January both prices sold once, so the lower one counts.
    assert found == [
        (day(2020, 1, 1), day(2020, 1, 3), 8.0, None, 5, 2, 44.0),
        (day(2020, 2, 1), day(2020, 2, 1), 10.0, 8.0, 1, 0, 10.0),
        (day(2020, 2, 2), day(2020, 2, 2), 8.0, 10.0, 1, 0, 8.0),
    ]


def test_samples_estimate_without_bias(spark):
    rng = random.Random(9)
    rows = [
        (f"2020-0{1 + n % 2}-1{n % 7}", f"c{n % 4}", 101 + n % 3, round(rng.paretovariate(1.3), 2), 1 + n % 2) for n in range(600)
    ]
    rows += [("2020-03-01", "c1", 101, 5.0, 1)] * 30 + [("2020-03-01", "c1", 101, -5.0, 1), ("2020-03-02", "c1", 101, 0.0, 1)]
    purchases = fx.purchases(spark, rows).cache()
    paid = sum(r[3] for r in rows if r[0] < "2020-03" and r[4] == 1)
    estimates, errors = [], []
    for seed in range(30):
        sample = weighted_sample.fixed_size_sales_sample(purchases, 100, seed).collect()
        sizes = {m: sum(r["month"] == m for r in sample) for m in ("2020-01", "2020-02", "2020-03")}
        assert sizes == {"2020-01": 100, "2020-02": 100, "2020-03": 30}
        assert all(r["sales_weight"] == r["price"] and r["variance"] == 0 for r in sample if r["month"] == "2020-03")
        chosen = [r for r in sample if r["month"] < "2020-03" and r["sales_channel_id"] == 1]
        estimates.append(sum(r["sales_weight"] for r in chosen))
        errors.append(sum(r["variance"] for r in chosen))
    assert np.mean(estimates) == pytest.approx(paid, rel=0.02)
    assert np.mean(errors) == pytest.approx(np.mean((np.array(estimates) - paid) ** 2), rel=0.6)
    again = weighted_sample.fixed_size_sales_sample(purchases.repartition(5), 100, 29).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, sample))


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_repairs_equal_comparing_all_ids(spark):
    rng = random.Random(6)
    known = ["", "a", "aa", "É1", "ab", "ba", " x", *("".join(rng.choices("abÉ日", k=rng.randrange(1, 6))) for _ in range(60))]
    asked = ["A", "AB", "é1", "x", "x ", None, *("".join(rng.choices("aAbÉ日", k=rng.randrange(1, 7))) for _ in range(90))]
    purchases = fx.purchases(spark, [("2020-01-01", c, 101, 1.0, 1) for c in [*asked, *asked[:20]]])
    customers = fx.customers(spark, [(c, None, 30.0, None) for c in [*known, *known[:9], None]])
    lower = {c: "".join(chr(ord(x) + 32) if "A" <= x <= "Z" else x for x in c) for c in [*known, *asked] if c is not None}
    wanted = {
        (a, k, _edits(lower[a], lower[k]), [*asked, *asked[:20]].count(a))
        for a in asked if a is not None and a not in known
        for k in known if _edits(lower[a], lower[k]) <= 1
    }
    found = repairs.suggest_customer_repairs(purchases, customers).collect()
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)


def _cheapest(values: np.ndarray) -> list[int]:
    """The best cut of a series, by trying all."""
    n, price = len(values), 4 * np.log(len(values)) * np.mean(np.diff(values) ** 2) / 2
    tried = []
    for runs in range(1, n // 4 + 1):
        for cuts in combinations(range(4, n - 3), runs - 1):
            ends = [0, *cuts, n]
            if all(b - a >= 4 for a, b in zip(ends, ends[1:])):
                spread = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(ends, ends[1:]))
                tried.append((round(spread + price * runs, 6), runs, ends[:-1]))
    return min(tried)[2]


def test_cuts_equal_trying_all():
    rng = np.random.default_rng(8)
    for n in (8, 11, 17, 20):
        for step in (0, 2, 6):
            values = rng.normal(size=n) + step * (np.arange(n) >= n // 2) - step * (np.arange(n) >= n - 4)
            assert trend_breaks.cut_into_levels(values) == _cheapest(values)
    assert trend_breaks.cut_into_levels(np.full(30, 7.0)) == [0]
    assert trend_breaks.cut_into_levels(np.array([1.0])) == [0]


def test_a_planted_break_is_found(spark):
    start = dt.date(2021, 1, 4)  # a Monday
    rows = []
    for week in range(104):
        for group, level in (("Tops", 100 + 50 * (week >= 80)), (None, 100)):
            noise = week * 7919 % 13 / 10
            rows.append((group, start + dt.timedelta(weeks=week, days=week % 7), float(level + noise)))
    rows += [("Tops", start - dt.timedelta(days=1), 999.0), ("New", start + dt.timedelta(weeks=104), 5.0)]
    sales = spark.createDataFrame(rows, "product_group_name string, purchase_date date, price double")
    found = {(r[0], r[1]): r[2:] for r in map(tuple, trend_breaks.sales_trend_breaks(sales).collect())}
    first, last = start + dt.timedelta(weeks=52), start + dt.timedelta(weeks=103)
    changed = start + dt.timedelta(weeks=80)
    assert set(found) == {("Tops", first), ("Tops", changed), (None, first), ("New", first)}
    assert found["Tops", changed] == (last, pytest.approx(50, abs=1))
    assert found["New", first] == (last, 0.0)
    assert trend_breaks.sales_trend_breaks(sales.where("purchase_date < '2021-06-01'")).count() == 0
    assert trend_breaks.sales_trend_breaks(sales.limit(0)).count() == 0
