"""Acceptance and quarantine reasons agree with a plain-Python model on random dirty rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

import fixture_tables as fx
from vitrine.operators import cleanse

# Made-up ids: near-misses of the register's ids (case, spaces) count as unknown.
CUSTOMER_IDS = ["c1", "C1", "c1 ", "c2", "c9", None]
ARTICLE_IDS = [101, 102, 999, None]
PRICES = [1.0, 2.5, float("nan"), None]
CHANNELS = [1, 2, 3, None]
DAYS = ["2020-01-01", "2020-02-29", None]

ROW = st.tuples(
    st.sampled_from(DAYS), st.sampled_from(CUSTOMER_IDS), st.sampled_from(ARTICLE_IDS),
    st.sampled_from(PRICES), st.sampled_from(CHANNELS),
)

KNOWN_CUSTOMERS = {"c1", "c2", "c3", "c4", "c5"}
KNOWN_ARTICLES = {101, 102, 103, 104}


def model_reason(row):
    day, customer, article, price, channel = row
    if day is None:
        return "missing_date"
    if price is None or math.isnan(price):
        return "missing_price"
    if customer not in KNOWN_CUSTOMERS:
        return "unknown_customer"
    if article not in KNOWN_ARTICLES:
        return "unknown_article"
    if channel not in (1, 2):
        return "unknown_channel"
    return None


@settings(max_examples=25, deadline=None)
@given(st.lists(ROW, min_size=0, max_size=30))
def test_reasons_match_model(spark, rows):
    p = fx.purchases(spark, rows)
    a, c = fx.articles(spark), fx.customers(spark)
    got = Counter(r.reason for r in cleanse.quarantine(p, a, c).collect())
    expected = Counter(r for r in map(model_reason, rows) if r is not None)
    assert got == expected
    accepted = cleanse.accepted_purchases(p, a, c).collect()
    assert len(accepted) == sum(1 for r in rows if model_reason(r) is None)
    assert all(isinstance(r.purchase_date, dt.date) and r.month == r.purchase_date.strftime("%Y-%m") for r in accepted)
