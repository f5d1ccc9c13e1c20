"""Calendar and sampling helpers agree with Python's own calendar arithmetic."""

from __future__ import annotations

import calendar
import datetime as dt
import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from vitrine.functions import dates
from vitrine.functions.sampling import hash_draw, purchase_sample_key
from vitrine.operators.subset import trailing_window

DAYS = st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2060, 12, 31))


@settings(max_examples=60, deadline=None)
@given(st.lists(DAYS, min_size=1, max_size=40))
def test_calendar_columns(spark, days):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select(
        "d",
        dates.date_key("d").alias("key"),
        dates.month_key("d").alias("month"),
        dates.month_name("d").alias("name"),
        dates.iso_week("d").alias("week"),
        dates.iso_year("d").alias("iso_year"),
        dates.week_start("d").alias("monday"),
        dates.season("d").alias("season"),
    ).collect()
    for r in rows:
        d = r.d
        assert r.key == int(d.strftime("%Y%m%d"))
        assert r.month == d.strftime("%Y-%m")
        assert r.name == d.strftime("%B")
        assert (r.iso_year, r.week) == tuple(d.isocalendar())[:2]
        assert r.monday == d - dt.timedelta(days=d.weekday())
        expected = {12: "winter", 1: "winter", 2: "winter", 3: "spring", 4: "spring", 5: "spring",
                    6: "summer", 7: "summer", 8: "summer"}.get(d.month, "autumn")
        assert r.season == expected


@settings(max_examples=200, deadline=None)
@given(DAYS, st.integers(min_value=0, max_value=30))
def test_trailing_window_clamps(end, months):
    start, stop = trailing_window(end, months)
    assert stop == end
    year, month0 = divmod(end.year * 12 + end.month - 1 - months, 12)
    assert (start.year, start.month) == (year, month0 + 1)
    assert start.day == min(end.day, calendar.monthrange(year, month0 + 1)[1])


def test_shift_months_matches_trailing_window(spark):
    days = [dt.date(2024, 8, 31), dt.date(2024, 3, 31), dt.date(2023, 12, 31), dt.date(2024, 2, 29)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(dates.shift_months("d", -6)).collect()]
    assert got == [trailing_window(d, 6)[0] for d in days]


def test_sample_key_text(spark):
    # A made-up purchase row; the key text and its draw are fixed by the format.
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2, 3, 4, 5), "abc", 7, 1.5, 2, dt.datetime(2024, 1, 3))],
        "t_dat timestamp_ntz, customer_id string, article_id bigint, price double, sales_channel_id tinyint, ingest_ts timestamp_ntz",
    )
    key = df.select(purchase_sample_key(42, "article_id").alias("k")).first().k
    assert key == "42|2024-01-02 03:04:05|abc|7|1.50|2|2024-01-03 00:00:00|7"
    nulls = spark.createDataFrame([(None, None, 1, float("nan"), None, None)], df.schema)
    assert nulls.select(purchase_sample_key(1, "article_id")).first()[0] == "1|\\N|\\N|1|\\N|\\N|\\N|1"
    draw = df.select(hash_draw(purchase_sample_key(42, "article_id"))).first()[0]
    assert draw == int(hashlib.md5(key.encode()).hexdigest()[:8], 16)


def test_sample_key_ignores_session_time_zone(spark):
    # Made-up row whose time falls in a daylight-saving gap in New York.
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 10, 2, 30, 0, 123456), "abc", 7, 1.5, 2, dt.datetime(2024, 3, 10, 2, 45))],
        "t_dat timestamp_ntz, customer_id string, article_id bigint, price double, sales_channel_id tinyint, ingest_ts timestamp_ntz",
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        key = df.select(purchase_sample_key(42, "article_id")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert key == "42|2024-03-10 02:30:00|abc|7|1.50|2|2024-03-10 02:45:00|7"


def test_rounding_half_away_from_zero(spark):
    from decimal import Decimal

    from vitrine.functions.numeric import to_cents, whole_number

    df = spark.createDataFrame([(0.125, 25.5), (0.004, -2.5), (19.995, 24.4), (None, None)], "p double, age double")
    rows = df.select(to_cents("p").alias("c"), whole_number("age").alias("a")).collect()
    assert [r.c for r in rows] == [Decimal("0.13"), Decimal("0.00"), Decimal("20.00"), None]
    assert [r.a for r in rows] == [26, -3, 24, None]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.text(alphabet="abcXYZ019 ", min_size=0, max_size=6), max_size=40, unique=True),
    st.integers(min_value=1, max_value=12),
)
def test_surrogate_keys_number_ids_in_binary_order(spark, ids, partitions):
    from vitrine.operators.dimensions import number_rows

    df = spark.createDataFrame([(i,) for i in ids], "id string")
    rows = number_rows(df, "id", "key", partitions=partitions).collect()
    expected = sorted(ids, key=lambda s: s.encode("utf-8"))
    assert [r.id for r in sorted(rows, key=lambda r: r.key)] == expected
    assert sorted(r.key for r in rows) == list(range(1, len(ids) + 1))
