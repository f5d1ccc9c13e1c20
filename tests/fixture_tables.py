"""A small hand-written star input with the awkward cases the real tables rarely show.

All rows are made up for the tests.  The 2020-03-01 purchase is a real
repeat; the last three purchases name an unknown customer, an unknown
article and an unknown channel.  Article 103 appears twice, differing only
in a column the warehouse does not keep; article 104 never sells.  Ages are
floats, one is missing, and customer c5 never buys.
"""

from __future__ import annotations

import datetime as dt

from vitrine.schemas import ARTICLES_SCHEMA, CUSTOMERS_SCHEMA, PURCHASES_SCHEMA

PURCHASE_ROWS = [
    ("2019-02-28", "c1", 101, 10.00, 1),
    ("2019-03-15", "c1", 102, 20.00, 2),
    ("2019-03-15", "c2", 101, 10.00, 1),
    ("2020-02-28", "c2", 102, 30.00, 2),
    ("2020-02-29", "c3", 101, 12.00, 1),
    ("2020-03-01", "c1", 101, 15.00, 2),
    ("2020-03-01", "c1", 101, 15.00, 2),
    ("2020-03-20", "c4", 103, 5.00, 1),
    ("2020-08-31", "c3", 102, 40.00, 2),
    ("2020-08-31", "c9", 101, 7.00, 1),
    ("2020-08-31", "c1", 999, 8.00, 1),
    ("2020-08-31", "c1", 101, 9.00, 3),
]

# article_id, prod_name (free text), product_code, product_type_no, group, appearance, colour, garment
ARTICLE_ROWS = [
    (101, "soft, light", 10, 1, "Tops", 1, "Black", "Jersey"),
    (102, "plain", 10, 2, "Bottoms", 1, "Blue", "Denim"),
    (103, "first", 11, 3, "Accessories", 2, "Black", "Bags"),
    (103, "second", 11, 3, "Accessories", 2, "Black", "Bags"),
    (104, "unsold", 12, 1, "Tops", 3, "Red", "Jersey"),
]

# customer_id, status, age, postal_code
CUSTOMER_ROWS = [
    ("c1", "ACTIVE", 25.0, "00123"),
    ("c2", "ACTIVE", None, "00456"),
    ("c3", "ACTIVE", 41.0, "00123"),
    ("c4", "LEFT CLUB", 67.0, "00789"),
    ("c5", "ACTIVE", 30.0, "00999"),
]


def _ts(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day)


def purchases(spark, rows=None):
    rows = PURCHASE_ROWS if rows is None else rows
    data = [
        (
            _ts(d) if d else None,
            c,
            a,
            p,
            ch,
            (_ts(d) + dt.timedelta(days=1)) if d else dt.datetime(2020, 9, 1),
        )
        for d, c, a, p, ch in rows
    ]
    return spark.createDataFrame(data, PURCHASES_SCHEMA)


def articles(spark, rows=None):
    rows = ARTICLE_ROWS if rows is None else rows
    data = [
        (aid, code, name, ptype, None, group, app, None, None, colour, None, None, None, None, garment, None)
        for aid, name, code, ptype, group, app, colour, garment in rows
    ]
    return spark.createDataFrame(data, ARTICLES_SCHEMA)


def customers(spark, rows=None):
    rows = CUSTOMER_ROWS if rows is None else rows
    data = [(cid, None, None, status, None, age, postal) for cid, status, age, postal in rows]
    return spark.createDataFrame(data, CUSTOMERS_SCHEMA)


def inputs(spark):
    return purchases(spark), articles(spark), customers(spark)
