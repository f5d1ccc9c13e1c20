"""Table layouts of the raw inputs and of the star schema.

Column lists and types live here as data so that readers, cleansing,
dimension builds and exports agree on one definition.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw purchase log, one row per purchased unit.
PURCHASE_COLUMNS = ("t_dat", "customer_id", "article_id", "price", "sales_channel_id", "ingest_ts")

PURCHASES_SCHEMA = T.StructType(
    [
        T.StructField("t_dat", T.TimestampNTZType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("article_id", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("sales_channel_id", T.ByteType()),
        T.StructField("ingest_ts", T.TimestampNTZType()),
    ]
)

ARTICLES_SCHEMA = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("product_code", T.IntegerType()),
        T.StructField("prod_name", T.StringType()),
        T.StructField("product_type_no", T.IntegerType()),
        T.StructField("product_type_name", T.StringType()),
        T.StructField("product_group_name", T.StringType()),
        T.StructField("graphical_appearance_no", T.IntegerType()),
        T.StructField("graphical_appearance_name", T.StringType()),
        T.StructField("colour_group_code", T.IntegerType()),
        T.StructField("colour_group_name", T.StringType()),
        T.StructField("department_no", T.IntegerType()),
        T.StructField("department_name", T.StringType()),
        T.StructField("index_name", T.StringType()),
        T.StructField("garment_group_no", T.IntegerType()),
        T.StructField("garment_group_name", T.StringType()),
        T.StructField("detail_desc", T.StringType()),
    ]
)

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("fn", T.DoubleType()),
        T.StructField("active", T.DoubleType()),
        T.StructField("club_member_status", T.StringType()),
        T.StructField("fashion_news_frequency", T.StringType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("postal_code", T.StringType()),
    ]
)

RAW_SCHEMAS = {
    "purchases": PURCHASES_SCHEMA,
    "articles": ARTICLES_SCHEMA,
    "customers": CUSTOMERS_SCHEMA,
}

# Columns the warehouse keeps from the catalogue and the register.
ARTICLE_COLUMNS = (
    "article_id",
    "product_code",
    "product_type_no",
    "product_group_name",
    "graphical_appearance_no",
    "colour_group_name",
    "garment_group_name",
)
ARTICLE_ATTRIBUTES = ARTICLE_COLUMNS[1:]
CUSTOMER_COLUMNS = ("customer_id", "age", "postal_code")

# Sales channels: (channel_key, sales_channel_id, channel_name).
CHANNELS = ((1, 1, "Store"), (2, 2, "Online"))
STORE, ONLINE = 1, 2

# Star schema, canonical names.
D_DATE_SCHEMA = T.StructType(
    [
        T.StructField("date_key", T.IntegerType(), False),
        T.StructField("full_date", T.DateType(), False),
        T.StructField("year", T.IntegerType(), False),
        T.StructField("month", T.IntegerType(), False),
        T.StructField("month_name", T.StringType()),
        T.StructField("week", T.IntegerType(), False),
        T.StructField("day", T.IntegerType(), False),
    ]
)
D_CHANNEL_SCHEMA = T.StructType(
    [
        T.StructField("channel_key", T.IntegerType(), False),
        T.StructField("sales_channel_id", T.IntegerType(), False),
        T.StructField("channel_name", T.StringType(), False),
    ]
)
FACT_COLUMNS = ("date_key", "article_key", "customer_key", "channel_key", "price", "quantity")

STAR_TABLES = ("d_date", "d_channel", "d_article", "d_customer", "f_transactions")

# Required (NOT NULL) columns per star table.
STAR_REQUIRED = {
    "d_date": ("date_key", "full_date", "year", "month", "week", "day"),
    "d_channel": ("channel_key", "sales_channel_id", "channel_name"),
    "d_article": ("article_key", "article_id"),
    "d_customer": ("customer_key", "customer_id"),
    "f_transactions": FACT_COLUMNS,
}

# Alternative column names of the relational-database profile: the
# underscore is dropped from these seven names, all others stay.
EXPORT_RENAMES = {
    "date_key": "datekey",
    "full_date": "fulldate",
    "month_name": "monthname",
    "article_key": "articlekey",
    "customer_key": "customerkey",
    "channel_key": "channelkey",
    "channel_name": "channelname",
}
