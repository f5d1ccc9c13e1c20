"""A star that grows batch by batch: old keys and facts stay, each load adds only what is new.

Every batch is one folder ``batch=<name>`` under the star's root, with the rows that it
adds to each table.  The folder appears in one step once all of it is written, so a load
that stopped half way left nothing, and a batch that is already there isn't loaded again.
Loads of one star must run one after another, since each numbers its new ids after the
last key given.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators.dimensions import (
    article_dimension,
    article_rows,
    customer_dimension,
    customer_rows,
    date_dimension,
    raise_on_dimension_conflicts,
)
from vitrine.operators.subset import date_bounds, semi_join_articles, semi_join_customers
from vitrine.plans.star import fact_rows
from vitrine.schemas import ARTICLE_COLUMNS, ARTICLES_SCHEMA, D_DATE_SCHEMA
from vitrine.workspace import exists, reveal

#: Columns of the tables that grow; the two channels never change.
SCHEMAS = {
    "d_date": D_DATE_SCHEMA,
    "d_article": T.StructType(
        [T.StructField("article_key", T.IntegerType()), *(ARTICLES_SCHEMA[name] for name in ARTICLE_COLUMNS)]
    ),
    "d_customer": T.StructType()
    .add("customer_key", "integer")
    .add("customer_id", "string")
    .add("age", "integer")
    .add("postal_code", "string"),
    "f_transactions": T.StructType()
    .add("date_key", "integer")
    .add("article_key", "integer")
    .add("customer_key", "integer")
    .add("channel_key", "integer")
    .add("price", "double")
    .add("quantity", "integer"),
}


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All rows that the batches loaded so far hold of a table."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{root}/batch=*/{table}")


def _new_rows(known: DataFrame, landed: DataFrame, dimension, what: str) -> DataFrame:
    """Dimension rows of the ids not known yet, numbered after the last known key."""
    last = known.agg(F.max(f"{what}_key")).first()[0] or 0
    fresh = dimension(landed.join(known.select(f"{what}_id"), f"{what}_id", "left_anti"))
    return fresh.withColumn(f"{what}_key", (F.col(f"{what}_key") + last).cast("int"))


def add_batch(purchases: DataFrame, articles: DataFrame, customers: DataFrame, root: str, batch: str) -> bool:
    """Add landed rows to the star under ``root``; False if this batch was added before.

    Articles and customers may repeat known ids; an id whose rows disagree with each
    other or with the star fails the load.  Purchases may name ids of this or any earlier
    batch and dates of any age.  Those that cannot become facts are left out.
    """
    spark, folder = purchases.sparkSession, f"{root}/batch={batch}"
    if exists(spark, folder):
        return False
    known = {
        t: read_table(spark, root, t) if exists(spark, root) else spark.createDataFrame([], SCHEMAS[t])
        for t in ("d_date", "d_article", "d_customer")
    }
    raise_on_dimension_conflicts(
        article_rows(known["d_article"]).unionByName(article_rows(articles)),
        customer_rows(known["d_customer"]).unionByName(customer_rows(customers)),
    )
    hidden = f"{root}-building/{uuid.uuid4().hex}"

    def write(rows: DataFrame, table: str) -> DataFrame:
        schema = SCHEMAS[table]
        rows.select(*(F.col(f.name).cast(f.dataType) for f in schema)).write.parquet(f"{hidden}/{table}")
        return spark.read.schema(schema).parquet(f"{hidden}/{table}")

    new_articles = write(_new_rows(known["d_article"], articles, article_dimension, "article"), "d_article")
    new_customers = write(_new_rows(known["d_customer"], customers, customer_dimension, "customer"), "d_customer")
    spans = [*date_bounds(purchases).first(), *known["d_date"].agg(F.min("full_date"), F.max("full_date")).first()]
    days = [d for d in spans if d is not None]
    calendar = date_dimension(spark, min(days), max(days)) if days else known["d_date"]
    write(calendar.join(known["d_date"].select("date_key"), "date_key", "left_anti"), "d_date")
    all_articles = known["d_article"].unionByName(new_articles)
    all_customers = known["d_customer"].unionByName(new_customers)
    write(fact_rows(purchases, all_articles, all_customers), "f_transactions")
    reveal(spark, hidden, folder)
    return True


def load_in_two(purchases: DataFrame, articles: DataFrame, customers: DataFrame, root: str, cutoff: dt.datetime) -> DataFrame:
    """Load what landed before ``cutoff`` and then the rest; returns the facts of both.

    The first load takes only the articles and customers that its purchases name.
    """
    early = F.col("ingest_ts") < F.lit(cutoff.isoformat(" ")).cast("timestamp_ntz")
    first = purchases.where(early)
    add_batch(first, semi_join_articles(articles, first), semi_join_customers(customers, first), root, "first")
    add_batch(purchases.where(~F.coalesce(early, F.lit(False))), articles, customers, root, "rest")
    return read_table(purchases.sparkSession, root, "f_transactions")


INCREMENTAL_FACTS_SQL = """
WITH early AS (SELECT * FROM purchases WHERE ingest_ts < TIMESTAMP '2024-07-01'),
a AS (SELECT article_id, row_number() OVER (ORDER BY article_id NOT IN (SELECT article_id FROM early), article_id) AS article_key
      FROM (SELECT DISTINCT article_id FROM articles)),
c AS (SELECT customer_id, row_number() OVER (
        ORDER BY customer_id NOT IN (SELECT customer_id FROM early WHERE customer_id IS NOT NULL), customer_id COLLATE "C"
      ) AS customer_key
      FROM (SELECT DISTINCT customer_id FROM customers))
SELECT CAST(strftime(CAST(t_dat AS DATE), '%Y%m%d') AS INTEGER) AS date_key, CAST(article_key AS INTEGER) AS article_key,
       CAST(customer_key AS INTEGER) AS customer_key, CAST(sales_channel_id AS INTEGER) AS channel_key, price, 1 AS quantity
FROM purchases JOIN a USING (article_id) JOIN c USING (customer_id)
WHERE t_dat IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND sales_channel_id IN (1, 2)
"""
