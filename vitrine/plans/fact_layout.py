"""Facts laid out so that a lookup of one article, or of one customer, opens few files.

Rows are ordered along a Z-order curve over two places: the article's among the articles
and the customer's among the customers, both weighed by purchases.  Each file holds one
stretch of the curve and with it a narrow range of both ids.  The ranges are stored beside
the files; a lookup reads them first and then only the files that can hold the id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.operators.cleanse import complete_rows
from vitrine.operators.dimensions import number_rows
from vitrine.versioning import record_version, version_folder
from vitrine.workspace import settle

FILES = 64
#: Bits of each place; 5 tell apart 32 parts of the purchases.
PLACE_BITS = 5


def _place(value: str, bounds: list) -> Column:
    """How many bounds lie below a value."""
    return sum(((F.col(value) > F.lit(b)).cast("int") for b in bounds), F.lit(0))


def _curve(x: Column, y: Column) -> Column:
    """The place on the Z-order curve: the bits of both numbers in turn."""
    spread = F.lit(0)
    for bit in range(PLACE_BITS):
        for shift, number in enumerate((x, y)):
            spread = spread + F.shiftleft(F.getbit(number, F.lit(bit)).cast("int"), 2 * bit + shift)
    return spread


def write_fact_layout(purchases: DataFrame, articles: DataFrame, customers: DataFrame, root: str, files: int = FILES) -> DataFrame:
    """Write the accepted purchases into ``files`` files under ``root`` and return the files' bounds.

    Each write is a complete new version that replaces the one before for readers.  Small
    or very uniform data can leave some files out, as none is written empty.
    """
    spark = purchases.sparkSession
    ids = customers.select("customer_id").where("customer_id is not null").distinct()
    rows = complete_rows(purchases).join(articles.select("article_id"), "article_id", "left_semi")
    rows = rows.join(number_rows(ids, "customer_id", "customer_number"), "customer_id")
    rows = settle(rows.select(*purchases.columns, "customer_number"), "numbered-facts")
    shares = [n / 2**PLACE_BITS for n in range(1, 2**PLACE_BITS)]
    by_article, by_customer = rows.agg(
        F.percentile_approx("article_id", shares), F.percentile_approx("customer_number", shares)
    ).first()
    place = _curve(_place("article_id", by_article or []), _place("customer_number", by_customer or []))
    laid = rows.withColumn("_place", place).repartitionByRange(files, "_place", "article_id", "customer_number")
    name = f"layout-{uuid.uuid4().hex[:12]}"
    laid = laid.sortWithinPartitions("article_id", "customer_id").drop("_place", "customer_number")
    laid.write.option("maxRecordsPerFile", 0).parquet(f"{root}/{name}/facts")

    written = spark.read.parquet(f"{root}/{name}/facts").select("*", F.col("_metadata.file_name").alias("file_name"))
    bounds = written.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.min("article_id").alias("min_article_id"),
        F.max("article_id").alias("max_article_id"),
        F.min("customer_id").alias("min_customer_id"),
        F.max("customer_id").alias("max_customer_id"),
    )
    # One row for each file.
    bounds = bounds.select(F.row_number().over(Window.orderBy("file_name")).alias("file"), "*")
    bounds.write.parquet(f"{root}/{name}/bounds")
    record_version(spark, root, name)
    return spark.read.parquet(f"{root}/{name}/bounds")


def find_facts(spark: SparkSession, root: str, article_id: int | None = None, customer_id: str | None = None) -> DataFrame:
    """The facts of an article, a customer or both, from the files whose bounds include them."""
    folder = version_folder(spark, root)
    wanted, inside = F.lit(True), F.lit(True)
    for name, value in (("article_id", article_id), ("customer_id", customer_id)):
        if value is not None:
            wanted &= F.col(name) == value
            inside &= F.lit(value).between(F.col(f"min_{name}"), F.col(f"max_{name}"))
    names = [r[0] for r in spark.read.parquet(f"{folder}/bounds").where(inside).select("file_name").collect()]
    schema = spark.read.parquet(f"{folder}/facts").schema
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{folder}/facts/{n}" for n in names]).where(wanted)
