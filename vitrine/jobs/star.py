"""Star, warehouse, export and load jobs over a data folder.

Jobs that write put their output in a new folder under the shared
checkpoint folder unless told otherwise, and return what they wrote, read
back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.jobs.common import inputs
from vitrine.operators import dimensions
from vitrine.operators.quality import refuse_orphans
from vitrine.operators.subset import subset_by_dates, subset_trailing, trailing_window
from vitrine.plans import exports, fact_layout, fact_store, increments, versions, warehouse
from vitrine.plans.staging import stage_subset
from vitrine.plans.star import build_star as build
from vitrine.plans.star import constraint_report
from vitrine.schemas import RAW_SCHEMAS
from vitrine.sources import files, jdbc
from vitrine.workspace import is_local, run_dir


def date_dimension(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Calendar for [start, end]; by default the span of purchase dates."""
    return dimensions.date_dimension(spark, start, end, inputs(spark, data_dir).purchases)


def article_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated articles with surrogate keys 1..N by article id."""
    return dimensions.article_dimension(inputs(spark, data_dir).articles)


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated customers with whole-number age and surrogate keys 1..N by id."""
    return dimensions.customer_dimension(inputs(spark, data_dir).customers)


def build_star(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build, stage and validate the star; returns the staged facts."""
    i = inputs(spark, data_dir)
    star = build(i.purchases, i.articles, i.customers)
    _, staged = warehouse.build_and_stage(star, out_dir or run_dir(spark, "star"))
    return staged.f_transactions


def warehouse_refresh(
    spark: SparkSession, data_dir: str, database: str = "ml", root: str | None = None, strict: bool = False
) -> DataFrame:
    """Create the warehouse tables if missing and replace them with a validated build.

    Purchases without a dimension row are quarantined; with ``strict`` they make the
    job refuse the build instead.
    """
    i = inputs(spark, data_dir)
    if strict:
        refuse_orphans(i.purchases, i.articles, i.customers)
    star = build(i.purchases, i.articles, i.customers)
    return warehouse.warehouse_refresh(star, root or run_dir(spark, "warehouse"), database)


def _database_url(spark: SparkSession, url: str | None) -> str:
    url = url or spark.conf.get("vitrine.jdbc.url", None)
    if url:
        return url
    if not is_local(spark):
        raise RuntimeError("set vitrine.jdbc.url to the target database")
    return jdbc.local_derby_url()


def _export(
    spark: SparkSession, data_dir: str, url: str | None, properties: dict | None, connections: int | None = None
):
    i = inputs(spark, data_dir)
    star = build(i.purchases, i.articles, i.customers)
    root = run_dir(spark, "export-star")
    _, staged = warehouse.build_and_stage(star, root)
    url = _database_url(spark, url)
    connections = connections or spark.sparkContext.defaultParallelism
    exports.export_star(staged, url, properties, connections)
    maps = exports.read_key_maps(spark, url, properties, connections)
    exports.check_key_maps(maps, staged)
    exports.database_counts(spark, url, properties).write.parquet(f"{root}/database_counts")
    return url, staged, maps


def export_star_to_database(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    properties: dict | None = None,
    connections: int | None = None,
) -> DataFrame:
    """Publish the star to a relational database and return the facts read back.

    ``connections`` write and read each table at once, by default as many as the
    cluster has cores.  Row counts per table are kept under ``database_counts``
    beside the exported star.
    """
    connections = connections or spark.sparkContext.defaultParallelism
    url, _, _ = _export(spark, data_dir, url, properties, connections)
    return exports.read_facts(spark, url, properties, connections)


def read_key_maps_jdbc(
    spark: SparkSession, data_dir: str, url: str | None = None, properties: dict | None = None
) -> DataFrame:
    """Export the star, then read the article and customer key maps back in parallel ranges."""
    _, _, maps = _export(spark, data_dir, url, properties)
    return maps


def load_staged_months(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage the trailing six-month subset by month, load it into a star and audit each month.

    The facts of the written star are counted, per month and in total; both counts are
    kept under ``audit`` beside the star.
    """
    root = out_dir or run_dir(spark, "staged-load")
    i = inputs(spark, data_dir)
    staged = stage_subset(subset_trailing(i.purchases, i.articles, i.customers), f"{root}/subset")
    star = build(staged.purchases.drop("month"), staged.articles, staged.customers)
    _, loaded = warehouse.build_and_stage(star, f"{root}/star")
    digits = F.col("date_key").cast("string")
    month = F.concat_ws("-", F.substring(digits, 1, 4), F.substring(digits, 5, 2))
    facts = loaded.f_transactions.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("rows_loaded"))
    read = staged.purchases.groupBy("month").agg(F.count(F.lit(1)).alias("rows_read"))
    audit = read.join(facts, "month", "left").select(
        "month", "rows_read", F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded")
    )
    audit.write.parquet(f"{root}/audit/months")
    audit = spark.read.parquet(f"{root}/audit/months")
    audit.agg(F.sum("rows_read").alias("rows_read"), F.sum("rows_loaded").alias("rows_loaded")).write.parquet(
        f"{root}/audit/total"
    )
    return audit


def incremental_star_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoff: dt.datetime = dt.datetime(2024, 7, 1)
) -> DataFrame:
    """Load the rows landed before ``cutoff`` into a star, add all later ones, and return its facts."""
    i = inputs(spark, data_dir)
    return increments.load_in_two(i.purchases, i.articles, i.customers, out_dir or run_dir(spark, "growing-star"), cutoff)


def warehouse_from_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Build the star of the last six months from ``purchases.csv``, ``articles.csv`` and ``customers.csv``.

    Each is a headed file or a folder of them.  The kept purchases, split by month, and
    their articles and customers are staged under ``subset``, the star's tables under
    ``star``, and the numbers of purchases read, kept and loaded under ``report``.
    Returns the facts.  A large purchase file is read in splits; pass ``multi_line=True`` if
    purchase values may hold line breaks.
    """
    root = out_dir or run_dir(spark, "csv-warehouse")
    purchases, articles, customers = (
        files.read_csv_typed(spark, f"{data_dir}/{name}.csv", RAW_SCHEMAS[name], multi_line or name != "purchases")
        for name in ("purchases", "articles", "customers")
    )
    rows_read, latest = purchases.agg(F.count(F.lit(1)), F.to_date(F.max("t_dat"))).first()
    cut = subset_by_dates(purchases, articles, customers, *trailing_window(latest))
    staged = stage_subset(cut, f"{root}/subset", rows_read=rows_read)
    star = build(staged.purchases.drop("month"), staged.articles, staged.customers)
    _, loaded = warehouse.build_and_stage(star, f"{root}/star")
    loaded.f_transactions.agg(
        F.lit(rows_read).alias("rows_read"),
        F.lit(staged.report["rows_kept"]).alias("rows_kept"),
        F.count(F.lit(1)).alias("rows_loaded"),
    ).write.parquet(f"{root}/report")
    return loaded.f_transactions


def resume_fact_load(
    spark: SparkSession, data_dir: str, store: str | None = None, max_months: int | None = None
) -> DataFrame:
    """Load facts month by month into a store, resuming after committed months."""
    store = store or run_dir(spark, "fact-store")
    i = inputs(spark, data_dir)
    fact_store.load_by_month(i.purchases, i.articles, i.customers, store, max_months)
    return fact_store.store_summary(spark, store)


def replace_month_facts(
    spark: SparkSession, data_dir: str, month: str | None = None, store: str | None = None
) -> DataFrame:
    """Rebuild one month (by default the latest) in a fact store and return the store per month.

    Without a store, one is first loaded from the same input, so the swap
    changes nothing: a rebuild is idempotent.
    """
    i = inputs(spark, data_dir)
    if store is None:
        store = run_dir(spark, "fact-store")
        months = fact_store.load_by_month(i.purchases, i.articles, i.customers, store)
    elif month is None:
        months = fact_store.months_of(i.purchases, i.articles, i.customers)
    if month is None:
        month = months[-1] if months else None
    if month is not None:
        fact_store.replace_month_facts(i.purchases, i.articles, i.customers, store, month)
    return fact_store.store_summary(spark, store)


def write_monthly_parquet(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all purchase rows split by month and summarise the dataset read back."""
    return exports.write_monthly_dataset(inputs(spark, data_dir).purchases, out_dir or run_dir(spark, "monthly"))


def write_csv_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the three tables as headed CSV and check that they read back unchanged."""
    i = inputs(spark, data_dir)
    tables = {"purchases": i.purchases, "articles": i.articles, "customers": i.customers}
    return exports.write_csv_exports(tables, out_dir or run_dir(spark, "csv"))


def star_constraint_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and stage the star without publishing it, and report every constraint's violations."""
    i = inputs(spark, data_dir)
    star = build(i.purchases, i.articles, i.customers)
    staged = warehouse.stage_star(star, out_dir or run_dir(spark, "star-check"))
    return constraint_report(staged)


def publish_star_versions(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[dt.datetime] = versions.CUTOFFS,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the star as it was at each cutoff and as it is now; returns each version's facts per month."""
    root = out_dir or run_dir(spark, "star-versions")
    i = inputs(spark, data_dir)
    numbers = versions.publish_star_versions(i.purchases, i.articles, i.customers, root, cutoffs)
    parts = [
        versions.monthly_facts(versions.open_star(spark, root, n)).select(F.lit(n).alias("version"), "*") for n in numbers
    ]
    return reduce(DataFrame.unionByName, parts)


def facts_by_article_and_customer(
    spark: SparkSession, data_dir: str, files: int = fact_layout.FILES, out_dir: str | None = None
) -> DataFrame:
    """Write the facts so that lookups by article or customer open few files; returns each file's bounds."""
    i = inputs(spark, data_dir)
    root = out_dir or run_dir(spark, "fact-layout")
    return fact_layout.write_fact_layout(i.purchases, i.articles, i.customers, root, files).drop("file_name")
