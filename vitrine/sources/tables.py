"""Readers for the three raw inputs: purchase log, article catalogue, customer register.

Declared types are applied by column name, never by position, and columns
the declaration does not know pass through unchanged.  Parquet is the
default; the CSV readers in ``vitrine.sources.files`` apply the same rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.schemas import RAW_SCHEMAS


@dataclass(frozen=True)
class Inputs:
    """The three raw inputs of a load."""

    purchases: DataFrame
    articles: DataFrame
    customers: DataFrame


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast the declared columns by name and keep any other column after them.

    Text is cast to whole numbers directly, so long ids keep every digit; only
    text such as '25.0' goes through double.  Declared columns missing from ``df`` are an
    error: silently inventing them would hide a broken export.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"input lacks declared columns: {missing}")
    source_types = dict(df.dtypes)
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        integral = isinstance(field.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
        if integral and source_types[field.name] == "string":
            c = F.coalesce(c.try_cast("bigint"), c.cast("double").cast("bigint"))
        cols.append(c.cast(field.dataType).alias(field.name))
    declared = {f.name for f in schema.fields}
    extra = [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols, *extra)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table from ``<data_dir>/<name>.parquet`` with its declared types."""
    return conform(spark.read.parquet(table_path(data_dir, name)), RAW_SCHEMAS[name])


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "purchases")


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "articles")


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "customers")


def load_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Purchases, articles and customers of ``data_dir``, typed by name."""
    return Inputs(
        read_purchases(spark, data_dir),
        read_articles(spark, data_dir),
        read_customers(spark, data_dir),
    )
