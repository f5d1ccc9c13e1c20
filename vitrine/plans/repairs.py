"""Which registered customer an unknown customer id probably meant."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.workspace import settle


def _plain(c: str) -> Column:
    """The text with A-Z as a-z and all else as it is."""
    return F.translate(F.col(c), string.ascii_uppercase, string.ascii_lowercase)


def _variants(c: str) -> Column:
    """Hashes of a text and of all texts that lack one of its characters."""

    def without(at: Column) -> Column:
        return F.xxhash64(F.concat(F.substring(F.col(c), F.lit(1), at), F.substring(F.col(c), at + 2, F.char_length(c))))

    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.char_length(c)), without))


def _halves(c: str, length: Column) -> Column:
    """Hashes of the first and the last part of a text that a text of ``length`` characters, cut in half, may share."""
    first = F.floor(length / 2).cast("int")
    last = length - first
    tail = F.substring(F.col(c), F.char_length(c) - last + 1, last)
    return F.array(
        F.xxhash64(F.lit("first"), length, F.substring(F.col(c), F.lit(1), first)), F.xxhash64(F.lit("last"), length, tail)
    )


def suggest_customer_repairs(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per unknown id and registered id that are equal but for the case of A-Z and at most one character.

    One edit leaves the first or the second half of a registered id as it is, so only
    registered ids that share a half with an unknown one are looked at further.  Two texts
    one edit apart also have a variant in common: one of them, or both with one character
    left out.  Joining these variants finds all such pairs without comparing every id with
    every other; the edits are then counted.  An id of n characters has n + 1 variants at
    most, so the variants are shuffled and never gathered in one place.
    """
    registered = customers.select(F.col("customer_id").alias("suggested_id")).where("suggested_id is not null").distinct()
    counts = purchases.where("customer_id is not null").groupBy("customer_id").agg(F.count(F.lit(1)).alias("purchase_rows"))
    unknown = counts.join(registered, F.col("customer_id") == F.col("suggested_id"), "left_anti")
    unknown = unknown.withColumn("asked", _plain("customer_id"))
    unknown = settle(unknown, "unknown-customers")
    registered = registered.withColumn("known", _plain("suggested_id"))
    length = F.char_length("known")
    halves = registered.withColumn("half", F.explode(_halves("known", length)))
    asked = F.char_length("asked")
    lengths = unknown.select("asked", F.explode(F.array(asked - 1, asked, asked + 1)).alias("length"))
    asked_halves = lengths.select(F.explode(_halves("asked", F.col("length"))).alias("half")).distinct()
    near = halves.join(asked_halves.hint("merge"), "half", "left_semi").select("suggested_id", "known").distinct()
    pairs = unknown.withColumn("variant", F.explode(_variants("asked"))).join(
        near.withColumn("variant", F.explode(_variants("known"))).hint("merge"), "variant"
    )
    edits = F.levenshtein("asked", "known", 1)
    found = pairs.withColumn("edits", edits).where("edits >= 0")
    return found.select("customer_id", "suggested_id", "edits", "purchase_rows").distinct()


CUSTOMER_REPAIRS_SQL = """
WITH registered AS (
  SELECT DISTINCT customer_id AS suggested_id, translate(customer_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS known
  FROM customers WHERE customer_id IS NOT NULL
),
unknown AS (
  SELECT customer_id, translate(customer_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS asked, count(*) AS purchase_rows
  FROM purchases
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT suggested_id FROM registered)
  GROUP BY 1, 2
)
SELECT customer_id, suggested_id, CAST(levenshtein(asked, known) AS INTEGER) AS edits, purchase_rows
FROM unknown JOIN registered ON levenshtein(asked, known) <= 1
"""
