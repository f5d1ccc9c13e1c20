"""Portable, repeatable row sampling.

A row is kept when the first 32 bits of ``md5(k)`` fall below
``frac * 2**32``, where ``k`` is text built from the seed, the row's values
and its occurrence number among identical rows.  Any engine that can compute
md5 draws the same sample, whatever the partitioning, and a smaller
fraction's sample always lies within a larger one's.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296
NULL_MARK = "\\N"


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(NULL_MARK))


def _seconds_text(c: Column) -> Column:
    """A zone-less timestamp as 'yyyy-MM-dd HH:mm:ss', whatever the session time zone.

    Casting a timestamp without time zone to text never consults the session
    zone (formatting would, and could shift wall-clock times that fall in a
    daylight-saving gap); fractions of a second are cut off.
    """
    return F.substring(c.cast("timestamp_ntz").cast("string"), 1, 19)


def purchase_sample_key(seed: int, occurrence: Column | str) -> Column:
    """The text k of a purchase row: seed, the six columns and the occurrence
    number joined with '|'; null or NaN values are written as \\N."""
    occurrence = F.col(occurrence) if isinstance(occurrence, str) else occurrence
    price = F.col("price")
    price_text = F.when(F.isnan(price), F.lit(None)).otherwise(
        price.try_cast("decimal(18,2)").cast("string")
    )
    parts = [
        F.lit(str(seed)),
        _text(_seconds_text(F.col("t_dat"))),
        _text(F.col("customer_id")),
        _text(F.col("article_id").cast("string")),
        _text(price_text),
        _text(F.col("sales_channel_id").cast("string")),
        _text(_seconds_text(F.col("ingest_ts"))),
        occurrence.cast("string"),
    ]
    return F.concat_ws("|", *parts)


def hash_draw(key: Column) -> Column:
    """First 8 hex digits of md5(key) as an unsigned number in [0, 2**32)."""
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")


def keep_below(key: Column, frac: float) -> Column:
    """True when the key's draw falls below ``frac`` of the 32-bit range."""
    return hash_draw(key) < F.lit(frac * TWO_POW_32)
