"""Divide documents over shards of near-equal bytes, equal texts together.

Texts are ordered by their hash, and the shards are contiguous ranges of that order.
The capacity is the smallest for which filling one shard after the other needs no more
shards than there are: a binary search with a greedy check.

The search needs no list of all texts.  It begins with the sizes of a few thousand hash
ranges and splits only those in which a cut may still fall, until these hold single
texts, so the driver sees a bounded number of sizes at any scale.  The cuts are then
plain bounds on the hash, and a document finds its shard without a join.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.llm.tables import column, settle

SHARDS = 24
#: Bytes that a document takes beside its text.
ROW_BYTES = 8
#: Bits of the hash by which ranges are told apart at first, and by which each is split.
FIRST_BITS = 12
SPLIT_BITS = 4
#: Documents that one task numbers, about.
CELL_ROWS = 10_000


def _fill(ends: list[int], capacity: int, shards: int) -> list[int]:
    """Where each shard ends, as a count of sizes, when filled one after the other."""
    cuts = [0]
    for _ in range(shards):
        cuts.append(bisect_right(ends, ends[cuts[-1]] + capacity) - 1)
    return cuts[1:]


def smallest_capacity(sizes: list[int], shards: int = SHARDS) -> int:
    """The least capacity with which ``shards`` contiguous shards hold all sizes."""
    ends = [0, *accumulate(sizes)]
    low, high = max([-(-ends[-1] // shards), *sizes]), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _fill(ends, middle, shards)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    return high


def even_cuts(sizes: list[int], shards: int = SHARDS) -> list[int]:
    """Where each shard but the last ends, as a count of sizes.

    No shard exceeds the smallest capacity; within it each cut lies as near as it can
    to an even share of what is left, so the last shards aren't emptier than others.
    """
    ends, capacity = [0, *accumulate(sizes)], smallest_capacity(sizes, shards)
    earliest = [len(sizes)]
    for _ in range(shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - capacity))
    cuts = [0]
    for left in range(shards, 1, -1):
        start = ends[cuts[-1]]
        wanted = start + (ends[-1] - start) / left
        at = bisect_left(ends, wanted)
        if at > cuts[-1] + 1 and wanted - ends[at - 1] < ends[min(at, len(sizes))] - wanted:
            at -= 1
        latest = bisect_right(ends, start + capacity) - 1
        cuts.append(min(max(at, earliest[left - 1]), latest))
    return cuts[1:]


def _open_ranges(sizes: list[int], biggest: int, shards: int) -> set[int]:
    """Sizes within which a cut may fall once they are split; none if the capacity is settled."""
    ends = [0, *accumulate(sizes)]
    low, high = max(-(-ends[-1] // shards), biggest), smallest_capacity(sizes, shards)
    if low == high:
        return set()
    found: set[int] = set()
    for shard, start in enumerate(_fill(ends, low, shards), 1):
        found.update(range(start, bisect_left(ends, shard * high)))
    return {i for i in found if i < len(sizes)}


def shard_bounds(texts: DataFrame, shards: int = SHARDS) -> list[int | None]:
    """The lowest hash of each shard but the first, from a table (key, size); null for one that stays empty."""

    def ranges(of: DataFrame, bits: int) -> list[tuple]:
        prefix = F.shiftright("key", 64 - bits)
        rows = of.groupBy(prefix.alias("prefix")).agg(F.sum("size"), F.count("*"), F.max("size")).collect()
        return [(r[0] << (64 - bits), bits, r[1], r[2], r[3]) for r in rows]

    parts = sorted(ranges(texts, FIRST_BITS))
    while parts:
        biggest = max(p[4] for p in parts)
        opened = [i for i in _open_ranges([p[2] for p in parts], biggest, shards) if parts[i][3] > 1]
        if not opened:
            break
        # Ranges that open now were split last time, unless they have lain unsplit since the start.
        for bits in {parts[i][1] for i in opened}:
            own = [i for i in opened if parts[i][1] == bits]
            prefixes = [parts[i][0] >> (64 - bits) for i in own]
            finer = ranges(texts.where(F.shiftright("key", 64 - bits).isin(prefixes)), min(64, bits + SPLIT_BITS))
            for i in own:
                parts[i] = None
            parts += finer
        parts = sorted(p for p in parts if p is not None)
    cuts = even_cuts([p[2] for p in parts], shards)
    return [parts[c][0] if c < len(parts) else None for c in cuts]


def shard_documents(
    docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row (id, size, text_crc32, shard, slot) for each document, repeated rows included.

    ``size`` is the text's UTF-8 bytes plus a fixed amount, ``slot`` numbers a shard's
    documents from 0 without gaps.  Null texts count as empty.  Equal texts share a
    shard even where they alone exceed an even share; other shards then share the rest.
    """
    text = F.coalesce(column(docs, text_col), F.lit(""))
    rows = settle(
        docs.select(
            column(docs, id_col).alias("id"),
            (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "sizes",
    )
    texts = settle(rows.groupBy("key").agg(F.sum("size").alias("size")), "texts")
    bounds = [b for b in shard_bounds(texts, shards) if b is not None]
    shard = sum(((F.col("key") >= F.lit(b)).cast("int") for b in bounds), F.lit(0))
    # Cells of a shard are numbered in parallel, each from where those before it end.
    cells = -(-max(1, rows.count()) // CELL_ROWS)
    placed = rows.select("*", shard.alias("shard"), F.pmod("row", F.lit(cells)).alias("cell"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    begins = (
        placed.groupBy("shard", "cell")
        .agg(F.count("*").alias("n"))
        .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    )
    own = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("row"))
    return (
        placed.withColumn("own", own)
        .join(begins, ["shard", "cell"])
        .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("begin") + F.col("own") - 1).alias("slot"))
    )
