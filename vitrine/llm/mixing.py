"""Mix documents of several sources to target weights, some left out and some repeated.

A source's target is its share of the mix by weight, up to a number of copies of the
source; what is over goes to the others by weight.  Every document first gets the whole
copies that its source needs for certain.  The rest of the target is drawn by Pareto order
sampling: documents are ranked by their random odds divided by the odds of their
inclusion, and taken in that order until the target is full.

Any word of a source is as likely to be drawn as any other, but a long document would make
the mix depend on one draw.  Long documents are therefore included more often, each with
one passage of bounded length from its beginning, which is why inclusion odds differ.

Sources may be of any size: where a source's ranking must stop is found from sums over
small ranges of ranks, and only the documents in that one range are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.tables import column, settle
from vitrine.operators.dimensions import number_rows

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix, as a share of those of all documents.
TOTAL = 1.5
#: Copies of a source that a mix may hold at most.
COPIES = 2
#: Words beyond which a drawn document gives a passage instead of its whole text.
PASSAGE = 2048
#: Documents in one range of ranks, about.
RANGE_ROWS = 10_000
WORD = r"[^\x20\x09-\x0D]+"


def water_level(sources: DataFrame, words: float, copies: float) -> float:
    """Words per unit of weight with which sources (size, weight), each capped, share ``words``."""
    level, capped = 0.0, -1
    while True:
        full = F.col("weight") * level > F.col("size") * copies
        free = F.when(~full, F.col("weight"))
        used = F.when(full, F.col("size") * copies)
        count, taken, weight = sources.agg(F.count_if(full), F.coalesce(F.sum(used), F.lit(0.0)), F.sum(free)).first()
        if count == capped or not weight:
            return level
        level, capped = (words - taken) / weight, count


def source_targets(sizes: DataFrame, weights: Sequence[float], total: float, copies: float) -> DataFrame:
    """Per source (name, source_size): the words that the mix should take of it."""
    # Names in binary order, those without a name last.
    named = sizes.withColumn("place", F.coalesce(F.concat(F.lit("0"), "name"), F.lit("1")))
    turn = F.pmod(F.col("number") - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    numbered = number_rows(named, "place", "number").select("name", F.col("source_size").alias("size"), weight.alias("weight"))
    numbered = settle(numbered, "sources")
    words = (numbered.agg(F.sum("size")).first()[0] or 0) * total
    level = water_level(numbered, words, copies)
    target = F.least(F.col("weight") * F.lit(level), F.col("size") * F.lit(float(copies)))
    return numbered.select("name", F.col("size").alias("source_size"), target.alias("target"))


def _drawn(rows: DataFrame, range_rows: int) -> DataFrame:
    """Add ``drawn``: the words that each of the ``rows`` (name, rest, rank, passage) gives to fill its source's rest."""
    ranges = max(1, rows.count() // range_rows)
    rows = rows.withColumn("range", F.floor(F.col("rank") * ranges))
    upto = Window.partitionBy("name").orderBy("range")
    sums = rows.groupBy("name", "rest", "range").agg(F.sum("passage").alias("words")).withColumn("end", F.sum("words").over(upto))
    last = sums.where((F.col("end") >= F.col("rest")) & (F.col("end") - F.col("words") < F.col("rest")))
    last = last.select(F.col("name").alias("of"), F.col("range").alias("last"), (F.col("end") - F.col("words")).alias("begin"))
    rows = rows.join(last, F.col("name").eqNullSafe(F.col("of")), "left").drop("of")
    sure = rows.where(~F.col("range").eqNullSafe(F.col("last")))
    sure = sure.withColumn("drawn", F.when(F.col("range") < F.col("last"), F.col("passage")).otherwise(0))
    before = Window.partitionBy("name").orderBy("rank", "id", "size", "draw").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("rest") - F.col("begin") - F.coalesce(F.sum("passage").over(before), F.lit(0))
    cut = rows.where(F.col("range") == F.col("last"))
    return sure.unionByName(cut.withColumn("drawn", F.greatest(F.lit(0), F.least(left, F.col("passage")))))


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total: float = TOTAL,
    copies: int = COPIES,
    passage: int = PASSAGE,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """One row (id, size, source_size, target, copies, passage, taken) for each document, repeated rows included.

    The mix holds ``copies`` whole copies of the document and its first ``passage`` words
    once more; ``taken`` counts the words of both.  Over a source they sum to its target,
    rounded.  Null texts and texts without words have size 0 and give nothing; documents
    without a source are one source, the last.  Draws depend on the seed and a document's
    id and text only, so a rerun takes the same.
    """
    text = column(docs, text_col)
    rows = docs.select(
        column(docs, id_col).alias("id"),
        column(docs, source_col).cast("string").alias("name"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), column(docs, id_col), text).alias("draw"),
    )
    rows = settle(rows, "sizes")
    sources = source_targets(rows.groupBy("name").agg(F.sum("size").alias("source_size")), weights, total, copies)
    sources = sources.withColumnRenamed("name", "of")
    rows = rows.join(sources, F.col("name").eqNullSafe(F.col("of"))).drop("of")

    size, source_size = F.col("size"), F.greatest("source_size", F.lit(1))
    whole = F.floor(F.round("target") / source_size)
    rows = rows.withColumn("copies", whole).withColumn("rest", F.round("target").cast("long") - F.col("copies") * F.col("source_size"))
    share = F.col("rest") / source_size
    chance = F.least(F.lit(1.0), F.greatest(share, share * size / passage))
    given = F.when(share == 0, 0).otherwise(F.ceil(share * size / chance))
    rows = rows.withColumn("chance", chance).withColumn("passage", F.least(given, size))
    # The odds' ratio r as r / (1 + r), which is spread evenly enough to cut it into ranges.
    uniform: Column = (F.shiftrightunsigned("draw", 12) + 0.5) / 2.0**52
    luck, odds = uniform * (1 - F.col("chance")), (1 - uniform) * F.col("chance")
    rows = rows.withColumn("rank", F.coalesce(F.try_divide(luck, luck + odds), F.lit(0.0)))
    return _drawn(rows, range_rows).select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        F.col("copies").cast("int").alias("copies"),
        F.col("drawn").cast("long").alias("passage"),
        (F.col("copies") * size + F.col("drawn")).cast("long").alias("taken"),
    )
