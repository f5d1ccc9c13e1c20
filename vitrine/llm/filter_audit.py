"""How document filters interact: what each removes, in every order in which they may run.

One pass of a table-driven transducer over a text's UTF-8 bytes finds all that the
filters look at.  Each byte's entry in the table gives the state it leads to, inside or
outside a word, and what it counts as.  No entry depends on the state before, so the
table is applied to all bytes at once.  Where the state changes a word begins or ends;
its span goes into a hash table that compares the bytes of equal hashes, which makes the
number of distinct words exact.

Which filters a document fails is then a few bits.  Counts of each combination of bits are
all that the report needs, so only one narrow row for each document is shuffled, and every
order of the filters is worked out from those counts.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.tables import column

WORD, CAPITAL, SYMBOL, CODE_POINT = 1, 2, 4, 8
SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#$%&*|"
#: Words of a text whose spans are listed at once.
SPANS = 100_000

_TABLE = bytes(
    WORD * (b not in SPACES) | CAPITAL * (65 <= b <= 90) | SYMBOL * (b in SYMBOLS) | CODE_POINT * (not 128 <= b < 192)
    for b in range(256)
)

#: What a document fails by, from the transducer's counts; ``repeated`` tells an earlier document's text.
FILTERS = {
    "A": "words < 200",
    "B": "100 * distinct_words < 50 * words",
    "C": "100 * capitals > 3 * code_points",
    "D": "symbols > 0",
    "E": "repeated",
}
REPEATED = "E"


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, distinct words, capitals, symbols and code points of a text."""
    codes = np.frombuffer(text.translate(_TABLE), np.uint8)
    changes = np.diff(codes & np.uint8(WORD), prepend=np.uint8(0), append=np.uint8(0))
    spans, seen = np.flatnonzero(changes).reshape(-1, 2), set()
    for at in range(0, len(spans), SPANS):
        seen.update([text[start:end] for start, end in spans[at : at + SPANS].tolist()])
    counts = [int(np.count_nonzero(codes & np.uint8(kind))) for kind in (CAPITAL, SYMBOL, CODE_POINT)]
    return len(spans), len(seen), *counts


def measures(text: Column) -> Column:
    """What the transducer finds in each text, as a struct."""
    names = ("words", "distinct_words", "capitals", "symbols", "code_points")

    @F.pandas_udf(", ".join(f"{n} long" for n in names))
    def found(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=names)

    return found(text.cast("binary"))


def failed_filters(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """Documents counted by part and by the filters they fail: (part, failed, documents, good, toxic).

    ``failed`` has a bit for each filter, the first filter's lowest.
    """
    text = F.coalesce(column(docs, text_col), F.lit(""))
    known = labels.groupBy(column(labels, id_col).alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    rows = docs.select(
        column(docs, id_col).alias("id"),
        F.coalesce(column(docs, part_col).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("content"),
        measures(text).alias("found"),
    ).select("id", "part", "content", "found.*")
    own = sum((F.expr(f"int({rule})") * (1 << n) for n, (name, rule) in enumerate(FILTERS.items()) if name != REPEATED), F.lit(0))
    rows = rows.select("id", "part", "content", own.alias("failed")).join(known, "id", "left")
    rows = rows.fillna(False, ["good", "toxic"])
    # Copies of one text are summed before they meet, so a text in a third of the rows is a few rows here.
    alike = ["content", "part", "failed", "good", "toxic"]
    rows = rows.groupBy("id", *alike).agg(F.count("*").alias("n"))
    first = F.struct(F.col("id").isNull().alias("unnamed"), "id")
    texts = rows.groupBy(*alike).agg(F.sum("n").alias("n"), F.min(F.struct(first.alias("first"), "n")).alias("least"))
    earliest = F.min("least.first").over(Window.partitionBy("content"))
    texts = texts.withColumn("originals", F.when(F.col("least.first").eqNullSafe(earliest), F.col("least.n")).otherwise(0))
    bit = 1 << list(FILTERS).index(REPEATED)
    both = F.explode(
        F.array(
            F.struct(F.col("failed").alias("failed"), F.col("originals").alias("n")),
            F.struct((F.col("failed") + bit).alias("failed"), (F.col("n") - F.col("originals")).alias("n")),
        )
    )
    texts = texts.select("part", "good", "toxic", both.alias("x")).select("part", "good", "toxic", "x.*")
    return texts.groupBy("part", "failed").agg(
        F.sum("n").alias("documents"),
        F.sum(F.col("n") * F.col("good").cast("long")).alias("good"),
        F.sum(F.col("n") * F.col("toxic").cast("long")).alias("toxic"),
    )


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "lang",
) -> DataFrame:
    """One row for each part, order of the filters and step, with what the step's filter does there.

    ``kept`` documents are left after the step and ``removed`` ones go in it; ``redundant``
    ones fail its filter but went before, ``unique_fails`` fail no other filter.
    ``good_lost`` and ``toxic_lost`` are the removed ones so labelled.  ``shapley`` sums what
    the filter removes over all orders.

    Null texts and null parts count as empty.  The first document of a text, by id, isn't
    repeated, nor are other rows with the same id and text; documents without an id come
    last.  A document with several labels rows is good or toxic if one says so.
    """
    counts = failed_filters(docs, labels, id_col, text_col, part_col)
    names = "".join(FILTERS)
    orders = F.array(*[F.lit("".join(order)) for order in permutations(names)])
    rows = counts.select("*", F.explode(orders).alias("filter_order"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(names)))).alias("step"))

    def bits(of: Column) -> Column:
        """The bits of the filters named in a text."""
        return sum((F.contains(of, F.lit(name)).cast("int") * (1 << n) for n, name in enumerate(names)), F.lit(0))

    rows = rows.select(
        "*",
        F.substring("filter_order", F.col("step"), F.lit(1)).alias("filter"),
        F.col("failed").bitwiseAND(bits(F.substring("filter_order", F.lit(1), F.col("step") - 1))).alias("before"),
    ).withColumn("here", F.col("failed").bitwiseAND(bits(F.col("filter"))))
    removed, before = (F.col("here") > 0) & (F.col("before") == 0), F.col("before") > 0

    def total(which: Column, of: str = "documents") -> Column:
        return F.sum(F.when(which, F.col(of)).otherwise(0))

    out = rows.groupBy("part", "filter_order", "step", "filter").agg(
        total((F.col("here") == 0) & ~before).alias("kept"),
        total(removed).alias("removed"),
        total((F.col("here") > 0) & before).alias("redundant"),
        total((F.col("here") > 0) & (F.col("failed") == F.col("here"))).alias("unique_fails"),
        total(removed, "good").alias("good_lost"),
        total(removed, "toxic").alias("toxic_lost"),
    )
    return out.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")
