"""Find licence notices in whole texts with a positional index of rare words.

Every notice has a key phrase.  Of its words the two that the fewest documents hold are
indexed with their places in the phrase.  In a document only these words are looked up;
where both stand at the distance they have in the phrase, the whole phrase is compared
word by word.  All of it is array expressions on one row: documents are neither exploded
nor shuffled.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import column


class Notice(NamedTuple):
    """A licence's label and a phrase that its notices hold, in lower-case words."""

    label: str
    phrase: str
    base: bool = False


NOTICES = (
    Notice("mit", "under the mit license", True),
    Notice("apache-2", "apache license version 2", True),
    Notice("cc-by-nc", "cc by nc", True),
    Notice("mit", "the above copyright notice and this permission notice shall be included in all copies"),
    Notice("gpl", "gnu general public license"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("agpl", "gnu affero general public license"),
    Notice("mpl", "mozilla public license"),
    Notice("bsd", "redistribution and use in source and binary forms"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-nc", "creative commons attribution noncommercial"),
    Notice("cc-by-nc", "creative commons attribution non commercial"),
    Notice("cc-by-sa", "creative commons attribution sharealike"),
    Notice("cc-by-sa", "creative commons attribution share alike"),
    Notice("cc-by-nd", "creative commons attribution noderivatives"),
    Notice("cc-by-nd", "creative commons attribution noderivs"),
    Notice("cc-by", "creative commons attribution license"),
    Notice("cc-by", "creative commons attribution licence"),
    *(Notice("cc-by", f"creative commons attribution {version}") for version in (1, 2, 3, 4)),
    Notice("all-rights-reserved", "all rights reserved"),
)
_NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A place and its notice share a number: the place times this, plus the notice.
_STEP = 4096


def _words(text: Column) -> Column:
    """Runs of ASCII letters, digits and all characters beyond ASCII."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _NO_WORD), "")


def word_documents(texts: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> tuple[int, dict[str, int]]:
    """Rows of a table (text), and how many of them hold each word of the phrases."""
    vocabulary = sorted({w for n in notices for w in n.phrase.split()})
    held = F.array_intersect(F.transform(_words(F.col("text")), F.lower), F.array(*map(F.lit, vocabulary)))
    seen = texts.select(F.explode(F.concat(held, F.array(F.lit("")))).alias("word")).groupBy("word").count()
    counts = {r[0]: r[1] for r in seen.collect()}
    return counts.pop("", 0), counts


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: tuple[Notice, ...] = NOTICES
) -> DataFrame:
    """One row (id, n_words, places, near) for each document, repeated rows included.

    ``places`` lists (label, base, start) of every key phrase, starts counted in words
    from 0.  ``near`` is the largest share of a phrase's rarity found in place, 1 for a
    whole phrase and 0 where no two of its rare words meet.  Null texts are empty, and
    texts of any length are searched whole.  A phrase needs two words that it holds once.
    """
    total, held = word_documents(docs.select(column(docs, text_col).alias("text")), notices)

    def rarity(word: str) -> float:
        return math.log((1 + total) / (1 + held.get(word, 0))) + 1

    phrases = [n.phrase.split() for n in notices]
    if any(sum(own.count(w) == 1 for w in own) < 2 for own in phrases):
        raise ValueError("a notice's phrase needs two words that it holds once")
    postings: list[dict[str, list[int]]] = [{}, {}]
    for number, own in enumerate(phrases):
        single = [i for i, w in enumerate(own) if own.count(w) == 1]
        for index, at in zip(postings, sorted(single, key=lambda i: (-rarity(own[i]), i))[:2]):
            index.setdefault(own[at], []).append(number - at * _STEP)

    def index_of(posting: dict[str, list[int]]) -> Column:
        return F.create_map(*(x for w, codes in posting.items() for x in (F.lit(w), F.array(*(F.lit(c).cast("long") for c in codes)))))

    def starts(posting: dict[str, list[int]]) -> Column:
        """Where phrases would begin, judging by one indexed word."""
        own = F.filter("rare", lambda r: r["word"].isin(list(posting)))
        return F.flatten(F.transform(own, lambda r: F.transform(index_of(posting)[r["word"]], lambda c: c + r["at"] * _STEP)))

    rare_words = sorted({*postings[0], *postings[1]})
    table = F.array(
        *(
            F.struct(
                F.lit(n.label).alias("label"),
                F.lit(n.base).alias("base"),
                F.array(*map(F.lit, own)).alias("words"),
                F.array(*(F.lit(rarity(w) / sum(map(rarity, own))) for w in own)).alias("weights"),
            )
            for n, own in zip(notices, phrases)
        )
    )

    def compare(code: Column) -> Column:
        start, notice = F.floor(code / _STEP), F.get(table, F.pmod(code, F.lit(_STEP)).cast("int"))
        own = F.transform(F.slice("words", (start + 1).cast("int"), F.size(notice["words"])), lambda w: F.translate(w, _UPPER, _LOWER))
        same = F.zip_with(F.arrays_zip(own.alias("a"), notice["words"].alias("b")), notice["weights"], lambda w, x: F.when(w["a"] == w["b"], x).otherwise(0.0))
        return F.struct(
            notice["label"].alias("label"),
            notice["base"].alias("base"),
            start.cast("long").alias("start"),
            (own == notice["words"]).alias("whole"),
            F.aggregate(same, F.lit(0.0), lambda a, b: a + b).alias("share"),
        )

    words = docs.select(column(docs, id_col).alias("id"), _words(column(docs, text_col)).alias("words"))
    marked = F.transform("words", lambda w, i: F.when(F.lower(w).isin(rare_words), F.struct(F.lower(w).alias("word"), i.cast("long").alias("at"))))
    found = words.withColumn("rare", F.array_compact(marked))
    met = F.filter(F.array_intersect(starts(postings[0]), starts(postings[1])), lambda c: c >= 0)
    found = found.withColumn("met", met).withColumn("found", F.transform("met", compare))
    return found.select(
        F.col("id").alias(id_col),
        F.size("words").cast("long").alias("n_words"),
        F.transform(F.filter("found", lambda f: f["whole"]), lambda f: F.struct(f["label"], f["base"], f["start"])).alias("places"),
        F.least(F.lit(1.0), F.coalesce(F.array_max(F.transform("found", lambda f: F.when(f["whole"], 1.0).otherwise(f["share"]))), F.lit(0.0))).alias("near"),
    )
