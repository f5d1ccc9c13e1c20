"""Find passages of benchmark items, edited ones too, in training documents.

All word n-grams of the items serve as seeds and are looked up in all documents.  Where
a document holds a seed, the words around it are aligned with the item (Smith-Waterman),
and the alignment's score says how much of the item the document repeats, in order, with
words changed, left out or put in.  Frequent phrases bring many places to align; those
that share too few words with the item for the least score are passed over first.

Items go to the workers in blocks of bounded size, and all documents are read for each
block; documents are never shuffled or joined with each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import column, free_name

SEED_WORDS = 3
#: Share of an item's best possible alignment score from which a document counts as leaking it.
MIN_SCORE = 0.5
#: Words copied in a row that count as a leak however long their item is; an edited passage
#: counts if it scores as much.
PASSAGE_WORDS = 13
#: Words that an alignment must match at least, or the whole item if it is shorter.
LEAST_WORDS = 7
#: Items of fewer words are ordinary phrases and can't be told from other text.
SHORTEST_ITEM = 5
#: Characters of items that go to the workers at once.
BLOCK_CHARS = 20_000_000
MATCH, MISMATCH, GAP = 2, -1, -1

_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    """Lower-case words of a text."""
    return _WORD.findall((text or "").lower())


def _grams(words: list[str], size: int) -> list[tuple]:
    size = min(size, len(words))
    return list(zip(*(words[i:] for i in range(size)))) if size else []


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment of two sequences of word numbers: score, and its end in the passage."""
    steps = -GAP * np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        new = np.zeros_like(row)
        new[1:] = np.maximum(row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP)
        np.maximum(new, 0, out=new)
        row = np.maximum.accumulate(new + steps) - steps  # gaps in the item, of any length at once
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


def ceiling(words: list[str], others: set[str]) -> int:
    """A score that no alignment of the words with a text of the others exceeds."""
    best = score = 0
    for word in words:
        score = score + MATCH if word in others else max(0, score + max(MISMATCH, GAP))
        best = max(best, score)
    return best


class Items:
    """Benchmark items with the places of their seeds."""

    def __init__(self, rows: list[tuple], size: int):
        self.ids = [r[0] for r in rows]
        self.words = [words_of(r[1]) for r in rows]
        self.vocabularies = [{*own} for own in self.words]
        self.size = size
        numbers: dict[str, int] = {}
        self.coded = [np.array([numbers.setdefault(w, len(numbers)) for w in own], np.int64) for own in self.words]
        self.numbers = numbers
        self.places: dict[tuple, list[tuple[int, int]]] = {}
        for item, own in enumerate(self.words):
            for at, gram in enumerate(_grams(own, size) if len(own) >= SHORTEST_ITEM else ()):
                self.places.setdefault(gram, []).append((item, at))
        self.sizes = sorted({len(g) for g in self.places})

    def hits(self, words: list[str]) -> Iterator[tuple[int, tuple]]:
        """Places in a document where a seed begins."""
        for size in self.sizes:
            for at, gram in enumerate(zip(*(words[i:] for i in range(size)))):
                if gram in self.places:
                    yield at, gram

    def leaks(self, text: str | None, least: float, passage_words: int) -> list[tuple]:
        """(item id, score, first word, word after the last) of items that a text repeats."""
        words = words_of(text)
        spans: dict[int, list[list[int]]] = {}
        for at, gram in self.hits(words):
            for item, place in self.places[gram]:
                length = len(self.words[item])
                low, high = at - place - length // 2, at - place + length + length // 2
                own = spans.setdefault(item, [])
                own.append([max(0, low), min(len(words), high)])
        out = []
        for item, own in spans.items():
            best, length = (0, 0, 0), len(self.words[item])
            needed = MATCH * min(max(least * length, min(length, LEAST_WORDS)), passage_words)
            own.sort()
            merged = [own[0]]
            for low, high in own[1:]:
                if low <= merged[-1][1]:
                    merged[-1][1] = max(high, merged[-1][1])
                else:
                    merged.append([low, high])
            for low, high in merged:
                near = words[low:high]
                if ceiling(near, self.vocabularies[item]) < needed or ceiling(self.words[item], {*near}) < needed:
                    continue
                passage = np.array([self.numbers.get(w, -1) for w in near], np.int64)
                score, end = align(self.coded[item], passage)
                if score > best[0]:
                    # Read backwards, the alignment ends where the passage starts.
                    back = align(self.coded[item][::-1], passage[:end][::-1])[1]
                    best = (score, low + end - back, low + end)
            if best[0] >= needed:
                out.append((self.ids[item], best[0] / (MATCH * length), *best[1:]))
        return sorted(out, key=lambda x: x[2:])


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, size: int) -> Iterator[Items]:
    items = benchmark.select(column(benchmark, id_col).alias("id"), column(benchmark, text_col).alias("text"))
    items = items.where("text is not null").distinct()
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    count = -(-chars // BLOCK_CHARS)
    for block in range(count):
        yield Items([tuple(r) for r in items.where(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == block).collect()], size)


def _leaks(items: Items, id_type: str, least: float, passage_words: int):
    @F.pandas_udf(f"array<struct<item_id: {id_type}, score: double, first_word: int, end_word: int>>")
    def found(texts: pd.Series) -> pd.Series:
        names = ("item_id", "score", "first_word", "end_word")
        return pd.Series([[dict(zip(names, x)) for x in items.leaks(t, least, passage_words)] for t in texts], dtype=object)

    return found


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    size: int = SEED_WORDS,
    least: float = MIN_SCORE,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """One row (doc id, item_id, score, first_word, end_word) for each item that a document repeats.

    A document repeats an item if their alignment reaches the share ``least`` of the
    item's best score, or the score of ``passage_words`` words copied in a row.  Of short
    items seven words must match, or all of them; items of under five words match nothing.
    Documents that repeat none are absent.  ``score`` is 1 for a whole copy.  Null
    and empty texts and items match nothing; of repeated items one counts, repeated
    documents each get their rows.
    """
    id_type = benchmark.schema[item_id_col].dataType.simpleString()
    kind = docs.schema[id_col].dataType.simpleString()
    out = docs.sparkSession.createDataFrame([], f"`{id_col}` {kind}, item_id {id_type}, score double, first_word int, end_word int")
    for items in _blocks(benchmark, item_id_col, item_text_col, size):
        found = _leaks(items, id_type, least, passage_words)(column(docs, text_col))
        out = out.unionByName(docs.select(column(docs, id_col), F.explode(found).alias("leak")).select(column(docs, id_col), "leak.*"))
    return out


def drop_leaking(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    size: int = SEED_WORDS,
    least: float = MIN_SCORE,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """The documents that repeat no benchmark item, with all their columns."""
    id_type = benchmark.schema[item_id_col].dataType.simpleString()
    mark, out = free_name(docs, "leaks"), docs
    for items in _blocks(benchmark, item_id_col, item_text_col, size):
        out = out.withColumn(mark, _leaks(items, id_type, least, passage_words)(column(docs, text_col))).where(F.size(mark) == 0).drop(mark)
    return out
