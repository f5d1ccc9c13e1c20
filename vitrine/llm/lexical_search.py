"""Rank documents for queries by the words they share, weighing rare words more (BM25).

A document's words are counted once and kept as numbers.  For each query the documents
of a batch are then grouped by their presence mask: one bit for each of the query's
terms that they hold.  A mask's terms bound the score of all its documents, so masks are
taken by descending bound, and scoring ends when no mask left can reach the best
documents found so far.  Documents that share only common words are thus never scored,
and the result equals that of scoring all.

Scores are whole numbers, so they don't depend on the order of sums.  Queries go to the
workers in blocks of bounded size; documents are never shuffled, only the best of each
task are.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.tables import column, settle

BEST = 10
#: Characters of queries that go to the workers at once.
BLOCK_CHARS = 4_000_000
#: Bytes of a text that are split into words at once.
PIECE_BYTES = 1 << 20
#: BM25 in whole numbers: a term found ever more often nears SCALE / GROWTH; LENGTH_PART
#: hundredths of the length penalty depend on the document's length.
SCALE, GROWTH, PENALTY, LENGTH_PART = 10**9, 1000, 8, 75

#: Letters, digits and all bytes beyond ASCII make words; A-Z count as a-z, other bytes as spaces.
_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


def terms_of(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a text, repeats included, in lists of bounded size."""
    plain, start = (text or b"").translate(_BYTES), 0
    while start < len(plain):
        end = plain.find(b" ", start + PIECE_BYTES)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


class Queries:
    """Queries by the numbers of their terms, with how often each has a term."""

    def __init__(self, rows: list[tuple]):
        self.numbers: dict[bytes, int] = {}
        self.ids, self.terms, self.repeats = [r[0] for r in rows], [], []
        for _, text in rows:
            own = Counter(w for words in terms_of(text) for w in words)
            self.terms.append(np.array([self.numbers.setdefault(w, len(self.numbers)) for w in own], np.int64))
            self.repeats.append(np.array(list(own.values()), np.int64))


def _count_terms(numbers: dict[bytes, int]):
    """Per document: its id, its number of terms, and the queries' terms that it holds with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text").to_pylist():
                size, own = 0, Counter()
                for words in terms_of(text):
                    size += len(words)
                    own.update(map(numbers.get, words))
                own.pop(None, None)
                sizes.append(size)
                terms.append(list(own.keys()))
                counts.append(list(own.values()))
            columns = [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "size", "terms", "counts"])

    return count


class Postings:
    """The documents of a batch by term, with what each term's frequency there is worth."""

    def __init__(self, batch: pa.RecordBatch, documents: int, words: int):
        lists = batch.column("terms")
        terms = lists.flatten().to_numpy(zero_copy_only=False)
        often = batch.column("counts").flatten().to_numpy(zero_copy_only=False)
        docs = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy(zero_copy_only=False))
        length = 100 - LENGTH_PART + LENGTH_PART * batch.column("size").to_numpy() * documents // words
        order = np.argsort(terms, kind="stable")
        self.rows, self.docs = len(batch), docs[order]
        self.worth = (SCALE * often // (GROWTH * often + PENALTY * length[docs]))[order]
        self.terms, self.starts = np.unique(terms[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(terms))
        self.peaks = np.maximum.reduceat(self.worth, self.starts) if len(terms) else self.worth

    def masks(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct masks over the terms at ``found``, a row of bits each, and each document's mask."""
        group, one = np.zeros(self.rows, np.int64), np.uint64(1)
        for word in range(0, len(found), 64):
            bits = np.zeros(self.rows, np.uint64)
            for bit, at in enumerate(found[word : word + 64]):
                bits[self.docs[self.starts[at] : self.ends[at]]] |= one << np.uint64(bit)
            values, own = np.unique(bits, return_inverse=True)
            group = np.unique(group * len(values) + own, return_inverse=True)[1]
        first = np.unique(group, return_index=True)[1]
        held = np.stack([np.isin(first, self.docs[self.starts[at] : self.ends[at]]) for at in found], axis=1)
        return held, group

    def scores(self, docs: np.ndarray, found: np.ndarray, gains: np.ndarray) -> np.ndarray:
        """The scores of some documents."""
        total = np.zeros(len(docs), np.int64)
        for at, gain in zip(found, gains):
            own = self.docs[self.starts[at] : self.ends[at]]
            place = np.minimum(np.searchsorted(own, docs), len(own) - 1)
            total += np.where(own[place] == docs, gain * self.worth[self.starts[at] + place], 0)
        return total

    def search(self, terms: np.ndarray, gains: np.ndarray, floor: int, best: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Documents and scores, among them the ``best`` highest of at least ``floor``; all above 0."""
        if not len(self.terms):
            return
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[place] == terms
        found, gains = place[known], gains[known]
        if (gains * self.peaks[found]).sum() < floor or not len(found):
            return
        held, group = self.masks(found)
        highest = held @ (gains * self.peaks[found])
        order = np.argsort(-highest, kind="stable")
        by_mask, ends = np.argsort(group, kind="stable"), np.cumsum(np.bincount(group, minlength=len(held)))
        at, step, top = 0, 1, np.zeros(0, np.int64)
        while at < len(order) and highest[order[at]] >= floor:
            taken = order[at : at + step]
            taken = taken[highest[taken] >= floor]
            docs = np.concatenate([by_mask[ends[m - 1] if m else 0 : ends[m]] for m in taken])
            scores = self.scores(docs, found, gains)
            good = scores >= floor
            yield docs[good], scores[good]
            top = np.sort(np.concatenate([top, scores[good]]))[-best:]
            floor = max(floor, int(top[0])) if len(top) == best else floor
            at, step = at + step, step * 2


def _rank(queries: Queries, weights: np.ndarray, documents: int, words: int, best: int):
    """The best documents of a task for each query."""
    gains = [weights[terms] * repeats for terms, repeats in zip(queries.terms, queries.repeats)]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list[tuple]] = [[] for _ in gains]
        kind = None
        for batch in batches:
            kind, ids = batch.schema.field("id").type, batch.column("id")
            postings = Postings(batch, documents, words)
            for query, (terms, gain) in enumerate(zip(queries.terms, gains)):
                own = found[query]
                floor = -own[-1][0] if len(own) == best else 1
                for docs, scores in postings.search(terms, gain, floor, best):
                    named = ids.take(pa.array(docs)).to_pylist()
                    own += [(-s, i is not None, i) for s, i in zip(scores.tolist(), named)]
                own.sort()
                del own[best:]
        rows = [(query, i, -s) for query, own in enumerate(found) for s, _, i in own]
        if rows:
            numbers, ids, scores = zip(*rows)
            columns = [pa.array(numbers, pa.int32()), pa.array(ids, kind), pa.array(scores, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["query", "id", "score"])

    return rank


def _search_block(texts: DataFrame, queries: Queries, best: int) -> DataFrame:
    """The best documents of all for a block of queries: (query, id, score, rank)."""
    id_field = texts.schema["id"]
    counted = T.StructType([id_field, *T.StructType.fromDDL("size long, terms array<int>, counts array<long>")])
    index = settle(texts.mapInArrow(_count_terms(queries.numbers), counted).where("size > 0"), "term-counts")
    documents, words = index.agg(F.count("*"), F.sum("size")).first()
    holding = np.zeros(len(queries.numbers), np.int64)
    for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(d) + 1))) for d in holding], np.int64)
    ranked = T.StructType([T.StructField("query", T.IntegerType()), id_field, T.StructField("score", T.LongType())])
    found = index.mapInArrow(_rank(queries, weights, documents, words or 1, best), ranked)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def search(
    docs: DataFrame,
    queries: DataFrame,
    best: int = BEST,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """One row (query id, rank, doc id, score) for each of a query's ``best`` documents, rank 1 the highest.

    Only documents that share a term with the query are listed; equal scores are ranked
    by ascending id, null first.  Null and empty texts hold no terms, and such queries find
    nothing.  A query given in several equal rows counts once; repeated documents are
    ranked each.  Very long texts are read piece by piece.
    """
    spark = docs.sparkSession
    texts = docs.select(column(docs, id_col).alias("id"), column(docs, text_col).cast("binary").alias("text"))
    asked = queries.select(column(queries, query_id_col).alias("id"), column(queries, query_text_col).alias("text"))
    asked = asked.where("text is not null").distinct()
    blocks = -(-(asked.agg(F.sum(F.char_length("text"))).first()[0] or 0) // BLOCK_CHARS)
    key = T.StructField(query_id_col, asked.schema["id"].dataType)
    doc_key = T.StructField(id_col, texts.schema["id"].dataType)
    out_type = T.StructType([key, T.StructField("rank", T.IntegerType()), doc_key, T.StructField("score", T.LongType())])
    out = spark.createDataFrame([], out_type)
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        rows = [(r["id"], r["text"].encode()) for r in own.collect()]
        names = spark.createDataFrame([(n, r[0]) for n, r in enumerate(rows)], T.StructType([T.StructField("query", T.IntegerType()), key]))
        found = _search_block(texts, Queries(rows), best).join(names, "query")
        # Written here, so that a block's queries leave the driver before the next one's come.
        out = out.unionByName(settle(found.select(column(found, query_id_col), "rank", F.col("id").alias(id_col), "score"), "ranked"))
    return out
