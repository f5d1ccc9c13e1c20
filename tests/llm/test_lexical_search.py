"""Ranked search against scoring every document by the plain formula."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from vitrine.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, QUERIES = "doc_id long, text string, query int", "item_id string, text string"


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs: list[tuple], query: str | None, best: int) -> list[tuple]:
    """(doc_id, score) of the best documents, each scored in full."""
    held = [(d[0], Counter(terms(d[1]))) for d in docs]
    held = [(i, c) for i, c in held if c]
    count, words = len(held), sum(sum(c.values()) for _, c in held)
    found = []
    for i, own in held:
        length, score = 25 + 75 * sum(own.values()) * count // words, 0
        for term in terms(query):
            holding = sum(term in c for _, c in held)
            weight = math.floor(1000 * math.log((2 * count + 2) / (2 * holding + 1)))
            score += weight * (10**9 * own[term] // (1000 * own[term] + 8 * length))
        found.append((i, score))
    return sorted([x for x in found if x[1] > 0], key=lambda x: (-x[1], x[0]))[:best]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(3)
    words = ["the", "of", "Érable", "Fox", "fox", "x1", "naïve", "日本", *(f"w{n}" for n in range(90))]
    odds = [60, 40, *[3] * 6, *[1] * 90]
    texts = [" ".join(rng.choices(words, odds, k=rng.randrange(1, 80))) for _ in range(500)]
    texts += [None, "", "?! ...", "the\tthe\nThe", "fox," * 40_000, *texts[:40]]
    return [(n * 7 % 1009, text, 0) for n, text in enumerate(texts)]


@pytest.mark.parametrize("rows", [64, 10_000])
def test_ranking_equals_scoring_all(spark, corpus, rows):
    rng = random.Random(5)
    asked = [(f"q{n}", " ".join(rng.choices([w for d in corpus[:200] for w in d[1].split()], k=12))) for n in range(20)]
    # One query has more terms than a machine word has bits; the last five match little or nothing.
    asked += [("long", " ".join(f"w{n}" for n in range(90))), ("the", "the THE of"), ("none", "unheard"), ("empty", ""), ("null", None), (None, "fox x1")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    try:
        found = lexical_search.search(spark.createDataFrame(corpus, DOCS), spark.createDataFrame(asked + asked[:2], QUERIES)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for name, text in asked:
        own = sorted((r["rank"], r["doc_id"], r["score"]) for r in found if r["item_id"] == name)
        assert own == [(n, *x) for n, x in enumerate(plain_ranking(corpus, text, 10), 1)]


def test_queries_in_blocks_rank_alike(spark, corpus, monkeypatch):
    docs = spark.createDataFrame(corpus, DOCS)
    asked = spark.createDataFrame([(str(n), f"w{n} w{n + 1} the") for n in range(9)], QUERIES)
    whole = lexical_search.search(docs, asked, best=3).collect()
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 30)
    assert sorted(lexical_search.search(docs, asked, best=3).collect()) == sorted(whole)


def test_empty_tables_find_nothing(spark, corpus):
    docs, asked = spark.createDataFrame(corpus[:3], DOCS), spark.createDataFrame([("a", "the")], QUERIES)
    for d, q in ((docs.limit(0), asked), (docs, asked.limit(0)), (spark.createDataFrame([(1, None, 1)], DOCS), asked)):
        assert lexical_search.search(d, q).columns == ["item_id", "rank", "doc_id", "score"]
        assert lexical_search.search(d, q).count() == 0
