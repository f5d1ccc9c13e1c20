"""Mixes to target weights: targets by a plain sharing loop, draws by their totals and odds."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from vitrine.llm import mixing

SCHEMA = "doc_id long, text string, source string, name string, size int"


def plain_targets(sizes: dict, weights=(5, 2, 1), total=1.5, copies=2) -> dict:
    """Targets by sharing what is left over and over until no source exceeds its copies."""
    order = sorted((s for s in sizes if s is not None), key=str.encode) + [s for s in sizes if s is None]
    weight = {s: weights[n % len(weights)] for n, s in enumerate(order)}
    full: set = set()
    while True:
        free = [s for s in order if s not in full]
        left = total * sum(sizes.values()) - sum(copies * sizes[s] for s in full)
        target = {s: copies * sizes[s] if s in full else left * weight[s] / sum(weight[f] for f in free) for s in order}
        over = {s for s in free if target[s] > copies * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(7)
    sources = [None, "", "a", "b", "Z", "é", "hot", "hot", "hot", "empty"]
    rows = []
    for n in range(3000):
        source = sources[n % len(sources)]
        words = 0 if source == "empty" else rng.choice([1, 30, 200, 200, 400])
        rows.append((n, "w x\n " * words, source, "other", 0))
    rows += [(3000, None, "a", "", 0), (3001, " \t\n", None, "", 0), (3002, "long " * 150_000, "b", "", 0), (3003, "one", "single", "", 0), *rows[:5]]
    return spark.createDataFrame(rows, SCHEMA).repartition(6).cache()


@pytest.mark.parametrize("range_rows", [50, 10_000])
def test_sources_reach_their_targets(docs, range_rows):
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    rows = mixing.plan_mix(docs, range_rows=range_rows).collect()
    assert len(rows) == docs.count()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        name = source[r["doc_id"]]
        sizes[name] += r["size"]
        taken[name] += r["taken"]
        target[name] = r["target"]
        assert 0 <= r["taken"] == r["copies"] * r["size"] + r["passage"] <= 2 * r["size"]
    wanted = plain_targets(sizes)
    assert target == pytest.approx(wanted)
    assert all(abs(taken[s] - wanted[s]) <= 0.5 for s in sizes)
    assert all(r["source_size"] == sizes[source[r["doc_id"]]] for r in rows)


def test_reruns_agree_and_seeds_differ(docs):
    def taken(d, seed):
        return sorted((r["doc_id"], r["taken"]) for r in mixing.plan_mix(d, seed=seed).collect())

    assert taken(docs, 1) == taken(docs.repartition(3, "text"), 1) != taken(docs, 2)


def test_every_word_is_as_likely(spark):
    """Over many seeds a short and a long document each give about the same share of their words."""
    rows = [(n, "w " * (6000 if n % 20 == 0 else 100), "s", "", 0) for n in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA).cache()
    long = short = 0
    for seed in range(12):
        mixed = mixing.plan_mix(docs, total=0.4, passage=1000, seed=seed).collect()
        long += sum(r["taken"] for r in mixed if r["size"] == 6000)
        short += sum(r["taken"] for r in mixed if r["size"] == 100)
    assert long / (12 * 20 * 6000) == pytest.approx(0.4, abs=0.03)
    assert short / (12 * 380 * 100) == pytest.approx(0.4, abs=0.06)


def test_empty_tables(spark):
    for rows in ([], [(1, None, None, "", 0)], [(1, "", "a", "", 0), (2, "", "b", "", 0)]):
        mixed = mixing.plan_mix(spark.createDataFrame(rows, SCHEMA)).collect()
        assert [r["taken"] for r in mixed] == [0] * len(rows)
