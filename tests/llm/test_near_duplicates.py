"""SimHash groups against a comparison of all pairs, and components against a graph search."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from vitrine.llm import simhash
from vitrine.llm.components import components

SCHEMA = "doc_id long, text string, fp string, rank int"


def plain_fingerprint(text: str | None) -> int:
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()]
    if not words:
        return 0
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def search(nodes, linked) -> dict:
    """The smallest node of each node's component, by walking the graph."""
    found = {}
    for start in sorted(nodes):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += linked(node)
    return found


@pytest.fixture(scope="module")
def docs(spark):
    # Invented word sequences: copies with few words changed, exact copies and odd rows.
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "One", "one two", "x " * 3000]
    for _ in range(30):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randint(3, 300))]
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    rows = [(i if i != 9 else None, t, "own", i) for i, t in enumerate(texts)]
    return rows + rows[10:14]


def test_fingerprints_follow_their_definition(docs):
    for _, text, *_ in docs:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("shard_points", [5, simhash.SHARD_POINTS])
def test_groups_equal_those_of_all_pairs(spark, docs, shard_points):
    prints = {plain_fingerprint(t) for _, t, *_ in docs}
    groups = search(prints, lambda a: [b for b in prints if (a ^ b).bit_count() <= 2])
    smallest = {}
    for i, text, *_ in docs:
        root = groups[plain_fingerprint(text)]
        smallest[root] = min(x for x in (i, smallest.get(root)) if x is not None) if i is not None or root in smallest else None
    want = Counter((i, f"{plain_fingerprint(t):016x}", smallest[groups[plain_fingerprint(t)]]) for i, t, *_ in docs)
    table = spark.createDataFrame(docs, SCHEMA)
    got = simhash.simhash_components(table, shard_points=shard_points)
    assert Counter(map(tuple, got.collect())) == want
    kept = simhash.drop_near_duplicates(table, shard_points=shard_points)
    assert kept.columns == table.columns
    rows = kept.collect()
    assert len(rows) == len(set(groups.values()))
    assert {groups[plain_fingerprint(r.text)] for r in rows} == set(groups.values())


def test_local_search_finds_all_close_pairs():
    rng = np.random.default_rng(5)
    near = rng.integers(0, 2**63, 40, np.uint64)
    values = np.unique(np.concatenate([near ^ np.uint64(1 << b) for b in range(0, 60, 2)] + [rng.integers(0, 2**63, 3000, np.uint64)]))
    rng.shuffle(values)
    close = [np.nonzero(np.bitwise_count(values ^ v) <= 2)[0].tolist() for v in values]
    want = search(range(len(values)), lambda i: close[i])
    assert simhash.group_close(values).tolist() == [want[i] for i in range(len(values))]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.simhash_components(empty).collect() == []
    assert simhash.drop_near_duplicates(empty).collect() == []


@pytest.mark.parametrize("shape", ["chain", "star", "random", "none"])
def test_components(spark, shape):
    rng = random.Random(shape)
    links = {
        "chain": [(i, i + 1) for i in range(60)],
        "star": [(100, i) for i in range(50)],
        "random": [(rng.randrange(80), rng.randrange(80)) for _ in range(50)] + [(3, 3), (1, None)],
        "none": [],
    }[shape]
    real = [(a, b) for a, b in links if b is not None and a != b]
    near = {}
    for a, b in real:
        near.setdefault(a, []).append(b)
        near.setdefault(b, []).append(a)
    got = components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, got.collect())) == sorted(search(near, near.__getitem__).items())
