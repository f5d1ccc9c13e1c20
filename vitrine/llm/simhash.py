"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint has 64 bits; a bit is set if it is set in over half of
the hashes of the document's shingles.  Documents whose fingerprints differ in
few bits are linked.

Finding the links compares no document with all others.  A vantage-point tree
splits the distinct fingerprints by their Hamming distance from chosen points:
those nearer than a radius go inside, the rest outside.  By the triangle
inequality two linked fingerprints on different sides both lie near the border,
so a copy of each fingerprint just inside the border also goes outside, and then
every linked pair shares a shard.  Shards are searched in parallel, again by such
a tree, and return one star of links for each group they find, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.llm.components import components
from vitrine.llm.tables import column, free_name, settle

#: Words in a shingle, and bits in which linked fingerprints may differ.
SHINGLE_WORDS = 3
MAX_BITS = 2
#: Fingerprints that a shard should hold on average, and fingerprints sampled to fit the tree.
SHARD_POINTS = 32_768
TREE_SAMPLE = 50_000
#: Share of its parent's fingerprints that a shard holds, copies near the border included.
_SHRINK = 0.6
_LEAF = 512
_CHUNK = 65_536


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as an unsigned number; 0 for a null text or one without words.

    A-Z are lower-cased, ASCII white space separates words, shingles count as
    often as they occur and are hashed by XXH64 with seed 42.  A text with fewer
    words than a shingle is one shingle.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    words = min(words, len(parts))
    total = len(parts) - words + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, total, _CHUNK):
        stop = min(total, start + _CHUNK)
        own = parts[start : stop + words - 1]
        hashes = [xxhash.xxh64_intdigest(b" ".join(g), 42) for g in zip(*(own[i:] for i in range(words)))]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def _fingerprints(words: int):
    @F.pandas_udf("long")
    def column_of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    # A join on the fingerprint would otherwise compute it a second time to drop nulls.
    return column_of.asNondeterministic()


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int16)


def _fit_tree(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Vantage point and radius of each inner node of a full binary tree, by heap number.

    The radius is the median distance of the node's sampled fingerprints.  A node
    that few of them reach takes a random point and half the bits, the median
    distance between unrelated fingerprints.
    """
    rng = np.random.default_rng(7)
    inner = 2**depth - 1
    points = rng.integers(0, 2**64, inner, np.uint64)
    radii = np.full(inner, 31, np.int16)
    held = {0: sample}
    for node in range(inner):
        own = held.pop(node, sample[:0])
        if len(own) >= 16:
            points[node] = own[rng.integers(len(own))]
            d = _distance(own, points[node])
            radii[node] = np.median(d)
            held[2 * node + 1], held[2 * node + 2] = own[d <= radii[node]], own[d > radii[node]]
    return points, radii


def _route(values: np.ndarray, points: np.ndarray, radii: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of fingerprints and the shards they go to, border copies included."""
    at, node = np.arange(len(values)), np.zeros(len(values), np.int64)
    for _ in range((len(points) + 1).bit_length() - 1):
        d = _distance(values[at], points[node])
        inside, outside = d <= radii[node], d > radii[node] - bits
        at, node = (
            np.concatenate([at[inside], at[outside]]),
            np.concatenate([2 * node[inside] + 1, 2 * node[outside] + 2]),
        )
    return at, node


def _join_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of linked positions in place; a group's root is its lowest position."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root[root] != root).any():
            root[:] = root[root]


def group_close(values: np.ndarray, bits: int = MAX_BITS) -> np.ndarray:
    """For each of some distinct fingerprints, the lowest position in its group of linked ones."""
    root = np.arange(len(values))
    todo = [(root.copy(), 0)]
    rng = np.random.default_rng(7)
    while todo:
        own, failed = todo.pop()
        if len(own) > _LEAF and failed < 8:
            d = _distance(values[own], values[own[rng.integers(len(own))]])
            radius = int(np.median(d))
            inside, outside = own[d <= radius], own[d > radius - bits]
            if max(len(inside), len(outside)) < 0.9 * len(own):
                todo += [(inside, 0), (outside, 0)]
            else:
                todo.append((own, failed + 1))
            continue
        for start in range(0, len(own), _LEAF):
            rows = own[start : start + _LEAF]
            i, j = np.nonzero(_distance(values[rows][:, None], values[own[start:]][None, :]) <= bits)
            ahead = i < j
            _join_groups(root, rows[i[ahead]], own[start + j[ahead]])
    return root


def link_fingerprints(
    points: DataFrame, bits: int = MAX_BITS, shard_points: int = SHARD_POINTS, sample: int = TREE_SAMPLE
) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``bits`` of each other into groups.

    ``points`` has one column ``fp`` of distinct fingerprints.
    """
    count = points.count()
    depth = max(0, int(np.ceil(np.log(max(1, count) / shard_points) / -np.log(_SHRINK))))
    taken = points.sample(min(1.0, sample / max(1, count)), 7).limit(2 * sample).toPandas()["fp"]
    tree = _fit_tree(taken.to_numpy(np.int64).view(np.uint64), depth)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fp"].to_numpy(np.int64)
            at, shard = _route(values.view(np.uint64), *tree, bits)
            yield pd.DataFrame({"shard": shard, "fp": values[at]})

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(shard["fp"].to_numpy(np.int64))
        root = group_close(values.view(np.uint64), bits)
        linked = root != np.arange(len(root))
        return pd.DataFrame({"a": values[linked], "b": values[root[linked]]})

    return points.mapInPandas(deal, "shard long, fp long").groupBy("shard").applyInPandas(search, "a long, b long")


def _groups(prints: DataFrame, bits: int, shard_points: int) -> DataFrame:
    """(fp, root, first_id): each distinct fingerprint's group and its own smallest id."""
    points = settle(prints.groupBy("fp").agg(F.min("id").alias("first_id")), "fingerprints")
    found = components(link_fingerprints(points.select("fp"), bits, shard_points))
    return points.join(found.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp")
    )


def simhash_components(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = SHINGLE_WORDS,
    bits: int = MAX_BITS,
    shard_points: int = SHARD_POINTS,
) -> DataFrame:
    """One row (id, fingerprint, component_id) for each document, repeated rows included.

    ``component_id`` is the smallest id reachable over links, the document's own
    included; it is null only if no document of the component has an id.  Null and
    empty texts have fingerprint 0 and link like any other.
    """
    prints = settle(
        docs.select(column(docs, id_col).alias("id"), _fingerprints(words)(column(docs, text_col)).alias("fp")),
        "prints",
    )
    groups = settle(_groups(prints, bits, shard_points), "groups")
    names = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_print = groups.join(names, "root").select("fp", "component_id")
    return prints.join(of_print, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = SHINGLE_WORDS,
    bits: int = MAX_BITS,
    shard_points: int = SHARD_POINTS,
) -> DataFrame:
    """Keep one document of each component, the one with the smallest id, with all its columns.

    Of repeated rows with that id one stays.  A document without an id stays only
    if no document of its component has one.
    """
    fp, key, place = (free_name(docs, name) for name in ("fp", "key", "place"))
    # Written with their fingerprints, so that each is computed once and the search reads no text.
    marked = settle(docs.withColumn(fp, _fingerprints(words)(column(docs, text_col))), "marked-documents")
    own_id = column(docs, id_col)
    prints = marked.select(own_id.alias("id"), F.col(fp).alias("fp"))
    kept = (
        _groups(prints, bits, shard_points)
        .groupBy("root")
        .agg(F.min(F.struct(F.col("first_id").isNull(), "first_id", "fp")).alias("kept"))
        .select(F.struct(F.col("kept.fp").alias("fp"), F.col("kept.first_id").alias("id")).alias(key))
    )
    # Structs are equal where both ids are null, and as one column they let the window reuse the join's shuffle.
    keyed = marked.withColumn(key, F.struct(F.col(fp).alias("fp"), own_id.alias("id")))
    first = Window.partitionBy(key).orderBy(F.lit(0))
    return (
        keyed.join(kept, key, "left_semi")
        .withColumn(place, F.row_number().over(first))
        .where(F.col(place) == 1)
        .select(*(column(docs, c) for c in docs.columns))
    )
