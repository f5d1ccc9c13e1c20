"""Connected components of a link table by alternating star contraction.

Every round hangs each node under the smallest node it can see, first on the
side of its larger neighbours, then on the side of its smaller ones, until the
links form one star for each component.  The rounds needed grow with the
logarithm of the longest chain.  All links stay in tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import settle


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node under the smallest node near it."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (
        both.join(_smallest(both), "a")
        .where(F.col("b") > F.col("a"))
        .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours under the smallest of them."""
    seen = links.join(_smallest(links), "a")
    return (
        seen.select(F.col("b").alias("a"), F.col("low").alias("b"))
        .where("a > b")
        .unionByName(seen.select("a", F.col("low").alias("b")))
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """The smallest node of each linked node's component.

    ``links`` has two columns ``a`` and ``b`` of one orderable type; links of a
    node with itself, repeated links, links given both ways and links with a
    null end are fine and the last are ignored.  Returns one row (node, root)
    for each node that some link joins to another; no links give no rows.
    """
    stars = settle(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = None
    while True:
        seen = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if tuple(seen) == before or seen[0] == 0:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = tuple(seen)
        stars = settle(_small_star(_large_star(stars)), "links")
