"""Segments of buyers by how recently, how often and for how much they buy."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.workspace import settle

SEGMENTS = 5
#: Cells per score along which buyers are summed up before centres are searched.
CELLS = 32
#: Searches from different random starts, of which the tightest is kept.
STARTS = 4
#: Centres are settled when none moves further than this along any score.
SETTLED = 1e-3
MAX_STEPS = 100

#: Each score with the measure that it ranks.
SCORES = {"recency": "recency_days", "frequency": "visits", "value": "cents"}
#: Neighbouring values that are ranked in one task.
_BLOCK = 10_000


def _ranks(buyers: DataFrame, score: str, measure: str) -> DataFrame:
    """(measure, score): the share of buyers with a lower value plus half the share with the same.

    Buyers are counted per value first.  Values are then summed up within blocks, and only
    the blocks' totals meet in one task.
    """
    counts = buyers.groupBy(measure).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("block", F.floor(F.col(measure) / _BLOCK))
    totals = counts.groupBy("block").agg(F.sum("n").alias("block_n"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        "block",
        F.coalesce(F.sum("block_n").over(before), F.lit(0)).alias("lower_blocks"),
        F.sum("block_n").over(Window.partitionBy()).alias("buyers"),
    )
    upto = F.sum("n").over(Window.partitionBy("block").orderBy(measure))
    rank = (F.col("lower_blocks") + upto - F.col("n") / 2) / F.col("buyers")
    return counts.join(totals, "block").select(measure, rank.alias(score))


def _first_centres(scored: DataFrame) -> list[list[float]]:
    """Centres found on the buyers summed up by cells, a table whose size doesn't depend on their number."""
    cells = scored.groupBy(*[F.floor(F.col(s) * CELLS).alias(f"cell_{s}") for s in SCORES])
    cells = cells.agg(*[F.avg(s).alias(s) for s in SCORES], F.count(F.lit(1)).cast("double").alias("n"))
    points = settle(cells.coalesce(1), "segment-cells")
    few = points.select(*SCORES).limit(SEGMENTS + 1).collect()
    if len(few) <= SEGMENTS:
        return [list(row) for row in few]
    points = VectorAssembler(inputCols=list(SCORES), outputCol="features").transform(points).cache()
    search = KMeans(k=SEGMENTS, weightCol="n", maxIter=40, tol=1e-3)
    found = [search.copy({search.seed: seed}).fit(points) for seed in range(STARTS)]
    points.unpersist()
    best = min(found, key=lambda model: model.summary.trainingCost)
    return [[float(x) for x in centre] for centre in best.clusterCenters()]


def _nearest(centres: list[list[float]]) -> F.Column:
    """Position of the centre nearest to a buyer's scores; the first of equally near ones."""
    distances = [
        F.struct(sum(((F.col(s) - x) * (F.col(s) - x) for s, x in zip(SCORES, centre)), F.lit(0.0)), F.lit(n).alias("n"))
        for n, centre in enumerate(centres)
    ]
    return F.array_min(F.array(*distances))["n"]


def customer_segments(accepted: DataFrame) -> DataFrame:
    """Per buyer: days since the last purchase, visits, spend and the segment from 1 to 5.

    Each measure counts by its rank among all buyers, so that a few very large buyers
    don't form segments of their own.  Segments are k-means clusters of the three
    ranks, numbered by falling rank in spend.  Fewer than five different buyers
    form fewer segments.
    """
    buyers = accepted.groupBy("customer_id", "purchase_date").agg(F.sum("price").alias("spend")).groupBy("customer_id")
    buyers = buyers.agg(
        F.max("purchase_date").alias("last"), F.count(F.lit(1)).alias("visits"), F.sum("spend").alias("spend")
    )
    buyers = settle(buyers.withColumn("cents", F.round(F.col("spend") * 100).cast("long")), "segment-buyers")
    latest = buyers.agg(F.max("last")).first()[0]
    buyers = buyers.withColumn("recency_days", F.datediff(F.lit(latest).cast("date"), "last"))
    if latest is None:
        return buyers.select("customer_id", "recency_days", "visits", "spend", F.lit(1).alias("segment"))
    scored = buyers
    for score, measure in SCORES.items():
        scored = scored.join(_ranks(buyers, score, measure), measure)
    scored = settle(scored.select("customer_id", "recency_days", "visits", "spend", *SCORES), "segment-scores")

    centres = _first_centres(scored)
    for _ in range(MAX_STEPS):
        means = scored.groupBy(_nearest(centres).alias("n")).agg(*[F.avg(s).alias(s) for s in SCORES])
        means = {row["n"]: [row[s] for s in SCORES] for row in means.collect()}
        moved = max(abs(a - b) for n, mean in means.items() for a, b in zip(mean, centres[n]))
        if moved <= SETTLED:
            break
        centres = [means[n] for n in sorted(means)]
    # The most valuable segment first.
    centres.sort(key=lambda centre: -centre[list(SCORES).index("value")])
    return scored.select("customer_id", "recency_days", "visits", "spend", (_nearest(centres) + 1).alias("segment"))
