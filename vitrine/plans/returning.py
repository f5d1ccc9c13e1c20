"""Whether and when buyers come back: scores of repeat purchase and times between visits."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.cleanse import ACCEPTED_SQL_CTE
from vitrine.schemas import ONLINE
from vitrine.workspace import settle

#: Days within which a buyer is to come back.
HORIZON = 90
#: Earlier dates, one horizon apart, whose outcomes are learned from: the four quarters of a year.
LESSONS = 4
#: Visits counted apart; later ones are one group.
VISITS = 5

FEATURES = ("recency", "visits", "recent_visits", "year_visits", "tenure", "pace", "units", "spend", "online")


def _histories(visits: DataFrame, dates: list[dt.date]) -> DataFrame:
    """What was known of each buyer on each of the dates, and whether the buyer came back within the horizon.

    ``visits`` has one row for each buyer and purchase date.  Only buyers with a visit up to
    a date are listed for it.
    """
    rows = visits.select("*", F.explode(F.array(*[F.lit(d) for d in dates])).alias("known_on"))
    rows = rows.where(F.col("purchase_date") <= F.date_add("known_on", HORIZON))
    ago = F.datediff("known_on", "purchase_date")
    past = ago >= 0

    def count(which) -> F.Column:
        return F.count_if(which).cast("double")

    def total(name: str) -> F.Column:
        return F.coalesce(F.sum(F.when(past, F.col(name))), F.lit(0)).cast("double")

    known = rows.groupBy("customer_id", "known_on").agg(
        F.min(F.when(past, ago)).alias("last"),
        F.max(F.when(past, ago)).alias("first"),
        count(past).alias("n"),
        count(past & (ago < HORIZON)).alias("n_recent"),
        count(past & (ago < 365)).alias("n_year"),
        total("units").alias("n_units"),
        total("spend").alias("n_spend"),
        total("online").alias("n_online"),
        F.max(~past).alias("bought"),
    )
    known = known.where(F.col("last").isNotNull())
    # Counts and amounts are heavy-tailed, so the model sees their logarithms.
    return known.select(
        "customer_id",
        "known_on",
        "bought",
        F.log1p("last").alias("recency"),
        F.log1p("n").alias("visits"),
        F.log1p("n_recent").alias("recent_visits"),
        F.log1p("n_year").alias("year_visits"),
        F.log1p("first").alias("tenure"),
        # Days since the last visit, in units of the buyer's usual time between visits.
        F.log1p(F.col("last") * F.col("n") / (F.col("first") + 1)).alias("pace"),
        F.log1p("n_units").alias("units"),
        F.log1p(F.greatest("n_spend", F.lit(0.0))).alias("spend"),
        (F.col("n_online") / F.col("n_units")).alias("online"),
    )


def repurchase_scores(accepted: DataFrame, cutoff: dt.date | None = None) -> DataFrame:
    """Per buyer up to ``cutoff``: the probability of buying within the next 90 days, and whether they did.

    A logistic regression learns from the buyers' histories as known on four earlier
    dates and from who came back within 90 days of each, so no row after the cutoff
    changes a score.  By default the cutoff lies 90 days before the latest purchase.
    With a history shorter than that, nothing can be learned and every score is 0.5.
    The visits are written, so the log is read once.
    """
    visits = accepted.groupBy("customer_id", "purchase_date").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("price").alias("spend"),
        F.count_if(F.col("sales_channel_id") == ONLINE).alias("online"),
    )
    visits = settle(visits, "visits")
    if cutoff is None:
        latest = visits.agg(F.max("purchase_date")).first()[0]
        if latest is None:
            return accepted.selectExpr("customer_id", "0.5D AS score", "false AS bought").limit(0)
        cutoff = latest - dt.timedelta(days=HORIZON)
    lessons = [cutoff - dt.timedelta(days=HORIZON * n) for n in range(1, LESSONS + 1)]
    known = _histories(visits.where(F.col("purchase_date") <= cutoff), lessons)
    known = known.select(*FEATURES, F.col("bought").cast("double").alias("label"))
    asked = _histories(visits, [cutoff])
    if known.isEmpty():
        return asked.select("customer_id", F.lit(0.5).alias("score"), "bought")
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known)
    model = LogisticRegression(regParam=1e-4).fit(vectors)
    # The fitted weights as a plain expression; the model itself can't always be sent to executors.
    weighed = [F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)]
    score = 1 / (1 + F.exp(-sum(weighed, F.lit(float(model.intercept)))))
    return asked.select("customer_id", score.alias("score"), "bought")


def score_quality(scores: DataFrame) -> DataFrame:
    """One row: buyers, how well the scores rank them, the mean score and the share that bought.

    ``ranking_quality`` is the share of pairs of a buyer who came back and one who didn't
    in which the first has the higher score, equal scores counting half; null without
    such pairs.
    """
    labelled = scores.select("score", F.col("bought").cast("double").alias("label"))
    totals = labelled.agg(
        F.count(F.lit(1)).alias("buyers"), F.avg("score").alias("mean_score"), F.avg("label").alias("share_bought")
    )
    quality = None
    if 0 < (totals.first()["share_bought"] or 0) < 1:
        quality = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(labelled)
    return totals.withColumn("ranking_quality", F.lit(quality).cast("double"))


def time_to_next_purchase(accepted: DataFrame) -> DataFrame:
    """Per visit number and days: the share of visits not followed by another within so many days.

    A Kaplan-Meier curve: a visit that is the buyer's last so far counts as at risk
    up to the latest date of all and is unfinished then.  Only days on which some buyer
    returned are listed.
    """
    visits = accepted.select("customer_id", "purchase_date").distinct()
    own = Window.partitionBy("customer_id").orderBy("purchase_date")
    visits = visits.select(
        F.least(F.row_number().over(own), F.lit(VISITS)).cast("int").alias("visit"),
        "purchase_date",
        F.datediff(F.lead("purchase_date").over(own), "purchase_date").alias("gap"),
    )
    # From here on there is a row for each visit number and number of days or date at most.
    last = F.when(F.col("gap").isNull(), F.col("purchase_date")).alias("last")
    counts = visits.groupBy("visit", "gap", last).agg(F.count(F.lit(1)).alias("n"), F.max("purchase_date").alias("seen"))
    latest = F.max("seen").over(Window.partitionBy())
    counts = counts.select("visit", F.coalesce("gap", F.datediff(latest, "last")).alias("days"), F.col("gap").isNotNull().alias("ended"), "n")
    lengths = counts.groupBy("visit", "days").agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("ended"), F.col("n"))), F.lit(0)).alias("returned")
    )
    longer = Window.partitionBy("visit").orderBy(F.desc("days"))
    shorter = Window.partitionBy("visit").orderBy("days")
    rows = lengths.withColumn("at_risk", F.sum("n").over(longer)).where(F.col("returned") > 0)
    left = F.product(1 - F.col("returned") / F.col("at_risk")).over(shorter)
    return rows.select("visit", "days", "at_risk", "returned", left.alias("not_returned"))


TIME_TO_NEXT_PURCHASE_SQL = "WITH" + ACCEPTED_SQL_CTE + """,
days_bought AS (SELECT DISTINCT customer_id, purchase_date FROM accepted),
visits AS (
  SELECT least(row_number() OVER w, 5) AS visit, lead(purchase_date) OVER w AS following, purchase_date
  FROM days_bought WINDOW w AS (PARTITION BY customer_id ORDER BY purchase_date)
),
lengths AS (
  SELECT visit, following IS NOT NULL AS ended,
         date_diff('day', purchase_date, coalesce(following, (SELECT max(purchase_date) FROM accepted))) AS days
  FROM visits
),
steps AS (SELECT visit, days, count(*) AS returned FROM lengths WHERE ended GROUP BY 1, 2),
risks AS (
  SELECT s.visit, s.days, s.returned, count(*) AS at_risk
  FROM steps s JOIN lengths l ON l.visit = s.visit AND l.days >= s.days GROUP BY 1, 2, 3
)
SELECT CAST(visit AS INTEGER) AS visit, CAST(days AS INTEGER) AS days, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY visit ORDER BY days) AS not_returned
FROM risks
"""
