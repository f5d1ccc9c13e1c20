"""The plans used when no side is small enough to broadcast give the same answers.

At full size the catalogue and register are too big to broadcast, so joins
run as shuffled sort-merge joins and adaptive execution splits skewed keys.
These tests force that path on small tables (no broadcast, tiny skew
thresholds, many partitions) and compare with the reference SQL.
"""

from __future__ import annotations

import pytest
from vitrine.jobs import sales as SJ
from vitrine.plans import sales

SHUFFLED = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "23",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture()
def shuffled(spark):
    before = {k: spark.conf.get(k, None) for k in SHUFFLED}
    for k, v in SHUFFLED.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_no_broadcast_in_forced_plan(shuffled, small_dir):
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        SJ.monthly_sales_by_channel(shuffled, small_dir).explain("formatted")
    plan = out.getvalue()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


@pytest.fixture()
def lenient(spark):
    keys = {"spark.sql.ansi.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    before = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)
