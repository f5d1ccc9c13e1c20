"""Star-level measures on the hand-written fixture."""

from __future__ import annotations

import pytest

import fixture_tables as fx
from vitrine.operators import cleanse, dimensions
from vitrine.plans import measures, sales


def test_overall_channel_share(spark):
    acc = cleanse.accepted_purchases(*fx.inputs(spark))
    got = {r.channel_name: r.share for r in sales.channel_share(acc).collect()}
    assert got["Store"] == pytest.approx(37 / 157) and got["Online"] == pytest.approx(120 / 157)


def test_calendar_boundaries(spark):
    cal = {r.full_date.isoformat(): r for r in dimensions.date_dimension(spark, "2018-09-20", "2020-09-22").collect()}
    assert len(cal) == 734
    assert (cal["2018-09-20"].month_name, cal["2018-09-20"].week, cal["2018-09-20"].date_key) == ("September", 38, 20180920)
    assert (cal["2018-12-30"].year, cal["2018-12-30"].week) == (2018, 52)
    assert (cal["2018-12-31"].year, cal["2018-12-31"].week) == (2018, 1)
    assert (cal["2019-12-30"].year, cal["2019-12-30"].week) == (2019, 1)
    assert (cal["2020-02-29"].month_name, cal["2020-02-29"].week) == ("February", 9)
    assert cal["2020-09-22"].week == 39
    assert dimensions.date_dimension(spark, "2020-02-01", "2020-01-01").count() == 0
