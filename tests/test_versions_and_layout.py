"""Star versions under interrupted publishes, and lookups in facts laid out by two ids."""

from __future__ import annotations

import datetime as dt

import pytest

import fixture_tables as fx
from vitrine.operators.cleanse import accepted_rows
from vitrine.jobs.star import warehouse_refresh
from vitrine.plans import fact_layout, versions
from vitrine.sources.tables import load_inputs


def _facts(star) -> list:
    return sorted(map(tuple, star.f_transactions.collect()))


def test_late_rows_reach_later_versions_only(spark, scratch):
    p, a, c = fx.inputs(spark)
    cutoffs = [dt.datetime(2020, 3, 1), dt.datetime(2020, 3, 2)]
    numbers = versions.publish_star_versions(p, a, c, f"{scratch}/star", cutoffs)
    found = [
        {r["month"]: r["fact_rows"] for r in versions.monthly_facts(versions.open_star(spark, f"{scratch}/star", n)).collect()}
        for n in numbers
    ]
    # The fixture's rows land a day after their date, so 29 February is too late for the first cutoff.
    assert found == [
        {"2019-02": 1, "2019-03": 2, "2020-02": 1},
        {"2019-02": 1, "2019-03": 2, "2020-02": 2},
        {"2019-02": 1, "2019-03": 2, "2020-02": 2, "2020-03": 3, "2020-08": 1},
    ]


def test_lookups_find_all_rows_in_few_files(spark, small_dir, scratch):
    i = load_inputs(spark, small_dir)
    root = f"{scratch}/layout"
    bounds = fact_layout.write_fact_layout(i.purchases, i.articles, i.customers, root, files=16)
    rows = accepted_rows(i.purchases, i.articles, i.customers).cache()
    assert bounds.agg({"fact_rows": "sum"}).first()[0] == rows.count() and bounds.count() == 16
    article, customer = rows.where("article_id <> 100000001").first()[2], rows.first()[1]
    for wanted in ({"article_id": article}, {"customer_id": customer}, {"article_id": 100000001, "customer_id": customer}):
        found = fact_layout.find_facts(spark, root, **wanted)
        test = " and ".join(f"{k} = '{v}'" for k, v in wanted.items())
        assert sorted(map(tuple, found.select(rows.columns).collect())) == sorted(map(tuple, rows.where(test).collect()))
        assert len(found.inputFiles()) <= 8
    assert fact_layout.find_facts(spark, root, article_id=5).count() == 0


def test_writing_again_replaces_the_layout(spark, scratch):
    p, a, c = fx.inputs(spark)
    root = f"{scratch}/layout"
    fact_layout.write_fact_layout(p, a, c, root, files=2)
    fact_layout.write_fact_layout(p.where("price > 10"), a, c, root, files=2)
    assert fact_layout.find_facts(spark, root).count() == 6
    assert fact_layout.write_fact_layout(p.limit(0), a, c, root).count() == 0
    assert fact_layout.find_facts(spark, root).count() == 0


def test_a_refreshed_warehouse_can_be_read_as_one_version(spark, small_dir, scratch):
    root = f"{scratch}/warehouse"
    counts = {r["table_name"]: r["row_count"] for r in warehouse_refresh(spark, small_dir, "versioned", root).collect()}
    star = versions.open_star(spark, root)
    assert {name: table.count() for name, table in star.tables().items()} == counts
