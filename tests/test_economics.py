"""Economic jobs against SQL, and the IRR and payback laws on built flows."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from towerlens.plans import economics as ec


def test_site_annual_revenue(spark, medium_dir):
    assert assert_same(ec.site_annual_revenue(spark, medium_dir), medium_dir, ec.SITE_ANNUAL_REVENUE_SQL) > 0


def test_npv_per_project(spark, medium_dir):
    assert_same(ec.npv_per_project(spark, medium_dir), medium_dir, ec.NPV_PER_PROJECT_SQL)


def test_payback_period(spark, medium_dir):
    assert_same(ec.payback_period(spark, medium_dir), medium_dir, ec.PAYBACK_PERIOD_SQL)


def test_rank_portfolio(spark, medium_dir):
    assert_same(ec.rank_portfolio(spark, medium_dir), medium_dir, ec.RANK_PORTFOLIO_SQL)


def test_irr_law_on_projects(spark, medium_dir):
    flows = {r.project: r.flows for r in ec.npv_per_project(spark, medium_dir).collect()}
    rows = ec.irr_per_project(spark, medium_dir).collect()
    assert len(rows) == len(flows)
    for r in rows:
        f = flows[r.project]
        c = [f[0] + f[1]] + list(f[2:])
        if r.irr is not None:
            assert abs(sum(ci / (1 + r.irr) ** i for i, ci in enumerate(c))) <= 1e-6 * sum(abs(x) for x in c)


@pytest.mark.parametrize("name", ["project_upgrade_gain", "price_upgrade_gain", "split_box_mobile", "yearly_gain_growth"])
def test_gain_chain_matches_sql(spark, medium_dir, odd_dir, name):
    from towerlens.plans import upgrades as upl

    mod = upl if name == "project_upgrade_gain" else ec
    job = getattr(mod, name)
    sql = getattr(mod, name.upper() + "_SQL")
    assert assert_same(job(spark, medium_dir), medium_dir, sql) > 0
    assert_same(job(spark, odd_dir), odd_dir, sql)
