"""Upgrade-impact jobs against SQL over the sample tables, and the projection rule on built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same
from towerlens.plans import upgrades as upl


def test_detect_past_upgrades(spark, medium_dir):
    assert assert_same(upl.detect_past_upgrades(spark, medium_dir), medium_dir, upl.DETECT_PAST_UPGRADES_SQL) > 0


def test_capacity_before_upgrade(spark, medium_dir):
    assert_same(upl.capacity_before_upgrade(spark, medium_dir), medium_dir, upl.CAPACITY_BEFORE_UPGRADE_SQL)


def test_regional_traffic_trend(spark, medium_dir):
    assert_same(upl.regional_traffic_trend(spark, medium_dir), medium_dir, upl.REGIONAL_TRAFFIC_TREND_SQL)


def test_upgrades_merge_within_four_weeks(spark):
    day = dt.date(2024, 1, 1)

    def wk(n):
        return day + dt.timedelta(days=7 * n)

    rows = []
    for n in range(20):
        rows.append(("S1", "S1_L18_1", "4G", "L1800", wk(n)))
    # Two raw events three weeks apart merge; a third six weeks later stays apart.
    for n in range(5, 20):
        rows.append(("S1", "S1_L08_1", "4G", "L800", wk(n)))
    for n in range(8, 20):
        rows.append(("S1", "S1_L26_1", "4G", "L2600", wk(n)))
    for n in range(14, 20):
        rows.append(("S1", "S1_U21_1", "3G", "U2100", wk(n)))
    rows.append(("S1", "S1_U21_1", "3G", "U2100", wk(14)))  # an exact copy
    df = spark.createDataFrame(rows, "site_id string, cell_name string, cell_tech string, cell_band string, week_date date")
    from towerlens.operators import upgrades as up

    events, _ = up.past_upgrade_events(df.dropDuplicates())
    got = sorted((r.event_week, tuple(r.bands), r.new_cells, r.affected_cells) for r in events.collect())
    assert got == [(wk(8), ("L2600", "L800"), 2, 1), (wk(14), ("U2100",), 1, 3)]


def test_project_gain_rule(spark):
    uplift = spark.createDataFrame(
        [("S1", dt.date(2024, 1, 1), 10.0, "R1"), ("S2", dt.date(2024, 1, 1), 5.0, None)],
        "site_id string, event_week date, uplift double, region string",
    )
    rates = spark.createDataFrame([("R1", 0.001), ("GLOBAL", 0.5 / 52)], "region string, g double")
    rows = {(r.site_id, r.w): r.gain for r in upl.project_gain(uplift, rates).collect()}
    assert rows[("S1", 8)] == 0.0
    assert rows[("S1", 9)] == pytest.approx(10.0)
    assert rows[("S1", 60)] == pytest.approx(10.0 * (1 + 0.001 * 8))
    assert rows[("S1", 200)] == pytest.approx(10.0 * (1 + 0.001 * 52))
    assert rows[("S2", 104)] == pytest.approx(5.0 * (1 + 0.5 / 52 * 52))
    assert len(rows) == 520


def test_cluster_weekly_traffic(spark, medium_dir):
    assert assert_same(upl.cluster_weekly_traffic(spark, medium_dir), medium_dir, upl.CLUSTER_WEEKLY_TRAFFIC_SQL) > 0


def test_upgrade_event_window_features(spark, medium_dir, odd_dir):
    assert_same(upl.upgrade_event_window_features(spark, medium_dir), medium_dir, upl.UPGRADE_EVENT_WINDOW_FEATURES_SQL)
    assert_same(upl.upgrade_event_window_features(spark, odd_dir), odd_dir, upl.UPGRADE_EVENT_WINDOW_FEATURES_SQL)


@pytest.mark.parametrize("job, sql", [
    (upl.past_upgrade_configuration, upl.PAST_UPGRADE_CONFIGURATION_SQL),
    (upl.upgrade_typology, upl.UPGRADE_TYPOLOGY_SQL),
    (upl.interfering_upgrades, upl.INTERFERING_UPGRADES_SQL),
], ids=["past_upgrade_configuration", "upgrade_typology", "interfering_upgrades"])
def test_upgrade_jobs_match_sql(spark, data_root, odd_dir, job, sql):
    for data in (f"{data_root}/sf0.01", f"{data_root}/sf0.1", odd_dir):
        assert_same(job(spark, data), data, sql)


def test_traffic_per_added_band(spark, data_root, odd_dir):
    for data in (f"{data_root}/sf0.1", odd_dir):
        assert_same(upl.traffic_per_added_band(spark, data), data, upl.TRAFFIC_PER_ADDED_BAND_SQL)
