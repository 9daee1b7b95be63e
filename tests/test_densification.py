"""Densification jobs against SQL and against rules checked on built rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from towerlens.plans import densification as dn


@pytest.fixture(scope="module")
def large_dir(data_root):
    return os.path.join(data_root, "sf0.1")


def test_site_launch_week(spark, large_dir):
    assert assert_same(dn.site_launch_week(spark, large_dir), large_dir, dn.SITE_LAUNCH_WEEK_SQL) > 0


def test_launch_neighbours_per_tech(spark, large_dir):
    assert assert_same(dn.launch_neighbours_per_tech(spark, large_dir), large_dir, dn.LAUNCH_NEIGHBOURS_PER_TECH_SQL) > 0


def test_launch_target_is_the_mean_of_weeks_16_to_20(spark, large_dir):
    panel = dn.event_aligned_neighbour_panel(spark, large_dir)
    targets = {r.launch_site: r.target for r in dn.launch_target(spark, large_dir).collect()}
    own = panel.filter((F.col("member") == F.col("launch_site")) & F.col("rel_week").between(16, 20))
    sums = own.groupBy("launch_site").agg(F.sum("data_dl_gb").alias("s"), F.count("*").alias("n")).collect()
    for r in sums:
        assert r.n == 5
        if r.s != 0:
            assert targets[r.launch_site] == pytest.approx(r.s / 5)
    assert panel.groupBy("launch_site", "member").count().filter("count != 29").count() == 0


@pytest.mark.parametrize("job, sql", [
    (dn.event_aligned_neighbour_panel, dn.EVENT_ALIGNED_NEIGHBOUR_PANEL_SQL),
    (dn.launch_target, dn.LAUNCH_TARGET_SQL),
    (dn.new_site_before_after, dn.NEW_SITE_BEFORE_AFTER_SQL),
], ids=["event_aligned_neighbour_panel", "launch_target", "new_site_before_after"])
def test_launch_jobs_match_sql(spark, large_dir, odd_dir, job, sql):
    assert assert_same(job(spark, large_dir), large_dir, sql) > 0
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_neighbour_features(spark, large_dir, odd_dir):
    assert assert_same(dn.neighbour_features(spark, large_dir), large_dir, dn.NEIGHBOUR_FEATURES_SQL) > 0
    assert_same(dn.neighbour_features(spark, odd_dir), odd_dir, dn.NEIGHBOUR_FEATURES_SQL)


def test_launch_features_read_the_counters_once(spark, small_dir, monkeypatch):
    read, calls = dn._rows, []
    monkeypatch.setattr(dn, "_rows", lambda *args: calls.append(args) or read(*args))
    dn.launch_features(spark, small_dir).count()
    assert len(calls) == 1


def test_the_plan_sums_the_counters_once(spark, small_dir, tmp_path, monkeypatch):
    calls, site_weeks = [], dn._site_weeks
    monkeypatch.setattr(dn, "_site_weeks", lambda *args: calls.append(args) or site_weeks(*args))
    dn.run_densification_plan(spark, small_dir, str(tmp_path)).collect()
    assert len(calls) == 1
