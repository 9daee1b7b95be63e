"""Capacity planning: uplift laws on scored upgrades and an uplift model that beats the mean."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from towerlens.plans import capacity


@pytest.fixture(scope="module")
def large_dir(data_root):
    return os.path.join(data_root, "sf0.1")


def test_scored_uplift_laws(spark, large_dir):
    rows = capacity.score_upgrade_uplift(spark, large_dir).collect()
    assert rows
    for r in rows:
        assert r.uplift >= 0
        assert r.uplift == pytest.approx(max(0.0, r.prediction - r.mean_before))
    keys = [(r.site_id, r.choice) for r in rows]
    assert len(keys) == len(set(keys))


def test_only_finished_runs_are_reused(spark, tmp_path):
    for run, parts in {"20240101": ["model", "importances"], "20240201": ["model"]}.items():
        for part in parts:
            (tmp_path / run / part).mkdir(parents=True)
            (tmp_path / run / part / "_SUCCESS").touch()
    assert capacity.latest_run(spark, str(tmp_path), "importances") == f"{tmp_path}/20240101"
    assert capacity.latest_run(spark, str(tmp_path / "none"), "importances") is None


def test_new_weeks_lead_to_a_new_model(spark, tmp_path):
    folders = []
    for week in ("2024-01-01", "2024-01-08"):
        rows = spark.sql(f"SELECT DATE'{week}' AS week_date")
        rows.write.mode("overwrite").parquet(str(tmp_path / "weekly_counters.parquet"))
        folders.append(capacity.model_folder(spark, "uplift_model", str(tmp_path)))
    assert folders[0] != folders[1]


def test_planned_gains_follow_their_laws(spark, large_dir):
    rows = capacity.project_planned_gains(spark, large_dir).toPandas()
    assert len(rows) and (rows.groupby(["site_id", "choice"]).w.apply(sorted).map(len) == 260).all()
    for name in ("data_gain", "voice_gain"):
        wide = rows.pivot(index=["site_id", "choice"], columns="w", values=name)
        assert (wide[list(range(1, 9))] == 0).all(axis=None) and (wide >= 0).all(axis=None) and (wide[9] > 0).any()
        assert wide[9].to_numpy() == pytest.approx(wide[52].to_numpy()) and wide[104].to_numpy() == pytest.approx(wide[260].to_numpy())
    run = capacity.latest_run(spark, capacity._model_root(spark, large_dir, None, capacity.tb.VOICE), "importances")
    assert {r["split"] for r in spark.read.parquet(f"{run}/metrics").collect()} == {"train", "test"}


def test_forecast_congestion_reaches_the_valuation(spark, medium_dir, tmp_path):
    valued = capacity.run_capacity_plan(spark, medium_dir, str(tmp_path))
    stored = {name: spark.read.parquet(f"{tmp_path}/capacity_plan/{name}") for name in ("band_plan", "uplift", "valuation")}
    planned = {(r["site_id"], r["choice"], r["event_week"]) for r in capacity.dated_upgrades(stored["band_plan"]).collect()}
    assert {(r["site_id"], r["choice"], r["event_week"]) for r in valued.collect()} == planned
    assert planned and stored["uplift"].count() == len(planned) and stored["valuation"].count() == len(planned)

    # Made-up plan: a cell that congests only in the forecast, half a year after the last counters.
    newest = spark.read.parquet(f"{medium_dir}/weekly_counters.parquet").groupBy("site_id").agg(F.max("week_date").alias("w")).orderBy(F.desc("w"), "site_id").first()
    week = newest["w"] + dt.timedelta(weeks=26)
    choices = spark.createDataFrame([(newest["site_id"], "L800", week), ("nobody", "densification", week)], "site_id string, choice string, first_week date")
    scored = capacity.score_upgrade_uplift(spark, medium_dir, capacity.dated_upgrades(choices))
    late = capacity.value_upgrades(spark, medium_dir, scored=scored).collect()
    assert [(r["site_id"], r["choice"], r["event_week"]) for r in late] == [(newest["site_id"], "L800", week)]
    assert scored.first()["mean_before"] > 0


def test_business_plan_adds_up_to_the_valuation(spark, large_dir):
    valued = {(r["site_id"], r["choice"]): r for r in capacity.value_upgrades(spark, large_dir).collect()}
    prices = {r["year"]: r for r in spark.read.parquet(f"{large_dir}/unit_prices.parquet").collect()}
    plan = capacity.upgrade_business_plan(spark, large_dir)
    assert plan.columns == ["site_id", "choice", "capex", "npv", *[f"{name}_{i}" for name in capacity.PLAN_FIGURES for i in range(1, 7)]]
    rows = plan.collect()
    assert rows and {(r["site_id"], r["choice"]) for r in rows} == set(valued) and len(rows) == len(valued)
    for row in rows:
        want = valued[row["site_id"], row["choice"]]
        assert row["npv"] == pytest.approx(want["npv"]) and row["capex"] == want["capex"]
        assert sum(row[f"revenue_{i}"] for i in range(1, 7)) == pytest.approx(want["revenue_gain"])
        assert sum(row[f"cash_flow_{i}"] for i in range(1, 7)) == pytest.approx(want["ebitda"])
        start = want["event_week"] + dt.timedelta(weeks=1)
        last = want["event_week"] + dt.timedelta(weeks=260)
        for i in range(1, 7):
            year = start.year + i - 1
            price = prices[year]["ppm_data"] if year in prices and year <= last.year else 0
            assert row[f"price_data_{i}"] == price
            if row[f"data_gb_{i}"]:
                assert row[f"revenue_{i}"] == pytest.approx(row[f"data_gb_{i}"] * 1024 * price)
    assert any(row["data_gb_2"] > 0 and row["voice_ke_2"] >= 0 for row in rows)


def test_business_plan_cleans_the_counters_once_and_once_per_model(spark, medium_dir, monkeypatch):
    cleaned = []
    clean = capacity.tb.clean_counters
    monkeypatch.setattr(capacity.tb, "clean_counters", lambda *args, **kw: cleaned.append(1) or clean(*args, **kw))
    plan = capacity.upgrade_business_plan(spark, medium_dir)
    assert {"site_id", "choice", "capex", "npv", "data_gb_1", "cash_flow_6"} <= set(plan.columns)
    # For the weeks of all sites, and for the past upgrades of the data and the voice model.
    assert len(cleaned) <= 3
