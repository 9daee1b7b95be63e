"""Week dates, error summaries, margins, cluster revenue and places as GeoJSON."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from towerlens.plans import economics, preparation, spatial
from towerlens.sources import geojson


def test_week_period_dates_follow_the_calendar(spark, tmp_path, medium_dir):
    # Made-up periods: real weeks across year ends, and numbers that are no ISO week.
    weeks = [dt.date(2020, 12, 7) + dt.timedelta(weeks=i) for i in range(60)]
    periods = [y * 100 + w for y, w, _ in (d.isocalendar() for d in weeks)] + [202153, 202100, 202199, 0, 5]
    table = os.path.join(tmp_path, "weekly_counters.parquet")
    spark.createDataFrame([(p,) for p in periods * 2], "week_period int").write.parquet(table)
    found = {r["week_period"]: tuple(r)[1:] for r in preparation.week_period_dates(spark, str(tmp_path)).collect()}
    for i, (day, period) in enumerate(zip(weeks, periods)):
        assert found.pop(period) == (day, day + dt.timedelta(days=4), day.year * 100 + day.month, i)
    assert len(found) == 5 and set(found.values()) == {(None,) * 4}
    facts = spark.read.parquet(f"{medium_dir}/weekly_counters.parquet").select("week_period", F.col("week_date").alias("monday")).distinct()
    assert preparation.week_period_dates(spark, medium_dir).join(facts, ["week_period", "monday"]).count() == facts.count()


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_cluster_revenue_matches_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert assert_same(economics.cluster_revenue(spark, data), data, economics.CLUSTER_REVENUE_SQL) > 0


def test_margins_follow_the_site_base(spark, data_root):
    large = os.path.join(data_root, "sf0.1")
    rows = economics.site_margin_increase(spark, large).collect()
    priced = {tuple(r)[:3]: r["revenue"] for r in economics.price_upgrade_gain(spark, large).collect()}
    assert {(r["site_id"], r["event_week"], r["year"]): r["revenue_gain"] for r in rows} == pytest.approx(priced)
    charges = economics.monthly_revenue_charges(spark, large).select("site_id", "month", "data_revenue", "opex").collect()
    latest = sorted({r["month"] for r in charges})[-12:]
    for r in rows[:40]:
        own = [c for c in charges if c["site_id"] == r["site_id"] and c["month"] in latest]
        revenue, margin = sum(c["data_revenue"] for c in own), sum(c["data_revenue"] - c["opex"] for c in own)
        assert (r["base_revenue"] or 0, r["base_margin"] or 0) == pytest.approx((revenue, margin))
        assert 1 <= r["months"] <= 12
        assert r["margin_gain"] == (pytest.approx(r["revenue_gain"] / revenue * margin) if revenue else None)


def test_places_survive_the_round_trip(spark, medium_dir, tmp_path):
    features = spatial.export_places_geojson(spark, medium_dir, str(tmp_path / "places"))
    stored = spark.read.parquet(f"{medium_dir}/populated_places.parquet").select("place_id", "place_name", "rings")
    again = geojson.read_places(spark, str(tmp_path / "places")).select("place_id", "place_name", "rings")
    assert again.exceptAll(stored).isEmpty() and again.count() == stored.count() == features.count() > 0
    assert stored.where(F.size("rings") > 1).count() > 0


def test_odd_places_keep_their_properties(spark):
    # Made-up places with broken rings, numbers and names.
    square = [(0.1, 1e-7), (1.0, 0.0), (1.0, 123456.123456), (0.1, 1e-7)]
    rows = [
        (1, 'a "b"\n é😀', 5.0, [square, square]),
        (2, "no ring", math.nan, []),
        (3, "empty ring", math.inf, [square, []]),
        (4, "no number", None, [[(0.0, None)]]),
        (5, "nan", 1.0, [[(math.nan, 0.0)]]),
        (6, None, 0.0, None),
    ]
    schema = "place_id long, place_name string, population double, rings array<array<struct<longitude:double,latitude:double>>>"
    for row, text in zip(rows, spark.createDataFrame(rows, schema).select(geojson.place_feature()).collect()):
        feature = json.loads(text[0])
        population = row[2] if row[2] is not None and math.isfinite(row[2]) else None
        assert "\n" not in text[0] and feature["properties"] == {"place_id": row[0], "place_name": row[1], "population": population}
        rings = [[list(p) for p in ring] for ring in row[3]] if row[0] == 1 else None
        assert feature["geometry"] == (rings and {"type": "Polygon", "coordinates": rings})
