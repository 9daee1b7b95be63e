"""Spatial jobs against SQL over the sample tables, and the radius join against brute force."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from towerlens.functions.geo import haversine_km
from towerlens.operators import spatial as sp
from towerlens.plans import spatial


def _brute(points, radius):
    out = set()
    for a, la, lo in points:
        for b, lb, mb in points:
            if a == b:
                continue
            p1, p2 = math.radians(la), math.radians(lb)
            h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(mb - lo) / 2) ** 2
            if 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h))) <= radius:
                out.add((a, b))
    return out


@pytest.mark.parametrize("radius", [5.0, 150.0, 3000.0])
def test_radius_join_equals_brute_force(spark, radius):
    rnd = random.Random(7)
    pts = []
    # Clusters near the antimeridian, a pole, the equator and random spots.
    for i in range(160):
        kind = i % 4
        if kind == 0:
            lat, lon = rnd.uniform(-5, 5), rnd.choice([-1, 1]) * rnd.uniform(179.0, 180.0)
        elif kind == 1:
            lat, lon = rnd.uniform(88.5, 90.0), rnd.uniform(-180, 180)
        elif kind == 2:
            lat, lon = rnd.uniform(-0.2, 0.2), rnd.uniform(10, 10.3)
        else:
            lat, lon = rnd.uniform(-89, 89), rnd.uniform(-180, 180)
        pts.append((f"S{i:03d}", lat, lon))
    pts.append(("DUP_A", 1.0, 1.0))
    pts.append(("DUP_B", 1.0, 1.0))
    df = spark.createDataFrame(pts, "site string, lat double, lon double")
    got = {(r.site_a, r.site_b) for r in sp.site_pairs(df, radius).collect()}
    assert got == _brute(pts, radius)


def test_radius_join_plan_has_no_cartesian_product(spark):
    df = spark.createDataFrame([("A", 0.0, 0.0), ("B", 0.01, 0.01)], "site string, lat double, lon double")
    plan = sp.site_pairs(df, 10.0)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_haversine_known_distance(spark):
    row = spark.range(1).select(haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("km")).first()
    assert row.km == pytest.approx(math.pi * 6371.0 / 180.0, rel=1e-12)


def test_site_distance_pairs(spark, medium_dir):
    n = assert_same(spatial.site_distance_pairs(spark, medium_dir), medium_dir, spatial.SITE_DISTANCE_PAIRS_SQL)
    assert n > 0


def test_nearest_neighbour_sites(spark, medium_dir):
    assert_same(spatial.nearest_neighbour_sites(spark, medium_dir), medium_dir, spatial.NEAREST_NEIGHBOUR_SITES_SQL)


def test_nearest_site_region(spark, medium_dir):
    assert_same(spatial.nearest_site_region(spark, medium_dir), medium_dir, spatial.NEAREST_SITE_REGION_SQL)


def test_candidate_neighbour_ranks(spark, medium_dir):
    assert_same(spatial.candidate_neighbour_ranks(spark, medium_dir), medium_dir, spatial.CANDIDATE_NEIGHBOUR_RANKS_SQL)


def test_neighbour_cell_count(spark, medium_dir):
    assert_same(spatial.neighbour_cell_count(spark, medium_dir), medium_dir, spatial.NEIGHBOUR_CELL_COUNT_SQL)


def test_district_bounding_boxes(spark, medium_dir):
    assert_same(spatial.district_bounding_boxes(spark, medium_dir), medium_dir, spatial.DISTRICT_BOUNDING_BOXES_SQL)


def test_candidate_cell_locations_lists_each_cell_once(spark, medium_dir):
    rows = spatial.candidate_cell_locations(spark, medium_dir).collect()
    assert rows
    import json

    for r in rows:
        items = json.loads(r.cells_json)
        names = [i["cell"] for i in items]
        assert names == sorted(set(names)) and len(names) == r.cells


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_population_is_conserved(spark, data_root, sf):
    # sf0.1 has settlements with holes, whose rings differ in length.
    data = f"{data_root}/{sf}"
    grid = spatial.population_per_square(spark, data)
    total = grid.agg(F.sum("population")).first()[0]
    sett = spark.read.parquet(f"{data}/settlements.parquet").collect()
    expected = sum(
        (s.population or 0.0) * sp.polygon_area([list(r) for r in s.rings]) / s.area_settlement for s in sett
    )
    # Clipping in metre coordinates sums products near 1e12, so allow float rounding.
    assert total == pytest.approx(expected, rel=1e-6)


def test_sites_cells_per_square_counts_every_point_once(spark, medium_dir):
    grid = spatial.sites_cells_per_square(spark, medium_dir)
    assert grid.filter("sites > 0").count() > 0
    assert grid.select("gy", "gx").distinct().count() == grid.count()


@pytest.mark.parametrize("job, sql, json_cols", [
    (spatial.sites_cells_per_square, spatial.SITES_CELLS_PER_SQUARE_SQL, ()),
    (spatial.candidate_cell_locations, spatial.CANDIDATE_CELL_LOCATIONS_SQL, ("cells_json",)),
], ids=["sites_cells_per_square", "candidate_cell_locations"])
def test_grid_and_candidate_jobs_match_sql(spark, medium_dir, odd_dir, job, sql, json_cols):
    assert assert_same(job(spark, medium_dir), medium_dir, sql, json_cols=json_cols) > 0
    assert_same(job(spark, odd_dir), odd_dir, sql, json_cols=json_cols)


def test_nearest_sites_of_dense_and_lonely_places(spark):
    # 150 sites within 300 m, and ten that are kilometres apart.
    rnd = random.Random(5)
    places = [(30 + rnd.random() * 0.003, 5 + rnd.random() * 0.003) for _ in range(150)] + [(30 + i * 0.03, 5.1) for i in range(10)]
    rows = [(f"s{i:03}", *place) for i, place in enumerate(places)]
    points = spark.createDataFrame(rows, "site string, lat double, lon double")
    every = sp.site_pairs(points, 8.0).where("km > 0 AND km < 8").toPandas().sort_values(["site_a", "km", "site_b"])
    want = every.groupby("site_a").head(3)[["site_a", "site_b"]].apply(tuple, axis=1).tolist()
    found = sp.nearest_within(points, 8.0, 3).collect()
    assert [(r["site"], r["neighbour"]) for r in sorted(found, key=lambda r: (r["site"], r["rank"]))] == want


def test_dense_places_are_searched_in_small_circles(spark):
    rnd = random.Random(6)
    rows = [(f"s{i:03}", 30 + rnd.random() * 0.003, 5 + rnd.random() * 0.003) for i in range(400)] + [("far", 30.05, 5.0)]
    points = spark.createDataFrame(rows, "site string, lat double, lon double")
    halvings = {r["site"]: r["halvings"] for r in sp._with_halvings(points, 8.0, 3).collect()}
    assert halvings.pop("far") == 0 and len(halvings) == 400 and min(halvings.values()) >= 3
