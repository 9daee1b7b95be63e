"""Site segmentation against SQL, NumPy and brute force on the site vectors."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array

from tests.oracle import assert_same
from towerlens.operators import blocks
from towerlens.operators import clustering as cl
from towerlens.plans import clustering
from towerlens.sources import tables as tb


@pytest.fixture(scope="module")
def large_dir(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="module")
def vectors(spark, large_dir):
    rows = cl.wide(clustering.site_feature_vectors(spark, large_dir), clustering.FEATURES)
    got = rows.select("site_id", vector_to_array("features").alias("x")).collect()
    return {r.site_id: np.array(r.x) for r in got}


def test_site_feature_vectors(spark, large_dir):
    assert assert_same(clustering.site_feature_vectors(spark, large_dir), large_dir, clustering.SITE_FEATURE_VECTORS_SQL) > 0


def test_site_feature_vectors_of_odd_rows(spark, tmp_path):
    """Made-up counters: a repeated row, null and NaN values, a cell on two bands and at two sites, and rows without site or cell."""
    nan = float("nan")
    cells = [
        ("c1", "4G", "L800", "s1", [1.0, 2.0, None, nan, 5.0, 6.0, 7.0]),
        ("c1", "4G", "L800", "s1", [1.0, 2.0, None, nan, 5.0, 6.0, 7.0]),
        ("c1", "4G", "L1800", "s1", [3.0, nan, None, nan, 1.0, 0.0, 7.0]),
        ("c1", "3G", "U900", "s2", [8.0, 1.0, None, 4.0, None, 2.0, 7.0]),
        ("c2", None, None, "s2", [0.0, 9.0, None, 2.0, None, 3.0, 7.0]),
        (None, "4G", "L800", "s2", [5.0, 5.0, None, 9.0, None, 1.0, 7.0]),
        ("c3", "4G", "T2300", "s3", [None] * 7),
        ("c4", "4G", "L2600", None, [90.0] * 7),
    ]
    day = dt.datetime(2024, 1, 1)
    rows = [(202401, day.date(), *names, *kpis, day) for *names, kpis in cells]
    spark.createDataFrame(rows, tb.WEEKLY_SCHEMA).write.parquet(f"{tmp_path}/weekly_counters.parquet")
    found = clustering.site_feature_vectors(spark, str(tmp_path))
    assert assert_same(found, str(tmp_path), clustering.SITE_FEATURE_VECTORS_SQL) == 3 * len(clustering.FEATURES)


def test_site_feature_vectors_move_the_counters_once(spark, large_dir):
    plan = clustering.site_feature_vectors(spark, large_dir)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan))
    assert set(keys) == {"site_id, cell_name", "site_id", "feature"}


def test_pca_matches_numpy_eigenvalues(spark, large_dir, vectors):
    x = np.array(list(vectors.values()))
    eig = np.sort(np.linalg.eigvalsh(np.cov(x, rowvar=False)))[::-1]
    want = eig / eig.sum()
    got = clustering.pca_site_projection(spark, large_dir).orderBy("component").collect()
    assert len(got) == 7
    for r in got:
        assert r.explained_ratio == pytest.approx(want[r.component - 1], rel=1e-6, abs=1e-9)
    assert got[-1].cumulative <= 1.0 + 1e-12


def _lloyd(x, k, rnd):
    c = x[rnd.choice(len(x), k, replace=False)]
    for _ in range(100):
        lab = np.argmin(((x[:, None, :] - c[None]) ** 2).sum(-1), axis=1)
        new = np.array([x[lab == j].mean(0) if np.any(lab == j) else c[j] for j in range(k)])
        if np.allclose(new, c):
            break
        c = new
    return float(((x - c[lab]) ** 2).sum())


def test_kmeans_sweep_is_near_the_best_restart(spark, large_dir, vectors):
    x = np.array(list(vectors.values()))
    rnd = np.random.default_rng(0)
    rows = clustering.kmeans_site_sweep(spark, large_dir).collect()
    assert [r.k for r in rows] == list(range(2, 11))
    for r in rows:
        assert sum(r.sizes) == len(x) and min(r.sizes) >= 1 and -1 <= r.silhouette <= 1
        best = min(_lloyd(x, r.k, rnd) for _ in range(10))
        assert r.wcss <= 1.1 * best


def test_dbscan_equals_brute_force(spark, large_dir, vectors):
    names = sorted(vectors)
    x = np.array([vectors[n] for n in names])
    d = np.sqrt(((x[:, None, :] - x[None]) ** 2).sum(-1))
    near = d <= 0.3
    core = near.sum(1) >= 5
    got = {r.site_id: (r.cluster_id, r.is_core) for r in clustering.site_density_clusters(spark, large_dir).collect()}
    assert [got[n][1] for n in names] == list(core)
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            if core[i] and core[j] and near[i, j]:
                assert got[a][0] == got[b][0]
        if not core[i]:
            if near[i][core].any():
                assert got[a][0] is not None
            else:
                assert got[a][0] is None
    labels = {}
    for i, n in enumerate(names):
        if core[i]:
            labels.setdefault(got[n][0], set()).add(i)
    for members in labels.values():
        # Each label holds exactly one connected component of core sites.
        start = next(iter(members))
        seen, todo = {start}, [start]
        while todo:
            u = todo.pop()
            for v in np.nonzero(near[u] & core)[0]:
                if v not in seen:
                    seen.add(v)
                    todo.append(v)
        assert seen == members


def test_mean_shift_modes_are_separated(spark, large_dir):
    rows = clustering.site_mean_shift_modes(spark, large_dir, [0.4]).collect()
    assert rows
    centers = [np.array(r.center) for r in rows]
    for i in range(len(centers)):
        for j in range(i + 1, len(centers)):
            assert math.dist(centers[i], centers[j]) >= 0.4
    assert all(r.points >= 1 for r in rows)


def test_strongest_modes_stay_as_if_taken_one_by_one(spark):
    random = np.random.default_rng(8)
    rows = [(f"m{i:03}", int(n), p) for i, (n, p) in enumerate(zip(random.integers(1, 6, 200), random.random((200, 2)).tolist()))]
    kept = []
    for name, n, x in sorted(rows, key=lambda r: (-r[1], r[0])):
        if all(math.dist(x, other[2]) >= 0.2 for other in kept):
            kept.append((name, n, x))
    modes = spark.createDataFrame(rows, "a string, points long, x array<double>")
    assert sorted(tuple(r) for r in cl.separated(modes, 0.2, [0, 1]).collect()) == sorted(kept)
    assert cl.separated(modes.limit(0), 0.2, [0, 1]).count() == 0


def test_mean_shift_finds_planted_groups(spark):
    random = np.random.default_rng(9)
    centres = np.array([[0.0, 0.0], [3.0, 0.0], [0.0, 3.0]])
    points = np.repeat(centres, [60, 40, 20], axis=0) + random.normal(scale=0.1, size=(120, 2))
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(points.tolist())], "site_id long, x array<double>")
    found = cl.mean_shift(rows.select("site_id", array_to_vector("x").alias("features")), 1.0).orderBy("mode").collect()
    assert [(r["mode"], r["points"]) for r in found] == [(1, 60), (2, 40), (3, 20)]
    assert all(math.dist(r["center"], c) < 0.1 for r, c in zip(found, centres))


def test_density_clusters_across_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "POINTS_TOGETHER", 40)
    random = np.random.default_rng(4)
    x = np.concatenate([random.random((250, 2)) * 3, np.full((60, 2), 5.0)])
    rows = spark.createDataFrame(list(enumerate(x.tolist())), "site_id long, x array<double>")
    found = cl.dbscan(rows.select("site_id", array_to_vector("x").alias("features")), 0.2, 5).orderBy("site_id").collect()
    near = ((x[:, None] - x) ** 2).sum(-1) <= 0.2 * 0.2
    core = near.sum(1) >= 5
    assert [r["is_core"] for r in found] == core.tolist() and core.sum() > 60
    reach = near & core & core[:, None]
    for _ in range(9):
        reach = reach.astype(float) @ reach > 0
    label = np.array([r["cluster_id"] or 0 for r in found])
    assert ((label[:, None] == label) == reach)[core][:, core].all()
    for i in np.flatnonzero(~core):
        assert label[i] == min(label[near[i] & core], default=0)


def test_points_at_the_radius_are_within_it():
    x = np.array([[0.1, 0.2, 0.7], [0.4, 0.2, 0.7], [0.4, 0.6, 0.7]])
    want = [[sum((a - b) ** 2 for a, b in zip(p, q)) <= 0.5 * 0.5 for q in x] for p in x]
    assert blocks.within(x, x, 0.5).tolist() == want
