"""Density clusters of many radii against a plain search at each radius."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array

from towerlens.operators import clustering as cl
from towerlens.operators import densitysweep
from towerlens.plans import clustering


def plain_counts(x: np.ndarray, radius: float, least: int) -> tuple[int, int, int, int]:
    """Clusters, core, noise and linked sites by flood fill."""
    near = ((x[:, None] - x[None]) ** 2).sum(-1) <= radius * radius
    core = near.sum(1) >= least
    clusters, seen = 0, set()
    for start in np.nonzero(core)[0]:
        if start in seen:
            continue
        clusters, todo = clusters + 1, [start]
        seen.add(start)
        while todo:
            fresh = [v for v in np.nonzero(near[todo.pop()] & core)[0] if v not in seen]
            seen.update(fresh)
            todo += fresh
    return clusters, int(core.sum()), int((~(near & core).any(1)).sum()), int((near.sum(1) >= 2).sum())


def expected(x, radii, min_points):
    return [(r, m, *plain_counts(x, r, m)) for r in radii for m in min_points]


def test_site_sweep_equals_plain_search(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    vectors = cl.wide(clustering.site_feature_vectors(spark, folder), clustering.FEATURES)
    x = np.array([r["x"] for r in vectors.select(vector_to_array("features").alias("x")).collect()])
    got = [tuple(r) for r in clustering.density_radius_sweep(spark, folder).collect()]
    assert got == expected(x, clustering.SWEEP_RADII, clustering.SWEEP_MIN_POINTS)


@pytest.mark.parametrize("count", [0, 1, 2, 300])
def test_blocks_and_merged_forests_give_the_same_counts(spark, monkeypatch, count):
    monkeypatch.setattr(densitysweep, "SITES_TOGETHER", 50)
    monkeypatch.setattr(densitysweep, "LINKS_TOGETHER", 100)
    # Points on a coarse lattice, so that many are equal or exactly one radius apart.
    x = np.random.default_rng(count).integers(0, 24, size=(count, 3)) / 8
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(x.tolist())], "site_id long, x array<double>")
    vectors = rows.select("site_id", array_to_vector("x").alias("features"))
    radii, sizes = [0.125, 0.25, 0.375, 0.5, 1.0], [2, 3, 5]
    assert densitysweep.density_sweep(vectors, radii, sizes) == expected(x.reshape(-1, 3), radii, sizes)
