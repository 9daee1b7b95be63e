"""Density clusters for many radii at once, from one spanning forest.

A site is core at a radius if enough sites lie within it, so the distance to its k-th
nearest site says from which radius on it is core. Give two sites the link at which both
are core and within reach of each other. The clusters of a radius are then the connected
parts of the links up to it, and a minimum spanning forest of the links has the same
connected parts at every radius. It has no cycles, so the number of clusters is the number
of core sites less the number of its links, and no radius needs a search of its own.

Sites are dealt into blocks, and each pair of blocks is compared in one task that returns
only its own spanning forest and the nearest distances, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlens.sources.sinks import cut_lineage

SITES_TOGETHER = 1000
LINKS_TOGETHER = 500_000
# Forests that are merged into one in each round.
MERGED = 8
_LINKS = "min_points int, a long, b long, weight double"


def _squared_distances(group: pd.DataFrame) -> np.ndarray:
    """Between sites of different blocks, or within the one block of the group; other entries are infinite."""
    x = np.stack(group["x"].to_numpy())
    total = np.zeros((len(x), len(x)))
    for values in x.T:
        total += (values[:, None] - values) ** 2
    if group["low"].iat[0] != group["high"].iat[0]:
        block = group["block"].to_numpy()
        total[block[:, None] == block] = np.inf
    np.fill_diagonal(total, np.inf)
    return total


def spanning_links(weights: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Links of a minimum spanning tree of a dense, symmetric matrix, by growing it from the first node."""
    outside = np.ones(len(weights), bool)
    best, origin, newest = np.full(len(weights), np.inf), np.zeros(len(weights), int), 0
    for _ in range(len(weights) - 1):
        outside[newest] = False
        best[newest] = np.inf
        nearer = outside & (weights[newest] < best)
        best[nearer], origin[nearer] = weights[newest][nearer], newest
        newest = int(best.argmin())
        if best[newest] == np.inf:
            return
        yield int(origin[newest]), newest, float(best[newest])


def spanning_forest(links: pd.DataFrame) -> pd.DataFrame:
    """The links that a minimum spanning forest keeps: those that close no cycle, shortest first."""
    links = links.sort_values("weight", kind="stable")
    _, ends = np.unique(links[["a", "b"]].to_numpy(), return_inverse=True)
    parent = list(range(ends.max() + 1)) if len(links) else []

    def root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    kept = []
    for a, b in ends.reshape(-1, 2).tolist():
        a, b = root(a), root(b)
        kept.append(a != b)
        parent[a] = b
    return links[kept]


def density_sweep(
    vectors: DataFrame, radii: list[float], min_points: list[int], key: str = "site_id"
) -> list[tuple[float, int, int, int, int, int]]:
    """``radius, min_points, clusters, core sites, noise sites, linked sites`` for every setting.

    A site is core if at least ``min_points`` sites, itself included, lie within the radius;
    it is linked if one other does. Noise sites are neither core nor within the radius of a
    core site. The last step holds a few links per site, of three numbers each, in one task.
    """
    numbered = vectors.select(F.monotonically_increasing_id().alias("n"), vector_to_array("features").alias("x"))
    points = cut_lineage(numbered)
    total = points.count()
    if not total:
        return [(radius, least, 0, 0, 0, 0) for radius in radii for least in min_points]
    blocks = -(-total // SITES_TOGETHER)
    wanted, furthest = max(2, *min_points) - 1, max(radii) ** 2

    def paired(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("block", F.pmod(F.xxhash64("n"), F.lit(blocks)).cast("int"))
        rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        return rows.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).groupBy("low", "high")

    def nearest(group: pd.DataFrame) -> pd.DataFrame:
        away = np.sort(_squared_distances(group), axis=1)[:, :wanted]
        return pd.DataFrame({"n": group["n"], "near": list(away)})

    near = paired(points).applyInPandas(nearest, "n long, near array<double>")
    near = near.groupBy("n").agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, wanted).alias("near"))
    points = cut_lineage(points.join(near, "n"))

    def linked(group: pd.DataFrame) -> pd.DataFrame:
        away, ids = _squared_distances(group), group["n"].to_numpy()
        found = []
        for least in min_points:
            # Where there are too few sites, no radius makes one core.
            core = np.array([near[least - 2] if len(near) > least - 2 else np.inf for near in group["near"]])
            reach = np.maximum(away, core)
            # Without a second site: the radius from which on the site is core or next to a core site.
            found += [(least, n, None, w) for n, w in zip(ids, np.minimum(core, reach.min(axis=1)))]
            found += [(least, ids[a], ids[b], w) for a, b, w in spanning_links(np.maximum(reach, core[:, None]))]
        rows = pd.DataFrame(found, columns=["min_points", "a", "b", "weight"]).astype({"b": "Int64"})
        return rows[rows["weight"] <= furthest]

    found = cut_lineage(paired(points).applyInPandas(linked, _LINKS))
    links = found.where("b IS NOT NULL")
    parts = -(-links.count() // LINKS_TOGETHER)
    links = links.withColumn("part", F.pmod(F.xxhash64("a", "b"), F.lit(max(1, parts))))
    while True:
        links = links.groupBy("min_points", "part").applyInPandas(spanning_forest, _LINKS + ", part long")
        if parts <= 1:
            break
        parts = -(-parts // MERGED)
        links = cut_lineage(links.withColumn("part", F.floor(F.col("part") / MERGED)))

    reached = found.where("b IS NULL").groupBy("min_points", "a").agg(F.min("weight").alias("weight"))
    core = F.explode(F.array(*[F.struct(F.lit(m).alias("min_points"), F.get("near", F.lit(m - 2)).alias("weight")) for m in {2, *min_points}]))
    measures = [points.select(core.alias("c")).select("c.*"), reached.select("min_points", "weight"), links.select("min_points", "weight")]
    counts = []
    for measure in measures:
        within = [F.count_if(F.col("weight") <= radius * radius) for radius in radii]
        counts.append({row[0]: row[1:] for row in measure.groupBy("min_points").agg(*within).collect()})
    none = [0] * len(radii)
    rows = []
    for i, radius in enumerate(radii):
        for least in min_points:
            cores, reached_sites, joined = (c.get(least, none)[i] for c in counts)
            rows.append((float(radius), least, cores - joined, cores, total - reached_sites, counts[0][2][i]))
    return rows
