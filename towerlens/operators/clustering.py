"""Site segmentation: scaled feature vectors, PCA, k-means sweeps, density clusters and mean-shift modes.

Vectors are kept long, as (site, feature, value) rows, and assembled into ML
vectors only where an MLlib estimator needs them. Neighbour searches in
feature space are exact: points are bucketed on a few coordinates by the search
radius, copied to the adjacent buckets, equi-joined and filtered by the true
Euclidean distance, because two points within the radius are within it on
every coordinate.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from towerlens.llm.graph import connected_components
from towerlens.operators.blocks import Block, against_all, within
from towerlens.sources.sinks import cut_lineage

BUCKET_DIMS = 3


def minmax_fill(long: DataFrame, key: str = "site_id") -> DataFrame:
    """Min-max scale each feature over entities (constant -> 0) and fill nulls with the feature's mean.

    The statistics have one row per feature, however many entities there are, so they are broadcast.
    """
    stats = long.groupBy("feature").agg(F.min("raw").alias("_lo"), F.max("raw").alias("_hi"))
    scaled = long.join(F.broadcast(stats), on="feature").withColumn(
        "_s",
        F.when(F.col("raw").isNull(), None)
        .when(F.col("_hi") == F.col("_lo"), F.lit(0.0))
        .otherwise((F.col("raw") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))),
    )
    means = scaled.groupBy("feature").agg(F.avg("_s").alias("_m"))
    out = scaled.join(F.broadcast(means), on="feature").withColumn("value", F.coalesce("_s", "_m", F.lit(0.0)))
    return out.select(key, "feature", "value")


def wide(long: DataFrame, features: list[str], key: str = "site_id") -> DataFrame:
    """One row per entity with a ``features`` vector in the given feature order."""
    pivot = long.groupBy(key).pivot("feature", features).agg(F.first("value"))
    pivot = pivot.fillna(0.0, subset=features)
    return VectorAssembler(inputCols=features, outputCol="features").transform(pivot).select(key, "features")


def explained_variance(vectors: DataFrame, k: int) -> list[float]:
    """Shares of total variance of the leading ``k`` principal components (centred, not scaled)."""
    model = PCA(k=k, inputCol="features", outputCol="pcs").fit(vectors)
    return [float(x) for x in model.explainedVariance.toArray()]


VECTORS_PER_PARTITION = 50_000


def kmeans_sweep(
    vectors: DataFrame, ks: list[int], seed: int = 11, restarts: int = 10, threads: int = 8
) -> list[tuple[int, list[int], float, float]]:
    """For each k: cluster sizes (descending), within-cluster sum of squares and squared-Euclidean silhouette.

    Each k keeps the best of ``restarts`` seeded fits; the fits are submitted
    concurrently from driver threads, each one a distributed MLlib job.
    """
    from concurrent.futures import ThreadPoolExecutor

    evaluator = ClusteringEvaluator(featuresCol="features", predictionCol="prediction", distanceMeasure="squaredEuclidean")
    # Few, even partitions: a fit runs dozens of short passes, each with one task per partition.
    data = vectors.repartition(1 + vectors.count() // VECTORS_PER_PARTITION).cache()

    def fit(job: tuple[int, int]):
        k, r = job
        model = KMeans(k=k, seed=seed + 1000 * r, maxIter=100, tol=1e-6, featuresCol="features").fit(data)
        return k, float(model.summary.trainingCost), r, model

    jobs = [(k, r) for k in ks for r in range(restarts)]
    with ThreadPoolExecutor(max_workers=threads) as pool:
        fits = list(pool.map(fit, jobs))
    out = []
    for k in ks:
        _, cost, _, model = min((f for f in fits if f[0] == k), key=lambda f: (f[1], f[2]))
        pred = model.transform(data)
        sizes = sorted((int(s) for s in model.summary.clusterSizes), reverse=True)
        out.append((k, sizes, cost, float(evaluator.evaluate(pred))))
    data.unpersist()
    return out


def _points(vectors: DataFrame, key: str) -> DataFrame:
    return vectors.select(key, vector_to_array("features").alias("x"))


def _bucket_dims(points: DataFrame, dims: int) -> list[int]:
    """The coordinates with the largest variance: a handful of numbers read on the driver."""
    n = points.select(F.size(F.first("x")).alias("d")).first()
    d = int(n["d"]) if n and n["d"] else 0
    if d == 0:
        return []
    var = points.select(*[F.var_pop(F.col("x")[i]).alias(f"v{i}") for i in range(d)]).first()
    order = sorted(range(d), key=lambda i: -(var[f"v{i}"] or 0.0))
    return order[: min(dims, d)]


def radius_pairs(points: DataFrame, key: str, radius: float, dims: list[int], other: DataFrame | None = None) -> DataFrame:
    """All (a, b) with Euclidean distance <= radius, itself included, without forming all pairs.

    ``other`` (same layout) is the side searched; by default the points themselves.
    """
    target = other if other is not None else points
    cell = F.array(*[F.floor(F.col("x")[i] / radius).cast("long") for i in dims])
    home = target.select(F.col(key).alias("b"), F.col("x").alias("xb"), cell.alias("_cell"))
    offsets = [list(o) for o in itertools.product((-1, 0, 1), repeat=len(dims))]
    offs = F.array(*[F.array(*[F.lit(v) for v in o]) for o in offsets])
    probes = points.select(F.col(key).alias("a"), F.col("x").alias("xa"), cell.alias("_home")).withColumn(
        "_off", F.explode(offs)
    )
    probes = probes.withColumn("_cell", F.zip_with("_home", "_off", lambda c, o: c + o)).drop("_home", "_off")
    pairs = probes.join(home, on="_cell")
    dist2 = F.aggregate(F.zip_with("xa", "xb", lambda u, v: (u - v) * (u - v)), F.lit(0.0), lambda acc, z: acc + z)
    return pairs.withColumn("d2", dist2).filter(F.col("d2") <= radius * radius).select("a", "b", "xb", "d2")


def _core_links(block: Block, others: Iterator[Block], eps: float) -> pd.DataFrame:
    """Links that connect core points as all pairs within reach would, and the core points next to each other point.

    ``v`` is 1 for core points. Points that are not core have few neighbours, so all of theirs are given out.
    """
    found = []
    for other in others:
        near = within(block.x, other.x, eps) & (other.v == 1)
        edge, core = np.nonzero(near & (block.v == 0)[:, None])
        found.append(pd.DataFrame({"a": block.a[edge], "b": other.a[core], "core": False}))
        near &= (block.v == 1)[:, None]
        # Every point takes the smallest number in reach until each connected part has one number.
        label, before = np.arange(len(block.a)), None
        while before is None or (label != before).any():
            before = label
            passed = np.where(near, label[:, None], len(label)).min(axis=0, initial=len(label))
            label = np.minimum(label, np.where(near, passed, len(label)).min(axis=1, initial=len(label)))
        linked = near.any(axis=1)
        found.append(pd.DataFrame({"a": block.a[linked], "b": block.a[label[linked]], "core": True}))
        reached = passed < len(label)
        found.append(pd.DataFrame({"a": other.a[reached], "b": block.a[passed[reached]], "core": True}))
    links = pd.concat(found)
    return links[links["a"] != links["b"]].drop_duplicates()


def dbscan(vectors: DataFrame, eps: float, min_points: int, key: str = "site_id") -> DataFrame:
    """Exact DBSCAN: (key, cluster_id, is_core); border points join the smallest adjacent core label.

    Points are compared in blocks, which give out only as many links as connect their core points.
    """
    numbered = _points(vectors, key).select(F.monotonically_increasing_id().alias("a"), F.col(key).alias("site"), "x", F.lit(0).alias("v"))
    pts = cut_lineage(numbered)

    def count(block: Block, others: Iterator[Block]) -> pd.DataFrame:
        return pd.DataFrame({"a": block.a, "n": sum(within(block.x, other.x, eps).sum(axis=1) for other in others)})

    counts = against_all(pts, pts, count, "a long, n long").groupBy("a").agg(F.sum("n").alias("n"))
    pts = cut_lineage(pts.drop("v").join(counts, "a").withColumn("v", (F.col("n") >= min_points).cast("int")))
    links = against_all(pts, pts, lambda block, others: _core_links(block, others, eps), "a long, b long, core boolean")
    links = cut_lineage(links)
    parts = connected_components(links.where("core")).withColumnRenamed("node", "a")
    core = pts.where("v = 1").join(parts, "a", "left").withColumn("component", F.coalesce("component", "a"))
    names = core.groupBy("component").agg(F.min(F.xxhash64("site")).alias("label"))
    labels = cut_lineage(core.join(names, "component").select("a", "label"))
    border = links.where("NOT core").join(labels.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("label").alias("label"))
    out = pts.join(labels.union(border), "a", "left")
    return out.select(F.col("site").alias(key), F.col("label").alias("cluster_id"), (F.col("v") == 1).alias("is_core"))


def _means_within(seeds: DataFrame, points: DataFrame, radius: float) -> DataFrame:
    """``a, points, mean`` for every seed (a, x) with points (a, x) in reach: their number and their mean."""

    def add(block: Block, others: Iterator[Block]) -> pd.DataFrame:
        total, n = np.zeros(block.x.shape), np.zeros(len(block.a))
        for other in others:
            near = within(block.x, other.x, radius).astype(float)
            total += near @ other.x
            n += near.sum(axis=1)
        return pd.DataFrame({"a": block.a, "n": n.astype(int), "total": list(total)})

    none = F.lit(0).alias("v")
    found = against_all(seeds.select("a", "x", none), points.select("a", "x", none), add, "a string, n long, total array<double>")
    # A seed has a row for each part of the points that a task saw at once, usually one.
    sums = found.groupBy("a").agg(F.sum("n").alias("points"), F.collect_list("total").alias("totals")).where("points > 0")
    total = F.reduce("totals", F.transform(F.col("totals")[0], lambda v: F.lit(0.0)), lambda t, u: F.zip_with(t, u, lambda v, w: v + w))
    return sums.select("a", "points", F.transform(total, lambda v: v / F.col("points")).alias("mean"))


def mean_shift(vectors: DataFrame, bandwidth: float, key: str = "site_id", tol: float = 1e-3) -> DataFrame:
    """Flat-kernel mean shift from binned seeds; converged modes closer than the bandwidth are merged.

    Seeds are the centres of occupied bandwidth-sized bins. Each round moves
    every seed to the mean of the points within the bandwidth; a seed stops
    when it moves less than ``tol`` times the bandwidth, and the rounds go on until
    all have stopped. Returns (mode, points, center), numbered from the strongest.
    """
    pts = cut_lineage(_points(vectors, key).withColumnRenamed(key, "a"))
    dims = _bucket_dims(pts, BUCKET_DIMS)
    seeds = pts.select(F.transform("x", lambda v: F.round(v / bandwidth) * bandwidth).alias("x")).distinct()
    seeds = cut_lineage(seeds.select(F.sha1(F.to_json("x")).alias("a"), "x", F.lit(False).alias("_done")))
    while not seeds.where("NOT _done").isEmpty():
        active = seeds.where("NOT _done")
        step = active.join(_means_within(active, pts, bandwidth), "a", "left").withColumn("_new", F.coalesce("mean", "x"))
        shift = F.sqrt(F.aggregate(F.zip_with("x", "_new", lambda u, v: (u - v) * (u - v)), F.lit(0.0), lambda a, z: a + z))
        step = step.select("a", F.col("_new").alias("x"), (shift < tol * bandwidth).alias("_done"))
        # Seeds that have met go on as one, whatever the order in which their points were added up.
        place = F.transform("x", lambda v: F.round(v, 12)).alias("_place")
        met = seeds.where("_done").unionByName(step).groupBy(place)
        seeds = cut_lineage(met.agg(F.min(F.struct("a", "x")).alias("s"), F.min("_done").alias("_done")).select("s.*", "_done"))
    modes = cut_lineage(seeds.select("a", "x").join(_means_within(seeds, pts, bandwidth).select("a", "points"), "a"))
    kept = separated(modes, bandwidth, dims)
    # The kept modes lie a bandwidth apart, so their number depends on the space, not on the points.
    number = F.row_number().over(Window.orderBy(F.desc("points"), "a")).cast("int")
    return cut_lineage(kept.select(number.alias("mode"), "points", F.col("x").alias("center")))


def separated(modes: DataFrame, bandwidth: float, dims: list[int]) -> DataFrame:
    """Of the rows (a, points, x), those that remain if the strongest drops all others closer than the bandwidth, and so on.

    Each round keeps every mode that no undecided mode near it beats and drops what lies
    near the kept ones, which gives the same rows as going through them one by one.
    """
    strength = modes.select("a", F.struct((-F.col("points")).alias("p"), "a").alias("rank"))
    near = radius_pairs(modes, "a", bandwidth, dims).where(F.col("d2") < bandwidth * bandwidth).select("a", "b")
    near = near.join(strength, "a").join(strength.toDF("b", "other"), "b").where(F.col("other") < F.col("rank"))
    # ``b`` is the stronger of two modes that can't both stay.
    beats = cut_lineage(near.select("a", "b"))
    kept, undecided = None, cut_lineage(modes.select("a"))
    while not undecided.isEmpty():
        beats = beats.join(undecided, "a", "left_semi").join(undecided.toDF("b"), "b", "left_semi").select("a", "b")
        best = cut_lineage(undecided.join(beats, "a", "left_anti"))
        dropped = beats.join(best.toDF("b"), "b", "left_semi").select("a")
        undecided = cut_lineage(undecided.join(best.union(dropped), "a", "left_anti"))
        beats = cut_lineage(beats)
        kept = best if kept is None else kept.union(best)
    return modes.limit(0) if kept is None else modes.join(kept, "a", "left_semi")
