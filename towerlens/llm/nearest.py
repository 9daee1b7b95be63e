"""Exact top-k search by inner product.

Method: Voronoi k-nearest-neighbour join (Lu et al., 2012). Data and queries are
grouped by their nearest pivot. Each query is first compared with the vectors
closest to the pivots of its own group, which bounds the distance of its k-th
neighbour. Summed up per group, these bounds say which ring around each pivot can
hold a neighbour, and a vector is copied only to the groups whose ring it lies in;
they solve their part alone. Inner products become distances by giving every
vector one more coordinate that brings all of them to the same norm.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice
from math import isqrt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from towerlens.llm.rows import map_rows
from towerlens.sources.sinks import cut_lineage

# There are as many pivots as the square root of the vectors' number, within these bounds.
FEWEST_PIVOTS, MOST_PIVOTS = 64, 1024
# Vectors of each group that give the first bound.
FIRST_COMPARED = 100
# Queries that are solved together, and vectors that one task compares them with.
QUERIES_TOGETHER = 1000
VECTORS_TOGETHER = 50_000
_CHUNK = 2000


def integer_vectors(table: DataFrame, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``vec_id, vector``: components times ``scale``, rounded down.

    Left out: rows without id, null and empty vectors, vectors with null, NaN or infinite
    components, and vectors of another length than most (of equally common lengths, the longest counts).
    """
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    table = table.where(usable & (F.size(vector) > 0) & F.col("vec_id").isNotNull())
    common = table.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return table.where(F.size(vector) == (common["length"] if common else 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
    )


def _norm(vector: Column | str) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x)


def _lifted(vectors: np.ndarray, largest: float) -> np.ndarray:
    """Vectors with one more coordinate, so that all have the squared norm ``largest``."""
    rest = np.maximum(0, largest - (vectors**2).sum(axis=1))
    return np.column_stack([vectors, np.sqrt(rest)])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T))


def _with_cells(vectors: DataFrame, pivots: np.ndarray, largest: float | None) -> DataFrame:
    """Adds the nearest pivot and the distance to it; queries (``largest`` is None) get 0 as last coordinate."""

    def assign(rows: Iterator[tuple]) -> Iterator[tuple]:
        while block := list(islice(rows, _CHUNK)):
            ids, values = zip(*block)
            points = np.array(values)
            lifted = _lifted(points, largest) if largest is not None else np.column_stack([points, np.zeros(len(points))])
            away = _distances(lifted, pivots)
            cells = away.argmin(axis=1)
            yield from zip(ids, values, cells.tolist(), away[np.arange(len(cells)), cells].tolist())

    return map_rows(vectors, assign, "vec_id long, vector array<double>, cell int, away double")


def _groups_of_cells(counts: dict[int, int], pivots: np.ndarray) -> list[tuple[int, int, int]]:
    """``cell, first group, number of groups``: near cells share a group until it is full.

    A cell with more queries than a group holds is dealt over several groups of its own.
    """
    left, places, groups, room = sorted(counts), [], 0, 0
    here = left[0]
    while left:
        away = ((pivots[left] - pivots[here]) ** 2).sum(axis=1)
        here = left.pop(int(away.argmin()))
        parts = -(-counts[here] // QUERIES_TOGETHER)
        if parts > 1 or counts[here] > room:
            groups, room = groups + parts, QUERIES_TOGETHER if parts == 1 else 0
        places.append((here, groups - parts, parts))
        room -= min(room, counts[here])
    return places


def _solved(seekers: DataFrame, vectors: DataFrame, k: int, blocks: int) -> DataFrame:
    """``query_id, vec_id, score``: per query its ``k`` best vectors of each block of its group."""
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    rows = seekers.select("group", every, F.lit(0).alias("role"), "vec_id", "vector").union(
        vectors.select("group", block, F.lit(1).alias("role"), "vec_id", "vector")
    )

    def solve(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, members in groupby(rows, key=lambda row: row[:2]):
            sides = groupby(members, key=lambda row: row[2])
            role, first_side = next(sides)
            if role:
                continue
            query_ids, query_vectors = map(np.array, zip(*(row[3:] for row in first_side)))
            best = np.empty((0, 3), np.int64)
            for _, side in sides:
                while chunk := list(islice(side, _CHUNK)):
                    ids, values = map(np.array, zip(*(row[3:] for row in chunk)))
                    scores = (query_vectors @ values.T).astype(np.int64)
                    scores[query_ids[:, None] == ids] = np.iinfo(np.int64).min
                    limit = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                    query, place = np.nonzero((scores >= limit[:, None]) & (scores > np.iinfo(np.int64).min))
                    best = np.concatenate([best, np.column_stack([query, ids[place], scores[query, place]])])
                    best = best[np.lexsort((best[:, 1], -best[:, 2], best[:, 0]))]
                    starts = np.searchsorted(best[:, 0], best[:, 0])
                    best = best[np.arange(len(best)) - starts < k]
            yield from ((int(query_ids[q]), int(i), int(s)) for q, i, s in best)

    dealt = rows.repartition("group", "block").sortWithinPartitions("group", "block", "role", "vec_id")
    return map_rows(dealt, solve, "query_id long, vec_id long, score long")


def _rings(seekers: DataFrame, pivots: np.ndarray, largest: float) -> DataFrame:
    """``group, cell, nearest, furthest``: how far from the cell's pivot a neighbour of the group's queries can be.

    ``seekers`` has each query's ``bound``, a score that its ``k``-th neighbour reaches (null: unknown).
    """

    def widen(rows: Iterator[tuple]) -> Iterator[tuple]:
        for group, members in groupby(rows, key=lambda row: row[0]):
            nearest, furthest = np.full(len(pivots), np.inf), np.full(len(pivots), -np.inf)
            while block := list(islice(members, _CHUNK)):
                _, values, bounds = zip(*block)
                points = np.array(values)
                norms = (points**2).sum(axis=1)
                reach = norms + largest - 2 * np.array([-np.inf if b is None else b for b in bounds], float)
                # The distances are sums with rounding errors, which grow with the norms.
                reach = (np.sqrt(np.maximum(0, reach)) + 1e-6 * (1 + np.sqrt(norms) + largest**0.5))[:, None]
                away = _distances(np.column_stack([points, np.zeros(len(points))]), pivots)
                nearest = np.minimum(nearest, (away - reach).min(axis=0))
                furthest = np.maximum(furthest, (away + reach).max(axis=0))
            yield from zip([group] * len(pivots), range(len(pivots)), nearest.tolist(), furthest.tolist())

    dealt = seekers.select("group", "vector", "bound").repartition("group").sortWithinPartitions("group")
    return map_rows(dealt, widen, "group int, cell int, nearest double, furthest double")


def copies_for_groups(vectors: DataFrame, queries: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Queries with their group, and each vector once for every group in which it can be among the ``k`` best.

    Neither table may be empty.
    """
    spark = vectors.sparkSession
    head = vectors.agg(F.max(_norm("vector")).alias("largest"), F.count("*").alias("n")).first()
    number = min(MOST_PIVOTS, max(FEWEST_PIVOTS, isqrt(head["n"])))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(number).collect()
    pivots = np.unique(_lifted(np.array([row["vector"] for row in sample]), head["largest"]), axis=0)

    data = cut_lineage(_with_cells(vectors, pivots, head["largest"]))
    asked = cut_lineage(_with_cells(queries.dropDuplicates(["vec_id"]), pivots, None))
    counts = {row["cell"]: row["count"] for row in asked.groupBy("cell").count().collect()}
    # One row per pivot at most.
    places = F.broadcast(spark.createDataFrame(_groups_of_cells(counts, pivots), "cell int, first int, parts int"))
    group = (F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("parts"))).cast("int").alias("group")
    seekers = asked.join(places, "cell").select(group, "vec_id", "vector")

    central = F.row_number().over(Window.partitionBy("cell").orderBy("away", "vec_id"))
    first = data.withColumn("place", central).where(F.col("place") <= FIRST_COMPARED).join(places, "cell")
    first = first.select(F.explode(F.sequence("first", F.col("first") + F.col("parts") - 1)).alias("group"), "vec_id", "vector")
    found = _solved(seekers, first, k, 1).groupBy("query_id").agg(F.min("score").alias("bound"), F.count("*").alias("n"))
    bounds = found.where(F.col("n") >= k).select(F.col("query_id").alias("vec_id"), "bound")
    rings = _rings(seekers.join(bounds, "vec_id", "left"), pivots, head["largest"])
    inside = F.col("away").between(F.col("nearest"), F.col("furthest"))
    return seekers, data.join(rings, "cell").where(inside).select("group", "vec_id", "vector")


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the highest inner product per query.

    Both tables have ``vec_id`` and ``vector`` (integers of one dimension, stored as
    doubles). Ties go to the smaller ``vec_id``; rows with the query's own id are
    no candidates; queries that share an id count once.
    """
    n = vectors.count()
    if not n or queries.isEmpty():
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    seekers, copies = copies_for_groups(vectors, queries, k)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = _solved(seekers, copies, k, -(-n // VECTORS_TOGETHER)).withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
