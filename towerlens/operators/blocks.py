"""Comparison of every point with every other one, in blocks.

Both sides are gathered in rows of about a thousand points. A task compares one block with
all others by matrix products and returns only what it found for each point, so the work
grows with the square of the points, but neither memory nor the rows between tasks do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POINTS_TOGETHER = 1000
# Squared distances this close to the limit are computed again, coordinate by coordinate.
DOUBT = 1e-9


class Block(NamedTuple):
    """Points with their ids ``a``, coordinates ``x`` (one row each) and a value ``v`` of any meaning."""

    a: np.ndarray
    x: np.ndarray
    v: np.ndarray


def within(x: np.ndarray, y: np.ndarray, radius: float) -> np.ndarray:
    """Which rows of ``x`` and ``y`` lie no further apart than the radius, as a matrix."""
    limit = radius * radius
    away = (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T)
    near = away <= limit
    i, j = np.nonzero(np.abs(away - limit) <= DOUBT * (1 + limit))
    exact = np.zeros(len(i))
    for column in range(x.shape[1]):
        exact += (x[i, column] - y[j, column]) ** 2
    near[i, j] = exact <= limit
    return near


def _blocks(points: DataFrame) -> DataFrame:
    count = max(1, -(-points.count() // POINTS_TOGETHER))
    dealt = points.withColumn("block", F.pmod(F.xxhash64("a"), F.lit(count))).repartition(count, "block")
    rows = dealt.groupBy("block").agg(F.collect_list(F.struct("a", "x", "v")).alias("p"))
    return rows.select("block", F.col("p.a").alias("a"), F.flatten("p.x").alias("x"), F.col("p.v").alias("v"))


def against_all(
    points: DataFrame, others: DataFrame, compute: Callable[[Block, Iterator[Block]], pd.DataFrame], schema: str
) -> DataFrame:
    """``compute`` for every block of ``points`` with the blocks of ``others``; both have the columns a, x and v.

    It may be called several times for a block, each time with a part of the others.
    """
    other = _blocks(others).drop("block").toDF("other_a", "other_x", "other_v")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for _, same in groupby(rows, key=lambda row: row.block):
            first = next(same)
            block = Block(first.a, first.x.reshape(len(first.a), -1), first.v)
            rest = (Block(r.other_a, r.other_x.reshape(len(r.other_a), -1), r.other_v) for r in chain([first], same))
            yield compute(block, rest)

    return _blocks(points).crossJoin(F.broadcast(other)).mapInPandas(run, schema)
