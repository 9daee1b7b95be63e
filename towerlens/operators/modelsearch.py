"""Cross-validated model search run as one Spark job over the grid of (candidate, fold) fits.

Search loops fit many small models on a training set whose size is capped by
construction (a fixed number of rows per class). That set is broadcast once;
each task of a ``mapInPandas`` over the grid fits one logistic regression by
Newton steps in NumPy and scores its held-out fold, so a whole search step is a
single parallel job instead of one Spark job per fit.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RIDGE = 1e-6
NEWTON_STEPS = 50


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Standardise x, then fit an intercept-plus-weights logistic regression by Newton's method."""
    mu = x.mean(axis=0)
    sd = x.std(axis=0)
    sd[sd == 0] = 1.0
    z = np.column_stack([np.ones(len(x)), (x - mu) / sd])
    w = np.zeros(z.shape[1])
    for _ in range(NEWTON_STEPS):
        p = 1.0 / (1.0 + np.exp(-np.clip(z @ w, -35, 35)))
        g = z.T @ (p - y) + RIDGE * w
        h = (z * (p * (1 - p))[:, None]).T @ z + RIDGE * np.eye(z.shape[1])
        step = np.linalg.lstsq(h, g, rcond=None)[0]
        w -= step
        if np.max(np.abs(step)) < 1e-10:
            break
    return mu, sd, w


def predict_logistic(model: tuple[np.ndarray, np.ndarray, np.ndarray], x: np.ndarray) -> np.ndarray:
    mu, sd, w = model
    z = np.column_stack([np.ones(len(x)), (x - mu) / sd])
    return 1.0 / (1.0 + np.exp(-np.clip(z @ w, -35, 35)))


def roc_auc(y: np.ndarray, p: np.ndarray) -> float:
    """Area under the ROC curve by the rank-sum formula; ties share ranks. NaN with one class."""
    pos, neg = int(y.sum()), int(len(y) - y.sum())
    if pos == 0 or neg == 0:
        return float("nan")
    ranks = pd.Series(p).rank(method="average").to_numpy()
    return float((ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg))


def cv_logistic(
    spark: SparkSession, train: DataFrame, feature_sets: list[list[str]], label: str, fold: str, max_rows: int
) -> list[dict[str, float]]:
    """Mean held-out accuracy and ROC AUC of each feature set over the folds of ``train``.

    ``train`` must hold at most ``max_rows`` rows (checked); it is broadcast to
    the tasks of the grid.
    """
    cols = sorted({c for fs in feature_sets for c in fs})
    n = train.count()
    if n > max_rows:
        raise ValueError(f"training set has {n} rows, above the bound of {max_rows} for a broadcast search")
    pdf = train.select(*cols, label, fold).toPandas()
    shared = spark.sparkContext.broadcast(pdf)
    folds = sorted(pdf[fold].unique().tolist())
    tasks = [(i, json.dumps(fs), int(k)) for i, fs in enumerate(feature_sets) for k in folds]
    grid = spark.createDataFrame(tasks, "set_id int, features string, fold int").repartition(
        max(1, min(len(tasks), spark.sparkContext.defaultParallelism))
    )

    def run(batches):
        data = shared.value
        for b in batches:
            out = []
            for set_id, feats, k in zip(b["set_id"], b["features"], b["fold"]):
                fs = json.loads(feats)
                tr, te = data[data[fold] != k], data[data[fold] == k]
                if len(te) == 0 or len(tr) == 0 or tr[label].nunique() < 2:
                    continue
                model = fit_logistic(tr[fs].to_numpy(float), tr[label].to_numpy(float))
                p = predict_logistic(model, te[fs].to_numpy(float))
                y = te[label].to_numpy(float)
                out.append((set_id, float(((p >= 0.5) == (y == 1)).mean()), roc_auc(y, p)))
            yield pd.DataFrame(out, columns=["set_id", "accuracy", "roc_auc"])

    scores = grid.mapInPandas(run, "set_id int, accuracy double, roc_auc double")
    # One row per feature set: a handful of scores come back to the driver.
    agg = scores.groupBy("set_id").agg(
        F.avg("accuracy").alias("accuracy"), F.avg(F.when(~F.isnan("roc_auc"), F.col("roc_auc"))).alias("roc_auc")
    ).collect()
    shared.unpersist()
    by_id = {r.set_id: {"accuracy": r.accuracy, "roc_auc": r.roc_auc} for r in agg}
    return [by_id.get(i, {"accuracy": float("nan"), "roc_auc": float("nan")}) for i in range(len(feature_sets))]
