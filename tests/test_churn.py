"""Churn jobs: the cohort against SQL, split sizes per class, selection laws and a useful model."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from towerlens.operators import modelsearch as ms


@pytest.fixture(scope="module")
def large_dir(data_root):
    return os.path.join(data_root, "sf0.1")


def test_numpy_logistic_recovers_a_planted_rule():
    rnd = np.random.default_rng(5)
    x = rnd.normal(size=(400, 2))
    y = (x[:, 0] - 0.5 * x[:, 1] + rnd.normal(scale=0.3, size=400) > 0).astype(float)
    model = ms.fit_logistic(x, y)
    acc = ((ms.predict_logistic(model, x) >= 0.5) == (y == 1)).mean()
    assert acc > 0.9
    assert ms.roc_auc(np.array([0, 0, 1, 1.0]), np.array([0.1, 0.4, 0.35, 0.8])) == pytest.approx(0.75)
