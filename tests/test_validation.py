"""Validation runs: idempotent reruns, a kept baseline, examples that really offend, a stream equal to one pass."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from towerlens.operators import quality as dq
from towerlens.operators import validation as va
from towerlens.plans import validation


def test_validate_counter_batch_reruns_replace_their_rows(spark, medium_dir, tmp_path):
    root = str(tmp_path)
    first = sorted(r.anomaly_id for r in validation.validate_counter_batch(spark, medium_dir, "2024-06-03", root).collect())
    again = sorted(r.anomaly_id for r in validation.validate_counter_batch(spark, medium_dir, "2024-06-03", root).collect())
    assert first == again
    runs = spark.read.parquet(f"{root}/validation/runs").collect()
    assert len(runs) == 1 and runs[0].status == ("FAILURE" if first else "SUCCESS") and runs[0].anomalies == len(first)
    validation.validate_counter_batch(spark, medium_dir, "2024-06-10", root)
    assert {r.week_date.isoformat() for r in spark.read.parquet(f"{root}/validation/baseline").select("week_date").distinct().collect()} == {
        "2024-06-03",
        "2024-06-10",
    }


def test_examples_offend_their_anomaly(spark, medium_dir):
    out = validation.anomaly_examples(spark, medium_dir).collect()
    assert out
    per = {}
    for r in out:
        row = json.loads(r.row_json)
        per.setdefault(r.anomaly_id, 0)
        per[r.anomaly_id] += 1
        if r.check == "unique_key":
            assert row["cell_name"] == r.feature
        if r.check == "group_size":
            assert row["site_id"] == r.feature
    assert max(per.values()) <= va.EXAMPLES


# By week: whole weeks in order; or half of the cells of some weeks first, and older weeks last.
IN_ORDER = ["week_period <= 202252", "week_period > 202252 AND week_period <= 202352", "week_period > 202352"]
LATE = "week_period BETWEEN 202310 AND 202312"
SECOND_HALF = "week_period BETWEEN 202401 AND 202405 AND crc32(cell_name) % 2 = 1"
IN_PARTS = [f"NOT ({LATE}) AND NOT ({SECOND_HALF})", SECOND_HALF, LATE]


@pytest.mark.parametrize("arrivals", [IN_ORDER, IN_PARTS], ids=["in_order", "in_parts"])
def test_stream_validation_equals_one_pass(spark, medium_dir, tmp_path, arrivals):
    src = spark.read.parquet(os.path.join(medium_dir, "weekly_counters.parquet"))
    root = tempfile.mkdtemp(prefix="validate-data-", dir="/tmp")
    table = os.path.join(root, "weekly_counters.parquet")
    # Written one after another like exports.
    for part in arrivals:
        src.filter(part).coalesce(1).write.mode("append").parquet(table)
        time.sleep(1.1)
    for name in ("quality_rules", "site_cells"):
        spark.read.parquet(os.path.join(medium_dir, f"{name}.parquet")).write.parquet(os.path.join(root, f"{name}.parquet"))
    streamed = validation.stream_validate_counters(spark, root, folder=str(tmp_path / "s"), files_per_batch=1)
    rules = dq.load_rules(spark.read.parquet(os.path.join(medium_dir, "quality_rules.parquet")))
    inventory = spark.read.parquet(os.path.join(medium_dir, "site_cells.parquet")).select("cell_name")
    whole = va.anomaly_report(src, rules, inventory)
    key = ["week_date", "check", "feature", "observed", "description"]
    a = sorted(tuple(r) for r in streamed.select(*key).collect())
    b = sorted(tuple(r) for r in whole.select(*key).collect())
    assert a == b and len(a) > 0


def test_every_rule_runs_with_its_own_threshold(spark, medium_dir):
    """Thresholds changed so that nearly every rule must fail, then so that none of them can."""
    rows = spark.read.parquet(os.path.join(medium_dir, "weekly_counters.parquet")).filter("week_period BETWEEN 202420 AND 202424").cache()
    inventory = spark.read.parquet(os.path.join(medium_dir, "site_cells.parquet")).select("cell_name")
    rules = dq.load_rules(spark.read.parquet(os.path.join(medium_dir, "quality_rules.parquet")))
    strict = {
        "size_ratio": "2:3", "entity_turnover": "-1:-1", "group_size": "0", "type": "str", "pattern": "^nothing", "domain": "5G",
        "join_share": "1.1:site_cells.cell_name", "drift": "-1", "top_share": "0", "range": "1e12:", "outliers": "0", "presence": "1e12",
        "distinctness": "gt:2",
    }
    loose = {
        "size_ratio": ":", "entity_turnover": ":", "group_size": "1e9", "pattern": "", "join_share": "0:site_cells.cell_name",
        "drift": "2", "top_share": "1e12", "range": ":", "outliers": "1e9", "presence": "0", "distinctness": "gt:-1",
    }

    def failing(thresholds: dict[str, str]) -> set[int]:
        changed = [replace(r, threshold=thresholds[r.check]) for r in rules if r.check in thresholds]
        return {r.rule_id for r in va.anomaly_report(rows, changed, inventory).select("rule_id").distinct().collect()}

    assert failing(strict) == {r.rule_id for r in rules if r.check in strict}
    assert failing(loose) == set()


def test_running_outliers_follow_their_rule(spark):
    week = dt.date(2024, 1, 1)
    values = [1.0] * 12 + [9.0, 1.0]
    rows = [("A_L18_1", week + dt.timedelta(weeks=i), dt.datetime(2024, 1, 1), v) for i, v in enumerate(values)]
    history = spark.createDataFrame(rows, "cell_name string, week_date date, extracted_at timestamp, queue double")
    for threshold, found in (("3", [week + dt.timedelta(weeks=12)]), ("10", [])):
        rule = dq.Rule(20, "feature", "queue", "running_outliers", threshold)
        assert [r.week_date for r in va.running_report(history, [rule]).collect()] == found
