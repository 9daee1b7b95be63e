"""Streamed upserts and running checks: equal to SQL, independent of batch splits, safe to restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F

from tests.oracle import assert_same, normalise
from towerlens.plans import streams
from towerlens.streaming import running


def _split_copy(spark, src_dir: str, table: str, order_col: str, parts: int) -> str:
    """Copy one table into a new folder as several files written one after another, like arriving exports."""
    root = tempfile.mkdtemp(prefix="stream-data-", dir="/tmp")
    df = spark.read.parquet(os.path.join(src_dir, f"{table}.parquet"))
    cuts = df.approxQuantile(order_col if order_col != "week_date" else "week_period", [i / parts for i in range(1, parts)], 0.0)
    col = F.col(order_col if order_col != "week_date" else "week_period")
    bounds = [None, *cuts, None]
    for i in range(parts):
        lo, hi = bounds[i], bounds[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (col > lo)
        if hi is not None:
            cond = cond & (col <= hi)
        df.filter(cond).coalesce(1).write.mode("append").parquet(os.path.join(root, f"{table}.parquet"))
        time.sleep(1.1)
    return root


def _rows(df):
    return normalise(df.toPandas(), df.columns)


def test_upsert_weekly_counters_matches_sql(spark, medium_dir, tmp_path):
    out = streams.upsert_weekly_counters(spark, medium_dir, folder=str(tmp_path / "weekly"))
    assert assert_same(out, medium_dir, streams.UPSERT_WEEKLY_COUNTERS_SQL) > 0


def test_upsert_weekly_counters_is_independent_of_batches(spark, medium_dir, tmp_path):
    whole = streams.upsert_weekly_counters(spark, medium_dir, folder=str(tmp_path / "one"))
    split_dir = _split_copy(spark, medium_dir, "weekly_counters", "week_date", 5)
    folder = str(tmp_path / "many")
    split = streams.upsert_weekly_counters(spark, split_dir, folder=folder, files_per_batch=2)
    assert _rows(split) == _rows(whole)
    again = streams.upsert_weekly_counters(spark, split_dir, folder=folder, files_per_batch=2)
    assert _rows(again) == _rows(whole)


def test_upsert_hourly_counters_matches_sql(spark, medium_dir, tmp_path):
    out = streams.upsert_hourly_counters(spark, medium_dir, folder=str(tmp_path / "hourly"))
    keys = out.groupBy("cell", "hour_date").count()
    assert keys.filter("count > 1").count() == 0
    # Keys whose latest extracts disagree may keep either row, so they are left out.
    raw = spark.read.parquet(os.path.join(medium_dir, "hourly_counters.parquet"))
    latest = raw.join(
        raw.groupBy("cell", "hour_date").agg(F.max("extract_ts").alias("extract_ts")), on=["cell", "hour_date", "extract_ts"]
    )
    fields = F.struct("controller", "code_elt_enodeb", "vendor", "l_thrp_bits_dl", "l_chmeas_prb_dl_used_avg")
    ties = (
        latest.groupBy("cell", "hour_date")
        .agg(F.count_distinct(fields).alias("n"))
        .filter("n > 1")
        .select("cell", "hour_date")
    )
    assert_same(out.join(ties, on=["cell", "hour_date"], how="left_anti"), medium_dir, streams.UPSERT_HOURLY_COUNTERS_SQL)


def test_running_outliers_match_sql_across_restart(spark, medium_dir, tmp_path):
    split_dir = _split_copy(spark, medium_dir, "weekly_counters", "week_date", 4)
    folder = str(tmp_path / "running")
    first = streams.running_kpi_outliers(spark, split_dir, folder=folder, files_per_batch=1)
    again = streams.running_kpi_outliers(spark, split_dir, folder=folder, files_per_batch=1)
    assert _rows(first) == _rows(again)
    assert_same(again, medium_dir, streams.RUNNING_KPI_OUTLIERS_SQL)
    batch = sorted(streams.running_kpi_outliers_batch(spark, medium_dir).collect())
    streamed = sorted(again.collect())
    assert [r[:4] for r in batch] == [r[:4] for r in streamed]
    assert all(abs(a.prior_mean - b.prior_mean) <= 1e-9 * abs(a.prior_mean) for a, b in zip(batch, streamed))


def test_running_state_continues_and_late_values_touch_their_cell_only(spark, tmp_path):
    # Made-up queue lengths of two cells over 20 weeks; the last batch brings a forgotten week of the first cell.
    day = dt.date(2024, 1, 1)
    stamp = dt.datetime(2024, 12, 1)
    rows = [(cell, day + dt.timedelta(weeks=i), stamp, 90.0 if i in (12, 15) else 10.0 + i % 3, i) for cell in "ab" for i in range(20)]
    late = rows.pop(3)
    folder = str(tmp_path / "state")
    for number, part in enumerate([rows[::2], [r for r in rows[1::2] if r[4] > 18], rows[1::2] + rows[:5], [late]]):
        batch = spark.createDataFrame(part, running.VALUE_SCHEMA)
        running.absorb_batch(batch, number, folder)
        before = running.found_outliers(spark, folder).collect()
        running.absorb_batch(batch, number, folder)  # repeated after a failure
        assert sorted(running.found_outliers(spark, folder).collect()) == sorted(before)
    whole = running.running_outliers_batch(spark.createDataFrame([*rows, late], running.VALUE_SCHEMA))
    assert _rows(running.found_outliers(spark, folder)) == _rows(whole) and whole.count() == 4
    state = {r["cell_name"]: r for r in running.cell_state(spark, folder).collect()}
    assert (state["a"]["n"], state["a"]["since"]) == (20, 3) and (state["b"]["n"], state["b"]["since"]) == (20, 2)
    values = [r[3] for r in rows if r[0] == "b"]
    assert abs(state["b"]["mean"] - sum(values) / len(values)) < 1e-12


def _arriving(spark, src_dir: str, table: str, order: str, newest_first: bool) -> str:
    """The table as four files that arrive by ``order`` or against it, named by a URI."""
    root = tempfile.mkdtemp(prefix="stream-data-", dir="/tmp")
    rows = spark.read.parquet(os.path.join(src_dir, f"{table}.parquet"))
    seconds = F.unix_micros(order)
    cuts = rows.select(seconds.cast("double").alias("t")).approxQuantile("t", [0.25, 0.5, 0.75], 0.0)
    part = sum((seconds > c).cast("int") for c in cuts)
    for i in sorted(range(4), reverse=newest_first):
        rows.filter(part == i).coalesce(1).write.mode("append").parquet(os.path.join(root, f"{table}.parquet"))
        time.sleep(1.1)
    return f"file://{root}"


def test_counters_are_loaded_behind_the_contract(spark, medium_dir, odd_dir, tmp_path):
    for name, folder in (("medium", medium_dir), ("odd", odd_dir)):
        held = streams.load_checked_counters(spark, folder, folder=str(tmp_path / name))
        assert assert_same(held, folder, streams.LOAD_CHECKED_COUNTERS_SQL) > 0
        assert [f.simpleString() for f in held.schema.fields][3:] == ["copies:bigint", "broken_rules:array<bigint>"]


def test_faulty_counters_never_replace_good_ones(spark, odd_dir, tmp_path):
    # Made-up exports of one cell: a good value, then a later one out of range, repeated, and a marker for a missing value.
    at = dt.datetime(2024, 1, 9)
    good = {"week_period": 202402, "week_date": dt.date(2024, 1, 8), "cell_name": "S_L18_1", "cell_tech": "4G", "cell_band": "L1800",
            "site_id": "S", "average_prb_load_dl": 50.0, "average_active_users": 3.0, "extracted_at": at}
    late = good | {"average_prb_load_dl": 170.0, "extracted_at": at + dt.timedelta(days=1)}
    marked = good | {"cell_name": "S_L18_2", "average_throughput_dl_kbps": -1.0}
    lost = good | {"cell_name": "T_L18_3", "average_active_users": float("nan")}
    exports = [good, late, late, marked, lost]
    spark.read.parquet(f"{odd_dir}/quality_rules.parquet").write.parquet(f"{tmp_path}/a/quality_rules.parquet")
    spark.read.parquet(f"{odd_dir}/quality_rules.parquet").write.parquet(f"{tmp_path}/b/quality_rules.parquet")
    results = []
    for name, order in (("a", exports), ("b", exports[::-1])):
        for row in order:
            values = [tuple(row.get(c) for c in streams.tb.WEEKLY_SCHEMA.names)]
            spark.createDataFrame(values, streams.tb.WEEKLY_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}/weekly_counters.parquet")
        for _ in range(2):
            held = streams.load_checked_counters(spark, f"{tmp_path}/{name}", f"{tmp_path}/{name}/out", files_per_batch=2)
        found = sorted((r["cell_name"], r["copies"], r["broken_rules"]) for r in held.collect())
        assert found == [("S_L18_1", 2, [18]), ("T_L18_3", 1, [8, 23])]
        clean = spark.read.parquet(f"{tmp_path}/{name}/out/table")
        results.append(sorted((r["cell_name"], r["average_prb_load_dl"], r["average_throughput_dl_kbps"]) for r in clean.collect()))
    assert results[0] == results[1] == [("S_L18_1", 50.0, None), ("S_L18_2", 50.0, None)]
