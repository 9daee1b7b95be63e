"""Validation runs of weekly counter batches: anomalies, example rows, run status and the kept baseline.

A batch is one week of ``weekly_counters``. It is checked against the data
contract in ``quality_rules`` and against the week before it: the stored
baseline when one exists, else the table's previous week. Reports, examples
and run rows are written partitioned by batch id with dynamic overwrite, so a
rerun of a batch replaces its own rows and leaves other batches alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from towerlens.operators import quality as dq
from towerlens.operators import validation as va
from towerlens.session import job_folder
from towerlens.sources import tables as tb
from towerlens.sources.sinks import cut_lineage
from towerlens.streaming.upsert import path_exists

TABLE = "weekly_counters"
NUMBERED_SCHEMA = va.REPORT_SCHEMA + ", anomaly_id string, batch_id string"


def _rules(spark: SparkSession, data_dir: str) -> list[dq.Rule]:
    return dq.load_rules(tb.read(spark, data_dir, "quality_rules"))


def _inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.site_cells(spark, data_dir).select("cell_name")


def _write(df: DataFrame, path: str, partition: str = "batch_id") -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)


def batch_id_of(week: Column) -> Column:
    """Batch id of a week: the table name and the week's date."""
    return F.concat(F.lit(f"{TABLE}-"), F.date_format(week, "yyyyMMdd"))


def validate_counter_batch(
    spark: SparkSession, data_dir: str, week: str | None = None, root: str | None = None
) -> DataFrame:
    """Validate one week of counters against the contract and the previous week, and record the run.

    Writes the numbered anomalies, up to five example rows per row-level
    anomaly, a SUCCESS or FAILURE run row, and keeps the week's rows as the
    baseline for the next run. Returns the run's anomalies.
    """
    base = f"{root}/validation" if root else job_folder(spark, "validation", data_dir)
    rows = tb.weekly(spark, data_dir)
    if week is None:
        # The newest week is one scalar read on the driver.
        week_d = rows.agg(F.max("week_date")).first()[0]
    else:
        week_d = dt.date.fromisoformat(week)
    batch = rows.filter(F.col("week_date") == F.lit(week_d))
    prev = None
    baseline = f"{base}/baseline"
    if path_exists(spark, baseline):
        stored = spark.read.parquet(baseline)
        last = stored.filter(F.col("week_date") < F.lit(week_d)).agg(F.max("week_date")).first()[0]
        if last is not None:
            prev = stored.filter(F.col("week_date") == F.lit(last)).select(*rows.columns)
    if prev is None:
        prev = rows.filter(F.col("week_date") == F.lit(week_d - dt.timedelta(days=7)))
    rules = _rules(spark, data_dir)
    inventory = _inventory(spark, data_dir)
    report = va.anomaly_report(prev.unionByName(batch), rules, inventory)
    report = report.unionByName(va.running_report(rows.filter(F.col("week_date") <= F.lit(week_d)), rules))
    report = report.filter(F.col("week_date") == F.lit(week_d))
    numbered = va.number_anomalies(report, batch_id_of(F.col("week_date")))
    _write(numbered, f"{base}/anomalies")
    # Read back with the report schema: a clean batch writes no data files.
    anomalies = spark.read.schema(NUMBERED_SCHEMA).parquet(f"{base}/anomalies").filter(
        F.col("batch_id") == F.lit(f"{TABLE}-{week_d:%Y%m%d}")
    )
    examples = va.anomaly_examples(batch, anomalies, rules, inventory).withColumn(
        "batch_id", F.lit(f"{TABLE}-{week_d:%Y%m%d}")
    )
    _write(examples, f"{base}/examples")
    count = anomalies.count()
    run = spark.createDataFrame(
        [(f"{TABLE}-{week_d:%Y%m%d}", week_d, count, "FAILURE" if count else "SUCCESS")],
        "batch_id string, week_date date, anomalies bigint, status string",
    ).withColumn("checked_at", F.current_timestamp())
    _write(run, f"{base}/runs")
    _write(batch, baseline, partition="week_date")
    return anomalies.select(
        "batch_id", "anomaly_id", "week_date", "check", "rule_id", "feature", "observed", "threshold", "description"
    )


def anomaly_examples(spark: SparkSession, data_dir: str, n: int = va.EXAMPLES) -> DataFrame:
    """Number every anomaly of every week as check-batch-date-n and attach up to n offending rows as JSON."""
    rows = tb.weekly(spark, data_dir)
    rules = _rules(spark, data_dir)
    inventory = _inventory(spark, data_dir)
    report = va.anomaly_report(rows, rules, inventory)
    # Stored once: both the examples and the result read the numbered report.
    numbered = cut_lineage(va.number_anomalies(report, batch_id_of(F.col("week_date"))))
    examples = va.anomaly_examples(rows, numbered, rules, inventory, n)
    return numbered.select("anomaly_id", "check", "feature").join(examples, on="anomaly_id").select(
        "anomaly_id", "check", "feature", "example", "row_json"
    )


def stream_validate_counters(
    spark: SparkSession, data_dir: str, folder: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Validate each newly arriving week of counters against the week before, as a restartable stream.

    A week may arrive in parts, late or after the week that follows it. Each micro-batch
    checks the weeks it brings, with their rows that came earlier, and the weeks right after
    them, whose comparison has changed. Reports are appended to a log partitioned by stream
    batch, together with the weeks they cover, and the newest report of a week counts; so the
    result is that of one pass over all rows, and a replay replaces its own output. Running
    outliers, which need every earlier week, are left to the ``running_kpi_outliers`` stream.
    """
    folder = folder or job_folder(spark, "stream_validate_counters", data_dir)
    seen_path, report_path, checked_path = f"{folder}/seen", f"{folder}/anomalies", f"{folder}/checked"
    rules = _rules(spark, data_dir)
    inventory = _inventory(spark, data_dir)

    def each(batch: DataFrame, batch_id: int) -> None:
        checked = batch.select("week_date").distinct()
        rows = batch
        if path_exists(spark, seen_path):
            seen = spark.read.parquet(seen_path).filter(F.col("stream_batch") != batch_id).drop("stream_batch")
            known = seen.select("week_date", F.lit(False).alias("new")).union(batch.select("week_date", F.lit(True)))
            # One row per week: the calendar bounds these tables.
            order = Window.orderBy("week_date")
            known = known.groupBy("week_date").agg(F.max("new").alias("new"))
            known = known.select("week_date", F.lag("week_date").over(order).alias("before"), (F.col("new") | F.lag("new", 1, False).over(order)).alias("due"))
            due = cut_lineage(known.where("due"))
            checked = due.select("week_date")
            wanted = due.select(F.explode(F.array("week_date", "before")).alias("week_date")).distinct()
            rows = seen.join(F.broadcast(wanted), on="week_date", how="left_semi").select(*batch.columns).unionByName(batch)
        report = va.anomaly_report(rows, rules, inventory).join(F.broadcast(checked), on="week_date", how="left_semi")
        numbered = va.number_anomalies(report, batch_id_of(F.col("week_date")))
        for table, path in ((numbered, report_path), (checked, checked_path), (batch, seen_path)):
            _write(table.withColumn("stream_batch", F.lit(batch_id)), path, partition="stream_batch")

    source = tb.stream_table(spark, data_dir, TABLE, tb.WEEKLY_SCHEMA, files_per_batch)
    query = (
        source.writeStream.foreachBatch(each)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema = NUMBERED_SCHEMA + ", stream_batch int"
    if not path_exists(spark, report_path):
        return spark.createDataFrame([], schema)
    newest = spark.read.parquet(checked_path).groupBy("week_date").agg(F.max("stream_batch").alias("stream_batch"))
    report = spark.read.schema(schema).parquet(report_path)
    return report.join(F.broadcast(newest), ["week_date", "stream_batch"], "left_semi")
