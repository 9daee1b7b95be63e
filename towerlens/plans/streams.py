"""Streamed loads and checks of counter exports: keyed upserts and the running outlier test.

Every job reads its table as a file stream with an explicit schema and keeps
its table, state and checkpoint under the job folder of that input, so a rerun
or a restart after a failure resumes where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from towerlens.operators import quality as dq
from towerlens.session import job_folder
from towerlens.sources import tables as tb
from towerlens.sources.sinks import replace_partitions
from towerlens.streaming import running, upsert


def normalise_weekly(rows: DataFrame) -> DataFrame:
    """NaN in any KPI, -1 throughput and 9999 downlink data as null; other values kept."""
    out = tb.nan_to_null(rows)
    return tb.null_sentinels(out, throughput=True, data=True)


def weekly_order() -> list:
    """Latest export first, then the most populated row, then the largest downlink volume."""
    filled = sum((F.col(c).isNotNull().cast("int") for c in tb.KPI_COLUMNS), F.lit(0))
    return [F.col("extracted_at").desc(), filled.desc(), F.col(tb.DATA).desc_nulls_last()]


def upsert_weekly_counters(
    spark: SparkSession, data_dir: str, folder: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Load weekly counter exports into a clean table keyed by cell and week; later exports replace earlier ones."""
    folder = folder or job_folder(spark, "weekly_counters_clean", data_dir)
    table, checkpoint = upsert.table_dir(folder)
    source = normalise_weekly(tb.stream_table(spark, data_dir, "weekly_counters", tb.WEEKLY_SCHEMA, files_per_batch))
    upsert.run_upsert(source, table, checkpoint, ["cell_name", "week_date"], weekly_order(), "week_date")
    cols = [f.name for f in tb.WEEKLY_SCHEMA.fields]
    return spark.read.parquet(table).select(*cols)


def load_checked_counters(
    spark: SparkSession, data_dir: str, folder: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Load weekly counters behind a quality gate, and return the rows that were held back.

    Rows that break a rule of the data contract are quarantined whole, as they arrived, with
    the rules they break; the others are merged into the clean table like those of
    :func:`upsert_weekly_counters`. So a row at fault never replaces a good one, however late
    its export. Both tables are the same for any order and split of the exports, and a batch
    that is repeated after a failure replaces its own quarantined rows.
    """
    folder = folder or job_folder(spark, "weekly_counters_checked", data_dir)
    table, checkpoint = upsert.table_dir(folder)
    held = f"{folder}/quarantine"
    rules = dq.load_rules(tb.read(spark, data_dir, "quality_rules"))
    cols = tb.WEEKLY_SCHEMA.names

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = normalise_weekly(batch.withColumn("arrived", F.struct(*cols)))
        rows = rows.withColumn("broken_rules", dq.broken_rules(rows, rules))
        faulty = F.size("broken_rules") > 0
        kept = rows.where(faulty).select("arrived.*", "broken_rules", F.lit(batch_id).alias("stream_batch"))
        replace_partitions(kept, held, ["stream_batch"])
        upsert.merge_into(rows.where(~faulty).select(*cols), table, ["cell_name", "week_date"], weekly_order(), "week_date")

    query = (
        tb.stream_table(spark, data_dir, "weekly_counters", tb.WEEKLY_SCHEMA, files_per_batch)
        .writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # A schema is given because a table without faulty rows holds no files.
    schema = StructType([*tb.WEEKLY_SCHEMA.fields, StructField("broken_rules", ArrayType(LongType())), StructField("stream_batch", LongType())])
    found = spark.read.schema(schema).parquet(held) if upsert.path_exists(spark, held) else spark.createDataFrame([], schema)
    copies = found.groupBy(*cols, "broken_rules").agg(F.count("*").alias("copies"))
    return copies.select("cell_name", "week_date", "extracted_at", "copies", "broken_rules")


HOURLY_COLUMNS = [
    "cell",
    "hour_date",
    "controller",
    "code_elt_enodeb",
    "vendor",
    "l_thrp_bits_dl",
    "l_chmeas_prb_dl_used_avg",
    "extract_ts",
]


def upsert_hourly_counters(
    spark: SparkSession, data_dir: str, folder: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Load hourly vendor counters into a table keyed by cell and hour, the latest extract winning.

    The table is partitioned by day, so the busiest controller's rows spread
    over every day's partition instead of one.
    """
    folder = folder or job_folder(spark, "hourly_counters_clean", data_dir)
    table, checkpoint = upsert.table_dir(folder)
    source = tb.stream_table(spark, data_dir, "hourly_counters", tb.HOURLY_SCHEMA, files_per_batch)
    source = source.withColumn("day", F.to_date("hour_date"))
    upsert.run_upsert(source, table, checkpoint, ["cell", "hour_date"], [F.col("extract_ts").desc()], "day")
    return spark.read.parquet(table).select(*HOURLY_COLUMNS)


def queue_values(rows: DataFrame, *more: str) -> DataFrame:
    """Queued-user values per cell: NaN, null and -1 skipped."""
    v = tb.null_nan(tb.QUEUE)
    return rows.select("cell_name", "week_date", "extracted_at", v.alias("value"), *more).filter(
        F.col("value").isNotNull() & (F.col("value") != -1.0)
    )


def running_kpi_outliers(
    spark: SparkSession, data_dir: str, folder: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Per-cell running outlier test on queued users against the mean of earlier values, over streamed exports.

    The count and mean of every cell are stored between batches and runs, so an
    export is only compared with its cells' state. Values may arrive in any order: a
    late one has its own cell tested again.
    """
    folder = folder or job_folder(spark, "running_kpi_outliers", data_dir)

    def each(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("row_key", F.xxhash64(*tb.WEEKLY_SCHEMA.names))
        running.absorb_batch(queue_values(keyed, "row_key"), batch_id, folder)

    query = (
        tb.stream_table(spark, data_dir, "weekly_counters", tb.WEEKLY_SCHEMA, files_per_batch)
        .writeStream.foreachBatch(each)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return running.found_outliers(spark, folder)


def running_kpi_outliers_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running outlier test over the whole table in one batch pass."""
    rows = tb.weekly(spark, data_dir).dropDuplicates()
    return running.running_outliers_batch(queue_values(rows))


UPSERT_WEEKLY_COUNTERS_SQL = """
WITH n AS (
  SELECT week_period, week_date, cell_name, cell_tech, cell_band, site_id,
    CASE WHEN isnan(total_voice_traffic_kerlangs) THEN NULL ELSE total_voice_traffic_kerlangs END AS total_voice_traffic_kerlangs,
    CASE WHEN isnan(total_data_traffic_dl_gb) OR total_data_traffic_dl_gb = 9999 THEN NULL ELSE total_data_traffic_dl_gb END
      AS total_data_traffic_dl_gb,
    CASE WHEN isnan(total_data_traffic_ul_gb) THEN NULL ELSE total_data_traffic_ul_gb END AS total_data_traffic_ul_gb,
    CASE WHEN isnan(average_throughput_dl_kbps) OR average_throughput_dl_kbps = -1 THEN NULL ELSE average_throughput_dl_kbps END
      AS average_throughput_dl_kbps,
    CASE WHEN isnan(average_number_of_users_in_queue) THEN NULL ELSE average_number_of_users_in_queue END
      AS average_number_of_users_in_queue,
    CASE WHEN isnan(average_prb_load_dl) THEN NULL ELSE average_prb_load_dl END AS average_prb_load_dl,
    CASE WHEN isnan(average_active_users) THEN NULL ELSE average_active_users END AS average_active_users,
    extracted_at
  FROM weekly_counters),
r AS (
  SELECT *, row_number() OVER (PARTITION BY cell_name, week_date ORDER BY extracted_at DESC,
    (CAST(total_voice_traffic_kerlangs IS NOT NULL AS INT) + CAST(total_data_traffic_dl_gb IS NOT NULL AS INT)
     + CAST(total_data_traffic_ul_gb IS NOT NULL AS INT) + CAST(average_throughput_dl_kbps IS NOT NULL AS INT)
     + CAST(average_number_of_users_in_queue IS NOT NULL AS INT) + CAST(average_prb_load_dl IS NOT NULL AS INT)
     + CAST(average_active_users IS NOT NULL AS INT)) DESC, total_data_traffic_dl_gb DESC NULLS LAST,
    total_data_traffic_ul_gb, average_throughput_dl_kbps, average_number_of_users_in_queue, average_prb_load_dl,
    average_active_users, total_voice_traffic_kerlangs, site_id, cell_band, cell_tech) AS rn
  FROM n)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
"""

UPSERT_HOURLY_COUNTERS_SQL = """
WITH latest AS (
  SELECT * FROM hourly_counters h
  WHERE extract_ts = (SELECT max(extract_ts) FROM hourly_counters x WHERE x.cell = h.cell AND x.hour_date = h.hour_date)),
ties AS (
  SELECT cell, hour_date FROM latest GROUP BY cell, hour_date
  HAVING count(DISTINCT {'c': controller, 'e': code_elt_enodeb, 'v': vendor, 't': l_thrp_bits_dl,
                         'p': l_chmeas_prb_dl_used_avg}) > 1)
SELECT DISTINCT cell, hour_date, controller, code_elt_enodeb, vendor, l_thrp_bits_dl, l_chmeas_prb_dl_used_avg, extract_ts
FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM ties t WHERE t.cell = l.cell AND t.hour_date = l.hour_date)
"""

RUNNING_KPI_OUTLIERS_SQL = """
WITH v AS (
  SELECT cell_name, week_date, extracted_at, average_number_of_users_in_queue AS value
  FROM (SELECT DISTINCT * FROM weekly_counters)
  WHERE average_number_of_users_in_queue IS NOT NULL AND NOT isnan(average_number_of_users_in_queue)
    AND average_number_of_users_in_queue <> -1),
w AS (
  SELECT *, count(value) OVER p AS prior_count, avg(value) OVER p AS prior_mean FROM v
  WINDOW p AS (PARTITION BY cell_name ORDER BY week_date, extracted_at, value ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT cell_name, week_date, value, prior_count, prior_mean FROM w
WHERE prior_count > 10 AND (value > prior_mean + 3 * prior_mean OR value < prior_mean - 3 * prior_mean)
"""

# For a contract with these rules: cell names start with their site and are present, 3G or 4G cells on known
# bands, no negative volumes or speeds, loads of 0 to 100, and users counted on L1800 and L2600.
LOAD_CHECKED_COUNTERS_SQL = """
WITH n AS (
  SELECT *,
    CASE WHEN isnan(total_data_traffic_dl_gb) OR total_data_traffic_dl_gb = 9999 THEN NULL ELSE total_data_traffic_dl_gb END AS dl,
    CASE WHEN isnan(average_throughput_dl_kbps) OR average_throughput_dl_kbps = -1 THEN NULL ELSE average_throughput_dl_kbps END AS speed,
    CASE WHEN isnan(average_prb_load_dl) THEN NULL ELSE average_prb_load_dl END AS prb,
    CASE WHEN isnan(average_active_users) THEN NULL ELSE average_active_users END AS users
  FROM weekly_counters),
b AS (
  SELECT *, list_filter([
    CASE WHEN cell_name IS NULL THEN 7 END,
    CASE WHEN NOT starts_with(trim(cell_name), coalesce(site_id, '') || '_') THEN 8 END,
    CASE WHEN cell_tech IS NULL OR cell_tech NOT IN ('3G', '4G') THEN 9 END,
    CASE WHEN cell_band IS NULL
      OR cell_band NOT IN ('U900', 'U2100', 'L700', 'L800', 'L1500', 'L1800', 'L2100', 'L2600', 'T2300') THEN 10 END,
    CASE WHEN dl < 0 THEN 15 END,
    CASE WHEN prb < 0 OR prb > 100 THEN 18 END,
    CASE WHEN speed < 0 THEN 19 END,
    CASE WHEN cell_band IN ('L1800', 'L2600') AND users IS NULL THEN 23 END], lambda x: x IS NOT NULL) AS broken_rules
  FROM n)
SELECT cell_name, week_date, extracted_at, count(*) AS copies, any_value(broken_rules)::BIGINT[] AS broken_rules
FROM b WHERE len(broken_rules) > 0
GROUP BY week_period, week_date, cell_name, cell_tech, cell_band, site_id, total_voice_traffic_kerlangs,
  total_data_traffic_dl_gb, total_data_traffic_ul_gb, average_throughput_dl_kbps, average_number_of_users_in_queue,
  average_prb_load_dl, average_active_users, extracted_at
"""
