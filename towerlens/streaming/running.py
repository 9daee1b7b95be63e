"""Running per-entity outlier test: each value against the mean of the entity's earlier values.

The streamed test keeps, per cell, the count and mean of all values so far and the
place of the last one. New values that come after it continue from there. A value
that arrives late changes everything after it, so its cell, and only that, is
tested again from the stored values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from towerlens.sources.sinks import cut_lineage, replace_partitions
from towerlens.streaming.upsert import path_exists

OUTLIER_FACTOR = 3.0
MIN_HISTORY = 10

OUTPUT_SCHEMA = "cell_name string, week_date date, value double, prior_count long, prior_mean double"

# Stored values are split by cell into this many folders, so that a late value reads few of them.
BUCKETS = 16

# ``since`` is the batch that last tested the whole cell; what earlier ones found for it no longer counts.
STATE_SCHEMA = (
    "cell_name string, n long, mean double, last struct<week_date:date,extracted_at:timestamp,value:double>, "
    "since long, batch_id long, slot int"
)
VALUE_SCHEMA = "cell_name string, week_date date, extracted_at timestamp, value double, row_key long"


def _tested(values: DataFrame, k: float, min_count: int) -> DataFrame:
    """Adds ``prior_count``, ``prior_mean`` and ``far``; ``n`` values of mean ``mean`` came before all rows of a cell."""
    before = Window.partitionBy("cell_name").orderBy("week_date", "extracted_at", "value").rowsBetween(Window.unboundedPreceding, -1)
    count = F.col("n") + F.count("value").over(before)
    total = F.col("n") * F.col("mean") + F.coalesce(F.sum("value").over(before), F.lit(0.0))
    out = values.withColumns({"prior_count": count.cast("long"), "prior_mean": total / F.nullif(count, F.lit(0))})
    band = F.lit(k) * F.col("prior_mean")
    far = (F.col("value") > F.col("prior_mean") + band) | (F.col("value") < F.col("prior_mean") - band)
    return out.withColumn("far", (F.col("prior_count") > min_count) & far)


def running_outliers_batch(values: DataFrame, k: float = OUTLIER_FACTOR, min_count: int = MIN_HISTORY) -> DataFrame:
    """Values beyond ``k`` times the mean of more than ``min_count`` earlier values, over a table of
    (cell_name, week_date, extracted_at, value); every value, outlier or not, then joins the history.
    """
    fresh = values.withColumns({"n": F.lit(0), "mean": F.lit(0.0)})
    return _tested(fresh, k, min_count).filter("far").select("cell_name", "week_date", "value", "prior_count", "prior_mean")


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def cell_state(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """Count, mean and last place of every cell after the newest batch, or after the newest one ``before`` a batch."""
    state = _stored(spark, f"{folder}/state", STATE_SCHEMA)
    if before is not None:
        state = state.where(F.col("batch_id") < before)
    newest = state.agg(F.max("batch_id")).first()[0]
    return state.where(F.col("batch_id") == (-1 if newest is None else newest))


def _place(of: str = "") -> Column:
    return F.struct(*[F.col(of + c).alias(c) for c in ("week_date", "extracted_at", "value")])


def absorb_batch(batch: DataFrame, batch_id: int, folder: str, k: float = OUTLIER_FACTOR, min_count: int = MIN_HISTORY) -> None:
    """Test the values of one batch and bring the stored state up to date.

    ``batch`` holds ``VALUE_SCHEMA``, where ``row_key`` tells repeated rows from equal values.
    Every table is written by batch, and the state alternates between two slots, so
    a batch that is repeated after a failure finds the state it had and replaces its own rows.
    """
    spark = batch.sparkSession
    bucket = F.pmod(F.xxhash64("cell_name"), F.lit(BUCKETS)).cast("int")
    arrived = cut_lineage(batch.dropDuplicates().withColumns({"batch_id": F.lit(batch_id).cast("long"), "bucket": bucket}))
    replace_partitions(arrived, f"{folder}/values", ["batch_id", "bucket"])
    state = cell_state(spark, folder, before=batch_id).drop("batch_id", "slot")

    # A value is late if it isn't behind the last one; that covers repeated rows of earlier batches too.
    known = arrived.join(state, "cell_name", "left")
    late = cut_lineage(known.where(_place() <= F.col("last")).select("cell_name", "bucket").distinct())
    history = _stored(spark, f"{folder}/values", f"{VALUE_SCHEMA}, batch_id long, bucket int").where(F.col("batch_id") <= batch_id)
    again = (
        history.join(F.broadcast(late.select("bucket").distinct()), "bucket", "left_semi")
        .join(late, "cell_name", "left_semi")
        .dropDuplicates(["cell_name", "week_date", "extracted_at", "value", "row_key"])
        .select("cell_name", "week_date", "extracted_at", "value", F.lit(0).alias("n"), F.lit(0.0).alias("mean"), F.lit(batch_id).alias("since"))
    )
    onward = known.join(late, "cell_name", "left_anti").select(
        *("cell_name", "week_date", "extracted_at", "value"),
        F.coalesce("n", F.lit(0)).alias("n"),
        F.coalesce("mean", F.lit(0.0)).alias("mean"),
        F.coalesce("since", F.lit(batch_id)).alias("since"),
    )
    tested = cut_lineage(_tested(onward.union(again), k, min_count))
    found = tested.where("far").select("cell_name", "week_date", "value", "prior_count", "prior_mean", F.lit(batch_id).alias("batch_id"))
    replace_partitions(found, f"{folder}/outliers", ["batch_id"])

    count = F.any_value("n") + F.count("value")
    changed = tested.groupBy("cell_name").agg(
        count.alias("n"),
        ((F.any_value("n") * F.any_value("mean") + F.sum("value")) / count).alias("mean"),
        F.max(_place()).alias("last"),
        F.any_value("since").alias("since"),
    )
    now = changed.unionByName(state.join(changed, "cell_name", "left_anti"))
    now = now.withColumns({"batch_id": F.lit(batch_id).cast("long"), "slot": F.lit(batch_id % 2)})
    replace_partitions(now, f"{folder}/state", ["slot"])


def found_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """All outliers as of the newest batch."""
    found = _stored(spark, f"{folder}/outliers", f"{OUTPUT_SCHEMA}, batch_id long")
    since = cell_state(spark, folder).select("cell_name", "since")
    return found.join(since, "cell_name").where(F.col("batch_id") >= F.col("since")).drop("batch_id", "since")
