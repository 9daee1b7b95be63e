"""Reading the operator tables and the cleaning steps most jobs share.

Every job reads a folder holding one Parquet dataset per table
(``<folder>/<table>.parquet``). Cleaning is expressed as column expressions so
that Catalyst keeps it inside the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from towerlens.functions.codes import site_key
from towerlens.functions.geo import haversine_km

# The seven double KPI columns of the weekly counter panel, in table order.
KPI_COLUMNS = [
    "total_voice_traffic_kerlangs",
    "total_data_traffic_dl_gb",
    "total_data_traffic_ul_gb",
    "average_throughput_dl_kbps",
    "average_number_of_users_in_queue",
    "average_prb_load_dl",
    "average_active_users",
]

DATA = "total_data_traffic_dl_gb"
DATA_UL = "total_data_traffic_ul_gb"
VOICE = "total_voice_traffic_kerlangs"
THROUGHPUT = "average_throughput_dl_kbps"
QUEUE = "average_number_of_users_in_queue"
PRB = "average_prb_load_dl"
USERS = "average_active_users"

# Missing-value markers of the counter exports: -1 throughput and 9999 data.
THROUGHPUT_SENTINEL = -1.0
DATA_SENTINEL = 9999.0

WEEKLY_SCHEMA = T.StructType(
    [
        T.StructField("week_period", T.IntegerType()),
        T.StructField("week_date", T.DateType()),
        T.StructField("cell_name", T.StringType()),
        T.StructField("cell_tech", T.StringType()),
        T.StructField("cell_band", T.StringType()),
        T.StructField("site_id", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in KPI_COLUMNS]
    + [T.StructField("extracted_at", T.TimestampType())]
)

QCI_COLUMNS = [f"l_traffic_activeuser_dl_qci_{i}" for i in range(2, 10)]

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("hour_date", T.TimestampType()),
        T.StructField("controller", T.StringType()),
        T.StructField("code_elt_enodeb", T.StringType()),
        T.StructField("cell", T.StringType()),
        T.StructField("localcell_id", T.IntegerType()),
        T.StructField("frequency_band", T.IntegerType()),
        T.StructField("duplex", T.StringType()),
        T.StructField("vendor", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in QCI_COLUMNS]
    + [
        T.StructField(c, T.DoubleType())
        for c in [
            "dl_bufferusers_avg",
            "dl_voicetime_ratio",
            "l_thrp_bits_dl",
            "l_thrp_bits_ul",
            "l_chmeas_prb_dl_avail",
            "l_chmeas_prb_dl_used_avg",
        ]
    ]
    + [T.StructField("extract_ts", T.TimestampType())]
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, base: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def null_nan(col: str | Column) -> Column:
    """NaN as SQL NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def nan_to_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replace NaN with NULL in the given double columns (all KPI columns by default)."""
    cols = [c for c in (cols or KPI_COLUMNS) if c in df.columns]
    return df.withColumns({c: null_nan(c) for c in cols})


def null_sentinels(df: DataFrame, throughput: bool = True, data: bool = True) -> DataFrame:
    """Replace the export markers (-1 throughput, 9999 data) with NULL."""
    out = {}
    if throughput and THROUGHPUT in df.columns:
        out[THROUGHPUT] = F.when(F.col(THROUGHPUT) == THROUGHPUT_SENTINEL, None).otherwise(F.col(THROUGHPUT))
    if data and DATA in df.columns:
        out[DATA] = F.when(F.col(DATA) == DATA_SENTINEL, None).otherwise(F.col(DATA))
    return df.withColumns(out) if out else df


def clean_counters(
    df: DataFrame, dedupe: bool = True, throughput_sentinel: bool = False, data_sentinel: bool = False
) -> DataFrame:
    """Weekly counters with exact repeated rows dropped and NaN as NULL.

    Sentinel markers are turned into NULL only when asked, because several
    checks must see them as ordinary values.
    """
    out = df.dropDuplicates() if dedupe else df
    out = nan_to_null(out)
    if throughput_sentinel or data_sentinel:
        out = null_sentinels(out, throughput=throughput_sentinel, data=data_sentinel)
    return out


def weekly(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "weekly_counters")


def site_cells(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "site_cells")


def distinct_periods(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of a period column with their order index and the newest value.

    The table holds one row per period (weeks, snapshot dates), so the global
    window runs over a handful of rows, never over the data itself.
    """
    w = Window.orderBy(col)
    return (
        df.select(col)
        .distinct()
        .withColumn("_idx", F.row_number().over(w))
        .withColumn("_prev", F.lag(col).over(w))
        .withColumn("_newest", F.max(col).over(Window.partitionBy()))
        .withColumn("_first", F.min(col).over(Window.partitionBy()))
    )


def with_period_facts(df: DataFrame, col: str) -> DataFrame:
    """Attach ``_idx``, ``_prev``, ``_newest`` and ``_first`` of a period column.

    The distinct-period table is bounded by the calendar, so it is broadcast
    and joined on the period itself: an equi-join, never a theta join.
    """
    return df.join(F.broadcast(distinct_periods(df, col)), on=col, how="inner")


def newest_snapshot(cells: DataFrame, within_days: int = 0) -> DataFrame:
    """Inventory rows of the newest snapshot (or within ``within_days`` of it).

    The newest date is found on the small table of distinct snapshot dates and
    applied by a broadcast semi join, so no value passes through the driver and
    a table partitioned by snapshot date is pruned.
    """
    dates = distinct_periods(cells, "snapshot_date")
    keep = dates.filter(F.col("snapshot_date") >= F.date_sub(F.col("_newest"), within_days)).select("snapshot_date")
    return cells.join(F.broadcast(keep), on="snapshot_date", how="left_semi")


def site_points(cells: DataFrame) -> DataFrame:
    """One point per site from the newest snapshot.

    Site key = upper-cased trimmed ``site_id``; the point is the smallest
    (latitude, longitude) pair among the site's rows with both coordinates.
    """
    rows = newest_snapshot(cells).filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return (
        rows.groupBy(site_key("site_id").alias("site"))
        .agg(F.min(F.struct("latitude", "longitude")).alias("p"))
        .select("site", F.col("p.latitude").alias("lat"), F.col("p.longitude").alias("lon"))
    )


def site_regions(cells: DataFrame, exact_key: bool = False) -> DataFrame:
    """Smallest non-null region per site in the newest snapshot.

    Keyed by the upper-cased trimmed site id, or by the exact stored id.
    """
    key = F.col("site_id") if exact_key else site_key("site_id")
    return (
        newest_snapshot(cells)
        .filter(F.col("region").isNotNull())
        .groupBy(key.alias("site"))
        .agg(F.min("region").alias("region"))
    )


def distance_expr(a_lat: str, a_lon: str, b_lat: str, b_lon: str) -> Column:
    return haversine_km(a_lat, a_lon, b_lat, b_lon)


def stream_table(spark: SparkSession, base: str, name: str, schema: T.StructType | None = None, files_per_batch: int | None = None) -> DataFrame:
    """A table read as a file stream with an explicit schema.

    A table stored as one Parquet file is streamed from its folder with a file
    name filter; a table stored as a folder of files is streamed directly. The
    path may be in any file system that Spark reads.
    """
    path = table_path(base, name)
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(location).isDirectory():
        return reader.parquet(path)
    folder, _, file = path.rpartition("/")
    return reader.option("pathGlobFilter", file).parquet(folder or ("/" if path.startswith("/") else "."))
