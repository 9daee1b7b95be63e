"""Site segmentation jobs: feature vectors, principal components, k-means, density clusters and mean shift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlens.operators import clustering as cl
from towerlens.operators.densitysweep import density_sweep
from towerlens.sources import tables as tb
from towerlens.sources.sinks import cut_lineage

# Canonical bands whose share of a site's cells is a feature, in presentation order.
SHARE_BANDS = ["U900", "U2100", "L700", "L800", "L1500", "L1800", "L2100", "L2600", "T2300"]
FEATURES = ["cells", *tb.KPI_COLUMNS, *[f"share_{b}" for b in SHARE_BANDS], "share_4g"]
PCA_COMPONENTS = 7
KS = list(range(2, 11))
DBSCAN_EPS = 0.3
DBSCAN_MIN_POINTS = 5
SWEEP_RADII = [0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0, 1.2, 1.4, 1.5]
SWEEP_MIN_POINTS = [2, 3]
BANDWIDTHS = [0.2, 0.3, 0.4, 0.5]


def feature_vectors(rows: DataFrame) -> DataFrame:
    """Long (site_id, feature, value): cell count, KPI means and band and 4G shares, scaled and filled."""
    rows = rows.filter(F.col("site_id").isNotNull())
    kinds = {f"share_{b}": F.col("cell_band") == b for b in SHARE_BANDS} | {"share_4g": F.col("cell_tech") == "4G"}
    # One row per cell of a site first, so that counting cells needs no copy of the rows for each share.
    per_cell = rows.groupBy("site_id", "cell_name").agg(
        *[F.sum(c).alias(c) for c in tb.KPI_COLUMNS],
        *[F.count(c).alias(f"_n_{c}") for c in tb.KPI_COLUMNS],
        *[F.bool_or(is_kind).alias(share) for share, is_kind in kinds.items()],
    )
    cells = F.count("cell_name")
    per_site = per_cell.groupBy("site_id").agg(
        cells.cast("double").alias("cells"),
        *[F.try_divide(F.sum(c), F.sum(f"_n_{c}")).alias(c) for c in tb.KPI_COLUMNS],
        *[(F.count(F.when(F.col(share), F.col("cell_name"))) / cells).alias(share) for share in kinds],
    )
    long = per_site.select("site_id", *FEATURES).unpivot(["site_id"], FEATURES, "feature", "raw")
    return cl.minmax_fill(long)


def site_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, a scaled feature vector of cell count, mean KPIs and band and technology shares."""
    # Repeated rows and all rows of a site's cell meet in one task, so the counters are moved only once.
    counters = tb.weekly(spark, data_dir).repartition("site_id", "cell_name")
    return feature_vectors(tb.clean_counters(counters))


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.wide(site_feature_vectors(spark, data_dir), FEATURES)


def pca_site_projection(spark: SparkSession, data_dir: str, k: int = PCA_COMPONENTS) -> DataFrame:
    """Share of variance explained by the leading principal components of the site vectors."""
    vectors = _vectors(spark, data_dir)
    n = vectors.count()
    k = min(k, n - 1, len(FEATURES))
    schema = "component int, explained_ratio double, cumulative double"
    if k < 1:
        return spark.createDataFrame([], schema)
    ratios = cl.explained_variance(vectors, k)
    out, total = [], 0.0
    for i, r in enumerate(ratios, start=1):
        total += r
        out.append((i, r, total))
    return spark.createDataFrame(out, schema)


def kmeans_site_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means of the site vectors for k from 2 to 10, with sizes, within-cluster sum of squares and silhouette."""
    vectors = _vectors(spark, data_dir)
    n = vectors.count()
    ks = [k for k in KS if k < n]
    rows = cl.kmeans_sweep(vectors, ks) if ks else []
    return spark.createDataFrame(rows, "k int, sizes array<bigint>, wcss double, silhouette double")


def site_density_clusters(spark: SparkSession, data_dir: str, eps: float = DBSCAN_EPS, min_points: int = DBSCAN_MIN_POINTS) -> DataFrame:
    """Density-based clusters of the site vectors, with core and noise sites."""
    return cl.dbscan(_vectors(spark, data_dir), eps, min_points)


def density_radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many density clusters, core, noise and linked sites each radius and minimum size gives.

    Read it to choose the setting of :func:`site_density_clusters`: linked sites are
    the curve of nearest-neighbour distances, whose bend is a good radius.
    """
    rows = density_sweep(_vectors(spark, data_dir), SWEEP_RADII, SWEEP_MIN_POINTS)
    schema = "eps double, min_points int, clusters bigint, core_sites bigint, noise_sites bigint, linked_sites bigint"
    return spark.createDataFrame(rows, schema)


def site_mean_shift_modes(spark: SparkSession, data_dir: str, bandwidths: list[float] | None = None) -> DataFrame:
    """Flat-kernel mean-shift modes of the site vectors for each bandwidth, with the points each mode covers."""
    vectors = cut_lineage(_vectors(spark, data_dir))
    parts = [cl.mean_shift(vectors, bw).withColumn("bandwidth", F.lit(bw)) for bw in (bandwidths or BANDWIDTHS)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("bandwidth", "mode", "points", "center")


SITE_FEATURE_VECTORS_SQL = """
WITH r AS (SELECT DISTINCT * FROM weekly_counters WHERE site_id IS NOT NULL),
s AS (
  SELECT site_id, CAST(count(DISTINCT cell_name) AS DOUBLE) AS cells,
    avg(CASE WHEN isnan(total_voice_traffic_kerlangs) THEN NULL ELSE total_voice_traffic_kerlangs END) AS total_voice_traffic_kerlangs,
    avg(CASE WHEN isnan(total_data_traffic_dl_gb) THEN NULL ELSE total_data_traffic_dl_gb END) AS total_data_traffic_dl_gb,
    avg(CASE WHEN isnan(total_data_traffic_ul_gb) THEN NULL ELSE total_data_traffic_ul_gb END) AS total_data_traffic_ul_gb,
    avg(CASE WHEN isnan(average_throughput_dl_kbps) THEN NULL ELSE average_throughput_dl_kbps END) AS average_throughput_dl_kbps,
    avg(CASE WHEN isnan(average_number_of_users_in_queue) THEN NULL ELSE average_number_of_users_in_queue END)
      AS average_number_of_users_in_queue,
    avg(CASE WHEN isnan(average_prb_load_dl) THEN NULL ELSE average_prb_load_dl END) AS average_prb_load_dl,
    avg(CASE WHEN isnan(average_active_users) THEN NULL ELSE average_active_users END) AS average_active_users,
    count(DISTINCT cell_name) FILTER (WHERE cell_band = 'U900') / count(DISTINCT cell_name) AS share_U900,
    count(DISTINCT cell_name) FILTER (WHERE cell_band = 'U2100') / count(DISTINCT cell_name) AS share_U2100,
    count(DISTINCT cell_name) FILTER (WHERE cell_band = 'L700') / count(DISTINCT cell_name) AS share_L700,
    count(DISTINCT cell_name) FILTER (WHERE cell_band = 'L800') / count(DISTINCT cell_name) AS share_L800,
    count(DISTINCT cell_name) FILTER (WHERE cell_band = 'L1500') / count(DISTINCT cell_name) AS share_L1500,
    count(DISTINCT cell_name) FILTER (WHERE cell_band = 'L1800') / count(DISTINCT cell_name) AS share_L1800,
    count(DISTINCT cell_name) FILTER (WHERE cell_band = 'L2100') / count(DISTINCT cell_name) AS share_L2100,
    count(DISTINCT cell_name) FILTER (WHERE cell_band = 'L2600') / count(DISTINCT cell_name) AS share_L2600,
    count(DISTINCT cell_name) FILTER (WHERE cell_band = 'T2300') / count(DISTINCT cell_name) AS share_T2300,
    count(DISTINCT cell_name) FILTER (WHERE cell_tech = '4G') / count(DISTINCT cell_name) AS share_4g
  FROM r GROUP BY site_id),
l AS (SELECT * FROM s UNPIVOT INCLUDE NULLS (raw FOR feature IN (
  cells, total_voice_traffic_kerlangs, total_data_traffic_dl_gb, total_data_traffic_ul_gb,
  average_throughput_dl_kbps, average_number_of_users_in_queue, average_prb_load_dl, average_active_users,
  share_U900, share_U2100, share_L700, share_L800, share_L1500, share_L1800, share_L2100, share_L2600, share_T2300, share_4g))),
st AS (SELECT feature, min(raw) AS lo, max(raw) AS hi FROM l GROUP BY feature),
sc AS (
  SELECT l.site_id, l.feature,
    CASE WHEN l.raw IS NULL THEN NULL WHEN st.hi = st.lo THEN 0.0 ELSE (l.raw - st.lo) / (st.hi - st.lo) END AS v
  FROM l JOIN st USING (feature))
SELECT site_id, feature, coalesce(v, avg(v) OVER (PARTITION BY feature), 0.0) AS value FROM sc
"""
