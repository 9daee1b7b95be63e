"""Densification jobs: launch weeks, launch groups, event-aligned panels, training rows and new-site scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from towerlens.functions.codes import site_key
from towerlens.operators import newsite as ns
from towerlens.operators import spatial as sp
from towerlens.operators import treesearch as ts
from towerlens.plans import spatial as sp_sql
from towerlens.sources import tables as tb
from towerlens.sources.sinks import cut_lineage

TARGET_FROM, TARGET_TO = 16, 20
BEFORE_FROM, BEFORE_TO = -8, -1
AFTER_FROM, AFTER_TO = 4, 11
TARGET_CAP = 6000.0
BEFORE_AFTER_RADIUS_KM = 10.0
BEFORE_AFTER_NEIGHBOURS = 2


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.clean_counters(tb.weekly(spark, data_dir))


def _site_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data and voice traffic per site id and week, stored: all that launches need of the much larger counters."""
    sums = [F.sum(c).alias(c) for c in (tb.DATA, tb.VOICE)]
    return cut_lineage(_rows(spark, data_dir).groupBy("site_id", "week_date").agg(*sums))


def site_launch_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's launch week: the week after its last zero or missing week of traffic, else its first week."""
    return ns.launch_weeks(_rows(spark, data_dir))


SITE_LAUNCH_WEEK_SQL = """
WITH r AS (
  SELECT site_id, week_date,
         CASE WHEN isnan(total_data_traffic_dl_gb) THEN NULL ELSE total_data_traffic_dl_gb END AS v
  FROM (SELECT DISTINCT * FROM weekly_counters) WHERE site_id IS NOT NULL),
span AS (SELECT site_id, min(week_date) AS first_week, max(week_date) AS last_week FROM r GROUP BY 1),
cal AS (
  SELECT s.site_id, s.first_week, s.last_week, CAST(g.d AS DATE) AS week_date
  FROM span s, generate_series(s.first_week, s.last_week, INTERVAL 7 DAY) AS g(d)),
t AS (
  SELECT c.site_id, c.first_week, c.last_week, c.week_date, coalesce(sum(r.v), 0) AS traffic
  FROM cal c LEFT JOIN r ON r.site_id = c.site_id AND r.week_date = c.week_date GROUP BY ALL),
z AS (SELECT site_id, max(week_date) AS last_zero FROM t WHERE traffic = 0 AND week_date < last_week GROUP BY 1)
SELECT s.site_id, s.first_week, coalesce(CAST(z.last_zero + INTERVAL 7 DAY AS DATE), s.first_week) AS launch_week,
       coalesce(CAST(z.last_zero + INTERVAL 7 DAY AS DATE), s.first_week) > (SELECT min(week_date) FROM weekly_counters)
         AS launched
FROM span s LEFT JOIN z USING (site_id)
"""


def _launches(rows: DataFrame) -> DataFrame:
    """Launched sites by site key, with their launch week."""
    lw = ns.launch_weeks(rows).filter("launched")
    # Raw ids that fold to one site key keep their earliest launch week.
    return lw.groupBy(site_key("site_id").alias("site")).agg(F.min("launch_week").alias("launch_week"))


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.site_points(tb.site_cells(spark, data_dir))


def launch_neighbours_per_tech(spark: SparkSession, data_dir: str) -> DataFrame:
    """Around each newly launched site, the nearest 7 sites per technology within 5 km.

    The result is checkpointed: later stages reuse it without replanning the radius join.
    """
    return _neighbours_per_tech(spark, data_dir, _launches(_rows(spark, data_dir)))


def _neighbours_per_tech(spark: SparkSession, data_dir: str, launches: DataFrame) -> DataFrame:
    techs = ns.site_techs(tb.newest_snapshot(tb.site_cells(spark, data_dir)))
    return cut_lineage(ns.neighbours_per_tech(launches.select("site"), _points(spark, data_dir), techs))


def _panel(spark: SparkSession, data_dir: str, rows: DataFrame | None = None, near: DataFrame | None = None) -> DataFrame:
    """Panel of every launch group; ``rows`` and ``near`` are the site weeks and neighbours where they are already stored."""
    rows = _site_weeks(spark, data_dir) if rows is None else rows
    launches = cut_lineage(_launches(rows))
    near = _neighbours_per_tech(spark, data_dir, launches) if near is None else near
    members = near.select("launch_site", F.col("neighbour").alias("member"))
    own = launches.join(_points(spark, data_dir).select("site"), on="site", how="left_semi").select(
        F.col("site").alias("launch_site"), F.col("site").alias("member")
    )
    groups = members.unionByName(own).distinct().join(
        launches.select(F.col("site").alias("launch_site"), "launch_week"), on="launch_site"
    )
    weekly = ns.site_weekly(rows, [tb.DATA])
    return cut_lineage(ns.aligned_panel(groups, weekly, tb.DATA))


def event_aligned_neighbour_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled weekly traffic of each launch group member for weeks -8 to 20 around launch."""
    return _panel(spark, data_dir).select("launch_site", "member", "rel_week", "data_dl_gb")


def _targets(panel: DataFrame) -> DataFrame:
    own = panel.filter(
        (F.col("member") == F.col("launch_site")) & F.col("rel_week").between(TARGET_FROM, TARGET_TO)
    )
    out = own.groupBy("launch_site").agg(F.avg("data_dl_gb").alias("target"))
    return out.filter(F.col("target") != 0)


def launch_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training target of each new site: mean weekly traffic in weeks 16 to 20 after launch, zero targets dropped."""
    return _targets(_panel(spark, data_dir))


def neighbour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per new site, neighbour traffic before launch, plain and distance-weighted, with neighbour count and distances."""
    return _neighbour_features(spark, data_dir, _site_weeks(spark, data_dir))


def _neighbour_features(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    near = _neighbours_per_tech(spark, data_dir, _launches(rows))
    panel = _panel(spark, data_dir, rows, near)
    dist = near.groupBy("launch_site", F.col("neighbour").alias("member")).agg(
        F.min("distance").alias("d")
    )
    others = panel.filter(F.col("member") != F.col("launch_site"))
    nb = others.select("launch_site", "member").distinct().join(dist, on=["launch_site", "member"], how="left")
    return weigh_neighbours(nb, others.filter(F.col("rel_week").between(BEFORE_FROM, BEFORE_TO)))


def weigh_neighbours(nb: DataFrame, before: DataFrame) -> DataFrame:
    """Neighbour count, distances and traffic per launch.

    ``nb`` has the neighbours with their distance (launch_site, member, d), ``before`` their
    weekly traffic before the launch (launch_site, member, rel_week, data_dl_gb).
    """
    stats = nb.groupBy("launch_site").agg(
        F.count(F.lit(1)).alias("neighbours"),
        F.min("d").alias("min_distance"),
        F.avg("d").alias("mean_distance"),
        F.sum("d").alias("_dsum"),
    )
    weights = nb.join(stats.select("launch_site", "_dsum"), on="launch_site").withColumn(
        "_w", F.lit(1.0) - F.try_divide(F.col("d"), F.col("_dsum"))
    )
    before = before.join(weights.select("launch_site", "member", "_w"), on=["launch_site", "member"])
    weekly = before.groupBy("launch_site", "rel_week").agg(
        F.sum("data_dl_gb").alias("_plain"), F.sum(F.col("data_dl_gb") * F.col("_w")).alias("_weighted")
    )
    means = weekly.groupBy("launch_site").agg(
        F.avg("_plain").alias("mean_traffic"), F.avg("_weighted").alias("weighted_traffic")
    )
    return stats.join(means, on="launch_site", how="left").select(
        "launch_site",
        F.col("neighbours").cast("bigint"),
        "mean_traffic",
        "weighted_traffic",
        "min_distance",
        "mean_distance",
    )


def before_after(launches: DataFrame, neighbours: DataFrame, weekly: DataFrame) -> DataFrame:
    """Means of the neighbours' summed weekly data and voice over weeks -8..-1 and 4..11 around each launch.

    ``launches`` has (site, launch_week); ``neighbours`` has (site, neighbour);
    ``weekly`` has (site, week_date, data, voice).
    """
    keys = launches.join(neighbours, on="site").withColumn(
        "rel", F.explode(F.array(*[F.lit(r) for r in list(range(BEFORE_FROM, BEFORE_TO + 1)) + list(range(AFTER_FROM, AFTER_TO + 1))]))
    ).withColumn("week_date", F.date_add("launch_week", F.col("rel") * 7))
    vals = weekly.select(F.col("site").alias("neighbour"), "week_date", "data", "voice")
    hit = keys.join(vals, on=["neighbour", "week_date"])
    per_week = hit.groupBy("site", "rel").agg(F.sum("data").alias("data"), F.sum("voice").alias("voice"))
    long = per_week.unpivot(["site", "rel"], ["data", "voice"], "kpi", "v")
    side_b = F.col("rel") < 0
    out = long.groupBy("site", "kpi").agg(
        F.avg(F.when(side_b, F.col("v"))).alias("before"),
        F.avg(F.when(~side_b, F.col("v"))).alias("after"),
        F.count(F.when(side_b, F.col("v"))).alias("_nb"),
        F.count(F.when(~side_b, F.col("v"))).alias("_na"),
    )
    return out.filter((F.col("_nb") > 0) & (F.col("_na") > 0)).select(
        F.col("site").alias("launch_site"), "kpi", "before", "after"
    )


def new_site_before_after(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Neighbour traffic means in the weeks before and after each new site's launch."""
    rows = _site_weeks(spark, data_dir) if rows is None else rows
    near = sp.nearest_within(_points(spark, data_dir), BEFORE_AFTER_RADIUS_KM, BEFORE_AFTER_NEIGHBOURS)
    weekly = ns.site_weekly(rows, [tb.DATA, tb.VOICE]).withColumnsRenamed({tb.DATA: "data", tb.VOICE: "voice"})
    return before_after(_launches(rows), near.select("site", "neighbour"), weekly)


LAUNCH_NEIGHBOURS_PER_TECH_SQL = f"""
WITH launch AS (
  SELECT DISTINCT upper(trim(site_id)) AS site FROM ({SITE_LAUNCH_WEEK_SQL}) WHERE launched),
{sp_sql.SITE_POINTS_SQL},
techs AS (SELECT DISTINCT upper(trim(site_id)) AS site, cell_tech AS tech FROM site_cells
          WHERE snapshot_date = (SELECT max(snapshot_date) FROM site_cells)),
d AS (
  SELECT l.site AS launch_site, p.site AS neighbour, {sp_sql._hav('a.lat', 'a.lon', 'p.lat', 'p.lon')} AS km
  FROM launch l JOIN site_points a ON a.site = l.site, site_points p),
c AS (
  SELECT d.launch_site, t.tech, d.neighbour,
         CASE WHEN d.neighbour = d.launch_site THEN 0.0 ELSE d.km + 0.0001 END AS distance
  FROM d JOIN techs t ON t.site = d.neighbour WHERE d.km <= 5),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY launch_site, tech ORDER BY distance, neighbour) AS INTEGER) AS rank FROM c)
SELECT launch_site, tech, rank, neighbour, distance FROM r WHERE rank <= 7
"""


_LAUNCHES_SQL = f"""
lw AS (SELECT upper(trim(site_id)) AS site, min(launch_week) AS launch_week FROM ({SITE_LAUNCH_WEEK_SQL}) WHERE launched GROUP BY 1)
"""

EVENT_ALIGNED_NEIGHBOUR_PANEL_SQL = f"""
WITH ln AS ({LAUNCH_NEIGHBOURS_PER_TECH_SQL}), {_LAUNCHES_SQL}, {sp_sql.SITE_POINTS_SQL},
g AS (
  SELECT DISTINCT launch_site, member FROM (
    SELECT launch_site, neighbour AS member FROM ln
    UNION ALL SELECT lw.site, lw.site FROM lw JOIN site_points p ON p.site = lw.site)),
g2 AS (SELECT g.*, lw.launch_week FROM g JOIN lw ON lw.site = g.launch_site),
wk AS (
  SELECT upper(trim(site_id)) AS site, week_date,
         sum(CASE WHEN isnan(total_data_traffic_dl_gb) THEN NULL ELSE total_data_traffic_dl_gb END) AS v
  FROM (SELECT DISTINCT * FROM weekly_counters) GROUP BY 1, 2),
p AS (
  SELECT g2.launch_site, g2.member, CAST(t.rel AS INTEGER) AS rel_week, coalesce(wk.v, 0.0) AS data_dl_gb
  FROM g2 CROSS JOIN range(-8, 21) t(rel)
  LEFT JOIN wk ON wk.site = g2.member AND wk.week_date = g2.launch_week + CAST(7 * t.rel AS INTEGER)),
live AS (SELECT * FROM p WHERE (launch_site, member) IN (
  SELECT launch_site, member FROM p GROUP BY ALL HAVING max(abs(data_dl_gb)) <> 0)),
ok AS (
  SELECT launch_site FROM live GROUP BY launch_site
  HAVING bool_or(member = launch_site) AND bool_or(member <> launch_site))
SELECT launch_site, member, rel_week, data_dl_gb FROM live WHERE launch_site IN (SELECT launch_site FROM ok)
"""

LAUNCH_TARGET_SQL = f"""
WITH panel AS ({EVENT_ALIGNED_NEIGHBOUR_PANEL_SQL})
SELECT launch_site, avg(data_dl_gb) AS target FROM panel
WHERE member = launch_site AND rel_week BETWEEN 16 AND 20 GROUP BY launch_site HAVING avg(data_dl_gb) <> 0
"""

NEW_SITE_BEFORE_AFTER_SQL = f"""
WITH {_LAUNCHES_SQL}, {sp_sql.SITE_POINTS_SQL},
pairs AS (
  SELECT a.site AS s, b.site AS n, {sp_sql._hav('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS km
  FROM site_points a, site_points b WHERE a.site <> b.site),
nb AS (
  SELECT s, n FROM (SELECT *, row_number() OVER (PARTITION BY s ORDER BY km, n) AS rk FROM pairs WHERE km > 0 AND km < 10)
  WHERE rk <= 2),
wk AS (
  SELECT upper(trim(site_id)) AS site, week_date,
    sum(CASE WHEN isnan(total_data_traffic_dl_gb) THEN NULL ELSE total_data_traffic_dl_gb END) AS data,
    sum(CASE WHEN isnan(total_voice_traffic_kerlangs) THEN NULL ELSE total_voice_traffic_kerlangs END) AS voice
  FROM (SELECT DISTINCT * FROM weekly_counters) GROUP BY 1, 2),
h AS (
  SELECT lw.site AS launch_site, (wk.week_date - lw.launch_week) // 7 AS rel, sum(wk.data) AS data, sum(wk.voice) AS voice
  FROM lw JOIN nb ON nb.s = lw.site JOIN wk ON wk.site = nb.n
  WHERE (wk.week_date - lw.launch_week) // 7 BETWEEN -8 AND -1 OR (wk.week_date - lw.launch_week) // 7 BETWEEN 4 AND 11
  GROUP BY 1, 2),
l AS (SELECT launch_site, rel, 'data' AS kpi, data AS v FROM h UNION ALL SELECT launch_site, rel, 'voice', voice FROM h),
a AS (
  SELECT launch_site, kpi, avg(v) FILTER (WHERE rel < 0) AS before, avg(v) FILTER (WHERE rel > 0) AS after,
         count(v) FILTER (WHERE rel < 0) AS nb, count(v) FILTER (WHERE rel > 0) AS na
  FROM l GROUP BY ALL)
SELECT launch_site, kpi, before, after FROM a WHERE nb > 0 AND na > 0
"""


NEIGHBOUR_FEATURES_SQL = f"""
WITH panel AS ({EVENT_ALIGNED_NEIGHBOUR_PANEL_SQL}),
ln AS ({LAUNCH_NEIGHBOURS_PER_TECH_SQL}),
d AS (SELECT launch_site, neighbour AS member, min(distance) AS d FROM ln GROUP BY 1, 2),
nb AS (SELECT DISTINCT launch_site, member FROM panel WHERE member <> launch_site),
nbd AS (SELECT nb.launch_site, nb.member, d.d FROM nb LEFT JOIN d ON d.launch_site = nb.launch_site AND d.member = nb.member),
st AS (
  SELECT launch_site, count(*) AS neighbours, min(d) AS min_distance, avg(d) AS mean_distance, sum(d) AS dsum
  FROM nbd GROUP BY 1),
wt AS (
  SELECT nbd.launch_site, nbd.member, CASE WHEN st.dsum = 0 THEN NULL ELSE 1 - nbd.d / st.dsum END AS w
  FROM nbd JOIN st ON st.launch_site = nbd.launch_site),
wk AS (
  SELECT p.launch_site, p.rel_week, sum(p.data_dl_gb) AS plain, sum(p.data_dl_gb * wt.w) AS weighted
  FROM panel p JOIN wt ON wt.launch_site = p.launch_site AND wt.member = p.member
  WHERE p.rel_week BETWEEN -8 AND -1 GROUP BY 1, 2),
m AS (SELECT launch_site, avg(plain) AS mean_traffic, avg(weighted) AS weighted_traffic FROM wk GROUP BY 1)
SELECT st.launch_site, st.neighbours, m.mean_traffic, m.weighted_traffic, st.min_distance, st.mean_distance
FROM st LEFT JOIN m ON m.launch_site = st.launch_site
"""


def new_site_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-site training rows split into train and test, holding out 20% of each Doane target bin."""
    return _split(launch_target(spark, data_dir))


def _split(targets: DataFrame) -> DataFrame:
    binned = ns.doane_bins(targets.filter(F.col("target") <= TARGET_CAP), "target")
    return ns.holdout_by_bin(binned, "launch_site").select("launch_site", F.col("bin").cast("int"), "split")



# ----------------------------------------------------------------------------- new-site model and scoring

MODEL_FEATURES = ["before_data", "before_voice", "neighbours", "min_distance", "mean_distance", "region_index"]
PROJECTION_WEEKS = 260
NEW_SITE_ACTION = "New site"
WACC = 0.10
HORIZON_YEARS = 6


def _group_features(launches: DataFrame, neighbours_tech: DataFrame, before: DataFrame, regions: DataFrame) -> DataFrame:
    """Model features per launch (or candidate): neighbour means before, neighbour count and distances, region."""
    nb = neighbours_tech.filter(F.col("neighbour") != F.col("launch_site")).groupBy("launch_site", "neighbour").agg(
        F.min("distance").alias("d")
    )
    dist = nb.groupBy("launch_site").agg(
        F.count(F.lit(1)).cast("double").alias("neighbours"), F.min("d").alias("min_distance"), F.avg("d").alias("mean_distance")
    )
    bef = before.groupBy("launch_site").agg(
        F.max(F.when(F.col("kpi") == "data", F.col("before"))).alias("before_data"),
        F.max(F.when(F.col("kpi") == "voice", F.col("before"))).alias("before_voice"),
    )
    out = launches.join(dist, on="launch_site", how="left").join(bef, on="launch_site", how="left")
    out = out.join(regions, on="launch_site", how="left")
    fill = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in ["before_data", "before_voice", "neighbours", "min_distance", "mean_distance"]}
    return out.withColumns(fill).withColumn("region", F.coalesce("region", F.lit("UNKNOWN")))


def launch_features(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Training rows of the new-site model: features, target and split of each launch."""
    rows = _site_weeks(spark, data_dir) if rows is None else rows
    near = _neighbours_per_tech(spark, data_dir, _launches(rows))
    launches = cut_lineage(_targets(_panel(spark, data_dir, rows, near)))
    regions = tb.site_regions(tb.site_cells(spark, data_dir)).select(F.col("site").alias("launch_site"), "region")
    feats = _group_features(
        launches.select("launch_site"), near, new_site_before_after(spark, data_dir, rows), regions
    )
    split = _split(launches).select("launch_site", "split")
    return feats.join(launches, on="launch_site").join(split, on="launch_site")


def _new_site_pipeline():
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    return Pipeline(
        stages=[
            StringIndexer(inputCol="region", outputCol="region_index", stringOrderType="alphabetAsc", handleInvalid="keep"),
            VectorAssembler(inputCols=MODEL_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            GBTRegressor(
                featuresCol="features", labelCol="z", maxIter=50, maxDepth=3, stepSize=0.1,
                subsamplingRate=0.8, featureSubsetStrategy="0.8", seed=3,
            ),
        ]
    )


def train_new_site_model(spark: SparkSession, data_dir: str, root: str | None = None, site_weeks: DataFrame | None = None) -> DataFrame:
    """Boosted trees predicting a new site's traffic from neighbour features, on standardised features and target.

    Saves the fitted pipeline (region encoder, scaler, trees) and the target
    scaling under a run id; reports rows, MAE and R squared per split in the
    original unit.
    """
    import datetime as dt

    from towerlens.operators import uplift as ul
    from towerlens.plans.capacity import model_folder

    rows = cut_lineage(launch_features(spark, data_dir, site_weeks))
    schema = "split string, rows bigint, mae double, r2 double"
    stats = rows.filter(F.col("split") == "train").agg(F.avg("target").alias("mu"), F.stddev_pop("target").alias("sd"), F.count("*").alias("n")).first()
    if stats is None or not stats["n"] or stats["n"] < 2:
        return spark.createDataFrame([], schema)
    mu, sd = float(stats["mu"]), float(stats["sd"] or 1.0) or 1.0
    scaled = rows.withColumn("z", (F.col("target") - mu) / sd)
    model = _new_site_pipeline().fit(scaled.filter(F.col("split") == "train"))
    run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    base = f"{root}/models/new_site/{run_id}" if root else f"{model_folder(spark, 'new_site_model', data_dir)}/{run_id}"
    model.write().overwrite().save(f"{base}/model")
    spark.createDataFrame([(mu, sd)], "target_mean double, target_sd double").write.mode("overwrite").parquet(f"{base}/target_scale")
    scored = model.transform(scaled).withColumn("prediction", F.col("prediction") * sd + mu)
    out = None
    for split in ("train", "test"):
        m = ul.metrics(scored.filter(F.col("split") == split), split).select("split", "rows", "mae", "r2")
        out = m if out is None else out.unionByName(m)
    return out


def new_site_model(spark: SparkSession, data_dir: str, rows: DataFrame | None = None):
    """The newest saved new-site model of this input and its target scaling, trained first when there is none."""
    from pyspark.ml import PipelineModel

    from towerlens.plans.capacity import latest_run, model_folder

    folder = model_folder(spark, "new_site_model", data_dir)
    run = latest_run(spark, folder, "target_scale")
    if run is None:
        train_new_site_model(spark, data_dir, site_weeks=rows)
        run = latest_run(spark, folder, "target_scale")
    if run is None:
        return None, 0.0, 1.0
    scale = spark.read.parquet(f"{run}/target_scale").first()
    return PipelineModel.load(f"{run}/model"), float(scale["target_mean"]), float(scale["target_sd"])


def neighbour_band_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per launch and band: active cells on the new site after launch, active neighbour cells and traffic before, and an estimate.

    Active cells carry positive downlink traffic in the window: weeks 16 to 20
    after launch on the new site, weeks -8 to -1 before it on the neighbours.
    estimate = neighbour traffic / (neighbour cells + 1e-8) x new cells.
    """
    panel = _panel(spark, data_dir).select("launch_site", "member", "launch_week").distinct()
    weeks = panel.withColumn("rel", F.explode(F.sequence(F.lit(BEFORE_FROM), F.lit(TARGET_TO)))).withColumn(
        "week_date", F.date_add("launch_week", F.col("rel") * 7)
    )
    weeks = weeks.filter(
        ((F.col("member") == F.col("launch_site")) & F.col("rel").between(TARGET_FROM, TARGET_TO))
        | ((F.col("member") != F.col("launch_site")) & F.col("rel").between(BEFORE_FROM, BEFORE_TO))
    )
    cells = _rows(spark, data_dir).select(
        site_key("site_id").alias("member"), "week_date", "cell_name", "cell_band", tb.DATA
    ).filter(F.col(tb.DATA) > 0)
    hit = weeks.join(cells, on=["member", "week_date"])
    own = F.col("member") == F.col("launch_site")
    per_band = hit.groupBy("launch_site", F.col("cell_band").alias("band")).agg(
        F.count_distinct(F.when(own, F.col("cell_name"))).alias("new_cells"),
        F.count_distinct(F.when(~own, F.col("cell_name"))).alias("neighbour_cells"),
        (F.sum(F.when(~own, F.col(tb.DATA))) / (BEFORE_TO - BEFORE_FROM + 1)).alias("neighbour_traffic"),
    )
    per_band = per_band.withColumn("neighbour_traffic", F.coalesce("neighbour_traffic", F.lit(0.0)))
    estimate = F.col("neighbour_traffic") / (F.col("neighbour_cells") + 1e-8) * F.col("new_cells")
    return per_band.withColumn("estimate", estimate).select(
        "launch_site", "band", F.col("new_cells").cast("bigint"), F.col("neighbour_cells").cast("bigint"), "neighbour_traffic", "estimate"
    )


def regional_rates(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Yearly traffic rate per region: the region's trend line at mid-year over its value at the newest week.

    GLOBAL is included for regions without a line. One row per region and
    year of the projection horizon; the table is as small as regions x years.
    """
    from towerlens.plans.upgrades import regional_traffic_trend

    trend = cut_lineage(regional_traffic_trend(spark, data_dir, rows))
    weeks = tb.weekly(spark, data_dir).agg(F.min("week_date").alias("_first"), F.max("week_date").alias("_last"))
    years = weeks.select("_first", "_last", F.explode(F.sequence(F.year("_last"), F.year("_last") + 6)).alias("year"))
    # One row per projection year, attached to every region on a constant key.
    grid = trend.withColumn("_k", F.lit(1)).join(F.broadcast(years.withColumn("_k", F.lit(1))), on="_k")
    x_base = F.datediff("_last", "_first") / 7.0
    x_year = F.datediff(F.make_date(F.col("year"), F.lit(7), F.lit(1)), F.col("_first")) / 7.0
    base = F.col("intercept") + F.col("slope") * x_base
    at = F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * x_year)
    rate = F.when(base > 0, at / base).otherwise(F.lit(1.0))
    return grid.select("region", F.col("year").cast("int"), rate.alias("rate"))


def apply_rate(gains: DataFrame, rates: DataFrame) -> DataFrame:
    """Scale each weekly gain by its region's rate for the year, GLOBAL's where the region has none."""
    yearly = gains.withColumn("year", F.year("week_date").cast("int"))
    glob = rates.filter(F.col("region") == "GLOBAL").select("year", F.col("rate").alias("_global"))
    out = yearly.join(F.broadcast(rates), on=["region", "year"], how="left").join(F.broadcast(glob), on="year", how="left")
    out = out.withColumn("rate", F.coalesce("rate", "_global", F.lit(1.0))).drop("_global")
    return out.withColumn("gain_with_rate", F.col("gain") * F.col("rate"))


def apply_regional_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each new site's weekly gain over 260 weeks after launch by its region's yearly traffic rate.

    The weekly gain of a launched site is its launch target (mean traffic in
    weeks 16 to 20 after launch); its region comes from the inventory.
    """
    rows = _site_weeks(spark, data_dir)
    launches = _launches(rows).withColumnRenamed("site", "launch_site")
    targets = _targets(_panel(spark, data_dir, rows)).join(launches, on="launch_site")
    regions = tb.site_regions(tb.site_cells(spark, data_dir)).select(F.col("site").alias("launch_site"), "region")
    gains = targets.join(regions, on="launch_site", how="left").withColumn("region", F.coalesce("region", F.lit("GLOBAL")))
    gains = gains.withColumn("w", F.explode(F.sequence(F.lit(1), F.lit(PROJECTION_WEEKS)))).select(
        "launch_site", "region", F.date_add("launch_week", F.col("w") * 7).alias("week_date"), F.col("target").alias("gain")
    )
    out = apply_rate(gains, regional_rates(spark, data_dir, rows))
    return out.select("launch_site", "region", "week_date", "year", "gain", "rate", "gain_with_rate")


def candidate_features(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Model features of each candidate site, seen as a launch in the week after its simulation date."""
    rows = _site_weeks(spark, data_dir) if rows is None else rows
    cells = tb.site_cells(spark, data_dir)
    cands = tb.read(spark, data_dir, "candidate_sites").select(
        F.col("site_id").alias("launch_site"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        F.date_add(F.to_date(F.date_trunc("week", "simulated_on")), 7).alias("launch_week"),
    )
    pts = tb.site_points(cells)
    techs = ns.site_techs(tb.newest_snapshot(cells))
    near = sp.radius_join(cands.select("launch_site", "lat", "lon"), pts.select(F.col("site").alias("neighbour"), "lat", "lon"), ns.LAUNCH_RADIUS_KM)
    near = near.join(techs.withColumnRenamed("site", "neighbour"), on="neighbour").withColumn("distance", F.col("km") + ns.SELF_MARK)
    w = Window.partitionBy("launch_site", "tech").orderBy("distance", "neighbour")
    near = near.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= ns.LAUNCH_NEIGHBOURS)
    two = sp.radius_join(cands.select("launch_site", "lat", "lon"), pts.select(F.col("site").alias("neighbour"), "lat", "lon"), BEFORE_AFTER_RADIUS_KM)
    two = two.filter(F.col("km") > 0).withColumn("_r", F.row_number().over(Window.partitionBy("launch_site").orderBy("km", "neighbour")))
    two = two.filter(F.col("_r") <= BEFORE_AFTER_NEIGHBOURS).select(F.col("launch_site").alias("site"), "neighbour")
    weekly = ns.site_weekly(rows, [tb.DATA, tb.VOICE]).withColumnsRenamed({tb.DATA: "data", tb.VOICE: "voice"})
    launches = cands.select(F.col("launch_site").alias("site"), "launch_week")
    keys = launches.join(two, on="site").withColumn("rel", F.explode(F.sequence(F.lit(BEFORE_FROM), F.lit(BEFORE_TO))))
    keys = keys.withColumn("week_date", F.date_add("launch_week", F.col("rel") * 7))
    hit = keys.join(weekly.select(F.col("site").alias("neighbour"), "week_date", "data", "voice"), on=["neighbour", "week_date"])
    per_week = hit.groupBy("site", "rel").agg(F.sum("data").alias("data"), F.sum("voice").alias("voice"))
    before = per_week.unpivot(["site", "rel"], ["data", "voice"], "kpi", "v").groupBy(
        F.col("site").alias("launch_site"), "kpi"
    ).agg(F.avg("v").alias("before"))
    from towerlens.plans.spatial import nearest_site_region

    regions = nearest_site_region(spark, data_dir).select(F.col("candidate_id").alias("launch_site"), "region")
    return _group_features(cands.select("launch_site", "launch_week"), near.select("launch_site", "tech", "neighbour", "distance"), before, regions)


IMPACT_FEATURES = ["before", "neighbours", "mean_traffic", "weighted_traffic", "min_distance", "mean_distance"]


def _impact_features(neighbours: DataFrame, before: DataFrame) -> DataFrame:
    rows = before.join(neighbours, on="launch_site", how="left")
    return rows.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in IMPACT_FEATURES})


def tune_impact_models(spark: SparkSession, data_dir: str, site_weeks: DataFrame | None = None) -> DataFrame:
    """The best forest and the best boosted trees for what neighbours carry after a launch, by cross-validated R squared.

    One row per launch: its neighbours' traffic, count and distances before, and
    their traffic after as label. The chosen models are refitted on all rows and saved
    under a run id. Without two launches for every fold there is no model.
    """
    import datetime as dt

    from towerlens.plans.capacity import model_folder

    site_weeks = _site_weeks(spark, data_dir) if site_weeks is None else site_weeks
    data = new_site_before_after(spark, data_dir, site_weeks).filter("kpi = 'data'").drop("kpi")
    around = cut_lineage(_neighbour_features(spark, data_dir, site_weeks))
    rows = cut_lineage(_impact_features(around, data.join(around, on="launch_site", how="left_semi")))
    chosen = cut_lineage(ts.best_settings(ts.search_trees(rows, IMPACT_FEATURES, "after", "launch_site")))
    run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    base = f"{model_folder(spark, 'impact_models', data_dir)}/{run_id}"
    for r in chosen.collect():
        model = ts.refit(rows, IMPACT_FEATURES, "after", r["model"], r["trees"], r["depth"], r["min_instances"])
        model.write().overwrite().save(f"{base}/{r['model']}")
    chosen.write.mode("overwrite").parquet(f"{base}/chosen")
    return chosen.select("model", "trees", "depth", "min_instances", "cv_r2")


def impact_model(spark: SparkSession, data_dir: str, rows: DataFrame | None = None):
    """The better of the two saved impact models of this input, searched for first when there are none."""
    from pyspark.ml import PipelineModel

    from towerlens.plans.capacity import latest_run, model_folder

    folder = model_folder(spark, "impact_models", data_dir)
    run = latest_run(spark, folder, "chosen")
    if run is None:
        tune_impact_models(spark, data_dir, rows)
        run = latest_run(spark, folder, "chosen")
    best = spark.read.parquet(f"{run}/chosen").orderBy(F.desc("cv_r2"), "model").first()
    return PipelineModel.load(f"{run}/{best['model']}") if best else None


def candidate_neighbour_gain(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Weekly data traffic that the existing neighbours of each candidate site would gain once it is on air.

    The candidate takes the place of a launch, and the newest eight weeks that of the
    weeks before it; the gain is what the impact model predicts beyond them, 0 at least.
    """
    cells = tb.site_cells(spark, data_dir)
    rows = _site_weeks(spark, data_dir) if rows is None else rows
    newest = rows.select("week_date").distinct().orderBy(F.desc("week_date")).limit(BEFORE_TO - BEFORE_FROM + 1)
    weekly = ns.site_weekly(rows, [tb.DATA]).join(F.broadcast(newest), on="week_date", how="left_semi")
    weekly = cut_lineage(weekly.select(F.col("site").alias("member"), "week_date", F.col(tb.DATA).alias("data_dl_gb")))
    ranks = sp_sql.candidate_neighbour_ranks(spark, data_dir).select(F.col("candidate_id").alias("launch_site"), "neighbour_1", "neighbour_2")
    pairs = ranks.select("launch_site", F.explode(F.array_compact(F.array("neighbour_1", "neighbour_2"))).alias("member"))
    sums = pairs.join(weekly, on="member").groupBy("launch_site", "week_date").agg(F.sum("data_dl_gb").alias("v"))
    before = ranks.select("launch_site").join(sums.groupBy("launch_site").agg(F.avg("v").alias("before")), on="launch_site", how="left")

    places = tb.read(spark, data_dir, "candidate_sites").select(
        F.col("site_id").alias("launch_site"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    )
    near = sp.radius_join(places, tb.site_points(cells).select(F.col("site").alias("neighbour"), "lat", "lon"), ns.LAUNCH_RADIUS_KM)
    near = near.join(ns.site_techs(tb.newest_snapshot(cells)).withColumnRenamed("site", "neighbour"), on="neighbour")
    order = Window.partitionBy("launch_site", "tech").orderBy("km", "neighbour")
    near = near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= ns.LAUNCH_NEIGHBOURS)
    near = near.groupBy("launch_site", F.col("neighbour").alias("member")).agg((F.min("km") + ns.SELF_MARK).alias("d"))
    # Weeks without rows count as 0, and sites without any traffic are no neighbours, as around launches.
    live = weekly.groupBy("member").agg(F.max(F.abs("data_dl_gb")).alias("most")).filter("most > 0").select("member")
    near = cut_lineage(near.join(live, on="member", how="left_semi"))
    weeks = F.broadcast(newest.agg(F.collect_list("week_date").alias("weeks")))
    grid = near.select("launch_site", "member").withColumn("k", F.lit(1)).join(weeks.withColumn("k", F.lit(1)), on="k")
    grid = grid.select("launch_site", "member", F.explode("weeks").alias("week_date")).join(weekly, on=["member", "week_date"], how="left")
    grid = grid.select("launch_site", "member", F.col("week_date").alias("rel_week"), F.coalesce("data_dl_gb", F.lit(0.0)).alias("data_dl_gb"))

    model = impact_model(spark, data_dir, rows)
    known = before.select("launch_site", F.col("before").alias("before_gb"))
    if model is None:
        predicted = known.withColumn("predicted_gb", F.lit(None).cast("double"))
    else:
        features = _impact_features(weigh_neighbours(near, grid), before.filter("before IS NOT NULL"))
        predicted = known.join(model.transform(features).select("launch_site", F.col("prediction").alias("predicted_gb")), on="launch_site", how="left")
    gain = F.greatest(F.lit(0.0), F.coalesce(F.col("predicted_gb") - F.col("before_gb"), F.lit(0.0)))
    return predicted.select(F.col("launch_site").alias("candidate_id"), "before_gb", "predicted_gb", gain.alias("gain_gb"))


def score_candidate_sites(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Densification scoring: predicted weekly traffic of each candidate over 260 weeks, with regional rates and box/mobile split.

    The gain of a candidate is the new-site model's prediction and what its
    neighbours gain, repeated every week after its launch week, scaled by its
    region's yearly rate and split into home-box and mobile parts by that year's weights.
    """
    rows = _site_weeks(spark, data_dir) if rows is None else rows
    model, mu, sd = new_site_model(spark, data_dir, rows)
    schema = "candidate_id string, region string, week_date date, year int, prediction double, neighbour_gain double, gain_with_rate double, box_gb double, mobile_gb double"
    if model is None:
        return spark.createDataFrame([], schema)
    feats = cut_lineage(candidate_features(spark, data_dir, rows))
    pred = model.transform(feats).withColumn("prediction", F.greatest(F.lit(0.0), F.col("prediction") * sd + mu))
    around = candidate_neighbour_gain(spark, data_dir, rows).select(F.col("candidate_id").alias("launch_site"), F.col("gain_gb").alias("neighbour_gain"))
    pred = cut_lineage(pred.select("launch_site", "region", "launch_week", "prediction").join(around, on="launch_site"))
    gains = pred.withColumn("w", F.explode(F.sequence(F.lit(1), F.lit(PROJECTION_WEEKS)))).select(
        *("launch_site", "region", F.date_add("launch_week", F.col("w") * 7).alias("week_date"), "prediction", "neighbour_gain"),
        (F.col("prediction") + F.col("neighbour_gain")).alias("gain"),
    )
    rated = apply_rate(gains, regional_rates(spark, data_dir, rows))
    weights = F.broadcast(tb.read(spark, data_dir, "unit_prices").select("year", "weight_box", "weight_mobile"))
    out = rated.join(weights, on="year", how="left")
    return out.select(
        F.col("launch_site").alias("candidate_id"),
        "region",
        "week_date",
        "year",
        "prediction",
        "neighbour_gain",
        "gain_with_rate",
        (F.col("gain_with_rate") * F.col("weight_box")).alias("box_gb"),
        (F.col("gain_with_rate") * F.col("weight_mobile")).alias("mobile_gb"),
    )


def value_new_sites(
    spark: SparkSession, data_dir: str, rate: float = WACC, years: int = HORIZON_YEARS, scored: DataFrame | None = None
) -> DataFrame:
    """Densification valuation: revenue, margin, cash flows, NPV, IRR and payback of each candidate site.

    The scored weekly gain is priced at each year's data price; net of
    commission it is the margin. The 'New site' capex falls in year 0 and its
    opex is rural or urban by the candidate's nearest existing site and charged
    for the months in which the site gains traffic. ``scored`` holds the result of
    :func:`score_candidate_sites` where it is already stored.
    """
    from towerlens.operators import finance as fin
    from towerlens.plans import economics as ec
    from towerlens.plans.spatial import nearest_site_region

    scored = cut_lineage(score_candidate_sites(spark, data_dir)) if scored is None else scored
    scored = scored.withColumnRenamed("candidate_id", "site_id")
    priced = ec.price_gain(
        scored.select("site_id", F.lit(None).cast("date").alias("event_week"), "week_date", F.col("gain_with_rate").alias("gain")),
        tb.read(spark, data_dir, "unit_prices"),
    )
    first_year = scored.groupBy("site_id").agg(F.min("year").alias("_y0"), F.min("week_date").alias("_start"))
    priced = priced.join(first_year, on="site_id").withColumn("t", F.col("year") - F.col("_y0") + 1).filter(F.col("t").between(1, years))
    per = priced.groupBy("site_id", "_start").agg(*[F.sum(F.when(F.col("t") == t, F.col("revenue"))).alias(f"_r{t}") for t in range(1, years + 1)])
    near = nearest_site_region(spark, data_dir).select(F.col("candidate_id").alias("site_id"), F.col("nearest_site").alias("_n"))
    rural = tb.newest_snapshot(tb.site_cells(spark, data_dir)).groupBy(site_key("site_id").alias("_n")).agg(
        F.max((F.col("area_type") == "RURAL").cast("int")).alias("rural")
    )
    cost = tb.read(spark, data_dir, "upgrade_costs").filter(F.col("action") == NEW_SITE_ACTION).select(
        "capex", "yearly_rural_opex", "yearly_urban_opex", F.lit(1).alias("_k")
    )
    out = per.join(near, on="site_id", how="left").join(rural, on="_n", how="left").withColumn("_k", F.lit(1))
    # upgrade_costs has one row per action; the new-site row is broadcast on a constant key.
    out = out.join(F.broadcast(cost), on="_k", how="left")
    opex = F.when(F.col("rural") == 1, F.col("yearly_rural_opex")).otherwise(F.col("yearly_urban_opex"))
    out = out.withColumn("_opex", F.coalesce(opex, F.lit(0.0)))
    revenue = [F.coalesce(F.col(f"_r{t}"), F.lit(0.0)) for t in range(1, years + 1)]
    opex = [F.col("_opex") * fin.active_share("_start", t, PROJECTION_WEEKS) for t in range(1, years + 1)]
    flows = F.array(-F.coalesce(F.col("capex"), F.lit(0.0)), *[r * (1 - ec.COMMISSION) - o for r, o in zip(revenue, opex)])
    out = out.withColumn("flows", flows).withColumn("revenue", sum(revenue, F.lit(0.0)))
    return out.select(
        F.col("site_id").alias("candidate_id"),
        "revenue",
        (F.col("revenue") * (1 - ec.COMMISSION)).alias("margin"),
        "flows",
        fin.npv("flows", rate).alias("npv"),
        fin.irr(fin.merge_first_years("flows")).alias("irr"),
        fin.payback("flows").alias("payback_years"),
    )


def run_densification_plan(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Densification end to end: busy hours, growth scaling, topology, new-site model, scoring, valuation, publication.

    Every stage is stored in the output folder; the valuation is returned.
    """
    from towerlens.plans import preparation, reporting
    from towerlens.session import output_root
    from towerlens.sources.sinks import write_table

    base = f"{root or output_root(spark)}/densification_plan"
    write_table(preparation.busiest_cell_per_sector(spark, data_dir), f"{base}/busy_hours")
    write_table(preparation.scale_busy_hour_growth(spark, data_dir), f"{base}/scaled_busy_hours")
    write_table(preparation.export_topology(spark, data_dir), f"{base}/topology")
    rows = _site_weeks(spark, data_dir)
    write_table(train_new_site_model(spark, data_dir, site_weeks=rows), f"{base}/new_site_model_metrics")
    scored = write_table(score_candidate_sites(spark, data_dir, rows), f"{base}/candidate_gains")
    valuation = write_table(value_new_sites(spark, data_dir, scored=scored), f"{base}/valuation")
    reporting.publish_planning_reports(spark, data_dir, root).collect()
    return valuation
