"""Upgrade-impact jobs: past upgrades, their clusters and windows, regional trends and projected gains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlens.functions.codes import site_key
from towerlens.operators import spatial as sp
from towerlens.operators import upgrades as up
from towerlens.sources import tables as tb
from towerlens.sources.sinks import cut_lineage

PROJECTION_WEEKS = 260
QUIET_WEEKS = 8
GROWTH_FROM_WEEK = 52
GROWTH_TO_WEEK = 104
MAX_WEEKLY_GROWTH = 0.5 / 52
NEIGHBOUR_RADIUS_KM = 3.5
NEIGHBOURS = 3


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter rows with exact copies dropped and NaN as null."""
    return tb.clean_counters(tb.weekly(spark, data_dir))


def _events(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return up.past_upgrade_events(_rows(spark, data_dir))


def _neighbours(spark: SparkSession, data_dir: str, k: int = NEIGHBOURS) -> DataFrame:
    pts = tb.site_points(tb.site_cells(spark, data_dir))
    return sp.nearest_within(pts, NEIGHBOUR_RADIUS_KM, k).withColumnRenamed("site", "site_id")


def detect_past_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past band upgrades: cells first seen after their site's first week, merged when under 4 weeks apart."""
    events, _ = _events(spark, data_dir)
    return events.select("site_id", "event_week", "bands", "techs", F.col("new_cells").cast("bigint"), "affected_cells")


def past_upgrade_configuration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bands an upgrade actually added: cells per band the week before versus the week of the upgrade."""
    events, _ = _events(spark, data_dir)
    return up.configuration_changes(_rows(spark, data_dir), events)


def traffic_per_added_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each band an upgrade added, mean weekly traffic in weeks 5 to 8 of the old cells plus its new cells."""
    rows = _rows(spark, data_dir)
    events, new_cells = up.past_upgrade_events(rows)
    added = up.configuration_changes(rows, events)
    out = up.traffic_per_band(rows, events, new_cells, added)
    return out.select("site_id", "event_week", "band", F.col("weeks").cast("bigint"), "mean_traffic")


def _clusters(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    rows = _rows(spark, data_dir)
    events, _ = up.past_upgrade_events(rows)
    members = up.cluster_members(events, _neighbours(spark, data_dir))
    return rows, events, members


def cluster_weekly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly data traffic of each upgraded site's cluster (site plus nearest neighbours), overall and per technology."""
    rows, _, members = _clusters(spark, data_dir)
    return up.cluster_traffic(up.site_tech_weeks(rows), members)


def upgrade_event_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upgrade, cluster traffic statistics over the 8 weeks before and the mean of weeks 9 to 12 as target."""
    rows, events, members = _clusters(spark, data_dir)
    feats = up.window_features(events, up.cluster_traffic(up.site_tech_weeks(rows), members))
    return feats.select(
        "site_id",
        "event_week",
        F.col("weeks_before").cast("bigint"),
        "mean_before",
        "std_before",
        "median_before",
        "min_before",
        "max_before",
        "target",
    )


def capacity_before_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue and throughput of the upgraded site over the 8 weeks before each upgrade, per technology."""
    rows = _rows(spark, data_dir)
    events, _ = up.past_upgrade_events(rows)
    return up.capacity_before(up.site_tech_weeks(rows), events)


def upgrade_typology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upgrade cluster, distinct site-band pairs per technology before the upgrade, and the neighbour count."""
    rows, events, members = _clusters(spark, data_dir)
    return up.typology(rows, events, members)


def interfering_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past upgrades whose site had a near neighbour upgraded within 8 weeks, so their effects mix."""
    events, _ = _events(spark, data_dir)
    near = _neighbours(spark, data_dir, k=2)
    return up.interfering(events, near)


def regional_trend(rows: DataFrame, regions: DataFrame) -> DataFrame:
    """Least-squares line of weekly data traffic on weeks since the first week, per region and for GLOBAL.

    The newest week of the table is left out. The period facts come from the
    small table of distinct weeks, broadcast back to the rows. Traffic per site and week is
    stored first, so the much larger counters are read once.
    """
    rows = cut_lineage(rows.groupBy("site_id", "week_date").agg(F.sum(tb.DATA).alias(tb.DATA)))
    rows = tb.with_period_facts(rows, "week_date").filter(F.col("week_date") < F.col("_newest"))
    rows = rows.withColumn("_x", F.datediff("week_date", "_first") / 7.0)
    rows = rows.join(regions.withColumnRenamed("site", "_site"), on=F.col("_site") == site_key("site_id"), how="left")
    by_region = rows.filter(F.col("region").isNotNull()).groupBy("region", "week_date", "_x").agg(F.sum(tb.DATA).alias("_y"))
    overall = rows.groupBy("week_date", "_x").agg(F.sum(tb.DATA).alias("_y")).withColumn("region", F.lit("GLOBAL"))
    weekly = by_region.unionByName(overall)
    return weekly.groupBy("region").agg(
        F.regr_count("_y", "_x").alias("weeks"),
        F.regr_slope("_y", "_x").alias("slope"),
        F.regr_intercept("_y", "_x").alias("intercept"),
        F.regr_r2("_y", "_x").alias("r2"),
    )


def regional_traffic_trend(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Least-squares trend of weekly data traffic per region and for the whole network, without the last week.

    ``rows`` has the traffic per site and week where it is already stored.
    """
    regions = tb.site_regions(tb.site_cells(spark, data_dir))
    out = regional_trend(_rows(spark, data_dir) if rows is None else rows, regions)
    return out.select("region", F.col("weeks").cast("bigint"), "slope", "intercept", "r2")


REGIONAL_TRAFFIC_TREND_SQL = """
WITH rows AS (
  SELECT site_id, week_date,
         CASE WHEN isnan(total_data_traffic_dl_gb) THEN NULL ELSE total_data_traffic_dl_gb END AS data
  FROM (SELECT DISTINCT * FROM weekly_counters)),
reg AS (
  SELECT upper(trim(site_id)) AS site, min(region) AS region FROM site_cells
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM site_cells) AND region IS NOT NULL GROUP BY 1),
r AS (
  SELECT rows.*, reg.region, (week_date - (SELECT min(week_date) FROM weekly_counters)) / 7.0 AS x
  FROM rows LEFT JOIN reg ON reg.site = upper(trim(rows.site_id))
  WHERE week_date < (SELECT max(week_date) FROM weekly_counters)),
w AS (
  SELECT region, x, sum(data) AS y FROM r WHERE region IS NOT NULL GROUP BY region, x
  UNION ALL
  SELECT 'GLOBAL', x, sum(data) FROM r GROUP BY x)
SELECT region, regr_count(y, x) AS weeks, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       regr_r2(y, x) AS r2
FROM w GROUP BY region
"""


def growth_rates(trend: DataFrame, cap: float = MAX_WEEKLY_GROWTH) -> DataFrame:
    """Weekly growth rate g = min(slope / intercept, cap) per region; null where the line gives none."""
    g = F.when((F.col("intercept") != 0) & F.col("slope").isNotNull(), F.least(F.col("slope") / F.col("intercept"), F.lit(cap)))
    return trend.select("region", g.alias("g"))


def project_gain(
    uplift: DataFrame, rates: DataFrame, weeks: int = PROJECTION_WEEKS, keys: tuple[str, ...] = ("site_id", "event_week")
) -> DataFrame:
    """Weekly gain over ``weeks`` weeks after each event: 0 while quiet, then uplift grown by its region's rate.

    ``uplift`` has site_id, event_week, uplift and region (null for GLOBAL);
    ``rates`` has one row per region, so it is broadcast.
    """
    glob = rates.filter(F.col("region") == "GLOBAL").select(F.col("g").alias("_g_global"), F.lit(1).alias("_k"))
    rated = uplift.join(F.broadcast(rates), on="region", how="left").withColumn("_k", F.lit(1))
    rated = rated.join(F.broadcast(glob), on="_k", how="left")
    rated = rated.withColumn("_rate", F.coalesce("g", "_g_global", F.lit(0.0)))
    out = rated.withColumn("w", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
    n = F.greatest(F.lit(0), F.least(F.col("w"), F.lit(GROWTH_TO_WEEK)) - GROWTH_FROM_WEEK)
    gain = F.when(F.col("w") <= QUIET_WEEKS, F.lit(0.0)).otherwise(F.col("uplift") * (1 + F.col("_rate") * n))
    return out.select(
        *keys,
        F.col("w").cast("int"),
        F.date_add("event_week", F.col("w") * 7).alias("week_date"),
        gain.alias("gain"),
    )


def project_upgrade_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each past upgrade's weekly traffic gain over 260 weeks with its region's capped trend.

    The uplift of each event stands in as max(0, target - mean before) from
    its event-window features.
    """
    feats = upgrade_event_window_features(spark, data_dir)
    regions = tb.site_regions(tb.site_cells(spark, data_dir))
    uplift = feats.select(
        "site_id", "event_week", F.greatest(F.lit(0.0), F.col("target") - F.col("mean_before")).alias("uplift")
    )
    uplift = uplift.join(regions, on=site_key("site_id") == F.col("site"), how="left").drop("site")
    rates = growth_rates(regional_traffic_trend(spark, data_dir))
    return project_gain(uplift, rates)


PAST_UPGRADES_SQL = """
rows AS (SELECT DISTINCT * FROM weekly_counters),
cells AS (SELECT site_id, cell_name, min(week_date) AS start FROM rows WHERE site_id IS NOT NULL GROUP BY 1, 2),
ss AS (SELECT site_id, min(start) AS s0 FROM cells GROUP BY 1),
new AS (SELECT c.* FROM cells c JOIN ss USING (site_id) WHERE c.start > ss.s0),
raw AS (SELECT DISTINCT site_id, start FROM new),
seq AS (
  SELECT *, CASE WHEN lag(start) OVER w IS NULL OR start - lag(start) OVER w >= 28 THEN 1 ELSE 0 END AS nw
  FROM raw WINDOW w AS (PARTITION BY site_id ORDER BY start)),
ses AS (SELECT *, sum(nw) OVER (PARTITION BY site_id ORDER BY start ROWS UNBOUNDED PRECEDING) AS sid FROM seq),
ev0 AS (SELECT site_id, sid, max(start) AS event_week, min(start) AS first_week FROM ses GROUP BY 1, 2),
nc AS (
  SELECT e.site_id, e.event_week, e.first_week, n.cell_name
  FROM new n JOIN ses s ON s.site_id = n.site_id AND s.start = n.start
  JOIN ev0 e ON e.site_id = s.site_id AND e.sid = s.sid),
bt AS (
  SELECT nc.site_id, nc.event_week, list_sort(list_distinct(list(r.cell_band))) AS bands,
         list_sort(list_distinct(list(r.cell_tech))) AS techs
  FROM nc JOIN rows r ON r.site_id = nc.site_id AND r.cell_name = nc.cell_name GROUP BY 1, 2),
cnt AS (SELECT site_id, event_week, first_week, count(DISTINCT cell_name) AS new_cells FROM nc GROUP BY 1, 2, 3),
events AS (
  SELECT cnt.site_id, cnt.event_week, cnt.first_week, bt.bands, bt.techs, cnt.new_cells,
         (SELECT count(*) FROM cells c WHERE c.site_id = cnt.site_id AND c.start < cnt.first_week) AS affected_cells
  FROM cnt JOIN bt ON bt.site_id = cnt.site_id AND bt.event_week = cnt.event_week)
"""

DETECT_PAST_UPGRADES_SQL = f"""
WITH {PAST_UPGRADES_SQL}
SELECT site_id, event_week, bands, techs, new_cells, affected_cells FROM events
"""

CAPACITY_BEFORE_UPGRADE_SQL = f"""
WITH {PAST_UPGRADES_SQL},
v AS (
  SELECT site_id, week_date, cell_tech AS tech,
         CASE WHEN isnan(average_number_of_users_in_queue) OR average_number_of_users_in_queue = -1 THEN NULL
              ELSE average_number_of_users_in_queue END AS q,
         CASE WHEN isnan(average_throughput_dl_kbps) OR average_throughput_dl_kbps = -1 THEN NULL
              ELSE average_throughput_dl_kbps END AS t
  FROM rows),
pw AS (SELECT site_id, week_date, tech, avg(q) AS q, avg(t) AS t FROM v GROUP BY 1, 2, 3)
SELECT e.site_id, e.event_week, pw.tech, avg(pw.q) AS queue_before, avg(pw.t) AS throughput_before
FROM events e JOIN pw ON pw.site_id = e.site_id
 AND pw.week_date >= e.event_week - INTERVAL 56 DAY AND pw.week_date <= e.event_week - INTERVAL 7 DAY
GROUP BY 1, 2, 3
"""


def _cluster_sql() -> str:
    from towerlens.plans.spatial import NEAREST_NEIGHBOUR_SITES_SQL

    return f"""
nn AS ({NEAREST_NEIGHBOUR_SITES_SQL}),
cs AS (SELECT DISTINCT upper(trim(site_id)) AS cluster_site FROM events),
mem AS (
  SELECT cluster_site, cluster_site AS member FROM cs
  UNION SELECT nn.site_id, nn.neighbour FROM nn JOIN cs ON cs.cluster_site = nn.site_id),
r2 AS (
  SELECT upper(trim(site_id)) AS member, week_date, cell_tech,
         CASE WHEN isnan(total_data_traffic_dl_gb) THEN NULL ELSE total_data_traffic_dl_gb END AS d
  FROM rows),
j AS (SELECT mem.cluster_site, r2.* FROM r2 JOIN mem USING (member)),
ct AS (
  SELECT cluster_site, week_date, cell_tech AS tech, count(*) AS rows, sum(d) AS data_dl_gb FROM j
  WHERE cell_tech IN ('3G', '4G') GROUP BY ALL
  UNION ALL
  SELECT cluster_site, week_date, 'ALL', count(*), sum(d) FROM j GROUP BY ALL)
"""


CLUSTER_WEEKLY_TRAFFIC_SQL = f"""
WITH {PAST_UPGRADES_SQL}, {_cluster_sql()}
SELECT * FROM ct
"""

UPGRADE_EVENT_WINDOW_FEATURES_SQL = f"""
WITH {PAST_UPGRADES_SQL}, {_cluster_sql()},
w AS (
  SELECT e.site_id, e.event_week, (ct.week_date - e.event_week) // 7 AS rel, ct.data_dl_gb AS v
  FROM events e JOIN ct ON ct.cluster_site = upper(trim(e.site_id)) AND ct.tech = 'ALL'
   AND ct.week_date BETWEEN e.event_week - INTERVAL 56 DAY AND e.event_week + INTERVAL 84 DAY),
f AS (
  SELECT site_id, event_week,
    count(v) FILTER (WHERE rel BETWEEN -8 AND -1) AS weeks_before,
    avg(v) FILTER (WHERE rel BETWEEN -8 AND -1) AS mean_before,
    stddev_samp(v) FILTER (WHERE rel BETWEEN -8 AND -1) AS std_before,
    quantile_cont(v, 0.5) FILTER (WHERE rel BETWEEN -8 AND -1) AS median_before,
    min(v) FILTER (WHERE rel BETWEEN -8 AND -1) AS min_before,
    max(v) FILTER (WHERE rel BETWEEN -8 AND -1) AS max_before,
    avg(v) FILTER (WHERE rel BETWEEN 9 AND 12) AS target
  FROM w GROUP BY site_id, event_week)
SELECT * FROM f WHERE weeks_before > 0 AND target IS NOT NULL
"""


PAST_UPGRADE_CONFIGURATION_SQL = f"""
WITH {PAST_UPGRADES_SQL},
k AS (
  SELECT e.site_id, e.event_week, r.cell_band AS band,
    count(DISTINCT r.cell_name) FILTER (WHERE r.week_date = e.event_week - INTERVAL 7 DAY) AS before,
    count(DISTINCT r.cell_name) FILTER (WHERE r.week_date = e.event_week) AS cells_after
  FROM events e JOIN rows r ON r.site_id = e.site_id
   AND (r.week_date = e.event_week OR r.week_date = e.event_week - INTERVAL 7 DAY)
  GROUP BY ALL)
SELECT site_id, event_week, band, cells_after FROM k WHERE cells_after > before AND before = 0
"""


def _typology_sql() -> str:
    return f"""
WITH {PAST_UPGRADES_SQL}, {_cluster_sql()},
fs AS (SELECT upper(trim(site_id)) AS member, cell_tech, cell_band, min(week_date) AS first FROM rows GROUP BY ALL),
p AS (
  SELECT e.site_id, e.event_week,
    count(DISTINCT struct_pack(m := fs.member, b := fs.cell_band)) FILTER (WHERE fs.cell_tech = '3G') AS pairs_3g,
    count(DISTINCT struct_pack(m := fs.member, b := fs.cell_band)) FILTER (WHERE fs.cell_tech = '4G') AS pairs_4g
  FROM events e JOIN mem ON mem.cluster_site = upper(trim(e.site_id)) JOIN fs ON fs.member = mem.member
  WHERE fs.first < e.event_week GROUP BY ALL),
nb AS (SELECT cluster_site, count(*) AS n FROM mem WHERE member <> cluster_site GROUP BY cluster_site)
SELECT e.site_id, e.event_week, coalesce(p.pairs_3g, 0) AS pairs_3g, coalesce(p.pairs_4g, 0) AS pairs_4g,
       coalesce(nb.n, 0) AS neighbours
FROM events e LEFT JOIN p ON p.site_id = e.site_id AND p.event_week = e.event_week
LEFT JOIN nb ON nb.cluster_site = upper(trim(e.site_id))
"""


UPGRADE_TYPOLOGY_SQL = _typology_sql()


def _interfering_sql() -> str:
    from towerlens.plans.spatial import SITE_POINTS_SQL, _hav

    return f"""
WITH {PAST_UPGRADES_SQL}, {SITE_POINTS_SQL},
pairs AS (
  SELECT a.site AS s, b.site AS n, {_hav('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS km
  FROM site_points a, site_points b WHERE a.site <> b.site),
r AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY km, n) AS rk FROM pairs WHERE km > 0),
c AS (
  SELECT e.site_id, e.event_week, r.n AS neighbour, r.km, list_has_any(e.bands, ['L700', 'L800', 'U900']) AS low
  FROM events e JOIN r ON r.s = upper(trim(e.site_id)) WHERE r.rk <= 2)
SELECT DISTINCT c.site_id, c.event_week, c.neighbour, e2.event_week AS neighbour_week
FROM c JOIN events e2 ON upper(trim(e2.site_id)) = c.neighbour
WHERE (CASE WHEN c.low THEN c.km < 3.5 ELSE c.km < 2 END) AND abs(e2.event_week - c.event_week) <= 56
"""


INTERFERING_UPGRADES_SQL = _interfering_sql()


PROJECT_UPGRADE_GAIN_SQL = f"""
WITH f AS ({UPGRADE_EVENT_WINDOW_FEATURES_SQL}),
tr AS ({REGIONAL_TRAFFIC_TREND_SQL}),
reg AS (
  SELECT upper(trim(site_id)) AS site, min(region) AS region FROM site_cells
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM site_cells) AND region IS NOT NULL GROUP BY 1),
g AS (SELECT region, CASE WHEN intercept <> 0 AND slope IS NOT NULL THEN least(slope / intercept, 0.5 / 52) END AS g FROM tr),
u AS (
  SELECT f.site_id, f.event_week, greatest(0.0, f.target - f.mean_before) AS uplift, reg.region
  FROM f LEFT JOIN reg ON reg.site = upper(trim(f.site_id))),
r AS (
  SELECT u.*, coalesce(g1.g, (SELECT g FROM g WHERE region = 'GLOBAL'), 0.0) AS rate
  FROM u LEFT JOIN g g1 ON g1.region = u.region)
SELECT site_id, event_week, CAST(t.w AS INTEGER) AS w, CAST(event_week + CAST(7 * t.w AS INTEGER) AS DATE) AS week_date,
  CASE WHEN t.w <= 8 THEN 0.0 ELSE uplift * (1 + rate * greatest(0, least(t.w, 104) - 52)) END AS gain
FROM r CROSS JOIN range(1, 261) t(w)
"""


TRAFFIC_PER_ADDED_BAND_SQL = f"""
WITH {PAST_UPGRADES_SQL},
k AS (
  SELECT e.site_id, e.event_week, r.cell_band AS band,
    count(DISTINCT r.cell_name) FILTER (WHERE r.week_date = e.event_week - INTERVAL 7 DAY) AS before,
    count(DISTINCT r.cell_name) FILTER (WHERE r.week_date = e.event_week) AS cells_after
  FROM events e JOIN rows r ON r.site_id = e.site_id
   AND (r.week_date = e.event_week OR r.week_date = e.event_week - INTERVAL 7 DAY)
  GROUP BY ALL),
added AS (SELECT site_id, event_week, band FROM k WHERE cells_after > before AND before = 0),
cb AS (
  SELECT site_id, cell_name, min(week_date) AS start, list_distinct(list(cell_band)) AS bands
  FROM rows WHERE site_id IS NOT NULL GROUP BY 1, 2),
old AS (
  SELECT a.site_id, a.event_week, a.band, cb.cell_name FROM added a
  JOIN events ev ON ev.site_id = a.site_id AND ev.event_week = a.event_week
  JOIN cb ON cb.site_id = a.site_id WHERE cb.start < ev.first_week),
fresh AS (
  SELECT a.site_id, a.event_week, a.band, nc.cell_name FROM added a
  JOIN nc ON nc.site_id = a.site_id AND nc.event_week = a.event_week
  JOIN cb ON cb.site_id = nc.site_id AND cb.cell_name = nc.cell_name WHERE list_contains(cb.bands, a.band)),
mem AS (SELECT * FROM old UNION SELECT * FROM fresh),
dd AS (
  SELECT site_id, cell_name, week_date,
         CASE WHEN isnan(total_data_traffic_dl_gb) THEN NULL ELSE total_data_traffic_dl_gb END AS d
  FROM rows),
w AS (
  SELECT m.site_id, m.event_week, m.band, dd.week_date, sum(dd.d) AS s
  FROM mem m JOIN dd ON dd.site_id = m.site_id AND dd.cell_name = m.cell_name
  WHERE (dd.week_date - m.event_week) // 7 BETWEEN 5 AND 8 AND (dd.week_date - m.event_week) % 7 = 0
  GROUP BY ALL)
SELECT site_id, event_week, band, count(*) AS weeks, avg(s) AS mean_traffic FROM w GROUP BY ALL
"""
