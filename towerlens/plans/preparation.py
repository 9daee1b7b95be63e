"""Preparation jobs: inventory snapshots and codes, series exclusion, capacity panel, hourly busy hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from towerlens.functions import calendar
from towerlens.functions.calendar import iso_week_period
from towerlens.functions.codes import canonical_band, fold_text, site_key
from towerlens.functions.geo import haversine_km
from towerlens.operators import preparation as pp
from towerlens.session import job_folder
from towerlens.sources import tables as tb
from towerlens.sources.sinks import cut_lineage, write_table

WEEK = "week_date"


def latest_site_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enabled 3G and 4G cells with a known region from the newest inventory snapshot."""
    rows = tb.newest_snapshot(tb.site_cells(spark, data_dir), within_days=1)
    rows = rows.filter((F.col("cell_status") == "ENABLED") & F.col("cell_tech").isin("3G", "4G") & F.col("region").isNotNull())
    return rows.select(
        "snapshot_date", "site_id", "cell_name", "cell_tech", "cell_band", "latitude", "longitude", "region", "area_type"
    ).distinct()


def dedupe_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites registered twice in the newest snapshot, the distance between the records, and whether one can go."""
    rows = tb.newest_snapshot(tb.site_cells(spark, data_dir))
    recs = rows.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        site_key("site_id").alias("site_id"), "latitude", "longitude"
    ).distinct()
    per = recs.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct("latitude", "longitude")).alias("a"),
        F.max(F.struct("latitude", "longitude")).alias("b"),
    ).filter(F.col("_n") == 2)
    km = haversine_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")
    return per.select("site_id", km.alias("distance_km")).withColumn("same_place", F.round("distance_km", 3) == 0)


def normalise_site_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw band spellings to canonical bands and raw province names to an accent-folded key."""
    cells = tb.site_cells(spark, data_dir)
    bands = cells.select("cell_band", "cell_tech").distinct().select(
        F.lit("band").alias("kind"),
        F.col("cell_band").alias("raw_value"),
        F.col("cell_tech").alias("tech"),
        canonical_band("cell_band", "cell_tech").alias("canonical"),
    )
    provinces = cells.select("province").distinct().filter(F.col("province").isNotNull()).select(
        F.lit("province").alias("kind"),
        F.col("province").alias("raw_value"),
        F.lit(None).cast("string").alias("tech"),
        fold_text("province").alias("canonical"),
    )
    return bands.unionByName(provinces)


def reconcile_site_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose site name or site id as each cell's site key by which of them prefixes the cell name."""
    rows = tb.site_cells(spark, data_dir).select("site_id", "site_name", "cell_name").distinct()
    sid, sname, cell = F.col("site_id"), F.col("site_name"), F.col("cell_name")
    same = F.coalesce(sname == sid, F.lit(False))
    by_name = F.coalesce(cell.startswith(sname) & ~sname.startswith(sid), F.lit(False))
    by_id = F.coalesce(cell.startswith(sid), F.lit(False))
    rule = F.when(same, "same").when(by_name, "name").when(by_id, "id").otherwise("none")
    resolved = F.when(~same & by_name, sname).otherwise(sid)
    return rows.select("site_id", "site_name", "cell_name", resolved.alias("resolved_site"), rule.alias("rule"))


def series_exclusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells removed from forecasting as recent, unmounted, gappy or volatile, with the first rule that removed each."""
    weekly = tb.weekly(spark, data_dir)
    # Copies lie with their cell, so the rows are moved only once.
    return pp.exclusion_report(tb.clean_counters(weekly.repartition("cell_name")), weekly)


def align_counters_with_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly counters of inventory cells, cut at the earliest last week among technologies."""
    counters = tb.weekly(spark, data_dir).dropDuplicates()
    inventory = tb.newest_snapshot(tb.site_cells(spark, data_dir))
    out = pp.align_with_inventory(counters, inventory)
    return out.select("cell_name", "cell_tech", WEEK, "site_id", tb.DATA, tb.VOICE)


def upgrade_cost_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The band that each capex and opex action adds."""
    return pp.cost_bands(tb.read(spark, data_dir, "upgrade_costs"))


def export_topology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-column cell topology of the newest snapshot, without 2G and without duplicates; written as a table."""
    rows = tb.newest_snapshot(tb.site_cells(spark, data_dir))
    rows = rows.filter((F.col("cell_tech") != "2G") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    topo = rows.select("site_id", "cell_name", "cell_tech", "cell_band", "latitude", "longitude").distinct()
    return write_table(topo, job_folder(spark, "topology", data_dir))


TDD_PATTERNS = ["_T23_", "TDD"]


def filter_tdd_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rows of TDD cells, recognised by name patterns, each row once."""
    cond = F.lit(False)
    for p in TDD_PATTERNS:
        cond = cond | F.col("cell_name").contains(p)
    return tb.weekly(spark, data_dir).filter(cond).select("cell_name", WEEK, "site_id", tb.DATA)


def calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, week and month of each weekly period, with a check that the period is the ISO week of its date."""
    rows = tb.weekly(spark, data_dir).select("week_period", WEEK).distinct()
    return rows.select(
        "week_period",
        WEEK,
        (F.col("week_period") / 100).cast("int").alias("year"),
        (F.col("week_period") % 100).cast("int").alias("week"),
        F.month(WEEK).alias("month"),
        (F.col("week_period") == iso_week_period(WEEK)).alias("iso_matches"),
    )


def busy_hour_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the two vendor layouts of hourly counters and pick each cell's busy hour."""
    busy = pp.busy_hours(tb.read(spark, data_dir, "hourly_counters"))
    return busy.select("cell", "hour_date", "enodeb", "vendor", "score", "dl_bits", "ul_bits", "prb_available")


def busiest_cell_per_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among busy hours, the cell with most downlink traffic per node, sector and frequency, if in the weekly panel."""
    busy = pp.busy_hours(tb.read(spark, data_dir, "hourly_counters"))
    return pp.busiest_per_sector(busy, tb.weekly(spark, data_dir))


def scale_busy_hour_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly growth rates per cell from weekly traffic, applied to its busy-hour downlink and uplink traffic."""
    rates = pp.growth_rates(tb.weekly(spark, data_dir))
    busy = pp.busy_hours(tb.read(spark, data_dir, "hourly_counters")).select("cell", "dl_bits", "ul_bits")
    out = rates.join(busy, rates.cell_name == busy.cell, "inner")
    return out.select(
        "cell",
        "rate_dl",
        "rate_ul",
        (F.col("dl_bits") * F.col("rate_dl")).alias("dl_bits_scaled"),
        (F.col("ul_bits") * F.col("rate_ul")).alias("ul_bits_scaled"),
    )


def split_hourly_by_duplex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly extract as one folder per duplex mode (a rerun replaces it) and summarise what was written."""
    hourly = tb.read(spark, data_dir, "hourly_counters")
    written = write_table(hourly, job_folder(spark, "hourly_by_duplex", data_dir), partition_by=["duplex"])
    return written.groupBy("duplex").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("cell").alias("cells")
    )


def capacity_panel(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Clean panel of usable inventory cells and the exclusion report."""
    excluded = cut_lineage(series_exclusion_report(spark, data_dir))
    usable = tb.weekly(spark, data_dir).join(excluded.select("cell_name"), on="cell_name", how="left_anti")
    inventory = tb.newest_snapshot(tb.site_cells(spark, data_dir))
    inventory = inventory.filter(F.col("cell_status") == "ENABLED")
    # Copies are dropped last, since aligning reads the rows twice and treats copies alike.
    aligned = pp.align_with_inventory(usable, inventory)
    return tb.clean_counters(aligned, throughput_sentinel=True, data_sentinel=True), excluded


def prepare_capacity_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capacity data preparation: the clean weekly panel of usable cells aligned with the inventory.

    Also writes the exclusion report and the cost bands beside the panel.
    """
    panel, excluded = capacity_panel(spark, data_dir)
    write_table(excluded, job_folder(spark, "capacity_exclusions", data_dir))
    write_table(pp.cost_bands(tb.read(spark, data_dir, "upgrade_costs")), job_folder(spark, "capacity_cost_bands", data_dir))
    return write_table(panel, job_folder(spark, "capacity_panel", data_dir))


def inventory_name_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory rows whose trimmed cell name does not start with the row's own site id and an underscore.

    The comparison is literal and case-sensitive; each failing (snapshot,
    site, cell) is reported once with the number of table rows carrying it.
    """
    cells = tb.site_cells(spark, data_dir)
    prefix = F.concat(F.col("site_id"), F.lit("_"))
    name = F.trim(F.col("cell_name"))
    ok = F.coalesce(F.substring(name, 1, F.length(prefix)) == prefix, F.lit(False))
    bad = cells.filter(~ok)
    return bad.groupBy("snapshot_date", "site_id", "cell_name").agg(F.count(F.lit(1)).alias("rows"))


INVENTORY_NAME_PATTERN_SQL = """
SELECT snapshot_date, site_id, cell_name, count(*) AS rows
FROM site_cells
WHERE NOT coalesce(starts_with(trim(cell_name), site_id || '_'), false)
GROUP BY ALL
"""


CALENDAR_FIELDS_SQL = """
SELECT DISTINCT week_period, week_date, CAST(week_period // 100 AS INTEGER) AS year, CAST(week_period % 100 AS INTEGER) AS week,
       CAST(month(week_date) AS INTEGER) AS month, week_period = isoyear(week_date) * 100 + week(week_date) AS iso_matches
FROM weekly_counters
"""

UPGRADE_COST_BANDS_SQL = """
SELECT action,
  CASE WHEN regexp_matches(action, '^Add [0-9]+$') THEN 'L' || regexp_extract(action, '^Add ([0-9]+)$', 1)
       WHEN action IN ('Add U900', 'Add U2100') THEN substr(action, 5) END AS band,
  capex, yearly_rural_opex, yearly_urban_opex
FROM upgrade_costs
"""


LATEST_SITE_SNAPSHOT_SQL = """
SELECT DISTINCT snapshot_date, site_id, cell_name, cell_tech, cell_band, latitude, longitude, region, area_type
FROM site_cells
WHERE snapshot_date >= (SELECT max(snapshot_date) FROM site_cells) - INTERVAL 1 DAY
  AND cell_status = 'ENABLED' AND cell_tech IN ('3G', '4G') AND region IS NOT NULL
"""

DEDUPE_SITES_SQL = """
WITH r AS (
  SELECT DISTINCT upper(trim(site_id)) AS site_id, latitude, longitude FROM site_cells
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM site_cells) AND latitude IS NOT NULL AND longitude IS NOT NULL),
p AS (
  SELECT site_id, min(struct_pack(la := latitude, lo := longitude)) AS a, max(struct_pack(la := latitude, lo := longitude)) AS b
  FROM r GROUP BY site_id HAVING count(*) = 2),
d AS (
  SELECT site_id, 2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0,
    pow(sin(radians(b.la - a.la) / 2), 2) + cos(radians(a.la)) * cos(radians(b.la)) * pow(sin(radians(b.lo - a.lo) / 2), 2)))))
    AS distance_km
  FROM p)
SELECT site_id, distance_km, round(distance_km, 3) = 0 AS same_place FROM d
"""

RECONCILE_SITE_NAMES_SQL = """
SELECT DISTINCT site_id, site_name, cell_name,
  CASE WHEN site_name = site_id THEN site_id
       WHEN starts_with(cell_name, site_name) AND NOT starts_with(site_name, site_id) THEN site_name
       ELSE site_id END AS resolved_site,
  CASE WHEN site_name = site_id THEN 'same'
       WHEN starts_with(cell_name, site_name) AND NOT starts_with(site_name, site_id) THEN 'name'
       WHEN starts_with(cell_name, site_id) THEN 'id' ELSE 'none' END AS rule
FROM site_cells
"""

EXPORT_TOPOLOGY_SQL = """
SELECT DISTINCT site_id, cell_name, cell_tech, cell_band, latitude, longitude FROM site_cells
WHERE snapshot_date = (SELECT max(snapshot_date) FROM site_cells) AND cell_tech <> '2G'
  AND latitude IS NOT NULL AND longitude IS NOT NULL
"""

FILTER_TDD_CELLS_SQL = """
SELECT cell_name, week_date, site_id, total_data_traffic_dl_gb FROM weekly_counters
WHERE contains(cell_name, '_T23_') OR contains(cell_name, 'TDD')
"""

SPLIT_HOURLY_BY_DUPLEX_SQL = """
SELECT duplex, count(*) AS rows, count(DISTINCT cell) AS cells FROM hourly_counters GROUP BY duplex
"""

ALIGN_COUNTERS_WITH_SITES_SQL = """
WITH r AS (SELECT DISTINCT * FROM weekly_counters),
inv AS (SELECT DISTINCT cell_name, cell_tech FROM site_cells WHERE snapshot_date = (SELECT max(snapshot_date) FROM site_cells)),
k AS (SELECT r.* FROM r JOIN inv ON inv.cell_name = r.cell_name AND inv.cell_tech = r.cell_tech),
cut AS (SELECT min(last) AS c FROM (SELECT cell_tech, max(week_date) AS last FROM k GROUP BY cell_tech))
SELECT cell_name, cell_tech, week_date, site_id, total_data_traffic_dl_gb, total_voice_traffic_kerlangs
FROM k WHERE week_date <= (SELECT c FROM cut)
"""

BUSY_HOUR_EXTRACT_SQL = """
WITH h AS (SELECT DISTINCT * FROM hourly_counters),
s AS (
  SELECT *, CASE WHEN vendor = 'VENDOR_A' THEN coalesce(l_traffic_activeuser_dl_qci_2, 0) + coalesce(l_traffic_activeuser_dl_qci_3, 0)
      + coalesce(l_traffic_activeuser_dl_qci_4, 0) + coalesce(l_traffic_activeuser_dl_qci_5, 0) + coalesce(l_traffic_activeuser_dl_qci_6, 0)
      + coalesce(l_traffic_activeuser_dl_qci_7, 0) + coalesce(l_traffic_activeuser_dl_qci_8, 0) + coalesce(l_traffic_activeuser_dl_qci_9, 0)
    WHEN vendor = 'VENDOR_B' THEN coalesce(dl_bufferusers_avg, 0) END AS score
  FROM h),
b AS (SELECT *, row_number() OVER (PARTITION BY cell ORDER BY score DESC NULLS LAST, hour_date, extract_ts DESC) AS rn FROM s)
SELECT cell, hour_date, code_elt_enodeb AS enodeb, vendor, score, l_thrp_bits_dl AS dl_bits, l_thrp_bits_ul AS ul_bits,
       round_even(l_chmeas_prb_dl_avail / 50, 0) * 50 AS prb_available
FROM b WHERE rn = 1
"""

BUSIEST_CELL_PER_SECTOR_SQL = f"""
WITH bh AS ({BUSY_HOUR_EXTRACT_SQL}),
f AS (
  SELECT bh.*, h.frequency_band FROM bh JOIN (SELECT DISTINCT cell, hour_date, extract_ts, frequency_band FROM hourly_counters) h
    ON h.cell = bh.cell AND h.hour_date = bh.hour_date),
x AS (SELECT *, regexp_extract(cell, '_([^_]*)$', 1) AS sector FROM f),
r AS (SELECT *, row_number() OVER (PARTITION BY enodeb, sector, frequency_band ORDER BY dl_bits DESC NULLS LAST, cell) AS rn FROM x)
SELECT DISTINCT enodeb, sector, frequency_band, cell, hour_date, dl_bits FROM r
WHERE rn = 1 AND cell IN (SELECT cell_name FROM weekly_counters)
"""

SCALE_BUSY_HOUR_GROWTH_SQL = f"""
WITH bh AS ({BUSY_HOUR_EXTRACT_SQL}),
t AS (SELECT max(week_period) AS tw FROM weekly_counters),
s AS (
  SELECT cell_name,
    sum(CASE WHEN isnan(total_data_traffic_dl_gb) THEN NULL ELSE total_data_traffic_dl_gb END) FILTER (WHERE week_period = (SELECT tw FROM t)) AS dl_t,
    sum(CASE WHEN isnan(total_data_traffic_ul_gb) THEN NULL ELSE total_data_traffic_ul_gb END) FILTER (WHERE week_period = (SELECT tw FROM t)) AS ul_t,
    sum(CASE WHEN isnan(total_data_traffic_dl_gb) THEN NULL ELSE total_data_traffic_dl_gb END) FILTER (WHERE week_period = (SELECT tw FROM t) - 100) AS dl_b,
    sum(CASE WHEN isnan(total_data_traffic_ul_gb) THEN NULL ELSE total_data_traffic_ul_gb END) FILTER (WHERE week_period = (SELECT tw FROM t) - 100) AS ul_b,
    count(*) FILTER (WHERE week_period = (SELECT tw FROM t)) AS n_t
  FROM weekly_counters GROUP BY cell_name),
r AS (
  SELECT cell_name,
    CASE WHEN dl_b IS NULL OR dl_b = 0 THEN coalesce(dl_t, 0) ELSE coalesce(dl_t, 0) / dl_b END AS rate_dl,
    CASE WHEN ul_b IS NULL OR ul_b = 0 THEN 1.0 ELSE coalesce(ul_t, 0) / ul_b END AS rate_ul
  FROM s WHERE n_t > 0)
SELECT bh.cell, r.rate_dl, r.rate_ul, bh.dl_bits * r.rate_dl AS dl_bits_scaled, bh.ul_bits * r.rate_ul AS ul_bits_scaled
FROM bh JOIN r ON r.cell_name = bh.cell
"""


def week_period_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates, month and distance in weeks of each YYYYWW period, worked out from the period alone."""
    periods = tb.weekly(spark, data_dir).select("week_period").distinct().withColumn("monday", calendar.period_monday("week_period"))
    # One row per week of the calendar, so a single window holds them all.
    first = F.min("monday").over(Window.partitionBy())
    return periods.select(
        "week_period",
        "monday",
        F.date_add("monday", 4).alias("friday"),
        calendar.month_period("monday").alias("month_period"),
        calendar.weeks_between(first, "monday").alias("weeks_since_first"),
    )
