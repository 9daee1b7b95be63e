"""Spatial jobs: site distances, nearest neighbours, candidate sites and map grids.

Site points come from the newest inventory snapshot: one point per upper-cased
trimmed site id, the smallest (latitude, longitude) pair among its rows with
both coordinates. Every distance is a haversine distance on a 6371 km sphere,
and every neighbour search is a bucketed radius join, never all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from towerlens.functions.codes import site_key
from towerlens.functions.geo import haversine_km
from towerlens.operators import spatial as sp
from towerlens.session import job_folder
from towerlens.sources import geojson
from towerlens.sources import tables as tb

PAIR_RADIUS_KM = 10.0
NEIGHBOUR_RADIUS_KM = 3.5
NEIGHBOURS = 3
GRID_STEP_DEG = "0.05"
POPULATION_SQUARE_M = 5000.0

# Site points and haversine distance, shared by the reference SQL below.
SITE_POINTS_SQL = """
site_points AS (
  SELECT site, lat, lon FROM (
    SELECT upper(trim(site_id)) AS site, latitude AS lat, longitude AS lon,
           row_number() OVER (PARTITION BY upper(trim(site_id)) ORDER BY latitude, longitude) AS rn
    FROM site_cells
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM site_cells)
      AND latitude IS NOT NULL AND longitude IS NOT NULL)
  WHERE rn = 1)
"""


def _hav(a_lat: str, a_lon: str, b_lat: str, b_lon: str) -> str:
    return (
        f"2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0, pow(sin(radians({b_lat} - {a_lat}) / 2), 2) + "
        f"cos(radians({a_lat})) * cos(radians({b_lat})) * pow(sin(radians({b_lon} - {a_lon}) / 2), 2)))))"
    )


def site_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.site_points(tb.site_cells(spark, data_dir))


def site_distance_pairs(spark: SparkSession, data_dir: str, radius_km: float = PAIR_RADIUS_KM) -> DataFrame:
    """All ordered pairs of distinct sites within ``radius_km``, with their great-circle distance."""
    return sp.site_pairs(site_points(spark, data_dir), radius_km)


SITE_DISTANCE_PAIRS_SQL = f"""
WITH {SITE_POINTS_SQL}
SELECT * FROM (
  SELECT a.site AS site_a, b.site AS site_b, {_hav('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS km
  FROM site_points a, site_points b WHERE a.site <> b.site)
WHERE km <= 10
"""


def nearest_neighbour_sites(
    spark: SparkSession, data_dir: str, radius_km: float = NEIGHBOUR_RADIUS_KM, k: int = NEIGHBOURS
) -> DataFrame:
    """Each site's ``k`` nearest other sites closer than ``radius_km``, and its cluster key.

    The cluster key is the site followed by its kept neighbours in rank order,
    joined with '_'.
    """
    near = sp.nearest_within(site_points(spark, data_dir), radius_km, k)
    w = Window.partitionBy("site").orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    members = F.collect_list("neighbour").over(w)
    return near.select(
        F.col("site").alias("site_id"),
        F.col("rank").cast("int").alias("rank"),
        "neighbour",
        "km",
        F.array_join(F.concat(F.array("site"), members), "_").alias("cluster_key"),
    )


NEAREST_NEIGHBOUR_SITES_SQL = f"""
WITH {SITE_POINTS_SQL},
pairs AS (
  SELECT a.site AS site_id, b.site AS neighbour, {_hav('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS km
  FROM site_points a, site_points b WHERE a.site <> b.site),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY site_id ORDER BY km, neighbour) AS INTEGER) AS rank
  FROM pairs WHERE km > 0 AND km < 3.5)
SELECT r.site_id, r.rank, r.neighbour, r.km,
       r.site_id || '_' || string_agg(r2.neighbour, '_' ORDER BY r2.rank) AS cluster_key
FROM ranked r JOIN ranked r2 ON r.site_id = r2.site_id AND r2.rank <= 3
WHERE r.rank <= 3
GROUP BY r.site_id, r.rank, r.neighbour, r.km
"""


def nearest_site_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each candidate site the region of its nearest existing site, at any distance."""
    cells = tb.site_cells(spark, data_dir)
    cands = tb.read(spark, data_dir, "candidate_sites").select(
        F.col("site_id").alias("candidate_id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    )
    nearest = sp.nearest_any_distance(cands, tb.site_points(cells), "candidate_id")
    regions = tb.site_regions(cells)
    out = cands.select("candidate_id").join(nearest, on="candidate_id", how="left")
    out = out.join(regions, on="site", how="left")
    return out.select("candidate_id", F.col("site").alias("nearest_site"), "km", "region")


NEAREST_SITE_REGION_SQL = f"""
WITH {SITE_POINTS_SQL},
regions AS (
  SELECT upper(trim(site_id)) AS site, min(region) AS region FROM site_cells
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM site_cells) AND region IS NOT NULL
  GROUP BY 1),
d AS (
  SELECT c.site_id AS candidate_id, p.site, {_hav('c.latitude', 'c.longitude', 'p.lat', 'p.lon')} AS km
  FROM candidate_sites c, site_points p),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY candidate_id ORDER BY km, site) AS rn FROM d) WHERE rn = 1)
SELECT c.site_id AS candidate_id, b.site AS nearest_site, b.km, r.region
FROM candidate_sites c LEFT JOIN best b ON b.candidate_id = c.site_id LEFT JOIN regions r ON r.site = b.site
"""


def _candidate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """(candidate_id, cell) with the congested-cell list split, trimmed, without empty or repeated names."""
    cands = tb.read(spark, data_dir, "candidate_sites")
    cells = cands.select(
        F.col("site_id").alias("candidate_id"), F.explode(F.split("congested_cells", ",")).alias("cell")
    ).select("candidate_id", F.trim("cell").alias("cell"))
    return cells.filter(F.col("cell") != "").distinct()


def candidate_neighbour_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each candidate site, the two nearest sites among those carrying its congested cells."""
    cands = tb.read(spark, data_dir, "candidate_sites").select(
        F.col("site_id").alias("candidate_id"), F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon")
    )
    cell_rows = tb.site_cells(spark, data_dir)
    newest = tb.newest_snapshot(cell_rows).select(F.col("cell_name").alias("cell"), site_key("site_id").alias("site"))
    sites = _candidate_cells(spark, data_dir).join(newest.distinct(), on="cell", how="inner").select("candidate_id", "site").distinct()
    pts = tb.site_points(cell_rows)
    ranked = sites.join(cands, on="candidate_id").join(pts, on="site", how="left")
    ranked = ranked.withColumn("km", haversine_km("c_lat", "c_lon", "lat", "lon"))
    w = Window.partitionBy("candidate_id").orderBy(F.col("km").asc_nulls_last(), "site")
    ranked = ranked.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 2)
    top = ranked.groupBy("candidate_id").agg(
        F.max(F.when(F.col("_r") == 1, F.col("site"))).alias("neighbour_1"),
        F.max(F.when(F.col("_r") == 1, F.col("km"))).alias("km_1"),
        F.max(F.when(F.col("_r") == 2, F.col("site"))).alias("neighbour_2"),
        F.max(F.when(F.col("_r") == 2, F.col("km"))).alias("km_2"),
    )
    return cands.select("candidate_id").join(top, on="candidate_id", how="left").select(
        "candidate_id", "neighbour_1", "km_1", "neighbour_2", "km_2"
    )


CANDIDATE_CELLS_SQL = """
cand_cells AS (
  SELECT DISTINCT site_id AS candidate_id, trim(c) AS cell
  FROM candidate_sites, unnest(string_split(congested_cells, ',')) AS t(c)
  WHERE trim(c) <> '')
"""

CANDIDATE_NEIGHBOUR_RANKS_SQL = f"""
WITH {SITE_POINTS_SQL}, {CANDIDATE_CELLS_SQL},
newest AS (SELECT DISTINCT cell_name AS cell, upper(trim(site_id)) AS site FROM site_cells
           WHERE snapshot_date = (SELECT max(snapshot_date) FROM site_cells)),
s AS (SELECT DISTINCT cc.candidate_id, n.site FROM cand_cells cc JOIN newest n ON n.cell = cc.cell),
d AS (
  SELECT s.candidate_id, s.site, {_hav('c.latitude', 'c.longitude', 'p.lat', 'p.lon')} AS km
  FROM s JOIN candidate_sites c ON c.site_id = s.candidate_id LEFT JOIN site_points p ON p.site = s.site),
r AS (SELECT *, row_number() OVER (PARTITION BY candidate_id ORDER BY km NULLS LAST, site) AS rn FROM d)
SELECT c.site_id AS candidate_id,
       max(CASE WHEN rn = 1 THEN site END) AS neighbour_1, max(CASE WHEN rn = 1 THEN km END) AS km_1,
       max(CASE WHEN rn = 2 THEN site END) AS neighbour_2, max(CASE WHEN rn = 2 THEN km END) AS km_2
FROM candidate_sites c LEFT JOIN r ON r.candidate_id = c.site_id
GROUP BY c.site_id
"""


def neighbour_cell_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct 4G cells on the two neighbour sites of each candidate."""
    ranks = candidate_neighbour_ranks(spark, data_dir)
    members = ranks.select("candidate_id", F.explode_outer(F.array("neighbour_1", "neighbour_2")).alias("site"))
    cells = (
        tb.newest_snapshot(tb.site_cells(spark, data_dir))
        .filter(F.col("cell_tech") == "4G")
        .select(site_key("site_id").alias("site"), "cell_name")
        .distinct()
    )
    counted = members.join(cells, on="site", how="left").groupBy("candidate_id").agg(
        F.count_distinct("cell_name").alias("cells_4g")
    )
    return counted.select("candidate_id", F.col("cells_4g").cast("bigint"))


NEIGHBOUR_CELL_COUNT_SQL = f"""
WITH ranks AS ({CANDIDATE_NEIGHBOUR_RANKS_SQL}),
m AS (SELECT candidate_id, neighbour_1 AS site FROM ranks UNION ALL SELECT candidate_id, neighbour_2 FROM ranks),
cells AS (SELECT DISTINCT upper(trim(site_id)) AS site, cell_name FROM site_cells
          WHERE snapshot_date = (SELECT max(snapshot_date) FROM site_cells) AND cell_tech = '4G')
SELECT m.candidate_id, count(DISTINCT cells.cell_name) AS cells_4g
FROM m LEFT JOIN cells ON cells.site = m.site
GROUP BY m.candidate_id
"""


def candidate_cell_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate site, a JSON list of its congested cells with their coordinates."""
    cands = tb.read(spark, data_dir, "candidate_sites").select(F.col("site_id").alias("candidate_id"))
    coords = (
        tb.newest_snapshot(tb.site_cells(spark, data_dir))
        .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy(F.col("cell_name").alias("cell"))
        .agg(F.min(F.struct("latitude", "longitude")).alias("p"))
    )
    cells = _candidate_cells(spark, data_dir).join(coords, on="cell", how="left")
    items = F.struct(F.col("cell"), F.col("p.latitude").alias("latitude"), F.col("p.longitude").alias("longitude"))
    per = cells.groupBy("candidate_id").agg(
        F.count(F.lit(1)).cast("int").alias("cells"), F.array_sort(F.collect_list(items)).alias("_items")
    )
    out = cands.join(per, on="candidate_id", how="left")
    return out.select(
        "candidate_id",
        F.coalesce("cells", F.lit(0)).alias("cells"),
        F.to_json(F.coalesce("_items", F.array()), {"ignoreNullFields": "false"}).alias("cells_json"),
    )


def district_bounding_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope of all geocoder boxes of each district's settlements; null when it has none."""
    rows = tb.read(spark, data_dir, "settlements").select("district", F.explode_outer("geocoder_boxes").alias("b"))
    return rows.groupBy("district").agg(
        F.min("b.min_x").alias("min_x"),
        F.min("b.min_y").alias("min_y"),
        F.max("b.max_x").alias("max_x"),
        F.max("b.max_y").alias("max_y"),
    )


DISTRICT_BOUNDING_BOXES_SQL = """
SELECT s.district, min(b.min_x) AS min_x, min(b.min_y) AS min_y, max(b.max_x) AS max_x, max(b.max_y) AS max_y
FROM settlements s LEFT JOIN (
  SELECT settlement_id, unnest(geocoder_boxes) AS b FROM settlements) x ON x.settlement_id = s.settlement_id
GROUP BY s.district
"""


def sites_cells_per_square(spark: SparkSession, data_dir: str, tech: str = "4G", step_deg: str = GRID_STEP_DEG) -> DataFrame:
    """Sites and cells of one technology per map square of ``step_deg`` degrees, empty squares as 0.

    The grid covers the newest snapshot's rows of that technology; a point on a
    square border counts in no square.
    """
    rows = tb.newest_snapshot(tb.site_cells(spark, data_dir)).filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & (F.col("cell_tech") == tech)
    )
    counts = {
        "sites": F.count_distinct(site_key("site_id")),
        "cells": F.count_distinct("cell_name"),
    }
    return sp.grid_counts(rows, "latitude", "longitude", step_deg, counts).select(
        "gy", "gx", F.col("sites").cast("bigint"), F.col("cells").cast("bigint")
    )


def population_per_square(spark: SparkSession, data_dir: str, side: float = POPULATION_SQUARE_M) -> DataFrame:
    """Population of each square of a planar grid, sharing each settlement's population by overlap area."""
    return sp.population_grid(tb.read(spark, data_dir, "settlements"), side)


def coverage_grid_report(spark: SparkSession, data_dir: str, step_deg: str = GRID_STEP_DEG) -> DataFrame:
    """Sites and cells per map square for every technology, with the operator's vendor mix.

    One row per (technology, square) over a grid that covers all newest-snapshot
    cells of that technology; squares without a cell show 0.
    """
    cells = tb.newest_snapshot(tb.site_cells(spark, data_dir)).filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    techs = [r[0] for r in cells.select("cell_tech").distinct().orderBy("cell_tech").collect()]
    parts = []
    for tech in techs:
        rows = cells.filter(F.col("cell_tech") == tech)
        counts = {
            "sites": F.count_distinct(site_key("site_id")),
            "cells": F.count_distinct("cell_name"),
            "vendors": F.count_distinct("vendor"),
        }
        parts.append(sp.grid_counts(rows, "latitude", "longitude", step_deg, counts).withColumn("tech", F.lit(tech)))
    if not parts:
        return spark.createDataFrame([], "tech string, gy int, gx int, sites bigint, cells bigint, vendors bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("tech", "gy", "gx", "sites", "cells", "vendors")


SITES_CELLS_PER_SQUARE_SQL = """
WITH r AS (
  SELECT CAST(latitude AS DECIMAL(24, 12)) AS y, CAST(longitude AS DECIMAL(24, 12)) AS x, upper(trim(site_id)) AS site, cell_name
  FROM site_cells
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM site_cells) AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND cell_tech = '4G'),
o AS (SELECT floor(min(y) / 0.05) * 0.05 AS y0, floor(min(x) / 0.05) * 0.05 AS x0, max(y) AS y1, max(x) AS x1 FROM r),
dims AS (SELECT y0, x0, CAST(floor((y1 - y0) / 0.05) + 1 AS INTEGER) AS ny, CAST(floor((x1 - x0) / 0.05) + 1 AS INTEGER) AS nx FROM o),
p AS (SELECT r.*, (r.y - d.y0) / 0.05 AS fy, (r.x - d.x0) / 0.05 AS fx FROM r, dims d),
c AS (
  SELECT CAST(floor(fy) AS INTEGER) AS gy, CAST(floor(fx) AS INTEGER) AS gx, count(DISTINCT site) AS sites,
         count(DISTINCT cell_name) AS cells
  FROM p WHERE fy <> floor(fy) AND fx <> floor(fx) GROUP BY 1, 2),
g AS (SELECT CAST(a.i AS INTEGER) AS gy, CAST(b.j AS INTEGER) AS gx FROM dims, range(0, dims.ny) a(i), range(0, dims.nx) b(j))
SELECT g.gy, g.gx, coalesce(c.sites, 0) AS sites, coalesce(c.cells, 0) AS cells FROM g LEFT JOIN c USING (gy, gx)
"""

CANDIDATE_CELL_LOCATIONS_SQL = f"""
WITH {CANDIDATE_CELLS_SQL},
co AS (
  SELECT cell_name AS cell, min(struct_pack(la := latitude, lo := longitude)) AS p FROM site_cells
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM site_cells) AND latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY cell_name),
j AS (SELECT cc.candidate_id, cc.cell, co.p.la AS latitude, co.p.lo AS longitude FROM cand_cells cc LEFT JOIN co ON co.cell = cc.cell),
a AS (
  SELECT candidate_id, CAST(count(*) AS INTEGER) AS cells,
         to_json(list({{'cell': cell, 'latitude': latitude, 'longitude': longitude}} ORDER BY cell)) AS cells_json
  FROM j GROUP BY candidate_id)
SELECT c.site_id AS candidate_id, coalesce(a.cells, 0) AS cells, coalesce(a.cells_json, '[]') AS cells_json
FROM candidate_sites c LEFT JOIN a ON a.candidate_id = c.site_id
"""


def export_places_geojson(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Export populated places as GeoJSON features, holes included, written as text with one feature per line."""
    features = tb.read(spark, data_dir, "populated_places").select("place_id", geojson.place_feature().alias("feature"))
    features.select("feature").write.mode("overwrite").text(folder or job_folder(spark, "places_geojson", data_dir))
    return features
