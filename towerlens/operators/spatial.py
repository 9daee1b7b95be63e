"""Spatial operators: radius joins, nearest neighbours and map grids.

The radius join never forms all pairs. Points are put into latitude bands one
search radius tall; each band is cut into longitude buckets whose width grows
with latitude so a bucket is never narrower than the radius on the ground. A
probe point is copied to the buckets its search circle can touch (wrapping at
the antimeridian and covering the whole band near the poles), the two sides
meet by an equi-join on (band, bucket), and the exact haversine distance
filters the candidates.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from towerlens.functions.geo import EARTH_RADIUS_KM, haversine_km
from towerlens.sources.sinks import cut_lineage

_KM_PER_DEG = math.pi * EARTH_RADIUS_KM / 180.0
# Dense areas are searched with a radius that is halved up to this many times.
HALVINGS = 10


def _band_width_deg(radius_km: float) -> float:
    return min(180.0, radius_km / _KM_PER_DEG)


def _lon_buckets(band: Column, cell: float) -> Column:
    """Number of longitude buckets in a latitude band, from its widest-latitude edge."""
    lo = band * F.lit(cell) - F.lit(90.0)
    hi = lo + F.lit(cell)
    edge = F.least(F.lit(90.0), F.greatest(F.abs(lo), F.abs(hi)))
    cos_edge = F.cos(F.radians(edge))
    width = F.lit(cell) / cos_edge
    return F.when(cos_edge <= F.lit(1e-9), F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.floor(F.lit(360.0) / width).cast("int"))
    )


def _pmod(x: Column, n: Column) -> Column:
    return F.pmod(x, n)


def _band(lat: Column, cell: float) -> Column:
    nb = int(math.ceil(180.0 / cell))
    return F.least(F.lit(nb - 1), F.floor((lat + F.lit(90.0)) / F.lit(cell)).cast("int"))


def _home_bucket(lat: Column, lon: Column, cell: float) -> tuple[Column, Column]:
    band = _band(lat, cell)
    n = _lon_buckets(band, cell)
    bucket = _pmod(F.floor((lon + F.lit(180.0)) / F.lit(360.0) * n).cast("int"), n)
    return band, bucket


def _probe_buckets(lat: Column, lon: Column, radius_km: float, cell: float) -> Column:
    """Array of (band, bucket) structs a search circle around (lat, lon) can touch."""
    nb = int(math.ceil(180.0 / cell))
    delta = radius_km / EARTH_RADIUS_KM
    cos_lat = F.cos(F.radians(lat))
    ratio = F.lit(math.sin(min(delta, math.pi / 2))) / cos_lat
    # Widest longitude offset of any point within the radius; 180 when a pole is in reach.
    dlon = F.when((cos_lat <= F.lit(1e-12)) | (ratio >= F.lit(1.0)) | F.lit(delta >= math.pi / 2), F.lit(180.0)).otherwise(
        F.degrees(F.asin(ratio))
    )
    home = _band(lat, cell)
    parts = []
    for step in (-1, 0, 1):
        b = home + F.lit(step)
        n = _lon_buckets(b, cell)
        lo = F.floor((lon - dlon + F.lit(180.0)) / F.lit(360.0) * n).cast("int")
        hi = F.floor((lon + dlon + F.lit(180.0)) / F.lit(360.0) * n).cast("int")
        full = (hi - lo + 1) >= n
        seq = F.when(full, F.sequence(F.lit(0), n - 1)).otherwise(
            F.transform(F.sequence(lo, hi), lambda x: _pmod(x, n))
        )
        arr = F.transform(seq, lambda x: F.struct(b.alias("band"), x.alias("bucket")))
        parts.append(F.when((b >= 0) & (b < nb), arr).otherwise(F.array().cast("array<struct<band:int,bucket:int>>")))
    return F.array_distinct(F.concat(*parts))


def radius_join(
    left: DataFrame,
    right: DataFrame,
    radius_km: float,
    left_lat: str = "lat",
    left_lon: str = "lon",
    right_lat: str = "lat",
    right_lon: str = "lon",
    inclusive: bool = True,
) -> DataFrame:
    """All (left, right) pairs within ``radius_km``, with a ``km`` column.

    Column names of the two sides must not clash except for the coordinates,
    which are renamed ``_llat``/``_llon`` and ``_rlat``/``_rlon`` internally and
    dropped from the result (callers keep their own copies if needed).
    """
    cell = _band_width_deg(radius_km)
    lq = left.withColumn("_cells", _probe_buckets(F.col(left_lat), F.col(left_lon), radius_km, cell))
    lq = lq.withColumn("_cell", F.explode("_cells")).drop("_cells")
    lq = lq.withColumn("_band", F.col("_cell.band")).withColumn("_bucket", F.col("_cell.bucket")).drop("_cell")
    lq = lq.withColumnRenamed(left_lat, "_llat").withColumnRenamed(left_lon, "_llon")
    band, bucket = _home_bucket(F.col(right_lat), F.col(right_lon), cell)
    rq = right.withColumn("_band", band).withColumn("_bucket", bucket)
    rq = rq.withColumnRenamed(right_lat, "_rlat").withColumnRenamed(right_lon, "_rlon")
    pairs = lq.join(rq, on=["_band", "_bucket"], how="inner")
    pairs = pairs.withColumn("km", haversine_km("_llat", "_llon", "_rlat", "_rlon"))
    cond = F.col("km") <= F.lit(radius_km) if inclusive else F.col("km") < F.lit(radius_km)
    return pairs.filter(cond).drop("_band", "_bucket", "_llat", "_llon", "_rlat", "_rlon")


def site_pairs(points: DataFrame, radius_km: float = 10.0) -> DataFrame:
    """Ordered pairs (site_a, site_b) of distinct sites within the radius, both orders, with km."""
    left = points.select(F.col("site").alias("site_a"), F.col("lat"), F.col("lon"))
    right = points.select(F.col("site").alias("site_b"), F.col("lat"), F.col("lon"))
    return radius_join(left, right, radius_km).filter(F.col("site_a") != F.col("site_b")).select("site_a", "site_b", "km")


def _with_halvings(points: DataFrame, radius_km: float, k: int) -> DataFrame:
    """Adds ``halvings``: how often the radius can be halved with ``k`` others still in reach of the site.

    That is so where the site's square, whose diagonal is below the radius, has enough places.
    A place is about 0.1 m wide. The site's own one and the eight around it don't
    count, since what lies there may be at distance 0.
    """
    side = F.lit(_band_width_deg(radius_km) / 1.5) / F.pow(F.lit(2.0), F.col("halvings"))
    row = F.floor(F.col("lat") / side)
    edge = F.least(F.abs(row * side), F.abs((row + 1) * side))
    column = F.floor(F.col("lon") * F.cos(F.radians(edge)) / side)
    squares = points.withColumn("halvings", F.explode(F.sequence(F.lit(1), F.lit(HALVINGS)))).withColumns({"_row": row, "_column": column})
    place = F.struct(F.floor(F.col("lat") * 1e6), F.floor(F.col("lon") * 1e6))
    square = ["halvings", "_row", "_column"]
    dense = squares.groupBy(*square).agg(F.count_distinct(place).alias("_places")).filter(F.col("_places") >= k + 9)
    most = squares.join(dense, square).groupBy("site").agg(F.max("halvings").alias("halvings"))
    return points.join(most, "site", "left").withColumn("halvings", F.coalesce("halvings", F.lit(0)))


def nearest_within(
    points: DataFrame,
    radius_km: float,
    k: int,
    min_exclusive: float | None = 0.0,
    inclusive: bool = False,
) -> DataFrame:
    """For each site, its k nearest other sites with min < km < radius, ranked by km then id.

    Sites in dense areas look for them in a smaller circle that is sure to hold ``k``, so
    the pairs grow with the sites and not with their square.
    """
    probes = cut_lineage(_with_halvings(points.select("site", "lat", "lon"), radius_km, k))
    others = probes.select(F.col("site").alias("site_b"), "lat", "lon")
    pairs = None
    for (halvings,) in sorted(probes.select("halvings").distinct().collect()) or [(0,)]:
        some = probes.filter(F.col("halvings") == halvings).select(F.col("site").alias("site_a"), "lat", "lon")
        found = radius_join(some, others, radius_km / 2**halvings).filter(F.col("site_a") != F.col("site_b"))
        pairs = found if pairs is None else pairs.unionByName(found)
    cond = F.col("km") <= F.lit(radius_km) if inclusive else F.col("km") < F.lit(radius_km)
    if min_exclusive is not None:
        cond = cond & (F.col("km") > F.lit(min_exclusive))
    w = Window.partitionBy("site_a").orderBy("km", "site_b")
    return (
        pairs.filter(cond)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(F.col("site_a").alias("site"), "rank", F.col("site_b").alias("neighbour"), "km")
    )


def nearest_any_distance(
    probes: DataFrame, points: DataFrame, id_col: str, start_km: float = 10.0, probe_lat: str = "lat", probe_lon: str = "lon"
) -> DataFrame:
    """Nearest point of ``points`` (site, lat, lon) for every probe, at any distance.

    A radius join is run at ``start_km``; probes left without a match are
    retried with a doubled radius until every probe has one or the radius
    spans the globe. Ties go to the smallest site.
    """
    pts = points.select("site", "lat", "lon")
    pending = probes.select(id_col, F.col(probe_lat).alias("_plat"), F.col(probe_lon).alias("_plon"))
    found = None
    radius = start_km
    max_km = math.pi * EARTH_RADIUS_KM + 1.0
    while True:
        radius = min(radius, max_km)
        hits = radius_join(pending, pts, radius, left_lat="_plat", left_lon="_plon")
        w = Window.partitionBy(id_col).orderBy("km", "site")
        best = hits.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(id_col, "site", "km")
        best = best.cache()
        found = best if found is None else found.unionByName(best)
        pending = pending.join(best.select(id_col), on=id_col, how="left_anti").cache()
        if radius >= max_km or pending.isEmpty():
            break
        radius *= 4.0
    return found


def grid_counts(
    rows: DataFrame,
    lat_col: str,
    lon_col: str,
    step: str = "0.05",
    count_cols: dict[str, Column] | None = None,
) -> DataFrame:
    """Distinct counts per square of a degree grid covering the rows, empty squares as 0.

    Coordinates are handled as decimals so that a point on a square border is
    recognised exactly; such points count in no square.
    """
    dec = T.DecimalType(24, 12)
    s = F.lit(step).cast(dec)
    pts = rows.withColumn("_y", F.col(lat_col).cast(dec)).withColumn("_x", F.col(lon_col).cast(dec))
    # Four scalars describe the grid; they are read once on the driver.
    b = pts.agg(
        (F.floor(F.min("_y") / s) * s).cast(dec).alias("y0"),
        (F.floor(F.min("_x") / s) * s).cast(dec).alias("x0"),
        (F.floor((F.max("_y") - F.floor(F.min("_y") / s) * s) / s) + 1).cast("int").alias("ny"),
        (F.floor((F.max("_x") - F.floor(F.min("_x") / s) * s) / s) + 1).cast("int").alias("nx"),
    ).first()
    names = list((count_cols or {}).keys())
    spark = rows.sparkSession
    if b is None or b["ny"] is None:
        schema = "gy int, gx int" + "".join(f", {n} bigint" for n in names)
        return spark.createDataFrame([], schema)
    y0 = F.lit(b["y0"]).cast(dec)
    x0 = F.lit(b["x0"]).cast(dec)
    fy = (F.col("_y") - y0) / s
    fx = (F.col("_x") - x0) / s
    pts = pts.withColumn("gy", F.floor(fy).cast("int")).withColumn("gx", F.floor(fx).cast("int"))
    inside = (fy != F.floor(fy)) & (fx != F.floor(fx))
    counts = pts.filter(inside).groupBy("gy", "gx").agg(*[expr.alias(name) for name, expr in (count_cols or {}).items()])
    nx = int(b["nx"])
    grid = spark.range(int(b["ny"]) * nx).select(
        (F.col("id") / nx).cast("int").alias("gy"), (F.col("id") % nx).cast("int").alias("gx")
    )
    out = grid.join(counts, on=["gy", "gx"], how="left")
    return out.fillna(0, subset=names)


def _clip_ring(ring: np.ndarray, x0: float, y0: float, x1: float, y1: float) -> np.ndarray:
    """Sutherland-Hodgman clip of a closed or open ring against an axis-aligned square."""
    pts = [tuple(p) for p in ring]
    if len(pts) > 1 and pts[0] == pts[-1]:
        pts = pts[:-1]
    edges = (
        (lambda p: p[0] >= x0, lambda a, b: (x0, a[1] + (b[1] - a[1]) * (x0 - a[0]) / (b[0] - a[0]))),
        (lambda p: p[0] <= x1, lambda a, b: (x1, a[1] + (b[1] - a[1]) * (x1 - a[0]) / (b[0] - a[0]))),
        (lambda p: p[1] >= y0, lambda a, b: (a[0] + (b[0] - a[0]) * (y0 - a[1]) / (b[1] - a[1]), y0)),
        (lambda p: p[1] <= y1, lambda a, b: (a[0] + (b[0] - a[0]) * (y1 - a[1]) / (b[1] - a[1]), y1)),
    )
    for inside, cut in edges:
        if not pts:
            break
        out = []
        prev = pts[-1]
        for cur in pts:
            if inside(cur):
                if not inside(prev):
                    out.append(cut(prev, cur))
                out.append(cur)
            elif inside(prev):
                out.append(cut(prev, cur))
            prev = cur
        pts = out
    return np.array(pts, dtype=float).reshape(-1, 2)


def ring_area(ring: np.ndarray) -> float:
    """Unsigned shoelace area of a ring."""
    if len(ring) < 3:
        return 0.0
    x, y = ring[:, 0], ring[:, 1]
    return abs(float(np.dot(x, np.roll(y, -1)) - np.dot(y, np.roll(x, -1)))) / 2.0


def polygon_area(rings: list) -> float:
    """Area of the first ring minus the later rings (holes)."""
    if not rings:
        return 0.0
    arrs = [np.array([(p["x"], p["y"]) for p in r], dtype=float).reshape(-1, 2) for r in rings if r is not None]
    if not arrs:
        return 0.0
    return ring_area(arrs[0]) - sum(ring_area(a) for a in arrs[1:])


def overlap_area(rings: list, x0: float, y0: float, x1: float, y1: float) -> float:
    """Area of a polygon with holes inside an axis-aligned square."""
    arrs = [np.array([(p["x"], p["y"]) for p in r], dtype=float).reshape(-1, 2) for r in rings if r is not None]
    if not arrs:
        return 0.0
    outer = ring_area(_clip_ring(arrs[0], x0, y0, x1, y1))
    holes = sum(ring_area(_clip_ring(a, x0, y0, x1, y1)) for a in arrs[1:])
    return max(0.0, outer - holes)


def _rings(xs, ys, ids) -> list[list[dict]]:
    """Rings rebuilt from flat coordinate arrays and their ring index."""
    out: dict[int, list[dict]] = {}
    for x, y, i in zip(xs, ys, ids):
        out.setdefault(int(i), []).append({"x": float(x), "y": float(y)})
    return [out[k] for k in sorted(out)]


def _overlap_batches(batches):
    for pdf in batches:
        rings = [_rings(xs, ys, ids) for xs, ys, ids in zip(pdf["_xs"], pdf["_ys"], pdf["_ids"])]
        areas = [
            overlap_area(r, x0, y0, x0 + s, y0 + s)
            for r, x0, y0, s in zip(rings, pdf["min_x"], pdf["min_y"], pdf["side"])
        ]
        shape = [polygon_area(r) for r in rings]
        yield pd.DataFrame(
            {
                "settlement_id": pdf["settlement_id"],
                "gx": pdf["gx"].astype("int32"),
                "gy": pdf["gy"].astype("int32"),
                "population": pdf["population"],
                "area_settlement": pdf["area_settlement"],
                "overlap": areas,
                "shape_area": shape,
            }
        )


def population_grid(settlements: DataFrame, side: float = 5000.0) -> DataFrame:
    """Population per square of a planar grid, sharing each settlement by overlap area.

    Each settlement is copied only to the squares its bounding box touches; the
    polygon is clipped to each of those squares in Arrow batches, and the
    shares are summed per square. Squares with no settlement get 0.
    """
    pts = settlements.select(
        "settlement_id",
        "population",
        "area_settlement",
        "rings",
        F.flatten("rings").alias("_pts"),
    )
    pts = pts.withColumns(
        {
            "_minx": F.array_min(F.transform("_pts", lambda p: p["x"])),
            "_maxx": F.array_max(F.transform("_pts", lambda p: p["x"])),
            "_miny": F.array_min(F.transform("_pts", lambda p: p["y"])),
            "_maxy": F.array_max(F.transform("_pts", lambda p: p["y"])),
        }
    ).drop("_pts")
    # The grid origin and extent are four scalars, read once on the driver.
    o = pts.agg(
        (F.floor(F.min("_minx") / side) * side).alias("x0"),
        (F.floor(F.min("_miny") / side) * side).alias("y0"),
        F.max("_maxx").alias("xmax"),
        F.max("_maxy").alias("ymax"),
    ).first()
    spark = settlements.sparkSession
    if o is None or o["x0"] is None:
        return spark.createDataFrame([], "gx int, gy int, min_x double, min_y double, population double")
    x0, y0 = float(o["x0"]), float(o["y0"])
    nx = int(math.floor((o["xmax"] - x0) / side)) + 1
    ny = int(math.floor((o["ymax"] - y0) / side)) + 1
    pts = pts.withColumn("x0", F.lit(x0)).withColumn("y0", F.lit(y0))
    gx0 = F.floor((F.col("_minx") - F.col("x0")) / side).cast("int")
    gx1 = F.floor((F.col("_maxx") - F.col("x0")) / side).cast("int")
    gy0 = F.floor((F.col("_miny") - F.col("y0")) / side).cast("int")
    gy1 = F.floor((F.col("_maxy") - F.col("y0")) / side).cast("int")
    cand = pts.withColumn("gx", F.explode(F.sequence(gx0, gx1))).withColumn("gy", F.explode(F.sequence(gy0, gy1)))
    cand = cand.withColumn("min_x", F.col("x0") + F.col("gx") * side).withColumn("min_y", F.col("y0") + F.col("gy") * side)
    cand = cand.withColumn("side", F.lit(float(side)))
    # Rings travel as flat coordinate arrays with a ring index: ragged nested
    # arrays do not convert to pandas, flat ones do.
    cand = cand.withColumns(
        {
            "_xs": F.flatten(F.transform("rings", lambda r: F.transform(r, lambda p: p["x"]))),
            "_ys": F.flatten(F.transform("rings", lambda r: F.transform(r, lambda p: p["y"]))),
            "_ids": F.flatten(F.transform("rings", lambda r, i: F.transform(r, lambda p: i))),
        }
    )
    cand = cand.select("settlement_id", "population", "area_settlement", "_xs", "_ys", "_ids", "gx", "gy", "min_x", "min_y", "side")
    schema = T.StructType(
        [
            T.StructField("settlement_id", T.LongType()),
            T.StructField("gx", T.IntegerType()),
            T.StructField("gy", T.IntegerType()),
            T.StructField("population", T.DoubleType()),
            T.StructField("area_settlement", T.DoubleType()),
            T.StructField("overlap", T.DoubleType()),
            T.StructField("shape_area", T.DoubleType()),
        ]
    )
    shares = cand.mapInPandas(_overlap_batches, schema)
    shares = shares.withColumn(
        "share", F.coalesce(F.col("population"), F.lit(0.0)) * F.col("overlap") / F.col("area_settlement")
    )
    per_square = shares.groupBy("gx", "gy").agg(F.sum("share").alias("population"))
    grid = spark.range(nx * ny).select(
        (F.col("id") % nx).cast("int").alias("gx"), (F.col("id") / nx).cast("int").alias("gy")
    )
    grid = grid.select("gx", "gy", (F.lit(x0) + F.col("gx") * side).alias("min_x"), (F.lit(y0) + F.col("gy") * side).alias("min_y"))
    out = grid.join(per_square, on=["gx", "gy"], how="left").fillna(0.0, subset=["population"])
    return out.select("gx", "gy", "min_x", "min_y", "population")
