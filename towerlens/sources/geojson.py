"""GeoJSON features of places, written and read as one feature per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURE_SCHEMA = (
    "type string, geometry struct<type:string,coordinates:array<array<array<double>>>>, "
    "properties struct<place_id:bigint,place_name:string,population:double>"
)


def _finite(value: Column) -> Column:
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def place_feature(rings: str = "rings") -> Column:
    """A place as GeoJSON text: its rings in stored order, the outer boundary first.

    A place without rings, with an empty ring or with a missing or infinite
    coordinate has no geometry, but keeps its properties.
    """
    complete = F.forall(
        rings,
        lambda ring: F.coalesce(F.size(ring) > 0, F.lit(False))
        & F.forall(ring, lambda p: _finite(p["longitude"]) & _finite(p["latitude"])),
    )
    points = F.transform(rings, lambda ring: F.transform(ring, lambda p: F.array(p["longitude"], p["latitude"])))
    geometry = F.struct(F.lit("Polygon").alias("type"), points.alias("coordinates"))
    population = F.when(_finite(F.col("population")), F.col("population"))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.when((F.size(rings) > 0) & F.coalesce(complete, F.lit(False)), geometry).alias("geometry"),
        F.struct("place_id", "place_name", population.alias("population")).alias("properties"),
    )
    return F.to_json(feature, {"ignoreNullFields": "false"})


def read_places(spark: SparkSession, path: str) -> DataFrame:
    """``place_id, place_name, population, rings`` from features written one per line; no geometry gives no rings."""
    features = spark.read.text(path).select(F.from_json("value", FEATURE_SCHEMA).alias("f"))

    def point(pair: Column) -> Column:
        return F.struct(pair[0].alias("longitude"), pair[1].alias("latitude"))

    rings = F.transform("f.geometry.coordinates", lambda ring: F.transform(ring, point))
    return features.select("f.properties.*", rings.alias("rings"))
