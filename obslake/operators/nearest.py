"""Nearest other place on a sphere, by a grid that is searched in growing cells.

Places are put into cubes around the sphere's surface, so that neither the poles nor the date line is an edge. A
place looks into its own cube and the 26 around it: what it finds there within one cube's width is the nearest
of all. The few places that find nothing so near look again in cubes four times as wide, until a cube holds the
whole sphere. No place is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obslake.functions.columns import EARTH_RADIUS_KM, great_circle_km
from obslake.sources.tables import stored_once

FIRST_CELL_KM = 8.0


def _cells(size: float) -> list:
    """Indices of the cube of ``size`` km that holds a position."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return [F.floor(a * EARTH_RADIUS_KM / size).alias(f"cell_{n}") for a, n in zip(axes, "xyz")]


STEPS = "flatten(flatten(transform(sequence(-1, 1), x -> transform(sequence(-1, 1), y -> transform(sequence(-1, 1), z -> struct(x, y, z))))))"


def _met(asking: DataFrame, places: DataFrame, size: float) -> DataFrame:
    """Pairs of different places in the same cube of ``size`` km or in neighbouring ones: ``place_id``, ``id``, ``km``."""
    a = asking.select("place_id", "latitude", "longitude", *_cells(size), F.explode(F.expr(STEPS)).alias("step")).alias("a")
    b = places.select("place_id", "latitude", "longitude", *_cells(size)).alias("b")
    met = a.join(b, F.expr("a.cell_x + a.step.x = b.cell_x and a.cell_y + a.step.y = b.cell_y and a.cell_z + a.step.z = b.cell_z and a.place_id <> b.place_id"))
    km = great_circle_km(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude"))
    return met.select("a.place_id", F.col("b.place_id").alias("id"), km.alias("km"))


def _positioned(positions: DataFrame) -> DataFrame:
    return positions.filter("not isnan(latitude) and not isnan(longitude)").select("place_id", "latitude", "longitude")


def near_places(positions: DataFrame, km: float) -> DataFrame:
    """``place_id`` and ``other_id`` of every two different places at most ``km`` apart, both ways round."""
    known = _positioned(positions)
    # A chord is no longer than its arc, so places that near are in neighbouring cubes.
    return _met(known, known, km).filter(F.col("km") <= km).select("place_id", F.col("id").alias("other_id"))


def nearest_places(positions: DataFrame) -> DataFrame:
    """``place_id``, ``neighbour_id`` and ``distance_km`` of every place that has a nearest other one.

    ``positions`` has one row per ``place_id`` with ``latitude`` and ``longitude``; places with a null or NaN
    coordinate neither have a neighbour nor are one. Among equally near places the smallest id wins.
    """
    known = _positioned(positions)
    # Places at one position are each other's neighbours; only the smallest id of each position goes on.
    ranked = known.withColumn("rank", F.row_number().over(Window.partitionBy("latitude", "longitude").orderBy("place_id"))).filter("rank <= 2")
    spots = stored_once(ranked.groupBy("latitude", "longitude").agg(F.min("place_id").alias("place_id"), F.max("place_id").alias("second_id")), "spots")
    shared = known.join(spots.filter("second_id > place_id").withColumnRenamed("place_id", "first_id"), ["latitude", "longitude"])
    found = shared.select("place_id", F.expr("if(place_id = first_id, second_id, first_id)").alias("neighbour_id"), F.lit(0.0).alias("distance_km"))

    alone, size = spots.filter("second_id = place_id").select("place_id", "latitude", "longitude"), FIRST_CELL_KM
    while not alone.isEmpty():
        best = _met(alone, spots, size).groupBy("place_id").agg(F.min(F.struct("km", "id")).alias("best"))
        everywhere = size > 2 * EARTH_RADIUS_KM
        sure = stored_once(best.filter(F.lit(everywhere) | (F.col("best.km") < size * (1 - 1e-9))), "nearest")
        found = found.unionByName(sure.select("place_id", F.col("best.id").alias("neighbour_id"), F.col("best.km").alias("distance_km")))
        if everywhere:
            break
        alone, size = alone.join(sure, "place_id", "left_anti"), size * 4
    return found
