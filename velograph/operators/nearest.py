"""Nearest of a table of places for many positions on the globe, without comparing all with all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velograph.functions.geo import EARTH_RADIUS_KM, haversine_km
from velograph.session import LoopFrames

FIRST_CELL_KM = 1.0
GROWTH = 4


def _cell(axis: int, size: float) -> Column:
    """Number of the cell along one axis of space, for cubes of ``size`` earth radii."""
    lat, lng = F.radians("lat"), F.radians("lng")
    along = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))[axis]
    return F.floor(along / size)


def nearest_places(positions: DataFrame, places: DataFrame) -> DataFrame:
    """For each distinct position (lat, lng) the nearest of ``places`` (id, lat, lng): lat, lng, id, km. Ties: smaller id.

    Without any place there is no row.

    Space, not the map, is divided into cubes, so neither the poles nor the date
    line are special. A place less than a cube's edge away lies in the position's
    cube or one around it. Positions without one go on to cubes ``GROWTH`` times as large,
    until every place is near enough. Equal positions are looked up once.
    """
    loop = LoopFrames(positions.sparkSession, every=1)
    left = loop.keep("left-0", positions.select("lat", "lng").distinct())
    targets = loop.keep("places", places.select("id", "lat", "lng"))
    found, km, level = [], FIRST_CELL_KM, 0
    if not loop.last_count:
        return left.limit(0).select("lat", "lng", F.lit(None).cast(places.schema["id"].dataType).alias("id"), F.lit(0.0).alias("km"))
    while True:
        size, level = km / EARTH_RADIUS_KM, level + 1
        around = targets.select(F.col("id"), F.col("lat").alias("to_lat"), F.col("lng").alias("to_lng"), *[_cell(i, size).alias(f"c{i}") for i in range(3)])
        for i in range(3):
            around = around.withColumn(f"c{i}", F.explode(F.sequence(F.col(f"c{i}") - 1, F.col(f"c{i}") + 1)))
        cells = left.select("lat", "lng", *[_cell(i, size).alias(f"c{i}") for i in range(3)])
        compared = cells.join(around, ["c0", "c1", "c2"], "left")
        away = haversine_km("lat", "lng", "to_lat", "to_lng").alias("km")
        best = compared.groupBy("lat", "lng").agg(F.min(F.when(F.col("id").isNotNull(), F.struct(away, "id"))).alias("best"))
        # A chord is shorter than its arc, and rounding is kept at a distance.
        sure = F.col("best.km") <= km * 0.999 if size < 2 else F.lit(True)
        best = loop.keep(f"best-{level}", best.withColumn("sure", F.coalesce(sure, F.lit(False))), metric=F.count_if(~F.col("sure")))
        found.append(best.where("sure and best is not null").select("lat", "lng", "best.id", "best.km"))
        if not loop.last_metric:
            break
        left, km = best.where("not sure").select("lat", "lng"), km * GROWTH
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result
