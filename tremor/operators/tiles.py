"""Tiles of a zoomable event map."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Deepest zoom level: tiles about 10 km wide at the equator.
MAX_ZOOM = 12
#: Latitude at which the square web map ends.
MAP_EDGE = math.degrees(math.atan(math.sinh(math.pi)))


def map_tile_pyramid(staged: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Events and strongest magnitude per web-map tile at every zoom level from 0 to ``max_zoom``.

    Level z has 2^z by 2^z tiles, ``x`` counted from the west and ``y`` from the north. The
    events are counted once, in the finest tiles; a coarser tile adds up its finest ones, so
    the counts of every level add up to the number of located events.
    """
    side = 2 ** max_zoom
    phi = F.radians(F.greatest(F.least("latitude", F.lit(MAP_EDGE)), F.lit(-MAP_EDGE)))
    x = F.floor(F.pmod(F.col("longitude") + 180, F.lit(360.0)) / 360 * side)
    y = F.floor((1 - F.ln(F.tan(phi) + 1 / F.cos(phi)) / math.pi) / 2 * side)
    finest = staged.where("latitude is not null and longitude is not null").groupBy(
        x.alias("_x"), F.greatest(F.lit(0), F.least(y, F.lit(side - 1))).alias("_y")).agg(
        F.count("*").alias("n"), F.max("magnitude").alias("strongest"))
    levels = finest.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))).alias("zoom"))
    width = F.pow(F.lit(2), max_zoom - F.col("zoom"))
    return levels.groupBy("zoom", F.floor(F.col("_x") / width).cast("int").alias("x"),
                          F.floor(F.col("_y") / width).cast("int").alias("y")).agg(
        F.sum("n").alias("events"), F.max("strongest").alias("max_magnitude"))
