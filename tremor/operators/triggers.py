"""Each event's most likely trigger: its nearest neighbour in time, space and magnitude.

The link strength of an event to an earlier one (after Baiesi and Paczuski, 2004, and
Zaliapin et al., 2008) is small for a short time, a short distance and a large earlier event.
The search widens level by level: a level finds all links up to its strength, and events
that have one leave the search. At one level, the larger the distance, the shorter the time
that is still in question, so the surroundings of an event are searched in rings, each an
equi-join on cubes of space and stretches of time sized for that ring. Where the time is so
short that few events fall into it worldwide, one search without cubes takes in all farther rings.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_xyz
from tremor.functions.time import utc_to_millis
from tremor.session import shared_dir

#: Weight of the logarithm of distance, and the smallest distance, in km, that counts.
DISTANCE_POWER, LEAST_KM = 1.6, 0.1
YEAR_MS = 365.25 * 86_400_000
#: Links up to here mark an event as triggered.
TRIGGERED_LIMIT = -5.0
#: First level of the search, and the step between levels.
FIRST_LEVEL, LEVEL_STEP = -9.0, 1.0
#: Once at most this many events are left, they are compared with all earlier ones.
LAST_EVENTS = 500
#: Magnitudes are searched in classes of this width, each as if as strong as its strongest.
_CLASS = 2.0
#: Sides of the cubes, in radii of their ring, and length of the stretches, in times of their ring.
#: Events are copied to every cell within reach; the larger the cells, the fewer copies.
_SIDE, _STRETCH = 4, 2
#: Times in which at most this many events of a class happen worldwide, on average, are searched without cubes.
_FEW = 16
#: A radius whose cubes hold the whole world.
_WORLD_KM = 4 * EARTH_RADIUS_KM


def link_strength(t: Column, km: Column, magnitude: Column) -> Column:
    """log10 of the time in years plus 1.6 log10 of the distance in km, less the earlier event's magnitude."""
    return F.log10(t / YEAR_MS) + DISTANCE_POWER * F.log10(F.greatest(km, F.lit(LEAST_KM))) - magnitude


def _rings(level: float, classes: dict[int, int], span_ms: int) -> list[tuple[int, int, float, int]]:
    """What to search at ``level``: (number, magnitude class, outer radius in km, time in ms).

    ``classes`` gives the number of events of each magnitude class. The first ring in whose time
    few of them happen reaches around the world and is the last one.
    """
    rings = []
    for magnitude_class, size in classes.items():
        inner, found = LEAST_KM, []
        while inner < math.pi * EARTH_RADIUS_KM:
            outer = inner * 10 ** (1 / DISTANCE_POWER)
            strongest = (magnitude_class + 1) * _CLASS
            time = 10 ** (level + strongest - DISTANCE_POWER * math.log10(inner)) * YEAR_MS
            if time >= span_ms:
                found = []  # this ring reaches over the whole catalogue and takes in all closer ones
            if time < 1:
                break
            if time * size <= _FEW * span_ms:
                outer = _WORLD_KM
            found.append((magnitude_class, outer * 1.001, int(min(time * 1.001, span_ms)) + 1))
            inner = outer
        rings += found
    return [(i, *ring) for i, ring in enumerate(rings)]


def _cells(low: Column, high: Column, size: Column) -> Column:
    """Cells of ``size`` that hold ``low`` or ``high``: one or two."""
    return F.array_distinct(F.array(F.floor(low / size), F.floor(high / size)))


def _in_cells(events: DataFrame, km: Column, before: Column, after: Column) -> DataFrame:
    """``events`` with a row for every cell of their ring within ``km`` and from ``before`` to ``after`` them in ms."""
    for axis in ("x", "y", "z"):
        # All places are moved to between 0 and the world's radius of search, so that its cube is a single cell.
        place = F.col(axis) + 2 * EARTH_RADIUS_KM
        events = events.withColumn(f"c{axis}", F.explode(
            _cells(F.greatest(place - km, F.lit(0.0)), F.least(place + km, F.lit(_WORLD_KM)), _SIDE * F.col("km"))))
    return events.withColumn("ct", F.explode(_cells(F.col("t") - before, F.col("t") + after, _STRETCH * F.col("ms"))))


def _links_up_to(level: float, open_: DataFrame, events: DataFrame, classes: dict[int, int], span_ms: int, few: bool) -> DataFrame:
    """Per open event with a link of at most ``level``: its strongest one.

    One side of the join is copied to all cells within reach: the open events if they are ``few``.
    """
    table = open_.sparkSession.createDataFrame(_rings(level, classes, span_ms), "ring int, class int, km double, ms long")
    rings = F.broadcast(table)  # a few rings for each magnitude class
    reach, none = (F.col("km"), F.col("ms")), (F.lit(0.0), F.lit(0))
    (later_km, later_ms), (earlier_km, earlier_ms) = (reach, none) if few else (none, reach)
    cell = ["ring", "cx", "cy", "cz", "ct"]
    later = _in_cells(open_.drop("class").join(rings), later_km, later_ms, F.lit(0)).select(*cell, "id", "t", "latitude", "longitude")
    earlier = _in_cells(events.join(rings, "class"), earlier_km, F.lit(0), earlier_ms).select(
        *cell, F.col("id").alias("trigger_id"), F.col("t").alias("_t"),
        F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), "magnitude")
    # Most pairs that share a cell link more weakly than that: they go before the rest are sorted by event.
    return _strongest(_links(later.join(earlier, cell)).where(F.col("link_strength") <= level))


def _links(pairs: DataFrame) -> DataFrame:
    """The link of each pair whose event ``trigger_id`` is the earlier one, with the columns of the later event."""
    km = haversine_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
    return pairs.where("_t < t").withColumn("link_strength", link_strength(F.col("t") - F.col("_t"), km, F.col("magnitude")))


def _strongest(links: DataFrame) -> DataFrame:
    return links.groupBy("id").agg(F.min(F.struct("link_strength", "trigger_id")).alias("_l")).select("id", "_l.*")


def nearest_triggers(staged: DataFrame, limit: float = TRIGGERED_LIMIT, last_events: int = LAST_EVENTS) -> DataFrame:
    """Per event with time, place and magnitude: the earlier event it links to most strongly.

    ``trigger_id`` is that event (ties: the smaller id), ``link_strength`` the link's value and
    ``triggered`` whether it is at most ``limit``; the others are background activity. Every
    earlier event counts, however far away. Events without any earlier one have no trigger.
    Ids are expected to be unique.
    """
    shared_dir(staged.sparkSession)
    x, y, z = unit_xyz(F.col("latitude"), F.col("longitude"))
    events = staged.where("event_timestamp is not null and magnitude is not null and latitude is not null and longitude is not null")
    events = events.select(
        F.col("earthquake_id").alias("id"), utc_to_millis(F.col("event_timestamp")).alias("t"), "latitude", "longitude",
        "magnitude", x.alias("x"), y.alias("y"), z.alias("z"), F.floor(F.col("magnitude") / _CLASS).cast("int").alias("class")).checkpoint()
    first, last = events.agg(F.min("t"), F.max("t")).first()
    classes = {r["class"]: r["count"] for r in events.groupBy("class").count().collect()}  # a dozen magnitude classes
    found, level = None, FIRST_LEVEL
    open_ = events.where(F.col("t") > first) if first is not None else events
    while (left := open_.count()) > last_events:
        few = 4 * left < sum(classes.values())  # each open event looks into the rings of all classes
        links = _links_up_to(level, open_, events, classes, last - first + 1, few).checkpoint()
        found = links if found is None else found.unionByName(links)
        open_ = open_.join(links, "id", "left_anti").checkpoint()
        level += LEVEL_STEP
    earlier = events.select(F.col("id").alias("trigger_id"), F.col("t").alias("_t"), F.col("latitude").alias("_lat"),
                            F.col("longitude").alias("_lon"), "magnitude")
    rest = open_.select("id", "t", "latitude", "longitude")  # at most ``last_events`` rows
    # The lowest value alone needs no sort of the pairs. Only pairs that reach it, give or take rounding, are sorted for their ids.
    least = _links(earlier.join(F.broadcast(rest))).groupBy("id").agg(F.min("link_strength").alias("least"))
    pairs = earlier.join(F.broadcast(rest.join(least, "id")))
    links = _strongest(_links(pairs).where(F.col("link_strength") <= F.col("least") + 1e-9))
    found = links if found is None else found.unionByName(links)
    return events.select("id").join(found, "id", "left").select(
        F.col("id").alias("earthquake_id"), "trigger_id", "link_strength",
        F.coalesce(F.col("link_strength") <= limit, F.lit(False)).alias("triggered"))
