"""Space-time jobs: aftershock counts, earthquake sequences, dense-cell clusters and k-means.

Distance joins never compare all pairs. Points are bucketed into cubes of a
3-D grid on the sphere (see ``functions.geo``) and into time buckets; one side
is copied to its neighbouring buckets and the join is an equi-join on bucket
keys, followed by the exact great-circle and time test. Adaptive execution
splits a hot bucket's partition across tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.functions.geo import EARTH_RADIUS_KM, cube_key, haversine_km, neighbour_offsets, unit_xyz
from tremor.functions.time import millis_to_utc, utc_to_millis
from tremor.operators.components import connected_components
from tremor.operators.skew import with_group_values
from tremor.session import shared_dir

DAY_MS = 86_400_000


def _located(staged: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return staged.where(
        F.col("event_timestamp").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select(
        F.col("earthquake_id").alias("id"), "magnitude", "latitude", "longitude",
        utc_to_millis(F.col("event_timestamp")).alias("t"), *extra,
    )


def own_buckets(radius_km: float, window_ms: int) -> tuple[Column, Column]:
    """``cube`` and ``tb``: the place and time bucket of an event with ``latitude``, ``longitude`` and ``t``."""
    return (cube_key(F.col("latitude"), F.col("longitude"), radius_km).alias("cube"),
            F.floor(F.col("t") / window_ms).alias("tb"))


def follower_buckets(mains: DataFrame, radius_km: float, window_ms: int) -> DataFrame:
    """Each event of ``mains`` once for every bucket that an event following it can lie in: ``cube`` and ``tb``."""
    keyed = mains.select("id", "latitude", "longitude", "t", *own_buckets(radius_km, window_ms))
    return (
        keyed.withColumn("_o", F.explode(neighbour_offsets(1)))
        .withColumn("tb", F.explode(F.array(F.col("tb"), F.col("tb") + 1)))
        .select("id", "latitude", "longitude", "t", "tb",
                F.struct((F.col("cube.cx") + F.col("_o.dx")).alias("cx"),
                         (F.col("cube.cy") + F.col("_o.dy")).alias("cy"),
                         (F.col("cube.cz") + F.col("_o.dz")).alias("cz")).alias("cube"))
    )


def strong_events(staged: DataFrame, min_magnitude: float = 6.0) -> DataFrame:
    """``id``, ``latitude``, ``longitude`` and ``t`` (epoch ms) of located events of at least ``min_magnitude``."""
    return _located(staged).where(F.col("magnitude") >= min_magnitude).select("id", "latitude", "longitude", "t")


def mainshock_followers(staged: DataFrame, min_magnitude: float, radius_km: float,
                         window_days: float, extra: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Mainshocks, and (mainshock, follower) pairs within ``radius_km`` and ``window_days`` after it.

    Mainshocks are copied to the 27 neighbouring cubes and the two time buckets a
    follower can fall in; followers are not copied. The join is inner so adaptive
    execution can split a hot bucket on the events side (and broadcast the
    mainshock copies once their measured size is small).
    """
    pts = _located(staged, extra)
    window_ms = int(window_days * DAY_MS)
    events = pts.select(
        F.col("id").alias("f_id"), F.col("magnitude").alias("f_mag"),
        F.col("latitude").alias("f_lat"), F.col("longitude").alias("f_lon"), F.col("t").alias("f_t"),
        *[F.col(c).alias(f"f_{c}") for c in extra], *own_buckets(radius_km, window_ms))
    mains = pts.where(F.col("magnitude") >= min_magnitude)
    probes = follower_buckets(mains, radius_km, window_ms)
    cond = (
        (probes["cube"] == events["cube"]) & (probes["tb"] == events["tb"])
        & (events["f_t"] > probes["t"]) & (events["f_t"] <= probes["t"] + window_ms)
        & (haversine_km(probes["latitude"], probes["longitude"], events["f_lat"], events["f_lon"]) <= radius_km)
    )
    pairs = events.join(probes, cond, "inner").select(
        "id", "f_id", "f_mag", (F.col("f_t") - F.col("t")).alias("delay_ms"),
        haversine_km(F.col("latitude"), F.col("longitude"), F.col("f_lat"), F.col("f_lon")).alias("distance_km"),
        *[f"f_{c}" for c in extra])
    return mains, pairs


def aftershock_counts(staged: DataFrame, min_magnitude: float = 6.0, radius_km: float = 100.0,
                      window_days: float = 7.0) -> DataFrame:
    """For each event of at least ``min_magnitude``: events following within ``radius_km`` and ``window_days``.

    Followers are later by more than 0 and at most ``window_days``; their
    magnitude may be anything. Mainshocks without followers count 0.
    """
    mains, pairs = mainshock_followers(staged, min_magnitude, radius_km, window_days)
    counts = pairs.groupBy("id").agg(
        F.count(F.lit(1)).alias("followers"), F.max("f_mag").alias("max_follower_magnitude"))
    return (
        mains.select("id", "magnitude").join(counts, "id", "left")
        .select(F.col("id").alias("earthquake_id"), "magnitude",
                F.coalesce(F.col("followers"), F.lit(0)).cast("bigint").alias("followers"),
                "max_follower_magnitude")
    )


def aftershock_decay(staged: DataFrame, min_magnitude: float = 6.0, radius_km: float = 100.0,
                     window_days: int = 30) -> DataFrame:
    """Decay curve of each large event's sequence: followers per day after it.

    ``day`` is 1 for followers within the first 24 hours, 2 for the next, and so
    on up to ``window_days``; only days with followers have a row. The curve
    shows how fast activity fades (Omori's law predicts roughly 1 / day).
    """
    _, pairs = mainshock_followers(staged, min_magnitude, radius_km, float(window_days))
    day = (F.floor((F.col("delay_ms") - 1) / DAY_MS) + 1).cast("int")
    return (
        pairs.groupBy(F.col("id").alias("earthquake_id"), day.alias("day"))
        .agg(F.count(F.lit(1)).alias("followers"), F.max("f_mag").alias("max_magnitude"))
    )


def felt_intensity_by_distance(staged: DataFrame, min_magnitude: float = 6.0, radius_km: float = 100.0,
                               window_days: float = 7.0, ring_km: float = 25.0) -> DataFrame:
    """How felt reports of a large event's followers fade with distance.

    For each event of at least ``min_magnitude``, its followers within
    ``radius_km`` and ``window_days`` are grouped into rings of ``ring_km``
    (ring 0 is the innermost): followers, followers people reported feeling,
    total felt reports and the largest community intensity (cdi). ``staged``
    must carry the ``felt`` and ``cdi`` properties (``stage_events(extra=...)``).
    """
    _, pairs = mainshock_followers(staged, min_magnitude, radius_km, window_days, extra=("felt", "cdi"))
    ring = F.least(F.floor(F.col("distance_km") / ring_km), F.lit(math.ceil(radius_km / ring_km) - 1))
    return (
        pairs.groupBy(F.col("id").alias("earthquake_id"), ring.cast("int").alias("ring"))
        .agg(
            F.count(F.lit(1)).alias("followers"),
            F.count_if(F.col("f_felt") > 0).alias("felt_followers"),
            F.coalesce(F.sum("f_felt"), F.lit(0)).cast("bigint").alias("felt_reports"),
            F.max("f_cdi").alias("max_cdi"),
        )
    )


def event_sequences(staged: DataFrame, link_km: float = 50.0, link_days: float = 3.0) -> DataFrame:
    """Earthquake sequences: connected components of events within ``link_km`` and ``link_days``.

    The sequence id is the earliest event of the component (ties by smaller id).
    """
    return _sequence_members(staged, link_km, link_days).select(
        F.col("id").alias("earthquake_id"), F.col("first.id").alias("sequence_id"), "sequence_size")


def _sequence_members(staged: DataFrame, link_km: float, link_days: float) -> DataFrame:
    """Located events with the ``first`` event and the ``sequence_size`` of their sequence.

    Events are first grouped into cliques: a cube whose diagonal is under
    ``link_km`` and a time bucket of ``link_days`` hold only events that all link,
    so a dense cell is one node, not all its pairs. Neighbouring cliques are
    linked when any of their events link. The time test is exact from each
    clique's first and last times; in space, the bounding boxes of the two
    cliques decide whenever they lie wholly within or wholly beyond reach, and
    pairs straddling the limit are settled on sub-cubes first (see
    ``_link_straddling``).
    """
    # The located events feed the cliques, both sides of the pair join and the final
    # labelling: materialise them once in the shared folder (this also cuts lineage).
    shared_dir(staged.sparkSession)
    pts = _located(staged).checkpoint()
    link_ms = int(link_days * DAY_MS)
    side = link_km / math.sqrt(3.0) * 0.999
    reach = math.ceil(link_km / side)
    grouped = pts.select(
        "*", cube_key(F.col("latitude"), F.col("longitude"), side).alias("cube"),
        F.floor(F.col("t") / link_ms).alias("tb"),
    ).withColumn("clique", F.to_json(F.struct("cube", "tb")))
    x, y, z = unit_xyz(F.col("latitude"), F.col("longitude"))
    grouped = grouped.select("*", x.alias("x"), y.alias("y"), z.alias("z"))
    # Per clique: time range and the bounding box of its points in 3-D (km).
    cliques = grouped.groupBy("clique", "cube", "tb").agg(
        F.min("t").alias("tmin"), F.max("t").alias("tmax"),
        *[F.min(c).alias(f"{c}0") for c in "xyz"], *[F.max(c).alias(f"{c}1") for c in "xyz"])
    box = ["x0", "y0", "z0", "x1", "y1", "z1"]
    # Candidate clique pairs: cubes within reach, same or next time bucket. They are met
    # through a coarse grid nested in the fine one (side 2 * side >= link_km), so each
    # clique is copied to 27 coarse neighbours rather than to every fine cube in reach.
    coarse = F.struct(*[F.floor(F.col(f"cube.{c}") / 2).cast("int").alias(c) for c in ("cx", "cy", "cz")])
    keyed = cliques.select("*", coarse.alias("coarse"))
    shifted = (
        keyed.select(F.col("clique").alias("a"), F.col("cube").alias("a_cube"), F.col("tb").alias("a_tb"),
                     F.col("tmax").alias("a_tmax"), *[F.col(c).alias(f"a_{c}") for c in box], "coarse",
                     F.explode(neighbour_offsets(1)).alias("_o"))
        .select("a", "a_cube", "a_tb", "a_tmax", *[f"a_{c}" for c in box],
                F.struct((F.col("coarse.cx") + F.col("_o.dx")).alias("cx"),
                         (F.col("coarse.cy") + F.col("_o.dy")).alias("cy"),
                         (F.col("coarse.cz") + F.col("_o.dz")).alias("cz")).alias("coarse"),
                F.explode(F.array(F.col("a_tb"), F.col("a_tb") + 1)).alias("tb"))
    )
    within_reach = F.lit(True)
    for c in ("cx", "cy", "cz"):
        within_reach = within_reach & (F.abs(F.col(f"cube.{c}") - F.col(f"a_cube.{c}")) <= reach)
    candidates = (
        shifted.join(keyed.select(F.col("clique").alias("b"), "cube", "coarse", "tb",
                                  F.col("tmin").alias("b_tmin"), *[F.col(c).alias(f"b_{c}") for c in box]),
                     ["coarse", "tb"])
        .where((F.col("a") != F.col("b")) & within_reach)
    )
    # Buckets are link_days wide: in one bucket every pair is close enough in time; across
    # adjacent buckets the closest pair in time is the earlier bucket's last event and the
    # later bucket's first, so this gap decides the time test exactly.
    gap = F.when(F.col("tb") == F.col("a_tb"), F.lit(0)).otherwise(F.col("b_tmin") - F.col("a_tmax"))
    # Largest and smallest possible distance between the two bounding boxes, against the
    # chord of link_km: within it every pair links in space, beyond it none does.
    chord = 2.0 * EARTH_RADIUS_KM * math.sin(link_km / (2.0 * EARTH_RADIUS_KM))
    far, near = _box_distances("a_", "b_")
    classified = candidates.where(gap <= link_ms).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
        (far <= chord).alias("all_near"), (near <= chord).alias("some_near"))
    # Pairs whose boxes are entirely within reach link on the time test alone (one cube's
    # cliques always do); pairs entirely out of reach never link.
    by_time = classified.where(F.col("all_near")).select("a", "b")
    straddling = classified.where(~F.col("all_near") & F.col("some_near")).select("a", "b").distinct()
    linked = by_time.unionByName(_link_straddling(grouped, straddling, side / 4.0, chord, link_km, link_ms))
    linked = linked.select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct()
    labels = connected_components(cliques.select(F.col("clique").alias("node")), linked)
    members = grouped.join(labels.withColumnRenamed("node", "clique"), "clique")
    return with_group_values(
        members, "component", "id",
        first=(F.min(F.struct("t", "id", "latitude", "longitude")), F.min),
        sequence_size=(F.count(F.lit(1)), F.sum))


def _box_distances(prefix_a: str, prefix_b: str) -> tuple:
    """Largest and smallest possible distance between two bounding boxes (columns ``<p>x0`` .. ``<p>z1``)."""
    far, near = F.lit(0.0), F.lit(0.0)
    for c in "xyz":
        a0, a1 = F.col(f"{prefix_a}{c}0"), F.col(f"{prefix_a}{c}1")
        b0, b1 = F.col(f"{prefix_b}{c}0"), F.col(f"{prefix_b}{c}1")
        far = far + F.pow(F.greatest(F.abs(a1 - b0), F.abs(b1 - a0)), 2)
        near = near + F.pow(F.greatest(F.lit(0.0), a0 - b1, b0 - a1), 2)
    return F.sqrt(far), F.sqrt(near)


def _link_straddling(grouped: DataFrame, pairs: DataFrame, sub_side: float, chord: float,
                     link_km: float, link_ms: int) -> DataFrame:
    """Links among clique pairs whose boxes straddle the distance limit.

    Each clique is split into sub-cubes of ``sub_side`` (at most 64 per clique), each
    with its own box and time range. A pair links as soon as one pair of its
    sub-cubes lies wholly within reach and passes the time test; in a dense zone
    that settles nearly every pair with no event compared. Only pairs left
    undecided compare events, and only between sub-cubes that straddle the limit.
    The time test stays exact: sub-cubes keep their clique's time bucket, so two
    of them are either in one bucket or wholly ordered.
    """
    sub_key = F.struct(*[F.floor(F.col(c) / sub_side).cast("int").alias(c) for c in "xyz"])
    keyed = grouped.select("clique", "tb", "id", "t", "latitude", "longitude", "x", "y", "z",
                           sub_key.alias("sub"))
    subs = keyed.groupBy("clique", "tb", "sub").agg(
        F.min("t").alias("tmin"), F.max("t").alias("tmax"),
        *[F.min(c).alias(f"{c}0") for c in "xyz"], *[F.max(c).alias(f"{c}1") for c in "xyz"])

    def side_of(prefix: str, key: str):
        return subs.select(F.col("clique").alias(key), *[F.col(c).alias(f"{prefix}{c}") for c in
                           ("tb", "sub", "tmin", "tmax", "x0", "y0", "z0", "x1", "y1", "z1")])

    sub_pairs = pairs.join(side_of("sa_", "a"), "a").join(side_of("sb_", "b"), "b")
    far, near = _box_distances("sa_", "sb_")
    time_ok = (F.col("sa_tb") == F.col("sb_tb")) | (
        F.greatest("sa_tmin", "sb_tmin") - F.least("sa_tmax", "sb_tmax") <= link_ms)
    rated = sub_pairs.where(time_ok).select(
        "a", "b", "sa_sub", "sb_sub", (far <= chord).alias("all_near"), (near <= chord).alias("some_near"))
    by_subs = rated.where(F.col("all_near")).select("a", "b").distinct()
    shell = (rated.where(~F.col("all_near") & F.col("some_near"))
             .join(by_subs, ["a", "b"], "left_anti").select("a", "b", "sa_sub", "sb_sub"))
    pa = keyed.select(F.col("clique").alias("a"), F.col("sub").alias("sa_sub"), F.col("t").alias("ta"),
                      F.col("latitude").alias("lat_a"), F.col("longitude").alias("lon_a"))
    pb = keyed.select(F.col("clique").alias("b"), F.col("sub").alias("sb_sub"), F.col("t").alias("tb_"),
                      F.col("latitude").alias("lat_b"), F.col("longitude").alias("lon_b"))
    by_points = (
        shell.join(pa, ["a", "sa_sub"]).join(pb, ["b", "sb_sub"])
        .where((F.abs(F.col("ta") - F.col("tb_")) <= link_ms)
               & (haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b")) <= link_km))
        .select("a", "b")
    )
    return by_subs.unionByName(by_points)


def _wrap_lon(cell_lon):
    """Longitude cell index wrapped into [-180, 180)."""
    return F.pmod(cell_lon + 180, F.lit(360)) - 180


def dense_cell_clusters(staged: DataFrame, min_events: int = 3) -> DataFrame:
    """Clusters of touching dense one-degree cells (longitude 180 counts as -180; -180 touches 179).

    A cell is dense with at least ``min_events`` events. Cells are numbered so the
    smallest number is the smallest latitude, then longitude, which makes the
    component label the cluster's anchor cell.
    """
    located = staged.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    lon_cell = F.floor(F.col("longitude")).cast("int")
    cells = (
        located.select(
            F.floor(F.col("latitude")).cast("int").alias("cell_lat"),
            F.when(lon_cell == 180, F.lit(-180)).otherwise(lon_cell).alias("cell_lon"))
        .groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("events"))
        .where(F.col("events") >= min_events)
    )
    node = ((F.col("cell_lat") + 1000) * 10000 + (F.col("cell_lon") + 1000)).cast("bigint")
    dense = cells.select("*", node.alias("node"))
    offsets = F.array(*[F.struct(F.lit(a).alias("dlat"), F.lit(b).alias("dlon"))
                        for a in (-1, 0, 1) for b in (-1, 0, 1) if (a, b) != (0, 0)])
    touching = (
        dense.select("node", "cell_lat", "cell_lon", F.explode(offsets).alias("_o"))
        .select(F.col("node").alias("src"),
                (F.col("cell_lat") + F.col("_o.dlat")).alias("cell_lat"),
                _wrap_lon(F.col("cell_lon") + F.col("_o.dlon")).alias("cell_lon"))
        .join(dense.select(F.col("node").alias("dst"), "cell_lat", "cell_lon"), ["cell_lat", "cell_lon"])
        .select("src", "dst")
    )
    labels = connected_components(dense.select("node"), touching)
    clustered = dense.join(labels, "node")
    sizes = clustered.groupBy("component").agg(
        F.count(F.lit(1)).cast("int").alias("cluster_cells"), F.sum("events").alias("cluster_events"),
        F.min(F.struct("cell_lat", "cell_lon")).alias("_anchor"))
    return clustered.join(sizes, "component").select(
        "cell_lat", "cell_lon",
        F.concat(F.col("_anchor.cell_lat").cast("string"), F.lit(":"),
                 F.col("_anchor.cell_lon").cast("string")).alias("cluster_id"),
        "cluster_cells", F.col("cluster_events").cast("bigint").alias("cluster_events"))


def kmeans_epicenters(staged: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Epicentres grouped into ``k`` clusters by k-means on points of the sphere.

    Points are embedded as 3-D Cartesian coordinates, so distances respect the
    antimeridian and the poles. Returns each event with its cluster, the
    cluster centre projected back to latitude and longitude, and its distance
    from the centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    located = staged.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    x, y, z = unit_xyz(F.col("latitude"), F.col("longitude"), 1.0)
    pts = located.select("earthquake_id", "latitude", "longitude", x.alias("x"), y.alias("y"), z.alias("z"))
    # Fitting and assigning both read the points: materialise them once in the shared folder.
    shared_dir(staged.sparkSession)
    pts = pts.checkpoint()
    vec = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(vec)
    centres = []
    for i, c in enumerate(model.clusterCenters()):
        norm = math.sqrt(float(c[0]) ** 2 + float(c[1]) ** 2 + float(c[2]) ** 2) or 1.0
        lat = math.degrees(math.asin(max(-1.0, min(1.0, float(c[2]) / norm))))
        lon = math.degrees(math.atan2(float(c[1]), float(c[0])))
        centres.append((i, lat, lon))
    spark = staged.sparkSession
    centre_df = spark.createDataFrame(centres, "cluster int, centre_latitude double, centre_longitude double")
    assigned = model.transform(vec).select("earthquake_id", "latitude", "longitude", "cluster")
    # At most k rows: the size of the broadcast side is bounded by the parameter.
    joined = assigned.join(F.broadcast(centre_df), "cluster")
    return joined.select(
        "earthquake_id", "cluster", "centre_latitude", "centre_longitude",
        haversine_km(F.col("latitude"), F.col("longitude"), F.col("centre_latitude"),
                     F.col("centre_longitude")).alias("distance_km"))



def sequence_summary(staged: DataFrame, link_km: float = 50.0, link_days: float = 3.0) -> DataFrame:
    """One row per earthquake sequence of two or more events.

    Gives its size, first and last origin time, span in days, how far its events
    reach from the first event (km), and its strongest event (ties by earlier
    time, then smaller id; an event without magnitude only when none has one).
    """
    members = _sequence_members(staged, link_km, link_days).where(F.col("sequence_size") >= 2)
    per_seq = members.groupBy(F.col("first.id").alias("sequence_id")).agg(
        F.count(F.lit(1)).alias("events"),
        F.min("t").alias("t0"), F.max("t").alias("t1"),
        F.max(haversine_km(F.col("first.latitude"), F.col("first.longitude"),
                           F.col("latitude"), F.col("longitude"))).alias("extent_km"),
        # Strongest first; a null magnitude sorts after every number.
        F.min(F.struct(F.col("magnitude").isNull().alias("no_mag"), (-F.col("magnitude")).alias("neg_mag"),
                       F.col("t"), F.col("id"))).alias("_s"),
    )
    return per_seq.select(
        "sequence_id", "events",
        millis_to_utc(F.col("t0")).alias("first_time"), millis_to_utc(F.col("t1")).alias("last_time"),
        ((F.col("t1") - F.col("t0")) / F.lit(float(DAY_MS))).alias("span_days"),
        "extent_km",
        F.col("_s.id").alias("strongest_id"), (-F.col("_s.neg_mag")).alias("max_magnitude"),
    )
