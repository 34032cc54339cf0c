"""History of the batch loads: what each load brought and how events changed between loads.

Every job first reduces each id's records within a load to one (see
``merge.reduce_within_load``) and then orders an id's loads by load time (the
earliest ``loaded_at`` of the load's records) and ``load_id``. Per-id first/last values are arg-min/arg-max aggregates;
consecutive-load comparisons are windows partitioned by id, whose partitions
hold one row per load carrying the id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremor.functions.time import millis_to_utc
from tremor.operators.merge import reduce_within_load, updated_millis, upsert_loads, with_load_time
from tremor.operators.staging import stage_events

_LOAD_PROPS = "mag double, status string, alert string, net string, time bigint, updated bigint"


def _reduced_with_props(loads: DataFrame) -> DataFrame:
    reduced = reduce_within_load(loads)
    return reduced.withColumn("_p", F.from_json("properties", _LOAD_PROPS))


def _first_last(loads: DataFrame) -> DataFrame:
    """Per id: number of loads, and the reduced record's fields in its first and last load."""
    r = _reduced_with_props(loads)
    rec = F.struct(
        "loaded_at", "load_id",
        F.col("_p.mag").alias("mag"), F.col("_p.status").alias("status"), F.col("_p.net").alias("net"))
    return r.groupBy("id").agg(
        F.count(F.lit(1)).alias("loads"),
        F.min(rec).alias("first"),
        F.max(rec).alias("last"),
    )


def magnitude_revisions(loads: DataFrame) -> DataFrame:
    """Per id: loads carrying it, magnitude in its first and last load, and the change."""
    fl = _first_last(loads)
    return fl.select(
        "id", "loads",
        F.col("first.mag").alias("first_magnitude"),
        F.col("last.mag").alias("last_magnitude"),
        (F.col("last.mag") - F.col("first.mag")).alias("magnitude_change"),
    )


def status_transitions(loads: DataFrame) -> DataFrame:
    """Number of events per (first status, last status) pair over their loads."""
    fl = _first_last(loads)
    return (
        fl.groupBy(F.col("first.status").alias("first_status"), F.col("last.status").alias("last_status"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


def magnitude_revision_model(loads: DataFrame) -> DataFrame:
    """Per network, least-squares line from first to last loaded magnitude.

    Trained on events seen in at least two loads with both magnitudes. The fit
    uses population moments from one aggregation: ``slope = cov(x, y) / var(x)``,
    ``intercept = mean(y) - slope * mean(x)`` and ``rmse = sqrt(var(y) - slope * cov(x, y))``.
    Networks with fewer than two rows or a constant first magnitude are left out.
    """
    fl = _first_last(loads)
    train = fl.where(
        (F.col("loads") >= 2) & F.col("first.mag").isNotNull() & F.col("last.mag").isNotNull()
    ).select(F.col("last.net").alias("net"), F.col("first.mag").alias("x"), F.col("last.mag").alias("y"))
    m = train.groupBy("net").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
        F.covar_pop("x", "y").alias("cxy"),
        F.min("x").alias("x_lo"), F.max("x").alias("x_hi"),
    )
    slope = F.col("cxy") / F.col("vx")
    left = F.col("vy") - slope * F.col("cxy")
    # What an exact fit leaves is rounding error, about 1e-16 of the variance.
    rmse = F.when(left > 1e-13 * F.col("vy"), F.sqrt(left)).otherwise(0.0)
    # "Not constant" is tested exactly on the extremes, not on a rounded variance.
    return m.where((F.col("n") >= 2) & (F.col("x_hi") > F.col("x_lo"))).select(
        "net", "n", (F.col("my") - slope * F.col("mx")).alias("intercept"), slope.alias("slope"), rmse.alias("rmse"))


def alert_changes(loads: DataFrame) -> DataFrame:
    """Rows where an id's alert differs from its alert in the previous load carrying it."""
    r = _reduced_with_props(loads).select("id", "load_id", "loaded_at", F.col("_p.alert").alias("alert"))
    w = Window.partitionBy("id").orderBy("loaded_at", "load_id")
    return (
        r.select("id", "load_id", F.lag("alert").over(w).alias("previous_alert"), "alert",
                 F.row_number().over(w).alias("_n"))
        .where((F.col("_n") > 1) & ~F.col("previous_alert").eqNullSafe(F.col("alert")))
        .select("id", "load_id", "previous_alert", "alert")
    )


def review_latency(loads: DataFrame) -> DataFrame:
    """Per id, its first reviewed record (smallest ``updated``, ties by larger properties text).

    ``latency_ms`` is that record's ``updated`` minus its origin ``time``.
    """
    r = loads.select("id", "properties", F.from_json("properties", _LOAD_PROPS).alias("_p"))
    r = r.where(F.col("_p.status") == "reviewed")
    key = F.struct(
        F.col("_p.updated").isNotNull().alias("has_updated"),
        (-F.col("_p.updated")).alias("neg_updated"),
        F.col("properties"),
        F.col("_p.updated").alias("updated"),
        F.col("_p.time").alias("time"),
        F.col("_p.net").alias("net"),
    )
    return (
        r.groupBy("id").agg(F.max(key).alias("_w"))
        .select("id", F.col("_w.net").alias("net"), F.col("_w.updated").alias("first_reviewed_updated"),
                (F.col("_w.updated") - F.col("_w.time")).alias("latency_ms"))
    )


def load_duplicate_records(loads: DataFrame) -> DataFrame:
    """(load, id) pairs with more than one record: copies, distinct record texts, latest update.

    Records are counted per key first without their texts; only the records of
    duplicated keys (few, and their key list small enough for adaptive execution
    to broadcast) then have their texts compared, so the load's JSON is not
    shuffled for keys that arrive once.
    """
    counts = (
        loads.groupBy("load_id", "id")
        .agg(F.count(F.lit(1)).alias("records"), F.max(updated_millis(F.col("properties"))).alias("max_updated"))
        .where(F.col("records") > 1)
    )
    repeated = loads.join(counts.select("load_id", "id"), ["load_id", "id"], "left_semi")
    texts = (
        repeated.select("load_id", "id", "properties", "geometry").distinct()
        .groupBy("load_id", "id").agg(F.count(F.lit(1)).alias("distinct_records"))
    )
    return counts.join(texts, ["load_id", "id"]).select(
        "load_id", "id", "records", "distinct_records", "max_updated")


def load_summary(raw: DataFrame, loads: DataFrame) -> DataFrame:
    """Per load: records, distinct ids, repeated records and ids new to the raw table.

    An id is new to the load that first carries it (by load time, then
    ``load_id``) unless the raw table already held it.
    """
    per_id = with_load_time(loads).groupBy(
        "load_id", F.col("load_time").alias("loaded_at"), "id").agg(F.count(F.lit(1)).alias("copies"))
    counts = per_id.groupBy("load_id", "loaded_at").agg(
        F.sum("copies").alias("records"), F.count(F.lit(1)).alias("distinct_ids"))
    first = per_id.groupBy("id").agg(F.min(F.struct("loaded_at", "load_id")).alias("_f"))
    new = (
        first.join(raw.select("id"), "id", "left_anti")
        .groupBy(F.col("_f.load_id").alias("load_id"))
        .agg(F.count(F.lit(1)).alias("new_ids"))
    )
    return (
        counts.join(new, "load_id", "left")
        .select("load_id", "loaded_at", "records", "distinct_ids",
                (F.col("records") - F.col("distinct_ids")).alias("repeated_records"),
                F.coalesce(F.col("new_ids"), F.lit(0)).cast("bigint").alias("new_ids"))
    )


def _digest(*texts: str) -> Column:
    """32 bytes that tell apart rows of ``texts``; a null differs from every text."""
    each = [F.coalesce(F.sha2(F.col(text), 256), F.lit("null")) for text in texts]
    return F.unhex(F.sha2(F.concat_ws(",", *each), 256))


def load_changes(raw: DataFrame, loads: DataFrame) -> DataFrame:
    """Change feed: per load, the ids it inserts or whose stored properties or geometry it changes.

    Records are compared by SHA-256 digests of their texts, so that only the digests are moved to bring an id's loads together.
    """
    reduced = reduce_within_load(loads).select(
        "id", F.lit(1).alias("src"), "loaded_at", "load_id", "updated", _digest("properties", "geometry").alias("record"))
    stored = raw.select(
        "id", F.lit(0).alias("src"), "loaded_at", F.lit(None).cast("bigint").alias("load_id"),
        updated_millis(F.col("properties")).alias("updated"), _digest("properties", "geometry").alias("record"))
    w = Window.partitionBy("id").orderBy("src", "loaded_at", "load_id")
    versions = stored.unionByName(reduced).select(
        "*",
        F.lag("src").over(w).alias("_prev_src"),
        F.lag("updated").over(w).alias("previous_updated"),
        F.lag("record").over(w).alias("_prev_record"),
    ).where(F.col("src") == 1)
    change = (
        F.when(F.col("_prev_src").isNull(), F.lit("insert"))
        .when(F.col("_prev_record") != F.col("record"), F.lit("update"))
    )
    return (
        versions.select("load_id", "id", change.alias("change"), "previous_updated", "updated")
        .where(F.col("change").isNotNull())
    )


def event_history(raw: DataFrame, loads: DataFrame) -> DataFrame:
    """Every record that the raw table has held per id, with the time span in which it was current.

    Versions count from 1: the raw table's own row first, then each load's record whose
    ``properties`` or ``geometry`` differs from the record before it. ``valid_to`` is null for
    the current one. Times are taken as they are, even where they do not rise.
    """
    columns = ["id", "properties", "geometry", "loaded_at", "load_id"]
    records = raw.select("id", "properties", "geometry", "loaded_at", F.lit(None).cast("bigint").alias("load_id"),
                         F.lit(0).alias("src")).unionByName(
        reduce_within_load(loads).select(*columns, F.lit(1).alias("src")))
    w = Window.partitionBy("id").orderBy("src", "loaded_at", "load_id")
    record = F.struct("properties", "geometry")
    changed = records.withColumn("_before", F.lag(record).over(w)).where(
        F.col("_before").isNull() | ~F.col("_before").eqNullSafe(record))
    return changed.select(
        "id", F.row_number().over(w).alias("version"), "properties", "geometry",
        F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(w).alias("valid_to"))


def latest_load_and_rest(raw: DataFrame, loads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staged events of the latest load, and staged events of the raw table and earlier loads without their ids."""
    order = F.struct(F.min("loaded_at").alias("loaded_at"), "load_id")
    last = loads.groupBy("load_id").agg(order.alias("_o")).agg(F.max("_o").alias("_o")).select("_o.load_id")
    # One row: a broadcast of proven size.
    latest = reduce_within_load(loads.join(F.broadcast(last), "load_id", "left_semi"))
    earlier = loads.join(F.broadcast(last), "load_id", "left_anti")
    rest = upsert_loads(raw, earlier).join(latest.select("id"), "id", "left_anti")
    return stage_events(latest), stage_events(rest)


def stale_raw_ids(raw: DataFrame, loads: DataFrame) -> DataFrame:
    """Raw-table ids that no load carries any more, with their origin time."""
    # Distinct ids first: copies of a hot id are combined before the join's shuffle.
    carried = loads.select("id").distinct()
    return (
        raw.join(carried, "id", "left_anti")
        .select("id", "loaded_at",
                millis_to_utc(F.from_json("properties", "time bigint").getField("time")).alias("event_timestamp"))
    )


def network_summary(raw: DataFrame) -> DataFrame:
    """Per network of the raw table: events, mean and max magnitude, and status counts."""
    p = F.from_json("properties", "net string, mag double, status string")
    r = raw.select(p.alias("_p"))
    return r.groupBy(F.col("_p.net").alias("net")).agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("_p.mag").alias("mean_magnitude"),
        F.max("_p.mag").alias("max_magnitude"),
        F.count_if(F.col("_p.status") == "automatic").alias("automatic"),
        F.count_if(F.col("_p.status") == "reviewed").alias("reviewed"),
        F.count_if(F.col("_p.status") == "deleted").alias("deleted"),
    )


def magnitude_type_summary(raw: DataFrame) -> DataFrame:
    """Per network and magnitude type (exact text): events, mean and max magnitude, reviewed share.

    Shows which contributors report which magnitude scales, and how often their
    solutions are reviewed.
    """
    p = F.from_json("properties", "net string, magType string, mag double, status string")
    r = raw.select(p.alias("_p"))
    return r.groupBy(F.col("_p.net").alias("net"), F.col("_p.magType").alias("magnitude_type")).agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("_p.mag").alias("mean_magnitude"),
        F.max("_p.mag").alias("max_magnitude"),
        (F.count_if(F.col("_p.status") == "reviewed") / F.count(F.lit(1))).alias("reviewed_share"),
    )


def felt_report_summary(raw: DataFrame) -> DataFrame:
    """Per region and UTC day of origin: events, events people reported feeling, reports and peak intensity.

    ``felt`` is the number of community reports and ``cdi`` the largest reported
    intensity; regions are taken from the place text as in the categories mart.
    """
    from tremor.functions.text import region_name
    from tremor.functions.time import utc_date
    p = F.from_json("properties", "place string, time bigint, felt int, cdi double")
    r = raw.select(p.alias("_p")).where(F.col("_p.time").isNotNull())
    return r.groupBy(
        region_name(F.col("_p.place")).alias("region_name"),
        utc_date(millis_to_utc(F.col("_p.time"))).alias("event_date"),
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("_p.felt") > 0).alias("felt_events"),
        F.coalesce(F.sum("_p.felt"), F.lit(0)).cast("bigint").alias("felt_reports"),
        F.max("_p.cdi").alias("max_cdi"),
    )


def network_review_speed(loads: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per network: events reviewed in the loads and how long their first review took.

    Built on the first reviewed record per event (``review_latency``); the
    median and 90th percentile of the latency come from bounded percentile
    sketches, so a network holding most events never gathers its values in one task.
    """
    lat = review_latency(loads)
    q = F.percentile_approx("latency_ms", [0.5, 0.9], accuracy)
    return lat.groupBy("net").agg(
        F.count(F.lit(1)).alias("reviewed_events"),
        F.count("latency_ms").alias("timed_events"),
        q.alias("_q"),
        F.max("latency_ms").alias("max_latency_ms"),
    ).select("net", "reviewed_events", "timed_events", F.col("_q")[0].alias("median_latency_ms"),
             F.col("_q")[1].alias("p90_latency_ms"), "max_latency_ms")
