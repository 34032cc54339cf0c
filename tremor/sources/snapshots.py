"""Fetched feed snapshots: gate, parse, explode and flatten.

A snapshot is one GeoJSON ``FeatureCollection`` document. Its ``features`` are
parsed into VARIANTs, one each; they are exploded with their position and
each element is read by path, checking the JSON kind of every member, so a
value of the wrong type (``"mag":"x"``) gives null in that column only and
text is never read as a number. A document is parsed by one task, so
parallelism comes from the number of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.functions.json import variant_json, variant_kind, variant_number, variant_text

OK_STATUS = 200

#: Standard JSON only: text in single quotes is not JSON.
STRICT_JSON = {"allowSingleQuotes": "false"}

# Gate outcomes, in the order they are tested.
NO_RESPONSE = "no_response"
HTTP_ERROR = "http_error"
NOT_JSON = "not_json"
NO_FEATURES = "no_features"
OK = "ok"


def is_json(body: Column) -> Column:
    """Whether the body is exactly one complete JSON value; surrounding white space is allowed.

    A parser alone stops after the first value. The body is therefore read as the only
    element of an array, which text after it breaks or extends, and as the only member
    of an object, which a stray closing bracket ends early. Neither has a size limit.
    """
    element = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", STRICT_JSON)
    member = F.from_json(F.concat(F.lit('{"v":'), body, F.lit("}")), "map<string,string>", STRICT_JSON)
    return F.coalesce((F.size(element) == 1) & (F.size(member) == 1), F.lit(False))


def keep_repeated_names(polls: DataFrame) -> DataFrame:
    """``polls``, with its session set to read objects that repeat a member name; the last value counts.

    Without this setting such a feature has no VARIANT form and its event would be lost. A
    stream takes it over when it starts.
    """
    polls.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return polls


def features_array(body: Column) -> Column:
    """``features`` of an object document as ``array<variant>``; null if missing or not an array.

    The session must allow repeated member names (see :func:`keep_repeated_names`).
    """
    parsed = F.from_json(body, "features array<variant>", STRICT_JSON).getField("features")
    return F.when(F.regexp_extract(body, r"^\s*(\S)", 1) == "{", parsed)


def gate_polls(polls: DataFrame) -> DataFrame:
    """Polls with ``outcome`` and ``feature_count`` added, plus ``_is_json`` and the parsed ``_features``.

    Outcomes: ``no_response`` (no status), ``http_error`` (not 200), ``not_json``
    (null, empty or not exactly one JSON value), ``no_features`` (not an object,
    or ``features`` absent, null, not an array or empty) and ``ok``.
    """
    answered = F.coalesce(F.col("status_code") == OK_STATUS, F.lit(False))
    checked = keep_repeated_names(polls).withColumn("_is_json", answered & is_json(F.col("body")))
    feats = F.when(F.col("_is_json"), features_array(F.col("body")))
    outcome = (
        F.when(F.col("status_code").isNull(), F.lit(NO_RESPONSE))
        .when(F.col("status_code") != OK_STATUS, F.lit(HTTP_ERROR))
        .when(~F.col("_is_json"), F.lit(NOT_JSON))
        .when(F.coalesce(F.size("_features"), F.lit(0)) <= 0, F.lit(NO_FEATURES))
        .otherwise(F.lit(OK))
    )
    return (
        checked.withColumn("_features", feats)
        .withColumn("outcome", outcome)
        .withColumn("feature_count",
                    F.when(F.col("outcome") == OK, F.size("_features")).otherwise(F.lit(0)).cast("int"))
    )


def poll_gate_report(polls: DataFrame) -> DataFrame:
    """One row per poll: its outcome and, for usable snapshots, the number of features."""
    return gate_polls(polls).select("poll_id", "endpoint_id", "outcome", "feature_count")


def passing_snapshots(polls: DataFrame) -> DataFrame:
    """Polls whose reply is 200 and whose body is one JSON value (any root type)."""
    return gate_polls(polls).where("_is_json")


def _exploded(polls: DataFrame, keep: list[str]) -> DataFrame:
    snaps = passing_snapshots(polls)
    return snaps.select(*keep, F.posexplode("_features").alias("position", "_e"))


def snapshot_raw_rows(polls: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw event rows from usable snapshots: one per object element of ``features``.

    ``id`` and ``type`` are text (null when absent or not text); ``properties``
    and ``geometry`` are JSON text, null when absent or JSON null. The envelope
    is dropped.
    """
    rows = _exploded(polls.where(F.col("status_code") == OK_STATUS), ["poll_id", *keep])
    rows = rows.where(variant_kind(F.col("_e")) == "OBJECT")
    e = F.col("_e")
    return rows.select(
        *keep,
        "poll_id",
        F.col("position").cast("int").alias("position"),
        variant_text(e, "$.id").alias("id"),
        variant_text(e, "$.type").alias("type"),
        variant_json(e, "$.properties").alias("properties"),
        variant_json(e, "$.geometry").alias("geometry"),
    )


def flatten_features(features: DataFrame, element: str = "_e") -> DataFrame:
    """The stream table's eight columns read from feature VARIANTs in column ``element``.

    A null or non-object element gives a row of nulls.
    """
    e = F.col(element)
    return features.select(
        *[c for c in features.columns if c != element],
        variant_text(e, "$.id").alias("id"),
        variant_number(e, "$.properties.mag", "double").alias("properties_mag"),
        variant_text(e, "$.properties.place").alias("properties_place"),
        variant_number(e, "$.properties.time", "bigint").alias("properties_time"),
        variant_number(e, "$.properties.updated", "bigint").alias("properties_updated"),
        variant_number(e, "$.properties.tz", "int").alias("properties_tz"),
        variant_text(e, "$.properties.url").alias("properties_url"),
        variant_text(e, "$.properties.detail").alias("properties_detail"),
    )


def poll_features_flat(polls: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every feature of every usable snapshot, flattened, with ``poll_id`` and 0-based ``position``."""
    rows = _exploded(polls, ["poll_id", *keep])
    rows = rows.withColumn("position", F.col("position").cast("int"))
    return flatten_features(rows)


def located_features(polls: DataFrame) -> DataFrame:
    """Features with an id, an origin time and coordinates: ``poll_id``, ``id``, ``t`` (epoch ms), ``magnitude``,
    ``latitude`` and ``longitude``. The magnitude may be null.
    """
    e = F.col("_e")
    point = "$.geometry.coordinates"
    return _exploded(polls, ["poll_id"]).where(variant_kind(e) == "OBJECT").select(
        "poll_id", variant_text(e, "$.id").alias("id"), variant_number(e, "$.properties.time", "bigint").alias("t"),
        variant_number(e, "$.properties.mag", "double").alias("magnitude"),
        variant_number(e, f"{point}[1]", "double").alias("latitude"),
        variant_number(e, f"{point}[0]", "double").alias("longitude"),
    ).dropna(subset=["id", "t", "latitude", "longitude"])


def snapshot_messages(polls: DataFrame) -> DataFrame:
    """One message per usable snapshot: the body, whole, as UTF-8 bytes in ``value``.

    The body text is passed through unchanged, so no member is dropped and
    JSON nulls are kept.
    """
    return passing_snapshots(polls).select(
        "poll_id", "endpoint_id", "requested_at", F.encode(F.col("body"), "UTF-8").alias("value"))
