"""Typed access to the JSON text columns of raw event rows.

``properties`` and ``geometry`` are parsed once each with a declared schema;
Catalyst prunes the schema to the fields a query uses, so a query that needs
only ``mag`` parses only ``mag``. An absent key and a JSON ``null`` both give
SQL null, and a value of the wrong JSON type gives null in that field only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tremor import schemas


def properties(text: Column) -> Column:
    """Struct of the known ``properties`` fields parsed from JSON text."""
    return F.from_json(text, schemas.PROPERTIES)


def geometry(text: Column) -> Column:
    """Struct ``(type, coordinates)`` parsed from GeoJSON point text."""
    return F.from_json(text, schemas.GEOMETRY)


def coordinate(geom: Column, index: int) -> Column:
    """Element ``index`` (0 longitude, 1 latitude, 2 depth) of a parsed geometry; null if missing."""
    return F.get(geom.getField("coordinates"), index)


def variant_kind(v: Column) -> Column:
    """JSON kind of a variant value: OBJECT, ARRAY, STRING, NUMBER, BOOLEAN, NULL or null."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(s.startswith("OBJECT"), "OBJECT")
        .when(s.startswith("ARRAY"), "ARRAY")
        .when(s == "STRING", "STRING")
        .when(s == "BOOLEAN", "BOOLEAN")
        .when(s == "VOID", "NULL")
        .otherwise("NUMBER")
    )


def variant_text(v: Column, path: str) -> Column:
    """String member at ``path``; null when absent, JSON null, or not a string."""
    member = F.variant_get(v, path, "variant")
    return F.when(variant_kind(member) == "STRING", F.variant_get(member, "$", "string"))


def variant_number(v: Column, path: str, type_name: str) -> Column:
    """Numeric member at ``path`` as ``type_name``; null when absent, JSON null or not a number.

    Text is never read as a number, so ``"mag":"x"`` and ``"mag":"1.5"`` both give null.
    """
    member = F.variant_get(v, path, "variant")
    return F.when(variant_kind(member) == "NUMBER", F.try_variant_get(member, "$", type_name))


def variant_json(v: Column, path: str) -> Column:
    """Member at ``path`` written back as JSON text; null when absent or JSON null."""
    member = F.variant_get(v, path, "variant")
    return F.when(variant_kind(member) != "NULL", F.to_json(member))
