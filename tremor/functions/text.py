"""Text helpers: region names from place text and coordinate labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def region_name(place: Column) -> Column:
    """Second comma-separated field of a place text, surrounding spaces removed.

    ``'a, b, c'`` gives ``'b'``; text without a comma gives ``''``; null stays null.
    Case, inner spaces and non-ASCII letters are kept.
    """
    return F.trim(F.split_part(place, F.lit(","), F.lit(2)))


def plain_decimal(x: Column, scale: int = 34) -> Column:
    """A double written as a plain decimal: no exponent, trailing zeros or trailing point.

    ``38.25`` gives ``'38.25'``, ``10.0`` gives ``'10'`` and ``0.0005`` gives ``'0.0005'``.
    All digits of a coordinate are kept; numbers of 10,000 and more give null.
    """
    as_text = x.try_cast(f"decimal(38,{scale})").cast("string")
    return F.regexp_replace(as_text, r"\.?0+$", "")


def coordinate_label(latitude: Column, longitude: Column) -> Column:
    """``'lat,lon'`` with plain decimals; null when either part is null."""
    return F.concat(plain_decimal(latitude), F.lit(","), plain_decimal(longitude))
