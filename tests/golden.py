"""Hand-written raw events covering every threshold and edge of staging and the marts.

All ids, places and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

ABSENT = object()

# id, time, mag, place, sig, tsunami, alert, status, nst, coordinates
GOLDEN = [
    ("g01", 1704067200000, 8.0, "90 km S of Alda, Norland", 800, 1, "red", "reviewed", 210, [142.5, 38.25, 30]),
    ("g02", 1704070800123, 7.0, "Brim, East Coast, Sudia", 799, 0, "orange", "reviewed", 150, [-70.5, -33, 60]),
    ("g03", 1704074400000, 6.0, "Central Ridge", 600, 0, "yellow", "reviewed", None, [-25, 0.0005, 10]),
    ("g04", 1704078000000, 5.0, "5 km N of Dorn,  Norland ", 400, 0, "green", "automatic", 80, [100, 10, 20]),
    ("g05", 1704153599999, 4.0, "Esk, Sudia", 399, 0, None, "reviewed", 40, [-71.25, -32.5, 5]),
    ("g06", 1704153600000, 3.0, "Fen, Sudia", 200, 1, ABSENT, "reviewed", 12, [180, -15, 100]),
    ("g07", 1704157200000, 2.99, "Gale, Westmark", 199, 1, None, "automatic", 7, [-180, 51.5, -1.5]),
    ("g08", 1704160800000, -0.5, "Holt, Westmark", 0, 0, None, "deleted", 3, [-116.7776667, 33.5]),
    ("g09", 1704164400000, None, "Ives,", None, 1, None, "automatic", None, [0, 0, 0.5]),
    ("g10", 1704240000000, None, "Jura, Norland", None, None, None, "automatic", 5, None),
    ("g11", None, 5.99, "Kell, Norland", 599, None, "green", "reviewed", 60, [1.5, 2.5, 8]),
]

# earthquake_id, alert_level, magnitude_category, region_name, location_coordinates,
# in_emergency, emergency_level, station_has_effected
EXPECTED = [
    ("g01", "red", "Great", "Norland", "38.25,142.5", True, "Critical", 210),
    ("g02", "orange", "Major", "East Coast", "-33,-70.5", True, "Emergency", 150),
    ("g03", "yellow", "Strong", "", "0.0005,-25", True, "Emergency", None),
    ("g04", "green", "Moderate", "Norland", "10,100", True, "Warning", 80),
    ("g05", "unrated", "Light", "Sudia", "-32.5,-71.25", False, "Routine", None),
    ("g06", "unrated", "Minor", "Sudia", "-15,180", True, "Noticeable", 12),
    ("g07", "unrated", "Micro", "Westmark", "51.5,-180", True, "Routine", 7),
    ("g08", "unrated", "Micro", "Westmark", "33.5,-116.7776667", False, "Routine", None),
    ("g09", "unrated", "Micro", "", "0,0", True, "Routine", None),
    ("g10", "unrated", "Micro", "Norland", None, False, "Routine", None),
    ("g11", "green", "Moderate", "Norland", "2.5,1.5", True, "Warning", 60),
]

EXPECTED_DAILY = [
    (dt.date(2024, 1, 1), 5, 8.0, 25.0, 1),
    (dt.date(2024, 1, 2), 4, 3.0, 33.0, 3),
    (dt.date(2024, 1, 3), 1, None, None, 0),
    (None, 1, 5.99, 8.0, 0),
]


def golden_raw_rows(updated: int = 1704300000000):
    """Raw rows ``(id, type, properties, geometry, loaded_at)`` as JSON text."""
    loaded = dt.datetime(2024, 1, 5, 0, 0, 0)
    rows = []
    for gid, time, mag, place, sig, tsunami, alert, status, nst, coords in GOLDEN:
        props = {"mag": mag, "place": place, "time": time, "updated": updated,
                 "type": "earthquake", "magType": "mw", "sig": sig, "tsunami": tsunami,
                 "status": status, "nst": nst}
        if alert is not ABSENT:
            props["alert"] = alert
        geom = None if coords is None else json.dumps({"type": "Point", "coordinates": coords})
        rows.append((gid, "Feature", json.dumps(props), geom, loaded))
    return rows


RAW_SCHEMA = "id string, type string, properties string, geometry string, loaded_at timestamp_ntz"


def golden_raw(spark):
    return spark.createDataFrame(golden_raw_rows(), RAW_SCHEMA)
