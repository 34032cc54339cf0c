"""tremor: a PySpark engine for seismic-event feeds.

The package turns GeoJSON feed snapshots and batch loads into typed event
tables, checks their quality, builds daily, emergency, geographic and
dashboard summaries, and runs the live feed as a Structured Streaming job.
Every operator is a ``DataFrame -> DataFrame`` or ``Column -> Column``
function, so Catalyst plans the whole job and nothing passes through the
Spark driver.
"""

__version__ = "0.1.0"
