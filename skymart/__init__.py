"""skymart: a PySpark engine that turns polled flight-status JSON into a tested star schema.

Layers, from raw to reports:

* ``sources``   -- reading the landing zone and the raw table, landing pages, replacing batches.
* ``functions`` -- column expressions: payload paths, hashed keys, calendar parts, labels.
* ``operators`` -- generic DataFrame operators: keep-first dedup, lookups, checks, graphs, sketches.
* ``plans``     -- the flight models and jobs built from the operators (staging, marts, reports, control).
* ``streaming`` -- Structured Streaming versions of landing and the live status tables.
"""

__version__ = "0.1.0"
