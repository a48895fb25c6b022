"""viaflux: toll-road traffic analytics on Spark.

Loads per-vehicle toll transits from a relational source or landed CSV
extracts, derives travel times from toll-tag entry stamps, keeps per-minute
route rollups without losing late data, and turns those rollups into
gap-filled rolling series (vehicles per hour, travel minutes) for a plaza,
an origin, a destination or a single route, beside the same weekday one and
two weeks earlier.

Subpackages:

* ``functions``  - column expressions (date and time text, travel time, CSV fields)
* ``sources``    - lane messages, CSV extract lines, topology, stored tables
* ``operators``  - transit conforming, rollups, series, panels, quality reports
* ``plans``      - end-to-end jobs over a folder of tables
* ``streaming``  - incremental ingest, count-based hold-back, live series
"""

__version__ = "0.1.0"
