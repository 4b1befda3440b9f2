"""fareline: Spark jobs that turn metered taxi trips into event streams and statistics.

The package is organised the way a data team reads it:

* ``functions``  column expressions (JSON, geohash, time, UTF-8)
* ``sources``    readers for trip tables, CSV lines, recorded JSON lines and the event log
* ``operators``  DataFrame -> DataFrame transforms (trip expansion, deltas, windows, dashboards)
* ``sinks``      writers (time-sorted JSON lines, keyed log, statistics upserts, rejects)
* ``streaming``  Structured Streaming jobs over the event log
* ``plans``      end-to-end jobs with the signature ``(spark, tables_dir) -> DataFrame``
"""

__version__ = "0.1.0"
