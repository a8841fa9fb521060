"""stationlab: quality control and daily climatology for automatic weather stations on Apache Spark.

The library turns raw hourly (or faster) station readings into a quality-controlled daily table and the
summaries, smoothed series, regressions and distributions that station reports and dashboards show.
Every operator is a ``DataFrame -> DataFrame`` function, so they chain with ``DataFrame.transform`` and
run unchanged on a laptop or on a cluster.

Layout:

* ``stationlab.sources``   -- declared-schema readers for readings, the station registry, landings and requests
* ``stationlab.functions`` -- column expressions (rounding, circular means, formatting, date parsing)
* ``stationlab.operators`` -- the table operators (labelling, profiling, cleaning, roll-ups, statistics)
* ``stationlab.plans``     -- end-to-end jobs that read a folder of tables and return or write results
* ``stationlab.streaming`` -- Structured Streaming ingest and incremental refresh of the daily table
"""

__version__ = "0.1.0"
