"""tidemark: month-partitioned trip and weather tables maintained with Spark.

The package reads landed bike-trip archives and hourly weather documents,
conforms them to typed schemas, keeps one version per key, skips months that
are already loaded, replaces time ranges idempotently and purges rows that
fail quality rules.  Every operator is a ``DataFrame -> DataFrame`` function
or a small job built from Spark's own scans, joins, aggregates and writers.

Sub-packages:

* ``functions``  column expressions (calendar arithmetic, casts, predicates)
* ``sources``    scans of CSV files, ZIP archives and JSON documents
* ``operators``  typed projections, filters, version merges, table rewrites
* ``plans``      the jobs: trip ingest, weather refresh, purges, reports
* ``streaming``  file-stream versions of the two ingest jobs
"""

__version__ = "0.1.0"
