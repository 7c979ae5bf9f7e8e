"""parcelstar: turn nested property records into an analytics-ready star schema on Spark.

The package is organised by role:

* ``sources``   - readers and writers (parquet feed, landed JSON Lines, staged CSV, warehouse)
* ``functions`` - column expressions (timestamp parsing, nested fields, canonical JSON, ids)
* ``operators`` - reusable DataFrame operators (latest row per key, dense first-seen keys,
  dimension build and null-safe lookup, integrity checks, exact medians, graph closure)
* ``plans``     - the jobs and reports, each a function of ``(spark, tables_dir)``
* ``streaming`` - Structured Streaming ingestion and counts
"""

__version__ = "0.1.0"
