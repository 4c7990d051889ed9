"""rankwise: workforce and sales analytics as composable Spark DataFrame jobs.

Layout:

- ``sources``   typed loading of the raw staff export, sale feed and change feed
- ``functions`` scalar column expressions (strict dates, safe ratios, money sums, labels)
- ``operators`` reusable DataFrame -> DataFrame building blocks (current rows per key,
  skew-safe ordered windows, top-k with ties, change-log state, metric tables)
- ``plans``     the reports, each a function of (spark, data_dir) or of DataFrames
- ``streaming`` Structured Streaming versions of the ingest and running reports
"""

__version__ = "0.1.0"
