"""reelstats: batch and streaming analytics over a movie catalogue and its rating log.

The library is written against the PySpark DataFrame API. Every job is a chain of
DataFrame transformations that Catalyst plans and the cluster executes; nothing is
collected to the driver. Sub-packages:

- ``sources``   table schemas, Parquet/CSV readers and writers, raw-line parsers, converters
- ``functions`` column expressions (release year, profit, word counts, periods)
- ``operators`` reusable table operators (joins, arg-max per group, audits, sketches, graphs)
- ``plans``     the analytical jobs, each a function of DataFrames plus a ``(spark, root)`` runner
- ``streaming`` Structured Streaming jobs over the rating feed
"""

__version__ = "0.1.0"
