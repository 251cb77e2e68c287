"""Analytical jobs. Each module holds DataFrame-level functions, a ``*_job(spark, root)``
runner that reads the tables from a folder of Parquet tables, and, where a query can
be stated in plain SQL, an expected-result SQL constant used by the tests."""
