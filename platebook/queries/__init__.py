"""Entry points that expose every job and report as a function of ``(spark, data_dir)``.

``data_dir`` is a read-only snapshot of the tables, stored either as ``<name>.parquet`` or as a warehouse.
A job that modifies tables works on a copy under the shared folder and returns what it wrote there.
Dates and other options are keyword arguments, with defaults chosen for a snapshot last loaded on
2 August 2024.

Where a query can be expressed in SQL, the equivalent DuckDB statement follows the function as
``<NAME>_SQL``. It is an independent reference implementation that the tests compare the Spark job against.
"""
