"""Named queries over a data folder.

Every query takes ``(spark, data_dir)`` and returns a DataFrame; ``catalog`` lists them. The data folder is treated
as read-only: a query that runs a write job sends the output to a new folder under ``spark.checkpoint.dir``.
The ``*_sql`` modules implement the same queries in DuckDB SQL, as an independent reference for the tests.
"""
