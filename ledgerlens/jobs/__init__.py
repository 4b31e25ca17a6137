"""Predefined jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write tables take ``output``, the warehouse directory, which defaults to a new directory
under ``spark.checkpoint.dir``. Monetary amounts are computed exactly and returned as doubles.

Where a job can be expressed in SQL, ``sql/<job>.sql`` holds a DuckDB reference query that the tests
compare its result against.
"""
