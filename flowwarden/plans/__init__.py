"""End-to-end jobs over a directory of tables.

Every job is a function ``(spark, data_dir) -> DataFrame``. Jobs that also write output take an optional
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The tables in ``data_dir``
are never modified. The ``*_sql`` modules hold the DuckDB reference queries that the tests compare results against.
"""
