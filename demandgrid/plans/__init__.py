"""End-to-end jobs over a directory of tables, each called as ``job(spark, data_dir)``.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB reference queries, which
the tests use to verify job results.
"""
