"""Jobs that apply the operators and models to the campaign's tables and columns.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables or reports
also take ``output_dir``. The ``*_sql`` modules contain equivalent DuckDB reference queries, which
the tests use to validate the jobs.
"""
