"""Jobs that compose operators into pipelines from inputs to outputs.

Each module contains the jobs for one domain. A ``run_*`` function takes DataFrames and an
``Output``. The other public functions are queries: they take a session and a directory of
Parquet tables, and return a DataFrame. Queries that also write files take an optional ``out_dir``.

Each module has a companion ``<module>_sql.py`` with DuckDB reference SQL for the queries that can
be expressed in SQL. The tests validate query results against that SQL.
"""
