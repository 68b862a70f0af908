"""End-to-end jobs over a folder of stored tables, each a function of ``(spark, tables_dir)``.

Beside each job its module keeps a ``*_SQL`` statement (DuckDB dialect) of
what the job returns, used by the tests as an independent check.
"""
