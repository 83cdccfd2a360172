"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables declared in :mod:`snapledger.sources.tables`. Queries that write output use a
new directory under ``spark.checkpoint.dir``; call the job in ``plans`` or ``streaming`` to set the output path.

Each module has a matching ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
