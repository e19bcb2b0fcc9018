"""Built-in queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` contains a ``<table>.parquet`` for each
table in ``holdfast.sources.schemas``. Queries that write output use a new workspace under the shared directory.
Each module has a companion ``<module>_sql`` with DuckDB SQL equivalents of its exact (non-approximate) queries,
used by the tests.
"""
