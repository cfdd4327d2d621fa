"""Predefined queries. Each takes a SparkSession and a directory containing the ``trimeter.sources.tables`` tables.

Queries only set parameters and select input tables; the logic lives in ``operators``, ``jobs``, ``incremental`` and
``streaming``. Queries that write data take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``.

Each module has a companion ``*_sql`` module with equivalent, unoptimized DuckDB SQL, which the tests use as the
reference implementation.
"""
