"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The directory holds the tables defined in :mod:`pricepanel.sources.tables`. Queries that write
files use a new scratch directory under the session's checkpoint directory.

Queries that can be expressed in plain SQL have a matching ``*_SQL`` constant: a DuckDB reference
implementation that is not designed to scale. The tests compare each query against its SQL.
"""
