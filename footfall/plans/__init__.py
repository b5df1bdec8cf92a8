"""Predefined queries over an example forum dataset.

Each query is a function of ``(spark, sf_dir)``, where ``sf_dir`` is the directory containing the
tables in :data:`footfall.sources.tables.SCHEMAS`. It passes those tables to a report or job and
returns the result. Jobs write to a new scratch directory, and the query returns the stored output.

Where a result can be expressed in SQL, a constant ending in ``_SQL`` follows the query. It is an
independent DuckDB reference implementation over the same tables, and the tests compare the two.
"""
