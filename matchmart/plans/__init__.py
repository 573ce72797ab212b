"""The jobs users run, composed from ``operators`` and ``functions``.

Each job comes in two forms: a DataFrame function taking the input tables
as DataFrames, and a ``*_from_tables(spark, tables_dir)`` entry point that
reads them from a tables folder (see ``matchmart.tables``).
"""
