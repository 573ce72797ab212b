"""Preparing text corpora for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames,
and a ``..._from_tables(spark, tables_dir)`` function that applies it to the
corpus tables of a folder.  Nothing else in the library imports this package.
"""
