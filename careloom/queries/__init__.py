"""Predefined queries over a warehouse, a directory with one ``<table>.parquet`` per table.

Each query takes a SparkSession and the warehouse path. Queries that also write artifacts, such as
a model or a CSV extract, save them under ``output``, which defaults to the shared scratch
directory. The ``*_SQL`` constants hold the equivalent DuckDB SQL, and tests compare the results.
"""
