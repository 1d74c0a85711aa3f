"""Predefined queries. Each takes a SparkSession and the directory containing the Parquet tables.

Queries that also write files accept an ``output`` directory, which defaults to a temporary directory.
The ``*_SQL`` constant below a query is its DuckDB SQL equivalent; the tests compare their results.
"""
