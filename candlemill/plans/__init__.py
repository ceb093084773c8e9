"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write output use a new scratch directory and never modify the input tables. Each
module has a ``*_sql`` counterpart with equivalent DuckDB SQL; the tests compare their results.
"""
