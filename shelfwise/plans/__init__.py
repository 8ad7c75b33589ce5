"""Predefined queries that take a SparkSession and a data directory and return a DataFrame.

Queries that also write tables take an ``output_dir``; without one they write to scratch space.
Each ``*_sql`` module defines equivalent DuckDB SQL, which the tests use as the reference
implementation.
"""
