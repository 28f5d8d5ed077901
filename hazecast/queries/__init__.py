"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Each query module has a companion ``*_sql`` module with the equivalent DuckDB SQL. The tests
compare their results.
"""
