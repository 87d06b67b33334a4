"""Predefined plans over a directory of input tables: ``plan(spark, data_dir)`` returns a DataFrame.

Plans that write results take an ``output`` directory and return rows read back from it. Each module has a
companion ``*_sql`` module with a DuckDB SQL reference implementation used by the tests.
"""
