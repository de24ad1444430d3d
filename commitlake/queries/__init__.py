"""Predefined queries. Each takes a SparkSession and the input table directory and returns a DataFrame.

Queries that write data run their job in a new scratch lake and return the written output, so they never
modify a live lake. Each module has a ``*_sql`` companion with equivalent DuckDB SQL, which the tests use
as a reference.
"""
