"""Predefined queries over a landing folder. Each takes ``(spark, folder)`` and returns a DataFrame.

Queries run the library's plans and jobs with the configuration in ``common``. Any writes go to a
scratch workspace. Modules ending in ``_sql`` contain the equivalent DuckDB SQL, which the tests use
as a reference implementation.
"""
