"""Builders for Spark SQL column expressions.

Each takes column names or expressions as strings and returns a SQL string for ``selectExpr``,
``where`` or ``expr``. Strings need no SparkSession, so feed layouts and rules can be defined as
constants or configuration, and a whole layer can be passed to Spark in one call.
"""
