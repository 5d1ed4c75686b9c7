"""Builders for scalar Spark SQL expressions.

Every function takes column names or SQL expressions as strings and returns a SQL string. The
results are composable, can be passed directly to ``selectExpr``, ``where`` or ``spark.sql``, and
are evaluated in the JVM.
"""
