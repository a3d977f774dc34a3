"""Scalar helper functions.

Most take and return Spark SQL expression strings. Survey tables have hundreds of columns, and one
``selectExpr`` is much faster to build than thousands of ``Column`` calls into the JVM. Wrap the
string in ``pyspark.sql.functions.expr`` where a ``Column`` is needed.
"""
