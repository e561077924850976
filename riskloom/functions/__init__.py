"""Scalar expressions composed entirely of Spark built-in functions.

The helpers take and return Spark SQL strings for ``selectExpr`` or ``expr``. A feature table has hundreds of
expressions, and parsing each in one call is many times faster than assembling it from ``Column`` objects.
"""
