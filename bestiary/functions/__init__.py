"""Scalar expressions for JSON, URLs and timestamps.

Most take and return Spark SQL strings, so they can be nested in lambdas or passed directly to ``selectExpr``.
"""
