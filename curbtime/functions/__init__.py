"""Scalar SQL expression helpers.

They take and return Spark SQL expression strings, so they can be composed and passed directly to
`selectExpr`, `where` or `expr`. All of them compile to built-in, code-generated expressions.
"""
