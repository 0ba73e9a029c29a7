"""Scalar expression builders that take and return Spark SQL strings.

Expressions are composed as strings so that each one reaches the JVM in a single call, whereas the Column API
needs several calls for each of the hundreds of operators in a feature plan. Catalyst sees the same plan either way.
"""
