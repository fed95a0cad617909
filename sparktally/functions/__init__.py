"""Column expressions shared by the operators.

Every function returns a ``pyspark.sql.Column`` built from Spark's own
expressions, so the work stays inside whole-stage code generation.
"""
