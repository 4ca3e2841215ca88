"""Column expressions used by the operators.

Everything here builds native Spark expressions: no Python runs per row.
"""
