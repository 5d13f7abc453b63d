"""Column-level building blocks shared by the operators.

Each helper returns a Spark ``Column`` or applies one projection, so it stays
inside whole-stage code generation; none of them uses a Python UDF.
"""
