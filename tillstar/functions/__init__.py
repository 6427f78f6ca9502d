"""Row-level expressions that use only Spark built-in functions.

Functions applied to all 50 fields of a record take and return Spark SQL strings, for use in
``selectExpr`` or ``F.expr``. Spark parses such a projection in milliseconds, whereas building it
from ``Column`` objects takes seconds of Python-to-JVM calls.
"""
