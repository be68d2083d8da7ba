"""Row-level formulas built entirely from Spark's built-in functions.

``economics`` operates on ``Column`` objects. The other modules build Spark SQL expression strings for
``selectExpr``, ``where`` and ``to_aliased_columns``, which keeps plans with hundreds of columns fast to construct.
"""
