"""Functions of the library for SQL users."""

from __future__ import annotations

from pyspark.sql import SparkSession

CORRECT_ELASTICITY = """
CREATE OR REPLACE TEMPORARY FUNCTION correct_elasticity(elasticity DOUBLE, correction_factor DOUBLE)
RETURNS DOUBLE
COMMENT 'Moves a deviation up by a factor of its size: |elasticity * correction_factor| + elasticity'
RETURN abs(elasticity * correction_factor) + elasticity
"""


def register_sql_functions(spark: SparkSession) -> None:
    """Make ``correct_elasticity(elasticity, correction_factor)`` available to SQL statements of the session.

    Spark puts the function's text in place of each call, so it costs no more than the formula written out.
    To sort by it, select it under a name first: Spark takes no SQL function in ORDER BY itself.
    """
    spark.sql(CORRECT_ELASTICITY)
