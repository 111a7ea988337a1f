"""Lactation stage as a pure expression of days in milk.

The bounds are fixed here, independent of the stage catalog, so comparing the
catalog join with this function is a real check of the catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Inclusive upper bounds of stages 1 to 7 in days in milk; beyond the last is stage 8.
STAGE_UPPER_BOUNDS = (30, 60, 90, 120, 180, 270, 365)


def stage_key(days_in_milk: Column | str) -> Column:
    """Stage key 1..8 for non-negative days, null for null; a negative value raises."""
    d = F.col(days_in_milk) if isinstance(days_in_milk, str) else days_in_milk
    expr = F.when(d.isNull(), F.lit(None))
    expr = expr.when(d < 0, F.raise_error(F.lit("days in milk must not be negative")))
    for key, bound in enumerate(STAGE_UPPER_BOUNDS, start=1):
        expr = expr.when(d <= bound, F.lit(key))
    return expr.otherwise(F.lit(len(STAGE_UPPER_BOUNDS) + 1)).cast("smallint")


def register_stage_function(spark: SparkSession, name: str = "lactation_stage_key") -> None:
    """Register the stage function for SQL users as a temporary SQL function."""
    branches = " ".join(
        f"WHEN days_in_milk <= {bound} THEN {key}"
        for key, bound in enumerate(STAGE_UPPER_BOUNDS, start=1)
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(days_in_milk INT) RETURNS SMALLINT RETURN "
        f"CAST(CASE WHEN days_in_milk IS NULL THEN NULL "
        f"WHEN days_in_milk < 0 THEN raise_error('days in milk must not be negative') "
        f"{branches} ELSE {len(STAGE_UPPER_BOUNDS) + 1} END AS SMALLINT)"
    )
