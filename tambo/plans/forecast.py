"""Forecasts of coming controls from earlier ones.

A forecast is the herd's mean yield times one factor each for lactation stage, ten-day span of lactation, pen,
heat of the day before and animal. Every factor is learned from what the ones before it leave unexplained, and
is drawn towards 1 as far as chance alone could explain it: a group with few controls, or a grouping whose
groups hardly differ, changes little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tambo.plans.analyses import MEASURE, date_of_key
from tambo.session import checkpoint_dir

DAYS_AHEAD = 28
SPAN_DAYS = 10
THI_STEP = 3
FACTORS = ("lactation_stage_key", "span", "management_key", "heat", "sheep_key")


def _credible_factors(known: DataFrame, group: str, unexplained: Column) -> DataFrame:
    """A factor per group: 1 plus the mean relative deviation, weighed by how much groups differ beyond chance."""
    deviations = known.select(group, unexplained.alias("_x")).where("_x IS NOT NULL")
    sums = deviations.groupBy(group).agg(
        F.count("_x").alias("_n"), F.sum("_x").alias("_sum"), F.sum(F.col("_x") * F.col("_x")).alias("_squares")
    ).checkpoint()
    n, total = F.col("_n").cast("double"), F.col("_sum")
    every = sums.agg(
        F.count(F.lit(1)).alias("groups"), F.sum(n).alias("rows"), F.sum(total).alias("total"),
        F.sum("_squares").alias("squares"), F.sum(total * total / n).alias("between"), F.sum(n * n).alias("sizes"),
    ).first()
    chance = variance = 0.0
    if 1 < every.groups < every.rows:
        chance = max(every.squares - every.between, 0.0) / (every.rows - every.groups)
        spread = every.between - every.total**2 / every.rows - (every.groups - 1) * chance
        variance = max(spread / (every.rows - every.sizes / every.rows), 0.0)
    share = F.coalesce(F.try_divide(F.lit(variance) * total, F.lit(variance) * n + F.lit(chance)), F.lit(0.0))
    return sums.select(group, (1 + share).alias(f"{group}_factor"))


def yield_forecast(fact: DataFrame, days_ahead: int = DAYS_AHEAD) -> DataFrame:
    """Expected litres of the controls in the last ``days_ahead`` days, from all controls before them.

    Only what is known before milking is used, never the litres of the rows to be forecast. Without earlier
    controls the forecast is null.
    """
    checkpoint_dir(fact.sparkSession)
    rows = fact.select(
        "source_file", F.col("source_row_number").cast("int"), date_of_key("control_date_key"), "lactation_stage_key",
        "management_key", "sheep_key", F.floor(F.col("days_in_milk") / SPAN_DAYS).alias("span"),
        F.floor(F.col("thi_previous_day") / THI_STEP).alias("heat"), F.col(MEASURE).cast("double").alias("_yield"),
    )
    latest = rows.agg(F.max("control_date")).first()[0]
    is_known = F.col("control_date") <= F.date_sub(F.lit(latest).cast("date"), days_ahead)
    mean = rows.where(is_known).agg(F.avg("_yield")).first()[0]
    expected = F.lit(mean).cast("double")
    for group in FACTORS:
        factors = _credible_factors(rows.where(is_known), group, F.try_divide("_yield", expected) - 1)
        rows = rows.join(factors, group, "left")
        expected = expected * F.coalesce(F.col(f"{group}_factor"), F.lit(1.0))
    return rows.where(~is_known).select(
        "source_file", "source_row_number", "control_date", expected.alias("expected_milk_liters")
    )
