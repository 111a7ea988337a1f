"""Yield estimates that support decisions on single animals and pens.

Each compares like with like: litres over a whole lactation, pens at equal
lactation stage, and controls against what the same animal gave before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tambo.functions.numeric import exact_mean
from tambo.operators.sequence import trailing_stats
from tambo.plans.analyses import MEASURE, date_of_key

EARLIER_CONTROLS = 5
EQUAL_WITHIN = 1e-9


def lactation_yields(fact: DataFrame, dim_sheep: DataFrame) -> DataFrame:
    """Litres per animal and lactation, from lambing to the last control.

    Rows of one day count as one control with their mean yield. The first
    control's yield is taken to hold since lambing; between two controls the
    mean of both holds. A window sees one row per control day of a lactation,
    however many rows the animal's tag has.
    """
    lactation = ["sheep_key", "lambing_date_key"]
    days = fact.groupBy(*lactation, "control_date_key").agg(F.avg(F.col(MEASURE).cast("double")).alias("_yield"))
    days = days.withColumns({"_day": date_of_key("control_date_key"), "lambing_date": date_of_key("lambing_date_key")})
    earlier = Window.partitionBy(*lactation).orderBy("control_date_key")
    since = F.date_diff("_day", F.coalesce(F.lag("_day").over(earlier), "lambing_date"))
    rate = (F.coalesce(F.lag("_yield").over(earlier), "_yield") + F.col("_yield")) / 2
    per = days.withColumn("_liters", rate * since).groupBy(*lactation, "lambing_date").agg(
        F.count(F.lit(1)).alias("control_days"), F.max("_day").alias("last_control_date"), F.sum("_liters").alias("milk_liters")
    )
    return per.join(dim_sheep, "sheep_key").select(
        "sheep_id",
        "lambing_date",
        "animal_code",
        "control_days",
        "last_control_date",
        F.date_diff("last_control_date", "lambing_date").alias("days_in_milk"),
        "milk_liters",
    )


def _stage_means(fact: DataFrame) -> DataFrame:
    """Mean yield per lactation stage as a double."""
    return fact.groupBy("lactation_stage_key").agg(
        (F.sum(MEASURE).cast("double") / F.count(F.lit(1))).alias("_stage_mean")
    )


def management_adjusted(fact: DataFrame, dim_management: DataFrame) -> DataFrame:
    """Mean yield per group space and pen, adjusted for the lactation stages of its animals.

    The adjusted mean is the overall mean times the ratio of the group's mean
    to what its rows would average if each yielded its stage's mean.
    """
    cells = fact.groupBy("management_key", "lactation_stage_key").agg(F.count(F.lit(1)).alias("_n"), F.sum(MEASURE).alias("_sum"))
    stages = cells.groupBy("lactation_stage_key").agg(F.sum("_n").alias("_stage_n"), F.sum("_sum").alias("_stage_sum"))
    everything = Window.partitionBy()  # a row per lactation stage
    stages = stages.select(
        "lactation_stage_key",
        (F.col("_stage_sum").cast("double") / F.col("_stage_n")).alias("_stage_mean"),
        (F.sum("_stage_sum").over(everything).cast("double") / F.sum("_stage_n").over(everything)).alias("_overall"),
    )
    per = cells.join(stages, "lactation_stage_key").groupBy("management_key").agg(
        F.sum("_n").alias("_n"),
        F.sum("_sum").alias("_sum"),
        F.sum(F.col("_n") * F.col("_stage_mean")).alias("_expected"),
        F.max("_overall").alias("_overall"),
    )
    expected = F.col("_expected") / F.col("_n")
    own = F.col("_sum").cast("double") / F.col("_n")
    return per.join(dim_management, "management_key").select(
        "management_key",
        "group_space_code",
        "pen_id",
        F.col("_n").alias("observation_count"),
        exact_mean("_sum", "_n").alias("avg_milk_liters"),
        expected.alias("expected_milk_liters"),
        F.when(expected != 0, F.col("_overall") * own / expected).alias("adjusted_milk_liters"),
    ).orderBy("management_key")


def yield_alerts(fact: DataFrame, dim_sheep: DataFrame, factor: float = 2.0) -> DataFrame:
    """Controls that lie more than ``factor`` below or above what the animal's last five foretell.

    Yields are compared relative to the mean of their lactation stage. Rows
    with fewer than five controls before them, or an expected yield of 0, are
    not judged.
    """
    relative = F.when(F.col("_stage_mean") != 0, F.col(MEASURE).cast("double") / F.col("_stage_mean")).otherwise(0.0)
    rows = fact.join(_stage_means(fact), "lactation_stage_key").select(
        "sheep_key", date_of_key("control_date_key"), "source_file", "source_row_number", MEASURE, "_stage_mean",
        relative.alias("_relative"),
    )
    order = ["control_date", "source_file", "source_row_number"]
    judged = trailing_stats(rows, "sheep_key", order, "_relative", lookback=EARLIER_CONTROLS, min_rows=EARLIER_CONTROLS + 1)
    before = (F.col("trailing_sum") - F.col("_relative")) / EARLIER_CONTROLS
    judged = judged.where(F.col("trailing_count") > EARLIER_CONTROLS).withColumn(
        "expected_milk_liters", before * F.col("_stage_mean")
    )
    low, high = F.col("expected_milk_liters") / factor, F.col("expected_milk_liters") * factor
    direction = F.when(F.col(MEASURE) < low * (1 - EQUAL_WITHIN), "low").when(F.col(MEASURE) > high * (1 + EQUAL_WITHIN), "high")
    alerts = judged.withColumn("direction", direction).where("expected_milk_liters > 0 AND direction IS NOT NULL")
    return alerts.join(dim_sheep.select("sheep_key", "animal_code"), "sheep_key").select(
        "source_file", F.col("source_row_number").cast("int"), "animal_code", "control_date", MEASURE,
        "expected_milk_liters", "direction",
    )
