"""The weather station's daily record, recovered from the cells repeated in every observation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tambo.plans.layout import WEATHER_MEASURES


def station_weather(clean: DataFrame) -> DataFrame:
    """One record per day that any observation reports, as its control day or as the day before.

    Each measure is its most frequent value among the day's reports, the lowest one on a tie. Equal reports are
    counted together first, so a day costs as many rows as it has different reports.
    """
    same_day = clean.select(F.col("control_date").alias("weather_date"), *WEATHER_MEASURES)
    day_before = clean.select(
        F.date_sub("control_date", 1).alias("weather_date"),
        *[F.col(f"{m}_previous_day").alias(m) for m in WEATHER_MEASURES],
    )
    reports = same_day.unionByName(day_before).groupBy("weather_date", *WEATHER_MEASURES).agg(F.count(F.lit(1)).alias("_reports"))
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in WEATHER_MEASURES])
    votes = reports.select("weather_date", "_reports", F.inline(cells)).groupBy("weather_date", "measure", "value").agg(
        F.sum("_reports").alias("_votes")
    )
    rank = F.struct("_votes", -F.col("value"))
    record = votes.groupBy("weather_date").agg(
        *[F.max_by("value", F.when(F.col("measure") == m, rank)).alias(f"_{m}") for m in WEATHER_MEASURES]
    )
    agrees = F.lit(True)
    for m in WEATHER_MEASURES:
        agrees &= F.col(m).eqNullSafe(F.col(f"_{m}"))
    return reports.join(record, "weather_date").groupBy("weather_date", *[f"_{m}" for m in WEATHER_MEASURES]).agg(
        F.sum("_reports").alias("reports"), F.sum(F.when(agrees, 0).otherwise(F.col("_reports"))).alias("conflicting_reports")
    ).select("weather_date", *[F.col(f"_{m}").alias(m) for m in WEATHER_MEASURES], "reports", "conflicting_reports")
