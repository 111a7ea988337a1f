"""Dashboard views over the star: one projection per dimension role and one of the fact.

Views never aggregate; they rename columns per role (a date used as control
date or lambing date, weather and lunar on the control day or the day
before), add display labels and, for the fact, milking shares and
day-over-day weather changes. Each view is one SQL definition over
placeholders for the star tables, used both to register persistent views in
the mart namespace (over the star's own views) and to return DataFrames. Catalyst inlines the views, so dashboard queries still prune
columns and push filters down to the Parquet scans.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tambo.plans.layout import STAR_TABLES


def _date_role(p: str) -> str:
    return f"""
SELECT date_key AS {p}_date_key, full_date AS {p}_date, year AS {p}_year, quarter AS {p}_quarter,
       month AS {p}_month_number, month_name AS {p}_month_name, week_of_year AS {p}_week_of_year,
       day_of_month AS {p}_day_of_month, day_of_year AS {p}_day_of_year, day_of_week AS {p}_day_of_week,
       day_name AS {p}_day_name, is_weekend AS {p}_is_weekend,
       date_format(full_date, 'yyyy-MM') AS {p}_year_month,
       CAST(year AS INT) * 100 + CAST(month AS INT) AS {p}_year_month_sort
FROM {{dim_date}}"""


def _weather_role(p: str) -> str:
    return f"""
SELECT weather_condition_key AS {p}_weather_condition_key, wind_speed_category AS {p}_wind_speed_category,
       precipitation_category AS {p}_precipitation_category, weather_natural_key AS {p}_weather_natural_key,
       concat_ws('', 'Wind category ', CAST(wind_speed_category AS STRING),
                 ' | Precipitation category ', CAST(precipitation_category AS STRING)) AS {p}_weather_category_label
FROM {{dim_weather_condition}}"""


def _lunar_role(p: str) -> str:
    return f"""
SELECT lunar_key AS {p}_lunar_key, lunar_phase AS {p}_lunar_phase,
       lunar_phase_index AS {p}_lunar_phase_index, lunar_natural_key AS {p}_lunar_natural_key
FROM {{dim_lunar}}"""


MART_FACT_SQL = """
SELECT *,
       CAST(CASE WHEN total_milk_liters <> 0 THEN morning_milking_liters / total_milk_liters END
            AS DECIMAL(38,18)) AS morning_milk_share,
       CAST(CASE WHEN total_milk_liters <> 0 THEN afternoon_milking_liters / total_milk_liters END
            AS DECIMAL(38,18)) AS afternoon_milk_share,
       CAST(avg_temp_c - avg_temp_c_previous_day AS DECIMAL(11,4)) AS avg_temp_change_vs_previous_day,
       CAST(avg_humidity_pct - avg_humidity_pct_previous_day AS DECIMAL(11,4)) AS avg_humidity_change_vs_previous_day,
       CAST(thi - thi_previous_day AS DECIMAL(11,4)) AS thi_change_vs_previous_day,
       CAST(precipitation_mm - precipitation_mm_previous_day AS DECIMAL(11,4)) AS precipitation_change_vs_previous_day,
       CAST(radiation_mj_m2 - radiation_mj_m2_previous_day AS DECIMAL(11,4)) AS radiation_change_vs_previous_day
FROM {fact_milk_control}"""

MART_SQL: dict[str, str] = {
    "mart_sheep": "SELECT sheep_key, sheep_id, animal_code FROM {dim_sheep}",
    "mart_control_date": _date_role("control"),
    "mart_lambing_date": _date_role("lambing"),
    "mart_stage": (
        "SELECT lactation_stage_key, stage_code, stage_label, min_days_in_milk, max_days_in_milk, stage_order "
        "FROM {dim_lactation_stage}"
    ),
    "mart_management": """
SELECT management_key, group_space_code, group_space_label, pen_id, management_natural_key,
       concat_ws('', 'Pen ', CAST(pen_id AS STRING)) AS pen_label,
       concat_ws('', group_space_label, ' | Pen ', CAST(pen_id AS STRING)) AS management_label
FROM {dim_management}""",
    "mart_current_weather": _weather_role("current"),
    "mart_previous_weather": _weather_role("previous"),
    "mart_current_lunar": _lunar_role("current"),
    "mart_previous_lunar": _lunar_role("previous"),
    "mart_quality": "SELECT data_quality_key, quality_code, quality_label, has_missing_group_space FROM {dim_data_quality}",
    "mart_fact": MART_FACT_SQL,
}

MART_VIEWS = tuple(MART_SQL)


def mart_frames(spark: SparkSession, tables: Mapping[str, DataFrame], prefix: str = "_star_") -> dict[str, DataFrame]:
    """The views over in-session star tables, for every view whose tables are given."""
    names = {}
    for table, df in tables.items():
        name = f"{prefix}{table}"
        df.createOrReplaceTempView(name)
        names[table] = name
    frames = {}
    for view, sql in MART_SQL.items():
        needed = set(re.findall(r"\{(\w+)\}", sql))
        if needed <= names.keys():
            frames[view] = spark.sql(sql.format(**names))
    return frames


def register_mart_views(spark: SparkSession, namespace: str, star_namespace: str) -> None:
    """Name the views ``namespace.mart_*`` once; they follow the star tables in ``star_namespace``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    sources = {t: f"`{star_namespace}`.`{t}`" for t in STAR_TABLES}
    for view, sql in MART_SQL.items():
        if not spark.catalog.tableExists(f"`{namespace}`.`{view}`"):
            spark.sql(f"CREATE VIEW `{namespace}`.`{view}` AS {sql.format(**sources)}")


# The two catalog views in SQL (DuckDB dialect) over the catalog tables of an export.
STAGE_VIEW_SQL = (
    "SELECT lactation_stage_key, stage_code, stage_label, min_days_in_milk, max_days_in_milk, stage_order "
    "FROM stage_bands"
)
QUALITY_VIEW_SQL = "SELECT data_quality_key, quality_code, quality_label, has_missing_group_space FROM quality_codes"
