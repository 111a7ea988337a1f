"""The published star by name, with a description of every table and column."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TABLE_NOTES = {
    "dim_sheep": "Animals seen in the controls",
    "dim_date": "Calendar from the earliest to the latest control or lambing date",
    "dim_lactation_stage": "Lactation stages by days in milk",
    "dim_management": "Group spaces and pens",
    "dim_weather_condition": "Pairs of wind and precipitation category",
    "dim_lunar": "Lunar phases with their index",
    "dim_data_quality": "Data-quality codes of controls",
    "fact_milk_control": "One row per accepted milk control",
}

COLUMN_NOTES = {
    "sheep_key": "Key of the animal",
    "sheep_id": "Ear tag of the animal",
    "animal_code": "Anonymised code of the animal",
    "date_key": "Date as yyyymmdd",
    "full_date": "Calendar date",
    "year": "Calendar year",
    "quarter": "Quarter of the year, 1 to 4",
    "month": "Month of the year, 1 to 12",
    "month_name": "English name of the month",
    "week_of_year": "ISO week number",
    "day_of_month": "Day of the month",
    "day_of_year": "Day of the year",
    "day_of_week": "ISO day of the week, Monday is 1",
    "day_name": "English name of the day",
    "is_weekend": "Whether the day is a Saturday or Sunday",
    "lactation_stage_key": "Key of the lactation stage",
    "stage_code": "Short code of the lactation stage",
    "stage_label": "Display name of the lactation stage",
    "min_days_in_milk": "First day in milk of the stage",
    "max_days_in_milk": "Last day in milk of the stage; empty if open",
    "stage_order": "Position of the stage within a lactation",
    "management_key": "Key of the group space and pen",
    "group_space_code": "Group space; -1 if unknown",
    "group_space_label": "Display name of the group space",
    "pen_id": "Number of the pen",
    "management_natural_key": "Group space and pen as text",
    "weather_condition_key": "Key of the weather condition",
    "wind_speed_category": "Category of the wind speed",
    "precipitation_category": "Category of the precipitation",
    "weather_natural_key": "Wind and precipitation category as text",
    "lunar_key": "Key of the lunar phase",
    "lunar_phase": "Lunar phase in lower case",
    "lunar_phase_index": "Index of the lunar phase",
    "lunar_natural_key": "Lunar phase and index as text",
    "data_quality_key": "Key of the data-quality code",
    "quality_code": "Short data-quality code",
    "quality_label": "Display name of the data-quality code",
    "has_missing_group_space": "Whether the group space was missing",
    "milk_control_key": "Key of the control",
    "source_file": "Workbook that holds the control",
    "source_row_number": "Sheet row of the control",
    "control_date_key": "Date of the control as yyyymmdd",
    "lambing_date_key": "Date of the last lambing as yyyymmdd",
    "current_weather_condition_key": "Weather condition of the control day",
    "previous_weather_condition_key": "Weather condition of the day before",
    "current_lunar_key": "Lunar phase of the control day",
    "previous_lunar_key": "Lunar phase of the day before",
    "days_in_milk": "Days from lambing to the control",
    "morning_milking_liters": "Litres of the morning milking",
    "afternoon_milking_liters": "Litres of the afternoon milking",
    "total_milk_liters": "Litres of both milkings",
    "avg_temp_c": "Mean temperature in degrees Celsius",
    "max_temp_c": "Highest temperature in degrees Celsius",
    "min_temp_c": "Lowest temperature in degrees Celsius",
    "avg_humidity_pct": "Mean relative humidity in percent",
    "max_humidity_pct": "Highest relative humidity in percent",
    "min_humidity_pct": "Lowest relative humidity in percent",
    "thi": "Temperature-humidity index",
    "wind_speed_mps": "Mean wind speed in metres a second",
    "wind_direction_deg": "Mean wind direction in degrees",
    "max_wind_speed_mps": "Highest wind speed in metres a second",
    "max_wind_direction_deg": "Direction of the strongest wind in degrees",
    "radiation_mj_m2": "Solar radiation in megajoules a square metre",
    "precipitation_mm": "Precipitation in millimetres",
}
DAY_BEFORE = "_previous_day"


def column_note(column: str) -> str:
    """What a star column holds; measures of the day before share the text of the control day's."""
    if column.endswith(DAY_BEFORE):
        return COLUMN_NOTES[column.removesuffix(DAY_BEFORE)] + ", on the day before"
    return COLUMN_NOTES.get(column, "")


def register_star_views(spark: SparkSession, namespace: str, tables_path: str, parts: Mapping[str, list[str]],
                        schemas: Mapping[str, StructType]) -> None:
    """Show the given parts of every star table as ``namespace.<table>``, with comments on tables and columns.

    All table views read their parts from the view ``current_parts``, which is replaced last and by itself. It
    comes first in each view's text: a query looks it up before it lists any files, so no named part is missed.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    lists = ", ".join(f"array({', '.join(repr(p) for p in names)}) AS {table}" for table, names in parts.items())
    pointer = f"CREATE OR REPLACE VIEW `{namespace}`.current_parts AS SELECT {lists}"
    if not spark.catalog.tableExists(f"`{namespace}`.current_parts"):
        spark.sql(pointer)
    for table in parts:
        if not spark.catalog.tableExists(f"`{namespace}`.`{table}`"):
            names = schemas[table].names
            columns = ", ".join(f"`{c}` COMMENT '{column_note(c)}'" for c in names)
            spark.sql(
                f"CREATE VIEW `{namespace}`.`{table}` ({columns}) COMMENT '{TABLE_NOTES[table]}' AS "
                f"WITH star AS (SELECT * FROM `{namespace}`.current_parts) SELECT {', '.join(names)} "
                f"FROM parquet.`{tables_path}/{table}` WHERE array_contains((SELECT {table} FROM star), part)"
            )
    spark.sql(pointer)


def data_dictionary(spark: SparkSession, namespace: str, tables: tuple[str, ...]) -> DataFrame:
    """One row per table and column: place, type, empty values and exact number of different values.

    All columns are counted in one aggregation of (column, value) pairs, so a
    column with few values costs little and one with many spreads over tasks.
    """
    described, cells = [], None
    for table in tables:
        df = spark.table(f"`{namespace}`.`{table}`")
        described += [(table, f.name, n, f.dataType.simpleString()) for n, f in enumerate(df.schema, 1)]
        pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns]
        part = df.select(F.lit(table).alias("table_name"), F.inline(F.array(*pairs)))
        cells = part if cells is None else cells.unionByName(part)
    key = ["table_name", "column_name"]
    values = cells.groupBy(*key, "value").agg(F.count(F.lit(1)).alias("n"))
    counts = values.groupBy(*key).agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_values"), F.count("value").alias("distinct_values")
    )
    columns = spark.createDataFrame(described, "table_name string, column_name string, position int, data_type string")
    return columns.join(counts, key, "left").fillna(0, ["null_values", "distinct_values"]).orderBy("table_name", "position")
