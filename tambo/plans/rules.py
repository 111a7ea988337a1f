"""Declared types and rules of the star's tables, and the judgement of rows against them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from tambo.plans.checks import STAR_KEYS, table_rules
from tambo.plans.layout import FACT_ROLES, MEASURE_CELLS

FACT = "fact_milk_control"

STAR_TYPES: dict[str, str] = {
    "dim_sheep": "sheep_key int NOT NULL, sheep_id bigint NOT NULL, animal_code string NOT NULL",
    "dim_date": (
        "date_key int NOT NULL, full_date date NOT NULL, year smallint NOT NULL, quarter smallint NOT NULL, "
        "month smallint NOT NULL, month_name string NOT NULL, week_of_year smallint NOT NULL, "
        "day_of_month smallint NOT NULL, day_of_year smallint NOT NULL, day_of_week smallint NOT NULL, "
        "day_name string NOT NULL, is_weekend boolean NOT NULL"
    ),
    "dim_lactation_stage": (
        "lactation_stage_key smallint NOT NULL, stage_code string NOT NULL, stage_label string NOT NULL, "
        "min_days_in_milk int NOT NULL, max_days_in_milk int, stage_order smallint NOT NULL"
    ),
    "dim_management": (
        "management_key int NOT NULL, group_space_code smallint NOT NULL, group_space_label string NOT NULL, "
        "pen_id smallint NOT NULL, management_natural_key string NOT NULL"
    ),
    "dim_weather_condition": (
        "weather_condition_key int NOT NULL, wind_speed_category smallint NOT NULL, "
        "precipitation_category smallint NOT NULL, weather_natural_key string NOT NULL"
    ),
    "dim_lunar": (
        "lunar_key int NOT NULL, lunar_phase string NOT NULL, lunar_phase_index smallint NOT NULL, "
        "lunar_natural_key string NOT NULL"
    ),
    "dim_data_quality": (
        "data_quality_key smallint NOT NULL, quality_code string NOT NULL, quality_label string NOT NULL, "
        "has_missing_group_space boolean NOT NULL"
    ),
    FACT: (
        "milk_control_key bigint NOT NULL, source_file string NOT NULL, source_row_number int NOT NULL, "
        "sheep_key int NOT NULL, control_date_key int NOT NULL, lambing_date_key int NOT NULL, "
        "lactation_stage_key smallint NOT NULL, management_key int NOT NULL, "
        "current_weather_condition_key int NOT NULL, previous_weather_condition_key int NOT NULL, "
        "current_lunar_key int NOT NULL, previous_lunar_key int NOT NULL, data_quality_key smallint NOT NULL, "
        "days_in_milk int NOT NULL, " + ", ".join(f"{c} decimal(10,4) NOT NULL" for c in MEASURE_CELLS)
    ),
}
TYPES = {
    "smallint": ShortType(), "int": IntegerType(), "bigint": LongType(), "string": StringType(), "date": DateType(),
    "boolean": BooleanType(), "decimal(10,4)": DecimalType(10, 4),
}


def _schema(columns: str) -> StructType:
    fields = [column.split(" ", 2) for column in columns.split(", ")]
    return StructType([StructField(name, TYPES[kind], not rule) for name, kind, *rule in fields])


STAR_SCHEMAS = {table: _schema(columns) for table, columns in STAR_TYPES.items()}

# The fact's rules by the names that a warehouse user knows them by: two keys, ten references in the
# order of FACT_ROLES, then conditions on the values.
FACT_KEYS = {
    "pk_fact_milk_control": ("milk_control_key",),
    "uq_fact_milk_control_source_row": ("source_file", "source_row_number"),
}
FACT_REFERENCES = (
    "fk_fact_milk_control_sheep",
    "fk_fact_milk_control_control_date",
    "fk_fact_milk_control_lambing_date",
    "fk_fact_milk_control_lactation_stage",
    "fk_fact_milk_control_management",
    "fk_fact_milk_control_current_weather",
    "fk_fact_milk_control_previous_weather",
    "fk_fact_milk_control_current_lunar",
    "fk_fact_milk_control_previous_lunar",
    "fk_fact_milk_control_data_quality",
)
FACT_CONDITIONS = {
    "ck_fact_milk_control_source_row": "source_row_number >= 2",
    "ck_fact_milk_control_morning_milk": "morning_milking_liters >= 0",
    "ck_fact_milk_control_afternoon_milk": "afternoon_milking_liters >= 0",
    "ck_fact_milk_control_total_milk": "total_milk_liters >= 0",
    "ck_fact_milk_control_milk_balance":
        "abs(total_milk_liters - morning_milking_liters - afternoon_milking_liters) <= 0.01",
    "ck_fact_milk_control_days_in_milk": "days_in_milk >= 0",
    "ck_fact_milk_control_avg_humidity": "avg_humidity_pct BETWEEN 0 AND 100",
    "ck_fact_milk_control_max_humidity": "max_humidity_pct BETWEEN 0 AND 100",
    "ck_fact_milk_control_min_humidity": "min_humidity_pct BETWEEN 0 AND 100",
    "ck_fact_milk_control_avg_humidity_previous": "avg_humidity_pct_previous_day BETWEEN 0 AND 100",
    "ck_fact_milk_control_max_humidity_previous": "max_humidity_pct_previous_day BETWEEN 0 AND 100",
    "ck_fact_milk_control_min_humidity_previous": "min_humidity_pct_previous_day BETWEEN 0 AND 100",
    "ck_fact_milk_control_wind_speed": "wind_speed_mps >= 0",
    "ck_fact_milk_control_max_wind_speed": "max_wind_speed_mps >= 0",
    "ck_fact_milk_control_wind_speed_previous": "wind_speed_mps_previous_day >= 0",
    "ck_fact_milk_control_max_wind_speed_previous": "max_wind_speed_mps_previous_day >= 0",
    "ck_fact_milk_control_wind_direction": "wind_direction_deg BETWEEN 0 AND 360",
    "ck_fact_milk_control_max_wind_direction": "max_wind_direction_deg BETWEEN 0 AND 360",
    "ck_fact_milk_control_wind_direction_previous": "wind_direction_deg_previous_day BETWEEN 0 AND 360",
    "ck_fact_milk_control_max_wind_direction_previous": "max_wind_direction_deg_previous_day BETWEEN 0 AND 360",
    "ck_fact_milk_control_radiation": "radiation_mj_m2 >= 0",
    "ck_fact_milk_control_radiation_previous": "radiation_mj_m2_previous_day >= 0",
    "ck_fact_milk_control_precipitation": "precipitation_mm >= 0",
    "ck_fact_milk_control_precipitation_previous": "precipitation_mm_previous_day >= 0",
}
FACT_CONSTRAINTS = (*FACT_KEYS, *FACT_REFERENCES, *FACT_CONDITIONS)


def typed(table: str, rows: DataFrame) -> DataFrame:
    """``rows`` in the declared columns and types of ``table``; a value that its type can't hold becomes null."""
    return rows.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in STAR_SCHEMAS[table]])


def _keys(table: str) -> Mapping[str, tuple[str, ...]]:
    return FACT_KEYS if table == FACT else {f"unique:{'+'.join(keys)}": keys for keys in STAR_KEYS[table]}


def _conditions(table: str) -> dict[str, Column]:
    """Conditions on one row's values; an unknown verdict breaks them."""
    rules = table_rules(table, STAR_SCHEMAS[table].names)
    if table == FACT:
        rules = {name: rule for name, rule in rules.items() if name.startswith("not_null:")}
        rules |= {name: F.expr(condition) for name, condition in FACT_CONDITIONS.items()}
    return rules


def judged(table: str, rows: DataFrame, stored: DataFrame, star: Mapping[str, DataFrame]) -> DataFrame:
    """``rows`` in declared types with ``broken_rule``: the first rule that each breaks, or null.

    Keys are compared with the ``stored`` rows and, among the offered rows that break nothing else,
    with each other: of rows that share a key one is kept. References are looked up in ``star``.
    """
    offered = typed(table, rows)
    columns, verdicts = offered.columns, {}
    for name, keys in _keys(table).items():
        taken = stored.select(*[F.col(k).alias(f"_{k}") for k in keys], F.lit(True).alias(f"_{name}")).distinct()
        same = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"_{k}") for k in keys])
        offered = offered.join(taken, same, "left").drop(*[f"_{k}" for k in keys])
        verdicts[name] = F.col(f"`_{name}`").isNotNull()
    if table == FACT:
        for name, (column, dimension, key) in zip(FACT_REFERENCES, FACT_ROLES, strict=True):
            found = star[dimension].select(F.col(key).alias("_key"), F.lit(True).alias(f"_{name}"))
            offered = offered.join(found, F.col(column) == F.col("_key"), "left").drop("_key")
            verdicts[name] = F.col(column).isNotNull() & F.col(f"_{name}").isNull()
    verdicts |= {name: ~F.coalesce(rule, F.lit(False)) for name, rule in _conditions(table).items()}
    first = F.coalesce(*[F.when(broken, F.lit(name)) for name, broken in verdicts.items()])
    offered = offered.select(*columns, first.alias("broken_rule"))
    for name, keys in _keys(table).items():
        alike = Window.partitionBy(*keys, F.col("broken_rule").isNull()).orderBy(*columns)
        copy = F.col("broken_rule").isNull() & (F.row_number().over(alike) > 1)
        offered = offered.withColumn("broken_rule", F.when(copy, F.lit(name)).otherwise(F.col("broken_rule")))
    return offered


def refusals(refused: DataFrame) -> DataFrame:
    """Rows that each named rule of the fact kept out, rules without any included."""
    names = refused.sparkSession.createDataFrame([(name,) for name in FACT_CONSTRAINTS], "constraint_name string")
    counts = refused.groupBy("broken_rule").agg(F.count(F.lit(1)).alias("n"))
    return names.join(counts, F.col("constraint_name") == F.col("broken_rule"), "left").select(
        "constraint_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("row_count")
    )
