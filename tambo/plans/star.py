"""Dimensions and the milk-control fact of the star schema.

Dimension keys are dense 1..N over typed business values (pen 2 before pen
10), computed with the bucketed global numbering so no step sorts a whole
table in one task. The fact receives its keys through lookups without
hints: Spark broadcasts what it knows to be small, and the animal dimension,
which grows with the data, joins by shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tambo.functions.calendar import calendar_columns, date_key
from tambo.operators.joins import band_case, lookup_key
from tambo.operators.keys import SHIFT, global_position, global_row_number
from tambo.plans.layout import FACT_COLUMNS, MEASURE_CELLS


def _shifted(col: str) -> Column:
    return F.shiftright(F.col(col).cast("bigint"), SHIFT)


def dim_sheep(clean: DataFrame) -> DataFrame:
    """Observed tags with their codes; sheep_key by tag, numeric ascending."""
    tags = clean.select("sheep_id", "animal_code").distinct()
    keyed = global_row_number(tags, ["sheep_id"], [("_b", _shifted("sheep_id"))], "sheep_key")
    return keyed.select(F.col("sheep_key").cast("int"), "sheep_id", "animal_code")


def dim_date(clean: DataFrame) -> DataFrame:
    """Every day between the earliest and latest control or lambing date."""
    bounds = clean.agg(
        F.least(F.min("control_date"), F.min("lambing_date")).alias("lo"),
        F.greatest(F.max("control_date"), F.max("lambing_date")).alias("hi"),
    ).where(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("d"))
    return days.select(*calendar_columns("d"))


def management_label(space: Column) -> Column:
    return F.when(space == -1, F.lit("Unknown")).otherwise(F.concat(F.lit("Group space "), space.cast("string")))


def management_natural_key(space: Column, pen: Column) -> Column:
    return F.concat(F.lit("space="), space.cast("string"), F.lit("|pen="), pen.cast("string"))


def weather_natural_key(wind: Column, rain: Column) -> Column:
    return F.concat(F.lit("wind="), wind.cast("string"), F.lit("|precipitation="), rain.cast("string"))


def lunar_natural_key(phase: Column, index: Column) -> Column:
    return F.concat(F.lit("phase="), phase, F.lit("|index="), index.cast("string"))


def category_members(clean: DataFrame) -> DataFrame:
    """Distinct members of the management, weather and lunar dimensions, keyed in one pass.

    All three come from one scan and one shuffle: each clean row yields its
    (kind, first value, second value) pairs for both days, duplicates are
    combined map-side, and members are numbered 1..N within their kind by
    typed values (numbers before text, pen 2 before pen 10).
    """
    def member(kind: str, num: Column | None, text: Column | None, second: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            (num if num is not None else F.lit(None)).cast("int").alias("a_num"),
            (text if text is not None else F.lit(None)).cast("string").alias("a_text"),
            second.cast("int").alias("b"),
        )

    members = F.array(
        member("management", F.col("group_space"), None, F.col("pen_id")),
        member("weather", F.col("wind_speed_category"), None, F.col("precipitation_category")),
        member("weather", F.col("wind_speed_category_previous_day"), None,
               F.col("precipitation_category_previous_day")),
        member("lunar", None, F.col("lunar_phase"), F.col("lunar_phase_index")),
        member("lunar", None, F.col("lunar_phase_previous_day"), F.col("lunar_phase_index_previous_day")),
    )
    distinct = clean.select(F.inline(members)).distinct()
    order = ["kind", "a_num", "a_text", "b"]
    numbered = global_row_number(
        distinct, order, [("_k", F.col("kind")), ("_n", F.col("a_num")), ("_t", F.col("a_text"))], "_pos"
    )
    first = Window.partitionBy("kind")
    return numbered.withColumn("member_key", (F.col("_pos") - F.min("_pos").over(first) + 1).cast("int")).drop("_pos")


def management_from_members(members: DataFrame) -> DataFrame:
    m = members.where(F.col("kind") == "management")
    return m.select(
        F.col("member_key").alias("management_key"),
        F.col("a_num").cast("smallint").alias("group_space_code"),
        management_label(F.col("a_num")).alias("group_space_label"),
        F.col("b").cast("smallint").alias("pen_id"),
        management_natural_key(F.col("a_num"), F.col("b")).alias("management_natural_key"),
    )


def weather_from_members(members: DataFrame) -> DataFrame:
    m = members.where(F.col("kind") == "weather")
    return m.select(
        F.col("member_key").alias("weather_condition_key"),
        F.col("a_num").cast("smallint").alias("wind_speed_category"),
        F.col("b").cast("smallint").alias("precipitation_category"),
        weather_natural_key(F.col("a_num"), F.col("b")).alias("weather_natural_key"),
    )


def lunar_from_members(members: DataFrame) -> DataFrame:
    m = members.where(F.col("kind") == "lunar")
    return m.select(
        F.col("member_key").alias("lunar_key"),
        F.col("a_text").alias("lunar_phase"),
        F.col("b").cast("smallint").alias("lunar_phase_index"),
        lunar_natural_key(F.col("a_text"), F.col("b")).alias("lunar_natural_key"),
    )


def stage_of(stage_bands: DataFrame, days: Column) -> Column:
    """Stage key from the catalog: inclusive bounds, open last band, highest order wins."""
    return band_case(stage_bands, days, "lactation_stage_key", "min_days_in_milk", "max_days_in_milk", "stage_order")


def quality_key_of(quality_codes: DataFrame, flag: Column) -> Column:
    """Data-quality key matching the missing-group-space flag."""
    rows = quality_codes.groupBy("has_missing_group_space").agg(F.min("data_quality_key").alias("data_quality_key")).collect()
    expr = None
    for r in rows:
        hit = flag == F.lit(r["has_missing_group_space"])
        expr = F.when(hit, F.lit(r["data_quality_key"])) if expr is None else expr.when(hit, F.lit(r["data_quality_key"]))
    return (expr if expr is not None else F.lit(None)).cast("smallint")


def quality_code_of(flag: Column) -> Column:
    return F.when(flag, F.lit("MISSING_GROUP_SPACE")).otherwise(F.lit("COMPLETE"))


def resolved_keys(clean: DataFrame, dims: dict[str, DataFrame], stage_bands: DataFrame,
                  quality_codes: DataFrame) -> DataFrame:
    """Clean rows with every looked-up surrogate key attached (null where missing)."""
    rows = lookup_key(clean, dims["dim_sheep"], [("sheep_id", "sheep_id")], "sheep_key", "sheep_key")
    mgmt = dims["dim_management"]
    rows = lookup_key(rows, mgmt, [("group_space", "group_space_code"), ("pen_id", "pen_id")],
                      "management_key", "management_key")
    weather = dims["dim_weather_condition"]
    lunar = dims["dim_lunar"]
    for role, suffix in (("current", ""), ("previous", "_previous_day")):
        rows = lookup_key(
            rows, weather,
            [(f"wind_speed_category{suffix}", "wind_speed_category"),
             (f"precipitation_category{suffix}", "precipitation_category")],
            "weather_condition_key", f"{role}_weather_condition_key",
        )
        rows = lookup_key(
            rows, lunar,
            [(f"lunar_phase{suffix}", "lunar_phase"), (f"lunar_phase_index{suffix}", "lunar_phase_index")],
            "lunar_key", f"{role}_lunar_key",
        )
    return rows.withColumns(
        {
            "data_quality_key": quality_key_of(quality_codes, F.col("has_missing_group_space")),
            "lactation_stage_key": stage_of(stage_bands, F.col("days_in_milk")),
        }
    )


def fact_rows(resolved: DataFrame, clean: DataFrame, kept: tuple[str, ...] = ()) -> DataFrame:
    """The fact in its published layout: lineage, ten keys, days in milk and 29 measures, then ``kept`` columns.

    Row numbers are prepared on ``clean``, so the key joins behind ``resolved`` run once.
    """
    keyed = global_position(resolved, "source_file", "sheet_row", "milk_control_key", counted=clean)
    return keyed.select(
        F.col("milk_control_key").cast("bigint"),
        "source_file",
        F.col("sheet_row").cast("int").alias("source_row_number"),
        F.col("sheep_key").cast("int"),
        date_key("control_date").alias("control_date_key"),
        date_key("lambing_date").alias("lambing_date_key"),
        "lactation_stage_key",
        "management_key",
        "current_weather_condition_key",
        "previous_weather_condition_key",
        "current_lunar_key",
        "previous_lunar_key",
        "data_quality_key",
        F.col("days_in_milk").cast("int"),
        *MEASURE_CELLS,
        *kept,
    ).select(*FACT_COLUMNS, *kept)
