"""Cell-level reports over the raw observation sheet.

These present one row per (observation, cell) for a family of cells, so a
recorder can see exactly which text failed to parse and why. Cells are
unpivoted with ``stack`` inside one projection: no shuffle beyond the one
that removes repeated appends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tambo.functions.parsing import (
    date_value,
    integer_value,
    is_blank,
    measure_rounding_counts,
    measure_value,
)
from tambo.functions.text import normalize_label
from tambo.operators.keys import SHIFT, global_row_number
from tambo.plans.layout import DATE_CELLS, INTEGER_CELLS, MEASURE_CELLS, TEXT_CELLS


def cells_long(df: DataFrame, cells: Sequence[str]) -> DataFrame:
    """(source_file, sheet_row, column_name, raw) for each listed cell of each row."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in cells])
    return df.select("source_file", "sheet_row", F.inline(pairs))


def coerce_numeric(distinct_raw: DataFrame) -> DataFrame:
    long = cells_long(distinct_raw, MEASURE_CELLS)
    value = measure_value("raw")
    return long.select(
        "source_file", "sheet_row", "column_name", "raw",
        value.alias("value"),
        (F.col("raw").isNull() | value.isNotNull()).alias("valid"),
    )


def coerce_integer(distinct_raw: DataFrame) -> DataFrame:
    long = cells_long(distinct_raw, INTEGER_CELLS)
    missing = F.col("raw").isNull() | ((F.col("column_name") == "group_space") & is_blank("raw"))
    value = F.when(~missing, integer_value("raw"))
    return long.select(
        "source_file", "sheet_row", "column_name", "raw",
        value.alias("value"),
        (missing | value.isNotNull()).alias("valid"),
    )


def coerce_date(distinct_raw: DataFrame) -> DataFrame:
    long = cells_long(distinct_raw, DATE_CELLS)
    value = date_value("raw")
    return long.select(
        "source_file", "sheet_row", "column_name", "raw", value.alias("value"), value.isNotNull().alias("valid")
    )


def fixed_point(distinct_raw: DataFrame) -> DataFrame:
    """Per measure column: numbers with digits beyond four places, and numbers too large to store."""
    long = cells_long(distinct_raw, MEASURE_CELLS).where(F.col("raw").isNotNull())
    finite, changes, too_large = measure_rounding_counts("raw")
    counted = long.groupBy("column_name").agg(
        F.count_if(finite & changes).cast("bigint").alias("rounded_values"),
        F.count_if(finite & too_large).cast("bigint").alias("overflow_values"),
    )
    names = F.array(*[F.lit(c) for c in MEASURE_CELLS])
    every = distinct_raw.sparkSession.range(1).select(F.explode(names).alias("column_name"))
    return every.join(counted, "column_name", "left").select(
        "column_name",
        F.coalesce("rounded_values", F.lit(0)).cast("bigint").alias("rounded_values"),
        F.coalesce("overflow_values", F.lit(0)).cast("bigint").alias("overflow_values"),
    )


def normalize_text(raw: DataFrame) -> DataFrame:
    """Distinct raw lunar-phase texts with their normalised form and row occurrences."""
    texts = raw.select(F.explode(F.array(*[F.col(c) for c in TEXT_CELLS])).alias("raw")).where(
        F.col("raw").isNotNull()
    )
    return texts.groupBy("raw").agg(F.count(F.lit(1)).cast("bigint").alias("occurrences")).select(
        "raw", normalize_label("raw").alias("normalized"), "occurrences"
    )


def source_row_numbers(distinct_raw: DataFrame) -> DataFrame:
    """Lineage: the physical sheet row and a dense number over all files (file, then row)."""
    keys = distinct_raw.select("source_file", "sheet_row")
    numbered = global_row_number(
        keys,
        ["source_file", "sheet_row"],
        [("_bf", F.col("source_file")), ("_br", F.shiftright(F.col("sheet_row").cast("bigint"), SHIFT))],
        "global_row_number",
    )
    return numbered.select(
        "source_file", "sheet_row", F.col("sheet_row").alias("source_row_number"), "global_row_number"
    )


# Reference SQL (DuckDB dialect) over the raw export tables.

DISTINCT_APPENDS_SQL = """
SELECT DISTINCT source_file, sheet_row, sheep_id, total_milk_liters FROM milk_controls
"""

SOURCE_ROW_NUMBERS_SQL = """
SELECT source_file, sheet_row, sheet_row AS source_row_number,
       CAST(ROW_NUMBER() OVER (ORDER BY source_file, sheet_row) AS BIGINT) AS global_row_number
FROM (SELECT DISTINCT source_file, sheet_row FROM milk_controls)
"""

LUNAR_TEXTS_SQL = """
SELECT raw, lower(trim(raw, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(133) || chr(160)))
         AS normalized,
       CAST(COUNT(*) AS BIGINT) AS occurrences
FROM (SELECT lunar_phase AS raw FROM milk_controls
      UNION ALL SELECT lunar_phase_previous_day FROM milk_controls)
WHERE raw IS NOT NULL
GROUP BY raw
"""
