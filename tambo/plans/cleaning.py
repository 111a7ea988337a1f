"""Cleaning and validation of observation rows.

Raw cells are parsed once into typed values, and every row rule is evaluated
in the same projection, so one scan yields both the clean values and the
per-rule verdicts. Rows are never dropped silently: a row either becomes a
clean observation or is quarantined with the first rule it broke.

Rule order (also the quarantine order):
file_sheets, header_mismatch, invalid_cells, required_values, lookup_missing,
lookup_conflict, balance, date_consistency, range, constraints.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tambo.functions.parsing import date_value, integer_value, is_blank, measure_value, parse_integer
from tambo.functions.text import blank_to_null, normalize_label
from tambo.plans.layout import (
    CLEAN_COLUMNS,
    DATE_CELLS,
    INTEGER_CELLS,
    MEASURE_CELLS,
    OBSERVATION_CELLS,
    RANGE_RULES,
    REQUIRED_CELLS,
    TEXT_CELLS,
    TYPED_CELLS,
)
from tambo.sources.workbooks import has_required_sheets

ROW_RULES = (
    "file_sheets",
    "header_mismatch",
    "invalid_cells",
    "required_values",
    "lookup_missing",
    "lookup_conflict",
    "balance",
    "date_consistency",
    "range",
    "constraints",
)

DATE_RULES = ("dim", "lambing_month", "weather_date", "day_before", "previous_weather_date")

BALANCE_TOLERANCE = "0.01"
LUNAR_INDEX_LIMIT = 31
SMALLINT_LIMIT = 2**15 - 1
FIRST_DATA_ROW = 2
CALENDAR_YEARS = (1900, 2100)
LONGEST_CODE = 20
CATEGORY_CELLS = tuple(
    f"{kind}_category{day}" for kind in ("wind_speed", "precipitation") for day in ("", "_previous_day")
)


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols) if cols else F.lit(False)


def _integer_type(name: str) -> str:
    return "bigint" if name == "sheep_id" else "int"


def typed_cells(raw: DataFrame) -> DataFrame:
    """Typed value of every parsed cell, plus invalid-text and missing-group-space flags.

    Keeps source_file, sheet_row, a 64-bit hash of all raw cells (for finding
    duplicate observations), the raw sheep_id text and what the lookup says of the tag; time cells are dropped.
    Blank lunar phases become null and are flagged, as they aren't missing.
    Each cell is parsed once: a first projection computes the values, a second
    compares them with the raw text to find invalid cells.
    """
    values: list[Column] = []
    for name in MEASURE_CELLS:
        values.append(measure_value(name).alias(name))
    for name in INTEGER_CELLS:
        v = integer_value(name)
        if name == "group_space":
            v = F.when(~is_blank(name), v)
        values.append(v.cast("bigint").alias(name))
    for name in DATE_CELLS:
        values.append(date_value(name).alias(name))
    for name in TEXT_CELLS:
        values.append(F.nullif(normalize_label(name), F.lit("")).alias(name))
    parsed_raw = [F.col(c).alias(f"_raw_{c}") for c in MEASURE_CELLS + INTEGER_CELLS + DATE_CELLS + TEXT_CELLS]
    found = ("animal_code", "_code_count")
    first = raw.select("source_file", "sheet_row", "content_hash", *found, *parsed_raw, *values)
    bad = []
    for c in MEASURE_CELLS + INTEGER_CELLS + DATE_CELLS:
        broken = F.col(c).isNull() if c in DATE_CELLS else F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull()
        if c == "group_space":
            broken = broken & ~is_blank(f"_raw_{c}")
        bad.append(broken)
    return first.select(
        "source_file",
        "sheet_row",
        "content_hash",
        F.col("_raw_sheep_id").alias("sheep_id_text"),
        *[F.col(c) for c in MEASURE_CELLS + INTEGER_CELLS + DATE_CELLS + TEXT_CELLS],
        (F.col("_raw_group_space").isNull() | is_blank("_raw_group_space")).alias("has_missing_group_space"),
        *[(F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull()).alias(f"blank_{c}") for c in TEXT_CELLS],
        _any(bad).alias("_invalid_cells"),
        *found,
    )


def is_missing(name: str) -> Column:
    """Whether a required cell has no value; a blank label is a value, if a forbidden one."""
    return F.col(name).isNull() & ~F.col(f"blank_{name}") if name in TEXT_CELLS else F.col(name).isNull()


def date_rule_columns() -> dict[str, Column]:
    """The five date-consistency rules over typed columns; true means broken."""
    control = F.col("control_date")
    day_before = F.date_sub(control, 1)
    rules = {
        "dim": F.col("days_in_milk") != F.datediff(control, F.col("lambing_date")),
        "lambing_month": F.col("lambing_month_source") != F.month("lambing_date"),
        "weather_date": F.col("weather_date_source") != control,
        "day_before": F.col("date_before_control_source") != day_before,
        "previous_weather_date": F.col("previous_weather_date_source") != day_before,
    }
    return {k: F.coalesce(v, F.lit(False)) for k, v in rules.items()}


def balance_difference() -> Column:
    """total - morning - afternoon in exact decimals (null if any part is missing)."""
    return (
        F.col("total_milk_liters") - F.col("morning_milking_liters") - F.col("afternoon_milking_liters")
    ).cast("decimal(10,4)")


def range_violation(name: str, low: float, high: float | None) -> Column:
    c = F.col(name)
    out = c < F.lit(low)
    if high is not None:
        out = out | (c > F.lit(high))
    return F.coalesce(out, F.lit(False))


def row_rule_columns() -> dict[str, Column]:
    """Rules decided by one row's typed values alone; true means broken."""
    required = _any([is_missing(c) for c in REQUIRED_CELLS])
    balance = F.coalesce(F.abs(balance_difference()) > F.lit(BALANCE_TOLERANCE).cast("decimal(10,4)"), F.lit(False))
    dates = _any(list(date_rule_columns().values()))
    ranges = _any([range_violation(c, lo, hi) for c, lo, hi in RANGE_RULES])
    lunar = [
        (F.col(c) < -LUNAR_INDEX_LIMIT) | (F.col(c) > LUNAR_INDEX_LIMIT)
        for c in ("lunar_phase_index", "lunar_phase_index_previous_day")
    ]
    limits = [
        F.col("sheet_row") < FIRST_DATA_ROW,
        F.col("sheep_id") <= 0,
        F.col("pen_id") <= 0,
        F.col("group_space") < -1,
        *[F.col(c) < 0 for c in CATEGORY_CELLS],
        *[F.col(c) > SMALLINT_LIMIT for c in ("group_space", "pen_id", *CATEGORY_CELLS)],
        *lunar,
        *[~F.year(c).between(*CALENDAR_YEARS) for c in ("control_date", "lambing_date")],
        *[F.col(f"blank_{c}") for c in TEXT_CELLS],
    ]
    constraints = _any([F.coalesce(x, F.lit(False)) for x in limits])
    return {
        "invalid_cells": F.col("_invalid_cells"),
        "required_values": required,
        "balance": balance,
        "date_consistency": dates,
        "range": ranges,
        "constraints": constraints,
    }


def lookup_rule_columns() -> dict[str, Column]:
    """Rules that depend on the animal's looked-up ``animal_code`` and ``_code_count``; true means broken."""
    has_tag = F.col("sheep_id").isNotNull()
    return {
        "lookup_missing": has_tag & F.col("_code_count").isNull(),
        "lookup_conflict": has_tag & F.coalesce(F.col("_code_count") > 1, F.lit(False)),
        "constraints": row_rule_columns()["constraints"]
        | F.coalesce(F.length("animal_code") > LONGEST_CODE, F.lit(False)),
    }


def judged_again(status: DataFrame, lookup: DataFrame) -> DataFrame:
    """Rows with verdicts, their animals looked up anew."""
    codes = lookup.select(F.col("sheep_id").alias("_tag"), F.col("animal_code").alias("_code"),
                          F.col("code_count").alias("_code_count"))
    joined = status.join(codes, F.col("sheep_id") == F.col("_tag"), "left").withColumn("animal_code", F.col("_code"))
    rules = {f"broken_{name}": rule for name, rule in lookup_rule_columns().items()}
    return joined.withColumns(rules).select(*status.columns)


CONTENT_NULL = "\u0000null"  # stands for a missing cell when hashing row contents


def content_hash(cells: tuple[str, ...] = OBSERVATION_CELLS) -> Column:
    """64-bit hash of a row's raw cells, with a missing cell distinct from any text."""
    return F.xxhash64(*[F.coalesce(F.col(c), F.lit(CONTENT_NULL)) for c in cells])


def parsed_cells(raw: DataFrame) -> DataFrame:
    """Key and every raw cell (time cells are only hashed, never parsed)."""
    return raw.select("source_file", "sheet_row", *OBSERVATION_CELLS)


def with_content_hash(rows: DataFrame) -> DataFrame:
    """Distinct rows reduced to the parsed cells plus a hash of all their raw cells."""
    return rows.select(
        "source_file",
        "sheet_row",
        content_hash().alias("content_hash"),
        *[c for c in OBSERVATION_CELLS if c in TYPED_CELLS],
    )


def _row_key() -> Column:
    return F.xxhash64("source_file", "sheet_row")


def repeated_keys(raw: DataFrame) -> DataFrame:
    """Hashes of the (source_file, sheet_row) that more than one row has."""
    counts = raw.groupBy(_row_key().alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > 1).select("_key")


def distinct_rows(raw: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """One row per (source_file, sheet_row); repeated appends are identical copies.

    Rows are tagged with a row id before one shuffle on the key, and the
    smallest id per key is kept. Unlike ``dropDuplicates`` on wide text rows
    this needs no map-side sort, and since copies are identical any one of
    them is the same row, so a retried task gives the same result.

    ``repeated`` may give the written :func:`repeated_keys` of ``raw``. Then only
    rows with such a key are shuffled and sorted, and all others stay where they are.
    """
    if repeated is not None:
        keyed = raw.withColumn("_key", _row_key())
        once = keyed.join(repeated, "_key", "left_anti").drop("_key")
        return once.unionByName(distinct_rows(keyed.join(repeated, "_key", "left_semi").drop("_key")))
    by_key = Window.partitionBy("source_file", "sheet_row")
    tagged = raw.withColumn("_row_id", F.monotonically_increasing_id())
    first = tagged.withColumn("_first_id", F.min("_row_id").over(by_key))
    return first.where(F.col("_row_id") == F.col("_first_id")).drop("_row_id", "_first_id")


def with_codes(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Raw rows with the ``animal_code`` of their tag and the number of its codes.

    The lookup grows with the herds, so rows are shuffled to it; hashing its side spares sorting the wide rows.
    The shuffle also spreads the parsing that follows, however few parts the raw table has.
    """
    codes = lookup.select(F.col("sheep_id").alias("_tag"), "animal_code", F.col("code_count").alias("_code_count"))
    return rows.join(codes.hint("shuffle_hash"), integer_value("sheep_id") == F.col("_tag"), "left").drop("_tag")


def lookup_pairs(animal_codes: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Distinct (tag, stripped code) pairs of usable workbooks; invalid tags and blank codes dropped.

    Distinct raw texts are formed first, so a tag repeated in every workbook
    is combined map-side before parsing and before any shuffle of parsed values.
    """
    usable = workbooks.where(has_required_sheets(F.col("sheet_names"))).select("source_file")
    texts = (
        animal_codes.join(usable, "source_file", "left_semi")
        .select(F.col("sheep_id").alias("tag_text"), F.col("animal_code").alias("code_text"))
        .distinct()
    )
    tag = parse_integer("tag_text")
    rows = texts.select(tag.value.alias("sheep_id"), blank_to_null("code_text").alias("animal_code"))
    return rows.where((F.col("sheep_id") > 0) & F.col("animal_code").isNotNull()).distinct()


def clean_lookup(animal_codes: DataFrame, workbooks: DataFrame) -> DataFrame:
    """One row per animal tag of usable workbooks: its code when unique, and the code count.

    Rows with an invalid or non-positive tag, or a blank code, are dropped.
    """
    pairs = lookup_pairs(animal_codes, workbooks)
    return pairs.groupBy("sheep_id").agg(
        F.count(F.lit(1)).cast("int").alias("code_count"), F.min("animal_code").alias("_code")
    ).select(
        "sheep_id",
        F.when(F.col("code_count") == 1, F.col("_code")).alias("animal_code"),
        "code_count",
    )


# The cleaned lookup in SQL (DuckDB dialect) over the export tables: tags parsed as near-whole
# numbers after Unicode trimming and decimal commas, codes trimmed, conflicts counted.
_SQL_WHITESPACE = " || ".join(
    f"chr({c})" for c in (9, 10, 11, 12, 13, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288)
)
LOOKUP_CODES_SQL = f"""
WITH usable AS (
  SELECT source_file FROM workbooks
  WHERE list_contains(sheet_names, 'Hoja1') AND list_contains(sheet_names, 'CODIGOS ANIMALES')),
parsed AS (
  SELECT TRY_CAST(replace(trim(sheep_id, {_SQL_WHITESPACE}), ',', '.') AS DECIMAL(28,10)) AS x,
         NULLIF(trim(animal_code, {_SQL_WHITESPACE}), '') AS code
  FROM animal_codes WHERE source_file IN (SELECT source_file FROM usable)),
pairs AS (
  SELECT DISTINCT CAST(round(x) AS BIGINT) AS sheep_id, code FROM parsed
  WHERE x IS NOT NULL AND abs(x - round(x)) <= 0.000000001 AND round(x) > 0 AND code IS NOT NULL)
SELECT sheep_id, CASE WHEN COUNT(*) = 1 THEN MIN(code) END AS animal_code, CAST(COUNT(*) AS INTEGER) AS code_count
FROM pairs GROUP BY sheep_id
"""


def observation_status(distinct: DataFrame, files: DataFrame, lookup: DataFrame) -> DataFrame:
    """Typed values of every distinct observation row with one boolean per rule.

    ``distinct`` has the raw cells, one row per (source_file, sheet_row);
    ``files`` is the per-file acceptance table and ``lookup`` the cleaned
    lookup. Rows of unknown files count as lacking their sheets and headers.
    """
    typed = typed_cells(with_codes(with_content_hash(distinct), lookup))
    with_files = typed.join(files.select("source_file", "has_sheets", "header_ok"), "source_file", "left")
    rules = row_rule_columns() | lookup_rule_columns()
    rules["file_sheets"] = ~F.coalesce(F.col("has_sheets"), F.lit(False))
    rules["header_mismatch"] = ~F.coalesce(F.col("header_ok"), F.lit(False))
    flagged = with_files.withColumns({f"broken_{r}": rules[r] for r in ROW_RULES})
    return flagged.drop("has_sheets", "header_ok", "_code_count", "_invalid_cells")


def with_column_types(rows: DataFrame) -> DataFrame:
    """Accepted rows with their integers in the clean table's types, which the rules have checked that they fit."""
    return rows.withColumns({c: F.col(c).cast(_integer_type(c)) for c in INTEGER_CELLS})


def any_rule_broken() -> Column:
    return _any([F.col(f"broken_{r}") for r in ROW_RULES])


def first_rule_broken() -> Column:
    expr = None
    for r in ROW_RULES:
        expr = F.when(F.col(f"broken_{r}"), F.lit(r)) if expr is None else expr.when(F.col(f"broken_{r}"), F.lit(r))
    return expr


def clean_rows(status: DataFrame) -> DataFrame:
    """Accepted observations in the clean layout; missing group space becomes -1."""
    ok = with_column_types(status.where(~any_rule_broken()))
    return ok.withColumn("group_space", F.coalesce("group_space", F.lit(-1))).select(*CLEAN_COLUMNS)


def quarantine(status: DataFrame) -> DataFrame:
    """Every rejected row with its first broken rule and the number of rules broken."""
    count = reduce(lambda a, b: a + b, [F.col(f"broken_{r}").cast("int") for r in ROW_RULES])
    return status.where(any_rule_broken()).select(
        "source_file",
        "sheet_row",
        first_rule_broken().alias("rule"),
        count.alias("rule_count"),
        "sheep_id_text",
    )


def accepted(status: DataFrame) -> DataFrame:
    """Rows of usable files (both sheets present and headers honoured)."""
    return status.where(~F.col("broken_file_sheets") & ~F.col("broken_header_mismatch"))
