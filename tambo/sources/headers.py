"""Header contract of the observation sheet.

Headers are compared by position after Unicode NFKC folding and stripping of
white space, case-sensitively; a missing cell counts as ''. NFKC maps the
masculine ordinal 'º' to 'o', so 'No de Oveja' matches 'Nº de Oveja', while a
degree sign '°' stays distinct and fails.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tambo.functions.text import strip_ws
from tambo.plans.layout import EXPECTED_HEADERS, OBSERVATION_SHEET


def nfkc(text: F.Column) -> F.Column:
    """NFKC-normalise a non-null string column inside the JVM.

    Spark has no SQL function for Unicode normalisation; the ICU library that
    Spark ships for collations exposes NFKC as a static method
    (``Normalizer.compose(text, compat=true)``), reachable with ``java_method``.
    """
    return F.call_function("java_method", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(True))


def normalized_header(col) -> F.Column:
    """Header text folded with NFKC and stripped; a missing header counts as ''."""
    return strip_ws(nfkc(F.coalesce(col, F.lit(""))))


def _folded(text: str) -> str:
    return unicodedata.normalize("NFKC", text).strip()


def header_mismatches(sheet_headers: DataFrame, expected: tuple[str, ...] = EXPECTED_HEADERS,
                      sheet_name: str = OBSERVATION_SHEET) -> DataFrame:
    """One row per (source_file, position) whose normalised header differs from the contract.

    Positions missing on either side are reported with a null on that side, so
    a file without headers for the sheet is reported with all of them.
    Header cells are few per workbook, so the Python folding runs on a tiny
    input; the comparison itself is a per-file aggregation with no pairing of
    files against each other.
    """
    expected_folded = [_folded(t) for t in expected]
    n = len(expected_folded)
    cells = (
        sheet_headers.where(F.col("sheet_name") == sheet_name)
        .select("source_file", "position", "header_text")
        .dropDuplicates(["source_file", "position"])
        .withColumn("found", normalized_header(F.col("header_text")))
    )
    expected_arr = F.array(*[F.lit(t) for t in expected_folded])
    in_range = (F.col("position") >= 1) & (F.col("position") <= n)
    present = cells.select(
        "source_file",
        F.col("position").cast("int").alias("position"),
        "found",
        F.when(in_range, F.element_at(expected_arr, F.col("position").cast("int"))).alias("expected"),
    )
    differing = present.where(F.col("expected").isNull() | (F.col("found") != F.col("expected")))
    own_position = F.when(F.col("sheet_name") == sheet_name, F.col("position").cast("int"))
    missing = (
        sheet_headers.groupBy("source_file")
        .agg(F.collect_set(own_position).alias("seen"))
        .select(
            "source_file",
            F.explode(F.array_except(F.sequence(F.lit(1), F.lit(n)), F.col("seen"))).alias("position"),
        )
        .select(
            "source_file",
            "position",
            F.lit(None).cast("string").alias("found"),
            F.element_at(expected_arr, F.col("position")).alias("expected"),
        )
    )
    return differing.unionByName(missing)


def header_status(sheet_headers: DataFrame, expected: tuple[str, ...] = EXPECTED_HEADERS,
                  sheet_name: str = OBSERVATION_SHEET) -> DataFrame:
    """Per file with observation-sheet headers: whether they pass the contract.

    One aggregation per file: the headers pass when positions 1..n are all
    present, nothing lies beyond n, and every present position matches.
    Files with no observation-sheet header rows do not appear; callers treat
    a missing entry as failing.
    """
    expected_folded = [_folded(t) for t in expected]
    n = len(expected_folded)
    expected_arr = F.array(*[F.lit(t) for t in expected_folded])
    position = F.col("position").cast("int")
    in_range = (position >= 1) & (position <= n)
    cells = sheet_headers.where(F.col("sheet_name") == sheet_name).select(
        "source_file",
        F.when(in_range, position).alias("_position"),
        (~in_range).alias("_outside"),
        (in_range & (normalized_header(F.col("header_text")) != F.element_at(expected_arr, position))).alias("_wrong"),
    )
    per_file = cells.groupBy("source_file").agg(
        F.count_distinct("_position").alias("_present"),
        F.count_if("_outside").alias("_outside"),
        F.count_if("_wrong").alias("_wrong"),
    )
    ok = (F.col("_present") == n) & (F.col("_outside") == 0) & (F.col("_wrong") == 0)
    return per_file.select("source_file", ok.alias("header_ok"))
