"""Workbook-level source checks.

A workbook is usable when it carries both the observation sheet and the
animal lookup sheet and its observation headers honour the contract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tambo.plans.layout import LOOKUP_SHEET, OBSERVATION_SHEET
from tambo.sources.headers import header_status


def has_required_sheets(sheet_names: F.Column) -> F.Column:
    return F.coalesce(
        F.array_contains(sheet_names, OBSERVATION_SHEET) & F.array_contains(sheet_names, LOOKUP_SHEET),
        F.lit(False),
    )


def file_status(workbooks: DataFrame, sheet_headers: DataFrame) -> DataFrame:
    """Per known file: has_sheets, header_ok and accepted (both).

    Files are those listed in ``workbooks`` or carrying header rows. Rows of a
    file absent from this table belong to no usable workbook.
    """
    listed = workbooks.select("source_file", has_required_sheets(F.col("sheet_names")).alias("has_sheets"))
    headers = header_status(sheet_headers)
    both = listed.join(headers, "source_file", "full_outer")
    has_sheets = F.coalesce("has_sheets", F.lit(False))
    header_ok = F.coalesce("header_ok", F.lit(False))
    return both.select(
        "source_file",
        has_sheets.alias("has_sheets"),
        header_ok.alias("header_ok"),
        (has_sheets & header_ok).alias("accepted"),
    )


def ingest_report(workbooks: DataFrame, milk_controls: DataFrame, animal_codes: DataFrame) -> DataFrame:
    """Per workbook: sheets present, observation and lookup row counts and a status."""
    obs = (
        milk_controls.select("source_file", "sheet_row")
        .distinct()
        .groupBy("source_file")
        .agg(F.count("*").alias("observation_rows"))
    )
    lookup = animal_codes.groupBy("source_file").agg(F.count("*").alias("lookup_rows"))
    has = has_required_sheets(F.col("sheet_names"))
    return (
        workbooks.select("source_file", has.alias("has_sheets"))
        .join(obs, "source_file", "left")
        .join(lookup, "source_file", "left")
        .select(
            "source_file",
            "has_sheets",
            F.coalesce("observation_rows", F.lit(0)).cast("bigint").alias("observation_rows"),
            F.coalesce("lookup_rows", F.lit(0)).cast("bigint").alias("lookup_rows"),
        )
        .withColumn(
            "status",
            F.when(~F.col("has_sheets"), "missing_sheet")
            .when(F.col("observation_rows") == 0, "no_data")
            .otherwise("ok"),
        )
    )


# The same report in SQL (DuckDB dialect), over tables named as in the export.
INGEST_REPORT_SQL = """
WITH obs AS (SELECT source_file, COUNT(DISTINCT sheet_row) AS n FROM milk_controls GROUP BY source_file),
     lk AS (SELECT source_file, COUNT(*) AS n FROM animal_codes GROUP BY source_file),
     wb AS (SELECT source_file,
                   COALESCE(list_contains(sheet_names, 'Hoja1') AND list_contains(sheet_names, 'CODIGOS ANIMALES'),
                            FALSE) AS has_sheets
            FROM workbooks)
SELECT wb.source_file, wb.has_sheets,
       CAST(COALESCE(obs.n, 0) AS BIGINT) AS observation_rows,
       CAST(COALESCE(lk.n, 0) AS BIGINT) AS lookup_rows,
       CASE WHEN NOT wb.has_sheets THEN 'missing_sheet' WHEN COALESCE(obs.n, 0) = 0 THEN 'no_data' ELSE 'ok' END
         AS status
FROM wb LEFT JOIN obs USING (source_file) LEFT JOIN lk USING (source_file)
"""
