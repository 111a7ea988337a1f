"""Every rule fires on exactly the row built to break it, and clean rows pass.

The export below is invented for the test: one workbook of hand-made rows,
each breaking one rule, plus a second workbook that lacks its lookup sheet.
"""

import pytest

from tambo import jobs
from tambo.plans.checks import ValidationError
from tambo.plans.layout import EXPECTED_HEADERS, OBSERVATION_CELLS, WEATHER_MEASURES


def _clean_cells(sheep="101"):
    cells = {c: None for c in OBSERVATION_CELLS}
    cells.update(
        sheep_id=sheep, lambing_date="2023-01-01", control_date="2023-03-01 00:00:00",
        morning_milking_liters="1,20", afternoon_milking_liters=" 0.80", total_milk_liters="2.00",
        days_in_milk="59.0", group_space="2", pen_id="3", lambing_month_source="1",
        date_before_control_source="2023-02-28", weather_date_source="2023-03-01",
        previous_weather_date_source="2023-02-28",
        lunar_phase=" Full Moon\t", lunar_phase_index="3",
        lunar_phase_previous_day="full moon", lunar_phase_index_previous_day="2",
        wind_speed_category="1", precipitation_category="0",
        wind_speed_category_previous_day="1", precipitation_category_previous_day="2",
    )
    for suffix in ("", "_previous_day"):
        for m in WEATHER_MEASURES:
            value = "50" if "humidity" in m else "180" if "direction" in m else "10,5"
            cells[f"{m}{suffix}"] = value
    return cells


def _export(spark, folder, sample_dir):
    faults = {
        3: {},  # identical content to row 2: a duplicate observation
        4: {"total_milk_liters": "2.50"},
        5: {"days_in_milk": "60"},
        6: {"avg_temp_c": "n/d"},
        7: {"sheep_id": "999"},
        8: {"sheep_id": "202"},
        9: {"avg_humidity_pct": "100.01"},
        10: {"pen_id": "0"},
        11: {"group_space": None},
        12: {"group_space": "-1"},
    }
    rows = [("a.xlsx", 2, _clean_cells())]
    for r, change in faults.items():
        cells = _clean_cells()
        cells.update(change)
        rows.append(("a.xlsx", r, cells))
    rows.append(("a.xlsx", 2, _clean_cells()))  # a repeated append of row 2
    rows.append(("b.xlsx", 2, _clean_cells()))
    schema = "source_file string, sheet_row int, " + ", ".join(f"`{c}` string" for c in OBSERVATION_CELLS)
    spark.createDataFrame([(f, r, *[c[k] for k in OBSERVATION_CELLS]) for f, r, c in rows], schema).write.parquet(
        f"{folder}/milk_controls.parquet")
    codes = [("a.xlsx", "101", " O101 ", None, None), ("a.xlsx", "202.0", "X1", None, None),
             ("a.xlsx", "202", "X2 ", None, None), ("b.xlsx", "202", "X3", None, None), ("a.xlsx", "303", "O303", None, None)]
    spark.createDataFrame(codes, "source_file string, sheep_id string, animal_code string, breed string, remarks string"
                          ).write.parquet(f"{folder}/animal_codes.parquet")
    headers = [(f, "Hoja1", i + 1, h) for f in ("a.xlsx", "b.xlsx") for i, h in enumerate(EXPECTED_HEADERS)]
    spark.createDataFrame(headers, "source_file string, sheet_name string, position smallint, header_text string"
                          ).write.parquet(f"{folder}/sheet_headers.parquet")
    spark.sql("""
        SELECT * FROM VALUES
          ('a.xlsx', TIMESTAMP'2023-03-30 10:00:00', DATE'2023-02-27', DATE'2023-03-26', array('Hoja1', 'CODIGOS ANIMALES'), 100L),
          ('b.xlsx', TIMESTAMP'2023-03-31 10:00:00', DATE'2023-02-27', DATE'2023-03-26', array('Hoja1'), 90L)
        AS t(source_file, exported_at, period_start, period_end, sheet_names, file_bytes)
    """).write.parquet(f"{folder}/workbooks.parquet")
    for name in ("stage_bands", "quality_codes"):
        spark.read.parquet(f"{sample_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def export(spark, sample_dir):
    import tempfile

    folder = tempfile.mkdtemp(prefix="tambo-faults-", dir="/tmp")
    _export(spark, folder, sample_dir)
    return folder


def test_quarantine_names_the_first_broken_rule(spark, export):
    got = {(r.source_file, r.sheet_row): r.rule for r in jobs.quarantine_report(spark, export).collect()}
    assert got == {
        ("a.xlsx", 4): "balance",
        ("a.xlsx", 5): "date_consistency",
        ("a.xlsx", 6): "invalid_cells",
        ("a.xlsx", 7): "lookup_missing",
        ("a.xlsx", 8): "lookup_conflict",
        ("a.xlsx", 9): "range",
        ("a.xlsx", 10): "constraints",
        ("b.xlsx", 2): "file_sheets",
    }


def test_clean_rows_keep_flags_and_fill(spark, export):
    clean = {r.sheet_row: r for r in jobs.clean_controls(spark, export).collect()}
    assert sorted(clean) == [2, 3, 11, 12]
    assert (clean[11].group_space, clean[11].has_missing_group_space) == (-1, True)
    assert (clean[12].group_space, clean[12].has_missing_group_space) == (-1, False)
    assert clean[2].lunar_phase == "full moon" and str(clean[2].morning_milking_liters) == "1.2000"
    quality = {r.sheet_row: r.quality_code for r in jobs.quality_code(spark, export).collect()}
    assert quality == {2: "COMPLETE", 3: "COMPLETE", 11: "MISSING_GROUP_SPACE", 12: "COMPLETE"}


def test_validate_only_counts_each_fault_once(spark, export):
    got = {r.rule: r.violations for r in jobs.validate_only(spark, export).collect()}
    assert got == {
        "file_sheets": 1, "header_mismatch": 0, "invalid_cells": 1, "required_values": 1,
        "duplicate_rows": 1, "lookup_missing": 1, "lookup_conflict": 1, "balance": 1,
        "date_consistency": 1, "range": 1, "constraints": 1, "stage_unmatched": 0,
    }


def test_detail_reports(spark, export):
    assert [(r.sheet_row, str(r.difference)) for r in jobs.balance_check(spark, export).collect()] == [(4, "0.5000")]
    assert [(r.sheet_row, r.rule) for r in jobs.date_consistency(spark, export).collect()] == [(5, "dim")]
    lookup = {r.sheep_id: (r.problem, r.observations) for r in jobs.lookup_coverage(spark, export).collect()}
    assert lookup == {202: ("conflict", 1), 999: ("missing", 1)}
    codes = {r.sheep_id: (r.animal_code, r.code_count) for r in jobs.clean_lookup(spark, export).collect()}
    assert codes == {101: ("O101", 1), 303: ("O303", 1), 202: (None, 2)}
    ranges = {r.column_name: r.violations for r in jobs.range_checks(spark, export).collect()}
    assert ranges["avg_humidity_pct"] == 1 and sum(ranges.values()) == 1
    groups = [(r.first_file, r.first_row, r.copies) for r in jobs.duplicate_rows(spark, export).collect()]
    assert groups == [("a.xlsx", 2, 3)]  # rows 2 and 3 of a.xlsx and row 2 of b.xlsx


def test_star_from_faulty_export(spark, export):
    assert jobs.build_fact(spark, export).count() == 4
    assert jobs.grain_check(spark, export).first()["passed"]
    assert jobs.orphan_rows(spark, export).first()["orphan_rows"] == 0
    sheep = [(r.sheep_key, r.sheep_id, r.animal_code) for r in jobs.dim_sheep(spark, export).collect()]
    assert sheep == [(1, 101, "O101")]


def test_enforced_checks_stop_with_examples(spark, export):
    with pytest.raises(ValidationError, match="rejected source rows"):
        jobs.validate_only(spark, export, enforce=True)
    # Rejected rows never reach the key lookups, so these pass.
    assert jobs.resolve_keys(spark, export, enforce=True).count() == jobs.band_join(spark, export, enforce=True).count()


def test_a_load_keeps_the_rows_it_rejected(spark, export):
    jobs.load_warehouse(spark, export)
    kept = jobs.warehouse_for(spark, export).quarantined_rows()
    expected = jobs.quarantine_report(spark, export)
    assert sorted(map(str, kept.collect())) == sorted(map(str, expected.collect()))
    assert kept.count() > 0
