from collections import defaultdict
from decimal import Decimal

import pytest

from tambo.plans.yields import lactation_yields, management_adjusted, yield_alerts

FACT = (
    "sheep_key int, lambing_date_key int, control_date_key int, source_file string, source_row_number int, "
    "lactation_stage_key smallint, management_key int, total_milk_liters decimal(10,4)"
)


@pytest.fixture(scope="module")
def sheep(spark):
    return spark.createDataFrame([(1, 101, "A1"), (2, 102, "A2")], "sheep_key int, sheep_id long, animal_code string")


def facts(spark, rows):
    return spark.createDataFrame([(*r[:7], Decimal(str(r[7]))) for r in rows], FACT)


def test_litres_of_a_lactation(spark, sheep):
    rows = [
        (1, 20240101, 20240111, "f", 2, 1, 1, 2), (1, 20240101, 20240121, "f", 3, 1, 1, 3),
        (1, 20240101, 20240121, "f", 4, 1, 1, 5), (2, 20240101, 20240131, "f", 5, 1, 1, 1.5),
        (2, 20240101, 20240301, "f", 6, 1, 1, 1.5), (2, 20230101, 20230101, "f", 7, 1, 1, 9),
    ]
    found = {(r.sheep_id, r.lambing_date.year): r for r in lactation_yields(facts(spark, rows), sheep).collect()}
    first = found[101, 2024]
    assert (first.control_days, first.days_in_milk, first.milk_liters) == (2, 20, 2 * 10 + 3 * 10)
    assert found[102, 2024].milk_liters == 1.5 * 60
    assert (found[102, 2023].days_in_milk, found[102, 2023].milk_liters) == (0, 0)


def test_pens_are_compared_at_equal_stage(spark):
    # Pen 1 has fresh animals only; within each stage both pens yield the same.
    rows = [(1, 0, 0, "f", n, 1 + (n > 3), 1 + (n > 2), 4 if n <= 3 else 2) for n in range(8)]
    pens = spark.createDataFrame([(1, 5, 1), (2, 5, 2)], "management_key int, group_space_code smallint, pen_id smallint")
    found = management_adjusted(facts(spark, rows), pens).collect()
    assert [r.observation_count for r in found] == [3, 5]
    assert [float(r.avg_milk_liters) for r in found] == [4, 2.4]
    assert [r.adjusted_milk_liters for r in found] == pytest.approx([3, 3])
    assert sum(r.observation_count * r.expected_milk_liters for r in found) == pytest.approx(24)


def test_alerts_equal_a_plain_reading(spark, sheep):
    yields = [2, 2, 2, 2, 2, 1, 0.5, 2, 9, 2, 0, 0, 0, 0, 0, 3]
    rows = [(1, 0, 20240101 + n, "f", n, 1 + n % 2, 1, y) for n, y in enumerate(yields)]
    rows += [(2, 0, 20240101 + n, "g", n, 1, 1, 50 * (n == 4)) for n in range(5)]
    stage = defaultdict(list)
    for r in rows:
        stage[r[5]].append(r[7])
    mean = {k: sum(v) / len(v) for k, v in stage.items()}
    expected = {}
    for n in range(5, len(yields)):
        own = mean[1 + n % 2]
        foretold = sum(yields[m] / mean[1 + m % 2] for m in range(n - 5, n)) / 5 * own
        if foretold and (yields[n] < foretold / 2 or yields[n] > foretold * 2):
            expected[n] = "low" if yields[n] < foretold else "high"
    found = yield_alerts(facts(spark, rows), sheep).collect()
    assert {r.source_row_number: r.direction for r in found} == expected
    assert expected and {r.animal_code for r in found} == {"A1"}
