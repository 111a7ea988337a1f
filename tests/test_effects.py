import numpy as np
import pytest

from tambo import jobs
from tambo.plans.effects import yield_effects

SCHEMA = ("sheep_key int, lactation_stage_key int, management_key int, thi double, thi_previous_day double, "
          "total_milk_liters double")


def invented(animal_deviation, rows=240):
    """Controls of animals with different numbers of controls, made up for this test."""
    rng = np.random.default_rng(12)
    animal = rng.choice(40, rows, p=np.arange(1, 41) / 820)
    stage, group = rng.choice([1, 2, 5], rows), rng.choice([3, 4, 8], rows, p=[0.2, 0.5, 0.3])
    heat = 60 + 10 * rng.standard_normal((rows, 2))
    litres = 2 + 0.3 * stage - 0.1 * group + heat @ [-0.02, 0.01] + 0.3 * rng.standard_normal(rows)
    litres += animal_deviation * rng.standard_normal(40)[animal]
    return [(int(a), int(s), int(g), float(h[0]), float(h[1]), float(y))
            for a, s, g, h, y in zip(animal, stage, group, heat, litres, strict=True)]


def dense(rows):
    """The same model fitted with whole matrices and a plain search over both variances."""
    animal, stage, group, heat, before, litres = (np.array(c) for c in zip(*rows, strict=True))
    columns = [stage == s for s in (1, 2, 5)] + [group == g for g in (3, 8)]
    x = np.column_stack([*columns, heat - heat.mean(), before - before.mean()]).astype(float)
    spread, axes = np.linalg.eigh((animal[:, None] == animal).astype(float))
    x, litres = axes.T @ x, axes.T @ litres  # along these axes the controls' covariance is diagonal

    def solve(ratio):
        weights = 1 / (1 + ratio * spread)
        covariance = np.linalg.inv((x.T * weights) @ x)
        estimate = covariance @ (x.T * weights) @ litres
        rest = litres - x @ estimate
        variance = (weights * rest) @ rest / (len(x) - x.shape[1])
        criterion = (len(x) - x.shape[1]) * np.log(variance) - np.log(weights).sum() - np.linalg.slogdet(covariance)[1]
        return criterion, estimate, np.sqrt(np.diag(covariance) * variance), variance

    low, high = 0.0, 20.0
    for _ in range(70):
        a, b = low + (high - low) * 0.382, low + (high - low) * 0.618
        low, high = (low, b) if solve(a)[0] < solve(b)[0] else (a, high)
    return (low + high) / 2, solve((low + high) / 2)


@pytest.mark.parametrize("animal_deviation", [0.8, 0.1])
def test_effects_equal_a_dense_solution(spark, animal_deviation):
    rows = invented(animal_deviation)
    found = {(r.term, r.level): (r.estimate, r.std_error) for r in yield_effects(spark.createDataFrame(rows, SCHEMA)).collect()}
    ratio, (_, estimates, errors, variance) = dense(rows)
    terms = [("stage", 1), ("stage", 2), ("stage", 5), ("management", 3), ("management", 8), ("thi", 0), ("thi_previous_day", 0)]
    for term, estimate, error in zip(terms, estimates, errors, strict=True):
        assert found.pop(term) == pytest.approx((estimate, error), rel=1e-5)
    assert found.pop(("management", 4)) == (0.0, None)
    assert found.pop(("residual_variance", 0))[0] == pytest.approx(variance, rel=1e-5)
    assert found.pop(("animal_variance", 0))[0] == pytest.approx(ratio * variance, rel=1e-4)
    assert not found


def test_effects_that_cannot_be_told_apart_are_null(spark):
    rows = [(a, s, 4 if s == 1 else 3, h, b, y) for a, s, _, h, b, y in invented(0.5)]
    found = yield_effects(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.estimate for r in found} == {None} and len(found) == 3 + 2 + 2 + 2
    alone = yield_effects(spark.createDataFrame([(i, 1, 1, h, b, y) for i, (_, _, _, h, b, y) in enumerate(invented(0.0))], SCHEMA))
    assert len(alone.collect()) == 1 + 1 + 2 + 2
    assert yield_effects(spark.createDataFrame([], SCHEMA)).count() == 4


def test_sample_has_one_row_per_coefficient(spark, sample_dir):
    found = jobs.yield_effects(spark, sample_dir).collect()
    assert len({(r.term, r.level) for r in found}) == len(found)
