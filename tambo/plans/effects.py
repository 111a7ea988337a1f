"""Effects of lactation stage, pen and heat on yield, each with the others held fixed.

A linear mixed model of the litres of every control: a mean for each lactation stage, a difference for each
management group from the largest one, and slopes for the temperature-humidity index of the control day and of
the day before. Controls of one animal are alike, so each animal has a random level of its own.

The model is fitted by restricted maximum likelihood from sums. An animal enters the likelihood through its
number of controls and its column sums alone, and animals with equally many controls enter together. So
Spark adds up products of column sums by number of controls, and the driver receives a few numbers for each
pair of coefficients, however many controls there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOPES = ("thi", "thi_previous_day")
YIELD = "total_milk_liters"
RESULT = "term string, level int, estimate double, std_error double"
NO_VARIANCE = 1e-6  # of the residual variance; an animal variance below it counts as none
FULL_RANK = 1e-10  # least eigenvalue of the columns' correlations
RATIOS = np.concatenate([[0.0], np.logspace(-7, 7, 113)])  # animal to residual variance, tried first
HALVINGS = 80


@dataclass
class Sums:
    """Products of the model's columns, yield last: over all controls, and of animals' sums by number of controls."""

    products: np.ndarray
    controls: np.ndarray  # different numbers of controls an animal has
    animals: np.ndarray  # how many animals have them
    by_animal: np.ndarray  # their summed products

    def weighed(self, weights: np.ndarray) -> np.ndarray:
        return np.tensordot(weights, self.by_animal, axes=1)


@dataclass
class Fit:
    estimates: np.ndarray
    covariance: np.ndarray
    residual_variance: float
    criterion: float  # twice the negative restricted log likelihood, up to a constant
    slope: float  # of the criterion over the variance ratio


def fit(sums: Sums, ratio: float) -> Fit:
    """The best coefficients if the animals' variance is ``ratio`` times the residual one."""
    grown = 1 + sums.controls * ratio
    products = sums.products - sums.weighed(ratio / grown)
    left, right = products[:-1, :-1], products[:-1, -1]
    inverse = np.linalg.inv(left)
    estimates = inverse @ right
    rows = (sums.controls * sums.animals).sum() - len(estimates)
    rest = products[-1, -1] - right @ estimates
    change = sums.weighed(1 / grown**2)
    misfit = np.append(-estimates, 1)
    criterion = rows * np.log(rest) + (sums.animals * np.log(grown)).sum() + np.linalg.slogdet(left)[1]
    slope = (sums.animals * sums.controls / grown).sum() - np.trace(inverse @ change[:-1, :-1])
    slope -= rows * (misfit @ change @ misfit) / rest
    return Fit(estimates, inverse * rest / rows, rest / rows, criterion, slope)


def best_ratio(sums: Sums) -> float:
    """The variance ratio of greatest restricted likelihood: the best of a wide range, then refined by bisection."""
    place = int(np.argmin([fit(sums, ratio).criterion for ratio in RATIOS]))
    low, high = RATIOS[max(place - 1, 0)], RATIOS[min(place + 1, len(RATIOS) - 1)]
    if fit(sums, low).slope >= 0:
        return low
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        low, high = (low, middle) if fit(sums, middle).slope > 0 else (middle, high)
    return (low + high) / 2


def has_full_rank(products: np.ndarray, rows: int) -> bool:
    scale = np.sqrt(np.diag(products))
    if rows <= len(products) or not scale.all():
        return False
    return np.linalg.eigvalsh(products / np.outer(scale, scale))[0] > FULL_RANK


def column_sums(fact: DataFrame, levels: dict[tuple[str, int], int], means: dict[str, float]) -> Sums:
    """Gather the products of the model's columns, which ``levels`` numbers, slopes and yield after them."""
    size = len(levels) + len(SLOPES) + 1
    numbers = {c: F.create_map(*[F.lit(x) for (term, level), n in levels.items() if term == c for x in (level, n)])
               for c in ("stage", "management") if any(term == c for term, _ in levels)}
    values = [(F.col(c).cast("double") - means[c]).alias(c) for c in SLOPES] + [F.col(YIELD).cast("double").alias(YIELD)]
    rows = fact.select(
        "sheep_key", numbers["stage"][F.col("lactation_stage_key").cast("int")].alias("stage"),
        (numbers["management"][F.col("management_key")] if "management" in numbers else F.lit(None).cast("int")).alias("management"),
        *values,
    )
    numeric = [*SLOPES, YIELD]
    first = len(levels)
    squares = [(a, b) for i, a in enumerate(numeric) for b in numeric[i:]]
    cells = rows.groupBy("stage", "management").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in numeric],
        *[F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in squares])
    products = np.zeros((size, size))
    for cell in cells.collect():  # one for each stage and management group
        marks = [m for m in (cell.stage, cell.management) if m is not None]
        for mark in marks:
            products[mark, marks] += cell.n
            for number, name in enumerate(numeric, first):
                products[mark, number] += cell[name]
                products[number, mark] += cell[name]
        for a, b in squares:
            i, j = first + numeric.index(a), first + numeric.index(b)
            products[i, j] += cell[f"{a}*{b}"]
            products[j, i] = products[i, j]

    entry = F.array(
        F.struct(F.col("stage").alias("column"), F.col("n").cast("double").alias("value")),
        F.struct(F.col("management").alias("column"), F.col("n").cast("double").alias("value")),
        *[F.struct(F.lit(n).alias("column"), F.col(c).alias("value")) for n, c in enumerate(numeric, first)])
    by_animal = (
        rows.groupBy("sheep_key", "stage", "management")
        .agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in numeric])
        .select("sheep_key", "n", F.explode(entry).alias("e")).where("e.column IS NOT NULL")
        .groupBy("sheep_key", "e.column").agg(F.sum("e.value").alias("value"), F.sum("n").alias("n"))
        .groupBy("sheep_key").agg(F.max("n").alias("controls"), F.collect_list(F.struct("column", "value")).alias("sums"))
    )  # an animal has one sum for each column at most
    pairs = by_animal.select("controls", "sums", F.explode("sums").alias("a")).select(
        "controls", "a", F.explode("sums").alias("b")).where("a.column <= b.column")
    found = pairs.groupBy("controls", F.col("a.column").alias("i"), F.col("b.column").alias("j")).agg(
        F.count(F.lit(1)).alias("animals"), F.sum(F.col("a.value") * F.col("b.value")).alias("total")).collect()
    controls = np.array(sorted({r.controls for r in found}))
    places = {n: place for place, n in enumerate(controls.tolist())}
    animals, totals = np.zeros(len(controls)), np.zeros((len(controls), size, size))
    for r in found:
        totals[places[r.controls], [r.i, r.j], [r.j, r.i]] = r.total
        if r.i == r.j == size - 1:
            animals[places[r.controls]] = r.animals
    return Sums(products, controls.astype(float), animals, totals)


def yield_effects(fact: DataFrame) -> DataFrame:
    """One row per coefficient: ``term``, ``level`` (a key, 0 for slopes), ``estimate`` in litres, ``std_error``.

    ``stage`` rows are means at average heat in the reference group, the management group with most rows, whose
    difference is 0 without error; ``thi`` and ``thi_previous_day`` are litres per point. Two more rows give
    the variances between animals and between controls of one animal. If the data can't tell the effects apart,
    all figures are null; an empty fact has only the rows of slopes and variances.
    """
    spark = fact.sparkSession
    stages = sorted(r[0] for r in fact.select("lactation_stage_key").distinct().collect())
    groups = {r.management_key: r["count"] for r in fact.groupBy("management_key").count().collect()}
    reference = min(groups, key=lambda key: (-groups[key], key), default=None)
    terms = [("stage", s) for s in stages] + [("management", g) for g in sorted(groups) if g != reference]
    levels = {term: number for number, term in enumerate(terms)}
    terms += [(slope, 0) for slope in SLOPES]
    variances = ("animal_variance", "residual_variance")
    rows = [(*term, None, None) for term in terms] + [(name, 0, None, None) for name in variances]
    if stages:
        means = fact.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in SLOPES]).first().asDict()
        sums = column_sums(fact, levels, means)
        if has_full_rank(sums.products[:-1, :-1], sum(groups.values())):
            ratio = best_ratio(sums)
            ratio = ratio if ratio >= NO_VARIANCE else 0.0
            found = fit(sums, ratio)
            errors = np.sqrt(np.diag(found.covariance))
            rows = [(*term, float(e), float(s)) for term, e, s in zip(terms, found.estimates, errors, strict=True)]
            rows += [(variances[0], 0, float(ratio * found.residual_variance), None),
                     (variances[1], 0, float(found.residual_variance), None)]
    if reference is not None:
        rows.append(("management", reference, 0.0 if rows[0][2] is not None else None, None))
    return spark.createDataFrame(rows, RESULT)
