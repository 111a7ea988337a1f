"""Lookup joins against dimension tables.

Joins carry no hints: Spark broadcasts a dimension whose known size allows it
and else shuffles, where adaptive execution splits a hot key. Range lookups
against the lactation-stage catalog, a fixed list of a few bands, become a
``CASE`` expression, so they cost no join at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def band_case(
    bands: DataFrame,
    value: Column,
    key: str,
    low: str,
    high: str,
    priority: str,
    result_type: str = "smallint",
) -> Column:
    """Key of the band holding ``value`` (inclusive bounds, null high is open).

    When bands overlap, the one with the highest ``priority`` wins; no match
    gives null. For fixed catalogs only, as their rows are read to the driver.
    """
    rows = bands.select(key, low, high, priority).collect()
    expr = None
    for row in sorted(rows, key=lambda r: r[priority], reverse=True):
        hit = value >= F.lit(row[low])
        if row[high] is not None:
            hit = hit & (value <= F.lit(row[high]))
        expr = F.when(hit, F.lit(row[key])) if expr is None else expr.when(hit, F.lit(row[key]))
    if expr is None:
        return F.lit(None).cast(result_type)
    return expr.cast(result_type)


def lookup_key(
    rows: DataFrame,
    dim: DataFrame,
    on: Sequence[tuple[str, str]],
    key: str,
    alias: str,
) -> DataFrame:
    """Left-join ``dim``'s ``key`` onto ``rows`` as ``alias``, matching rows[left] == dim[right]."""
    renamed = dim.select(F.col(key).alias(alias), *[F.col(right).alias(f"_k_{left}") for left, right in on])
    cond = [rows[left] == renamed[f"_k_{left}"] for left, _ in on]
    return rows.join(renamed, cond, "left").drop(*[f"_k_{left}" for left, _ in on])
