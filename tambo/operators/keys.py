"""Dense positions over a declared order, without a single-partition sort.

``Window.orderBy`` with no partition moves every row into one task. Instead
rows are grouped into *buckets*: a coarsening of the sort order whose values
sort the same way as the rows they hold, and whose size has a known bound
(for example ``(source_file, sheet_row >> 16)`` holds at most 65,536 rows
when ``(source_file, sheet_row)`` is unique). Then:

1. count rows per bucket (map-side partial aggregation, a tiny shuffle);
2. turn the counts into start offsets with a two-level running sum over the
   bucket table, which is orders of magnitude smaller than the data;
3. number rows inside each bucket with ``row_number`` partitioned by the
   bucket, and add the offset.

The join in step 3 and the window share one hash partitioning on the bucket
columns, so the data shuffles once. The result depends only on the values, so
it is identical for any input partitioning and on every rerun or retry.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tambo.session import checkpoint_dir

SHIFT = 16  # bucket width 2**16 rows for integer row positions


_in_memory = ContextVar("bucket tables are held in memory", default=False)


@contextmanager
def buckets_in_memory() -> Iterator[None]:
    """Number rows without writing anything: bucket tables are persisted instead of checkpointed."""
    token = _in_memory.set(True)
    try:
        yield
    finally:
        _in_memory.reset(token)


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


OFFSET_RANGES = 64  # range partitions of the bucket table for the two-level running sum


def bucket_offsets(df: DataFrame, bucket_names: Sequence[str], ranges: int = OFFSET_RANGES,
                   kept: Sequence[Column] = ()) -> DataFrame:
    """Rows per bucket, the number of rows in all earlier buckets, and the named aggregates ``kept``.

    The bucket table is range-partitioned on the bucket order into at most
    ``ranges`` partitions. A running sum inside each partition and one over
    the per-partition totals (``ranges`` rows) give every bucket's start, so
    no task holds more than one range of the bucket table. The bucket table
    with its range numbers is checkpointed to the session's shared
    checkpoint folder, so both uses see one fixed assignment.
    """
    order = [F.col(b).asc_nulls_first() for b in bucket_names]
    counts = df.groupBy(*bucket_names).agg(F.count(F.lit(1)).alias("_bucket_rows"), *kept)
    ranged = counts.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id())
    if _in_memory.get():
        ranged = ranged.persist()
    else:
        checkpoint_dir(df.sparkSession)
        ranged = ranged.checkpoint(eager=True)
    totals = ranged.groupBy("_range").agg(F.sum("_bucket_rows").alias("_range_rows"))
    before_range = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    range_start = totals.select(
        "_range", F.coalesce(F.sum("_range_rows").over(before_range), F.lit(0)).alias("_range_start")
    )
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local_start", F.coalesce(F.sum("_bucket_rows").over(within), F.lit(0)))
    return local.join(F.broadcast(range_start), "_range").withColumn(
        "_bucket_start", F.col("_range_start") + F.col("_local_start")
    ).drop("_range", "_range_start", "_local_start")


def _attach(tagged: DataFrame, table: DataFrame, bucket_names: Sequence[str]) -> DataFrame:
    """Join per-bucket columns onto rows, treating null bucket values as equal."""
    renamed = table.select(*[F.col(b).alias(f"_o_{b}") for b in bucket_names],
                           *[c for c in table.columns if c not in bucket_names])
    cond = [tagged[b].eqNullSafe(renamed[f"_o_{b}"]) for b in bucket_names]
    return tagged.join(renamed, cond, "inner").drop(*[f"_o_{b}" for b in bucket_names])


def global_row_number(
    df: DataFrame,
    order: Sequence[str | Column],
    buckets: Sequence[tuple[str, Column]],
    name: str = "row_number",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add ``name`` = position 1..N of each row in ``order`` (ascending, nulls first).

    ``buckets`` are (name, expression) pairs that coarsen ``order``: sorting by
    the bucket values must never contradict sorting by ``order``. Ties in
    ``order`` are numbered arbitrarily, so make ``order`` unique for stable keys.
    If ``df`` costs much to compute, ``counted`` may name the rows it was made
    from, one for one; buckets are then counted there.
    """
    bucket_names = [b for b, _ in buckets]
    tagged = df.withColumns({b: e for b, e in buckets})
    source = tagged if counted is None else counted.withColumns({b: e for b, e in buckets})
    offsets = bucket_offsets(source, bucket_names).select(*bucket_names, "_bucket_start")
    joined = _attach(tagged, offsets, bucket_names)
    within = Window.partitionBy(*bucket_names).orderBy(*[c.asc_nulls_first() for c in _cols(order)])
    return joined.withColumn(name, (F.col("_bucket_start") + F.row_number().over(within)).cast("bigint")).drop(
        "_bucket_start", *bucket_names
    )


def global_position(df: DataFrame, series: str, place: str, name: str, counted: DataFrame | None = None) -> DataFrame:
    """Add ``name`` = position 1..N of each row by ``series``, then ``place``, without sorting the rows.

    ``place`` is an integer that is unique within its series. For every 64 places one number holds a bit for each
    that is taken, so a row's position is its block's start and the bits before its own. ``counted`` is as for
    :func:`global_row_number`.
    """
    block, bit = F.shiftright(F.col(place).cast("bigint"), 6), (F.col(place).cast("bigint").bitwiseAND(63)).cast("int")
    taken = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_taken")
    source = (df if counted is None else counted).withColumn("_block", block)
    offsets = bucket_offsets(source, [series, "_block"], kept=[taken]).drop("_bucket_rows")
    joined = _attach(df.withColumn("_block", block), offsets, [series, "_block"])
    earlier = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("bigint"), bit))
    before = F.bit_count(F.col("_taken").bitwiseAND(earlier))
    return joined.withColumn(name, (F.col("_bucket_start") + before + 1).cast("bigint")).drop("_bucket_start", "_taken", "_block")


def ntile_of_rank(rank0: Column, n: Column, tiles: int) -> Column:
    """Tile 1..``tiles`` of a zero-based rank among ``n`` rows, as SQL NTILE does.

    With q = n div tiles and r = n mod tiles, the first r tiles hold q + 1 rows.
    """
    q = F.floor(n / F.lit(tiles)).cast("bigint")
    r = n - q * F.lit(tiles)
    big = r * (q + 1)
    return F.when(rank0 < big, F.floor(rank0 / (q + 1)) + 1).otherwise(
        r + F.floor((rank0 - big) / F.when(q > 0, q)) + 1
    ).cast("int")


def ntile(
    df: DataFrame,
    tiles: int,
    order: Sequence[str | Column],
    buckets: Sequence[tuple[str, Column]],
    name: str = "tile",
) -> DataFrame:
    """Equal-count tiles over a global order, computed without one-partition windows.

    Only rows of buckets that straddle a tile boundary (at most ``tiles - 1``
    buckets) are numbered row by row; every other bucket lies inside a single
    tile, which its start offset already decides. So the row-level window
    touches at most (tiles - 1) * bucket-size rows, and a hot sort value cannot
    pile up in one task as long as the bucket keeps its size bound.
    """
    bucket_names = [b for b, _ in buckets]
    tagged = df.withColumns({b: e for b, e in buckets})
    offsets = bucket_offsets(tagged, bucket_names).withColumn("_n", F.lit(df.count()).cast("bigint"))
    spans = offsets.select(
        *bucket_names,
        "_bucket_start",
        "_n",
        ntile_of_rank(F.col("_bucket_start"), F.col("_n"), tiles).alias("_first_tile"),
        ntile_of_rank(F.col("_bucket_start") + F.col("_bucket_rows") - 1, F.col("_n"), tiles).alias("_last_tile"),
    )
    joined = _attach(tagged, spans, bucket_names)
    whole = joined.where(F.col("_first_tile") == F.col("_last_tile")).withColumn(name, F.col("_first_tile"))
    within = Window.partitionBy(*bucket_names).orderBy(*[c.asc_nulls_first() for c in _cols(order)])
    split = (
        joined.where(F.col("_first_tile") != F.col("_last_tile"))
        .withColumn("_rank0", F.col("_bucket_start") + F.row_number().over(within) - 1)
        .withColumn(name, ntile_of_rank(F.col("_rank0"), F.col("_n"), tiles))
        .drop("_rank0")
    )
    drop = [*bucket_names, "_bucket_start", "_n", "_first_tile", "_last_tile"]
    return whole.drop(*drop).unionByName(split.drop(*drop))
