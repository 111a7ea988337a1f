import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tambo.operators.keys import global_position, global_row_number, ntile
from tambo.operators.sequence import trailing_stats


def test_global_row_number_is_dense_and_partition_independent(spark):
    rows = [(f"f{random.Random(i).randint(0, 3)}", i * 7 % 1000 + (i // 1000) * 70000) for i in range(3000)]
    df = spark.createDataFrame(rows, "f string, r int").distinct()
    buckets = [("_bf", F.col("f")), ("_br", F.shiftright(F.col("r").cast("bigint"), 4))]
    a = global_row_number(df.repartition(7), ["f", "r"], buckets, "k").orderBy("k").collect()
    b = global_row_number(df.repartition(3, "r"), ["f", "r"], buckets, "k").orderBy("k").collect()
    expected = sorted((r.f, r.r) for r in df.collect())
    assert [(r.f, r.r) for r in a] == expected
    assert [r.k for r in a] == list(range(1, len(expected) + 1))
    assert [(r.f, r.r, r.k) for r in a] == [(r.f, r.r, r.k) for r in b]


def test_positions_are_dense_and_need_no_sort_of_the_rows(spark):
    rows = [(f, n) for f in "ba" for n in random.Random(f).sample(range(2, 400), 150)] + [("a", 1023), ("c", 63), ("c", 64)]
    numbered = global_position(spark.createDataFrame(rows, "f string, r int"), "f", "r", "k")
    assert [tuple(r) for r in numbered.orderBy("k").collect()] == [(*row, k) for k, row in enumerate(sorted(rows), 1)]
    assert "row_number" not in numbered._jdf.queryExecution().optimizedPlan().toString()


def test_ntile_matches_sql_ntile(spark):
    for n in (1, 3, 10, 11, 997):
        rows = [(i % 5 if n > 10 else 2, f"s{i % 3}", i) for i in range(n)]
        df = spark.createDataFrame(rows, "v int, s string, r int")
        order = ["v", "s", "r"]
        mine = ntile(df, 4, order, [("_b", F.col("v"))], "t")
        brute = df.withColumn("t", F.ntile(4).over(Window.orderBy(*order)))
        assert sorted(mine.collect()) == sorted(brute.collect())


def test_equal_values_fill_tiles_in_sql_sizes(spark):
    df = spark.createDataFrame([(50, i) for i in range(10)], "thi int, r int")
    sizes = ntile(df, 4, ["thi", "r"], [("_b", F.col("thi"))], "t").groupBy("t").count().orderBy("t").collect()
    assert [r["count"] for r in sizes] == [3, 3, 2, 2]


def test_trailing_values_equal_a_plain_window(spark):
    rng = random.Random(5)
    rows = [(0, rng.randint(1, 40), i, rng.randint(1, 900)) for i in range(400)]
    rows += [(k, rng.randint(1, 40), 1000 + i, rng.randint(1, 900)) for k in range(1, 30) for i in range(k % 7)]
    df = spark.createDataFrame(rows, "a int, d int, r int, v int")
    # One series holds most rows, so it spreads over several partitions.
    split = trailing_stats(df, "a", ["d", "r"], "v", lookback=4, min_rows=5)
    cols = ["a", "d", "r", "v", "previous_value", "trailing_sum", "trailing_count"]
    w = Window.partitionBy("a").orderBy("d", "r")
    brute = (
        df.withColumn("n", F.count("*").over(Window.partitionBy("a")))
        .where("n >= 5")
        .select("a", "d", "r", "v", F.lag("v").over(w).alias("previous_value"),
                F.sum("v").over(w.rowsBetween(-4, 0)).alias("trailing_sum"),
                F.count("v").over(w.rowsBetween(-4, 0)).alias("trailing_count"))
    )
    assert sorted(split.select(cols).collect()) == sorted(brute.select(cols).collect())
