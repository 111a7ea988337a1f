from decimal import Decimal

from pyspark.sql import functions as F

from tambo.functions.parsing import parse_date, parse_integer, parse_measure
from tambo.functions.text import normalize_label, strip_ws


def _parse(spark, values, parser):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    p = parser(F.col("raw"))
    return [(r.value, r.valid) for r in df.select(p.value.alias("value"), p.valid.alias("valid")).collect()]


def test_measures_accept_commas_padding_and_exponents(spark):
    got = _parse(spark, [" 2,5 ", "1e3", None, "\t0,50 ", "2.00005"], parse_measure)
    assert got == [
        (Decimal("2.5000"), True),
        (Decimal("1000.0000"), True),
        (None, True),
        (Decimal("0.5000"), True),
        (Decimal("2.0001"), True),
    ]


def test_plain_cells_are_read_like_padded_ones(spark):
    """A cell gives the same value whether it is read as it is or has to be stripped first."""
    texts = ["7", "-7", "+7", "007", "7.0", "7.", ".5", "1e2", "-0", "9" * 18, "9" * 19, "1.0000000001", "5\x7f", "x", "",
             "2024-02-29", "2023-02-29", "2024-2-9", "2024-02", "0001-01-01", "2024-02-29 23:59:59", "2024-02-29T10"]
    for parser in (parse_measure, parse_integer, parse_date):
        assert _parse(spark, texts, parser) == _parse(spark, [f"\u2003{t}\u2003" for t in texts], parser)


def test_plain_cells_are_cast_before_they_are_stripped(spark):
    for parser in (parse_measure, parse_integer, parse_date):
        plan = spark.createDataFrame([], "raw string").select(parser(F.col("raw")).value)._jdf.queryExecution().analyzed().toString()
        assert 0 < plan.index("cast(raw") < plan.index("btrim(raw")


def test_measures_reject_non_numbers_and_overflow(spark):
    bad = ["1,234.5", " ", "1d", "NaN", "inf", "#VALUE!", "n/d", "2.5.1", "1000000", "999999.99995"]
    assert all(valid is False and value is None for value, valid in _parse(spark, bad, parse_measure))


def test_integers_need_whole_numbers(spark):
    got = _parse(spark, ["3,0", "45.0", "3.001", "100000.4", None, " "], parse_integer)
    assert got == [(3, True), (45, True), (None, False), (None, False), (None, True), (None, False)]


def test_blank_group_space_counts_as_missing(spark):
    got = _parse(spark, [" ", "-1", "x"], lambda c: parse_integer(c, blank_is_null=True))
    assert got == [(None, True), (-1, True), (None, False)]


def test_dates_use_iso_forms_only(spark):
    got = _parse(spark, ["2016-03-10 07:00:00", "2016-03-10", "2016-02-30", "10/03/2016", None], parse_date)
    assert [v.isoformat() if v else None for v, _ in got] == ["2016-03-10", "2016-03-10", None, None, None]
    assert [ok for _, ok in got] == [True, True, False, False, False]


def test_text_normalisation_strips_unicode_space(spark):
    df = spark.createDataFrame([(" FULL MOON\t",), ("Full Moon",), (" full moon ",)], "t string")
    rows = df.select(normalize_label("t").alias("n"), strip_ws("t").alias("s")).collect()
    assert [r.n for r in rows] == ["full moon", "full moon", "full moon"]
