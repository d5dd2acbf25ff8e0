"""Hand-sized edge cases of the operators, on rows the tests build (all values made up)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from civitas.functions import columns as C
from civitas.operators import profiling as PR
from civitas.operators import relational as R
from civitas.operators import stats as ST

HIST = "row_id bigint, ein string, tax_yr int, ntee_code_nccs string, ntee_description_nccs string"


def test_latest_with_and_without_ties(spark):
    df = spark.createDataFrame([(1, "1", 2016), (2, "1", 2017), (3, "1", 2017), (4, None, 2018), (5, "2", None)],
                               "row_id bigint, ein string, tax_yr int")
    assert sorted(r.row_id for r in R.latest_with_ties(df).collect()) == [2, 3]
    assert [r.row_id for r in R.latest_per_key(df).collect()] == [2]


def test_reporting_then_latest_keeps_older_nonzero(spark):
    df = spark.createDataFrame([(1, "1", 2016, 5), (2, "1", 2017, 0), (3, "1", 2018, None)],
                               "row_id bigint, ein string, tax_yr int, volunteer_tot_ct bigint")
    assert [r.row_id for r in R.latest_per_key(R.reporting(df)).collect()] == [1]


def test_backfill_picks(spark):
    hist = spark.createDataFrame([(1, "9", 2015, "A20", "a"), (2, "9", 2016, "B30", "b"), (3, "9", 2017, "A20", "a"),
                                  (4, "9", 2018, None, "x"), (5, "8", 2018, "C10", None)], HIST)
    got = {p: R.pick_code_pair(hist, pick=p).where("ein = '9'").first()["ntee_code_nccs"] for p in ("first", "last", "newest")}
    assert got == {"first": "A20", "last": "B30", "newest": "A20"}
    assert R.pick_code_pair(hist, pick="last").where("ein = '8'").count() == 0


def test_coalesce_from_lookup_takes_last_row_even_null(spark):
    df = spark.createDataFrame([("9", None), ("7", "K")], "ein string, ntee_code_nccs string")
    hist = spark.createDataFrame([(1, "9", 2015, "B30", "b"), (2, "9", 2016, None, None)], HIST)
    out = {r.ein: r.ntee_code_nccs for r in R.coalesce_from_lookup(df, hist, "ein", "ntee_code_nccs").collect()}
    assert out == {"9": None, "7": "K"}


def test_union_prefer_first(spark):
    nj = spark.createDataFrame([(1, "5", 2015)], "row_id bigint, ein string, tax_yr int")
    ny = spark.createDataFrame([(0, "5", 2017)], "row_id bigint, ein string, tax_yr int")
    assert R.union_prefer_first([nj, ny], "ein").first()["tax_yr"] == 2015


def test_flags_and_years(spark):
    df = spark.createDataFrame([("X", "yes", 2016, None), ("false", "YES", 2016, 0), ("", "no", 2016, 2030),
                                (None, None, 2016, 1994), (None, None, 2016, 1194)],
                               "f string, t string, tax_yr int, formed int")
    rows = df.select(C.truthy_flag("f").alias("a"), C.equals_flag("t", "yes").alias("b"),
                     (F.lit(2018) - C.repair_year("formed", "tax_yr")).alias("age")).collect()
    assert [r.a for r in rows] == [True, True, False, False, False]
    assert [r.b for r in rows] == [1, 0, 0, 0, 0]
    assert [r.age for r in rows] == [2, 2, 2, 24, 824]


def test_one_hot_codes(spark):
    df = spark.createDataFrame([("B20",), (None,), ("Z99",), ("9AB",), ("c11",)], "code string")
    rows = df.select(C.one_hot_codes("code")).collect()
    hot = [[k for k, v in r.asDict().items() if v == 1] for r in rows]
    assert hot == [["code_B"], ["code_Z"], ["code_Z"], ["code_Z"], ["code_C"]]


def test_volunteer_band_is_right_closed(spark):
    df = spark.createDataFrame([(v,) for v in [0, 10, 11, 50, 100, 5000, 5001, -3]], "v bigint")
    assert [r.s for r in df.select(C.volunteer_band("v").alias("s")).collect()] == [None, 1, 2, 2, 3, 4, 5, None]


def test_exact_quantiles_both_paths(spark, monkeypatch):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 10]], "v double")
    assert ST.quantiles(df, "v", [0.9]) == [pytest.approx(7.6)]
    big = spark.range(0, 20_000).select(((F.col("id") * 7919) % 20_011).cast("double").alias("v"))
    expected = ST.quantiles(big, "v", [0.01, 0.5, 0.99])
    monkeypatch.setattr(ST, "DISTINCT_LIMIT", 10)
    bracketed = ST._bracketed(big.select(F.col("v")), big.count(), [0.01, 0.5, 0.99])
    assert bracketed == pytest.approx(expected)


def test_quantiles_with_a_known_row_bound(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 10]] + [(None,), (float("nan"),)], "v double")
    assert ST.quantiles(df, "v", [0.1, 0.9], rows_bound=6) == ST.quantiles(df, "v", [0.1, 0.9])
    empty = df.where("v > 100")
    assert ST.quantiles(empty, "v", [0.5], rows_bound=6) == ST.quantiles(empty, "v", [0.5]) == [None]


def test_trims(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5]], "v double")
    assert [r.v for r in ST.trim_band(df, "v", 0.25, 0.75).collect()] == [3.0]
    const = spark.createDataFrame([(2.0,)] * 4, "v double")
    assert ST.trim_tail(const, "v", 0.99).count() == 0


def test_histogram_constant_and_edges(spark):
    df = spark.createDataFrame([(0.0, 7.0), (5.0, 7.0), (10.0, 7.0)], "a double, b double")
    h = {(r.column_name, r.bin): r.rows for r in PR.histogram(df, ["a", "b"]).collect()}
    assert [h[("a", i)] for i in range(1, 11)] == [1, 0, 0, 0, 0, 1, 0, 0, 0, 1]
    assert h[("b", 6)] == 3 and sum(h[("b", i)] for i in range(1, 11)) == 3


def test_correlation_null_for_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 7.0, 5.0)], "a double, b double, c double")
    m = {(r.col_a, r.col_b): r.corr for r in PR.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert m[("a", "c")] is None and m[("a", "a")] == pytest.approx(1.0)
    assert m[("a", "b")] == pytest.approx(m[("b", "a")])


def test_results_survive_repartition(spark, sf001):
    from civitas.plans import filings as P

    a = sorted(map(str, P.volunteers_by_category(spark, sf001).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(map(str, P.volunteers_by_category(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    assert not math.isnan(len(a))
