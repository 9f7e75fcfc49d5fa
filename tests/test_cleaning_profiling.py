"""Parsing, type detection, cleaning and profiling on small hand-made tables."""

import datetime as dt

import pytest

from quarry.errors import QuarryError
from quarry.functions.parsing import parse_boolean, parse_date, parse_number
from quarry.operators import cleaning as cl
from quarry.operators import profiling as pr
from quarry.operators import stats as st


def texts(spark, values, name="a"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def column(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_numbers_in_both_styles(spark):
    df = texts(spark, ["R$ 1.234,56", "1.234", "1,234.56", "-45,90", "US$ 5", "nan", "inf", "+inf", "1_000", "-", ""])
    assert column(df, parse_number("a")) == [1234.56, 1.234, 1.23456, -45.9, None, None, None, None, None, None, None]


def test_dates_with_one_format(spark):
    df = texts(spark, ["02/01/2026", "2/1/2026", "31/02/2024", "2024-03-05", " 5/3/99 ", "05/03/68"])
    assert column(df, parse_date("a", "%d/%m/%Y")) == [dt.datetime(2026, 1, 2), dt.datetime(2026, 1, 2), None,
                                                       None, None, None]
    assert column(df, parse_date("a", "%d/%m/%y"))[4:] == [dt.datetime(1999, 3, 5), dt.datetime(2068, 3, 5)]


def test_dates_with_time_under_another_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = texts(spark, ["2018-11-04 00:30:00", "4/11/2018 0:30:0", "2024-01-05 24:00:00"])
        assert column(df, parse_date("a", "%Y-%m-%d %H:%M:%S")) == [dt.datetime(2018, 11, 4, 0, 30), None, None]
        assert column(df, parse_date("a", "%d/%m/%Y %H:%M:%S"))[1] == dt.datetime(2018, 11, 4, 0, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_boolean_words(spark):
    df = texts(spark, [" SIM ", "não", "talvez", "1", "0", "", None, "Yes\t"])
    assert column(df, parse_boolean("a")) == [True, False, None, True, False, None, None, True]


def test_clean_converts_then_fills_with_the_median(spark):
    df = texts(spark, ["1", "3", "x"], "amount")
    data, log = cl.clean(df)
    assert sorted(column(data, "amount")) == [1.0, 2.0, 3.0]
    entries = [(r["step"], r["action"], r["count"]) for r in log.collect()]
    assert entries == [(1, "converted", 2), (2, "filled_missing", 1)]


def test_an_earlier_drop_changes_a_later_filler(spark):
    df = spark.createDataFrame([(None, 100), (1, 2), (2, None), (3, 4)], "a long, b long")
    data, log = cl.clean(df, options={"a": "drop"})
    assert sorted(data.collect()) == [(1, 2), (2, 3), (3, 4)]
    assert [(r["action"], r["column_name"], r["count"]) for r in log.collect()] == [
        ("dropped_rows", "a", 1), ("filled_missing", "b", 1)]


def test_duplicates_are_dropped_before_conversion_and_unknown_strategies_refused(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a ", 1)], "s string, n long")
    out, actions = cl.drop_duplicate_rows(df)
    assert out.count() == 2 and actions[0].count == 1
    with pytest.raises(QuarryError) as err:
        cl.clean(df, options={"n": "interpolate"})
    assert err.value.code == "unknown_strategy"


def test_contract_refuses_null_values_and_unreadable_dates(spark):
    bad = spark.createDataFrame([("2024-01-02", None), ("not-a-date", 1.0)], "date string, close double")
    with pytest.raises(QuarryError) as err:
        cl.enforce_contract(bad, "quotes")
    assert err.value.code == "contract_violation" and "close=1" in err.value.params["columns"]
    good = spark.createDataFrame([("2024-01-02", 1.0)], "Data string, VALOR double")
    assert [r["violations"] for r in cl.enforce_contract(good, "t").collect()] == [0, 0]


def test_missing_counts(spark):
    rows = pr.profile_missing(spark.createDataFrame([(10.0,), (20.0,), (30.0,), (None,)], "x double"))
    assert rows == [("x", 3, 1, 25.0)]
    assert pr.profile_missing(spark.createDataFrame([], "x double")) == [("x", 0, 0, 0.0)]


def test_numeric_statistics_interpolate_quartiles(spark):
    a = pr.profile_numeric(spark.createDataFrame([(v,) for v in (10.0, 20.0, 30.0, 40.0)], "x double"), ["x"])[0]
    assert (a[2], a[3]) == (25.0, 25.0)
    b = pr.profile_numeric(spark.createDataFrame([(float(v),) for v in range(1, 6)], "x double"), ["x"])[0]
    assert (b[7], b[8]) == (2.0, 4.0)
    c = pr.profile_numeric(spark.createDataFrame([(42.0,)], "x double"), ["x"])[0]
    assert c[4] is None


def test_date_range_in_whole_days(spark):
    df = texts(spark, ["2024-01-01", "2024-01-31", "2024-01-15"], "d")
    assert pr.profile_date(df, ["d"])[0][3] == 30


def test_zero_one_column_overridden_to_boolean(spark):
    df = spark.createDataFrame([(1,), (0,), (0,), (1,), (1,)], "f long")
    assert pr.profile_boolean(df, ["f"]) == [("f", 3, 2)]


def test_binary_and_identifier_flags(spark):
    flags = {r[0]: r for r in pr.column_flags(spark.createDataFrame(
        [(1, 1, 1000000, 1), (1, -1, 850000, 2), (0, 0, 500000, 3), (None, 1, None, 4)],
        "flag long, signed long, volume long, sector_id long"))}
    assert flags["flag"][5] is True and flags["signed"][5] is False
    assert flags["sector_id"][6] is True and flags["volume"][6] is False


def test_constant_column_has_no_correlation(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "x double, y double")
    rows = {(r["col_a"], r["col_b"]): r for r in st.correlation_matrix(df).collect()}
    assert rows[("x", "y")]["r"] is None and rows[("x", "x")]["r"] == 1.0 and rows[("y", "y")]["r"] is None


def test_trend_slope_is_per_day(spark):
    df = spark.createDataFrame([("2024-01-02", 10.0), ("2024-01-03", 11.0), ("2024-01-05", 13.0)],
                               "date string, value double")
    row = st.detect_trend(df, "date", "value").collect()[0]
    assert row["slope"] == pytest.approx(1.0) and row["direction"] == "rising" and row["points"] == 3
    with pytest.raises(QuarryError):
        st.detect_trend(df.limit(2), "date", "value")


def test_share_with_other_sums_to_the_total(spark):
    df = texts(spark, [f"v{i}" for i in range(10) for _ in range(2)], "label")
    rows = st.share_with_other(df, "label", 6).collect()
    assert len(rows) == 7 and sum(r["count"] for r in rows) == 20
    assert [r["value"] for r in rows if r["is_other"]] == ["other"]


def test_histogram_edges(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 5.0, 10.0)], "x double")
    rows = st.histogram(df, "x", 2).orderBy("bin").collect()
    assert [(r["bin"], r["count"]) for r in rows] == [(1, 1), (2, 2)]
    flat = st.histogram(spark.createDataFrame([(3.0,), (3.0,)], "x double"), "x", 20).collect()
    assert [(r["bin"], r["count"]) for r in flat] == [(1, 2)]


def test_boolean_counts_always_two_rows(spark):
    rows = st.boolean_counts(texts(spark, ["sim", "talvez"], "paid"), "paid").collect()
    assert sorted((r["value"], r["count"]) for r in rows) == [(False, 0), (True, 1)]


def test_distributed_quantiles_interpolate_like_the_exact_percentile(spark):
    from pyspark.sql import functions as F

    from quarry.operators.quantiles import exact_quantiles
    df = spark.range(0, 3001).select((F.col("id") % 3).alias("k"), ((F.col("id") * 7919) % 1009).cast("double").alias("x"))
    df = df.unionByName(spark.createDataFrame([(5, 10.0), (5, 20.0), (5, 30.0), (5, 40.0), (7, 42.0)], "k long, x double"))
    got = exact_quantiles(df.repartition(4), (0.25, 0.5, 0.75))
    want = {r["k"]: r["q"] for r in df.groupBy("k").agg(F.percentile("x", [0.25, 0.5, 0.75]).alias("q")).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k])
    assert got[5][1] == 25.0 and got[7] == [42.0, 42.0, 42.0]
    weighted = spark.createDataFrame([(1, 1.0, 2), (1, 2.0, 1), (1, 3.0, 2)], "k long, x double, w long")
    assert exact_quantiles(weighted, (0.5,), w="w")[1] == [2.0]


def test_quantiles_of_extreme_values_equal_a_sort(spark):
    import numpy as np

    from quarry.operators.quantiles import exact_quantiles
    rng = np.random.default_rng(4)
    groups = {
        1: rng.standard_normal(5000) * 10.0 ** rng.integers(-300, 300, 5000),
        2: np.nextafter(1.0, 2.0) * np.ones(7) + np.arange(7) * 2.0 ** -52,
        3: np.array([0.0, -0.0, 5e-324, -5e-324, 1.7e308, -1.7e308, 1.0]),
        4: np.append(np.zeros(2000), rng.lognormal(0, 3, 1000)),
        5: np.array([-np.inf, -3.0, 2.0, np.inf, np.inf]),
    }
    rows = [(k, float(x)) for k, xs in groups.items() for x in xs] + [(1, None), (6, None)]
    probs = (0.0, 0.1, 0.25, 0.5, 0.75, 1.0)
    got = exact_quantiles(spark.createDataFrame(rows, "k int, x double").repartition(5), probs)
    assert set(got) == set(groups)
    for k, xs in groups.items():
        ordered = np.sort(xs)
        for p, value in zip(probs, got[k]):
            at = p * (len(xs) - 1)
            low, high = ordered[int(np.floor(at))], ordered[int(np.ceil(at))]
            assert value == (low if low == high else pytest.approx(low * (1 - at % 1) + high * (at % 1), rel=1e-12) if at % 1 else low)
