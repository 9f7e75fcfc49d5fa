"""Scoring and ranking on small hand-made price series."""

import datetime as dt
import math

import pytest

from quarry.errors import QuarryError
from quarry.operators import ranking as rk
from quarry.operators import timeseries as ts

START = dt.date(2024, 1, 1)


def business_days(n, start=START):
    days, d = [], start
    while len(days) < n:
        if d.weekday() < 5:
            days.append(d)
        d += dt.timedelta(days=1)
    return days


def paired(spark, prices, rate=0.0005, ticker="AAA", days=None):
    days = days or business_days(len(prices))
    rows = [(ticker, d, float(p), rate) for d, p in zip(days, prices)]
    return spark.createDataFrame(rows, "ticker string, date date, price double, rate double")


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_benchmark_compounds_over_return_days_only(spark):
    s = one(rk.score(paired(spark, [100.0] * 253)))
    assert s["days"] == 253
    assert s["benchmark_return"] == pytest.approx(1.0005 ** 252 - 1, rel=1e-12)
    assert s["total_return"] == pytest.approx(0.0, abs=1e-12)


def test_constant_growth_has_tiny_volatility_and_finite_sharpe(spark):
    prices = [100 * 1.001 ** i for i in range(300)]
    s = one(rk.score(paired(spark, prices)))
    assert s["volatility"] == pytest.approx(0.0, abs=1e-9)
    assert math.isfinite(s["sharpe"]) and s["sharpe"] > 0
    assert s["total_return"] == pytest.approx(1.001 ** 299 - 1, rel=1e-9)


def test_alternating_prices_lose_to_the_benchmark(spark):
    prices = [100 * (1.1 if i % 2 else 1.0) for i in range(300)]
    s = one(rk.score(paired(spark, prices)))
    assert s["excess_return"] < 0 and s["sharpe"] < 0


def test_drawdown_from_running_peak(spark):
    s = one(rk.score(paired(spark, [100, 200, 150, 210])))
    assert s["max_drawdown"] == pytest.approx(-0.25)


def test_rsi_is_100_for_a_flat_series_and_undefined_below_the_window(spark):
    assert one(rk.score(paired(spark, [50.0] * 15)))["rsi"] == 100.0
    assert one(rk.score(paired(spark, [50.0 + i for i in range(14)])))["rsi"] is None


def test_rsi_matches_wilder_smoothing_seeded_by_the_first_change(spark):
    prices = [44, 44.3, 44.1, 44.5, 43.9, 44.6, 45.2, 45.0, 45.8, 46.1, 45.7, 46.4, 46.2, 45.6, 46.3, 46.9, 47.2]
    changes = [b - a for a, b in zip(prices, prices[1:])]
    gain = loss = None
    for c in changes:
        g, l_ = max(c, 0.0), max(-c, 0.0)
        gain = g if gain is None else (13 * gain + g) / 14
        loss = l_ if loss is None else (13 * loss + l_) / 14
    want = 100 - 100 / (1 + gain / loss)
    assert one(rk.score(paired(spark, prices)))["rsi"] == pytest.approx(want, rel=1e-12)


def test_above_trend_needs_fifty_days(spark):
    rising = [100 + i for i in range(60)]
    assert one(rk.score(paired(spark, rising)))["above_trend"] is True
    assert one(rk.score(paired(spark, rising[:49])))["above_trend"] is False


def test_zero_previous_price_nulls_the_risk_numbers(spark):
    s = one(rk.score(paired(spark, [10, 0, 5, 6])))
    assert s["total_return"] is None and s["sharpe"] is None and s["volatility"] is None
    assert s["benchmark_return"] is not None


def test_benchmark_starting_late_limits_the_paired_days(spark):
    days = business_days(300)
    prices = spark.createDataFrame([("AAA", d, 100.0 + i) for i, d in enumerate(days)],
                                   "ticker string, date date, price double")
    bench = spark.createDataFrame([(d, 0.0005) for d in days[40:]], "date date, rate double")
    s = one(rk.score(ts.pair_with_benchmark(prices, bench)))
    assert s["days"] == 260


def test_short_histories_are_left_out_and_alone_are_an_error(spark):
    short = paired(spark, [10, 11, 12, 13, 14], ticker="NEW")
    with pytest.raises(QuarryError) as err:
        rk.rank_checked(rk.score(short))
    assert err.value.code == "ranking_history_too_short"
    both = short.unionByName(paired(spark, [100 + i for i in range(70)], ticker="OLD"))
    assert [r["ticker"] for r in rk.rank(rk.score(both)).collect()] == ["OLD"]


def _ranked_scores(spark, n):
    rows = [(f"T{i:02d}", 100, 0.0, 0.0, 0.0, 0.1, float(n - i), -0.1, 50.0, False) for i in range(1, n + 1)]
    schema = ("ticker string, days bigint, total_return double, benchmark_return double, excess_return double, "
              "volatility double, sharpe double, max_drawdown double, rsi double, above_trend boolean")
    return spark.createDataFrame(rows, schema)


def test_extremes_take_both_ends_in_rank_order(spark):
    out = sorted((r["rank"], r["ticker"]) for r in rk.rank_extremes(_ranked_scores(spark, 10), 4).collect())
    assert [r for r, _ in out] == [1, 2, 9, 10]
    six = rk.rank_extremes(_ranked_scores(spark, 6), 8).collect()
    assert sorted(r["rank"] for r in six) == [1, 2, 3, 4, 5, 6]


def test_ties_go_to_the_lower_ticker_and_null_sharpe_sorts_last(spark):
    rows = [("B", 100, None, 0.0, None, None, 1.0, 0.0, None, False),
            ("A", 100, None, 0.0, None, None, 1.0, 0.0, None, False),
            ("C", 100, None, 0.0, None, None, None, 0.0, None, False)]
    schema = ("ticker string, days bigint, total_return double, benchmark_return double, excess_return double, "
              "volatility double, sharpe double, max_drawdown double, rsi double, above_trend boolean")
    out = [r["ticker"] for r in rk.rank(spark.createDataFrame(rows, schema)).collect()]
    assert out == ["A", "B", "C"]


def test_reasons_are_ordered_with_display_parameters(spark):
    s = rk.score(paired(spark, [100 * 1.002 ** i for i in range(80)]))
    reasons = rk.score_reasons(s).orderBy("position").collect()
    assert [r["position"] for r in reasons] == list(range(1, len(reasons) + 1))
    assert reasons[0]["code"] == "reason_beat_benchmark" and reasons[0]["param_value"].endswith("%")
    assert reasons[3]["code"] == "reason_above_trend" and reasons[3]["param_value"] == "50"
    assert reasons[4]["code"] == "reason_overbought" and reasons[4]["param_value"] == "100"


def test_price_panel_keeps_the_latest_delivery_even_when_lower(spark):
    rows = [("AAA", "2024-01-02", 10.0, dt.datetime(2024, 1, 2, 10)),
            ("AAA", "2024-01-02", 9.0, dt.datetime(2024, 1, 5, 10)),
            ("AAA", "2024-02-30", 11.0, dt.datetime(2024, 1, 5, 10)),
            ("AAA", "2024-01-03", None, dt.datetime(2024, 1, 5, 10))]
    quotes = spark.createDataFrame(rows, "ticker string, date string, close double, loaded_at timestamp")
    out = ts.price_panel(quotes).collect()
    assert [(r["date"], r["price"]) for r in out] == [(dt.date(2024, 1, 2), 9.0)]


def test_missing_panel_column_is_refused_from_the_schema(spark):
    quotes = spark.createDataFrame([("AAA", "2024-01-02")], "ticker string, date string")
    with pytest.raises(QuarryError) as err:
        ts.price_panel(quotes)
    assert err.value.code == "ranking_missing_column"


def test_scores_do_not_depend_on_partitioning(spark, sf001):
    from quarry.plans import market
    a = sorted(market.score_assets_job(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(market.score_assets_job(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x["ticker"] == y["ticker"] and x["days"] == y["days"]
        assert (x["sharpe"] is None and y["sharpe"] is None) or x["sharpe"] == pytest.approx(y["sharpe"], rel=1e-9)


def test_ranking_plan_broadcasts_the_benchmark_and_stays_in_the_jvm(spark, sf001):
    from quarry.plans import market
    scores = market.load_scores(spark, sf001)
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "quotes" in line]
    assert scan and "ReadSchema: struct<ticker:string,date:string,close:double,loaded_at:timestamp>" in scan[0]
    assert "PushedFilters" in scan[0] and "IsNotNull(close)" in scan[0]


def test_filters_that_leave_no_eligible_ticker_are_an_error(spark, sf001):
    from quarry.plans import market
    with pytest.raises(QuarryError) as err:
        market.sector_portfolio(spark, sf001, countries=["Nowhere"])
    assert err.value.code == "ranking_history_too_short"
    picks, totals = market.sector_portfolio(spark, sf001)
    rows = picks.collect()
    assert rows and sum(r["weight"] for r in rows) == pytest.approx(100.0)
    assert totals.collect()[0]["asset_count"] == len(rows)
