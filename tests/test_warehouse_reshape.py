"""Warehouse views and audits, and JSON payload reshaping, on small hand-made tables."""

import datetime as dt
import json

from pyspark.sql import functions as F

from quarry.operators import constraints as cs
from quarry.operators import ingestion as ig
from quarry.operators import selection as sel
from quarry.operators import warehouse as wh


def test_positions_add_fees_and_drop_closed_ones(spark):
    types = spark.createDataFrame([(1, "buy", 1), (2, "sell", -1)], "transaction_type_id long, name string, direction long")
    ports = spark.createDataFrame([(7, "main")], "portfolio_id long, name string")
    schema = "ticker string, portfolio_id long, transaction_type_id long, quantity double, unit_price double, fees double"
    trades = spark.createDataFrame([("PETR4.SA", 7, 1, 100.0, 40.0, 5.0), ("PETR4.SA", 7, 2, 40.0, 41.5, 3.0)], schema)
    out = wh.positions(trades, types, ports).collect()
    assert [(r["portfolio"], r["quantity"], r["net_cost"]) for r in out] == [("main", 60.0, 2348.0)]
    closing = trades.unionByName(spark.createDataFrame([("PETR4.SA", 7, 2, 60.0, 42.0, None)], schema))
    assert wh.positions(closing, types, ports).count() == 0


def test_calendar_flags(spark):
    dates = spark.createDataFrame([(dt.date(2023, 12, 30),), (dt.date(2024, 1, 2),)], "date date")
    rows = {r["date"]: r for r in wh.calendar_dimension(dates).collect()}
    assert len(rows) == 4
    new_year = rows[dt.date(2024, 1, 1)]
    assert new_year["is_holiday"] and not new_year["is_business_day"] and new_year["day_of_week"] == 1
    sunday = rows[dt.date(2023, 12, 31)]
    assert sunday["day_of_week"] == 0 and not sunday["is_business_day"]
    assert rows[dt.date(2024, 1, 2)]["is_business_day"] and rows[dt.date(2024, 1, 2)]["half"] == 1


def test_key_audit_ignores_null_parts(spark):
    df = spark.createDataFrame([("A", "d1"), ("A", "d1"), ("A", None), ("A", None), ("B", "d1")],
                               "ticker string, date string")
    out = cs.duplicate_keys(df, ("ticker", "date"), "quotes").collect()
    assert [(r["key_value"], r["occurrences"]) for r in out] == [("A|d1", 2)]


def test_reference_audit_counts_orphan_rows(spark):
    child = spark.createDataFrame([("A",), ("Z",), ("Z",), (None,)], "ticker string")
    parent = spark.createDataFrame([("A",), ("A",)], "ticker string")
    out = cs.orphans(child, "ticker", parent, "ticker", "c.ticker -> p.ticker").collect()
    assert [(r["orphan_value"], r["rows"]) for r in out] == [("Z", 2)]


def test_rules_pass_when_unknown(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 1.0), (3.0, 1.0)], "high double, low double")
    rule = cs.Rule("quotes", "high >= low", "check", lambda: F.col("high") >= F.col("low"))
    out = cs.rule_violations(df, [rule]).collect()
    assert out[0]["violations"] == 1


def test_defaults_fill_only_omitted_columns(spark):
    from quarry.sources.tables import SCHEMAS
    batch = spark.createDataFrame([(1, None)], "transaction_id long, quantity double")
    row = cs.apply_defaults(batch, SCHEMAS["trades"], cs.DEFAULTS["trades"]).collect()[0]
    assert row["fees"] == 0.0 and row["quantity"] is None and row["ticker"] is None


def test_share_symbols(spark):
    df = spark.createDataFrame([(t,) for t in ["IBOV", "PETR4F", "ABC3", "PETRO3", "VALE3.SA", "vale3"]], "ticker string")
    assert [r["symbol"] for r in sel.filter_share_symbols(df).collect()] == ["VALE3"]


def chart(ts, closes, volumes=None):
    quote = {"open": closes, "high": closes, "low": closes, "close": closes, "volume": volumes or [None] * len(ts)}
    return json.dumps({"chart": {"result": [{"timestamp": ts, "indicators": {"quote": [quote]}}]}})


def _responses(spark, rows):
    schema = ("request_id long, endpoint string, subject string, attempt int, requested_at timestamp, "
              "status int, error_code string, body string")
    return spark.createDataFrame(rows, schema)


def test_load_is_all_or_nothing_per_ticker(spark):
    t = dt.datetime(2024, 1, 1)
    day = 1704153600
    resp = _responses(spark, [
        (1, "chart", "OK", 1, t, 200, None, chart([day, day + 86400], [1.0, 2.0])),
        (2, "chart", "DUP", 1, t, 200, None, chart([day, day + 60], [1.0, 2.0])),
        (3, "chart", "NONE", 1, t, 200, None, chart([day], [None])),
        (4, "chart", "FAIL", 1, t, 429, None, None),
        (5, "chart", "GONE", 1, t, 200, None, chart([day], [1.0])),
        (6, "chart", "OK", 2, t, 200, None, chart([day, day + 86400, day + 2 * 86400], [1.0, 2.0, 3.0]))])
    assets = spark.createDataFrame([(x,) for x in ["OK", "DUP", "NONE", "FAIL"]], "ticker string")
    decided, bars = ig.decide_tickers(assets, resp)
    got = {r["ticker"]: (r["status"], r["reason"], r["quotes"]) for r in decided.collect()}
    assert got == {"OK": ("loaded", None, 3), "DUP": ("rejected", "duplicate_key", 0),
                   "NONE": ("rejected", "no_quotes", 0), "FAIL": ("rejected", "fetch_failed", 0),
                   "GONE": ("rejected", "not_in_catalog", 0)}
    assert bars.count() == 3


def test_parallel_numbering_is_a_dense_global_order(spark):
    df = spark.range(0, 2000).select((F.col("id") * 7919 % 2003).alias("k")).repartition(5)
    rows = sel.number_rows(df, [F.col("k")]).collect()
    by_pos = sorted((r["position"], r["k"]) for r in rows)
    assert [p for p, _ in by_pos] == list(range(1, 2001))
    assert [k for _, k in by_pos] == sorted(r["k"] for r in rows)


def test_download_list_keeps_repeats_in_priority_order(spark):
    assets = spark.createDataFrame([("B1", "x", "s", "b3", 2), ("B0", "x", "s", "b3", 1), ("S0", "x", "s", "sp500", 1),
                                    ("B1", "y", "t", "sp500", 2), ("D0", "x", "s", "default", 1)],
                                   "ticker string, name string, sector string, catalog string, catalog_position long")
    out = [(r["order"], r["catalog"], r["ticker"]) for r in sel.build_universe(assets).orderBy("order").collect()]
    assert out == [(1, "b3", "B0"), (2, "b3", "B1"), (3, "sp500", "S0"), (4, "sp500", "B1")]
    assert [r["ticker"] for r in sel.build_universe(assets, limit=1).collect()] == ["B0"]


def test_asset_views_name_every_dimension(spark):
    """Exchange X has as many listings in both countries, so the first by name counts."""
    schema = "ticker string, name string, type string, sector string, country string, currency string, exchange string"
    catalog = spark.createDataFrame([
        ("AAA3", " Alfa ", "stock", "Banks", "brazil", "BRL", "X"), ("BBB3", "Beta", "stock", "Mines", "USA", "USD", "X"),
        ("CCC11", "Gama", wh.REIT_TYPE, "Malls", "Brasil", "BRL", "Y"), ("DDD", None, "stock", None, None, None, None)], schema)
    macro = spark.createDataFrame([("Banks", "Finance"), ("Malls", "Property"), ("Other", "Finance")], "sector string, macro_sector string")
    full = wh.assets_full(wh.asset_snowflake(catalog, macro))
    assert sorted(map(tuple, full.drop("status", "isin").collect())) == [
        ("AAA3", " Alfa ", "stock", "Banks", "Finance", "X", "Brasil", "BRL", "Alfa", None),
        ("BBB3", "Beta", "stock", "Mines", None, "X", "Brasil", "BRL", "Beta", None),
        ("CCC11", "Gama", "FII", "Malls", "Property", "Y", "Brasil", "BRL", "Gama", "Malls"),
        ("DDD", None, "stock", None, None, None, None, None, None, None)]
    flat = {r.ticker: tuple(r)[1:] for r in wh.assets_flat(full).collect()}
    assert flat["BBB3"] == ("Beta", "stock", "Brasil", "BRL", "Mines", "X") and flat["DDD"] == (None, "stock", *[None] * 4)
    assert wh.assets_full(wh.asset_snowflake(catalog)).where("macro_sector IS NOT NULL").isEmpty()
