"""Parameter variants of the warehouse jobs: searches, bulk-load audits and parameterised scans."""

import os

from pyspark.sql import functions as F

from quarry.plans import market, warehouse
from quarry.sources.connectors import sql_over_files
from quarry.sources.tables import read_table


def test_search_ignores_case_and_the_empty_query_keeps_every_row(spark, sf001):
    panel = market.price_panel_job(spark, sf001)
    everything = market.search_assets_job(spark, sf001, query="")
    assert everything.count() == panel.count()
    upper = sorted(market.search_assets_job(spark, sf001, query="SA").collect())
    lower = sorted(market.search_assets_job(spark, sf001, query="sa").collect())
    assert upper == lower and len(upper) > 0
    assets = read_table(spark, sf001, "assets")
    sectors = {r["ticker"] for r in assets.where(F.lower("sector").contains("fin")).collect()}
    for r in market.search_assets_job(spark, sf001, query="FIN").select("ticker").distinct().collect():
        assert "fin" in r["ticker"].lower() or r["ticker"] in sectors


def test_filters_with_both_lists_empty_keep_tickers_missing_from_the_catalog(spark, data_root):
    base = os.path.join(data_root, "odd")
    kept = market.filter_by_attributes_job(spark, base, countries=(), sectors=())
    assert kept.count() == market.price_panel_job(spark, base).count()


def test_bulk_load_audit_skips_references(spark, sf001):
    full = warehouse.validate_warehouse(spark, sf001)
    bulk = warehouse.validate_warehouse(spark, sf001, check_references=False)
    assert {r["check_type"] for r in bulk.collect()} == {"unique", "rule"}
    assert bulk.count() == full.where(F.col("check_type") != "foreign").count()


def test_parameterised_scan_of_one_ticker(spark, sf001):
    got = sql_over_files(spark, sf001, "SELECT ticker, date, close FROM quotes WHERE ticker = :ticker",
                         {"ticker": "PBOV11.SA"})
    want = read_table(spark, sf001, "quotes").where(F.col("ticker") == "PBOV11.SA").select("ticker", "date", "close")
    assert sorted(got.collect()) == sorted(want.collect())
