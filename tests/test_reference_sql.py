"""Every job with reference SQL returns the same rows as DuckDB does over the same tables."""

import pytest

from quarry.plans import (exploration, ingest, market, pipelines, profiles, reference_sql,
                          reference_sql_names, warehouse)

from .compare import assert_same_rows, duck_over

JOBS = {
    "rank_assets": market.rank_assets_job,
    "score_assets": market.score_assets_job,
    "price_panel": market.price_panel_job,
    "benchmark_series": market.benchmark_series_job,
    "filter_period": market.filter_period_job,
    "pair_with_benchmark": market.pair_with_benchmark_job,
    "daily_returns": market.daily_returns_job,
    "latest_prices": market.latest_prices_job,
    "parse_booleans": exploration.parse_booleans_job,
    "parse_numbers": exploration.parse_numbers_job,
    "parse_dates": exploration.parse_dates_job,
    "drop_duplicate_rows": exploration.drop_duplicate_rows_job,
    "drop_missing": exploration.drop_missing_job,
    "fill_missing": exploration.fill_missing_job,
    "profile_missing": profiles.profile_missing_job,
    "profile_boolean": profiles.profile_boolean_job,
    "profile_category": profiles.profile_category_job,
    "profile_text": profiles.profile_text_job,
    "profile_numeric": profiles.profile_numeric_job,
    "category_counts": profiles.category_counts_job,
    "boolean_counts": profiles.boolean_counts_job,
    "share_with_other": profiles.share_with_other_job,
    "top_values": profiles.top_values_job,
    "preview": profiles.preview_job,
    "histogram": profiles.histogram_job,
    "detect_trend": profiles.detect_trend_job,
    "trend_per_ticker": profiles.trend_per_ticker_job,
    "correlation_matrix": profiles.correlation_matrix_job,
    "time_series": profiles.time_series_job,
    "profile_date": profiles.profile_date_job,
    "flag_binary": profiles.flag_binary_job,
    "flag_identifier": profiles.flag_identifier_job,
    "flag_cardinality": profiles.flag_cardinality_job,
    "elect_date_format": exploration.elect_date_format_job,
    "resolve_asset_labels": ingest.resolve_asset_labels_job,
    "unpack_indicator": ingest.unpack_indicator_job,
    "unpack_ohlcv": ingest.unpack_ohlcv_job,
    "load_with_rejects": ingest.load_with_rejects_job,
    "ingest_market_data": ingest.ingest_market_data_job,
    "extract_records": ingest.extract_records_job,
    "check_unique_keys": warehouse.check_unique_keys_job,
    "check_foreign_keys": warehouse.check_foreign_keys_job,
    "check_row_rules": warehouse.check_row_rules_job,
    "validate_warehouse": warehouse.validate_warehouse_job,
    "positions": warehouse.positions_job,
    "payout_income": warehouse.payout_income_job,
    "position_values": warehouse.position_values_job,
    "calendar_dimension": warehouse.calendar_dimension_job,
    "facet_values": market.facet_values_job,
    "filter_share_symbols": ingest.filter_share_symbols_job,
    "build_universe": ingest.build_universe_job,
    "normalize_constituents": ingest.normalize_constituents_job,
    "search_assets": market.search_assets_job,
    "filter_by_attributes": market.filter_by_attributes_job,
    "convert_currency": market.convert_currency_job,
    "sql_over_files": ingest.sql_over_files_job,
    "export_bi_dataset": ingest.export_bi_dataset_job,
    "sample_by_country": ingest.sample_by_country_job,
    "export_csv": ingest.export_csv_job,
    "enforce_contract": exploration.enforce_contract_job,
    "publish_validated": pipelines.publish_validated_job,
    "enrich_scores": market.enrich_scores_job,
    "top_per_sector": market.top_per_sector_job,
    "portfolio_holdings": market.portfolio_holdings_job,
    "portfolio_weights": market.portfolio_weights_job,
    "portfolio_totals": market.portfolio_totals_job,
    "sector_portfolio": market.sector_portfolio_job,
    "rank_extremes": market.rank_extremes_job,
    "score_reasons": market.score_reasons_job,
    "ranking_summary": market.ranking_summary_job,
    "rank_by_year": market.rank_by_year_job,
    "terminal_ranking": market.terminal_ranking_job,
}


def test_every_reference_sql_has_a_job():
    assert set(reference_sql_names()) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    if name not in reference_sql_names():
        pytest.skip("no reference SQL")
    base = f"{data_root}/{scale}"
    got = JOBS[name](spark, base)
    want = duck_over(base).execute(reference_sql(name)).fetchall()
    assert_same_rows(got.collect(), want)
