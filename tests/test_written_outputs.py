"""What jobs write besides the rows they return. Payloads and answers are made up for the tests."""

import datetime as dt
import json

import pytest

from quarry.plans import ingest, warehouse
from quarry.sources import connectors
from quarry.sources.tables import SCHEMAS


def chart(*bars):
    days, closes = zip(*bars)
    quote = {"open": closes, "high": closes, "low": closes, "close": closes, "volume": [1] * len(bars)}
    return json.dumps({"chart": {"result": [{"timestamp": [86400 * d for d in days], "indicators": {"quote": [quote]}}]}})


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warehouse"))
    bodies = {"A": chart((1, 2.0), (2, 3.0)), "B": json.dumps({"chart": {"result": None}}), "C": chart((1, 2.0), (1, 2.5)), "D": chart((1, None)), "X": chart((1, 2.0))}
    rows = [(i, "chart", ticker, 1, dt.datetime(2024, 1, 1), 200, None, body) for i, (ticker, body) in enumerate(bodies.items())]
    spark.createDataFrame(rows, SCHEMAS["api_responses"]).write.parquet(f"{folder}/api_responses.parquet")
    assets = [(t, t, "FII", "Brasil", "BRL", None, "B3", "b3", i) for i, t in enumerate("ABCD")]
    spark.createDataFrame(assets, SCHEMAS["assets"]).write.parquet(f"{folder}/assets.parquet")
    return folder


def test_a_load_writes_assets_quotes_and_rejects(spark, base, tmp_path):
    out = ingest.ingest_market_data(spark, base, str(tmp_path))
    read = lambda name: spark.read.parquet(str(tmp_path / name))
    assert out["totals"] == {"loaded": 1, "rejected": 4}
    assert sorted(map(tuple, read("rejects").collect())) == [("B", "fetch_failed"), ("C", "duplicate_key"), ("D", "no_quotes"), ("X", "not_in_catalog")]
    assert [r.ticker for r in read("assets").collect()] == ["A"]
    assert sorted((r.ticker, str(r.date), r.close) for r in read("quotes").collect()) == [("A", "1970-01-02", 2.0), ("A", "1970-01-03", 3.0)]


def test_payloads_without_bars_are_recorded(spark, base, tmp_path):
    assert ingest.unpack_ohlcv_job(spark, base, str(tmp_path)).count() == 5
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "failures")).collect()] == [(1, "B", "no_result")]


def test_the_audit_is_written(spark, sf0001, tmp_path):
    returned = warehouse.validate_warehouse_job(spark, sf0001, str(tmp_path))
    assert sorted(map(tuple, returned.collect())) == sorted(map(tuple, spark.read.parquet(str(tmp_path / "audit")).collect()))


def test_recorded_answers_are_replayed(spark):
    answers = [("u/late", 1, None, "timeout", None), ("u/late", 2, 503, None, "busy"), ("u/late", 3, 200, None, "[1]"), ("u/late", 3, 200, None, "[1]"),
               ("u/gone", 1, 404, None, "{}"), ("u/gone", 2, 404, None, "{}"), ("u/gone", 3, 404, None, "{}"), ("u/gone", 4, 200, None, "{}"),
               ("u/cut", 1, 200, None, '{"a": '), ("u/cut", 3, 429, None, "{}")]
    urls = ["u/late", "u/gone", "u/cut", "u/none", "u/late", None]
    requests = spark.createDataFrame(list(enumerate(urls)), "request_id long, url string")
    got = connectors.fetch_json(requests, recorded=spark.createDataFrame(answers, SCHEMAS["web_responses"])).collect()
    assert sorted(map(tuple, got)) == [
        (0, 200, "[1]", None, 3), (1, 404, "{}", "api_http_error", 3), (2, 429, "{}", "api_rate_limited", 3),
        (3, None, None, "api_connection", 3), (4, 200, "[1]", None, 3), (5, None, None, "api_connection", 3)]


def test_every_recorded_request_gets_an_answer(spark, sf001):
    answers = ingest.fetch_json_job(spark, sf001)
    requests = spark.read.parquet(f"{sf001}/web_requests.parquet")
    assert answers.count() == requests.count() == answers.select("request_id").distinct().count()
    assert answers.where("(error_code IS NULL) <> (try_parse_json(body) IS NOT NULL AND status = 200)").isEmpty()
