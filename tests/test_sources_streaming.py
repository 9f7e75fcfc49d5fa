"""Readers, sinks, connectors and streaming ingestion over small files written by the tests."""

import json

import pytest

from quarry.errors import QuarryError
from quarry.sources import connectors, files, sinks
from quarry.sources.tables import SCHEMAS


def write(path, data: bytes):
    with open(path, "wb") as fh:
        fh.write(data)
    return str(path)


def test_csv_reads_text_and_codes_its_errors(spark, tmp_path):
    good = write(tmp_path / "good.csv", "ticker;data;preço\nPETR4.SA;02/01/2026;\"40,50\"\nVALE3.SA;;41\n".encode())
    rows = files.scan_csv(spark, good, sep=";").collect()
    assert [tuple(r) for r in rows] == [("PETR4.SA", "02/01/2026", "40,50"), ("VALE3.SA", None, "41")]
    with pytest.raises(QuarryError) as err:
        files.scan_csv(spark, str(tmp_path / "missing.csv"))
    assert err.value.code == "csv_path_not_found"
    with pytest.raises(QuarryError) as err:
        files.scan_csv(spark, write(tmp_path / "empty.csv", b""))
    assert err.value.code == "csv_empty_file"
    # Deliberately corrupted bytes, made up for the test: Latin-1 text declared as UTF-8.
    latin = write(tmp_path / "latin.csv", "a;b\nação;1\n".encode("latin-1"))
    with pytest.raises(QuarryError) as err:
        files.scan_csv(spark, latin, sep=";")
    assert err.value.code == "csv_bad_encoding"
    assert files.scan_csv(spark, latin, sep=";", encoding="ISO-8859-1").collect()[0][0] == "ação"
    ragged = write(tmp_path / "ragged.csv", b"a,b\n1,2\n3\n")
    with pytest.raises(QuarryError) as err:
        files.scan_csv(spark, ragged)
    assert err.value.code == "csv_ragged_rows"


def test_json_lines_name_the_bad_line(spark, tmp_path):
    ok = write(tmp_path / "ok.jsonl", b'{"transaction_id": 1, "ticker": "A"}\n\n{"transaction_id": 2}\n')
    rows = files.scan_json_lines(spark, ok, SCHEMAS["trades"]).collect()
    assert sorted((r["transaction_id"], r["ticker"]) for r in rows) == [(1, "A"), (2, None)]
    bad = write(tmp_path / "bad.jsonl", b'{"transaction_id": 1}\n\n[1, 2]\n')
    with pytest.raises(QuarryError) as err:
        files.scan_json_lines(spark, bad, SCHEMAS["trades"])
    assert err.value.code == "json_lines_bad_line" and err.value.params["line"] == 3
    with pytest.raises(QuarryError) as err:
        files.scan_json(spark, ok)
    assert err.value.code == "json_use_lines_mode"


def test_json_documents(spark, tmp_path):
    doc = write(tmp_path / "doc.json", json.dumps({"status": "ok", "data": {"items": [
        {"codigo": 1, "valor": 2.5}, {"codigo": 2}]}}).encode())
    rows = files.scan_json(spark, doc, records_path="data.items").collect()
    assert sorted((r["codigo"], r["valor"]) for r in rows) == [(1, 2.5), (2, None)]
    arr = write(tmp_path / "arr.json", b'[{"ticker": "A", "close": 1.0}, {"ticker": "B"}]')
    assert files.scan_json(spark, arr).count() == 2


def test_single_csv_export_round_trips_odd_text(spark, tmp_path):
    df = spark.createDataFrame([(1, 'a, "quoted"\nline', None), (2, " padded ", "")], "id long, text string, other string")
    path = str(tmp_path / "out.csv")
    sinks.write_single_csv(df.repartition(2), path)
    back = sorted(tuple(r) for r in files.scan_csv(spark, path).collect())
    assert back == [("1", 'a, "quoted"\nline', None), ("2", " padded ", None)]
    assert open(path, encoding="utf-8").readline() == "id,text,other\n"


def test_sql_needs_every_parameter(spark, sf0001):
    with pytest.raises(QuarryError) as err:
        connectors.sql_over_files(spark, sf0001, "SELECT * FROM quotes WHERE ticker = :ticker AND close > :low",
                                  {"ticker": "X"})
    assert err.value.code == "sql_missing_parameter" and err.value.params["parameters"] == "low"
    assert connectors.placeholders("SELECT ':not', x::int FROM t WHERE a = :a") == {"a"}


def test_database_arguments_and_masked_errors(spark):
    with pytest.raises(QuarryError):
        connectors.scan_database(spark, "", "trades")
    with pytest.raises(QuarryError):
        connectors.scan_database(spark, "jdbc:none://host/db", " ")
    # A made-up credential for the test.
    assert connectors.mask_secrets("user=a;password=hunter2;x", ["hunter2"]) == "user=a;password=***;x"


def test_fetch_retries_and_codes_failures(spark):
    calls = {}

    def transport(url, headers, timeout):
        calls[url] = calls.get(url, 0) + 1
        if url.endswith("/slow"):
            raise TimeoutError("timed out")
        if url.endswith("/busy") and calls[url] == 1:
            return 429, "{}"
        if url.endswith("/html"):
            return 200, "<html></html>"
        return 200, json.dumps({"ok": url})

    assert connectors.fetch_one("u/busy", {}, transport, sleep=lambda s: None)[2:] == (None, 2)
    assert connectors.fetch_one("u/slow", {}, transport, sleep=lambda s: None)[2:] == ("api_timeout", 3)
    assert connectors.fetch_one("u/html", {}, transport, sleep=lambda s: None)[2] == "api_not_json"
    reqs = spark.createDataFrame([(1, "u/a"), (2, "u/b")], "request_id long, url string")
    out = connectors.fetch_json(reqs, transport=lambda u, h, t: (200, json.dumps({"u": u})), concurrency=2)
    assert sorted((r["request_id"], r["status"], r["error_code"]) for r in out.collect()) == [(1, 200, None), (2, 200, None)]


def test_json_documents_flatten_nested_objects(spark, tmp_path):
    doc = write(tmp_path / "nested.json", json.dumps([{"status": "ok", "data": {"codigo": 1, "valor": 2.5}}]).encode())
    out = files.scan_json(spark, doc)
    assert sorted(out.columns) == ["data.codigo", "data.valor", "status"]
