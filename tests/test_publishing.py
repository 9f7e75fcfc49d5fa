"""Arriving files and tables that are published together. The rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.errors import QuarryError
from quarry.plans import pipelines
from quarry.sources import versions
from quarry.sources.tables import SCHEMAS
from quarry.streaming import ingest


def _quotes(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["quotes"]).coalesce(1)


def _q(ticker, date, close, batch, minute):
    return (ticker, date, None, None, None, close, 1, 1, batch, dt.datetime(2024, 1, 10, 0, minute))


def _published(spark, target):
    return sorted((r.ticker, str(r.date), r.close) for r in ingest.read_published(spark, target, ingest.QUOTES).collect())


@pytest.fixture
def folders(tmp_path):
    return [str(tmp_path / name) for name in ("source", "published", "checkpoint")]


def test_corrections_and_bad_batches(spark, folders):
    source, target, checkpoint = folders
    assert _published(spark, target) == [] and ingest.held_back(spark, target).isEmpty()
    _quotes(spark, [_q("A", "2024-01-02", 10.0, 1, 1), _q("A", "2024-01-03", 11.0, 1, 1)]).write.parquet(source)
    ingest.stream_quotes(spark, source, target, checkpoint)
    _quotes(spark, [_q("A", "2024-01-02", 9.5, 3, 3), _q("B", "2024-02-30", 1.0, 4, 4),
                    _q("B", "2024-01-02", 1.0, 4, 4), _q("A", "2023-12-29", 8.0, 5, 5)]).write.mode("append").parquet(source)
    want = [("A", "2023-12-29", 8.0), ("A", "2024-01-02", 9.5), ("A", "2024-01-03", 11.0)]
    for _ in range(2):
        ingest.stream_quotes(spark, source, target, checkpoint)
        assert _published(spark, target) == want
    # A new checkpoint reads all files again.
    ingest.stream_quotes(spark, source, target, checkpoint + "2")
    assert _published(spark, target) == want
    assert [(r.batch, r.violations) for r in ingest.held_back(spark, target).collect()] == [(4, 2)]


@pytest.mark.parametrize("bad_first", [True, False])
def test_a_bad_row_in_another_file_holds_back_the_whole_batch(spark, folders, bad_first):
    source, target, checkpoint = folders
    files = [[_q("A", "2024-01-02", None, 7, 1)], [_q("B", "2024-01-02", 5.0, 7, 1), _q("C", "2024-01-02", 6.0, 8, 2)]]
    for rows in files if bad_first else files[::-1]:
        _quotes(spark, rows).write.mode("append").parquet(source)
        ingest.stream_quotes(spark, source, target, checkpoint)
    assert _published(spark, target) == [("C", "2024-01-02", 6.0)]


def test_a_stop_in_mid_write_loses_nothing(spark, folders, monkeypatch):
    source, target, checkpoint = folders
    _quotes(spark, [_q("A", "2024-01-02", 10.0, 1, 1)]).write.parquet(source)
    ingest.stream_quotes(spark, source, target, checkpoint)
    _quotes(spark, [_q("A", "2024-01-02", 12.0, 2, 2), _q("A", "2024-01-04", 13.0, 2, 2)]).write.mode("append").parquet(source)

    def stopped(*_):
        raise RuntimeError("stopped before the ledger was written")

    with monkeypatch.context() as broken:
        broken.setattr(F, "count_if", stopped)
        with pytest.raises(Exception, match="stopped before"):
            ingest.stream_quotes(spark, source, target, checkpoint)
    assert _published(spark, target) == [("A", "2024-01-02", 10.0)]
    ingest.stream_quotes(spark, source, target, checkpoint)
    assert _published(spark, target) == [("A", "2024-01-02", 12.0), ("A", "2024-01-04", 13.0)]


def test_indicators_are_checked_by_the_hour(spark, folders):
    source, target, checkpoint = folders
    at = lambda hour, minute: dt.datetime(2024, 1, 10, hour, minute)
    rows = [(11, "2024-01-02", 1.0, at(1, 0)), (11, "2024-01-02", 2.0, at(2, 0)), (11, "2024-01-03", 3.0, at(3, 0)), (12, "never", 3.0, at(3, 59))]
    spark.createDataFrame(rows, SCHEMAS["indicators"]).write.parquet(source)
    ingest.stream_indicators(spark, source, target, checkpoint)
    assert [(r.code, str(r.date), r.value) for r in ingest.read_published(spark, target, ingest.INDICATORS).collect()] == [(11, "2024-01-02", 2.0)]


def test_latest_prices_stream_equals_the_batch_result(spark, folders):
    source, target, checkpoint = folders
    _quotes(spark, [_q("A", "2024-01-02", 10.0, 1, 1), _q("A", "2024-01-03", None, 1, 1)]).write.parquet(source)
    ingest.stream_latest_prices(spark, source, target, checkpoint)
    _quotes(spark, [_q("A", "2024-01-01", 7.0, 2, 2), _q("A", "2024-01-02", 12.0, 3, 3)]).write.mode("append").parquet(source)
    ingest.stream_latest_prices(spark, source, target, checkpoint)
    assert [tuple(r) for r in versions.read(spark, target, "latest_prices").collect()] == [("A", dt.date(2024, 1, 3), 12.0)]


def test_tables_change_together_or_not_at_all(spark, tmp_path):
    root = str(tmp_path / "set")
    numbers = lambda n: {name: spark.range(n).toDF(name) for name in ("a", "b", "c")}
    counts = lambda: [versions.read(spark, root, name).count() for name in ("a", "b", "c")]
    with pytest.raises(QuarryError) as error:
        versions.read(spark, root, "a")
    assert error.value.code == "not_published"
    versions.publish(numbers(3), root)
    failing = numbers(5) | {"b": spark.range(5).select(F.raise_error(F.lit("no more room")).cast("long").alias("b"))}
    with pytest.raises(Exception, match="no more room"):
        versions.publish(failing, root)
    assert counts() == [3, 3, 3]
    versions.publish(numbers(4) | {"a": versions.read(spark, root, "a").where("a > 0")}, root)
    assert counts() == [2, 4, 4]


def test_a_breach_leaves_the_published_tables(spark, tmp_path):
    base, root = str(tmp_path / "base"), str(tmp_path / "set")

    def deliver(close):
        _quotes(spark, [_q("A", "2024-01-02", close, 1, 1)]).write.mode("overwrite").parquet(f"{base}/quotes.parquet")

    spark.createDataFrame([(11, "2024-01-02", 1.0, dt.datetime(2024, 1, 3))], SCHEMAS["indicators"]).write.parquet(f"{base}/indicators.parquet")
    spark.createDataFrame([], SCHEMAS["assets"]).write.parquet(f"{base}/assets.parquet")
    deliver(5.0)
    assert {r.published for r in pipelines.publish_validated(spark, base, root).collect()} == {True}
    deliver(None)
    with pytest.raises(QuarryError) as error:
        pipelines.publish_validated(spark, base, root)
    assert error.value.code == "contract_violation"
    assert [r.close for r in versions.read(spark, root, "quotes").collect()] == [5.0]
