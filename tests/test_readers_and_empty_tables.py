"""Readers of files that differ among themselves, and operators on tables without rows."""

import pytest

from quarry.errors import QuarryError
from quarry.operators import profiling, stats
from quarry.sources import files
from quarry.sources.connectors import mask_secrets


def test_csv_columns_follow_each_files_header(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n3,4\n")
    got = files.scan_csv(spark, str(tmp_path)).select("a", "b").collect()
    assert sorted(map(tuple, got)) == [("1", "2"), ("4", "3")]


def test_an_empty_csv_among_others_fails(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("")
    with pytest.raises(QuarryError, match="csv_empty_file"):
        files.scan_csv(spark, str(tmp_path))


def test_json_keeps_a_field_of_the_last_record(spark, tmp_path):
    records = ", ".join('{"a": 1}' for _ in range(1500))
    (tmp_path / "x.json").write_text(f'[{records}, {{"a": 1, "late": "here"}}]')
    got = files.scan_json(spark, str(tmp_path / "x.json"))
    assert got.where("late = 'here'").count() == 1 and got.count() == 1501


def test_a_union_of_missing_files_is_reported(spark, tmp_path):
    with pytest.raises(QuarryError, match="union_no_files"):
        files.union_files(spark, [str(tmp_path / "none.csv")], spark.range(0).schema)


def test_a_password_in_an_address_is_masked():
    # The address and password are made up for the test.
    assert mask_secrets("no route to jdbc:x//u:hunter2@h/db") == "no route to jdbc:x//u:***@h/db"


def test_tables_without_rows_are_profiled(spark):
    empty = spark.createDataFrame([], "n long, x double, d date, b boolean, t string")
    for job, column in ((profiling.profile_numeric, "x"), (profiling.profile_date, "d"), (profiling.profile_boolean, "b"),
                        (profiling.profile_text, "t")):
        assert len(job(empty, [column])) == 1
    assert [r[0] for r in profiling.column_flags(empty)] == empty.columns
    assert {(r.n, r.r) for r in stats.correlation_matrix(empty).collect()} == {(0, None)}
