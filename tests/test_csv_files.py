"""CSV files with line breaks in fields, read in parts. All rows are made up for the tests."""

import csv
import random

import pytest

from quarry.errors import QuarryError
from quarry.sources import files

COLUMNS = ["id", "text", "note x"]


def rows_of(seed, n):
    rng = random.Random(seed)
    texts = ["plain", "", "a,b", "two\nlines", 'he said "no"', "\n\n", 'x\n"quoted"\nend', " padded ", "é\tü", "5\" pipe", '"', ",\r\n,", "'"]
    return [[str(i), rng.choice(texts), rng.choice(texts)] for i in range(n)]


def write(path, rows, columns=COLUMNS, newline="\n"):
    path.parent.mkdir(exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        writer = csv.writer(out, lineterminator=newline)
        writer.writerows([columns, *rows])
    return str(path)


def wanted(rows):
    return sorted([value or None for value in row] for row in rows)


def read(frame):
    return sorted(list(r) for r in frame.select(*COLUMNS).collect())


@pytest.fixture
def small_parts(spark):
    """Tasks that read a few hundred bytes each."""
    names = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_one_file_with_broken_fields_is_read_by_many_tasks(spark, tmp_path, small_parts, newline):
    rows = rows_of(1, 400)
    path = write(tmp_path / "one.csv", [*rows, ["400", "long\n" * 900, "x"]], newline=newline)
    assert spark.read.text(path).rdd.getNumPartitions() > 10
    assert read(files.scan_csv(spark, path)) == wanted([*rows, ["400", "long\n" * 900, "x"]])


def test_names_with_blanks_accents_and_signs(spark, tmp_path):
    folder = tmp_path / "año 100% +x"
    a = write(folder / "první soubor.csv", [["1", "a", "b"]])
    b = write(folder / "100%25 (2).csv", [["c", "2", "d\ne"]], [COLUMNS[1], COLUMNS[0], COLUMNS[2]])
    assert read(files.scan_csv(spark, a)) == [["1", "a", "b"]]
    assert read(files.scan_csv(spark, [a, b])) == [["1", "a", "b"], ["2", "c", "d\ne"]]
    (folder / "bad é.csv").write_bytes(b"id\n\xff\xfe\n")
    with pytest.raises(QuarryError) as error:
        files.scan_csv(spark, str(folder / "bad é.csv"))
    assert error.value.code == "csv_bad_encoding" and error.value.params["path"].endswith("bad é.csv")


def test_headers_with_line_breaks_and_files_without_header(spark, tmp_path):
    path = write(tmp_path / "head.csv", [["1", "2", "3"]], ["a", "b\nb", "c"])
    frame = files.scan_csv(spark, path)
    assert frame.columns == ["a", "b\nb", "c"] and [tuple(r) for r in frame.collect()] == [("1", "2", "3")]
    frame = files.scan_csv(spark, path, header=False)
    assert frame.columns == ["_c0", "_c1", "_c2"] and frame.count() == 2


def test_ragged_rows_in_and_out_of_broken_fields(spark, tmp_path):
    for row in (["1", "2"], ["1", "2\n", "3", "4"]):
        with pytest.raises(QuarryError) as error:
            files.scan_csv(spark, write(tmp_path / f"{len(row)}.csv", [["1", "2", "3"], row]))
        assert error.value.code == "csv_ragged_rows"


def test_plain_files_need_no_python(spark, tmp_path):
    frame = files.scan_csv(spark, write(tmp_path / "plain.csv", [["1", "a,b", 'say ""x""']]))
    assert "Python" not in frame._jdf.queryExecution().toString() and "InPandas" not in frame._jdf.queryExecution().toString()
