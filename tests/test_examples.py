"""Detection, conversion and profiles against worked examples and plain statistics.

The rows below are made up for the tests; what is expected of each stands beside it.
"""

import datetime as dt
import os
import statistics

import pytest

from quarry.functions.parsing import parse_date, parse_number
from quarry.plans import exploration, profiles
from quarry.sources.tables import read_table

DATES = [
    ("2024-03-05", "%Y-%m-%d", dt.datetime(2024, 3, 5)),
    (" 05/03/2024 ", "%d/%m/%Y", dt.datetime(2024, 3, 5)),
    ("5/3/24", "%d/%m/%y", dt.datetime(2024, 3, 5)),
    ("05-03-2024", "%d-%m-%Y", dt.datetime(2024, 3, 5)),
    ("2024/03/05", "%Y/%m/%d", dt.datetime(2024, 3, 5)),
    ("2024-03-05 14:30:00", "%Y-%m-%d %H:%M:%S", dt.datetime(2024, 3, 5, 14, 30)),
    ("31/02/2024", "%d/%m/%Y", None),
    ("n/d", "%d/%m/%Y", None),
    ("2024-03-05", "%d/%m/%Y", None),
    ("", "%Y-%m-%d", None),
]

NUMBERS = [
    ("R$ 1.234,56", 1234.56), ("1234.56", 1234.56), ("-45,90", -45.9), ("US$ 5.00", None), ("$ 5.00", 5.0),
    ("€ 12,00", 12.0), ("nan", None), ("inf", None), ("-", None), ("", None), ("1e3", 1000.0), (".5", 0.5), ("12abc", None),
]

#: Column -> its values, and the type, confidence, failing example and date format to find.
DETECTED = {
    "flag": (["sim", "não", "Sim", "talvez"], ("boolean", 0.75, "talvez", None)),
    "amount": (["1,50", "R$ 2,00", "3", "x"], ("numeric", 0.75, "x", None)),
    "day": (["01/02/2024", "15/02/2024", "31/12/2024", "n/d"], ("date", 0.75, "n/d", "%d/%m/%Y")),
    "kind": (["a", "a", "b", "b"], ("category", 0.5, None, None)),
    "note": (["one thing", "another", "third", "third"], ("text", 0.75, None, None)),
    "blank": ([None, None, None, None], ("text", 0.0, None, None)),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def expenses(request, spark, data_root):
    base = os.path.join(data_root, request.param)
    return base, read_table(spark, base, "expenses")


def test_dates_read_with_one_format(spark):
    for text, fmt, want in DATES:
        got = spark.createDataFrame([(text,)], "t string").select(parse_date("t", fmt)).first()[0]
        assert got == want, (text, fmt)


def test_numbers_read_in_both_styles(spark):
    frame = spark.createDataFrame([(t,) for t, _ in NUMBERS], "t string")
    assert {r[0]: r[1] for r in frame.select("t", parse_number("t")).collect()} == dict(NUMBERS)


def _example(spark):
    rows = list(zip(*[values for values, _ in DETECTED.values()]))
    return spark.createDataFrame(rows, ", ".join(f"{name} string" for name in DETECTED))


def test_overrides(spark, expenses):
    base, _ = expenses
    got = {r["column_name"]: r for r in exploration.override_types_job(spark, base).collect()}
    plain = {r["column_name"]: r for r in exploration.detect_types_job(spark, base).collect()}
    for name, choice in exploration.EXPENSE_OVERRIDES.items():
        assert (got[name]["type"], got[name]["confidence"], got[name]["overridden"]) == (choice, 1.0, True)
        assert got[name]["date_format"] == (plain[name]["date_format"] if choice == "date" else None)
    for name in set(got) - set(exploration.EXPENSE_OVERRIDES):
        assert not got[name]["overridden"] and got[name]["type"] == plain[name]["type"]


def test_clean_log_follows_the_steps(spark, expenses):
    base, df = expenses
    report = {r["column_name"] for r in exploration.convert_columns_job(spark, base).collect()}
    log = [(r["step"], r["column_name"], r["action"]) for r in exploration.clean_job(spark, base).collect()]
    assert [s for s, _, _ in log] == list(range(1, len(log) + 1))
    assert log[0][1:] == ("", "dropped_duplicates")
    assert [c for _, c, a in log if a == "converted"] == [n for n in df.columns if n in report]
    assert ("category", "dropped_rows") in [(c, a) for _, c, a in log]


def test_approximate_profile_is_within_its_stated_error(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    trades = read_table(spark, base, "trades").collect()
    got = {r["column_name"]: r for r in profiles.approx_profile_job(spark, base).collect()}
    for name in ("quantity", "unit_price", "fees"):
        values = sorted(r[name] for r in trades if r[name] is not None)
        n = len(values)
        g = got[name]
        assert (g["count"], g["min"], g["max"]) == (n, values[0], values[-1])
        assert g["mean"] == pytest.approx(statistics.fmean(values))
        for q, key in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            exact_rank = q * (n - 1)
            ranks = [i for i, v in enumerate(values) if v == g[key]]
            assert ranks and min(abs(i - exact_rank) for i in ranks) <= 0.01 * n, (name, key)
        assert abs(g["approx_distinct"] - len(set(values))) <= 0.05 * len(set(values))
    tickers = {r["ticker"] for r in trades if r["ticker"] is not None}
    assert abs(got["ticker"]["approx_distinct"] - len(tickers)) <= 0.05 * len(tickers)
    assert got["ticker"]["q1"] is None


@pytest.mark.parametrize("table", ["expenses", "trades", "payouts"])
def test_weighted_profile_agrees_with_the_pass_by_pass_profile(spark, data_root, table):
    from quarry.operators import profiling as pr
    df = read_table(spark, os.path.join(data_root, "sf0.01"), table)
    fast, slow = pr.profile_rows(df), pr.profile_rows_by_pass(df)
    names = [f.name for f in pr.PROFILE_SCHEMA.fields]
    for a, b in zip(fast, slow):
        for name, x, y in zip(names, a, b):
            if name in ("true_count", "false_count") and a[1] != "boolean":
                continue
            if isinstance(x, float) or isinstance(y, float):
                assert x == pytest.approx(y, rel=1e-7), (a[0], name)
            elif isinstance(x, list):
                assert [tuple(v) for v in x] == [tuple(v) for v in y], (a[0], name)
            else:
                assert x == y, (a[0], name)


def test_profiling_tables_together_equals_one_at_a_time(spark, data_root):
    from quarry.operators import profiling as pr
    base = os.path.join(data_root, "odd")
    frames = [read_table(spark, base, t) for t in ("expenses", "trades", "quotes")]
    together = pr.profile_tables(frames)
    for frame, rows in zip(frames, together):
        alone = pr.profile_rows(frame)
        assert [r[:5] for r in rows] == [r[:5] for r in alone]
        for a, b in zip(rows, alone):
            for x, y in zip(a, b):
                assert x == pytest.approx(y) if isinstance(x, float) else x == y


def test_numbers_and_times_are_counted_as_stored(spark):
    from quarry.operators import profiling as pr
    day = dt.date(2024, 1, 2)
    rows = [(1, 0.0, True, day), (1, -0.0, None, day), (2, float("nan"), False, None), (None, 0.0, False, day)]
    df = spark.createDataFrame(rows, "n long, x double, b boolean, d date")
    values = pr.stored_counts(df, dict(enumerate(df.columns)))
    assert "string" not in dict(values.dtypes).values()
    counts = {}
    for r in values.collect():
        counts.setdefault(df.columns[r["k"]], []).append(r["w"])
    assert {c: sorted(w) for c, w in counts.items()} == {"n": [1, 2], "x": [1, 2], "b": [1, 2], "d": [3]}
    got = {r[0]: dict(zip(pr.PROFILE_SCHEMA.names, r)) for r in pr.profile_rows(df)}
    assert (got["n"]["mean"], got["n"]["median"], got["x"]["count"], got["x"]["missing"]) == (4 / 3, 1.0, 3, 1)
    assert (got["b"]["true_count"], got["b"]["false_count"], got["d"]["top_values"]) == (1, 2, [("2024-01-02", 3)])
