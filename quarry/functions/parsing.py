"""Column functions that read text as numbers, booleans and dates.

All of them are built from Spark expressions, so they run inside whole-stage
code generation and never leave the JVM. Each returns null for text it cannot
read instead of failing, which is what cleaning and profiling count.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words read as booleans, after trimming and lower-casing.
TRUE_WORDS = ("true", "yes", "y", "sim", "s", "verdadeiro", "1")
FALSE_WORDS = ("false", "no", "n", "nao", "não", "falso", "0")
# Detection does not count the digits 1 and 0 as boolean words.
DETECT_TRUE_WORDS = ("true", "yes", "y", "sim", "s", "verdadeiro")
DETECT_FALSE_WORDS = ("false", "no", "n", "nao", "não", "falso")

# Date formats tried when electing one for a column, in priority order.
# Month-first layouts are never tried.
DATE_FORMATS = (
    "%Y-%m-%d",
    "%d/%m/%Y",
    "%d/%m/%y",
    "%d-%m-%Y",
    "%Y/%m/%d",
    "%Y-%m-%d %H:%M:%S",
    "%d/%m/%Y %H:%M:%S",
)

# Characters removed anywhere from number text: R, currency signs, whitespace, NBSP.
_NUMBER_NOISE = r"(?U)[R$€£\s ]"
_DECIMAL_LITERAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_MAX_DOUBLE = 1.7976931348623157e308


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c) -> Column:
    """Remove surrounding Unicode whitespace (``trim`` leaves tabs and NBSP)."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def parse_number(c) -> Column:
    """Read Brazilian- or English-style number text as a double.

    Removes R, $, €, £ and every whitespace character; when a comma remains,
    dots are thousands separators and the comma is the decimal mark. What is
    left must be a finite decimal literal, else the result is null.
    """
    stripped = F.regexp_replace(col_of(c), _NUMBER_NOISE, "")
    normal = F.when(
        stripped.contains(","),
        F.translate(F.regexp_replace(stripped, r"\.", ""), ",", "."),
    ).otherwise(stripped)
    value = F.when(normal.rlike(_DECIMAL_LITERAL), normal.try_cast("double"))
    return F.when(F.abs(value) <= F.lit(_MAX_DOUBLE), value)


def to_double(c, data_type) -> Column:
    """A column as double: numbers are cast, text goes through ``parse_number``."""
    from pyspark.sql.types import NumericType
    if isinstance(data_type, NumericType):
        return F.nanvl(col_of(c).cast("double"), F.lit(None).cast("double"))
    return parse_number(col_of(c).cast("string"))


def parse_boolean(c, true_words=TRUE_WORDS, false_words=FALSE_WORDS) -> Column:
    """Read yes/no words (trimmed, any case) as booleans; anything else is null."""
    word = F.lower(trim_unicode(col_of(c)))
    return (F.when(word.isin(*true_words), F.lit(True))
            .when(word.isin(*false_words), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


_FIELD_PATTERNS = {
    "Y": r"(\d{4})",
    "y": r"(\d{2})",
    "m": r"(\d{1,2})",
    "d": r"(\d{1,2})",
    "H": r"([01]?\d|2[0-3])",
    "M": r"([0-5]?\d)",
    "S": r"([0-5]?\d)",
}


def _compile_format(fmt: str) -> tuple[str, list[str]]:
    """Turn a strftime-style date format into an anchored regex and its field order."""
    regex, fields, i = ["^"], [], 0
    while i < len(fmt):
        ch = fmt[i]
        if ch == "%" and i + 1 < len(fmt):
            code = fmt[i + 1]
            if code not in _FIELD_PATTERNS:
                raise ValueError(f"unsupported date directive %{code}")
            regex.append(_FIELD_PATTERNS[code])
            fields.append(code)
            i += 2
        else:
            regex.append(re.escape(ch))
            i += 1
    regex.append("$")
    return "".join(regex), fields


_JAVA_FIELDS = {"Y": "yyyy", "y": "yy", "m": "M", "d": "d", "H": "H", "M": "m", "S": "s"}


def _java_pattern(fmt: str) -> str:
    out, i = [], 0
    while i < len(fmt):
        if fmt[i] == "%" and i + 1 < len(fmt):
            out.append(_JAVA_FIELDS[fmt[i + 1]])
            i += 2
        else:
            ch = fmt[i]
            out.append(f"'{ch}'" if ch.isalpha() else ch)
            i += 1
    return "".join(out)


def parse_date(c, date_format: str, trimmed: bool = False) -> Column:
    """Read date text with exactly one strftime-style format as ``timestamp_ntz``.

    The text is trimmed; day, month and time fields may lack a leading zero;
    a two-digit year from 69 to 99 is 19xx and from 00 to 68 is 20xx. Text that
    does not fully match, or is not a real calendar date, gives null.

    An anchored regex of the format's shape guards the parse, so text of
    another shape costs one regex test. Date-only formats are then parsed by
    Spark's strict date parser; formats with a time are assembled from the
    regex groups, which keeps them free of any session time zone.
    """
    regex, fields = _compile_format(date_format)
    if "Y" not in fields and "y" not in fields:
        raise ValueError("a date format needs a year")
    text = col_of(c).cast("string")
    if not trimmed:
        text = trim_unicode(text)
    if not any(f in fields for f in ("H", "M", "S")):
        day = F.try_to_date(text, _java_pattern(date_format))
        if "y" in fields:
            day = F.when(F.year(day) >= 2069, F.add_months(day, -1200)).otherwise(day)
        return F.when(text.rlike(regex), day.cast("timestamp_ntz"))
    part = {f: F.regexp_extract(text, regex, i + 1).try_cast("int") for i, f in enumerate(fields)}
    if "Y" in part:
        year = part["Y"]
    else:
        year = part["y"] + F.when(part["y"] >= 69, F.lit(1900)).otherwise(F.lit(2000))
    zero = F.lit(0)
    ts = F.try_make_timestamp_ntz(
        years=year, months=part["m"], days=part["d"],
        hours=part.get("H", zero), mins=part.get("M", zero), secs=part.get("S", zero),
    )
    return F.when(text.rlike(regex), ts)


def iso_date(c) -> Column:
    """ISO ``yyyy-MM-dd`` text as a date; invalid text (such as 30 February) is null."""
    return F.try_to_date(col_of(c), "yyyy-MM-dd")


def as_timestamp_ntz(c, data_type, date_format: str | None) -> Column:
    """Any date-like column as ``timestamp_ntz``: text with a format, else a cast."""
    from pyspark.sql.types import StringType
    if isinstance(data_type, StringType):
        if date_format is None:
            return F.lit(None).cast("timestamp_ntz")
        return parse_date(c, date_format)
    return col_of(c).cast("timestamp_ntz")
