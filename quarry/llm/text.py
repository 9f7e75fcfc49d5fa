"""Text rules that the corpus operators share.

White space is the six ASCII characters space, tab, line feed, vertical tab,
form feed and carriage return; a word is a run of anything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One white-space character, as a Java regular expression.
BLANK = r"[ \t-\r]"


def text_of(column: str | Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text in order."""
    # Java splits at a plain character much faster than at a pattern.
    return F.array_remove(F.split(F.regexp_replace(text, "[\\t-\\r]", " "), " "), "")


def squeezed(text: Column) -> Column:
    """The text without its white space."""
    return F.regexp_replace(text, BLANK + "+", "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Spark may otherwise copy an expression into a lambda that uses it, and
    compute it again for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
