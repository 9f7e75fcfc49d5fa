"""Coded errors.

Every failure carries a stable ``code`` and a dict of ``params`` instead of a
sentence, so callers can translate or test it without parsing text.
"""

from __future__ import annotations


class QuarryError(Exception):
    """An error with a machine-readable code and parameters."""

    def __init__(self, code: str, **params):
        self.code = code
        self.params = {k: v for k, v in params.items()}
        detail = ", ".join(f"{k}={v}" for k, v in sorted(self.params.items()))
        super().__init__(f"{code}" + (f" ({detail})" if detail else ""))


def require_columns(df, columns, code="missing_column"):
    """Fail at once, from the schema alone, when a column is absent."""
    present = set(df.columns)
    for name in columns:
        if name not in present:
            raise QuarryError(code, column=name, available=",".join(df.columns))
