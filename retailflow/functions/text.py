"""Text record formatting: the upper-cased banner and audit lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The banner wraps the upper-cased value in 8 leading and 11 trailing asterisks.
BANNER_LEFT = "*" * 8
BANNER_RIGHT = "*" * 11

# Label the text job's printer puts in front of every record, spelled as it
# prints it.
TRACE_LABEL = "Prinitng data"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def banner(value: Column | str = "value") -> Column:
    """Full Unicode upper-casing between the asterisk runs; null stays null."""
    return F.concat(F.lit(BANNER_LEFT), F.upper(_col(value)), F.lit(BANNER_RIGHT))


def trace_line(key: Column | str, value: Column | str, label: str = TRACE_LABEL) -> Column:
    """``[label]: key, value``, a null written as ``null``."""
    return F.concat(
        F.lit(f"[{label}]: "), _text(_col(key)), F.lit(", "), _text(_col(value))
    )


def printer_line(key: Column | str, value: Column | str, name: str) -> Column:
    """``[name] Key [key] Value[value]``, a null written as ``null``."""
    return F.concat(
        F.lit(f"[{name}] Key ["), _text(_col(key)), F.lit("] Value["), _text(_col(value)), F.lit("]")
    )
