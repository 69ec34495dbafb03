"""JSON wire format of purchase topics.

Dates travel as ``Mar 5, 2026, 3:04:05 PM``.  Producers also send the form
without the comma after the year, a narrow no-break space (U+202F) before
AM/PM, or an ISO 8601 instant; all are read as UTC.  Output always uses the
first form in UTC with an ASCII space.  Null fields are left out of output
JSON and numbers are written as JSON numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date patterns of the purchase wire format: the written form, and the
# accepted variant without the comma after the year.
DATE_OUT_PATTERN = "MMM d, yyyy, h:mm:ss a"
DATE_IN_PATTERNS = ("MMM d, yyyy, h:mm:ss a", "MMM d, yyyy h:mm:ss a")

# Narrow no-break space that newer JDKs write before AM/PM.
NARROW_NBSP = "\u202f"

JSON_OUT_OPTIONS = {"timestampFormat": DATE_OUT_PATTERN, "timeZone": "UTC"}


def parse_purchase_date(text: Column) -> Column:
    """Timestamp of a wire date, or null when the text matches no form.

    The form is picked by a pattern match first, so a date is parsed once
    with the pattern that fits instead of failing through the others.
    """
    spaced = F.replace(text, F.lit(NARROW_NBSP), F.lit(" "))
    with_comma, without_comma = DATE_IN_PATTERNS
    return (
        F.when(spaced.rlike(r"^\w+ \d+, \d+, "), F.try_to_timestamp(spaced, F.lit(with_comma)))
        .when(spaced.rlike(r"^\w+ \d+, \d+ "), F.try_to_timestamp(spaced, F.lit(without_comma)))
        # ISO 8601 instants (a 'T' between date and time) follow the cast rules,
        # which ask for seconds.
        .when(text.rlike(r"^\s*\d{4}-\d{2}-\d{2}T"), F.try_to_timestamp(F.regexp_replace(F.trim(text), r"(T\d\d:\d\d)(?=$|Z|[+-])", "$1:00")))
    )


def encode_json(*cols: Column | str) -> Column:
    """JSON object of the given columns in wire format (nulls left out)."""
    return F.to_json(F.struct(*cols), JSON_OUT_OPTIONS)
