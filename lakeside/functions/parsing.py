"""Strict parsing of integers and times, and checked arithmetic.

Spark's casts are lenient (they trim spaces and accept some odd forms), so each parser first
checks the text against an exact pattern and only then casts with ``try_cast``. ``\\z`` anchors
at the true end of the text, where ``$`` would also match before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and one or more ASCII digits, nothing else.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"

# yyyy-MM-dd HH:mm:ss with an optional fraction of one to three digits.
DATE_TIME_MILLIS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?\z"


def strict_long(text: Column) -> Column:
    """The text as a BIGINT if it is an optional sign and ASCII digits within 64 bits, else NULL."""
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("bigint"))


def strict_utc_millis(text: Column) -> Column:
    """A real calendar time ``yyyy-MM-dd HH:mm:ss[.f{1,3}]`` read as UTC, else NULL.

    The zone is appended to the text, so the result does not depend on the session time zone.
    """
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ss[.SSS]XXX"))
    return F.when(text.rlike(DATE_TIME_MILLIS), parsed)


def checked(value: Column, what: str) -> Column:
    """Raise when ``value`` is NULL; used after ``try_sum`` / ``try_add`` to fail on overflow."""
    return F.when(value.isNull(), F.raise_error(F.lit(f"64-bit overflow in {what}"))).otherwise(value)
