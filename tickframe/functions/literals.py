"""The line grammar of tick exports.

A tick line is ``timestamp,open,high,low,close[,volume][,...]``, split at
every comma with no quoting.  A field is accepted exactly when Java's
``Long.parseLong`` (timestamp) or ``Double.parseDouble`` (prices) accepts it;
Spark's own casts are looser (they accept padded
integers, ``nan`` and ``Inf``), so each field is first matched against the
exact grammar and only then cast.  Everything stays a JVM-side expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Largest accepted magnitude of a timestamp in epoch seconds.
TIMESTAMP_LIMIT = 9_000_000_000_000

#: Floating literal: optional sign, then NaN, Infinity, a decimal number with
#: optional exponent, or a hexadecimal significand with binary exponent; the
#: two numeric forms may end in d, D, f or F.
FLOAT_PATTERN = (
    r"^[+-]?(NaN|Infinity|"
    r"(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|"
    r"(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))$"
)

_FLOAT_BODY = (
    r"[+-]?(?:NaN|Infinity|"
    r"(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?)|"
    r"(?:0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))"
)
_PADDED_FLOAT = r"[\x00-\x20]*" + _FLOAT_BODY + r"[\x00-\x20]*"

#: A whole readable line: an integer timestamp, four padded floating
#: literals, then optionally a comma and anything at all.  One anchored match
#: per line decides whether it is kept.
LINE_PATTERN = (r"(?s)\A[+-]?[0-9]+," + ",".join([_PADDED_FLOAT] * 4) + r"(?:,.*)?\z")

#: Characters trimmed from both ends of a price field: U+0000 to U+0020.
EDGE_CONTROL_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+$"


def split_fields(value: Column) -> Column:
    """All comma-separated fields of a line, empty ones included."""
    return F.split(value, ",", -1)


def is_tick_line(value: Column) -> Column:
    """True when the line's first five fields are a readable tick."""
    return value.rlike(LINE_PATTERN)


def cast_float(field: Column) -> Column:
    """The double value of a field already known to be a floating literal."""
    return F.regexp_replace(field, EDGE_CONTROL_PATTERN, "").try_cast("double")


def parse_float(field: Column) -> Column:
    """The double value of a price field, or NULL when it is not a literal."""
    trimmed = F.regexp_replace(field, EDGE_CONTROL_PATTERN, "")
    return F.when(trimmed.rlike(FLOAT_PATTERN), trimmed.try_cast("double"))


def java_double_text(x: Column) -> Column:
    """A double as text in Java notation: ``4.0``, ``1.0E7``, ``1.0E-4``, ``NaN``.

    Spark's double-to-string cast uses that notation: at least one fractional
    digit, scientific form from 1e7 up and below 1e-3, and the names NaN,
    Infinity and -Infinity.
    """
    return x.cast("string")
