"""Lenient typing of text values: a value that does not have the expected shape
becomes NULL instead of failing the job.

``try_cast`` alone is more permissive than the rules below (it skips tabs and
accepts ``1.5d`` or ``0x1p3``), so each parser first checks the value's shape
with a regular expression and only then lets Spark convert it. The expressions end
in ``\\z``, as ``$`` would also match before a closing line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit month, two-digit day, four-digit year, nothing else.
DATE_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
DATE_FORMAT = "MM/dd/yyyy"

# A day as the API writes it: midnight, without a time zone.
API_DAY_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T00:00:00[.]000\z"

# Optional sign and ASCII digits; leading zeros allowed.
INT_SHAPE = r"^[+-]?[0-9]+\z"

# Decimal or exponent notation with an optional sign.
DOUBLE_SHAPE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Special values, in any letter case.
NAN_SHAPE = r"^(?i)[+-]?nan\z"
POS_INF_SHAPE = r"^(?i)[+]?inf(inity)?\z"
NEG_INF_SHAPE = r"^(?i)-inf(inity)?\z"


def parse_date(col: Column, fmt: str = DATE_FORMAT, shape: str = DATE_SHAPE) -> Column:
    """A date when the text has exactly the expected shape and names a real day, else NULL.

    For the default ``MM/dd/yyyy`` the checked text is rearranged to ``yyyy-MM-dd``
    and cast, which uses Spark's own date parser: it rejects days that do not
    exist whatever ``spark.sql.legacy.timeParserPolicy`` says. Other formats go
    through ``try_to_date``.
    """
    if fmt == DATE_FORMAT and shape == DATE_SHAPE:
        iso = F.concat(F.substring(col, 7, 4), F.lit("-"), F.substring(col, 1, 2), F.lit("-"), F.substring(col, 4, 2))
        return F.when(col.rlike(shape), iso.try_cast("date"))
    return F.when(col.rlike(shape), F.try_to_date(col, fmt))


def parse_api_day(col: Column) -> Column:
    """A date from ``yyyy-MM-ddT00:00:00.000`` that names a real day, else NULL."""
    return F.when(col.rlike(API_DAY_SHAPE), F.substring(col, 1, 10).try_cast("date"))


def parse_int(col: Column) -> Column:
    """A 32-bit int when the text is an optional sign and digits within range, else NULL."""
    return F.when(col.rlike(INT_SHAPE), col.try_cast("int"))


def parse_double(col: Column) -> Column:
    """A double from decimal or exponent notation, or NaN / inf / Infinity in any case."""
    return (
        F.when(col.rlike(DOUBLE_SHAPE), col.try_cast("double"))
        .when(col.rlike(NAN_SHAPE), F.lit(float("nan")))
        .when(col.rlike(POS_INF_SHAPE), F.lit(float("inf")))
        .when(col.rlike(NEG_INF_SHAPE), F.lit(float("-inf")))
    )
