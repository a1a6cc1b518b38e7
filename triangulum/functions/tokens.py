"""Tokenizing edge-file lines and parsing vertex ids, as JVM-side column expressions.

An edge file line is split into tokens on runs of ASCII whitespace. A vertex id token is an
optional sign followed by ASCII digits that fits a signed 64-bit integer; leading zeros are
allowed. Everything here stays inside whole-stage code generation: no Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators: space, tab, line feed, carriage return, vertical tab, form feed.
# No-break space and the byte-order mark are not separators.
TOKEN_PATTERN = r"[^ \t\n\r\x0B\f]+"

# An id token: optional + or -, then ASCII digits only.
ID_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: str | Column) -> Column:
    """Array of the non-empty whitespace-separated tokens of ``line``."""
    return F.regexp_extract_all(_col(line), F.lit(TOKEN_PATTERN), 0)


def id_value(token: str | Column) -> Column:
    """The token as a signed 64-bit integer, or null when it is not a valid id.

    The pattern check rejects decimals, exponents and non-ASCII digits; ``try_cast`` turns
    values beyond 64 bits into null whatever the ANSI setting.
    """
    t = _col(token)
    return F.when(t.rlike(ID_PATTERN), t.try_cast("bigint"))


def is_id(token: str | Column) -> Column:
    """True when ``token`` is a valid 64-bit id."""
    return id_value(token).isNotNull()


def fail_if(condition: Column, message: Column | str, value: Column) -> Column:
    """``value``, except that a row meeting ``condition`` fails the job with ``message``."""
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(condition, F.raise_error(msg)).otherwise(value)
