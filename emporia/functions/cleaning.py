"""Cleaning and parsing expressions for landed text.

Every function returns a Spark ``Column`` built from built-in functions, so
cleaning runs inside whole-stage code generation with no Python in the data
path.  Parsing is deliberately strict: a value that does not match a declared
form exactly becomes NULL instead of being guessed at.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emporia.specs import DOUBLE, FLAG, INT, MONEY, TEXT, TS, DatasetSpec

# Characters with the Unicode White_Space property, trimmed from both ends.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A finite decimal number: sign, digits with an optional fraction, exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Infinity as the landed files spell it, any case.
_INFINITY_PATTERN = r"(?i)^([+-]?)(inf|infinity)$"

# Accepted timestamp forms, tried in this order:
#   yyyy-M-d H:m:s, yyyy-M-d, M/d/yyyy H:m, M/d/yyyy, yyyy-M-d'T'H:m:s
# Four-digit years, one or two digits elsewhere.  The dashed forms and the
# slashed forms are told apart by shape, so one pattern covers each family.
# Within a family the forms cannot overlap, so "first that matches" is the
# one whose shape matches.
_DASHED_PATTERN = (
    r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    r"([ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?$"
)
_SLASHED_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( [0-9]{1,2}:[0-9]{1,2})?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove Unicode white space at both ends; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def blank_to_null(c: str | Column) -> Column:
    """Stripped text, with empty text as NULL."""
    return F.nullif(strip(c), F.lit(""))


def is_decimal_text(c: str | Column) -> Column:
    """True when the stripped text is a finite decimal number."""
    return strip(c).rlike(DECIMAL_PATTERN)


def parse_double(c: str | Column) -> Column:
    """Decimal text as a double; 'inf' and 'infinity' give infinities.

    Blank, 'nan' and any other text give NULL.  Spark's own cast would also
    accept forms such as '1d' or '0x1p3', so the text is checked first.
    """
    s = strip(c)
    return (
        F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
        .when(
            s.rlike(_INFINITY_PATTERN),
            F.when(s.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))),
        )
        .otherwise(F.lit(None).cast("double"))
    )


def parse_money(c: str | Column) -> Column:
    """Decimal text as an exact amount, rounded half away from zero to cents.

    Unreadable and infinite amounts, and those of 10^10 or more, count as 0.
    """
    amount = F.when(F.abs(parse_double(c)) < 1e10, strip(c).try_cast("decimal(13,2)"))
    return F.coalesce(amount, F.lit(0).cast("decimal(13,2)"))


def parse_int(c: str | Column) -> Column:
    """Decimal text truncated toward zero; NULL for non-numbers and overflow."""
    s = strip(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double").try_cast("int")).otherwise(
        F.lit(None).cast("int")
    )


def parse_flag(c: str | Column) -> Column:
    """'true'/'1' as 1 and 'false'/'0' as 0 in any case; anything else NULL."""
    s = F.lower(strip(c))
    return (
        F.when(s.isin("true", "1"), F.lit(1))
        .when(s.isin("false", "0"), F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )


def parse_timestamp(c: str | Column) -> Column:
    """Timestamp without zone from the first accepted form matching in whole.

    The text is first checked against the accepted shapes; slashed dates are
    then rewritten year first, and the text is cast to ``timestamp_ntz``.
    The cast validates the calendar (an impossible date or an hour of 24
    gives NULL) and involves no time zone, so the result does not depend on
    the session's zone.
    """
    s = strip(c)
    year_first = F.regexp_replace(s, _SLASHED_PATTERN, "$3-$1-$2$4")
    return (
        F.when(s.rlike(_DASHED_PATTERN), s.try_cast("timestamp_ntz"))
        .when(s.rlike(_SLASHED_PATTERN), year_first.try_cast("timestamp_ntz"))
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a naive ``datetime``.

    Passed as text and cast, so neither the Python process's zone nor the
    session's zone can shift it.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def typed_column(name: str, kind: str, source: str | Column | None = None) -> Column:
    """Clean one landed column into its declared type."""
    src = _col(source if source is not None else name)
    if kind == TEXT:
        out = blank_to_null(src)
    elif kind == INT:
        out = parse_int(src)
    elif kind == DOUBLE:
        out = parse_double(src)
    elif kind == MONEY:
        out = parse_money(src)
    elif kind == TS:
        out = parse_timestamp(src)
    elif kind == FLAG:
        out = parse_flag(src)
    else:
        raise ValueError(f"unknown column kind {kind!r}")
    return out.alias(name)


def key_column(name: str, kind: str) -> Column:
    """Clean one landed key column: like ``typed_column``, but blank text stays ''."""
    return strip(name).alias(name) if kind == TEXT else typed_column(name, kind)


def typed_columns(spec: DatasetSpec, keep: tuple[str, ...] = ()) -> list[Column]:
    """Cleaned expressions for every business column of ``spec``.

    ``keep`` names extra columns (landing or audit columns) carried as they are.
    """
    return [typed_column(c, t) for c, t in spec.columns] + [F.col(k) for k in keep]
