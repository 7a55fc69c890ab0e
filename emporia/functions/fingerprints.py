"""Row fingerprints: MD5 hex digests of pipe-joined field values.

Different loaders fingerprint rows differently, and the variants do not
agree whenever a value is NULL, padded or differently cased.  Each variant is
its own function so that both sides of a comparison can use the same one.
Separators inside values are not escaped, so 'a|b','c' and 'a','b|c' share a
fingerprint; that is inherited behaviour and kept on purpose.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from emporia.functions.cleaning import strip

SEPARATOR = "|"


def md5_normalized(fields: Sequence[str | Column]) -> Column:
    """Each value stripped and lower-cased, NULL as ''."""
    parts = [F.coalesce(F.lower(strip(f)), F.lit("")) for f in fields]
    return F.md5(F.concat_ws(SEPARATOR, *parts))


def md5_raw(fields: Sequence[str | Column], null_token: str = "") -> Column:
    """Values exactly as stored; NULL written as ``null_token``.

    ``null_token='None'`` matches records whose nulls were printed by a
    Python loader, ``''`` matches records whose null fields were absent.
    """
    parts = [F.coalesce(F.col(f) if isinstance(f, str) else f, F.lit(null_token)) for f in fields]
    return F.md5(F.concat_ws(SEPARATOR, *parts))


def md5_skip_nulls(fields: Sequence[str | Column]) -> Column:
    """Values as stored; a NULL drops out together with its separator."""
    return F.md5(F.concat_ws(SEPARATOR, *[F.col(f) if isinstance(f, str) else f for f in fields]))


def md5_labelled(pairs: Sequence[tuple[str, Column]]) -> Column:
    """'name=value' pairs, values given as prepared columns, NULL as ''."""
    parts = [F.concat(F.lit(f"{name}="), F.coalesce(value, F.lit(""))) for name, value in pairs]
    return F.md5(F.concat_ws(SEPARATOR, *parts))


def packed(fingerprint: str) -> Column:
    """A fingerprint column as 16 bytes instead of 32 hexadecimal digits."""
    return F.unhex(fingerprint)


def unpacked(fingerprint: str) -> Column:
    return F.lower(F.hex(fingerprint))
