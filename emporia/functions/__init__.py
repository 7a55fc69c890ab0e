"""Column expressions used by every job: cleaning, parsing and fingerprints."""

from emporia.functions.cleaning import (
    blank_to_null,
    is_decimal_text,
    parse_double,
    parse_flag,
    parse_int,
    parse_timestamp,
    strip,
    typed_columns,
)
from emporia.functions.fingerprints import (
    md5_labelled,
    md5_normalized,
    md5_raw,
    md5_skip_nulls,
)

__all__ = [
    "blank_to_null",
    "is_decimal_text",
    "md5_labelled",
    "md5_normalized",
    "md5_raw",
    "md5_skip_nulls",
    "parse_double",
    "parse_flag",
    "parse_int",
    "parse_timestamp",
    "strip",
    "typed_columns",
]
