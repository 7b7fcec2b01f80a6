"""Column expressions used by the operators; all are Spark built-ins, evaluated in generated code."""

from stagekit.functions.columns import (
    all_null,
    first_token,
    load_timestamp,
    measures_pass,
    measures_fail,
    normalized_name,
    parse_number,
    row_fingerprint,
    source_tag,
    split_fields,
    strip_quotes,
    trim_blanks,
    typed_null,
)

__all__ = [
    "all_null",
    "first_token",
    "load_timestamp",
    "measures_pass",
    "measures_fail",
    "normalized_name",
    "parse_number",
    "row_fingerprint",
    "source_tag",
    "split_fields",
    "strip_quotes",
    "trim_blanks",
    "typed_null",
]
