"""Scalar column expressions.

Each function returns a ``Column`` made of Spark built-ins, so the expressions stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_quotes(c: ColumnOrName) -> Column:
    """Remove every double-quote character, interior ones too; NULL stays NULL."""
    return F.translate(_col(c), '"', "")


def first_token(c: ColumnOrName, delimiter: str = "\t") -> Column:
    """Text before the first delimiter (the whole value if there is none); NULL stays NULL."""
    return F.substring_index(_col(c), delimiter, 1)


def split_fields(c: ColumnOrName, delimiter: str = "|") -> Column:
    """Split a line on a literal delimiter into an array of fields; quotes are not honoured.

    Spark's ``split`` takes a regular expression, so the delimiter is escaped. A limit of -1
    keeps trailing empty fields, so ``a|b|`` has three fields.
    """
    return F.split(_col(c), re.escape(delimiter), -1)


def source_tag(value: str) -> Column:
    """Constant provenance label for the ``SOURCE_ID`` audit column."""
    return F.lit(value).cast("string")


def typed_null(data_type: str) -> Column:
    """A NULL with a type, as the CSV writer rejects untyped NULL columns."""
    return F.lit(None).cast(data_type)


def load_timestamp(run_ts: _dt.datetime | str | None = None) -> Column:
    """The load time of a run: one fixed value for every table of the run.

    A ``datetime`` or ISO text is read in the session time zone; ``None`` takes the time the
    query starts, which differs between actions, so runs that must be repeatable pass a value.
    """
    if run_ts is None:
        return F.current_timestamp()
    text = run_ts.isoformat(sep=" ") if isinstance(run_ts, _dt.datetime) else str(run_ts)
    return F.lit(text).cast("timestamp")


def measures_pass(columns: Sequence[ColumnOrName]) -> Column:
    """True when every measure is non-null and strictly above zero, else false (never NULL).

    Spark orders NaN above every number, so NaN passes, while 0, -0.0 and negatives fail.
    """
    cond = None
    for c in columns:
        term = _col(c).isNotNull() & (_col(c) > 0)
        cond = term if cond is None else cond & term
    return F.coalesce(cond, F.lit(False))


def measures_fail(columns: Sequence[ColumnOrName]) -> Column:
    """The complement of :func:`measures_pass`: rows failing only through a NULL are included."""
    return ~measures_pass(columns)


def all_null(columns: Sequence[ColumnOrName]) -> Column:
    """True when every listed column is NULL (AND, not OR)."""
    cond = None
    for c in columns:
        term = _col(c).isNull()
        cond = term if cond is None else cond & term
    return cond


def parse_number(c: ColumnOrName) -> Column:
    """Read text as a double: decimal numbers and ``NaN`` parse, anything else becomes NULL.

    ``try_cast`` never stops the job on a bad token, whatever the ANSI setting.
    """
    text = F.trim(_col(c).cast("string"))
    # The cast alone would also take type suffixes ("5d") and words for infinity.
    decimal = text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return F.when(F.lower(text) == "nan", F.lit(float("nan"))).when(decimal, text.try_cast("double"))


def trim_blanks(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def normalized_name(c: ColumnOrName) -> Column:
    """Names compared without surrounding white space and without case (Unicode lower case)."""
    return F.lower(trim_blanks(c))


def row_fingerprint(columns: Sequence[str]) -> Column:
    """A 128-bit fingerprint of a row's values: equal rows get equal fingerprints.

    Two seeded 64-bit xxHash values over the columns, plus a mask of which columns are NULL
    (the hash skips NULLs, so without it ``(NULL, 'x')`` and ``('x', NULL)`` would agree). NaN
    equals NaN and -0.0 equals 0.0, as in grouping. Different rows collide with a probability
    of about n^2 / 2^129 for n distinct rows, negligible at any table size, so grouping by the
    fingerprint counts distinct rows while shuffling 16 bytes instead of the whole row.
    """
    mask = F.array(*(sum((F.shiftleft(F.col(c).isNull().cast("bigint"), k) for k, c in enumerate(columns[s : s + 64])), F.lit(0)) for s in range(0, len(columns), 64)))
    values = [F.col(c) for c in columns]
    return F.struct(F.xxhash64(mask, *values).alias("h1"), F.xxhash64(F.lit("second"), mask, *values).alias("h2"))
