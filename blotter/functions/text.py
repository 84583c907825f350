"""Text expressions: token split, NaN text, sanitizing values and names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters kept by sanitizing: ASCII letters, digits and underscore.
UNSAFE_CHARACTER = "[^a-zA-Z0-9_]"


def token(c: Column | str, sep: str, index: int) -> Column:
    """The ``index``-th (0-based) piece of ``c`` split on each ``sep``.

    A piece past the end, or of a NULL text, is NULL; two adjacent separators
    give the empty text.  ``F.get`` keeps an out-of-range index NULL under
    ANSI mode, where ``[]`` would raise.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.get(F.split(col, re.escape(sep)), index)


def nan_text(c: Column) -> Column:
    """True when the value reads as the number NaN (``NaN``, ``nan``, `` NAN ``...).

    Uses ``try_cast`` so ordinary text is simply not NaN instead of raising;
    NULL gives false.  Text that reads as NaN always contains ``nan`` in some
    case, so the cheap ``contains`` test runs first and the number parse, which
    is costly on ordinary text, only runs on the few values that pass it.
    """
    text = c.cast("string")
    return F.lower(text).contains("nan") & F.coalesce(F.isnan(text.try_cast("double")), F.lit(False))


def can_hold_nan(dtype: T.DataType) -> bool:
    """Whether a column of this type can hold NaN or NaN text."""
    return isinstance(dtype, (T.StringType, T.FloatType, T.DoubleType))


def is_missing(c: Column, dtype: T.DataType) -> Column:
    """NULL, or NaN / NaN text for the types that can hold it."""
    if can_hold_nan(dtype):
        return c.isNull() | nan_text(c)
    return c.isNull()


def sanitize(c: Column | str) -> Column:
    """Replace every character other than an ASCII letter, digit or ``_`` with ``_``.

    One ``_`` per character (runs are not collapsed), case kept, NULL stays
    NULL, and the result is always text.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col.cast("string"), UNSAFE_CHARACTER, "_")


def underscore_spaces(name: str) -> str:
    """A column name with each space replaced by ``_``."""
    return name.replace(" ", "_")


def safe_identifier(name: str) -> str:
    """Sanitize a column name, then replace a leading digit with ``_``."""
    cleaned = re.sub(UNSAFE_CHARACTER, "_", name)
    return re.sub(r"^[0-9]", "_", cleaned)
