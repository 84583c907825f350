"""The cleaning job and its steps.

``clean_incidents`` turns 22 raw export columns into the 18-column cleaned
table every analysis reads:

1. drop six identifier and administrative columns;
2. split ``Date`` into ``Date``, ``Time`` and ``AM_PM`` tokens;
3. fill NULL and NaN text in ``Location Description`` and ``Community Area``
   with each column's mode, taken over all input rows;
4. drop rows without a ``Location``;
5. sanitize the two filled columns to ``[a-zA-Z0-9_]``;
6. replace spaces in column names with ``_``.

Filling moves every row of unknown area into the busiest area, so area counts
of the cleaned table overstate that area; analyses that must not be skewed by
this read the raw table.

The modes are computed by one aggregate that Spark plans as a scalar
subquery: when a later step does not use the filled columns, Catalyst prunes
the subquery and its scan entirely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.clock import date_part, marker_part, time_part
from blotter.functions.text import (
    can_hold_nan,
    nan_text,
    safe_identifier,
    sanitize,
    token,
    underscore_spaces,
)
from blotter.operators.aggregates import column_modes
from blotter.schema import DROPPED_COLUMNS, IMPUTED_COLUMNS, SQL_FILTERED_COLUMNS


def drop_columns(df: DataFrame, cols: Sequence[str] = DROPPED_COLUMNS) -> DataFrame:
    """Remove columns; names that are absent are ignored."""
    return df.drop(*cols)


def split_datetime(df: DataFrame, col: str = "Date", parts: bool = False) -> DataFrame:
    """Replace ``col`` by its first space-separated token and append ``Time`` and ``AM_PM``.

    All tokens read the original text.  With ``parts`` also append ``Hour``,
    ``Minute`` and ``Second``: the ``:``-separated tokens of ``Time``, still
    text on the 12-hour clock.
    """
    original = F.col(col)
    time = time_part(original)
    new = {"Time": time, "AM_PM": marker_part(original)}
    if parts:
        new.update({"Hour": token(time, ":", 0), "Minute": token(time, ":", 1), "Second": token(time, ":", 2)})
    new[col] = date_part(original)
    return df.withColumns(new)


def fill_missing(c: Column, value: Column, fill: str = "both", nan_capable: bool = True) -> Column:
    """Replace missing values of ``c`` with ``value``.

    ``fill="nan"`` replaces only NaN (and NaN text), ``"null"`` only NULL,
    ``"both"`` either.
    """
    if fill not in ("both", "nan", "null"):
        raise ValueError(f"fill must be 'both', 'nan' or 'null', not {fill!r}")
    tests = []
    if fill in ("both", "null"):
        tests.append(c.isNull())
    if fill in ("both", "nan") and nan_capable:
        tests.append(nan_text(c))
    if not tests:
        return c
    test = tests[0] if len(tests) == 1 else tests[0] | tests[1]
    return F.when(test, value).otherwise(c)


def impute_mode(
    df: DataFrame,
    cols: Sequence[str] = IMPUTED_COLUMNS,
    fill: str = "both",
    count_missing: bool = False,
) -> DataFrame:
    """Fill missing values of each column with that column's mode over ``df``.

    See :func:`blotter.operators.aggregates.column_modes` for the mode rule.
    With no qualifying value the mode is NULL and the column is unchanged.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    modes = column_modes(df, cols, count_missing=count_missing)
    # One scalar subquery returns every mode; Spark runs it once and reuses it.
    mode_row = modes.select(F.struct(*[F.col(f"`{c}`.value").alias(f"m{i}") for i, c in enumerate(cols)])).scalar()
    filled = {}
    for i, c in enumerate(cols):
        mode = mode_row[f"m{i}"]
        filled[c] = F.coalesce(fill_missing(F.col(c), mode, fill, can_hold_nan(fields[c])), F.col(c))
    return df.withColumns(filled)


def drop_null_rows(df: DataFrame, cols: Sequence[str] = ("Location",)) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL (NaN text and ``''`` are kept)."""
    cond = None
    for c in cols:
        test = F.col(c).isNotNull()
        cond = test if cond is None else cond & test
    return df.where(cond)


def sanitize_values(df: DataFrame, cols: Sequence[str] = IMPUTED_COLUMNS) -> DataFrame:
    """Replace characters outside ``[a-zA-Z0-9_]`` with ``_`` in each column (result is text)."""
    return df.withColumns({c: sanitize(F.col(c)) for c in cols})


def rename_spaces(df: DataFrame) -> DataFrame:
    """Replace each space in each column name with ``_``; case, order and values kept."""
    return df.toDF(*[underscore_spaces(c) for c in df.columns])


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Rename columns to safe identifiers; raises ``ValueError`` when two collide."""
    new = [safe_identifier(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, name in zip(df.columns, new):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {old!r} both become {name!r}")
        seen[name] = old
    return df.toDF(*new)


def clean_incidents(raw: DataFrame, fill: str = "both", count_missing: bool = False) -> DataFrame:
    """The cleaning job's transformation: 22 raw columns in, 18 cleaned columns out."""
    return (
        raw.transform(drop_columns)
        .transform(split_datetime)
        .transform(impute_mode, IMPUTED_COLUMNS, fill, count_missing)
        .transform(drop_null_rows)
        .transform(sanitize_values)
        .transform(rename_spaces)
    )


def updated_incidents(raw: DataFrame) -> DataFrame:
    """The SQL script's filtered table: 13 columns of rows that have an ``Updated On``."""
    return raw.where(F.col("Updated On").isNotNull()).select(*[F.col(f"`{c}`") for c in SQL_FILTERED_COLUMNS])
