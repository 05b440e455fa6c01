"""Column-level cleaning: defaults for missing values, integer text and crosses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fill_codes(df: DataFrame, cols, code_default: int = -1) -> DataFrame:
    """Replace NULL in the integer code columns that are present by ``code_default``."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(code_default).cast(df.schema[c].dataType)) for c in present})


def fill_values(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace NULL by a per-column default for the columns that are present."""
    present = {c: v for c, v in defaults.items() if c in df.columns}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in present.items()})


def int_text(c) -> Column:
    """Plain integer text of a numeric column: never a decimal point, '-' when negative."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("bigint").cast("string")


def cross(a, b, code_default: int = -1) -> Column:
    """'a_b' of two integer codes, NULL codes first replaced by ``code_default``."""
    fa = F.coalesce(F.col(a).cast("bigint"), F.lit(code_default).cast("bigint"))
    fb = F.coalesce(F.col(b).cast("bigint"), F.lit(code_default).cast("bigint"))
    return F.concat(int_text(fa), F.lit("_"), int_text(fb))


def binary_digits(col, digits: int) -> list[Column]:
    """The lowest binary digits of an integer id as 1.0 and -1.0; a missing id gives zeros.

    A compact encoding of ids with many values: rare ids share what the digits have in common.
    """
    value = (F.col(col) if isinstance(col, str) else col).cast("bigint")
    return [F.coalesce(F.shiftright(value, i).bitwiseAND(F.lit(1)) * 2.0 - 1.0, F.lit(0.0)) for i in range(digits)]


def project(df: DataFrame, keep=(), drop=("noclk",), keep_suffix: str = "_selected") -> DataFrame:
    """Drop ``drop`` columns when present; with ``keep``, keep those that exist plus every
    column ending in ``keep_suffix``."""
    out = df.drop(*[c for c in drop if c in df.columns])
    if keep:
        cols = [c for c in out.columns if c in set(keep) or c.endswith(keep_suffix)]
        out = out.select(*cols)
    return out


def filter_label(df: DataFrame, value: int, label: str = "label") -> DataFrame:
    """Rows with the given label (1 for positives, 0 for negatives)."""
    return df.filter(F.col(label) == F.lit(value))
