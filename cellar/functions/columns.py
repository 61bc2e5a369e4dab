"""Column-name and feature helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_names(df: DataFrame, old: str = " ", new: str = "_") -> DataFrame:
    """Replace every ``old`` in column names with ``new``; refuse names that would collide.

    Only the names change: rows, values and column order stay as they are. Spark resolves names
    case-insensitively by default, so collisions are checked without case.
    """
    names = [c.replace(old, new) for c in df.columns]
    seen: dict[str, str] = {}
    for original, name in zip(df.columns, names):
        key = name.lower()
        if key in seen:
            raise ValueError(
                f"columns {seen[key]!r} and {original!r} would both be named {name!r}"
            )
        seen[key] = original
    return df.toDF(*names)


def nan_to_null(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in floating-point columns, so that both count as missing."""
    floating = (T.DoubleType, T.FloatType)
    targets = set(cols) if cols is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, floating)
    }
    return df.select(
        *[
            F.when(~F.isnan(F.col(c)), F.col(c)).alias(c) if c in targets else F.col(c)
            for c in df.columns
        ]
    )


def pack_features(cols: Sequence[str]) -> Column:
    """All feature columns, in training order, as one struct value."""
    return F.struct(*[F.col(c) for c in cols])


def positive_probability(col: str = "probability") -> Column:
    """Probability of class 1 from an MLlib probability vector."""
    return vector_to_array(F.col(col))[1]


def all_present(cols: Sequence[str]) -> Column:
    """True when none of the columns is NULL or NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond
