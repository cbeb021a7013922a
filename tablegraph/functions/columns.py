"""Column expressions shared by every job: column roles, missing-value tests and keys.

Everything here returns a ``pyspark.sql.Column`` so that it stays inside Spark's
generated code; nothing is evaluated on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The observation table's measurement columns, in their declared order, and its label and key.
FEATURES: list[str] = [f"feature_{i}" for i in range(1, 16)]
TARGET = "target"
KEY = "obs_id"
SITE = "site"


def col(name: str) -> Column:
    """A column reference that tolerates dots and spaces in the name."""
    return F.col(f"`{name}`")


def usable(c: Column) -> Column:
    """True when the value is neither NULL nor NaN (infinities are values)."""
    return c.isNotNull() & ~F.isnan(c)


def finite(c: Column) -> Column:
    """True when the value is a finite number."""
    return usable(c) & (F.abs(c) != F.lit(float("inf")))


def all_of(conditions: Sequence[Column]) -> Column:
    if not conditions:
        return F.lit(True)
    return reduce(lambda a, b: a & b, conditions)


def complete(columns: Sequence[str]) -> Column:
    """True when none of ``columns`` is NULL or NaN."""
    return all_of([usable(col(c)) for c in columns])


def all_finite(columns: Sequence[str]) -> Column:
    return all_of([finite(col(c)) for c in columns])


def sum_of(columns: Sequence[str]) -> Column:
    """Plain left-to-right sum; an infinity or NaN propagates as IEEE arithmetic gives."""
    return reduce(lambda a, b: a + b, [col(c) for c in columns])


def normalized_site(c: Column) -> Column:
    """Site code with spaces trimmed and lower-cased; NULL when nothing is left."""
    s = F.lower(F.trim(c))
    return F.when(F.length(s) > 0, s)


def seeded_key_hash(key: Column, seed: str = "42") -> Column:
    """Lower-case hex MD5 of the text ``'<seed>:<key>'``; orders rows reproducibly."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of numeric columns in schema order, minus ``exclude``."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in set(exclude)
    ]


def observation_frame(df: DataFrame, key: str = KEY, features: Sequence[str] = FEATURES,
                      target: str = TARGET) -> DataFrame:
    """The key, the features (as doubles) and the label, in that order."""
    cols = [col(key)] + [col(c).cast("double").alias(c) for c in features]
    cols.append(col(target).cast("double").alias(target))
    return df.select(*cols)
