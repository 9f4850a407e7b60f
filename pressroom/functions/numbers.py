"""Validation and parsing of numbers stored as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressroom.functions.urls import strip_space

# A plain decimal literal: optional sign, digits with optional fraction or a fraction alone,
# optional exponent.  'NaN', 'inf', '1,234' and '3.2%' are not literals.
DECIMAL_LITERAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def problem_of(raw: Column, trimmed: Column, number: Column) -> Column:
    """First failed check, given the stored value, its trimmed text and that text as a double."""
    return (
        F.when(raw.isNull(), "null_value")
        .when(trimmed == "", "blank_value")
        .when(~trimmed.rlike(DECIMAL_LITERAL_RE), "not_a_number")
        .when(number.isNull() | (F.abs(number) == float("inf")), "out_of_range")
    )


def with_parsed(df: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``problem`` (first failed check or NULL) and ``v`` (the double when valid).

    The trimmed text and the cast are computed once per row in their own projection, so the
    checks and the parsed value reuse them instead of re-evaluating the trim and cast.
    """
    staged = df.withColumn("_t", strip_space(F.col(value))).withColumn("_d", F.col("_t").try_cast("double"))
    problem = problem_of(F.col(value), F.col("_t"), F.col("_d"))
    staged = staged.withColumn("problem", problem)
    return staged.withColumn("v", F.when(F.col("problem").isNull(), F.col("_d"))).drop("_t", "_d")
