"""Cleaning rules as column expressions.

* Text numbers: the literal ``'NA'`` is zero, anything else must parse as a
  number; under ANSI mode a bad value fails the job instead of turning NULL.
* Filling: NULL and NaN become zero of the column's own type.
* Label: a loss amount becomes a 0/1 default flag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

# A number written as text: optional sign, digits with an optional decimal
# part, optional exponent.  White space around it is allowed.
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

# White space removed around values read from raw text (space, tab, CR, LF).
SPACE_CHARS = " \t\r\n"


def is_number_text(c: Column) -> Column:
    return c.rlike(NUMBER_PATTERN)


def strict_number(c: Column, what: str) -> Column:
    """Parse text as a double, failing the job on text that is not a number."""
    return F.when(c.isNull(), F.lit(None).cast("double")).when(
        is_number_text(c), F.trim(c).cast("double")
    ).otherwise(F.raise_error(F.concat(F.lit(f"not a number in {what}: '"), c, F.lit("'"))).cast("double"))


def text_number(c: Column, what: str, na_value: float | None = 0.0) -> Column:
    """Read a number-as-text column: 'NA' becomes ``na_value``, NULL stays NULL."""
    na = F.lit(na_value).cast("double")
    return F.when(c == F.lit("NA"), na).otherwise(strict_number(c, what))


def as_double(df: DataFrame, name: str, na_value: float | None = 0.0) -> Column:
    """A feature as double whatever its stored type (text numbers parsed)."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, StringType):
        return text_number(c, name, na_value)
    return c.cast("double")


def filled(c: Column) -> Column:
    """NULL and NaN become 0.0 (for doubles)."""
    return F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0))


def filled_typed(df: DataFrame, name: str) -> Column:
    """NULL (and NaN for floating types) become 0 while keeping the column's type."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0)).cast(dtype)
    if isinstance(dtype, NumericType):
        return F.coalesce(c, F.lit(0).cast(dtype))
    raise TypeError(f"{name} is {dtype.simpleString()}, not numeric; coerce it first")


def model_value(df: DataFrame, name: str) -> Column:
    """A model input: text read as a number ('NA' is 0), then NULL and NaN filled."""
    return filled(as_double(df, name, 0.0))


def default_label(loss: Column | None = None) -> Column:
    """1 when loss > 0, 0 when loss = 0, NULL when unknown (int)."""
    loss = F.col("loss") if loss is None else loss
    return F.when(loss > 0, 1).when(loss == 0, 0).cast("int")


def trimmed(c: Column) -> Column:
    return F.btrim(c, F.lit(SPACE_CHARS))
