"""Preparing loan rows: coercion, filling, labels, feature arrays, schema
alignment, appends and merges by loan id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from ..functions.cleaning import (NUMBER_PATTERN, as_double, default_label, filled, filled_typed, model_value,
                                  text_number)
from ..functions.hashing import row_hashes
from ..layout import MODEL_FEATURES


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of every distinct row of ``df``.

    Whole rows are compared, but by their hashes, so only ``columns`` are shuffled.
    -0.0 equals 0.0 and becomes it."""
    one, two = row_hashes(df.columns)
    zeroed = [F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)).alias(c) if df.schema[c].dataType.simpleString() == "double" else c
              for c in columns]
    marked = df.select(*zeroed, one.alias("_one"), two.alias("_two"))
    return marked.dropDuplicates(["_one", "_two"]).select(*columns)


def fill_missing(df: DataFrame, features: Sequence[str] = MODEL_FEATURES, keep: Sequence[str] = ("id",)) -> DataFrame:
    """``keep`` columns and ``features`` with NULL and NaN replaced by zero of
    each column's own type (every feature filled, in the order given)."""
    return df.select(*keep, *[filled_typed(df, c).alias(c) for c in features])


def coerce_text_numbers(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ("id",)) -> DataFrame:
    """Text-number columns as doubles: 'NA' is 0.0, NULL stays NULL, other text
    is parsed (23-digit integers become the nearest double); bad text fails."""
    return df.select(*keep, *[text_number(F.col(c), c, 0.0).alias(c) for c in columns])


def binarize_loss(df: DataFrame, loss: str = "loss", keep: Sequence[str] = ("id",)) -> DataFrame:
    """``label`` 1.0 when loss > 0, 0.0 when 0, NULL when unknown."""
    return df.select(*keep, loss, default_label(F.col(loss)).cast("double").alias("label"))


def model_inputs(df: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> list[Column]:
    """The features as filled doubles: text read as numbers, 'NA', NULL and NaN as 0."""
    return [model_value(df, c).alias(c) for c in features]


def feature_array(df: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> Column:
    """One array<double> of the filled features in their fixed order."""
    return F.array(*[model_value(df, c) for c in features])


def align_to(df: DataFrame, target_schema, renames: dict[str, str] | None = None,
             text_na_value: float | None = None) -> DataFrame:
    """Select ``df``'s columns by name in the order and types of
    ``target_schema``.  Text is read into numeric columns ('NA' becomes
    ``text_na_value``); a missing column or an impossible cast fails."""
    renames = renames or {}
    cols = []
    for f in target_schema.fields:
        src = renames.get(f.name, f.name)
        if src not in df.columns:
            raise ValueError(f"cannot align: column {f.name} is missing")
        stype = df.schema[src].dataType
        c = F.col(src)
        if stype == f.dataType:
            cols.append(c.alias(f.name))
        elif isinstance(stype, StringType) and isinstance(f.dataType, NumericType):
            cols.append(text_number(c, f.name, text_na_value).cast(f.dataType).alias(f.name))
        elif isinstance(stype, NumericType) and isinstance(f.dataType, NumericType):
            cols.append(c.cast(f.dataType).alias(f.name))
        elif src != f.name and f.dataType.simpleString() == "date":
            cols.append(c.cast("date").alias(f.name))
        else:
            raise ValueError(f"cannot align {f.name}: {stype.simpleString()} to {f.dataType.simpleString()}")
    return df.select(*cols)


def batch_as_history(batch: DataFrame, history_schema) -> DataFrame:
    """Batch rows in the history layout: loaded_on = batch_date, received_at
    dropped, text f332 read as a double ('NA' becomes NULL).  Nothing filled."""
    return align_to(batch, history_schema, renames={"loaded_on": "batch_date"}, text_na_value=None)


def latest_copy(df: DataFrame, key: str = "id", order: str = "received_at") -> DataFrame:
    """One row per key: the copy with the latest ``order`` value.  Uses a
    partial aggregation, so a key with many copies is reduced map-side."""
    cols = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_row"))
    return picked.select(key, *[F.col("_row." + c).alias(c) for c in cols])


def upsert_by_key(base: DataFrame, incoming: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``base`` whose key is not in ``incoming``, then ``incoming``
    (already one row per key, in ``base``'s layout)."""
    kept = base.join(incoming.select(key), on=key, how="left_anti")
    return kept.unionByName(incoming)


def number_check(c: Column) -> Column:
    """A text number is valid when NULL, exactly 'NA', or a plain number
    (sign, digits, decimal part, exponent) with optional white space."""
    return c.isNull() | (c == F.lit("NA")) | c.rlike(NUMBER_PATTERN)


def validate_batch_rows(df: DataFrame, text_columns: Sequence[str], loss: str = "loss") -> DataFrame:
    """Add ``valid`` and ``reason`` (the first failing column in table order)."""
    checks = []
    for f in df.schema.fields:
        if f.name in text_columns:
            checks.append((f.name, number_check(F.col(f.name))))
        elif f.name == loss:
            checks.append((f.name, F.col(loss).isNull() | (F.col(loss) >= 0)))
    reason = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        reason = F.when(~ok, F.lit(name)).otherwise(reason)
    return df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def all_features_as_double(df: DataFrame, features: Sequence[str], codes: Sequence[str]) -> list[Column]:
    """Every feature as a filled double except codes, copied as text."""
    out = []
    for c in features:
        if c in codes:
            out.append(F.col(c))
        else:
            out.append(filled(as_double(df, c, 0.0)).alias(c))
    return out




def select_features(df: DataFrame, features: Sequence[str] | None = None,
                    exclude: Sequence[str] = ("id", "borrower_id", "loaded_on", "batch_date", "received_at", "loss"),
                    keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus the features: the given list, or every column
    but the key, context and target columns (an id is never a feature)."""
    chosen = list(features) if features is not None else [c for c in df.columns if c not in exclude and c not in keep]
    return df.select(*keep, *chosen)


def first_rows(df: DataFrame, n: int, order: Sequence) -> DataFrame:
    """The first ``n`` rows in an explicit order (Spark rows have none of their own)."""
    return df.orderBy(*order).limit(n)
