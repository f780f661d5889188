"""Profiling a wide table in a fixed number of passes.

Per-column statistics are computed by turning each row into one
``(column, kind, text, number)`` entry per column and aggregating twice: first
per distinct value (a partial, map-side aggregation, so the shuffle carries
distinct values, not rows), then per column.  The number of passes does not
depend on the table's width; only the output has one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, FloatType, IntegerType, IntegralType,
                               NumericType, StringType, StructField, StructType)

from ..functions.cleaning import default_label
from ..functions.hashing import row_hashes
from .ordering import running_sums, split_points


def _is_float(dtype) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def dtype_name(dtype) -> str:
    return dtype.simpleString()


def table_shape(df: DataFrame) -> DataFrame:
    """``n_rows, n_columns`` of a table (every row counted)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select("n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))


def label_counts(df: DataFrame, loss: str = "loss") -> DataFrame:
    """``label, n, share``: rows per default label (unknown loss left out)."""
    counts = df.select(default_label(F.col(loss)).alias("label")).where(F.col("label").isNotNull()).groupBy("label").agg(
        F.count(F.lit(1)).alias("n"))
    return counts.select("label", "n", (F.col("n") / F.sum("n").over(_whole())).alias("share"))


def _whole():
    from pyspark.sql import Window
    return Window.partitionBy()


def dtype_inventory(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``column, position, dtype, is_text`` from the schema alone (no data read)."""
    rows = [(f.name, i + 1, dtype_name(f.dataType), isinstance(f.dataType, StringType))
            for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "column string, position int, dtype string, is_text boolean")


def stack_structs(df: DataFrame, structs: Sequence[Column]) -> DataFrame:
    """One output row per struct per input row, with the struct's fields as
    columns (the ``stack`` generator: no per-row array is built)."""
    named = df.select(*[st.alias(f"_s{i}") for i, st in enumerate(structs)])
    args = ", ".join(f"_s{i}" for i in range(len(structs)))
    return named.select(F.expr(f"stack({len(structs)}, {args}) AS _e")).select("_e.*")


def _entry(df: DataFrame, name: str) -> Column:
    """One ``(column, kind, text, whole, real, num)`` entry for a value.

    The value is kept in its own kind of slot: text for strings and other
    types, ``whole`` (bigint) for integral types, ``real`` for floating types
    (-0.0 folded into 0.0).  Grouping on the slots is exact and avoids turning
    numbers into text.  ``num`` is the numeric value as a double for ranges.
    """
    dtype = df.schema[name].dataType
    c = F.col(f"`{name}`")
    null_long, null_double, null_text = F.lit(None).cast("bigint"), F.lit(None).cast("double"), F.lit(None).cast("string")
    if _is_float(dtype):
        kind = F.when(c.isNull(), "null").when(F.isnan(c), "nan").otherwise("value")
        real = F.when(kind == "value", F.when(c == 0, F.lit(0.0)).otherwise(c.cast("double")))
        text, whole, num = null_text, null_long, real
    elif isinstance(dtype, IntegralType):
        kind = F.when(c.isNull(), "null").otherwise("value")
        text, whole, real, num = null_text, c.cast("bigint"), null_double, c.cast("double")
    else:
        kind = F.when(c.isNull(), "null").otherwise("value")
        text, whole, real = c.cast("string"), null_long, null_double
        num = c.cast("double") if isinstance(dtype, NumericType) else null_double
    return F.struct(F.lit(name).alias("column"), kind.alias("kind"), text.alias("text"), whole.alias("whole"),
                    real.alias("real"), num.alias("num"))


def column_statistics(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``column, n_distinct, n_null, n_nan, min, max`` for every column.

    n_distinct counts distinct non-NULL values (NaN not counted, text exact);
    min and max are over numeric values as doubles, NaN skipped.
    """
    columns = list(columns or df.columns)
    entries = stack_structs(df, [_entry(df, c) for c in columns])
    values = entries.groupBy("column", "kind", "text", "whole", "real").agg(
        F.count(F.lit(1)).alias("n"), F.min("num").alias("num"))
    per_column = values.groupBy("column").agg(
        F.count(F.when(F.col("kind") == "value", 1)).alias("n_distinct"),
        F.coalesce(F.sum(F.when(F.col("kind") == "null", F.col("n"))), F.lit(0)).alias("n_null"),
        F.coalesce(F.sum(F.when(F.col("kind") == "nan", F.col("n"))), F.lit(0)).alias("n_nan"),
        F.min(F.when(F.col("kind") == "value", F.col("num"))).alias("min"),
        F.max(F.when(F.col("kind") == "value", F.col("num"))).alias("max"),
    )
    return per_column.select("column", F.col("n_distinct").cast("bigint"), F.col("n_null").cast("bigint"),
                             F.col("n_nan").cast("bigint"), "min", "max")


def variable_role(dtype, n_distinct: Column, is_id: bool, threshold: int) -> Column:
    """Role of a column: discrete, categorical, continuous or other.

    Strings are categorical up to ``threshold`` distinct values; 32-bit
    integers are discrete up to it; every other numeric type is continuous;
    ids, dates, timestamps and booleans are other.
    """
    if is_id:
        return F.lit("other")
    if isinstance(dtype, StringType):
        return F.when(n_distinct <= threshold, "categorical").otherwise("other")
    if isinstance(dtype, IntegerType):
        return F.when(n_distinct <= threshold, "discrete").otherwise("continuous")
    if isinstance(dtype, NumericType):
        return F.lit("continuous")
    return F.lit("other")


def _schema_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    rows = [(f.name, i + 1, dtype_name(f.dataType)) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "column string, position int, dtype string")


def _role_expr(df: DataFrame, id_columns: Sequence[str], threshold: int) -> Column:
    expr = F.lit("other")
    for f in df.schema.fields:
        expr = F.when(F.col("column") == f.name, variable_role(f.dataType, F.col("n_distinct"), f.name in id_columns,
                                                                threshold)).otherwise(expr)
    return expr


def _distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column, n_distinct`` (NULL not counted) of string and int columns.

    Numbers and texts are counted apart, so that numbers are compared as such."""
    parts = []
    for kind in ("int", "string"):
        own = [c for c in columns if df.schema[c].dataType.simpleString() == kind]
        if own:
            slots = ", ".join(f"{i}, _v{i}" for i in range(len(own)))
            values = df.select(*[F.col(f"`{c}`").alias(f"_v{i}") for i, c in enumerate(own)]).select(
                F.expr(f"stack({len(own)}, {slots}) AS (place, value)"))
            counts = values.distinct().groupBy("place").agg(F.count("value").alias("n_distinct"))
            parts.append(counts.select(F.get(F.array(*map(F.lit, own)), "place").alias("column"), "n_distinct"))
    return reduce(DataFrame.unionByName, parts)


def variable_types(spark: SparkSession, df: DataFrame, threshold: int = 10,
                   id_columns: Sequence[str] = ("id",)) -> DataFrame:
    """``column, n_distinct, role``; n_distinct is given for string and int columns."""
    counted = [f.name for f in df.schema.fields
               if isinstance(f.dataType, (StringType, IntegerType)) and f.name not in id_columns]
    stats = _distinct_counts(df, counted) if counted else None
    base = _schema_table(spark, df)
    joined = base.join(stats, on="column", how="left") if stats is not None else \
        base.withColumn("n_distinct", F.lit(None).cast("bigint"))
    return joined.select("column", "n_distinct", _role_expr(df, id_columns, threshold).alias("role"), "position")


def column_profile(spark: SparkSession, df: DataFrame, threshold: int = 10,
                   id_columns: Sequence[str] = ("id",)) -> DataFrame:
    """``column, dtype, role, n_distinct, n_null, min, max`` for every column."""
    stats = column_statistics(df)
    base = _schema_table(spark, df)
    return base.join(stats, on="column", how="left").select(
        "column", "dtype", _role_expr(df, id_columns, threshold).alias("role"), "n_distinct", "n_null", "min", "max",
        "position")


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``feature, position, value`` for every non-NULL, non-NaN value."""
    entries = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        entries.append(F.struct(F.lit(c).alias("feature"), F.lit(i + 1).alias("position"),
                                F.when(~F.isnan(v), v).alias("value")))
    return df.select(F.explode(F.array(*entries)).alias("e")).select("e.*").where(F.col("value").isNotNull())


def order_statistics(values: DataFrame, ranks: DataFrame, group: str = "feature") -> DataFrame:
    """``group, k, value``: the exact value at 1-based rank ``target`` for every
    ``(group, k, target)`` row of ``ranks``.

    Values are first reduced to a (group, value, count) histogram by a partial
    aggregation; a bucketed running count over distinct values then locates
    each rank, so no task ever holds a whole group's values.
    """
    hist = values.groupBy(group, "value").agg(F.count(F.lit(1)).alias("n"))
    cuts = split_points(hist, "value")
    ranked = running_sums(hist, [group], "value", ["n"], ascending=True, cuts=cuts)
    hit = ranked.join(F.broadcast(ranks), on=group, how="inner").where(
        (F.col("cum_n") >= F.col("target")) & (F.col("cum_n") - F.col("n") < F.col("target")))
    return hit.select(group, "k", "value")


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``feature, n, min, max, median`` per column, NULL and NaN skipped; the
    median is exact (mean of the two middle values for an even count) and is
    found by distributed rank selection, never by gathering a column."""
    values = _long_values(df, columns)
    basic = values.groupBy("feature", "position").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min"), F.max("value").alias("max"))
    ranks = basic.select("feature", F.explode(F.array(
        F.struct(F.lit(0).alias("k"), ((F.col("n") + 1) / 2).cast("bigint").alias("target")),
        F.struct(F.lit(1).alias("k"), (F.floor(F.col("n") / 2) + 1).cast("bigint").alias("target")))).alias("r")
    ).select("feature", "r.k", "r.target")
    middle = order_statistics(values, ranks).groupBy("feature").agg(F.avg("value").alias("median"))
    grid = df.sparkSession.createDataFrame([(c, i + 1) for i, c in enumerate(columns)], "feature string, position int")
    return (grid.join(basic.drop("position"), on="feature", how="left").join(middle, on="feature", how="left")
            .select("feature", "position", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                    "min", "max", "median"))


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75),
                     accuracy: int = 10000) -> DataFrame:
    """``feature, q, n, value``: approximate quantiles (rank error about n / accuracy)."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        v = F.when(~F.isnan(v), v)
        aggs += [F.count(v).alias(f"{c}__n"), F.percentile_approx(v, list(probs), accuracy).alias(f"{c}__q")]
    one = df.agg(*aggs)
    rows = []
    for i, c in enumerate(columns):
        for j, q in enumerate(probs):
            rows.append(F.struct(F.lit(c).alias("feature"), F.lit(float(q)).alias("q"), F.col(f"{c}__n").alias("n"),
                                 F.col(f"{c}__q")[j].alias("value"), F.lit(i * 100 + j).alias("position")))
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``column, n_distinct_est``: HyperLogLog++ estimates from one pass.

    Each value becomes a 64-bit hash of its typed value (NaN and NULL left
    out, -0.0 folded into 0.0), tagged with its column, and one sketch per
    column is merged across tasks; the work per row does not grow with the
    sketch size, and the estimate does not change with repeats or partitioning.
    """
    entries = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        if _is_float(f.dataType):
            c = F.when(~F.isnan(c), F.when(c == 0, F.lit(0.0)).otherwise(c))
        entries.append(F.struct(F.lit(f.name).alias("column"), F.lit(i + 1).alias("position"),
                                F.when(c.isNotNull(), F.xxhash64(c)).alias("h")))
    long = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return long.groupBy("column", "position").agg(
        F.approx_count_distinct("h", rsd).cast("bigint").alias("n_distinct_est"))


def missing_counts(df: DataFrame, columns: Sequence[str], source: str) -> DataFrame:
    """``source, feature, n_rows, n_null, n_nan, n_na, missing_share`` in one pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in columns:
        dtype = df.schema[c].dataType
        col = F.col(c)
        aggs.append(F.count(F.when(col.isNull(), 1)).alias(f"{c}__null"))
        aggs.append((F.count(F.when(F.isnan(col), 1)) if _is_float(dtype) else F.lit(0).cast("bigint")).alias(f"{c}__nan"))
        aggs.append((F.count(F.when(col == F.lit("NA"), 1)) if isinstance(dtype, StringType)
                     else F.lit(0).cast("bigint")).alias(f"{c}__na"))
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(source).alias("source"), F.lit(c).alias("feature"), F.col("__rows").alias("n_rows"),
                     F.col(f"{c}__null").alias("n_null"), F.col(f"{c}__nan").alias("n_nan"),
                     F.col(f"{c}__na").alias("n_na")) for c in columns]
    out = one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.withColumn("missing_share", (F.col("n_null") + F.col("n_nan") + F.col("n_na")) / F.col("n_rows"))


def label_rate_by(df: DataFrame, group: str, unit: Sequence[str], loss: str = "loss") -> DataFrame:
    """``group, n_loans, n_labelled, n_default, rate`` counting each ``unit``
    (an id, or a whole row) once per group."""
    lab = default_label(F.col(loss))
    units = df.select(group, *[c for c in unit if c != group], lab.alias("_label")).groupBy(
        group, *[c for c in unit if c != group]).agg(F.max("_label").alias("_label"))
    agg = units.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.count("_label").alias("n_labelled"),
        F.count(F.when(F.col("_label") == 1, 1)).alias("n_default"),
    )
    return agg.withColumn("rate", F.when(F.col("n_labelled") > 0, F.col("n_default") / F.col("n_labelled")))


def duplicate_rows(df: DataFrame, key: str = "id") -> DataFrame:
    """``id, n_copies, identical`` for keys stored more than once; identical
    when every copy is equal in all columns (NULL = NULL, NaN = NaN).  Only
    keys and row hashes are shuffled."""
    one, two = row_hashes(df.columns)
    per_key = df.select(key, one.alias("_one"), two.alias("_two")).groupBy(key).agg(
        F.count(F.lit(1)).alias("n_copies"),
        ((F.min("_one") == F.max("_one")) & (F.min("_two") == F.max("_two"))).alias("identical"))
    return per_key.where(F.col("n_copies") > 1)


def schema_alignment(spark: SparkSession, left: DataFrame, right: DataFrame,
                     left_name: str = "history", right_name: str = "batch") -> DataFrame:
    """``column, <left>_type, <right>_type, status`` comparing two schemas by name."""
    lt = {f.name: dtype_name(f.dataType) for f in left.schema.fields}
    rt = {f.name: dtype_name(f.dataType) for f in right.schema.fields}
    names = list(lt) + [n for n in rt if n not in lt]
    rows = []
    for i, n in enumerate(names):
        a, b = lt.get(n), rt.get(n)
        status = ("only_" + right_name if a is None else "only_" + left_name if b is None
                  else "same" if a == b else "type_differs")
        rows.append((n, a, b, status, i + 1))
    schema = StructType([StructField("column", StringType()), StructField(f"{left_name}_type", StringType()),
                         StructField(f"{right_name}_type", StringType()), StructField("status", StringType()),
                         StructField("position", IntegerType())])
    return spark.createDataFrame(rows, schema)
