"""Running sums and ranks that never put one whole group into one task.

A window partitioned only by a group key (a model, a label) sends the group's
rows to a single task.  Instead rows are cut into ordered buckets by a
monotone function of the sort key; each bucket is totalled, the small table of
bucket totals gets its own running sum (the offsets), and a window within
``(group, bucket)`` finishes the job.  The result equals a plain running sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def approx_cut_points(df: DataFrame, column: str, n_buckets: int, accuracy: int = 10000) -> list[float]:
    """Up to ``n_buckets - 1`` distinct approximate quantiles of a column.

    Only the cut points (at most ``n_buckets - 1`` numbers) reach the driver.
    """
    if n_buckets <= 1:
        return []
    probs = [i / n_buckets for i in range(1, n_buckets)]
    row = df.select(F.percentile_approx(F.col(column).cast("double"), probs, accuracy).alias("q")).first()
    values = row["q"] if row is not None else None
    if not values:
        return []
    return sorted({float(v) for v in values if v is not None and v == v})


# Rows that one task ranks: the number of buckets grows with the input.
ROWS_PER_BUCKET = 500_000


def split_points(df: DataFrame, column: str, rows_per_task: int = ROWS_PER_BUCKET) -> list[float]:
    """Cut points that split ``column`` into buckets of about ``rows_per_task``
    rows, however many rows there are.  Only the cut points reach the driver."""
    n = df.select(F.count(F.col(column)).alias("n")).first()["n"]
    buckets = -(-n // rows_per_task)
    return approx_cut_points(df, column, buckets, max(10000, 10 * buckets))


def _match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` in which NULL equals NULL; ``left``'s keys stay."""
    right = right.withColumnsRenamed({k: "_r_" + k for k in keys})
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col("_r_" + k))
    return left.join(right, same).drop(*["_r_" + k for k in keys])


def bucket_of(c: Column, cuts: Sequence[float]) -> Column:
    """Number of cut points strictly below ``c`` (0..len(cuts)), by binary search.

    NULL is in a bucket of its own, -1, before every number; NaN is in the last."""
    if not cuts:
        return F.when(c.isNull(), F.lit(-1)).otherwise(F.lit(0))
    return bucket_among(c, F.array(*[F.lit(float(x)) for x in cuts]), len(cuts))


def bucket_among(c: Column, cuts: Column, most: int) -> Column:
    """As :func:`bucket_of`, for a sorted array column of at most ``most`` cut points."""
    n = F.size(cuts)
    steps = max(1, most.bit_length() + 1)
    init = F.struct(F.lit(0).alias("lo"), n.alias("hi"))

    def step(acc, _i):
        lo, hi = acc["lo"], acc["hi"]
        mid = F.floor((lo + hi) / 2).cast("int")
        below = F.get(cuts, mid) < c
        return F.when(lo >= hi, acc).otherwise(
            F.when(below, F.struct((mid + 1).alias("lo"), hi.alias("hi")))
            .otherwise(F.struct(lo.alias("lo"), mid.alias("hi")))
        )

    found = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step, lambda acc: acc["lo"])
    return F.when(c.isNull(), F.lit(-1)).when(F.isnan(c), n).otherwise(found)


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Sequence[str],
    ascending: bool = True,
    cuts: Sequence[float] | None = None,
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows of the same ``keys`` whose
    ``order`` value comes before or equals this row's (one row per order value
    and key is assumed, as after an aggregation)."""
    keys = list(keys)
    cuts = list(cuts or [])
    order_col = F.col(order).asc_nulls_first() if ascending else F.col(order).desc_nulls_last()
    b = "_bucket"
    with_b = df.withColumn(b, bucket_of(F.col(order).cast("double"), cuts))
    totals = with_b.groupBy(*keys, b).agg(*[F.sum(v).alias("_t_" + v) for v in values])
    bucket_order = F.col(b).asc() if ascending else F.col(b).desc()
    wb = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, b, *[F.coalesce(F.sum("_t_" + v).over(wb), F.lit(0)).alias("_o_" + v) for v in values])
    joined = _match(with_b, offsets, [*keys, b])
    w = Window.partitionBy(*keys, b).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col("_o_" + v) + F.sum(v).over(w)).alias(prefix + v) for v in values],
    )
    return out


def global_row_number(
    df: DataFrame,
    order: str,
    tie: str | Sequence[str] | None = None,
    partition_keys: Sequence[str] = (),
    bucket_col: Column | None = None,
    cuts: Sequence[float] | None = None,
    name: str = "row_number",
    total: str | None = None,
) -> DataFrame:
    """1-based row number within ``partition_keys`` in ``(order, *tie)`` order
    (NULLs first).

    Rows are bucketed by ``bucket_col`` (which must be monotone in ``order``)
    or by ``cuts`` on ``order``; bucket counts give each bucket's offset
    (and, with ``total``, the size of each partition-key group).
    """
    keys = list(partition_keys)
    b = "_bucket"
    if bucket_col is None:
        bucket_col = bucket_of(F.col(order).cast("double"), cuts or [])
    with_b = df.withColumn(b, bucket_col)
    counts = with_b.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(*keys).orderBy(F.col(b)).rowsBetween(Window.unboundedPreceding, -1)
    extra = [F.sum("_n").over(Window.partitionBy(*keys)).alias(total)] if total else []
    offsets = counts.select(*keys, b, F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_off"), *extra)
    joined = _match(with_b, offsets, [*keys, b])
    ties = [tie] if isinstance(tie, str) else list(tie or [])
    order_cols = [F.col(order).asc_nulls_first()] + [F.col(t).asc_nulls_first() for t in ties]
    w = Window.partitionBy(*keys, b).orderBy(*order_cols)
    return joined.select(*[F.col(c) for c in df.columns], (F.col("_off") + F.row_number().over(w)).cast("bigint").alias(name),
                         *([F.col(total)] if total else []))
