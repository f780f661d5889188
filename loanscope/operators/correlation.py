"""Correlation of many columns from one pass: centred cross-products that can be merged.

Every task reduces its rows to their count, the means, and the matrix of products of
deviations from those means.  Two such summaries merge exactly (Chan, Golub and LeVeque
1979), without the loss of digits that plain sums of products have for large values.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Summaries that one task merges.
MERGED = 64
LAYOUT = "part bigint, n bigint, least array<double>, most array<double>, mean array<double>, products array<double>"


def _merge(a: tuple, b: tuple) -> tuple:
    """Summaries are (n, least, most, mean, products)."""
    n = a[0] + b[0]
    gap = b[3] - a[3]
    products = a[4] + b[4] + np.outer(gap, gap) * (a[0] / n * b[0])
    return n, np.minimum(a[1], b[1]), np.maximum(a[2], b[2]), a[3] + gap * (b[0] / n), products


def _as_batch(part: int, summary: tuple) -> pa.RecordBatch:
    n, *arrays = summary
    return pa.RecordBatch.from_arrays(
        [pa.array([part]), pa.array([n]), *(pa.array([a.ravel()], pa.list_(pa.float64())) for a in arrays)],
        ["part", "n", "least", "most", "mean", "products"])


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, part = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        part = batch["part"][0].as_py()
        values = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.drop_columns(["part"]).columns])
        mean = values.mean(axis=0)
        off = values - mean
        rest = off.mean(axis=0)  # what rounding left in the mean of large values
        mean, off = mean + rest, off - rest
        own = len(values), values.min(axis=0), values.max(axis=0), mean, off.T @ off
        total = own if total is None else _merge(total, own)
    if total is not None:
        yield _as_batch(part, total)


def _merge_all(table: pa.Table) -> pa.Table:
    total = None
    for row in table.to_pylist():
        least, most, mean, products = (np.array(row[c]) for c in ("least", "most", "mean", "products"))
        own = row["n"], least, most, mean, products.reshape(len(mean), -1)
        total = own if total is None else _merge(total, own)
    return pa.Table.from_batches([_as_batch(table["part"][0].as_py(), total)])


def pairwise_correlation(df: DataFrame, columns: Sequence[str], work_dir: str) -> DataFrame:
    """``feature_a, feature_b, correlation`` for each pair of ``columns``, in their order.

    The columns are doubles without NULL or NaN.  The correlation is NULL where a column is
    constant; an empty table gives no rows.  The tasks' summaries are written to ``work_dir``
    and merged MERGED at a time, so no task gathers those of the whole cluster.
    """
    parts = df.select(F.spark_partition_id().cast("bigint").alias("part"), *columns).mapInArrow(_summarise, LAYOUT)
    parts.write.mode("overwrite").parquet(work_dir)
    merged = df.sparkSession.read.schema(LAYOUT).parquet(work_dir)
    groups = (merged.agg(F.max("part")).first()[0] or 0) + 1
    while True:
        merged = merged.withColumn("part", F.floor(F.col("part") / MERGED)).groupBy("part").applyInArrow(_merge_all, LAYOUT)
        groups = -(-groups // MERGED)
        if groups == 1:
            break
    names = F.array(*[F.lit(c) for c in columns])
    width = len(columns)
    spread = lambda i: F.sqrt(F.get("products", i * (width + 1)))
    varies = lambda i: F.get("least", i) < F.get("most", i)
    a, b = F.floor(F.col("at") / width).cast("int"), F.col("at") % width
    pairs = merged.select("least", "most", "products", F.posexplode("products").alias("at", "product")).where(a < b)
    ratio = F.when(varies(a) & varies(b), F.col("product") / (spread(a) * spread(b)))
    bounded = F.when(ratio.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)))
    return pairs.select(F.get(names, a).alias("feature_a"), F.get(names, b).alias("feature_b"), bounded.alias("correlation"))
