"""Reproducible samples, splits and folds from the keyed hash.

A row's fate depends only on its key and the seed, never on partitioning.
Exact per-class counts (stratified split, folds) come from a distributed rank:
rows are bucketed by the top bits of their hash, bucket counts give offsets,
and a window inside each (class, bucket) finishes the numbering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import keyed_hash, keyed_uniform
from .ordering import global_row_number, split_points

HASH_BUCKET_BITS = 16  # 65,536 buckets per class: 15 million rows each for 10^12 rows


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: str = "id", purpose: str = "sample") -> DataFrame:
    """Rows kept independently with probability ``fraction`` (copies of a key share a fate)."""
    return df.where(keyed_uniform(f"{purpose}:{seed}", key) < F.lit(fraction))


def random_split(df: DataFrame, weights: Sequence[float], seed: int, names: Sequence[str] = ("train", "test"),
                 key: str = "id", purpose: str = "split") -> DataFrame:
    """Add ``split``: the name whose cumulative weight range holds the row's uniform number."""
    total = float(sum(weights))
    u = keyed_uniform(f"{purpose}:{seed}", key)
    expr = F.lit(names[-1])
    bound = 0.0
    edges = []
    for w in weights[:-1]:
        bound += w / total
        edges.append(bound)
    for name, edge in reversed(list(zip(names[:-1], edges))):
        expr = F.when(u < F.lit(edge), F.lit(name)).otherwise(expr)
    return df.withColumn("split", expr)


def rank_within_class(df: DataFrame, label: str, seed: int, key: str = "id", purpose: str = "strat") -> DataFrame:
    """Add ``rank`` (1-based, shuffled by the keyed hash) and ``class_size`` per ``label``."""
    h = keyed_hash(f"{purpose}:{seed}", key)
    with_h = df.withColumn("_h", h)
    bucket = F.shiftright(F.col("_h"), 32 - HASH_BUCKET_BITS).cast("int")
    ranked = global_row_number(with_h, order="_h", tie=key, partition_keys=[label], bucket_col=bucket, name="rank",
                               total="class_size")
    return ranked.drop("_h")


def round_half_up(n, fraction: float):
    """round(n * fraction) with halves rounded up, in exact decimal arithmetic."""
    frac = F.lit(str(fraction)).cast("decimal(20,18)")
    return F.floor(n.cast("decimal(38,0)") * frac + F.lit("0.5").cast("decimal(2,1)")).cast("bigint")


def stratified_split(df: DataFrame, test_fraction: float, seed: int, label: str = "label", key: str = "id") -> DataFrame:
    """Add ``split``: within each label exactly round_half_up(fraction x n) rows are 'test'."""
    ranked = rank_within_class(df, label, seed, key)
    n_test = round_half_up(F.col("class_size"), test_fraction)
    return ranked.withColumn("split", F.when(F.col("rank") <= n_test, "test").otherwise("train")).drop(
        "rank", "class_size")


def stratified_folds(df: DataFrame, k: int, seed: int, label: str = "label", key: str = "id") -> DataFrame:
    """Add ``fold`` 0..k-1; within each label fold sizes differ by at most one,
    lower-numbered folds taking the extra rows."""
    ranked = rank_within_class(df, label, seed, key, purpose="folds")
    return ranked.withColumn("fold", ((F.col("rank") - 1) % k).cast("int")).drop("rank", "class_size")


def systematic_sample(df: DataFrame, step: int, order: str = "id", tie: Sequence[str] = ()) -> DataFrame:
    """Rows numbered 1, 2, ... by ``order`` (then ``tie``, NULLs first); keep
    rows 1, 1 + step, 1 + 2 step, ..."""
    cuts = split_points(df, order)
    numbered = global_row_number(df, order=order, tie=tie, cuts=cuts, name="rank")
    return numbered.where((F.col("rank") - 1) % step == 0)
