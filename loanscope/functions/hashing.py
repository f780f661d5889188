"""Keyed randomness.

Every random choice (samples, splits, folds, bootstrap weights) is a pure
function of a purpose string, a seed and the row key, so it repeats exactly
whatever the partitioning, and can be reproduced by any engine that has MD5.
The hash is the first 32 bits of MD5 over ``"<purpose>:<key>"``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = float(2 ** 32)


def keyed_hash(purpose: str, *keys) -> Column:
    """32-bit unsigned hash (as bigint) of ``purpose:key1:key2...``."""
    parts = [F.lit(purpose)] + [F.col(k) if isinstance(k, str) else k for k in keys]
    text = F.concat_ws(":", *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def keyed_uniform(purpose: str, *keys) -> Column:
    """Uniform number in [0, 1) derived from :func:`keyed_hash`."""
    return keyed_hash(purpose, *keys) / F.lit(TWO_32)


def row_hashes(columns: Sequence[str]) -> tuple[Column, Column]:
    """Two 64-bit hashes over the same values, alike for equal rows (NULL = NULL,
    NaN = NaN).  NULLs do not change a running hash, so their places count too."""
    cols = [F.col(f"`{c}`") for c in columns]
    nulls = [c.isNull() for c in cols]
    return F.xxhash64(*nulls, *cols), F.xxhash64(*reversed(cols), *nulls)


def poisson_cut_points(mean: float = 1.0, count: int = 10) -> list[int]:
    """Cut points on the 32-bit hash for a Poisson draw by inversion.

    The k-th point is floor(2^32 * P(X <= k-1)); the draw is the number of
    points the hash reaches.  Ten points cover Poisson(1) up to 10, whose
    remaining tail is below 1e-8.
    """
    points, cdf, pmf = [], 0.0, math.exp(-mean)
    for k in range(count):
        cdf += pmf
        points.append(int(math.floor(TWO_32 * cdf)))
        pmf *= mean / (k + 1)
    return points


POISSON1_CUTS = poisson_cut_points()


def poisson1_weight(hash_col: Column) -> Column:
    """Poisson(1) count for a uniform 32-bit hash, by inversion of the CDF."""
    total = F.lit(0)
    for cut in POISSON1_CUTS:
        total = total + F.when(hash_col >= F.lit(cut), 1).otherwise(0)
    return total.cast("int")


def poisson1_weight_sql(hash_sql: str) -> str:
    """The same draw as SQL text, for oracle queries."""
    return "(" + " + ".join(f"CASE WHEN {hash_sql} >= {c} THEN 1 ELSE 0 END" for c in POISSON1_CUTS) + ")"


def keyed_hash_sql(purpose: str, *key_sql: str) -> str:
    """The same hash as DuckDB SQL text, for oracle queries."""
    text = " || ':' || ".join([f"'{purpose}'"] + [f"CAST({k} AS VARCHAR)" for k in key_sql])
    return f"CAST('0x' || substr(md5({text}), 1, 8) AS BIGINT)"


# Hex form of the cut points: fixed-width lowercase hex compares as the number does.
POISSON1_HEX_CUTS = [format(c, "08x") for c in POISSON1_CUTS]

WORDS_PER_DIGEST = 4  # an MD5 digest holds four independent 32-bit words


def poisson1_weight_hex(word: Column) -> Column:
    """Poisson(1) count for an 8-character hex word of a digest."""
    total = F.lit(0)
    for cut in POISSON1_HEX_CUTS:
        total = total + F.when(word >= F.lit(cut), 1).otherwise(0)
    return total.cast("int")


def poisson1_weight_hex_sql(word_sql: str) -> str:
    return "(" + " + ".join(f"CASE WHEN {word_sql} >= '{c}' THEN 1 ELSE 0 END" for c in POISSON1_HEX_CUTS) + ")"
