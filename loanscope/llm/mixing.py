"""Mixing of sources, languages and topics to target weights, in DataFrame operations only."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.shared import stored

#: How much of a difference in size stays between the values of each dimension: 1 all, 0 none.
EXPONENTS = {"source": 0.5, "lang": 0.7, "topic": 0.7}


def text_form(text: Column) -> Column:
    """A plain topic for collections without topic labels: how the text is laid out."""
    return (
        F.when(text.contains(" | "), "table")
        .when(text.rlike("[*$%&#]{3}"), "markup")
        .when(text.contains("\n"), "prose")
        .otherwise("note")
    )


def flattened_targets(cells: DataFrame, exponents: Mapping[str, float]) -> dict[str, DataFrame]:
    """For each dimension, (value, target): its share of tokens raised to an exponent, summing to one."""
    out = {}
    for name, exponent in exponents.items():
        sums = cells.groupBy(F.col(name).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(exponent)).alias("size")).where("size > 0")
        out[name] = sums.crossJoin(sums.agg(F.sum("size").alias("all"))).select("value", (F.col("size") / F.col("all")).alias("target"))
    return out


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], tolerance: float = 0.001, rounds: int = 50) -> DataFrame:
    """Iterative proportional fitting: cells with a `weight` whose sums meet every target.

    cells has one row for each combination of the dimensions, with its tokens.  Each round
    scales the weights to the targets of one dimension after the other, until none is
    further off than `tolerance` (relative), or for `rounds` rounds where targets contradict
    the empty combinations.  A value without a target gets no weight.
    """
    for name, target in targets.items():
        target = target.select(F.col("value").alias("_v"), F.col("target").alias(f"to_{name}"))
        cells = cells.join(target, F.col(name).eqNullSafe(F.col("_v"))).drop("_v")
    now = stored(cells.withColumn("weight", F.col("tokens").cast("double")), "cells")
    for _ in range(rounds):
        for name in targets:
            sums = now.groupBy(F.col(name).alias("_v")).agg(F.sum("weight").alias("_s"))
            now = now.join(sums, F.col(name).eqNullSafe(F.col("_v")))
            now = now.withColumn("weight", F.col("weight") * F.col(f"to_{name}") / F.col("_s")).drop("_v", "_s")
        now = stored(now, "cells")
        off = [
            now.groupBy(name).agg(F.abs(F.sum("weight") / F.first(f"to_{name}") - 1).alias("off")).select("off")
            for name in targets
        ]
        worst = off[0]
        for other in off[1:]:
            worst = worst.unionByName(other)
        if (worst.agg(F.max("off")).first()[0] or 0) <= tolerance:
            break
    return now


def mix_documents(
    docs: DataFrame,
    exponents: Mapping[str, float] | None = None,
    targets: Mapping[str, DataFrame] | None = None,
    share: float = 0.7,
    seed: int = 0,
) -> DataFrame:
    """Draw documents so that their tokens meet target shares in every dimension at once.

    docs needs doc_id, text and a column for each dimension.  `targets` gives (value, target)
    by dimension; without it, each dimension's own shares are flattened by `exponents`.
    Returns docs' rows as doc_id, the dimensions, tokens (words), weight (the share of its
    combination), rate, probability, copies and kept.  The rate is `share` times what a
    combination's weight asks for over what it has.  Each document is drawn `copies` times:
    the whole part of the rate, and once more with the chance that its fraction gives.  So
    scarce combinations meet their targets too, by repetition.  `probability` is the chance
    of one copy at least, and `kept` tells whether there is one.  The draw depends on
    seed and doc_id only; rows that repeat a doc_id share it.  Nulls are a value of their
    own.  Texts without words are never kept.
    """
    names = list(targets or exponents or EXPONENTS)
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", *names, tokens.alias("tokens")), "sized")
    cells = sized.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    cells = stored(cells.where("tokens > 0"), "cells")
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    raked = rake(cells, targets or flattened_targets(cells, exponents or EXPONENTS))
    ratio = F.col("weight") * total / F.col("tokens")
    raked = raked.select(
        F.struct(*names).alias("cell"), F.hash(*names).alias("again"), "weight", (share * ratio).alias("rate")
    )
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    joined = sized.withColumn("cell", F.struct(*names)).withColumn("again", F.hash(*names)).join(raked, ["cell", "again"], "left")
    rate = F.when(F.col("tokens") > 0, F.coalesce("rate", F.lit(0.0))).otherwise(0.0)
    copies = F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long")
    return joined.withColumn("rate", rate).select(
        "doc_id", *names, "tokens", "weight", "rate", F.least(F.lit(1.0), "rate").alias("probability"),
        copies.alias("copies"), (copies > 0).alias("kept"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling weight and number of copies for every document, raked to flattened source, language and topic shares."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_documents(docs.withColumn("topic", text_form(F.col("text"))))
