"""Ranking metrics from any table holding a group key, a score and a 0/1 label.

Everything starts from *cells*: one row per group and distinct score with the
(weighted) counts of positives and negatives.  Cells are built with a partial
(map-side) aggregation, so the shuffle carries distinct scores, not rows.

* AUC: with ``cum_neg`` the running negative count in ascending score order,
  ``auc = sum(pos * (2 cum_neg - neg)) / (2 P N)``; ties count one half.
* ROC: one point per distinct score from the top, plus the origin.
* Bootstrap: every row gets an independent Poisson(1) count per replicate from
  the keyed hash, and the weighted AUC is computed for all replicates at once,
  with the replicate as one more grouping key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import POISSON1_HEX_CUTS, WORDS_PER_DIGEST, poisson1_weight_hex
from .ordering import bucket_among, running_sums, split_points

AUTO = "auto"


def resolve_cuts(df: DataFrame, cuts, score: str = "score", label: str = "label"):
    """Cut points for splitting large groups: given, or probed from ``df``
    with ``"auto"`` (one pass; none when the input fits one task)."""
    if isinstance(cuts, str):
        return split_points(df.where(usable(score, label)), score)
    return cuts



def usable(score: str = "score", label: str = "label") -> Column:
    """A row can be ranked: known label, score neither NULL nor NaN."""
    return F.col(label).isNotNull() & F.col(score).isNotNull() & ~F.isnan(F.col(score))


def score_cells(
    df: DataFrame,
    keys: Sequence[str],
    score: str = "score",
    label: str = "label",
    weight: Column | None = None,
    keep_empty_groups: bool = True,
) -> DataFrame:
    """``keys, score, pos, neg`` with (weighted) class counts per distinct score.

    Rows that cannot be ranked add a zero-weight cell when ``keep_empty_groups``
    so that every group of the input still appears in the result.
    """
    w = F.lit(1.0) if weight is None else weight.cast("double")
    ok = usable(score, label)
    lab = F.col(label).cast("double")
    pos = F.when(ok, w * lab).otherwise(F.lit(0.0))
    neg = F.when(ok, w * (F.lit(1.0) - lab)).otherwise(F.lit(0.0))
    src = df if keep_empty_groups else df.where(ok)
    s = F.when(ok, F.col(score).cast("double"))
    return (src.select(*keys, s.alias("score"), pos.alias("pos"), neg.alias("neg"))
            .groupBy(*keys, "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))


def auc_from_cells(cells: DataFrame, keys: Sequence[str], cuts: Sequence[float] | None = None) -> DataFrame:
    """``keys, n_pos, n_neg, auc`` (weighted counts as doubles; NULL AUC for one class)."""
    ranked = running_sums(cells, keys, "score", ["neg"], ascending=True, cuts=cuts)
    agg = ranked.groupBy(*keys).agg(
        F.sum(F.col("pos") * (2.0 * F.col("cum_neg") - F.col("neg"))).alias("_num"),
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_num") / (2.0 * F.col("n_pos") * F.col("n_neg")))
    return agg.select(*keys, "n_pos", "n_neg", auc.alias("auc"))


def roc_auc(
    df: DataFrame,
    keys: Sequence[str],
    score: str = "score",
    label: str = "label",
    cuts: Sequence[float] | str | None = None,
) -> DataFrame:
    """Exact AUC per group: ``keys, n, n_positive, auc``."""
    cuts = resolve_cuts(df, cuts, score, label)
    cells = score_cells(df, keys, score, label)
    out = auc_from_cells(cells, keys, cuts)
    return out.select(
        *keys,
        (F.col("n_pos") + F.col("n_neg")).cast("bigint").alias("n"),
        F.col("n_pos").cast("bigint").alias("n_positive"),
        "auc",
    )


def roc_curve(
    df: DataFrame,
    keys: Sequence[str],
    score: str = "score",
    label: str = "label",
    cuts: Sequence[float] | str | None = None,
) -> DataFrame:
    """``keys, threshold, fpr, tpr``: one point per distinct score, plus the
    origin (threshold NULL), for groups holding both labels."""
    cuts = resolve_cuts(df, cuts, score, label)
    cells = score_cells(df.where(usable(score, label)), keys, score, label, keep_empty_groups=False)
    totals = cells.groupBy(*keys).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N")).where(
        (F.col("_P") > 0) & (F.col("_N") > 0))
    ranked = running_sums(cells, keys, "score", ["pos", "neg"], ascending=False, cuts=cuts)
    points = ranked.join(totals, on=list(keys), how="inner").select(
        *keys,
        F.col("score").alias("threshold"),
        (F.col("cum_neg") / F.col("_N")).alias("fpr"),
        (F.col("cum_pos") / F.col("_P")).alias("tpr"),
    )
    origin = totals.select(*keys, F.lit(None).cast("double").alias("threshold"),
                           F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return points.unionByName(origin)


def binned_roc_auc(
    df: DataFrame,
    keys: Sequence[str],
    score: str = "score",
    label: str = "label",
    max_bins: int = 1000,
) -> DataFrame:
    """AUC with scores cut into at most ``max_bins`` bins of about equal counts.

    Cut points are approximate quantiles of each group's scores, so the work is one
    sketch pass plus an aggregation over (group, bin): the exact distinct-score
    aggregation is never built.  Pairs in one bin count as ties.
    """
    keys = list(keys)
    shares = [i / max_bins for i in range(1, max_bins)]
    quantiles = F.percentile_approx(F.col(score).cast("double"), shares, 10 * max_bins)
    cuts = df.where(usable(score, label)).groupBy(*keys).agg(F.array_distinct(quantiles).alias("_cuts"))
    place = bucket_among(F.col(score).cast("double"), F.col("_cuts"), max_bins)
    binned = df.join(cuts, keys, "left").withColumn("_bin", F.when(usable(score, label), place)).drop("_cuts")
    cells = score_cells(binned, keys, "_bin", label)
    out = auc_from_cells(cells, keys)
    return out.select(
        *keys,
        (F.col("n_pos") + F.col("n_neg")).cast("bigint").alias("n"),
        F.col("n_pos").cast("bigint").alias("n_positive"),
        "auc",
    )


def bootstrap_weights(
    df: DataFrame,
    keys: Sequence[str],
    row_key: str = "id",
    replicates: int = 100,
    seed: int = 42,
    purpose: str = "boot",
    paired: bool = False,
    pair_key: str = "model",
) -> DataFrame:
    """Explode each row into ``replicate, weight`` with an independent
    Poisson(1) weight per row and replicate, dropping zero weights.

    One MD5 over ``purpose:seed:keys:chunk:row key`` serves four replicates
    (its four 32-bit words, ``replicate = 4 chunk + word``); each word's hex
    text is compared with the hex cut points of the Poisson(1) CDF.  With
    ``paired`` the ``pair_key`` column (the model) is left out of the hash, so
    both models see the same resample.
    """
    hash_keys = [k for k in keys if not (paired and k == pair_key)]
    chunks = -(-replicates // WORDS_PER_DIGEST)
    by_chunk = df.select("*", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("_chunk"))
    text = F.concat_ws(":", F.lit(f"{purpose}:{seed}"), *[F.col(k).cast("string") for k in hash_keys],
                       F.col("_chunk").cast("string"), F.col(row_key).cast("string"))
    digested = by_chunk.withColumn("_hex", F.md5(text))
    by_word = digested.select("*", F.explode(F.sequence(F.lit(0), F.lit(WORDS_PER_DIGEST - 1))).alias("_w"))
    word = F.expr("substring(_hex, _w * 8 + 1, 8)")
    worded = by_word.select(*df.columns, (F.col("_chunk") * WORDS_PER_DIGEST + F.col("_w")).cast("int").alias("replicate"),
                            word.alias("_word"))
    # a weight is positive exactly when the word reaches the first cut point
    kept = worded.where((F.col("replicate") < replicates) & (F.col("_word") >= F.lit(POISSON1_HEX_CUTS[0])))
    return kept.withColumn("weight", poisson1_weight_hex(F.col("_word"))).drop("_word")


def bootstrap_auc(
    df: DataFrame,
    keys: Sequence[str],
    score: str = "score",
    label: str = "label",
    row_key: str = "id",
    replicates: int = 100,
    seed: int = 42,
    paired: bool = False,
    cuts: Sequence[float] | str | None = None,
) -> DataFrame:
    """``keys, replicate, auc`` for every group of ``df`` and replicate.

    Only the narrow ``keys, score, label, id`` columns are exploded, zero
    weights are dropped at once, and the partial aggregation collapses rows to
    (group, replicate, score) cells before any shuffle.
    """
    keys = list(keys)
    cuts = resolve_cuts(df, cuts, score, label)
    ok = df.where(usable(score, label)).select(*keys, row_key, score, label)
    weighted = bootstrap_weights(ok, keys, row_key, replicates, seed, paired=paired)
    cells = score_cells(weighted, keys + ["replicate"], score, label, weight=F.col("weight"),
                        keep_empty_groups=False)
    aucs = auc_from_cells(cells, keys + ["replicate"], cuts)
    grid = (df.select(*keys).distinct()
            .select(*keys, F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("replicate")))
    return grid.join(aucs.select(*keys, "replicate", "auc"), on=keys + ["replicate"], how="left")


def bootstrap_summary(aucs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``n_replicates, mean_auc, sd_auc, min_auc, max_auc`` per group (NULLs skipped)."""
    return aucs.groupBy(*keys).agg(
        F.count("auc").alias("n_replicates"),
        F.avg("auc").alias("mean_auc"),
        F.when(F.count("auc") >= 2, F.stddev_samp("auc")).alias("sd_auc"),
        F.min("auc").alias("min_auc"),
        F.max("auc").alias("max_auc"),
    )


def equal_width_histogram(values: DataFrame, keys: Sequence[str], value: str = "auc", bins: int = 10) -> DataFrame:
    """``keys, bin, lo, hi, count``: ``bins`` equal bins from min to max, the
    last bin closed, empty bins kept; a zero range is widened by 0.5 each side."""
    keys = list(keys)
    vals = values.where(F.col(value).isNotNull())
    rng = vals.groupBy(*keys).agg(F.min(value).alias("_mn"), F.max(value).alias("_mx")).select(
        *keys,
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    )
    width = (F.col("_hi") - F.col("_lo")) / bins
    b = F.least(F.floor((F.col(value) - F.col("_lo")) / width).cast("int") + 1, F.lit(bins))
    counts = vals.join(rng, on=keys, how="inner").groupBy(*keys, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select(*keys, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    edge = lambda i: F.col("_lo") + (F.col("_hi") - F.col("_lo")) * i / bins
    return grid.join(counts, on=keys + ["bin"], how="left").select(
        *keys, "bin",
        edge(F.col("bin") - 1).alias("lo"),
        F.when(F.col("bin") == bins, F.col("_hi")).otherwise(edge(F.col("bin"))).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def calibration_by_decile(df: DataFrame, keys: Sequence[str], score: str = "score", label: str = "label",
                          row_key: str = "id", bins: int = 10, cuts: Sequence[float] | None = None) -> DataFrame:
    """``keys, decile, n, mean_score, default_rate``: rows ranked by score
    (ties by ``row_key``) within each group and cut into ``bins`` equal-count
    groups, decile = floor((rank - 1) * bins / n) + 1.  A calibrated model has
    mean scores close to the observed default rates."""
    from .ordering import global_row_number
    keys = list(keys)
    ok = df.where(usable(score, label)).select(*keys, row_key, F.col(score).cast("double").alias("score"),
                                               F.col(label).cast("double").alias("label"))
    ranked = global_row_number(ok, order="score", tie=row_key, partition_keys=keys, cuts=cuts, name="_rank",
                               total="_n")
    dec = (F.floor((F.col("_rank") - 1) * bins / F.col("_n")) + 1).cast("int")
    return ranked.groupBy(*keys, dec.alias("decile")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"), F.avg("label").alias("default_rate"))
