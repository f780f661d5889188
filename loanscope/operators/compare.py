"""Champion against challenger: t-test, promotion rule, quality floor, and a
paired bootstrap interval for the AUC difference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.stats import student_t_two_sided_p
from ..layout import CHALLENGER, CHAMPION
from .metrics import auc_from_cells, bootstrap_weights, score_cells, usable


def auc_ttest(boot: DataFrame, key: str = "run_id", model: str = "model",
              old: str = CHAMPION, new: str = CHALLENGER, value: str = "auc") -> DataFrame:
    """Two-sided pooled-variance Student t-test of ``old`` against ``new``
    bootstrap AUCs per ``key``; NULL AUCs are skipped.

    ``t = (mean_old - mean_new) / sqrt(sp2 (1/n_old + 1/n_new))``; with zero
    pooled variance p is NULL for equal means and 0 otherwise.
    """
    stats = boot.where(F.col(value).isNotNull() & F.col(model).isin(old, new)).groupBy(key).agg(
        F.count(F.when(F.col(model) == old, F.col(value))).alias("n_old"),
        F.count(F.when(F.col(model) == new, F.col(value))).alias("n_new"),
        F.avg(F.when(F.col(model) == old, F.col(value))).alias("mean_old"),
        F.avg(F.when(F.col(model) == new, F.col(value))).alias("mean_new"),
        F.stddev_samp(F.when(F.col(model) == old, F.col(value))).alias("sd_old"),
        F.stddev_samp(F.when(F.col(model) == new, F.col(value))).alias("sd_new"),
    ).where((F.col("n_old") > 0) & (F.col("n_new") > 0))
    dof = (F.col("n_old") + F.col("n_new") - 2).cast("int")
    var_old = F.coalesce(F.col("sd_old") * F.col("sd_old"), F.lit(0.0))
    var_new = F.coalesce(F.col("sd_new") * F.col("sd_new"), F.lit(0.0))
    sp2 = ((F.col("n_old") - 1) * var_old + (F.col("n_new") - 1) * var_new) / F.col("df")
    se = F.sqrt(F.col("_sp2") * (1.0 / F.col("n_old") + 1.0 / F.col("n_new")))
    diff = F.col("mean_old") - F.col("mean_new")
    out = (stats.withColumn("df", dof)
           .withColumn("_sp2", F.when(F.col("df") > 0, sp2))
           .withColumn("t", F.when(F.col("_sp2") > 0, diff / se)))
    p = (F.when(F.col("_sp2").isNull(), F.lit(None).cast("double"))
         .when(F.col("_sp2") == 0, F.when(diff == 0, F.lit(None).cast("double")).otherwise(F.lit(0.0)))
         .otherwise(student_t_two_sided_p(F.col("t"), F.col("df"))))
    return out.select(key, F.col("n_old").cast("bigint"), F.col("n_new").cast("bigint"), "mean_old", "mean_new",
                      "sd_old", "sd_new", "t", "df", p.alias("p"))


def promotion_decision(aucs: DataFrame, ttest: DataFrame, runs: DataFrame, key: str = "run_id",
                       model: str = "model", old: str = CHAMPION, new: str = CHALLENGER) -> DataFrame:
    """``run_id, alpha, auc_old, auc_new, p, changed, best_auc``.

    Promote (``changed = 1``) when ``p < alpha`` and ``auc_new >= auc_old``;
    a NULL or NaN p never promotes.  The point AUCs are compared, not the
    bootstrap means.
    """
    pivot = aucs.groupBy(key).agg(
        F.max(F.when(F.col(model) == old, 1)).alias("_has_old"),
        F.max(F.when(F.col(model) == new, 1)).alias("_has_new"),
        F.max(F.when(F.col(model) == old, F.col("auc"))).alias("auc_old"),
        F.max(F.when(F.col(model) == new, F.col("auc"))).alias("auc_new"),
    ).where(F.col("_has_old").isNotNull() & F.col("_has_new").isNotNull())
    joined = (pivot.join(runs.select(key, "alpha"), on=key, how="left")
              .join(ttest.select(key, "p"), on=key, how="left"))
    changed = F.when(F.col("p").isNotNull() & ~F.isnan(F.col("p")) & (F.col("p") < F.col("alpha"))
                     & (F.col("auc_new") >= F.col("auc_old")), 1).otherwise(0)
    return joined.select(key, "alpha", "auc_old", "auc_new", "p", changed.alias("changed")).withColumn(
        "best_auc", F.when(F.col("changed") == 1, F.col("auc_new")).otherwise(F.col("auc_old")))


def quality_alert(decision: DataFrame, floors: DataFrame, key: str = "run_id") -> DataFrame:
    """``run_id, floor, best_auc, status``: 'alert' strictly below the floor,
    'good' at or above it, NULL without a best AUC.  It only reports."""
    j = decision.select(key, "best_auc").join(floors.select(key, "floor"), on=key, how="left")
    status = (F.when(F.col("best_auc").isNull() | F.col("floor").isNull(), F.lit(None).cast("string"))
              .when(F.col("best_auc") < F.col("floor"), F.lit("alert")).otherwise(F.lit("good")))
    return j.select(key, "floor", "best_auc", status.alias("status"))


def paired_auc_difference(
    scores: DataFrame,
    key: str = "run_id",
    model: str = "model",
    row_key: str = "id",
    old: str = CHAMPION,
    new: str = CHALLENGER,
    replicates: int = 100,
    seed: int = 42,
    level: float = 0.95,
    cuts: Sequence[float] | None = None,
) -> DataFrame:
    """``run_id, diff, lo, hi, significant``: the challenger-minus-champion AUC
    on ids scored by both, and a paired bootstrap percentile interval in which
    each id gets one Poisson(1) weight per replicate shared by both models."""
    ok = scores.where(usable() & F.col(model).isin(old, new)).select(key, model, row_key, "score", "label")
    both = ok.groupBy(key, row_key).agg(F.countDistinct(model).alias("_m")).where(F.col("_m") == 2).drop("_m")
    paired = ok.join(both, on=[key, row_key], how="left_semi")

    point = auc_from_cells(score_cells(paired, [key, model], keep_empty_groups=False), [key, model], cuts)
    diff = point.groupBy(key).agg(
        (F.max(F.when(F.col(model) == new, F.col("auc"))) - F.max(F.when(F.col(model) == old, F.col("auc")))).alias("diff"))

    weighted = bootstrap_weights(paired, [key, model], row_key, replicates, seed, purpose="pairboot", paired=True)
    cells = score_cells(weighted, [key, model, "replicate"], weight=F.col("weight"), keep_empty_groups=False)
    boot = auc_from_cells(cells, [key, model, "replicate"], cuts)
    rep_diff = boot.groupBy(key, "replicate").agg(
        (F.max(F.when(F.col(model) == new, F.col("auc"))) - F.max(F.when(F.col(model) == old, F.col("auc")))).alias("d"))
    tail = (1.0 - level) / 2.0
    interval = rep_diff.where(F.col("d").isNotNull()).groupBy(key).agg(
        F.percentile(F.col("d"), F.array(F.lit(tail), F.lit(1.0 - tail))).alias("_q"))
    return diff.join(interval, on=key, how="left").select(
        key, "diff",
        F.col("_q")[0].alias("lo"), F.col("_q")[1].alias("hi"),
        F.coalesce((F.col("_q")[0] > 0) | (F.col("_q")[1] < 0), F.lit(False)).alias("significant"),
    )
