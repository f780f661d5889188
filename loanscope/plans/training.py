"""Fitting, scoring and feature selection on the loan tables."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import default_label
from ..functions.hashing import keyed_uniform
from ..layout import MODEL_FEATURES, candidate_features
from ..operators import models, prepare, sampling, selection
from ..sources import model_store, tables
from ..workspace import source_key, workspace_path
from . import sampling as sampling_plans

SEED = 42


def models_root(spark: SparkSession, data_dir: str) -> str:
    return workspace_path(spark, "models", source_key(data_dir))


def labelled_training_rows(spark: SparkSession, data_dir: str, features=MODEL_FEATURES) -> DataFrame:
    """Distinct labelled history rows as ``id, label`` and double features."""
    h = prepare.distinct_rows(tables.history(spark, data_dir).where(F.col("loss").isNotNull()), ["id", "loss", *features])
    return models.model_frame(h.withColumn("label", default_label(F.col("loss")).cast("double")), features,
                              keep=["id", "label"])


def stratified_sides(spark: SparkSession, data_dir: str, features=MODEL_FEATURES) -> tuple[DataFrame, DataFrame]:
    """(train, test) sides of the stratified 70/30 split with double features."""
    rows = sampling_plans.labelled_loans(spark, data_dir, features)
    split = sampling.stratified_split(rows.select("id", "label"), 0.3, SEED).select("id", "split")
    framed = models.model_frame(rows.withColumn("label", F.col("label").cast("double")), features, keep=["id", "label"])
    joined = framed.join(split, on="id", how="inner")
    return joined.where(F.col("split") == "train").drop("split"), joined.where(F.col("split") == "test").drop("split")


def fitted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default boosted-tree classifier on the distinct labelled
    history, save it as a new version, and report its size and training AUC."""
    train = labelled_training_rows(spark, data_dir).cache()
    try:
        model = models.fit(train, MODEL_FEATURES, "label", seed=SEED)
        path = model_store.save_model(spark, model, models_root(spark, data_dir), role="candidate", note="fit_classifier")
        auc = models.overall_auc(model, train)
        n_trees = len(models.booster(model).trees)
    finally:
        train.unpersist()
    return spark.createDataFrame([(auc["n"], auc["n_positive"], n_trees, auc["auc"], path)],
                                 "n_rows bigint, n_positive bigint, n_trees int, train_auc double, model_path string"
                                 ).drop("model_path")


def fit_with_validation(spark: SparkSession, data_dir: str, eval_fraction: float = 0.2, max_iter: int = 20) -> DataFrame:
    """Fit on the train side while tracking AUC per iteration on an evaluation
    part of it; keep and save the model cut at the best iteration, and
    report its AUC on the untouched test side."""
    train, test = stratified_sides(spark, data_dir)
    marked = train.withColumn("_eval", keyed_uniform(f"eval:{SEED}", "id") < F.lit(eval_fraction)).cache()
    try:
        fit_part = marked.where(~F.col("_eval")).drop("_eval")
        eval_part = marked.where(F.col("_eval")).drop("_eval")
        model = models.fit(fit_part, MODEL_FEATURES, "label", seed=SEED, max_iter=max_iter)
        curve = models.staged_auc(model, eval_part, "label")
        best = models.best_iteration(curve).first()
        best_i, best_v = best["best_iteration"], best["best_value"]
        kept = model if best_i == max_iter else models.fit(fit_part, MODEL_FEATURES, "label", seed=SEED,
                                                             max_iter=best_i)
        model_store.save_model(spark, kept, models_root(spark, data_dir), role="candidate", note="fit_with_validation")
        test_auc = models.overall_auc(kept, test)["auc"]
    finally:
        marked.unpersist()
    return spark.createDataFrame([(best_i, best_v, test_auc)], "best_iteration int, best_eval_auc double, test_auc double")


def candidate_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every candidate feature in a model fitted on the train
    side of the stratified split."""
    h = tables.history(spark, data_dir)
    feats = candidate_features(h)
    train, _ = stratified_sides(spark, data_dir, feats)
    return selection.importance_table(spark, selection.importances(train, feats, SEED))


def top_features(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """The ``k`` most important features with importance above zero, ranked."""
    return selection.top_k(candidate_importances(spark, data_dir), k)


def folded_rows(rows: DataFrame, features, n_folds: int = 3) -> DataFrame:
    """Distinct labelled rows with a stratified ``fold`` and double features."""
    folds = sampling.stratified_folds(rows.select("id", "label"), n_folds, SEED).select("id", "fold")
    framed = models.model_frame(rows.withColumn("label", F.col("label").cast("double")), features,
                                keep=["id", "label"])
    return framed.join(folds, on="id", how="inner")


def cross_validated(spark: SparkSession, data_dir: str, n_folds: int = 3) -> DataFrame:
    """Three-fold stratified cross-validated AUC of boosting on the nine
    features: the best fold-mean AUC over iterations."""
    rows = sampling_plans.labelled_distinct_history(tables.history(spark, data_dir))
    data = folded_rows(rows, MODEL_FEATURES, n_folds)
    work_dir = workspace_path(spark, "cross_validation", source_key(data_dir))
    [(best_i, best_v)] = selection.cross_validated_aucs(data, [MODEL_FEATURES], work_dir, n_folds, SEED)
    return spark.createDataFrame([(n_folds, best_i, best_v)], "n_folds int, best_iteration int, cv_auc double")


def prefix_selection(spark: SparkSession, data_dir: str, keep: int = 9, max_features: int = 30) -> DataFrame:
    """Cross-validated AUC of growing prefixes of the importance ranking, on
    the 1-in-10 systematic sample of the history; the first ``keep`` are chosen."""
    ranking = [r["feature"] for r in top_features(spark, data_dir, max_features).orderBy("rank").collect()]
    sample = sampling_plans.every_tenth_row(tables.history(spark, data_dir))
    rows = sampling_plans.labelled_distinct_history(sample)
    data = folded_rows(rows, ranking)
    result = selection.forward_selection(data, ranking, workspace_path(spark, "forward_selection", source_key(data_dir)))
    return spark.createDataFrame([(k, f, v, k == keep) for k, f, v in result],
                                 "k int, feature string, cv_auc double, chosen boolean")


def staged_test_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out AUC of the first i trees of one model, i = 1..n_trees."""
    train, test = stratified_sides(spark, data_dir)
    model = models.fit(train, MODEL_FEATURES, "label", seed=SEED)
    return models.staged_auc(model, test, "label")


def save_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every history row before and after a save and reload of a fitted
    model (written to a new versioned path)."""
    model = models.fit(labelled_training_rows(spark, data_dir), MODEL_FEATURES, "label", seed=SEED)
    path = model_store.save_model(spark, model, models_root(spark, data_dir), role="candidate", note="save_reload")
    again = model_store.load_model(path)
    h = tables.history(spark, data_dir)
    frame = models.model_frame(h, MODEL_FEATURES, keep=["id"])
    first = models.score(model, frame).drop("prediction").withColumnRenamed("score", "score_before")
    second = models.score(again, first).withColumnRenamed("score", "score_after")
    return second.select("id", "score_before", "score_after")
