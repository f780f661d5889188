"""Boosted-tree models on MLlib.

A model is a ``PipelineModel``: a fill stage (NULL and NaN to zero, so the
saved model never depends on the caller filling), a vector assembler over the
features in their fixed order, and a ``GBTClassifier``.  Text features are
read as numbers before the pipeline (:func:`model_frame`), since their stored
type differs between tables.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ..functions.cleaning import as_double
from ..layout import MODEL_FEATURES
from . import metrics

SEED = 42


def model_frame(df: DataFrame, features: Sequence[str] = MODEL_FEATURES, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus each feature as a double (text numbers parsed,
    'NA' as zero); NULL and NaN are left for the model's fill stage."""
    return df.select(*keep, *[as_double(df, c, 0.0).alias(c) for c in features])


def gbt_pipeline(features: Sequence[str] = MODEL_FEATURES, label: str = "label", seed: int = SEED,
                 max_iter: int = 20, max_depth: int = 5, **params) -> Pipeline:
    """Fill, assemble and boost: the default-settings classifier."""
    fill = ", ".join(f"coalesce(nanvl(CAST(`{c}` AS DOUBLE), 0D), 0D) AS `__in_{c}`" for c in features)
    filler = SQLTransformer(statement=f"SELECT *, {fill} FROM __THIS__")
    assembler = VectorAssembler(inputCols=[f"__in_{c}" for c in features], outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol=label, seed=seed, maxIter=max_iter, maxDepth=max_depth,
                        **params)
    return Pipeline(stages=[filler, assembler, gbt])


def fit(train: DataFrame, features: Sequence[str] = MODEL_FEATURES, label: str = "label", seed: int = SEED,
        max_iter: int = 20, partitions: int | None = None, **params) -> PipelineModel:
    """A fresh fit (no warm start) on rows with ``features`` and ``label``.

    Only the label and features are kept, spread round-robin over the
    cluster's default parallelism and persisted for the duration of the fit:
    boosting makes many passes over its input (and a few jobs before its own
    caching), and a small input coalesced into one partition would run every
    pass as a single task.  ``partitions`` sets another spread, for many small
    fits at a time.
    """
    slots = partitions or train.sparkSession.sparkContext.defaultParallelism
    narrow = train.select(label, *features).repartition(slots).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return gbt_pipeline(features, label, seed, max_iter, **params).fit(narrow)
    finally:
        narrow.unpersist()


def booster(model: PipelineModel) -> GBTClassificationModel:
    return model.stages[-1]


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``score`` (probability of default) and ``prediction`` (score > 0.5)."""
    out = model.transform(df)
    s = vector_to_array(F.col("probability"))[1]
    cols = list(keep) if keep is not None else list(df.columns)
    return out.select(*cols, s.alias("score"), F.when(s > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def overall_auc(model: PipelineModel, df: DataFrame, label: str = "label") -> Row:
    """``n, n_positive, auc`` of the model's scores on all of ``df``.

    Ranking reads the scores several times, so they are kept meanwhile and each row is scored once."""
    scored = score(model, df, keep=[label]).select(F.lit(1).alias("_all"), label, "score").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return metrics.roc_auc(scored, ["_all"], "score", label, cuts=metrics.AUTO).first()
    finally:
        scored.unpersist()


def _leaf_steps(model: PipelineModel) -> str:
    """SQL array with what each leaf of each tree adds to the margin.  A tree's
    text form lists its leaves from left to right, as leaf indices count them."""
    trees = []
    for tree, weight in zip(booster(model).trees, booster(model).treeWeights):
        leaves = re.findall(r"Predict: (\S+)", tree.toDebugString)
        trees.append("array(" + ", ".join(f"{float(weight) * float(v)!r}D" for v in leaves) + ")")
    return f"array({', '.join(trees)})"


def staged_margins(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep, iteration, margin``: the boosted margin of the first i trees,
    for i = 1..n_trees, from one pass of the trees over ``df``."""
    gbt = booster(model)
    prepared = PipelineModel(stages=model.stages[:-1]).transform(df)
    leaves = gbt.transform(prepared, {gbt.leafCol: "_leaf"}).select(*keep, vector_to_array("_leaf").alias("_leaf"))
    margins = F.expr(f"""
        aggregate(transform(_leaf, (leaf, i) -> {_leaf_steps(model)}[i][cast(leaf as int)]), cast(array() as array<double>),
                  (sums, step) -> concat(sums, array(coalesce(try_element_at(sums, -1), 0D) + step)))""")
    staged = leaves.select(*keep, F.posexplode(margins).alias("_i", "margin"))
    return staged.select(*keep, (F.col("_i") + 1).alias("iteration"), "margin")


def margin_score(margin: str = "margin") -> Column:
    """The probability the model gives to a margin m, 1 / (1 + exp(-2 m))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * F.col(margin)))


def staged_auc(model: PipelineModel, df: DataFrame, label: str = "label", extra_keys: Sequence[str] = ()) -> DataFrame:
    """``extra_keys, iteration, auc``: AUC of the first i trees on ``df``.

    Margins are mapped to probabilities as the model does, so the last iteration reproduces the model's own scores.
    """
    keys = list(extra_keys)
    m = staged_margins(model, df, keys + [label])
    m = m.withColumn("score", margin_score())
    out = metrics.roc_auc(m, keys + ["iteration"], "score", label, cuts=metrics.split_points(m, "score"))
    return out.select(*keys, F.col("iteration").cast("int"), "auc")


def feature_importances(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    """(feature, importance) from the booster; the importances sum to 1."""
    imp = booster(model).featureImportances.toArray()
    return [(f, float(v)) for f, v in zip(features, imp)]


def best_iteration(curve: DataFrame, value: str = "auc", group: Sequence[str] = ()) -> DataFrame:
    """``group, best_iteration, best_value``: the highest value, earliest on ties."""
    best = F.max_by(F.struct(F.col(value).alias("v"), (-F.col("iteration")).alias("neg_i")),
                    F.struct(F.col(value), -F.col("iteration")))
    agg = curve.where(F.col(value).isNotNull()).groupBy(*group).agg(best.alias("_b"))
    return agg.select(*group, (-F.col("_b.neg_i")).cast("int").alias("best_iteration"), F.col("_b.v").alias("best_value"))
