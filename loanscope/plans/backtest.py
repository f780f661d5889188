"""Walk through the history in time: does a model age, and does retraining help?"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import default_label
from ..layout import MODEL_FEATURES
from ..operators import metrics, models, prepare
from ..sources import tables
from ..workspace import source_key, workspace_path

SEED = 42
#: Models fitted at the same time.
PARALLEL_FITS = 4


def quarterly_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, quarter by quarter, of a model fitted once and of one refitted before each quarter.

    The frozen model knows the earliest quarter only, the refit one all quarters before
    the one it is tested on.  The distinct labelled rows are stored once, by quarter;
    each fit reads the quarters it needs, and one query ranks the scores of all models.
    An AUC is NULL where the training or the test rows lack a class.
    """
    path = workspace_path(spark, "backtest", source_key(data_dir), "rows")
    known = tables.history(spark, data_dir).where(F.col("loss").isNotNull())
    h = prepare.distinct_rows(known, ["loaded_on", "loss", *MODEL_FEATURES])
    labelled = h.withColumns({"label": default_label(F.col("loss")).cast("double"),
                              "quarter": F.trunc("loaded_on", "quarter")})
    models.model_frame(labelled, MODEL_FEATURES, keep=["quarter", "label"]).write.mode("overwrite").partitionBy(
        "quarter").parquet(path)
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("quarter").agg(F.count(F.lit(1)).alias("n"), F.sum("label").cast("bigint").alias("n_default"))
    sizes = sorted(sizes.collect())  # one row per quarter

    def fit(i: int) -> PipelineModel | None:
        """The model that knows the first i quarters."""
        n, n_default = (sum(r[c] for r in sizes[:i]) for c in ("n", "n_default"))
        if not 0 < n_default < n:
            return None
        return models.fit(rows.where(F.col("quarter") <= F.lit(sizes[i - 1]["quarter"])), MODEL_FEATURES, seed=SEED)

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        fitted = list(pool.map(fit, range(1, len(sizes))))
    report = [(r["quarter"], sizes[0]["n"], sum(x["n"] for x in sizes[:i]), r["n"], r["n_default"])
              for i, r in enumerate(sizes[1:], 1)]
    report = spark.createDataFrame(report, "quarter date, n_frozen bigint, n_refit bigint, n_test bigint, n_test_default bigint")
    scored = []
    if fitted and fitted[0]:
        scored.append(models.score(fitted[0], rows.where(F.col("quarter") > F.lit(sizes[0]["quarter"])), ["quarter", "label"])
                      .withColumn("model", F.lit("frozen")))
    for r, model in zip(sizes[1:], fitted):
        if model:
            scored.append(models.score(model, rows.where(F.col("quarter") == F.lit(r["quarter"])), ["quarter", "label"])
                          .withColumn("model", F.lit("refit")))
    if not scored:
        return report.withColumns({"auc_frozen": F.lit(None).cast("double"), "auc_refit": F.lit(None).cast("double")})
    aucs = metrics.roc_auc(reduce(DataFrame.unionByName, scored), ["quarter", "model"], cuts=metrics.AUTO)
    pivoted = aucs.groupBy("quarter").agg(*[F.max(F.when(F.col("model") == m, F.col("auc"))).alias(f"auc_{m}")
                                            for m in ("frozen", "refit")])
    return report.join(pivoted, "quarter", "left")
