"""The run record: append-only tables keyed by run id.

* ``metrics``: ``run_id, name, value`` (AUCs, alpha, p-value, best AUC, flag);
* ``roc``: ROC points of each evaluated model;
* ``histograms``: histograms of the bootstrap AUCs;
* ``alerts``: each run's best AUC, quality floor and status.

Each table is partitioned by ``run_id`` and written with dynamic partition
overwrite, so a rerun replaces only its own run.  The metrics table is
written last: a run without metrics did not finish.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def decision_metrics(decision: DataFrame) -> DataFrame:
    """``run_id, name, value`` rows from promotion decisions (NULLs kept)."""
    pairs = [("val_old_model ROC_AUC", "auc_old"), ("val_new_model ROC_AUC", "auc_new"), ("alpha", "alpha"),
             ("pvalue", "p"), ("ROC_AUC_best", "best_auc"), ("best_model_changed", "changed")]
    return decision.select("run_id", F.explode(F.array(*[
        F.struct(F.lit(n).alias("name"), F.col(c).cast("double").alias("value")) for n, c in pairs])).alias("m")
    ).select("run_id", "m.name", "m.value")


def _write(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(path))


def write_run_record(root: str, metrics: DataFrame, roc: DataFrame | None = None,
                     histograms: DataFrame | None = None, alerts: DataFrame | None = None) -> None:
    """Write the curves, histograms and alerts first and the metrics last."""
    if roc is not None:
        _write(roc, os.path.join(root, "roc"))
    if histograms is not None:
        _write(histograms, os.path.join(root, "histograms"))
    if alerts is not None:
        write_alerts(root, alerts)
    _write(metrics, os.path.join(root, "metrics"))


def write_alerts(root: str, alerts: DataFrame) -> DataFrame:
    """Log the quality status of each run and return the logged rows."""
    path = os.path.join(root, "alerts")
    _write(alerts, path)
    return alerts.sparkSession.read.schema(alerts.schema).parquet(path).select(*alerts.columns)
