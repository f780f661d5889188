"""Versioned model store.

Every fitted model is written to a new folder ``<root>/<version>`` and never
overwritten, so the model in use is never touched.  A small append-only log
records what happened: a model was saved as ``baseline`` (the first champion),
``promoted`` (a challenger that won) or ``candidate``, or a run's promotion was
``withdrawn``.  :func:`versions` folds the log into the state of each version.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REGISTRY = "_registry"
LOG_DDL = ("version string, path string, role string, run_id bigint, started_at timestamp, note string, "
           "created_at timestamp")


def new_version() -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{now}-{uuid.uuid4().hex[:8]}"


def save_model(spark: SparkSession, model: PipelineModel, root: str, role: str = "candidate",
               run_id: int | None = None, note: str = "", started_at: dt.datetime | None = None) -> str:
    """Write ``model`` to a fresh versioned path and log it; returns the path.
    ``started_at`` is the start of the run that saved it."""
    version = new_version()
    path = os.path.join(root, version)
    model.write().save(path)
    _log(spark, root, version, path, role, run_id, started_at, note)
    return path


def withdraw(spark: SparkSession, root: str, run_id: int, note: str = "") -> None:
    """Take back what a run promoted: its rerun did not promote, or its data were faulty."""
    _log(spark, root, new_version(), None, "withdrawn", run_id, None, note)


def _log(spark: SparkSession, root: str, version: str, path: str | None, role: str, run_id: int | None,
         started_at: dt.datetime | None, note: str) -> None:
    row = [(version, path, role, run_id, started_at, note, dt.datetime.now())]
    spark.createDataFrame(row, LOG_DDL).write.mode("append").parquet(os.path.join(root, REGISTRY))


def registry(spark: SparkSession, root: str) -> DataFrame | None:
    """The log, or None before the first model was saved."""
    try:
        return spark.read.schema(LOG_DDL).parquet(os.path.join(root, REGISTRY))
    except AnalysisException:
        return None


def versions(spark: SparkSession, root: str, before: tuple[dt.datetime | None, int] | None = None) -> DataFrame | None:
    """``version, path, role, run_id, saved_at, in_force``: one row per saved model.

    A run has one promoted version at most, its last one, and none after a
    withdrawal; its other versions are candidates.  In force is the version
    promoted by the run that started last (ties to the larger run id), or the
    newest baseline while nothing is promoted.  ``before`` (start and id of a run)
    leaves out that run and later ones: a rerun faces the champion it faced at first.
    """
    log = registry(spark, root)
    if log is None:
        return None
    started = F.coalesce("started_at", F.timestamp_seconds(F.lit(0)))
    if before is not None:
        limit = F.struct(F.coalesce(F.lit(before[0]).cast("timestamp"), F.timestamp_seconds(F.lit(0))),
                         F.lit(before[1]).cast("bigint"))
        log = log.where(F.col("run_id").isNull() | (F.struct(started, "run_id") < limit))
    standing = log.where(F.col("role").isin("promoted", "withdrawn")).groupBy("run_id").agg(
        F.max_by("version", F.struct("created_at", "version")).alias("standing"))
    lost = (F.col("role") == "promoted") & (F.col("version") != F.col("standing"))
    state = log.where("role <> 'withdrawn'").join(standing, "run_id", "left").select(
        "version", "path", F.when(lost, "candidate").otherwise(F.col("role")).alias("role"), "run_id",
        F.col("created_at").alias("saved_at"), started.alias("_started"))
    promoted = F.col("role") == "promoted"
    place = F.struct(promoted, F.when(promoted, F.col("_started")), F.when(promoted, F.col("run_id")), "saved_at", "version")
    best = state.where("role <> 'candidate'").agg(F.max_by("version", place).alias("_best"))
    return state.join(best).select("version", "path", "role", "run_id", "saved_at",
                                   F.col("version").eqNullSafe(F.col("_best")).alias("in_force"))


def champion_path(spark: SparkSession, root: str, before: tuple[dt.datetime | None, int] | None = None) -> str | None:
    """Path of the model in force, or None when none was ever saved as one."""
    found = versions(spark, root, before)
    row = found.where("in_force").first() if found is not None else None
    return row["path"] if row else None


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
