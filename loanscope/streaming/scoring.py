"""Score batch rows as they arrive."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..layout import MODEL_FEATURES
from ..operators import models
from ..plans import jobs, training
from ..sources import model_store, tables
from .common import read_stream, run_to_end, stream_dirs

KEPT = ("id", "batch_date")


def score_stream(spark: SparkSession, source: str, model: PipelineModel, out_dir: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True, keep=KEPT,
                 session: int | None = None):
    """Start a query that scores every row landing in ``source`` (Parquet
    files with the batch layout, oldest first) and appends the ``keep`` columns,
    ``score`` and ``prediction`` to ``out_dir``, with the number of the ``session``
    if one is given.  The file sink and the checkpoint give exactly-once output
    across restarts."""
    rows = read_stream(spark, source, tables.schema_of("loan_batches"), max_files_per_trigger)
    frame = models.model_frame(rows, MODEL_FEATURES, keep=list(keep))
    scored = models.score(model, frame, keep=list(keep))
    if session is not None:
        scored = scored.withColumn("session", F.lit(session))
    writer = scored.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.outputMode("append").start()


def streamed_batch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the batch table as a stream with the champion and return the
    appended predictions once everything available has been processed."""
    source = tables.table_path(data_dir, "loan_batches")
    out_dir, checkpoint = stream_dirs(spark, "score_batches", data_dir, "loan_batches")
    model = jobs.champion_model(spark, data_dir)
    run_to_end(score_stream(spark, source, model, out_dir, checkpoint))
    return spark.read.parquet(out_dir).select("id", "batch_date", "score", "prediction")


def resume_scoring(spark: SparkSession, landing: str, data_dir: str, work_dir: str, max_files_per_trigger: int | None = None):
    """Start, or start again, the stream that scores the files landing in ``landing``.

    ``work_dir`` holds all it knows: its progress, the predictions and one entry for
    each start.  The first start notes the champion of that moment; later ones go on with
    the same model.  Each row carries the number of the start that scored it.
    """
    log, layout = f"{work_dir}/sessions", "session int, model_path string"
    try:
        first = spark.read.schema(layout).parquet(log).agg(F.max("session").alias("last"), F.min_by("model_path", "session").alias("path")).first()
    except AnalysisException:
        first = None
    if first is None or first["last"] is None:
        jobs.champion_model(spark, data_dir)
        session, path = 1, model_store.champion_path(spark, training.models_root(spark, data_dir))
    else:
        session, path = first["last"] + 1, first["path"]
    spark.createDataFrame([(session, path)], layout).write.mode("append").parquet(log)
    return score_stream(spark, landing, model_store.load_model(path), f"{work_dir}/output", f"{work_dir}/checkpoint",
                        max_files_per_trigger, keep=(*KEPT, "received_at"), session=session)


def scored_so_far(spark: SparkSession, work_dir: str) -> DataFrame:
    """The predictions that :func:`resume_scoring` has committed."""
    return spark.read.parquet(f"{work_dir}/output").select("id", "batch_date", "received_at", "session", "score", "prediction")
