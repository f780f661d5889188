"""Running evaluation tables: validation AUC per run and model, and label
counts per batch day, kept current as rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import default_label
from ..operators import metrics, prepare
from ..sources import tables
from .common import read_stream, run_to_end, stream_dirs

KEYS = ["run_id", "model"]


def auc_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str, available_now: bool = True):
    """Start a query that keeps the exact AUC of each run and model in ``out_dir``/auc.

    Every micro-batch stores its rows by run, in a folder that only the same
    micro-batch, run again after a stop, replaces.  Then it measures the runs it touched
    from all their rows, each (run, model, id) once, and replaces their AUCs only.  So the
    result depends on neither arrival order nor restarts, and the stream keeps no state.
    """
    rows = read_stream(spark, source, tables.schema_of("model_scores"))

    def publish(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        batch.write.mode("overwrite").partitionBy("run_id").parquet(f"{out_dir}/scores/epoch={epoch}")
        arrived = session.read.schema(rows.schema).parquet(f"{out_dir}/scores/epoch={epoch}")
        touched = [r["run_id"] for r in arrived.select("run_id").distinct().collect()]  # one value per run
        if not touched:
            return
        known = session.read.schema(rows.schema).parquet(f"{out_dir}/scores").where(F.col("run_id").isin(touched))
        auc = metrics.roc_auc(known.dropDuplicates([*KEYS, "id"]), KEYS, cuts=metrics.AUTO)
        (auc.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id")
         .parquet(f"{out_dir}/auc"))

    writer = rows.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def streamed_validation_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-model validation AUC of each run, maintained by a streaming query."""
    source = tables.table_path(data_dir, "model_scores")
    out_dir, checkpoint = stream_dirs(spark, "validation_auc", data_dir, "model_scores")
    run_to_end(auc_stream(spark, source, out_dir, checkpoint))
    return spark.read.schema("run_id bigint, model string, n bigint, n_positive bigint, auc double").parquet(f"{out_dir}/auc")


def label_count_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str, lateness_days: int = 7,
                       available_now: bool = True):
    """Start a query counting loans, labelled loans and defaults per batch day.

    Each (batch day, id) counts once.  The watermark on the batch day bounds
    the dedup state to the end of ``lateness_days`` past each day.  Every micro-batch
    writes the days it changed to a folder of its own below ``out_dir``, which
    only the same micro-batch, run again after a stop, replaces;
    :func:`day_counts` reads the latest counts of each day.
    """
    rows = read_stream(spark, source, tables.schema_of("loan_batches"))
    keyed = rows.withColumn("_day_ts", F.col("batch_date").cast("timestamp")).withWatermark(
        "_day_ts", f"{lateness_days + 1} days")
    once = keyed.dropDuplicates(["id", "_day_ts"])
    lab = default_label(F.col("loss"))
    counts = once.groupBy("_day_ts").agg(
        F.count(F.lit(1)).alias("n_loans"), F.count(lab).alias("n_labelled"),
        F.count(F.when(lab == 1, 1)).alias("n_default"))

    def publish(batch: DataFrame, epoch: int) -> None:
        updated = batch.select(F.col("_day_ts").cast("date").alias("batch_date"), "n_loans", "n_labelled", "n_default")
        updated.write.mode("overwrite").parquet(f"{out_dir}/epoch={epoch}")

    writer = counts.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def day_counts(spark: SparkSession, out_dir: str, lateness_days: int = 7) -> DataFrame:
    """``batch_date, n_loans, n_labelled, n_default, final`` as streamed so far.  A day
    is final once no late row can change it: more than ``lateness_days`` before the latest."""
    counts = prepare.latest_copy(spark.read.parquet(out_dir), "batch_date", "epoch").drop("epoch")
    latest = counts.agg(F.max("batch_date")).first()[0]
    return counts.withColumn("final", F.col("batch_date") < F.date_sub(F.lit(latest).cast("date"), lateness_days))


def streamed_day_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, labelled loans, defaults and default rate per batch day, kept by a streaming query."""
    source = tables.table_path(data_dir, "loan_batches")
    out_dir, checkpoint = stream_dirs(spark, "day_label_counts", data_dir, "loan_batches")
    run_to_end(label_count_stream(spark, source, out_dir, checkpoint))
    c = day_counts(spark, out_dir)
    return c.select("batch_date", "n_loans", "n_labelled", "n_default",
                    F.when(F.col("n_labelled") > 0, F.col("n_default") / F.col("n_labelled")).alias("rate"))
