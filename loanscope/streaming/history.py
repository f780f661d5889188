"""Merge arriving batch rows into the training history, each loan once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from ..functions.hashing import row_hashes
from ..layout import HISTORY_VIEW
from ..operators import prepare
from ..plans.preparation import snapshot, training_table_dir
from ..sources import tables
from .common import read_stream, run_to_end, stream_dirs

# A row may arrive at any time of the seventh day after its batch day.
LATENESS = "8 days"


def history_merge_stream(spark: SparkSession, source: str, history_schema, out_dir: str, checkpoint: str,
                         lateness: str = LATENESS, available_now: bool = True):
    """Start a query appending each new batch loan once to ``out_dir`` in the
    history layout, with its arrival, partitioned by day.

    Re-sent copies with the same values are dropped, with a watermark on the
    batch day, so the state for a loan is kept no longer than ``lateness``
    past its batch day.  A copy with other values is appended too: readers take
    the latest one.
    """
    rows = read_stream(spark, source, tables.schema_of("loan_batches"))
    keyed = rows.withColumn("_day_ts", F.col("batch_date").cast("timestamp")).withWatermark("_day_ts", lateness)
    one, two = row_hashes([c for c in rows.columns if c != "received_at"])
    hashed = keyed.withColumns({"_one": one, "_two": two})
    once = hashed.dropDuplicates(["id", "_day_ts", "_one", "_two"]).drop("_day_ts", "_one", "_two")
    merged = prepare.batch_as_history(once, StructType([*history_schema.fields, rows.schema["received_at"]]))
    writer = (merged.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
              .partitionBy("loaded_on").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def streamed_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history with every streamed batch loan merged in once; the history is
    the snapshot of the training table, the streamed part a folder of its own, both by day.  Of a loan
    streamed for several days, the copy that arrived last counts."""
    h = tables.history(spark, data_dir)
    source = tables.table_path(data_dir, "loan_batches")
    out_dir, checkpoint = stream_dirs(spark, "history_merge", data_dir, "loan_batches")
    base = snapshot(spark, h, training_table_dir(spark, data_dir))
    run_to_end(history_merge_stream(spark, source, h.schema, out_dir, checkpoint))
    arrived = StructType([*h.schema.fields, StructField("received_at", TimestampType())])
    streamed = prepare.latest_copy(spark.read.schema(arrived).parquet(out_dir), "id", "received_at")
    return prepare.upsert_by_key(base.select(*HISTORY_VIEW), streamed.select(*HISTORY_VIEW), "id")
