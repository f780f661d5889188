"""Shared helpers for the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..sources import tables
from ..workspace import source_key, workspace_path


def stream_dirs(spark: SparkSession, job: str, data_dir: str, table: str) -> tuple[str, str]:
    """(output folder, checkpoint folder) of a job reading a table.  Files that were
    replaced are another source: they get folders of their own."""
    key = source_key(tables.table_path(data_dir, table)), tables.version(tables.read_table(spark, data_dir, table))
    return workspace_path(spark, "streams", job, *key, "output"), workspace_path(spark, "streams", job, *key, "checkpoint")


def read_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``source`` or below it as a stream, oldest first.  A
    single Parquet file is accepted too."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source.endswith(".parquet"):
        # a one-name glob: the stream lists exactly this file
        source = os.path.join(os.path.dirname(source), "{" + os.path.basename(source) + "}")
    return reader.parquet(source)


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until an available-now query has processed everything, then
    surface its error if it failed."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    err = query.exception()
    if err is not None:
        raise err
