"""The loan tables, read with declared schemas (no inference pass).

``loan_history`` holds labelled training loans, ``loan_batches`` the daily
incoming loans, ``model_runs`` one row per attempt of the daily job and
``model_scores`` the validation scores each run wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The 58 loan features in table order, with their stored types.
FEATURE_TYPES = (
    "f2 int, f5 double, f9 int, f13 int, f18 bigint, f22 double, f31 int, f55 int, "
    "f67 double, f77 bigint, f88 double, f101 int, f130 double, f139 string, f144 int, "
    "f171 double, f199 int, f212 double, f227 int, f244 double, f260 int, f275 string, "
    "f288 int, f299 double, f305 int, f318 double, f332 double, f350 int, f367 double, "
    "f389 double, f391 string, f402 int, f420 bigint, f433 double, f455 double, f464 int, "
    "f471 double, f498 double, f512 int, f533 int, f535 string, f547 double, f581 double, "
    "f596 int, f609 int, f622 double, f627 string, f655 double, f670 double, f674 double, "
    "f690 bigint, f701 double, f713 int, f735 double, f741 int, f766 double, f777 string, f788 double"
)

HISTORY_DDL = f"id bigint, borrower_id bigint, loaded_on date, {FEATURE_TYPES}, loss int"
# Batches carry f332 as text ('NA' for missing).
BATCH_DDL = ("id bigint, batch_date date, received_at timestamp, borrower_id bigint, "
             + FEATURE_TYPES.replace("f332 double", "f332 string") + ", loss int")
RUNS_DDL = ("run_id bigint, batch_date date, started_at timestamp, finished_at timestamp, status string, "
            "alpha double, quality_floor_txt string, note string")
SCORES_DDL = "run_id bigint, model string, id bigint, score double, label int"

SCHEMAS = {
    "loan_history": HISTORY_DDL,
    "loan_batches": BATCH_DDL,
    "model_runs": RUNS_DDL,
    "model_scores": SCORES_DDL,
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def columns_of(ddl: str) -> list[tuple[str, str]]:
    """(name, type name) pairs of a flat ``name type, ...`` layout, without a session."""
    return [tuple(part.strip().split(" ", 1)) for part in ddl.split(",")]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, with the declared schema when known."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(schema_of(name))
    return reader.parquet(table_path(data_dir, name))


def require_layout(spark: SparkSession, data_dir: str, name: str) -> None:
    """Fail if the table's files lack a declared column or hold it with another type."""
    found = {f.name: f.dataType for f in read_table(spark, data_dir, name, declared=False).schema}
    wrong = [f"{f.name} is {found[f.name].simpleString() if f.name in found else 'missing'}, not {f.dataType.simpleString()}"
             for f in schema_of(name) if found.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"{name} cannot be aligned: " + "; ".join(wrong))


def version(df: DataFrame) -> str:
    """A short name of the state of the files behind a table: their paths, sizes and times."""
    files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    mark = files.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("*").cast("decimal(38,0)")).alias("sum")).first()
    return f"{mark['n']}-{mark['sum'] or 0}"


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_history")


def batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_batches")


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")
