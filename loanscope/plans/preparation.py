"""Preparing loan rows for models and for the growing training history."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType, TimestampType

from ..functions.cleaning import default_label
from ..functions.hashing import keyed_uniform
from ..functions.sqltext import nan_sql
from ..layout import CODE_COLUMNS, HISTORY_VIEW, MODEL_FEATURES, feature_columns, text_number_columns
from ..operators import prepare, sampling
from ..sources import files, tables
from ..workspace import source_key, workspace_path
from . import sampling as sampling_plans

SEED = 42


def load_history_csv(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Load a folder of CSV files into a typed history table at ``out_dir`` and return it.
    Nothing is written unless every header and value fits."""
    layout = tables.schema_of("loan_history")
    files.read_exact_csv(spark, folder, layout).write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(layout).parquet(out_dir)


def filled_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model features of every history row with NULL and NaN set to zero, types kept."""
    return prepare.fill_missing(tables.history(spark, data_dir), MODEL_FEATURES, keep=["id"])


def history_text_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history's number-as-text columns as doubles ('NA' is zero)."""
    h = tables.history(spark, data_dir)
    return prepare.coerce_text_numbers(h, text_number_columns(h), keep=["id"])


def history_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loss amount of every history row as a 0/1 default label."""
    return prepare.binarize_loss(tables.history(spark, data_dir), keep=["id"])


def model_feature_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine filled model features of every history row as one array."""
    h = tables.history(spark, data_dir)
    return h.select("id", prepare.feature_array(h, MODEL_FEATURES).alias("features"))


def deduplicate_history(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the history without exact repeated rows (every column kept) and
    return the written table."""
    h = tables.history(spark, data_dir)
    h.dropDuplicates().write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(h.schema).parquet(out_dir)


def deduplicated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history without exact repeated rows, written to the workspace."""
    out = deduplicate_history(spark, data_dir, workspace_path(spark, "history_dedup"))
    return out.select(*HISTORY_VIEW)


def training_table_dir(spark: SparkSession, data_dir: str) -> str:
    return workspace_path(spark, "training_table", source_key(tables.table_path(data_dir, "loan_history")))


def append_batch_day(spark: SparkSession, data_dir: str, day: dt.date, table_dir: str,
                     batches: DataFrame | None = None) -> DataFrame:
    """Append one whole, unfilled batch day to the training table at
    ``table_dir`` and return the history plus that day.

    The table is one folder that any Parquet reader opens, partitioned by ``source``
    (history or batches) and day.  Each day costs only its own rows, and a rerun
    replaces only its own day.  Batch columns are aligned to the history by name (text
    f332 read as a double, 'NA' as NULL); a column that cannot be aligned fails.
    ``batches`` stands for the whole batch table, such as its accepted rows.
    """
    for name in ("loan_history", "loan_batches"):
        tables.require_layout(spark, data_dir, name)
    h = tables.history(spark, data_dir)
    b = tables.batches(spark, data_dir) if batches is None else batches
    day_rows = prepare.batch_as_history(b.where(F.col("batch_date") == F.lit(day)), h.schema)
    base = snapshot(spark, h, table_dir)
    write_history_by_day(day_rows, os.path.join(table_dir, "source=batches"))
    appended = spark.read.schema(h.schema).parquet(os.path.join(table_dir, "source=batches")).where(
        F.col("loaded_on") == F.lit(day))
    return base.unionByName(appended)


def snapshot(spark: SparkSession, history: DataFrame, table_dir: str) -> DataFrame:
    """The history as its files are now, stored by day below ``table_dir``.

    A mark beside it names the state of the files that was written in full.  It is
    taken away first and set last, so a stop in between never leaves a partial copy
    that later calls trust.
    """
    now, folder, mark = tables.version(history), os.path.join(table_dir, "source=history"), os.path.join(table_dir, "_complete")
    try:
        written = spark.read.schema("version string").parquet(mark).first()
    except AnalysisException:
        written = None
    if written is None or written["version"] != now:
        def note(version: str) -> None:
            spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("overwrite").parquet(mark)

        note("")
        # One task for each day, more for a large one, instead of a file of every task for every day.
        history.hint("rebalance", "loaded_on").write.mode("overwrite").partitionBy("loaded_on").parquet(folder)
        note(now)
    return spark.read.schema(history.schema).parquet(folder).select(*history.columns)


def merge_batches_into_history(history: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """History rows whose id is not re-delivered, plus the latest copy of each batch loan."""
    latest = prepare.latest_copy(batch_rows, "id", "received_at")
    incoming = prepare.batch_as_history(latest, history.schema)
    return prepare.upsert_by_key(history, incoming, "id")


def write_history_by_day(df: DataFrame, out_dir: str) -> None:
    """Write the history partitioned by the day rows entered it; only the days
    present in ``df`` are replaced, so rerunning a day never touches others."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("loaded_on").parquet(out_dir))


def merge_batch_days(spark: SparkSession, data_dir: str, table_dir: str, day: dt.date | None = None) -> DataFrame:
    """Merge one batch day (or every day) into the history and return the merged history.

    The history itself is the snapshot of the training table.  ``table_dir`` keeps
    the latest copy of each day's loans in ``batches``, with its arrival, partitioned
    by day and written with dynamic partition overwrite: merging a day again, or the days
    in any order, gives the same table, and a stop loses at most the day being
    written.  A batch id also present in the history replaces those rows.
    """
    h = tables.history(spark, data_dir)
    b = tables.batches(spark, data_dir)
    if day is not None:
        b = b.where(F.col("batch_date") == F.lit(day))
    batch_dir = os.path.join(table_dir, "batches")
    latest = prepare.latest_copy(b.withColumn("_loan", F.struct("id", "batch_date")), "_loan", "received_at").drop("_loan")
    layout = StructType([*h.schema.fields, b.schema["received_at"]])
    write_history_by_day(prepare.batch_as_history(latest, layout), batch_dir)
    withdrawn = [r["day"] for r in withdrawn_days(spark, table_dir).collect() if day in (None, r["day"])]
    if withdrawn:
        _log_days(spark, table_dir, withdrawn, False)
    return read_merged_history(spark, data_dir, table_dir)


def merged_days(spark: SparkSession, table_dir: str) -> set[dt.date]:
    """The batch days merged so far, withdrawn ones included."""
    try:
        rows = spark.read.schema("loaded_on date").parquet(os.path.join(table_dir, "batches"))
    except AnalysisException:
        return set()
    return {r["loaded_on"] for r in rows.distinct().collect()}


DAY_LOG = "day date, withdrawn boolean, noted_at timestamp"


def _log_days(spark: SparkSession, table_dir: str, days: list[dt.date], withdrawn: bool) -> None:
    rows = [(day, withdrawn, dt.datetime.now()) for day in days]
    spark.createDataFrame(rows, DAY_LOG).write.mode("append").parquet(os.path.join(table_dir, "day_log"))


def withdrawn_days(spark: SparkSession, table_dir: str) -> DataFrame:
    """``day`` for each batch day that was taken back and not merged again since."""
    try:
        log = spark.read.schema(DAY_LOG).parquet(os.path.join(table_dir, "day_log"))
    except AnalysisException:
        log = spark.createDataFrame([], DAY_LOG)
    return log.groupBy("day").agg(F.max_by("withdrawn", "noted_at").alias("withdrawn")).where("withdrawn").select("day")


def read_merged_history(spark: SparkSession, data_dir: str, table_dir: str) -> DataFrame:
    """History rows whose id was not re-delivered, plus the merged batch loans but for withdrawn
    days.  Of a loan merged on several days, the copy that arrived last counts."""
    history = tables.history(spark, data_dir)
    schema = history.schema
    base = snapshot(spark, history, training_table_dir(spark, data_dir))
    arrived = StructType([*schema.fields, StructField("received_at", TimestampType())])
    merged = spark.read.schema(arrived).parquet(os.path.join(table_dir, "batches"))
    merged = merged.join(withdrawn_days(spark, table_dir), F.col("loaded_on") == F.col("day"), "left_anti")
    merged = prepare.latest_copy(merged, "id", "received_at")
    return prepare.upsert_by_key(base, merged.select(*schema.fieldNames()), "id").select(*schema.fieldNames())


def merged_table_dir(spark: SparkSession, data_dir: str) -> str:
    return workspace_path(spark, "history_merged", source_key(tables.table_path(data_dir, "loan_history")))


def merged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch day merged into the history by loan id, written by day."""
    return merge_batch_days(spark, data_dir, merged_table_dir(spark, data_dir)).select(*HISTORY_VIEW)


def withdraw_batch_day(spark: SparkSession, data_dir: str, table_dir: str, day: dt.date) -> DataFrame:
    """Take a batch day back out of the merged history; write and return what is left.

    The day's rows stay stored but no longer count, so loans that were also sent for
    another day, and history rows that only this day had replaced, are back as they were."""
    _log_days(spark, table_dir, [day], True)
    left, out_dir = read_merged_history(spark, data_dir, table_dir), os.path.join(table_dir, "current")
    left.hint("rebalance", "loaded_on").write.mode("overwrite").partitionBy("loaded_on").parquet(out_dir)
    return spark.read.schema(left.schema).parquet(out_dir).select(*left.columns)


TEXT_CHECKED = ["f139", "f275", "f332", "f391", "f535", "f627"]


def _checked_path(spark: SparkSession, data_dir: str) -> str:
    return workspace_path(spark, "batch_checked", source_key(tables.table_path(data_dir, "loan_batches")))


def validate_batches(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> DataFrame:
    """Check text numbers and losses of incoming rows (one batch day, or all)
    and return the status of every row.

    All rows go to one table by batch day, with ``valid`` and ``reason``; the
    rows that are not valid are the quarantine.  A day checked again is replaced
    as a whole, so a corrected row leaves the quarantine."""
    b = tables.batches(spark, data_dir)
    if day is not None:
        b = b.where(F.col("batch_date") == F.lit(day))
    checked = prepare.validate_batch_rows(b, [c for c in TEXT_CHECKED if c in b.columns])
    (checked.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_date").parquet(_checked_path(spark, data_dir)))
    return checked.select("id", "batch_date", "received_at", "valid", "reason")


def accepted_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid rows of all batch days checked so far."""
    layout = tables.batches(spark, data_dir).schema
    return (spark.read.schema(StructType([*layout.fields, StructField("valid", BooleanType())]))
            .parquet(_checked_path(spark, data_dir)).where("valid").select(*layout.fieldNames()))


def validated_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status (valid, reason) of every incoming batch row; failures quarantined."""
    return validate_batches(spark, data_dir)


def busiest_labelled_day(batches: DataFrame) -> dt.date:
    """The batch day with the most distinct labelled loans (the latest on ties)."""
    per_day = (batches.where(F.col("loss").isNotNull()).groupBy("batch_date")
               .agg(F.countDistinct("id").alias("n")))
    row = per_day.agg(F.max_by("batch_date", F.struct("n", "batch_date")).alias("d")).first()
    if row is None or row["d"] is None:
        raise ValueError("no batch day has labelled loans")
    return row["d"]


def retraining_split(spark: SparkSession, data_dir: str, day: dt.date, train_fraction: float = 0.7,
                     seed: int = SEED, batches: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(training, validation) for one batch day.

    Training is every distinct labelled history row plus about ``train_fraction``
    of the day's distinct labelled loans (a re-sent loan once); validation is
    the rest of the day.  History rows of validation ids are removed, so the
    two sides never share a loan.  Both carry ``id, source, features, label``.
    """
    for name in ("loan_history", "loan_batches"):
        tables.require_layout(spark, data_dir, name)
    h = tables.history(spark, data_dir)
    b = tables.batches(spark, data_dir) if batches is None else batches
    labelled = b.where((F.col("batch_date") == F.lit(day)) & F.col("loss").isNotNull())
    day_rows = prepare.latest_copy(labelled, "id", "received_at")
    to_train = keyed_uniform(f"retrain:{seed}:{day.isoformat()}", "id") < F.lit(train_fraction)
    batch_part = day_rows.select("id", prepare.feature_array(day_rows).alias("features"),
                                 default_label(F.col("loss")).cast("double").alias("label"),
                                 to_train.alias("_train"))
    validation = batch_part.where(~F.col("_train")).select("id", F.lit("batch").alias("source"), "features", "label")
    hist_rows = prepare.distinct_rows(h.where(F.col("loss").isNotNull()), ["id", "loss", *MODEL_FEATURES])
    hist_part = hist_rows.join(validation.select("id"), on="id", how="left_anti").select(
        "id", F.lit("history").alias("source"), prepare.feature_array(hist_rows).alias("features"),
        default_label(F.col("loss")).cast("double").alias("label"))
    training = hist_part.unionByName(
        batch_part.where(F.col("_train")).select("id", F.lit("batch").alias("source"), "features", "label"))
    return training, validation


def retraining_set(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> DataFrame:
    """The retraining input for a batch day (by default the one with the
    most labelled loans); the day's validation ids are written to the workspace."""
    if day is None:
        day = busiest_labelled_day(tables.batches(spark, data_dir))
    training, validation = retraining_split(spark, data_dir, day)
    validation.select("id").write.mode("overwrite").parquet(
        workspace_path(spark, "validation_ids", f"batch_date={day.isoformat()}"))
    return training


def export_holdout(spark: SparkSession, data_dir: str, out_dir: str, seed: int = SEED) -> DataFrame:
    """Write the stratified 30% hold-out as CSV with a header: every feature
    coerced and filled as a double (codes kept as text), the loss attached."""
    feats = feature_columns(tables.history(spark, data_dir))
    rows = sampling_plans.labelled_loans(spark, data_dir, [*feats, "loss"])
    split = sampling.stratified_split(rows.select("id", "label"), 0.3, seed)
    test = rows.join(split.where(F.col("split") == "test").select("id"), on="id", how="left_semi")
    out = test.select("id", *prepare.all_features_as_double(test, feats, CODE_COLUMNS), "loss")
    files.write_csv(out, out_dir)
    return out


def exported_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filled stratified hold-out, also written as CSV to the workspace."""
    out_dir = workspace_path(spark, "holdout_csv")
    return export_holdout(spark, data_dir, out_dir)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

def _fill_sql(name: str, dtype: str) -> str:
    if dtype == "double":
        return f"CASE WHEN {name} IS NULL OR {nan_sql(name)} THEN 0.0 ELSE {name} END AS {name}"
    return f"coalesce({name}, 0) AS {name}"


def _types() -> dict[str, str]:
    return dict(tables.columns_of(tables.HISTORY_DDL))


FILLED_MODEL_FEATURES_SQL = "SELECT id, " + ", ".join(_fill_sql(c, _types()[c]) for c in MODEL_FEATURES) + \
    " FROM loan_history"

HISTORY_TEXT_NUMBERS_SQL = "SELECT id, " + ", ".join(
    f"CASE WHEN {c} = 'NA' THEN 0.0 ELSE CAST({c} AS DOUBLE) END AS {c}"
    for c in ["f139", "f275", "f391", "f535", "f627"]) + " FROM loan_history"

HISTORY_LABELS_SQL = """
SELECT id, loss, CASE WHEN loss > 0 THEN 1.0 WHEN loss = 0 THEN 0.0 END AS label FROM loan_history
"""

MERGED_HISTORY_SQL = """
WITH latest AS (SELECT * FROM loan_batches QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1)
SELECT id, borrower_id, loaded_on, f674, f2, f67, f471, f766, f670, f596, f332, f464,
       f139, f275, f391, f535, f627, f777, f433, loss
FROM loan_history WHERE id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT id, borrower_id, batch_date, f674, f2, f67, f471, f766, f670, f596,
       CASE WHEN f332 = 'NA' THEN NULL ELSE CAST(f332 AS DOUBLE) END, f464,
       f139, f275, f391, f535, f627, f777, f433, loss
FROM latest
"""

_NUM = r"'^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"


def _check(c: str) -> str:
    return f"({c} IS NULL OR {c} = 'NA' OR regexp_matches({c}, {_NUM}))"


VALIDATED_BATCHES_SQL = f"""
SELECT id, batch_date, received_at,
       CASE WHEN NOT {_check('f139')} THEN 'f139' WHEN NOT {_check('f275')} THEN 'f275'
            WHEN NOT {_check('f332')} THEN 'f332' WHEN NOT {_check('f391')} THEN 'f391'
            WHEN NOT {_check('f535')} THEN 'f535' WHEN NOT {_check('f627')} THEN 'f627'
            WHEN NOT (loss IS NULL OR loss >= 0) THEN 'loss' END AS reason,
       reason IS NULL AS valid
FROM loan_batches
"""


def _model_value_sql(name: str, dtype: str) -> str:
    """A model feature as the library fills it: text read as a number ('NA' is
    zero), then NULL and NaN as zero."""
    if dtype == "string":
        v = f"CASE WHEN {name} = 'NA' THEN 0.0 ELSE CAST({name} AS DOUBLE) END"
    else:
        v = f"CAST({name} AS DOUBLE)"
    return f"(CASE WHEN ({v}) IS NULL OR {nan_sql(v)} THEN 0.0 ELSE ({v}) END)"


def _feature_list_sql(types: dict[str, str]) -> str:
    return "[" + ", ".join(_model_value_sql(c, types[c]) for c in MODEL_FEATURES) + "]"


_VIEW = ", ".join(HISTORY_VIEW)

DEDUPLICATED_HISTORY_SQL = f"SELECT {_VIEW} FROM (SELECT DISTINCT * FROM loan_history)"

MODEL_FEATURE_ARRAYS_SQL = f"SELECT id, {_feature_list_sql(_types())} AS features FROM loan_history"

# The busiest labelled batch day: the most distinct labelled loans, the latest on ties.
BUSIEST_DAY_SQL = """
SELECT arg_max(batch_date, (n, batch_date)) AS day
FROM (SELECT batch_date, count(DISTINCT id) AS n FROM loan_batches WHERE loss IS NOT NULL GROUP BY batch_date)
"""

ENRICHED_HISTORY_SQL = f"""
WITH d AS ({BUSIEST_DAY_SQL})
SELECT {_VIEW} FROM loan_history
UNION ALL
SELECT id, borrower_id, batch_date AS loaded_on, f674, f2, f67, f471, f766, f670, f596,
       CASE WHEN f332 = 'NA' THEN NULL ELSE CAST(f332 AS DOUBLE) END AS f332, f464,
       f139, f275, f391, f535, f627, f777, f433, loss
FROM loan_batches WHERE batch_date = (SELECT day FROM d)
"""


def _retraining_sql() -> str:
    batch_types = dict(tables.columns_of(tables.BATCH_DDL))
    hist_types = _types()
    h = ("CAST('0x' || substr(md5('retrain:" + str(SEED) + ":' || strftime((SELECT day FROM d), '%Y-%m-%d') "
         "|| ':' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT)")
    return f"""
WITH d AS ({BUSIEST_DAY_SQL}),
day_rows AS (SELECT * FROM loan_batches WHERE batch_date = (SELECT day FROM d) AND loss IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1),
b AS (SELECT id, {_feature_list_sql(batch_types)} AS features,
             CASE WHEN loss > 0 THEN 1.0 ELSE 0.0 END AS label, {h} / 4294967296.0 < 0.7 AS to_train
      FROM day_rows),
hist AS (SELECT DISTINCT * FROM loan_history WHERE loss IS NOT NULL)
SELECT id, 'history' AS source, {_feature_list_sql(hist_types)} AS features,
       CASE WHEN loss > 0 THEN 1.0 ELSE 0.0 END AS label
FROM hist WHERE id NOT IN (SELECT id FROM b WHERE NOT to_train)
UNION ALL
SELECT id, 'batch', features, label FROM b WHERE to_train
"""


RETRAINING_SET_SQL = _retraining_sql()


def _holdout_sql() -> str:
    from .sampling import HISTORY_STRATIFIED_SPLIT_SQL, LATEST_LABELLED_SQL
    cols = []
    for name, t in tables.columns_of(tables.HISTORY_DDL):
        if not (name.startswith("f") and name[1:].isdigit()):
            continue
        cols.append(name if name in CODE_COLUMNS else f"{_model_value_sql(name, t)} AS {name}")
    return f"""
WITH s AS ({HISTORY_STRATIFIED_SPLIT_SQL}),
d AS ({LATEST_LABELLED_SQL})
SELECT id, {", ".join(cols)}, loss FROM d WHERE id IN (SELECT id FROM s WHERE split = 'test')
"""


EXPORTED_HOLDOUT_SQL = _holdout_sql()
