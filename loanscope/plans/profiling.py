"""Profiling reports over the training history and the incoming batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.cleaning import model_value
from ..functions.sqltext import nan_sql, nan_to_null_sql
from ..layout import MODEL_FEATURES, candidate_features, feature_columns
from ..operators import drift, prepare, profile
from ..operators.correlation import pairwise_correlation
from ..sources import tables
from ..workspace import source_key, workspace_path


def history_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the training history, as its files have them."""
    return profile.table_shape(tables.read_table(spark, data_dir, "loan_history", declared=False))


def history_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows per default label, with each label's share (class balance)."""
    return profile.label_counts(tables.history(spark, data_dir))


def history_dtypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history column with its position, type name and whether it is text."""
    return profile.dtype_inventory(spark, tables.read_table(spark, data_dir, "loan_history", declared=False))


def history_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct, NULL and NaN counts of every history column."""
    return profile.column_statistics(tables.history(spark, data_dir)).select("column", "n_distinct", "n_null", "n_nan")


def history_variable_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of every history column (discrete, categorical, continuous, other)."""
    return profile.variable_types(spark, tables.history(spark, data_dir), threshold=10, id_columns=["id"]).select(
        "column", "n_distinct", "role")


def history_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, role, distinct and NULL counts and numeric range of every history column."""
    return profile.column_profile(spark, tables.history(spark, data_dir), threshold=10, id_columns=["id"]).select(
        "column", "dtype", "role", "n_distinct", "n_null", "min", "max")


def model_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and exact median of each model feature before filling."""
    return profile.numeric_summary(tables.history(spark, data_dir), MODEL_FEATURES).select(
        "feature", "n", "min", "max", "median")


def model_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each model feature (bounded rank error)."""
    return profile.approx_quantiles(tables.history(spark, data_dir), MODEL_FEATURES).select("feature", "q", "n", "value")


def history_distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct values of every history column."""
    return profile.approx_distinct_counts(tables.history(spark, data_dir)).select("column", "n_distinct_est")


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, NaN and 'NA' counts of every feature in history and in batches."""
    h = tables.history(spark, data_dir)
    b = tables.batches(spark, data_dir)
    return profile.missing_counts(h, feature_columns(h), "loan_history").unionByName(
        profile.missing_counts(b, feature_columns(b), "loan_batches"))


def default_rate_by_borrower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per borrower over the distinct history rows (NULL borrower is one group)."""
    h = tables.history(spark, data_dir)
    out = profile.label_rate_by(h, "borrower_id", h.columns)
    return out.select("borrower_id", "n_loans", "n_labelled", "n_default", "rate")


def default_rate_by_batch_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, labelled loans and default rate per batch day, re-sent loans once."""
    out = profile.label_rate_by(tables.batches(spark, data_dir), "batch_date", ["batch_date", "id"])
    return out.select("batch_date", "n_loans", "n_labelled", "n_default", "rate")


def borrower_track_records(spark: SparkSession, data_dir: str, outcome_days: int = 7) -> DataFrame:
    """What was known of each loan's borrower on the loan's day, from history and batches.

    Loans of earlier days are counted; of their outcomes only those at least ``outcome_days``
    old, since later ones had not arrived.  Loans are first added up by borrower and day, so
    the window over a borrower has one row per day, however many loans a pooled borrower has.
    """
    rows = tables.history(spark, data_dir).select("id", "borrower_id", F.col("loaded_on").alias("day"), "loss").unionByName(
        tables.batches(spark, data_dir).select("id", "borrower_id", F.col("batch_date").alias("day"), "loss"))
    last = F.max(F.struct("day", "loss", "borrower_id")).alias("last")
    loans = rows.groupBy("id").agg(last).select("id", "last.*")
    lost = F.col("loss") > 0
    days = loans.where(F.col("borrower_id").isNotNull()).groupBy("borrower_id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.count("loss").alias("known"), F.count(F.when(lost, 1)).alias("lost"),
        F.sum(F.when(lost, F.col("loss"))).alias("sum"))
    at = F.unix_date("day")
    so_far = Window.partitionBy("borrower_id").orderBy(at)
    earlier, settled = (so_far.rangeBetween(Window.unboundedPreceding, -gap) for gap in (1, outcome_days))
    total = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0)).cast("bigint")
    known = days.select(
        "borrower_id", "day", total("n", earlier).alias("n_earlier"), (at - F.max(at).over(earlier)).alias("days_since_last"),
        total("known", settled).alias("n_known"), total("lost", settled).alias("n_default"), total("sum", settled).alias("loss_sum"))
    return loans.drop("loss").join(known, ["borrower_id", "day"], "left").select("id", "borrower_id", "day", *known.columns[2:])


def repeated_history_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """History loans stored more than once, and whether all copies are identical."""
    return profile.duplicate_rows(tables.history(spark, data_dir), "id")


def candidate_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every pair of candidate features over the distinct history
    rows, filled as a model sees them: features that repeat each other."""
    h = tables.history(spark, data_dir).dropDuplicates()
    names = candidate_features(h)
    work_dir = workspace_path(spark, "feature_correlation", source_key(data_dir))
    return pairwise_correlation(h.select(*prepare.model_inputs(h, names)), names, work_dir)


def history_batch_schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns of the history's and the batches' files compared by name before an append."""
    found = [tables.read_table(spark, data_dir, name, declared=False) for name in ("loan_history", "loan_batches")]
    return profile.schema_alignment(spark, *found).select(
        "column", "history_type", "batch_type", "status")


def feature_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of each model feature per batch day, on
    deciles of the history."""
    h = tables.history(spark, data_dir)
    b = tables.batches(spark, data_dir)
    hist = h.select(*[model_value(h, c).alias(c) for c in MODEL_FEATURES])
    days = b.dropDuplicates(["batch_date", "id"])
    batch = days.select("batch_date", *[model_value(days, c).alias(c) for c in MODEL_FEATURES])
    return drift.population_stability(hist, batch, MODEL_FEATURES, "batch_date")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over views named after the tables.

def _history_columns() -> list[tuple[str, str]]:
    return tables.columns_of(tables.HISTORY_DDL)


def _distinct_counts_sql() -> str:
    parts = []
    for name, t in _history_columns():
        if t == "double":
            val = f"CASE WHEN {nan_sql(name)} THEN NULL WHEN {name} = 0 THEN 0.0 ELSE {name} END"
            nan = f"count(*) FILTER (WHERE {nan_sql(name)})"
        else:
            val, nan = name, "0"
        parts.append(f"SELECT '{name}' AS \"column\", count(DISTINCT {val}) AS n_distinct, "
                     f"count(*) FILTER (WHERE {name} IS NULL) AS n_null, {nan} AS n_nan FROM loan_history")
    return "\nUNION ALL\n".join(parts)


HISTORY_DISTINCT_COUNTS_SQL = _distinct_counts_sql()

HISTORY_SHAPE_SQL = f"SELECT count(*) AS n_rows, {len(_history_columns())} AS n_columns FROM loan_history"

HISTORY_LABEL_COUNTS_SQL = """
WITH l AS (SELECT CASE WHEN loss > 0 THEN 1 WHEN loss = 0 THEN 0 END AS label FROM loan_history),
c AS (SELECT label, count(*) AS n FROM l WHERE label IS NOT NULL GROUP BY label)
SELECT label, n, n / sum(n) OVER () AS share FROM c
"""


def _variable_types_sql() -> str:
    parts = []
    for name, t in _history_columns():
        if name == "id":
            parts.append(f"SELECT 'id' AS \"column\", NULL::BIGINT AS n_distinct, 'other' AS role")
        elif t == "string":
            parts.append(f"SELECT '{name}', count(DISTINCT {name}), CASE WHEN count(DISTINCT {name}) <= 10 "
                         f"THEN 'categorical' ELSE 'other' END FROM loan_history")
        elif t == "int":
            parts.append(f"SELECT '{name}', count(DISTINCT {name}), CASE WHEN count(DISTINCT {name}) <= 10 "
                         f"THEN 'discrete' ELSE 'continuous' END FROM loan_history")
        elif t in ("bigint", "double") or t.startswith("decimal"):
            parts.append(f"SELECT '{name}', NULL, 'continuous'")
        else:
            parts.append(f"SELECT '{name}', NULL, 'other'")
    return "\nUNION ALL\n".join(parts)


HISTORY_VARIABLE_TYPES_SQL = _variable_types_sql()


def _column_profile_sql() -> str:
    parts = []
    for n, t in _history_columns():
        if t == "double":
            val = f"CASE WHEN {nan_sql(n)} THEN NULL WHEN {n} = 0 THEN 0.0 ELSE {n} END"
            rng = f"min({val}), max({val})"
        elif t in ("int", "bigint"):
            val = n
            rng = f"min({n})::DOUBLE, max({n})::DOUBLE"
        else:
            val = n
            rng = "NULL::DOUBLE, NULL::DOUBLE"
        if n == "id":
            role = "'other'"
        elif t == "string":
            role = f"CASE WHEN count(DISTINCT {val}) <= 10 THEN 'categorical' ELSE 'other' END"
        elif t == "int":
            role = f"CASE WHEN count(DISTINCT {val}) <= 10 THEN 'discrete' ELSE 'continuous' END"
        elif t in ("bigint", "double"):
            role = "'continuous'"
        else:
            role = "'other'"
        parts.append(f"SELECT '{n}' AS \"column\", '{t}' AS dtype, {role} AS role, count(DISTINCT {val}) AS n_distinct, "
                     f"count(*) FILTER (WHERE {n} IS NULL) AS n_null, {rng} FROM loan_history")
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT \"column\", dtype, role, n_distinct, n_null, col5 AS min, col6 AS max FROM (\n{body}\n) AS t(\"column\", dtype, role, n_distinct, n_null, col5, col6)"


HISTORY_COLUMN_PROFILE_SQL = _column_profile_sql()


def _feature_summary_sql() -> str:
    parts = []
    for f in MODEL_FEATURES:
        v = nan_to_null_sql(f"CAST({f} AS DOUBLE)")
        parts.append(f"SELECT '{f}' AS feature, count({v}) AS n, min({v}) AS min, max({v}) AS max, "
                     f"quantile_cont({v}, 0.5) AS median FROM loan_history")
    return "\nUNION ALL\n".join(parts)


MODEL_FEATURE_SUMMARY_SQL = _feature_summary_sql()


def _missing_values_sql() -> str:
    parts = []
    for table, ddl in (("loan_history", tables.HISTORY_DDL), ("loan_batches", tables.BATCH_DDL)):
        for name, t in tables.columns_of(ddl):
            if not (name.startswith("f") and name[1:].isdigit()):
                continue
            nan = f"count(*) FILTER (WHERE {nan_sql(name)})" if t == "double" else "0"
            na = f"count(*) FILTER (WHERE {name} = 'NA')" if t == "string" else "0"
            parts.append(f"SELECT '{table}' AS source, '{name}' AS feature, count(*) AS n_rows, "
                         f"count(*) FILTER (WHERE {name} IS NULL) AS n_null, {nan} AS n_nan, {na} AS n_na FROM {table}")
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT *, (n_null + n_nan + n_na) / n_rows AS missing_share FROM (\n{body}\n)"


MISSING_VALUES_SQL = _missing_values_sql()

DEFAULT_RATE_BY_BORROWER_SQL = """
WITH d AS (SELECT DISTINCT * FROM loan_history),
l AS (SELECT borrower_id, CASE WHEN loss > 0 THEN 1 WHEN loss = 0 THEN 0 END AS label FROM d)
SELECT borrower_id, count(*) AS n_loans, count(label) AS n_labelled, count(*) FILTER (WHERE label = 1) AS n_default,
       CASE WHEN count(label) > 0 THEN count(*) FILTER (WHERE label = 1) / count(label) END AS rate
FROM l GROUP BY borrower_id
"""

DEFAULT_RATE_BY_BATCH_DAY_SQL = """
WITH d AS (SELECT batch_date, id, max(CASE WHEN loss > 0 THEN 1 WHEN loss = 0 THEN 0 END) AS label
           FROM loan_batches GROUP BY batch_date, id)
SELECT batch_date, count(*) AS n_loans, count(label) AS n_labelled, count(*) FILTER (WHERE label = 1) AS n_default,
       CASE WHEN count(label) > 0 THEN count(*) FILTER (WHERE label = 1) / count(label) END AS rate
FROM d GROUP BY batch_date
"""

REPEATED_HISTORY_LOANS_SQL = """
WITH r AS (SELECT id, count(*) AS n FROM loan_history GROUP BY id HAVING count(*) > 1),
v AS (SELECT id, count(*) AS versions FROM (SELECT DISTINCT * FROM loan_history) GROUP BY id)
SELECT r.id, r.n AS n_copies, v.versions = 1 AS identical FROM r JOIN v USING (id)
"""



def _feature_stability_sql() -> str:
    from .preparation import _model_value_sql
    hist_types = dict(tables.columns_of(tables.HISTORY_DDL))
    batch_types = dict(tables.columns_of(tables.BATCH_DDL))
    hl = " UNION ALL ".join(
        f"SELECT '{c}' AS feature, {_model_value_sql(c, hist_types[c])} AS v FROM loan_history" for c in MODEL_FEATURES)
    bl = " UNION ALL ".join(
        f"SELECT '{c}' AS feature, batch_date, {_model_value_sql(c, batch_types[c])} AS v FROM b" for c in MODEL_FEATURES)
    return f"""
WITH hl AS ({hl}),
n AS (SELECT feature, count(*) AS n FROM hl GROUP BY feature),
r AS (SELECT feature, v, row_number() OVER (PARTITION BY feature ORDER BY v) AS rk FROM hl),
cuts AS (SELECT r.feature, k.k, r.v FROM r JOIN n USING (feature) JOIN range(1, 10) AS k(k)
         ON r.rk = (k.k * n.n + 9) // 10),
hb AS (SELECT hl.feature, 1 + (SELECT count(*) FROM cuts c WHERE c.feature = hl.feature AND c.v < hl.v) AS bin FROM hl),
e AS (SELECT hb.feature, hb.bin, count(*) / max(n.n) AS e FROM hb JOIN n USING (feature) GROUP BY ALL),
b AS (SELECT * FROM loan_batches QUALIFY row_number() OVER (PARTITION BY batch_date, id ORDER BY received_at) = 1),
days AS (SELECT batch_date, count(*) AS n_batch FROM b GROUP BY batch_date),
bl AS ({bl}),
bb AS (SELECT bl.feature, bl.batch_date, 1 + (SELECT count(*) FROM cuts c WHERE c.feature = bl.feature AND c.v < bl.v) AS bin
       FROM bl),
a AS (SELECT feature, batch_date, bin, count(*) AS cnt FROM bb GROUP BY ALL),
grid AS (SELECT f.feature, days.batch_date, days.n_batch, g.bin
         FROM (SELECT DISTINCT feature FROM n) f, days, range(1, 11) AS g(bin)),
cells AS (SELECT grid.feature, grid.batch_date, grid.n_batch,
                 greatest(coalesce(a.cnt, 0) / grid.n_batch, 0.0001) AS a_s, greatest(coalesce(e.e, 0), 0.0001) AS e_s
          FROM grid LEFT JOIN a USING (feature, batch_date, bin) LEFT JOIN e USING (feature, bin))
SELECT feature, batch_date, max(n_batch) AS n_batch, sum((a_s - e_s) * ln(a_s / e_s)) AS psi FROM cells GROUP BY ALL
"""


FEATURE_STABILITY_SQL = _feature_stability_sql()

BORROWER_TRACK_RECORDS_SQL = """
WITH u AS (SELECT id, borrower_id, loaded_on AS day, loss FROM loan_history
           UNION ALL SELECT id, borrower_id, batch_date, loss FROM loan_batches),
l AS (SELECT * FROM u QUALIFY row_number() OVER (
          PARTITION BY id ORDER BY day DESC, loss DESC NULLS LAST, borrower_id DESC NULLS LAST) = 1)
SELECT a.id, any_value(a.borrower_id) AS borrower_id, any_value(a.day) AS day,
       CASE WHEN any_value(a.borrower_id) IS NOT NULL THEN count(b.id) END AS n_earlier,
       any_value(a.day) - max(b.day) AS days_since_last,
       CASE WHEN any_value(a.borrower_id) IS NOT NULL THEN count(b.loss) FILTER (WHERE b.day <= a.day - 7) END AS n_known,
       CASE WHEN any_value(a.borrower_id) IS NOT NULL THEN count(*) FILTER (WHERE b.day <= a.day - 7 AND b.loss > 0) END AS n_default,
       CASE WHEN any_value(a.borrower_id) IS NOT NULL
            THEN coalesce(sum(b.loss) FILTER (WHERE b.day <= a.day - 7 AND b.loss > 0), 0) END AS loss_sum
FROM l a LEFT JOIN l b ON a.borrower_id = b.borrower_id AND b.day < a.day
GROUP BY a.id
"""
