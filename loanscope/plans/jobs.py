"""The daily jobs: baseline fit, inference, champion/challenger, enrichment,
the feature study, and one restartable entry point per batch day.

Everything a job writes goes under the shared workspace (see
:mod:`loanscope.workspace`): versioned models, predictions by batch day, the
run record by run id, the enriched history, progress markers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import default_label, filled
from ..functions.hashing import keyed_uniform
from ..layout import CHALLENGER, CHAMPION, HISTORY_VIEW, MODEL_FEATURES
from ..operators import compare, metrics, models, prepare, profile, runs as runops, sampling, selection
from ..sources import model_store, run_record, tables
from ..workspace import source_key, workspace_path
from . import preparation, profiling
from . import sampling as sampling_plans
from . import training

SEED = 42
REPLICATES = 100


def _array_to_columns(df: DataFrame, keep=("id", "label")) -> DataFrame:
    return df.select(*keep, *[F.col("features")[i].alias(c) for i, c in enumerate(MODEL_FEATURES)])


# ---------------------------------------------------------------------------
# Baseline

def baseline_job(spark: SparkSession, data_dir: str, train_fraction: float = 0.7, seed: int = SEED) -> DataFrame:
    """Type the columns, split the distinct labelled history at random 70/30,
    fit the default classifier on the nine features, report hold-out AUC, and
    save the model as the first champion."""
    h = tables.history(spark, data_dir)
    roles = profile.variable_types(spark, h, threshold=10, id_columns=["id"]).select("column", "n_distinct", "role")
    roles.write.mode("overwrite").parquet(workspace_path(spark, "baseline", "column_roles"))
    rows = training.labelled_training_rows(spark, data_dir)
    split = sampling.random_split(rows, [train_fraction, 1.0 - train_fraction], seed, purpose="baseline").cache()
    try:
        train = split.where(F.col("split") == "train").drop("split")
        test = split.where(F.col("split") == "test").drop("split")
        model = models.fit(train, MODEL_FEATURES, "label", seed=seed)
        model_store.save_model(spark, model, training.models_root(spark, data_dir), role="baseline", note="baseline_job")
        auc = models.overall_auc(model, test)
        n_train = train.count()
    finally:
        split.unpersist()
    return spark.createDataFrame([(n_train, auc["n"], auc["n_positive"], auc["auc"])],
                                 "n_train bigint, n_test bigint, n_test_default bigint, auc double")


def champion_model(spark: SparkSession, data_dir: str, before: tuple[dt.datetime | None, int] | None = None):
    """The current champion; the baseline job creates it when none exists.
    ``before`` (start and id of a run) leaves out what that run and later ones promoted."""
    path = model_store.champion_path(spark, training.models_root(spark, data_dir), before)
    if path is None:
        baseline_job(spark, data_dir)
        path = model_store.champion_path(spark, training.models_root(spark, data_dir), before)
    return model_store.load_model(path)


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved model version with its role, run and time, and which one is in force."""
    champion_model(spark, data_dir)
    return model_store.versions(spark, training.models_root(spark, data_dir)).drop("path")


# ---------------------------------------------------------------------------
# Inference

def default_day(spark: SparkSession, data_dir: str) -> dt.date:
    return preparation.busiest_labelled_day(tables.batches(spark, data_dir))


def score_and_record(spark: SparkSession, data_dir: str, rows: DataFrame, days: list[dt.date]) -> DataFrame:
    """Score the batch rows of some days with the champion and return the published predictions.

    Late, re-sent and unlabelled rows are scored too.  Predictions, ROC points and
    metrics are kept by day; only these days are replaced, the metrics last.
    """
    model = champion_model(spark, data_dir)
    frame = models.model_frame(rows.withColumn("label", default_label(F.col("loss"))), MODEL_FEATURES,
                               keep=["id", "batch_date", "received_at", "label"])
    published = models.score(model, frame).select(
        "id", "batch_date", "received_at", "label", *[filled(F.col(c)).alias(c) for c in MODEL_FEATURES], "score", "prediction")
    out = workspace_path(spark, "predictions", source_key(data_dir))
    record = workspace_path(spark, "inference_record", source_key(data_dir))

    def replace_days(df: DataFrame, path: str) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_date").parquet(path))

    replace_days(published, out)
    scored = spark.read.schema(published.schema).parquet(out).where(F.col("batch_date").isin(days))
    cuts = metrics.resolve_cuts(scored, metrics.AUTO)
    replace_days(metrics.roc_curve(scored, ["batch_date"], cuts=cuts), f"{record}/roc")
    arrived = scored.groupBy("batch_date").agg(F.count(F.lit(1)).alias("n_rows"), F.max("received_at").alias("last_arrival"))
    aucs = metrics.roc_auc(scored, ["batch_date"], cuts=cuts).withColumnsRenamed({"n": "n_labelled", "n_positive": "n_default"})
    replace_days(arrived.join(aucs, "batch_date"), f"{record}/metrics")
    return scored


def inference_job(spark: SparkSession, data_dir: str, day: dt.date | None = None,
                  batches: DataFrame | None = None) -> DataFrame:
    """Score one batch day with the champion, publish its predictions and record its AUC and ROC points.
    ``batches`` stands for the whole batch table, such as its accepted rows."""
    day = day or default_day(spark, data_dir)
    b = tables.batches(spark, data_dir) if batches is None else batches
    scored = score_and_record(spark, data_dir, b.where(F.col("batch_date") == F.lit(day)), [day])
    return scored.select("id", "batch_date", *MODEL_FEATURES, "score", "prediction")


def recorded_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and ROC points of every batch day, from the record that daily scoring writes.

    Days that the record lacks, or that have other rows by now, are scored first, all
    together.  One row per ROC point, the origin (threshold NULL) included; a day
    with one class has one row without a point, a day without labels none.
    """
    b = tables.batches(spark, data_dir)
    now = b.groupBy("batch_date").agg(F.count(F.lit(1)).alias("n_rows"), F.max("received_at").alias("last_arrival"))
    record = workspace_path(spark, "inference_record", source_key(data_dir))
    layout = ("n_rows bigint, last_arrival timestamp, n_labelled bigint, n_default bigint, auc double, batch_date date")
    try:
        known = spark.read.schema(layout).parquet(f"{record}/metrics")
        missing = now.join(known, ["batch_date", "n_rows", "last_arrival"], "left_anti")
    except AnalysisException:
        missing = now
    days = [r["batch_date"] for r in missing.select("batch_date").collect()]  # one value per calendar day
    if days:
        score_and_record(spark, data_dir, b.where(F.col("batch_date").isin(days)), days)
    measured = spark.read.schema(layout).parquet(f"{record}/metrics").where("n_labelled > 0")
    points = spark.read.schema("threshold double, fpr double, tpr double, batch_date date").parquet(f"{record}/roc")
    return measured.join(now.select("batch_date"), "batch_date", "left_semi").join(points, "batch_date", "left").select(
        "batch_date", "n_labelled", "n_default", "auc", "threshold", "fpr", "tpr")


# ---------------------------------------------------------------------------
# Champion against challenger

def default_run(spark: SparkSession, data_dir: str) -> int:
    """The run in force for the batch day with the most labelled loans among
    days that have one (the latest on ties)."""
    in_force = runops.runs_in_force(tables.runs(spark, data_dir))
    labelled_days = (tables.batches(spark, data_dir).where(F.col("loss").isNotNull()).groupBy("batch_date")
                     .agg(F.countDistinct("id").alias("n")))
    row = in_force.join(labelled_days, on="batch_date", how="inner").agg(
        F.max_by("run_id", F.struct("n", "batch_date")).alias("r")).first()
    if row is None or row["r"] is None:
        raise ValueError("no finished run covers a labelled batch day")
    return int(row["r"])


def champion_challenger_job(spark: SparkSession, data_dir: str, run_id: int | None = None,
                            replicates: int = REPLICATES, seed: int = SEED,
                            batches: DataFrame | None = None) -> DataFrame:
    """Retrain on history plus ~70% of the run's batch day, compare the
    challenger with the champion on the other ~30%, promote on a significant
    win, check the quality floor, and append the run record.  A rerun that
    does not promote withdraws what the run promoted before."""
    run_id = run_id if run_id is not None else default_run(spark, data_dir)
    run_rows = tables.runs(spark, data_dir).where(F.col("run_id") == F.lit(run_id))
    run = run_rows.first()
    if run is None:
        raise ValueError(f"run {run_id} is not in model_runs")
    day = run["batch_date"]
    floors = runops.quality_floors(run_rows)

    train_arr, val_arr = preparation.retraining_split(spark, data_dir, day, 0.7, seed, batches)
    train = _array_to_columns(train_arr).cache()
    val = _array_to_columns(val_arr).cache()
    cached = [train, val]
    try:
        challenger = models.fit(train, MODEL_FEATURES, "label", seed=seed)
        champion = champion_model(spark, data_dir, before=(run["started_at"], run_id))
        scores = (models.score(champion, val, keep=["id", "label"]).select(
                      F.lit(run_id).cast("bigint").alias("run_id"), F.lit(CHAMPION).alias("model"), "id", "score", "label")
                  .unionByName(models.score(challenger, val, keep=["id", "label"]).select(
                      F.lit(run_id).cast("bigint").alias("run_id"), F.lit(CHALLENGER).alias("model"), "id", "score",
                      "label"))).cache()
        cached.append(scores)
        keys = ["run_id", "model"]
        cuts = metrics.resolve_cuts(scores, metrics.AUTO)
        aucs = metrics.roc_auc(scores, keys, cuts=cuts)
        boot = metrics.bootstrap_auc(scores, keys, replicates=replicates, seed=seed, cuts=cuts).cache()
        cached.append(boot)
        ttest = compare.auc_ttest(boot)
        decision = compare.promotion_decision(aucs, ttest, run_rows)
        alert = compare.quality_alert(decision, floors)
        row = decision.join(alert.select("run_id", "floor", "status"), on="run_id", how="left").first()
        if row["changed"] == 1:
            model_store.save_model(spark, challenger, training.models_root(spark, data_dir), role="promoted", run_id=run_id,
                                   note=batch_note(day), started_at=run["started_at"])
        else:
            model_store.withdraw(spark, training.models_root(spark, data_dir), run_id)
        record_root = workspace_path(spark, "run_record", source_key(data_dir))
        run_record.write_run_record(
            record_root,
            run_record.decision_metrics(decision),
            roc=metrics.roc_curve(scores, keys, cuts=cuts),
            histograms=metrics.equal_width_histogram(boot, keys, "auc", 10),
            alerts=alert,
        )
        n_train, n_val = train.count(), val.count()
    finally:
        for df in cached:
            df.unpersist()
    return spark.createDataFrame(
        [(run_id, day, n_train, n_val, row["auc_old"], row["auc_new"], row["alpha"], row["p"], row["changed"],
          row["best_auc"], row["floor"], row["status"])],
        "run_id bigint, batch_date date, n_train bigint, n_val bigint, auc_old double, auc_new double, "
        "alpha double, p double, changed int, best_auc double, floor double, status string")


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every run's metrics and parameters (plus its ROC points and
    bootstrap histograms) to the run record, then return the record rows."""
    from . import evaluation
    s = evaluation.distinct_scores(spark, data_dir)
    cuts = evaluation.score_cut_points(spark, data_dir)
    keys = ["run_id", "model"]
    aucs = metrics.roc_auc(s, keys, cuts=cuts)
    boot = metrics.bootstrap_auc(s, keys, replicates=REPLICATES, seed=SEED, cuts=cuts).persist()
    decision = compare.promotion_decision(aucs, compare.auc_ttest(boot), tables.runs(spark, data_dir))
    root = evaluation.record_path(spark, data_dir)
    run_record.write_run_record(root, run_record.decision_metrics(decision),
                                roc=metrics.roc_curve(s, keys, cuts=cuts),
                                histograms=metrics.equal_width_histogram(boot, keys, "auc", 10))
    boot.unpersist()
    return spark.read.parquet(f"{root}/metrics").select(F.col("run_id").cast("bigint"), "name", "value")


# ---------------------------------------------------------------------------
# Enrichment

def enrich_training_job(spark: SparkSession, data_dir: str, day: dt.date | None = None,
                        batches: DataFrame | None = None) -> DataFrame:
    """Append one whole, unfilled batch day to the history (whatever the
    decision) and write the enlarged training table."""
    day = day or default_day(spark, data_dir)
    table = preparation.training_table_dir(spark, data_dir)
    return preparation.append_batch_day(spark, data_dir, day, table, batches).select(*HISTORY_VIEW)


def batch_withdrawal_job(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> DataFrame:
    """Take a faulty batch day (by default the earliest) out of the merged history, and
    every model that a run of that day promoted out of force.

    Days that were never merged are merged first.  The models become candidates; the
    latest promotion of another day is in force again, else the newest baseline."""
    b = tables.batches(spark, data_dir)
    day = day or b.agg(F.min("batch_date")).first()[0]
    table = preparation.merged_table_dir(spark, data_dir)
    merged = preparation.merged_days(spark, table)
    missing = [r["batch_date"] for r in b.select("batch_date").distinct().collect() if r["batch_date"] not in merged]
    for part in sorted(missing) if merged else [None]:
        preparation.merge_batch_days(spark, data_dir, table, part)
    left = preparation.withdraw_batch_day(spark, data_dir, table, day)
    root = training.models_root(spark, data_dir)
    versions = model_store.versions(spark, root)
    if versions is not None:
        of_day = model_store.registry(spark, root).where(F.col("note") == batch_note(day)).select("version")
        trained = versions.where("role = 'promoted'").join(of_day, "version", "left_semi")
        for r in trained.select("run_id").distinct().collect():  # promoted runs of one day
            model_store.withdraw(spark, root, r["run_id"], note=f"withdrawn with {batch_note(day)}")
    return left.select(*HISTORY_VIEW)


def batch_note(day: dt.date) -> str:
    """What the registry notes of a model that was trained on a batch day."""
    return f"batch {day.isoformat()}"


# ---------------------------------------------------------------------------
# Feature study

def feature_study_job(spark: SparkSession, data_dir: str, keep: int = 9, max_features: int = 30) -> DataFrame:
    """Profile the history, coerce and fill, split stratified, rank features,
    cross-validate prefixes on the 1-in-10 sample, keep the first ``keep``,
    fit with an evaluation split, save the model and export the hold-out.
    Returns ``step, name, value, detail`` rows describing each step."""
    root = workspace_path(spark, "feature_study")
    report: list[tuple[str, str, float | None, str | None]] = []
    shape = profiling.history_shape(spark, data_dir).first()
    report += [("profile", "n_rows", float(shape["n_rows"]), None), ("profile", "n_columns", float(shape["n_columns"]), None)]
    for r in profiling.history_label_counts(spark, data_dir).collect():
        report.append(("profile", f"label_{r['label']}_share", r["share"], str(r["n"])))
    dtypes = profiling.history_dtypes(spark, data_dir)
    report.append(("profile", "n_text_columns", float(dtypes.where("is_text").count()), None))
    for r in sampling_plans.stratified_split_rates(spark, data_dir).collect():
        report.append(("split", f"{r['split']}_default_rate", r["rate"], str(r["n"])))

    ranking = training.top_features(spark, data_dir, max_features)
    ranking.write.mode("overwrite").parquet(f"{root}/ranking")
    ranked = [r["feature"] for r in spark.read.parquet(f"{root}/ranking").orderBy("rank").collect()]
    report += [("ranking", f"rank_{i + 1}", None, f) for i, f in enumerate(ranked)]

    h = tables.history(spark, data_dir)
    every_tenth = sampling_plans.labelled_distinct_history(sampling_plans.every_tenth_row(h))
    sample = training.folded_rows(every_tenth, ranked)
    curve = selection.forward_selection(sample, ranked, f"{root}/prefixes")
    report += [("selection", f"k_{k}", v, f) for k, f, v in curve]
    chosen = [r["feature"] for r in prepare.first_rows(spark.read.parquet(f"{root}/ranking"), keep, ["rank"]).collect()]
    report.append(("selection", "chosen", float(len(chosen)), ",".join(chosen)))

    for r in profile.numeric_summary(h, chosen).collect():
        report.append(("summary", f"{r['feature']}_median", r["median"], f"min={r['min']} max={r['max']}"))

    full = training.folded_rows(sampling_plans.labelled_loans(spark, data_dir, chosen), chosen)
    [(best_i, cv_auc)] = selection.cross_validated_aucs(full, [chosen], f"{root}/chosen", 3, SEED)
    report.append(("cross_validation", "cv_auc", cv_auc, f"best_iteration={best_i}"))

    train, test = training.stratified_sides(spark, data_dir, chosen)
    marked = train.withColumn("_eval", keyed_uniform(f"eval:{SEED}", "id") < F.lit(0.2))
    fit_part, eval_part = marked.where(~F.col("_eval")).drop("_eval"), marked.where(F.col("_eval")).drop("_eval")
    model = models.fit(fit_part, chosen, "label", seed=SEED)
    best = models.best_iteration(models.staged_auc(model, eval_part, "label")).first()
    if best["best_iteration"] != len(models.booster(model).trees):
        model = models.fit(fit_part, chosen, "label", seed=SEED, max_iter=best["best_iteration"])
    path = model_store.save_model(spark, model, training.models_root(spark, data_dir), role="candidate", note="feature_study")
    test_auc = models.overall_auc(model, test)["auc"]
    report += [("final_model", "best_iteration", float(best["best_iteration"]), path),
               ("final_model", "test_auc", test_auc, None)]
    preparation.export_holdout(spark, data_dir, f"{root}/holdout_csv")
    report.append(("export", "holdout_csv", None, f"{root}/holdout_csv"))
    return spark.createDataFrame(report, "step string, name string, value double, detail string")


# ---------------------------------------------------------------------------
# Daily entry point

DAILY_STEPS = ("ingest", "score", "retrain_compare", "enrich")


def _marker(spark: SparkSession, data_dir: str, day: dt.date, step: str) -> str:
    return workspace_path(spark, "daily", source_key(data_dir), f"batch_date={day.isoformat()}", step)


def _done(spark: SparkSession, path: str) -> bool:
    try:
        return spark.read.parquet(path).limit(1).count() > 0
    except AnalysisException:
        return False


def daily_entry_point(spark: SparkSession, data_dir: str, day: dt.date | None = None,
                      steps: tuple[str, ...] = DAILY_STEPS) -> DataFrame:
    """Run ingest, score, retrain-and-compare and enrich for one batch day.

    Each finished step leaves a marker; a restart after a stop skips the steps
    already done, so no step runs twice for a day.  Steps after the ingest see
    the accepted rows only.  Returns ``batch_date, step, status, detail``.
    """
    day = day or default_day(spark, data_dir)

    def accepted() -> DataFrame:
        return preparation.accepted_batches(spark, data_dir)

    out = []
    for step in steps:
        marker = _marker(spark, data_dir, day, step)
        if _done(spark, marker):
            out.append((day, step, "skipped", "already done"))
            continue
        detail = None
        if step == "ingest":
            status = preparation.validate_batches(spark, data_dir, day)
            bad = status.where(~F.col("valid")).count()
            detail = f"quarantined={bad}"
        elif step == "score":
            detail = f"scored={inference_job(spark, data_dir, day, accepted()).count()}"
        elif step == "retrain_compare":
            in_force = runops.runs_in_force(tables.runs(spark, data_dir)).where(F.col("batch_date") == F.lit(day)).first()
            if in_force is None:
                detail = "no finished run for the day"
            else:
                r = champion_challenger_job(spark, data_dir, int(in_force["run_id"]), batches=accepted()).first()
                detail = f"run={r['run_id']} changed={r['changed']} status={r['status']}"
        elif step == "enrich":
            detail = f"rows={enrich_training_job(spark, data_dir, day, accepted()).count()}"
        spark.createDataFrame([(step, detail)], "step string, detail string").write.mode("overwrite").parquet(marker)
        out.append((day, step, "done", detail))
    return spark.createDataFrame(out, "batch_date date, step string, status string, detail string")
