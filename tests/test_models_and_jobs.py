"""Model invariants and the daily jobs end to end on the sf0.01 tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanscope.layout import MODEL_FEATURES
from loanscope.operators import metrics, models
from loanscope.plans import jobs, training
from loanscope.sources import model_store, tables

from .conftest import sf_dir


@pytest.fixture(scope="module")
def fitted(spark):
    train, test = training.stratified_sides(spark, sf_dir("sf0.01"))
    train, test = train.cache(), test.cache()
    model = models.fit(train, MODEL_FEATURES, "label")
    return model, train, test


def test_scores_are_probabilities_and_no_row_is_lost(spark, fitted):
    model, _, test = fitted
    scored = models.score(model, test)
    stats = scored.agg(F.min("score"), F.max("score"), F.count(F.lit(1))).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0 and stats[2] == test.count()
    bad = scored.where((F.col("prediction") == 1.0) != (F.col("score") > 0.5)).count()
    assert bad == 0


def test_staged_auc_last_iteration_equals_model_auc(spark, fitted):
    model, _, test = fitted
    curve = {r["iteration"]: r["auc"] for r in models.staged_auc(model, test, "label").collect()}
    assert sorted(curve) == list(range(1, 21))
    full = metrics.roc_auc(models.score(model, test, keep=["label"]).withColumn("g", F.lit(1)), ["g"]).first()["auc"]
    assert curve[20] == pytest.approx(full, abs=1e-12)
    assert full > 0.6


def test_unused_feature_has_zero_importance(spark, fitted):
    _, train, _ = fitted
    with_const = train.withColumn("const", F.lit(1.0))
    model = models.fit(with_const, MODEL_FEATURES + ["const"], "label", max_iter=5)
    imp = dict(models.feature_importances(model, MODEL_FEATURES + ["const"]))
    assert imp["const"] == 0.0
    assert sum(imp.values()) == pytest.approx(1.0, abs=1e-9)


def test_save_and_reload_scores_identically(spark, fitted, scratch_dir):
    model, _, test = fitted
    path = model_store.save_model(spark, model, scratch_dir + "/models", role="candidate")
    again = model_store.load_model(path)
    a = models.score(model, test, keep=["id"]).select("id", F.col("score").alias("a"))
    b = models.score(again, test, keep=["id"]).select("id", F.col("score").alias("b"))
    assert a.join(b, on="id").where(F.col("a") != F.col("b")).count() == 0


def test_real_model_replaces_noise_model_and_not_the_reverse(spark, fitted):
    model, train, test = fitted
    noise = train.withColumn("label", F.when(F.rand(3) < 0.1, 1.0).otherwise(0.0))
    noise_model = models.fit(noise, MODEL_FEATURES, "label", max_iter=5)

    def decide(old, new):
        scores = (models.score(old, test, keep=["id", "label"]).select(F.lit(1).cast("bigint").alias("run_id"),
                  F.lit("champion").alias("model"), "id", "score", "label")
                  .unionByName(models.score(new, test, keep=["id", "label"]).select(
                      F.lit(1).cast("bigint").alias("run_id"), F.lit("challenger").alias("model"), "id", "score",
                      "label")))
        from loanscope.operators import compare
        aucs = metrics.roc_auc(scores, ["run_id", "model"])
        boot = metrics.bootstrap_auc(scores, ["run_id", "model"], replicates=100)
        runs = spark.createDataFrame([(1, 0.05)], "run_id bigint, alpha double")
        return compare.promotion_decision(aucs, compare.auc_ttest(boot), runs).first()["changed"]

    assert decide(noise_model, model) == 1
    assert decide(model, noise_model) == 0


def test_training_rows_shuffle_only_what_the_model_reads(spark):
    node = training.labelled_training_rows(spark, sf_dir("sf0.001"))._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Aggregate":
        node = node.children().apply(0)
    assert node.children().apply(0).output().size() <= len(MODEL_FEATURES) + 4  # id, loss and two hashes


def test_overall_auc_scores_each_row_once(spark, fitted):
    model, _, test = fitted
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    found = models.overall_auc(model, test.mapInArrow(count, test.schema))
    assert seen.value == found["n"] == test.count()
    plain = metrics.roc_auc(models.score(model, test, keep=["label"]).withColumn("g", F.lit(1)), ["g"]).first()
    assert found["auc"] == pytest.approx(plain["auc"], abs=1e-12) and found["n_positive"] == plain["n_positive"]


def test_jobs_chain_and_restart(spark):
    data = sf_dir("sf0.01")
    base = jobs.baseline_job(spark, data).first()
    assert base["auc"] > 0.6
    assert base["n_train"] + base["n_test"] == training.labelled_training_rows(spark, data).count()
    day = jobs.default_day(spark, data)
    pred = jobs.inference_job(spark, data, day)
    assert pred.count() == jobs.tables.batches(spark, data).where(F.col("batch_date") == day).count()
    root = training.models_root(spark, data)
    promoted_before = model_store.registry(spark, root).where("role = 'promoted'").count()
    run = jobs.champion_challenger_job(spark, data).first()
    assert run["n_val"] > 0 and run["changed"] in (0, 1)
    promoted_after = model_store.registry(spark, root).where("role = 'promoted'").count()
    assert promoted_after - promoted_before == run["changed"]
    record = spark.read.parquet(jobs.workspace_path(spark, "run_record", jobs.source_key(data), "metrics")).where(
        F.col("run_id") == run["run_id"])
    assert record.count() == 6
    first = jobs.daily_entry_point(spark, data, dt.date(2025, 1, 10)).collect()
    assert [r["status"] for r in first] == ["done"] * 4
    again = jobs.daily_entry_point(spark, data, dt.date(2025, 1, 10)).collect()
    assert [r["status"] for r in again] == ["skipped"] * 4


def test_withdrawn_day_takes_its_model_out_of_force(spark, scratch_dir):
    data = sf_dir("sf0.001")
    for name in ("loan_history", "loan_batches"):
        tables.read_table(spark, data, name).write.parquet(f"{scratch_dir}/{name}.parquet")
    champion = jobs.champion_model(spark, scratch_dir)
    root = training.models_root(spark, scratch_dir)
    for run, day in ((7, dt.date(2025, 1, 1)), (8, dt.date(2025, 1, 2)), (9, dt.date(2025, 1, 1))):
        model_store.save_model(spark, champion, root, "promoted", run, jobs.batch_note(day), dt.datetime(2025, 1, run))
    left = jobs.batch_withdrawal_job(spark, scratch_dir)
    assert left.where("loaded_on = date'2025-01-01'").isEmpty() and not left.where("loaded_on = date'2025-01-02'").isEmpty()
    roles = {r["run_id"]: (r["role"], r["in_force"]) for r in jobs.model_versions(spark, scratch_dir).collect()}
    assert roles == {None: ("baseline", False), 7: ("candidate", False), 8: ("promoted", True), 9: ("candidate", False)}
    jobs.batch_withdrawal_job(spark, scratch_dir, dt.date(2025, 1, 2))
    assert [r["run_id"] for r in jobs.model_versions(spark, scratch_dir).where("in_force").collect()] == [None]
    assert jobs.batch_withdrawal_job(spark, scratch_dir).where("loaded_on in (date'2025-01-01', date'2025-01-02')").isEmpty()
