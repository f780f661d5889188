"""Round trips through the file sources and sinks."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from loanscope.plans import preparation, profiling
from loanscope.sources import tables

from .conftest import sf_dir


def test_champion_prefers_promoted_models(spark, scratch_dir):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import SQLTransformer

    from loanscope.sources import model_store
    model = Pipeline(stages=[SQLTransformer(statement="SELECT * FROM __THIS__")]).fit(spark.range(1))
    root = scratch_dir + "/models"
    assert model_store.champion_path(spark, root) is None
    base = model_store.save_model(spark, model, root, role="baseline")
    assert model_store.champion_path(spark, root) == base
    promoted = model_store.save_model(spark, model, root, role="promoted", run_id=7)
    model_store.save_model(spark, model, root, role="candidate")
    model_store.save_model(spark, model, root, role="baseline")
    assert model_store.champion_path(spark, root) == promoted
    assert model_store.champion_path(spark, root, before=(None, 7)) not in (None, promoted)
    later = model_store.save_model(spark, model, root, role="promoted", run_id=9)
    model_store.save_model(spark, model, root, role="promoted", run_id=7)
    assert model_store.champion_path(spark, root) == later  # a rerun of an earlier run does not outrank it
    model_store.withdraw(spark, root, 7)
    assert model_store.champion_path(spark, root) == later
    model_store.withdraw(spark, root, 9)
    assert model_store.champion_path(spark, root) not in (None, promoted, later)


def test_registry_follows_runs_and_withdrawals(spark, scratch_dir):
    """One version is in force after every step; the run that started last counts, not the largest id."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import SQLTransformer

    from loanscope.sources import model_store
    model = Pipeline(stages=[SQLTransformer(statement="SELECT * FROM __THIS__")]).fit(spark.range(1))
    root = scratch_dir + "/models"

    def save(role, run_id=None, day=None):
        start = dt.datetime(2025, 1, day) if day else None
        return os.path.basename(model_store.save_model(spark, model, root, role, run_id, started_at=start))

    def state():
        found = model_store.versions(spark, root).collect()
        [in_force] = [r["version"] for r in found if r["in_force"]]
        return in_force, {r["version"]: r["role"] for r in found}

    save("baseline")
    base = save("baseline")
    assert state()[0] == base
    first = save("promoted", 9, 2)
    later = save("promoted", 3, 5)
    save("candidate", 12, 9)
    assert state()[0] == later
    again = save("promoted", 9, 2)
    assert state()[0] == later and state()[1][first] == "candidate" and state()[1][again] == "promoted"
    assert os.path.basename(model_store.champion_path(spark, root, before=(dt.datetime(2025, 1, 5), 3))) == again
    model_store.withdraw(spark, root, 3)
    assert state()[0] == again and state()[1][later] == "candidate"
    model_store.withdraw(spark, root, 9)
    in_force, roles = state()
    assert in_force == base and len(roles) == 6 and list(roles.values()).count("promoted") == 0


def _copy_tables(folder):
    for name in ("loan_history", "loan_batches"):
        shutil.copy(os.path.join(sf_dir("sf0.001"), f"{name}.parquet"), folder)


def test_reports_follow_the_files_columns(spark, scratch_dir):
    """A removed, an added and a retyped column show, and an append refuses them."""
    _copy_tables(scratch_dir)
    history = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "loan_history.parquet"))
    changed = history.drop("f2").withColumn("extra", F.lit(1)).withColumn("f464", F.col("f464").cast("string"))
    os.remove(os.path.join(scratch_dir, "loan_history.parquet"))
    changed.write.parquet(os.path.join(scratch_dir, "loan_history.parquet"))
    found = {r["column"] for r in profiling.history_dtypes(spark, scratch_dir).collect()}
    assert "extra" in found and "f2" not in found
    assert profiling.history_shape(spark, scratch_dir).first()["n_columns"] == len(changed.columns)
    status = {r["column"]: r["status"] for r in profiling.history_batch_schema_diff(spark, scratch_dir).collect()}
    assert status["f2"] != "same" and status["f464"] != "same"
    with pytest.raises(ValueError, match="f2 is missing"):
        preparation.append_batch_day(spark, scratch_dir, dt.date(2025, 1, 2), os.path.join(scratch_dir, "out"))


def test_merged_history_follows_a_growing_history(spark, scratch_dir):
    """The same call after the history has doubled returns the added loans too."""
    _copy_tables(scratch_dir)
    path, out = os.path.join(scratch_dir, "loan_history.parquet"), os.path.join(scratch_dir, "out")
    before = preparation.merge_batch_days(spark, scratch_dir, out).count()
    history = spark.read.parquet(path)
    n = history.count()
    grown = history.unionByName(history.withColumn("id", F.col("id") + 10**12))
    grown.write.parquet(os.path.join(scratch_dir, "grown"))
    os.remove(path)
    os.rename(os.path.join(scratch_dir, "grown"), path)
    assert preparation.merge_batch_days(spark, scratch_dir, out).count() == before + n


def test_corrected_day_leaves_the_quarantine(spark, scratch_dir):
    """Rows with a text that is no number, made up here, are held back until the day comes again without it."""
    good = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "loan_batches.parquet"))
    day = good.agg(F.max("batch_date")).first()[0]
    bad = good.withColumn("f332", F.when(F.col("batch_date") == day, "?").otherwise(F.col("f332")))
    accepted = []
    for rows in (bad, good):
        rows.write.mode("overwrite").parquet(os.path.join(scratch_dir, "loan_batches.parquet"))
        valid = preparation.validate_batches(spark, scratch_dir, day).where("valid").count()
        accepted.append(preparation.accepted_batches(spark, scratch_dir).where(F.col("batch_date") == day).count())
        assert accepted[-1] == valid
    assert accepted[0] == 0 < accepted[1]
