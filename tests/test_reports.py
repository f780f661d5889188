"""Reports that have no reference SQL, against plain calculations and the laws they promise."""

from itertools import permutations
from math import factorial

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanscope.layout import candidate_features
from loanscope.operators import models, prepare
from loanscope.operators.correlation import pairwise_correlation
from loanscope.plans import backtest, jobs, profiling, scoring
from loanscope.sources import tables

from .conftest import rows_of, sf_dir


def test_correlations_equal_two_passes(spark):
    data = sf_dir("sf0.01")
    got = {(r["feature_a"], r["feature_b"]): r["correlation"] for r in profiling.candidate_correlations(spark, data).collect()}
    h = tables.history(spark, data).dropDuplicates()
    names = candidate_features(h)
    plain = np.corrcoef(h.select(*prepare.model_inputs(h, names)).toPandas().to_numpy().T)
    assert len(got) == len(names) * (len(names) - 1) // 2
    for i, a in enumerate(names):
        for j, b in enumerate(names[i + 1:], i + 1):
            assert got[a, b] == pytest.approx(plain[i, j], abs=1e-9)


def test_correlations_of_constant_large_and_scaled_columns(spark, scratch_dir):
    rows = spark.range(3000).select(F.col("id").cast("double").alias("a"), (F.col("id") * 1e-6 + 1e9).alias("b"),
                                    F.lit(0.1).alias("c"), F.rand(1).alias("d"))
    for parts in (1, 150):  # one summary, and more than are merged at a time
        got = {(r[0], r[1]): r[2] for r in pairwise_correlation(rows.repartition(parts), ["a", "b", "c", "d"], scratch_dir).collect()}
        assert got["a", "c"] is None and got["c", "d"] is None and abs(got["a", "d"]) < 0.1
        assert -1 <= got["a", "b"] <= 1 and got["a", "b"] > 0.99
    assert pairwise_correlation(rows.limit(0), ["a", "b"], scratch_dir).count() == 0


def test_backtest_counts_and_first_quarter(spark):
    data = sf_dir("sf0.01")
    rows = sorted(backtest.quarterly_retraining(spark, data).collect())
    n = tables.history(spark, data).where("loss is not null").distinct().count()
    assert rows[0]["n_frozen"] == rows[0]["n_refit"] and rows[0]["auc_frozen"] == rows[0]["auc_refit"]
    assert all(b["n_refit"] == a["n_refit"] + a["n_test"] for a, b in zip(rows, rows[1:]))
    assert rows[-1]["n_refit"] + rows[-1]["n_test"] == n
    assert np.mean([r["auc_refit"] for r in rows]) > 0.6


def test_backtest_without_defaults_has_no_auc(spark, scratch_dir):
    h = tables.history(spark, sf_dir("sf0.001")).withColumn("loss", F.lit(0))
    h.write.parquet(scratch_dir + "/loan_history.parquet")
    rows = backtest.quarterly_retraining(spark, scratch_dir).collect()
    assert rows and all(r["auc_frozen"] is None and r["auc_refit"] is None for r in rows)


def test_record_covers_each_day_and_follows_new_rows(spark, scratch_dir):
    data = sf_dir("sf0.01")
    b, days = tables.batches(spark, data), ["2025-01-06", "2025-01-07", "2025-02-28"]
    b = b.where(F.col("batch_date").isin(days))
    tables.history(spark, data).write.parquet(scratch_dir + "/loan_history.parquet")
    b.write.parquet(scratch_dir + "/loan_batches.parquet")
    first = jobs.recorded_days(spark, scratch_dir).collect()
    known = {r["batch_date"]: r["n"] for r in b.where("loss is not null").groupBy("batch_date").agg(F.count("*").alias("n")).collect()}
    assert {r["batch_date"]: r["n_labelled"] for r in first} == known  # the last day has no labels yet
    for day in known:
        points = sorted((r["fpr"], r["tpr"]) for r in first if r["batch_date"] == day)
        area = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(points, points[1:]))
        auc = next(r["auc"] for r in first if r["batch_date"] == day)
        assert auc == pytest.approx(area)
    # made up for this test: one day's loans are sent again
    again = b.where(F.col("batch_date") == days[0]).withColumn("received_at", F.expr("received_at + interval 1 day"))
    again.write.mode("append").parquet(scratch_dir + "/loan_batches.parquet")
    second = {r["batch_date"]: r["n_labelled"] for r in jobs.recorded_days(spark, scratch_dir).collect()}
    assert {str(d): n - known[d] for d, n in second.items() if n != known[d]} == {days[0]: known[min(known)]}


def test_expected_losses_stay_when_loans_are_sent_again(spark, scratch_dir):
    data = sf_dir("sf0.001")
    b = tables.batches(spark, data)
    tables.history(spark, data).write.parquet(scratch_dir + "/loan_history.parquet")
    b.write.parquet(scratch_dir + "/loan_batches.parquet")
    before = scoring.expected_losses(spark, scratch_dir).collect()
    for r in before:
        assert 0 <= (r["expected_loss_labelled"] or 0) <= r["expected_loss"] * (1 + 1e-12) <= r["n_loans"] * r["mean_loss"]
        assert (r["actual_loss"] is None) == (r["expected_loss_labelled"] is None) == (r["n_labelled"] == 0)
    b.withColumn("received_at", F.expr("received_at + interval 1 day")).write.mode("append").parquet(scratch_dir + "/loan_batches.parquet")
    after = scoring.expected_losses(spark, scratch_dir)
    assert rows_of(after) == rows_of(spark.createDataFrame(before, after.schema))


def test_batch_scores_come_from_the_champion(spark):
    data = sf_dir("sf0.01")
    day = jobs.default_day(spark, data)
    published = jobs.inference_job(spark, data, day).select("id", "batch_date", "score", "prediction")
    assert rows_of(scoring.scored_batches(spark, data).where(F.col("batch_date") == day)) == rows_of(published)


def test_reasons_are_averages_over_all_orders(spark):
    data = sf_dir("sf0.001")
    reasons = scoring.score_reasons(spark, data).toPandas()
    names = reasons["feature"].unique().tolist()
    totals = reasons.groupby(["id", "batch_date"]).agg({"contribution": "sum", "score": "first", "base_score": "first"})
    assert np.allclose(totals["contribution"], totals["score"] - totals["base_score"], atol=1e-9)
    assert (reasons.loc[reasons["value"] == 0, "contribution"].abs() < 1e-12).all() and reasons["base_score"].nunique() == 1
    assert rows_of(spark.createDataFrame(totals.reset_index()[["id", "score"]])) == sorted(
        set(rows_of(scoring.scored_batches(spark, data), ["id", "score"])), key=repr)
    # one loan again, order by order
    loan = reasons[reasons["id"] == reasons["id"].iloc[0]].set_index("feature")["value"]
    sets = [{f: float(loan[f]) if s >> i & 1 else 0.0 for i, f in enumerate(names)} | {"s": s} for s in range(2 ** len(names))]
    model = jobs.champion_model(spark, data)
    v = {r["s"]: r["score"] for r in models.score(model, spark.createDataFrame(sets), ["s"]).collect()}
    wanted = np.zeros(len(names))
    for order in permutations(range(len(names))):
        seen = 0
        for i in order:
            wanted[i] += v[seen | 1 << i] - v[seen]
            seen |= 1 << i
    got = reasons[reasons["id"] == reasons["id"].iloc[0]].set_index("feature")["contribution"]
    assert np.allclose([got[f] for f in names], wanted / factorial(len(names)), atol=1e-9)
