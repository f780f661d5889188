"""AUC, ROC, bootstrap and histogram on small rows built here."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.sql import Window
from pyspark.sql import functions as F

from loanscope.operators import metrics
from loanscope.operators.ordering import global_row_number, running_sums, split_points

GOLDEN = [(0.9, 1), (0.8, 1), (0.8, 0), (0.6, 1), (0.4, 0), (0.4, 0), (0.4, 1), (0.1, 0)]


def _df(spark, rows, g="a"):
    return spark.createDataFrame([(g, i, float(s), lab) for i, (s, lab) in enumerate(rows)],
                                 "g string, id bigint, score double, label int")


def test_golden_auc(spark):
    r = metrics.roc_auc(_df(spark, GOLDEN), ["g"]).first()
    assert r["auc"] == pytest.approx(0.78125)
    assert (r["n"], r["n_positive"]) == (8, 4)


def test_golden_roc_points(spark):
    pts = metrics.roc_curve(_df(spark, GOLDEN), ["g"]).collect()
    got = sorted((p["fpr"], p["tpr"]) for p in pts)
    assert got == [(0, 0), (0, 0.25), (0.25, 0.5), (0.25, 0.75), (0.75, 1), (1, 1)]
    assert sum(1 for p in pts if p["threshold"] is None) == 1


def test_single_class_is_null_and_equal_scores_half(spark):
    one = metrics.roc_auc(_df(spark, [(0.3, 1), (0.5, 1)]), ["g"]).first()
    assert one["auc"] is None
    flat = metrics.roc_auc(_df(spark, [(0.5, 1), (0.5, 0), (0.5, 0)]), ["g"]).first()
    assert flat["auc"] == pytest.approx(0.5)


def test_unusable_rows_keep_their_group(spark):
    rows = spark.createDataFrame([("a", 1, float("nan"), 1), ("a", 2, 0.3, None), ("b", 3, 0.2, 1), ("b", 4, 0.1, 0)],
                                 "g string, id bigint, score double, label int")
    out = {r["g"]: r for r in metrics.roc_auc(rows, ["g"]).collect()}
    assert out["a"]["n"] == 0 and out["a"]["auc"] is None
    assert out["b"]["auc"] == 1.0


def test_matches_mllib_evaluator_without_bins(spark):
    rnd = random.Random(7)
    rows = [(round(rnd.random(), 2), int(rnd.random() < 0.3)) for _ in range(400)]
    ours = metrics.roc_auc(_df(spark, rows), ["g"]).first()["auc"]
    vec = spark.createDataFrame([(Vectors.dense([1 - s, s]), float(lab)) for s, lab in rows], ["raw", "label"])
    theirs = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label", numBins=0).evaluate(vec)
    assert ours == pytest.approx(theirs, abs=1e-12)


def test_bucketed_running_sums_equal_plain_window(spark):
    rnd = random.Random(3)
    rows = [("a" if i % 3 else "b", i, float(rnd.randint(0, 500)), int(rnd.random() < 0.4)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, id bigint, score double, label int")
    cells = metrics.score_cells(df, ["g"])
    cuts = split_points(cells, "score", rows_per_task=100)
    assert len(cuts) > 3
    plain = {(r["g"], r["score"]): r["cum_neg"] for r in running_sums(cells, ["g"], "score", ["neg"]).collect()}
    split = {(r["g"], r["score"]): r["cum_neg"] for r in running_sums(cells, ["g"], "score", ["neg"], cuts=cuts).collect()}
    assert plain == split
    assert metrics.auc_from_cells(cells, ["g"]).orderBy("g").collect() == \
        metrics.auc_from_cells(cells, ["g"], cuts).orderBy("g").collect()


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 1)), min_size=2, max_size=40))
def test_auc_laws(spark, rows):
    base = _df(spark, [(s / 20, lab) for s, lab in rows])
    auc = metrics.roc_auc(base, ["g"]).first()["auc"]
    monotone = metrics.roc_auc(base.withColumn("score", F.exp(F.col("score") * 3) + 1), ["g"]).first()["auc"]
    swapped = metrics.roc_auc(base.withColumn("label", 1 - F.col("label")), ["g"]).first()["auc"]
    if auc is None:
        assert monotone is None and swapped is None
    else:
        assert monotone == pytest.approx(auc)
        assert swapped == pytest.approx(1 - auc)


def test_integer_weight_equals_repeated_rows(spark):
    rows = [(0.2, 0, 3), (0.4, 1, 2), (0.4, 0, 1), (0.9, 1, 1), (0.1, 1, 2)]
    weighted = spark.createDataFrame([("a", s, lab, w) for s, lab, w in rows], "g string, score double, label int, w int")
    cells = metrics.score_cells(weighted, ["g"], weight=F.col("w"))
    repeated = _df(spark, [(s, lab) for s, lab, w in rows for _ in range(w)])
    assert metrics.auc_from_cells(cells, ["g"]).first()["auc"] == pytest.approx(
        metrics.roc_auc(repeated, ["g"]).first()["auc"])


def test_bootstrap_weights_look_poisson(spark):
    df = spark.range(3000).select(F.lit("a").alias("g"), F.col("id"))
    w = metrics.bootstrap_weights(df, ["g"], "id", replicates=20, seed=1)
    stats = w.agg(F.sum("weight").alias("total"), F.count(F.lit(1)).alias("kept"),
                  F.count(F.when(F.col("weight") == 1, 1)).alias("ones")).first()
    m = 3000 * 20
    assert abs(stats["total"] - m) <= 5 * math.sqrt(m)
    assert abs(stats["ones"] / stats["kept"] - 1 / (math.e - 1)) < 0.02
    again = metrics.bootstrap_weights(df.repartition(5), ["g"], "id", replicates=20, seed=1)
    assert sorted(map(tuple, w.collect())) == sorted(map(tuple, again.collect()))


def test_bootstrap_mean_near_point_auc(spark):
    rnd = random.Random(11)
    rows = [(round(rnd.random(), 3), int(rnd.random() < 0.35 + 0.0)) for _ in range(600)]
    rows = [(min(1.0, s + 0.3 * lab), lab) for s, lab in rows]
    df = _df(spark, rows)
    point = metrics.roc_auc(df, ["g"]).first()["auc"]
    summ = metrics.bootstrap_summary(metrics.bootstrap_auc(df, ["g"], replicates=100, seed=42), ["g"]).first()
    assert summ["n_replicates"] == 100
    assert abs(summ["mean_auc"] - point) <= 4 * summ["sd_auc"] / 10
    assert summ["min_auc"] <= summ["mean_auc"] <= summ["max_auc"]


def test_histogram_golden_and_numpy(spark):
    vals = [0, 1, 2, 5, 9, 10]
    df = spark.createDataFrame([("a", float(v)) for v in vals], "g string, auc double")
    got = [r["count"] for r in metrics.equal_width_histogram(df, ["g"]).orderBy("bin").collect()]
    assert got == [1, 1, 1, 0, 0, 1, 0, 0, 0, 2]
    rnd = np.random.default_rng(5)
    xs = rnd.normal(0.7, 0.01, 100)
    df = spark.createDataFrame([("a", float(x)) for x in xs], "g string, auc double")
    out = metrics.equal_width_histogram(df, ["g"]).orderBy("bin").collect()
    counts, edges = np.histogram(xs, bins=10)
    assert [r["count"] for r in out] == list(counts)
    assert [r["lo"] for r in out] == pytest.approx(list(edges[:-1]))


def test_histogram_zero_range_is_widened(spark):
    df = spark.createDataFrame([("a", 0.7), ("a", 0.7)], "g string, auc double")
    out = metrics.equal_width_histogram(df, ["g"]).orderBy("bin").collect()
    assert out[0]["lo"] == pytest.approx(0.2) and out[-1]["hi"] == pytest.approx(1.2)
    assert sum(r["count"] for r in out) == 2


def test_binned_auc_close_to_exact(spark):
    rnd = random.Random(2)
    rows = [(rnd.random() + 0.2 * lab, lab) for lab in (int(rnd.random() < 0.3) for _ in range(5000))]
    df = _df(spark, rows)
    exact = metrics.roc_auc(df, ["g"]).first()["auc"]
    approx = metrics.binned_roc_auc(df, ["g"], max_bins=1000).first()
    assert abs(approx["auc"] - exact) <= 0.005
    assert approx["n"] == 5000


def test_buckets_treat_nulls_as_one_window_does(spark):
    """NULL keys keep their rows, and NULL order values come first, for any number of buckets."""
    rows = [(None if i % 4 == 0 else "a", None if i in (5, 8) else float(i), 1) for i in range(40)]
    df = spark.createDataFrame(rows, "g string, x double, v int")
    plain = Window.partitionBy("g").orderBy(F.col("x").asc_nulls_first())
    want = sorted(df.select("g", "x", F.sum("v").over(plain.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
                            F.row_number().over(plain).alias("n")).collect(), key=repr)
    for cuts in ([], [3.0, 10.0, 11.0, 30.0]):
        got = running_sums(df, ["g"], "x", ["v"], cuts=cuts)
        got = global_row_number(got, "x", partition_keys=["g"], cuts=cuts, name="n")
        assert sorted(got.select("g", "x", F.col("cum_v").alias("s"), "n").collect(), key=repr) == want


def test_cut_points_grow_with_the_input(spark):
    df = spark.range(20000).select(F.col("id").cast("double").alias("x"))
    assert len(split_points(df, "x", rows_per_task=20)) > 900
