"""t-test, promotion rule, quality floor and run bookkeeping on rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from loanscope.functions.stats import student_t_two_sided_p
from loanscope.operators import compare, runs


def test_p_values(spark):
    rows = [(-2.0, 8, 0.0805162379572626), (1.972017, 198, 0.05000005), (0.5, 1, 1 - 2 * math.atan(0.5) / math.pi),
            (1.0, 2, 1 - 1 / math.sqrt(3)), (0.0, 10, 1.0)]
    df = spark.createDataFrame(rows, "t double, df int, want double").withColumn(
        "p", student_t_two_sided_p(F.col("t"), F.col("df")))
    for r in df.collect():
        assert r["p"] == pytest.approx(r["want"], rel=1e-6)


def test_tiny_p_keeps_relative_precision(spark):
    # exact value from the closed form for nu = 2: p = 1 - t / sqrt(2 + t^2), written without cancellation
    t = 1e4
    want = 2 / (math.sqrt(2 + t * t) * (math.sqrt(2 + t * t) + t))
    p = spark.range(1).select(student_t_two_sided_p(F.lit(t), F.lit(2)).alias("p")).first()["p"]
    assert p == pytest.approx(want, rel=1e-9)


def test_ttest_golden_and_zero_variance(spark):
    old = [.70, .71, .69, .72, .68]
    new = [.72, .73, .71, .74, .70]
    rows = [(1, "champion", v) for v in old] + [(1, "challenger", v) for v in new]
    rows += [(2, "champion", 0.5)] * 3 + [(2, "challenger", 0.5)] * 3
    rows += [(3, "champion", 0.5)] * 3 + [(3, "challenger", 0.6)] * 3
    df = spark.createDataFrame(rows, "run_id bigint, model string, auc double")
    out = {r["run_id"]: r for r in compare.auc_ttest(df).collect()}
    assert out[1]["t"] == pytest.approx(-2.0)
    assert out[1]["df"] == 8
    assert out[1]["p"] == pytest.approx(0.0805162379572626, rel=1e-9)
    assert out[2]["p"] is None
    assert out[3]["p"] == 0.0


def test_promotion_rule(spark):
    cases = [(1, .01, .70, .72), (2, .01, .70, .70), (3, .01, .72, .70), (4, .05, .70, .72), (5, None, .70, .72)]
    aucs = spark.createDataFrame(
        [(r, "champion", o) for r, _, o, _ in cases] + [(r, "challenger", n) for r, _, _, n in cases],
        "run_id bigint, model string, auc double")
    ttest = spark.createDataFrame([(r, p) for r, p, _, _ in cases], "run_id bigint, p double")
    run_rows = spark.createDataFrame([(r, 0.05 if r < 4 else 0.05) for r, *_ in cases], "run_id bigint, alpha double")
    # case 4 has p = alpha, which is not below it
    ttest = ttest.withColumn("p", F.when(F.col("run_id") == 4, F.lit(0.05)).otherwise(F.col("p")))
    got = {r["run_id"]: (r["changed"], r["best_auc"]) for r in compare.promotion_decision(aucs, ttest, run_rows).collect()}
    assert got == {1: (1, .72), 2: (1, .70), 3: (0, .72), 4: (0, .70), 5: (0, .70)}


def test_quality_floor_and_alert(spark):
    run_rows = spark.createDataFrame([(1, dt.date(2025, 1, 1), "0.65\n"), (2, dt.date(2025, 1, 2), " 0.65 \n"),
                                      (3, dt.date(2025, 1, 3), "\t0.65")], "run_id bigint, batch_date date, quality_floor_txt string")
    floors = runs.quality_floors(run_rows)
    assert [r["floor"] for r in floors.orderBy("run_id").collect()] == [0.65, 0.65, 0.65]
    decision = spark.createDataFrame([(1, .64), (2, .65), (3, None)], "run_id bigint, best_auc double")
    got = {r["run_id"]: r["status"] for r in compare.quality_alert(decision, floors).collect()}
    assert got == {1: "alert", 2: "good", 3: None}


def test_bad_floor_text_fails(spark):
    run_rows = spark.createDataFrame([(1, dt.date(2025, 1, 1), "abc")], "run_id bigint, batch_date date, quality_floor_txt string")
    with pytest.raises(Exception, match="not a number"):
        runs.quality_floors(run_rows).collect()


def test_run_in_force_and_lineage(spark):
    def t(h):
        return dt.datetime(2025, 1, 2, h)
    rows = [(1, dt.date(2025, 1, 1), t(1), "KILLED"), (2, dt.date(2025, 1, 1), t(2), "FINISHED"),
            (3, dt.date(2025, 1, 1), t(2), "FINISHED"), (4, dt.date(2025, 1, 2), t(3), "FAILED"),
            (5, dt.date(2025, 1, 3), t(4), "FINISHED"), (6, dt.date(2025, 1, 4), t(5), "FINISHED")]
    df = spark.createDataFrame(rows, "run_id bigint, batch_date date, started_at timestamp, status string")
    latest = {r["batch_date"]: r for r in runs.latest_run_per_batch(df).collect()}
    assert latest[dt.date(2025, 1, 1)]["run_id"] == 3
    assert latest[dt.date(2025, 1, 1)]["n_attempts"] == 3 and latest[dt.date(2025, 1, 1)]["n_finished"] == 2
    assert latest[dt.date(2025, 1, 2)]["run_id"] is None
    days = spark.createDataFrame([(dt.date(2025, 1, 1), 3, 1), (dt.date(2025, 1, 3), 5, 0), (dt.date(2025, 1, 4), 6, 1)],
                                 "batch_date date, run_id bigint, changed int")
    lin = [tuple(r) for r in runs.champion_lineage(days).orderBy("batch_date").collect()]
    assert lin == [(dt.date(2025, 1, 1), 3, None, 1, 3), (dt.date(2025, 1, 3), 5, 3, 0, 3), (dt.date(2025, 1, 4), 6, 3, 1, 6)]


def test_paired_interval_contains_difference(spark):
    import random
    rnd = random.Random(4)
    rows = []
    for i in range(800):
        lab = int(rnd.random() < 0.3)
        base = rnd.random()
        rows.append((1, "champion", i, round(base + 0.1 * lab, 3), lab))
        rows.append((1, "challenger", i, round(base + 0.4 * lab, 3), lab))
    df = spark.createDataFrame(rows, "run_id bigint, model string, id bigint, score double, label int")
    r = compare.paired_auc_difference(df, replicates=100, seed=42).first()
    assert r["lo"] <= r["diff"] <= r["hi"]
    assert r["significant"] and r["diff"] > 0
