"""Streaming jobs: the final output equals the batch result, across restarts.

Incoming files are made here from the given tables, cut by arrival time.
"""

import os

from pyspark.sql import functions as F

from loanscope.operators import models
from loanscope.plans import evaluation, preparation, profiling, training
from loanscope.plans import scoring as score_plans
from loanscope.sources import tables
from loanscope.streaming import history, metrics, scoring
from loanscope.streaming.common import run_to_end

from .conftest import rows_of, sf_dir


def _land(df, folder, parts, order):
    """Write ``df`` as ``parts`` files in ``order``, one file per part."""
    ranked = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark").sql.Window.orderBy(order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))


def _move_in(folder, landing, names):
    for name in names:
        src = os.path.join(folder, name)
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(landing, f"{name}-{f}"))


def test_scoring_stream_survives_restart(spark, scratch_dir):
    data = sf_dir("sf0.01")
    b = tables.batches(spark, data)
    staged, landing = os.path.join(scratch_dir, "staged"), os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    _land(b, staged, 4, "received_at")
    model = models.fit(training.labelled_training_rows(spark, data), max_iter=5)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _move_in(staged, landing, ["part001", "part002"])
    run_to_end(scoring.score_stream(spark, landing, model, out, ckpt, max_files_per_trigger=1))
    _move_in(staged, landing, ["part003", "part004"])
    run_to_end(scoring.score_stream(spark, landing, model, out, ckpt, max_files_per_trigger=1))
    streamed = spark.read.parquet(out)
    direct = models.score(model, models.model_frame(b, keep=["id", "batch_date"]), keep=["id", "batch_date"])
    assert rows_of(streamed, ["id", "batch_date", "score"]) == rows_of(direct, ["id", "batch_date", "score"])


def test_label_counts_and_history_streams_match_batch(spark, scratch_dir):
    data = sf_dir("sf0.01")
    b = tables.batches(spark, data)
    staged, landing = os.path.join(scratch_dir, "staged"), os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    _land(b, staged, 3, "received_at")
    out, ckpt = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "counts_ckpt")
    hout, hckpt = os.path.join(scratch_dir, "hist"), os.path.join(scratch_dir, "hist_ckpt")
    h = tables.history(spark, data)
    for names in (["part001"], ["part002", "part003"]):
        _move_in(staged, landing, names)
        run_to_end(metrics.label_count_stream(spark, landing, out, ckpt))
        run_to_end(history.history_merge_stream(spark, landing, h.schema, hout, hckpt))
    got = metrics.day_counts(spark, out)
    want = profiling.default_rate_by_batch_day(spark, data)
    cols = ["batch_date", "n_loans", "n_labelled", "n_default"]
    assert rows_of(got, cols) == rows_of(want, cols)
    streamed = spark.read.parquet(hout)
    merged = preparation.merge_batches_into_history(h.limit(0), b)
    assert rows_of(streamed, ["id", "loaded_on", "f332", "loss"]) == rows_of(merged, ["id", "loaded_on", "f332", "loss"])


def test_auc_stream_matches_batch_auc(spark, scratch_dir):
    data = sf_dir("sf0.01")
    s = tables.scores(spark, data)
    staged, landing = os.path.join(scratch_dir, "staged"), os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    _land(s, staged, 3, F.rand(5))
    out, ckpt = os.path.join(scratch_dir, "auc"), os.path.join(scratch_dir, "auc_ckpt")
    for names in (["part002"], ["part003", "part001"]):
        _move_in(staged, landing, names)
        run_to_end(metrics.auc_stream(spark, landing, out, ckpt))
    got = spark.read.parquet(out + "/auc")
    assert rows_of(got) == rows_of(evaluation.validation_auc(spark, data), got.columns)


def test_closed_days_are_marked_final(spark, scratch_dir):
    data = sf_dir("sf0.01")
    b = tables.batches(spark, data)
    landing = os.path.join(scratch_dir, "landing")
    b.write.parquet(landing)
    out, ckpt = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "ckpt")
    run_to_end(metrics.label_count_stream(spark, landing, out, ckpt))
    final = metrics.day_counts(spark, out).where("final")
    latest = b.agg(F.max("batch_date")).first()[0]
    days = [r["batch_date"] for r in final.collect()]
    assert days and all((latest - d).days > 7 for d in days)


def test_counts_survive_a_stop_before_the_commit(spark, scratch_dir):
    data = sf_dir("sf0.001")
    landing, out, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "counts", "ckpt"))
    tables.batches(spark, data).write.parquet(landing)
    run_to_end(metrics.label_count_stream(spark, landing, out, ckpt))
    want = rows_of(metrics.day_counts(spark, out))
    commits = os.path.join(ckpt, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):  # as if the job had stopped just before
        os.remove(os.path.join(commits, name))
    run_to_end(metrics.label_count_stream(spark, landing, out, ckpt))
    assert want and rows_of(metrics.day_counts(spark, out)) == want


def test_streamed_history_takes_a_loan_of_two_days_once(spark, scratch_dir):
    data = sf_dir("sf0.001")
    b = tables.batches(spark, data)
    # made up for this test: five loans come again for the next day
    again = b.limit(5).withColumns({"batch_date": F.date_add("batch_date", 1), "received_at": F.expr("received_at + interval 9 days")})
    tables.history(spark, data).write.parquet(scratch_dir + "/loan_history.parquet")
    b.unionByName(again).write.parquet(scratch_dir + "/loan_batches.parquet")
    got = history.streamed_history_merge(spark, scratch_dir)
    assert rows_of(got) == rows_of(preparation.merged_history(spark, scratch_dir), got.columns)


def test_scoring_goes_on_after_a_stop_inside_a_file(spark, scratch_dir):
    """Whatever was scored but not committed is scored again: no row is lost or repeated, and the model stays."""
    data = sf_dir("sf0.001")
    b = tables.batches(spark, data)
    staged, landing, work = (os.path.join(scratch_dir, n) for n in ("staged", "landing", "work"))
    os.makedirs(landing)
    _land(b, staged, 3, "received_at")
    _move_in(staged, landing, ["part001", "part002"])
    run_to_end(scoring.resume_scoring(spark, landing, data, work, max_files_per_trigger=1))
    commits, sink = os.path.join(work, "checkpoint", "commits"), os.path.join(work, "output", "_spark_metadata")
    for folder in (commits, sink):  # as if the job had stopped within the second file
        for name in ("1", ".1.crc"):
            os.remove(os.path.join(folder, name))
    _move_in(staged, landing, ["part003"])
    run_to_end(scoring.resume_scoring(spark, landing, data, work, max_files_per_trigger=1))
    got = scoring.scored_so_far(spark, work)
    keys = ["id", "batch_date", "received_at"]
    assert rows_of(got, keys) == rows_of(b, keys)
    direct = score_plans.scored_batches(spark, data)
    assert rows_of(got, ["id", "score"]) == rows_of(direct, ["id", "score"])
    first = spark.read.parquet(os.path.join(staged, "part001"))
    assert rows_of(got.where("session = 1"), keys) == rows_of(first, keys)
    assert {r["session"] for r in got.collect()} == {1, 2}


def test_auc_stream_rewrites_only_touched_runs(spark, scratch_dir):
    s = tables.scores(spark, sf_dir("sf0.001"))
    runs = sorted(r["run_id"] for r in s.select("run_id").distinct().limit(2).collect())
    landing, out, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "auc", "ckpt"))
    times = []
    for run in runs:
        s.where(F.col("run_id") == run).write.mode("append").parquet(landing)
        run_to_end(metrics.auc_stream(spark, landing, out, ckpt))
        times.append(os.stat(os.path.join(out, "auc", f"run_id={runs[0]}")).st_mtime_ns)
    assert times[0] == times[1] and spark.read.parquet(out + "/auc").select("run_id").distinct().count() == 2


def test_replaced_tables_are_streamed_anew(spark, scratch_dir):
    b = tables.batches(spark, sf_dir("sf0.001"))
    counts = []
    for rows in (b.limit(10), b):
        rows.write.mode("overwrite").parquet(scratch_dir + "/loan_batches.parquet")
        counts.append(metrics.streamed_day_label_counts(spark, scratch_dir).agg(F.sum("n_loans")).first()[0])
    assert counts == [b.limit(10).select("id", "batch_date").distinct().count(), b.select("id", "batch_date").distinct().count()]
