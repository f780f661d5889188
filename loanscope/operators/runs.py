"""Run bookkeeping: which run is in force for a batch day, its floor, and
which model was champion on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleaning import SPACE_CHARS, strict_number

FINISHED = "FINISHED"


def quality_floors(runs: DataFrame) -> DataFrame:
    """``run_id, batch_date, floor``: the raw floor text, trimmed of white
    space and read as a number; text that is not a number fails the job."""
    text = F.btrim(F.col("quality_floor_txt"), F.lit(SPACE_CHARS))
    floor = F.when(text.isNull(), F.lit(None).cast("double")).otherwise(strict_number(text, "quality_floor_txt"))
    return runs.select("run_id", "batch_date", floor.alias("floor"))


def latest_run_per_batch(runs: DataFrame) -> DataFrame:
    """``batch_date, run_id, started_at, n_attempts, n_finished``: the run in
    force is the FINISHED run with the latest start, ties to the larger id."""
    fin = F.col("status") == F.lit(FINISHED)
    best = F.max(F.when(fin, F.struct(F.col("started_at").alias("s"), F.col("run_id").alias("r"))))
    return runs.groupBy("batch_date").agg(
        best.alias("_best"),
        F.count(F.lit(1)).alias("n_attempts"),
        F.count(F.when(fin, 1)).alias("n_finished"),
    ).select("batch_date", F.col("_best.r").alias("run_id"), F.col("_best.s").alias("started_at"),
             "n_attempts", "n_finished")


def runs_in_force(runs: DataFrame) -> DataFrame:
    """``batch_date, run_id`` for each day that has a finished run."""
    return latest_run_per_batch(runs).where(F.col("run_id").isNotNull()).select("batch_date", "run_id")


def champion_lineage(in_force_decisions: DataFrame) -> DataFrame:
    """``batch_date, run_id, champion_before, changed, champion_after``.

    Input: one row per batch day with its run in force and ``changed``.  The
    champion before a day is the latest earlier run that promoted.  The window
    runs over batch days (one row per day), not over loans.
    """
    w = Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, -1)
    before = F.last(F.when(F.col("changed") == 1, F.col("run_id")), ignorenulls=True).over(w)
    out = in_force_decisions.select("batch_date", "run_id", F.coalesce(F.col("changed"), F.lit(0)).alias("changed"),
                                    before.alias("champion_before"))
    return out.select("batch_date", "run_id", "champion_before", "changed",
                      F.when(F.col("changed") == 1, F.col("run_id")).otherwise(F.col("champion_before")).alias("champion_after"))
