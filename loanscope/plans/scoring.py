"""What the champion says about the batch loans: scores and money."""

from __future__ import annotations

from math import comb

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import filled
from ..functions.hashing import row_hashes
from ..layout import MODEL_FEATURES
from ..operators import models
from ..sources import tables
from .jobs import champion_model


def scored_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch row with the champion's default probability and a hard prediction."""
    frame = models.model_frame(tables.batches(spark, data_dir), MODEL_FEATURES, keep=["id", "batch_date"])
    return models.score(champion_model(spark, data_dir), frame, keep=["id", "batch_date"])


def distinct_batch_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, batch_date, loss`` and the model features of the batch rows; copies that
    differ in their arrival only count once.  Rows are compared by their hashes."""
    b = tables.batches(spark, data_dir)
    one, two = row_hashes([c for c in b.columns if c != "received_at"])
    frame = models.model_frame(b.withColumns({"_one": one, "_two": two}), MODEL_FEATURES,
                               keep=["id", "batch_date", "loss", "_one", "_two"])
    return frame.dropDuplicates(["id", "_one", "_two"]).drop("_one", "_two")


def expected_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected loss of each batch day's loans, next to what its labelled loans lost.

    A loan's expected loss is its default probability times the mean loss of a default
    in the history.  The labelled part can be compared with the actual loss.
    """
    h = tables.history(spark, data_dir).where("loss > 0")
    one, two = row_hashes(h.columns)
    defaults = h.select("loss", one.alias("_one"), two.alias("_two")).dropDuplicates(["_one", "_two"])
    mean_loss = F.lit(defaults.agg(F.avg("loss")).first()[0]).cast("double")
    scored = models.score(champion_model(spark, data_dir), distinct_batch_loans(spark, data_dir),
                          keep=["id", "batch_date", "loss"])
    known = F.col("loss").isNotNull()
    return scored.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("n_loans"), F.count("loss").alias("n_labelled"), mean_loss.alias("mean_loss"),
        (mean_loss * F.sum("score")).alias("expected_loss"),
        (mean_loss * F.sum(F.when(known, F.col("score")))).alias("expected_loss_labelled"),
        F.sum("loss").cast("bigint").alias("actual_loss"))


def score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature of each batch loan raises or lowers its default probability.

    A contribution is the feature's Shapley value: the change of the score when the feature
    joins others, averaged over all orders; absent features are 0, like missing ones.
    The champion scores every set of the features that a loan has, and each score counts
    with its weight for each feature.  Loans with equal features are scored once, and
    a task adds up the sets of a loan before anything is shuffled.
    """
    model, names = champion_model(spark, data_dir), MODEL_FEATURES
    loans = distinct_batch_loans(spark, data_dir)
    loans = loans.select("id", "batch_date", F.array(*[filled(F.col(c)) + F.lit(0.0) for c in names]).alias("values"))
    bit = lambda i: F.col("set").bitwiseAND(1 << i) != 0
    has = lambda i: F.get("values", F.lit(i)) != 0
    present = sum((F.when(has(i), 1 << i).otherwise(0) for i in range(len(names))), F.lit(0))
    sets = F.filter(F.sequence(F.lit(0), F.lit(2 ** len(names) - 1)), lambda s: s.bitwiseAND(F.col("present")) == s)
    chosen = loans.select("values").distinct().withColumn("present", present).withColumn("set", F.explode(sets))
    chosen = chosen.select("values", "present", "set", *[
        F.when(bit(i), F.get("values", F.lit(i))).otherwise(0.0).alias(c) for i, c in enumerate(names)])
    scored = models.score(model, chosen, keep=["values", "present", "set"])
    # Of n features, a set of k others comes first in one of n * C(n - 1, k) equal shares of the orders.
    shares = F.array(*[F.array(*[F.lit(1.0 / (n * comb(n - 1, k)) if k < n else 0.0) for k in range(len(names))])
                       for n in range(len(names) + 1)])
    share = lambda k: F.get(F.get(shares, F.bit_count("present")), k)
    size = F.bit_count("set")
    parts = [F.sum(F.when(bit(i), F.col("score") * share(size - 1)).when(has(i), -F.col("score") * share(size)).otherwise(0.0))
             for i in range(len(names))]
    explained = scored.groupBy("values").agg(
        F.array(*parts).alias("parts"), F.max(F.when(F.col("set") == F.col("present"), F.col("score"))).alias("score"),
        F.max(F.when(F.col("set") == 0, F.col("score"))).alias("base_score"))
    reasons = F.explode(F.arrays_zip(F.array(*map(F.lit, names)).alias("feature"), F.col("values").alias("value"), F.col("parts").alias("contribution")))
    return loans.join(explained, "values").select("id", "batch_date", "score", "base_score", reasons.alias("reason")).select(
        "id", "batch_date", F.col("reason.feature"), F.col("reason.value"), F.col("reason.contribution"), "score", "base_score")
