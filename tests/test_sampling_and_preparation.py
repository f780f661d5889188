"""Splits, samples and cleaning: laws on the given tables, golden rows built here."""

import math

import pytest
from pyspark.sql import functions as F

from loanscope.functions.cleaning import text_number
from loanscope.operators import prepare, profile
from loanscope.plans import preparation as prep_plans
from loanscope.sources import tables

from .conftest import sf_dir


def test_text_numbers_golden(spark):
    df = spark.createDataFrame([("1.5",), ("NA",), ("12345678901234567890123",), (None,)], "x string")
    got = [r["v"] for r in df.select(text_number(F.col("x"), "x").alias("v")).collect()]
    assert got[:2] == [1.5, 0.0] and got[2] == pytest.approx(1.2345678901234568e22) and got[3] is None
    bad = spark.createDataFrame([("abc",)], "x string")
    with pytest.raises(Exception, match="not a number"):
        bad.select(text_number(F.col("x"), "x")).collect()


def test_fill_keeps_types(spark):
    df = spark.createDataFrame([(1, None, float("nan"), 2)], "id bigint, a int, b double, c int")
    out = prepare.fill_missing(df, ["a", "b", "c"])
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint", "int", "double", "int"]
    assert tuple(out.first()) == (1, 0, 0.0, 2)


def test_variable_roles(spark):
    rows = [(i, i % 10, i % 11, i % 2, f"s{i % 10}", f"t{i % 11}") for i in range(50)]
    df = spark.createDataFrame(rows, "id int, a int, b int, c bigint, d string, e string")
    roles = {r["column"]: r["role"] for r in profile.variable_types(spark, df).collect()}
    assert roles == {"id": "other", "a": "discrete", "b": "continuous", "c": "continuous", "d": "categorical",
                     "e": "other"}


def test_wide_table_profile_uses_fixed_passes(spark, capsys, scratch_dir):
    wide = spark.range(200).select("id", *[(F.hash(F.col("id"), F.lit(i)) % 7).alias(f"c{i}") for i in range(300)])
    wide.write.parquet(scratch_dir + "/wide")
    prof = profile.column_statistics(spark.read.parquet(scratch_dir + "/wide"))
    capsys.readouterr()
    prof.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1
    assert prof.count() == 301


def test_batch_validation_golden(spark):
    # junk text values of the kind incoming files carry; made up for this test
    rows = [(1, "1,5", None), (2, " 7 ", 3), (3, "", 0), (4, "NA", -1), (5, "12.5.1", 0), (6, "-2e3", None)]
    df = spark.createDataFrame(rows, "id bigint, f275 string, loss int")
    got = {r["id"]: r["reason"] for r in prepare.validate_batch_rows(df, ["f275"]).collect()}
    assert got == {1: "f275", 2: None, 3: "f275", 4: "loss", 5: "f275", 6: None}


def test_enrich_keeps_every_row_and_aligns_by_name(spark, scratch_dir):
    data = sf_dir("sf0.01")
    b = tables.batches(spark, data)
    day = prep_plans.busiest_labelled_day(b)
    out = prep_plans.append_batch_day(spark, data, day, scratch_dir + "/enriched")
    assert out.count() == tables.history(spark, data).count() + b.where(F.col("batch_date") == day).count()
    assert out.schema == tables.history(spark, data).schema


def test_enlarged_table_is_one_readable_table(spark, scratch_dir):
    data = sf_dir("sf0.001")
    days = sorted(r["batch_date"] for r in tables.batches(spark, data).select("batch_date").distinct().collect())[:2]
    for day in [*days, days[0]]:
        prep_plans.append_batch_day(spark, data, day, scratch_dir + "/enriched")
    plain = spark.read.parquet(scratch_dir + "/enriched")
    b = tables.batches(spark, data)
    assert plain.where("source = 'history'").count() == tables.history(spark, data).count()
    assert plain.where("source = 'batches'").count() == b.where(F.col("batch_date").isin(days)).count()
    assert set(tables.history(spark, data).columns) < set(plain.columns)


def test_partial_snapshot_is_not_trusted(spark, scratch_dir):
    h = tables.history(spark, sf_dir("sf0.001"))
    prep_plans.snapshot(spark, h, scratch_dir)
    # as if the job had stopped while it wrote: some days only, and no mark yet
    h.limit(20).write.mode("overwrite").partitionBy("loaded_on").parquet(scratch_dir + "/source=history")
    spark.createDataFrame([("",)], "version string").write.mode("overwrite").parquet(scratch_dir + "/_complete")
    assert prep_plans.snapshot(spark, h, scratch_dir).count() == h.count()


def test_withdrawn_day_leaves_no_trace(spark, scratch_dir):
    from .conftest import rows_of
    data = sf_dir("sf0.001")
    b, h = tables.batches(spark, data), tables.history(spark, data)
    days = sorted(r["batch_date"] for r in b.select("batch_date").distinct().collect())[:3]
    old = h.where("loss is not null").first()["id"]
    # made up for this test: a loan of the first day comes again for the third, and one replaces a history row
    first = b.where(F.col("batch_date") == days[0])
    again = first.limit(1).withColumns({"batch_date": F.lit(days[2]), "received_at": F.expr("received_at + interval 3 days")})
    b = b.where(F.col("batch_date").isin(days)).unionByName(again).unionByName(first.limit(1).withColumn("id", F.lit(old)))
    h.write.parquet(scratch_dir + "/loan_history.parquet")
    b.write.parquet(scratch_dir + "/loan_batches.parquet")
    merge = lambda day=None: rows_of(prep_plans.merge_batch_days(spark, scratch_dir, scratch_dir + "/out", day).select("id", "loaded_on", "loss"))
    take = lambda day: rows_of(prep_plans.withdraw_batch_day(spark, scratch_dir, scratch_dir + "/out", day).select("id", "loaded_on", "loss"))
    full, without = merge(), prep_plans.merge_batches_into_history(h, b.where(F.col("batch_date") != days[0]))
    without = rows_of(without.select("id", "loaded_on", "loss"))
    assert take(days[0]) == without == take(days[0]) != full
    take(days[1])
    assert merge(days[1]) == without
    assert merge(days[0]) == full


def test_align_fails_on_missing_column(spark):
    h = tables.history(spark, sf_dir("sf0.01"))
    with pytest.raises(ValueError, match="missing"):
        prepare.align_to(h.drop("f2"), h.schema)


def test_retraining_sides_disjoint(spark):
    data = sf_dir("sf0.01")
    day = prep_plans.busiest_labelled_day(tables.batches(spark, data))
    train, val = prep_plans.retraining_split(spark, data, day)
    assert train.join(val, on="id", how="inner").count() == 0
    assert train.select("id").distinct().count() == train.count()
    lens = train.select(F.size("features").alias("n")).distinct().collect()
    assert [r["n"] for r in lens] == [9]


def test_merging_days_twice_or_in_any_order_gives_the_same_table(spark, scratch_dir):
    data = sf_dir("sf0.01")
    days = sorted(r["batch_date"] for r in tables.batches(spark, data).select("batch_date").distinct().collect())[:4]
    a, b = scratch_dir + "/a", scratch_dir + "/b"
    for d in days:
        prep_plans.merge_batch_days(spark, data, a, d)
    prep_plans.merge_batch_days(spark, data, a, days[1])
    for d in reversed(days):
        prep_plans.merge_batch_days(spark, data, b, d)
    h = tables.history(spark, data)
    ra = prep_plans.read_merged_history(spark, data, a)
    rb = prep_plans.read_merged_history(spark, data, b)
    cols = ["id", "loaded_on", "f332", "loss"]
    from .conftest import rows_of
    assert rows_of(ra, cols) == rows_of(rb, cols)
    assert ra.count() == h.count() + tables.batches(spark, data).where(F.col("batch_date").isin(days)).select(
        "id").distinct().count()


def test_approximate_quartiles_have_bounded_rank_error(spark):
    from loanscope.layout import MODEL_FEATURES
    from loanscope.plans import profiling
    data = sf_dir("sf0.01")
    h = tables.history(spark, data)
    for r in profiling.model_feature_quartiles(spark, data).collect():
        v = F.col(r["feature"]).cast("double")
        vals = h.select(v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
        n = vals.count()
        assert r["n"] == n
        below = vals.where(F.col("v") < r["value"]).count()
        upto = vals.where(F.col("v") <= r["value"]).count()
        target = r["q"] * n
        # some rank r with below < r <= upto lies within 0.01 n + 1 of q n
        assert below + 1 - (0.01 * n + 1) <= target <= upto + 0.01 * n + 1
    assert {r["feature"] for r in profiling.model_feature_quartiles(spark, data).collect()} == set(MODEL_FEATURES)


def test_distinct_estimates_within_five_percent(spark):
    from loanscope.plans import profiling
    data = sf_dir("sf0.01")
    exact = {r["column"]: r["n_distinct"] for r in profiling.history_distinct_counts(spark, data).collect()}
    for r in profiling.history_distinct_estimates(spark, data).collect():
        assert abs(r["n_distinct_est"] - exact[r["column"]]) <= 0.05 * exact[r["column"]] + 2


def test_select_features_leaves_out_keys_and_first_rows_orders(spark):
    h = tables.history(spark, sf_dir("sf0.001"))
    feats = prepare.select_features(h).columns
    assert "id" not in feats and "loss" not in feats and len(feats) == 58
    ids = [r["id"] for r in prepare.first_rows(h.select("id"), 5, ["id"]).collect()]
    assert ids == sorted(r["id"] for r in h.select("id").orderBy("id").limit(5).collect())


def test_distinct_rows_compare_whole_rows(spark):
    rows = [(1, 5.0, None), (1, 5.0, None), (1, 5.0, "x"), (2, float("nan"), "x"), (2, float("nan"), "x"), (None, None, "x"),
            (3, -0.0, "x"), (3, 0.0, "x"), (4, -0.0, "x")]
    found = prepare.distinct_rows(spark.createDataFrame(rows, "id int, a double, b string"), ["id", "a"])
    assert sorted(map(str, found.collect())) == sorted(
        ["Row(id=1, a=5.0)", "Row(id=1, a=5.0)", "Row(id=2, a=nan)", "Row(id=None, a=None)",
         "Row(id=3, a=0.0)", "Row(id=4, a=0.0)"])
