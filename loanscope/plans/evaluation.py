"""Evaluation reports over the scores written by the daily runs.

Every report starts from ``model_scores`` with exact repeats removed (rows
equal in ``run_id, model, id`` are copies) and, for ranking, rows with an
unknown label or a NaN score left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import WORDS_PER_DIGEST, poisson1_weight_hex_sql
from ..functions.sqltext import nan_sql
from ..layout import CHALLENGER, CHAMPION
from ..operators import compare, metrics, runs as runops
from ..operators.ordering import running_sums, split_points
from ..sources import run_record, tables
from ..workspace import source_key, workspace_path

KEYS = ["run_id", "model"]
REPLICATES = 100
SEED = 42


def distinct_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """model_scores with each (run_id, model, id) once."""
    return tables.scores(spark, data_dir).dropDuplicates(["run_id", "model", "id"])


def score_cut_points(spark: SparkSession, data_dir: str) -> list[float]:
    """Score cut points for splitting large groups (none for small inputs).
    Probed on the raw table: one scan, no shuffle; repeats only make the
    row count an upper bound."""
    return split_points(tables.scores(spark, data_dir).where(metrics.usable()), "score")


def validation_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of each model in each run: run_id, model, n, n_positive, auc."""
    s = distinct_scores(spark, data_dir)
    return metrics.roc_auc(s, KEYS, cuts=score_cut_points(spark, data_dir))


def validation_roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of each model in each run: run_id, model, threshold, fpr, tpr."""
    s = distinct_scores(spark, data_dir)
    return metrics.roc_curve(s, KEYS, cuts=score_cut_points(spark, data_dir))


def validation_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC from at most 1000 equal-count score bins: cheaper than the exact AUC at scale."""
    s = distinct_scores(spark, data_dir)
    return metrics.binned_roc_auc(s, KEYS, max_bins=1000)


def approval_cutoffs(spark: SparkSession, data_dir: str, step: int = 5) -> DataFrame:
    """For each approval rate, the score cutoff of both models and the defaults and losses let through.

    The loans are those that both models of a day's run in force scored and whose loss is
    known.  They are added up by score first; a running sum over the scores then shows
    at which one each rate is reached.
    """
    in_force = runops.runs_in_force(tables.runs(spark, data_dir)).select("run_id")
    scores = distinct_scores(spark, data_dir).where(F.col("score").isNotNull() & ~F.isnan("score"))
    scored = scores.join(F.broadcast(in_force), "run_id").groupBy("run_id", "id").pivot("model", [CHAMPION, CHALLENGER]).agg(F.first("score"))
    latest = F.max(F.struct("received_at", "loss")).getField("loss").alias("loss")
    losses = tables.batches(spark, data_dir).where(F.col("loss").isNotNull()).groupBy("id").agg(latest)
    loans = scored.dropna(subset=[CHAMPION, CHALLENGER]).join(losses, "id")
    each = loans.select("loss", F.explode(F.create_map(*[x for m in (CHAMPION, CHALLENGER) for x in (F.lit(m), F.col(m))])).alias("model", "cutoff"))
    lost = F.col("loss") > 0
    cells = each.groupBy("model", "cutoff").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(lost, 1)).alias("n_default"),
        F.coalesce(F.sum(F.when(lost, F.col("loss"))), F.lit(0)).cast("bigint").alias("loss_sum"))
    sums = running_sums(cells, ["model"], "cutoff", ["n", "n_default", "loss_sum"], cuts=split_points(cells, "cutoff"), prefix="up_to_")
    total = cells.groupBy("model").agg(F.sum("n").alias("total"))
    rates = F.filter(F.sequence(F.lit(step), F.lit(100), F.lit(step)), lambda pct: (
        (pct * F.col("total") <= 100 * F.col("up_to_n")) & (pct * F.col("total") > 100 * (F.col("up_to_n") - F.col("n")))))
    return sums.join(F.broadcast(total), "model").select(
        "model", F.explode(rates).alias("approval_pct"), "cutoff", F.col("up_to_n").cast("bigint").alias("n_approved"),
        F.col("up_to_n_default").cast("bigint").alias("n_default"), F.col("up_to_loss_sum").cast("bigint").alias("loss_sum"),
        (F.col("up_to_n_default") / F.col("up_to_n")).alias("default_rate"))


def bootstrap_resamples(spark: SparkSession, data_dir: str, replicates: int = REPLICATES, seed: int = SEED) -> DataFrame:
    """Poisson(1) count of every usable validation row in each of the
    bootstrap replicates (rows with count 0 left out)."""
    s = distinct_scores(spark, data_dir).where(metrics.usable())
    w = metrics.bootstrap_weights(s.select("run_id", "model", "id"), KEYS, "id", replicates, seed)
    return w.select("run_id", "model", F.col("replicate").cast("int"), "id", F.col("weight").cast("int"))


def bootstrap_aucs(spark: SparkSession, data_dir: str, replicates: int = REPLICATES, seed: int = SEED) -> DataFrame:
    """AUC of each model in each run on each bootstrap resample: run_id, model, replicate, auc."""
    s = distinct_scores(spark, data_dir)
    out = metrics.bootstrap_auc(s, KEYS, replicates=replicates, seed=seed, cuts=score_cut_points(spark, data_dir))
    return out.select("run_id", "model", F.col("replicate").cast("int"), "auc")


def bootstrap_auc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, spread and range of the bootstrap AUCs of each model in each run."""
    return metrics.bootstrap_summary(bootstrap_aucs(spark, data_dir), KEYS)


def bootstrap_auc_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Histogram of each model's bootstrap AUCs per run: equal bins, empty bins kept."""
    return metrics.equal_width_histogram(bootstrap_aucs(spark, data_dir), KEYS, "auc", bins)


def bootstrap_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled-variance t-test of champion against challenger bootstrap AUCs per run."""
    return compare.auc_ttest(bootstrap_aucs(spark, data_dir))


def _decisions(spark: SparkSession, data_dir: str):
    s = distinct_scores(spark, data_dir)
    cuts = score_cut_points(spark, data_dir)
    aucs = metrics.roc_auc(s, KEYS, cuts=cuts)
    boot = metrics.bootstrap_auc(s, KEYS, replicates=REPLICATES, seed=SEED, cuts=cuts)
    ttest = compare.auc_ttest(boot)
    run_rows = tables.runs(spark, data_dir)
    decision = compare.promotion_decision(aucs, ttest, run_rows)
    return aucs, boot, ttest, decision, run_rows


def promotion_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: does the challenger replace the champion?"""
    return _decisions(spark, data_dir)[3]


def quality_floors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's AUC floor read from its raw text."""
    return runops.quality_floors(tables.runs(spark, data_dir))


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose best validation AUC is below the floor ('alert') or not ('good'), as logged in the run record."""
    _, _, _, decision, run_rows = _decisions(spark, data_dir)
    alerts = compare.quality_alert(decision, runops.quality_floors(run_rows))
    return run_record.write_alerts(record_path(spark, data_dir), alerts)


def record_path(spark: SparkSession, data_dir: str) -> str:
    """The run record of all runs of one table of scores."""
    return workspace_path(spark, "run_record_all", source_key(tables.table_path(data_dir, "model_scores")))


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each batch day, the run in force after restarts, with attempt counts."""
    return runops.latest_run_per_batch(tables.runs(spark, data_dir))


def decision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per batch day for the run in force: AUCs, bootstrap means, test,
    decision and quality status."""
    _, _, ttest, decision, run_rows = _decisions(spark, data_dir)
    alert = compare.quality_alert(decision, runops.quality_floors(run_rows))
    in_force = runops.runs_in_force(run_rows)
    return (in_force.join(decision, on="run_id", how="inner")
            .join(ttest.select("run_id", "mean_old", "mean_new", "t"), on="run_id", how="left")
            .join(alert.select("run_id", "floor", "status"), on="run_id", how="left")
            .select("batch_date", "run_id", "auc_old", "auc_new", "mean_old", "mean_new", "t", "p",
                    "changed", "best_auc", "floor", "status"))


def daily_auc_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation AUC of each model per batch day, from the run in force."""
    in_force = runops.runs_in_force(tables.runs(spark, data_dir))
    return (in_force.join(validation_auc(spark, data_dir), on="run_id", how="inner")
            .select("batch_date", "model", "run_id", "n", "n_positive", "auc"))


def champion_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which run's model was champion before and after each batch day."""
    _, _, _, decision, run_rows = _decisions(spark, data_dir)
    in_force = runops.runs_in_force(run_rows)
    days = in_force.join(decision.select("run_id", "changed"), on="run_id", how="left")
    return runops.champion_lineage(days)


def paired_difference_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired bootstrap 95% interval of the challenger-minus-champion AUC per run."""
    s = distinct_scores(spark, data_dir)
    return compare.paired_auc_difference(s, replicates=REPLICATES, seed=SEED, cuts=score_cut_points(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score against observed default rate in ten equal-count score
    groups, per run and model: a check that scores read as probabilities."""
    s = distinct_scores(spark, data_dir)
    return metrics.calibration_by_decile(s, KEYS, cuts=score_cut_points(spark, data_dir)).select(
        "run_id", "model", "decile", "n", "mean_score", "default_rate")


def scored_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored validation loan with its known outcome from the batch table."""
    s = distinct_scores(spark, data_dir).select("run_id", "model", "id", "score")
    outcome = (tables.batches(spark, data_dir).groupBy("id")
               .agg(F.max(F.when(F.col("loss") > 0, 1).when(F.col("loss") == 0, 0)).alias("outcome")))
    return s.join(outcome, on="id", how="left").select("run_id", "model", "id", "score", F.col("outcome").cast("int"))


def holdout_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, validation loans that are also training-history loans."""
    ids = tables.scores(spark, data_dir).select("run_id", "id").distinct()
    hist = tables.history(spark, data_dir).select("id").distinct().withColumn("_in", F.lit(1))
    return ids.join(hist, on="id", how="left").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_validation"), F.count("_in").alias("n_leaked"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the reports return, over views named
# after the tables.  The AUC uses average ranks (Mann-Whitney), a method
# independent of the running-sum computation above.

_USABLE_SCORES = f"""
s AS (SELECT DISTINCT run_id, model, id, score, label FROM model_scores),
u AS (SELECT * FROM s WHERE label IS NOT NULL AND score IS NOT NULL AND NOT {nan_sql('score')})"""

VALIDATION_AUC_SQL = f"""
WITH {_USABLE_SCORES},
g AS (SELECT DISTINCT run_id, model FROM model_scores),
r AS (SELECT run_id, model, label,
             rank() OVER (PARTITION BY run_id, model ORDER BY score)
             + (count(*) OVER (PARTITION BY run_id, model, score) - 1) / 2.0 AS rk
      FROM u),
a AS (SELECT run_id, model, count(*) AS n, sum(label) AS p, sum(CASE WHEN label = 1 THEN rk END) AS rs
      FROM r GROUP BY run_id, model)
SELECT g.run_id, g.model, coalesce(a.n, 0)::BIGINT AS n, coalesce(a.p, 0)::BIGINT AS n_positive,
       CASE WHEN a.p > 0 AND a.n > a.p THEN (a.rs - a.p * (a.p + 1) / 2.0) / (a.p * (a.n - a.p)) END AS auc
FROM g LEFT JOIN a USING (run_id, model)
"""

VALIDATION_ROC_POINTS_SQL = f"""
WITH {_USABLE_SCORES},
c AS (SELECT run_id, model, score, sum(label)::DOUBLE AS pos, sum(1 - label)::DOUBLE AS neg FROM u GROUP BY ALL),
t AS (SELECT run_id, model, sum(pos) AS p, sum(neg) AS n FROM c GROUP BY ALL HAVING sum(pos) > 0 AND sum(neg) > 0),
r AS (SELECT run_id, model, score,
             sum(pos) OVER (PARTITION BY run_id, model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cp,
             sum(neg) OVER (PARTITION BY run_id, model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cn
      FROM c)
SELECT r.run_id, r.model, r.score AS threshold, r.cn / t.n AS fpr, r.cp / t.p AS tpr
FROM r JOIN t USING (run_id, model)
UNION ALL
SELECT run_id, model, NULL::DOUBLE, 0.0, 0.0 FROM t
"""

# One MD5 per row and chunk of four replicates; replicate = 4 chunk + word.
_BOOT_WORDS = f"""
rep AS (SELECT (c.chunk * {WORDS_PER_DIGEST} + w.word)::INTEGER AS replicate, c.chunk, w.word
        FROM range(0, {-(-REPLICATES // WORDS_PER_DIGEST)}) AS c(chunk), range(0, {WORDS_PER_DIGEST}) AS w(word)
        WHERE c.chunk * {WORDS_PER_DIGEST} + w.word < {REPLICATES}),
hx AS (SELECT u.*, rep.replicate,
              substr(md5('boot:{SEED}:' || CAST(run_id AS VARCHAR) || ':' || model || ':' || CAST(rep.chunk AS VARCHAR)
                         || ':' || CAST(id AS VARCHAR)), rep.word * 8 + 1, 8) AS word
       FROM u CROSS JOIN rep)"""

_BOOTSTRAP_AUCS = f"""
{_USABLE_SCORES},
g AS (SELECT DISTINCT run_id, model FROM model_scores),
{_BOOT_WORDS},
w AS (SELECT run_id, model, replicate, score, label, {poisson1_weight_hex_sql("word")} AS weight FROM hx),
c AS (SELECT run_id, model, replicate, score,
             sum(weight * label)::DOUBLE AS pos, sum(weight * (1 - label))::DOUBLE AS neg
      FROM w WHERE weight > 0 GROUP BY ALL),
r AS (SELECT *, sum(neg) OVER (PARTITION BY run_id, model, replicate ORDER BY score ROWS UNBOUNDED PRECEDING) AS cn
      FROM c),
a AS (SELECT run_id, model, replicate, sum(pos * (2 * cn - neg)) AS num, sum(pos) AS p, sum(neg) AS n
      FROM r GROUP BY ALL),
boot AS (SELECT g.run_id, g.model, rep.replicate,
                CASE WHEN a.p > 0 AND a.n > 0 THEN a.num / (2 * a.p * a.n) END AS auc
         FROM g CROSS JOIN (SELECT replicate FROM rep) AS rep LEFT JOIN a USING (run_id, model, replicate))"""

BOOTSTRAP_AUCS_SQL = f"WITH {_BOOTSTRAP_AUCS}\nSELECT run_id, model, replicate, auc FROM boot"

BOOTSTRAP_RESAMPLES_SQL = f"""
WITH {_USABLE_SCORES},
{_BOOT_WORDS},
w AS (SELECT run_id, model, replicate, id, {poisson1_weight_hex_sql("word")} AS weight FROM hx)
SELECT run_id, model, replicate, id, weight FROM w WHERE weight > 0
"""

BOOTSTRAP_AUC_SUMMARY_SQL = f"""
WITH {_BOOTSTRAP_AUCS}
SELECT run_id, model, count(auc) AS n_replicates, avg(auc) AS mean_auc,
       CASE WHEN count(auc) >= 2 THEN stddev_samp(auc) END AS sd_auc, min(auc) AS min_auc, max(auc) AS max_auc
FROM boot GROUP BY run_id, model
"""

BOOTSTRAP_AUC_HISTOGRAM_SQL = f"""
WITH {_BOOTSTRAP_AUCS},
v AS (SELECT * FROM boot WHERE auc IS NOT NULL),
m AS (SELECT run_id, model,
             CASE WHEN min(auc) = max(auc) THEN min(auc) - 0.5 ELSE min(auc) END AS lo,
             CASE WHEN min(auc) = max(auc) THEN max(auc) + 0.5 ELSE max(auc) END AS hi
      FROM v GROUP BY ALL),
b AS (SELECT v.run_id, v.model, least(floor((v.auc - m.lo) / ((m.hi - m.lo) / 10))::INTEGER + 1, 10) AS bin
      FROM v JOIN m USING (run_id, model)),
cnt AS (SELECT run_id, model, bin, count(*) AS c FROM b GROUP BY ALL),
grid AS (SELECT m.*, range::INTEGER AS bin FROM m CROSS JOIN range(1, 11))
SELECT grid.run_id, grid.model, grid.bin, grid.lo + (grid.hi - grid.lo) * (grid.bin - 1) / 10 AS lo,
       CASE WHEN grid.bin = 10 THEN grid.hi ELSE grid.lo + (grid.hi - grid.lo) * grid.bin / 10 END AS hi,
       coalesce(cnt.c, 0)::BIGINT AS count
FROM grid LEFT JOIN cnt USING (run_id, model, bin)
"""

LATEST_RUNS_SQL = """
SELECT batch_date,
       arg_max(run_id, (started_at, run_id)) FILTER (WHERE status = 'FINISHED') AS run_id,
       max(started_at) FILTER (WHERE status = 'FINISHED') AS started_at,
       count(*) AS n_attempts, count(*) FILTER (WHERE status = 'FINISHED') AS n_finished
FROM model_runs GROUP BY batch_date
"""

QUALITY_FLOORS_SQL = """
SELECT run_id, batch_date, CAST(trim(quality_floor_txt, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) AS floor
FROM model_runs
"""

DAILY_AUC_TREND_SQL = f"""
WITH f AS ({LATEST_RUNS_SQL}), a AS ({VALIDATION_AUC_SQL})
SELECT f.batch_date, a.model, a.run_id, a.n, a.n_positive, a.auc
FROM f JOIN a ON a.run_id = f.run_id
"""

SCORED_OUTCOMES_SQL = """
WITH s AS (SELECT DISTINCT run_id, model, id, score FROM model_scores),
o AS (SELECT id, max(CASE WHEN loss > 0 THEN 1 WHEN loss = 0 THEN 0 END) AS outcome FROM loan_batches GROUP BY id)
SELECT s.run_id, s.model, s.id, s.score, o.outcome::INTEGER AS outcome FROM s LEFT JOIN o USING (id)
"""

HOLDOUT_LEAKAGE_SQL = """
WITH v AS (SELECT DISTINCT run_id, id FROM model_scores),
h AS (SELECT DISTINCT id FROM loan_history)
SELECT v.run_id, count(*) AS n_validation, count(h.id) AS n_leaked
FROM v LEFT JOIN h USING (id) GROUP BY v.run_id
"""


# Two-sided Student p-value as the regularized incomplete beta I_x(df/2, 1/2),
# x = df / (df + t^2), summed from its hypergeometric series with lgamma
# coefficients; for x near 1 the complement I_{1-x}(1/2, df/2) is summed.
_TTEST = f"""
{_BOOTSTRAP_AUCS},
st AS (SELECT run_id,
              count(auc) FILTER (WHERE model = '{CHAMPION}') AS n_old,
              count(auc) FILTER (WHERE model = '{CHALLENGER}') AS n_new,
              avg(auc) FILTER (WHERE model = '{CHAMPION}') AS mean_old,
              avg(auc) FILTER (WHERE model = '{CHALLENGER}') AS mean_new,
              stddev_samp(auc) FILTER (WHERE model = '{CHAMPION}') AS sd_old,
              stddev_samp(auc) FILTER (WHERE model = '{CHALLENGER}') AS sd_new
       FROM boot WHERE auc IS NOT NULL AND model IN ('{CHAMPION}', '{CHALLENGER}') GROUP BY run_id
       HAVING n_old > 0 AND n_new > 0),
tt AS (SELECT *, (n_old + n_new - 2)::INTEGER AS df,
              CASE WHEN n_old + n_new - 2 > 0 THEN ((n_old - 1) * coalesce(sd_old * sd_old, 0)
                   + (n_new - 1) * coalesce(sd_new * sd_new, 0)) / (n_old + n_new - 2) END AS sp2
       FROM st),
t2 AS (SELECT *, CASE WHEN sp2 > 0 THEN (mean_old - mean_new) / sqrt(sp2 * (1.0 / n_old + 1.0 / n_new)) END AS t
       FROM tt),
bx AS (SELECT *, df / (df + t * t) AS x,
              CASE WHEN df / (df + t * t) < 0.9 THEN df / 2.0 ELSE 0.5 END AS a,
              CASE WHEN df / (df + t * t) < 0.9 THEN 0.5 ELSE df / 2.0 END AS b,
              CASE WHEN df / (df + t * t) < 0.9 THEN df / (df + t * t) ELSE t * t / (df + t * t) END AS z
       FROM t2 WHERE t IS NOT NULL),
terms AS (SELECT run_id, sum(exp(a * ln(z) + b * ln(1 - z) - ln(a) - (lgamma(a) + lgamma(b) - lgamma(a + b))
                                 + lgamma(a + b + k) - lgamma(a + b) - lgamma(a + 1 + k) + lgamma(a + 1) + k * ln(z)))
                 AS ib
          FROM bx, range(0, 4000) AS r(k) WHERE z > 0 GROUP BY run_id),
pv AS (SELECT bx.run_id, CASE WHEN bx.z = 0 THEN (CASE WHEN bx.x < 0.9 THEN 0.0 ELSE 1.0 END)
                              WHEN bx.x < 0.9 THEN terms.ib ELSE 1 - terms.ib END AS p
       FROM bx LEFT JOIN terms USING (run_id)),
ttest AS (SELECT t2.run_id, t2.n_old, t2.n_new, t2.mean_old, t2.mean_new, t2.sd_old, t2.sd_new, t2.t, t2.df,
                 CASE WHEN t2.sp2 IS NULL THEN NULL
                      WHEN t2.sp2 = 0 THEN (CASE WHEN t2.mean_old = t2.mean_new THEN NULL ELSE 0.0 END)
                      ELSE least(greatest(pv.p, 0.0), 1.0) END AS p
          FROM t2 LEFT JOIN pv USING (run_id))"""

BOOTSTRAP_TTEST_SQL = f"WITH {_TTEST}\nSELECT run_id, n_old, n_new, mean_old, mean_new, sd_old, sd_new, t, df, p FROM ttest"

_DECISIONS = f"""
{_TTEST},
pa AS ({VALIDATION_AUC_SQL}),
piv AS (SELECT run_id, max(auc) FILTER (WHERE model = '{CHAMPION}') AS auc_old,
               max(auc) FILTER (WHERE model = '{CHALLENGER}') AS auc_new
        FROM pa GROUP BY run_id
        HAVING count(*) FILTER (WHERE model = '{CHAMPION}') > 0 AND count(*) FILTER (WHERE model = '{CHALLENGER}') > 0),
dec AS (SELECT piv.run_id, r.alpha, piv.auc_old, piv.auc_new, ttest.p,
               CASE WHEN ttest.p < r.alpha AND piv.auc_new >= piv.auc_old THEN 1 ELSE 0 END AS changed
        FROM piv LEFT JOIN model_runs r USING (run_id) LEFT JOIN ttest USING (run_id)),
decision AS (SELECT *, CASE WHEN changed = 1 THEN auc_new ELSE auc_old END AS best_auc FROM dec),
floors AS ({QUALITY_FLOORS_SQL}),
alert AS (SELECT d.run_id, f.floor, d.best_auc,
                 CASE WHEN d.best_auc IS NULL OR f.floor IS NULL THEN NULL
                      WHEN d.best_auc < f.floor THEN 'alert' ELSE 'good' END AS status
          FROM decision d LEFT JOIN floors f USING (run_id)),
in_force AS (SELECT batch_date, run_id FROM ({LATEST_RUNS_SQL}) WHERE run_id IS NOT NULL)"""

PROMOTION_DECISIONS_SQL = f"WITH {_DECISIONS}\nSELECT run_id, alpha, auc_old, auc_new, p, changed, best_auc FROM decision"

QUALITY_ALERTS_SQL = f"WITH {_DECISIONS}\nSELECT run_id, floor, best_auc, status FROM alert"

DECISION_REPORT_SQL = f"""WITH {_DECISIONS}
SELECT f.batch_date, d.run_id, d.auc_old, d.auc_new, t.mean_old, t.mean_new, t.t, d.p, d.changed, d.best_auc,
       a.floor, a.status
FROM in_force f JOIN decision d USING (run_id) LEFT JOIN ttest t USING (run_id) LEFT JOIN alert a USING (run_id)
"""

CHAMPION_LINEAGE_SQL = f"""WITH {_DECISIONS},
days AS (SELECT f.batch_date, f.run_id, coalesce(d.changed, 0) AS changed
         FROM in_force f LEFT JOIN decision d USING (run_id)),
lin AS (SELECT *, last_value(CASE WHEN changed = 1 THEN run_id END IGNORE NULLS)
                  OVER (ORDER BY batch_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS champion_before
        FROM days)
SELECT batch_date, run_id, champion_before, changed,
       CASE WHEN changed = 1 THEN run_id ELSE champion_before END AS champion_after FROM lin
"""

RUN_LOG_SQL = f"""WITH {_DECISIONS}
SELECT run_id, 'val_old_model ROC_AUC' AS name, auc_old AS value FROM decision
UNION ALL SELECT run_id, 'val_new_model ROC_AUC', auc_new FROM decision
UNION ALL SELECT run_id, 'alpha', alpha FROM decision
UNION ALL SELECT run_id, 'pvalue', p FROM decision
UNION ALL SELECT run_id, 'ROC_AUC_best', best_auc FROM decision
UNION ALL SELECT run_id, 'best_model_changed', changed::DOUBLE FROM decision
"""

SCORE_CALIBRATION_SQL = f"""
WITH {_USABLE_SCORES},
r AS (SELECT run_id, model, score, label,
             row_number() OVER (PARTITION BY run_id, model ORDER BY score, id) AS rk,
             count(*) OVER (PARTITION BY run_id, model) AS n FROM u)
SELECT run_id, model, CAST(floor((rk - 1) * 10 / n) + 1 AS INTEGER) AS decile, count(*) AS n,
       avg(score) AS mean_score, avg(label::DOUBLE) AS default_rate
FROM r GROUP BY ALL
"""

APPROVAL_CUTOFFS_SQL = f"""
WITH f AS (SELECT batch_date, run_id FROM model_runs WHERE status = 'FINISHED'
           QUALIFY row_number() OVER (PARTITION BY batch_date ORDER BY started_at DESC, run_id DESC) = 1),
s AS (SELECT DISTINCT run_id, model, id, score FROM model_scores
      WHERE run_id IN (SELECT run_id FROM f) AND score IS NOT NULL AND NOT {nan_sql('score')}),
b AS (SELECT id, loss FROM loan_batches WHERE loss IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, loss DESC) = 1),
l AS (SELECT s.model, s.score, b.loss FROM s JOIN b USING (id)
      WHERE (SELECT count(DISTINCT model) FROM s t WHERE t.run_id = s.run_id AND t.id = s.id) = 2),
p AS (SELECT model, 5 * i AS approval_pct FROM (SELECT DISTINCT model FROM l), range(1, 21) r(i)),
c AS (SELECT model, approval_pct, min(score) AS cutoff FROM p JOIN (
          SELECT model, score, count(*) OVER (PARTITION BY model ORDER BY score) AS below, count(*) OVER (PARTITION BY model) AS n FROM l
      ) USING (model) WHERE 100 * below >= approval_pct * n GROUP BY model, approval_pct)
SELECT model, CAST(approval_pct AS INTEGER) AS approval_pct, cutoff, count(*) AS n_approved, count(*) FILTER (WHERE loss > 0) AS n_default,
       coalesce(sum(loss) FILTER (WHERE loss > 0), 0) AS loss_sum, count(*) FILTER (WHERE loss > 0) / count(*) AS default_rate
FROM c JOIN l USING (model) WHERE score <= cutoff GROUP BY model, approval_pct, cutoff
"""
