"""Experiment analysis for every experiment of the registry in one job each.

The unit table (experiment, group, user -> likes, views, CTR) is computed once per job and
every statistic is keyed by experiment, so adding experiments adds rows, not jobs. In the
tests of a treatment, arm a is the treatment and arm b the control, except in the
linearized comparison and the A/A simulation, where a is the control.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscope.functions import count_action, ctr, utc_day
from feedscope.operators.experiments import (
    REGISTRY_BROADCAST_ROWS, experiment_arms, experiment_events, experiment_units,
)
from feedscope.operators.histogram import shared_histogram
from feedscope.operators.resampling import draws_with_replacement, poisson_bootstrap
from feedscope.operators.significance import mann_whitney_test, welch_test
from feedscope.session import cut_lineage, job_dir
from feedscope.sources import (
    bounded_broadcast, overwrite_partitions, read_experiments, read_feed, table_path,
)

AB_EXPERIMENT = 4102
BOOTSTRAP_REPLICATES = 2000
AA_ROUNDS = 10_000
AA_SIZE = 500
ALPHA = 0.05
BOOTSTRAP_SEED = 7_300_001
AA_SEED = 7_300_002
UNIT_KEY = ["exp_id", "exp_group", "user_id"]


def units_of(spark: SparkSession, data_dir: str, where=None) -> DataFrame:
    """The unit table of the registry's experiments (those matching ``where``, if given).

    Filtering the registry first also narrows the feed scan to those experiments' periods.
    """
    registry = read_experiments(spark, data_dir)
    if where is not None:
        registry = registry.where(where)
    return experiment_units(read_feed(spark, data_dir), registry)


def _arms(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment_arms(read_experiments(spark, data_dir))


def _registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_experiments(spark, data_dir).select("exp_id", "name", "kind")


def user_experiment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, group and user: likes, views and CTR over the experiment's period."""
    return units_of(spark, data_dir).select(*UNIT_KEY, "likes", "views", "ctr")


ARMS_SQL = """
WITH arms AS (
  SELECT exp_id, kind, control_group AS exp_group, 'control' AS role, start_date, end_date
  FROM experiments
  UNION ALL
  SELECT exp_id, kind, treatment_group, 'treatment', start_date, end_date FROM experiments)
"""

UNITS_SQL = ARMS_SQL + """,
units AS (
  SELECT a.exp_id, a.exp_group, a.role, a.kind, f.user_id,
         count(*) FILTER (WHERE f.action = 'like') AS likes,
         count(*) FILTER (WHERE f.action = 'view') AS views
  FROM feed_actions f JOIN arms a ON f.exp_group = a.exp_group
   AND CAST(timezone('UTC', f.time) AS DATE) BETWEEN a.start_date AND a.end_date
  GROUP BY 1, 2, 3, 4, 5)
"""

USER_EXPERIMENT_METRICS_SQL = UNITS_SQL + """
SELECT exp_id, exp_group, user_id, likes, views, likes / NULLIF(views, 0)::DOUBLE AS ctr
FROM units
"""


def experiment_daily_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, group and UTC day of its period: active users, likes, views, pooled CTR.

    Shows whether a difference between groups holds every day or fades after the first days
    (novelty), and exposes days where one group's traffic breaks down.
    """
    events = experiment_events(read_feed(spark, data_dir), read_experiments(spark, data_dir))
    daily = events.withColumn("day", utc_day("time")).groupBy("exp_id", "exp_group", "day").agg(
        F.count_distinct("user_id").alias("users"),
        count_action("like").alias("likes"), count_action("view").alias("views"))
    return daily.withColumn("ctr", F.try_divide(F.col("likes").cast("double"),
                                                F.col("views").cast("double")))


EXPERIMENT_DAILY_CTR_SQL = ARMS_SQL + """
SELECT a.exp_id, a.exp_group, CAST(timezone('UTC', f.time) AS DATE) AS day,
       count(DISTINCT f.user_id) AS users,
       count(*) FILTER (WHERE f.action = 'like') AS likes,
       count(*) FILTER (WHERE f.action = 'view') AS views,
       count(*) FILTER (WHERE f.action = 'like')
         / NULLIF(count(*) FILTER (WHERE f.action = 'view'), 0)::DOUBLE AS ctr
FROM feed_actions f JOIN arms a ON f.exp_group = a.exp_group
 AND CAST(timezone('UTC', f.time) AS DATE) BETWEEN a.start_date AND a.end_date
GROUP BY 1, 2, 3
"""


def experiment_sequential_welch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and day of its period: Welch test of per-user CTR on data so far.

    For cutoff day d, each unit's likes and views are summed from the start of the period
    through d; the test is treatment (a) against control (b) over non-null unit CTRs, as in
    the final test. Shows how the result evolves as data arrives (and how often an early
    look would have called it). Sums run over a unit's active days; each holds until the next
    one, so a unit gives one row per cutoff.
    """
    registry = read_experiments(spark, data_dir)
    events = experiment_events(read_feed(spark, data_dir), registry)
    ends = bounded_broadcast(registry.select("exp_id", "end_date"), REGISTRY_BROADCAST_ROWS)
    unit = ["exp_id", "exp_group", "role", "user_id"]
    per_day = (events.groupBy(*unit, utc_day("time").alias("day"))
               .agg(count_action("like").alias("likes"), count_action("view").alias("views")))
    order = Window.partitionBy(*unit).orderBy("day")
    sums = per_day.select(
        "exp_id", "role", "day", F.date_sub(F.lead("day").over(order), 1).alias("until"),
        ctr(F.sum("likes").over(order), F.sum("views").over(order)).alias("ctr"))
    units = sums.join(ends, "exp_id").select(
        "exp_id", "role", "ctr", F.explode(F.sequence("day", F.coalesce("until", "end_date"))).alias("cutoff"))
    res = welch_test(units, ["exp_id", "cutoff"], "role", "ctr", "treatment", "control")
    return res.select("exp_id", F.col("cutoff").alias("day"), "n_a", "n_b", "mean_a", "mean_b",
                      "t", "df", "p_value")


def group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per experiment group, in all and with a defined CTR (0 for empty groups)."""
    counts = units_of(spark, data_dir).groupBy("exp_id", "exp_group").agg(
        F.count("*").alias("users"), F.count("ctr").alias("users_with_ctr"))
    groups = _arms(spark, data_dir).select("exp_id", "exp_group").distinct()
    return (groups.join(counts, ["exp_id", "exp_group"], "left")
            .fillna(0, ["users", "users_with_ctr"]))


GROUP_SIZES_SQL = UNITS_SQL + """
SELECT a.exp_id, a.exp_group, count(u.user_id) AS users,
       count(u.user_id) FILTER (WHERE u.views > 0) AS users_with_ctr
FROM (SELECT DISTINCT exp_id, exp_group FROM arms) a
LEFT JOIN units u USING (exp_id, exp_group) GROUP BY 1, 2
"""


def group_mean_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of per-user CTR for each experiment group with at least one unit."""
    return units_of(spark, data_dir).groupBy("exp_id", "exp_group").agg(
        F.avg("ctr").alias("mean_ctr"))


GROUP_MEAN_CTR_SQL = UNITS_SQL + """
SELECT exp_id, exp_group, avg(likes / NULLIF(views, 0)::DOUBLE) AS mean_ctr
FROM units GROUP BY 1, 2
"""


def _pooled(units: DataFrame, keys: list[str]) -> DataFrame:
    return units.groupBy(*keys).agg(F.sum("likes").alias("likes"),
                                    F.sum("views").alias("views")).withColumn(
        "pooled_ctr", F.try_divide(F.col("likes").cast("double"), F.col("views").cast("double")))


def pooled_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """All likes over all views of each experiment group's units."""
    return _pooled(units_of(spark, data_dir), ["exp_id", "exp_group"]).select(
        "exp_id", "exp_group", "likes", "views", "pooled_ctr")


POOLED_CTR_SQL = UNITS_SQL + """
SELECT exp_id, exp_group, sum(likes)::BIGINT AS likes, sum(views)::BIGINT AS views,
       sum(likes) / NULLIF(sum(views), 0)::DOUBLE AS pooled_ctr
FROM units GROUP BY 1, 2
"""


def _per_experiment(spark: SparkSession, data_dir: str, result: DataFrame,
                    count_cols: list[str]) -> DataFrame:
    ids = read_experiments(spark, data_dir).select("exp_id")
    return ids.join(result, "exp_id", "left").fillna(0, count_cols)


def welch_ttest_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch t-test of per-user CTR, treatment (a) against control (b), per experiment."""
    res = welch_test(units_of(spark, data_dir), ["exp_id"], "role", "ctr", "treatment", "control")
    return _per_experiment(spark, data_dir, res, ["n_a", "n_b"]).select(
        "exp_id", "n_a", "n_b", "mean_a", "mean_b", "t", "df", "p_value")


def mann_whitney_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mann-Whitney test of per-user CTR, treatment (a) against control (b), per experiment."""
    res = mann_whitney_test(units_of(spark, data_dir), ["exp_id"], "role", "ctr",
                            "treatment", "control")
    return _per_experiment(spark, data_dir, res, ["n_a", "n_b"]).select(
        "exp_id", "n_a", "n_b", "u", "z", "p_value")


def ctr_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Per-user CTR counts in ten equal-width bins shared by both groups of an experiment."""
    groups = _arms(spark, data_dir).select("exp_id", "exp_group").distinct()
    return shared_histogram(units_of(spark, data_dir), ["exp_id"], "ctr", bins,
                            group="exp_group", groups=groups, count_name="users")


CTR_HISTOGRAM_SQL = UNITS_SQL + """
, v AS (SELECT exp_id, exp_group, likes / NULLIF(views, 0)::DOUBLE AS x FROM units
        WHERE views > 0),
r AS (SELECT exp_id, min(x) AS lo, max(x) AS hi,
             CASE WHEN max(x) > min(x) THEN 10 ELSE 1 END AS nb FROM v GROUP BY 1),
g AS (SELECT DISTINCT a.exp_id, a.exp_group, r.lo, r.hi, r.nb, b.bin
      FROM arms a JOIN r USING (exp_id), LATERAL (SELECT range::INTEGER + 1 AS bin
                                                  FROM range(0, r.nb)) b),
e AS (SELECT *, lo + (bin - 1) * ((hi - lo) / nb) AS bin_lo,
             CASE WHEN bin = nb THEN hi ELSE lo + bin * ((hi - lo) / nb) END AS bin_hi FROM g)
SELECT e.exp_id, e.exp_group, e.bin, e.bin_lo, e.bin_hi,
       count(v.x) FILTER (WHERE v.x >= e.bin_lo AND (v.x < e.lo + e.bin * ((e.hi - e.lo) / e.nb)
                                                   OR e.bin = e.nb)) AS users
FROM e LEFT JOIN v ON v.exp_id = e.exp_id AND v.exp_group = e.exp_group
GROUP BY 1, 2, 3, 4, 5
"""


def _linearized(units: DataFrame) -> DataFrame:
    control = (units.where(F.col("role") == "control").groupBy("exp_id")
               .agg(F.try_divide(F.sum("likes").cast("double"), F.sum("views").cast("double"))
                    .alias("_c")))
    lin = F.col("likes") - F.when(F.col("views") == 0, F.lit(0.0)).otherwise(
        F.col("views") * F.col("_c"))
    return units.join(control, "exp_id", "left").withColumn("linearized_likes", lin).drop("_c")


def linearize_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """likes - views * (control group's pooled CTR) for every unit of every experiment."""
    return _linearized(cut_lineage(spark, units_of(spark, data_dir))).select(
        "exp_id", "exp_group", "user_id", "linearized_likes")


LINEARIZE_RATIO_SQL = UNITS_SQL + """
, c AS (SELECT exp_id, sum(likes) / NULLIF(sum(views), 0)::DOUBLE AS c
        FROM units WHERE role = 'control' GROUP BY 1)
SELECT exp_id, exp_group, user_id,
       likes - CASE WHEN views = 0 THEN 0.0 ELSE views * c END AS linearized_likes
FROM units LEFT JOIN c USING (exp_id)
"""


def _linearized_long(units: DataFrame) -> DataFrame:
    lin = _linearized(units)
    return lin.select("exp_id", "role", F.explode(F.array(
        F.struct(F.lit("ctr").alias("metric"), F.col("ctr").alias("value")),
        F.struct(F.lit("linearized_likes").alias("metric"),
                 F.col("linearized_likes").alias("value")))).alias("_m")).select(
        "exp_id", "role", "_m.metric", "_m.value")


def linearized_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch tests on raw CTR and on linearized likes, control (a) against treatment (b)."""
    units = cut_lineage(spark, units_of(spark, data_dir, F.col("kind") == "ab"))
    ab = read_experiments(spark, data_dir).where(F.col("kind") == "ab").select("exp_id")
    res = welch_test(_linearized_long(units), ["exp_id", "metric"], "role", "value",
                     "control", "treatment")
    grid = ab.withColumn("metric", F.explode(F.array(F.lit("ctr"), F.lit("linearized_likes"))))
    return grid.join(res, ["exp_id", "metric"], "left").fillna(0, ["n_a", "n_b"]).select(
        "exp_id", "metric", "n_a", "n_b", "mean_a", "mean_b", "t", "df", "p_value")


def experiment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per experiment: units, pooled CTRs and the three tests' p-values."""
    units = cut_lineage(spark, units_of(spark, data_dir))
    pooled = _pooled(units, ["exp_id", "role"]).groupBy("exp_id").agg(
        F.max(F.when(F.col("role") == "control", F.col("pooled_ctr"))).alias("ctr_control"),
        F.max(F.when(F.col("role") == "treatment", F.col("pooled_ctr"))).alias("ctr_treatment"))
    sizes = units.groupBy("exp_id").agg(
        F.count_if(F.col("role") == "control").alias("users_control"),
        F.count_if(F.col("role") == "treatment").alias("users_treatment"))
    welch = welch_test(units, ["exp_id"], "role", "ctr", "treatment", "control").select(
        "exp_id", F.col("p_value").alias("p_welch"))
    mw = mann_whitney_test(units, ["exp_id"], "role", "ctr", "treatment", "control").select(
        "exp_id", F.col("p_value").alias("p_mann_whitney"))
    lin = welch_test(_linearized(units), ["exp_id"], "role", "linearized_likes",
                     "control", "treatment").select("exp_id", F.col("p_value").alias("p_linearized"))
    out = _registry(spark, data_dir)
    for part in (sizes, pooled, welch, mw, lin):
        out = out.join(part, "exp_id", "left")
    return out.fillna(0, ["users_control", "users_treatment"]).select(
        "exp_id", "name", "kind", "users_control", "users_treatment", "ctr_control",
        "ctr_treatment", "p_welch", "p_mann_whitney", "p_linearized")


def _bootstrap(units: DataFrame, replicates: int, seed: int) -> DataFrame:
    return poisson_bootstrap(units, ["exp_id", "exp_group"], replicates=replicates, seed=seed)


def poisson_bootstrap_ctr(spark: SparkSession, data_dir: str,
                          replicates: int = BOOTSTRAP_REPLICATES,
                          seed: int = BOOTSTRAP_SEED) -> DataFrame:
    """Poisson-bootstrap replicates of each experiment group's pooled CTR."""
    return _bootstrap(units_of(spark, data_dir), replicates, seed)


def bootstrap_ctr_interval(spark: SparkSession, data_dir: str,
                           replicates: int = BOOTSTRAP_REPLICATES,
                           seed: int = BOOTSTRAP_SEED, level: float = 0.95) -> DataFrame:
    """Percentile interval of the treatment-minus-control pooled CTR difference."""
    units = cut_lineage(spark, units_of(spark, data_dir))
    roles = _arms(spark, data_dir).select("exp_id", "exp_group", "role")
    reps = _bootstrap(units, replicates, seed).join(roles, ["exp_id", "exp_group"])
    diffs = reps.groupBy("exp_id", "replicate").agg(
        (F.max(F.when(F.col("role") == "treatment", F.col("ctr")))
         - F.max(F.when(F.col("role") == "control", F.col("ctr")))).alias("diff")
    ).where(F.col("diff").isNotNull())
    tail = (1 - level) / 2
    interval = diffs.groupBy("exp_id").agg(
        F.percentile("diff", F.array(F.lit(tail), F.lit(1 - tail))).alias("_q"),
        F.count("*").alias("replicates"))
    pooled = _pooled(units, ["exp_id", "role"]).groupBy("exp_id").agg(
        (F.max(F.when(F.col("role") == "treatment", F.col("pooled_ctr")))
         - F.max(F.when(F.col("role") == "control", F.col("pooled_ctr")))).alias("point"))
    out = read_experiments(spark, data_dir).select("exp_id").join(pooled, "exp_id", "left") \
        .join(interval, "exp_id", "left")
    return out.select("exp_id", "point", F.col("_q")[0].alias("lo"), F.col("_q")[1].alias("hi"),
                      F.coalesce(F.col("replicates"), F.lit(0)).alias("replicates"))


def bootstrap_ctr_histogram(spark: SparkSession, data_dir: str,
                            replicates: int = BOOTSTRAP_REPLICATES, seed: int = BOOTSTRAP_SEED,
                            bins: int = 10) -> DataFrame:
    """Bootstrap replicates of both groups of each experiment on ten shared bins."""
    reps = _bootstrap(units_of(spark, data_dir), replicates, seed)
    return shared_histogram(reps, ["exp_id"], "ctr", bins, group="exp_group",
                            count_name="replicates")


def _aa_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return units_of(spark, data_dir, F.col("kind") == "aa").where(F.col("ctr").isNotNull())


def _draws(spark: SparkSession, data_dir: str, rounds: int, size: int, seed: int) -> DataFrame:
    return draws_with_replacement(_aa_units(spark, data_dir), ["exp_id", "exp_group"],
                                  rounds, size, seed=seed)


def aa_resample_draws(spark: SparkSession, data_dir: str, rounds: int = AA_ROUNDS,
                      size: int = AA_SIZE, seed: int = AA_SEED) -> DataFrame:
    """Per A/A experiment and group: rounds of ``size`` users drawn with replacement."""
    return _draws(spark, data_dir, rounds, size, seed).select(
        "exp_id", "round", "exp_group", "draw", "user_id", "ctr")


def _aa_pvalues(spark: SparkSession, data_dir: str, rounds: int, size: int,
                seed: int) -> DataFrame:
    draws = _draws(spark, data_dir, rounds, size, seed)
    return welch_test(draws, ["exp_id", "round"], "role", "ctr", "control", "treatment").select(
        "exp_id", "round", "t", "p_value")


def aa_pvalues(spark: SparkSession, data_dir: str, rounds: int = AA_ROUNDS,
               size: int = AA_SIZE, seed: int = AA_SEED) -> DataFrame:
    """Welch p-values of simulated A/A comparisons, control (a) against treatment (b)."""
    return _aa_pvalues(spark, data_dir, rounds, size, seed)


def pvalue_histogram(spark: SparkSession, data_dir: str, rounds: int = AA_ROUNDS,
                     size: int = AA_SIZE, seed: int = AA_SEED, bins: int = 10) -> DataFrame:
    """The A/A p-values of each A/A experiment in ten equal bins over their range."""
    pv = _aa_pvalues(spark, data_dir, rounds, size, seed)
    return shared_histogram(pv, ["exp_id"], "p_value", bins, count_name="pvalues")


def _tables(spark: SparkSession, data_dir: str) -> str:
    return job_dir(spark, "tables", table_path(data_dir, "feed_actions"))


def aa_test(spark: SparkSession, data_dir: str, rounds: int = AA_ROUNDS, size: int = AA_SIZE,
            alpha: float = ALPHA, seed: int = AA_SEED, histogram_dir: str | None = None) -> DataFrame:
    """Share of simulated A/A Welch tests with p <= alpha; writes the p-value histogram."""
    pv = cut_lineage(spark, _aa_pvalues(spark, data_dir, rounds, size, seed))
    hist = shared_histogram(pv, ["exp_id"], "p_value", 10, count_name="pvalues")
    overwrite_partitions(hist, histogram_dir or f"{_tables(spark, data_dir)}/aa_pvalue_histogram",
                         ["exp_id"])
    valid = F.col("p_value").isNotNull()
    return pv.groupBy("exp_id").agg(
        F.count_if(valid).alias("rounds"),
        F.lit(size).cast("int").alias("size"),
        F.try_divide(F.count_if(valid & (F.col("p_value") <= F.lit(alpha))).cast("double"),
                     F.count_if(valid).cast("double")).alias("false_positive_rate"))


def ab_test(spark: SparkSession, data_dir: str, exp_id: int = AB_EXPERIMENT,
            replicates: int = BOOTSTRAP_REPLICATES, seed: int = BOOTSTRAP_SEED,
            output_dir: str | None = None) -> DataFrame:
    """A/B analysis of one experiment: Welch and Mann-Whitney rows, plus bootstrap and histograms.

    Writes the bootstrap replicates and the per-group CTR histogram (shared bins) beside the
    result, under ``output_dir`` (by default the session's work folder).
    """
    units = cut_lineage(spark, units_of(spark, data_dir, F.col("exp_id") == F.lit(exp_id)))
    welch = welch_test(units, ["exp_id"], "role", "ctr", "treatment", "control")
    mw = mann_whitney_test(units, ["exp_id"], "role", "ctr", "treatment", "control")
    means = welch.select("exp_id", "mean_a", "mean_b")
    enough = (F.col("n_a") >= 2) & (F.col("n_b") >= 2)
    rows = (welch.select(F.lit("welch").alias("method"), "n_a", "n_b", "mean_a", "mean_b",
                         F.when(enough, F.col("t")).alias("statistic"),
                         F.when(enough, F.col("p_value")).alias("p_value"))
            .unionByName(mw.join(means, "exp_id").select(
                F.lit("mann_whitney").alias("method"), "n_a", "n_b", "mean_a", "mean_b",
                F.when(enough, F.col("u")).alias("statistic"),
                F.when(enough, F.col("p_value")).alias("p_value"))))
    base = output_dir or f"{_tables(spark, data_dir)}/ab_test"
    overwrite_partitions(_bootstrap(units, replicates, seed), f"{base}/bootstrap", ["exp_id"])
    groups = _arms(spark, data_dir).where(F.col("exp_id") == F.lit(exp_id)).select(
        "exp_id", "exp_group").distinct()
    overwrite_partitions(shared_histogram(units, ["exp_id"], "ctr", 10, group="exp_group",
                                          groups=groups, count_name="users"),
                         f"{base}/ctr_histogram", ["exp_id"])
    return rows


def _student_p_sql(t: str, df: str, steps: int = 20000) -> str:
    """Two-sided Student-t p-value as a correlated SQL subquery (Simpson's rule, used in tests).

    ``p = 2 / B(df/2, 1/2) * integral over [c, 1] of (1 - s^2)^(df/2 - 1) ds`` with
    ``c = |t| / sqrt(df + t^2)``; the substitution keeps the integrand smooth.
    """
    c = f"(abs({t}) / sqrt({df} + {t} * {t}))"
    return f"""CASE WHEN {t} IS NULL OR {df} IS NULL THEN NULL ELSE (
  SELECT least(1.0, 2.0 / exp(lgamma({df} / 2) + lgamma(0.5) - lgamma({df} / 2 + 0.5))
         * ((1 - {c}) / {steps}) / 3
         * sum(w * pow(greatest(0.0, 1 - s * s), {df} / 2 - 1)))
  FROM (SELECT CASE WHEN i = 0 OR i = {steps} THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END AS w,
               {c} + i * (1 - {c}) / {steps} AS s
        FROM range(0, {steps} + 1) r(i))) END"""


def few_units_p_sql(t: str, df: str, steps: int = 20000) -> str:
    """As ``_student_p_sql``, but also right below two degrees of freedom, where that integrand has a pole.

    ``p = 2 / B(df/2, 1/2) * integral over [0, atan(sqrt(df) / |t|)] of sin(x)^(df - 1) dx``; with
    ``x = v^4`` the integrand is smooth for any df from 1.
    """
    end = f"pow(atan2(sqrt({df}), abs({t})), 0.25)"
    return f"""CASE WHEN {t} IS NULL OR {df} IS NULL THEN NULL ELSE (
  SELECT least(1.0, 2.0 / exp(lgamma({df} / 2) + lgamma(0.5) - lgamma({df} / 2 + 0.5))
         * ({end} / {steps}) / 3 * sum(w * 4 * pow(v, 3) * pow(sin(pow(v, 4)), {df} - 1)))
  FROM (SELECT CASE WHEN i = 0 OR i = {steps} THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END AS w,
               i * {end} / {steps} AS v
        FROM range(0, {steps} + 1) r(i))) END"""


def _normal_p_sql(z: str, steps: int = 20000, span: float = 12.0) -> str:
    """``min(1, erfc(z / sqrt 2))`` as a correlated SQL subquery (Simpson's rule, used in tests)."""
    lo = f"({z} / sqrt(2.0))"
    return f"""CASE WHEN {z} IS NULL THEN NULL ELSE (
  SELECT least(1.0, 2.0 / sqrt(pi()) * ({span} / {steps}) / 3 * sum(w * exp(-x * x)))
  FROM (SELECT CASE WHEN i = 0 OR i = {steps} THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END AS w,
               {lo} + i * {span} / {steps} AS x
        FROM range(0, {steps} + 1) r(i))) END"""


def welch_sql(source: str, keys: str, a: str, b: str, p_value=_student_p_sql) -> str:
    """Welch summary per key over ``source`` (columns keys, arm, v)."""
    return f"""
SELECT {keys}, n_a, n_b, mean_a, mean_b, t, df, {p_value('t', 'df')} AS p_value
FROM (
  SELECT *, CASE WHEN ok THEN (mean_a - mean_b) / sqrt(var_a / n_a + var_b / n_b) END AS t,
         CASE WHEN ok THEN pow(var_a / n_a + var_b / n_b, 2)
              / (pow(var_a / n_a, 2) / (n_a - 1) + pow(var_b / n_b, 2) / (n_b - 1)) END AS df
  FROM (
    SELECT *, n_a >= 2 AND n_b >= 2 AND NOT (var_a = 0 AND var_b = 0) AS ok
    FROM (
      SELECT {keys},
             count(v) FILTER (WHERE arm = '{a}') AS n_a, count(v) FILTER (WHERE arm = '{b}') AS n_b,
             avg(v) FILTER (WHERE arm = '{a}') AS mean_a, avg(v) FILTER (WHERE arm = '{b}') AS mean_b,
             var_samp(v) FILTER (WHERE arm = '{a}') AS var_a,
             var_samp(v) FILTER (WHERE arm = '{b}') AS var_b
      FROM {source} GROUP BY ALL)))
"""


_CTR_VALUES_SQL = """(SELECT exp_id, role AS arm, likes / NULLIF(views, 0)::DOUBLE AS v FROM units)"""

_MANN_WHITNEY_SQL = ("""
SELECT exp_id, n_a, n_b, u, z, {p} AS p_value
FROM (
  SELECT *, CASE WHEN ok THEN (greatest(u, n_a * n_b - u) - n_a * n_b / 2.0 - 0.5) / sqrt(s2) END AS z
  FROM (
    SELECT exp_id, n_a, n_b, CASE WHEN n_a > 0 AND n_b > 0 AND s2 > 0 THEN u END AS u, s2,
           n_a > 0 AND n_b > 0 AND s2 > 0 AS ok
    FROM (
      SELECT exp_id, n_a, n_b, r_a - n_a * (n_a + 1) / 2.0 AS u,
             n_a * n_b / 12.0 * (n_a + n_b + 1 - ties / ((n_a + n_b) * (n_a + n_b - 1.0))) AS s2
      FROM (
        SELECT exp_id, count(*) FILTER (WHERE arm = 'treatment') AS n_a,
               count(*) FILTER (WHERE arm = 'control') AS n_b,
               sum(mid) FILTER (WHERE arm = 'treatment') AS r_a,
               sum(c * c - 1.0) AS ties
        FROM (
          SELECT exp_id, arm, v,
                 rank() OVER (PARTITION BY exp_id ORDER BY v)
                   + (count(*) OVER (PARTITION BY exp_id, v) - 1) / 2.0 AS mid,
                 count(*) OVER (PARTITION BY exp_id, v)::DOUBLE AS c
          FROM """ + _CTR_VALUES_SQL + """ WHERE v IS NOT NULL)
        GROUP BY 1))))
""").replace("{p}", _normal_p_sql("z"))

WELCH_TTEST_CTR_SQL = UNITS_SQL + """
, w AS (""" + welch_sql(_CTR_VALUES_SQL, "exp_id", "treatment", "control") + """)
SELECT e.exp_id, coalesce(n_a, 0) AS n_a, coalesce(n_b, 0) AS n_b, mean_a, mean_b, t, df, p_value
FROM experiments e LEFT JOIN w USING (exp_id)
"""

MANN_WHITNEY_CTR_SQL = UNITS_SQL + """
, m AS (""" + _MANN_WHITNEY_SQL + """)
SELECT e.exp_id, coalesce(n_a, 0) AS n_a, coalesce(n_b, 0) AS n_b, u, z, p_value
FROM experiments e LEFT JOIN m USING (exp_id)
"""

_LINEARIZED_VALUES_SQL = """(
  SELECT exp_id, 'ctr' AS metric, role AS arm, likes / NULLIF(views, 0)::DOUBLE AS v FROM units
  UNION ALL
  SELECT u.exp_id, 'linearized_likes', u.role,
         u.likes - CASE WHEN u.views = 0 THEN 0.0 ELSE u.views * c.c END
  FROM units u LEFT JOIN (SELECT exp_id, sum(likes) / NULLIF(sum(views), 0)::DOUBLE AS c
                          FROM units WHERE role = 'control' GROUP BY 1) c USING (exp_id))"""

LINEARIZED_TEST_SQL = UNITS_SQL + """
, w AS (""" + welch_sql(_LINEARIZED_VALUES_SQL, "exp_id, metric", "control", "treatment") + """)
SELECT g.exp_id, g.metric, coalesce(n_a, 0) AS n_a, coalesce(n_b, 0) AS n_b, mean_a, mean_b,
       t, df, p_value
FROM (SELECT exp_id, m.metric FROM experiments,
      (VALUES ('ctr'), ('linearized_likes')) m(metric) WHERE kind = 'ab') g
LEFT JOIN w USING (exp_id, metric)
"""

EXPERIMENT_SCORECARD_SQL = UNITS_SQL + """
, w AS (""" + welch_sql(_CTR_VALUES_SQL, "exp_id", "treatment", "control") + """),
m AS (""" + _MANN_WHITNEY_SQL + """),
l AS (""" + welch_sql("(SELECT * FROM " + _LINEARIZED_VALUES_SQL
                       + " WHERE metric = 'linearized_likes')", "exp_id", "control", "treatment") + """),
g AS (SELECT exp_id, count(*) FILTER (WHERE role = 'control') AS users_control,
             count(*) FILTER (WHERE role = 'treatment') AS users_treatment,
             sum(likes) FILTER (WHERE role = 'control')
               / NULLIF(sum(views) FILTER (WHERE role = 'control'), 0)::DOUBLE AS ctr_control,
             sum(likes) FILTER (WHERE role = 'treatment')
               / NULLIF(sum(views) FILTER (WHERE role = 'treatment'), 0)::DOUBLE AS ctr_treatment
      FROM units GROUP BY 1)
SELECT e.exp_id, e.name, e.kind, coalesce(users_control, 0) AS users_control,
       coalesce(users_treatment, 0) AS users_treatment, ctr_control, ctr_treatment,
       w.p_value AS p_welch, m.p_value AS p_mann_whitney, l.p_value AS p_linearized
FROM experiments e LEFT JOIN g USING (exp_id) LEFT JOIN w USING (exp_id)
LEFT JOIN m USING (exp_id) LEFT JOIN l USING (exp_id)
"""

AB_TEST_SQL = UNITS_SQL + """
, w AS (""" + welch_sql(_CTR_VALUES_SQL, "exp_id", "treatment", "control") + """),
m AS (""" + _MANN_WHITNEY_SQL + """)
SELECT 'welch' AS method, n_a, n_b, mean_a, mean_b,
       CASE WHEN n_a >= 2 AND n_b >= 2 THEN t END AS statistic,
       CASE WHEN n_a >= 2 AND n_b >= 2 THEN p_value END AS p_value
FROM w WHERE exp_id = 4102
UNION ALL
SELECT 'mann_whitney', m.n_a, m.n_b, w.mean_a, w.mean_b,
       CASE WHEN m.n_a >= 2 AND m.n_b >= 2 THEN m.u END,
       CASE WHEN m.n_a >= 2 AND m.n_b >= 2 THEN m.p_value END
FROM m JOIN w USING (exp_id) WHERE exp_id = 4102
"""


EXPERIMENT_SEQUENTIAL_WELCH_SQL = ARMS_SQL + """,
cut AS (SELECT exp_id, CAST(d AS DATE) AS cutoff FROM experiments,
        generate_series(start_date, end_date, INTERVAL 1 DAY) g(d)),
units AS (
  SELECT a.exp_id, c.cutoff, a.role, f.user_id,
         count(*) FILTER (WHERE f.action = 'like') AS likes,
         count(*) FILTER (WHERE f.action = 'view') AS views
  FROM feed_actions f JOIN arms a ON f.exp_group = a.exp_group
   AND CAST(timezone('UTC', f.time) AS DATE) BETWEEN a.start_date AND a.end_date
  JOIN cut c ON c.exp_id = a.exp_id AND CAST(timezone('UTC', f.time) AS DATE) <= c.cutoff
  GROUP BY 1, 2, 3, 4, a.exp_group)
""" + welch_sql("(SELECT exp_id, cutoff AS day, role AS arm, likes / NULLIF(views, 0)::DOUBLE AS v "
                 "FROM units)", "exp_id, day", "treatment", "control")
