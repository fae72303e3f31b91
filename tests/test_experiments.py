"""Experiment analysis: units, known-answer statistics, brute-force comparisons, resampling."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from feedscope.plans import experiments as ex
from tests.conftest import assert_same_rows, duckdb_rows, utc, write_tables

CASES = [
    (ex.user_experiment_metrics, ex.USER_EXPERIMENT_METRICS_SQL),
    (ex.group_sizes, ex.GROUP_SIZES_SQL),
    (ex.group_mean_ctr, ex.GROUP_MEAN_CTR_SQL),
    (ex.pooled_ctr, ex.POOLED_CTR_SQL),
    (ex.linearize_ratio, ex.LINEARIZE_RATIO_SQL),
    (ex.experiment_daily_ctr, ex.EXPERIMENT_DAILY_CTR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "mid"])
def test_matches_sql(spark, job, sql, which, odd_dir, sf_mid):
    data_dir = odd_dir if which == "odd" else sf_mid
    assert_same_rows(job(spark, data_dir), duckdb_rows(data_dir, sql))


CONTROL = [(1, 10), (2, 10), (4, 20), (3, 10), (10, 40)]
TREATMENT = [(2, 10), (6, 20), (4, 10), (5, 10), (3, 30)]


def _known_data(spark, extra_control=()):
    # Made-up users: each (likes, views) pair becomes one user's feed rows in group 1 or 2.
    feed, uid = [], 100
    start = utc("2026-03-10 12:00:00")
    for group, pairs in ((1, list(CONTROL) + list(extra_control)), (2, TREATMENT)):
        for likes, views in pairs:
            uid += 1
            for i in range(views):
                feed.append((uid, 1, "view", start + dt.timedelta(seconds=i), 1, 30, "iOS", group))
            for i in range(likes):
                feed.append((uid, 1, "like", start + dt.timedelta(seconds=i), 1, 30, "iOS", group))
    exps = [(1, "known", "ab", dt.date(2026, 3, 9), dt.date(2026, 3, 15), 1, 2, "ctr", None)]
    return write_tables(spark, {"feed_actions": feed, "experiments": exps})


def test_known_statistics(spark):
    data_dir = _known_data(spark)
    means = {r.exp_group: r.mean_ctr for r in ex.group_mean_ctr(spark, data_dir).collect()}
    assert means[1] == pytest.approx(0.21) and means[2] == pytest.approx(0.30)
    pooled = {r.exp_group: r.pooled_ctr for r in ex.pooled_ctr(spark, data_dir).collect()}
    assert pooled[1] == pytest.approx(0.222222, abs=1e-6) and pooled[2] == pytest.approx(0.25)
    w = ex.welch_ttest_ctr(spark, data_dir).first()
    assert (w.t, w.df, w.p_value) == pytest.approx((1.152332, 5.678749, 0.295375), abs=1e-6)
    m = ex.mann_whitney_ctr(spark, data_dir).first()
    assert m.u == 17 and m.z == pytest.approx(0.851192, abs=1e-6)
    assert m.p_value == pytest.approx(0.394663, abs=1e-6)
    lin = {r.metric: r for r in ex.linearized_test(spark, data_dir).collect()}
    ll = lin["linearized_likes"]
    assert ll.mean_a == pytest.approx(0.0, abs=1e-12)
    assert ll.mean_b == pytest.approx(0.444444, abs=1e-6)
    assert (ll.t, ll.df, ll.p_value) == pytest.approx((-0.366679, 5.089080, 0.728611), abs=1e-6)


def test_zero_view_user_leaves_ctr_tests(spark):
    data_dir = _known_data(spark, extra_control=[(1, 0)])
    w = ex.welch_ttest_ctr(spark, data_dir).first()
    assert w.p_value == pytest.approx(0.295375, abs=1e-6) and w.n_b == 5
    m = ex.mann_whitney_ctr(spark, data_dir).first()
    assert m.u == 17
    pooled = {r.exp_group: (r.likes, r.views) for r in ex.pooled_ctr(spark, data_dir).collect()}
    assert pooled[1] == (21, 90)
    sizes = {r.exp_group: (r.users, r.users_with_ctr) for r in ex.group_sizes(spark, data_dir).collect()}
    assert sizes[1] == (6, 5)


def _units_pd(spark, data_dir):
    return ex.units_of(spark, data_dir).toPandas()


def _welch_np(a, b):
    va, vb = a.var(ddof=1), b.var(ddof=1)
    ea, eb = va / len(a), vb / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(ea + eb)
    df = (ea + eb) ** 2 / (ea ** 2 / (len(a) - 1) + eb ** 2 / (len(b) - 1))
    return t, df


def _mw_np(a, b):
    allv = np.concatenate([a, b])
    ranks = pd.Series(allv).rank(method="average").to_numpy()
    u = ranks[: len(a)].sum() - len(a) * (len(a) + 1) / 2
    _, counts = np.unique(allv, return_counts=True)
    n = len(allv)
    sigma = math.sqrt(len(a) * len(b) / 12 * (n + 1 - (counts.astype(float) ** 3 - counts).sum() / (n * (n - 1))))
    z = (max(u, len(a) * len(b) - u) - len(a) * len(b) / 2 - 0.5) / sigma
    return u, z, min(1.0, math.erfc(z / math.sqrt(2)))


def _betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta by Lentz's continued fraction (independent of Spark)."""
    if x <= 0 or x >= 1:
        return 0.0 if x <= 0 else 1.0
    if x > (a + 1) / (a + b + 2):
        return 1.0 - _betainc(b, a, 1 - x)
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                     + a * math.log(x) + b * math.log(1 - x)) / a
    tiny = 1e-300
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1)
    d = 1.0 / (d if abs(d) > tiny else tiny)
    f = d
    for m in range(1, 10_000):
        for num in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
                    -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1.0 + num * d
            d = 1.0 / (d if abs(d) > tiny else tiny)
            c = 1.0 + num / c
            c = c if abs(c) > tiny else tiny
            f *= c * d
        if abs(c * d - 1.0) < 1e-15:
            break
    return front * f


def test_student_tail_matches_continued_fraction():
    assert _betainc(5.0, 0.5, 10 / (10 + 2.228138851986 ** 2)) == pytest.approx(0.05, abs=1e-9)


def test_tests_match_brute_force(spark, sf_mid):
    units = _units_pd(spark, sf_mid)
    welch = {r.exp_id: r for r in ex.welch_ttest_ctr(spark, sf_mid).collect()}
    mw = {r.exp_id: r for r in ex.mann_whitney_ctr(spark, sf_mid).collect()}
    for exp_id, g in units.groupby("exp_id"):
        a = g[(g.role == "treatment") & g.ctr.notna()].ctr.to_numpy()
        b = g[(g.role == "control") & g.ctr.notna()].ctr.to_numpy()
        t, df = _welch_np(a, b)
        assert welch[exp_id].t == pytest.approx(t, rel=1e-9)
        assert welch[exp_id].df == pytest.approx(df, rel=1e-9)
        p = _betainc(df / 2, 0.5, df / (df + t * t))
        assert welch[exp_id].p_value == pytest.approx(p, rel=1e-8, abs=1e-12)
        u, z, p = _mw_np(a, b)
        assert mw[exp_id].u == pytest.approx(u)
        assert mw[exp_id].z == pytest.approx(z, rel=1e-9)
        assert mw[exp_id].p_value == pytest.approx(p, rel=1e-7)


def test_mann_whitney_buckets_do_not_change_ranks(spark, sf_mid):
    from feedscope.operators.significance import mann_whitney_test

    units = ex.units_of(spark, sf_mid)
    one = {r.exp_id: r.u for r in mann_whitney_test(units, ["exp_id"], "role", "ctr",
                                                       "treatment", "control", buckets=1).collect()}
    many = {r.exp_id: r.u for r in mann_whitney_test(units, ["exp_id"], "role", "ctr",
                                                        "treatment", "control", buckets=37).collect()}
    assert one == pytest.approx(many)
    swapped = {r.exp_id: (r.u, r.n_a * r.n_b) for r in mann_whitney_test(
        units, ["exp_id"], "role", "ctr", "control", "treatment").collect()}
    for k, u in one.items():
        assert u + swapped[k][0] == pytest.approx(swapped[k][1])


def test_ctr_histogram_brute_force(spark, odd_dir):
    units = _units_pd(spark, odd_dir)
    hist = ex.ctr_histogram(spark, odd_dir).toPandas()
    for exp_id, g in units.groupby("exp_id"):
        vals = g[g.ctr.notna()]
        lo, hi = vals.ctr.min(), vals.ctr.max()
        w = (hi - lo) / 10
        for grp, gg in vals.groupby("exp_group"):
            counts = np.zeros(10, dtype=int)
            for x in gg.ctr:
                k = 10 if x >= hi else next(k for k in range(1, 11) if x < lo + k * w)
                counts[k - 1] += 1
            got = hist[(hist.exp_id == exp_id) & (hist.exp_group == grp)].sort_values("bin")
            assert list(got.users) == list(counts)
    assert hist.groupby("exp_id").size().eq(20).all()


def test_bootstrap_matches_exact_distribution(spark, sf_mid):
    reps = ex.poisson_bootstrap_ctr(spark, sf_mid, replicates=400).toPandas()
    units = _units_pd(spark, sf_mid)
    rng = np.random.default_rng(1)
    for (exp_id, grp), g in units.groupby(["exp_id", "exp_group"]):
        w = rng.poisson(1.0, size=(4000, len(g)))
        ref = (w @ g.likes.to_numpy()) / (w @ g.views.to_numpy())
        got = reps[(reps.exp_id == exp_id) & (reps.exp_group == grp)].ctr
        assert len(got) == 400
        assert got.mean() == pytest.approx(ref.mean(), rel=0.05)
        assert got.std() == pytest.approx(ref.std(), rel=0.2)


def test_bootstrap_interval_point_exact(spark, sf_mid):
    rows = {r.exp_id: r for r in ex.bootstrap_ctr_interval(spark, sf_mid, replicates=200).collect()}
    pooled = {(r.exp_id, r.exp_group): r.pooled_ctr for r in ex.pooled_ctr(spark, sf_mid).collect()}
    exps = {r.exp_id: r for r in spark.read.parquet(f"{sf_mid}/experiments.parquet").collect()}
    for exp_id, r in rows.items():
        e = exps[exp_id]
        assert r.point == pytest.approx(pooled[(exp_id, e.treatment_group)]
                                        - pooled[(exp_id, e.control_group)], rel=1e-12)
        assert r.lo <= r.point <= r.hi and r.replicates == 200


def test_aa_draws_exact_counts_and_uniform(spark, sf_mid):
    draws = ex.aa_resample_draws(spark, sf_mid, rounds=200, size=50).toPandas()
    units = _units_pd(spark, sf_mid)
    aa = {r.exp_id for r in spark.read.parquet(f"{sf_mid}/experiments.parquet").collect() if r.kind == "aa"}
    assert set(draws.exp_id) == aa
    for (exp_id, grp), g in draws.groupby(["exp_id", "exp_group"]):
        assert len(g) == 200 * 50
        assert g.groupby("round").draw.nunique().eq(50).all()
        eligible = units[(units.exp_id == exp_id) & (units.exp_group == grp) & units.ctr.notna()]
        assert set(g.user_id) <= set(eligible.user_id)
        freq = g.user_id.value_counts().reindex(eligible.user_id, fill_value=0).to_numpy()
        expected = len(g) / len(eligible)
        chi2 = ((freq - expected) ** 2 / expected).sum()
        dof = len(eligible) - 1
        assert chi2 < dof + 5 * math.sqrt(2 * dof)


def test_aa_test_rate_and_histogram(spark, sf_mid, tmp_path):
    rows = ex.aa_test(spark, sf_mid, rounds=300, histogram_dir=str(tmp_path / "h")).collect()
    for r in rows:
        assert r.rounds == 300 and r.size == 500 and 0 <= r.false_positive_rate <= 1
    hist = spark.read.parquet(str(tmp_path / "h")).groupBy("exp_id").sum("pvalues").collect()
    assert {h[1] for h in hist} == {300}


def test_ab_test_rows(spark, sf_mid, tmp_path):
    rows = {r.method: r for r in ex.ab_test(spark, sf_mid, replicates=50,
                                             output_dir=str(tmp_path / "ab")).collect()}
    w = {r.exp_id: r for r in ex.welch_ttest_ctr(spark, sf_mid).collect()}[4102]
    m = {r.exp_id: r for r in ex.mann_whitney_ctr(spark, sf_mid).collect()}[4102]
    assert rows["welch"].statistic == pytest.approx(w.t) and rows["welch"].p_value == pytest.approx(w.p_value)
    assert rows["mann_whitney"].statistic == pytest.approx(m.u)
    assert spark.read.parquet(str(tmp_path / "ab" / "bootstrap")).count() == 100


def test_scorecard_consistent(spark, sf_mid):
    card = {r.exp_id: r for r in ex.experiment_scorecard(spark, sf_mid).collect()}
    w = {r.exp_id: r.p_value for r in ex.welch_ttest_ctr(spark, sf_mid).collect()}
    assert set(card) == set(w)
    for k, r in card.items():
        assert r.p_welch == pytest.approx(w[k])


def test_pooled_cells_keep_the_bootstrap_distribution(spark):
    from feedscope.operators.resampling import poisson_bootstrap

    # Made-up units: one big cell of 600 identical users and a tail of distinct ones.
    rows = [(1, 1, i, 0, 1) for i in range(600)] + [(1, 1, 1000 + i, i % 4, 3 + i % 5)
                                                     for i in range(300)]
    units = spark.createDataFrame(rows, "exp_id long, exp_group int, user_id long, likes long, views long")
    drawn = poisson_bootstrap(units, ["exp_id", "exp_group"], replicates=1500).collect()
    again = poisson_bootstrap(units.repartition(5), ["exp_id", "exp_group"], replicates=1500)
    assert sorted(drawn) == sorted(again.collect())
    got = np.array([r.ctr for r in drawn])
    likes = np.array([r[3] for r in rows], dtype=float)
    views = np.array([r[4] for r in rows], dtype=float)
    w = np.random.default_rng(3).poisson(1.0, size=(6000, len(rows)))
    ref = (w @ likes) / (w @ views)
    assert got.mean() == pytest.approx(ref.mean(), rel=0.02)
    assert got.std() == pytest.approx(ref.std(), rel=0.1)


TEST_CASES = [
    (ex.welch_ttest_ctr, ex.WELCH_TTEST_CTR_SQL),
    (ex.mann_whitney_ctr, ex.MANN_WHITNEY_CTR_SQL),
    (ex.linearized_test, ex.LINEARIZED_TEST_SQL),
    (ex.experiment_scorecard, ex.EXPERIMENT_SCORECARD_SQL),
    (ex.experiment_sequential_welch, ex.EXPERIMENT_SEQUENTIAL_WELCH_SQL),
]


@pytest.mark.parametrize("job,sql", TEST_CASES, ids=[c[0].__name__ for c in TEST_CASES])
@pytest.mark.parametrize("which", ["odd", "mid"])
def test_statistics_match_sql(spark, job, sql, which, odd_dir, sf_mid):
    data_dir = odd_dir if which == "odd" else sf_mid
    assert_same_rows(job(spark, data_dir), duckdb_rows(data_dir, sql))


def test_ab_test_matches_sql(spark, sf_mid, tmp_path):
    got = ex.ab_test(spark, sf_mid, replicates=20, output_dir=str(tmp_path / "ab"))
    assert_same_rows(got, duckdb_rows(sf_mid, ex.AB_TEST_SQL))


def test_draws_without_broadcast_equal_broadcast(spark, sf_mid, monkeypatch):
    from feedscope.operators import resampling

    small = ex.aa_resample_draws(spark, sf_mid, rounds=20, size=30).collect()
    monkeypatch.setattr(resampling, "UNIT_BROADCAST_ROWS", 0)
    shuffled = ex.aa_resample_draws(spark, sf_mid, rounds=20, size=30).collect()
    assert sorted(map(tuple, small)) == sorted(map(tuple, shuffled))


def test_mann_whitney_without_broadcast(spark, sf_mid, monkeypatch):
    from feedscope.operators import significance

    before = {r.exp_id: r.u for r in ex.mann_whitney_ctr(spark, sf_mid).collect()}
    monkeypatch.setattr(significance, "KEY_BROADCAST_ROWS", 0)
    after = {r.exp_id: r.u for r in ex.mann_whitney_ctr(spark, sf_mid).collect()}
    assert before == after


def test_sequential_last_day_equals_final_test(spark, sf_mid):
    seq = ex.experiment_sequential_welch(spark, sf_mid)
    ends = {r.exp_id: r.end_date for r in spark.read.parquet(f"{sf_mid}/experiments.parquet").collect()}
    final = {r.exp_id: r for r in ex.welch_ttest_ctr(spark, sf_mid).collect()}
    for r in seq.collect():
        if r.day == ends[r.exp_id]:
            assert (r.n_a, r.n_b) == (final[r.exp_id].n_a, final[r.exp_id].n_b)
            assert r.p_value == pytest.approx(final[r.exp_id].p_value, rel=1e-9)


@pytest.mark.parametrize("buckets", [1, 7, 1024])
def test_number_units_is_dense(spark, buckets):
    from feedscope.operators.resampling import number_units

    # Made-up units: two groups of different sizes, sparse ids.
    rows = [(1, 1, 1000 + 7 * i) for i in range(53)] + [(1, 2, 5 + 11 * i) for i in range(20)]
    units = spark.createDataFrame(rows, "exp_id long, exp_group int, user_id long")
    got = number_units(units, ["exp_id", "exp_group"], buckets=buckets).toPandas()
    for grp, g in got.groupby("exp_group"):
        assert sorted(g._idx) == list(range(len(g)))
    assert len(got) == len(rows)
