"""Retention, cohorts and flows against plain SQL, plus their laws."""

import pytest

from feedscope.plans import retention as rt
from tests.conftest import assert_same_rows, duckdb_rows

CASES = [
    (rt.retention_curve, rt.RETENTION_CURVE_SQL),
    (rt.cohort_matrix, rt.COHORT_MATRIX_SQL),
    (rt.churn_flows, rt.CHURN_FLOWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "mid"])
def test_matches_sql(spark, job, sql, which, odd_dir, sf_mid):
    data_dir = odd_dir if which == "odd" else sf_mid
    assert_same_rows(job(spark, data_dir), duckdb_rows(data_dir, sql))


def test_laws(spark, odd_dir):
    curve = {r.k: r for r in rt.retention_curve(spark, odd_dir).collect()}
    assert curve[0].retention == 1.0 and len(curve) == 42
    for r in rt.cohort_matrix(spark, odd_dir).where("week_offset = 0").collect():
        assert r.rate == 1.0
    flows = rt.churn_flows(spark, odd_dir).collect()
    assert len(flows) == 6 and flows[0].lost_users == 0
    for r in flows:
        assert r.active_users == r.new_users + r.retained_users + r.returned_users
