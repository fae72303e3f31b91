"""Results do not depend on partitioning, so a lost task recomputes the same rows."""

import pytest

from feedscope.plans import experiments as ex


@pytest.fixture
def partitions(spark):
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    yield lambda n: spark.conf.set(key, str(n))
    spark.conf.set(key, old)


@pytest.mark.parametrize("job", [
    lambda s, d: ex.poisson_bootstrap_ctr(s, d, replicates=50),
    lambda s, d: ex.aa_pvalues(s, d, rounds=40, size=50),
    lambda s, d: ex.aa_resample_draws(s, d, rounds=10, size=20),
], ids=["bootstrap", "aa_pvalues", "aa_draws"])
def test_same_result_under_any_partitioning(spark, sf_mid, partitions, job):
    def rows():
        # float sums may differ in the last bits with the aggregation order
        return sorted(tuple(round(v, 10) if isinstance(v, float) else v for v in r)
                      for r in job(spark, sf_mid).collect())

    partitions(3)
    first = rows()
    partitions(17)
    assert rows() == first and len(first) > 0
