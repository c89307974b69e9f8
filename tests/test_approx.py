"""Approximate summaries stay within their stated error bounds against exact
answers computed from the same tables."""

import numpy as np
import pytest

from data_folders import sf_dir
from oracle import assert_same_rows, duck_connection
from thetaforge.plans import approx, scoring
from thetaforge.plans.common_sql import TYPED_RESPONSES


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_and_heavy_hitters_match_exact(spark, scale):
    d = sf_dir(scale)
    assert_same_rows(approx.approx_ability_quantiles(spark, d), d, approx.APPROX_ABILITY_QUANTILES_SQL)
    assert_same_rows(
        approx.approx_top_tests_by_responses(spark, d), d, approx.APPROX_TOP_TESTS_BY_RESPONSES_SQL
    )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_students_within_bound(spark, scale):
    d = sf_dir(scale)
    got = approx.approx_distinct_students_per_test(spark, d).toPandas()
    exact = duck_connection(d).sql(
        "WITH " + TYPED_RESPONSES + " SELECT test_id, count(DISTINCT stu_id) AS ex, "
        "count(*) AS rows FROM typed WHERE test_id IS NOT NULL GROUP BY 1"
    ).df()
    m = got.merge(exact, on="test_id")
    assert len(m) == len(got) == len(exact)
    assert (m.n_rows == m.rows).all()
    small = m[m.ex <= 100]
    assert (small.n_students == small.ex).all()
    assert ((m.n_students - m.ex).abs() <= 0.05 * m.ex).all()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_probability_quantiles_within_rank_error(spark, scale):
    d = sf_dir(scale)
    got = approx.approx_probability_quantiles(spark, d).toPandas()
    full = scoring.latest_probabilities(spark, d).toPandas()
    full = full[full.probability.notna()]
    assert set(got.test_id) == set(full.test_id)
    for _, r in got.iterrows():
        v = full[full.test_id == r.test_id].probability.to_numpy()
        assert len(v) == r.n
        for level, value in ((0.5, r.p50), (0.9, r.p90)):
            assert v.min() <= value <= v.max()
            assert abs((v <= value).mean() - level) <= 0.01
