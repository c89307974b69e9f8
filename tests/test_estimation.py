import numpy as np

from brute import close, mle, scored_usable, summed_score
from data_folders import sf_dir
from oracle import duck_connection
from thetaforge.plans import estimation
from thetaforge.plans.calibrations import CHECKED_ITEMS_CTE


def test_mle_matches_brute_force(spark):
    d = sf_dir("sf0.01")
    got = {
        (r["stu_id"], r["test_id"]): r
        for r in estimation.estimate_abilities_mle(spark, d).collect()
    }
    answers = scored_usable(d)
    groups = answers.groupby(["stu_id", "test_id"])
    assert len(got) == groups.ngroups
    for (stu, test), g in groups:
        want = mle(g.a.to_numpy(), g.b.to_numpy(), g.c.to_numpy(), g.y.to_numpy())
        row = got[(stu, test)]
        assert row["n_items"] == len(g)
        assert close(row["ability"], want, 1e-4), (stu, test, row["ability"], want)


def test_summed_score_conversion_matches_recursion(spark):
    d = sf_dir("sf0.01")
    got = estimation.summed_score_conversion(spark, d).toPandas()
    items = duck_connection(d).sql(
        CHECKED_ITEMS_CTE + " SELECT * FROM checked WHERE reason IS NULL"
    ).df()
    for test, g in items.groupby("test_id"):
        prob, ability = summed_score(
            g.discrimination.to_numpy(), g.difficulty.to_numpy(), g.guessing.to_numpy()
        )
        mine = got[got.test_id == test].sort_values("raw_score")
        assert list(mine.raw_score) == list(range(len(g) + 1))
        np.testing.assert_allclose(mine.score_probability.to_numpy(), prob, rtol=1e-9, atol=1e-15)
        np.testing.assert_allclose(mine.ability.to_numpy(), ability, rtol=1e-9, atol=1e-12)
    assert set(got.test_id) == set(items.test_id)


def test_score_table_makes_no_row_per_quadrature_point(spark, capsys):
    estimation.summed_score_conversion(spark, sf_dir("sf0.001")).explain()
    plan = capsys.readouterr().out
    assert "Generate" not in plan and plan.count("Exchange") == 2
