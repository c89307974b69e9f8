"""Brute-force numpy versions of the estimation and calibration results,
computed from scored answers that DuckDB selects with the library's SQL."""

from __future__ import annotations

import math

import numpy as np

from oracle import duck_connection
from thetaforge.plans.calibrations import CHECKED_ITEMS_CTE
from thetaforge.plans.common_sql import FINAL_ANSWERS

D = 1.702

SCORED_USABLE_SQL = (
    "WITH " + FINAL_ANSWERS + ", " + CHECKED_ITEMS_CTE[len("WITH "):] + """
SELECT s.stu_id, s.test_id, s.crt_yn AS y, c.difficulty AS b, c.discrimination AS a,
       c.guessing AS c
FROM scored s JOIN checked c ON s.test_id = c.test_id AND s.ques_id = c.ques_id
WHERE c.reason IS NULL
"""
)


def scored_usable(data_dir: str):
    return duck_connection(data_dir).sql(SCORED_USABLE_SQL).df()


def loglik(theta: np.ndarray, a, b, c, y) -> np.ndarray:
    t = theta[:, None]
    p = c + (1 - c) / (1 + np.exp(-D * a * (t - b)))
    with np.errstate(divide="ignore"):
        return np.where(y == 1, np.log(p), np.log1p(-p)).sum(axis=1)


def mle(a, b, c, y) -> float:
    if y.sum() == len(y):
        return 6.0
    if y.sum() == 0:
        return -6.0
    grid = np.linspace(-6, 6, 1201)
    best = grid[np.argmax(loglik(grid, a, b, c, y))]
    fine = np.linspace(max(-6, best - 1e-2), min(6, best + 1e-2), 4001)
    return float(fine[np.argmax(loglik(fine, a, b, c, y))])


def summed_score(a, b, c) -> tuple[np.ndarray, np.ndarray]:
    theta = np.array([round(-4 + 0.1 * i, 10) for i in range(81)])
    w = np.exp(-theta ** 2 / 2)
    w = w / w.sum()
    f = np.ones((81, 1))
    for ai, bi, ci in zip(a, b, c):
        p = ci + (1 - ci) / (1 + np.exp(-D * ai * (theta - bi)))
        new = np.zeros((81, f.shape[1] + 1))
        new[:, :-1] += f * (1 - p)[:, None]
        new[:, 1:] += f * p[:, None]
        f = new
    prob = (w[:, None] * f).sum(axis=0)
    ability = (theta[:, None] * w[:, None] * f).sum(axis=0) / prob
    return prob, ability


def close(x: float, y: float, tol: float) -> bool:
    if abs(y) < 1:
        return abs(x - y) <= tol
    return abs(x - y) <= tol * abs(y)


__all__ = ["close", "loglik", "math", "mle", "scored_usable", "summed_score"]


SCORED_SQL = "WITH " + FINAL_ANSWERS + """
SELECT stu_id, test_id, ques_id, crt_yn AS y FROM scored
"""


def rasch_mml(data_dir: str, iterations: int = 5000, tol: float = 1e-9):
    """Rasch marginal maximum likelihood by plain, unaccelerated EM in numpy.

    Returns {(test_id, ques_id): difficulty} and the iterations used."""
    df = duck_connection(data_dir).sql(SCORED_SQL).df()
    theta = np.array([round(-4 + 0.1 * i, 10) for i in range(81)])
    logw = -theta ** 2 / 2
    logw = logw - np.log(np.exp(logw).sum())
    out = {}
    used = 0
    for test, g in df.groupby("test_id"):
        items = sorted(g.ques_id.unique())
        idx = {q: i for i, q in enumerate(items)}
        studs = {s: i for i, s in enumerate(sorted(g.stu_id.unique()))}
        si = g.stu_id.map(studs).to_numpy()
        ii = g.ques_id.map(idx).to_numpy()
        y = g.y.to_numpy(dtype=float)
        p0 = np.clip(np.bincount(ii, weights=y) / np.bincount(ii), 0.01, 0.99)
        b = -np.sqrt(2) * np.log(p0 / (1 - p0)) / D
        for it in range(iterations):
            p = 1 / (1 + np.exp(-D * (theta[None, :] - b[ii][:, None])))
            ll = np.where(y[:, None] == 1, np.log(p), np.log1p(-p))
            per = np.zeros((len(studs), 81))
            np.add.at(per, si, ll)
            per = per + logw
            per = np.exp(per - per.max(axis=1, keepdims=True))
            post = per / per.sum(axis=1, keepdims=True)
            pr = post[si]
            n = np.zeros((len(items), 81))
            r = np.zeros((len(items), 81))
            np.add.at(n, ii, pr)
            np.add.at(r, ii, pr * y[:, None])
            new = b.copy()
            for _ in range(50):
                pk = 1 / (1 + np.exp(-D * (theta[None, :] - new[:, None])))
                g_ = -D * (r - n * pk).sum(axis=1)
                h_ = -(D ** 2) * (n * pk * (1 - pk)).sum(axis=1)
                new = np.clip(new - g_ / h_, -6, 6)
            change = np.abs(new - b).max()
            b = new
            if change < tol:
                break
        used = max(used, it + 1)
        for q, i in idx.items():
            out[(test, q)] = b[i]
    return out, used
