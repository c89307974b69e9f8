"""The three-parameter logistic (3PL) model as Spark column expressions.

P(theta) = c + (1 - c) / (1 + exp(-D * a * (theta - b)))

with a the discrimination, b the difficulty, c the guessing floor and D the
scaling constant 1.702, which brings the logistic curve close to the normal
ogive. Nothing is clamped or rounded: NULL inputs give NULL, NaN gives NaN,
and a guessing value above 1 gives a "probability" above 1, exactly as the
formula says. Everything stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALING_CONSTANT = 1.702

# Quadrature for the standard normal prior: 81 points from -4.0 to 4.0 in
# steps of 0.1, weights proportional to exp(-theta^2 / 2), summing to 1.
QUADRATURE_POINTS = 81
QUADRATURE_LOW = -4.0
QUADRATURE_STEP = 0.1

# Reporting grid for characteristic and information curves: -4.0 to 4.0 in
# steps of 0.5, 17 points.
CURVE_POINTS = 17
CURVE_LOW = -4.0
CURVE_STEP = 0.5


def _col(c: Column | str | float) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(float(c))


def correct_probability(
    ability: Column | str,
    discrimination: Column | str,
    difficulty: Column | str,
    guessing: Column | str,
    scale: float = SCALING_CONSTANT,
) -> Column:
    """Probability of a correct answer under the 3PL model."""
    theta, a, b, c = _col(ability), _col(discrimination), _col(difficulty), _col(guessing)
    return c + (F.lit(1.0) - c) / (F.lit(1.0) + F.exp(F.lit(-scale) * a * (theta - b)))


def item_information(
    probability: Column | str,
    discrimination: Column | str,
    guessing: Column | str,
    scale: float = SCALING_CONSTANT,
) -> Column:
    """Fisher information of a 3PL item at the ability that gave ``probability``.

    I = (D a)^2 * ((1 - P) / P) * ((P - c) / (1 - c))^2, NULL when P is 0,
    c is 1 or an input is NULL.
    """
    p, a, c = _col(probability), _col(discrimination), _col(guessing)
    value = (
        F.pow(F.lit(scale) * a, 2)
        * ((F.lit(1.0) - p) / p)
        * F.pow((p - c) / (F.lit(1.0) - c), 2)
    )
    return F.when((p != F.lit(0.0)) & (c != F.lit(1.0)), value)


def log_likelihood_term(probability: Column | str, correct: Column | str) -> Column:
    """y ln P + (1 - y) ln(1 - P) for one scored answer."""
    p, y = _col(probability), _col(correct).cast("double")
    return y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p)


def grid_theta(index: Column | str, low: float, step: float) -> Column:
    """Ability at a grid index, computed as low + i * step and rounded to the
    grid's decimals so that -4.0 + 3 * 0.1 is exactly -3.7."""
    return F.round(F.lit(low) + _col(index).cast("double") * F.lit(step), 10)


def quadrature_log_weight(theta: Column | str) -> Column:
    """Unnormalised log prior weight -theta^2 / 2 at a quadrature point."""
    t = _col(theta)
    return -(t * t) / F.lit(2.0)
