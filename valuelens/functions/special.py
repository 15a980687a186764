"""Log-gamma and digamma as Spark column expressions, plus matching Python scalars.

Spark SQL has no log-gamma function. Both functions here shift small arguments upwards with the
recurrences lnΓ(z) = lnΓ(z+n) − Σ ln(z+i) and ψ(z) = ψ(z+n) − Σ 1/(z+i), then apply the
asymptotic (Stirling) series, which for arguments of at least 10 is accurate to about 1e-15.
Everything stays a built-in expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SHIFT = 10
HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)

# Stirling series for lnΓ: coefficients of w^-1, w^-3, ..., w^-13 (B_2k / (2k(2k-1))).
LOG_GAMMA_SERIES = (1.0 / 12, -1.0 / 360, 1.0 / 1260, -1.0 / 1680, 1.0 / 1188,
                    -691.0 / 360360, 1.0 / 156)
# Asymptotic series for ψ: coefficients of w^-2, w^-4, ..., w^-12 (B_2k / 2k), after ln w − 1/(2w).
DIGAMMA_SERIES = (-1.0 / 12, 1.0 / 120, -1.0 / 252, 1.0 / 240, -1.0 / 132, 691.0 / 32760)


def _col(c: str | Column | float) -> Column:
    if isinstance(c, Column):
        return c
    return F.col(c) if isinstance(c, str) else F.lit(float(c))


def _odd_series(w: Column, coefficients: tuple[float, ...]) -> Column:
    inv = F.lit(1.0) / w
    inv2 = inv * inv
    acc = F.lit(coefficients[-1])
    for coef in reversed(coefficients[:-1]):
        acc = F.lit(coef) + inv2 * acc
    return acc * inv


def _even_series(w: Column, coefficients: tuple[float, ...]) -> Column:
    inv2 = F.lit(1.0) / (w * w)
    acc = F.lit(coefficients[-1])
    for coef in reversed(coefficients[:-1]):
        acc = F.lit(coef) + inv2 * acc
    return acc * inv2


def _stirling(w: Column) -> Column:
    return (w - F.lit(0.5)) * F.log(w) - w + F.lit(HALF_LOG_2PI) + _odd_series(w, LOG_GAMMA_SERIES)


def log_gamma(z: str | Column | float) -> Column:
    """lnΓ(z) for z > 0 (NULL for other arguments)."""
    z = _col(z).cast("double")
    shifted = z + F.lit(float(SHIFT))
    log_product = None
    for i in range(SHIFT):
        term = F.log(z + F.lit(float(i)))
        log_product = term if log_product is None else log_product + term
    return (F.when(z >= F.lit(float(SHIFT)), _stirling(z))
            .when(z > F.lit(0.0), _stirling(shifted) - log_product))


def digamma(z: str | Column | float) -> Column:
    """ψ(z) = d lnΓ(z)/dz for z > 0 (NULL for other arguments)."""
    z = _col(z).cast("double")

    def asymptotic(w: Column) -> Column:
        return F.log(w) - F.lit(0.5) / w + _even_series(w, DIGAMMA_SERIES)

    reciprocal_sum = None
    for i in range(SHIFT):
        term = F.lit(1.0) / (z + F.lit(float(i)))
        reciprocal_sum = term if reciprocal_sum is None else reciprocal_sum + term
    return (F.when(z >= F.lit(float(SHIFT)), asymptotic(z))
            .when(z > F.lit(0.0), asymptotic(z + F.lit(float(SHIFT))) - reciprocal_sum))


def digamma_scalar(z: float) -> float:
    """ψ(z) for a Python float z > 0, with the same series as the column expression."""
    if z <= 0:
        raise ValueError("digamma needs a positive argument")
    shift = 0.0
    while z < SHIFT:
        shift += 1.0 / z
        z += 1.0
    inv2 = 1.0 / (z * z)
    acc = DIGAMMA_SERIES[-1]
    for coef in reversed(DIGAMMA_SERIES[:-1]):
        acc = coef + inv2 * acc
    return math.log(z) - 0.5 / z + acc * inv2 - shift


def log_add_exp(u: Column, v: Column) -> Column:
    """ln(e^u + e^v) without overflow."""
    hi = F.greatest(u, v)
    lo = F.least(u, v)
    return hi + F.log1p(F.exp(lo - hi))
