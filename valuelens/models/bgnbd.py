"""BG/NBD purchase model (Fader, Hardie and Lee, 2005): likelihood, fit and forecasts.

Customers buy at Poisson rate λ ~ Gamma(r, α) while active and drop out after each purchase with
probability p ~ Beta(a, b). For a customer with x repeat-purchase count, span t_x and age T:

    ll = lnΓ(r+x) − lnΓ(r) + r·ln α + lnΓ(a+b) + lnΓ(b+x) − lnΓ(b) − lnΓ(a+b+x)
         + ln(e^U + [x>0]·e^V),   U = −(r+x)·ln(α+T),   V = ln a − ln(b+x−1) − (r+x)·ln(α+t_x)

The fit minimizes −mean(ll) + penalizer·(r² + α² + a² + b²) over positive parameters, with
times divided by s = max(T)/10 during the fit. Rows are first collapsed to distinct (x, t_x, T)
with a count, and each optimizer step is one distributed sum of the likelihood and its gradient.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelens.functions.special import log_add_exp, log_gamma
from valuelens.models import many, numeric
from valuelens.models.optimize import bfgs, require_converged
from valuelens.session import materialize

# Times are rescaled so that the oldest customer has this age during the fit.
TIME_SCALE_TARGET = 10.0
SERIES_TOLERANCE = 1e-17
MAX_SERIES_TERMS = 100_000


@dataclass(frozen=True)
class BgNbdParams:
    """One value of each parameter; forecasts also take columns, for parameters that differ by row."""

    r: float
    alpha: float
    a: float
    b: float

    def as_dict(self) -> dict[str, float]:
        return {"r": self.r, "alpha": self.alpha, "a": self.a, "b": self.b}


@dataclass
class BgNbdFit:
    params: BgNbdParams
    objective: float
    customers: int
    iterations: int
    evaluations: int
    converged: bool
    time_scale: float


def _c(v) -> Column:
    if isinstance(v, Column):
        return v
    return F.col(v) if isinstance(v, str) else F.lit(float(v))


def _log_sum_term(x: Column, t_x: Column, age: Column, r: float, alpha: float, a: float, b: float):
    u = -(F.lit(r) + x) * F.log(F.lit(alpha) + age)
    v = (F.lit(math.log(a)) - F.log(F.lit(b) + x - F.lit(1.0))
         - (F.lit(r) + x) * F.log(F.lit(alpha) + t_x))
    has_repeat = x > F.lit(0.0)
    v = F.when(has_repeat, v)
    total = F.when(has_repeat, log_add_exp(u, v)).otherwise(u)
    return u, v, total


def log_likelihood(x, t_x, age, params: BgNbdParams) -> Column:
    """Per-customer log-likelihood as a column expression."""
    r, alpha, a, b = params.r, params.alpha, params.a, params.b
    x, t_x, age = _c(x).cast("double"), _c(t_x).cast("double"), _c(age).cast("double")
    constant = (-math.lgamma(r) + r * math.log(alpha) + math.lgamma(a + b) - math.lgamma(b))
    _, _, total = _log_sum_term(x, t_x, age, r, alpha, a, b)
    return (log_gamma(F.lit(r) + x) + log_gamma(F.lit(b) + x) - log_gamma(F.lit(a + b) + x)
            + F.lit(constant) + total)


def compress(summary: DataFrame, frequency: str, recency: str, age: str, scale: float) -> DataFrame:
    """Distinct (x, t_x, T) on the fit's time scale, with the number of customers of each."""
    return (summary.select(F.col(frequency).cast("double").alias("x"),
                           (F.col(recency).cast("double") * F.lit(scale)).alias("t_x"),
                           (F.col(age).cast("double") * F.lit(scale)).alias("T"))
            .groupBy("x", "t_x", "T").agg(F.count(F.lit(1)).alias("c")))


def fit(summary: DataFrame, penalizer: float = 0.001, frequency: str = "frequency",
        recency: str = "recency_weeks", age: str = "age_weeks",
        initial: tuple[float, float, float, float] = (1.0, 1.0, 1.0, 1.0)) -> BgNbdFit:
    """Penalized maximum-likelihood fit; returns parameters on the original time scale."""
    stats = summary.agg(F.max(age).alias("max_age"), F.count(F.lit(1)).alias("n")).first()
    customers = int(stats["n"])
    if customers == 0:
        raise ValueError("no customers to fit")
    max_age = float(stats["max_age"] or 0.0)
    scale = TIME_SCALE_TARGET / max_age if max_age > 0 else 1.0
    hist = materialize(compress(summary, frequency, recency, age, scale)).cache()

    def fun_grad(theta: np.ndarray):
        r, alpha, a, b = (float(v) for v in np.exp(theta))
        sums = numeric.partition_sums(hist, numeric.bgnbd_kernel(r, alpha, a, b),
                                      ["ll", "g_r", "g_alpha", "g_a", "g_b"])
        if not all(math.isfinite(v) for v in sums):
            return math.inf, np.zeros(4)
        values = np.array([r, alpha, a, b])
        objective = -sums[0] / customers + penalizer * float(values @ values)
        grad = -np.array(sums[1:]) / customers + 2 * penalizer * values
        return objective, grad * values

    result = bfgs(fun_grad, np.log(np.array(initial, dtype=float)))
    hist.unpersist()
    require_converged(result, "purchase model")
    r, alpha_s, a, b = (float(v) for v in np.exp(result.x))
    params = BgNbdParams(r, alpha_s / scale, a, b)
    return BgNbdFit(params, float(result.fun), customers, result.iterations, result.evaluations,
                    result.converged, scale)


def fit_many(summary: DataFrame, model: str, penalizers: dict | float = 0.001, frequency: str = "frequency",
             recency: str = "recency_weeks", age: str = "age_weeks") -> dict:
    """:func:`fit` on the rows of each value of the column ``model``, all searches sharing their jobs."""
    stats = {row[model]: row for row in summary.groupBy(model).agg(F.max(age).alias("age"), F.count(F.lit(1)).alias("n")).collect()}
    scales = {key: TIME_SCALE_TARGET / row["age"] if row["age"] else 1.0 for key, row in stats.items()}
    scale = many.per_model(summary, model, scales)
    rows = scale.select("model", F.col(frequency).cast("double").alias("x"), (F.col(recency) * F.col("value")).alias("t_x"),
                        (F.col(age) * F.col("value")).alias("T")).groupBy("model", "x", "t_x", "T").agg(F.count(F.lit(1)).alias("c"))
    results = many.fit(rows, numeric.bgnbd_terms, {key: int(row["n"]) for key, row in stats.items()}, penalizers, 4, "purchase model")
    fits = {}
    for key, result in results.items():
        r, alpha, a, b = (float(v) for v in np.exp(result.x))
        fits[key] = BgNbdFit(BgNbdParams(r, alpha / scales[key], a, b), float(result.fun), int(stats[key]["n"]),
                             result.iterations, result.evaluations, result.converged, scales[key])
    return fits


def probability_active(x, t_x, age, params: BgNbdParams) -> Column:
    """Chance that a customer with ``x`` repeat purchases still buys; 1 before the first repeat purchase."""
    r, alpha, a, b = (F.lit(v) for v in (params.r, params.alpha, params.a, params.b))
    x, t_x, age = _c(x).cast("double"), _c(t_x).cast("double"), _c(age).cast("double")
    odds = F.log(a) - F.log(b + x - F.lit(1.0)) + (r + x) * (F.log(alpha + age) - F.log(alpha + t_x))
    return F.when(x <= F.lit(0.0), F.lit(1.0)).otherwise(F.lit(1.0) / (F.lit(1.0) + F.exp(odds)))


def _hypergeometric_sum(big_a: float | Column, big_b: float | Column, big_c: Column, z: Column) -> Column:
    """Σ_j u_j with u_0 = 1 and u_(j+1) = u_j·(A+j)(B+j)·z / ((C+j)(j+1)), sized per row.

    Term ratios tend to z·(1 + (A+B−C−1)/j); when A+B−C−1 ≤ 0 the terms shrink at least like
    z^j, so ln(tolerance)/ln(z) terms suffice. Otherwise a margin proportional to the excess
    covers the slower start.
    """
    excess = F.greatest(F.lit(0.0), F.lit(big_a + big_b - 1.0) - big_c)
    geometric = F.ceil(F.lit(math.log(SERIES_TOLERANCE)) / F.log(z))
    terms = geometric * (F.lit(1.0) + excess) + F.lit(20)
    too_long = F.raise_error(F.lit(f"the forecast series needs more than {MAX_SERIES_TERMS} terms at these parameters"))
    terms = (F.when(z <= F.lit(0.0), F.lit(1)).when(terms > MAX_SERIES_TERMS, too_long.cast("int"))
             .otherwise(terms.cast("int")))

    def step(acc, j):
        jd = j.cast("double")
        nxt = acc["u"] * (F.lit(big_a) + jd) * (F.lit(big_b) + jd) * z / ((big_c + jd) * (jd + F.lit(1.0)))
        return F.struct(nxt.alias("u"), (acc["s"] + nxt).alias("s"))

    start = F.struct(F.lit(1.0).alias("u"), F.lit(1.0).alias("s"))
    return F.aggregate(F.sequence(F.lit(0), terms - F.lit(1)), start, step, lambda acc: acc["s"])


def _nudged(params: BgNbdParams) -> BgNbdParams:
    """Move parameters off the removable singularities a = 1 and a + b = 1."""
    a, b = params.a, params.b
    if isinstance(a, Column):
        a = F.when(F.abs(a - F.lit(1.0)) < 1e-9, 1.0 + 1e-9).otherwise(a)
        return BgNbdParams(params.r, params.alpha, a, F.when(F.abs(a + b - F.lit(1.0)) < 1e-9, b + F.lit(2e-9)).otherwise(b))
    if abs(a - 1.0) < 1e-9:
        a = 1.0 + 1e-9
    if abs(a + b - 1.0) < 1e-9:
        b += 2e-9
    return BgNbdParams(params.r, params.alpha, a, b)


def purchase_series(t: float, x, age, params: BgNbdParams) -> Column:
    """The hypergeometric sum 2F1(a+b−1−r, a−1; a+b+x−1; t/(α+T+t)) of the forecast.

    It depends only on the purchase count x and the age T, so a table can compute it once per
    distinct (x, T) and share it between customers.
    """
    p = _nudged(params)
    r, alpha, a, b = p.r, p.alpha, p.a, p.b
    x, age = _c(x).cast("double"), _c(age).cast("double")
    z = F.lit(float(t)) / (F.lit(alpha) + age + F.lit(float(t)))
    return _hypergeometric_sum(a + b - 1.0 - r, a - 1.0, F.lit(a + b - 1.0) + x, z)


def expected_from_series(series, t: float, x, t_x, age, params: BgNbdParams) -> Column:
    """Expected purchases in the next ``t`` time units given :func:`purchase_series`."""
    if t == 0:
        return F.lit(0.0)
    p = _nudged(params)
    r, alpha, a, b = p.r, p.alpha, p.a, p.b
    x, t_x, age = _c(x).cast("double"), _c(t_x).cast("double"), _c(age).cast("double")
    series = F.col(series) if isinstance(series, str) else series
    z = F.lit(float(t)) / (F.lit(alpha) + age + F.lit(float(t)))
    c = F.lit(a + b - 1.0) + x
    bracket = F.lit(1.0) - F.exp(F.lit(a - 1.0) * F.log1p(-z)) * series
    k = (F.log(F.lit(a)) - F.log(F.lit(b) + x - F.lit(1.0))
         + (F.lit(r) + x) * (F.log(F.lit(alpha) + age) - F.log(F.lit(alpha) + t_x)))
    inverse = (F.when(x <= F.lit(0.0), F.lit(1.0))
               .when(k > F.lit(0.0), F.exp(-k) / (F.lit(1.0) + F.exp(-k)))
               .otherwise(F.lit(1.0) / (F.lit(1.0) + F.exp(k))))
    return c / F.lit(a - 1.0) * bracket * inverse


def expected_purchases(t: float, x, t_x, age, params: BgNbdParams) -> Column:
    """Expected purchases in the next ``t`` time units (same unit as t_x and T); E(0) = 0.

    Uses the Euler-transformed hypergeometric series 2F1(a+b−1−r, a−1; a+b+x−1; z),
    z = t/(α+T+t), whose terms do not grow with x.
    """
    if t == 0:
        return F.lit(0.0)
    return expected_from_series(purchase_series(t, x, age, params), t, x, t_x, age, params)


def purchase_count_probabilities(age, params: BgNbdParams, max_count: int) -> list[Column]:
    """P(X(T) = j) for j = 0..max_count−1 as columns, for a customer of age T.

    nb(j) = Γ(r+j)/(Γ(r)·j!)·(α/(α+T))^r·(T/(α+T))^j,
    P(j)  = B(a,b+j)/B(a,b)·nb(j) + [j>0]·B(a+1,b+j−1)/B(a,b)·(1 − Σ_(i<j) nb(i)).
    """
    r, alpha, a, b = params.r, params.alpha, params.a, params.b
    age = _c(age).cast("double")
    log_beta_ab = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    nb = [F.exp(F.lit(r) * F.log(F.lit(alpha) / (F.lit(alpha) + age)))]
    ratio = age / (F.lit(alpha) + age)
    for j in range(1, max_count):
        nb.append(nb[-1] * F.lit((r + j - 1) / j) * ratio)
    probs, cumulative = [], None
    for j in range(max_count):
        stay = math.exp(math.lgamma(a) + math.lgamma(b + j) - math.lgamma(a + b + j) - log_beta_ab)
        p = F.lit(stay) * nb[j]
        if j > 0:
            left = math.exp(math.lgamma(a + 1) + math.lgamma(b + j - 1) - math.lgamma(a + b + j)
                            - log_beta_ab)
            p = p + F.lit(left) * (F.lit(1.0) - cumulative)
        cumulative = nb[j] if cumulative is None else cumulative + nb[j]
        probs.append(p)
    return probs
