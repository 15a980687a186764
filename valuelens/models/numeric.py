"""Vectorized log-gamma and digamma for NumPy arrays inside Spark tasks.

Model fits evaluate their likelihood and gradient once per optimizer step. Building that large
expression as Spark columns costs over a second per step in planning and code generation, so
the fits evaluate it with NumPy over each partition of the (already compressed) customer table
and let Spark sum the partial results. The series are those of
:mod:`valuelens.functions.special`.
"""

from __future__ import annotations

import numpy as np

from valuelens.functions.special import DIGAMMA_SERIES, HALF_LOG_2PI, LOG_GAMMA_SERIES, SHIFT


def _odd_series(w: np.ndarray, coefficients) -> np.ndarray:
    inv = 1.0 / w
    inv2 = inv * inv
    acc = np.full_like(w, coefficients[-1])
    for coef in reversed(coefficients[:-1]):
        acc = coef + inv2 * acc
    return acc * inv


def log_gamma(z) -> np.ndarray:
    z = np.asarray(z, dtype=float)
    small = z < SHIFT
    w = np.where(small, z + SHIFT, z)
    out = (w - 0.5) * np.log(w) - w + HALF_LOG_2PI + _odd_series(w, LOG_GAMMA_SERIES)
    if small.any():
        correction = np.zeros_like(z)
        for i in range(SHIFT):
            correction += np.log(np.where(small, z + i, 1.0))
        out = out - correction
    return out


def digamma(z) -> np.ndarray:
    z = np.asarray(z, dtype=float)
    small = z < SHIFT
    w = np.where(small, z + SHIFT, z)
    inv2 = 1.0 / (w * w)
    acc = np.full_like(w, DIGAMMA_SERIES[-1])
    for coef in reversed(DIGAMMA_SERIES[:-1]):
        acc = coef + inv2 * acc
    out = np.log(w) - 0.5 / w + acc * inv2
    if small.any():
        correction = np.zeros_like(z)
        for i in range(SHIFT):
            correction += np.where(small, 1.0 / (z + i), 0.0)
        out = out - correction
    return out


def partition_sums(df, kernel, names: list[str]) -> list[float]:
    """Sum the vectors ``kernel(batch)`` returns over all Arrow batches of ``df``.

    Each task adds up its own batches and emits one row, so the driver receives one short
    vector per partition (never table rows) and adds those up.
    """
    import pandas as pd

    schema = ", ".join(f"{n} double" for n in names)

    def run(batches):
        totals = np.zeros(len(names))
        for batch in batches:
            if len(batch):
                totals += kernel(batch)
        yield pd.DataFrame([totals], columns=names)

    totals = np.zeros(len(names))
    for row in df.mapInPandas(run, schema).collect():
        totals += np.array([row[n] for n in names], dtype=float)
    return [float(v) for v in totals]


def bgnbd_terms(batch, r, alpha, a, b) -> list[np.ndarray]:
    """Log-likelihood and gradient of BG/NBD for each row (x, t_x, T); parameters are numbers or one per row."""
    x, t_x, age = (batch[c].to_numpy(float) for c in ("x", "t_x", "T"))
    rx = r + x
    repeat = x > 0
    bx1 = np.where(repeat, b + x - 1.0, 1.0)
    u = -rx * np.log(alpha + age)
    v = np.where(repeat, np.log(a) - np.log(bx1) - rx * np.log(alpha + t_x), -np.inf)
    total = np.logaddexp(u, v)
    ll = (log_gamma(rx) - log_gamma(r) + r * np.log(alpha) + log_gamma(a + b) - log_gamma(b)
          + log_gamma(b + x) - log_gamma(a + b + x) + total)
    w = np.where(repeat, np.exp(v - total), 0.0)
    psi_ab, psi_abx = digamma(a + b), digamma(a + b + x)
    return [ll,
            digamma(rx) - digamma(r) + np.log(alpha) - (1 - w) * np.log(alpha + age) - w * np.log(alpha + t_x),
            r / alpha - (1 - w) * rx / (alpha + age) - w * rx / (alpha + t_x),
            psi_ab - psi_abx + w / a,
            psi_ab + digamma(b + x) - digamma(b) - psi_abx - np.where(repeat, w / bx1, 0.0)]


def gamma_gamma_terms(batch, p, q, v) -> list[np.ndarray]:
    """Log-likelihood and gradient of Gamma-Gamma for each row (x, m); parameters are numbers or one per row."""
    x, m = batch["x"].to_numpy(float), batch["m"].to_numpy(float)
    px = p * x
    log_vxm = np.log(v + x * m)
    ll = (log_gamma(px + q) - log_gamma(px) - log_gamma(q) + q * np.log(v) + (px - 1) * np.log(m)
          + px * np.log(x) - (px + q) * log_vxm)
    psi_sum = digamma(px + q)
    return [ll, x * (psi_sum - digamma(px) + np.log(m) + np.log(x) - log_vxm),
            psi_sum - digamma(q) + np.log(v) - log_vxm, q / v - (px + q) / (v + x * m)]


def bgnbd_kernel(r: float, alpha: float, a: float, b: float):
    """Weighted log-likelihood and gradient sums of BG/NBD over a batch of (x, t_x, T, c)."""
    return lambda batch: np.array([batch["c"].to_numpy(float) @ t for t in bgnbd_terms(batch, r, alpha, a, b)])


def gamma_gamma_kernel(p: float, q: float, v: float):
    """Weighted log-likelihood and gradient sums of Gamma-Gamma over a batch of (x, m, c)."""
    return lambda batch: np.array([batch["c"].to_numpy(float) @ t for t in gamma_gamma_terms(batch, p, q, v)])


def model_sums(df, terms, points: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Weighted sums of ``terms`` over the rows of each model, in one job for all models.

    ``df`` has a column ``model`` with small numbers and a weight ``c``; ``points`` holds the
    parameters of the models to evaluate, and rows of other models are skipped.
    """
    import pandas as pd

    table = np.full((max(points) + 1, len(next(iter(points.values())))), np.nan)
    for model, point in points.items():
        table[model] = point
    names = [f"s{i}" for i in range(table.shape[1] + 1)]

    def run(batches):
        totals = np.zeros((len(table), len(names)))
        for batch in batches:
            batch = batch[batch["model"] < len(table)]
            batch = batch[~np.isnan(table[batch["model"].to_numpy(int), 0])]
            if len(batch):
                model, weight = batch["model"].to_numpy(int), batch["c"].to_numpy(float)
                for i, term in enumerate(terms(batch, *table[model].T)):
                    totals[:, i] += np.bincount(model, weight * term, len(table))
        met = np.flatnonzero((totals != 0).any(axis=1))
        yield pd.DataFrame({"model": met} | {n: totals[met, i] for i, n in enumerate(names)})

    from pyspark.sql import functions as F

    partial = df.mapInPandas(run, "model long, " + ", ".join(f"{n} double" for n in names))
    rows = partial.groupBy("model").agg(*[F.sum(n).alias(n) for n in names]).collect()
    return {row["model"]: np.array([row[n] for n in names]) for row in rows}


def _ship_with_tasks() -> None:
    """Pickle this module by value, so executors need no installed copy of the library."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
