"""Logistic regression and variance inflation on grouped rows, as Spark jobs.

Rows are first grouped by their predictor pattern into ``(x..., n, bads)``;
that table stays distributed (it can hold as many patterns as there are
distinct WoE combinations).  Each Newton step is one aggregate returning the
gradient and the Hessian, i.e. k + k(k+1)/2 sums; only those k x k numbers
reach the driver, where the step is solved.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class FitError(RuntimeError):
    """The likelihood has no finite maximum (one class, separation, singular)."""


class SeparationError(FitError):
    """A term tells part of the rows apart without error, so its best coefficient is infinite."""

    def __init__(self, term: str):
        super().__init__(f"the likelihood has no finite maximum: {term} separates the classes")
        self.term = term


@dataclass(frozen=True)
class LogitFit:
    terms: list[str]
    coef: np.ndarray
    std_err: np.ndarray
    iterations: int

    @property
    def z(self) -> np.ndarray:
        return self.coef / self.std_err

    @property
    def p_value(self) -> np.ndarray:
        return np.array([math.nan if math.isnan(v) else math.erfc(abs(v) / math.sqrt(2.0)) for v in self.z])

    def coefficient(self, term: str) -> float:
        return float(self.coef[self.terms.index(term)])

    @property
    def aliased(self) -> list[str]:
        """Terms left out of the fit because they are not identifiable."""
        return [t for t, c in zip(self.terms, self.coef) if math.isnan(c)]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        def num(v: float):
            return None if math.isnan(v) else float(v)

        rows = [
            (t, num(c), num(s), num(z), num(p))
            for t, c, s, z, p in zip(self.terms, self.coef, self.std_err, self.z, self.p_value)
        ]
        schema = T.StructType([
            T.StructField("term", T.StringType()), T.StructField("coef", T.DoubleType()),
            T.StructField("std_err", T.DoubleType()), T.StructField("z", T.DoubleType()),
            T.StructField("p_value", T.DoubleType()),
        ])
        return spark.createDataFrame(rows, schema)


def group_patterns(df: DataFrame, x_cols: list[str], target: str) -> DataFrame:
    """Collapse rows to distinct predictor patterns with row and bad counts."""
    return df.groupBy(*x_cols).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(target).cast("double").alias("bads")
    )


def _moments(grouped: DataFrame, x_cols: list[str], beta: np.ndarray):
    """Log-likelihood, gradient and Hessian at ``beta`` in one aggregate.

    The linear predictor, residual and weight are computed once per row in a
    projection; the aggregate only sums their products.
    """
    k = len(x_cols) + 1
    eta = F.lit(float(beta[0]))
    for b, c in zip(beta[1:], x_cols):
        eta = eta + F.lit(float(b)) * F.col(c).cast("double")
    p = 1.0 / (1.0 + F.exp(-eta))
    rows = grouped.select(
        *[F.col(c).cast("double").alias(f"_x{i + 1}") for i, c in enumerate(x_cols)],
        (F.col("bads") - F.col("n") * p).alias("_r"),
        (F.col("n") * p * (1.0 - p)).alias("_w"),
        (F.col("bads") * eta - F.col("n") * (F.greatest(eta, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta))))).alias("_l"),
    )
    xs = [F.lit(1.0)] + [F.col(f"_x{i}") for i in range(1, k)]
    aggs = [F.sum("_l").alias("l"), *(F.sum(xs[i] * F.col("_r")).alias(f"g{i}") for i in range(k))]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(F.col("_w") * xs[i] * xs[j]).alias(f"h{i}_{j}"))
    row = rows.agg(*aggs).first()
    grad = np.array([row[f"g{i}"] or 0.0 for i in range(k)], dtype=float)
    hess = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            hess[i, j] = hess[j, i] = row[f"h{i}_{j}"] or 0.0
    return row["l"] or 0.0, grad, hess


def fit_grouped_logit(
    grouped: DataFrame, x_cols: list[str], max_iter: int = 50, tol: float = 1e-8,
    intercept: str = "const", start: dict[str, float] | None = None, drop_aliased: bool = False,
) -> LogitFit:
    """Unpenalised maximum-likelihood logistic fit by Newton steps.

    Starts at the base-rate intercept with zero slopes (or at ``start``, e.g.
    the previous fit when refitting with one term fewer; the estimate is
    unique, so only the number of steps changes), stops when the largest step
    is below ``tol``.  A step that lowers the likelihood is halved.  Standard
    errors come from the inverse observed information at the estimate.  Raises
    :class:`SeparationError`, which names the guilty term, when a coefficient
    would grow without end, and :class:`FitError` when the data are one class
    or the information matrix is singular.

    With ``drop_aliased`` a column that is constant or a linear combination of
    earlier columns (so its coefficient is not identifiable) is left out of
    the fit and reported with NaN coefficient and error, instead of failing.

    The grouped table is persisted for the steps and released afterwards; a
    lost block is recomputed from its short lineage.
    """
    grouped = grouped.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not drop_aliased:
            return _newton(grouped, x_cols, max_iter, tol, intercept, start)
        keep = identifiable_columns(grouped, x_cols)
        fit = _newton(grouped, keep, max_iter, tol, intercept, start)
        est = {t: (c, e) for t, c, e in zip(fit.terms, fit.coef, fit.std_err)}
        terms = [intercept, *x_cols]
        coef = np.array([est.get(t, (math.nan, math.nan))[0] for t in terms])
        se = np.array([est.get(t, (math.nan, math.nan))[1] for t in terms])
        return LogitFit(terms, coef, se, fit.iterations)
    finally:
        grouped.unpersist()


def identifiable_columns(grouped: DataFrame, x_cols: list[str], rel_tol: float = 1e-10) -> list[str]:
    """Columns kept in order, dropping any that is constant or a linear
    combination of those kept before it (residual variance ~ 0)."""
    _, _, cov = weighted_moments(grouped, x_cols)
    scale = max(1.0, float(np.max(np.abs(np.diag(cov))))) if len(x_cols) else 1.0
    kept: list[int] = []
    for j in range(len(x_cols)):
        var = cov[j, j]
        if kept:
            c_kk = cov[np.ix_(kept, kept)]
            c_kj = cov[kept, j]
            coef, *_ = np.linalg.lstsq(c_kk, c_kj, rcond=None)
            var = var - float(c_kj @ coef)
        if var > rel_tol * scale:
            kept.append(j)
    return [x_cols[j] for j in kept]


def _newton(
    grouped: DataFrame, x_cols: list[str], max_iter: int, tol: float, intercept: str,
    start: dict[str, float] | None,
) -> LogitFit:
    totals = grouped.agg(F.sum("n").alias("n"), F.sum("bads").alias("bads")).first()
    n_tot, b_tot = float(totals["n"] or 0.0), float(totals["bads"] or 0.0)
    if n_tot == 0 or b_tot <= 0 or b_tot >= n_tot:
        raise FitError(f"logistic fit needs both classes: {b_tot:.0f} bads of {n_tot:.0f} rows")
    terms = [intercept, *x_cols]
    beta = np.zeros(len(terms))
    beta[0] = math.log(b_tot / (n_tot - b_tot))
    if start:
        beta = np.array([start.get(t, 0.0) for t in terms], dtype=float)
    best, last = -math.inf, math.inf
    step = np.zeros(len(terms))
    for it in range(1, max_iter + 1):
        likelihood, grad, hess = _moments(grouped, x_cols, beta)
        rounding = 1e-10 * (1.0 + abs(likelihood))
        if not likelihood >= best - rounding:  # too far: go half the way back
            step = step / 2
            beta = beta - step
            continue
        try:
            cov = np.linalg.inv(hess)
        except np.linalg.LinAlgError as exc:
            raise FitError(f"information matrix is singular at iteration {it}") from exc
        step = cov @ grad
        size = float(np.max(np.abs(step)))
        if size < tol:
            return LogitFit(terms, beta + step, np.sqrt(np.diag(cov)), it)
        # Near a maximum each step is far shorter than the last. Steps that stay long and gain nothing lead to infinity.
        if likelihood - best < 1e-5 * (1.0 + abs(likelihood)) and size > last / 2:
            raise SeparationError(_running_away(grouped, x_cols, step))
        best, last = max(best, likelihood), size
        beta = beta + step
    raise FitError(f"no convergence after {max_iter} Newton steps")


def _running_away(grouped: DataFrame, x_cols: list[str], step: np.ndarray) -> str:
    """The term whose part of a step moves the predictor most."""
    _, _, cov = weighted_moments(grouped, x_cols)
    return x_cols[int(np.argmax(np.abs(step[1:]) * np.sqrt(np.maximum(np.diag(cov), 0.0))))]


def weighted_moments(grouped: DataFrame, x_cols: list[str], weight: str = "n"):
    """(total weight, mean vector, covariance matrix) of the columns, one aggregate."""
    w = F.col(weight)
    k = len(x_cols)
    aggs = [F.sum(w).alias("w")] + [F.sum(w * F.col(c)).alias(f"s{i}") for i, c in enumerate(x_cols)]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(w * F.col(x_cols[i]) * F.col(x_cols[j])).alias(f"q{i}_{j}"))
    row = grouped.agg(*aggs).first()
    total = float(row["w"] or 0.0)
    mean = np.array([(row[f"s{i}"] or 0.0) / total for i in range(k)]) if total else np.zeros(k)
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            q = (row[f"q{i}_{j}"] or 0.0) / total if total else 0.0
            cov[i, j] = cov[j, i] = q - mean[i] * mean[j]
    return total, mean, cov


def vif_from_cov(cov: np.ndarray, names: list[str]) -> dict[str, float]:
    """VIF of each column from the covariance matrix: 1 / max(1 - R^2, 1e-12).

    R^2 is that of the least-squares fit (with intercept) of the column on the
    others, solved on the covariance matrix; a lone or constant column gives 1.
    """
    k = len(names)
    out = {}
    for i, name in enumerate(names):
        if k == 1 or cov[i, i] <= 1e-15 * max(1.0, float(np.max(np.abs(np.diag(cov))))):
            out[name] = 1.0
            continue
        others = [j for j in range(k) if j != i]
        c_oo = cov[np.ix_(others, others)]
        c_oi = cov[others, i]
        coef, *_ = np.linalg.lstsq(c_oo, c_oi, rcond=None)
        explained = float(c_oi @ coef)
        r2 = explained / cov[i, i]
        out[name] = float(1.0 / max(1.0 - r2, 1e-12))
    return out
