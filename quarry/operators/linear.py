"""Least squares and its relatives from one distributed pass of co-moments.

Spark reduces the rows to centred co-moments (count, means and the
covariance matrix of features and label), optionally per group such as a
cross-validation fold.  Every fit, sub-model, fold combination and penalty
then works on that d x d summary, so a grid of 200 lasso fits or a stepwise
search costs one scan of the data, not one per candidate.

Co-moments use Spark's ``covar_pop`` and ``avg`` aggregates, which merge
partial results with a numerically stable update, so the summary stays
accurate where raw sums of squares would cancel.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import distributions as D


@dataclass
class Moments:
    """Count, means and population co-moment matrix (sum of centred products)."""
    n: float
    mean: np.ndarray
    comoment: np.ndarray  # sum over rows of (v - mean)(v - mean)'

    def merge(self, other: "Moments") -> "Moments":
        if self.n == 0:
            return other
        if other.n == 0:
            return self
        n = self.n + other.n
        delta = other.mean - self.mean
        mean = self.mean + delta * (other.n / n)
        c = self.comoment + other.comoment + np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(n, mean, c)

    def minus(self, part: "Moments") -> "Moments":
        """Remove ``part`` (a subset of these rows) from the moments."""
        n = self.n - part.n
        if n <= 0:
            return Moments(0.0, np.zeros_like(self.mean), np.zeros_like(self.comoment))
        mean = (self.mean * self.n - part.mean * part.n) / n
        delta = part.mean - mean
        c = self.comoment - part.comoment - np.outer(delta, delta) * (n * part.n / self.n)
        return Moments(n, mean, c)


def comoments(df: DataFrame, columns: list[Column | str], by: Column | str | None = None,
              complete: bool = True) -> dict:
    """Moments of ``columns`` over rows where all are non-null, per ``by`` value.

    Returns ``{group: Moments}`` (key ``None`` without ``by``).  The number of
    groups reaching the Spark driver is the number of ``by`` values, which
    callers keep bounded (folds, a handful of categories).
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    d = len(cols)
    names = [f"__v{i}" for i in range(d)]
    sel = [c.cast("double").alias(nm) for c, nm in zip(cols, names)]
    base = df.select(*(sel + ([F.col(by).alias("__g") if isinstance(by, str) else by.alias("__g")] if by is not None else [])))
    if complete:
        cond = None
        for nm in names:
            c = F.col(nm).isNotNull() & ~F.isnan(F.col(nm))
            cond = c if cond is None else cond & c
        base = base.where(cond)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(nm).alias(f"m{i}") for i, nm in enumerate(names)]
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.covar_pop(names[i], names[j]).alias(f"c{i}_{j}"))
    grouped = base.groupBy("__g") if by is not None else base.groupBy()
    rows = grouped.agg(*aggs).collect()
    out = {}
    for r in rows:
        n = float(r["n"])
        mean = np.array([r[f"m{i}"] or 0.0 for i in range(d)])
        c = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                v = (r[f"c{i}_{j}"] or 0.0) * n
                c[i, j] = c[j, i] = v
        out[r["__g"] if by is not None else None] = Moments(n, mean, c)
    if by is None and None not in out:
        out[None] = Moments(0.0, np.zeros(d), np.zeros((d, d)))
    return out


def total(moments: dict) -> Moments:
    acc = None
    for m in moments.values():
        acc = m if acc is None else acc.merge(m)
    return acc


# ---------------------------------------------------------------- OLS

@dataclass
class LinearFit:
    intercept: float
    coef: np.ndarray          # one per feature; nan for aliased terms
    rss: float
    n: float
    rank: int                 # coefficients fitted, intercept included
    xtx_inv: np.ndarray | None = None   # (X'X)^-1 of the kept centred features
    kept: list[int] | None = None


def _aliased(sxx: np.ndarray, tol: float = 1e-9) -> list[int]:
    """Indices kept in order, dropping any feature in the span of earlier kept ones."""
    kept: list[int] = []
    for j in range(sxx.shape[0]):
        if sxx[j, j] <= 0:
            continue
        if kept:
            a = sxx[np.ix_(kept, kept)]
            b = sxx[kept, j]
            try:
                resid = sxx[j, j] - b @ np.linalg.solve(a, b)
            except np.linalg.LinAlgError:
                continue
            if resid <= tol * sxx[j, j]:
                continue
        kept.append(j)
    return kept


def ols(m: Moments, features: list[int] | None = None, label: int = -1) -> LinearFit:
    """Least squares with intercept from moments; ``label`` indexes the label column."""
    d = m.comoment.shape[0]
    label = label % d
    feats = list(range(d)) if features is None else list(features)
    feats = [f for f in feats if f != label]
    sxx = m.comoment[np.ix_(feats, feats)]
    sxy = m.comoment[feats, label]
    syy = m.comoment[label, label]
    kept_local = _aliased(sxx)
    coef = np.full(len(feats), np.nan)
    inv = None
    if kept_local:
        a = sxx[np.ix_(kept_local, kept_local)]
        inv = np.linalg.inv(a)
        beta = inv @ sxy[kept_local]
        coef[kept_local] = beta
        rss = float(syy - beta @ sxy[kept_local])
        intercept = float(m.mean[label] - beta @ m.mean[[feats[i] for i in kept_local]])
    else:
        rss = float(syy)
        intercept = float(m.mean[label])
    return LinearFit(intercept, coef, max(rss, 0.0), m.n, len(kept_local) + 1, inv, kept_local)


def predict_expr(fit: LinearFit, features: list[Column]) -> Column:
    """The fitted line as a Spark expression (aliased terms contribute nothing)."""
    e = F.lit(fit.intercept)
    for c, w in zip(features, fit.coef):
        if not math.isnan(w):
            e = e + F.lit(float(w)) * c.cast("double")
    return e


def regression_table(m: Moments, names: list[str], label: int = -1, level: float = 0.95) -> list[dict]:
    """Estimates, standard errors, t and p values, intervals and fit statistics.

    ``names`` are the feature names in column order (label excluded).  The
    intercept comes first.  Aliased (collinear) terms get null statistics.
    """
    d = m.comoment.shape[0]
    label = label % d
    feats = [i for i in range(d) if i != label]
    fit = ols(m, feats, label)
    n, p = m.n, fit.rank
    df_res = n - p
    syy = m.comoment[label, label]
    sigma2 = fit.rss / df_res if df_res > 0 else float("nan")
    tq = D.t_quantile(0.5 + level / 2.0, df_res) if df_res > 0 else float("nan")
    r2 = 1.0 - fit.rss / syy if syy > 0 else float("nan")
    adj = 1.0 - (1.0 - r2) * (n - 1) / df_res if df_res > 0 else float("nan")
    fstat = ((syy - fit.rss) / (p - 1)) / sigma2 if p > 1 and df_res > 0 and sigma2 > 0 else float("nan")
    xbar = np.array([m.mean[feats[i]] for i in (fit.kept or [])])
    rows = []

    def stat(est, se):
        if se is None or not math.isfinite(se) or se <= 0 or df_res <= 0:
            return est, None, None, None, None, None
        t = est / se
        return est, se, t, D.t_sf2(t, df_res), est - tq * se, est + tq * se

    var_int = sigma2 * (1.0 / n + (xbar @ fit.xtx_inv @ xbar if fit.kept else 0.0))
    rows.append(("intercept",) + stat(fit.intercept, math.sqrt(var_int) if var_int >= 0 else None))
    for j, name in enumerate(names):
        if math.isnan(fit.coef[j]):
            rows.append((name, None, None, None, None, None, None))
            continue
        k = fit.kept.index(j)
        se = math.sqrt(sigma2 * fit.xtx_inv[k, k])
        rows.append((name,) + stat(float(fit.coef[j]), se))
    out = []
    for r in rows:
        out.append(dict(term=r[0], estimate=r[1], std_error=r[2], t_value=r[3], p_value=r[4],
                        ci_low=r[5], ci_high=r[6], r_squared=_fin(r2), adj_r_squared=_fin(adj),
                        f_statistic=_fin(fstat), df_residual=int(df_res)))
    return out


def _fin(x):
    return None if x is None or not math.isfinite(x) else float(x)


def aic_lm(rss: float, n: float, p: int) -> float:
    """AIC up to a constant, as stepwise selection uses it: n ln(RSS/n) + 2p."""
    return n * math.log(rss / n) + 2 * p if rss > 0 else -math.inf


def aic_gaussian(rss: float, n: float, p: int) -> float:
    """Full Gaussian log-likelihood AIC: n ln(2 pi RSS/n) + n + 2(p + 1)."""
    return n * math.log(2 * math.pi * rss / n) + n + 2 * (p + 1)


def stepwise_aic(m: Moments, names: list[str], label: int = -1, max_steps: int = 10) -> list[dict]:
    """Both-direction stepwise selection by AIC; every candidate is a sub-matrix."""
    d = m.comoment.shape[0]
    label = label % d
    feats = [i for i in range(d) if i != label]
    index = dict(zip(names, feats))
    current = list(names)

    def score(terms):
        fit = ols(m, [index[t] for t in terms], label)
        return aic_lm(fit.rss, m.n, fit.rank)

    cur = score(current)
    path = [dict(step=0, action="start", term=None, aic=cur, terms=len(current))]
    for step in range(1, max_steps + 1):
        cands = []
        for t in current:
            cands.append((score([x for x in current if x != t]), t, "drop"))
        for t in names:
            if t not in current:
                cands.append((score([x for x in names if x in current or x == t]), t, "add"))
        if not cands:
            break
        best = min(cands, key=lambda c: (c[0], c[1]))
        if not best[0] < cur:
            break
        cur = best[0]
        if best[2] == "drop":
            current = [x for x in current if x != best[1]]
        else:
            current = [x for x in names if x in current or x == best[1]]
        path.append(dict(step=step, action=best[2], term=best[1], aic=cur, terms=len(current)))
    return path


# ---------------------------------------------------------------- lasso

def lasso(m: Moments, alpha: float, label: int = -1, iters: int = 10000, tol: float = 1e-12) -> LinearFit:
    """Minimise (1/2n)||y - Xw - b||^2 + alpha ||w||_1 by coordinate descent on moments."""
    d = m.comoment.shape[0]
    label = label % d
    feats = [i for i in range(d) if i != label]
    g = m.comoment[np.ix_(feats, feats)] / m.n
    c = m.comoment[feats, label] / m.n
    w = np.zeros(len(feats))
    diag = np.diag(g).copy()
    for _ in range(iters):
        max_delta = 0.0
        for j in range(len(feats)):
            if diag[j] <= 0:
                continue
            rho = c[j] - g[j] @ w + diag[j] * w[j]
            new = math.copysign(max(abs(rho) - alpha, 0.0), rho) / diag[j]
            max_delta = max(max_delta, abs(new - w[j]))
            w[j] = new
        if max_delta < tol:
            break
    intercept = float(m.mean[label] - w @ m.mean[feats])
    syy = m.comoment[label, label]
    rss = float(syy - 2 * w @ m.comoment[feats, label] + w @ m.comoment[np.ix_(feats, feats)] @ w)
    return LinearFit(intercept, w, rss, m.n, int((w != 0).sum()) + 1)


def sse_on(m: Moments, fit: LinearFit, features: list[int], label: int = -1) -> float:
    """Sum of squared errors of ``fit`` on the rows summarised by ``m``."""
    d = m.comoment.shape[0]
    label = label % d
    w = np.where(np.isnan(fit.coef), 0.0, fit.coef)
    # residual r = y - b - w'x; mean and centred part separately
    mean_r = m.mean[label] - fit.intercept - w @ m.mean[features]
    cyy = m.comoment[label, label]
    cxy = m.comoment[features, label]
    cxx = m.comoment[np.ix_(features, features)]
    centred = cyy - 2 * w @ cxy + w @ cxx @ w
    return float(centred + m.n * mean_r * mean_r)


def gradient_descent_path(m: Moments, w0: tuple[float, float], eta: float, steps: int) -> list[tuple]:
    """Batch gradient descent on [1, x] for y from moments of (x, y).

    Update w <- w - eta X'(Xw - y), not divided by n; records the weights and
    the mean squared error before every step.  No data pass per step: X'X,
    X'y and y'y come from the moments.
    """
    n = m.n
    mx, my = m.mean
    sxx = m.comoment[0, 0] + n * mx * mx
    sxy = m.comoment[0, 1] + n * mx * my
    syy = m.comoment[1, 1] + n * my * my
    xtx = np.array([[n, n * mx], [n * mx, sxx]])
    xty = np.array([n * my, sxy])
    w = np.array(w0, dtype=float)
    out = []
    with np.errstate(all="ignore"):
        for i in range(steps + 1):
            mse = (syy - 2 * w @ xty + w @ xtx @ w) / n
            out.append((i, _fin(w[0]), _fin(w[1]), _fin(mse)))
            if i < steps:
                w = w - eta * (xtx @ w - xty)
    return out
