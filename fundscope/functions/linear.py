"""Least-squares kernels for one small design matrix (one fund's rows).

These run inside ``applyInPandas`` on a single series; the series length is
bounded by its number of periods, so each solve is tiny.
"""

from __future__ import annotations

import math

import numpy as np

from fundscope.functions.distributions import f_sf, norm_sf, t_ppf, t_two_sided

RCOND = 1e-15


def pinv(a: np.ndarray) -> np.ndarray:
    return np.linalg.pinv(a, rcond=RCOND)


def rank(x: np.ndarray, n: int | None = None) -> int:
    """Numerical rank; ``n`` is the number of rows that x stands for, if not its own."""
    if x.size == 0:
        return 0
    s = np.linalg.svd(x, compute_uv=False)
    return int((s > s.max() * max(*x.shape, n or 0) * np.finfo(float).eps).sum()) if s.max() > 0 else 0


def ols(x: np.ndarray, y: np.ndarray, n: int | None = None) -> dict:
    """Minimum-norm least squares of y on the columns of x (constant included by caller).

    ``n`` is the number of rows that x and y stand for, if not their own: then they are
    a few rows with the means and covariances of many (see ``operators.reduction``).
    Returns coefficients, standard errors, t and p values, 95% bounds, rank,
    residuals and the fit statistics; statistics that are undefined are None.
    """
    p, n = x.shape[1], len(x) if n is None else n
    share = n / len(x) if len(x) else 1.0
    coef = pinv(x) @ y
    resid = y - x @ coef
    r = rank(x, n)
    df = n - r
    out = {"n": n, "rank": r, "df_resid": df, "coef": coef, "resid": resid,
           "std_err": [None] * p, "t": [None] * p, "p": [None] * p,
           "ci_low": [None] * p, "ci_high": [None] * p}
    ssr = float(resid @ resid) * share
    out["ssr"] = ssr
    if df < 1:
        return out
    sigma2 = ssr / df
    cov = sigma2 * pinv(x.T @ x) / share
    q = t_ppf(0.975, df)
    for j in range(p):
        v = cov[j, j]
        se = math.sqrt(v) if v > 0 else None
        out["std_err"][j] = se
        if se:
            tv = coef[j] / se
            out["t"][j] = tv
            out["p"][j] = t_two_sided(tv, df)
            out["ci_low"][j] = coef[j] - q * se
            out["ci_high"][j] = coef[j] + q * se
    return out


def fit_stats(y: np.ndarray, fit: dict) -> dict:
    """R-squared, adjusted R-squared, F test, log-likelihood, AIC and BIC."""
    n, r, df = fit["n"], fit["rank"], fit["df_resid"]
    ssr = fit["ssr"]
    sst = float(((y - y.mean()) ** 2).sum()) * (n / len(y) if len(y) else 1.0)
    res = {"n": n, "rank": r, "df_model": r - 1, "df_resid": df, "r2": None, "adj_r2": None,
           "f_stat": None, "f_p": None, "llf": None, "aic": None, "bic": None, "status": None}
    if df < 1:
        res["status"] = "too_short"
        return res
    if sst <= 0 or ssr <= 0 or r - 1 < 1:
        res["status"] = "degenerate"
    if sst > 0:
        res["r2"] = 1 - ssr / sst
        res["adj_r2"] = 1 - (1 - res["r2"]) * (n - 1) / df
        if r - 1 >= 1 and ssr > 0:
            f = ((sst - ssr) / (r - 1)) / (ssr / df)
            res["f_stat"] = f
            res["f_p"] = f_sf(f, r - 1, df)
    if ssr > 0:
        llf = -n / 2 * (math.log(2 * math.pi) + math.log(ssr / n) + 1)
        res["llf"] = llf
        res["aic"] = -2 * llf + 2 * r
        res["bic"] = -2 * llf + math.log(n) * r
    return res


def standardize(x: np.ndarray, ref: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(x - mean) / population std of ``ref`` (default x); a constant column divides by 1."""
    ref = x if ref is None else ref
    mu = ref.mean(axis=0)
    sd = ref.std(axis=0)
    sd = np.where(sd > 0, sd, 1.0)
    return (x - mu) / sd, mu, sd


def linear_fit(z: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Intercept and minimum-norm slopes of y on centred columns z."""
    zc = z - z.mean(axis=0)
    w = pinv(zc) @ (y - y.mean())
    return float(y.mean() - z.mean(axis=0) @ w), w


def ridge_fit(z: np.ndarray, y: np.ndarray, alpha: float = 1.0) -> tuple[float, np.ndarray]:
    """Ridge with the penalty alpha*|w|^2 on the slopes only."""
    zm = z.mean(axis=0)
    zc = z - zm
    w = np.linalg.solve(zc.T @ zc + alpha * np.eye(z.shape[1]), zc.T @ (y - y.mean()))
    return float(y.mean() - zm @ w), w


def _steepest_zero(grad: np.ndarray, w: np.ndarray, alpha: float, tol: float) -> int | None:
    """The unused feature whose gradient exceeds the penalty most, or None."""
    gain = np.where(w == 0, np.abs(grad) - alpha, -math.inf)
    j = int(np.argmax(gain))
    return j if gain[j] > tol else None


def _one_by_one(gram: np.ndarray, cross: np.ndarray, w: np.ndarray, alpha: float) -> np.ndarray:
    """Every slope in turn moved to its best value given the others."""
    w = w.copy()
    for j in np.flatnonzero(np.diag(gram)):
        rho = cross[j] - gram[j] @ w + gram[j, j] * w[j]
        w[j] = math.copysign(max(abs(rho) - alpha, 0.0), rho) / gram[j, j]
    return w


def _on_the_way(zc: np.ndarray, w: np.ndarray, used: np.ndarray, ask: np.ndarray, step: np.ndarray
                ) -> list[np.ndarray]:
    """Slopes at the best point along ``step``, and where a used slope reaches zero before it."""
    bend = float(np.sum((zc[:, used] @ step) ** 2)) / len(zc)
    reach = [float(ask @ step) / bend] if bend > 0 else []
    with np.errstate(divide="ignore", invalid="ignore"):
        crossings = np.where(step != 0, -w[used] / step, -1.0)
    reach += [t for t in crossings if t > 0 and (not reach or t < reach[0])]
    out = []
    for t in reach:
        new = np.zeros(len(w))
        new[used] = w[used] + t * step
        new[used[crossings == t]] = 0.0
        out.append(new)
    return out


def lasso_fit(z: np.ndarray, y: np.ndarray, alpha: float = 0.05) -> tuple[float, np.ndarray]:
    """Lasso minimising (1/2n)|y - b - Zw|^2 + alpha*|w|_1 (intercept not penalised).

    Feature-sign search: with the signs of the used slopes fixed, the problem is
    a least-squares one. A step goes to its solution, or to the best point on
    the way where a slope reaches zero and leaves. Then the unused feature that
    helps most enters. Each step lowers the objective, so no set of signs comes
    twice and the search ends at the minimum, also for collinear features.
    """
    n, p = z.shape
    zm, ym = z.mean(axis=0), y.mean()
    zc, yc = z - zm, y - ym
    gram, cross = zc.T @ zc / n, zc.T @ yc / n
    tol = 1e-8 * alpha + 1e-14 * float(np.abs(cross).max(initial=0.0))

    def objective(w):
        r = yc - zc @ w
        return float(r @ r) / (2 * n) + alpha * float(np.abs(w).sum())

    w, best = np.zeros(p), objective(np.zeros(p))
    while True:
        signs = np.sign(w)
        entering = None
        used = np.flatnonzero(signs)
        slope = cross - gram @ w
        if np.abs(slope[used] - alpha * signs[used]).max(initial=0.0) <= tol:
            entering = _steepest_zero(slope, w, alpha, tol)
            if entering is None:
                break
            signs[entering] = np.sign(slope[entering])
            used = np.flatnonzero(signs)
        # What the signed least-squares problem still asks for. It is solved from the columns
        # themselves: their products would lose the narrow directions of nearly collinear features.
        ask = slope[used] - alpha * signs[used]
        _, size, axes = np.linalg.svd(zc[:, used], full_matrices=False)
        rank = int((size > size.max() * max(n, len(used)) * np.finfo(float).eps).sum())
        value, new = best, w
        # The narrowest direction may be nothing but rounding error. A step that fails is
        # taken again without it, so that the search need not creep along such a valley.
        while value >= best and rank:
            along = axes[:rank] @ ask
            # The part that the features cannot express points along a flat valley of the fit.
            flat = ask - axes[:rank].T @ along
            step = flat if np.abs(flat).max() > 1e-9 * np.abs(ask).max() else axes[:rank].T @ (
                along * n / size[:rank] ** 2)
            value, new = min(((objective(v), v) for v in _on_the_way(zc, w, used, ask, step)),
                             key=lambda o: o[0], default=(best, w))
            rank -= 1
        if value >= best:
            # Rounding can spoil a joint step on nearly collinear features; slopes
            # moved one at a time still go down, unless this is the minimum.
            new = _one_by_one(gram, cross, w, alpha)
            value = objective(new)
            if value >= best:
                break
        w, best = new, value
    return float(ym - zm @ w), w


def lasso_objective(z: np.ndarray, y: np.ndarray, b: float, w: np.ndarray, alpha: float) -> float:
    r = y - b - z @ w
    return float(r @ r) / (2 * len(y)) + alpha * float(np.abs(w).sum())


def z_two_sided(z: float) -> float:
    return 2 * norm_sf(abs(z))
