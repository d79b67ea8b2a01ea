"""Forecasting kernels for one short series: ARIMA(1,1,1) with optional
regressors (regression with ARIMA errors), and additive-trend exponential
smoothing.

The ARIMA likelihood is the exact Gaussian likelihood of the differenced series
from a Kalman filter (Durbin and Koopman, 2012). The innovation variance and
the regression coefficients are concentrated out, so the search runs over the
two ARMA parameters only, by a deterministic Nelder-Mead from a grid of
starting points. All starting points of many series are searched at once, as
arrays. Holt's smoothing is linear in its initial states, so for given
weights the best initial level and trend come from a 2-column least-squares
problem and the search runs over the two weights.
"""

from __future__ import annotations

import math

import numpy as np

Z = np.array([1.0, 0.0])


def nelder_mead(f, x0: np.ndarray, step: float = 0.3, tol: float = 1e-10
                ) -> tuple[np.ndarray, float]:
    """Minimise f from x0 with the Nelder-Mead simplex (deterministic).

    It stops once the values at the corners agree or the corners coincide.
    """
    n = len(x0)
    pts = [np.asarray(x0, float)] + [np.asarray(x0, float) + step * np.eye(n)[i] for i in range(n)]
    vals = [f(p) for p in pts]
    while True:
        order = np.argsort(vals)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        width = np.abs(np.array(pts[1:]) - pts[0]).max()
        if (abs(vals[-1] - vals[0]) <= tol * (abs(vals[0]) + tol)
                or width <= 1e-12 * (1 + np.abs(pts[0]).max())):
            break
        centroid = np.mean(pts[:-1], axis=0)
        xr = centroid + (centroid - pts[-1])
        fr = f(xr)
        if fr < vals[0]:
            xe = centroid + 2 * (centroid - pts[-1])
            fe = f(xe)
            pts[-1], vals[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = xr, fr
        else:
            xc = centroid + 0.5 * (pts[-1] - centroid)
            fc = f(xc)
            if fc < vals[-1]:
                pts[-1], vals[-1] = xc, fc
            else:
                for i in range(1, n + 1):
                    pts[i] = pts[0] + 0.5 * (pts[i] - pts[0])
                    vals[i] = f(pts[i])
    i = int(np.argmin(vals))
    return pts[i], vals[i]


def nelder_mead_many(f, x0: np.ndarray, step: float = 0.3, tol: float = 1e-10
                     ) -> tuple[np.ndarray, np.ndarray]:
    """Run ``nelder_mead`` from every row of x0 side by side.

    ``f(points, i)`` gives the values at some points, where i tells the row of x0 that each
    belongs to. Every search takes the steps that it would take alone.
    """
    m, n = x0.shape
    found, least = np.array(x0, float), np.full(m, np.inf)
    pts = np.concatenate([x0[:, None], x0[:, None] + step * np.eye(n)], axis=1)
    at = np.arange(m)
    vals = f(pts.reshape(-1, n), np.repeat(at, n + 1)).reshape(m, n + 1)
    while True:
        order = np.argsort(vals, axis=1)
        pts, vals = np.take_along_axis(pts, order[:, :, None], 1), np.take_along_axis(vals, order, 1)
        width = np.abs(pts[:, 1:] - pts[:, :1]).max(axis=(1, 2))
        with np.errstate(invalid="ignore"):
            agree = np.abs(vals[:, -1] - vals[:, 0]) <= tol * (np.abs(vals[:, 0]) + tol)
        done = agree | (width <= 1e-12 * (1 + np.abs(pts[:, 0]).max(axis=1)))
        found[at[done]], least[at[done]] = pts[done, 0], vals[done, 0]
        pts, vals, at = pts[~done], vals[~done], at[~done]
        if not len(at):
            return found, least
        worst = pts[:, -1]
        centroid = np.mean(pts[:, :-1], axis=1)
        new = centroid + (centroid - worst)
        value = f(new, at)
        further = value < vals[:, 0]
        # Beyond a new best point, or inside where the reflected one is no help.
        again = np.flatnonzero(further | ~(value < vals[:, -2]))
        reach = np.where(further[again, None], 2 * (centroid - worst)[again], 0.5 * (worst - centroid)[again])
        second = centroid[again] + reach
        second_value = f(second, at[again])
        better = second_value < np.where(further[again], value[again], vals[again, -1])
        new[again[better]], value[again[better]] = second[better], second_value[better]
        shrink = again[~better & ~further[again]]
        moved = np.ones(len(at), bool)
        moved[shrink] = False
        pts[moved, -1], vals[moved, -1] = new[moved], value[moved]
        if len(shrink):
            pts[shrink, 1:] = pts[shrink, :1] + 0.5 * (pts[shrink, 1:] - pts[shrink, :1])
            vals[shrink, 1:] = f(pts[shrink, 1:].reshape(-1, n), np.repeat(at[shrink], n)).reshape(-1, n)


def _system(phi: float, theta: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    t = np.array([[phi, 1.0], [0.0, 0.0]])
    r = np.array([1.0, theta])
    # Stationary covariance: P = T P T' + R R', solved as a linear system.
    a = np.eye(4) - np.kron(t, t)
    p0 = np.linalg.solve(a, np.outer(r, r).ravel()).reshape(2, 2)
    return t, r, p0


def kalman(w: np.ndarray, phi: float, theta: float) -> dict:
    """Filter an ARMA(1,1) series (columns of w filtered together, unit variance).

    The state is (w_t, theta*e_t) with transition [[phi, 1], [0, 0]]. Its first part
    is observed exactly, so after each point only the variance of the second part
    is left, shared by all columns. A single column is filtered in plain numbers,
    which is several times faster than arrays of one. Returns the standardised
    innovations of every column, the innovation variances, and the filtered
    state and covariance after the last point.
    """
    w = w[:, None] if w.ndim == 1 else w
    n, k = w.shape
    rest = theta * theta
    # The stationary variance of the series comes first.
    f = (1.0 + 2 * phi * theta + rest) / (1 - phi * phi)
    expected = 0.0 if k == 1 else np.zeros(k)
    v_std, f_all = [], []
    for row in (w[:, 0].tolist() if k == 1 else w):
        v = row - expected
        v_std.append(v / math.sqrt(f))
        f_all.append(f)
        shock = theta / f * v
        left = rest - rest / f
        expected = phi * row + shock
        f = left + 1.0
    return {"v_std": np.array(v_std).reshape(n, k), "f": np.array(f_all),
            "a_filt": np.vstack([w[-1], np.atleast_1d(shock)]),
            "p_filt": np.array([[0.0, 0.0], [0.0, left]])}


def _phi_theta(u: np.ndarray) -> tuple[float, float]:
    return math.tanh(u[0]) * 0.999, math.tanh(u[1]) * 0.999


def _profile(dy: np.ndarray, dx: np.ndarray | None, phi: float, theta: float) -> dict:
    cols = dy[:, None] if dx is None else np.column_stack([dy, dx])
    kf = kalman(cols, phi, theta)
    vs = kf["v_std"]
    vy = vs[:, 0]
    if dx is not None:
        beta, *_ = np.linalg.lstsq(vs[:, 1:], vy, rcond=None)
        e = vy - vs[:, 1:] @ beta
    else:
        beta, e = np.zeros(0), vy
    m = len(dy)
    sigma2 = float(e @ e) / m
    llf = (-m / 2 * (math.log(2 * math.pi) + math.log(max(sigma2, 1e-300)) + 1)
           - 0.5 * float(np.log(kf["f"]).sum()))
    return {"llf": llf, "beta": beta, "sigma2": sigma2, "std_resid": e / math.sqrt(sigma2)
            if sigma2 > 0 else e, "kf": kf}


def _residual_squares(v: np.ndarray) -> np.ndarray:
    """Squared length of v[:, 0] less its projection on the columns v[:, 1:], for every v[..., i]."""
    left = [v[:, j] for j in range(v.shape[1])]
    for j in range(1, len(left)):
        column = left[j]
        # Twice, so that nearly collinear columns stay orthogonal.
        for _ in range(2):
            for unit in left[1:j]:
                column = column - (unit * column).sum(axis=0) * unit
        before, after = ((c * c).sum(axis=0) for c in (left[j], column))
        # A column that the earlier ones express adds nothing.
        adds = after > 1e-28 * before
        left[j] = column * np.where(adds, 1 / np.sqrt(np.where(adds, after, 1.0)), 0.0)
    rest = left[0]
    for unit in left[1:]:
        rest = rest - (unit * rest).sum(axis=0) * unit
    return (rest * rest).sum(axis=0)


def _negative_likelihoods(w: np.ndarray, size: np.ndarray, phi: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """-log likelihood as in ``_profile`` of many series w[time, column, i] with ``size[i]`` points each."""
    rest = theta * theta
    f = (1.0 + 2 * phi * theta + rest) / (1 - phi * phi)
    expected = np.zeros(w.shape[1:])
    v_std, f_all = np.empty(w.shape), np.empty((len(w), w.shape[2]))
    for t, row in enumerate(w):
        v = row - expected
        np.divide(v, np.sqrt(f), out=v_std[t])
        f_all[t] = f
        expected = phi * row + theta / f * v
        f = rest - rest / f + 1.0
    inside = np.arange(len(w))[:, None] < size
    squares = _residual_squares(np.where(inside[:, None], v_std, 0.0))
    out = (size / 2 * (math.log(2 * math.pi) + np.log(np.maximum(squares / size, 1e-300)) + 1)
           + 0.5 * np.where(inside, np.log(f_all), 0.0).sum(axis=0))
    return np.where(np.isnan(out), np.inf, out)


# Series are searched in groups of about so many numbers, which fit a processor's cache.
GROUP_VALUES = 1 << 14


def _best_parameters(columns: list[np.ndarray]) -> np.ndarray:
    """The most likely (phi, theta), as taken by ``_phi_theta``, of each array of differenced columns."""
    size = np.array([len(c) for c in columns])
    w = np.zeros((size.max(), columns[0].shape[1], len(columns)))
    for i, c in enumerate(columns):
        w[:len(c), :, i] = c

    def search(starts: np.ndarray, series: np.ndarray, step: float) -> tuple[np.ndarray, np.ndarray]:
        def value(u: np.ndarray, i: np.ndarray) -> np.ndarray:
            phi, theta = (np.tanh(u) * 0.999).T
            return _negative_likelihoods(w[:, :, series[i]], size[series[i]], phi, theta)
        return nelder_mead_many(value, starts, step)

    grid = [math.atanh(p / 0.999) for p in (-0.6, 0.0, 0.6)]
    starts = np.array([(p, q) for p in grid for q in grid])
    each = np.arange(len(columns))
    points, values = search(np.tile(starts, (len(columns), 1)), np.repeat(each, len(starts)), 0.3)
    points, values = points.reshape(len(columns), -1, 2), values.reshape(len(columns), -1)
    best, least = points[:, 0], values[:, 0]
    for k in range(1, len(starts)):
        lower = values[:, k] < least - 1e-12
        best, least = np.where(lower[:, None], points[:, k], best), np.where(lower, values[:, k], least)
    # Restart from the best point: the simplex can stall on a flat likelihood.
    again, value = search(best, each, 0.1)
    return np.where((value < least)[:, None], again, best)


def fit_arima111(y: np.ndarray, x: np.ndarray | None = None) -> dict:
    """Fit y = x'beta + u, u ~ ARIMA(1,1,1) without a constant, by exact ML.

    y (and x) are in time order without gaps in the rows used. Works on
    differences; the scale of y is divided out for the search.
    """
    return fit_arima111_many([(y, x)])[0]


def fit_arima111_many(series: list[tuple[np.ndarray, np.ndarray | None]]) -> list[dict]:
    """``fit_arima111`` of many series, all with the same number of regressors, in one search."""
    scaled = []
    for y, x in series:
        dy = np.diff(np.asarray(y, float))
        scale = float(np.std(dy)) or float(np.abs(dy).max()) or 1.0
        scaled.append((dy / scale, None if x is None else np.diff(np.asarray(x, float), axis=0) / scale, scale))
    columns = [dy[:, None] if dx is None else np.column_stack([dy, dx]) for dy, dx, _ in scaled]
    # Series of like length go together, since all are filled up to the longest.
    order = sorted(range(len(columns)), key=lambda i: len(columns[i]))
    fits: list[dict] = [{}] * len(series)
    while order:
        count = max(1, GROUP_VALUES // columns[order[0]].size)
        group, order = order[:count], order[count:]
        for i, u in zip(group, _best_parameters([columns[i] for i in group]), strict=True):
            fits[i] = _fit_at(u, *series[i], *scaled[i])
    return fits


def _fit_at(best_u: np.ndarray, y: np.ndarray, x: np.ndarray | None, dys: np.ndarray, dx: np.ndarray | None,
            scale: float) -> dict:
    """The fit with the ARMA parameters that a search has found."""
    phi, theta = _phi_theta(best_u)
    prof = _profile(dys, dx, phi, theta)
    beta = prof["beta"]  # in units of y per unit of x (scale cancels)
    m = len(dys)
    k = 2 + len(beta) + 1
    llf = prof["llf"] - m * math.log(scale)
    return {"phi": phi, "theta": theta, "beta": beta, "sigma2": prof["sigma2"] * scale ** 2,
            "llf": llf, "aic": -2 * llf + 2 * k, "bic": -2 * llf + math.log(m) * k,
            "n": len(y), "std_resid": prof["std_resid"], "scale": scale,
            "state": prof["kf"]["a_filt"][:, 0] * scale - (
                prof["kf"]["a_filt"][:, 1:] @ beta * scale if len(beta) else 0.0),
            "state_cov": prof["kf"]["p_filt"], "last_y": float(y[-1]),
            "last_x": None if x is None else np.asarray(x, float)[-1]}


def forecast_arima111(fit: dict, steps: int, x_future: np.ndarray | None = None
                      ) -> tuple[np.ndarray, np.ndarray]:
    """Level forecasts and their standard errors for steps 1..steps."""
    phi, theta, s2 = fit["phi"], fit["theta"], fit["sigma2"]
    t, r, _ = _system(phi, theta)
    # Augmented state [c, alpha]: c accumulates the forecast differences of u.
    tt = np.zeros((3, 3))
    tt[0, 0] = 1.0
    tt[0, 1:] = Z @ t
    tt[1:, 1:] = t
    rr = np.concatenate([[Z @ r], r])
    a = np.concatenate([[0.0], fit["state"]])
    p = np.zeros((3, 3))
    p[1:, 1:] = fit["state_cov"]
    level = fit["last_y"]
    prev_x = fit["last_x"]
    means, ses = np.zeros(steps), np.zeros(steps)
    for h in range(steps):
        a = tt @ a
        p = tt @ p @ tt.T + np.outer(rr, rr)
        reg = 0.0
        if x_future is not None:
            reg = float((x_future[h] - prev_x) @ fit["beta"])
            prev_x = x_future[h]
        level = level + reg
        means[h] = level + a[0]
        ses[h] = math.sqrt(max(p[0, 0], 0.0) * s2)
    return means, ses


def holt_fit(y: np.ndarray, grid: int = 21) -> dict:
    """Additive-trend smoothing with weights and initial states minimising the SSE."""
    y = np.asarray(y, float)
    n = len(y)
    scale = float(np.abs(y).max()) or 1.0
    ys = y / scale

    def run(a, c, l0, b0, series):
        lvl, tr = l0, b0
        err = np.empty(n)
        for i in range(n):
            pred = lvl + tr
            err[i] = series[i] - pred
            new = a * series[i] + (1 - a) * pred
            tr = c * (new - lvl) + (1 - c) * tr
            lvl = new
        return err, lvl, tr

    def sse_for(a, c):
        e0, *_ = run(a, c, 0.0, 0.0, ys)
        el, *_ = run(a, c, 1.0, 0.0, np.zeros(n))
        eb, *_ = run(a, c, 0.0, 1.0, np.zeros(n))
        m = np.column_stack([-el, -eb])
        coef, *_ = np.linalg.lstsq(m, e0, rcond=None)
        r = e0 - m @ coef
        return float(r @ r), coef

    best = (math.inf, 0.5, 0.5)
    for a in np.linspace(0, 1, grid):
        for c in np.linspace(0, 1, grid):
            s, _ = sse_for(a, c)
            if s < best[0] - 1e-15:
                best = (s, a, c)

    def f(u):
        a, c = u
        if not (0 <= a <= 1 and 0 <= c <= 1):
            return math.inf
        return sse_for(a, c)[0]

    u, _ = nelder_mead(f, np.array([best[1], best[2]]), step=0.05)
    if f(u) > best[0]:
        u = np.array([best[1], best[2]])
    a, c = float(u[0]), float(u[1])
    sse, (l0, b0) = sse_for(a, c)
    _, lvl, tr = run(a, c, l0, b0, ys)
    return {"alpha": a, "beta": c, "l0": l0 * scale, "b0": b0 * scale, "level": lvl * scale,
            "trend": tr * scale, "sse": sse * scale ** 2, "n": n}


def holt_forecast(fit: dict, steps: int) -> np.ndarray:
    return np.array([fit["level"] + h * fit["trend"] for h in range(1, steps + 1)])


# --- general ARIMA(p, d, q) ---------------------------------------------------------

def _pacf_to_coef(r: np.ndarray) -> np.ndarray:
    """Coefficients of a stationary AR polynomial from partial autocorrelations in (-1, 1)."""
    coef = np.zeros(0)
    for k, rk in enumerate(r):
        coef = np.concatenate([coef - rk * coef[::-1], [rk]]) if k else np.array([rk])
    return coef


def _harvey(phi: np.ndarray, theta: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    p, q = len(phi), len(theta)
    r = max(p, q + 1)
    t = np.zeros((r, r))
    t[:p, 0] = phi
    t[:-1, 1:] += np.eye(r - 1)
    rr = np.zeros(r)
    rr[0] = 1.0
    rr[1:q + 1] = theta
    p0 = np.linalg.solve(np.eye(r * r) - np.kron(t, t), np.outer(rr, rr).ravel()).reshape(r, r)
    return t, rr, p0


def _kalman_general(w: np.ndarray, t: np.ndarray, rr: np.ndarray, p0: np.ndarray) -> dict:
    """Kalman filter of ARMA columns in Harvey form with unit innovation variance."""
    n, k = w.shape
    r = len(rr)
    a = np.zeros((r, k))
    p = p0.copy()
    q = np.outer(rr, rr)
    v_std = np.empty((n, k))
    f_all = np.empty(n)
    a_f, p_f = a, p
    for i in range(n):
        f = p[0, 0]
        f_all[i] = f
        v = w[i] - a[0]
        v_std[i] = v / math.sqrt(f)
        gain = p[:, 0] / f
        a = a + np.outer(gain, v)
        p = p - np.outer(gain, p[0])
        a_f, p_f = a, p
        a = t @ a
        p = t @ p @ t.T + q
    return {"v_std": v_std, "f": f_all, "a_filt": a_f, "p_filt": p_f}


def _diff(y: np.ndarray, d: int) -> np.ndarray:
    for _ in range(d):
        y = np.diff(y, axis=0)
    return y


def fit_arima(y: np.ndarray, order: tuple[int, int, int] = (1, 1, 1)) -> dict:
    """Exact Gaussian ML fit of ARIMA(p, d, q); a constant mean only when d = 0.

    AR and MA parameters are searched through partial autocorrelations, so every
    candidate is stationary and invertible; the innovation variance and the mean
    are concentrated out of the likelihood.
    """
    p, d, q = order
    y = np.asarray(y, float)
    w = _diff(y, d)
    scale = float(np.std(w)) or float(np.abs(w).max()) or 1.0
    if d == 0:
        scale = float(np.std(y)) or 1.0
    ws = w / scale
    x = np.ones((len(ws), 1)) if d == 0 else None

    def params(u):
        phi = _pacf_to_coef(np.tanh(u[:p]) * 0.999) if p else np.zeros(0)
        theta = -_pacf_to_coef(np.tanh(u[p:]) * 0.999) if q else np.zeros(0)
        return phi, theta

    def profile(u):
        phi, theta = params(u)
        t, rr, p0 = _harvey(phi, theta)
        cols = ws[:, None] if x is None else np.column_stack([ws, x])
        kf = _kalman_general(cols, t, rr, p0)
        vs = kf["v_std"]
        if x is not None:
            beta, *_ = np.linalg.lstsq(vs[:, 1:], vs[:, 0], rcond=None)
            e = vs[:, 0] - vs[:, 1:] @ beta
        else:
            beta, e = np.zeros(0), vs[:, 0]
        m = len(ws)
        s2 = float(e @ e) / m
        llf = (-m / 2 * (math.log(2 * math.pi) + math.log(max(s2, 1e-300)) + 1)
               - 0.5 * float(np.log(kf["f"]).sum()))
        return llf, beta, s2, kf, phi, theta

    def negll(u):
        try:
            return -profile(u)[0]
        except np.linalg.LinAlgError:
            return math.inf

    k = p + q
    if k == 0:
        best_u = np.zeros(0)
    else:
        best_u, best_v = None, math.inf
        for start in (-0.5, 0.0, 0.5):
            u, v = nelder_mead(negll, np.full(k, math.atanh(start)))
            if v < best_v - 1e-12:
                best_u, best_v = u, v
        u, v = nelder_mead(negll, best_u, step=0.1)
        if v < best_v:
            best_u = u
    llf, beta, s2, kf, phi, theta = profile(best_u)
    m = len(ws)
    mean = float(beta[0] * scale) if d == 0 else 0.0
    state = kf["a_filt"][:, 0] - (kf["a_filt"][:, 1:] @ beta if x is not None else 0.0)
    llf -= m * math.log(scale)
    n_par = k + 1 + (1 if d == 0 else 0)
    return {"order": order, "phi": phi, "theta": theta, "mean": mean, "sigma2": s2 * scale ** 2,
            "llf": llf, "aic": -2 * llf + 2 * n_par, "bic": -2 * llf + math.log(m) * n_par,
            "state": state * scale, "state_cov": kf["p_filt"], "tail": y[-d:] if d else y[:0]}


def forecast_arima(fit: dict, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Level forecasts and standard errors of a fitted ARIMA(p, d, q) for steps 1..steps.

    The differenced forecasts and the joint covariance of their errors come from
    the state space; undifferencing is a linear map (cumulative sums started at
    the last observed values), applied to the means and to the covariance.
    """
    _, d, _ = fit["order"]
    t, rr, _ = _harvey(fit["phi"], fit["theta"])
    a = fit["state"].copy()
    p = fit["state_cov"].copy()
    means = np.zeros(steps)
    preds = []
    for h in range(steps):
        a = t @ a
        p = t @ p @ t.T + np.outer(rr, rr)
        means[h] = a[0]
        preds.append(p.copy())
    cov = np.zeros((steps, steps))
    for i in range(steps):
        m = preds[i]
        for j in range(i, steps):
            cov[i, j] = cov[j, i] = m[0, 0] if j == i else (np.linalg.matrix_power(t, j - i) @ m)[0, 0]
    cov *= fit["sigma2"]
    level, lmap = means + fit["mean"], np.eye(steps)
    tail = list(fit["tail"])
    for k in range(d, 0, -1):
        # Undo one difference: x_h = last + cumulative sum of the differences.
        last = _diff(np.asarray(tail, float), k - 1)[-1]
        level = last + np.cumsum(level)
        lmap = np.tril(np.ones((steps, steps))) @ lmap
    level_cov = lmap @ cov @ lmap.T
    return level, np.sqrt(np.clip(np.diag(level_cov), 0, None))


# --- exponential smoothing with optional trend and season ---------------------------

def _ets_run(y: np.ndarray, trend: str | None, seasonal: str | None, m: int, a: float, b: float,
             g: float, l0: float, b0: float, s0: np.ndarray):
    lvl, tr = l0, b0
    season = list(s0)
    err = np.empty(len(y))
    for i, v in enumerate(y):
        s = season[i % m] if seasonal else (1.0 if seasonal == "mul" else 0.0)
        base = lvl + tr if trend == "add" else (lvl * tr if trend == "mul" else lvl)
        pred = base * s if seasonal == "mul" else base + (s if seasonal == "add" else 0.0)
        err[i] = v - pred
        desea = v / s if seasonal == "mul" else v - (s if seasonal == "add" else 0.0)
        new = a * desea + (1 - a) * base
        if trend == "add":
            tr = b * (new - lvl) + (1 - b) * tr
        elif trend == "mul":
            tr = b * (new / lvl) + (1 - b) * tr if lvl != 0 else tr
        if seasonal == "add":
            season[i % m] = g * (v - new) + (1 - g) * s
        elif seasonal == "mul":
            season[i % m] = g * (v / new) + (1 - g) * s if new != 0 else s
        lvl = new
    return err, lvl, tr, season


def ets_fit(y: np.ndarray, trend: str | None = "add", seasonal: str | None = None,
            seasonal_periods: int | None = None) -> dict:
    """Exponential smoothing with trend and season each None, 'add' or 'mul', undamped.

    Weights in [0, 1] and initial states minimise the sum of squared one-step
    errors. The additive-trend, non-seasonal case is solved exactly by
    ``holt_fit``; other forms search weights and states together with
    Nelder-Mead from a classical decomposition start. Multiplicative forms need
    positive data and seasonal forms two full cycles.
    """
    y = np.asarray(y, float)
    if trend == "add" and seasonal is None:
        fit = holt_fit(y)
        return {**fit, "trend_kind": "add", "seasonal_kind": None, "m": 1, "season": [],
                "gamma": 0.0}
    m = int(seasonal_periods or 1) if seasonal else 1
    if (trend == "mul" or seasonal == "mul") and np.any(y <= 0):
        raise ValueError("multiplicative forms need positive data")
    if seasonal and len(y) < 2 * m:
        raise ValueError("seasonal forms need two full cycles")
    scale = float(np.abs(y).mean()) or 1.0
    ys = y / scale
    if seasonal:
        first = ys[:m]
        s0 = first / first.mean() if seasonal == "mul" else first - first.mean()
        l0 = float(first.mean())
        b0 = float((ys[m:2 * m].mean() - first.mean()) / m)
    else:
        s0, l0, b0 = np.zeros(1), float(ys[0]), float(ys[1] - ys[0]) if len(ys) > 1 else 0.0
    if trend == "mul":
        b0 = float(ys[1] / ys[0]) if len(ys) > 1 else 1.0
    x0 = np.concatenate([[0.5, 0.1, 0.1, l0, b0], s0])

    def sse(u):
        a, b, g = (min(1.0, max(0.0, v)) for v in u[:3])
        if any(v < 0 or v > 1 for v in u[:3]):
            return math.inf
        e, *_ = _ets_run(ys, trend, seasonal, m, a, b, g, u[3], u[4], u[5:])
        return float(e @ e) if np.all(np.isfinite(e)) else math.inf

    best, best_v = x0, sse(x0)
    for start in (0.2, 0.5, 0.8):
        u0 = x0.copy()
        u0[:3] = start
        u, v = nelder_mead(sse, u0, step=0.1)
        if v < best_v:
            best, best_v = u, v
    u, v = nelder_mead(sse, best, step=0.02)
    if v < best_v:
        best, best_v = u, v
    a, b, g = best[:3]
    _, lvl, tr, season = _ets_run(ys, trend, seasonal, m, a, b, g, best[3], best[4], best[5:])
    tr_out = tr * scale if trend == "add" else tr
    return {"alpha": a, "beta": b, "gamma": g, "level": lvl * scale, "trend": tr_out,
            "season": [s * scale if seasonal == "add" else s for s in season],
            "trend_kind": trend, "seasonal_kind": seasonal, "m": m, "n": len(y),
            "sse": best_v * scale ** 2}


def ets_forecast_values(fit: dict, steps: int) -> np.ndarray:
    out = np.empty(steps)
    n, m = fit.get("n", 0), fit.get("m", 1)
    for h in range(1, steps + 1):
        if fit["trend_kind"] == "add":
            base = fit["level"] + h * fit["trend"]
        elif fit["trend_kind"] == "mul":
            base = fit["level"] * fit["trend"] ** h
        else:
            base = fit["level"]
        if fit["seasonal_kind"]:
            s = fit["season"][(n + h - 1) % m]
            base = base * s if fit["seasonal_kind"] == "mul" else base + s
        out[h - 1] = base
    return out
