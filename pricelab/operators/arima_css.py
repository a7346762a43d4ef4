"""Per-series ARIMA fits with moving-average terms, by conditional least squares.

With MA terms the residuals are recursive (e_t depends on e_{t-1}), so a fit
needs the whole ordered series of one instrument. Series are packed into one
row each (``pack_series``), spread round-robin over tasks and fitted with
NumPy inside ``mapInPandas`` (``fit_packed``). A series is bounded by the
trading calendar.

Model: z = d-th difference of y, z_t = c + sum phi_i z_{t-i} + sum theta_j e_{t-j} + e_t,
errors before the first fitted point are 0 (conditional sum of squares, CSS).
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd

MIN_ARMA_121_LENGTH = 8
BOUND = 0.99999
# KPSS level-stationarity critical value at 5%.
KPSS_CRITICAL_5PCT = 0.463

ARMA_121_SCHEMA = ("instrument_id long, n_obs long, status string, intercept double, "
                   "ar1 double, ma1 double, css double")
AUTO_SCHEMA = ("instrument_id long, p int, d int, q int, intercept double, ar array<double>, "
               "ma array<double>, sigma2 double, aic double, n_obs long, status string")

AUTO_FORECAST_SCHEMA = ("instrument_id long, p int, d int, q int, intercept double, ar array<double>, "
                        "ma array<double>, forecasts array<double>, n_obs long, status string")


def ar1_filter(u: np.ndarray, theta: float, block: int = 64) -> np.ndarray:
    """e_t = u_t - theta * e_{t-1} along the last axis, with e before the
    first point 0.

    Within blocks of ``block`` points the recursion is one product with a
    lower-triangular matrix of powers of -theta; only the carry between
    blocks is sequential, so a series of n points takes n / block Python
    steps instead of n.
    """
    n = u.shape[-1]
    nb = -(-n // block)
    lead = u.shape[:-1]
    padded = np.zeros(lead + (nb * block,))
    padded[..., :n] = u
    blocks = padded.reshape(lead + (nb, block))
    r = -theta
    k = np.arange(block)
    expo = k[:, None] - k[None, :]
    lower = np.where(expo >= 0, r ** np.maximum(expo, 0), 0.0)
    out = blocks @ lower.T
    carry_weight = r ** (k + 1)
    carry = np.zeros(lead)
    for b in range(nb):
        out[..., b, :] += carry[..., None] * carry_weight
        carry = out[..., b, -1]
    return out.reshape(lead + (nb * block,))[..., :n]


def _css_at(z: np.ndarray, theta: float) -> tuple[float, float, float]:
    """Least CSS of ARMA(1,1) with intercept for a given theta: (css, c, phi).

    The errors e_t = z_t - c - phi z_{t-1} - theta e_{t-1}, from the second
    point on (the first error is 0), are linear in c and phi once z, its lag
    and the constant are filtered, so both follow by least squares. If phi
    leaves its bounds, the best phi lies on the nearer bound.
    """
    a, lag, one = ar1_filter(np.stack([z[1:], z[:-1], np.ones(len(z) - 1)]), theta)
    (c, phi), *_ = np.linalg.lstsq(np.column_stack([one, lag]), a, rcond=None)
    if abs(phi) > BOUND:
        phi = math.copysign(BOUND, phi)
        c = float((a - phi * lag) @ one / (one @ one))
    e = a - c * one - phi * lag
    return float(e @ e), float(c), float(phi)


def fit_arma11(z: np.ndarray) -> tuple[float, float, float, float]:
    """Minimise CSS over |phi| < 1, |theta| < 1; returns (c, phi, theta, css).

    Only theta is searched: a grid gives the three best starts, and each is
    refined by steps that grow after a move and shrink when neither side is better.
    """
    grid = np.append(np.linspace(-0.98, 0.98, 50), [-BOUND, BOUND])
    scores = [_css_at(z, th)[0] for th in grid]
    best = None
    for start in np.argsort(scores)[:3]:
        theta, css, step = grid[start], scores[start], 0.02
        while step > 1e-10:
            sides = np.clip([theta - step, theta + step], -BOUND, BOUND)
            found = [_css_at(z, th)[0] for th in sides]
            side = int(np.argmin(found))
            if found[side] < css:
                theta, css, step = sides[side], found[side], min(step * 2, 0.25)
            else:
                step /= 4
        if best is None or css < best[0]:
            best = css, theta
    css, c, phi = _css_at(z, best[1])
    return c, phi, float(best[1]), css


def arma_121(iid: int, y: np.ndarray) -> dict:
    """Fit ARIMA(1,2,1) to one date-ordered series."""
    n = len(y)
    row = {"instrument_id": iid, "n_obs": n, "status": "ok", "intercept": None,
           "ar1": None, "ma1": None, "css": None}
    if n < MIN_ARMA_121_LENGTH:
        row["status"] = "too_short"
    else:
        z = y[2:] - 2 * y[1:-1] + y[:-2]
        c, phi, theta, css = fit_arma11(z)
        row.update(intercept=c, ar1=phi, ma1=theta, css=css)
    return row


# ------------------------------------------------------ automatic order ----

def kpss_level(x: np.ndarray) -> float:
    """KPSS level-stationarity statistic with a Newey-West long-run variance."""
    n = len(x)
    e = x - x.mean()
    s = np.cumsum(e)
    lags = int(math.floor(4 * (n / 100.0) ** 0.25))
    lrv = float(e @ e) / n
    for k in range(1, min(lags, n - 1) + 1):
        w = 1.0 - k / (lags + 1.0)
        lrv += 2.0 * w * float(e[k:] @ e[:-k]) / n
    if lrv <= 0:
        return 0.0
    return float(s @ s) / (n * n * lrv)


def ma_filter(u: np.ndarray, ma: np.ndarray, block: int = 64) -> np.ndarray:
    """e_t = u_t - ma_1 e_{t-1} - ma_2 e_{t-2} - ... along the last axis, with e before the first point 0.

    Blocks as in ``ar1_filter``; what one block leaves to the next are its last errors. These
    are carried over 1, 2, 4, ... blocks at once, so long series take few steps.
    """
    q, n = len(ma), u.shape[-1]
    after = -ma[::-1][None, :]  # errors by the q before them, without input
    while len(after) < max(block, q):
        after = np.concatenate([after, after @ np.concatenate([np.eye(q), after])[-q:]])
    block = len(after)
    count = -(-n // block)
    answer = np.concatenate([[1.0], after[:-1, -1]])
    lag = np.arange(block)[:, None] - np.arange(block)
    lower = np.where(lag >= 0, answer[np.maximum(lag, 0)], 0.0)
    padded = np.zeros(u.shape[:-1] + (count * block,))
    padded[..., :n] = u
    own = padded.reshape(u.shape[:-1] + (count, block)) @ lower.T
    left, over, reach = own[..., -q:].copy(), after[-q:].T, 1
    while reach < count:
        left[..., reach:, :] += left[..., :-reach, :] @ over
        over, reach = over @ over, 2 * reach
    own[..., 1:, :] += left[..., :-1, :] @ after.T
    return own.reshape(padded.shape)[..., :n]


def css_residuals(z: np.ndarray, c: float, ar: np.ndarray, ma: np.ndarray,
                  start: int | None = None) -> np.ndarray:
    """Residuals e_t for t >= start, by default the number of AR terms (earlier errors 0)."""
    start = len(ar) if start is None else start
    u = z[start:] - c
    for i, coef in enumerate(ar, start=1):
        u = u - coef * z[start - i:len(z) - i]
    return ma_filter(u, ma) if len(ma) else u


def residual_slopes(z: np.ndarray, e: np.ndarray, p: int, ma: np.ndarray, start: int) -> np.ndarray:
    """Derivatives of the residuals ``e`` by intercept, AR and MA terms, one column each, with the sign changed.

    Each is a series behind the same filter as the residuals. A further lag is the last one moved on
    by a point, so only the first lags are filtered, and an impulse for the points that moving leaves out.
    """
    q, n = len(ma), len(e)
    slopes = np.zeros((1 + p + q, n))
    first = np.zeros((3, n))
    first[0, 0] = 1.0
    first[1] = z[start - 1:start - 1 + n] if p else 0.0
    first[2, 1:] = e[:-1]
    impulse, lagged, error = ma_filter(first, ma) if q else first
    slopes[0] = np.cumsum(impulse)
    for i in range(1, p + 1):
        if i == 1:
            slopes[1] = lagged
        else:
            slopes[i, 1:] = slopes[i - 1, :-1]
            slopes[i] += z[start - i] * impulse
    for j in range(1, q + 1):
        slopes[p + j, j - 1:] = error[:n - j + 1]
    return slopes.T


def refine_css(z: np.ndarray, c: float, ar: np.ndarray, ma: np.ndarray, start: int,
               rounds: int = 8) -> tuple[float, np.ndarray, np.ndarray, float]:
    """Gauss-Newton steps towards the least CSS over t >= start: (c, ar, ma, css)."""
    p, q, n = len(ar), len(ma), len(z) - start
    e = css_residuals(z, c, ar, ma, start)
    css = float(e @ e)
    for _ in range(rounds):
        slopes = residual_slopes(z, e, p, ma, start)
        move, *_ = np.linalg.lstsq(slopes, e, rcond=None)
        for shrink in (1.0, 0.5, 0.1):
            at = np.r_[c, ar, ma] + shrink * move
            if _stable(at[1:1 + p]) and _stable(-at[1 + p:]):
                tried = css_residuals(z, at[0], at[1:1 + p], at[1 + p:], start)
                if tried @ tried < css:
                    break
        else:
            break
        gain = css - float(tried @ tried)
        c, ar, ma, e, css = float(at[0]), at[1:1 + p], at[1 + p:], tried, float(tried @ tried)
        if gain <= 1e-9 * css:
            break
    return c, ar, ma, css


def _stable(coefs: np.ndarray) -> bool:
    if np.abs(coefs).sum() < 0.999:  # too small for a root near the unit circle
        return True
    roots = np.roots(np.r_[1.0, -coefs][::-1])
    return bool(np.all(np.abs(roots) > 1.0 + 1e-6))


def hannan_rissanen(z: np.ndarray, p: int, q: int):
    """Two-stage least squares: a long AR gives residual estimates, then z is
    regressed on its own lags and lagged residuals. Returns (c, ar, ma) or None."""
    n = len(z)
    long_ar = min(max(p, q) + 5, n // 4)
    if q > 0:
        if long_ar < 1 or n - long_ar < long_ar + 2:
            return None
        X = np.column_stack([np.ones(n - long_ar)] +
                            [z[long_ar - i - 1:n - i - 1] for i in range(long_ar)])
        beta, *_ = np.linalg.lstsq(X, z[long_ar:], rcond=None)
        resid = np.zeros(n)
        resid[long_ar:] = z[long_ar:] - X @ beta
    else:
        resid = np.zeros(n)
    start = max(p, long_ar + q if q else 0)
    rows = n - start
    if rows <= p + q + 2:
        return None
    cols = [np.ones(rows)] + [z[start - i - 1:n - i - 1] for i in range(p)]
    cols += [resid[start - j - 1:n - j - 1] for j in range(q)]
    beta, *_ = np.linalg.lstsq(np.column_stack(cols), z[start:], rcond=None)
    return float(beta[0]), np.asarray(beta[1:1 + p]), np.asarray(beta[1 + p:])


def auto_order(iid: int, y: np.ndarray, max_p: int = 5, max_q: int = 5,
               max_d: int = 2) -> dict:
    """Choose d by KPSS, then p and q by AIC of CSS fits, for one series.

    The search starts at p = q = 0 and moves to the best neighbour as long as
    that lowers the AIC, so a term must earn its place. All candidates are scored
    on the same points, those that the longest can predict. Each starts from Hannan-Rissanen
    estimates, which are refined to the least CSS. Non-stationary or non-invertible candidates are rejected; ties go to the
    smaller p + q, then the smaller p.
    """
    n = len(y)
    empty = {"instrument_id": iid, "p": None, "d": None, "q": None, "intercept": None,
             "ar": None, "ma": None, "sigma2": None, "aic": None, "n_obs": n}
    if n < 10:
        return {**empty, "status": "too_short"}
    d, z = 0, y.copy()
    while d < max_d and len(z) > 10 and np.ptp(z) > 0 and kpss_level(z) >= KPSS_CRITICAL_5PCT:
        z = np.diff(z)
        d += 1
    if np.ptp(z) == 0:
        return {**empty, "d": d, "status": "constant"}
    start = min(max_p, len(z) // 4)
    m = len(z) - start

    def candidate(p: int, q: int):
        fit = hannan_rissanen(z, p, q)
        if fit is None or not (_stable(fit[1]) and _stable(-fit[2])):
            return None
        c, ar, ma, css = refine_css(z, *fit, start)
        k = p + q + 1
        if m <= k or css <= 0:
            return None
        aic = m * (math.log(2 * math.pi * css / m) + 1) + 2 * k
        return (aic, p + q, p), p, q, c, ar, ma, css / m, aic

    tried = {(0, 0): candidate(0, 0)}
    best = tried[0, 0]
    while best is not None:
        _, p, q, *_ = best
        for at in itertools.product((p - 1, p, p + 1), (q - 1, q, q + 1)):
            if at not in tried and 0 <= at[0] <= start and 0 <= at[1] <= max_q:
                tried[at] = candidate(*at)
        nearest = min((t for t in tried.values() if t), key=lambda t: t[0])
        if nearest[0] >= best[0]:
            break
        best = nearest
    if best is None:
        return {**empty, "d": d, "status": "no_fit"}
    _, p, q, c, ar, ma, sigma2, aic = best
    return {"instrument_id": iid, "p": p, "d": d, "q": q, "intercept": c,
            "ar": [float(v) for v in ar], "ma": [float(v) for v in ma],
            "sigma2": sigma2, "aic": aic, "n_obs": n, "status": "ok"}


def extend_series(y: np.ndarray, d: int, c: float, ar: np.ndarray, ma: np.ndarray,
                  steps: int = 5) -> np.ndarray:
    """The next ``steps`` values of ``y`` under a model of its ``d``-th difference, with errors of 0."""
    z = np.diff(y, n=d)
    e = np.r_[np.zeros(len(ma)), css_residuals(z, c, ar, ma)]
    for _ in range(steps):
        z = np.append(z, c + ar @ z[::-1][:len(ar)] + ma @ e[::-1][:len(ma)])
        e = np.append(e, 0.0)
    ahead = z[-steps:]
    for order in range(d - 1, -1, -1):
        ahead = np.diff(y, n=order)[-1] + np.cumsum(ahead)
    return ahead


def auto_forecast(iid: int, y: np.ndarray) -> dict:
    """Forecast one series with its automatically chosen order.

    The chosen model is refined over all points it can predict. Where that is no
    better than a constant, and for series without a fit (constant ones, say),
    the model is the mean of the differenced series. Series too short for a
    choice of order get no forecast.
    """
    fit = auto_order(iid, y)
    row = {k: fit[k] for k in ("instrument_id", "p", "d", "q", "intercept", "ar", "ma", "n_obs", "status")}
    if fit["status"] == "too_short":
        return {**row, "forecasts": None}
    p, d, q = fit["p"] or 0, fit["d"], fit["q"] or 0
    z = np.diff(y, n=d)
    c, ar, ma = float(z[p:].mean()), np.zeros(p), np.zeros(q)
    if p + q:
        refined = refine_css(z, fit["intercept"], np.array(fit["ar"]), np.array(fit["ma"]), p)
        if refined[3] <= ((z[p:] - c) ** 2).sum():
            c, ar, ma, _ = refined
    return {**row, "p": p, "q": q, "intercept": float(c), "ar": ar.tolist(), "ma": ma.tolist(),
            "forecasts": extend_series(y, d, c, ar, ma).tolist()}


def fit_packed(fit):
    """A ``mapInPandas`` body applying ``fit(instrument_id, closes)`` to every
    packed series (rows of instrument_id, n, dates, closes) of a batch."""
    def run(batches):
        for pdf in batches:
            rows = [fit(int(i), np.asarray(c, dtype=float))
                    for i, c in zip(pdf["instrument_id"], pdf["closes"])]
            if rows:
                yield pd.DataFrame(rows)
    return run
