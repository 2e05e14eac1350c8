"""Shapiro-Wilk W and its p-value for one sorted sample of 8 to 5000 values,
with Royston's (1992) approximations for the coefficients and the tail.

Called per column on a bounded sample (at most 500 values), inside a
grouped pandas function, so it never sees a whole column.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

_STD_NORMAL = NormalDist()

# Royston (1992) polynomial coefficients, in powers of u = 1/sqrt(n) from u^1 to u^5:
# the last coefficient a[n] and the one before it a[n-1].
_A_LAST = (0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_A_SECOND_LAST = (0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
# Tail approximation: mean and log-sd polynomials in n (n <= 11) and in ln n (n >= 12).
_SMALL_MU = (0.5440, -0.39978, 0.025054, -0.0006714)
_SMALL_SIGMA = (1.3822, -0.77857, 0.062767, -0.0020322)
_SMALL_GAMMA = (-2.273, 0.459)
_LARGE_MU = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_SIGMA = (-0.4803, -0.082676, 0.0030302)


def _poly(coefs, x):
    return sum(c * x ** i for i, c in enumerate(coefs))


def shapiro_coefficients(n: int) -> np.ndarray:
    """Royston's approximation of the Shapiro-Wilk coefficients for sample size n."""
    m = np.array([_STD_NORMAL.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    ss = float(np.sum(m * m))
    u = 1.0 / math.sqrt(n)
    a = m / math.sqrt(ss)
    a_n = m[-1] / math.sqrt(ss) + sum(c * u ** (k + 1) for k, c in enumerate(_A_LAST))
    a_n1 = m[-2] / math.sqrt(ss) + sum(c * u ** (k + 1) for k, c in enumerate(_A_SECOND_LAST))
    phi = (ss - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * a_n ** 2 - 2 * a_n1 ** 2)
    a = m / math.sqrt(phi)
    a[-1], a[0] = a_n, -a_n
    a[-2], a[1] = a_n1, -a_n1
    return a


def shapiro_wilk(sorted_values: np.ndarray) -> tuple[float | None, float | None]:
    """(W, p) for an ascending sample; (None, None) when undefined
    (fewer than 8 values, a constant sample, or an infinite value)."""
    x = np.asarray(sorted_values, dtype="float64")
    n = x.size
    if n < 8 or not np.all(np.isfinite(x)) or x[0] == x[-1]:
        return None, None
    a = shapiro_coefficients(n)
    centred = x - x.mean()
    w = float(np.dot(a, x) ** 2 / np.dot(centred, centred))
    w = min(w, 1.0)
    if w >= 1.0:
        return w, 1.0
    if n <= 11:
        gamma = _poly(_SMALL_GAMMA, n)
        z = -math.log(gamma - math.log(1 - w))
        mu = _poly(_SMALL_MU, n)
        sigma = math.exp(_poly(_SMALL_SIGMA, n))
    else:
        ln_n = math.log(n)
        z = math.log(1 - w)
        mu = _poly(_LARGE_MU, ln_n)
        sigma = math.exp(_poly(_LARGE_SIGMA, ln_n))
    p = 1 - _STD_NORMAL.cdf((z - mu) / sigma)
    return w, p
