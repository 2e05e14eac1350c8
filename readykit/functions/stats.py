"""Closed-form statistics written as Spark column expressions.

All inputs are columns holding counts and moments that an aggregation has
already produced, so these expressions run once per column profile, not
once per data row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _d(c: Column) -> Column:
    return c.cast("double")


def corrected_skewness(n: Column, g1: Column) -> Column:
    """Adjusted Fisher-Pearson skewness G1 = g1 * sqrt(n(n-1)) / (n-2); NULL if n < 3."""
    nd = _d(n)
    return F.when(nd >= 3, g1 * F.sqrt(nd * (nd - 1)) / (nd - 2))


def corrected_kurtosis(n: Column, g2: Column) -> Column:
    """Bias-corrected excess kurtosis ((n+1) g2 + 6)(n-1) / ((n-2)(n-3)); NULL if n < 4."""
    nd = _d(n)
    return F.when(nd >= 4, ((nd + 1) * g2 + 6) * (nd - 1) / ((nd - 2) * (nd - 3)))


def dagostino_k2(n: Column, g1: Column, g2: Column) -> Column:
    """D'Agostino-Pearson omnibus statistic K2 = Z1^2 + Z2^2 from the
    uncorrected sample skewness g1 and excess kurtosis g2 (D'Agostino,
    Belanger and D'Agostino 1990)."""
    nd = _d(n)
    # transformed skewness (D'Agostino 1970)
    y = g1 * F.sqrt((nd + 1) * (nd + 3) / (6 * (nd - 2)))
    beta2 = 3 * (nd * nd + 27 * nd - 70) * (nd + 1) * (nd + 3) / ((nd - 2) * (nd + 5) * (nd + 7) * (nd + 9))
    w2 = F.sqrt(2 * (beta2 - 1)) - 1
    z1 = F.asinh(y * F.sqrt((w2 - 1) / 2)) / F.sqrt(F.log(w2) / 2)
    # transformed kurtosis (Anscombe and Glynn 1983)
    b2 = g2 + 3
    e_b2 = 3 * (nd - 1) / (nd + 1)
    var_b2 = 24 * nd * (nd - 2) * (nd - 3) / ((nd + 1) * (nd + 1) * (nd + 3) * (nd + 5))
    x = (b2 - e_b2) / F.sqrt(var_b2)
    sqrt_beta1 = (
        6 * (nd * nd - 5 * nd + 2) / ((nd + 7) * (nd + 9))
        * F.sqrt(6 * (nd + 3) * (nd + 5) / (nd * (nd - 2) * (nd - 3)))
    )
    a = 6 + 8 / sqrt_beta1 * (2 / sqrt_beta1 + F.sqrt(1 + 4 / (sqrt_beta1 * sqrt_beta1)))
    term1 = 1 - 2 / (9 * a)
    denom = 1 + x * F.sqrt(2 / (a - 4))
    term2 = F.signum(denom) * F.cbrt((1 - 2 / a) / F.abs(denom))
    z2 = (term1 - term2) / F.sqrt(2 / (9 * a))
    return z1 * z1 + z2 * z2


def chi2_two_df_tail(k2: Column) -> Column:
    """Upper tail of the chi-square distribution with 2 degrees of freedom."""
    return F.exp(-k2 / 2)


SQRT_2PI = math.sqrt(2 * math.pi)


def scott_bandwidth(n: Column, std: Column) -> Column:
    """Scott's rule: h = s * n^(-1/5)."""
    return std * F.pow(_d(n), F.lit(-0.2))
