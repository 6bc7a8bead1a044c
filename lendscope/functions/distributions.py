"""Tail probabilities of the t, F, chi-square, normal and Kolmogorov distributions.

Spark SQL has no such functions. These vectorised numpy routines run inside
Arrow-batched pandas UDFs on per-feature result tables (one row per feature),
so they never touch data rows. The beta and gamma integrals are summed numerically,
each over the side of the distribution on which its density only falls.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

log_gamma = np.frompyfunc(math.lgamma, 1, 1)
#: Logarithms of the distances from the bound at which a density is summed, in units of its scale.
STEP = 0.08
DISTANCES = np.exp(np.arange(-40.0, 14.0, STEP))


def tail_area(log_density: Callable[[np.ndarray], np.ndarray], scale: np.ndarray) -> np.ndarray:
    """Integral over all distances above 0, by the trapezoidal rule in the distance's logarithm."""
    distance = DISTANCES * scale[:, None]
    return (np.exp(log_density(distance)) * distance).sum(axis=1) * STEP


def beta_below(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Integral of the beta density from 0 to x, written as x * exp(-distance)."""
    a, b, log_x = a[:, None], b[:, None], np.log(x)[:, None]
    log_total = (log_gamma(a) + log_gamma(b) - log_gamma(a + b)).astype(float)
    return tail_area(lambda s: a * (log_x - s) + (b - 1) * np.log(-np.expm1(log_x - s)) - log_total, 1 / a[:, 0])


def gamma_below(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Integral of the gamma density from 0 to x, written as x * exp(-distance)."""
    a, x = a[:, None], x[:, None]
    log_total = log_gamma(a).astype(float)
    return tail_area(lambda s: a * (np.log(x) - s) - x * np.exp(-s) - log_total, 1 / a[:, 0])


def gamma_above(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Integral of the gamma density from x on, written as x + distance."""
    a, x = a[:, None], x[:, None]
    log_total = log_gamma(a).astype(float)
    return tail_area(lambda s: (a - 1) * np.log(x + s) - x - s - log_total, np.ones(len(a)))


def betainc(a, b, x) -> np.ndarray:
    """Regularised incomplete beta I_x(a, b), elementwise."""
    a, b, x = (np.asarray(v, dtype=float) for v in np.broadcast_arrays(a, b, x))
    valid = np.isfinite(a) & np.isfinite(b) & (a > 0) & (b > 0) & np.isfinite(x)
    out = np.where(valid, np.clip(x, 0.0, 1.0), np.nan)
    inside = valid & (x > 0) & (x < 1)
    low, high = inside & (x * (a + b) <= a), inside & (x * (a + b) > a)
    out[low] = beta_below(a[low], b[low], x[low])
    out[high] = 1.0 - beta_below(b[high], a[high], 1.0 - x[high])
    return out


def gammaincc(a, x) -> np.ndarray:
    """Regularised upper incomplete gamma Q(a, x), elementwise."""
    a, x = (np.asarray(v, dtype=float) for v in np.broadcast_arrays(a, x))
    valid = np.isfinite(a) & np.isfinite(x) & (a > 0) & (x >= 0)
    out = np.where(valid, 1.0, np.nan)
    low, high = valid & (x > 0) & (x < a), valid & (x > 0) & (x >= a)
    out[low] = 1.0 - gamma_below(a[low], x[low])
    out[high] = gamma_above(a[high], x[high])
    return out


def t_two_sided(t, df) -> np.ndarray:
    t = np.asarray(t, dtype=float)
    df = np.asarray(df, dtype=float)
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def f_upper(f, d1, d2) -> np.ndarray:
    f, d1, d2 = (np.asarray(v, dtype=float) for v in (f, d1, d2))
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def chi2_upper(x, df) -> np.ndarray:
    return gammaincc(np.asarray(df, dtype=float) / 2.0, np.asarray(x, dtype=float) / 2.0)


def normal_two_sided(z) -> np.ndarray:
    z = np.abs(np.asarray(z, dtype=float))
    return gammaincc(0.5, z * z / 2.0)


def kolmogorov_upper(lam) -> np.ndarray:
    """P(K > lam) for the limiting Kolmogorov distribution, clipped to [0, 1]."""
    lam = np.asarray(lam, dtype=float)
    out = np.full(lam.shape, np.nan)
    ok = np.isfinite(lam)
    small = ok & (lam < 1.18)
    large = ok & ~small
    if small.any():
        L = np.maximum(lam[small], 1e-12)
        k = np.arange(1, 60)[:, None]
        cdf = (math.sqrt(2 * math.pi) / L) * np.exp(
            -((2 * k - 1) ** 2) * math.pi ** 2 / (8 * L * L)).sum(axis=0)
        out[small] = 1.0 - cdf
    if large.any():
        L = lam[large]
        k = np.arange(1, 101)[:, None]
        out[large] = 2.0 * (((-1.0) ** (k - 1)) * np.exp(-2.0 * k * k * L * L)).sum(axis=0)
    return np.clip(out, 0.0, 1.0)


def _series(values: np.ndarray) -> pd.Series:
    return pd.Series(values, dtype="float64")


@pandas_udf(DoubleType())
def _t_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return _series(t_two_sided(t.to_numpy(dtype=float, na_value=np.nan),
                               df.to_numpy(dtype=float, na_value=np.nan)))


@pandas_udf(DoubleType())
def _f_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return _series(f_upper(f.to_numpy(dtype=float, na_value=np.nan),
                           d1.to_numpy(dtype=float, na_value=np.nan),
                           d2.to_numpy(dtype=float, na_value=np.nan)))


@pandas_udf(DoubleType())
def _chi2_udf(x: pd.Series, df: pd.Series) -> pd.Series:
    return _series(chi2_upper(x.to_numpy(dtype=float, na_value=np.nan),
                              df.to_numpy(dtype=float, na_value=np.nan)))


@pandas_udf(DoubleType())
def _norm_udf(z: pd.Series) -> pd.Series:
    return _series(normal_two_sided(z.to_numpy(dtype=float, na_value=np.nan)))


@pandas_udf(DoubleType())
def _ks_udf(lam: pd.Series) -> pd.Series:
    return _series(kolmogorov_upper(lam.to_numpy(dtype=float, na_value=np.nan)))


def t_pvalue(t: Column, df: Column) -> Column:
    """Two-sided p of Student's t (null in, null out)."""
    return F.when(t.isNotNull() & df.isNotNull(), _t_udf(t.cast("double"), df.cast("double")))


def f_pvalue(f: Column, d1: Column, d2: Column) -> Column:
    return F.when(f.isNotNull(), _f_udf(f.cast("double"), d1.cast("double"), d2.cast("double")))


def chi2_pvalue(x: Column, df: Column) -> Column:
    return F.when(x.isNotNull(), _chi2_udf(x.cast("double"), df.cast("double")))


def normal_pvalue(z: Column) -> Column:
    return F.when(z.isNotNull(), _norm_udf(z.cast("double")))


def ks_pvalue(lam: Column) -> Column:
    return F.when(lam.isNotNull(), _ks_udf(lam.cast("double")))
