"""Tail probabilities of Student's t and chi-squared distributions.

Test statistics are aggregated in Spark; only the final, tiny statistics rows
reach these functions, through Arrow-batched UDFs.  The regularized incomplete
beta and gamma functions use the continued fractions of Abramowitz and Stegun
(1964), sections 26.5.8 and 6.5.31, evaluated with the modified Lentz method.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tasks receive this module's functions by value, so executors need no
# installed copy of the package to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EPS = 1e-15
_TINY = 1e-300
_MAX_ITER = 100_000
# Beyond this many degrees of freedom the beta function loses digits, and the
# expansion of the t distribution in 1/dof has more than it.
_SERIES_DF = 1e7


def _beta_fraction(a: float, b: float, x: float) -> float:
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, _MAX_ITER + 1):
        m2 = 2 * m
        for num in (m * (b - m) * x / ((a - 1.0 + m2) * (a + m2)),
                    -(a + m) * (a + b + m) * x / ((a + m2) * (a + 1.0 + m2))):
            d = 1.0 + num * d
            d = 1.0 / (d if abs(d) > _TINY else _TINY)
            c = 1.0 + num / c
            c = c if abs(c) > _TINY else _TINY
            step = c * d
            h *= step
        if abs(step - 1.0) < _EPS:
            break
    return h


def incomplete_beta(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_fraction(a, b, x) / a
    return 1.0 - front * _beta_fraction(b, a, 1.0 - x) / b


def upper_incomplete_gamma(a: float, x: float) -> float:
    """Regularized upper incomplete gamma function Q(a, x)."""
    if x <= 0.0:
        return 1.0
    log_front = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(_MAX_ITER):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        return max(0.0, 1.0 - total * math.exp(log_front))
    b = x + 1.0 - a
    c, d = 1.0 / _TINY, 1.0 / b
    h = d
    for i in range(1, _MAX_ITER + 1):
        num = -i * (i - a)
        b += 2.0
        d = num * d + b
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = b + num / c
        c = c if abs(c) > _TINY else _TINY
        step = d * c
        h *= step
        if abs(step - 1.0) < _EPS:
            break
    return math.exp(log_front) * h


def t_two_sided(t: float | None, dof: float | None) -> float | None:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom."""
    if t is None or dof is None or math.isnan(t) or math.isnan(dof) or dof <= 0:
        return None
    if math.isinf(t):
        return 0.0
    if dof > _SERIES_DF:
        t = abs(t)
        density = math.exp(-t * t / 2.0) / math.sqrt(2.0 * math.pi)
        first = t * (t**2 + 1) / (4.0 * dof)
        second = t * (3 * t**6 - 7 * t**4 - 5 * t**2 - 3) / (96.0 * dof**2)
        return math.erfc(t / math.sqrt(2.0)) + 2.0 * density * (first + second)
    return incomplete_beta(dof / 2.0, 0.5, dof / (dof + t * t))


def chi2_upper(x: float | None, dof: float | None) -> float | None:
    """P(X >= x) for chi-squared with ``dof`` degrees of freedom."""
    if x is None or dof is None or math.isnan(x) or math.isnan(dof) or dof <= 0:
        return None
    return upper_incomplete_gamma(dof / 2.0, x / 2.0)


def _none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)


@F.pandas_udf(T.DoubleType())
def t_two_sided_p(t: pd.Series, dof: pd.Series) -> pd.Series:
    """Two-sided p-value of a t statistic, for aggregated statistics rows."""
    return pd.Series([t_two_sided(_none(a), _none(b)) for a, b in zip(t, dof)], dtype="float64")


@F.pandas_udf(T.DoubleType())
def chi2_upper_p(x: pd.Series, dof: pd.Series) -> pd.Series:
    """Upper-tail p-value of a chi-squared statistic, for aggregated statistics rows."""
    return pd.Series([chi2_upper(_none(a), _none(b)) for a, b in zip(x, dof)], dtype="float64")
