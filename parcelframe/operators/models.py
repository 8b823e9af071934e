"""Least-squares regression, the mean baseline and error measures.

Ordinary least squares with an intercept is solved from sufficient
statistics: the means and the population covariances of features and
target, aggregated in Spark (``covar_pop`` for a few columns, MLlib's
vectorised summaries for many).  Only the k x k system reaches the driver, where the
minimum-norm solution is taken by pseudo-inverse, so collinear features are
allowed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelframe.functions.columns import quoted
from parcelframe.functions.distributions import t_two_sided


@dataclass(frozen=True)
class LinearModel:
    features: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]
    num_rows: int

    @classmethod
    def fit(cls, train: DataFrame, features: Sequence[str], target: str) -> "LinearModel":
        return cls.fit_many(train, {"m": features}, target)["m"]

    @classmethod
    def fit_many(cls, train: DataFrame, feature_sets: dict[str, Sequence[str]],
                 target: str) -> dict[str, "LinearModel"]:
        """Fit several feature sets from one pass of shared sufficient statistics.

        Rows with a missing feature or target of the union are left out of
        every fit, so all models see the same rows.
        """
        union = list(dict.fromkeys(f for fs in feature_sets.values() for f in fs))
        moments = Moments.of(train, union + [target])
        return {name: moments.solve(list(fs), target) for name, fs in feature_sets.items()}

    def prediction(self) -> Column:
        expr = F.lit(self.intercept)
        for f, b in zip(self.features, self.coefficients):
            expr = expr + F.lit(b) * quoted(f).cast("double")
        return expr

    def predict(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        return df.withColumn(name, self.prediction())


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariances of a set of columns."""

    columns: tuple[str, ...]
    n: int
    means: np.ndarray
    cov: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str], wide_from: int = 8) -> "Moments":
        """Moments over rows complete in ``columns``.

        Up to ``wide_from`` columns, one aggregate of ``covar_pop`` pairs.
        Wider sets use MLlib's vectorised summaries: means and variances, then
        the correlation of the centred columns, so the k x k products are
        accumulated as matrices rather than as k^2 separate aggregates.
        """
        cols = list(columns)
        k = len(cols)
        complete = df.select(*[quoted(c).cast("double").alias(f"_x{i}") for i, c in enumerate(cols)]
                             ).dropna()
        if k >= wide_from:
            return cls._of_vectors(complete, tuple(cols))
        return cls._from_row(tuple(cols), complete.agg(*cls._aggregates(k)).first())

    @classmethod
    def by_group(cls, df: DataFrame, columns: Sequence[str], group: str) -> dict:
        """Moments of each group from one pass; for groups whose number the caller bounds."""
        cols = tuple(columns)
        complete = df.select(quoted(group).alias("_g"), *[quoted(c).cast("double").alias(f"_x{i}")
                                                          for i, c in enumerate(cols)])
        rows = complete.dropna(subset=[f"_x{i}" for i in range(len(cols))]).groupBy("_g").agg(*cls._aggregates(len(cols)))
        return {row["_g"]: cls._from_row(cols, row) for row in rows.collect()}

    @staticmethod
    def _aggregates(k: int) -> list[Column]:
        return ([F.count(F.lit(1)).alias("_n")] + [F.avg(f"_x{i}").alias(f"_m{i}") for i in range(k)]
                + [F.covar_pop(f"_x{i}", f"_x{j}").alias(f"_c{i}_{j}") for i in range(k) for j in range(i, k)])

    @classmethod
    def _from_row(cls, cols: tuple[str, ...], row) -> "Moments":
        k = len(cols)
        cov = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                cov[i, j] = cov[j, i] = row[f"_c{i}_{j}"] or 0.0
        means = np.array([row[f"_m{i}"] if row[f"_m{i}"] is not None else np.nan
                          for i in range(k)], dtype=float)
        return cls(cols, row["_n"], means, cov)

    def __add__(self, other: "Moments") -> "Moments":
        """Moments of the rows of both."""
        if not self.n or not other.n:
            return self if self.n else other
        n = self.n + other.n
        gap = other.means - self.means
        a, b = self.n / n, other.n / n
        return Moments(self.columns, n, self.means + b * gap, a * self.cov + b * other.cov + a * b * np.outer(gap, gap))

    @classmethod
    def _of_vectors(cls, complete: DataFrame, cols: tuple[str, ...]) -> "Moments":
        k = len(cols)
        names = [f"_x{i}" for i in range(k)]
        vec = VectorAssembler(inputCols=names, outputCol="_f").transform(complete)
        summary = vec.select(Summarizer.metrics("mean", "variance", "count")
                             .summary(F.col("_f")).alias("s")).first()["s"]
        n = int(summary["count"]) if summary is not None else 0
        if n == 0:
            return cls(cols, 0, np.full(k, np.nan), np.zeros((k, k)))
        means = np.asarray(summary["mean"].toArray(), dtype=float)
        var = np.asarray(summary["variance"].toArray(), dtype=float) * ((n - 1) / n if n > 1 else 0.0)
        centred = VectorAssembler(inputCols=names, outputCol="_f").transform(
            complete.select(*[(F.col(c) - F.lit(float(m))).alias(c) for c, m in zip(names, means)]))
        corr = np.nan_to_num(Correlation.corr(centred, "_f").first()[0].toArray()) if n > 1 \
            else np.zeros((k, k))
        sd = np.sqrt(np.maximum(var, 0.0))
        return cls(cols, n, means, corr * np.outer(sd, sd))

    def solve(self, features: Sequence[str], target: str) -> LinearModel:
        """Least squares of ``target`` on ``features`` with intercept (minimum-norm slopes)."""
        feats = list(features)
        if not self.n:
            return LinearModel(tuple(feats), float("nan"), tuple(float("nan") for _ in feats), 0)
        idx = [self.columns.index(f) for f in feats]
        t = self.columns.index(target)
        beta = _least_squares(self.cov[np.ix_(idx, idx)], self.cov[idx, t]) if idx else np.zeros(0)
        intercept = float(self.means[t] - self.means[idx] @ beta) if idx else float(self.means[t])
        return LinearModel(tuple(feats), intercept, tuple(float(b) for b in beta), self.n)


    def error(self, model: LinearModel, target: str) -> float:
        """Root mean squared error of a model over these rows, without reading them again."""
        idx = [self.columns.index(f) for f in model.features]
        t, b = self.columns.index(target), np.array(model.coefficients)
        bias = self.means[t] - model.intercept - self.means[idx] @ b
        spread = self.cov[t, t] - 2 * b @ self.cov[idx, t] + b @ self.cov[np.ix_(idx, idx)] @ b
        return math.sqrt(max(spread, 0.0) + bias**2)

    def independent(self, features: Sequence[str]) -> bool:
        """Whether no feature follows linearly from the others and a constant."""
        idx = [self.columns.index(f) for f in features]
        cov = self.cov[np.ix_(idx, idx)]
        sd = np.sqrt(np.diag(cov))
        return bool((sd > 0).all() and np.linalg.eigvalsh(cov / np.outer(sd, sd))[0] > DEPENDENT)


def forward_selection(train: Moments, validate: Moments, candidates: Sequence[str], target: str) -> list[LinearModel]:
    """Models that grow by the candidate with the lowest error on ``validate``, until none lowers it.

    The first has no feature.  Errors within a relative 1e-9 are equal, and the first name
    wins.  A candidate that depends on the features before it is passed over.
    """
    models = [train.solve([], target)]
    least = validate.error(models[0], target)
    while True:
        chosen = models[-1].features
        tried = [train.solve([*chosen, c], target) for c in sorted(set(candidates) - set(chosen))
                 if train.independent([*chosen, c])]
        errors = [validate.error(m, target) for m in tried]
        if not errors or min(errors) >= least * (1 - 1e-9):
            return models
        models.append(next(m for m, e in zip(tried, errors) if e <= min(errors) * (1 + 1e-9)))
        least = validate.error(models[-1], target)


@dataclass(frozen=True)
class Effect:
    """Coefficient of one term of a regression with its uncertainty; None where it cannot be told."""

    term: str
    coefficient: float | None
    std_error: float | None
    statistic: float | None
    df: int
    p_value: float | None


def joint_effects(train: DataFrame, features: Sequence[str], target: str) -> list[Effect]:
    """Least squares of ``target`` on all features together, with classical standard errors.

    The intercept comes first.  Where the features and the constant depend on each other,
    or no degree of freedom is left, no single effect can be told and all are None.
    """
    feats = list(features)
    moments = Moments.of(train, [*feats, target])
    k, dof = len(feats), moments.n - len(feats) - 1
    cov = moments.cov[:k, :k]
    if dof < 1 or not moments.independent(feats):
        return [Effect(term, None, None, None, dof, None) for term in ("intercept", *feats)]
    fit = moments.solve(feats, target)
    rest = train.dropna(subset=[*feats, target]).agg(F.sum(F.pow(quoted(target) - fit.prediction(), 2))).first()[0]
    sd = np.sqrt(np.diag(cov))
    spread = np.linalg.inv(cov / np.outer(sd, sd)) / np.outer(sd, sd) / moments.n
    means = moments.means[:k]
    errors = np.sqrt(rest / dof * np.append(1 / moments.n + means @ spread @ means, np.diag(spread)))
    out = []
    for term, b, e in zip(("intercept", *feats), (fit.intercept, *fit.coefficients), errors.tolist()):
        t = b / e if e else math.copysign(math.inf, b) if b else None
        out.append(Effect(term, b, e, t, dof, None if t is None else t_two_sided(t, dof)))
    return out


#: Least eigenvalue of a correlation matrix at which its columns count as dependent.
DEPENDENT = 1e-10


def _least_squares(sxx: np.ndarray, sxy: np.ndarray) -> np.ndarray:
    """Slopes from the normal equations ``sxx b = sxy``.

    Every feature is scaled to unit variance first, so that the rank does not depend on
    its units.  Where features are collinear, the part of the slopes that no row can tell
    is taken out in the original units, which gives the solution of least norm.  Constant
    features get slope 0.
    """
    sd = np.sqrt(np.maximum(np.diag(sxx), 0.0))
    live = sd > 0
    beta = np.zeros(len(sd))
    if not live.any():
        return beta
    s = sd[live]
    values, vectors = np.linalg.eigh(sxx[np.ix_(live, live)] / np.outer(s, s))
    known = values > DEPENDENT
    slopes = vectors[:, known] @ ((vectors[:, known].T @ (sxy[live] / s)) / values[known]) / s
    if not known.all():
        free = vectors[:, ~known] / s[:, None]
        free, _ = np.linalg.qr(free / np.linalg.norm(free, axis=0))
        slopes -= free @ (free.T @ slopes)
    beta[live] = slopes
    return beta


@dataclass(frozen=True)
class MeanBaseline:
    value: float | None

    @classmethod
    def fit(cls, train: DataFrame, target: str) -> "MeanBaseline":
        return cls(train.agg(F.avg(quoted(target))).first()[0])

    def prediction(self) -> Column:
        return F.lit(self.value).cast("double")


def rmse(y: Column, prediction: Column) -> Column:
    """Root mean squared error aggregate."""
    return F.sqrt(F.avg(F.pow(y - prediction, 2)))


def rmse_by(df: DataFrame, target: str, prediction: str, by: Sequence[str]) -> DataFrame:
    return df.groupBy(*[quoted(b) for b in by]).agg(
        F.count(F.lit(1)).alias("num_rows"), rmse(quoted(target), quoted(prediction)).alias("rmse"))


def compare_models(df: DataFrame, target: str, predictions: dict[str, Column],
                   split: str = "split") -> DataFrame:
    """RMSE of every prediction column per split, in one pass: model, split, num_rows, rmse."""
    names = list(predictions)
    wide = df.select(quoted(split).alias("split"), quoted(target).alias("_y"),
                     *[predictions[m].alias(f"_p{i}") for i, m in enumerate(names)])
    long = wide.select("split", "_y", F.explode(F.array(*[
        F.struct(F.lit(m).alias("model"), F.col(f"_p{i}").alias("_p")) for i, m in enumerate(names)
    ])).alias("s")).select("s.model", "split", "_y", "s._p")
    return long.groupBy("model", "split").agg(F.count(F.lit(1)).alias("num_rows"),
                                              rmse(F.col("_y"), F.col("_p")).alias("rmse"))
