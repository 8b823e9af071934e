"""Upper-tail outliers: IQR fences, scores above the fence, derived cutoffs, trimming."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelframe.functions.columns import is_present, quoted
from parcelframe.operators.quantiles import quantile_values

SCORE_SUFFIX = "_outliers"


@dataclass(frozen=True)
class Fence:
    q1: float | None
    q3: float | None
    fence: float | None


def fit_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5,
               exact: bool = True) -> dict[str, Fence]:
    """Upper fence ``Q3 + k (Q3 - Q1)`` per column from present values, in one job."""
    qs = quantile_values(df, list(columns), [0.25, 0.75], exact=exact)
    out = {}
    for c, (q1, q3) in qs.items():
        fence = None if q1 is None or q3 is None else q3 + k * (q3 - q1)
        out[c] = Fence(q1, q3, fence)
    return out


def add_scores(df: DataFrame, fences: Mapping[str, Fence], suffix: str = SCORE_SUFFIX) -> DataFrame:
    """``<col><suffix>`` = max(value - fence, 0); a missing value keeps a missing score."""
    cols = {}
    for c, f in fences.items():
        present = is_present(c, df.schema[c].dataType)
        if f.fence is None:
            cols[c + suffix] = F.lit(None).cast("double")
        else:
            cols[c + suffix] = F.when(present, F.greatest(quoted(c).cast("double") - F.lit(f.fence),
                                                          F.lit(0.0)))
    return df.withColumns(cols)


def derive_cutoffs(scored: DataFrame, score_columns: Sequence[str],
                   exact: bool = True) -> dict[str, float | None]:
    """Cutoff per score column: ``(max - Q3) / 2`` rounded half to even, over present scores."""
    cols = list(score_columns)
    q3 = quantile_values(scored, cols, [0.75], exact=exact)
    mx = scored.agg(*[F.max(quoted(c)).alias(f"_m{i}") for i, c in enumerate(cols)]).first()
    out = {}
    for i, c in enumerate(cols):
        m, q = mx[f"_m{i}"], q3[c][0]
        out[c] = None if m is None or q is None else float(round((m - q) / 2.0))
    return out


def keep_below_cutoffs(df: DataFrame, cutoffs: Mapping[str, float | None],
                       zero_means_no_limit: bool = True) -> DataFrame:
    """Rows whose every score is strictly below its cutoff; a missing score drops the row.

    A cutoff of 0 (or None) sets no upper limit when ``zero_means_no_limit``,
    since ``score < 0`` would drop every row; the score must still be present.
    """
    cond = None
    for c, cut in cutoffs.items():
        score = quoted(c)
        if cut is None or (zero_means_no_limit and cut == 0):
            term = score.isNotNull()
        else:
            term = F.coalesce(score < F.lit(cut), F.lit(False))
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)
