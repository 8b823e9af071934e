"""Hypothesis tests whose statistics are aggregated in Spark.

Every test is one aggregation over the rows (partial on the executors), so
its cost is one scan however large the groups are; only the resulting
statistics row meets the tail-probability functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelframe.functions.columns import quoted
from parcelframe.functions.distributions import chi2_upper_p, t_two_sided_p


def _t_p(t: Column, dof: Column) -> Column:
    return F.when(t.isNotNull() & dof.isNotNull(), t_two_sided_p(t, dof))


def one_sample_ttest(df: DataFrame, value: str, subgroup: Column,
                     mu: Column | float | None = None) -> DataFrame:
    """Two-tailed t-test of the subgroup mean against ``mu`` (default: mean of all rows).

    One row: n, mean, mu, t, df, p_value; NULL statistics when n < 2.
    """
    v = quoted(value)
    agg = df.agg(F.count_if(subgroup & v.isNotNull()).alias("n"),
                 F.avg(F.when(subgroup, v)).alias("mean"),
                 F.var_samp(F.when(subgroup, v)).alias("_s2"),
                 F.avg(v).alias("_all"))
    mu_col = F.col("_all") if mu is None else (mu if isinstance(mu, Column) else F.lit(float(mu)))
    out = agg.select("n", "mean", mu_col.cast("double").alias("mu"), "_s2")
    ok = F.col("n") >= 2
    t = F.when(ok, F.try_divide(F.col("mean") - F.col("mu"), F.sqrt(F.col("_s2") / F.col("n"))))
    out = out.select("n", "mean", "mu", t.alias("t"),
                     F.when(ok, F.col("n") - 1).cast("double").alias("df"))
    return out.withColumn("p_value", _t_p(F.col("t"), F.col("df")))


def two_sample_ttest(df: DataFrame, value: str, group_a: Column, group_b: Column,
                     name_a: str, name_b: str) -> DataFrame:
    """Two-tailed two-sample t-tests of ``value``: pooled and Welch, in one row."""
    figures = df.agg(_two_samples(quoted(value), group_a, group_b, name_a, name_b).alias("s")).select("s.*")
    return _compare_means(figures)


def _two_samples(v: Column, group_a: Column, group_b: Column, name_a: str, name_b: str) -> Column:
    """Aggregated figures of both groups, as one struct."""
    return F.struct(
        F.lit(name_a).alias("group_a"), F.lit(name_b).alias("group_b"),
        F.count_if(group_a & v.isNotNull()).alias("n_a"), F.count_if(group_b & v.isNotNull()).alias("n_b"),
        F.avg(F.when(group_a, v)).alias("mean_a"), F.avg(F.when(group_b, v)).alias("mean_b"),
        F.var_samp(F.when(group_a, v)).alias("_va"), F.var_samp(F.when(group_b, v)).alias("_vb"))


def _compare_means(agg: DataFrame) -> DataFrame:
    """Both t-tests for each row of two-sample figures."""
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    va, vb = F.col("_va"), F.col("_vb")
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2)
    diff = F.col("mean_a") - F.col("mean_b")
    pooled_var = ((na - 1) * va + (nb - 1) * vb) / (na + nb - 2)
    t_pooled = F.try_divide(diff, F.sqrt(pooled_var * (1 / na + 1 / nb)))
    se2_a, se2_b = va / na, vb / nb
    t_welch = F.try_divide(diff, F.sqrt(se2_a + se2_b))
    df_welch = F.try_divide(F.pow(se2_a + se2_b, 2),
                            F.pow(se2_a, 2) / (na - 1) + F.pow(se2_b, 2) / (nb - 1))
    out = agg.select(
        "group_a", "group_b", "n_a", "n_b", "mean_a", "mean_b",
        F.when(ok, t_pooled).alias("t_pooled"), F.when(ok, na + nb - 2).alias("df_pooled"),
        F.when(ok, t_welch).alias("t_welch"), F.when(ok, df_welch).alias("df_welch"))
    out = out.withColumn("p_pooled", _t_p(F.col("t_pooled"), F.col("df_pooled")))
    out = out.withColumn("p_welch", _t_p(F.col("t_welch"), F.col("df_welch")))
    return out.select("group_a", "group_b", "n_a", "n_b", "mean_a", "mean_b", "t_pooled", "df_pooled",
                      "p_pooled", "t_welch", "df_welch", "p_welch")


def pearson_tests(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Correlation of each feature with the target over rows where both are present.

    One row per feature: feature, n, r, t = r sqrt((n-2)/(1-r^2)), df = n-2,
    p_value.  A constant column gives NULL r; |r| = 1 gives p_value 0.
    """
    aggs = [_products(f, quoted(target)).alias(f"_s{i}") for i, f in enumerate(features)]
    return _correlate(_stacked(df.agg(*aggs)))


def _stacked(wide: DataFrame) -> DataFrame:
    """One row for each struct of a single row of like structs."""
    return wide.select(F.explode(F.array(*wide.columns)).alias("s")).select("s.*")


def _products(feature: str, y: Column) -> Column:
    """Count and centred sums of products of a feature and the target, as one struct."""
    x = quoted(feature).cast("double")
    return F.struct(F.lit(feature).alias("feature"), F.regr_count(y, x).alias("n"), F.regr_sxx(y, x).alias("sxx"),
                    F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"))


def _correlate(long: DataFrame) -> DataFrame:
    """Correlation and its test for each row of sums of products."""
    r = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    r = F.when((F.col("sxx") > 0) & (F.col("syy") > 0), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
    out = long.select("feature", "n", r.alias("r"), (F.col("n") - 2).cast("double").alias("df"))
    t = (F.when(F.abs(F.col("r")) >= 1, F.signum(F.col("r")) * F.lit(float("inf")))
         .otherwise(F.col("r") * F.sqrt(F.col("df") / (1 - F.col("r") * F.col("r")))))
    out = out.withColumn("t", F.when((F.col("df") > 0) & F.col("r").isNotNull(), t))
    out = out.withColumn("p_value", _t_p(F.col("t"), F.col("df")))
    return out.select("feature", "n", "r", "t", "df", "p_value")


def screen(df: DataFrame, flags: Sequence[str], measures: Sequence[str], target: str) -> DataFrame:
    """Pooled t-test of ``target`` between 1 and 0 of each flag, and correlation test of each measure.

    One aggregate of the table feeds all tests.  One row per feature: feature, test,
    statistic, df, p_value and r (NULL for flags).
    """
    y = quoted(target)
    names = [f"_f{i}" for i in range(len(flags))], [f"_m{i}" for i in range(len(measures))]
    wide = df.agg(*[_two_samples(y, quoted(f) == 1, quoted(f) == 0, f, "").alias(a) for f, a in zip(flags, names[0])],
                  *[_products(m, y).alias(a) for m, a in zip(measures, names[1])])
    wide = df.sparkSession.createDataFrame(wide.collect(), wide.schema)
    means, products = (_stacked(wide.select(*part)) for part in names)
    tests = _compare_means(means).select(
        F.col("group_a").alias("feature"), F.lit("ttest").alias("test"), F.col("t_pooled").alias("statistic"),
        F.col("df_pooled").alias("df"), F.col("p_pooled").alias("p_value"), F.lit(None).cast("double").alias("r"))
    return tests.unionByName(_correlate(products).select(
        "feature", F.lit("pearson").alias("test"), F.col("t").alias("statistic"), "df", "p_value", "r"))


def chi_squared_independence(df: DataFrame, a: str, b: str) -> DataFrame:
    """Chi-squared test of independence of two categorical columns (no continuity correction).

    Expected counts cover every pair of present levels, empty cells included,
    using sum over all cells (O - E)^2 / E = sum over observed cells O^2 / E - n,
    so no grid of level pairs is ever built.
    """
    both = df.where(quoted(a).isNotNull() & quoted(b).isNotNull()).select(
        quoted(a).alias("_a"), quoted(b).alias("_b"))
    cells = both.groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("_o"))
    rows = cells.groupBy("_a").agg(F.sum("_o").alias("_r"))
    cols = cells.groupBy("_b").agg(F.sum("_o").alias("_c"))
    joined = cells.join(rows, "_a").join(cols, "_b")
    stats = joined.agg(
        F.sum("_o").alias("num_rows"), F.count_distinct("_a").alias("_ra"),
        F.count_distinct("_b").alias("_cb"),
        F.sum(F.col("_o").cast("double") * F.col("_o") / (F.col("_r").cast("double") * F.col("_c"))).alias("_q"))
    dof = (F.col("_ra") - 1) * (F.col("_cb") - 1)
    out = stats.select(
        F.coalesce(F.col("num_rows"), F.lit(0)).cast("long").alias("num_rows"),
        F.col("_ra").cast("int").alias("num_rows_levels"), F.col("_cb").cast("int").alias("num_col_levels"),
        F.when(dof > 0, F.col("_q") * F.col("num_rows") - F.col("num_rows")).alias("chi2"),
        dof.cast("int").alias("dof"))
    out = out.withColumn("chi2", F.when(F.col("chi2") < 0, F.lit(0.0)).otherwise(F.col("chi2")))
    return out.withColumn("p_value", F.when(F.col("chi2").isNotNull(),
                                            chi2_upper_p(F.col("chi2"), F.col("dof").cast("double"))))


def group_ttests_against_mean(df: DataFrame, value: str, group: str) -> DataFrame:
    """One-sample t-test of each group's mean against the mean of all rows.

    One row per group: group, n, mean, mu, t, df, p_value.
    """
    v = quoted(value)
    mu = df.agg(F.avg(v).alias("_mu"))
    per = df.groupBy(quoted(group).alias(group)).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.var_samp(v).alias("_s2"))
    mu_value = mu.first()["_mu"]
    ok = F.col("n") >= 2
    t = F.when(ok, F.try_divide(F.col("mean") - F.lit(mu_value), F.sqrt(F.col("_s2") / F.col("n"))))
    out = per.select(group, "n", "mean", F.lit(mu_value).cast("double").alias("mu"), t.alias("t"),
                     F.when(ok, F.col("n") - 1).cast("double").alias("df"))
    return out.withColumn("p_value", _t_p(F.col("t"), F.col("df")))
