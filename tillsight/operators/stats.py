"""Hypothesis tests and regression as distributed aggregates.

Every test takes ``by`` grouping columns and returns one result row per group,
so a per-month test is one plan over all months rather than a loop.  Data is
reduced to sufficient statistics (counts, means, variances, ranks) by grouped
aggregates; only the final formulas run on the small aggregated rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from tillsight.functions.distributions import (chi2_2df_p, f_upper_p, normal_sf,
                                               t_two_sided_p, with_normal_quantile, with_t_critical)
from tillsight.operators.ranks import _joined, covers, spread_sums, squared_spread, value_ranks

# ---------------------------------------------------------------- ANOVA


def anova_oneway(df: DataFrame, value: str, factor: str, by: list[str] | tuple = (),
                 weight: str | None = None) -> DataFrame:
    """One-way analysis of variance of ``value`` across ``factor`` levels, per ``by`` group.

    Returns ``by``, ``groups`` (k), ``n`` (N), ``SSB``, ``SSW``, ``F`` and
    ``p_value``; F and p are NULL when k < 2, N <= k or SSW = 0.  NULL levels
    are left out.  Each level is reduced to its size, mean and variance; the
    between-level sum of squares uses deviations from the grand mean, taken
    with a window over the (tiny) level table of each group.  With ``weight``
    each input row stands for that many rows; the level variance is then
    taken around the level mean in a second pass over the counted values.
    """
    by = list(by)
    x = F.col(value).cast("double")
    kept = df.filter(F.col(factor).isNotNull() & x.isNotNull())
    if weight is None:
        levels = (kept.groupBy(*by, factor)
                  .agg(F.count(x).alias("_n"), F.avg(x).alias("_m"), F.var_pop(x).alias("_v")))
    else:
        w = F.col(weight).cast("double")
        means = kept.groupBy(*by, factor).agg((F.sum(w * x) / F.sum(w)).alias("_m"))
        levels = (_joined(kept, means, [*by, factor])
                  .groupBy(*by, factor)
                  .agg(F.sum(w).cast("bigint").alias("_n"), F.first("_m").alias("_m"),
                       # Rounding in the mean must not give a constant level a variance.
                   F.when(F.min(x) == F.max(x), F.lit(0.0))
                   .otherwise(F.sum(w * (x - F.col("_m")) * (x - F.col("_m"))) / F.sum(w)).alias("_v")))
    g = Window.partitionBy(*by)
    grand = F.sum(F.col("_n") * F.col("_m")).over(g) / F.sum("_n").over(g)
    dev = levels.withColumn("_d", F.col("_n") * (F.col("_m") - grand) * (F.col("_m") - grand))
    out = dev.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("groups"), F.sum("_n").cast("bigint").alias("n"),
        F.sum("_d").alias("SSB"), F.sum(F.col("_n") * F.col("_v")).alias("SSW"))
    k, n, ssw = F.col("groups"), F.col("n"), F.col("SSW")
    defined = (k >= 2) & (n > k) & (ssw > 0)
    return (out.withColumn("F", F.when(defined, (F.col("SSB") / (k - 1)) / (ssw / (n - k))))
            .withColumn("p_value", F.when(defined, f_upper_p(F.col("F"), (k - 1).cast("double"),
                                                               (n - k).cast("double")))))

# ---------------------------------------------------------------- Mann-Whitney


def _exact_mw_upper(u: int, n1: int, n2: int) -> float:
    """P(U' >= u) under the null distribution of U for samples of n1 and n2 without ties.

    The counts of U values are the coefficients of the Gaussian binomial
    coefficient [n1 + n2 choose m]_q, m = min(n1, n2), built by alternating
    multiplication by (1 - q^(n+i)) and division by (1 - q^i).  The counts are
    symmetric, so the upper tail is summed from the low end, where rounding
    has not piled up and only the coefficients of the tail are needed.
    """
    m, n = min(n1, n2), max(n1, n2)
    size = m * n - u + 1
    if size <= 0:
        return 0.0
    poly = np.zeros(size)
    poly[0] = 1.0
    for i in range(1, m + 1):
        k = n + i
        if k < size:
            poly[k:] = poly[k:] - poly[:size - k].copy()
        for r in range(i):
            poly[r::i] = np.cumsum(poly[r::i])
    return float(min(1.0, max(0.0, poly.sum() / math.comb(n + m, m))))


@pandas_udf(DoubleType())
def _exact_mw_p(u: pd.Series, n1: pd.Series, n2: pd.Series) -> pd.Series:
    """Two-sided exact p-value ``min(1, 2 P(U' >= max(U, n1 n2 - U)))`` per aggregated row."""
    out = []
    for uu, a, b in zip(u, n1, n2):
        if pd.isna(uu):
            out.append(None)
            continue
        a, b = int(a), int(b)
        hi = max(float(uu), a * b - float(uu))
        out.append(min(1.0, 2 * _exact_mw_upper(int(math.ceil(hi - 1e-9)), a, b)))
    return pd.Series(out, dtype="float64")


def mann_whitney(df: DataFrame, value: str, is_first: Column, by: list[str] | tuple = (),
                 exact_limit: int = 8, weight: str | None = None) -> DataFrame:
    """Mann-Whitney U of the first sample against the rest, two-sided, per group.

    Mid-ranks come from ``value_ranks`` over both samples pooled; U, the tie
    correction and the sample sizes are sums over distinct values.  With no
    ties and either sample of at most ``exact_limit`` rows the exact null
    distribution gives p; otherwise the normal approximation with continuity
    and tie correction.  Groups where a sample is empty are omitted.  With
    ``weight`` each input row stands for that many rows.
    """
    by = list(by)
    flagged = df.withColumn("_first", is_first.cast("int"))
    first_rows = F.col("_first") * F.col(weight) if weight else F.col("_first")
    ranks = value_ranks(flagged, value, by, extra={"c1": F.sum(first_rows)}, weight=weight)
    mid = F.col("below") + (F.col("c") + 1) / 2.0
    c = F.col("c").cast("double")
    sums = ranks.groupBy(*by).agg(
        F.sum(F.col("c1") * mid).alias("_r1"), F.sum("c1").cast("bigint").alias("n1"),
        F.max("n").alias("_n"), F.sum(c * c * c - c).alias("_ties"), F.max("c").alias("_maxc"))
    n1, n = F.col("n1").cast("double"), F.col("_n").cast("double")
    n2 = n - n1
    u = F.col("_r1") - n1 * (n1 + 1) / 2
    sigma = F.sqrt(n1 * n2 / 12 * (n + 1 - F.col("_ties") / (n * (n - 1))))
    z = (F.abs(F.col("U") - n1 * n2 / 2) - 0.5) / F.col("_sigma")
    normal_p = F.when(F.col("_sigma") > 0, F.least(F.lit(1.0), 2 * normal_sf(z))).otherwise(F.lit(1.0))
    exact = (F.col("_maxc") == 1) & ((F.col("n1") <= exact_limit) | ((F.col("_n") - F.col("n1")) <= exact_limit))
    out = (sums.filter((F.col("n1") > 0) & (F.col("n1") < F.col("_n")))
           .withColumn("n2", (F.col("_n") - F.col("n1")).cast("bigint"))
           .withColumn("U", u)
           .withColumn("_sigma", sigma)
           .withColumn("method", F.when(exact, F.lit("exact")).otherwise(F.lit("normal"))))
    exact_p = _exact_mw_p(F.when(exact, F.col("U")), F.col("n1"), F.col("n2"))
    return (out.withColumn("p_value", F.when(exact, exact_p).otherwise(normal_p))
            .select(*by, "n1", "n2", "U", "p_value", "method"))

# ---------------------------------------------------------------- Shapiro-Wilk

# Royston (1992, 1995) polynomial corrections of the two extreme weights, in
# powers of u = 1/sqrt(n), constant term first.
SW_LAST_WEIGHT = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
SW_SECOND_LAST_WEIGHT = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
# Normalising transformation of W: mean and log standard deviation polynomials.
SW_SMALL_GAMMA = [-2.273, 0.459]                              # in n, for 4 <= n <= 11
SW_SMALL_MEAN = [0.5440, -0.39978, 0.025054, -0.0006714]      # in n
SW_SMALL_LOG_SD = [1.3822, -0.77857, 0.062767, -0.0020322]    # in n
SW_LARGE_MEAN = [-1.5861, -0.31082, -0.083751, 0.0038915]     # in ln n, for n >= 12
SW_LARGE_LOG_SD = [-0.4803, -0.082676, 0.0030302]             # in ln n


SCORED_ENDS = 64  # ranks from either end whose normal scores are summed one by one


def _poly(coefs: list[float], x: Column) -> Column:
    out = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        out = out * x + c
    return out


def _with_ends_apart(ranks: DataFrame) -> DataFrame:
    """Split the runs of ranks so that the first and last ``SCORED_ENDS`` ranks of a group stand alone."""
    below, last, n = F.col("below"), F.col("below") + F.col("c"), F.col("n")
    ends = F.lit(SCORED_ENDS).cast("bigint")

    def run(after: Column, rows: Column) -> Column:
        return F.struct(after.alias("below"), rows.cast("bigint").alias("c"))

    def alone(after: Column, upto: Column) -> Column:
        return F.when(after < upto, F.transform(F.sequence(after, upto - 1), lambda i: run(i, F.lit(1))))

    after, upto = F.greatest(below, ends), F.least(last, n - ends)
    parts = F.flatten(F.filter(F.array(alone(below, F.least(last, ends)), F.when(after < upto, F.array(run(after, upto - after))),
                                       alone(F.greatest(below, n - ends, ends), last)), lambda part: part.isNotNull()))
    inside = (below >= ends) & (last <= n - ends)
    return ranks.withColumn("_run", F.explode(F.when(inside, F.array(run(below, F.col("c")))).otherwise(parts))).withColumns(
        {"below": F.col("_run.below"), "c": F.col("_run.c")}).drop("_run")


def _with_score_sums(ranks: DataFrame) -> DataFrame:
    """Add ``_m`` and ``_m2``, the sums of the expected normal scores of each run's ranks and of their squares.

    Ranks near the ends are taken one by one.  Elsewhere the sum over a run is the
    difference of an antiderivative between the half ranks around it
    (Euler-Maclaurin formula with two corrections, beyond which less than 1e-12 is
    left), so a run costs the same whatever its length.
    """
    size, single = F.col("n") + 0.25, F.col("_single")
    runs = (_with_ends_apart(ranks)
            .withColumn("_single", (F.col("below") < SCORED_ENDS) | (F.col("below") >= F.col("n") - SCORED_ENDS))
            .withColumn("_from", F.col("below") + F.when(single, 1.0).otherwise(0.5))
            .withColumn("_to", F.when(~single, F.col("below") + F.col("c") + 0.5)))
    for edge in ("_from", "_to"):
        z, slope, third = F.col(f"{edge}_z"), F.col(f"{edge}_slope"), F.col(f"{edge}_third")
        density = F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
        runs = (with_normal_quantile(runs, f"{edge}_z", (F.col(edge) - 0.375) / size)
                .withColumn(f"{edge}_density", density)
                .withColumn(f"{edge}_slope", 1 / (size * F.col(f"{edge}_density")))
                .withColumn(f"{edge}_third", slope * slope * slope * (1 + 2 * z * z))
                .withColumn(f"{edge}_sum", third * 7 / 5760 - slope / 24 - size * F.col(f"{edge}_density"))
                .withColumn(f"{edge}_sum2", F.col(edge) - size * z * F.col(f"{edge}_density") - z * slope / 12
                            + (2 * z * third + 6 * z * slope * slope * slope) * 7 / 5760))
    z = F.col("_from_z")
    return (runs.withColumn("_m", F.when(single, z).otherwise(F.col("_to_sum") - F.col("_from_sum")))
            .withColumn("_m2", F.when(single, z * z).otherwise(F.col("_to_sum2") - F.col("_from_sum2"))))


def shapiro_wilk(df: DataFrame, value: str, by: list[str] | tuple = (), min_n: int = 3,
                 calibrated_max: int = 5000, weight: str | None = None) -> DataFrame:
    """Shapiro-Wilk W and p-value per group (Royston's AS R94 approximation).

    Each distinct value is weighted by the sum of the normal scores of its ranks,
    so the work grows with the distinct values and not with the rows.  W and the
    normalising transformation run on the aggregated row.  A constant group gives
    W = p = 1.  ``calibrated`` is false above ``calibrated_max`` rows, where the
    p-value formula is extrapolated.  With ``weight`` each input row stands for
    that many rows.
    """
    by = list(by)
    ranks = _with_score_sums(value_ranks(df, value, by, weight=weight).filter(F.col("n") >= min_n))
    x = F.col(value).cast("double")

    def at(rank: Column, what: Column = x) -> Column:
        return F.max(F.when(covers(rank), what))

    last, n_col = F.col("n") - 1, F.col("n").cast("double")
    sums = ranks.groupBy(*by).agg(
        F.max("n").alias("n"), F.sum(F.col("_m") * (x - F.col("centre"))).alias("_mx"), F.sum("_m2").alias("_M"), *spread_sums(value),
        at(F.lit(0)).alias("_x1"), at(F.lit(1)).alias("_x2"), at(last).alias("_xn"), at(last - 1).alias("_xn1"),
        at(last, F.col("_m")).alias("_mn"), at(last - 1, F.col("_m")).alias("_mn1"), F.min(x).alias("_min"), F.max(x).alias("_max"))
    m_n, m_n1 = F.col("_mn"), F.col("_mn1")
    u = 1 / F.sqrt(n_col)
    big = n_col > 5
    a_n = m_n / F.sqrt(F.col("_M")) + _poly(SW_LAST_WEIGHT, u)
    a_n1 = m_n1 / F.sqrt(F.col("_M")) + _poly(SW_SECOND_LAST_WEIGHT, u)
    phi = F.when(big, (F.col("_M") - 2 * m_n * m_n - 2 * m_n1 * m_n1) / (1 - 2 * F.col("_an") ** 2 - 2 * F.col("_an1") ** 2)) \
        .otherwise((F.col("_M") - 2 * m_n * m_n) / (1 - 2 * F.col("_an") ** 2))
    # sum a_i x_(i): the middle weights are m_i / sqrt(phi); the extreme ones are replaced.
    extremes_m = F.when(big, m_n * (F.col("_xn") - F.col("_x1")) + m_n1 * (F.col("_xn1") - F.col("_x2"))) \
        .otherwise(m_n * (F.col("_xn") - F.col("_x1")))
    extremes_a = F.when(big, F.col("_an") * (F.col("_xn") - F.col("_x1")) + F.col("_an1") * (F.col("_xn1") - F.col("_x2"))) \
        .otherwise(F.col("_an") * (F.col("_xn") - F.col("_x1")))
    ax_general = (F.col("_mx") - extremes_m) / F.sqrt(F.col("_phi")) + extremes_a
    ax_three = math.sqrt(0.5) * (F.col("_xn") - F.col("_x1"))
    ax = F.when(n_col == 3, ax_three).otherwise(ax_general)
    ss = squared_spread(n_col)
    w = F.when(F.col("_max") == F.col("_min"), F.lit(1.0)).otherwise(F.least(F.lit(1.0), ax * ax / ss))
    out = (sums.withColumn("_an", a_n).withColumn("_an1", a_n1).withColumn("_phi", phi)
           .withColumn("W", w))
    return out.withColumn("p_value", _sw_p_value(F.col("W"), n_col, F.col("_max") == F.col("_min"))) \
        .withColumn("calibrated", F.col("n") <= calibrated_max) \
        .select(*by, "n", "W", "p_value", "calibrated")


def _sw_p_value(w: Column, n: Column, constant: Column) -> Column:
    y = F.log1p(-w)
    three = F.greatest(F.lit(0.0), (6 / math.pi) * (F.asin(F.sqrt(w)) - math.asin(math.sqrt(0.75))))
    gamma = _poly(SW_SMALL_GAMMA, n)
    small = F.when(y >= gamma, F.lit(0.0)).otherwise(
        normal_sf((-F.log(gamma - y) - _poly(SW_SMALL_MEAN, n)) / F.exp(_poly(SW_SMALL_LOG_SD, n))))
    ln_n = F.log(n)
    large = normal_sf((y - _poly(SW_LARGE_MEAN, ln_n)) / F.exp(_poly(SW_LARGE_LOG_SD, ln_n)))
    return (F.when(constant | (w >= 1), F.lit(1.0))
            .when(n == 3, F.least(F.lit(1.0), three))
            .when(n <= 11, small).otherwise(large))

# ---------------------------------------------------------------- least squares


def ols_sums(points: DataFrame, y: str, x: str, by: list[str] | tuple = ()) -> DataFrame:
    """Sufficient statistics of a simple regression of ``y`` on ``x`` with an intercept."""
    yc, xc = F.col(y).cast("double"), F.col(x).cast("double")
    return points.groupBy(*by).agg(
        F.regr_count(yc, xc).alias("n"), F.regr_avgx(yc, xc).alias("mx"), F.regr_avgy(yc, xc).alias("my"),
        F.regr_sxx(yc, xc).alias("Sxx"), F.regr_syy(yc, xc).alias("Syy"), F.regr_sxy(yc, xc).alias("Sxy"))


def _fit_columns(sums: DataFrame) -> DataFrame:
    """Coefficients and errors; all NULL for fewer than 3 points or a constant ``x``."""
    ok = (F.col("n") >= 3) & (F.col("Sxx") > 0)
    n, sxx = F.when(ok, F.col("n").cast("double")), F.when(ok, F.col("Sxx"))
    sse = F.col("Syy") - F.col("b") * F.col("Sxy")
    return (sums.withColumn("b", F.try_divide("Sxy", sxx))
            .withColumn("a", F.col("my") - F.col("b") * F.col("mx"))
            .withColumn("SSE", F.when(sse > 0, sse).when(sse.isNotNull(), 0.0))
            .withColumn("s2", F.try_divide("SSE", n - 2))
            .withColumn("se_b", F.sqrt(F.try_divide("s2", sxx)))
            .withColumn("se_a", F.sqrt(F.col("s2") * (F.try_divide(F.lit(1.0), n)
                                                      + F.try_divide(F.col("mx") * F.col("mx"), sxx))))
            .withColumn("dof", n - 2))


def ols_coefficients(points: DataFrame, y: str, x: str, by: list[str] | tuple = ()) -> DataFrame:
    """Per term (``const`` and ``x``): coefficient, standard error, t, two-sided p and 95% interval."""
    by = list(by)
    fit = with_t_critical(_fit_columns(ols_sums(points, y, x, by)), "_q", "dof")
    terms = F.array(F.struct(F.lit("const").alias("term"), F.col("a").alias("coef"), F.col("se_a").alias("std_err")),
                    F.struct(F.lit(x).alias("term"), F.col("b").alias("coef"), F.col("se_b").alias("std_err")))
    long_df = fit.select(*by, "dof", "_q", F.explode(terms).alias("t_")).select(*by, "dof", "_q", "t_.*")
    se_ok = F.col("std_err") > 0
    t = F.when(se_ok, F.try_divide("coef", "std_err"))
    return (long_df.withColumn("t", t)
            .withColumn("p_value", F.when(se_ok, t_two_sided_p(F.col("t"), F.col("dof"))))
            .withColumn("ci_low", F.col("coef") - F.col("_q") * F.col("std_err"))
            .withColumn("ci_high", F.col("coef") + F.col("_q") * F.col("std_err"))
            .select(*by, "term", "coef", "std_err", "t", "p_value", "ci_low", "ci_high"))


def ols_fit_statistics(points: DataFrame, y: str, x: str, by: list[str] | tuple = ()) -> DataFrame:
    """R squared, adjusted R squared, F and its p, log-likelihood, AIC and BIC."""
    by = list(by)
    fit = _fit_columns(ols_sums(points, y, x, by))
    ok = (F.col("n") >= 3) & (F.col("Sxx") > 0) & (F.col("Syy") > 0) & (F.col("SSE") > 0)
    n = F.when(ok, F.col("n").cast("double"))
    r2 = 1 - F.try_divide("SSE", "Syy")
    ll = -n / 2 * (math.log(2 * math.pi) + F.log(F.try_divide(F.col("SSE"), n)) + 1)
    f_stat = F.try_divide("b", "se_b") ** 2
    return fit.select(
        *by, F.col("n").cast("bigint").alias("n"), F.lit(1).alias("df_model"),
        (F.col("n") - 2).cast("bigint").alias("df_resid"),
        F.when(ok, r2).alias("r_squared"),
        F.when(ok, 1 - F.try_divide((1 - r2) * (n - 1), n - 2)).alias("adj_r_squared"),
        F.when(ok, f_stat).alias("f_statistic"),
        F.when(ok, f_upper_p(f_stat, F.lit(1.0), n - 2)).alias("f_p_value"),
        F.when(ok, ll).alias("log_likelihood"),
        F.when(ok, 4 - 2 * ll).alias("aic"),
        F.when(ok, 2 * F.log(n) - 2 * ll).alias("bic"))


def ols_residual_diagnostics(points: DataFrame, y: str, x: str, order_by: str) -> DataFrame:
    """Omnibus, Jarque-Bera, skew, kurtosis, Durbin-Watson and condition number of the residuals.

    For a single series such as one row per day: the coefficients are attached
    with a window over the whole (calendar-sized) table, then residual moments
    and the ordered differences are aggregated.
    """
    everything = Window.partitionBy()
    yc, xc = F.col(y).cast("double"), F.col(x).cast("double")
    b = F.regr_slope(yc, xc).over(everything)
    a = F.regr_intercept(yc, xc).over(everything)
    resid = points.filter(yc.isNotNull() & xc.isNotNull()).withColumn("_e", yc - a - b * xc)
    ordered = resid.withColumn("_d", F.col("_e") - F.lag("_e").over(Window.orderBy(order_by)))
    mean_e = F.avg("_e").over(everything)
    centred = ordered.withColumn("_c", F.col("_e") - mean_e)
    mom = centred.agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.avg(F.col("_c") ** 2).alias("m2"), F.avg(F.col("_c") ** 3).alias("m3"), F.avg(F.col("_c") ** 4).alias("m4"),
        F.sum(F.col("_d") ** 2).alias("_dd"), F.sum(F.col("_e") ** 2).alias("_ee"),
        F.sum(xc).alias("_sx"), F.sum(xc * xc).alias("_sxx"))
    skew = F.try_divide(F.col("m3"), F.col("m2") ** 1.5)
    kurt = F.try_divide(F.col("m4"), F.col("m2") ** 2)
    out = mom.withColumn("skew", skew).withColumn("kurtosis", kurt)
    s, k = F.col("skew"), F.col("kurtosis")
    n = F.when(F.col("n") >= 8, F.col("n"))  # both z-scores need 8 points
    # D'Agostino's skewness z-score.
    yv = s * F.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta2 = 3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = F.sqrt(2 * (beta2 - 1)) - 1
    delta = 1 / F.sqrt(F.log(w2) / 2)
    alpha = F.sqrt(2 / (w2 - 1))
    z1 = delta * F.asinh(yv / alpha)
    # Anscombe-Glynn kurtosis z-score.
    e_k = 3 * (n - 1) / (n + 1)
    var_k = 24 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    xk = (k - e_k) / F.sqrt(var_k)
    sb1 = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    big_a = 6 + 8 / sb1 * (2 / sb1 + F.sqrt(1 + 4 / (sb1 * sb1)))
    denom = 1 + xk * F.sqrt(2 / (big_a - 4))
    z2 = (1 - 2 / (9 * big_a) - F.cbrt(F.try_divide(1 - 2 / big_a, denom))) / F.sqrt(2 / (9 * big_a))
    omnibus = z1 * z1 + z2 * z2
    n = F.col("n")
    jb = n / 6 * (s * s + (k - 3) * (k - 3) / 4)
    trace = n + F.col("_sxx")
    det = n * F.col("_sxx") - F.col("_sx") * F.col("_sx")
    gap = trace * trace - 4 * det
    disc = F.sqrt(F.when(gap > 0, gap).when(gap.isNotNull(), 0.0))
    lam_max, lam_min = (trace + disc) / 2, (trace - disc) / 2
    return out.select(
        omnibus.alias("omnibus"), chi2_2df_p(omnibus).alias("omnibus_p_value"),
        "skew", "kurtosis",
        F.try_divide("_dd", "_ee").alias("durbin_watson"),
        jb.alias("jarque_bera"), chi2_2df_p(jb).alias("jb_p_value"),
        F.when(lam_min > 0, F.sqrt(F.try_divide(lam_max, lam_min))).alias("condition_number"))


def pearson_test(points: DataFrame, x: str, y: str, by: list[str] | tuple = ()) -> DataFrame:
    """Pearson r and its two-sided p-value (Student t with n - 2 degrees of freedom)."""
    sums = ols_sums(points, y, x, by)
    n = F.col("n").cast("double")
    r = F.when((F.col("Sxx") > 0) & (F.col("Syy") > 0),
               F.try_divide(F.col("Sxy"), F.sqrt(F.col("Sxx")) * F.sqrt(F.col("Syy"))))
    within = F.when(r > 1, 1.0).when(r < -1, -1.0).otherwise(r)
    t = F.col("r") * F.sqrt(F.try_divide(n - 2, 1 - F.col("r") * F.col("r")))
    p = (F.when(F.col("r").isNull() | (F.col("n") < 3), F.lit(None).cast("double"))
         .when(F.abs(F.col("r")) >= 1, F.lit(0.0))
         .otherwise(t_two_sided_p(t, n - 2)))
    return sums.withColumn("r", within) \
        .select(*by, F.col("n").cast("bigint").alias("n"), "r", p.alias("p_value"))
