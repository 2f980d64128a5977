"""Distribution functions as Spark column expressions.

Tail probabilities call the special functions of Apache Commons Math, which
ships with Spark, through ``try_reflect``.  They are applied to aggregated
rows (one per month or test), never per sales line.  The normal quantile, which
Shapiro-Wilk needs for each order statistic, is plain arithmetic.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Wichura's (1988) rational approximations of the normal quantile, accurate to about 1e-16: numerator and
# denominator, constant term first, for the centre, the middle and the far tails.
QUANTILE_CENTRE = (
    [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3, 1.3731693765509461125e4,
     4.5921953931549871457e4, 6.7265770927008700853e4, 3.3430575583588128105e4, 2.5090809287301226727e3],
    [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
     2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4, 5.2264952788528545610e3])
QUANTILE_MIDDLE = (
    [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0, 3.64784832476320460504e0,
     1.27045825245236838258e0, 2.41780725177450611770e-1, 2.27238449892691845833e-2, 7.74545014278341407640e-4],
    [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
     1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4, 1.05075007164441684324e-9])
QUANTILE_FAR = (
    [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0, 2.96560571828504891230e-1,
     2.65321895265761230930e-2, 1.24266094738807843860e-3, 2.71155556874348757815e-5, 2.01033439929228813265e-7],
    [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
     7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7, 2.04426310338993978564e-15])

_SPECIAL = "org.apache.commons.math3.special."


def _special(cls: str, method: str, *args: Column) -> Column:
    out = F.call_function("try_reflect", F.lit(_SPECIAL + cls), F.lit(method),
                          *[a.cast("double") for a in args]).cast("double")
    return F.when(~F.isnan(out), out)


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """Regularised incomplete beta function I(x; a, b)."""
    return _special("Beta", "regularizedBeta", x, a, b)


def erfc(x: Column) -> Column:
    return _special("Erf", "erfc", x)


def log_gamma(x: Column) -> Column:
    return _special("Gamma", "logGamma", x)


def normal_sf(z: Column) -> Column:
    """Upper tail 1 - Phi(z) of the standard normal distribution."""
    return erfc(z / math.sqrt(2.0)) / 2


def _ratio(coefficients: tuple[list[float], list[float]], x: Column) -> Column:
    top, bottom = (F.lit(c[-1]) for c in coefficients)
    for a, b in list(zip(*coefficients))[-2::-1]:
        top, bottom = top * x + a, bottom * x + b
    return top / bottom


def with_normal_quantile(df: DataFrame, out: str, share: Column) -> DataFrame:
    """Add ``out``, Phi^-1 of ``share`` between 0 and 1.

    Each step is a column of its own, so no part of the formula is written out, or
    computed, more than once and Spark can compile it.
    """
    centre, tail, part, x = (F.col(f"_{out}_{name}") for name in ("centre", "tail", "part", "x"))
    steps = (df.withColumn(f"_{out}_share", share)
             .withColumns({f"_{out}_centre": F.col(f"_{out}_share") - 0.5,
                           f"_{out}_tail": F.sqrt(-F.log(F.least(F.col(f"_{out}_share"), 1 - F.col(f"_{out}_share"))))})
             .withColumn(f"_{out}_part", F.when(F.abs(centre) <= 0.425, 0).when(tail <= 5, 1).otherwise(2))
             .withColumn(f"_{out}_x", F.when(part == 0, 0.180625 - centre * centre).when(part == 1, tail - 1.6).otherwise(tail - 5)))
    value = (F.when(part == 0, centre * _ratio(QUANTILE_CENTRE, x)).when(part == 1, F.signum(centre) * _ratio(QUANTILE_MIDDLE, x))
             .otherwise(F.signum(centre) * _ratio(QUANTILE_FAR, x)))
    return steps.withColumn(out, F.when(F.col(f"_{out}_share").isNotNull(), value)).drop(
        *[f"_{out}_{name}" for name in ("share", "centre", "tail", "part", "x")])


def t_two_sided_p(t: Column, df: Column) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    return regularized_beta(df / (df + t * t), df / 2, F.lit(0.5))


def f_upper_p(f: Column, d1: Column, d2: Column) -> Column:
    """P(F' >= f) for the F distribution with (d1, d2) degrees of freedom."""
    return regularized_beta(d2 / (d2 + d1 * f), d2 / 2, d1 / 2)


def chi2_2df_p(x: Column) -> Column:
    """Upper tail of the chi-squared distribution with 2 degrees of freedom."""
    return F.exp(-x / 2)


def _t_pdf(t: Column, df: Column) -> Column:
    log_c = log_gamma((df + 1) / 2) - log_gamma(df / 2) - F.log(df * math.pi) / 2
    return F.exp(log_c - (df + 1) / 2 * F.log1p(t * t / df))


def with_t_critical(df: DataFrame, out: str, dof: str, two_sided_alpha: float = 0.05,
                    newton_steps: int = 5) -> DataFrame:
    """Add ``out``: the t value whose two-sided tail is ``two_sided_alpha`` (e.g. the 0.975 quantile).

    Exact forms for 1 and 2 degrees of freedom; otherwise a Cornish-Fisher
    start refined by Newton steps on the incomplete-beta tail.  Meant for
    aggregated rows.
    """
    a = two_sided_alpha
    z = math.sqrt(2.0) * _erfinv_py(1 - a)
    nu = F.col(dof).cast("double")
    start = (F.lit(z) + (z ** 3 + z) / (4 * nu) + (5 * z ** 5 + 16 * z ** 3 + 3 * z) / (96 * nu * nu)
             + (3 * z ** 7 + 19 * z ** 5 + 17 * z ** 3 - 15 * z) / (384 * nu * nu * nu))
    df = df.withColumn(out, F.when(nu >= 3, start))
    for _ in range(newton_steps):
        t = F.col(out)
        step = (t_two_sided_p(t, nu) - a) / (2 * _t_pdf(t, nu))
        df = df.withColumn(out, F.when(nu >= 3, t + step))
    one = math.tan(math.pi * (1 - a) / 2)
    two = math.sqrt(2 * (1 - a) ** 2 / (1 - (1 - a) ** 2))
    return df.withColumn(out, F.when(nu == 1, F.lit(one)).when(nu == 2, F.lit(two)).otherwise(F.col(out)))


def _erfinv_py(y: float) -> float:
    """Inverse error function of a Python float (bisection on math.erf), for literals only."""
    lo, hi = -6.0, 6.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if math.erf(mid) < y:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2
