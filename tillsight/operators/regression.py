"""Least squares on several predictors, and a split of daily series into trend, weekday and yearly parts.

Spark sums the products of all pairs of columns; the sums are a small matrix
whatever the number of points, and are solved in one vectorised call for many
groups at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.distributions import t_two_sided_p, with_t_critical

TERM_COLUMNS = ["term", "coef", "std_err", "t", "p_value", "ci_low", "ci_high", "vif"]
SAME = 1e-12  # share of a predictor's variance left beyond the others below which it is a linear function of them


def fit_several(points: DataFrame, y: str, predictors: list[str]) -> DataFrame:
    """Ordinary least squares of ``y`` on an intercept and ``predictors`` together, one row for each term.

    ``vif``, the variance inflation factor, is 1 for a predictor that the others say
    nothing of and grows without bound as they determine it; NULL for the intercept
    ``const``.  All figures are NULL with fewer than two points more than
    predictors, for a constant predictor, and where the others determine one
    exactly.  Points with a NULL are left out.
    """
    names = [y, *predictors]
    values = points.select(*[F.col(c).cast("double").alias(c) for c in names]).dropna()
    # Sums of squares around the means keep their digits when a column's mean is far from 0.
    sums = values.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"mean_{i}") for i, c in enumerate(names)],
                      F.flatten(F.array(*[F.array(*[F.covar_pop(a, b) for b in names]) for a in names])).alias("covariances"))

    def solve(batches):
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                n, k = int(row.n), len(predictors)
                result = np.full((k + 1, 3), np.nan)
                if n >= k + 2:
                    spread = np.array(row.covariances, float).reshape(k + 1, k + 1) * n
                    means = np.array([getattr(row, f"mean_{i}") for i in range(k + 1)])
                    scale = np.sqrt(np.diag(spread)[1:])
                    if scale.all():
                        related = spread[1:, 1:] / np.outer(scale, scale)
                        if np.linalg.eigvalsh(related)[0] > SAME:
                            inverse = np.linalg.inv(related)
                            coef = inverse @ (spread[1:, 0] / scale) / scale
                            left = max(spread[0, 0] - coef @ spread[1:, 0], 0.0) / (n - k - 1)
                            cofactor = inverse / np.outer(scale, scale)
                            result[1:] = np.column_stack([coef, np.sqrt(left * np.diag(cofactor)), np.diag(inverse)])
                            result[0, :2] = means[0] - coef @ means[1:], np.sqrt(left * (1 / n + means[1:] @ cofactor @ means[1:]))
                rows += [(term, n - k - 1, *figures) for term, figures in zip(["const", *predictors], result)]
            yield pd.DataFrame(rows, columns=["term", "dof", "coef", "std_err", "vif"])

    fitted = sums.mapInPandas(solve, "term string, dof long, coef double, std_err double, vif double")
    for c in ("coef", "std_err", "vif"):
        fitted = fitted.withColumn(c, F.when(~F.isnan(c), F.col(c)))
    t = F.try_divide("coef", "std_err")
    fitted = with_t_critical(fitted.withColumn("dof", F.when(F.col("coef").isNotNull(), F.col("dof"))), "_critical", "dof").withColumn("t", t)
    half = F.col("_critical") * F.col("std_err")
    return (fitted.withColumn("p_value", F.when(F.col("t").isNotNull(), t_two_sided_p(F.col("t"), F.col("dof"))))
            .withColumns({"ci_low": F.col("coef") - half, "ci_high": F.col("coef") + half}).select(*TERM_COLUMNS))


PARTS = ["trend", "weekday_part", "yearly_part", "remainder"]


def seasonal_parts(days: DataFrame, series: str, day: str, value: str) -> DataFrame:
    """Split each ``series`` of daily ``value`` into a straight trend, a weekday part, a part by calendar month and the rest.

    Of all splits whose weekday and month parts each add up to 0 over the weekdays
    and months that occur, this is the one with the least squared remainders.  All
    four parts are NULL where several splits share that least sum, as with days of
    too few kinds.  ``days`` has one row per series and day; days that are missing
    are not filled in.  A series is one group of at most one row per calendar day.
    """
    def split(rows: pd.DataFrame) -> pd.DataFrame:
        at = pd.to_datetime(rows[day])
        y = rows[value].to_numpy(float)
        time = (at - at.min()).dt.days.to_numpy(float)
        time -= time.mean()
        columns = [np.ones(len(rows)), time / max(np.abs(time).max(), 1.0)]
        slices = []
        for kinds in (at.dt.dayofweek.to_numpy(), at.dt.month.to_numpy()):
            present = np.unique(kinds)
            # The last kind's part is minus the sum of the others.
            coded = (kinds[:, None] == present[None, :-1]).astype(float) - (kinds == present[-1])[:, None]
            slices.append(slice(len(columns), len(columns) + coded.shape[1]))
            columns += [*coded.T]
        x = np.column_stack(columns)
        parts = np.full((len(rows), 4), np.nan)
        if np.linalg.matrix_rank(x) == x.shape[1]:
            fit = np.linalg.lstsq(x, y, rcond=None)[0]
            parts[:, 0] = x[:, :2] @ fit[:2]
            for i, own in enumerate(slices, 1):
                parts[:, i] = x[:, own] @ fit[own]
            parts[:, 3] = y - parts[:, :3].sum(axis=1)
        return rows.assign(**dict(zip(PARTS, parts.T)))[[series, day, value, *PARTS]]

    types = {c: days.schema[c].dataType.simpleString() for c in (series, day)}
    done = days.select(series, day, F.col(value).cast("double").alias(value)).groupBy(series).applyInPandas(
        split, f"{series} {types[series]}, {day} {types[day]}, {value} double, " + ", ".join(f"{p} double" for p in PARTS))
    return done.select(series, day, value, *[F.when(~F.isnan(p), F.col(p)).alias(p) for p in PARTS])
