"""Text quality scores learned from labelled documents.

Each text is reduced to a few statistics of its letters, words and lines.
Random Fourier features of these approximate a Gaussian kernel, ridge
regression on them is solved from normal equations that each partition sums on
its own, and isotonic calibration turns its output into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATISTICS = 14
FEATURES = 256
KERNEL_WIDTH = 1.0
RIDGE = 0.3
FIT_PARTITIONS = 16
SCORE_BINS = 1_000
ROWS_AT_ONCE = 1_000

UPPER, LOWER, DIGITS = slice(65, 91), slice(97, 123), slice(48, 58)
SENTENCE_MARKS = [*b".,;:?'\"()-"]
OTHER_MARKS = [*b"!#$%&*+/<=>@[\\]^_`{|}~"]


def text_statistics(text: str | None) -> np.ndarray:
    """Statistics of a whole text, each between 0 and about 2; all 0 for a null or blank one."""
    words = text.split() if text else []
    if not words:
        return np.zeros(STATISTICS)
    counts = np.bincount(np.frombuffer(text.encode(errors="replace"), np.uint8), minlength=256)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    often = Counter(words)
    lines = text.split("\n")
    n, chars = len(words), len(text)
    upper, lower = counts[UPPER].sum(), counts[LOWER].sum()
    return np.array([
        np.log1p(n) / 8,
        min(lengths.mean() / 10, 2),
        (lengths <= 3).mean(),
        upper / max(upper + lower, 1),
        min(counts[OTHER_MARKS].sum() / n, 2),
        min(counts[SENTENCE_MARKS].sum() / n, 2),
        counts[DIGITS].sum() / chars,
        counts[192:].sum() / chars,
        min(counts[10] / n * 5, 2),
        len(often) / n,
        sum(map(eq, words, words[1:])) / n,
        max(often.values()) / n,
        1 - len(set(lines)) / len(lines),
        min(lengths.std() / 10, 2)])


def fourier_features(statistics: np.ndarray, seed: int = 0) -> np.ndarray:
    """A constant, the statistics, and cosines whose inner products approach a Gaussian kernel of the statistics."""
    draw = np.random.default_rng(seed)
    waves = draw.normal(0, 1 / KERNEL_WIDTH, (statistics.shape[1], FEATURES))
    shifts = draw.uniform(0, 2 * np.pi, FEATURES)
    return np.hstack([np.ones((len(statistics), 1)), statistics,
                      np.cos(statistics @ waves + shifts) * np.sqrt(2 / FEATURES)])


def pooled_steps(scores: np.ndarray, rows: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic fit of the share of good rows over rising scores: mean score and share of each pooled step."""
    steps: list[list[float]] = []
    for score, n, right in zip(scores, rows, good):
        steps.append([score * n, n, right])
        while len(steps) > 1 and steps[-2][2] * steps[-1][1] >= steps[-1][2] * steps[-2][1]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last)]
    pooled = np.array(steps)
    return pooled[:, 0] / pooled[:, 1], pooled[:, 2] / pooled[:, 1]


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights over the features, and the steps that turn their sum into a probability."""

    weights: np.ndarray
    step_scores: np.ndarray
    step_shares: np.ndarray

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return fourier_features(statistics) @ self.weights

    def score(self, texts: pd.Series) -> np.ndarray:
        """Probability that a text is good; a thousandth of it keeps the order of texts on the same step."""
        parts = [self.raw(np.stack([text_statistics(t) for t in texts.iloc[start:start + ROWS_AT_ONCE]]))
                 for start in range(0, len(texts), ROWS_AT_ONCE)]
        raw = np.concatenate([np.zeros(0), *parts])
        return 0.999 * np.interp(raw, self.step_scores, self.step_shares) + 0.001 * np.clip((raw + 1) / 3, 0, 1)


#: Without labels nothing marks a text as bad.
NOTHING_LEARNED = QualityModel(np.zeros(1 + STATISTICS + FEATURES), np.zeros(1), np.ones(1))


def fit_quality(documents: DataFrame, labels: DataFrame, most_labels: int = 200_000) -> QualityModel:
    """Learn ``labels.quality`` (1 good, 0 bad) from the texts of ``documents``.

    At most ``most_labels`` labelled rows, drawn by a hash of their ``doc_id``,
    are used: four fifths fit the ridge weights, the rest calibrate.  Labels
    without a document, null labels and null ids are passed over; repeated rows
    count as often as they occur; null texts count as empty.  With no usable
    label every text scores 1.
    """
    drawn = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
             .select(F.col("doc_id").alias("__id"), F.col("quality").cast("double").alias("good"))
             .orderBy(F.xxhash64("__id", F.lit(1)), "good").limit(most_labels))

    def statistics(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"calibrates": batch["calibrates"], "good": batch["good"],
                                "statistics": [text_statistics(t) for t in batch["text"]]})

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = 1 + STATISTICS + FEATURES
        total = np.zeros((size, size + 1))
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                some = batch.iloc[start:start + ROWS_AT_ONCE]
                x = fourier_features(np.stack(some["statistics"]))
                total += x.T @ np.hstack([x, some["good"].to_numpy()[:, None]])
        yield pd.DataFrame({"sums": [total.ravel()]})

    # The drawn labels are few by ``most_labels``, so they go to every task and texts stay where they are.
    known = (documents.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("__id"))
             .select("text", "good", (F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(5)) == 0).alias("calibrates"))
             .mapInPandas(statistics, "calibrates boolean, good double, statistics array<double>")
             .repartition(FIT_PARTITIONS).persist())
    try:
        size = 1 + STATISTICS + FEATURES
        sums = np.zeros((size, size + 1))
        for row in known.where("not calibrates").select("good", "statistics").mapInPandas(
                equations, "sums array<double>").toLocalIterator():
            sums += np.array(row.sums).reshape(sums.shape)
        if not sums[0, 0]:
            return NOTHING_LEARNED
        weights = np.linalg.solve(sums[:, :-1] + RIDGE * np.eye(size), sums[:, -1])
        model = QualityModel(weights, np.zeros(1), np.ones(1))

        @F.pandas_udf("double")
        def raw(statistics: pd.Series) -> pd.Series:
            return pd.Series(model.raw(np.stack(statistics)) if len(statistics) else np.zeros(0))

        bins = (known.where("calibrates").withColumn("raw", F.round(raw("statistics") * SCORE_BINS) / SCORE_BINS)
                .withColumn("raw", F.greatest(F.lit(-1.0), F.least(F.lit(2.0), "raw")))
                .groupBy("raw").agg(F.count("*").alias("n"), F.sum("good").alias("good")).orderBy("raw").toPandas())
    finally:
        known.unpersist()
    if bins.empty:
        bins = pd.DataFrame({"raw": [0.0, 1.0], "n": [1, 1], "good": [0.0, 1.0]})
    return QualityModel(weights, *pooled_steps(bins["raw"].to_numpy(), bins["n"].to_numpy(), bins["good"].to_numpy()))


def with_quality(df: DataFrame, model: QualityModel, text: str = "text", name: str = "quality_score") -> DataFrame:
    """Add ``name``, the probability from 0 to 1 that the row's whole text is good.

    Only the text decides: null and blank texts all get the same score, equal
    texts get equal scores, and other columns play no part.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return df.withColumn(name, score(text))
