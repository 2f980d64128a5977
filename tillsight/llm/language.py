"""Languages of texts, also of those that mix them.

A word's script leaves the languages that are written in it; letter trigrams
then score the word in each.  The labelling of all words with the highest sum of
scores, less a penalty for every switch, is found by the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
#: First code points of ranges that hold one script each: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Indic scripts,
#: Thai and its neighbours, Georgian, Hangul jamo, others, Latin and Greek additions, others, kana, Han, others, Hangul, Han.
SCRIPT_STARTS = np.array([0x0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0x10A0, 0x1100, 0x1200, 0x1E00, 0x1F00, 0x2000,
                          0x3040, 0x3100, 0xA000, 0xAC00, 0xD7B0, 0xF900, 0xFB00])
SAME_SCRIPT = {11: 0, 12: 1, 19: 15, 9: 17}  # later ranges of Latin, Greek, Han and Hangul
LEAST_SHARE = 0.01    # of a language's words, from which it counts as written in a script
WORD_LIMIT = 8.0      # most that one word can speak for a language against the best one
SWITCH_PENALTY = 20.0
WORDS_KNOWN = 400_000  # scored words that a task remembers
UNDETERMINED = "und"


def script_of(word: str) -> int:
    found = int(np.searchsorted(SCRIPT_STARTS, ord(word[0]), side="right")) - 1
    return SAME_SCRIPT.get(found, found)


def trigrams(word: str) -> list[str]:
    framed = f" {word} "
    return [framed[i:i + 3] for i in range(len(word))]


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of trigrams in each language, and which languages use a script."""

    languages: list[str]
    trigrams: dict[str, int]
    logs: np.ndarray
    scripts: dict[int, np.ndarray]

    def score(self, word: str) -> np.ndarray:
        """How much worse than in the best language the word fits each one: 0 down to ``-WORD_LIMIT``."""
        known = [self.trigrams[gram] for gram in trigrams(word) if gram in self.trigrams]
        total = self.logs[known].sum(axis=0)
        written_in = self.scripts.get(script_of(word))
        if written_in is not None:
            total = np.where(written_in, total, -np.inf)
        return np.maximum(total - total.max(), -WORD_LIMIT)


class WordScores(dict):
    """Rows of ``table`` by word; a word is scored when it is first asked for."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.table = model, np.zeros((1024, len(model.languages)))

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[row] = self.model.score(word)
        return row

    def of(self, words: list[str]) -> np.ndarray:
        if len(self) > WORDS_KNOWN:
            self.clear()
        rows = [self[word] for word in words]  # may grow the table
        return self.table[rows]


def may_switch(scores: np.ndarray, main: int, penalty: float) -> bool:
    """Whether some stretch of words fits another language better than ``main``, the best for all, by over half of ``penalty``.

    If none does, no labelling with switches can beat ``main`` throughout: without
    it, two stretches or more share one switch less, and with it each has its own.
    """
    lead = np.zeros((len(scores) + 1, scores.shape[1]))
    np.cumsum(scores - scores[:, main:main + 1], axis=0, out=lead[1:])
    return bool((lead - np.minimum.accumulate(lead)).max() > penalty / 2)


def best_labels(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word in the labelling with the highest sum of scores less ``penalty`` for each switch."""
    total, came_from = scores[0], np.zeros(scores.shape, np.int64)
    stay = np.arange(scores.shape[1])
    for at in range(1, len(scores)):
        best = int(total.argmax())
        switched = total[best] - penalty > total
        came_from[at] = np.where(switched, best, stay)
        total = np.where(switched, total[best] - penalty, total) + scores[at]
    labels = np.zeros(len(scores), np.int64)
    labels[-1] = total.argmax()
    for at in range(len(scores) - 1, 0, -1):
        labels[at - 1] = came_from[at, labels[at]]
    return labels


def spans_of(text: str, known: WordScores, penalty: float = SWITCH_PENALTY) -> tuple[str, float, list[tuple[int, int, str]]]:
    """Main language of a text, how sure that is, and the spans of each language as start, end and name."""
    words = WORD.findall(text.lower())
    names = known.model.languages
    if not words or not names:
        return UNDETERMINED, 0.0, []
    scores = known.of(words)
    totals = scores.sum(axis=0)
    main = int(totals.argmax())
    share, spans = 1.0, [(0, len(text), names[main])]
    if may_switch(scores, main, penalty):
        places = [(match.start(), match.group().lower()) for match in WORD.finditer(text)]
        scores = known.of([word for _, word in places])
        labels = best_labels(scores, penalty)
        main = int(np.bincount(labels).argmax())
        share, totals = float((labels == main).mean()), scores[labels == main].sum(axis=0)
        first = [0, *(np.flatnonzero(labels[1:] != labels[:-1]) + 1)]
        starts = [0, *(places[at][0] for at in first[1:]), len(text)]
        spans = [(start, end, names[labels[at]]) for start, end, at in zip(starts, starts[1:], first)]
    return names[main], share / float(np.exp(totals - totals[main]).sum()), spans


def fit_languages(df: DataFrame, most_texts: int = 5_000, most_trigrams: int = 100_000, most_languages: int = 1_000) -> LanguageModel:
    """Learn the values of ``lang`` from ``text``.

    About ``most_texts`` texts of each language, drawn by a hash of the text, are
    read, and the ``most_trigrams`` most frequent trigrams kept.  Only the
    ``most_languages`` languages with the most texts are learned.  Rows without text
    or language are passed over.  Without any others the model knows no language.
    """
    usable = df.where("lang is not null and text is not null").select("lang", "text")
    shares = (usable.groupBy(F.col("lang").alias("__lang")).agg((F.lit(most_texts) / F.count("*")).alias("share"))
              .orderBy("share", "__lang").limit(most_languages))
    drawn = usable.join(F.broadcast(shares), F.col("lang") == F.col("__lang")).where(
        F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.col("share") * (1 << 30)).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words = Counter(word for text in texts for word in WORD.findall(text.lower()))
                found: Counter[str] = Counter()
                for word, times in words.items():
                    found[f"#{script_of(word)}"] += times
                    for gram in trigrams(word):
                        found[gram] += times
                if found:
                    yield pd.DataFrame({"lang": lang, "gram": [*found], "times": [*found.values()]})

    counts = drawn.mapInPandas(count, "lang string, gram string, times long").groupBy("gram", "lang").agg(F.sum("times").alias("times"))
    frequent = (counts.groupBy("gram").agg(F.sum("times").alias("all"), F.map_from_entries(
        F.collect_list(F.struct("lang", "times"))).alias("by_lang")).orderBy(F.desc("all"), "gram").limit(most_trigrams).collect())
    languages = sorted({lang for row in frequent for lang in row["by_lang"]})

    def table(rows: list) -> np.ndarray:
        return np.array([[row["by_lang"].get(lang, 0) for lang in languages] for row in rows], float).reshape(len(rows), len(languages))

    scripts = [row for row in frequent if row["gram"].startswith("#")]
    grams = [row for row in frequent if not row["gram"].startswith("#")]
    words = table(scripts)
    used = words >= LEAST_SHARE * words.sum(axis=0)
    times = table(grams) + 0.5
    return LanguageModel(languages, {row["gram"]: at for at, row in enumerate(grams)}, np.log(times / times.sum(axis=0)),
                         {int(row["gram"][1:]): by for row, by in zip(scripts, used) if by.any()})


def with_language(df: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Add ``lang_pred``, the language of most words of ``text``, ``lang_score``, from 0 to 1, and ``lang_spans``.

    ``lang_spans`` covers the text with ``start``, ``end`` (code points, end
    excluded) and ``lang`` of each stretch in one language.  A text that is null or
    has no letter is ``und`` with score 0 and no spans, and so is every text if the
    model knows no language.  Only the text decides; columns of these names are
    replaced, others pass through.
    """
    shipped = df.sparkSession.sparkContext.broadcast(model)
    known: list[WordScores] = []  # one for each task

    @F.pandas_udf("lang string, score double, spans array<struct<start:int,end:int,lang:string>>")
    def label(texts: pd.Series) -> pd.DataFrame:
        if not known:
            known.append(WordScores(shipped.value))
        rows = [spans_of(text or "", known[0], penalty) for text in texts]
        return pd.DataFrame({"lang": [r[0] for r in rows], "score": [r[1] for r in rows],
                             "spans": [[dict(zip(("start", "end", "lang"), span)) for span in r[2]] for r in rows]})

    return (df.withColumn("__label", label("text"))
            .withColumns({"lang_pred": F.col("__label.lang"), "lang_score": F.col("__label.score"), "lang_spans": F.col("__label.spans")})
            .drop("__label"))
