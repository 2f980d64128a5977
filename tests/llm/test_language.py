"""Language labels: exact search against all labellings, held-out accuracy, mixed and odd texts."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.llm import language

# Made-up syllables stand for three languages, one in another script.
SYLLABLES = {"north": ["ska", "jor", "tun", "vik", "en"], "south": ["llo", "ria", "que", "zón", "en"], "east": ["ста", "ров", "ик", "на"]}


def prose(draw, lang, words):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randrange(1, 4))) for _ in range(words))


def test_labels_have_the_highest_sum():
    draw = np.random.default_rng(5)
    for words in (1, 2, 5, 7):
        for penalty in (0.5, 2.0, 6.0):
            for _ in range(20):
                scores = -draw.exponential(2, size=(words, 3))

                def value(labels):
                    return scores[range(words), labels].sum() - penalty * np.count_nonzero(np.diff(labels))

                best = max(value(np.array(labels)) for labels in product(range(3), repeat=words))
                assert value(language.best_labels(scores, penalty)) == pytest.approx(best)
                main = int(scores.sum(axis=0).argmax())
                if not language.may_switch(scores, main, penalty):
                    assert scores[:, main].sum() == pytest.approx(best)


def test_held_out_and_mixed_texts(spark):
    draw = random.Random(3)
    rows = [(lang, prose(draw, lang, draw.randrange(5, 60))) for lang in SYLLABLES for _ in range(60)]
    learned = spark.createDataFrame([*rows, (None, "ska ska"), ("north", None), ("south", "")], "lang string, text string")
    model = language.fit_languages(learned)
    assert model.languages == sorted(SYLLABLES)
    north, south, east = (prose(draw, lang, 30) for lang in SYLLABLES)
    texts = {lang: prose(draw, lang, 12) for lang in SYLLABLES} | {"mixed": f"{north}. {south}!\n{east} {prose(draw, 'east', 30)}"}
    df = spark.createDataFrame([*texts.items(), ("null", None), ("empty", ""), ("marks", "12 !?"), ("long", north * 500)],
                               "name string, text string").withColumn("lang_score", F.lit("clash")).withColumn("lang", F.lit("?"))
    got = {r["name"]: r for r in language.with_language(df, model).collect()}
    for lang in SYLLABLES:
        assert got[lang].lang_pred == lang and got[lang].lang_score > 0.9
    mixed = got["mixed"]
    assert mixed.lang_pred == "east" and 0.4 < mixed.lang_score < 0.6
    assert [s.lang for s in mixed.lang_spans] == [*SYLLABLES]
    assert [texts["mixed"][s.start:s.end].strip(" .!\n") for s in mixed.lang_spans][:2] == [north, south]
    assert got["long"].lang_pred == "north"
    for name in ("null", "empty", "marks"):
        assert (got[name].lang_pred, got[name].lang_score, got[name].lang_spans) == ("und", 0.0, [])
    nothing = language.fit_languages(learned.limit(0))
    assert {r.lang_pred for r in language.with_language(df, nothing).collect()} == {"und"}
    assert language.with_language(df.limit(0), model).count() == 0
