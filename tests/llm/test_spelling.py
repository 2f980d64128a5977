"""Spelling variants against a comparison of all words with all others."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tillsight.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


@pytest.mark.parametrize("letters, most", [("ab", 9), ("aéöxyz", 8), ("abcdefghijkl", 12)])
def test_forms_and_roots_equal_brute_force(spark, letters, most):
    draw = random.Random(letters)
    words = {"".join(draw.choices(letters, k=draw.randrange(3, most))) for _ in range(250)}
    for word in [*words]:
        at = draw.randrange(len(word))
        words |= {word[:at] + word[at + 1:], word[:at] + draw.choice(letters) + word[at:], word[:at] + draw.choice(letters) + word[at + 1:]}
    counts = {word: draw.choice([1, 2, 3, 5, 8, 20, 60]) for word in sorted(words)}
    df = spark.createDataFrame([*counts.items(), (None, 4)], "word string, n long").withColumn("near", F.lit("clash"))
    got = {r.word: r for r in spelling.group_variants(df).collect()}
    counts = {word: n for word, n in counts.items() if len(word) >= 5}
    assert set(got) == set(counts)
    forms = {}
    for word, n in counts.items():
        near = [other for other in counts if one_edit(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if near and counts[best] >= 2 * n else None
        assert got[word].n_near == len(near), word
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        assert (got[word].form, got[word].root, got[word].n, got[word].form_n) == (form, root, counts[word], counts.get(form))


def test_words_are_counted_over_all_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "WORDS_HELD", 2)
    texts = ["Straße STRAßE straße, Über.Über", None, "", "ÜBER über über über 1word2words words_words abcd abcd abcd", "Über x" * 2]
    df = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    got = {r.word: r.n for r in spelling.count_words(df, shortest=4).collect()}
    assert got == {"straße": 3, "Über": 4, "über": 3, "words": 3, "abcd": 3}
    assert spelling.group_variants(spelling.count_words(df.limit(0))).count() == 0
