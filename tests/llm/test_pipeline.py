"""The whole corpus pipeline on a small table made up here."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline
from tests.llm.test_operators import sentence


def test_pipeline_keeps_one_clean_copy_and_packs_it(spark):
    draw = random.Random(13)
    passage = sentence(draw, 55)
    texts = [sentence(draw, 80) for _ in range(60)]
    texts += [texts[0], texts[1] + " end", f"{sentence(draw, 70)}\n{passage}", f"{sentence(draw, 70)}\n{passage}"]
    bad = [" ".join(w.upper() + "!!" for w in sentence(draw, 80).split()) for _ in range(30)]
    rows = [(i, t, "en", "made up", len(t)) for i, t in enumerate(texts + bad)] + [(200, None, None, None, None)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < len(texts)), 0) for i in range(len(rows) - 1)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(got) - {200} == {*range(60), 62, 63}
    assert passage in got[62].text and passage not in got[63].text and got[63].n_chars == len(got[63].text)
    assert all(r.length <= r.padded_length for r in got.values())


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    draw = random.Random(17)
    a, b, c, d, e = (sentence(draw, 80) for _ in range(5))
    rows = [(1, a, "x"), (2, a + " end", "x"), (2, b, "x"),  # one id for a copy and for a text of its own
            (3, c, "y"), (3, c, "x"), (3, c, "x"), (None, d, "x"), (None, d, "x"), (None, d + " end", "x"),
            (None, e, "x"), (9, e, "x"), (None, None, "x"), (None, None, "x"), (4, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    without_id = [r for r in got if r[0] is None and r[1]]
    assert len(without_id) == 1 and without_id[0][1] in (d, d + " end")
    rest = [(1, a, "x"), (2, b, "x"), (3, c, "x"), (9, e, "x"), (None, None, "x"), (None, None, "x"), (4, "", "x")]
    assert sorted(map(str, got)) == sorted(map(str, [*rest, *without_id]))
