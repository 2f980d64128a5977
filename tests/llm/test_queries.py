"""Conversation digests against a plain recomputation, and every operator on empty tables."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import functions as F

import corpus_pipeline
from tillsight.llm import bpe, html_text, jaccard_join, packing, passages, queries, sharding, threshold_search, vantage_search


def test_conversation_digests_equal_those_of_the_turns(spark):
    # Made-up turns, some with control strings of the format.
    talks = {1: [("user", "hi <s>"), ("assistant", "[INST] a\\b"), ("user", None), ("assistant", "é😀"), ("user", "bye")],
             2: [("system", "be kind"), ("assistant", "")], 3: [("user", "</s>"), ("assistant", "</s>[INST] ok [/INST]")]}
    rows = [(conv, at, role, text) for conv, turns in talks.items() for at, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows[::-1], "conv_id long, turn int, role string, text string").repartition(4)
    got = {r.conv_id: r for r in queries.reply_digests(df).collect()}
    assert set(got) == set(talks)
    for conv, turns in talks.items():
        turns = [(role, text or "") for role, text in turns]
        replies = "".join(text for role, text in turns if role == "assistant")
        row = got[conv]
        assert (row.n_turns, row.loss_chars) == (len(turns), len(replies))
        assert row.turns_sha256 == sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
        assert row.loss_sha256 == sha256(replies.encode()).hexdigest() and row.formatted_chars >= len(replies)


def test_empty_tables_give_empty_results(spark):
    texts = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [
        jaccard_join.near_duplicate_groups(texts), passages.remove_repeated_passages(texts), packing.pack(texts, F.col("n_chars"), ("doc_id",)),
        sharding.shard_rows(texts.select("doc_id"), ("doc_id",), shards=4), html_text.with_main_text(texts, html="text"),
        threshold_search.top_products(vectors, F.lit(True)), vantage_search.nearest_vectors(vectors, F.lit(True)),
        queries.reply_digests(spark.createDataFrame([], "conv_id long, turn int, role string, text string")),
        corpus_pipeline.keep_one_of_each_group(spark, texts, ""), corpus_pipeline.drop_repeated_passages(spark, texts, ""),
        corpus_pipeline.pack_batches(spark, texts, "")]
    if os.environ.get("TOKENIZER_DIR"):
        results.append(bpe.encode_and_decode(texts, bpe.vocabulary_path()))
    assert [df.count() for df in results] == [0] * len(results)
