"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import (bpe, chat, html_text, jaccard_join, language, packing, passages, quality, sharding, spelling, threshold_search,
                           vantage_search)
from tillsight.llm import manifest as manifests
from tillsight.llm.tables import written

GOOD_SCORE = 0.7


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def utf8_length(text: Column | str = "text") -> Column:
    """Tokens of a text for a byte-level model; 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bucket, padded length, batch and slot of every document, by its length in UTF-8 bytes."""
    lengths = read(spark, data_dir, "documents").select("doc_id", utf8_length().alias("length"))
    return packing.pack(lengths, F.col("length"), ("doc_id",))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the token ids and the decoded text of every document."""
    tokens = bpe.encode_and_decode(read(spark, data_dir, "documents"), bpe.vocabulary_path())
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                         F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                         F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return threshold_search.top_products(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, best=5)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    return vantage_search.nearest_vectors(read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, best=10,
                                          factor=1.1)


def fold(doc_id: Column) -> Column:
    """Which of four folds a document is in; fold 2 is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside the held-out fold."""
    documents = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels").where(fold(F.col("doc_id")) != 2)
    scored = quality.with_quality(documents, quality.fit_quality(documents, labels), name="score")
    return scored.select("doc_id", (fold(F.col("doc_id")) == 2).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and where they were."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    return passages.remove_repeated_passages(documents).withColumn("n_removed", F.size("removed"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return (html_text.with_main_text(read(spark, data_dir, "pages").select("page_id", "url", "html"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def reply_digests(conversations: DataFrame) -> DataFrame:
    """What the training examples of each conversation hold, read back from their text.

    Turns and their digest come from the longest example, the loss columns from
    the spans to train on in all examples, and ``formatted_chars`` is the length
    of all examples.
    """
    def read_back(examples: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, longest, loss, chars, loss_chars = None, "", hashlib.sha256(), 0, 0

        def row() -> tuple:
            turns = chat.read_turns(longest)
            digest = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode())
            return (*now, len(turns), digest.hexdigest(), loss_chars, loss.hexdigest(), chars)

        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        for batch in examples:
            rows = []
            for conv_id, text, start, end in zip(*(batch[c] for c in ("conv_id", "text", "loss_start", "loss_end"))):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if now != (conv_id,):
                    if now:
                        rows.append(row())
                    now, loss, chars, loss_chars = (conv_id,), hashlib.sha256(), 0, 0
                reply = chat.unescape(text[start:end])
                loss.update(reply.encode())
                longest, chars, loss_chars = text, chars + len(text), loss_chars + len(reply)
            yield pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})
        if now:
            yield pd.DataFrame([row()], columns=names).astype({"conv_id": "Int64"})

    return chat.expand_replies(conversations, read_back, "conv_id long, n_turns long, turns_sha256 string, "
                               "loss_chars long, loss_sha256 string, formatted_chars long")


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least nine tenths alike."""
    return jaccard_join.near_duplicate_groups(read(spark, data_dir, "documents"), words=3, percent=90)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shards whose row counts are at most one apart."""
    rows = read(spark, data_dir, "documents").select(
        "doc_id", (utf8_length() + 1).alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.shard_rows(rows, ("doc_id", "size", "text_crc32"), shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "row_number")


def manifest(documents: DataFrame, found_text: Column) -> DataFrame:
    """The proof of every document in a manifest with a tree for each language, and what ``found_text`` instead of
    its text leads to."""
    def digest(text: Column | str) -> Column:
        return manifests.row_digest(("doc_id", "source", "lang", "n_chars", text))

    return manifests.build_manifest(documents.select("doc_id", "lang", digest("text").alias("leaf"), digest(found_text).alias("found")),
                                    tree="lang", order="doc_id")


def spelling_variants(documents: DataFrame) -> DataFrame:
    """The usual spelling of every word of five letters or more that occurs at least three times in ``documents``."""
    return spelling.group_variants(written(spelling.count_words(documents), "spelling/words"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the texts and languages outside the held-out fold."""
    documents = read(spark, data_dir, "documents")
    model = language.fit_languages(documents.where(fold(F.col("doc_id")) != 2))
    return language.with_language(documents.select("doc_id", "text"), model).select(
        "doc_id", (fold(F.col("doc_id")) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
