"""From raw documents to packed training batches: quality filter, near duplicates, repeated passages, packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import jaccard_join, packing, passages, quality, queries
from tillsight.llm.tables import written

LEAST_QUALITY = 0.5


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are at least as likely good as bad, judged by a model fitted to the labels in ``sf_dir``."""
    model = quality.fit_quality(docs, queries.read(spark, sf_dir, "labels"))
    return quality.with_quality(docs, model, name="__quality").where(F.col("__quality") >= LEAST_QUALITY).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest id; texts without words stay.

    Rows are told apart by a hash of id and text, so ids may repeat or be null.
    Of rows equal in both, the one that is least in its other columns is kept.
    """
    key = F.xxhash64("doc_id", "text")
    groups = jaccard_join.near_duplicate_groups(docs.select(key.alias("doc_id"), "text"), words=5, percent=80)
    ids = docs.select(key.alias("__key"), "doc_id").distinct()
    members = written(groups.where("n_shingles > 0").groupBy(F.col("doc_id").alias("__key"), "component_id")
                      .agg(F.count("*").alias("rows")).join(ids, "__key"), "near_duplicates/members")
    # Groups are only aggregated and rows joined by their own key, so a group of any size is spread over all tasks.
    first = (members.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "__key", "rows")).alias("first"))
             .select("first.__key", "first.rows"))
    first = written(first, "near_duplicates/first_of_each_group")
    repeated = written(first.where("rows > 1").select("__key"), "near_duplicates/repeated_rows")
    once = first.where("rows = 1").select("__key")
    others = written(members.select("__key").join(once, "__key", "left_anti"), "near_duplicates/other_rows")
    keyed = docs.withColumn("__key", key)
    one_each = (keyed.join(repeated, "__key", "left_semi").groupBy("__key")
                .agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*"))
    return keyed.join(others, "__key", "left_anti").select(*docs.columns).unionByName(one_each)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; ``n_chars`` follows the text."""
    cleaned = passages.remove_repeated_passages(docs)
    changed = F.size("removed") > 0
    return cleaned.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(
        *docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their length bucket, batch and slot; lengths are UTF-8 bytes."""
    return packing.pack(docs, queries.utf8_length(), ("doc_id",))


STAGES = [
    ("quality_filter", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each starts from the Parquet files of the one before."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus_pipeline/{name}")
    return docs
