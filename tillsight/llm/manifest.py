"""A Merkle manifest of a dataset: one root digest that vouches for all rows, and for each row the proof that it belongs.

Digests are SHA-256 in lower-case hex, and a parent's digest is that of its
children's, written one after the other.  The rows of a tree are dealt into
blocks of whole subtrees.  Each block hashes its own subtree, then blocks swap
roots with those that stand at the same place in the neighbouring groups, round
by round like the wings of a butterfly.  Every block hashes its ancestors
itself, so after the last round it holds the upper part of its rows' proofs and
nothing has to be handed down again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.tables import written

FANOUT = 8
BLOCK_LEVELS = 4  # a block holds FANOUT ** BLOCK_LEVELS rows

#: What stands before and after a node among its siblings, one pair for each level from below.
PATH = "array<struct<left:string,right:string>>"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(columns: Sequence[str | Column]) -> Column:
    """The digest of a row: each value as its length in UTF-8 bytes, a colon and the value; ``-`` for null."""
    parts = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def levels_above(digests: list[str], levels: int) -> list[list[str]]:
    """The nodes of a subtree level by level, ``digests`` first; a run of one is hashed like others."""
    tree = [digests]
    for _ in range(levels):
        below = tree[-1]
        tree.append([sha256("".join(below[i:i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return tree


def siblings(tree: list[list[str]], at: int) -> list[tuple[str, str]]:
    """What stands before and after the ancestors of leaf ``at``, up to below the top of ``tree``."""
    path = []
    for nodes in tree[:-1]:
        first = at - at % FANOUT
        path.append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + FANOUT])))
        at //= FANOUT
    return path


def height(rows: int) -> int:
    """Levels above ``rows`` nodes until one is left."""
    levels = 0
    while rows > 1:
        rows, levels = -(-rows // FANOUT), levels + 1
    return levels


def exchange(nodes: DataFrame) -> DataFrame:
    """Climb from each ``node``, numbered from 0 by ``place`` within its ``tree``, to the root of the tree.

    Adds ``path``, and ``node`` becomes the root; other columns stay.  In round r
    the places are in groups of ``FANOUT ** r``, of which each place knows the
    digest.  It meets the places with the same number inside the ``FANOUT - 1``
    groups beside its own.  Where the last group has fewer places than that,
    those that it has also answer for the missing ones.
    """
    sizes = nodes.groupBy(F.col("tree").alias("__tree")).agg(F.count("*").alias("__places"))
    rounds = height(sizes.agg(F.max("__places")).first()[0] or 0)
    now = nodes.join(sizes, F.col("tree") == F.col("__tree")).withColumn("path", F.array().cast(PATH))
    for step in range(rounds):
        width = FANOUT ** step
        own, group = F.col("place") % width, F.floor(F.col("place") / width)
        in_group = F.least(F.lit(width), F.col("__places") - group * width)
        met = Window.partitionBy("tree", F.floor(F.col("__group") / FANOUT), "__lane")

        def beside(keep: str) -> Column:
            return F.array_join(F.expr(f"transform(filter(__run, x -> {keep}), x -> x.node)"), "")

        climbs = F.col("__places") > width  # smaller trees are at their root already
        now = (now.withColumn("__group", group)
               .withColumn("__lane", F.explode(F.sequence(own, F.lit(width - 1), in_group)))
               .withColumn("__run", F.array_sort(F.collect_list(F.struct("__group", "node")).over(met)))
               .where(F.col("__lane") == own)
               .withColumns({"__left": beside("x.__group < __group"), "__right": beside("x.__group > __group")})
               .withColumn("path", F.when(climbs, F.concat("path", F.array(F.struct(
                   F.col("__left").alias("left"), F.col("__right").alias("right"))))).otherwise(F.col("path")))
               .withColumn("node", F.when(climbs, F.sha2(F.concat("__left", "node", "__right").cast("binary"), 256))
                           .otherwise(F.col("node")))
               .drop("__group", "__lane", "__run", "__left", "__right"))
    return now.drop("__tree", "__places")


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``place``, the gapless number from 0 of each row within its ``tree`` by ``order``.

    Rows are dealt into ranges of tree and order, so a tree of any size is sorted
    in pieces; a piece's first number is the count of the tree's rows before it.
    """
    at = F.monotonically_increasing_id()
    sorted_rows = written(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                          .withColumn("__at", at).withColumn("__piece", F.shiftright("__at", 33)), "manifest/rows")
    pieces = sorted_rows.groupBy(F.col("tree").alias("__tree"), F.col("__piece").alias("__of")).agg(
        F.min("__at").alias("__first"), F.count("*").alias("__rows"))
    before = F.sum("__rows").over(Window.partitionBy("__tree").orderBy("__of")) - F.col("__rows")
    return (sorted_rows.join(pieces.withColumn("__before", before),
                             (F.col("tree") == F.col("__tree")) & (F.col("__piece") == F.col("__of")))
            .withColumn("place", F.col("__at") - F.col("__first") + F.col("__before"))
            .drop("__at", "__piece", "__tree", "__of", "__first", "__rows", "__before"))


def build_manifest(rows: DataFrame, tree: str, order: str) -> DataFrame:
    """Proofs for rows that hold ``leaf``, their digest, and ``found``, that of the row as it is found now.

    There is one tree for each value of ``tree``, its leaves rising by ``order``
    (null first, ties by ``leaf``).  Every ``FANOUT`` nodes in a row become one,
    a last run of fewer too, until one remains, the subroot.  The subroots, null
    first and then by the bytes of ``tree``, become the root in the same way.

    Returns ``order``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (the digest
    of all siblings from below to the root), ``folded_root`` (the root that
    ``found`` leads to with these siblings) and ``verified``, whether the two roots
    are equal.  ``found`` may be null for a row that is gone, which never verifies.
    Repeated rows are leaves of their own; other columns play no part; an empty
    table gives an empty table.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))  # null sorts before all values
    leaves = numbered(rows.select(named.alias("tree"), F.col(order).alias("key"), "leaf", "found"), ("key", "leaf"))
    sizes = leaves.groupBy(F.col("tree").alias("__tree")).agg(F.count("*").alias("leaves"))
    leaves = written(leaves.join(sizes, F.col("tree") == F.col("__tree")).drop("__tree")
                     .withColumn("block", F.floor(F.col("place") / FANOUT ** BLOCK_LEVELS)), "manifest/leaves")

    def subtree(block: pd.DataFrame) -> list[list[str]]:
        return levels_above(block["leaf"].tolist(), min(BLOCK_LEVELS, height(int(block["leaves"].iloc[0]))))

    def block_root(block: pd.DataFrame) -> pd.DataFrame:
        top = subtree(block.sort_values("place"))[-1]
        return pd.DataFrame({"tree": block["tree"].iloc[0], "place": block["block"].iloc[0], "node": top})

    def prove(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("place"), above.iloc[0]
        nodes = subtree(block)
        upper = [(step["left"], step["right"]) for step in above["path"]]
        upper_text = "".join(left + right for left, right in upper)
        proofs, folded = [], []
        for at, now in enumerate(block["found"]):
            lower = siblings(nodes, at)
            proofs.append(sha256("".join(left + right for left, right in lower) + upper_text))
            for left, right in (*lower, *upper):
                now = now and sha256(left + now + right)
            folded.append(now)
        return pd.DataFrame({"key": block["key"], "leaf": block["leaf"], "subroot": above["subroot"], "root": above["root"],
                             "proof_sha256": proofs, "folded_root": folded})

    blocks = written(leaves.groupBy("tree", "block").applyInPandas(block_root, "tree string, place long, node string"),
                     "manifest/blocks")
    lower = written(exchange(blocks), "manifest/subtrees")
    subroots = lower.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    upper = written(exchange(numbered(subroots, ("name",))), "manifest/top").select(
        "name", F.col("path").alias("rest"), F.col("node").alias("root"))
    above = lower.join(upper, F.col("tree") == F.col("name")).select(
        "tree", F.col("place").alias("block"), F.col("node").alias("subroot"), "root", F.concat("path", "rest").alias("path"))
    key_type = rows.schema[order].dataType.simpleString()
    return (leaves.groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
            .applyInPandas(prove, f"key {key_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
            .withColumnRenamed("key", order)
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))
