"""Merkle manifests against a plain recomputation of the whole tree."""

from __future__ import annotations

import random
from hashlib import sha256 as digest

import pytest
from pyspark.sql import functions as F

from tillsight.llm import manifest


def h(*texts):
    return digest("".join(texts).encode()).hexdigest()


def climb(nodes):
    """Root, and for each leaf its siblings from below to the root, by slicing whole levels."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for leaf, at in enumerate(places):
            run = runs[at // 8]
            paths[leaf].append((run[:at % 8], run[at % 8 + 1:]))
            places[leaf] = at // 8
        nodes = [h(*run) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("block_levels", [1, 2, 4])
def test_manifest_equals_a_tree_built_in_one_piece(spark, monkeypatch, block_levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    draw = random.Random(block_levels)
    rows = [(i, lang, f"text {i}") for lang, n in (("en", 700), ("é", 65), ("de", 8), ("fr", 1), (None, 9)) for i in range(n)]
    rows = [(n * 3, lang, None if n % 50 == 7 else text) for n, (_, lang, text) in enumerate(draw.sample(rows, len(rows)))]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    changed = F.when(F.col("doc_id") % 5 == 0, F.upper("text")).otherwise(F.col("text"))
    leaves = df.select("doc_id", "lang", F.lit(1).alias("place"), manifest.row_digest(("doc_id", "lang", "text")).alias("leaf"),
                       manifest.row_digest(("doc_id", "lang", changed)).alias("found"))
    got = {r.doc_id: r for r in manifest.build_manifest(leaves, "lang", "doc_id").collect()}

    def value(x):
        return "-" if x is None else f"{len(str(x).encode())}:{x}"

    trees = {}
    for doc, lang, text in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(lang, []).append((doc, h(value(doc), value(lang), value(text)), text and doc % 5 == 0))
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    lower = {name: climb([leaf for _, leaf, _ in trees[name]]) for name in names}
    root, upper = climb([lower[name][0] for name in names])
    assert len(got) == len(rows)
    for name, above in zip(names, upper):
        for (doc, leaf, tampered), path in zip(trees[name], lower[name][1]):
            row = got[doc]
            assert (row.leaf, row.subroot, row.root) == (leaf, lower[name][0], root)
            assert row.proof_sha256 == h(*(x for before, after in path + above for x in before + after))
            assert row.verified == (row.folded_root == root) == (not tampered)


def test_odd_manifests(spark):
    schema = "doc_id long, lang string, leaf string, found string"
    assert manifest.build_manifest(spark.createDataFrame([], schema), "lang", "doc_id").count() == 0
    a, b = h("a"), h("b")
    one = manifest.build_manifest(spark.createDataFrame([(1, "en", a, a)], schema), "lang", "doc_id").first()
    assert one.root == one.subroot == one.leaf == a and one.verified and one.proof_sha256 == h("")
    rows = [(1, "en", a, a), (1, "en", a, a), (None, "en", b, None)]
    got = manifest.build_manifest(spark.createDataFrame(rows, schema), "lang", "doc_id").collect()
    assert sorted((r.doc_id or 0, r.root, r.verified) for r in got) == [(0, h(b, a, a), False)] + [(1, h(b, a, a), True)] * 2
