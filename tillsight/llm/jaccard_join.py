"""Near-duplicate documents: exact Jaccard links between word-shingle sets, and the groups they form.

Texts with the same shingle set are one node of the search.  Each set is put in
one global order, rare shingles first, and only its prefix is compared.  A set
whose prefix is full of frequent shingles takes a longer prefix and in return
must share more of it before a pair is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.components import connected
from tillsight.llm.shingles import set_id, shingle_sets
from tillsight.llm.tables import written

COUNTED_AT_ONCE = 2_000_000   # shingles whose frequency a task counts together
FREQUENT = 3                  # occurrences among these that make a shingle frequent
RANKED_SHINGLES = 200_000     # frequent shingles that the global order knows
SHARED = range(8, 17)         # how many shared shingles a prefix may ask for; small sets ask for fewer
LARGE_GROUP = 16              # sets with a common prefix shingle that are first compared with one of them
GROUP_ROWS = 5_000            # rows of a frequent shingle that are searched together
LARGE_BATCH = 200_000         # rows that a task hands over at once
KNOWN_SETS = 500_000          # sets that a task remembers, so as not to repeat copies
UNSPLIT = -1
MARKS = 1 << 27


@dataclass(frozen=True)
class ShingleOrder:
    """How often the most frequent shingles occur; all others count as rare."""

    shingles: np.ndarray
    counts: np.ndarray

    @cached_property
    def marks(self) -> np.ndarray:
        """True at the low bits of each frequent shingle, which rules out most others at once."""
        marks = np.zeros(1 << 23, bool)
        marks[self.shingles & (len(marks) - 1)] = True
        return marks

    def frequency(self, shingles: np.ndarray) -> np.ndarray:
        found = np.zeros(len(shingles), np.int64)
        maybe = np.flatnonzero(self.marks[shingles & (len(self.marks) - 1)])
        if len(maybe):
            at = np.minimum(np.searchsorted(self.shingles, shingles[maybe]), len(self.shingles) - 1)
            known = self.shingles[at] == shingles[maybe]
            found[maybe[known]] = self.counts[at[known]]
        return found


def least_overlap(size: int, percent: int) -> int:
    """How much of a set any partner shares."""
    return (percent * size + 99) // 100


def prefix(shingles: np.ndarray, order: ShingleOrder, percent: int) -> tuple[np.ndarray, np.ndarray, int, int]:
    """The shingles of a set to compare, rare ones first, with their frequencies; how many of them a partner
    must share; and how many shingles of the whole set are rare.

    The first of the shingles beyond the least overlap, and ``shared - 1`` more,
    hold ``shared`` common ones.  Reading a shingle meets as many sets as it has,
    one for a rare one; a set met ``shared`` times is verified at a cost that
    grows with the set.  The cheapest ``shared`` by this estimate is taken.
    """
    n = len(shingles)
    least = least_overlap(n, percent)
    frequency = order.frequency(shingles)
    sequence = np.argsort(frequency, kind="stable")
    shortest = n - least + 1
    met = np.cumsum(np.maximum(frequency[sequence[:shortest + SHARED[-1] - 1]], 1))
    choices = np.arange(min(SHARED[0], least), min(SHARED[-1], least) + 1)
    reading = met[shortest + choices - 2].astype(float)
    shared = int(choices[np.argmin(reading + reading / choices * n / 8)])
    chosen = sequence[:shortest + shared - 1]
    return shingles[chosen], frequency[chosen], shared, int((frequency == 0).sum())


def _describe(df: DataFrame, words: int) -> DataFrame:
    """One row for each text with its set, and rows that count shingles frequent in part of the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0

        def frequent() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(waiting), return_counts=True) if waiting else (np.zeros(0, np.int64),) * 2
            often = counts >= FREQUENT
            none = pa.nulls(int(often.sum()), pa.int64())
            return pa.RecordBatch.from_arrays([none, none, none, pa.array(values[often]), pa.array(counts[often])],
                                              names=["doc_id", "set", "size", "shingle", "rows"])

        for batch in batches:
            ids, sizes = [], []
            for shingles in shingle_sets(batch.column("text"), words):
                ids.append(set_id(shingles))
                sizes.append(len(shingles))
                waiting.append(shingles)
                held += len(shingles)
                if held > COUNTED_AT_ONCE:
                    yield frequent()
                    waiting, held = [], 0
            none = pa.nulls(len(ids), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), none, none],
                names=["doc_id", "set", "size", "shingle", "rows"])
        yield frequent()

    return df.mapInArrow(run, "doc_id long, set long, size long, shingle long, rows long")


def _prefixes(df: DataFrame, words: int, percent: int, order: ShingleOrder) -> DataFrame:
    """A row for each prefix shingle of each set; ``part`` splits the rows of very frequent shingles."""
    shipped = df.sparkSession.sparkContext.broadcast(order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        names = ["shingle", "part", "place", "set", "size", "shared", "rare"]

        def joined(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], names=names)

        for batch in batches:
            rows, held = [], 0
            for shingles in shingle_sets(batch.column("text"), words):
                name = set_id(shingles)
                if name is None or name in done:
                    continue
                if len(done) >= KNOWN_SETS:
                    done.clear()
                done.add(name)
                chosen, frequency, shared, rare = prefix(shingles, shipped.value, percent)
                n = len(chosen)
                parts = 1 + frequency // GROUP_ROWS
                rows.append((chosen, np.where(parts > 1, name % parts, UNSPLIT), np.arange(n),
                             *(np.full(n, value) for value in (name, len(shingles), shared, rare))))
                held += n
                if held > LARGE_BATCH:
                    yield joined(rows)
                    rows, held = [], 0
            if rows:
                yield joined(rows)

    return df.select("text").mapInArrow(run, "shingle long, part long, place long, set long, size long, shared long, rare long")


def _mark(doc_id: Column | str) -> Column:
    """The place of an id in a table of marks of fixed size; that of null is an id's like others."""
    return F.pmod(F.xxhash64(doc_id), F.lit(MARKS))


def _sets(df: DataFrame, chosen: DataFrame, words: int) -> DataFrame:
    """The whole shingle set of each text whose ``doc_id`` is in ``chosen``, and of some others.

    The chosen ids set marks in a table of fixed size, which tells the tasks that
    read the texts which ones to leave out.  At any size this saves moving texts;
    the more ids there are, the more others get through.
    """
    place = _mark("id") + 1  # Spark's bitmaps count from 1
    marks = np.zeros(MARKS // 8, np.uint8)
    for row in (chosen.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toLocalIterator()):
        start = (row.bucket - 1) * len(row.bits)
        marks[start:start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)[:len(marks) - start]
    shipped = df.sparkSession.sparkContext.broadcast(marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            places = whole.column("place").to_numpy(zero_copy_only=False)
            wanted = (shipped.value[places >> 3] >> (places & 7).astype(np.uint8)) & 1
            texts = whole.column("text").filter(pa.array(wanted.astype(bool)))
            for start in range(0, len(texts), 256):
                sets = [*shingle_sets(texts.slice(start, 256), words)]
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(map(set_id, sets), pa.int64()), pa.ListArray.from_arrays(ends, np.concatenate(sets))],
                    names=["set", "shingles"])

    return df.select(_mark("doc_id").alias("place"), "text").mapInArrow(run, "set long, shingles array<long>")


def _close(a: Column, b: Column, percent: int) -> Column:
    """Two set sizes that leave the similarity possible."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _verified(pairs: DataFrame, documents: DataFrame, sizes: DataFrame, words: int, percent: int, job: str) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough, by their whole sets, made anew from a text of each.

    A pair can come out several times.
    """
    pairs = written(pairs, f"near_duplicates/{job}_pairs")
    members = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    chosen = sizes.join(members, "set").groupBy("set").agg(F.min("doc_id").alias("id")).select("id").distinct()
    sets = written(_sets(documents, chosen, words)
                   .join(members, "set", "left_semi"), f"near_duplicates/{job}_sets")
    left = sets.select(F.col("set").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("set").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    # Many pairs can share their ``b``.  Nothing after the joins needs its rows by ``b``, so Spark may split them.
    return written(pairs.join(left, "a").join(right, "b")
                   .where(both * 100 >= (F.size("x") + F.size("y") - both) * percent).select("a", "b"),
                   f"near_duplicates/{job}_links")


def _pairs(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def near_duplicate_groups(df: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link texts whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns for each row of ``df`` its ``doc_id``, ``n_shingles`` (the size of its
    set) and ``component_id``, the smallest ``doc_id`` that links lead to, itself
    included.  Null texts and texts without words have no shingles and are
    linked with nothing.  Repeated rows stay repeated.  Rows with a null id are
    linked like others; a group of only such rows has a null ``component_id``.
    Other columns play no part.
    """
    documents = df.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = written(_describe(documents, words), "near_duplicates/sets")
    sizes = described.where("size is not null").select("doc_id", "set", "size")
    top = (described.where("shingle is not null").groupBy("shingle").agg(F.sum("rows").alias("rows"))
           .orderBy(F.desc("rows"), "shingle").limit(RANKED_SHINGLES).orderBy("shingle").toPandas())
    order = ShingleOrder(top["shingle"].to_numpy(np.int64), top["rows"].to_numpy(np.int64))

    # A shingle that only one set has in its prefix pairs nothing; many rows end here.
    group = Window.partitionBy("shingle", "part")
    # The set with the fewest rare shingles is the most typical of near copies, each of which has edits of its own.
    typical = F.min(F.struct("rare", "set", "size")).over(group)
    met = written(_prefixes(documents, words, percent, order)
                  .withColumns({"low": F.min("set").over(group), "high": F.max("set").over(group),
                                "hub": F.when(F.count("*").over(group) >= LARGE_GROUP, typical)})
                  .where(f"low != high or part != {UNSPLIT}").drop("low", "high", "rare"), "near_duplicates/met")
    # Every partner of a set has at least so many shingles in common with its prefix.
    fewest = F.least("shared", F.lit(SHARED[0]), F.ceil(F.ceil(F.col("size") * percent / 100) * percent / 100))
    able = met.groupBy("set", "size", "shared").agg(F.count("*").alias("live")).where(F.col("live") >= fewest).select("set")
    # Of the shingles before a place in a set, only those that were met can be common to two sets.
    before = F.row_number().over(Window.partitionBy("set").orderBy("place")) - 1
    shared = written(met.join(able, "set").withColumn("before", before), "near_duplicates/shared")

    # The sets of a large group are first compared with its most typical one, and those of its parts with
    # one another.  This joins near copies, however many, without listing their pairs.
    large = shared.where("hub is not null")
    split = large.where(F.col("part") != UNSPLIT).select("shingle", F.col("hub").alias("top")).distinct()
    tops = (split.join(split.groupBy("shingle").agg(F.min("top").alias("hub")), "shingle")
            .select("top.set", "top.size", F.lit(1).cast("long").alias("shared"), "hub"))
    first = (large.select("set", "size", "shared", "hub").unionByName(tops).where(F.col("set") != F.col("hub.set"))
             .where(_close(F.col("size"), F.col("hub.size"), percent))
             .groupBy(*_pairs(F.col("set"), F.col("hub.set"))).agg(F.count("*").alias("times"), F.min("shared").alias("needed"))
             .where("times >= needed").select("a", "b"))
    links = _verified(first, documents, sizes, words, percent, "first")

    # Then all sets that are still in different groups meet, if they share enough of their prefixes.  What
    # lies before and behind a shared shingle bounds how much the two can have in common.  The smaller of
    # two groups looks for the larger one, so a large group costs its partners a row each and not its own sets.
    # Sums by group are written before they are joined, so that Spark may split the rows of a large group.
    joined = connected(links)
    joined = joined.join(written(joined.groupBy("root").agg(F.count("*").alias("weight")), "near_duplicates/weights"), "root")
    labelled = shared.join(joined, F.col("set") == F.col("node"), "left").select(
        "shingle", "place", "before", "set", "size", "shared", F.coalesce("root", "set").alias("root"),
        F.coalesce("weight", F.lit(1)).alias("weight"))
    others = labelled.groupBy("shingle", F.col("root").alias("other_root"), F.col("weight").alias("other_weight")).agg(
        F.max("before").alias("most_before"), F.max(F.col("size") - F.col("place")).alias("most_behind"),
        F.min("size").alias("smallest"))
    reachable = F.least("before", "most_before") + F.least(F.col("size") - F.col("place"), "most_behind")
    left = (labelled.join(others, "shingle")
            .where("weight < other_weight or (weight = other_weight and root < other_root)")
            .where(reachable * (100 + percent) >= (F.col("size") + F.col("smallest")) * percent)
            .select("shingle", "other_root", F.col("set").alias("s"), F.col("size").alias("m"), F.col("shared").alias("k"),
                    F.col("place").alias("at"), F.col("before").alias("ahead")))
    right = labelled.withColumnRenamed("root", "other_root")
    behind = F.least(F.col("m") - F.max("at"), F.col("size") - F.max("place")) - 1
    most = F.least("ahead", "before") + F.least(F.col("m") - F.col("at"), F.col("size") - F.col("place"))
    second = (left.join(right, ["shingle", "other_root"]).where(_close(F.col("m"), F.col("size"), percent))
              .where(most * (100 + percent) >= (F.col("m") + F.col("size")) * percent)
              .groupBy("s", "set", "m", "size", "k", "shared").agg(F.count("*").alias("times"), behind.alias("behind"))
              .where("times >= least(k, shared)")
              .where((F.col("times") + F.col("behind")) * (100 + percent) >= (F.col("m") + F.col("size")) * percent)
              .select(*_pairs(F.col("s"), F.col("set"))).distinct())
    more = _verified(second, documents, sizes, words, percent, "second")

    groups = connected(links.unionByName(more))
    classes = written(sizes.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("first"))
                      .join(groups, F.col("set") == F.col("node"), "left")
                      .select("set", "first", F.coalesce("root", "set").alias("root")), "near_duplicates/classes")
    lowest = written(classes.groupBy("root").agg(F.min("first").alias("component_id")), "near_duplicates/lowest")
    named = written(classes.join(lowest, "root").select(F.col("set").alias("of_set"), "component_id"), "near_duplicates/groups")
    return (sizes.join(named, F.col("set") == F.col("of_set"), "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))
