"""Removal of passages that already occurred in an earlier document, wherever in a line they begin and end."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.tables import written

UNIT = re.compile(r"[^\n.,;:!?。，、；：！？]+[.,;:!?。，、；：！？]*")
LONG_UNIT = 16  # words from which a unit without marks is cut further
CUT = 8         # of so many different words, one ends a piece of a long unit


def units_of(text: str) -> Iterator[tuple[int, int, int, str]]:
    """Start, end, number of words and compared form of each unit: a line, or its parts between punctuation marks.

    Long stretches without marks are cut after certain words, which the words
    themselves decide, so equal passages are cut alike in whatever text they stand.
    """
    for match in UNIT.finditer(text):
        words = match.group().lower().split()
        if len(words) > LONG_UNIT:
            start, piece = None, []
            for word in re.finditer(r"\S+", match.group()):
                start = word.start() if start is None else start
                piece.append(word.group().lower())
                if crc32(piece[-1].encode(errors="replace")) % CUT == 0:
                    yield match.start() + start, match.start() + word.end(), len(piece), " ".join(piece)
                    start, piece = None, []
            if piece:
                yield match.start() + start, match.start() + word.end(), len(piece), " ".join(piece)
        elif words:
            whole = match.group()
            yield match.end() - len(whole.lstrip()), match.start() + len(whole.rstrip()), len(words), " ".join(words)


def passages_of(text: str, min_words: int) -> Iterator[tuple[int, int, bytes]]:
    """Start, end and digest of the shortest run of units with ``min_words`` words that begins at each unit.

    Units are compared in lower case with single spaces, and however the lines are broken.
    """
    units = [*units_of(text)]
    held, last = 0, 0
    for first, (start, _, words, _) in enumerate(units):
        while held < min_words and last < len(units):
            held += units[last][2]
            last += 1
        if held < min_words:
            return
        run = " ".join([unit[3] for unit in units[first:last]])
        yield start, units[last - 1][1], hashlib.blake2b(run.encode(errors="replace"), digest_size=12).digest()
        held -= words


def without_spans(text: str, spans: Iterable[tuple[int, int]]) -> str:
    """``text`` without ``spans``, which rise and do not overlap; lines that are left blank by this go too."""
    kept, at = [], 0
    for start, end in (*spans, (len(text), len(text))):
        piece = text[at:start]
        if at:
            piece = piece.lstrip(" \t")
            line_open = bool(kept) and not kept[-1].endswith("\n")
            if line_open and piece and not piece.startswith("\n"):
                kept.append(" ")
            elif not line_open and piece.startswith("\n"):
                piece = piece[1:]
        if start < len(text):
            piece = piece.rstrip(" \t")
        if piece:
            kept.append(piece)
        at = end
    rest = "".join(kept)
    return rest[:-1] if at and rest.endswith("\n") and not text.endswith("\n") else rest


def merged(runs: Iterable) -> list[tuple[int, int, object]]:
    """Overlapping runs as spans that do not overlap: one for each stretch kept in the same document."""
    spans: list[list] = []
    for run in runs:
        if spans and run["start"] <= spans[-1][1]:
            if run["kept_in"] == spans[-1][2]:
                spans[-1][1] = max(spans[-1][1], run["end"])
                continue
            if run["end"] <= spans[-1][1]:
                continue
            spans.append([spans[-1][1], run["end"], run["kept_in"]])
        else:
            spans.append([run["start"], run["end"], run["kept_in"]])
    return [tuple(span) for span in spans]


def remove_repeated_passages(df: DataFrame, min_words: int = 30) -> DataFrame:
    """Take from every text the passages of ``min_words`` or more words that occurred before.

    A passage is a run of whole lines or of their parts between punctuation marks
    (see ``units_of``), compared in lower case and with single spaces.  The
    occurrence that stays is the one of the smallest ``doc_id`` (null last), and in
    it the first; all that goes is still found at an earlier place.  ``text``
    becomes what remains; ``removed`` lists what went as ``start`` and ``end`` in
    code points of the original text (``end`` excluded), rising and without
    overlap, and as ``kept_in`` the ``doc_id`` where the passage occurs first.
    Texts without such passages keep every character; null texts stay null.  Rows
    equal in ``doc_id`` and text count as one document and stay repeated.  Other
    columns pass through; one named ``removed`` is replaced.  An empty table gives
    an empty table.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows, runs = [], []
                for row, text in enumerate(part.column("text").to_pylist()):
                    runs += passages_of(text, min_words)
                    rows += [row] * (len(runs) - len(rows))
                if not runs:
                    continue
                starts, ends, digests = zip(*runs)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows)), part.column("text_hash").take(pa.array(rows)),
                     pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(digests, pa.binary())],
                    names=["doc_id", "text_hash", "start", "end", "digest"])

    columns = [c for c in df.columns if c != "removed"]
    keyed = df.select(*columns, F.hash("text").alias("__text_hash"))
    id_type = df.schema["doc_id"].dataType.simpleString()
    runs = written(
        keyed.where("text is not null")
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("__text_hash").alias("text_hash"), "text")
        .mapInArrow(cut, "doc_id long, text_hash int, start int, end int, digest binary"), "repeated_passages/runs")

    # Partial aggregation leaves one row a task for each digest, however often it occurs; reading the
    # result back from files lets Spark split the tasks of frequent passages in the joins.
    repeated = written(runs.groupBy("digest").count().where("count > 1").select("digest"), "repeated_passages/repeated")
    found = written(runs.join(repeated, "digest", "left_semi"), "repeated_passages/found")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash", "start")
    first = written(found.groupBy(F.col("digest").alias("repeated")).agg(F.min(place).alias("first")), "repeated_passages/first")
    gone = (found.join(first, F.col("digest") == F.col("repeated")).where(place != F.col("first"))
            .select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"),
                    F.struct("start", "end", F.col("first.doc_id").alias("kept_in")).alias("run"))
            .groupBy("__id", "__hash").agg(F.array_sort(F.collect_set("run")).alias("__runs")))

    @F.pandas_udf("rest string, removed array<struct<start:int,end:int,kept_in:long>>")
    def take_out(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, runs):
            spans = [] if found is None else merged(found)
            rows.append((without_spans(text, [s[:2] for s in spans]) if spans else None,
                         [{"start": s, "end": e, "kept_in": k} for s, e, k in spans]))
        return pd.DataFrame(rows, columns=["rest", "removed"])

    joined = keyed.join(gone, F.col("doc_id").cast("long").eqNullSafe(F.col("__id"))
                        & (F.col("__text_hash") == F.col("__hash")), "left")
    cleaned = joined.withColumn("__cut", take_out(F.when(F.col("__runs").isNotNull(), F.col("text")), "__runs"))
    return (cleaned.withColumn("text", F.coalesce("__cut.rest", "text"))
            .withColumn("removed", F.col("__cut.removed").cast(f"array<struct<start:bigint,end:bigint,kept_in:{id_type}>>"))
            .select(*columns, "removed"))
