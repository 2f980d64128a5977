"""Byte-pair encoding and decoding of whole texts with a public word-level vocabulary file.

A text is cleaned and cut into words; each new word is encoded once per task by
keeping its part boundaries and the merge ranks of neighbouring parts in flat
lists.  The smallest rank names the boundary to delete, after which only the
two neighbouring ranks change.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

NO_MERGE = 1 << 60
LONG_WORD = 200          # from here on the smallest rank is kept in a heap instead of found by a scan
CACHED_CHUNKS = 200_000  # encoded chunks that a task keeps before it lets go of those not met again
ROWS_AT_ONCE = 500

# White space to the tokenizer; Python's str.split also splits at \x1c to \x1f, which are symbols here.
WHITE = regex.compile(r"[\t-\r \x85\xa0  -     　]+")
SPLITS_OTHERWISE = regex.compile(r"[\x1c-\x1f]")


def vocabulary_path(folder: str | None = None) -> str:
    """The word-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself where printable, else the next from U+0100."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


def merge_parts(parts: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge neighbouring parts, lowest rank first and leftmost among equals, until no pair has a rank."""
    if len(parts) >= LONG_WORD:
        return _merge_long(parts, merges)
    none = (NO_MERGE, 0)
    ranks = [merges.get(pair, none)[0] for pair in zip(parts, parts[1:])]
    while ranks:
        low = min(ranks)
        if low == NO_MERGE:
            break
        at = ranks.index(low)
        parts[at] = merges[parts[at], parts[at + 1]][1]
        del parts[at + 1], ranks[at]
        if at:
            ranks[at - 1] = merges.get((parts[at - 1], parts[at]), none)[0]
        if at < len(ranks):
            ranks[at] = merges.get((parts[at], parts[at + 1]), none)[0]
    return parts


def _merge_long(parts: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """The same merges for long words, in n log n: boundaries are linked and their ranks wait in a heap."""
    end = len(parts)
    following, previous = list(range(1, end + 1)), list(range(-1, end - 1))
    waiting = [(merges[pair][0], at, *pair) for at, pair in enumerate(zip(parts, parts[1:])) if pair in merges]
    heapq.heapify(waiting)
    while waiting:
        _, at, left, right = heapq.heappop(waiting)
        after = following[at]
        if parts[at] != left or after == end or parts[after] != right:
            continue
        parts[at], parts[after] = merges[left, right][1], -1
        following[at] = following[after]
        if following[at] < end:
            previous[following[at]] = at
        for first, second in ((previous[at], at), (at, following[at])):
            if first >= 0 and second < end and (pair := (parts[first], parts[second])) in merges:
                heapq.heappush(waiting, (merges[pair][0], first, *pair))
    return [part for part in parts if part >= 0]


class WordBpe:
    """Encoder and decoder for one vocabulary file (lower case, white space dropped, ``</w>`` at word ends)."""

    def __init__(self, vocabulary: str):
        rules = json.loads(vocabulary)
        model = rules["model"]
        ids, self.end = model["vocab"], model["end_of_word_suffix"]
        self.tokens = {number: token for token, number in ids.items()}
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.tokens |= {number: content for content, number in self.special.items()}
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(model["merges"])}
        letters = byte_letters()
        self.inner = [ids[c] for c in letters]
        self.last = [ids[c + self.end] for c in letters]
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        # The vocabulary's own split pattern.
        self.words = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        self.merged: dict[str, list[int]] = {}  # words without the marks around them

    def _chunk(self, chunk: str) -> tuple[int, ...]:
        tokens = self.older.get(chunk)
        if tokens is None:
            found: list[int] = []
            for word in self.words.findall(chunk):
                merged = self.merged.get(word)
                if merged is None:
                    data = word.encode()
                    merged = merge_parts([*map(self.inner.__getitem__, data[:-1]), self.last[data[-1]]], self.merges)
                    if len(self.merged) >= CACHED_CHUNKS:
                        self.merged.clear()
                    if len(word) < LONG_WORD:
                        self.merged[word] = merged
                found += merged
            tokens = tuple(found)
        if len(self.known) >= CACHED_CHUNKS:
            self.known, self.older = {}, self.known
        if len(chunk) < LONG_WORD:
            self.known[chunk] = tokens
        return tokens

    def _plain(self, text: str) -> list[tuple[int, ...]]:
        if text.isascii():
            text = text.lower()
        else:
            # Letter by letter: the tokenizer lowers a final capital sigma like any other.
            text = "σ".join(part.lower() for part in unicodedata.normalize("NFC", text).split("Σ"))
        chunks = WHITE.split(text) if SPLITS_OTHERWISE.search(text) else text.split()
        return [self.known.get(chunk) or self._chunk(chunk) for chunk in chunks]

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a whole text; special tokens written out in the text become their ids."""
        if not text:
            return []
        if "<|" not in text:
            return list(chain.from_iterable(self._plain(text)))
        found: list[int] = []
        for part in self.marks.split(text):
            found += [self.special[part]] if part in self.special else chain.from_iterable(self._plain(part))
        return found

    def decode(self, ids: list[int]) -> str:
        """The tokens joined by one space, special ones included; the vocabulary defines no other decoder."""
        return " ".join(map(self.tokens.__getitem__, ids))


def encode_and_decode(df: DataFrame, vocabulary: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep``, then ``token_ids`` (array of int) and ``decoded``, for every row of ``df``.

    ``vocabulary`` is the path of the vocabulary file, read once where the job
    is planned and shipped to the tasks.  Null and empty texts give no tokens
    and an empty decoded text.  Other columns of ``df``, whatever their names,
    play no part; repeated rows stay repeated.
    """
    with open(vocabulary, encoding="utf-8") as file:
        rules = df.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(rules.value)
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                ids = [bpe.encode(t) for t in batch.column(len(keep)).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:len(keep)], pa.array(ids, pa.list_(pa.int32())),
                     pa.array(map(bpe.decode, ids), pa.string())],
                    names=[*keep, "token_ids", "decoded"])

    narrow = df.select(*keep, text)
    schema = T.StructType([*narrow.schema.fields[:len(keep)], T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])
    return narrow.mapInArrow(run, schema)
