"""Groups of spelling variants: each word's more frequent neighbour at one edit, and the word that these lead to.

Candidates meet at pivotal grams.  A word's bigrams are ranked by how rare they
are; its prefix is the first three, and two of these that do not overlap are its
pivots.  One edit can spoil only one of two such pivots.  So of two words at one
edit, one has a pivot that the other has in its prefix, at the same place from
the start or from the end, and all text on that side is equal.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import inf

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.tables import written

LATIN_RUN = r"[A-Za-zÀ-ÿ]+"
WORDS_HELD = 100_000     # distinct words that a task counts before it hands them on
GRAM_CLASSES = 1 << 16   # bigrams are counted by classes, so their table has one size for every alphabet
SHORTEST = 5             # letters from which a word has two pivots and one more bigram


def count_words(df: DataFrame, pattern: str = LATIN_RUN, shortest: int = SHORTEST, least: int = 3) -> DataFrame:
    """``word`` and ``n``, how often it occurs in ``text``, for words of ``shortest`` letters and ``least`` occurrences.

    Words are the longest runs that ``pattern`` matches, with A to Z in lower case.
    Null texts have none.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, counts = re.compile(pattern), Counter()

        def counted() -> Iterator[pa.RecordBatch]:
            long = [word for word in counts if len(word) >= shortest]
            yield pa.RecordBatch.from_arrays([pa.array(long, pa.string()), pa.array([counts[word] for word in long], pa.int64())],
                                             names=["word", "n"])
            counts.clear()

        for batch in batches:
            for text in batch.column("text"):
                # Lower case of bytes is that of A to Z alone.
                counts.update(runs.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > WORDS_HELD:
                    yield from counted()
        yield from counted()

    return (df.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def gram_class(gram: str) -> int:
    return (ord(gram[0]) * 31 + ord(gram[1]) * 1009) % GRAM_CLASSES


def prefix_and_pivots(word: str, rarity: dict[int, int]) -> tuple[list[int], tuple[int, int]]:
    """Places of the bigrams in a word's prefix, and of its two pivots.

    The prefix is the three rarest bigrams and all that equal the last of them.
    The pivots are the rarest two of it that do not overlap.
    """
    ranks = [(rarity.get(gram_class(word[i:i + 2]), 0), word[i:i + 2]) for i in range(len(word) - 1)]
    last = sorted(ranks)[2]
    prefix = [i for i, rank in enumerate(ranks) if rank <= last]
    # The cheapest bigram and the cheapest pair of them within the first letters, for each number of letters.
    one, two = [(inf, -1)] * 2, [(inf, -1, -1)] * 2
    for at, (cost, _) in enumerate(ranks):
        cost = cost if at in prefix else inf
        one.append(min(one[-1], (cost, at)))
        two.append(min(two[-1], (one[at][0] + cost, one[at][1], at)))
    return prefix, two[-1][1:]


def indexed_keys(word: str, prefix: list[int]) -> Iterator[str]:
    """Keys under which a word is found by the pivots of others.

    The text on one side of a shared bigram is equal.  The edit lies on the other
    side, in one half of it; so the other half is equal too and is part of the key.
    """
    n = len(word)
    for at in prefix:
        half = at + 2 + (n - at - 2) // 2
        yield f"{n}<{word[:half]}|{at}"
        yield f"{n}<{word[:at + 2]}|{word[half:]}"
        half = at // 2
        yield f"{n}>{word[half:]}|{n - at}"
        yield f"{n}>{word[:half]}|{word[at:]}"


def searched_keys(word: str, pivots: tuple[int, int]) -> Iterator[str]:
    """Keys of all words at one edit in whose prefix a pivot can be.

    An edit behind the first pivot leaves all up to it equal; any other leaves all
    from the second pivot on equal.
    """
    first, second = pivots
    for n in (len(word) - 1, len(word), len(word) + 1):
        half = first + 2 + (n - first - 2) // 2
        yield f"{n}<{word[:half]}|{first}"
        yield f"{n}<{word[:first + 2]}|{word[len(word) - (n - half):]}"
        at = second + n - len(word)     # place of the second pivot in the other word
        half = at // 2
        yield f"{n}>{word[second - (at - half):]}|{n - at}"
        yield f"{n}>{word[:half]}|{word[second:]}"


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``word``, ``near`` of distinct ``words`` that one inserted, deleted or replaced letter turns into each
    other, both ways round, with ``near_n``, the ``n`` of ``near``.  Words of fewer than ``SHORTEST`` letters are left out."""
    spark = words.sparkSession
    words = words.where(F.length("word") >= SHORTEST)

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter(gram_class(word[i:i + 2]) for word in batch["word"] for i in range(len(word) - 1))
            yield pd.DataFrame({"gram": [*found], "rows": [*found.values()]})

    rarity = {r["gram"]: r["rows"] for r in words.select("word").mapInPandas(grams, "gram int, rows long")
              .groupBy("gram").agg(F.sum("rows").alias("rows")).toLocalIterator()}
    shipped = spark.sparkContext.broadcast(rarity)

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 2_000):
                rows = []
                for word, n in batch[["word", "n"]].iloc[start:start + 2_000].itertuples(index=False):
                    prefix, pivots = prefix_and_pivots(word, shipped.value)
                    rows += [(key, False, word, n) for key in indexed_keys(word, prefix)]
                    rows += [(key, True, word, n) for key in searched_keys(word, pivots)]
                yield pd.DataFrame(rows, columns=["key", "searches", "word", "n"])

    keyed = written(words.select("word", "n").mapInPandas(keys, "key string, searches boolean, word string, n long")
                    .select(F.xxhash64("key").alias("key"), "searches", "word", "n"), "spelling/keys")
    indexed = keyed.where("not searches").select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = written(keyed.where("searches").join(indexed, "key").where("word != near")
                    .where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n"), "spelling/pairs")
    turned = pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.unionByName(turned).select("word", "near", "near_n").distinct()


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Lead each of the distinct ``words`` with their counts ``n`` to the usual spelling.

    ``form`` is the near word (see ``near_words``) with the largest ``n``, of ties
    the smallest in code-point order, if it occurs at least ``times`` as often as
    the word; else null.  ``root`` is where following forms ends, the word itself
    if it has none.  ``n_near`` counts near words, and ``form_n`` is the form's
    ``n``.  Words of fewer than ``SHORTEST`` letters and null words are left out.
    """
    words = words.where(F.length("word") >= SHORTEST).select("word", "n")
    best = (near_words(words).groupBy(F.col("word").alias("__word"))
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    frequent = -F.col("best.less") >= F.col("n") * times
    now = written(words.join(best, F.col("word") == F.col("__word"), "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(frequent, -F.col("best.less")).alias("form_n")), "spelling/forms")
    # A form is at least ``times`` as frequent, so chains are short; each round doubles the steps taken.
    leads = now.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = leads.select(F.col("word").alias("__from"), F.col("root").alias("__to"))
        joined = written(leads.join(further, F.col("root") == F.col("__from"), "left"), "spelling/roots")
        leads = joined.select("word", F.coalesce("__to", "root").alias("root"))
        if joined.where("__to is not null").isEmpty():
            break
    roots = leads.withColumnRenamed("word", "__word")
    return (now.join(roots, F.col("word") == F.col("__word"), "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
