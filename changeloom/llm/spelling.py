"""Spelling variants: rare words grouped under the common word one letter away.

A word's letters, counted, are a binary vector: one element for each letter
and how often it has occurred so far. One inserted or deleted letter changes
one element of it, a replaced one two. The letters are dealt into parts;
leaving out every choice of one or two parts gives signatures of which close
words must share one. As the changed letter stands in one half of the word,
the other half is the same in both, and is made part of the signature: without
it, words of the same letters in another order would all meet. Words that share
a signature are compared exactly.

Defined results for odd input: a NULL text has no words; words may have any
length, and count once for each place they stand in, whatever ids their rows
have. Counts decide between close words, then code points. Signatures shared
by very many words are joined in several tasks where adaptive execution splits
skewed joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.llm.common import stored

#: Letters of words.
LETTERS = r"A-Za-zÀ-ÿ"
A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Parts that letters are dealt into. More parts make signatures stricter and more numerous.
PARTS = 3
#: A word is a variant of one that occurs at least so many times as often.
TIMES = 10
#: Words whose signatures are made at once.
ROWS = 4096


def letter_runs(text: Column, least: int) -> Column:
    """Whole runs of at least ``least`` letters, as an array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"[{LETTERS}]{{{least},}}+"), F.lit(0))


def lower_a_to_z(word: Column) -> Column:
    """The word with A to Z as a to z; other capital letters stay."""
    return F.when(word.rlike("[^\\x00-\\x7F]"), F.translate(word, A_TO_Z, A_TO_Z.lower())).otherwise(F.lower(word))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def signatures(words: list[str], parts: int = PARTS) -> tuple[np.ndarray, np.ndarray]:
    """Two rows of signatures for each word.

    Two words of equal length that differ in one letter share one of the first
    row and of the second. If a letter more makes the longer word, one of the
    shorter word's first row is in the longer word's second.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    # A zero behind every word, so that none is empty; it adds nothing.
    codes = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    letter = np.where(codes > 0, _mixed(codes + np.uint64(1)), np.uint64(0))
    place = np.arange(len(codes)) - np.repeat(starts, sizes + 1)
    powers = np.cumprod(np.full(int(sizes.max(initial=0)) + 1, 0xD6E8FEB86659FD93, np.uint64))
    before = lambda values: np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])
    from_start = before(letter * powers[place])
    from_end = before(letter * powers[np.maximum(np.repeat(sizes, sizes + 1) - 1 - place, 0)])
    of_part = [np.add.reduceat(np.where(codes % np.uint64(parts) == np.uint64(p), letter, np.uint64(0)), starts)
               for p in range(parts)]
    every = sum(of_part)

    def halves(shorter: np.ndarray) -> list[np.ndarray]:
        """Hashes of the first and of the last half, both as long as for a word of ``shorter`` letters."""
        first = np.maximum(shorter, 0) // 2
        last = np.maximum(shorter, 0) - first
        return [_mixed(from_start[starts + first] - from_start[starts] + np.uint64(1)),
                _mixed(from_end[starts + sizes] - from_end[starts + sizes - last] + np.uint64(2))]

    def keys(left_out: int, shorter: np.ndarray) -> list[np.ndarray]:
        found = []
        for half in halves(shorter):
            for choice in combinations(range(parts), left_out):
                name = sum(1 << p for p in choice)
                letters = every - sum(of_part[p] for p in choice)
                found.append(_mixed(_mixed(letters + np.uint64(name)) + half + shorter.astype(np.uint64)))
        return found

    same = keys(2, sizes)
    return np.stack(same + keys(1, sizes), axis=1), np.stack(same + keys(1, sizes - 1), axis=1)


def close_words(words: DataFrame, parts: int = PARTS) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` for all words one inserted, deleted or replaced letter apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                for role, keys in enumerate(signatures(part.column(0).to_pylist(), parts)):
                    rows = pa.array(np.repeat(np.arange(len(keys)), keys.shape[1]))
                    yield pa.record_batch([pc.take(part.column(0), rows), pc.take(part.column(1), rows),
                                           pa.array(keys.ravel().view(np.int64)), pa.array(np.full(keys.size, role == 1))],
                                          ["word", "n", "key", "longer"])

    keyed = words.select("word", "n").mapInArrow(run, "word string, n long, key long, longer boolean")
    a, b = keyed.where("NOT longer").drop("longer"), keyed.where("longer").drop("longer").toDF("near", "near_n", "key")
    apart = (F.length("word") < F.length("near")) | (F.col("word") < F.col("near"))
    pairs = a.join(b, "key").where(apart & (F.levenshtein("word", "near", 1) == 1))
    turned = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    both = pairs.select(F.explode(F.array(F.struct("word", "n", "near", "near_n"), turned)).alias("pair")).select("pair.*")
    # Dealt by word alone, which serves the removal of repeats and what is counted per word.
    return both.repartition("word").dropDuplicates(["word", "near"])


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from word to word ends; each round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def spelling_variants(words: DataFrame, times: int = TIMES, parts: int = PARTS) -> DataFrame:
    """Every ``word`` with the ``form`` it is a variant of, if any, and the ``root`` that forms lead to.

    ``words`` holds different words with their number of occurrences ``n``.
    The form is the close word that occurs most, if it does so at least
    ``times`` times as often. ``n_near`` counts close words.
    """
    words = stored(words.select("word", F.col("n").cast("long").alias("n")), "spelling-words")
    near = close_words(words, parts).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= times * F.col("n")
    near = stored(near.select("word", "n_near", F.when(common, F.col("best.near")).alias("form"),
                              F.when(common, -F.col("best.less")).alias("form_n")), "spelling-forms")
    found = near.join(_last_forms(near.where("form IS NOT NULL")), "word", "left")
    return words.join(found, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
