"""Removal of lines that an earlier line repeats, up to one changed word.

Lines whose edit distance in words is at most one share a variant: one of
them, or both, with a word left out at the same place. Every variant is a
hashed key; lines are joined to the earliest line with an equal key and the
edit distance is verified on the words. The earliest line stays. Since lines
this close agree on the words before or after their middle, only lines that
share such a half with another line need their variants listed.

Defined results for odd input: a NULL text has no lines. Lines of fewer words
than ``least_words`` only go if an earlier line is equal, because one word is
too much of them. Lines without a word always stay.
A line goes if any earlier line is close to it, whether or not that one stays.
Rows that share an id count as one document; rows without an id keep all lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeloom.llm.common import SPACES, let, split_words, stored, table

#: One word in five is the most that close lines may differ in; equal lines may be shorter.
LEAST_WORDS = 5


def _tidied(line: Column) -> Column:
    """The line's words joined by single blanks; most lines are so already, which plain searches find out faster."""
    odd = line.startswith(" ") | line.endswith(" ")
    for text in ("  ", "\t", "\v", "\f", "\r"):
        odd = odd | line.contains(text)
    return F.when(odd, F.trim(F.regexp_replace(line, f"[{SPACES}]+", " "))).otherwise(line)


def _halves(line: Column, size: Column) -> list[Column]:
    """Hashed keys of the words before and after the middle of a tidied line of ``size`` words.

    The second pair is cut as for a line with one word less, so that a line
    and the same line with a further word have a key in common.
    """
    def keys(size: Column) -> list[Column]:
        middle = F.floor(size / 2).cast("int")
        words = lambda count: F.call_function("substring_index", line, F.lit(" "), count)
        return [F.xxhash64(size, F.lit(0), words(middle)), F.xxhash64(size, F.lit(1), words(middle - size))]
    return [*keys(size), *keys(size - 1)]


def within_one_word(a: Column, b: Column) -> Column:
    """Whether one inserted, left out or replaced word at most makes two word arrays equal."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))

    def rest_equal(at: Column) -> Column:
        rest = lambda words, skip: F.slice(words, at + skip, F.size(words) + 1)
        return (F.when(at == 0, True).when(F.size(a) == F.size(b), rest(a, 1) == rest(b, 1))
                .when(F.size(a) == F.size(b) + 1, rest(a, 1) == rest(b, 0))
                .when(F.size(a) + 1 == F.size(b), rest(a, 0) == rest(b, 1)).otherwise(False))

    return let(F.array_position(same, False).cast("int"), rest_equal)


def _variants(lines: DataFrame) -> DataFrame:
    """``key`` of every variant of each line: each word left out, and the whole line seen from each place.

    A key combines the place with the words before it, hashed with their
    distance from the start, and those after it, with their distance from
    the end.
    """
    places = lines.select("line_id", "at", F.size("words").alias("n"),
                          F.posexplode(F.concat("words", F.array(F.lit(None).cast("string")))).alias("k", "word"))
    head = F.when(F.col("word").isNotNull(), F.xxhash64("word", "k")).otherwise(F.lit(0).cast("long"))
    tail = F.when(F.col("word").isNotNull(), F.xxhash64("word", F.col("k") - F.col("n"))).otherwise(F.lit(0).cast("long"))
    line = Window.partitionBy("line_id")
    before = line.orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    hashed = places.select("line_id", "at", "k", "word", head.alias("head"), tail.alias("tail"))
    around = hashed.select(
        "line_id", "at", "k", "word", "tail",
        F.coalesce(F.bit_xor(F.col("head").bitwiseXOR(F.col("tail"))).over(before), F.lit(0).cast("long"))
        .bitwiseXOR(F.bit_xor("tail").over(line)).alias("whole"))
    without = F.when(F.col("word").isNotNull(), F.col("whole").bitwiseXOR(F.col("tail")))
    return around.select("line_id", "at", F.explode(F.array_compact(F.array(
        F.xxhash64("k", "whole"), F.when(without.isNotNull(), F.xxhash64("k", without))))).alias("key"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``line_no`` (from 0) and ``near`` of every line to remove; ``near`` if no earlier line is equal."""
    # One number for the place of a line orders as its document and line number do, and lets Spark aggregate by hash.
    # Lines of rows without an id come first.
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    at = (doc_id.cast("decimal(20,0)") * F.lit(1 << 31).cast("decimal(10,0)") + F.col("line_no")).cast("decimal(31,0)")
    lines = (docs.select(F.col(id_col).alias("doc_id"), F.posexplode(F.split(F.col(text_col), "\n")).alias("line_no", "line"))
             .where(F.col("line").rlike(f"[^{SPACES}]"))
             .select("doc_id", "line_no", at.alias("at"), "line", F.unhex(F.md5(F.col("line").cast("binary"))).alias("line_id")))
    tidy = lines.select("line_id", "at", _tidied(F.col("line")).alias("tidy"))
    counted = tidy.select("*", (F.octet_length("tidy") - F.octet_length(F.replace("tidy", F.lit(" "), F.lit(""))) + 1).alias("n"))
    halves = [F.when(F.col("n") >= least_words, key).alias(f"half{i}") for i, key in enumerate(_halves(F.col("tidy"), F.col("n")))]
    names = [f"half{i}" for i in range(len(halves))]
    first = stored(counted.select("line_id", "at", *halves).groupBy("line_id").agg(
        F.min("at").alias("at"), *(F.min(name).alias(name) for name in names)), "line-firsts")
    halves = first.where(F.col(names[0]).isNotNull()).select("line_id", "at", F.explode(F.array(*names)).alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1")
    candidates = halves.join(shared, "half").select("line_id", "at").distinct()
    close = stored(lines.join(candidates, ["line_id", "at"]).dropDuplicates(["line_id"])
                   .select("line_id", "at", split_words(F.col("line")).alias("words")), "line-candidates")
    variants = _variants(close)
    earliest = variants.groupBy("key").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1")
    pairs = variants.join(earliest, "key").where("at > first").select("line_id", "first").distinct()
    near = (pairs.join(close.select("line_id", "words"), "line_id")
            .join(close.select(F.col("at").alias("first"), F.col("words").alias("other")), "first")
            .where(within_one_word(F.col("words"), F.col("other"))).select("line_id").distinct())
    verdict = first.select("line_id", F.col("at").alias("first")).join(near.withColumn("near", F.lit(True)), "line_id", "left")
    return (lines.select("line_id", "doc_id", "line_no", "at").join(verdict, "line_id")
            .where((F.col("at") > F.col("first")) | F.col("near"))
            .select("doc_id", "line_no", (F.col("at") == F.col("first")).alias("near")))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without repeated lines; documents of which nothing is left go.

    A column ``n_chars`` is set to the new length of the text.
    """
    gone = repeated_lines(docs, id_col, text_col).groupBy("doc_id").agg(F.collect_set("line_no").alias("gone"))
    packed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id")).join(gone, "doc_id", "left")
    text = F.col("row")[text_col]

    def kept(sorted_gone: Column) -> Column:
        # A map of the removed line numbers would be searched linearly; marking them in an array is not.
        numbered = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("i"), line.alias("line")))
        removed = F.transform(sorted_gone, lambda i: F.struct(i.alias("i"), F.lit(None).cast("string").alias("line")))
        # Sorted by number, a removed line follows its NULL mark.
        return let(F.sort_array(F.concat(numbered, removed)), lambda marked: F.array_join(F.transform(
            F.filter(marked, lambda x, i: x["line"].isNotNull() & ~F.coalesce(
                F.get(marked, i - 1)["line"].isNull() & (F.get(marked, i - 1)["i"] == x["i"]), F.lit(False))),
            lambda x: x["line"]), "\n"))

    new = packed.withColumn("new", F.when(F.col("gone").isNull(), text).otherwise(let(F.col("gone"), kept)))
    new = new.where(F.col("gone").isNull() | F.col("new").rlike(r"[^\x20\x09-\x0D]"))
    values = {text_col: F.col("new"), "n_chars": F.when(F.col("gone").isNull(), F.col("row")["n_chars"])
              .otherwise(F.length("new").cast("long")) if "n_chars" in docs.columns else None}
    return new.select(*((values[c] if c in values else F.col("row")[c]).alias(c) for c in docs.columns))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many lines it has, and which of them repeat an earlier line exactly or nearly."""
    docs = table(spark, folder, "documents")
    gone = repeated_lines(docs).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("line_no")).alias("removed_lines"), F.count_if("near").alias("n_near"))
    return docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines")).join(
        gone, "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("removed_lines"), F.lit(0)).alias("n_removed"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"))
