"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule; a policy is a set of bits, so keeping or
dropping documents under another policy, and counting what each rule
contributes, read only the ledger and never the texts again.

Defined results for odd input: a NULL text measures as an empty one, which
has no words; documents that share an id are judged one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.llm.common import SPACES, let, split_words, stored, table

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """``fails`` maps the measurements, by name, to a condition that rejects."""

    name: str
    fails: Callable[[dict[str, Column]], Column]


#: Bit i of the ledger belongs to rule i; append new rules, never reorder.
RULES = (
    Rule("few_words", lambda m: m["n_words"] < 50),
    Rule("repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    Rule("many_symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("short_words", lambda m: m["word_chars"] < 3 * m["n_words"]),
    Rule("long_words", lambda m: m["word_chars"] > 10 * m["n_words"]),
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
)


@dataclass(frozen=True)
class Policy:
    """A version of the decision: the names of the rules that count."""

    version: str
    rules: tuple[str, ...]

    def mask(self, rules: Sequence[Rule] = RULES) -> int:
        names = [rule.name for rule in rules]
        return sum(1 << names.index(name) for name in self.rules)


BASE = Policy("base", ("few_words", "repeated_phrases"))
STANDARD = Policy("standard-1", tuple(rule.name for rule in RULES))


def _repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more."""
    windows = F.when(F.size(words) > 2, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"),
                           i.alias("at"))))

    def covered(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda x, i: F.coalesce(
            (x["h"] == F.get(ordered, i - 1)["h"]) | (x["h"] == F.get(ordered, i + 1)["h"]),
            x["h"] == F.get(ordered, i - 1)["h"], x["h"] == F.get(ordered, i + 1)["h"], F.lit(False)))
        starts = F.sort_array(F.transform(twice, lambda x: x["at"]))
        # A window adds the words that the one before it does not hold.
        total = F.aggregate(
            starts, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
            lambda acc, at: F.struct(at.alias("last"), (acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n")))
        return total["n"]

    def counted(found: Column) -> Column:
        hashes = F.transform(found, lambda x: x["h"])
        repeats = F.size(F.array_distinct(hashes)) < F.size(found)
        return F.when(repeats, let(F.sort_array(found), covered)).otherwise(0)

    return F.coalesce(let(windows, counted), F.lit(0))


def measure(text: Column) -> Column:
    """The measurements of one text as a struct of longs."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
    of_words = let(split_words(text), lambda words: F.struct(
        F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
        _repeated_words(words).alias("n_repeat_words")))
    of_lines = let(lines, lambda found: F.struct(
        F.size(found).alias("n_lines"), (F.size(found) - F.size(F.array_distinct(found))).alias("n_dup_lines")))
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>]"))
    return let(F.struct(of_words.alias("w"), of_lines.alias("l"), symbols.alias("s")), lambda m: F.struct(
        *(value.cast("long").alias(name) for name, value in (
            ("n_words", m["w"]["n_words"]), ("word_chars", m["w"]["word_chars"]), ("n_symbols", m["s"]),
            ("n_lines", m["l"]["n_lines"]), ("n_dup_lines", m["l"]["n_dup_lines"]),
            ("n_repeat_words", m["w"]["n_repeat_words"])))))


def failure_bits(measures: Column, rules: Sequence[Rule] = RULES) -> Column:
    """One bit per failed rule."""
    if len(rules) > 63:
        raise ValueError("a ledger holds at most 63 rules")
    values = {name: measures[name] for name in MEASURES}
    bits = F.lit(0).cast("long")
    for i, rule in enumerate(rules):
        bits = bits.bitwiseOR(F.when(rule.fails(values), F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long")))
    return bits


def build_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per document: its id, the measurements and ``failures``, the bits of the rules it fails."""
    measured = docs.select(F.col(id_col), measure(F.col(text_col)).alias("m"))
    return measured.select(id_col, "m.*", failure_bits(F.col("m"), rules).alias("failures"))


def passes(failures: Column, policy: Policy, rules: Sequence[Rule] = RULES) -> Column:
    return failures.bitwiseAND(F.lit(policy.mask(rules)).cast("long")) == 0


def ablation(ledger: DataFrame, policies: Sequence[Policy], rules: Sequence[Rule] = RULES) -> DataFrame:
    """What each rule of each policy rejects, and what only that rule rejects.

    Documents are first counted per distinct set of failures, so the policies
    are compared on at most 2 ** len(rules) rows.
    """
    counts = ledger.groupBy("failures").agg(F.count("*").alias("n"))
    cases = [F.struct(F.lit(policy.version).alias("version"), F.lit(rule.name).alias("rule"),
                      F.lit(policy.mask(rules)).cast("long").alias("mask"), F.lit(1 << i).cast("long").alias("bit"))
             for policy in policies for i, rule in enumerate(rules) if rule.name in policy.rules]
    case, failures = F.col("case"), F.col("failures")
    return (counts.withColumn("case", F.explode(F.array(*cases)))
            .groupBy("case.version", "case.rule")
            .agg(F.sum(F.when(failures.bitwiseAND(case["bit"]) != 0, F.col("n")).otherwise(0)).alias("rejected"),
                 F.sum(F.when(failures.bitwiseAND(case["mask"]) == case["bit"], F.col("n")).otherwise(0))
                 .alias("rejected_alone")))


def keep_good(docs: DataFrame, policy: Policy = STANDARD, text_col: str = "text") -> DataFrame:
    """The documents that pass a policy, with their own columns."""
    return docs.where(passes(failure_bits(measure(F.col(text_col))), policy))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    ledger = stored(build_ledger(table(spark, folder, "documents")), "quality-ledger")
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(F.col("failures"), BASE)).alias("base_failed"),
        passes(F.col("failures"), STANDARD).alias("kept"),
        "failures", F.lit(STANDARD.version).alias("policy"))
