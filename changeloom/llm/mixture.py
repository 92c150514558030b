"""Mixing sources to target weights by temperature.

A source's weight is its share of all words raised to an exponent: 1 keeps
the natural mixture, 0 makes all sources equal. The exponent is found by
bisection, as the flattest mixture that a limit on repetition allows or the
one that has a wanted entropy. Every source then gets its part of the word
budget: whole passes over its documents, and a last pass that takes blocks of
documents in random order until the budget is used.

Defined results for odd input: a NULL source is the same as an empty one;
texts without words weigh nothing and come with every whole pass of their
source; rows that share an id are drawn together.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeloom.llm.common import split_words, stored, table

#: Blocks that a source's documents are dealt to in each pass.
BLOCKS = 4096
#: Exponents tried at once, and rounds of narrowing.
TRIED, ROUNDS = 16, 5


def _exponent(totals: DataFrame, holds: Callable[[dict], bool]) -> float:
    """The smallest exponent in 0..1 for which ``holds`` is true; it must stay true from there on.

    Each round asks Spark for the sums at several exponents at once.
    """
    low, high = 0.0, 1.0
    for turn in range(ROUNDS):
        tried = [low + (high - low) * i / TRIED for i in range(TRIED + 1)]
        power = [F.pow("n_words", F.lit(t)) for t in tried]
        row = totals.agg(
            F.min("n_words").alias("least"), F.max("n_words").alias("most"), F.sum("n_words").alias("all"),
            *(F.sum(p).alias(f"z{i}") for i, p in enumerate(power)),
            *(F.sum(p * F.log("n_words")).alias(f"l{i}") for i, p in enumerate(power))).first()
        fits = [holds({"exponent": t, "least": row["least"], "most": row["most"], "all": row["all"],
                       "z": row[f"z{i}"], "log": row[f"l{i}"]}) for i, t in enumerate(tried)]
        if turn == 0 and True not in fits:
            raise ValueError("even the natural mixture of these sources breaks the limit: allow more passes, more entropy or a smaller budget")
        at = fits.index(True) if True in fits else TRIED
        if at == 0:
            return tried[0]
        low, high = tried[at - 1], tried[at]
    return high


def plan_mixture(totals: DataFrame, most_passes: float | None = None, entropy: float | None = None,
                 budget: int | None = None) -> DataFrame:
    """``source``, ``n_words``, ``weight`` and ``passes`` for a table of words per source.

    Give either the most passes over any source or the entropy (in nats) of
    the weights. Without a ``budget`` of words, the mixture is as large as it
    takes to use every document once. A limit that even the natural mixture
    breaks is an error. An entropy beyond that of equal weights gives equal weights.
    """
    if (most_passes is None) == (entropy is None):
        raise ValueError("give either most_passes or entropy")
    totals = totals.where("n_words > 0")
    if totals.isEmpty():
        return totals.select("source", "n_words", F.lit(0.0).alias("weight"), F.lit(0.0).alias("passes"))

    def size(x: dict) -> float:
        return budget or x["z"] * x["most"] ** (1 - x["exponent"])

    def holds(x: dict) -> bool:
        if entropy is not None:
            return math.log(x["z"]) - x["exponent"] * x["log"] / x["z"] <= entropy + 1e-9
        return size(x) * x["least"] ** (x["exponent"] - 1) / x["z"] <= most_passes + 1e-9

    exponent = _exponent(totals, holds)
    power = F.pow("n_words", F.lit(exponent))
    sums = totals.agg(F.sum(power), F.max("n_words")).first()
    words = size({"z": sums[0], "most": sums[1], "exponent": exponent})
    weight = power / F.lit(sums[0])
    # Rounding must not turn a whole pass into one that leaves out a document.
    return totals.select("source", "n_words", weight.alias("weight"),
                         F.round(weight * F.lit(float(words)) / F.col("n_words"), 9).alias("passes"))


def _draw(key: Column, turn: Column, seed: int) -> Column:
    """Where a document stands in the random order of a pass, from 0 to 2 ** 62."""
    return F.shiftrightunsigned(F.xxhash64(key, turn, F.lit(seed)), 2)


def mix(rows: DataFrame, key: str, source: str, n_words: Column, most_passes: float | None = None,
        entropy: float | None = None, budget: int | None = None, seed: int = 0) -> DataFrame:
    """``row`` (the input row), ``weight`` of its source, ``turn`` (the pass, from 0) and ``block`` in it.

    Reading a pass block by block gives its random order.
    """
    of = F.coalesce(F.col(source).cast("string"), F.lit(""))
    narrow = stored(rows.select(F.col(key).alias("key"), of.alias("source"), n_words.cast("long").alias("n")), "mixture-sizes")
    totals = stored(narrow.groupBy("source").agg(F.sum("n").alias("n_words")), "mixture-totals")
    plan = stored(plan_mixture(totals, most_passes, entropy, budget), "mixture-plan")
    whole = F.floor("passes").cast("int")
    # Only the last, partial pass needs running sums: over blocks, then inside the block where the budget ends.
    drawn = narrow.join(plan, "source").withColumn("turn", whole).where("passes > turn").select(
        "source", "n", ((F.col("passes") - F.col("turn")) * F.col("n_words")).alias("left"),
        _draw(F.col("key"), F.col("turn"), seed).alias("draw"))
    block = F.shiftright("draw", 50)
    blocks = drawn.groupBy("source", block.alias("block")).agg(F.sum("n").alias("size"), F.first("left").alias("left"))
    so_far = Window.partitionBy("source").orderBy("block")
    last = (blocks.withColumn("end", F.sum("size").over(so_far)).where("end > left AND end - size <= left")
            .select("source", "block", (F.col("left") - F.col("end") + F.col("size")).alias("room")))
    inside = (drawn.withColumn("block", block).join(last, ["source", "block"])
              .withColumn("used", F.sum("n").over(Window.partitionBy("source", "block").orderBy("draw"))))
    ends = last.join(inside.where("used <= room").groupBy("source").agg(F.max("draw").alias("draw")), "source", "left").select(
        "source", F.coalesce("draw", F.shiftleft("block", 50) - 1).alias("last_draw"))
    cuts = stored(plan.join(ends, "source", "left").select(
        "source", "weight", whole.alias("whole"), "last_draw"), "mixture-cuts")
    # Sources without words have no plan; their documents are used once.
    sized = rows.select(F.struct("*").alias("row"), F.col(key).alias("key"), of.alias("source")).join(cuts, "source", "left")
    turns = sized.select("row", "key", "weight", "whole", "last_draw",
                         F.explode(F.sequence(F.lit(0), F.coalesce("whole", F.lit(0)))).alias("turn"))
    drawn_at = _draw(F.col("key"), F.col("turn"), seed)
    chosen = turns.where(F.col("whole").isNull() | (F.col("turn") < F.col("whole")) | (drawn_at <= F.col("last_draw")))
    return chosen.select("row", F.coalesce("weight", F.lit(0.0)).alias("weight"), "turn", F.shiftright(drawn_at, 50).alias("block"))


def mix_documents(docs: DataFrame, most_passes: float = 2.0) -> DataFrame:
    """Every document once or more: as even a mixture of sources as that many passes allow."""
    return mix(docs, "doc_id", "source", F.size(split_words(F.col("text"))), most_passes).select("row.*")


def document_mixture(spark: SparkSession, folder: str, most_passes: float = 2.0) -> DataFrame:
    """The mixture of all documents: a row for each time that one is used."""
    docs = table(spark, folder, "documents").select("doc_id", "source", F.size(split_words(F.col("text"))).alias("n_words"))
    return mix(docs, "doc_id", "source", F.col("n_words"), most_passes).select("row.*", "weight", "turn", "block")
