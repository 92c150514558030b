"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.session import new_work_dir

#: Characters that separate words; all others belong to words.
SPACES = r"\x20\x09-\x0D"


#: Arrow's form of array<struct<start:int,end:int>> elements, which schemas below call spans.
SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then read finished files: a lost executor costs no
    recomputation of what came before, and nothing is computed twice.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, label)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is evaluated once per row.

    Inside a lambda a plain column expression would be evaluated again for
    every element; a lambda variable holds its value.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def split_words(text: Column) -> Column:
    """Words of a text as an array; NULL counts as an empty text."""
    parts = F.split(F.coalesce(text, F.lit("")), f"[{SPACES}]+")
    return F.filter(parts, lambda word: word != "")


def map_rows(df: DataFrame, schema: str, body: Callable[..., Iterator[tuple]], rows: int = 256) -> DataFrame:
    """Rows that ``body`` makes of each row's values, in Arrow batches of a few hundred input rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows).to_pydict()
                made = [x for row in zip(*part.values(), strict=True) for x in body(*row)]
                yield pa.record_batch([pa.array(list(x), kind) for x, kind in zip(
                    zip(*made, strict=True) if made else [[]] * len(kinds), kinds, strict=True)], names)

    names, types = zip(*(x.split() for x in schema.split(", ")), strict=True)
    kinds = [{"binary": pa.binary(), "int": pa.int32(), "long": pa.int64(), "spans": pa.list_(SPAN)}[x] for x in types]
    return df.mapInArrow(run, schema.replace(" spans", " array<struct<start:int,end:int>>"))
