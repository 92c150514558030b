"""Encoding of very long runs of white space, which the splitting pattern alone cannot take."""

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from changeloom.llm import bpe


def test_long_runs_encode_and_decode_as_the_tokenizers_library_does(spark):
    path, n = bpe.default_tokenizer(), 1_200_000
    texts = [" " * n, "a" + "\n" * n, "\t" * n + "b", " " * n + "<|endoftext|> c", "x" + " \n" * n + "y z", None, "　" * 70_000 + "é"]
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = bpe.encode_documents(docs, path).withColumn("again", bpe.decode(F.col("ids"), path))
    for row in encoded.collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, np.uint32).tolist() == ids
        assert row.again == library.decode(ids, skip_special_tokens=False)
