"""Byte-level BPE encoding that encodes text shared by documents once.

Texts are cut into chunks where a rolling hash of the last bytes says so;
text that documents share thus gives the same chunks wherever it stands.
A chunk found more than once is encoded for one of its texts and its tokens
are sent to the others; everything else is encoded in place. Chunks end
anywhere, so tokens next to a join can differ from those of the whole text:
around each join the text is encoded again, from the last token end before it
that is certain to the first one after it on which both sides agree.

Defined results for odd input: a NULL text is an empty one and has no tokens;
equal texts are encoded once, whatever rows they stand in.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.llm.common import map_rows, table

#: How byte-level BPE splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space, of which runs this long are encoded apart: the pattern would remember every place in them.
BLANKS, LONG_RUN = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000", 1 << 16
#: A chunk ends after about 2 ** CHUNK_BITS bytes, and never after fewer than CHUNK_LEAST.
CHUNK_BITS, CHUNK_LEAST = 10, 256
#: The rolling hash covers this many bytes.
HASH_WIDTH = 32
#: A random number for each byte value.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b]), 1) for b in range(256)], np.uint32)


class ByteBpe:
    """The tokenizer that a ``tokenizers`` JSON file of a byte-level BPE model describes."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        before, vocab = spec["pre_tokenizer"] or {}, spec["model"]["vocab"]
        if (spec["model"]["type"], before.get("type"), spec["normalizer"]) != ("BPE", "ByteLevel", None) \
                or before.get("add_prefix_space"):
            raise ValueError("not a plain byte-level BPE tokenizer")
        added = {x["content"]: x["id"] for x in spec["added_tokens"]}
        # Printable bytes stand for themselves in the file, the others for characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        of_char = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(of_char[c] for c in token): i for token, i in vocab.items() if token not in added}
        self._encoding = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self._blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
        # Before a character, the last blank of a run belongs to what follows; before a special token, it does not.
        special = "|".join(map(re.escape, added)) or "(?!)"
        self._long_run = re.compile(f"[{BLANKS}]{{{LONG_RUN},}}(?=\\Z|{special})|[{BLANKS}]{{{LONG_RUN},}}(?=[{BLANKS}])")
        self.lengths = np.zeros(max([*ranks.values(), *added.values()]) + 1, np.int64)
        for token, i in [*ranks.items(), *((x.encode(), i) for x, i in added.items())]:
            self.lengths[i] = len(token)

    def encode(self, text: bytes) -> np.ndarray:
        rest, found, at = text.decode("utf-8", "replace"), [], 0
        for run in self._long_run.finditer(rest):
            found += [self._encoding.encode_to_numpy(rest[at:run.start()], allowed_special="all"),
                      self._blanks.encode_to_numpy(run.group())]
            at = run.end()
        last = self._encoding.encode_to_numpy(rest[at:], allowed_special="all")
        return np.concatenate([*found, last]) if found else last

    def decode(self, ids: np.ndarray) -> str:
        return self._encoding.decode_bytes(ids.tolist()).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> ByteBpe:
    return ByteBpe(definition)


def chunk_ends(data: np.ndarray) -> list[int]:
    """Where the chunks of UTF-8 bytes end; the last one ends with the text."""
    rolling, width = GEAR[data], 1
    while width < HASH_WIDTH:
        rolling[width:] += rolling[:-width].copy() << np.uint32(width)
        width *= 2
    ends = np.flatnonzero(rolling[:-1] >> np.uint32(32 - CHUNK_BITS) == 0) + 1
    ends = ends[data[ends] & 0xC0 != 0x80]  # never inside a character
    kept, at = [], 0
    while (i := int(np.searchsorted(ends, at + CHUNK_LEAST))) < len(ends):
        at = int(ends[i])
        kept.append(at)
    return [*kept, len(data)] if len(data) > at else kept


def assemble(text: bytes, known: list[tuple[int, int, np.ndarray]], bpe: ByteBpe) -> np.ndarray:
    """Tokens of a whole text, given those of some of its chunks as (start, end, ids)."""
    pieces, at = [], 0
    for start, end, ids in sorted(known, key=lambda x: x[0]):
        if start > at:
            pieces.append((at, bpe.encode(text[at:start])))
        pieces.append((start, ids))
        at = end
    if at < len(text):
        pieces.append((at, bpe.encode(text[at:])))
    if len(pieces) < 2:
        return pieces[0][1] if pieces else np.empty(0, np.uint32)
    ids = np.concatenate([x for _, x in pieces])
    starts = np.concatenate([[0], np.cumsum(bpe.lengths[ids])])
    data = np.frombuffer(text, np.uint8)
    # A token always ends between a visible ASCII character and a space or line end.
    sure = np.flatnonzero((data[:-1] > 32) & (data[:-1] < 127) & ((data[1:] == 32) | (data[1:] == 10))) + 1
    agreed = sure[starts[np.searchsorted(starts, sure)] == sure]
    agreed = np.concatenate([[0], agreed, [len(text)]])
    out, done = [], 0  # done: tokens up to this byte are in out
    for join, _ in pieces[1:]:
        left = int(agreed[np.searchsorted(agreed, join, "right") - 1])
        right = int(agreed[np.searchsorted(agreed, join)])
        if right <= done or left == right:
            continue
        left = max(left, done)
        out.append(ids[np.searchsorted(starts, done):np.searchsorted(starts, left)])
        out.append(bpe.encode(text[left:right]))
        done = right
    out.append(ids[np.searchsorted(starts, done):])
    return np.concatenate(out)


def text_key(text: Column) -> Column:
    """What equal texts have in common."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def encode_texts(texts: DataFrame, text_col: str, tokenizer_file: str) -> DataFrame:
    """``text_key`` and ``ids`` (little-endian unsigned 32-bit integers) of every different text."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = texts.sparkSession.sparkContext.broadcast(file.read())

    def pack(key: bytes, text: bytes) -> Iterator[tuple]:
        yield key, zstandard.compress(text, 3)

    def chunks(key: bytes, packed: bytes) -> Iterator[tuple]:
        text, start = zstandard.decompress(packed), 0
        for end in chunk_ends(np.frombuffer(text, np.uint8)):
            yield key, start, end, xxhash.xxh3_128_digest(text[start:end])
            start = end

    def encode_chunks(packed: bytes, spans: list[dict]) -> Iterator[tuple]:
        text, bpe = zstandard.decompress(packed), _tokenizer(definition.value)
        for x in spans:
            yield x["chunk"], zstandard.compress(bpe.encode(text[x["start"]:x["end"]]).tobytes())

    def whole(key: bytes, packed: bytes, spans: list[dict] | None) -> Iterator[tuple]:
        known = [(x["start"], x["end"], np.frombuffer(zstandard.decompress(x["ids"]), np.uint32)) for x in spans or []]
        yield key, assemble(zstandard.decompress(packed), known, _tokenizer(definition.value)).tobytes()

    raw = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    # The only shuffle of the texts, compressed; the three steps below read it again. Joins leave out NULL
    # keys; saying here that there are none keeps the steps' plans equal, so that Spark reuses the shuffle.
    packed = map_rows(texts.select(text_key(F.col(text_col)).alias("text_key"), raw),
                     "text_key binary, packed binary", pack).where("text_key IS NOT NULL").dropDuplicates(["text_key"])
    spans = map_rows(packed, "text_key binary, start int, end int, chunk binary", chunks)
    shared = (spans.groupBy("chunk").agg(F.count("*").alias("n"), F.min(F.struct("text_key", "start", "end")).alias("at"))
              .where("n > 1"))
    first = shared.groupBy("at.text_key").agg(F.collect_list(F.struct("chunk", "at.start", "at.end")).alias("spans"))
    encoded = map_rows(packed.join(first, "text_key").select("packed", "spans"),
                      "chunk binary, ids binary", encode_chunks)
    known = (spans.join(encoded, "chunk").groupBy("text_key")
             .agg(F.collect_list(F.struct("start", "end", "ids")).alias("spans")))
    return map_rows(packed.join(known, "text_key", "left").select("text_key", "packed", "spans"),
                   "text_key binary, ids binary", whole)


def decode(ids: Column, tokenizer_file: str) -> Column:
    """Texts of encoded ids, special tokens included."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = SparkSession.active().sparkContext.broadcast(file.read())

    @F.pandas_udf("string")
    def run(values: pd.Series) -> pd.Series:
        bpe = _tokenizer(definition.value)
        return pd.Series([bpe.decode(np.frombuffer(x, np.uint32)) for x in values], dtype=object)

    return run(ids)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Every row's ``doc_id`` with ``n_tokens`` and its token ``ids``."""
    encoded = encode_texts(docs, "text", tokenizer_file or default_tokenizer())
    return docs.select("doc_id", text_key(F.col("text")).alias("text_key")).join(encoded, "text_key").select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


def document_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    docs, tokenizer_file = table(spark, folder, "documents"), tokenizer_file or default_tokenizer()
    encoded = encode_texts(docs, "text", tokenizer_file).select(
        "text_key", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), tokenizer_file).cast("binary"), 256).alias("decoded_sha256"))
    return docs.select("doc_id", text_key(F.col("text")).alias("text_key")).join(encoded, "text_key").drop("text_key")
