"""The text operators on small made-up rows, against plain Python."""

import gzip
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from changeloom.llm import bpe, contents, lines, mixture, quality, shards, simhash, substrings, toolcalls, warc

random.seed(5)
VOCABULARY = [f"w{i}" for i in range(300)]
LONG = " ".join(random.choice(VOCABULARY) for _ in range(4000))
BASE = [" ".join(random.choice(VOCABULARY) for _ in range(120)) for _ in range(6)]
TEXTS = [
    None, "", " \t\n ", "a", "one two three", LONG, LONG, BASE[0], BASE[0].upper(), BASE[0] + " more",
    "x y z w " + BASE[1], BASE[1] + "\n" + BASE[2], BASE[2], BASE[2].replace(" ", "\n", 3), "### $$$ " * 60,
    "again and again " * 40, BASE[3] + " <|endoftext|> é 日本 " + BASE[4], BASE[3][:-3] + " " + BASE[4], BASE[5], BASE[5],
]
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, len(t or ""), "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string").cache()


def words(text):
    return WORDS.findall(text or "")


def test_quality_measurements_and_ablation(docs):
    ledger = quality.build_ledger(docs).cache()
    found = {r.doc_id: r for r in ledger.collect()}
    for i, text in enumerate(TEXTS):
        w = words(text)
        starts = {}
        for k in range(len(w) - 2):
            starts.setdefault(tuple(w[k:k + 3]), []).append(k)
        repeated = {k + j for at in starts.values() if len(at) > 1 for k in at for j in range(3)}
        row = found[i * 3]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert bool(row.failures & 1) == (len(w) < 50) and bool(row.failures & 2) == (2 * len(repeated) > len(w))
    alone = {(r.version, r.rule): (r.rejected, r.rejected_alone) for r in quality.ablation(ledger, [quality.BASE]).collect()}
    few = [r for r in found.values() if r.failures & 1]
    assert alone["base", "few_words"] == (len(few), sum(not r.failures & 2 for r in few))
    assert quality.keep_good(docs).columns == docs.columns


def test_passages_of_earlier_documents_go(docs):
    for most in (10_000, 0):  # 0 splits every bucket into single windows
        found = {r.doc_id: r for r in substrings.remove_repeated_passages(docs, "doc_id", "text", 20, most).collect()}
        seen = set()
        for i, text in enumerate(TEXTS):
            w, gone = words(text), set()
            windows = [tuple(w[k:k + 20]) for k in range(len(w) - 19)]
            for k, window in enumerate(windows):
                gone.update(range(k, k + 20) if window in seen else ())
            seen.update(windows)
            assert found[i * 3].kept == " ".join(x for k, x in enumerate(w) if k not in gone)


def test_a_further_shard_takes_rows_only_into_itself(docs):
    few, more = ({r.doc_id: (r.shard, r.slot) for r in shards.assign_shards(docs, "doc_id", [1, 2, 1, 1][:n]).collect()} for n in (3, 4))
    assert all(more[k][0] in (few[k][0], 3) for k in few)
    for shard in {s for s, _ in few.values()}:
        slots = sorted(slot for s, slot in few.values() if s == shard)
        assert slots == list(range(len(slots)))


def test_encoding_equals_the_tokenizers_library(docs):
    path = bpe.default_tokenizer()
    library = Tokenizer.from_file(path)
    found = {r.doc_id: np.frombuffer(r.ids, np.uint32).tolist() for r in bpe.encode_documents(docs, path).collect()}
    for i, text in enumerate(TEXTS):
        assert found[i * 3] == library.encode(text or "", add_special_tokens=False).ids


def test_joins_are_repaired_wherever_chunks_end():
    model, library = bpe.ByteBpe(open(bpe.default_tokenizer(), encoding="utf-8").read()), Tokenizer.from_file(bpe.default_tokenizer())
    parts, draw = [" ", "  ", "\n", "'ll", "<|endoftext|>", "é", "abc", "12", "!!", " the", "日本"], random.Random(1)
    for _ in range(300):
        text = "".join(draw.choice(parts) for _ in range(40)).encode()
        cuts = sorted({0, len(text), *(c for c in (draw.randrange(len(text)) for _ in range(5)) if text[c] & 0xC0 != 0x80)})
        known = [(a, b, model.encode(text[a:b])) for a, b in zip(cuts, cuts[1:], strict=False) if draw.random() < 0.6]
        assert bpe.assemble(text, known, model).tolist() == library.encode(text.decode(), add_special_tokens=False).ids


def test_near_duplicates_equal_a_search_of_all_pairs(docs):
    prints = [simhash.fingerprint((t or "").encode(), 4) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        group = [min(group[j] for j in range(len(TEXTS)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(TEXTS))]
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found == {i * 3: g * 3 for i, g in enumerate(group)}


@pytest.mark.parametrize("count", [1_000, 10**7, 10**10])
def test_masks_leave_no_close_pair_without_a_common_key(count):
    masks, draw = simhash.plan_masks(count, np.full((64, 64), count / 4) + np.eye(64) * count / 4, 4), random.Random(2)
    for _ in range(500):
        change = sum(1 << b for b in draw.sample(range(64), 4))
        assert any(change & mask == 0 for mask in masks)


def test_repeated_and_nearly_repeated_lines_go(spark):
    rows = [(1, "a b c d e f\nshort line\nq r s t u v"), (2, "a b X d e f\nshort line\nnew words in this line"), (3, "a b c d e f g"),
            (4, "b c d e f"), (5, "a b c f e d"), (6, None), (7, "q r s t u v\nkept words of a line")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    gone = {(r.doc_id, r.line_no, r.near) for r in lines.repeated_lines(docs).collect()}
    assert gone == {(2, 0, True), (2, 1, False), (3, 0, True), (4, 0, True), (7, 0, False)}
    left = {r.doc_id: r.text for r in lines.remove_repeated_lines(docs).collect()}
    assert left == {1: rows[0][1], 2: "new words in this line", 5: rows[4][1], 6: None, 7: "kept words of a line"}


def test_short_lines_go_only_if_an_earlier_one_is_equal(spark):
    rows = [(1, "All rights reserved.\n\n版权所有\n \nb"), (2, "版权所有\n\nAll rights reserved\n \nb\nb c"), (3, "All rights reserved.\nb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.line_no, r.near) for r in lines.repeated_lines(docs).collect()} == {
        (2, 0, False), (2, 4, False), (3, 0, False), (3, 1, False)}
    left = {r.doc_id: r.text for r in lines.remove_repeated_lines(docs).collect()}
    assert left == {1: rows[0][1], 2: "\nAll rights reserved\n \nb c"}


def test_mixture_keeps_every_document_and_its_limit(docs):
    rows = mixture.mix(docs, "doc_id", "source", F.size(F.split(F.coalesce("text", F.lit("")), " ")), most_passes=2.0).collect()
    uses = {}
    for r in rows:
        uses[r.row.doc_id] = uses.get(r.row.doc_id, 0) + 1
    assert set(uses) == {i * 3 for i in range(len(TEXTS))} and max(uses.values()) == 2


def test_archives_read_back_what_was_written(spark, tmp_path):
    trap = "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"  # made up: a record inside a page
    pages = spark.createDataFrame([(1, "http://a/", trap), (2, None, trap), (3, "http://b/\r\n", None), (4, "u", "é")], "id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"), "id", "url", "html")
    found = {r.record_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload) for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    size = len(trap)
    assert found == {"1": ("response", None, size, trap.encode()), "2": ("revisit", "1", size, None),
                     "3": ("response", None, 0, b""), "4": ("response", None, 2, "é".encode())}


def test_archives_with_one_gzip_member_per_record(spark, tmp_path):
    def record(kind, block, *fields):
        head = "\r\n".join(["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{kind}>", *fields, f"Content-Length: {len(block)}"])
        return gzip.compress(f"{head}\r\n\r\n{block}\r\n\r\n".encode())

    # Made-up records.
    http = "Content-Type: application/http; msgtype=response"
    (tmp_path / "a.warc.gz").write_bytes(b"".join([
        record("warcinfo", "software: x\r\n", "Content-Type: application/warc-fields"),
        record("request", "GET / HTTP/1.1\r\nHost: a\r\n\r\n", "Content-Type: application/http; msgtype=request"),
        record("response", "HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3\r\nabc\r\n2\r\nde\r\n0\r\n\r\n", http, "WARC-Target-URI: http://a/"),
        record("resource", "text\r\n\r\nmore", "Content-Type: text/plain", f"WARC-Payload-Digest: sha1:{hashlib.sha1(b'text\r\n\r\nmore').hexdigest()}"),
        record("revisit", "HTTP/1.1 304 Not Modified\r\n\r\n", http, "WARC-Refers-To: <urn:uuid:response>")]))
    found = {r.record_type: (r.url, r.refers_to, r.payload_bytes, r.payload) for r in warc.read_archives(spark, str(tmp_path)).collect()}
    assert found == {"warcinfo": (None, None, 13, b"software: x\r\n"), "request": (None, None, 0, b""), "response": ("http://a/", None, 5, b"abcde"),
                     "resource": (None, None, 12, b"text\r\n\r\nmore"), "revisit": (None, "urn:uuid:response", None, None)}


@pytest.mark.parametrize("buckets", [1, 4, 40])
def test_equal_texts_keep_one_row(docs, buckets):
    texts = [(t or "").encode().lower() for t in TEXTS]
    for r in contents.duplicate_groups(docs, "doc_id", "text", "smallest", buckets).collect():
        text = texts[r.id // 3]
        assert (r.keep_id, r.group_size, r.text_sha256) == (texts.index(text) * 3, texts.count(text), hashlib.sha256(text).hexdigest())
        assert r.kept == (r.id == r.keep_id)


def test_tool_calls_are_linked_checked_and_ordered(spark):
    # Made-up chat turns.
    messages = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", None)], "conv_id long, turn long, role string, text string")
    calls = spark.createDataFrame([(1, 1, "b", "find", '{"q": "x"}', "a"), (1, 1, "a", "find", '{"n":1,"q":"y"}', None), (1, 1, "c", "find", '{"q":1}', None),
                                   (1, 1, "d", "find", '{"q":"x"}', "e"), (1, 1, "e", "find", '{"q":"x"}', "d")],
                                  "conv_id long, turn long, call_id string, name string, arguments string, after string")
    results = spark.createDataFrame([(1, 2, "a", "r1"), (1, 2, "b", "r2"), (1, 2, "z", "r3"), (1, 3, "a", "r4")], "conv_id long, turn long, call_id string, text string")
    schemas = {"find": {"properties": {"q": {"type": "string"}, "n": {"type": "integer"}}, "required": ["q"]}}
    rows = toolcalls.link_tool_calls(messages, calls, results, schemas).orderBy("conv_id", "turn", "step", "part").collect()
    status = {(r.part, re.search(r'"id":"(\w)"', r.json)[1], r.status) for r in rows if r.part != "message"}
    assert status == {("call", "a", "ok"), ("result", "a", "ok"), ("call", "b", "ok"), ("result", "b", "ok"), ("call", "c", "type:q"),
                      ("call", "d", "unordered"), ("call", "e", "unordered"), ("result", "z", "orphan"), ("result", "a", "repeated")}
    assert [r.step for r in rows if '"id":"b"' in r.json] == [1, 1]


def test_arguments_are_checked_against_nested_schemas(spark):
    schema = {"type": "object", "required": ["unit"], "properties": {
        "unit": {"type": "string", "enum": ["km", "mi"]}, "level": {"enum": [1, None]},
        "tags": {"type": "array", "items": {"type": ["string", "null"]}},
        "at": {"type": "object", "properties": {"x.y": {"type": "number"}}, "required": ["x.y"], "additionalProperties": False}}}
    cases = {'{"unit":"km","level":null,"tags":["a",null],"at":{"x.y":1.5}}': None, '{"unit":"mi","level":1.0,"tags":[]}': None,
             '{"unit":"m"}': "value:unit", '{"unit":1}': "type:unit", '{"unit":"km","level":2}': "value:level", '{"unit":"km","tags":"a"}': "type:tags",
             '{"unit":"km","tags":["a",1]}': "value:tags", '{"unit":"km","at":{}}': "value:at", '{"unit":"km","at":{"x.y":"1"}}': "value:at",
             '{"unit":"km","at":{"x.y":1,"z":1}}': "value:at", '{"unit":"km","z":1}': "undeclared", '{}': "missing:unit", '[1]': "invalid_json", '{': "invalid_json"}
    rows = spark.createDataFrame([(x,) for x in cases], "arguments string")
    fault = toolcalls.argument_fault(F.lit("f"), F.col("arguments"), {"f": schema})
    assert {r.arguments: r.fault for r in rows.select("arguments", fault.alias("fault")).collect()} == cases
    with pytest.raises(ValueError, match="pattern"):
        toolcalls.argument_fault(F.lit("f"), F.col("arguments"), {"f": {"properties": {"q": {"type": "string", "pattern": "a"}}}})


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for made in (quality.build_ledger(none), substrings.remove_repeated_passages(none, "doc_id", "text"), shards.assign_shards(none, "doc_id", [1.0]),
                 bpe.encode_documents(none), simhash.near_duplicates(none), lines.remove_repeated_lines(none),
                 mixture.mix_documents(none), contents.duplicate_groups(none, "doc_id", "text")):
        assert made.count() == 0
    assert os.environ["TOKENIZER_DIR"]
