"""The jobs over whole tables of documents, pages and vectors, column by column against plain Python."""

import base64
import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from changeloom.llm import bpe, contents, lines, mixture, quality, shards, simhash, substrings, warc, whitening

WORD = re.compile(r"[^\x20\x09-\x0D]+")
A_TO_Z = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def made_up_texts():
    draw = random.Random(11)
    vocabulary = [f"w{i}" for i in range(200)] + ["É", "é", "😀x", "a\x1cb", "c\x85d", "e f", "#tag", "<b>", "ÀB", "İi"]
    prose = [" ".join(draw.choices(vocabulary, k=n)) for n in (60, 90, 130, 400, 51, 50, 49)]
    passage = prose[2]
    return [
        None, "", " \t\r\n\v\f ", "\n\n", "a", "A", "É", "é", "one two", "one two three", "one two three four", *prose,
        prose[0], prose[0].upper(), prose[1] + " tail", "head " + prose[1], passage + " " + passage, prose[3][:700] + "\t" + passage,
        passage.replace(" ", "\t\n"), " ".join(passage.split(" ")[5:60]), " ".join(passage.split(" ")[:49]),
        "same line here\nsame line here\n\n \nsame line here ", "a b c d e f\na b c d e g\na b c d e", "a b X d e f\r\nshort\nshort",
        "x " * 300, "x y " * 100, "#*$%&|<> " * 20, prose[3] + "\n" + prose[4], prose[4] + "\n" + prose[3], " " * 5000 + "end", "w" * 5000,
    ]


TEXTS = made_up_texts()
IDS = [7 * i + 1 for i in range(len(TEXTS))]
PAGES = [None, "", "<p>a</p>", "<p>a</p>", "WARC/1.1\r\nContent-Length: 1\r\n\r\nx\r\n\r\n", "é😀", "é😀", "<p>a</p>"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in zip(IDS, TEXTS, strict=True)]
    random.Random(3).shuffle(rows)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    pages = [(i, f"http://a/{i}", html) for i, html in enumerate(PAGES)]
    spark.createDataFrame(pages[::-1], "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    draw = np.random.default_rng(4)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(draw.normal(size=(300, 40)) * np.linspace(1, 5, 40))]
    vectors += [(300, None), (301, [None] + [1.0] * 39), (302, [float("nan")] + [1.0] * 39)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return path


def by_id(found):
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == IDS
    return [r for _, r in sorted((r.doc_id, r) for r in rows)]


def digest(data):
    return hashlib.sha256(data).hexdigest()


def test_quality_verdicts(spark, folder):
    for row, text in zip(by_id(quality.quality_verdicts(spark, folder)), TEXTS, strict=True):
        words, seen, repeats = WORD.findall(text or ""), set(), 0
        for line in (text or "").split("\n"):
            repeats += bool(WORD.search(line)) and line in seen
            seen.add(line)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeats, len(repeated), failed), text
        assert not (failed and row.kept)


def test_passages(spark, folder):
    starts = {}
    split = [WORD.findall(text or "") for text in TEXTS]
    for doc, words in enumerate(split):
        for k in range(len(words) - 49):
            starts.setdefault(tuple(words[k:k + 50]), doc)
    for doc, row in enumerate(by_id(substrings.document_passages(spark, folder))):
        words = split[doc]
        gone = {k + j for k in range(len(words) - 49) if starts[tuple(words[k:k + 50])] < doc for j in range(50)}
        kept = " ".join(word for k, word in enumerate(words) if k not in gone)
        assert (row.n_words, row.n_removed, row.kept_sha256) == (len(words), len(gone), digest(kept.encode()))


def test_shards(spark, folder):
    found = by_id(shards.document_shards(spark, folder))
    for row, text in zip(found, TEXTS, strict=True):
        data = (text or "").encode()
        assert (row.size, row.text_crc32, row.law) == (len(data) + 16, zlib.crc32(data), "key")
        assert 0 <= row.shard < 40 and row.grown_shard in (row.shard, 40)
    for shard in {row.shard for row in found}:
        slots = sorted(row.slot for row in found if row.shard == shard)
        assert slots == list(range(len(slots)))


def test_tokens(spark, folder):
    library = Tokenizer.from_file(bpe.default_tokenizer())
    library.no_truncation()
    library.no_padding()
    for row, text in zip(by_id(bpe.document_tokens(spark, folder)), TEXTS, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(ids), digest(np.array(ids, "<u4").tobytes()), digest(decoded.encode()))


def fingerprint(text):
    words = WORD.findall((text or "").translate(A_TO_Z))
    shingles = [" ".join(words[k:k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, folder):
    prints = [fingerprint(text) for text in TEXTS]
    linked = [[j for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4] for a in prints]
    component = list(range(len(prints)))
    for _ in prints:
        component = [min(component[j] for j in near) for near in linked]
    for row, value, least in zip(by_id(simhash.document_near_duplicates(spark, folder)), prints, component, strict=True):
        assert (row.fingerprint, row.component_id) == (f"{value:016x}", IDS[least])


def one_word_apart(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)):] == b[k + (len(b) >= len(a)):]


def test_lines(spark, folder):
    earlier, gone = [], {i: [] for i in IDS}
    for doc_id, text in zip(IDS, TEXTS, strict=True):
        for number, line in enumerate([] if text is None else text.split("\n")):
            words = WORD.findall(line)
            if words:
                if any(line == other or len(words) >= 5 <= len(known) and one_word_apart(words, known) for other, known in earlier):
                    gone[doc_id].append(number)
                earlier.append((line, words))
    for row, text in zip(by_id(lines.document_lines(spark, folder)), TEXTS, strict=True):
        assert row.n_lines == (0 if text is None else text.count("\n") + 1)
        assert (row.n_removed, row.removed_lines) == (len(gone[row.doc_id]), gone[row.doc_id])
    assert sum(map(len, gone.values())) > 10


def test_mixture(spark, folder):
    rows = mixture.document_mixture(spark, folder).collect()
    uses = Counter(r.doc_id for r in rows)
    assert sorted(uses) == IDS and max(uses.values()) <= 2
    assert len({(r.doc_id, r.turn) for r in rows}) == len(rows)
    weights = {(r.source, r.weight) for r in rows}
    assert len(weights) == 3 and sum(w for _, w in weights) == pytest.approx(1)


def test_archived_pages(spark, folder):
    payloads = [(html or "").encode() for html in PAGES]
    found = {r.page_id: r for r in warc.archived_pages(spark, folder).collect()}
    assert sorted(found) == list(range(len(PAGES)))
    for page, payload in enumerate(payloads):
        first, row = payloads.index(payload), found[page]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if first == page else ("revisit", first))


def test_equal_documents(spark, folder):
    texts = [(text or "").translate(A_TO_Z) for text in TEXTS]
    last = {text: i for i, text in zip(IDS, texts, strict=True)}
    for row, text in zip(by_id(contents.document_duplicates(spark, folder)), texts, strict=True):
        assert (row.keep_id, row.group_size, row.kept, row.text_sha256) == (
            last[text], texts.count(text), last[text] == row.doc_id, digest(text.encode()))


def test_whitened_embeddings(spark, folder):
    vectors = [r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").where("vec_id < 300").orderBy("vec_id").collect()]
    x = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    expected = centred @ axes / np.sqrt(values)
    found = {(r.vec_id, r.component): r for r in whitening.whitened_embeddings(spark, folder).collect()}
    assert sorted(found) == [(i, c) for i in range(n) for c in range(1, 33)]
    for c in range(1, 33):
        got = np.array([found[i, c].whitened for i in range(n)])
        assert np.allclose(got * np.sign(got @ expected[:, c - 1]), expected[:, c - 1], atol=1e-8)
        assert found[0, c].explained == pytest.approx(values[c - 1] / values.sum(), rel=1e-6)
    assert all(found[i, 1].deviation == sum(int(v) ** 2 for v in n * x[i] - total) for i in range(n))
    assert {r.n for r in found.values()} == {n} and found[0, 1].identity_error < 1e-6
