"""Text operators on crowded groups, large files and input that needs care."""

import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from changeloom.llm import mixture, shards, simhash, substrings, toolcalls, warc

LONG = " ".join(f"word{i}" for i in range(60))


def test_a_text_that_spells_out_an_id_and_a_text_is_no_copy_of_that_row(spark):
    docs = spark.createDataFrame([(7, LONG), (None, f"7\n{LONG}"), (None, f"#7\n{LONG}"), (8, LONG)], "doc_id long, text string")
    found = substrings.remove_repeated_passages(docs, "doc_id", "text").collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found) == [(0, 61, 0), (0, 61, 0), (7, 60, 0), (8, 60, 60)]


def test_rows_with_maps_are_sharded(spark):
    rows = spark.createDataFrame([(1, {"a": 1}), (1, {"a": 2}), (2, None)], "doc_id long, more map<string,int>").withColumn(
        "json", F.parse_json(F.lit("[1]")))
    found = shards.assign_shards(rows, "doc_id", [1.0]).collect()
    assert sorted(r.slot for r in found) == [0, 1, 2] and [r.more for r in found if r.doc_id == 2] == [None]


def test_whole_numbers_are_integers_however_they_are_written(spark):
    cases = {"5": True, "5.0": True, "1e3": True, "12345678901234567890": True, "-0.0": True, "5.5": False, "15e-1": False, '"5"': False, "true": False}
    rows = spark.createDataFrame([(x, f'{{"n":{x}}}') for x in cases], "value string, arguments string")
    fault = toolcalls.argument_fault(F.lit("f"), F.col("arguments"), {"f": {"properties": {"n": {"type": "integer"}}}})
    assert {r.value: r.fault is None for r in rows.select("value", fault.alias("fault")).collect()} == cases


def test_limits_that_no_mixture_meets_are_errors(spark):
    totals = spark.createDataFrame([("a", 900), ("b", 100)], "source string, n_words long").cache()
    for limits in ({"most_passes": 2.0, "budget": 10_000}, {"entropy": 0.1}):
        with pytest.raises(ValueError, match="natural mixture"):
            mixture.plan_mixture(totals, **limits)
    passes = {r.source: r.passes for r in mixture.plan_mixture(totals, most_passes=2.0, budget=1500).collect()}
    assert passes["b"] == pytest.approx(2.0, abs=1e-3) and passes["a"] * 900 + passes["b"] * 100 == pytest.approx(1500)


@pytest.mark.parametrize("piece", [1, 7, 64, 1000])
def test_record_starts_are_found_however_a_file_is_cut(piece):
    # Made-up records; the second one has a record in its payload.
    bodies = [b"abc", b"WARC/1.1\r\nContent-Length: 1\r\n\r\nx\r\n\r\n", b"", b"WARC/1.0\r\nno blank line", b"\r\n\r\n" * 9]
    records = [b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (len(b), b) for b in bodies]
    data = b"".join(records)
    starts, following, size = warc.candidates(io.BytesIO(data), piece)
    true = warc.reachable(starts, following)
    ends = [sum(map(len, records[:i + 1])) for i in range(len(records))]
    assert size == len(data) and following[true].tolist() == ends and len(starts) > len(records)


def test_long_pages_and_many_copies_are_read_back(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 1 << 20)
    pages = spark.range(40).select(F.col("id"), F.lit("u").alias("url"), F.when(
        F.col("id") % 2 == 0, "same page").otherwise(F.concat(F.col("id").cast("string"), F.repeat(F.lit("long "), 100_000))).alias("html"))
    path = str(tmp_path / "w")
    warc.write_archives(pages, path, "id", "url", "html")
    assert max(len(gzip.decompress(f.read_bytes())) for f in (tmp_path / "w").glob("*.gz")) < 5 << 20
    found = {int(r.record_id): (r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_archives(spark, path).drop("payload").collect()}
    assert found == {i: ("response", None, 500_000 + len(str(i))) if i % 2 else ("revisit" if i else "response", "0" if i else None, 9) for i in range(40)}


def test_crowded_buckets_keep_every_link(spark):
    draw = random.Random(3)
    prints = {draw.getrandbits(64) for _ in range(40)}
    for value in list(prints) * 6:
        prints.add(value ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(1, 6))))
    prints = sorted(prints)
    values = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)], "fingerprint long, node long")

    def groups(edges):
        label = list(range(len(prints)))
        for _ in prints:
            before = list(label)
            for a, b in edges:
                label[a] = label[b] = min(label[a], label[b])
            if label == before:
                return label

    wanted = groups([(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4])
    masks = [sum(1 << b for b in range(k, 64, 5)) for k in range(5)]
    for crowded in (10**6, 1):
        assert groups([(r.a, r.b) for r in simhash.near_links(values, masks, 4, crowded).collect()]) == wanted
