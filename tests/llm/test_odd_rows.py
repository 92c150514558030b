"""Text operators on rows with missing and repeated ids."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from changeloom.llm import bpe, contents, lines, mixture, quality, shards, simhash, substrings, toolcalls, warc

TEXT = " ".join(f"word{i}" for i in range(70))
OTHER = " ".join(f"other{i}" for i in range(70))
ROWS = [(None, TEXT), (None, TEXT), (None, None), (1, TEXT), (1, TEXT), (2, TEXT + " more"), (3, OTHER), (3, OTHER + " end"), (4, None)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, None, None, 7, "x") for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, shard int, n_words string").cache()


@pytest.mark.parametrize("operator", [
    quality.build_ledger, lambda d: substrings.remove_repeated_passages(d, "doc_id", "text"),
    lambda d: shards.assign_shards(d, "doc_id", [1.0, 1.0]), bpe.encode_documents, simhash.near_duplicates,
    lambda d: contents.duplicate_groups(d, "doc_id", "text")])
def test_every_row_has_a_result(docs, operator):
    assert len(operator(docs).collect()) == len(ROWS)


def test_rows_without_an_id_stay_whole(docs):
    found = substrings.remove_repeated_passages(docs, "doc_id", "text").collect()
    assert sorted(r.n_removed for r in found if r.doc_id is None) == [0, 0, 0]
    assert [r.n_removed for r in found if r.doc_id == 2] == [70]
    assert [r.n_removed for r in found if r.doc_id == 1] == [0, 0]
    assert lines.remove_repeated_lines(docs).where("doc_id IS NULL").count() == 3
    assert simhash.keep_one_per_group(docs).where("doc_id IS NULL").count() == 3


def test_no_document_is_lost_from_a_mixture(docs):
    assert mixture.mix_documents(docs).columns == docs.columns
    assert mixture.mix_documents(docs).count() >= len(ROWS)


def test_pages_without_an_id_are_read_back(spark, docs, tmp_path):
    path = str(tmp_path / "w")
    warc.write_archives(docs, path, "doc_id", "lang", "text")
    found = warc.read_archives(spark, path).collect()
    assert len(found) == len(ROWS) and {r.record_type for r in found if r.record_id is None} == {"response"}


def test_calls_without_ids_or_turns_keep_their_rows(spark):
    # Made-up chat turns.
    messages = spark.createDataFrame([(None, None, None, None), (1, 0, "user", "")], "conv_id long, turn long, role string, text string")
    calls = spark.createDataFrame([(None, None, None, None, None, None), (1, None, "a", "f", "not json", "a")],
                                  "conv_id long, turn long, call_id string, name string, arguments string, after string")
    results = spark.createDataFrame([(None, None, None, None), (1, 1, "a", "r"), (1, 1, "a", "r")], "conv_id long, turn long, call_id string, text string")
    found = toolcalls.link_tool_calls(messages, calls, results, {"f": {"properties": {}}}).collect()
    assert sorted((r.part, r.conv_id is None) for r in found if r.part != "result") == [
        ("call", False), ("call", True), ("message", False), ("message", True)]
    assert len([r for r in found if r.part == "result" and r.conv_id]) == 2


def test_pipeline_stages_take_odd_rows_and_empty_tables(spark, docs):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").columns == docs.columns, name
        assert stage(spark, docs.where(F.lit(False)), "").count() == 0, name
