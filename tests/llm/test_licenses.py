"""Licence scans against a plain search for phrases and runs of words."""

import random
import re

from changeloom.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
A_TO_Z = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
MIT, GPL = (" ".join(licenses.NOTICES[x].split()) for x in ("mit", "gpl"))
TEXTS = [
    None, "", " \t", "mit", "MIT license", "Released under the MIT License, the MIT-License.", "cc by cc by", "submit license",
    "É CC BY-NC 4.0; gnu general public apache License", "gnu general public license" * 2, MIT, MIT.replace("free of charge", "free"),
    "x " + GPL + " and more " + MIT[:200], "mit " * 5 + "license", "word " * 300_000 + "apache license", "a" * 3_000_000 + " mit license",
    "日本 mit license\n" * 3,
]


def words(text):
    return WORD.findall((text or "").translate(A_TO_Z))


def test_places_of_phrases_equal_a_plain_search(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "mit license", ""), (4, "mit license", "")],
                                 "doc_id long, text string, n_words string")
    found = licenses.scan_licenses(docs).collect()
    assert len(found) == len(TEXTS) + 2 and sum(r.doc_id == 4 for r in found) == 2
    for row in (r for r in found if r.doc_id not in (None, 4)):
        w = words(TEXTS[row.doc_id])
        places = [(label, k) for phrase, label in licenses.PHRASES.items() for k in range(len(w))
                  if w[k:k + len(phrase.split())] == phrase.split()]
        assert row.n_words == len(w)
        assert sorted((x.label, x.word) for x in row.phrases) == sorted(places)


def test_automaton_knows_the_longest_shared_run():
    random.seed(3)
    draw = lambda n: [random.choice([b"a", b"b", b"c"]) for _ in range(n)]
    sequences = [draw(random.randint(1, 30)) for _ in range(6)]
    automaton = licenses.WordAutomaton(sequences)
    text, state, size = draw(400), 0, 0
    for at, word in enumerate(text):
        state, size = automaton.step(state, size, word)
        run = next(n for n in range(at + 1, -1, -1) if any(
            text[at + 1 - n:at + 1] == s[k:k + n] for s in sequences for k in range(len(s) - n + 1)))
        assert size == run
        assert run == 0 or set(automaton.ends[state]) == {
            (i, k + run) for i, s in enumerate(sequences) for k in range(len(s) - run + 1) if s[k:k + run] == text[at + 1 - run:at + 1]}


def test_notices_are_found_whole_changed_and_cut():
    scanner = licenses.LicenseScanner(licenses.PHRASES, licenses.NOTICES)
    best = lambda text: max(((x["share"], x["label"]) for x in scanner.scan(text.encode())[2]), default=(0, None))
    assert best(MIT) == (1.0, "mit") and best(GPL.upper()) == (1.0, "gpl")
    changed = MIT.replace("deal in the Software", "deal with this Software").replace("publish, ", "")
    share, label = best("before it " + changed + " after it")
    assert label == "mit" and 0.9 < share < 1
    half = " ".join(MIT.split()[:40])
    assert 0.3 < best(half)[0] < 0.6
    spans = scanner.scan((MIT + " " + MIT).encode())[2]
    assert [x["share"] for x in spans if x["share"] == 1] == [1, 1]
    assert best("a letter to the editor of the paper about the software of the bank")[0] == 0


def test_documents_table(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in licenses.document_licenses(spark, str(tmp_path)).collect()}
    assert (found[5].n_base, found[5].first_word, found[5].last_word, found[5].base_labels, found[5].score) == (2, 3, 6, "mit", 1.0)
    assert (found[0].n_words, found[0].n_base, found[0].first_word, found[0].labels, found[0].score) == (0, 0, None, "", 0.0)
    assert (found[10].base_labels, found[10].labels) == ("", "mit")
    assert found[12].labels == "gpl"


def test_empty_table(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
