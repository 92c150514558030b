"""Spelling variants against a comparison of all pairs."""

import random

from pyspark.sql import functions as F

from changeloom.llm import spelling

random.seed(8)


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def changed(word):
    i, letter = random.randrange(len(word) + 1), random.choice("abcéß")
    return random.choice([word[:i] + letter + word[i:], word[:i] + word[i + 1:], word[:i] + letter + word[i + 1:]])


def made_words():
    words = {"", "a", "é", "ab", "ba", "Éa", "x" * 5000, "x" * 5001, "x" * 4999 + "y", "日本語", "日本"}
    words |= {"".join(random.choice("abcéß") for _ in range(random.randint(1, 9))) for _ in range(150)}
    for _ in range(3):
        words |= {changed(w) for w in words}
    return sorted(words)


def test_equals_a_comparison_of_all_pairs(spark):
    counts = {w: random.choice([1, 2, 2, 9, 20, 100, 200, 1000, 10_000]) for w in made_words()}
    frame = spark.createDataFrame([(w, n, "clash") for w, n in counts.items()], "word string, n int, form string")
    near = {w: [x for x in counts if one_apart(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best is not None and counts[best] >= 10 * counts[w] else None
    for parts in (2, 3, 5):
        found = spelling.spelling_variants(frame, parts=parts).collect()
        assert len(found) == len(counts)
        for r in found:
            root = r.word
            while form[root] is not None:
                root = form[root]
            assert (r.n, r.n_near, r.form, r.root) == (counts[r.word], len(near[r.word]), form[r.word], root)
            assert r.form_n == counts.get(r.form)
    assert sum(f is not None and form[f] is not None for f in form.values()) > 5


def test_words_of_texts(spark):
    texts = [None, "", "Ab éÀB x1yz don't ÀÉ", "Q" * 2_000_000 + " abc", "日本 abc"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    words = F.transform(spelling.letter_runs(F.col("text"), 2), spelling.lower_a_to_z)
    found = [r.words for r in docs.select(words.alias("words")).collect()]
    assert found == [[], [], ["ab", "éÀb", "yz", "don", "ÀÉ"], ["q" * 2_000_000, "abc"], ["abc"]]


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
