"""Line deduplication against a comparison of all pairs of lines."""

import random
import re

from changeloom.llm import lines

random.seed(11)


def words(line):
    return re.findall(r"[^\x20\x09-\x0D]+", line)


def close(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def changed(line):
    found = line.split(" ")
    i = random.randrange(len(found))
    found[i:i + random.randint(0, 1)] = random.choice([[], ["new"], ["x"]])
    return " ".join(found)


def test_equals_a_comparison_of_all_pairs(spark):
    base = [" ".join(random.choice("abcdef") * random.randint(1, 2) for _ in range(random.randint(1, 9))) for _ in range(60)]
    base += ["the same line in most of the texts"] * 20 + ["", " \t", "日本 語 の 行 です よ", "one two  three\tfour five"]
    texts = {-5 + 3 * i: "\n".join(random.choice([str, changed])(random.choice(base)) for _ in range(random.randint(0, 9))) for i in range(60)}
    texts[1000], texts[1001] = None, "word " * 100_000 + "\n" + "word " * 99_999
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, line_no int")
    found = {(r.doc_id, r.line_no): r.near for r in lines.repeated_lines(docs).collect()}
    every = [(doc, k, line) for doc, t in sorted(texts.items()) for k, line in enumerate((t or "").split("\n")) if words(line)]
    expected = {}
    for i, (doc, k, line) in enumerate(every):
        mine = words(line)
        if any(line == other for _, _, other in every[:i]):
            expected[doc, k] = False
        elif len(mine) >= 5 and any(len(words(o)) >= 5 and close(mine, words(o)) for _, _, o in every[:i]):
            expected[doc, k] = True
    assert found == expected and sum(expected.values()) > 10
