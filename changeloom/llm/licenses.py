"""Licence notices in texts: short phrases that name a licence, and notices quoted whole or in part.

All notices and phrases form one suffix automaton over words. Walking a text
through it gives, at every word, the longest run of words ending there that
some notice also holds. Long runs that follow each other in the text and in
the same notice are chained, over a few changed or inserted words, into spans
that cover a known share of the notice.

A word is a run of digits, letters a to z (A to Z count as these) and all
characters beyond ASCII. Defined results for odd input: a NULL text has no
words and no licence; long texts are read in blocks, so that memory does not
grow with the number of their words; every row has its own result, whether or
not its id repeats or is missing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.llm.common import table

#: Phrases that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: The notices that licences ask to be put into files, by label.
NOTICES = {
    "mit": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
    "isc": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "bsd": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
        notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
        with the distribution.""",
    "apache": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    "gpl": """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
        even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public
        License for more details.""",
    "mpl": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "cc-by": """
        This work is licensed under the Creative Commons Attribution 4.0 International License. To view a copy of this
        license, visit http://creativecommons.org/licenses/by/4.0/ or send a letter to Creative Commons, PO Box 1866,
        Mountain View, CA 94042, USA.""",
}

#: Shorter runs of shared words are chance and not chained.
LEAST_RUN = 5
#: Words that may lie between two chained runs, in the text and in the notice.
MOST_GAP = 12
#: A notice counts as given from this share of its words on.
LEAST_SHARE = 0.5
#: Texts are split into words in blocks of about this many bytes.
BLOCK = 1 << 20

#: Lower-cases A to Z and makes every other ASCII character that is no digit or letter a blank.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: What ends a word.
BETWEEN_WORDS = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")


def word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """Words of a UTF-8 text, a block at a time; blocks end between words."""
    start = 0
    while start < len(text):
        cut = BETWEEN_WORDS.search(text, start + BLOCK)
        end = cut.start() if cut else len(text)
        yield text[start:end].translate(WORD_BYTES).split()
        start = end


class WordAutomaton:
    """Suffix automaton of several word sequences.

    A state stands for runs of words that end at the same places: the longest
    has ``length`` words, the shortest one more than the longest of ``link``.
    ``ends`` lists those places as (sequence, words up to there).
    """

    def __init__(self, sequences: list[list[bytes]]):
        self.follow: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[list[tuple[int, int]]] = [[]]
        for i, sequence in enumerate(sequences):
            state = 0
            for end, word in enumerate(sequence, 1):
                state = self._extend(state, word)
                self.ends[state].append((i, end))
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.length[s]):
            if self.link[state]:
                self.ends[self.link[state]] += self.ends[state]

    def _add(self, length: int, follow: dict[bytes, int], link: int) -> int:
        self.follow.append(follow)
        self.length.append(length)
        self.link.append(link)
        self.ends.append([])
        return len(self.link) - 1

    def _ending(self, before: int, word: bytes) -> int:
        """The state whose longest run is that of ``before`` and ``word``, split off a longer one if need be."""
        found = self.follow[before][word]
        if self.length[found] == self.length[before] + 1:
            return found
        part = self._add(self.length[before] + 1, dict(self.follow[found]), self.link[found])
        self.link[found] = part
        while before >= 0 and self.follow[before].get(word) == found:
            self.follow[before][word] = part
            before = self.link[before]
        return part

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.follow[state]:
            return self._ending(state, word)
        new = self._add(self.length[state] + 1, {}, 0)
        while state >= 0 and word not in self.follow[state]:
            self.follow[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._ending(state, word)
        return new

    def step(self, state: int, size: int, word: bytes) -> tuple[int, int]:
        """State and length of the longest shared run that ends with ``word``, given those before it."""
        while word not in self.follow[state]:
            if not state:
                return 0, 0
            state = self.link[state]
            size = self.length[state]
        return self.follow[state][word], size + 1


class LicenseScanner:
    """Finds phrases and spans of notices in texts."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str], least_run: int = LEAST_RUN,
                 most_gap: int = MOST_GAP):
        self.labels = [*phrases.values(), *notices]
        sequences = [text.encode().translate(WORD_BYTES).split() for text in [*phrases, *notices.values()]]
        self.sizes = [len(x) for x in sequences]
        self.automaton = WordAutomaton(sequences)
        self.vocabulary = {word for x in sequences for word in x}
        self.n_phrases, self.least_run, self.most_gap = len(phrases), least_run, most_gap
        # Per state, the phrases that its runs end with; its shorter runs may not hold all of the longest phrase.
        self.phrases: list[list[int]] = [[] for _ in self.automaton.link]
        for i, phrase in enumerate(sequences[:len(phrases)]):
            state = 0
            for word in phrase:
                state = self.automaton.follow[state][word]
            self.phrases[state].append(i)
        for state in sorted(range(1, len(self.phrases)), key=self.automaton.length.__getitem__):
            self.phrases[state] = self.phrases[state] + self.phrases[self.automaton.link[state]]

    def scan(self, text: bytes) -> tuple[int, list[dict], list[dict]]:
        """Number of words, phrases as (label, word) and spans as (label, first, end, share)."""
        n_words, state, size, last = 0, 0, 0, -2
        phrases, runs = [], []
        for words in word_blocks(text):
            for at in [i for i, word in enumerate(words) if word in self.vocabulary]:
                place = n_words + at
                if place != last + 1:
                    self._keep(runs, last, state, size)
                    state = size = 0
                before = state, size
                state, size = self.automaton.step(state, size, words[at])
                if size <= before[1]:
                    self._keep(runs, last, *before)
                last = place
                phrases += [{"label": self.labels[i], "word": place + 1 - self.sizes[i]}
                            for i in self.phrases[state] if size >= self.sizes[i]]
            n_words += len(words)
        self._keep(runs, last, state, size)
        return n_words, phrases, self._chains(runs)

    def _keep(self, runs: list[tuple], last: int, state: int, size: int) -> None:
        """Note a run that could not be continued, once for each place in a notice."""
        if size >= self.least_run:
            runs += [(last + 1 - size, last + 1, i, end - size) for i, end in self.automaton.ends[state]
                     if i >= self.n_phrases]

    def _chains(self, runs: list[tuple]) -> list[dict]:
        """The widest chain from each first run on; chained runs follow each other in text and notice."""
        open_chains: dict[int, list[tuple]] = {}
        best: dict[tuple, tuple] = {}
        for start, end, notice, at in sorted(runs):
            near = [x for x in open_chains.get(notice, []) if x[0] + self.most_gap >= start]
            covered, first = end - start, (start, at)
            for before_end, before_at, before_covered, before_first in near:
                # Words that both runs claim count once.
                shared = max(before_end - start, before_at - at, 0)
                if end - start > shared and at - before_at <= self.most_gap and before_covered + end - start - shared > covered:
                    covered, first = before_covered + end - start - shared, before_first
            open_chains[notice] = [*near, (end, at + end - start, covered, first)]
            key = (notice, *first)
            if key not in best or covered > best[key][0]:
                best[key] = (covered, end)
        return [{"label": self.labels[notice], "first": start, "end": end, "share": covered / self.sizes[notice]}
                for (notice, start, _), (covered, end) in sorted(best.items())]


@lru_cache(maxsize=2)
def _scanner(phrases: tuple, notices: tuple) -> LicenseScanner:
    return LicenseScanner(dict(phrases), dict(notices))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None) -> DataFrame:
    """Per row: its id, ``n_words``, the ``phrases`` that name a licence and the ``spans`` of notices.

    Phrases have a label and the number of their first word; spans have a
    label, their first word, the word after their last, and the share of the
    notice that they cover. Words count from 0.
    """
    known = (tuple((PHRASES if phrases is None else phrases).items()),
             tuple((NOTICES if notices is None else notices).items()))
    phrase = pa.struct([("label", pa.string()), ("word", pa.int64())])
    span = pa.struct([("label", pa.string()), ("first", pa.int64()), ("end", pa.int64()), ("share", pa.float64())])
    kinds = [pa.int64(), pa.list_(phrase), pa.list_(span)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(*known)
        for batch in batches:
            found = [scanner.scan(text.as_py()) for text in batch.column(1)]
            columns = zip(*found, strict=True) if found else [[]] * 3
            yield pa.record_batch([batch.column(0), *(pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True))],
                                  ["id", "n_words", "phrases", "spans"])

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, n_words long, "
                                 "phrases array<struct<label:string,word:long>>, "
                                 "spans array<struct<label:string,first:long,end:long,share:double>>"
                            ).withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, folder: str, least_share: float = LEAST_SHARE) -> DataFrame:
    """Licences that each document names or quotes.

    ``base_labels`` come from phrases alone; ``labels`` also from notices of
    which a span covers ``least_share``. ``score`` is the largest share of a
    notice found, and 1 where a phrase names a licence.
    """
    found = scan_licenses(table(spark, folder, "documents"))
    places = F.transform("phrases", lambda x: x["word"])
    named = F.transform("phrases", lambda x: x["label"])
    quoted = F.transform(F.filter("spans", lambda x: x["share"] >= least_share), lambda x: x["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), joined(named).alias("base_labels"),
        joined(F.concat(named, quoted)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(
            F.coalesce(F.array_max(F.transform("spans", lambda x: x["share"])), F.lit(0.0))).alias("score"), "spans")
