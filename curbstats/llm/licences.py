"""Licences in texts, named or quoted, by matching statistics over a suffix automaton.

The automaton holds every run of words of whole licences and of customary notices. As it reads a
document it knows, at each word, the longest run ending there that some of them holds, and where in
it the run stands. Runs that follow each other in the document and in the licence alike are chained,
and the places of the licence that a chain covers decide. Many licences share the wording of a
notice, so the licence's name in it, where it has one, gives the label.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curbstats.llm.exchange import small_batches
from curbstats.llm.words import ALPHANUMERIC, Words, split_words

#: Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Customary notices and opening sentences of public licences.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
               "http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]
#: Names of licences in notices; of names that overlap, the longest counts.
NAMES = {
    "mit": "mit", "apache": "apache", "mozilla public": "mpl", "eclipse public": "epl", "bsd license": "bsd", "isc license": "isc",
    "zlib license": "zlib", "boost software license": "bsl", "general public": "gpl", "lesser general public": "lgpl",
    "library general public": "lgpl", "affero general public": "agpl",
} | {f"{name} {terms}".strip(): f"cc-by{label}" for name, all_terms in {
    "cc by": {"": "", "nc": "-nc", "sa": "-sa", "nd": "-nd", "nc sa": "-nc-sa", "nc nd": "-nc-nd"},
    "creative commons attribution": {
        "": "", "noncommercial": "-nc", "sharealike": "-sa", "noderivatives": "-nd", "noderivs": "-nd", "noncommercial sharealike": "-nc-sa",
        "noncommercial noderivatives": "-nc-nd", "noncommercial noderivs": "-nc-nd"},
}.items() for terms, label in all_terms.items()}
#: Shortest run that counts, words that may lie between two runs, and the share of a notice that makes a label.
RUN, BETWEEN, COVERED = 3, 8, 0.6
#: Shortest run that begins a passage of a whole licence, and words of the licence that make a label.
SEED, PASSAGE = 6, 20

#: Whole licences that are short enough to stand here.
LICENCES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
            "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
            "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
            "this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "
            "\"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
            "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS "
            "BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, "
            "OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED \"AS "
            "IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF "
            "MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL "
            "DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, "
            "NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
]


def licence_texts(folder: str) -> list[tuple[str, str]]:
    """Label and text of each licence file in a folder; GPL-3, for one, has the label gpl. Links to other files are left out."""
    files = sorted(f for f in Path(folder).iterdir() if f.is_file() and not f.is_symlink())
    return [(f.name.split("-")[0].lower(), f.read_text("utf-8", "replace")) for f in files]


class SuffixAutomaton:
    """All runs of words of several texts; `places` of a state tells for each text where its runs end, if they have RUN words."""

    def __init__(self, texts: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.places = [-1], [0], [{}]
        ends = []
        for number, words in enumerate(texts):
            last = 0
            for end, word in enumerate(words, 1):
                last = self._extend(last, word)
                ends.append((last, number, end))
        for state, number, end in ends:
            while self.length[state] >= RUN:
                self.places[state].setdefault(number, []).append(end)
                state = self.link[state]

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.places.append({})
        return len(self.next) - 1

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._whole(last, word)
        new, at = self._state(self.length[last] + 1, {}, 0), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._whole(at, word)
        return new

    def _whole(self, at: int, word: int) -> int:
        """The state after `word` whose longest run is just one word longer than that of `at`."""
        to = self.next[at][word]
        if self.length[to] == self.length[at] + 1:
            return to
        part = self._state(self.length[at] + 1, dict(self.next[to]), self.link[to])
        self.link[to] = part
        while at >= 0 and self.next[at].get(word) == to:
            self.next[at][word] = part
            at = self.link[at]
        return part

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """State and length of the longest known run that ends with `word`."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        return (self.next[state][word], length + 1) if word in self.next[state] else (0, 0)


class Scanner:
    """Finds phrases and notices in the word fingerprints of a text."""

    def __init__(self, licences: tuple[tuple[str, str], ...]) -> None:
        known = [*NOTICES, *LICENCES, *licences]
        self.labels = [label for label, _ in known] + list(PHRASES.values())
        words = split_words(pa.array([text for _, text in known] + list(PHRASES)), ALPHANUMERIC)
        texts = [words.prints[a:b].tolist() for a, b in zip(words.offsets, words.offsets[1:])]
        self.sizes = [len(t) for t in texts]
        self.automaton = SuffixAutomaton(texts)
        self.triples = np.unique(words.sequences(RUN)[0])
        names = split_words(pa.array(list(NAMES)), ALPHANUMERIC)
        self.names = {tuple(names.prints[a:b].tolist()): label for a, b, label in zip(names.offsets, names.offsets[1:], NAMES.values())}
        self.longest = max(map(len, self.names))
        self.named = [bool(self.names_in(np.array(t, np.uint64), 0, len(t))) for t in texts[:len(NOTICES)]]
        self.phrases = {n: np.array(texts[n], np.uint64) for n in range(len(known), len(texts))}

    def phrases_at(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First words and numbers of all phrases in a batch, in order."""
        starts, numbers = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for number, phrase in self.phrases.items():
            at = np.flatnonzero(words.prints[:max(0, len(words.prints) - len(phrase) + 1)] == phrase[0])
            for i, word in enumerate(phrase):
                at = at[words.prints[at + i] == word]
            at = at[words.text_of(at) == words.text_of(at + len(phrase) - 1)]
            starts.append(at)
            numbers.append(np.full(len(at), number))
        order = np.argsort(np.concatenate(starts), kind="stable")
        return np.concatenate(starts)[order], np.concatenate(numbers)[order]

    def runs(self, prints: np.ndarray, known_at: np.ndarray) -> list[tuple[int, int, int]]:
        """Longest runs (start, end, state), read where known runs of RUN words stand."""
        found = []
        apart = np.diff(known_at) > 1
        for begin, end in zip(known_at[np.append(True, apart)].tolist(), (known_at[np.append(apart, True)] + RUN).tolist()):
            state = length = 0
            for i, word in enumerate(prints[begin:end].tolist(), begin):
                before = state, length
                state, length = self.automaton.step(state, length, word)
                if length <= before[1] and before[1] >= RUN:
                    found.append((i - before[1], i, before[0]))
            if length >= RUN:
                found.append((end - length, end, state))
        return found

    def names_in(self, prints: np.ndarray, start: int, end: int) -> list[str]:
        """Labels of the names that stand in a span, begin just before it or go on from its last word."""
        first, labels, done = max(0, start - 1), [], 0
        words = prints[first:end + self.longest].tolist()
        for i in range(end + 1 - first):
            sizes = [n for n in range(self.longest, 0, -1) if i + n <= len(words) and tuple(words[i:i + n]) in self.names]
            if sizes and i + sizes[0] > done:
                labels.append(self.names[tuple(words[i:i + sizes[0]])])
                done = i + sizes[0]
        return labels

    def label(self, notice: int, prints: np.ndarray, start: int, end: int) -> str | None:
        """The licence that a quoted notice is about; None if the notice has a name, but the quotation has none."""
        if not self.named[notice]:
            return self.labels[notice]
        names = self.names_in(prints, start, end)
        return self.labels[notice] if self.labels[notice] in names else next(iter(names), None)

    def spans(self, found: list, prints: np.ndarray) -> list[tuple[int, int, str, float]]:
        """Quoted notices and passages of licences: first word, word after the last, label, share."""
        chains: dict[int, list[list[int]]] = {}  # first word, word after the last, places covered, last of them
        for start, end, state in sorted(found):
            for text, places in self.automaton.places[state].items():
                own, goes_on = chains.setdefault(text, []), False
                for chain in reversed(own):
                    if start - chain[1] > BETWEEN:
                        break
                    at = bisect_right(places, chain[3])
                    if at < len(places) and places[at] - (end - start) - chain[3] <= BETWEEN:
                        covered = min(end - start, places[at] - chain[3])
                        chain[1:] = max(end, chain[1]), chain[2] + covered, places[at]
                        goes_on = True
                if not goes_on and (text < len(NOTICES) or end - start >= SEED):
                    own += [[start, end, end - start, place] for place in places]
        notices = {(a, b, label, covered / self.sizes[n]) for n, own in chains.items() if n < len(NOTICES) for a, b, covered, _ in own
                   if covered >= COVERED * self.sizes[n] and (label := self.label(n, prints, a, b))}
        passages = sorted(((covered, a, b, self.labels[n]) for n, own in chains.items() if n >= len(NOTICES)
                           for a, b, covered, _ in own if covered >= PASSAGE), reverse=True)
        kept: list[tuple[int, int, int, str]] = []
        for covered, a, b, label in passages:  # of passages that overlap, the licence that has most of it; all if they are equal
            if all(b <= x or a >= y or (covered == most and (a, b) == (x, y)) for most, x, y, _ in kept):
                kept.append((covered, a, b, label))
        return sorted(notices | {(a, b, label, min(1.0, covered / (b - a))) for covered, a, b, label in kept})


@lru_cache(1)
def _scanner(licences: tuple[tuple[str, str], ...]) -> Scanner:
    """One scanner for all tasks of a worker."""
    return Scanner(licences)


def find_licences(docs: DataFrame, licences: Iterable[tuple[str, str]] = ()) -> DataFrame:
    """Licences that each document names or quotes.

    Needs doc_id and text; further columns are left out. `licences` are labels and whole texts, as
    of licence_texts(), besides LICENCES. Words are runs of letters and digits, A-Z count as a-z; a
    null text has none. Returns one row for each input row: doc_id, n_words, phrases (structs of the
    first word and label of each phrase), notices (structs start, end, label and share) and score (the
    largest share; a phrase alone counts as one half, and 0 means that there is neither). The share
    is that of a short notice that stands in the document, or, for a passage of PASSAGE words or more
    from a whole licence, that of the passage's words which are the licence's. A passage that several
    licences share has the labels of all.
    """
    texts = tuple(licences)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(texts)
        for batch in small_batches(batches, "text"):
            words = split_words(batch["text"], ALPHANUMERIC)
            runs, at = words.sequences(RUN)
            at = at[np.append(scanner.triples, np.uint64(0))[np.searchsorted(scanner.triples, runs)] == runs]
            cuts = np.searchsorted(at, words.offsets)
            phrases, notices = [[] for _ in range(words.texts)], [[] for _ in range(words.texts)]
            starts, numbers = scanner.phrases_at(words)
            for i, start, number in zip(words.text_of(starts).tolist(), starts.tolist(), numbers.tolist()):
                phrases[i].append({"start": start - int(words.offsets[i]), "label": scanner.labels[number]})
            for i in np.flatnonzero(np.diff(cuts)):
                a, b = words.offsets[i], words.offsets[i + 1]
                found = scanner.runs(words.prints[a:b], at[cuts[i]:cuts[i + 1]] - a)
                notices[i] = [dict(zip(("start", "end", "label", "share"), x)) for x in scanner.spans(found, words.prints[a:b])]
            score = [max([0.5 * bool(p), *(x["share"] for x in n)]) for p, n in zip(phrases, notices)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(words.counts, pa.int64()), pa.array(phrases, pa.list_(pa.struct([("start", pa.int64()), ("label", pa.string())]))),
                 pa.array(notices, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("share", pa.float64())]))),
                 pa.array(score, pa.float64())], ["doc_id", "n_words", "phrases", "notices", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_words long, phrases array<struct<start:long,label:string>>, "
              "notices array<struct<start:long,end:long,label:string,share:double>>, score double")
