"""Packing tokenised documents into training sequences of one length.

Documents are dealt into random groups, each small enough for one task. In a group, whole
sequences are cut from long documents, and what is left of each document is placed first-fit
decreasing: a tournament tree over the free room of all sequences finds the first one with enough
room. The emptiest sequences are then cut up to fill the gaps in the others, and the last one is
cut into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstats.llm.exchange import block_count, small_batches
from curbstats.llm.words import split_words

LENGTH = 2048
#: Words whose ids a Python worker keeps at hand.
REMEMBERED = 1 << 20
#: New words that are encoded as one text, which takes a third less time than one by one.
TOGETHER = 64


class WordTokenizer:
    """Ids of whole texts under a tokenizer that never joins what white space parts.

    Each different word is encoded once and then looked up by its fingerprint. New words are joined
    by spaces and encoded together; where an id's text begins tells which word it belongs to.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.encode = Tokenizer.from_file(path).encode_batch
        self._forget()

    def _forget(self) -> None:
        self.prints, self.at, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, words: list[str], prints: np.ndarray, where: np.ndarray) -> None:
        """Adds words with ascending fingerprints, each at its place among the known ones."""
        texts = [" ".join(words[i:i + TOGETHER]) for i in range(0, len(words), TOGETHER)]
        new = self.encode(texts, add_special_tokens=False)
        # Places in all texts, as if these were joined by spaces too.
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        before = np.append(0, ends[TOGETHER - 1::TOGETHER])[:len(new)]
        count = np.fromiter((len(e) for e in new), np.int64, len(new))
        begins = np.fromiter((a for e in new for a, _ in e.offsets), np.int64, count.sum()) + np.repeat(before, count)
        sizes = np.bincount(np.searchsorted(ends, begins, side="right"), minlength=len(words))
        at = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(e.ids for e in new), np.uint32, count.sum())])
        self.prints, self.at, self.sizes = (np.insert(known, where, more) for known, more in (
            (self.prints, prints), (self.at, at), (self.sizes, sizes)))

    def __call__(self, texts: pa.Array, end: int) -> list[np.ndarray]:
        """The ids of each text, closed by the id `end`."""
        words = split_words(texts, fold=False)
        order = np.argsort(words.prints)
        ordered = words.prints[order]
        first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])
        wanted = ordered[first]
        if len(self.prints) > REMEMBERED:
            self._forget()
        where = np.searchsorted(self.prints, wanted)
        missing = np.append(self.prints, np.uint64(0))[where] != wanted
        missing |= where == len(self.prints)
        if missing.any():
            some = order[first[missing]]
            data = words.data.tobytes()
            self._learn([data[a:b].decode() for a, b in zip(words.starts[some].tolist(), words.ends[some].tolist())],
                        wanted[missing], where[missing])
            where = np.searchsorted(self.prints, wanted)
        word = np.empty(len(order), np.int64)
        word[order] = np.repeat(where, np.diff(np.append(first, len(ordered))))
        sizes = self.sizes[word]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.at[word] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
        cuts = np.concatenate([[0], ends])[words.offsets]
        return [np.append(ids[a:b], np.uint32(end)) for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def shared_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python process: a worker's later tasks find the words of its earlier ones."""
    return WordTokenizer(path)


def tokenized(docs: DataFrame, tokenizer: str, end: int = 1) -> DataFrame:
    """doc_id and ids of each whole text: 32-bit little-endian numbers, closed by the id `end`."""
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = shared_tokenizer(tokenizer)
        for batch in small_batches(batches, "text"):
            ids = [x.astype("<u4").tobytes() for x in ids_of(batch["text"], end)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, groups: int | None = None) -> DataFrame:
    """Every document's ids, cut into pieces and placed in sequences of at most `length` ids.

    Needs doc_id and text; further columns are left out; a null text is empty and so only has the
    closing id. Returns one row for each piece: doc_id, start (the document's ids before it),
    length, doc_tokens (all ids of the document), sequence_id, offset (the ids before it in the
    sequence) and ids (32-bit little-endian numbers). Equal rows are packed as separate documents.

    tokenizer: file of a tokenizer that drops white space. groups: independently packed groups;
    they follow the size of all texts unless given. length: a power of two.
    """
    groups = groups or block_count(docs)
    tokens = tokenized(docs, tokenizer)
    dealt = tokens.withColumn("group", F.pmod(F.xxhash64("doc_id", "ids"), F.lit(groups)).cast("int"))

    def place(table: pa.Table) -> pa.Table:
        ids = [x.as_buffer() for x in table["ids"]]
        sizes = np.array([x.size // 4 for x in ids])
        doc, start, size, sequence, offset = np.array(placed(sizes, length), np.int64).T
        doc_id, group = table["doc_id"].combine_chunks(), table["group"][0].as_py()
        return pa.table({
            "doc_id": doc_id.take(pa.array(doc)), "start": start, "length": size, "doc_tokens": sizes[doc].astype(np.int64),
            "sequence_id": (group << 32) + sequence, "offset": offset,
            "ids": pa.array([ids[d][4 * s:4 * (s + n)].to_pybytes() for d, s, n in zip(doc, start, size)], pa.binary())})

    return dealt.groupBy("group").applyInArrow(
        place, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def placed(sizes: np.ndarray, length: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, size, sequence, offset) that hold documents of the given sizes."""
    full = [[(d, s, length)] for d, n in enumerate(sizes.tolist()) for s in range(0, n - length + 1, length)]
    rests = sorted(((n % length, d) for d, n in enumerate(sizes.tolist()) if n % length), key=lambda x: (-x[0], x[1]))
    leaves = 1 << max(0, len(rests) - 1).bit_length()
    room = [length] * (2 * leaves)  # of each sequence from `leaves` on; above, the largest room below a node
    sequences: list[list[tuple[int, int, int]]] = [[] for _ in rests]
    for n, d in rests:
        at = 1
        while at < leaves:
            at *= 2
            at += room[at] < n
        sequences[at - leaves].append((d, int(sizes[d]) - n, n))
        room[at] -= n
        while at > 1:
            at //= 2
            room[at] = max(room[2 * at], room[2 * at + 1])
    return [(d, s, n, i, offset) for i, pieces in enumerate(full + _filled([x for x in sequences if x], length))
            for (d, s, n), offset in zip(pieces, np.cumsum([0, *(p[2] for p in pieces)]).tolist())]


def _filled(sequences: list[list[tuple[int, int, int]]], length: int) -> list[list[tuple[int, int, int]]]:
    """Cuts up the emptiest sequences to fill the others; the last one ends in powers of two."""
    held = lambda pieces: sum(p[2] for p in pieces)
    sequences = sorted(sequences, key=held, reverse=True)
    at = 0
    while at < len(sequences) - 1:
        gap = length - held(sequences[at])
        while gap and at < len(sequences) - 1:
            d, s, n = sequences[-1].pop()
            used = min(n, gap)
            sequences[at].append((d, s + n - used, used))
            gap -= used
            if n > used:
                sequences[-1].append((d, s, n - used))
            elif not sequences[-1]:
                sequences.pop()
        at += gap == 0
    if not sequences:
        return []
    rest, sizes = sequences.pop(), []
    left = held(rest)
    while left:
        sizes.append(1 << (left.bit_length() - 1))
        left -= sizes[-1]
    for room in sizes:
        part = []
        while room:
            d, s, n = rest.pop(0)
            part.append((d, s, min(n, room)))
            if n > room:
                rest.insert(0, (d, s + room, n - room))
            room -= part[-1][2]
        sequences.append(part)
    return sequences
