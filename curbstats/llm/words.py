"""Words and word sequences of whole Arrow columns as 64-bit fingerprints.

Everything works on the UTF-8 bytes of a batch at once, so no Python string is made for a word.
Equal words have equal fingerprints; unequal ones differ but for one case in about 2**64.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes handled at a time: bounds the temporary arrays, however long a text is.
SLICE = 1 << 19

_BYTES = np.arange(256)
#: Words are all that stands between ASCII white space.
BETWEEN_SPACES = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Words of letters and digits; every character beyond ASCII counts as a letter.
ALPHANUMERIC = (((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
                | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80))

_BASE = 0x9E3779B97F4A7C15 | 1
_SEQUENCE = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads each value's information over all 64 bits; one to one."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2 and so on, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, 2 * SLICE)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), 2 * SLICE)
_LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))


def _values(word_bytes: np.ndarray, fold: bool) -> np.ndarray:
    table = _LETTERS.copy()
    if fold:
        table[0x41:0x5B] = table[0x61:0x7B]
    table[~word_bytes] = 0
    return table


@dataclass
class Words:
    """Words of several texts; text i has the words offsets[i] to offsets[i + 1]."""

    offsets: np.ndarray
    prints: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def sequences(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of all runs of n words within one text, and the word each starts at."""
        starts = np.flatnonzero(self._room(n))
        return sequence_prints(self.prints, n)[starts], starts

    def _room(self, n: int) -> np.ndarray:
        left = np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.prints))
        return left >= n

    def text_of(self, words: np.ndarray) -> np.ndarray:
        """The text that each word, given by its index, belongs to."""
        return np.searchsorted(self.offsets, words, side="right") - 1


def sequence_prints(prints: np.ndarray, n: int) -> np.ndarray:
    """Fingerprint of the n words from each place on; places without n words left hold noise."""
    total, length = np.zeros(len(prints), np.uint64), 0
    part, size = prints, 1
    while True:  # n as a sum of powers of two, each from the doubled part before
        if n & size:
            total[:len(prints) - length] += part[length:] * np.uint64(pow(_SEQUENCE, length, 1 << 64))
            length += size
        if length == n or size >= len(prints):
            return mix(total)
        doubled = part.copy()
        doubled[:-size] += part[size:] * np.uint64(pow(_SEQUENCE, size, 1 << 64))
        part, size = doubled, 2 * size


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column, and where each text begins and ends in them; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0 or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray = BETWEEN_SPACES, fold: bool = True) -> Words:
    """Words of every text: longest runs of the given bytes. fold: A-Z count as a-z."""
    data, offsets = text_bytes(texts)
    values = _values(word_bytes, fold)
    starts, ends, prints = [], [], []
    at = 0
    while at < len(data):
        to = _cut(data, word_bytes, at + SLICE)
        piece = data[at:to]
        inside = word_bytes[piece]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        texts_here = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, to)] - at
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        last[texts_here[texts_here > 0] - 1] |= inside[texts_here[texts_here > 0] - 1]
        first[texts_here] |= inside[texts_here]
        begin = np.flatnonzero(first)
        if len(begin):
            here = np.take(values, piece)
            here *= _POWERS[:len(piece)] if len(piece) <= len(_POWERS) else _powers(_BASE, len(piece))
            total = np.add.reduceat(here, begin)
            total *= (_INVERSE if len(piece) <= len(_INVERSE)
                      else _powers(pow(_BASE, -1, 1 << 64), len(piece)))[begin]
            prints.append(mix(total))
            starts.append(begin + at)
            ends.append(np.flatnonzero(last) + at + 1)
        at = to
    joined = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    starts = joined(starts, np.int64)
    return Words(np.searchsorted(starts, offsets), joined(prints, np.uint64), starts, joined(ends, np.int64), data)


def _cut(data: np.ndarray, word_bytes: np.ndarray, at: int) -> int:
    """The first place from `at` on that lies between words."""
    while at < len(data):
        gap = np.flatnonzero(~word_bytes[data[at:at + 4096]])
        if len(gap):
            return at + int(gap[0])
        at += 4096
    return len(data)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in order, and how often each occurs."""
    ordered = np.sort(values)
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(ordered)), bool), ordered[1:] != ordered[:-1]]))
    return ordered[first], np.diff(np.append(first, len(ordered)))


def text_prints(*columns: np.ndarray) -> np.ndarray:
    """One fingerprint for each row of several 64-bit columns."""
    out = np.zeros(len(columns[0]), np.uint64)
    for c in columns:
        out = mix(out * np.uint64(_SEQUENCE) + c.astype(np.uint64))
    return out
