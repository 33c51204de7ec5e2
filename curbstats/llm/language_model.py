"""Log-probabilities of texts under an interpolated modified Kneser-Ney bigram model.

Spark counts the word pairs: each task merges equal pairs before they are sent, and a frequent
word's pairs are spread over many tasks. The counts are written as sorted arrays of fingerprints in
a folder that all executors share. Tasks that score map these files into memory, so that a model
may be larger than the memory of a worker, and workers of one machine share its pages.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from curbstats.llm.exchange import binary_rows, block_count, shared_folder, small_batches
from curbstats.llm.words import mix, split_words

#: Fingerprints of what stands before a text's first word and after its last one.
BEGIN, END = np.uint64(1), np.uint64(2)
#: Pairs a task merges before it sends them on.
MERGED = 1 << 22
#: Type and number of the values that each kind of key has.
TABLES = {"pairs": (np.float32, 1), "contexts": (np.float32, 4), "words": (np.float64, 2)}

_EVERY_OTHER_BIT = np.array([sum((n >> b & 1) << 2 * b for b in range(8)) for n in range(256)], np.uint64)


@dataclass
class Model:
    """Where the counts are, and the totals and discounts that turn them into probabilities."""

    folder: str
    ranges: int
    tokens: int
    vocabulary: int
    pairs: int
    discounts: np.ndarray  # by how often a pair was seen: 0, once, twice, more often
    word_discounts: np.ndarray  # by how many words a word was seen after
    unseen: float  # probability of a word that isn't in the vocabulary


def train(docs: DataFrame, ranges: int | None = None) -> Model:
    """Counts all documents. Needs a text column; null texts are empty, and each text has one end token.

    Words stand between ASCII white space, A-Z count as a-z. ranges: parts of the model, each to
    fit a task; they follow the size of all texts unless given.
    """
    ranges = ranges or block_count(docs)
    folder = f"{shared_folder(docs.sparkSession)}/models/{uuid.uuid4().hex}"

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in small_batches(batches, "text"):
            before, words, _ = _tokens(batch["text"])
            held.append((before, words))
            size += len(words)
            if size > MERGED:
                yield _sent(held, ranges)
                size = 0
        if held:
            yield _sent(held, ranges)

    def merge(table: pa.Table) -> pa.Table:
        at = table["range"][0].as_py()
        sizes = np.concatenate(binary_rows(table["sizes"], np.uint32))
        before = np.repeat(np.concatenate(binary_rows(table["before"], np.uint64)), sizes)
        words, counts = (np.concatenate(binary_rows(table[c], kind)) for c, kind in (("words", np.uint64), ("counts", np.uint32)))
        keys, first, (total,) = _summed(_pair(before, words), counts)
        before, words = before[first], words[first]
        _write(folder, "pairs", at, keys, total.astype(np.float32)[:, None])
        contexts, _, followed = _summed(before, total, total == 1, total == 2, total > 2)
        names, _, (seen, after) = _summed(words, total, np.ones(len(words)))
        cuts, often = _cuts(names, ranges), [int((total == n).sum()) for n in range(1, 5)]
        return pa.table({"range": pa.array(np.arange(ranges), pa.int32()), "words": _blobs(names, cuts), "seen": _blobs(seen.astype(np.uint64), cuts),
                         "after": _blobs(after.astype(np.uint32), cuts), "contexts": _blobs(contexts, _cuts(contexts, ranges)),
                         "followed": _blobs(np.stack(followed, 1).astype(np.uint64), _cuts(contexts, ranges)),
                         "often": pa.array([often] + [[0] * 4] * (ranges - 1), pa.list_(pa.int64()))})

    def name(table: pa.Table) -> pa.Table:
        columns = [np.concatenate(binary_rows(table[c], kind)) for c, kind in (("words", np.uint64), ("seen", np.uint64), ("after", np.uint32))]
        words, _, (seen, after) = _summed(*columns)
        contexts, followed = (np.concatenate(binary_rows(table[c], np.uint64)) for c in ("contexts", "followed"))
        contexts, _, sums = _summed(contexts, *followed.reshape(-1, 4).T)
        at = table["range"][0].as_py()
        _write(folder, "words", at, words, np.stack([seen, after], 1).astype(np.float64))
        _write(folder, "contexts", at, contexts, np.stack(sums, 1).astype(np.float32))
        often = np.sum(table["often"].to_pylist(), 0).tolist()
        return pa.table({"totals": pa.array([[int(seen.sum()), len(words), int(after.sum()), *often,
                                              *(int((after == n).sum()) for n in range(1, 5))]], pa.list_(pa.int64()))})

    rows = (docs.select("text").mapInArrow(count, "range int, before binary, sizes binary, words binary, counts binary")
            .groupBy("range").applyInArrow(merge, "range int, words binary, seen binary, after binary, contexts binary, followed binary, often array<long>")
            .groupBy("range").applyInArrow(name, "totals array<long>").collect())
    tokens, vocabulary, pairs, *often = np.sum([r.totals for r in rows] or [[0] * 11], 0).tolist()
    own, lower = _discounts(often[:4]), _discounts(often[4:])
    more = vocabulary - often[4] - often[5]
    left = (lower[1:] @ [often[4], often[5], more]) / pairs if pairs else 1.0
    return Model(folder, ranges, tokens, vocabulary, pairs, own, lower, left / (vocabulary + 1))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """The log10 probability of every text: doc_id, n_tokens, n_known, base_score, score.

    Needs doc_id and text; further columns are left out; a null text is empty. n_known counts the
    tokens of the model's vocabulary. base_score is that of single words with one added to each count.
    Perplexity is 10 ** (-score / n_tokens).
    """
    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with tempfile.TemporaryDirectory() as own:
            counts = _Counts(model, own)
            for batch in small_batches(batches, "text"):
                before, words, cuts = _tokens(batch["text"])
                seen, chance = counts.chances(before, words)
                base = np.log10((seen + 1) / (model.tokens + model.vocabulary + 1))
                sums = [np.add.reduceat(x, cuts[:-1]) for x in ((seen > 0).astype(np.int64), base, np.log10(chance))]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(cuts), pa.int64()), *map(pa.array, sums)],
                                                 ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.select("doc_id", "text").mapInArrow(rate, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The token before each token, the tokens, and where each text's tokens begin and end."""
    words = split_words(texts)
    tokens = np.insert(words.prints, words.offsets[1:], END)
    cuts = words.offsets + np.arange(words.texts + 1)
    before = np.append(BEGIN, tokens[:-1])[:len(tokens)]
    before[cuts[:-1]] = BEGIN
    return before, tokens, cuts


def _pair(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Keys of pairs. The highest 16 bits are taken from both words in turn.

    Of n ranges of keys, about the square root of n hold pairs of any one word. So a frequent word
    has many ranges, and a range has few different first words.
    """
    keys = mix(words)
    keys += before * np.uint64(3)
    keys = mix(keys)
    keys >>= np.uint64(16)
    for x, place in ((before, 49), (words, 48)):
        keys |= _EVERY_OTHER_BIT[x >> np.uint64(56)] << np.uint64(place)
    return keys


def _cuts(ordered: np.ndarray, ranges: int) -> np.ndarray:
    """Where the ranges of the highest 16 bits begin and end in a sorted array."""
    edges = [min(-(-i * 65536 // ranges), 65535) << 48 for i in range(ranges)]
    return np.append(np.searchsorted(ordered, np.array(edges, np.uint64)), len(ordered))


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The different keys in order, a row that holds each, and the sums of the values by key."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    sums = [np.add.reduceat(v[order], first, dtype=np.int64) if len(first) else np.zeros(0, np.int64) for v in values]
    return keys[first], order[first], sums


def _sent(held: list[tuple[np.ndarray, np.ndarray]], ranges: int) -> pa.RecordBatch:
    """The distinct pairs of the held batches, which are let go, with their counts, one row for each range."""
    before, words = (np.concatenate([h[i] for h in held]) for i in (0, 1))
    held.clear()
    keys, first, (counts,) = _summed(_pair(before, words), np.ones(len(words), np.int64))
    cuts = _cuts(keys, ranges)
    order = np.concatenate([a + np.argsort(before[first[a:b]]) for a, b in zip(cuts, cuts[1:])])
    before, words, counts = before[first[order]], words[first[order]], counts[order].astype(np.uint32)
    new = np.append(True, before[1:] != before[:-1])  # each first word is sent once a range
    new[cuts[:-1][np.diff(cuts) > 0]] = True
    at = np.flatnonzero(new)
    at_cuts, sizes = np.searchsorted(at, cuts), np.diff(np.append(at, len(before))).astype(np.uint32)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(ranges), pa.int32()), _blobs(before[at], at_cuts), _blobs(sizes, at_cuts), _blobs(words, cuts),
         _blobs(counts, cuts)], ["range", "before", "sizes", "words", "counts"])


def _blobs(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.array([values[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())


def _discounts(often: list[int]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from how many pairs have counts of 1 to 4."""
    share = often[0] / max(1, often[0] + 2 * often[1])
    return np.array([0.0] + [min(n - 0.1, max(0.1, n - (n + 1) * share * often[n] / max(1, often[n - 1]))) for n in (1, 2, 3)])


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:") or "://" not in folder:
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def _write(folder: str, kind: str, at: int, keys: np.ndarray, values: np.ndarray) -> None:
    """Files appear whole under their names, so a repeated task does no harm."""
    files, path = _opened(folder)
    files.create_dir(path, recursive=True)
    for part, array in (("keys", keys), ("values", values)):
        new = f"{path}/{uuid.uuid4().hex}"
        with files.open_output_stream(new) as out:
            out.write(np.ascontiguousarray(array).tobytes())
        files.move(new, f"{path}/{kind}-{at}-{part}")


class _Counts:
    """The model's files, mapped into memory; from a remote store they are first copied to `own`."""

    def __init__(self, model: Model, own: str):
        self.model = model
        files, path = _opened(model.folder)
        if not isinstance(files, fs.LocalFileSystem):
            fs.copy_files(path, own, source_filesystem=files, destination_filesystem=fs.LocalFileSystem())
            path = own
        self.path = path

    def _range(self, kind: str, at: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys and values of one range. The files are open only as long as these are used, however many ranges there are."""
        number, width = TABLES[kind]
        mapped = lambda name, of: np.memmap(name, of, "r") if os.path.exists(name) and os.path.getsize(name) else np.zeros(0, of)
        return (mapped(f"{self.path}/{kind}-{at}-keys", np.uint64),
                mapped(f"{self.path}/{kind}-{at}-values", number).reshape(-1, width))

    def find(self, kind: str, ordered: np.ndarray) -> np.ndarray:
        """The values of sorted keys; zeros for unknown ones."""
        out = np.zeros((len(ordered), TABLES[kind][1]))
        cuts = _cuts(ordered, self.model.ranges)
        for i in np.flatnonzero(np.diff(cuts)):
            keys, values = self._range(kind, i)
            if len(keys):
                a, b = cuts[i], cuts[i + 1]
                at = np.minimum(np.searchsorted(keys, ordered[a:b]), len(keys) - 1)
                out[a:b] = np.where((keys[at] == ordered[a:b])[:, None], values[at], 0)
        return out

    def _each(self, kind: str, keys: np.ndarray) -> np.ndarray:
        order = np.argsort(keys)
        ordered = keys[order]
        new = np.append(True, ordered[1:] != ordered[:-1])[:len(keys)]
        out = np.empty(len(keys), np.int64)
        out[order] = np.cumsum(new) - 1
        return self.find(kind, ordered[new])[out]

    def chances(self, before: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each word was seen in training, and its probability after the word before it."""
        m = self.model
        seen, after = self._each("words", words).T
        lower = np.maximum(after - m.word_discounts[np.minimum(after, 3).astype(int)], 0) / max(1, m.pairs) + m.unseen
        total, *few = self._each("contexts", before).T
        count = self._each("pairs", _pair(before, words))[:, 0]
        kept = np.maximum(count - m.discounts[np.minimum(count, 3).astype(int)], 0)
        freed = np.where(total > 0, np.stack(few, 1) @ m.discounts[1:], 1)
        return seen, (kept + freed * lower) / np.maximum(total, 1)
