"""Removal of passages that stand in more than one place of a corpus.

The fingerprint of every window of `window` words is looked up among those of the whole corpus,
which is cut into blocks with a sorted list of fingerprints each. Words in a window that stands
elsewhere are repeated; a factor is a run of such windows. There is no greedy parse of a document
against a reference: its factors would depend on where each begins, while a lookup of all windows
finds exactly the words that lie in some repeated window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curbstats.llm.exchange import block_count, in_blocks, list_column, range_cuts
from curbstats.llm.words import Words, distinct, split_words

#: A repeat is at least so many consecutive words.
WINDOW = 35


def remove_repeats(docs: DataFrame, window: int = WINDOW, blocks: int | None = None) -> DataFrame:
    """Each document without the words of its repeated passages.

    Needs doc_id and text; further columns are left out. Words stand between ASCII white space and
    are compared as written. All places of a repeated passage count as repeats, the first one
    included, and so do two places in one document. Returns one row for each input row: doc_id,
    n_words, n_removed, factors (an array of structs of the first repeated word and the word after
    the last) and kept_text (what is left, joined by single spaces). A null text has no words.

    blocks: pieces the corpus is dealt into, each to fit a task; they follow the size of all texts
    unless given.
    """
    blocks = blocks or block_count(docs)
    placed = in_blocks(docs, blocks, "doc_id", "text")

    def index(table: pa.Table) -> pa.Table:
        prints, _ = distinct(split_words(table["text"], fold=False).sequences(window)[0])
        cuts = range_cuts(prints, blocks)
        full = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "range": pa.array(full, pa.int32()),
            "block": pa.array(np.full(len(full), table["block"][0].as_py()), pa.int32()),
            "prints": pa.array([prints[cuts[r]:cuts[r + 1]].tobytes() for r in full], pa.binary())})

    def look_up(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["prints"]]
        values, count = distinct(np.concatenate(lists))
        repeated = np.append(values[count > 1], np.uint64(0))
        found = [np.packbits(repeated[np.searchsorted(repeated[:-1], x)] == x).tobytes() for x in lists]
        return pa.table({"range": table["range"], "block": table["block"], "found": pa.array(found, pa.binary())})

    def factor(table: pa.Table, answers: pa.Table) -> pa.Table:
        words = split_words(table["text"], fold=False)
        prints, starts = words.sequences(window)
        repeated = _repeated(prints, dict(zip(answers["range"].to_pylist(), answers["found"])), blocks)
        edges = np.zeros(len(words.prints) + 1, np.int32)
        edges[starts[repeated]] += 1
        np.subtract.at(edges, starts[repeated] + window, 1)
        return _without(table["doc_id"], words, np.cumsum(edges[:-1]) > 0)

    found = (placed.groupBy("block").applyInArrow(index, "range int, block int, prints binary")
             .groupBy("range").applyInArrow(look_up, "range int, block int, found binary"))
    return placed.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        factor, "doc_id long, n_words long, n_removed long, factors array<struct<start:int,end:int>>, kept_text string")


def _repeated(prints: np.ndarray, found: dict, ranges: int) -> np.ndarray:
    """Whether each window of a block stands in another place of the block or in another block."""
    order = np.argsort(prints)
    ordered = prints[order]
    new = np.ones(len(prints), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    first = np.flatnonzero(new)
    own = np.diff(np.append(first, len(prints))) > 1
    cuts = range_cuts(ordered[first], ranges)
    for r, bits in found.items():
        own[cuts[r]:cuts[r + 1]] |= np.unpackbits(
            np.frombuffer(bits.as_buffer(), np.uint8), count=cuts[r + 1] - cuts[r]).astype(bool)
    out = np.empty(len(prints), bool)
    out[order] = own[np.cumsum(new) - 1]
    return out


def _without(doc_id: pa.ChunkedArray, words: Words, removed: np.ndarray) -> pa.Table:
    """Rows of the result from the words to leave out."""
    sums = np.concatenate([[0], np.cumsum(removed)])
    n_removed = sums[words.offsets[1:]] - sums[words.offsets[:-1]]

    ends_text = np.zeros(len(removed) + 1, bool)
    ends_text[words.offsets] = True
    before = np.concatenate([[False], removed[:-1]]) & ~ends_text[:-1]
    after = np.concatenate([removed[1:], [False]])[:len(removed)] & ~ends_text[1:]
    first, last = np.flatnonzero(removed & ~before), np.flatnonzero(removed & ~after)
    of = words.text_of(first)
    factors = pa.StructArray.from_arrays(
        [pa.array(first - words.offsets[of], pa.int32()), pa.array(last + 1 - words.offsets[of], pa.int32())], ["start", "end"])

    kept = np.flatnonzero(~removed)
    owner = words.text_of(kept)
    joined = np.append(owner[1:] == owner[:-1], False)[:len(kept)]
    data = words.data.copy()
    data[words.ends[kept[joined]]] = 0x20
    edges = np.zeros(len(data) + 2, np.int8)
    edges[words.starts[kept]] += 1
    np.subtract.at(edges, words.ends[kept] + joined, 1)
    out = data[np.cumsum(edges[:len(data)], dtype=np.int8) > 0]
    sizes = np.bincount(owner, words.ends[kept] - words.starts[kept] + joined, words.texts).astype(np.int64)
    text = pa.LargeStringArray.from_buffers(
        words.texts, pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)), pa.py_buffer(out))
    return pa.table({
        "doc_id": doc_id, "n_words": pa.array(words.counts, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
        "factors": list_column(np.searchsorted(of, np.arange(words.texts + 1)), factors), "kept_text": text.cast(pa.string())})
