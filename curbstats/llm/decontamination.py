"""Training documents that hold test items, also edited or paraphrased ones.

Three words in a row, or with one more word between them, that are rare among the test items lead
to passages that may hold an item: evenly spread edits leave no longer runs. Each passage with enough
of the item's words is then aligned with it word by word (Smith-Waterman), which allows for words that
were changed, added or left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbstats.llm import sieve
from curbstats.llm.exchange import binary_rows, saved, small_batches
from curbstats.llm.words import ALPHANUMERIC, Words, mix, split_words

#: Where the second and third word of a seed stand after the first; a seed has the same fingerprint in each form.
SEEDS = [(1, 2), (1, 3), (2, 3)]
#: Words that a seed spans at most.
SPAN = 4
#: Seeds in more test items than this are left out where an item has rarer ones.
RARE = 5
#: Least score of a leak: the share of the item's words that the best alignment keeps, less its edits.
LEAK = 0.5
MATCH, CHANGE, GAP = 1.0, -0.5, -0.5


def find_leaks(docs: DataFrame, items: DataFrame, least: float = LEAK) -> DataFrame:
    """Documents that hold a test item, with the items they hold.

    docs needs doc_id and text, items item_id and text; further columns are left out. Words are
    runs of letters and digits, A-Z count as a-z. Items of one or two words
    give no evidence and are never found; nor are null texts. Returns one row for each document (by id and
    text) and item: doc_id, row_key (a hash of id and text), item_id, score (1 for a whole copy),
    and start and end, the words of the document where the best alignment begins and ends.
    """
    tests = saved(items.select("item_id", "text").distinct().mapInArrow(_seeds, "item_id long, words binary, seeds array<long>"))
    longest = tests.agg(F.max(F.length("words") / 8).cast("long")).first()[0] or 0
    seeds = tests.select("item_id", F.explode("seeds").alias("seed"))
    common = Window.partitionBy("item_id")
    counted = seeds.join(seeds.groupBy("seed").agg(F.count("*").alias("items")), "seed")
    seeds = saved(counted.withColumn("fewest", F.min("items").over(common))
                  .where(F.col("items") <= F.greatest(F.lit(RARE), "fewest")).select("item_id", "seed"))
    wanted = sieve.build(seeds, F.col("seed"))

    def passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = split_words(batch["text"], ALPHANUMERIC)
            prints, starts = _triples(words, lambda prints: sieve.possible(wanted.value, prints))
            owner = words.text_of(starts)
            apart = np.ones(len(starts), bool)
            apart[1:] = (owner[1:] != owner[:-1]) | (np.diff(starts) > longest)
            first = np.flatnonzero(apart)
            last = np.append(first[1:], len(starts))[:len(first)] - 1
            owner = owner[first] if len(first) else owner
            begin = np.maximum(starts[first] - longest, words.offsets[owner])
            end = np.minimum(starts[last] + SPAN + longest, words.offsets[owner + 1])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(owner)), batch["row_key"].take(pa.array(owner)),
                 pa.array(begin - words.offsets[owner], pa.int64()),
                 pa.array([words.prints[a:b].tobytes() for a, b in zip(begin, end)], pa.binary()),
                 pa.array([np.unique(prints[a:b + 1]).view(np.int64) for a, b in zip(first, last)], pa.list_(pa.int64()))],
                ["doc_id", "row_key", "at", "passage", "seeds"])

    found = saved(docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key")).mapInArrow(
        passages, "doc_id long, row_key long, at long, passage binary, seeds array<long>"))
    pairs = (found.select("row_key", "at", F.explode("seeds").alias("seed")).join(seeds, "seed")
             .select("row_key", "at", "item_id").distinct())
    aligned = (pairs.join(found.drop("seeds").dropDuplicates(["row_key", "at"]), ["row_key", "at"])
               .join(tests.select("item_id", "words"), "item_id")
               .mapInArrow(partial(_aligned, least=least), "doc_id long, row_key long, item_id long, score double, start long, end long"))
    best = F.max(F.struct("score", (-F.col("start")).alias("first"), "end", "doc_id"))
    return (aligned.where(F.col("score") >= least).groupBy("row_key", "item_id").agg(best.alias("best"))
            .select("best.doc_id", "row_key", "item_id", "best.score", (-F.col("best.first")).alias("start"), "best.end"))


def _triples(words: Words, wanted: Callable[[np.ndarray], np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the wanted seeds, or of all, and the word each starts at, in order."""
    left = np.repeat(words.offsets[1:], words.counts) - np.arange(len(words.prints))
    second, third = words.prints * np.uint64(0xD6E8FEB86659FD93), mix(words.prints)
    found = []
    for b, c in SEEDS:
        starts = np.flatnonzero(left > c)
        prints = mix(words.prints[starts] + second[starts + b] + third[starts + c])
        hit = wanted(prints) if wanted else slice(None)
        found.append((prints[hit], starts[hit]))
    prints, starts = map(np.concatenate, zip(*found))
    order = np.argsort(starts, kind="stable")
    return prints[order], starts[order]


def _seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = split_words(batch["text"], ALPHANUMERIC)
        prints, starts = _triples(words)
        cuts = np.searchsorted(starts, words.offsets)
        yield pa.RecordBatch.from_arrays(
            [batch["item_id"], pa.array([words.prints[a:b].tobytes() for a, b in zip(words.offsets, words.offsets[1:])], pa.binary()),
             pa.array([np.unique(prints[a:b]).view(np.int64) for a, b in zip(cuts, cuts[1:])], pa.list_(pa.int64()))],
            ["item_id", "words", "seeds"])


def _aligned(batches: Iterable[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = list(zip(*(binary_rows(batch[c], np.uint64) for c in ("words", "passage"))))
        likely = [may_hold(item, passage, least) for item, passage in pairs]
        rows = [align(*pair) for pair, keep in zip(pairs, likely) if keep]
        batch = batch.filter(pa.array(likely, pa.bool_()))
        score, start, end = np.array(rows, np.float64).reshape(-1, 3).T
        at = batch["at"].to_numpy()
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["row_key"], batch["item_id"], pa.array(score),
             pa.array(at + start.astype(np.int64)), pa.array(at + end.astype(np.int64))],
            ["doc_id", "row_key", "item_id", "score", "start", "end"])


def may_hold(item: np.ndarray, passage: np.ndarray, least: float) -> bool:
    """False if no alignment can score `least`: it keeps that share of the item's words, and not too far apart."""
    need = least * len(item)
    ordered = np.sort(item)
    known = ordered[np.minimum(np.searchsorted(ordered, passage), len(item) - 1)] == passage
    if np.count_nonzero(known) < need:
        return False
    there = np.sort(passage[known])
    if not len(there) or np.count_nonzero(there[np.minimum(np.searchsorted(there, item), len(there) - 1)] == item) < need:
        return least <= 0
    reach = int(len(item) + 2 * (len(item) - need)) + 1  # each word added or changed costs half a kept one
    total = np.append(0, np.cumsum(known))
    return len(passage) <= reach or bool((total[reach:] - total[:-reach]).max() >= need)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Score of the best local alignment as a share of the item's length, and its place in the passage."""
    width = len(passage)
    slope = GAP * np.arange(width + 1)
    above, from_above = np.zeros(width + 1), np.arange(width + 1)
    best = (0.0, 0, 0)
    for word in item:
        diagonal = above[:-1] + np.where(passage == word, MATCH, CHANGE)
        down = above[1:] + GAP
        row, begin = np.zeros(width + 1), np.arange(width + 1)
        row[1:] = np.maximum(diagonal, down)
        begin[1:] = np.where(diagonal >= down, from_above[:-1], from_above[1:])
        begin = np.where(row > 0, begin, np.arange(width + 1))
        row = np.maximum(row, 0)
        level = row - slope  # a gap in the item: the best place to the left, less the way from there
        source = np.maximum.accumulate(np.where(level >= np.maximum.accumulate(level), np.arange(width + 1), 0))
        above, from_above = level[source] + slope, begin[source]
        j = int(np.argmax(above))
        if above[j] > best[0]:
            best = (float(above[j]), int(from_above[j]), j)
    return best[0] / (MATCH * max(1, len(item))), best[1], best[2]
