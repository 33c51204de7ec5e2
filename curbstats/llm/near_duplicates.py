"""Near-duplicate documents by a chosen-path similarity join on their word shingles.

Documents with equal shingle sets are one class from the start. For each of `TREES` independent
trees, a class goes down a path of minwise shingles: it joins the node of the shingle that the
tree's first hash function ranks lowest, and while a node holds more than `SMALL` classes they
branch by the next function. Classes of one small node are compared exhaustively by the share of
their minwise shingles that agree, which gives groups that hold every likely link. Within such a
group each link is then decided on the full shingle sets.

A large group is dealt into parts that are compared on their own, each together with a few classes
that all parts get. Near copies are all connected by then, so the rows sent grow in proportion to
the group. Only classes that are still apart from most of their group are compared with all of it.

Two sets with a similarity of 0.8 share a first node in some tree but for one case in 10**11, and
a node of the greatest depth but for one in 5,000. Only nodes of over `SMALL` classes go deeper.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstats.llm import sieve
from curbstats.llm.components import components
from curbstats.llm.exchange import binary_rows, list_column, saved, small_batches, whole_groups
from curbstats.llm.words import Words, mix, sequence_prints, split_words

SHINGLE = 5
#: Least similarity of linked sets, in hundredths: size of the intersection over that of the union.
SIMILARITY = 80
TREES, DEPTH = 16, 4
#: Nodes and groups of up to so many classes are compared as a whole; larger ones in parts.
SMALL = 500
#: Classes of a large group that are compared with all of its parts, and so connect them.
SHARED = 8
#: Sets whose minwise shingles agree less than this are no candidates: 4.5 standard deviations below 0.8.
LIKELY = 0.575

_FACTORS = mix(np.arange(7, 7 + TREES * DEPTH, dtype=np.uint64)) | np.uint64(1)


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """Each document with the group of near-duplicates it belongs to.

    Needs doc_id and text; further columns are left out. Words stand between ASCII white space,
    A-Z count as a-z. A set holds the distinct runs of `shingle` words; a shorter text has its
    whole word sequence as its only one. Sets are linked if at least `similarity` hundredths of
    their union is shared. Null texts and texts without words have no set and no links.

    Returns one row for each input row: doc_id, row_key (a hash of id and text, to find the row
    again where ids repeat), n_shingles, group_key (the same for all rows of a group),
    component_id (the group's smallest doc_id) and kept (whether that is the row's own id).
    """
    signed = saved(
        docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
        .mapInArrow(lambda batches: _signatures(batches, shingle),
                    "doc_id long, row_key long, n_shingles long, class long, mins array<int>"))
    classes = signed.where("n_shingles > 0").select("class", "mins").dropDuplicates(["class"])
    groups = _links(docs, _candidates(saved(classes)), shingle, similarity).withColumnRenamed("node", "class")

    least = signed.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("least")).join(groups, "class", "left").select(
        "class", "least", F.coalesce("component", "class").alias("group_key"))
    of_group = least.groupBy("group_key").agg(F.min("least").alias("component_id"))
    named = saved(least.join(of_group, "group_key").select("class", "group_key", "component_id"))
    empty = F.col("n_shingles") == 0
    return signed.select("doc_id", "row_key", "n_shingles", "class").join(named, "class", "left").select(
        "doc_id", "row_key", "n_shingles",
        F.when(empty, F.col("row_key")).otherwise(F.col("group_key")).alias("group_key"),
        F.when(empty, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.when(empty, F.lit(True)).otherwise(F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))).alias("kept"))


def _sets(words: Words, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, in order, and where each text's begin and end."""
    prints, starts = words.sequences(shingle)
    owner = words.text_of(starts)
    for n in range(1, shingle):
        short = np.flatnonzero(words.counts == n)
        prints = np.append(prints, sequence_prints(words.prints, n)[words.offsets[short]])
        owner = np.append(owner, short)
    order = np.argsort(owner, kind="stable")
    prints, owner = prints[order], owner[order]
    cuts = np.searchsorted(owner, np.arange(words.texts + 1))
    for a, b in zip(cuts, cuts[1:]):
        prints[a:b].sort()
    new = np.ones(len(prints), bool)
    new[1:] = (prints[1:] != prints[:-1]) | (owner[1:] != owner[:-1])
    return prints[new], np.concatenate([[0], np.cumsum(new)])[cuts]


def _classes(prints: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """One 64-bit key for each set; 0 for empty ones."""
    out = np.zeros(len(cuts) - 1, np.uint64)
    full = np.flatnonzero(np.diff(cuts))
    if len(full):
        out[full] = mix(np.add.reduceat(mix(prints), cuts[full]))
    return out


def _signatures(batches: Iterable[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        prints, cuts = _sets(split_words(batch["text"]), shingle)
        mins = np.zeros((batch.num_rows, TREES * DEPTH), np.uint64)
        full = np.flatnonzero(np.diff(cuts))
        for part in np.split(full, np.flatnonzero(np.diff(cuts[full] >> 15)) + 1):  # small enough for the cache
            if len(part):
                here = prints[cuts[part[0]]:cuts[part[-1] + 1]]
                for k, factor in enumerate(_FACTORS):
                    mins[part, k] = np.minimum.reduceat(here * factor, cuts[part] - cuts[part[0]])
        values = pa.array((mix(mins.reshape(-1)) >> np.uint64(32)).astype(np.uint32).view(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["row_key"], pa.array(np.diff(cuts), pa.int64()), pa.array(_classes(prints, cuts).view(np.int64)),
             list_column(np.arange(batch.num_rows + 1) * TREES * DEPTH, values)],
            ["doc_id", "row_key", "n_shingles", "class", "mins"])


def _candidates(classes: DataFrame) -> DataFrame:
    """Groups of classes that are connected by others whose minwise shingles largely agree: node, component."""
    paths = (classes.select("class", "mins", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
             .select("class", "tree", F.slice("mins", F.col("tree") * DEPTH + 1, F.lit(DEPTH)).alias("path")))
    leaves = []
    for depth in range(1, DEPTH + 1):
        keyed = paths.withColumn("node", F.xxhash64("tree", F.slice("path", 1, depth)))
        sizes = saved(keyed.groupBy("node").agg(F.count("*").alias("size")).where("size > 1"))
        keyed = saved(keyed.join(sizes, "node"))
        leaves.append(keyed if depth == DEPTH else keyed.where(F.col("size") <= SMALL))
        paths = keyed.where(F.col("size") > SMALL).select("class", "tree", "path")
        if depth < DEPTH and paths.isEmpty():
            break
    members = leaves[0].select("node", "class", "size")
    for more in leaves[1:]:
        members = members.union(more.select("node", "class", "size"))
    return _connections(members.withColumnRenamed("node", "group"), lambda wanted: wanted.join(classes, "class"), _alike)


def _connections(members: DataFrame, with_sets: Callable[[DataFrame], DataFrame], compare: Callable) -> DataFrame:
    """Linked classes, with the smallest class that links lead to: node, component.

    members: group, class and size (of the group); links are sought within each group. with_sets adds to
    rows of classes what `compare` reads; compare gives the edges within all rows of one `pair`.
    """
    def compared(wanted: DataFrame) -> DataFrame:
        return saved(with_sets(wanted).repartition("pair").sortWithinPartitions("pair").mapInArrow(compare, "a long, b long"))

    def dealt(parts: str, seed: int) -> Column:
        return F.pmod(F.xxhash64("class", F.lit(seed)), F.col(parts))

    def every(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))

    members = members.withColumn("parts", F.ceil(F.col("size") / SMALL)).withColumn("part", dealt("parts", 1))
    large = members.where("parts > 1")
    picked = [F.min_by("class", F.xxhash64("class", F.lit(seed))) for seed in range(2, 2 + SHARED)]
    shared = (large.groupBy("group", "parts").agg(F.array_distinct(F.array(*picked)).alias("classes"))
              .select("group", "parts", F.explode("classes").alias("class")).select("group", "class", every("parts").alias("part")))
    found = components(compared(members.select("group", "class", "part").union(shared).select("class", F.xxhash64("group", "part").alias("pair"))))
    if large.isEmpty():
        return found

    placed = saved(large.join(found.withColumnRenamed("node", "class"), "class", "left")
                   .select("group", "class", "parts", "part", F.coalesce("component", "class").alias("component")))
    apart = saved(placed.groupBy("group", "component").agg(F.count("*").alias("held"))
                  .groupBy("group").agg(F.max_by("component", "held").alias("main"), (F.sum("held") - F.max("held")).alias("rest"))
                  .where("rest > 0").select("group", "main", F.ceil(F.col("rest") / SMALL).alias("others")))
    if apart.isEmpty():
        return found
    placed = saved(placed.join(apart, "group"))
    rest = placed.where("component <> main").select("group", "class", dealt("others", 0).alias("other"), every("parts").alias("part"))
    whole = placed.select("group", "class", every("others").alias("other"), "part")
    more = compared(rest.union(whole).select("class", F.xxhash64("group", "other", "part").alias("pair")))
    return components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))


def _alike(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    least = LIKELY * TREES * DEPTH
    for table, cuts in whole_groups(batches, "pair"):
        ids = table["class"].to_numpy()
        mins = table["mins"].combine_chunks().flatten().to_numpy().reshape(-1, TREES * DEPTH)
        sizes = np.diff(cuts)
        two = cuts[:-1][sizes == 2]
        two = two[(mins[two] == mins[two + 1]).sum(1) >= least]
        edges = [(ids[two], ids[two + 1])]
        for a, b in zip(cuts[:-1][sizes > 2], cuts[1:][sizes > 2]):
            edges += _spread(ids[a:b], lambda x, left, m=mins[a:b]: (m[left] == m[x]).sum(1) >= least)
        yield _edge_batch(edges)


def _spread(ids: np.ndarray, linked) -> list[tuple[np.ndarray, np.ndarray]]:
    """Edges that connect all that links connect, found breadth first; linked(x, others) tells x's links."""
    edges, left, queue = [], np.arange(1, len(ids)), [0]
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        x = queue.pop()
        hit = linked(x, left)
        if hit.any():
            edges.append((np.full(hit.sum(), ids[x]), ids[left[hit]]))
            queue.extend(left[hit])
            left = left[~hit]
    return edges


def _edge_batch(edges: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    join = lambda i: pa.array(np.concatenate([np.zeros(0, np.int64), *(e[i] for e in edges)]))
    return pa.RecordBatch.from_arrays([join(0), join(1)], ["a", "b"])


def _links(docs: DataFrame, groups: DataFrame, shingle: int, similarity: int) -> DataFrame:
    """Groups of classes that are linked by their full sets, sought within the candidate groups: node, component."""
    groups = saved(groups)
    sizes = saved(groups.groupBy("component").agg(F.count("*").alias("size")))
    members = groups.join(sizes, "component").select(F.col("component").alias("group"), F.col("node").alias("class"), "size")

    def with_sets(wanted: DataFrame) -> DataFrame:
        sought = sieve.build(wanted, F.col("class"))

        def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, "text"):
                prints, cuts = _sets(split_words(batch["text"]), shingle)
                keys = _classes(prints, cuts)
                _, one = np.unique(keys, return_index=True)  # copies within a batch are sent once
                one = one[(np.diff(cuts)[one] > 0) & sieve.possible(sought.value, keys[one])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[one].view(np.int64)), pa.array([prints[cuts[i]:cuts[i + 1]].tobytes() for i in one], pa.binary())],
                    ["class", "shingles"])

        return wanted.join(docs.select("text").mapInArrow(sets, "class long, shingles binary"), "class")

    def decide(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, "pair"):
            ids = table["class"].to_numpy()
            edges = []
            for a, b in zip(cuts, cuts[1:]):
                one = a + np.unique(ids[a:b], return_index=True)[1]
                edges += _decided(ids[one], binary_rows(table["shingles"].take(pa.array(one)), np.uint64), similarity)
            yield _edge_batch(edges)

    return _connections(members, with_sets, decide)


def _decided(ids: np.ndarray, sets: list[np.ndarray], similarity: int) -> list[tuple[np.ndarray, np.ndarray]]:
    if len(ids) < 2:
        return []
    values, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    cuts = np.concatenate([[0], np.cumsum(sizes)])

    def linked(x: int, left: np.ndarray) -> np.ndarray:
        held = np.zeros(len(values), bool)
        held[tokens[cuts[x]:cuts[x + 1]]] = True
        shared = np.add.reduceat(held[tokens], cuts[:-1], dtype=np.int64)[left]
        return 100 * shared >= similarity * (sizes[x] + sizes[left] - shared)

    return _spread(ids, linked)
