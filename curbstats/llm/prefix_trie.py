"""The tree of shared beginnings of conversations, where a conversation may be a fork of another.

A fork starts with the first turns of another conversation, in place of its own. Beginnings are told
apart by fingerprints that form a monoid: the one of two sequences in a row follows from the
fingerprints and lengths of both. A fork's fingerprints are thus combined from those of its head and
of its own rest, and neither its texts nor its turns are ever put together. A beginning's row refers
to its last turn and to the beginning before; groups with several of either would show a collision,
which is answered by other fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstats.llm.exchange import lookup, saved

#: Fingerprints are two numbers below this prime.
PRIME = (1 << 61) - 1
_ROOT = bytes(16)


def turn_hash(role: Column, text: Column, attempt: int) -> Column:
    """128 bits for each turn, others at each attempt."""
    return F.unhex(F.md5(F.concat_ws(":", F.lit(attempt), F.octet_length(role), role, text)))


def prefix_trie(turns: DataFrame, forks: DataFrame | None = None,
                digest: Callable[[Column, Column, int], Column] = turn_hash) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and the node at which each conversation ends.

    turns: conv_id, turn, role, text. Turns are ordered by number (null first), then by role and
    text; null roles and texts are empty; rows without a conv_id are left out. forks, one row for
    every conversation: conv_id, base_id, head. The conversation consists of the first `head` turns
    of base_id (all if it has fewer, none if it has none), then of its own without their first `head`.
    Without forks every conversation is as it stands. Further columns are left out.

    nodes: node (its key), conv_id (the smallest that starts with it), depth (its number of turns),
    parent_conv_id, n_convs (conversations that start with it), n_children, n_leaves and
    saved_bytes. The last two are summed over all nodes from it on: those without children, and the
    UTF-8 bytes of the last text for each conversation but the first. ends: conv_id, node.
    """
    known = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    if forks is None:
        forks = known.select("conv_id", F.col("conv_id").alias("base_id"), F.lit(0).alias("head")).distinct()
    forks = saved(forks.select("conv_id", "head", F.format_string("%s:%s", "base_id", "head").alias("start"), "base_id"))
    for attempt in count():
        hashed = known.withColumn("hash", digest(F.col("role"), F.col("text"), attempt))
        steps, ends = _steps(_prefixes(hashed, attempt), forks, attempt)
        nodes = saved(steps.groupBy("node", "parent", "hash", "depth").agg(
            F.sum("n").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("size").alias("size")))
        if _unique(nodes, "node") and _unique(hashed.select("hash", "role", "text").distinct(), "hash"):
            return _with_sums(nodes), ends


def _unique(rows: DataFrame, key: str) -> bool:
    return rows.groupBy(key).count().where("count > 1").isEmpty()


def _prefixes(hashed: DataFrame, attempt: int) -> DataFrame:
    """Each turn with its place in its own conversation (from 1) and the fingerprint up to it.

    Turns are numbered in sorted ranges, so a conversation of any length may lie in many. What the
    ranges before hold of a range's first conversation is added afterwards.
    """
    turns = hashed.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    local = saved(turns.select("conv_id", "hash", F.octet_length("text").alias("size")).mapInArrow(
        lambda batches: _read(batches, attempt), "conv_id long, hash binary, size int, part int, depth long, print binary"))
    ranges = local.groupBy("part").agg(F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "depth", "print")).alias("last"))
    before, held = {}, None
    for r in ranges.orderBy("part").collect():  # one row for each range
        here = (r.last.depth, bytes(r.last.print))
        if held and held[0] == r.first:
            before[r.part] = held
            if r.last.conv_id == r.first:
                here = (held[1] + here[0], _bytes(_joined(_lanes([held[2]]), np.array([held[1]]), _lanes([here[1]]), attempt))[0].as_py())
        held = (r.last.conv_id, *here)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            depth, prints = batch["depth"].to_numpy().copy(), _lanes(batch["print"]).copy()
            for part in np.intersect1d(batch["part"].to_numpy(), list(before)).tolist():
                conv_id, turns, start = before[part]
                at = np.flatnonzero((batch["part"].to_numpy() == part) & (batch["conv_id"].to_numpy() == conv_id))
                prints[at] = _joined(_lanes([start]), np.array([turns]), prints[at], attempt)
                depth[at] += turns
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["hash"], batch["size"], pa.array(depth), _bytes(prints)],
                                             ["conv_id", "hash", "size", "depth", "print"])

    return saved(local.mapInArrow(add, "conv_id long, hash binary, size int, depth long, print binary"))


def _read(batches: Iterable[pa.RecordBatch], attempt: int) -> Iterator[pa.RecordBatch]:
    """Numbers and fingerprints of one sorted range."""
    part = TaskContext.get().partitionId()
    held, turns, start = None, 0, np.zeros((1, 2), np.uint64)
    for batch in batches:
        ids = batch["conv_id"].to_numpy()
        if not len(ids):
            continue
        new = np.append(True, ids[1:] != ids[:-1])
        first = np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))
        goes_on = (first == 0) & (ids[0] == held)
        place = np.arange(len(ids)) - first + np.where(goes_on, turns, 0)
        terms = _times(_lanes(batch["hash"]) % np.uint64(PRIME - 1) + np.uint64(1), _power(place, attempt))
        sums = _running_sum(terms)
        prints = _minus(sums, _minus(sums[first], terms[first]))
        prints[goes_on] = _plus(prints[goes_on], start)
        held, turns, start = ids[-1], place[-1] + 1, prints[-1:]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(ids), part, np.int32)), pa.array(place + 1), _bytes(prints)],
            [*batch.schema.names, "part", "depth", "print"])


def _steps(prefixes: DataFrame, forks: DataFrame, attempt: int) -> tuple[DataFrame, DataFrame]:
    """Beginnings of all conversations, those of equal heads counted together, and where each conversation ends."""
    starts = forks.groupBy("start", "base_id", "head").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))
    heads = saved(starts.where("head > 0").withColumn("depth", F.explode(F.sequence(F.lit(1).cast("long"), F.col("head").cast("long"))))
                  .join(prefixes.withColumnRenamed("conv_id", "base_id"), ["base_id", "depth"]))
    nothing = F.lit(_ROOT)
    taken = heads.groupBy("start").agg(F.max(F.struct("depth", "print")).alias("taken"))
    taken = saved(starts.select("start", "n").join(taken, "start", "left").select(
        "start", "n", F.coalesce("taken.depth", F.lit(0)).alias("taken"), F.coalesce("taken.print", nothing).alias("head_print")))
    own = prefixes.groupBy("conv_id").agg(F.max("depth").alias("turns"))
    left_out = prefixes.select("conv_id", F.col("depth").alias("head"), F.col("print").alias("left_out"))
    plans = saved(lookup(forks.select("conv_id", "head", "start"), taken, "start", "n").join(own, "conv_id", "left")
                  .join(left_out, ["conv_id", "head"], "left").select(
                      "conv_id", "head", "taken", "head_print", F.coalesce("turns", F.lit(0)).alias("turns"),
                      F.coalesce("left_out", nothing).alias("left_out")))
    columns = ["conv_id", "n", "depth", "hash", "size", "print", "head", "taken", "head_print", "left_out", "last"]
    rest = lookup(prefixes, plans, "conv_id", "turns").where("depth > head").withColumns(
        {"n": F.lit(1).cast("long"), "last": F.col("depth") == F.col("turns")})
    heads = heads.withColumns({"head": F.lit(0), "taken": F.lit(0), "head_print": nothing, "left_out": nothing, "last": F.lit(False)})

    def combine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            taken = batch["taken"].to_numpy()
            moved = taken - batch["head"].to_numpy()
            depth = batch["depth"].to_numpy() + moved
            own = _times(_minus(_lanes(batch["print"]), _lanes(batch["left_out"])), _power(moved, attempt))
            prints = _plus(_lanes(batch["head_print"]), own)
            turn = _lanes(batch["hash"]) % np.uint64(PRIME - 1) + np.uint64(1)
            parents = _minus(prints, _times(turn, _power(depth - 1, attempt)))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["n"], pa.array(depth), batch["hash"], batch["size"], _bytes(prints), _bytes(parents), batch["last"]],
                ["conv_id", "n", "depth", "hash", "size", "node", "parent", "last"])

    kinds = {"head": "long", "taken": "long", "depth": "long", "size": "int"}
    typed = lambda rows: rows.select(*(F.col(c).cast(kinds[c]).alias(c) if c in kinds else c for c in columns))
    steps = saved(typed(rest).union(typed(heads)).mapInArrow(
        combine, "conv_id long, n long, depth long, hash binary, size int, node binary, parent binary, last boolean"))
    ends = steps.where("last").select("conv_id", "node").union(plans.where("turns <= head").select("conv_id", "head_print"))
    root = forks.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n")).where("n > 0").select(
        "conv_id", "n", F.lit(0).cast("long").alias("depth"), nothing.alias("hash"), F.lit(0).alias("size"), nothing.alias("node"),
        F.lit(None).cast("binary").alias("parent"))
    return steps.drop("last").unionByName(root), ends


def _with_sums(nodes: DataFrame) -> DataFrame:
    """Adds what depends on other nodes.

    Sums over a node and all below it double their reach at each pass, so even the longest
    conversation takes few passes.
    """
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = saved(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    named = lookup(nodes.where("parent IS NOT NULL").select("node", "parent"), parents, "parent", "n_children").select("node", "parent_conv_id")

    sums = saved(nodes.select("node", F.col("parent").alias("above"), (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                              ((F.col("n_convs") - 1) * F.col("size")).alias("saved_bytes")))
    while not (open_ := sums.where("above IS NOT NULL")).isEmpty():
        below = saved(open_.groupBy("above").agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_bytes").alias("more_bytes"),
                                                 F.count("*").alias("held")))
        further = sums.select(F.col("node").alias("above"), F.col("above").alias("next")).join(below.select("above", "held"), "above")
        further = lookup(open_.select("node", "above"), saved(further), "above", "held").select("node", "next")
        sums = saved(sums.join(further, "node", "left").join(below.withColumnRenamed("above", "node"), "node", "left").select(
            "node", F.col("next").alias("above"), (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved_bytes") + F.coalesce("more_bytes", F.lit(0))).alias("saved_bytes")))
    return nodes.join(named, "node", "left").join(sums, "node").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")


def id_digests(ends: DataFrame) -> DataFrame:
    """For each node, the SHA-256 (lowercase hex) of the conv_ids that end there, in order, with commas between.

    Ids become text in sorted ranges; the last step reads a node's texts in order and holds one at a time.
    """
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ids = batch["node"].to_pylist(), batch["conv_id"].to_pylist()
            cuts = [0, *(i for i in range(1, len(nodes)) if nodes[i] != nodes[i - 1]), len(nodes)]
            groups = [(nodes[a], ids[a], ",".join(map(str, ids[a:b]))) for a, b in zip(cuts, cuts[1:]) if b > a]
            yield pa.RecordBatch.from_arrays([pa.array([g[i] for g in groups], kind) for i, kind in enumerate(
                (pa.binary(), pa.int64(), pa.string()))], ["node", "first", "ids"])

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = None, None
        row = lambda: pa.RecordBatch.from_arrays([pa.array(done[0], pa.binary()), pa.array(done[1], pa.string())], ["node", "ends_sha256"])
        for batch in batches:
            done = [], []
            for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if node == held:
                    total.update(f",{ids}".encode())
                    continue
                if held is not None:
                    done[0].append(held)
                    done[1].append(total.hexdigest())
                held, total = node, hashlib.sha256(ids.encode())
            yield row()
        if held is not None:
            done = [held], [total.hexdigest()]
            yield row()

    texts = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").select("node", "conv_id").mapInArrow(
        write, "node binary, first long, ids string")
    return texts.repartition("node").sortWithinPartitions("node", "first").select("node", "ids").mapInArrow(digest, "node binary, ends_sha256 string")


def _lanes(column: pa.Array | list[bytes]) -> np.ndarray:
    """16-byte values as rows of two 64-bit numbers."""
    fixed = pa.array(column, pa.binary()) if isinstance(column, list) else column
    return np.frombuffer(b"".join(fixed.to_pylist()), np.uint64).reshape(-1, 2)


def _bytes(lanes: np.ndarray) -> pa.Array:
    whole = pa.py_buffer(np.ascontiguousarray(lanes).tobytes())
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(lanes), [None, whole]).cast(pa.binary())


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products modulo PRIME, by halves, so that nothing exceeds 64 bits."""
    s31, s30, s1 = np.uint64(31), np.uint64(30), np.uint64(1)
    half, rest = np.uint64((1 << 31) - 1), np.uint64((1 << 30) - 1)
    a1, a0, b1, b0 = a >> s31, a & half, b >> s31, b & half
    middle = a0 * b1 + a1 * b0
    return _reduced(((a1 * b1) << s1) + (middle >> s30) + ((middle & rest) << s31) + a0 * b0)


def _reduced(x: np.ndarray) -> np.ndarray:
    x = (x & np.uint64(PRIME)) + (x >> np.uint64(61))
    return np.where(x >= PRIME, x - np.uint64(PRIME), x)


def _plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _reduced(a + b)


def _minus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _reduced(a + (np.uint64(PRIME) - b))


def _running_sum(terms: np.ndarray) -> np.ndarray:
    high, low = (np.cumsum(x, 0, dtype=np.uint64) for x in (terms >> np.uint64(31), terms & np.uint64((1 << 31) - 1)))
    return _plus(_times(_reduced(high), np.uint64(1 << 31)), _reduced(low))


@lru_cache(4)
def _bases(attempt: int) -> list[int]:
    return [int.from_bytes(hashlib.sha256(f"{attempt}:{lane}".encode()).digest()) % PRIME for lane in range(2)]


@lru_cache(4)
def _small_powers(attempt: int) -> np.ndarray:
    """The first 2**16 powers of both bases."""
    bases, out = _bases(attempt), np.ones((1, 2), np.uint64)
    while len(out) < 1 << 16:
        out = np.concatenate([out, _times(out, np.array([pow(b, len(out), PRIME) for b in bases], np.uint64))])
    return out


def _power(exponents: np.ndarray, attempt: int) -> np.ndarray:
    """Powers of both bases; exponents may be negative."""
    high, where = np.unique(exponents >> 16, return_inverse=True)
    large = np.array([[pow(b, int(h) << 16, PRIME) for b in _bases(attempt)] for h in high], np.uint64).reshape(-1, 2)
    return _times(_small_powers(attempt)[exponents & 0xFFFF], large[where])


def _joined(a: np.ndarray, length: np.ndarray, b: np.ndarray, attempt: int) -> np.ndarray:
    """The fingerprint of a sequence of that length followed by another."""
    return _plus(a, _times(b, _power(length, attempt)))
