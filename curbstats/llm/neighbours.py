"""Nearest vectors by largest inner product, through a forest of random-projection trees.

The trees are grown on a bounded sample and index every vector. A query goes down all trees at
once: one priority queue holds the branches not taken, and the most promising is followed next,
whatever its tree. The vectors of the leaves it reaches are ranked by their exact inner product;
those that many vectors of the sample surpass are left out before.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbstats.llm.exchange import saved
from curbstats.llm.words import mix

TREES = 10
#: Vectors in a leaf, about; the number of leaves follows the number of vectors.
LEAF = 256
#: Queries visit as many leaves as so many queries from the sample need to find this share of their nearest in the
#: sample. Clustered vectors need few leaves; those without structure, or of very unequal lengths, a tenth or more.
TRIALS, RECALL = 64, 0.96
#: A query visits at least so many leaves: a small table has few, and each tree splits it differently.
FEWEST = 2 * TREES
#: The trees are grown on so many vectors at most, chosen by a hash.
SAMPLE = 1 << 15
#: Vectors, and queries, that are compared at once: larger leaves are compared in pairs of parts.
PART = 1 << 14
#: Rows that are sent on or scored at once, and those that a task makes of its queries, about.
ROWS, TASK_ROWS = 1 << 16, 1 << 20


class Forest:
    """Complete binary trees; node i has the children 2i and 2i + 1, the root is 1."""

    def __init__(self, sample: np.ndarray, depth: int, trees: int = TREES):
        rng = np.random.default_rng(17)
        self.depth, self.norm = depth, 0.0
        self.planes = np.zeros((trees, 1 << depth, sample.shape[1]), np.float32)
        self.cuts = np.zeros((trees, 1 << depth), np.float32)
        for planes, cuts in zip(self.planes, self.cuts):
            rows = {1: np.arange(len(sample))}
            for node in range(1, 1 << depth):
                own = rows.pop(node)
                ends = sample[rng.choice(own, 2)] if len(own) else np.zeros((2, sample.shape[1]), np.float32)
                planes[node] = ends[0] - ends[1] if (ends[0] != ends[1]).any() else rng.normal(size=sample.shape[1])
                planes[node] /= np.linalg.norm(planes[node])
                side = sample[own] @ planes[node]
                cuts[node] = np.median(side) if len(own) else 0
                rows[2 * node], rows[2 * node + 1] = own[side <= cuts[node]], own[side > cuts[node]]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        out = np.ones((len(self.planes), len(vectors)), np.int64)
        for tree, node in enumerate(out):
            for _ in range(self.depth):
                side = np.einsum("ij,ij->i", vectors, self.planes[tree, node]) > self.cuts[tree, node]
                node *= 2
                node += side
        return out

    def visits(self, vector: np.ndarray, most: int) -> list[tuple[int, int]]:
        """The (tree, leaf) pairs to search, most promising first."""
        margins = self.planes @ vector - self.cuts
        queue = [(-np.inf, tree, 1) for tree in range(len(self.planes))]
        found = []
        while queue and len(found) < most:
            worst, tree, node = heapq.heappop(queue)
            while node < 1 << self.depth:
                margin = float(margins[tree, node])
                heapq.heappush(queue, (max(worst, abs(margin)), tree, 2 * node + (margin <= 0)))
                node = 2 * node + (margin > 0)
            found.append((tree, node))
        return found


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float | None = None) -> DataFrame:
    """The k vectors with the largest inner product for each query: query_id, rank, vec_id, score.

    Both tables need vec_id and embedding; further columns are left out. A query's own id is no
    candidate. `share` is that of all leaves that a query visits; by default it follows from the
    recall that is measured on a sample. Null and zero vectors and those with null or non-finite components take no part,
    nor do rows without an id; repeated rows count once. Ties go to the smaller vec_id.
    """
    base, asked = _usable(vectors), _usable(queries)
    # Of equal vectors only the k + 1 smallest ids can be among a query's nearest.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    few = saved(base.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1))
    total, norm, size = few.agg(F.count("*"), F.max(_square("embedding")), F.max(F.size("embedding"))).first()
    depth = max(0, int(np.ceil(np.log2(max(1, min(total or 1, SAMPLE * 16) / LEAF)))))
    norm, size = norm or 1.0, size or 1
    if not total:
        asked = asked.where("false")
    # One of each vector: else the best of the sample could be copies of one, in leaves that a query doesn't visit.
    sample = few.where("copy = 1").orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toArrow()["embedding"]
    known = _matrix(sample, size)
    trees = Forest(_raised(known, norm), depth) if total else None
    visits = max(FEWEST, _visits_needed(trees, known, norm, k) if share is None and total else int(np.ceil((share or 0) * TREES * 2 ** depth)))
    forest = vectors.sparkSession.sparkContext.broadcast(trees)
    known = vectors.sparkSession.sparkContext.broadcast(known)
    parts = int(np.ceil((total or 1) / 2 ** depth / PART))
    questions = asked.count()
    query_parts = int(np.ceil(max(1, questions * min(1, visits / (TREES * 2 ** depth))) / PART))
    # A query becomes a row for each leaf that it visits, so even a small table of queries is dealt to many tasks.
    asked = asked.repartition(int(np.ceil(max(1, questions * visits * parts) / TASK_ROWS)), "vec_id")

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch["embedding"], size)
            leaves = forest.value.leaves(_raised(matrix, norm))
            data = pa.array([v.tobytes() for v in matrix], pa.binary())
            part = _dealt(batch["vec_id"], parts)
            for tree, leaf in enumerate(leaves):
                for other in range(query_parts):
                    yield _batch(np.full(len(leaf), tree), (leaf * parts + part) * query_parts + other, batch["vec_id"], data)

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        few_queries = max(1, ROWS // visits)
        for batch in (whole.slice(i, few_queries) for whole in batches for i in range(0, whole.num_rows, few_queries)):
            matrix = _matrix(batch["embedding"], size)
            least = _least(matrix, known.value, k)
            pairs = [forest.value.visits(v, visits) for v in _pointed(matrix, norm)]
            row = np.repeat(np.arange(len(pairs)), [len(p) for p in pairs])
            tree, leaf = np.array([x for p in pairs for x in p], np.int64).reshape(-1, 2).T
            data = pa.array([v.tobytes() for v in matrix], pa.binary()).take(pa.array(row))
            ids, part = batch["vec_id"].take(pa.array(row)), _dealt(batch["vec_id"], query_parts)[row]
            for other in range(parts):
                yield _batch(tree, (leaf * parts + other) * query_parts + part, ids, data, least[row])

    def rank(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, own = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        if not len(ids) or not len(own):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        candidates, points, least = _doubles(left["data"]), _doubles(right["data"]), right["least"].to_numpy()
        found = []
        for i in range(0, len(own), 256):
            query, other, score = _best(points[i:i + 256], own[i:i + 256], least[i:i + 256], candidates, ids, k)
            found.append(pa.table({"query_id": own[query + i], "vec_id": ids[other], "score": score}))
        return pa.concat_tables(found)

    index_schema = "tree int, leaf long, vec_id long, data binary"
    found = (few.select("vec_id", "embedding").mapInArrow(index, index_schema).groupBy("tree", "leaf")
             .cogroup(asked.mapInArrow(ask, index_schema + ", least double").groupBy("tree", "leaf"))
             .applyInArrow(rank, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def _pointed(matrix: np.ndarray, norm: float) -> np.ndarray:
    """Queries for the forest, as long as the raised vectors, so that short ones are told apart as well as long ones."""
    squares = np.einsum("ij,ij->i", matrix.astype(np.float64), matrix)
    return np.column_stack([matrix * np.sqrt(norm / squares)[:, None], np.zeros(len(matrix))]).astype(np.float32)


def _visits_needed(forest: Forest, known: np.ndarray, norm: float, k: int) -> int:
    """How many leaves a query has to visit for a recall of RECALL.

    Measured among the vectors of the sample. The nearest of all vectors are nearer than those of
    the sample, and so no harder to find.
    """
    trials, every = known[:TRIALS], len(forest.planes) << forest.depth
    leaves = forest.leaves(_raised(known, norm))
    scores = trials.astype(np.float64) @ known.T
    scores[np.arange(len(trials)), np.arange(len(trials))] = -np.inf
    found = []
    for query, row in zip(_pointed(trials, norm), scores):
        turn = np.zeros((len(forest.planes), 2 << forest.depth), np.int64)
        for i, place in enumerate(forest.visits(query, every), 1):
            turn[place] = i
        nearest = np.argsort(-row)[:min(k, len(known) - 1)]
        found += turn[np.arange(len(leaves))[:, None], leaves[:, nearest]].min(0).tolist()
    return int(np.ceil(np.quantile(found, RECALL))) if found else every


def _dealt(ids: pa.Array, parts: int) -> np.ndarray:
    """A part for each id, spread evenly whatever the ids have in common."""
    return (mix(ids.to_numpy().view(np.uint64)) % np.uint64(parts)).astype(np.int64)


def _least(queries: np.ndarray, known: np.ndarray, k: int) -> np.ndarray:
    """A score that far more than k vectors reach, as 4 * (k + 1) of the sample alone do.

    Lower ones need not be sent on. It is no higher than that of the k-th nearest, and leaves k
    to find where some of the nearest are in leaves that aren't visited.
    """
    out, enough = np.full(len(queries), -np.inf), 4 * (k + 1)
    if len(known) >= enough:
        for i in range(0, len(queries), 64):
            scores = queries[i:i + 64].astype(np.float32) @ known.T
            best = np.partition(scores, -enough, axis=1)[:, -enough]
            out[i:i + 64] = best - 1e-4 * np.abs(scores).max(1)
    return out


def _best(points: np.ndarray, own: np.ndarray, least: np.ndarray, candidates: np.ndarray, ids: np.ndarray,
          k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the queries and of their k best candidates that reach `least`, with the scores."""
    scores = points @ candidates.T
    scores[own[:, None] == ids] = -np.inf
    if len(ids) > k:  # only those near the k-th best or above are scored again, however many reach `least`
        near = 1e-9 * np.sqrt((points ** 2).sum(1) * (candidates ** 2).sum(1).max())
        least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k] - near)
    query, other = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    # Summed in this way, scores are the same for equal vectors, whatever their place.
    score = np.concatenate([np.zeros(0), *((points[query[i:i + ROWS]] * candidates[other[i:i + ROWS]]).sum(1) for i in range(0, len(query), ROWS))])
    order = np.lexsort((ids[other], -score, query))
    query, other, score = query[order], other[order], score[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[best], other[best], score[best]


def _square(column: str):
    return F.aggregate(column, F.lit(0.0), lambda total, x: total + x.cast("double") * x)


def _usable(vectors: DataFrame) -> DataFrame:
    square = _square("embedding")
    return saved(vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & (square > 0) & (square < float("inf"))).distinct())


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(-1, size)


def _doubles(column: pa.ChunkedArray) -> np.ndarray:
    return np.stack([np.frombuffer(x.as_buffer(), np.float32) for x in column]).astype(np.float64)


def _raised(matrix: np.ndarray, norm: float) -> np.ndarray:
    """With one more component all vectors are equally long, so the largest product is the nearest point."""
    rest = norm - np.einsum("ij,ij->i", matrix.astype(np.float64), matrix)
    return np.column_stack([matrix, np.sqrt(np.maximum(0, rest))]).astype(np.float32)


def _batch(tree: np.ndarray, leaf: np.ndarray, ids: pa.Array, data: pa.Array, *least: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(tree.astype(np.int32)), pa.array(leaf), ids, data, *map(pa.array, least)],
                                      ["tree", "leaf", "vec_id", "data", "least"][:4 + len(least)])
