"""Looking up fingerprints of one block of documents among those of all other blocks.

A block's distinct fingerprints are sent as sorted binary arrays, one for each range of values. A
task then holds one range of all blocks. Repeats within a block are merged before anything is
sent, so a passage that a third of all documents hold costs one entry for each block.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Bytes of text that a task holds at once, on average.
BLOCK = 1 << 24
#: A key of more than one row in so many is frequent.
FREQUENT = 1000


def block_count(docs: DataFrame) -> int:
    """As many blocks as the session has shuffle partitions, or more where these would hold over `BLOCK` bytes of text."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BLOCK))


def in_blocks(docs: DataFrame, blocks: int, *columns: str) -> DataFrame:
    """The named columns and `block`, dealt out by their values; equal rows share a block."""
    return docs.select(*columns, F.pmod(F.xxhash64(*columns), F.lit(blocks)).cast("int").alias("block")).repartition(blocks, "block")


def range_cuts(ordered: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of `ranges` equal ranges of 64-bit values begins and ends in a sorted array."""
    edges = np.array([(i << 64) // ranges for i in range(ranges)], np.uint64)
    return np.append(np.searchsorted(ordered, edges), len(ordered))


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share.

    A local session without one gets one; on a cluster it has to be set.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def saved(table: DataFrame) -> DataFrame:
    """The table written to the shared folder and read again.

    Later steps start from the files, so a lost executor costs no more than its own tasks.
    """
    path = f"{shared_folder(table.sparkSession)}/tables/{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def lookup(rows: DataFrame, table: DataFrame, key: str, held: str) -> DataFrame:
    """The rows that have a row of the same key in a table of unique keys, with that row's columns.

    The table's column `held` tells how many rows have the key. Keys of over one row in FREQUENT
    are at most FREQUENT in number: they are broadcast, so that no task gets all their rows.
    """
    total = table.agg(F.sum(held)).first()[0] or 0
    frequent = table.where(F.col(held) * FREQUENT > total)
    return rows.join(F.broadcast(frequent), key).unionByName(
        rows.join(F.broadcast(frequent.select(key)), key, "left_anti").join(table, key))


def small_batches(batches: Iterable[pa.RecordBatch], column: str, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes of text, or of one longer text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def list_column(offsets: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Joins batches sorted by a key so that no group is cut; with each, where its groups begin and end."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch[key].to_numpy(zero_copy_only=False)
        if not len(values):
            continue
        if held and held[-1][key][-1].as_py() != values[0]:
            yield _with_groups(held, key)
            held = []
        last = int(np.searchsorted(values, values[-1]))
        if last:
            yield _with_groups([*held, batch.slice(0, last)], key)
            held = []
        held.append(batch.slice(last))
    if held:
        yield _with_groups(held, key)


def _with_groups(batches: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    values = table[key].to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]])


def binary_rows(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for x in column]
