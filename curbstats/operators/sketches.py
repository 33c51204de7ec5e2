"""Frequent-item sketch: heavy hitters with one-sided, bounded error.

Each task folds its rows into a Misra-Gries summary of at most m counters (m = ceil(1/error)),
batch by batch, so a task's memory is bounded whatever its input. Summing the partition
summaries per key is a small distributed aggregate; every estimate is at most the true count
and at most N/m below it. Reporting keys whose summed estimate reaches (support - error) * N
therefore lists every key with support * N rows and none with fewer than (support - error) * N.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbstats.operators.materialize import materialize


def _fold(summary: pd.Series, batch_counts: pd.Series, m: int) -> pd.Series:
    """Adds a batch's exact counts to a summary and prunes it back to m counters.

    Pruning subtracts the (m+1)-th largest count from every counter and drops those that
    fall to zero or below; each key's estimate stays within n/(m+1) of its true count.
    """
    merged = summary.add(batch_counts, fill_value=0) if len(summary) else batch_counts
    if len(merged) > m:
        cut = merged.nlargest(m + 1).iloc[-1]
        merged = merged - cut
        merged = merged[merged > 0]
    return merged


def _summaries(m: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            if pdf.empty:
                continue
            rows += len(pdf)
            summary = _fold(summary, pdf["key"].value_counts(sort=False), m)
        out = pd.DataFrame({"key": summary.index.astype(object), "estimate": summary.values})
        out["is_total"] = False
        total = pd.DataFrame({"key": [None], "estimate": [rows], "is_total": [True]})
        yield pd.concat([out, total], ignore_index=True).astype({"estimate": "int64"})
    return run


def heavy_hitters(df: DataFrame, keys: Sequence[str], support: float, error: float,
                  name: str = "count") -> DataFrame:
    """Keys holding at least `support` of the rows, with estimates that never overstate.

    Guarantees, for N input rows: every key with >= support*N rows is listed; no key with
    < (support - error)*N rows is listed; each estimate is <= the true count and at most
    error*N below it.
    """
    if not 0 < error < support <= 1:
        raise ValueError("need 0 < error < support <= 1")
    m = math.ceil(1 / error)
    schema = T.StructType([T.StructField("key", T.StringType(), True),
                           T.StructField("estimate", T.LongType(), False),
                           T.StructField("is_total", T.BooleanType(), False)])
    # One text key per row; a JSON array keeps NULL parts distinct from any text.
    encoded = df.select(F.to_json(F.array(*[F.col(k).cast("string") for k in keys])).alias("key"))
    summaries = materialize(encoded.mapInPandas(_summaries(m), schema))
    total = summaries.where("is_total").agg(F.sum("estimate")).first()[0] or 0
    threshold = (support - error) * total
    merged = (summaries.where(~F.col("is_total")).groupBy("key")
              .agg(F.sum("estimate").cast("bigint").alias(name))
              .where((F.col(name) >= F.lit(threshold)) & (F.col(name) > 0)))
    parts = F.from_json("key", "array<string>")
    return merged.select(*[parts[i].alias(k) for i, k in enumerate(keys)], name)
