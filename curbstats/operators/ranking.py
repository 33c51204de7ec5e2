"""Counting and ranking operators.

Counts are hash aggregations with a map-side partial step, so a county holding a third of all
tickets is pre-summed in every scan task before the shuffle. Ranking runs a window over the
aggregated rows only; with a `rank <= k` filter on `row_number`, Spark inserts a
WindowGroupLimit before and after the exchange, so each task ships at most k rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OrderKey = str | Column


def count_by(df: DataFrame, keys: Sequence[str], name: str = "violations") -> DataFrame:
    """One row per key combination present, with its row count as a bigint."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _order(count: str, tie_keys: Sequence[OrderKey]) -> list[Column]:
    ties = [F.col(k).asc() if isinstance(k, str) else k for k in tie_keys]
    return [F.col(count).desc(), *ties]


def rank_within_group(df: DataFrame, group: Sequence[str], tie_keys: Sequence[OrderKey],
                      count: str = "violations", name: str = "rank") -> DataFrame:
    """Adds a 1-based, gap-free rank by descending count; ties go to the smaller key."""
    w = Window.partitionBy(*group).orderBy(*_order(count, tie_keys))
    return df.withColumn(name, F.row_number().over(w))


def top_k_per_group(df: DataFrame, group: Sequence[str], tie_keys: Sequence[OrderKey], k: int,
                    count: str = "violations", name: str = "rank") -> DataFrame:
    """At most k rows per group, highest count first; ties never extend the list."""
    if k < 1:
        raise ValueError("k must be at least 1")
    return rank_within_group(df, group, tie_keys, count, name).where(F.col(name) <= k)


def top_one_per_group(df: DataFrame, group: Sequence[str], tie_keys: Sequence[OrderKey],
                      count: str = "violations") -> DataFrame:
    """The row with the highest count in each group; the count is kept."""
    return top_k_per_group(df, group, tie_keys, 1, count, "_rank").drop("_rank")


def top_k_overall(df: DataFrame, tie_keys: Sequence[OrderKey], k: int, count: str,
                  name: str = "rank") -> DataFrame:
    """The k rows with the highest count over the whole input, ranked 1..k.

    A global ranking; Spark plans it as a TakeOrderedAndProject-style top-k, so each task
    keeps only k rows before the single final merge.
    """
    top = df.orderBy(*_order(count, tie_keys)).limit(k)
    w = Window.orderBy(*_order(count, tie_keys))
    return top.withColumn(name, F.row_number().over(w))


def share_of(df: DataFrame, group: Sequence[str], count: str = "violations",
             name: str = "share") -> DataFrame:
    """Adds count / (sum of counts in its group) as a double."""
    w = Window.partitionBy(*group)
    return df.withColumn(name, F.try_divide(F.col(count), F.sum(count).over(w)))
