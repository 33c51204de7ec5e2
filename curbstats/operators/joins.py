"""Joins of tickets with dimension tables such as violation codes, counties and census headers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | Sequence[str] | Column, how: str = "inner") -> DataFrame:
    """Joins a fact table to a dimension. Spark broadcasts the dimension if it is known to be
    under spark.sql.autoBroadcastJoinThreshold, and shuffles both sides otherwise."""
    return fact.join(dim, on, how)
