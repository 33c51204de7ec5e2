"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and gives documents with the same
columns; the last one gives the pieces of the packed sequences.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstats.llm import catalog, decontamination, near_duplicates, packing, quality, secret_scan
from curbstats.llm.exchange import saved


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """Renames columns that a stage doesn't use while it runs, so that none clashes with its own."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        aside = {c: f"document_{c}" for c in docs.columns if c not in ("doc_id", "text", "n_chars")}
        done = stage(spark, docs.withColumnsRenamed(aside), sf_dir)
        return done.withColumnsRenamed({new: old for old, new in aside.items()})

    return run_stage


@keeps_columns
def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that the quality classifier rates below one half."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return quality.score(docs, quality.learnt(docs, labels)).where("score >= 0.5").select(docs.columns)


@keeps_columns
def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    groups = near_duplicates.near_duplicates(docs)
    first = F.min_by("row_key", F.struct(F.isnull("doc_id"), "doc_id", "row_key"))
    kept = groups.groupBy("group_key").agg(first.alias("row_key")).select("row_key")
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select(docs.columns)


@keeps_columns
def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that hold a benchmark item, copied or edited."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("row_key").distinct()
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    return keyed.join(leaks, "row_key", "left_anti").select(docs.columns)


@keeps_columns
def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps every document, with a mark in place of each secret."""
    found = secret_scan.find_secrets(docs)
    hit = F.size("secrets") > 0
    clean = found.withColumn("clean", secret_scan.redact(found))
    return clean.withColumns({"n_chars": F.when(hit, F.length("clean").cast("long")).otherwise(F.col("n_chars")),
                              "text": F.col("clean")}).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 2048."""
    return packing.pack(docs, catalog.tokenizer_file())


STAGES = [
    ("quality", good_documents),
    ("near duplicates", one_of_each_group),
    ("test items", without_test_items),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table of a folder; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
