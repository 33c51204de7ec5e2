"""Documents whose texts are the same but for white space.

Texts are grouped by a 128-bit hash of what is left without white space, and within a hash by the
text itself, so that no collision joins different texts. Copies are merged where they are read:
a text that a third of all documents hold is sent once by each task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstats.llm.exchange import lookup, saved

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def content_hash(text: Column) -> Column:
    """128 bits, as binary."""
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = content_hash) -> DataFrame:
    """Each document with the one that stands for its text.

    Needs doc_id and text; further columns are left out. A null text is empty, and all empty texts
    are equal. Of equal texts the longest original (in characters, white space included) stays,
    then the one with the smallest doc_id; a null id comes last.

    Returns one row for each input row: doc_id, row_key (a hash of id and text, to find the row
    again), keep_id (the doc_id of the document that stays), group_size (rows with this text),
    kept (whether this is the document that stays; rows that repeat its id and length are kept
    with it) and text_sha256 (of the text without white space).
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), F.length(text).alias("length"),
                        F.regexp_replace(text, WHITE_SPACE, "").alias("plain")).withColumn("content", digest(F.col("plain")))
    rows = saved(texts.drop("plain"))
    groups = saved(_groups(texts).drop("plain"))
    collided = groups.groupBy("content").count().where("count > 1").select("content")
    if collided.isEmpty():
        return _told(lookup(rows, groups, "content", "group_size"))
    collided = saved(collided)
    apart = texts.join(collided, "content", "left_semi")
    return _told(lookup(rows.join(collided, "content", "left_anti"), groups.join(collided, "content", "left_anti"), "content", "group_size")
                 .unionByName(apart.join(_groups(apart), ["content", "plain"]).drop("plain")))


def without_copies(docs: DataFrame) -> DataFrame:
    """The input's rows and columns with one document for each text."""
    kept = exact_duplicates(docs).where("kept").select(F.col("row_key").alias("kept_row_key"))
    return docs.join(kept, F.xxhash64(docs["doc_id"], docs["text"]) == kept["kept_row_key"], "left_semi").dropDuplicates(["doc_id", "text"])


def _groups(texts: DataFrame) -> DataFrame:
    """One row for each text, compared as a whole."""
    order = F.struct((-F.col("length")).alias("shorter"), F.isnull("doc_id").alias("unnamed"), "doc_id")
    return texts.groupBy("content", "plain").agg(F.count("*").alias("group_size"), F.min(order).alias("first")).select(
        "content", "plain", "group_size", F.col("first.doc_id").alias("keep_id"), (-F.col("first.shorter")).alias("keep_length"),
        F.sha2("plain", 256).alias("text_sha256"))


def _told(found: DataFrame) -> DataFrame:
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("length") == F.col("keep_length"))
    return found.select("doc_id", "row_key", "keep_id", "group_size", kept.alias("kept"), "text_sha256")
