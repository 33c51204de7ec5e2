"""The corpus jobs with their usual settings, each over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstats.llm import chat, conversation_repair, decontamination, exact_duplicates, language_model, licences, near_duplicates, neighbours, packing, prefix_trie, quality, repeats, secret_scan


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The word tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def known_licences() -> list[tuple[str, str]]:
    """Whole licences in the folder that the environment variable LICENCE_DIR names, else those that come with the package.

    A folder that is missing or holds no licence is an error: without them, quoted licences would go unnoticed.
    """
    folder = os.environ.get("LICENCE_DIR") or os.path.join(os.path.dirname(__file__), "licence_texts")
    found = licences.licence_texts(folder)
    if not found:
        raise FileNotFoundError(f"no licence texts in {folder}")
    return found


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, copied or edited: doc_id, item_id, score and place."""
    leaks = decontamination.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return leaks.drop("row_key")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses with its repeated passages, and a digest of the rest."""
    kept = repeats.remove_repeats(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "factors")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    groups = near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), shingle=4)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; a third of the labels, by document, is never learnt from."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = _table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = quality.score(docs.select("doc_id", "text"), quality.learnt(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = packing.pack(_table(spark, tables_dir, "documents"), tokenizer_file())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of secrets in every document: counts and a digest of the known kinds, and all spans."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    counts = {f"n_{kind}": F.size(secret_scan.of_kinds(kind)).cast("long") for kind in secret_scan.KINDS}
    known = secret_scan.of_kinds(*secret_scan.KINDS)
    return found.withColumns(counts | {
        "base_sha256": F.sha2(secret_scan.joined(known), 256), "spans": secret_scan.joined(F.col("secrets"))}).drop("secrets")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names (base columns) or quotes, with where the first and last name stand."""
    found = licences.find_licences(_table(spark, tables_dir, "documents"), known_licences())
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*columns))), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"), labels("phrases.label").alias("base_labels"),
        labels("phrases.label", "notices.label").alias("labels"), "score", "notices")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: digests of its turns and of the assistant's texts."""
    told = chat.format_trees(chat.chain(conversations))
    turns = chat.read_turns(F.col("formatted"))
    learnt = chat.read_loss(F.col("formatted"), F.col("loss"))
    lines = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return told.select("conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log-probability; a seventh of the documents, by id, is never learnt from."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = language_model.train(docs.where(~held_out))
    return language_model.score(docs, model).withColumns({"held_out": held_out, "train_tokens": F.lit(model.tokens).cast("long")})


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stands for each text, white space aside; one row for every document."""
    return exact_duplicates.exact_duplicates(_table(spark, tables_dir, "documents")).drop("row_key")


def conversation_tree(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """Each shared beginning of conversations, with what it saves and a digest of the conversations that end there."""
    nodes, ends = prefix_trie.prefix_trie(turns, forks)
    return nodes.join(prefix_trie.id_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the mended turns for every conv_id of `conversations`, also those without turns."""
    found = conversation_repair.faults_and_edits(turns)
    digests = conversation_repair.text_digests(conversation_repair.repaired(turns, found))
    all_found = conversations.select("conv_id").distinct().join(found, "conv_id", "left").join(digests, "conv_id", "left")
    return all_found.fillna(0).fillna("", ["audit"]).withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
