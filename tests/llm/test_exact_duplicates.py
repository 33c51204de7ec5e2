"""Exact duplicates against a plain grouping, also where many different texts share a hash."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from curbstats.llm import exact_duplicates
from curbstats.llm.exact_duplicates import content_hash

DOCS = "doc_id long, text string, content string, group_size string"


def by_hand(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(c for c in text or "" if c not in " \t\n\v\f\r")].append((-len(text or ""), doc_id is None, doc_id))
    found = []
    for plain, group in groups.items():
        first = min(group, key=lambda g: g[:2] if g[1] else g)
        found += [(doc_id, first[2], len(group), (length, unnamed, doc_id) == first, hashlib.sha256(plain.encode()).hexdigest())
                  for length, unnamed, doc_id in group]
    return Counter(found)


@pytest.mark.parametrize("digest", [content_hash, lambda text: F.substring(content_hash(text), 1, 1)], ids=["whole", "one byte"])
def test_equals_a_plain_grouping(spark, digest):
    rng = random.Random(1)
    texts = ["".join(rng.choice(["a", "é", " ", "\t", "\n", " ", "B"]) for _ in range(rng.randrange(7))) for _ in range(900)]
    texts += ["one very common text"] * 450 + [None, "", " \r\v\f", "word " * 300_000, "word" * 300_000]
    rows = [(i, t, "x", "x") for i, t in enumerate(texts)] + [(None, "a", "x", "x"), (None, None, "x", "x"), (3, texts[3], "x", "x")]
    rng.shuffle(rows)
    found = exact_duplicates.exact_duplicates(spark.createDataFrame(rows, DOCS), digest).drop("row_key").collect()
    assert Counter(map(tuple, found)) == by_hand(rows)


def test_one_document_for_each_text(spark):
    rows = [(5, "a b", "x", "p"), (2, "ab", "y", "q"), (1, "a b", "z", "r"), (1, "a b", "z", "r"), (None, None, None, None), (7, "", "x", "s")]
    left = exact_duplicates.without_copies(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(map(tuple, left)) == [(1, "a b", "z", "r"), (7, "", "x", "s")]
    assert exact_duplicates.exact_duplicates(spark.createDataFrame([], DOCS)).count() == 0
