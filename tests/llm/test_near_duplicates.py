"""Near-duplicate groups against a comparison of all pairs of full shingle sets."""

import random
import re

import numpy as np
import pytest

from curbstats.llm import near_duplicates as nd
from curbstats.llm.components import components
from curbstats.llm.exchange import whole_groups


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_all_pairs(rows, n, similarity=80):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= similarity * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            least[g] = min(least.get(g, doc_id), doc_id)
    return [(d, len(s), least.get(g) if s else d) for (d, _), s, g in zip(rows, sets, group)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(4000)}"
    texts = [None, "", "  ", "one", "One", "a b", "a b", "x " * 3000, " ".join(word() for _ in range(20000))]
    shared = [word() for _ in range(30)]
    for _ in range(12):
        base = [word() for _ in range(rng.randrange(20, 120))] + shared
        for _ in range(rng.randrange(1, 14)):
            copy = list(base)
            for _ in range(rng.randrange(0, 6)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(i, texts[k]) for i, k in enumerate(order)] + [(3, "repeated id"), (3, "repeated id"), (None, "no id at all")]


@pytest.mark.parametrize("small", [500, 6])
def test_equals_comparison_of_all_pairs(spark, rows, small, monkeypatch):
    monkeypatch.setattr(nd, "SMALL", small)  # 6: nodes branch, and groups are compared in pairs of parts
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component string")
    found = nd.near_duplicates(docs, shingle=4).collect()
    assert sorted(map(str, by_all_pairs(rows, 4))) == sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in found)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found if r.doc_id is not None)


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(50, 50)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 40)}


def test_rows_of_a_large_group_grow_with_its_size(spark, monkeypatch):
    monkeypatch.setattr(nd, "SMALL", 100)
    # All classes under 1900 are linked; of the others, each has one link, every second one to a class of its own kind.
    linked = lambda a, b: (a < 1900) & (b < 1900) | (a - b == np.where(a % 2, 1, 1900)) | (b - a == np.where(b % 2, 1, 1900))
    sent = []

    def with_sets(wanted):
        sent.append(wanted.count())
        return wanted

    def compare(batches):
        for table, cuts in whole_groups(batches, "pair"):
            ids = table["class"].to_numpy()
            yield nd._edge_batch([e for a, b in zip(cuts, cuts[1:]) for e in nd._spread(
                ids[a:b], lambda x, left, own=ids[a:b]: linked(own[x], own[left]))])

    members = spark.range(2000).selectExpr("0L AS group", "id AS class", "2000L AS size")
    found = nd._connections(members, with_sets, compare).collect()
    assert len(found) == 2000 and {r.component for r in found} == {0}
    assert len(sent) == 2 and sum(sent) < 4 * 2000
