"""Licence, neighbour, language-model and conversation jobs on small tables with odd rows."""

import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curbstats.llm import catalog, chat, language_model, licences, neighbours
from curbstats.llm.words import split_words

DOCS = "doc_id long, text string, labels string"


def test_automaton_gives_longest_known_runs():
    rng = random.Random(1)
    texts = [[rng.randrange(4) for _ in range(12)] for _ in range(5)]
    automaton = licences.SuffixAutomaton(texts)
    runs = defaultdict(set)
    for number, t in enumerate(texts):
        for i in range(12):
            for j in range(i + 1, 13):
                runs[tuple(t[i:j])].add(number)
    state = length = 0
    read = [rng.randrange(5) for _ in range(600)]
    for i, word in enumerate(read):
        state, length = automaton.step(state, length, word)
        best = max((n for n in range(1, 13) if n <= i + 1 and tuple(read[i + 1 - n:i + 1]) in runs), default=0)
        assert length == best
        if best >= licences.RUN:
            assert set(automaton.places[state]) == runs[tuple(read[i + 1 - best:i + 1])]


def test_licences_named_and_quoted(spark):
    texts = ["x Released under the MIT\nLicense. Apache-License mit license", "LICENSED under CC BY-NC 4.0", "the mit and its license",
             "may be redistribution and use in source and binary forms, with or without modification, are permitted!", None, ""]
    rows = licences.find_licences(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)).collect()
    assert [(p.start, p.label) for p in rows[0].phrases] == [(4, "mit"), (6, "apache"), (8, "mit")]
    assert [[n.label for n in r.notices] for r in rows] == [["mit"], ["cc-by-nc"], [], ["bsd"], [], []]
    assert [r.n_words for r in rows] == [10, 7, 5, 16, 0, 0]
    assert [r.score for r in rows[1:3]] == [1.0, 0.0]


def test_passages_of_whole_licences(spark, tmp_path):
    rng = random.Random(7)
    words = lambda n: " ".join(f"w{rng.randrange(500)}" for _ in range(n))
    (tmp_path / "STONE-2").write_text(f"{words(300)} the river keeps all rights to its stones {words(300)}")  # a licence made up for this test
    stone = (tmp_path / "STONE-2").read_text().split()
    warranty = dict(licences.LICENCES)["mit"].split("conditions: ")[1].split(". ")[1]
    hotel = "Breakfast is free of charge. " * 7 + "Parking is free of charge to any person, the pool is free of charge, without limitation."
    texts = [f"{words(40)} {warranty} {words(40)}", hotel, " ".join(stone[100:140] + ["changed"] + stone[141:190]), " ".join(stone[:15]),
             dict(licences.LICENCES)["isc"], "the terms and conditions of the agreement are subject to the rights of the owner of the work",
             " ".join(stone) + " tail" * 200_000]
    found = licences.find_licences(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS), licences.licence_texts(str(tmp_path)))
    spans = [[(n.start, n.end, n.label) for n in r.notices] for r in found.orderBy("doc_id").collect()]
    assert spans[0] == [(40, 40 + len(warranty.replace("/", " ").split()), "mit")]
    assert spans[1] == spans[3] == spans[5] == []
    assert spans[2] == [(0, 90, "stone")] and spans[6] == [(0, len(stone), "stone")]
    assert {label for *_, label in spans[4]} == {"isc"}
    assert licences.find_licences(spark.createDataFrame([], DOCS)).count() == 0


def test_licences_come_with_the_package_and_a_missing_folder_is_an_error(monkeypatch, tmp_path):
    monkeypatch.delenv("LICENCE_DIR", raising=False)
    assert {"apache", "gpl", "lgpl", "mpl"} <= {label for label, _ in catalog.known_licences()}
    for folder in (tmp_path, tmp_path / "missing"):
        monkeypatch.setenv("LICENCE_DIR", str(folder))
        with pytest.raises(FileNotFoundError):
            catalog.known_licences()


@pytest.mark.parametrize("part", [neighbours.PART, 7])
def test_nearest_of_few_vectors_are_exact(spark, part, monkeypatch):
    monkeypatch.setattr(neighbours, "PART", part)  # 7: each leaf is compared in many pairs of parts
    rng = np.random.default_rng(3)
    points = [rng.normal(size=8) * rng.uniform(0.5, 3) for _ in range(150)] + [np.ones(8)] * 40
    rows = [(i, [float(np.float32(x)) for x in p], 0) for i, p in enumerate(points)]
    odd = [(900, None, 0), (901, [0.0] * 8, 0), (902, [float("nan")] * 8, 0), (903, [None] * 8, 0), (None, [1.0] * 8, 0), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score int")
    found = neighbours.nearest(table, table.where("vec_id % 10 = 0"), k=5, share=1).orderBy("query_id", "rank").collect()
    matrix = np.array([r[1] for r in rows])
    expected = []
    for q in range(0, 190, 10):
        scores = matrix @ matrix[q]
        order = [int(i) for i in np.lexsort((np.arange(190), -np.round(scores, 9))) if i != q][:5]
        expected += [(q, n + 1, i, pytest.approx(scores[i])) for n, i in enumerate(order)]
    assert [tuple(r) for r in found] == expected
    assert neighbours.nearest(table.where("vec_id > 899"), table).count() == 0


@pytest.mark.parametrize("n,spread", [(400, 0), (3000, 0), (12000, 1)])
def test_recall_without_any_structure(spark, n, spread):
    rng = np.random.default_rng(8)  # spread: vectors of very unequal lengths
    points = (rng.normal(size=(n, 48)) * rng.lognormal(0, spread, (n, 1))).astype(np.float32)
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0")).collect()
    scores = points.astype(np.float64) @ points.T
    np.fill_diagonal(scores, -np.inf)
    best = {(q, int(i)) for q in range(0, n, 20) for i in np.argsort(-scores[q])[:20]}
    assert len(found) == len(best) and len(best & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(best)


def test_rows_sent_at_once_change_no_neighbours(spark, monkeypatch):
    points = np.random.default_rng(4).normal(size=(3000, 8)).astype(np.float32)
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    found = [sorted(map(tuple, neighbours.nearest(table, table.where("vec_id % 20 = 0")).collect()))]
    monkeypatch.setattr(neighbours, "ROWS", 90)
    monkeypatch.setattr(neighbours, "TASK_ROWS", 700)
    found.append(sorted(map(tuple, neighbours.nearest(table, table.where("vec_id % 20 = 0")).collect())))
    assert len(found[0]) == 3000 and found[0] == found[1]


def test_memory_for_scores_does_not_follow_the_candidates_that_are_good_enough():
    points = np.random.default_rng(5).normal(size=(4096, 64))
    tracemalloc.start()
    query, other, score = neighbours._best(points[:256], np.arange(256), np.full(256, -np.inf), points, np.arange(4096), 20)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(score) == 256 * 20 and (query != other).all()
    assert peak < 100e6  # a million pairs of vectors would take over 1 GB


@pytest.mark.parametrize("ranges", [3, 50])
def test_probabilities_of_all_words_add_up_to_one(spark, ranges):
    rng = random.Random(5)
    texts = [" ".join(f"w{min(rng.randrange(40), rng.randrange(40))}" for _ in range(rng.randrange(30))) for _ in range(80)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    model = language_model.train(docs, ranges=ranges)
    vocabulary = sorted({w for t in texts for w in (t or "").split()})
    assert (model.vocabulary, model.tokens) == (len(vocabulary) + 1, sum(len((t or "").split()) + 1 for t in texts))
    prints = np.append(split_words(pa.array([" ".join(vocabulary)])).prints, language_model.END)
    counts = language_model._Counts(model, "")
    for before in (prints[0], prints[7], language_model.BEGIN, np.uint64(12345)):
        seen, chance = counts.chances(np.full(len(prints), before), prints)
        assert seen.min() > 0 and chance.min() > 0
        assert chance.sum() + model.unseen * (1 if before == 12345 else _freed(counts, before)) == pytest.approx(1)
    empty = spark.createDataFrame([], DOCS)
    rows = language_model.score(docs, language_model.train(empty)).collect()
    assert len(rows) == len(texts) and all(r.n_known == 0 and np.isfinite(r.score) for r in rows)


def _freed(counts, before):
    total, *few = counts.find("contexts", np.array([before]))[0]
    return np.array(few) @ counts.model.discounts[1:] / total


def test_best_branch_of_reply_trees(spark):
    # Made-up messages: tree 1 has three paths, tree 2 only a circle, tree 3 a chain of 40 turns.
    rows = [(1, 1, None, "user", "a & b", 0.0), (1, 2, 1, "assistant", "low </turn>\n", 0.1), (1, 3, 1, "assistant", "&lt; high", 0.9),
            (1, 4, 3, "us>er", None, 0.0), (1, 5, 3, None, "other", None), (2, 1, 2, "user", "x", 0.0), (2, 2, 1, "user", "y", 0.0),
            (2, 3, 2, "user", "z", 0.0)]
    rows += [(3, i, i - 1 if i else None, "assistant", str(i), 0.0) for i in range(40)]
    messages = spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, role string, text string, score double")
    told = chat.format_trees(messages, branches=2)
    found = {(r.conv_id, r.branch): r for r in told.select(
        "conv_id", "branch", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss(F.col("formatted"), F.col("loss")).alias("learnt")).collect()}
    assert set(found) == {(1, 1), (1, 2), (3, 1)}
    assert [tuple(t) for t in found[1, 1].turns] == [("user", "a & b"), ("assistant", "&lt; high"), ("us>er", "")]
    assert found[1, 1].learnt == "&lt; high" and found[3, 1].learnt == "".join(map(str, range(40)))


def test_chains_of_odd_turns(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, None, None), (None, 0, "assistant", "b")]
    told = chat.format_trees(chat.chain(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()
    assert Counter((r.conv_id, r.formatted.count("</turn>")) for r in told) == {(1, 3): 1, (None, 1): 1}
    assert chat.format_trees(chat.chain(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0
