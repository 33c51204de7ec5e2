"""Repairs of conversations against a search over all edits. All turns and faults are made up for the test."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from curbstats.llm import catalog, conversation_repair
from curbstats.llm.conversation_repair import KINDS, Rope, cheapest_edits

TURNS = "conv_id long, turn int, role string, text string, audit string"


def apply(kinds, edits):
    """Cost and role initials, or None if the edits don't fit the turns."""
    cost, roles, left = 0, "", list(kinds)
    for e in edits:
        expected = "a" if roles.endswith("u") else "u"
        if e == "I":
            cost, roles = cost + 5, roles + expected
            continue
        if not left:
            return None
        kind = left.pop(0)
        if e == "D":
            cost += 2
        elif kind is None:
            return None
        else:
            cost += 5 * kind[1] + (e == "R")
            roles += kind[0] or "?" if e == "K" else expected
    return None if left or not re.fullmatch("(s?(ua)+)?", roles) else (cost, roles)


def best(kinds):
    fits = ((apply(kinds, edits), "".join(edits)) for n in range(len(kinds), len(kinds) + 3) for edits in product("DIKR", repeat=n))
    return min((found[0], edits) for found, edits in fits if found)


def test_edits_are_the_cheapest_and_least():
    rng = random.Random(1)
    short = [[i] for i in range(len(KINDS))] + [[rng.randrange(len(KINDS)) for _ in range(rng.randrange(5))] for _ in range(150)]
    assert cheapest_edits([np.array(s, np.int64) for s in short]) == [best([KINDS[i] for i in s]) for s in short]


def test_long_sequences_cost_what_their_edits_say():
    rng = random.Random(2)
    sequences = [np.array([rng.choice([2, 4, 4, 2, 3, 8, 0, 6]) for _ in range(n)]) for n in (1000, 20_000)] + [np.array([2, 4] * 5000), np.full(9999, 2)]
    found = cheapest_edits(sequences)
    for s, (cost, edits) in zip(sequences, found):
        assert apply([KINDS[i] for i in s], edits)[0] == cost
    assert found[2] == (0, "K" * 10_000)
    alone = [cheapest_edits([s])[0] for s in sequences]
    assert alone == found


def test_ropes_compare_as_texts():
    rng = random.Random(3)
    for _ in range(2000):
        texts = ["".join(rng.choice("DK") for _ in range(rng.randrange(1, 9))) for _ in range(2)]
        ropes = []
        for text in texts:
            parts = [Rope(letter=c) for c in text]
            while len(parts) > 1:
                i = rng.randrange(len(parts) - 1)
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            ropes += parts
        assert (ropes[0] < ropes[1]) == (texts[0] < texts[1]) and [str(r) for r in ropes] == texts


def by_hand(turns, conv_ids):
    own = defaultdict(list)
    for conv_id, turn, role, text, _ in turns:
        own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    for conv_id in conv_ids:
        rows, seen, kinds, faults = sorted(own[conv_id]), set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
        for *_, role, text in rows:
            bare = text.strip(" \t\n\v\f\r")
            fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
            seen.add((role, text))
            if fault:
                faults[fault] += 1
            initial = role[:1] if role[:1] in ("s", "u", "a") else ""
            kinds.append(None if fault in ("blank", "duplicate") else (initial, fault == "truncated"))
        numbers = [t for known, t, *_ in rows if known]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        cost, audit = best(kinds)
        left, out = list(rows), []
        for e in audit:
            role, text = ("", "") if e == "I" else left.pop(0)[2:]
            expected = "assistant" if out and out[-1][0] == "u" else "user"
            out += [] if e == "D" else [f"{role if e == 'K' else expected}:{text}"]
        yield (conv_id, gaps, *faults.values(), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_conversations_equal_a_search_over_all_edits(spark):
    rng = random.Random(4)
    texts = ["Yes.", "No! \n", "Why", " \t", "", None, "é?", "Well. then"]
    turns = [(c, rng.choice([None, t, t, t + 1]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]), rng.choice(texts), "x")
             for c in range(150) for t in range(rng.randrange(6))]
    table = spark.createDataFrame(turns + [(None, 1, "user", "nobody", "x")], TURNS)
    found = catalog.repaired_conversations(table, spark.range(150).select(F.col("id").alias("conv_id"))).orderBy("conv_id").collect()
    assert [tuple(r) for r in found] == list(by_hand(turns, range(150)))


def test_one_very_long_conversation_and_none(spark):
    turns = [(1, t, "assistant" if t % 2 else "user", f"Turn {t}.", "x") for t in range(30_000)]
    table = spark.createDataFrame(turns, TURNS)
    found = conversation_repair.faults_and_edits(table)
    assert [(r.cost, r.audit) for r in found.collect()] == [(0, "K" * 30_000)]
    assert conversation_repair.repaired(table, found).collect() == [(1, role, text) for _, _, role, text, _ in turns]
    none = spark.createDataFrame([], TURNS)
    assert conversation_repair.faults_and_edits(none).count() == catalog.repaired_conversations(none, none).count() == 0
