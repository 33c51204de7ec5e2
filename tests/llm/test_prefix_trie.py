"""The tree of shared beginnings against plain sequences put together turn by turn. All turns are made up."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from curbstats.llm import catalog, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string"
FORKS = "conv_id long, base_id long, head int"


def by_hand(turns, forks):
    own = defaultdict(list)
    for conv_id, turn, role, text, _ in turns:
        own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    plain = {c: [t[2:] for t in sorted(rows)] for c, rows in own.items()}
    whole = {c: plain.get(b, [])[:h] + plain.get(c, [])[h:] for c, b, h in forks}
    members = defaultdict(list)
    for c, turns in whole.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    found = Counter()
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaf = lambda n: not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(ids) if len(whole[c]) == len(node))
        found[min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(n) == len(node) + 1 for n in below),
              sum(map(leaf, below)), saved, hashlib.sha256(ends.encode()).hexdigest()] += 1
    return found


def made(seed, n):
    rng = random.Random(seed)
    turns = [(c, t, rng.choice(["user", "assistant", None]), rng.choice(["a", "é", "", None]), "x")
             for c in range(n) for t in range(rng.randrange(6))]
    turns += [(n, t, "user", "again", "x") for t in range(300)] + [(3, None, "user", "a", "x"), (4, 1, "user", "b", "x"), (4, 1, "user", "b", "x")]
    forks = [(c, rng.choice([c, c - c % 5, n, 10 ** 6, None]), rng.randrange(5)) for c in range(n + 1)]
    return turns, forks + [(n + 1, n, 290), (n + 2, n, 400), (n + 3, None, 0)]


@pytest.mark.parametrize("weak", [None, "turns", "all"])
def test_equals_sequences_put_together(spark, weak, monkeypatch):
    turns, forks = made(1, 60)
    tables = spark.createDataFrame(turns + [(None, 1, "user", "nobody", "x")], TURNS), spark.createDataFrame(forks, FORKS)
    if weak == "turns":  # different turns share a hash at first
        strong = prefix_trie.turn_hash
        digest = lambda role, text, attempt: strong(role, F.substring(text, 1, 0) if attempt == 0 else text, attempt)
        nodes, ends = prefix_trie.prefix_trie(*tables, digest)
        assert nodes.count() == sum(by_hand(turns, forks).values()) and ends.count() == len(forks)
        return
    if weak == "all":  # powers of one: the order of turns makes no difference at first
        monkeypatch.setattr(prefix_trie, "_bases", lambda attempt: [1 + attempt * 10 ** 9, 1 + attempt * 10 ** 12])
        prefix_trie._small_powers.cache_clear()
    assert Counter(map(tuple, catalog.conversation_tree(*tables).collect())) == by_hand(turns, forks)
    prefix_trie._small_powers.cache_clear()


def test_conversations_as_they_stand_and_none(spark):
    turns, _ = made(2, 20)
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame(turns, TURNS))
    ids = sorted({t[0] for t in turns})
    expected = by_hand(turns, [(c, c, 0) for c in ids])
    assert Counter(tuple(r)[1:] for r in nodes.collect()) == Counter(k[:-1] for k in expected.elements())
    assert sorted(r.conv_id for r in ends.collect()) == ids
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame([], TURNS))
    assert nodes.count() == ends.count() == 0
