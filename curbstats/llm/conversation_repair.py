"""The cheapest edits that turn damaged conversations into well-formed ones.

A conversation is well formed if it is empty, or an optional system turn and then user and assistant
turns in alternation, the last by the assistant. Each turn counts by its role and its first fault.
The sequences of such kinds share much, so each batch of conversations is written as a grammar: the
most frequent pair of neighbours becomes a new symbol, again and again (Re-Pair). A symbol stands for
one matrix: the cheapest edits that lead from each state of a well-formed conversation to each other
one. A pair's matrix follows from those of its two symbols and serves all conversations that hold it.
The edits themselves are ropes: two ropes in a row are a new rope that refers to both.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstats.llm.exchange import whole_groups

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
RENAMED, DELETED, INSERTED, UNFINISHED = 1, 2, 5, 5
#: States of a well-formed conversation: nothing yet, and after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: What may follow each state: the role's initial and the next state.
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
LEGAL = ("su", "ua", "au")

#: Kinds of turns: role initial and whether the text breaks off; the last kind has to be deleted.
KINDS = [(role, broken) for role in ("s", "u", "a", "") for broken in (False, True)] + [None]
_SPACE = r"\x20\x09-\x0D"


class Rope:
    """A text made of two ropes or one letter, compared by fingerprints of equal parts."""

    __slots__ = ("length", "print", "power", "left", "right", "letter")

    def __init__(self, left: Rope | None = None, right: Rope | None = None, letter: str = ""):
        self.left, self.right, self.letter = left, right, letter
        if left:
            self.length = left.length + right.length
            self.power = left.power * right.power % _PRIME
            self.print = (left.print * right.power + right.print) % _PRIME
        else:
            self.length, self.power, self.print = len(letter), _BASE if letter else 1, ord(letter) if letter else 0

    def __add__(self, other: Rope) -> Rope:
        return other if not self.length else self if not other.length else Rope(self, other)

    def __lt__(self, other: Rope) -> bool:
        """Order of texts; goes down to the first difference, past parts that are equal."""
        a, b = [self], [other]
        while a and b:
            x, y = a.pop(), b.pop()
            if x.length == y.length and x.print == y.print:
                continue
            if not x.left and not y.left:
                return x.letter < y.letter
            for rope, rest, longer in ((x, a, x.length >= y.length), (y, b, y.length > x.length)):
                rest.extend((rope.right, rope.left) if longer and rope.left else (rope,))
        return bool(b)

    def __str__(self) -> str:
        letters, rest = [], [self]
        while rest:
            rope = rest.pop()
            rest.extend((rope.right, rope.left) if rope.left else ())
            letters.append(rope.letter)
        return "".join(letters)


_PRIME, _BASE = (1 << 127) - 1, 0x5851F42D4C957F2D14057B7EF767814F
_EMPTY = Rope()
#: For each state, the cheapest edits to each state that can be reached: cost and rope.
Matrix = list[dict[int, tuple[int, Rope]]]


def _times(a: Matrix, b: Matrix) -> Matrix:
    """The cheapest edits of one part and then another; of equal costs, the least text."""
    out: Matrix = []
    for row in a:
        best: dict[int, tuple[int, Rope]] = {}
        for middle, (cost, edits) in row.items():
            for end, (more, further) in b[middle].items():
                total = cost + more
                if end not in best or total < best[end][0]:
                    best[end] = total, edits + further
                elif total == best[end][0] and (text := edits + further) < best[end][1]:
                    best[end] = total, text
        out.append(best)
    return out


def _insertions() -> Matrix:
    """Inserted turns between two others; none is inserted twice in one state, as that would only cost more."""
    one = [{state: (0, _EMPTY)} | {after: (INSERTED, Rope(letter=INSERT)) for role, after in NEXT[state].items() if role != "s"}
           for state in NEXT]
    return _times(one, _times(one, one))


def _turn(kind: tuple[str, bool] | None) -> Matrix:
    out: Matrix = [{state: (DELETED, Rope(letter=DELETE))} for state in NEXT]
    if kind:
        role, broken = kind
        for state, following in NEXT.items():
            for initial, after in following.items():
                if initial == role:
                    out[state][after] = UNFINISHED * broken, Rope(letter=KEEP)
                elif initial != "s":
                    out[state][after] = RENAMED + UNFINISHED * broken, Rope(letter=REROLE)
    return out


_INSERTIONS = _insertions()
_TURNS = [_times(_INSERTIONS, _turn(kind)) for kind in KINDS]


def cheapest_edits(sequences: list[np.ndarray]) -> list[tuple[int, str]]:
    """Cost and edits for each sequence of kinds (indexes of KINDS)."""
    matrices = list(_TURNS)
    lengths = np.array([len(s) for s in sequences], np.int64)
    symbols = np.concatenate([np.zeros(0, np.int64), *sequences]).astype(np.int64)
    owner = np.repeat(np.arange(len(sequences)), lengths)
    while len(symbols) > 1:
        pairs = np.where(owner[1:] == owner[:-1], symbols[:-1] * len(matrices) + symbols[1:], -1)
        found, counts = np.unique(pairs[pairs >= 0], return_counts=True)
        if not len(found) or counts.max() < 2:
            break
        pair = found[counts.argmax()]
        at = np.flatnonzero(pairs == pair)
        if pair // len(matrices) == pair % len(matrices):  # in a run of one symbol, every second pair
            run = np.maximum.accumulate(np.where(np.append(True, np.diff(at) > 1), np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
        matrices.append(_times(matrices[pair // len(matrices)], matrices[pair % len(matrices)]))
        symbols[at] = len(matrices) - 1
        symbols, owner = np.delete(symbols, at + 1), np.delete(owner, at + 1)
    out, cuts = [], np.searchsorted(owner, np.arange(len(sequences) + 1))
    for a, b in zip(cuts, cuts[1:]):
        parts = [matrices[s] for s in symbols[a:b]]
        while len(parts) > 1:  # in pairs, so that ropes stay balanced
            parts = [_times(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        whole = _times(parts[0], _INSERTIONS) if parts else _INSERTIONS
        cost, edits = min(whole[START][end] for end in (START, ASSISTANT) if end in whole[START])
        out.append((cost, str(edits)))
    return out


def faults_and_edits(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it.

    Needs conv_id, turn, role and text; further columns are left out, as are rows without a conv_id.
    Null roles and texts are empty. Turns are ordered by number (null first), then by role and text.
    A turn's first fault counts: blank (nothing but white space), duplicate (role and text stood
    earlier), truncated (the last character but white space is not . ! or ?).

    Returns conv_id, gaps (numbers missing between the first and the last), blank, duplicate,
    truncated, illegal (neighbours that a well-formed conversation can't have), cost, and audit,
    one letter for each edit in order: K keeps a turn, R gives it the role user or assistant, D
    deletes it, I inserts an empty one. Blank and repeated turns are always deleted. Of equal costs
    the alphabetically least audit counts. Only a few numbers of each turn are held in a task, not its text.
    """
    judged = _in_order(turns).select(
        "conv_id", "turn", F.substring("role", 1, 1).alias("initial"),
        F.unhex(F.md5(F.concat_ws(":", F.octet_length("role"), "role", "text"))).alias("content"),
        (~F.col("text").rlike(f"[^{_SPACE}]")).alias("blank"), (~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z")).alias("broken"))
    return judged.mapInArrow(
        _judge, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Whole conversations in one partition each, every turn at its place; null roles and texts are empty."""
    known = turns.where("conv_id IS NOT NULL").withColumns({c: F.coalesce(c, F.lit("")) for c in ("role", "text")})
    return known.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "text")


def _judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, cuts in whole_groups(batches, "conv_id"):
        begin, end = cuts[:-1], cuts[1:]
        owner = np.repeat(np.arange(len(begin)), end - begin)
        same = np.append(False, owner[1:] == owner[:-1])
        count = lambda flags: np.add.reduceat(flags.astype(np.int64), begin)

        content = table["content"].combine_chunks().dictionary_encode().indices.to_numpy()
        repeated = np.ones(len(owner), bool)
        repeated[np.unique(owner * len(owner) + content, return_index=True)[1]] = False
        blank = table["blank"].to_numpy()
        repeated &= ~blank
        broken = table["broken"].to_numpy() & ~blank & ~repeated

        initials = table["initial"].to_numpy()
        role = np.select([initials == "s", initials == "u", initials == "a"], [0, 1, 2], 3)
        legal = np.isin(role[:-1] * 4 + role[1:], ["sua".index(a) * 4 + "sua".index(b) for a, b in LEGAL])
        kinds = np.where(blank | repeated, len(KINDS) - 1, 2 * role + broken).astype(np.uint8)

        known = ~table["turn"].is_null().to_numpy()
        turn = table["turn"].fill_null(0).to_numpy()
        new = known & ~(same & np.append(False, known[:-1] & (turn[1:] == turn[:-1])))
        numbered = count(known)
        gaps = np.where(numbered > 0, turn[end - 1] - turn[end - np.maximum(numbered, 1)] + 1 - count(new), 0)

        sequences = [kinds[a:b].tobytes() for a, b in zip(begin, end)]
        different = list(dict.fromkeys(sequences))
        edits = dict(zip(different, cheapest_edits([np.frombuffer(s, np.uint8) for s in different])))
        yield pa.RecordBatch.from_arrays(
            [table["conv_id"].combine_chunks().take(pa.array(begin)), pa.array(gaps), pa.array(count(blank)), pa.array(count(repeated)),
             pa.array(count(broken)), pa.array(count(same & ~np.append(False, legal))),
             pa.array([edits[s][0] for s in sequences], pa.int64()), pa.array([edits[s][1] for s in sequences], pa.string())],
            ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def repaired(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns after the edits of faults_and_edits() for the same turns: conv_id, role, text.

    The turns of a conversation stand in order in one partition. One turn at a time is held.
    """
    plans = audits.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").withColumn("audit", F.lit(None).cast("string"))
    ordered = _in_order(plans.unionByName(rows).withColumn("is_turn", F.col("audit").isNull()), "is_turn")

    def edit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, asked, conv_id = "", 0, False, None
        out: list[tuple[int, str, str]] = []

        def add(role: str, text: str) -> None:
            nonlocal asked
            out.append((conv_id, role, text))
            asked = role.startswith("u")

        def insert() -> None:
            nonlocal at
            while audit[at:at + 1] == INSERT:
                add("assistant" if asked else "user", "")
                at += 1

        def done() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], kind) for i, kind in enumerate(
                (pa.int64(), pa.string(), pa.string()))], ["conv_id", "role", "text"])
            out.clear()
            return rows

        for batch in batches:
            for owner, role, text, plan in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "audit"))):
                if plan is not None:
                    insert()  # what follows the last turn of the conversation before
                    audit, at, asked, conv_id = plan, 0, False, owner
                    continue
                insert()
                if audit[at] == KEEP:
                    add(role, text)
                elif audit[at] == REROLE:
                    add("assistant" if asked else "user", text)
                at += 1
            yield done()
        insert()
        yield done()

    return ordered.select("conv_id", "role", "text", "audit").mapInArrow(edit, "conv_id long, role string, text string")


def text_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 (lowercase hex) of the turns of each conversation, role:text with line feeds between.

    Reads repaired() turns in the order in which they stand, one at a time.
    """
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = None, None
        row = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())],
                                                      ["conv_id", "repaired_sha256"])
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id == held:
                    total.update(b"\n")
                else:
                    if held is not None:
                        rows.append((held, total.hexdigest()))
                    held, total = conv_id, hashlib.sha256()
                total.update(f"{role}:{text}".encode())
            yield row(rows)
        if held is not None:
            yield row([(held, total.hexdigest())])

    return turns.mapInArrow(digest, "conv_id long, repaired_sha256 string")
