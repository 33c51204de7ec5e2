"""Secrets in texts: known patterns, and strings too random to be words.

Everything is a column expression: a table is scanned where it lies, without a shuffle or Python.
Positions are those of characters (code points).
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, cheap test for a match, pattern, group that holds the secret, and its least length.
PATTERNS = [
    ("assign", r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]",
     r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    ("access", "AKIA", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]{16}", r"[0-9a-f]{16,}", 0, 16),  # shorter runs would fail anyway
]
KINDS = [kind for kind, *_ in PATTERNS]

_ALONE, _ENDS = r"(?<![A-Za-z0-9+/_=-])", r"={0,2}(?![A-Za-z0-9+/_=-])"
#: Character classes of random strings: kind, candidates, window in characters, least bits a character, least breaks.
#: Fewer characters to choose from give fewer bits, and letters alone fewer breaks.
RANDOM = [
    ("random_hex", r"\b(?=[A-Fa-f]*[0-9])(?=[0-9]*[A-Fa-f])[0-9A-Fa-f]{24,}\b", 24, 2.9, 0),
    ("random_text", rf"{_ALONE}(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{{20,}}{_ENDS}", 20, 3.6, 6),
    ("random_small", rf"{_ALONE}(?=[a-z+/_-]*[0-9])(?=[0-9a-f+/_-]*[g-z])[a-z0-9+/_-]{{20,}}{_ENDS}", 20, 3.3, 6),
    ("random_letters", rf"{_ALONE}[A-Za-z+/_-]{{20,}}{_ENDS}", 20, 3.2, 4),
]
#: A break is a character whose successor seldom follows it in words, names, dates and paths: a letter beside a
#: digit, a capital in a word that begins no other, or two letters that hardly any word has. Paths and hyphenated
#: words have as many bits a character as keys, but few breaks; in keys about every second character is one.
BREAK = (r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])|[a-z](?=[A-Z](?![a-z]{2}))"
         r"|(?i:q(?=[a-tv-z])|[jv](?=[b-df-hj-np-qs-tv-xz])|x(?=[bdgjknqrvwz])|z(?=[bcdfgjkmnpqrstvx])|w(?=[bcfgjmpquvxz])"
         r"|k(?=[bcdfgjmpqvxz])|h(?=[bcdfghkp])|[b-df-hkmpstvwz](?=[jqx])|[bcfghjkmpqtvx](?=[vz])|[fgjpqvxz](?=[bcdkmw])"
         r"|[bcdgkm](?=[fgw])|p(?=[gw])|[bdgmp](?=k))")
#: Random strings that are no secrets: digests of public files, public ids, the public keys of chemical structures,
#: protein sequences (the one-letter codes of the 20 amino acids), and strings with the usual words of placeholders.
ALLOWED = (r"^(?i:sha(1|256|384|512)-|[0-9a-f]{8}-[0-9a-f]{4}-)"
           r"|^[A-Z]{14}-[A-Z]{10}-[A-Z]$|^[ACDEFGHIKLMNPQRSTVWY]+$")
PLACEHOLDER = r"(?i)example|placeholder|xxxx|0123456789|abcdefgh"
#: Longer strings are measured in pieces of so many characters, until one is random enough.
PIECE = 1000

#: Results gathered before they are added to the others.
GROUP = 256

_SPAN = "array<struct<start:int,end:int,kind:string,text:string>>"
_KEPT = "array<struct<start:int,length:int>>"


def find_secrets(docs: DataFrame) -> DataFrame:
    """The input's rows with the column secrets, an array of structs (start, end, kind, text).

    Needs a text column; a null text has no secrets. Texts are read whole, however long, in a time
    that grows with their length. Matches of one kind don't overlap, those of
    different kinds may. They are ordered by start, then by kind as listed in PATTERNS and RANDOM.
    A secrets column of the input is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    known = [_when(text.rlike(test), _spans(text, pattern, kind, group, least)) for kind, test, pattern, group, least in PATTERNS]
    random = [_when(text.rlike(pattern), F.filter(_spans(text, pattern, kind, 0, window), _random(window, bits, breaks)))
              for kind, pattern, window, bits, breaks in RANDOM]
    order = F.array(*(F.lit(k) for k in [*KINDS, *(kind for kind, *_ in RANDOM)]))
    ordered = F.array_sort(F.transform(F.concat(*known, *random), lambda s: F.struct(
        s["start"], F.array_position(order, s["kind"]).alias("rank"), s["end"], s["kind"], s["text"])))
    return docs.withColumn("secrets", F.transform(ordered, lambda s: F.struct(s["start"], s["end"], s["kind"], s["text"])))


def redact(found: DataFrame, mark: str = "[REDACTED]") -> Column:
    """The text column of find_secrets()'s rows with each run of overlapping secrets replaced by a mark."""
    end = F.struct(F.length("text").alias("start"), F.length("text").alias("end"))
    places = F.concat(F.transform("secrets", lambda s: F.struct(s["start"], s["end"])), F.array(end))

    def keep(at: Column, place: Column) -> tuple[Column, Column]:
        between = F.array(F.struct(at.alias("start"), (place["start"] - at).alias("length")))
        last = place["start"] == F.length("text")
        return F.greatest(at, place["end"]), F.when((place["start"] > at) | (at == 0) | last, between).otherwise(F.array().cast(_KEPT))

    kept = _scan(places, F.lit(0), keep, _KEPT)
    # Four bytes a character, so that each place is found without reading what stands before it.
    return F.when(F.size("secrets") == 0, F.col("text")).otherwise(_let(F.encode("text", "UTF-32"), lambda data: F.array_join(
        F.transform(kept, lambda k: F.decode(F.concat(F.unhex(F.lit("0000FEFF")), F.substring(
            data, k["start"] * 4 + 1, k["length"] * 4)), "UTF-32")), mark)))


def of_kinds(*kinds: str) -> Column:
    """The secrets of these kinds alone."""
    return F.filter("secrets", lambda s: s["kind"].isin(*kinds))


def joined(spans: Column) -> Column:
    """Spans as text, kind:start:end, with commas between."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _when(test: Column, spans: Column) -> Column:
    return F.when(test, spans).otherwise(F.array().cast(_SPAN))


def _spans(text: Column, pattern: str, kind: str, group: int, least: int) -> Column:
    """Leftmost matches that don't overlap, without those whose group is shorter than `least`.

    What lies between the matches gives their positions.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    groups = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"), matches.alias("whole"), groups.alias("secret"))

    def add(at: Column, part: Column) -> tuple[Column, Column]:
        start = at + F.length(part["before"])
        end = start + F.coalesce(F.length(part["whole"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), part["whole"].alias("text")))
        return end, F.when(F.length(part["secret"]) >= least, span.cast(_SPAN)).otherwise(F.array().cast(_SPAN))

    return _scan(parts, F.lit(0), add, _SPAN)


def _scan(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """All results, in one array of the given type, of a step that takes a state and an item and gives a state and results.

    Each append copies what it appends to, so results are gathered in groups first.
    """
    def one(done: Column, item: Column) -> Column:
        state, results = step(done["state"], item)
        return F.struct(state.alias("state"), F.concat(done["results"], results).alias("results"))

    def group(everything: Column) -> Callable[[Column, Column], Column]:
        empty = lambda done: F.struct(done["state"].alias("state"), F.array().cast(kind).alias("results"))
        return lambda done, at: _let(F.aggregate(F.slice(everything, at, GROUP), empty(done), one), lambda new: F.struct(
            new["state"].alias("state"), F.concat(done["results"], F.array(new["results"])).alias("results")))

    begin = F.struct(start.alias("state"), F.array().cast(f"array<{kind}>").alias("results"))
    return _let(items, lambda everything: F.flatten(F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size(everything), F.lit(1)), F.lit(GROUP)), begin, group(everything), lambda done: done["results"])))


def _random(window: int, bits: float, breaks: int) -> Callable[[Column], Column]:
    return lambda span: (~span["text"].rlike(ALLOWED) & _broken(span["text"], window, breaks)
                         & F.exists(_pieces(span["text"], window), lambda piece: ~piece.rlike(PLACEHOLDER) & (_most_random(piece, window) >= bits)))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """The body's result for a value that is computed once, however often the body reads it."""
    return F.get(F.transform(F.array(value), body), 0)


def _pieces(text: Column, window: int) -> Column:
    """ASCII text in pieces of bounded length; each window lies whole in one of them."""
    starts = F.sequence(F.lit(1), F.length(text), F.lit(PIECE))
    return _let(text.cast("binary"), lambda data: F.transform(
        starts, lambda at: F.substring(data, at, F.lit(PIECE + window - 1)).cast("string")))


def _broken(text: Column, window: int, least: int) -> Column:
    """Whether some `window` consecutive characters hold at least so many breaks."""
    if not least:
        return F.lit(True)
    between = F.transform(F.split(F.regexp_replace(text, BREAK, " "), " ", -1), F.length)
    near = lambda gaps, i: F.aggregate(F.slice(gaps, i + 1, least - 1), F.lit(least), lambda total, n: total + n) <= window
    return _let(between, lambda gaps: F.when(F.size(gaps) > least, F.exists(
        F.sequence(F.lit(1), F.size(gaps) - least), lambda i: near(gaps, i))).otherwise(False))


def _most_random(text: Column, window: int) -> Column:
    """The largest Shannon entropy, in bits a character, of any `window` consecutive characters.

    Needs text of the characters from + to z, and a window below 32. As the window slides, one
    count goes up and one goes down, and the sum of n * log2(n) over all counts changes by those
    two terms alone. Twelve counts of five bits share a number, so that a step changes few values.
    """
    shift = lambda name, value, by: F.call_function(name, value, by)
    place = lambda code: F.struct((code / 12).cast("int").alias("slot"), (code % 12 * 5).alias("bit"),
                                  shift("shiftleft", F.lit(1).cast("long"), code % 12 * 5).alias("one"))
    codes = F.transform(F.split(text, ""), lambda c: place(F.ascii(c) - ord("+")))
    leaving = F.concat(F.array_repeat(F.lit(None).cast("struct<slot:int,bit:int,one:bigint>"), window), codes)
    moves = F.slice(F.zip_with(codes, leaving, lambda new, old: F.struct(new.alias("new"), old.alias("old"))), 1, F.length(text))
    weight = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 1)))

    def slide(done: Column, move: Column) -> Column:
        new, old = move["new"], move["old"]
        count = lambda counts, c: shift("shiftright", F.get(counts, c["slot"]), c["bit"]).bitwiseAND(31).cast("int")
        less = F.when(old.isNull(), done["counts"]).otherwise(F.transform(
            done["counts"], lambda n, slot: F.when(slot == old["slot"], n - old["one"]).otherwise(n)))

        def enter(counts: Column) -> Column:
            gone = F.when(old.isNull(), 0.0).otherwise(
                F.get(weight, count(counts, old)) - F.get(weight, count(counts, old) + 1))
            total = done["total"] + gone + F.get(weight, count(counts, new) + 1) - F.get(weight, count(counts, new))
            return F.struct(
                F.transform(counts, lambda n, slot: F.when(slot == new["slot"], n + new["one"]).otherwise(n)).alias("counts"),
                total.alias("total"), (done["read"] + 1).alias("read"),
                F.when(done["read"] + 1 >= window, F.least(done["least"], total)).otherwise(done["least"]).alias("least"))

        return _let(less, enter)

    start = F.struct(F.array_repeat(F.lit(0).cast("long"), 7).alias("counts"), F.lit(0.0).alias("total"), F.lit(0).alias("read"),
                     F.lit(window * math.log2(window)).alias("least"))
    return F.aggregate(moves, start, slide, lambda done: math.log2(window) - done["least"] / window)
