"""Repeated passages against a word-by-word count of all windows."""

import hashlib
import random
import re
from collections import Counter

from curbstats.llm.repeats import remove_repeats


def by_counting(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    count = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    for w in words:
        covered = set()
        for i in range(len(w) - window + 1):
            if count[tuple(w[i:i + window])] > 1:
                covered.update(range(i, i + window))
        yield len(w), len(covered), " ".join(x for i, x in enumerate(w) if i not in covered)


def test_equals_a_count_of_all_windows(spark):
    rng = random.Random(3)
    some = lambda n: " ".join(rng.choice("ab é Ab x1  y".split(" ")) + str(rng.randrange(9)) for _ in range(n))
    shared = some(9)
    texts = [None, "", " \n\t ", "one", shared, f"{some(4)}  {shared}\n{some(3)}", f"{shared} {shared}", "w " * 30,
             some(5000), *[some(rng.randrange(1, 60)) for _ in range(40)]]
    texts += [texts[9], texts[9], f"{texts[10]} tail"]
    docs = spark.createDataFrame([(i % 50, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    rows = remove_repeats(docs, window=4, blocks=5).collect()
    expected = sorted((i % 50, *x) for (i, _), x in zip(enumerate(texts), by_counting(texts, 4)))
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in rows) == expected
    assert all(sum(f.end - f.start for f in r.factors) == r.n_removed for r in rows)


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert remove_repeats(spark.createDataFrame([], schema)).count() == 0
    rows = remove_repeats(spark.createDataFrame([(None, "a b c"), (None, "a b c")], schema), window=3).collect()
    assert [(r.doc_id, r.n_removed, r.kept_text) for r in rows] == [(None, 3, "")] * 2
    assert hashlib.sha256(rows[0].kept_text.encode()).hexdigest().startswith("e3b0c442")
