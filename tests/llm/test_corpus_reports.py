"""Corpus reports over whole tables against plain Python."""

import hashlib
import random
import re
import resource
import zlib
from collections import Counter
from math import log10

import pytest

from curbstats.llm import catalog, language_model


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(21)
    some = lambda n: " ".join(f"{rng.choice('aAbé')}{min(rng.randrange(30), rng.randrange(30))}" for _ in range(n))
    passage = some(40)
    texts = [None, "", " \n", "MIT license and mit LICENSE, Apache-license", passage, f"{some(9)} {passage}\t{some(5)}",
             "the GNU general public license; mit\nlicense", *(some(rng.randrange(60)) for _ in range(150))]
    rows = list(enumerate(texts))
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    return folder, rows


def discounts(counts):
    n = Counter(counts)
    share = n[1] / max(1, n[1] + 2 * n[2])
    return lambda c: 0 if c == 0 else (lambda k: min(k - 0.1, max(0.1, k - (k + 1) * share * n[k + 1] / max(1, n[k]))))(min(c, 3))


def test_likelihood_equals_a_plain_model(spark, corpus):
    folder, rows = corpus
    tokens = lambda text: ["<s>", *(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)), "</s>"]
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    pairs = Counter(p for i, t in rows if not held_out[i] for p in zip(tokens(t), tokens(t)[1:]))
    seen, after, total, freed = Counter(), Counter(), Counter(), Counter()
    own = discounts(pairs.values())
    for (u, w), c in pairs.items():
        seen[w] += c
        after[w] += 1
        total[u] += c
        freed[u] += own(c)
    lower = discounts(after.values())
    left = sum(map(lower, after.values())) / len(pairs) / (len(seen) + 1)

    def chance(u, w):
        below = max(after[w] - lower(after[w]), 0) / len(pairs) + left
        return (max(pairs[u, w] - own(pairs[u, w]), 0) + freed[u] * below) / total[u] if total[u] else below

    n = sum(seen.values())
    found = {r.doc_id: r for r in catalog.document_likelihood(spark, folder).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        t, r = tokens(text), found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[i], len(t) - 1, sum(w in seen for w in t[1:]), n)
        assert r.base_score == pytest.approx(sum(log10((seen[w] + 1) / (n + len(seen) + 1)) for w in t[1:]))
        assert r.score == pytest.approx(sum(log10(chance(*p)) for p in zip(t, t[1:])), rel=1e-5)


def test_a_model_of_more_ranges_than_files_may_be_open(spark, corpus, tmp_path):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    model = language_model.train(docs, ranges=300)
    counts, limits = language_model._Counts(model, str(tmp_path)), resource.getrlimit(resource.RLIMIT_NOFILE)
    before, tokens, _ = language_model._tokens(docs.select("text").toArrow()["text"])
    resource.setrlimit(resource.RLIMIT_NOFILE, (256, limits[1]))
    try:
        seen, chance = counts.chances(before, tokens)
    finally:
        resource.setrlimit(resource.RLIMIT_NOFILE, limits)
    assert seen.min() > 0 and 0 < chance.min() <= chance.max() <= 1


def test_named_licences_equal_a_plain_search(spark, corpus):
    folder, rows = corpus
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    found = {r.doc_id: r for r in catalog.licence_notices(spark, folder).collect()}
    for i, text in rows:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(k, label) for k in range(len(own)) for p, label in phrases.items() if tuple(own[k:k + len(p)]) == p]
        r = found[i]
        assert (r.n_base, r.base_labels) == (len(places), ",".join(sorted({label for _, label in places})))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))


def test_kept_words_equal_a_count_of_all_windows(spark, corpus):
    folder, rows = corpus
    count = Counter(tuple(words(t)[k:k + 35]) for _, t in rows for k in range(len(words(t)) - 34))
    found = {r.doc_id: r for r in catalog.repeated_passages(spark, folder).collect()}
    for i, text in rows:
        own = words(text)
        out = {j for k in range(len(own) - 34) if count[tuple(own[k:k + 35])] > 1 for j in range(k, k + 35)}
        kept = " ".join(w for j, w in enumerate(own) if j not in out)
        assert (found[i].n_words, found[i].n_removed, found[i].kept_sha256) == (len(own), len(out), hashlib.sha256(kept.encode()).hexdigest())
    assert sum(r.n_removed for r in found.values()) >= 80
