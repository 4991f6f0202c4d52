"""The exact Jaccard join against a brute-force version."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from marquee.llm import jaccard
from marquee.llm.jaccard import Bands, link_similar


def brute_groups(rows, percent=90, size=3):
    """Set size and smallest linked id of each document, from counts of common shingles."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [tuple(words[k : k + size]) for k in range(len(words) - size + 1)] or ([tuple(words)] if words else [])
        sets[doc_id] = frozenset(runs)
    parent = {i: i for i in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    holders = defaultdict(list)
    for i in sorted(sets):
        for j, n in Counter(j for run in sets[i] for j in holders[run]).items():
            if 100 * n >= percent * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
        for run in sets[i]:
            holders[run].append(i)
    return {i: (len(sets[i]), root(i)) for i in sets}


def edited_copies(seed, groups=25):
    """Made-up texts: groups of copies with a few words dropped, changed or added."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(groups):
        base = rng.choices(vocabulary, k=rng.choice([1, 2, 8, 11, 12, 14, 20, 35, 60, 150, 400]))
        for _ in range(rng.choice([1, 3, 12, 30])):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                k = rng.randrange(len(words))
                words[k : k + 1] = rng.choice([[], [rng.choice(vocabulary)], [words[k], rng.choice(vocabulary)]]) or words[k : k + 1]
            texts.append(" ".join(words))
    return texts


def test_groups_equal_brute_force(spark):
    texts = [*edited_copies(1), None, "", " \n\t", "One two THREE", "one TWO three"]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnsRenamed({}).selectExpr("*", "1 as n", "'x' as component")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(docs).collect()}
    assert found == brute_groups(rows)


def test_groups_of_sample_documents_equal_brute_force(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(docs).collect()}
    assert found == brute_groups([tuple(r) for r in docs.collect()])


def test_empty_table(spark):
    assert link_similar(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("documents", [10, 10**7, 10**13])
def test_linked_sets_share_a_key_under_every_allocation(documents):
    bands = Bands(90, documents, 500)
    rng = np.random.default_rng(documents % 97)
    for size in [9, 10, 11, 15, 19, 20, 27, 40, 90, 200, 400]:
        for _ in range(40):
            own = np.unique(rng.integers(0, 2**64, size, np.uint64))
            fewer = int(rng.integers(0, len(own) // 10 + 1))
            more = int(rng.integers(0, len(own) // 10 + 1))
            other = np.unique(np.concatenate([own[rng.permutation(len(own))[fewer:]], rng.integers(0, 2**64, more, np.uint64)]))
            shared = len(np.intersect1d(own, other))
            if 100 * shared >= 90 * (len(own) + len(other) - shared) and fewer + more:
                assert np.intersect1d(bands.keys(own), bands.keys(other)).size, (size, fewer, more)


def test_documents_with_many_words_of_their_own_are_not_cut_into_segments(spark, monkeypatch):
    """Made-up texts that share a long phrase; only two of them are near copies."""
    phrase = " ".join(f"common{i}" for i in range(60))
    texts = [phrase + "".join(f" own{d}x{i}" for i in range(340)) for d in range(40)]
    rows = list(enumerate([*texts, texts[7] + " more"]))
    taken = []

    def rows_of(docs, ids, *args):
        taken.append({r[0] for r in ids.collect()})
        return docs.join(ids, "doc_id", "left_semi")

    monkeypatch.setattr(jaccard, "rows_of", rows_of)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == brute_groups(rows)
    assert taken[0] == {7, 40}


def test_each_round_only_passes_on_the_keys_that_are_still_apart(spark, monkeypatch):
    """Made-up copies, each row twice: later rounds get the rows that the one before left, as keys and nodes."""
    unjoined, passed, left = jaccard._unjoined, [], []

    def recorded(placed, member):
        passed.append((sorted(placed.columns), placed.count()))
        found = unjoined(placed, member)
        left.append(found.count())
        return found

    monkeypatch.setattr(jaccard, "_unjoined", recorded)
    rows = list(enumerate([*edited_copies(2, 8), None]))
    found = link_similar(spark.createDataFrame(rows * 2, "doc_id long, text string")).collect()
    assert Counter(map(tuple, found)) == {(i, *group): 2 for i, group in brute_groups(rows).items()}
    assert len(passed) > 1 and passed[0][1] > left[0]
    assert passed[1:] == [(["key", "node"], n) for n in left[:-1]]
