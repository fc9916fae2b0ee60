"""Near-duplicate groups against comparing every pair of shingle sets."""

import random
import re

import numpy as np
import pytest

from attemptflow.llm import components, near_duplicates
from attemptflow.llm.components import connected_components


def brute_force(rows):
    """Shingle count and smallest reachable id of every document, from all pairs."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return {i: (len(sets[i]), root[i]) for i in sets}


def invented(seed=1):
    """Invented texts: near copies of a few originals, exact copies, and odd ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "one two", "One  TWO", "é É", "a b c d e", "a b c d e f"]
    for _ in range(6):
        original = [rng.choice(words) for _ in range(120)]
        for _ in range(25):
            copy = original[:]
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += ["shared passage " * 30 + " ".join(rng.choice(words) for _ in range(300)) for _ in range(20)]
    texts += [texts[10]] * 40 + ["long " + " ".join(map(str, range(60_000)))]
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("blocks", [(1024, 256), (8, 7)])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, blocks):
    """Small blocks send every group through the paths for large ones."""
    monkeypatch.setattr(near_duplicates, "POSTING_BLOCK", blocks[0])
    monkeypatch.setattr(near_duplicates, "SET_BLOCK", blocks[1])
    rows = invented()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, set_key string")
    got = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(rows)


def test_documents_that_only_share_a_passage_are_not_compared(spark, monkeypatch):
    """Half of each invented text is one passage; only the near copies among them stay together."""
    monkeypatch.setattr(near_duplicates, "SET_BLOCK", 16)
    passage = " ".join(f"p{i}" for i in range(100))
    texts = [f"{passage} " + " ".join(f"own{i}x{k}" for k in range(90)) for i in range(200)]
    texts[70] = texts[30] + " more"
    texts[90] = texts[30].replace("own30x5 ", "other ")
    docs = spark.createDataFrame(list(enumerate(texts)), "rep long, text string")
    together = docs.selectExpr("rep", "0L AS family")
    parts = near_duplicates.narrowed_families(docs, together)
    assert {(r.rep, r.family) for r in parts.collect()} == {(30, 30), (70, 30), (90, 30)}
    monkeypatch.setattr(near_duplicates, "SET_BLOCK", 200)
    assert near_duplicates.narrowed_families(docs, together).count() == 200


def test_empty_table_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates.near_duplicates(spark.createDataFrame([], schema)).collect() == []
    twice = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b")], schema)
    got = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicates(twice).collect()}
    assert got == {(1, 1, True), (None, None, True)}


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(200, i) for i in range(100, 150)] + [(5, 5), (7, None)]
    random.Random(2).shuffle(links)
    got = {r.id: r.root for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {i: 10 for i in range(10, 61)} | {i: 100 for i in [*range(100, 150), 200]}


def test_links_that_are_stars_already_take_no_step(spark, monkeypatch):
    steps = []
    stars = components._stars
    monkeypatch.setattr(components, "_stars", lambda edges: steps.append(1) or stars(edges))
    star = spark.createDataFrame([(i, i % 3) for i in range(3, 60)], "u long, v long")
    assert {r.id: r.root for r in connected_components(star).collect()} == {i: i % 3 for i in range(60)}
    assert not steps
    assert {r.root for r in connected_components(star.union(star.selectExpr("u + 1", "u"))).collect()} == {0}
    assert steps


def test_similar_counts_exactly_at_the_threshold():
    sets = [np.arange(7), np.arange(7 + 1), np.arange(3, 7), np.arange(1, 9)]
    assert near_duplicates.similar(sets).tolist() == [
        [True, True, False, False], [True, True, False, True], [False, False, True, False], [False, True, False, True]]
