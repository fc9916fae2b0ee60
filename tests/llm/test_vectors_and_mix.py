"""Whitening, hard negatives and source mixing against plain Python versions, on made-up rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from attemptflow.llm import hard_negatives
from attemptflow.llm.curriculum import SCHEDULES, area, mix_sources, training_order
from attemptflow.llm.hard_negatives import mine_negatives
from attemptflow.llm.whitening import moments, whiten

VECTORS = "vec_id long, label int, embedding array<double>, x string, size string"
DOCS = "doc_id long, text string, source string, size string, target string"


def vector_rows(count, width=6, seed=5):
    """Vectors around a far-off mean, with odd rows at the end."""
    rng = np.random.default_rng(seed)
    made = rng.normal(0, 1, (count, width)) * np.arange(1, width + 1) + 1000
    rows = [(i, int(rng.integers(0, 3)), v.tolist(), "x", "s") for i, v in enumerate(made)]
    odd = [(count, 1, None, None, None), (count + 1, 1, [1.0, None] + [0.0] * (width - 2), None, None),
           (count + 2, 1, [math.nan] * width, None, None), (count + 3, 1, [math.inf] * width, None, None)]
    return rows, odd


@pytest.mark.parametrize("reach", [1, 300, 2**40, 2**62])
def test_moments_are_exact(reach):
    x = np.random.default_rng(1).integers(-reach, reach, (130, 5))
    ones = np.column_stack([np.ones(len(x), np.int64), x]).astype(object)
    assert (moments(x) == ones.T @ ones).all()


def test_whitening_equals_numpy(spark):
    rows, odd = vector_rows(200)
    copies = [(1000 + i, *rows[0][1:]) for i in range(50)]  # copies of a vector don't move the axes
    found = whiten(spark.createDataFrame(rows + copies + odd, VECTORS).repartition(5)).toPandas()
    kept = rows + copies
    x = np.floor(256 * np.array([r[2] for r in kept])).astype(np.int64)
    fit = np.unique(x, axis=0)
    sums, n = fit.sum(axis=0), len(fit)
    variances, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    variances, axes = variances[::-1], axes[:, ::-1]
    want = (x - sums / n) @ axes[:, :4] / np.sqrt(variances[:4])
    table = {(r.vec_id, r.component): r for r in found.itertuples()}
    assert len(found) == len(table) == 4 * len(kept)
    for (vec_id, *_), own, values in zip(kept, x, want):
        for c in range(4):
            row = table[vec_id, c + 1]
            assert row.n == n and int(row.deviation) == int(((n * own - sums)**2).sum())
            assert abs(row.whitened) == pytest.approx(abs(values[c]), abs=1e-9)
            assert row.explained == pytest.approx(variances[c] / variances.sum())
            assert row.identity_error < 1e-9


def test_whitening_without_variance_or_rows(spark):
    one = spark.createDataFrame([(1, 0, [0.5, 2.0], "", ""), (None, 0, [0.5, 2.0], "", ""), (2, 0, [], "", ""),
                                 (3, 0, [1.0], "", ""), (4, 0, [2.0], "", "")], VECTORS)
    found = {(r.vec_id, r.component): r for r in whiten(one).collect()}
    assert set(found) == {(1, 1), (1, 2), (None, 1), (None, 2), (3, 1), (4, 1)}
    assert found[1, 1].whitened is None and found[1, 1].explained is None and found[1, 1].deviation == 0
    assert {found[3, 1].whitened, found[4, 1].whitened} == {-1.0, 1.0}  # lengths are fitted apart
    assert whiten(one.limit(0)).count() == 0


def brute_negatives(rows, every, positives=5, negatives=3):
    x = {i: np.floor(256 * np.array(v)).astype(np.int64).astype(object) for i, _, v, *_ in rows}
    labels = {i: label for i, label, *_ in rows}
    found = set()
    for a in (i for i in x if i % every == 0):
        score = {i: int(x[a] @ x[i]) for i in x if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            fit = [i for i in order if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            found |= {(a, p, r, i, score[p], score[i]) for r, i in enumerate(fit[:negatives], 1)}
    return found


@pytest.mark.parametrize("scale", [1.0, 0.01, 2.0**17])
def test_negatives_equal_brute_force(spark, monkeypatch, scale):
    """Small blocks give many cells, a coarse scale many ties, a large one scores beyond a double's digits."""
    for name, size in (("VECTOR_BLOCK", 70), ("ANCHOR_BLOCK", 11), ("ANCHORS_AT_ONCE", 3), ("FIRST_TILE", 8)):
        monkeypatch.setattr(hard_negatives, name, size)
    rng = np.random.default_rng(9)
    rows = [(i, int(rng.integers(0, 3)), (rng.normal(0, 1, 4) * scale).tolist(), "x", "s") for i in range(300)]
    rows += [(300 + i, int(rng.integers(0, 3)), rows[i][2], "x", "s") for i in range(40)]  # equal vectors tie
    odd = [(400, 1, None, "", ""), (450, None, [1.0] * 4, "", ""), (None, 1, [1.0] * 4, "", ""), rows[50]]
    found = mine_negatives(spark.createDataFrame(rows + odd, VECTORS), F.col("vec_id") % 10 == 0)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == brute_negatives(rows, 10)


def test_negatives_of_nothing(spark):
    vectors = spark.createDataFrame([(0, 1, [1.0], "", "")], VECTORS)
    for some in (vectors, vectors.limit(0)):
        assert mine_negatives(some, F.col("vec_id") % 10 == 0).count() == 0


def brute_targets(sizes, share=1.5, most=2.0):
    """Hands out the words by weight, over and over, until no source is above its limit."""
    weights = {s: area(SCHEDULES[i % 3]) for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    targets, left, open_ = {}, share * sum(sizes.values()), dict(weights)
    while open_:
        offers = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        above = [s for s in offers if offers[s] >= most * sizes[s]]
        if not above:
            return targets | offers
        for s in above:
            targets[s] = most * sizes[s]
            left -= targets[s]
            del open_[s]
    return targets


def test_mix_meets_every_target(spark):
    rng = np.random.default_rng(3)
    names = ["a", "b", "ä", "z", None, "hot"]
    docs = [(i, "word " * int(rng.integers(0, 60)), names[int(rng.integers(0, 6))], "x", "y") for i in range(400)]
    docs += [(900, "same text here", "hot", "x", "y")] * 300  # repeated rows are documents of their own
    docs += [(None, None, "a", None, None), (901, "\t\n ", "b", None, None), (902, "one word", "z", None, None)]
    table = spark.createDataFrame(docs, DOCS)
    mix = mix_sources(table.repartition(7)).collect()
    assert len(mix) == len(docs)
    sizes = {}
    for _, text, source, *_ in docs:
        sizes[source] = sizes.get(source, 0) + len([w for w in (text or "").replace("\t", " ").replace("\n", " ")
                                                    .split(" ") if w])
    targets = brute_targets(sizes)
    by_size = {sizes[s]: s for s in sizes}
    assert len(by_size) == len(sizes)
    taken = dict.fromkeys(sizes, 0)
    for row in mix:
        source = by_size[row.source_size]
        assert row.target == pytest.approx(targets[source])
        assert row.taken == sum(t.words for t in row.takes) <= 2 * row.size
        assert all(0 <= t.position <= 1 for t in row.takes)
        taken[source] += row.taken
    assert taken == {s: math.floor(t + 1e-6) for s, t in targets.items()}
    again = mix_sources(table.repartition(3)).collect()
    assert sorted(map(str, again)) == sorted(map(str, mix))


def test_training_follows_the_schedules(spark):
    """A quarter into training, each source has had the part of its demand that its schedule says."""
    docs = spark.range(9_000).selectExpr("id AS doc_id", "'one two three' AS text",
                                         "element_at(array('a', 'b', 'c'), CAST(id % 3 AS INT) + 1) AS source")
    for schedules in (SCHEDULES, ((0.0, 4.0, 0.0), (1.0, 1.0), (3.0, 0.0, 0.0, 1.0))):
        mix = mix_sources(docs, schedules, share=0.5)
        order = training_order(mix).toPandas()
        assert order.position.is_monotonic_increasing
        for number, schedule in enumerate(schedules):
            own = order[order.doc_id % 3 == number]
            grid = np.linspace(0, 0.25, 2_001)
            due = np.trapezoid(np.interp(grid, np.linspace(0, 1, len(schedule)), schedule), grid) / area(schedule)
            assert own[own.position <= 0.25].words.sum() / own.words.sum() == pytest.approx(due, abs=0.01)


def test_mix_of_nothing(spark):
    empty = spark.createDataFrame([], DOCS)
    assert mix_sources(empty).count() == 0
    blank = spark.createDataFrame([(1, "", "a", "", ""), (2, None, None, "", "")], DOCS)
    assert [(r.size, r.target, r.taken, r.takes) for r in mix_sources(blank).collect()] == [(0, 0.0, 0, [])] * 2
