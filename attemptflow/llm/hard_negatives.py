"""Mining hard negatives: vectors of other labels that score just below an anchor's positives.

Each positive of an anchor opens a window of scores for its negatives, and the
windows of one anchor overlap. The upper limits of the windows cut the line of
scores into disjoint slots. Every task keeps only the best few vectors of each
slot, and so does every merge of their results; a window's best then are the
best of its own slot and all slots below it.

Vectors and anchors are dealt into blocks of bounded size that meet in cells,
one cell for each pair of blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from attemptflow.llm.integer_vectors import exact_type, matrix, whole_vectors
from attemptflow.llm.staging import staged

VECTOR_BLOCK = 8_192
ANCHOR_BLOCK = 32_768
ANCHORS_AT_ONCE = 1_024
FIRST_TILE, LAST_TILE = 256, 4_096  # vectors compared at once; most of the later ones fail the thresholds of the first
LONGEST = 2**63 - 1


def best_per_slot(vectors: tuple, anchors: tuple, low: np.ndarray, high: np.ndarray, k: int, same: bool) -> tuple:
    """The ``k`` best vectors for every anchor and slot, as numbers of anchor, slot and vector, and their scores.

    ``vectors`` and ``anchors`` hold ids, labels and whole-number matrices, the
    vectors in the order of their ids. Slot s of anchor a takes scores from
    ``low[a, s]`` to ``high[a, s]``. Only vectors of the anchor's label count if
    ``same``, else only the others; never the anchor itself.
    """
    ids, labels, x = vectors
    own, own_labels, asked = anchors
    low, slots = low.copy(), low.shape[1]
    group, place, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, low.dtype)
    start, width = 0, FIRST_TILE
    while start < len(x):
        tile = slice(start, start + width)
        scores = asked @ x[tile].T
        allowed = ((labels[tile] == own_labels[:, None]) == same) & (ids[tile] != own[:, None])
        groups, places, values = [group], [place], [score]
        for slot in range(slots):
            a, v = np.nonzero(allowed & (scores >= low[:, slot, None]) & (scores <= high[:, slot, None]))
            groups.append(a * slots + slot)
            places.append(v + start)
            values.append(scores[a, v])
        group, place, score = map(np.concatenate, (groups, places, values))
        # Ranks within each group by falling score; among equals the smaller id is the smaller place.
        order = np.lexsort((place, -score, group))
        group, place, score = group[order], place[order], score[order]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        full = rank == k - 1
        low[group[full] // slots, group[full] % slots] = score[full] + 1  # later ids lose a tie
        group, place, score = group[rank < k], place[rank < k], score[rank < k]
        start, width = start + width, min(2 * width, LAST_TILE)
    return group // slots, group % slots, place, score


def _cells(vectors: DataFrame, anchors: DataFrame, sizes: tuple[int, int], k: int, same: bool,
           bounds: tuple[int, int]) -> DataFrame:
    """``best_per_slot`` of every pair of a block of vectors and a block of anchors.

    ``anchors`` has ``positives``, falling scores of which each gives a slot; without any, the whole line is one.
    """
    blocks, parts = max(1, -(-sizes[0] // VECTOR_BLOCK)), max(1, -(-sizes[1] // ANCHOR_BLOCK))
    cell = ["size", "block", "part"]

    def dealt(rows: DataFrame, into: str, of: int, across: str, copies: int) -> DataFrame:
        meets = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        # Fresh columns, since both sides of a cogroup may come from one table.
        return rows.select(*[F.col(c).alias(c) for c in rows.columns], F.size("x").alias("size"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(of)).cast("int").alias(into), meets.alias(across)
                           ).repartition(2 * blocks * parts, *cell).groupBy(*cell)

    def search(data: pa.Table, wanted: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 4]
        if data.num_rows and wanted.num_rows:
            data = data.sort_by("vec_id")
            ids, own = (t.column("vec_id").to_numpy() for t in (data, wanted))
            x, asked = matrix(data.column("x")), matrix(wanted.column("x"))
            reach = [max(int(m.max(initial=0)), -int(m.min(initial=0))) for m in (x, asked)]
            kind = exact_type(max(1, x.shape[1]) * reach[0] * reach[1], np.float64, 52)
            x, asked = x.astype(kind), asked.astype(kind)
            low, high = _slots(wanted.column("positives").to_pylist(), bounds, kind)
            labels, own_labels = (t.column("label").to_numpy() for t in (data, wanted))
            for a in range(0, len(own), ANCHORS_AT_ONCE):
                some = slice(a, a + ANCHORS_AT_ONCE)
                anchor, slot, place, score = best_per_slot((ids, labels, x), (own[some], own_labels[some], asked[some]),
                                                           low[some], high[some], k, same)
                score = np.clip(score, -LONGEST, LONGEST) if kind is object else score
                found.append((own[some][anchor], slot, ids[place], score.astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)]
        return pa.table([pa.array(c.astype(np.int64)) for c in columns], ["anchor_id", "slot", "vec_id", "score"])

    return dealt(vectors, "block", blocks, "part", parts).cogroup(
        dealt(anchors, "part", parts, "block", blocks)).applyInArrow(
        search, "anchor_id long, slot long, vec_id long, score long")


def _slots(positives: list[list[int]], bounds: tuple[int, int], kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score of every anchor's slots.

    A slot ends above the next window's upper limit. Below its own window's
    lower limit no window wants it, as those of higher positives start higher.
    """
    count = max(map(len, positives), default=0)
    if not count:
        far = np.full((len(positives), 1), np.inf).astype(kind)
        return -far, far
    low, high = np.full((len(positives), count), 1, kind), np.full((len(positives), count), 0, kind)
    for i, scores in enumerate(positives):
        limits = [window(s, bounds) for s in scores]
        for j, (least, most) in enumerate(limits):
            low[i, j] = max(least, limits[j + 1][1] + 1) if j + 1 < len(limits) else least
            high[i, j] = most
    return low, high


def window(positive: int, bounds: tuple[int, int]) -> tuple[int, int]:
    """Lowest and highest score of a negative, from ``bounds`` percent of the positive's."""
    return -(-bounds[0] * positive // 100), bounds[1] * positive // 100


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   bounds: tuple[int, int] = (50, 95)) -> DataFrame:
    """Up to ``negatives`` hard negatives for every anchor and each of its nearest ``positives``.

    Takes ``vec_id``, ``label`` and ``embedding``; other columns are ignored.
    ``is_anchor`` chooses the anchors by their ``vec_id``. A score is the inner
    product of the vectors' whole numbers (``integer_vectors``), clipped to the
    range of a long; ties go to the smaller ``vec_id``. An anchor's positives
    are the best other vectors of its label. A negative has another label and
    scores between both ``bounds``, in percent, of the positive's score.

    Rows with a null id, label, vector or entry, or an entry that isn't finite,
    take no part. Of rows that share a ``vec_id``, the first by label and vector
    counts. Only vectors of one length are compared. Returns ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``; a positive without negatives gives no row.
    """
    rows = whole_vectors(vectors, F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"))
    rows = staged(rows.where("vec_id IS NOT NULL AND label IS NOT NULL").groupBy("vec_id").agg(
        F.min(F.struct("label", "x")).alias("row")).select("vec_id", "row.*"), "vectors")
    anchors = rows.where(is_anchor)
    sizes = rows.count(), anchors.count()

    def best(found: DataFrame, keys: list[str], count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    line = anchors.withColumn("positives", F.array().cast("array<long>"))
    near = staged(best(_cells(rows, line, sizes, positives, True, bounds), ["anchor_id"], positives).select(
        "anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score")), "positives")
    scores = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list("positive_score"), asc=False).alias("positives"))
    slots = best(_cells(rows, anchors.join(scores, "vec_id"), sizes, negatives, False, bounds),
                 ["anchor_id", "slot"], negatives).withColumnRenamed("slot", "from_slot").drop("rank")
    # A window reaches from its own slot down over all later ones.
    merged = best(slots.join(near, "anchor_id").where("from_slot >= slot"), ["anchor_id", "positive_id"], negatives)
    wide = "decimal(20,0)"  # holds a long's hundredfold without overflow
    return merged.where(F.col("score").cast(wide) * 100 >= F.col("positive_score").cast(wide) * bounds[0]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
