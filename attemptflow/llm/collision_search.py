"""Nearest neighbours by collision-counting hashing.

Every vector is projected on ``PROJECTIONS`` random directions, and each
direction keeps its projections sorted. A query opens a window around its own
projection in every direction and widens all windows step by step, which is
hashing again with wider buckets without building anything new. A vector that
lies in enough of the windows is a candidate, and its true distance is computed.

Data vectors are dealt into blocks of bounded size, and blocks of queries are
searched against every block of data.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from attemptflow.llm.near_duplicates import grouped_runs
from attemptflow.llm.staging import staged

PROJECTIONS = 256
COLLISION_SHARE = 0.62    # of the windows that a candidate has to lie in
CANDIDATE_SHARE = 0.08    # of a block: windows stop widening when so many are candidates,
LEAST_CANDIDATES = 400    # and in a small block not before so many are
FIRST_WIDTH = 0.45        # half width of the first window, in standard deviations of a projection
WIDENING = 1.12
DATA_BLOCK = 10_000
QUERY_BLOCK = 1_000
SEED = 20260105


def search_block(data: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per query, numbers and distances of the candidates in a block that may be among its ``k`` nearest."""
    axes = np.random.default_rng(SEED).standard_normal((data.shape[1], PROJECTIONS))
    own = (data @ axes).T
    order = np.argsort(own, axis=1).astype(np.int32)
    lines = np.take_along_axis(own, order, axis=1)
    spread = max(float(own.std()), 1e-12)
    enough = min(len(data), k + max(LEAST_CANDIDATES, int(CANDIDATE_SHARE * len(data))))
    needed = int(np.ceil(COLLISION_SHARE * PROJECTIONS))
    # A vector's place in each sorted line; it lies in a window when its place does.
    kind = np.uint16 if len(data) < 2**16 else np.uint32
    places = np.empty(order.shape, kind)
    np.put_along_axis(places, order, np.arange(len(data), dtype=kind)[None, :], axis=1)
    asked, windows, found = queries @ axes, [], []
    for i, query in enumerate(queries):
        for level in itertools.count():
            if level == len(windows):  # all queries' windows of a width are found at once
                width = FIRST_WIDTH * WIDENING**level * spread
                low = np.array([np.searchsorted(line, p - width) for line, p in zip(lines, asked.T)], kind)
                high = np.array([np.searchsorted(line, p + width, "right") for line, p in zip(lines, asked.T)], kind)
                windows.append((low, high - low))
            low, size = windows[level]
            # Places before the window wrap around to large numbers.
            inside = ((places - low[:, i, None]) < size[:, i, None]).view(np.uint8)
            hits = sum(np.add.reduce(inside[j:j + 128], axis=0, dtype=np.uint8).astype(np.int32)
                       for j in range(0, PROJECTIONS, 128))
            chosen = np.flatnonzero(hits >= needed)
            if len(chosen) >= enough:
                break
        distance = np.sqrt(((data[chosen] - query) ** 2).sum(axis=1))
        if len(chosen) > k:
            near = distance <= np.partition(distance, k - 1)[k - 1]
            chosen, distance = chosen[near], distance[near]
        found.append((chosen, distance))
    return found


def _matrix(column: pa.ChunkedArray, rows: np.ndarray) -> np.ndarray:
    lists = column.combine_chunks().take(pa.array(rows))
    return lists.flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)


def usable(vector: F.Column) -> F.Column:
    """Vectors with only finite numbers, not all of them 0."""
    def finite(x: F.Column) -> F.Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors found for every query, by Euclidean distance.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. A
    query isn't its own neighbour, and only vectors of its length are. Vectors
    that are null, empty, all 0, or hold nulls or numbers that aren't finite
    take no part. Ties go to the smaller ``vec_id``; a row that repeats an id
    and its vector counts once. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, fewer than ``k`` rows where there are fewer vectors.
    """
    vector = F.col("embedding").cast("array<double>")
    clean = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("embedding")).where(
        "vec_id IS NOT NULL").where(usable(F.col("embedding")))
    asked = queries.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("embedding")).where(
        "vec_id IS NOT NULL").where(usable(F.col("embedding"))).dropDuplicates(["vec_id"])
    # Equal vectors are equally near, so of each only the smallest k + 1 ids can be among the nearest.
    first = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = staged(clean.dropDuplicates(["vec_id", "embedding"]).withColumn("n", F.row_number().over(first))
                      .where(F.col("n") <= k + 1).groupBy("embedding")
                      .agg(F.sort_array(F.collect_list("vec_id")).alias("copies")), "vectors")
    blocks = max(1, -(-distinct.count() // DATA_BLOCK))
    asked = staged(asked, "queries")
    parts = max(1, -(-asked.count() // QUERY_BLOCK))
    length = F.size("embedding")
    data = distinct.withColumn("block", F.pmod(F.xxhash64("copies"), F.lit(blocks))).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).select(
        F.xxhash64(length, "block", "part").alias("task"), F.lit(None).cast("long").alias("query_id"),
        "copies", "embedding")
    wanted = asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))).select(
        F.xxhash64(length, "block", "part").alias("task"), F.col("vec_id").alias("query_id"),
        F.lit(None).cast("array<long>").alias("copies"), "embedding")

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped_runs(batches, "task"):
            asking = group.column("query_id").is_valid().to_numpy()
            rows, wants = np.flatnonzero(~asking), np.flatnonzero(asking)
            if not len(rows) or not len(wants):
                continue
            ids = group.column("query_id").combine_chunks().take(pa.array(wants))
            copies = group.column("copies").combine_chunks().take(pa.array(rows))
            # One more than asked for, as the query itself may be among them.
            hits = search_block(_matrix(group.column("embedding"), rows), _matrix(group.column("embedding"), wants),
                                k + 1)
            lengths = [len(chosen) for chosen, _ in hits]
            chosen = np.concatenate([c for c, _ in hits])
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(np.repeat(np.arange(len(wants)), lengths))), copies.take(pa.array(chosen)),
                 pa.array(np.concatenate([d for _, d in hits]))], ["query_id", "copies", "score"])

    found = data.union(wanted).repartition(min(blocks * parts, 100_000), "task").sortWithinPartitions(
        "task").mapInArrow(matches, "query_id long, copies array<long>, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.select("query_id", "score", F.explode("copies").alias("vec_id")).where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
