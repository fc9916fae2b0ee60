"""Near-duplicate documents by an inverted join over MinHash coordinates.

Every document is posted under each (coordinate, value) pair of its MinHash
signature. Two documents whose signatures agree in at least ``MIN_MATCHES``
coordinates are candidates, and candidates are confirmed on their full shingle
sets. Three observations keep the join small:

* Documents with equal shingle sets are one row from the start.
* A pair value that only one document holds can't match, and a document with
  fewer than ``MIN_MATCHES`` shared values has no candidate.
* Two lists that share ``MIN_MATCHES`` values still share one when the
  ``MIN_MATCHES - 1`` most frequent values of each are skipped, so only the
  rarer prefix is joined and the longest posting lists are never merged.

Candidates are kept as links of a spanning forest, never as all pairs of a
group. Large groups are narrowed by their rarest shingles, which takes out
documents that only share a passage, and then confirmed block against block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from attemptflow.llm.components import connected_components
from attemptflow.llm.staging import staged
from attemptflow.llm.text_chunks import text_bytes, text_slices
from attemptflow.session import sql_conf

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
COORDINATES = 32     # MinHash coordinates per document
# A pair at the similarity threshold agrees in 24 coordinates on average and in
# fewer than 11 with a probability below one in a million.
MIN_MATCHES = 11
POSTING_BLOCK = 1024  # longest posting list whose pairs are compared one by one
SET_BLOCK = 256       # documents of a candidate group that one comparison takes on each side

# Spark's own Bloom filter for joins, whose size is bounded, for tables of any size.
EARLY_FILTER = {"spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
                "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"}

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, A-Z in lower case, and each text's first word.

    Words are runs of bytes other than blank and the controls 9 to 13.
    """
    blank = (data == 0x20) | ((data >= 9) & (data <= 13))
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64)
    begins = ~blank
    begins[1:] &= blank[:-1]
    firsts = bounds[:-1][bounds[:-1] < len(data)]
    begins[firsts] = ~blank[firsts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    at = np.arange(len(data), dtype=np.int64) - starts[np.maximum(np.cumsum(begins) - 1, 0)]
    each = _mixed((lower + np.uint64(1)) * _ODD + at.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    each[blank] = 0
    return _mixed(np.add.reduceat(each, starts)), np.searchsorted(starts, bounds)


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text.

    A text of fewer than ``SHINGLE_WORDS`` words has its whole word sequence as
    one shingle; a text without words has none.
    """
    words, first = word_hashes(data, bounds)
    runs = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for k in range(SHINGLE_WORDS):
        runs = runs * _ODD + words[k:k + len(runs)]
    runs = _mixed(runs)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(runs[a:b - SHINGLE_WORDS + 1]))
        elif b > a:
            short = np.uint64(b - a)
            with np.errstate(over="ignore"):
                for w in words[a:b]:
                    short = short * np.uint64(0xC2B2AE3D27D4EB4F) + w
            sets.append(_mixed(np.array([short])))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _signatures(flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row per set with its smallest keyed hash in each coordinate, tagged with the coordinate."""
    rng = np.random.default_rng(20260105)
    keys = rng.integers(0, 2**63, (COORDINATES, 2), dtype=np.uint64)
    out = np.empty((len(starts), COORDINATES), np.uint64)
    for k, (a, b) in enumerate(keys):
        out[:, k] = _mixed(np.minimum.reduceat(flat * (a | np.uint64(1)) + b, starts) ^ (a + np.uint64(k)))
    return out


FEATURES = "doc_id long, n_shingles long, set_key binary, signature array<long>"


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text", 4_000_000):
        sets = shingle_sets(*text_bytes(part.column("text")))
        sizes = np.array([len(s) for s in sets], np.int64)
        full = np.flatnonzero(sizes)
        keys: list[bytes | None] = [None] * len(sets)
        rows = np.zeros((0, COORDINATES), np.uint64)
        if len(full):
            flat = np.concatenate([sets[i] for i in full])
            starts = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
            rows = _signatures(flat, starts)
            sums = np.stack([sizes[full].astype(np.uint64), np.add.reduceat(_mixed(flat), starts),
                             np.add.reduceat(_mixed(flat ^ _ODD), starts)], axis=1)
            for i, key in zip(full.tolist(), sums):
                keys[i] = key.tobytes()
        offsets = np.concatenate(([0], np.cumsum(np.where(sizes > 0, COORDINATES, 0)))).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.reshape(-1).view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(sizes), pa.array(keys, pa.binary()), lists],
            ["doc_id", "n_shingles", "set_key", "signature"])


def grouped_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows with one key value at a time, from batches sorted by it."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(key).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(column[1:] != column[:-1]) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges[:-1], edges[1:]):
            piece = batch.slice(a, b - a)
            if waiting and waiting[0].column(key)[0].as_py() != column[a]:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(piece)
    if waiting:
        yield pa.Table.from_batches(waiting)


def _forest(adjacent: np.ndarray, ids: np.ndarray) -> list[tuple[int, int]]:
    """Links from each connected part of a small adjacency matrix to its first member."""
    links, left = [], np.ones(len(ids), bool)
    for i in range(len(ids)):
        if not left[i]:
            continue
        left[i] = False
        reached = frontier = np.zeros(len(ids), bool)
        frontier = adjacent[i] & left
        while frontier.any():
            reached = reached | frontier
            left &= ~frontier
            frontier = adjacent[frontier].any(axis=0) & left
        links += [(int(ids[j]), int(ids[i])) for j in np.flatnonzero(reached)]
    return links


def _as_links(links: list[tuple[int, int]]) -> pa.RecordBatch:
    u, v = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], ["u", "v"])


def _matching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between documents of a posting list that share ``MIN_MATCHES`` values."""
    links: list[tuple[int, int]] = []
    for group in grouped_runs(batches, "value"):
        if group.num_rows < 2:
            continue
        ids = group.column("rep").to_numpy()
        lists = group.column("shared").combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        values, inverse = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        member = np.zeros((len(ids), len(values)), np.float32)
        member[np.repeat(np.arange(len(ids)), sizes), inverse] = 1
        links += _forest(member @ member.T >= MIN_MATCHES, ids)
        if len(links) > 50_000:
            yield _as_links(links)
            links = []
    yield _as_links(links)


def candidate_links(signatures: DataFrame) -> DataFrame:
    """Links ``u``, ``v`` that connect all documents whose signatures match often enough.

    Takes ``rep``, ``signature``. Every pair with ``MIN_MATCHES`` equal
    coordinates ends up connected, directly or through others; further documents
    may be connected too. Posting lists longer than ``POSTING_BLOCK`` connect
    all their members, which takes one link per member.
    """
    posts = signatures.select("rep", F.explode("signature").alias("value"))
    held = posts.groupBy("value").agg(F.count("*").alias("n"), F.min("rep").alias("least")).where("n > 1")
    shared = (posts.join(held, "value").groupBy("rep")
              .agg(F.sort_array(F.collect_list(F.struct("n", "value", "least"))).alias("held"))
              .where(F.size("held") >= MIN_MATCHES))
    prefix = staged(shared.select(
        "rep", F.col("held.value").alias("shared"),
        F.explode(F.slice("held", 1, F.size("held") - (MIN_MATCHES - 1))).alias("post")), "postings")
    long_lists = prefix.where(F.col("post.n") > POSTING_BLOCK).select(
        F.col("rep").alias("u"), F.col("post.least").alias("v"))
    short = (prefix.where(F.col("post.n") <= POSTING_BLOCK)
             .select(F.col("post.value").alias("value"), "rep", "shared")
             .repartition("value").sortWithinPartitions("value", "rep")
             .mapInArrow(_matching, "u long, v long"))
    return long_lists.union(short)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text", 4_000_000):
        sets = shingle_sets(*text_bytes(part.column("text")))
        offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
        flat = np.concatenate(sets).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [part.column("rep"), part.column("family"),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))], ["rep", "family", "shingles"])


def similar(sets: list[np.ndarray]) -> np.ndarray:
    """Which pairs of shingle sets reach the similarity threshold, as a matrix."""
    sizes = np.array([len(s) for s in sets], np.int64)
    values, inverse, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = np.zeros((len(sets), len(sets)), np.int64)
    keep = held[inverse] > 1
    column = (np.cumsum(held > 1) - 1)[inverse[keep]]
    row = row[keep]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (low, low + width))
        member = np.zeros((len(sets), width), np.float32)
        member[row[a:b], column[a:b] - low] = 1
        common += (member @ member.T).astype(np.int64)
    union = sizes[:, None] + sizes[None, :] - common
    return 100 * common >= SIMILARITY_PERCENT * union


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links: list[tuple[int, int]] = []
    for group in grouped_runs(batches, "task"):
        if group.num_rows < 2:
            continue
        lists = group.column("shingles").combine_chunks()
        offsets, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
        sets = [flat[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
        links += _forest(similar(sets), group.column("rep").to_numpy())
        if len(links) > 50_000:
            yield _as_links(links)
            links = []
    yield _as_links(links)


def _texts_of(texts: DataFrame, families: DataFrame) -> DataFrame:
    """``rep``, ``family`` and the ``shingles`` of the documents in candidate families."""
    # A family is named after its smallest member; the comparison lets Spark
    # derive a Bloom filter that drops other documents before the shuffle.
    return texts.join(families.where("family <= rep"), "rep").select("rep", "family", "text").mapInArrow(
        _sets, "rep long, family long, shingles array<long>")


def narrowed_families(texts: DataFrame, families: DataFrame) -> DataFrame:
    """Candidate families, those of more than ``SET_BLOCK`` documents split by their rare shingles.

    A similar pair shares at least ``SIMILARITY_PERCENT`` of each side's
    shingles. So, with the rarest first, the first shingle that both hold comes
    before the last ``SIMILARITY_PERCENT`` of either set. Only documents that
    share one of these stay together, and no similar pair is parted. Documents
    that merely hold the same licence text or quotation have other shingles
    there and leave, however many they are.
    """
    large = families.groupBy("family").agg(F.count("*").alias("n")).where(F.col("n") > SET_BLOCK).select("family")
    large = staged(large, "large-families")
    if large.isEmpty():
        return families
    with sql_conf(texts.sparkSession, EARLY_FILTER):
        sets = staged(_texts_of(texts, families.join(large, "family", "left_semi")), "large-sets")
    posts = sets.select("family", "rep", F.size("shingles").alias("size"), F.explode("shingles").alias("value"))
    # Staged before the join, so that Spark can split the rows of a very common shingle.
    held = staged(posts.groupBy("family", "value").agg(F.count("*").alias("n")).where("n > 1"), "shared-shingles")
    needed = F.ceil(F.col("size") * SIMILARITY_PERCENT / 100).cast("int")
    rare = staged(
        posts.join(held, ["family", "value"]).groupBy("family", "rep", "size")
        .agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("held"))
        .where(F.size("held") >= needed)
        .select("family", "rep", F.explode(F.slice("held", F.lit(1), F.size("held") - needed + 1)["value"])
                .alias("value")), "rare-shingles")
    least = staged(rare.groupBy("family", "value").agg(F.min("rep").alias("least")), "least-holders")
    links = rare.join(least, ["family", "value"]).select(F.col("rep").alias("u"), F.col("least").alias("v"))
    parts = connected_components(links).select(F.col("id").alias("rep"), F.col("root").alias("family"))
    return staged(families.join(large, "family", "left_anti").select("rep", "family").union(parts), "families")


def _compare(members: DataFrame) -> DataFrame:
    """Confirmed links within each ``task`` of ``rep``, ``shingles`` rows."""
    return (members.select("task", "rep", "shingles").repartition("task")
            .sortWithinPartitions("task", "rep").mapInArrow(_confirmed, "u long, v long"))


def confirmed_links(texts: DataFrame, families: DataFrame) -> DataFrame:
    """Links between the documents of each candidate family that are similar on full sets.

    A family of up to ``SET_BLOCK`` documents is compared in one task. A larger
    one is dealt into blocks, and first every block is compared with itself and
    with block 0, which joins most copies of one original in a number of tasks
    that grows with the family. Only documents still outside the family's main
    group are then compared with every block.
    """
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / SET_BLOCK).alias("blocks"))
    with sql_conf(texts.sparkSession, EARLY_FILTER):
        sets = staged(
            _texts_of(texts, families).join(sizes, "family")
            .withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks"))), "sets")

    def task(*parts) -> F.Column:
        return F.xxhash64(F.col("family"), *parts)

    # Block 0 goes to every task of its family; the other blocks to their own.
    spread = F.when(F.col("block") == 0, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(
        F.array("block"))
    first = staged(_compare(sets.withColumn("other", F.explode(spread)).withColumn("task", task("other"))),
                   "links")
    large = sets.where("blocks > 1")
    if large.isEmpty():
        return first
    roots = connected_components(first)
    grouped = staged(large.select("rep", "family", "block", "blocks").join(
        roots.withColumnRenamed("id", "rep"), "rep", "left")
        .withColumn("root", F.coalesce("root", "rep")), "groups")
    main = (grouped.groupBy("family", "root").agg(F.count("*").alias("n"))
            .groupBy("family").agg(F.max_by("root", F.struct("n", "root")).alias("main")))
    outside = grouped.join(main, "family").where("root != main").select("rep", "family", "blocks")
    counts = outside.groupBy("family").agg(F.ceil(F.count("*") / SET_BLOCK).alias("parts"))
    outside = staged(outside.join(counts, "family").withColumn(
        "part", F.pmod(F.xxhash64("rep", F.lit(1)), F.col("parts"))), "outside")
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    left = (outside.select("rep", "part", "blocks").join(sets.select("rep", "family", "shingles"), "rep")
            .select("rep", "family", "shingles", "part", blocks))
    right = (large.join(counts, "family").select(
        "rep", "family", "shingles",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "block"))
    again = left.unionByName(right).withColumn("task", task(F.col("part"), F.col("block"), F.lit(2)))
    return roots.select(F.col("id").alias("u"), F.col("root").alias("v")).union(_compare(again))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents linked by a shingle similarity of 0.75 or more.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id reachable over links) and ``kept`` (true for that document). Texts
    that are null, empty or blank have no shingles and stay alone; a row whose
    doc_id is null comes back with null component and ``kept`` true. Rows that
    repeat a doc_id share one component.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    features = staged(rows.mapInArrow(_features, FEATURES), "features")
    reps = staged(features.where("set_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_key")
                  .agg(F.min("doc_id").alias("rep"), F.min_by("signature", "doc_id").alias("signature")),
                  "representatives")
    families = staged(connected_components(candidate_links(reps)).select(
        F.col("id").alias("rep"), F.col("root").alias("family")), "families")
    texts = rows.withColumnRenamed("doc_id", "rep")
    links = confirmed_links(texts, narrowed_families(texts, families))
    roots = connected_components(links)
    classes = reps.select("set_key", "rep").join(roots.withColumnRenamed("id", "rep"), "rep", "left").select(
        "set_key", F.coalesce("root", "rep").alias("root"))
    component = F.coalesce("root", "doc_id")
    return (features.drop("signature").join(classes, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))
