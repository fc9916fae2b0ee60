"""Packing documents into fixed-length training sequences.

Documents become pieces of at most ``SEQUENCE_TOKENS`` tokens, and pieces are
packed by a grouping genetic algorithm. Pieces are dealt into blocks of bounded
size; each block is evolved on several islands, which pass their best packing
to the next island between epochs. What the blocks leave in poorly filled
sequences is packed once more across blocks.
"""

from __future__ import annotations

import base64
import bisect
import functools
import itertools
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window, functions as F

from attemptflow.llm.staging import staged
from attemptflow.llm.text_chunks import SPACE, distinct_chunks, gathered, text_bytes, text_slices

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
BLOCK_PIECES = 4096   # pieces that one packing problem has on average
ISLANDS = 2
EPOCHS = 2
POPULATION = 8        # packings that an island keeps
PATIENCE = 20         # generations without a better packing after which an island has settled
WELL_FILLED = 0.99    # share of a sequence from which a crossover hands it on whole

# The splitting rule and the special token of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"


@functools.lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=table,
                             special_tokens={SPECIAL: len(table)})


# Bytes that surely begin a character other than white space: printable ASCII,
# and lead bytes apart from those under which Unicode has white space.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = _VISIBLE[0xC3:0xE1] = _VISIBLE[0xE4:0xF5] = True


def _token_cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The splitting rule always begins a new token at a blank before a visible character."""
    mark = data == SPACE
    mark[:-1] &= _VISIBLE[data[1:]]
    mark[bounds[1:][bounds[1:] > 0] - 1] = False
    return mark


def token_ids(texts: pa.Array, encoding: tiktoken.Encoding) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts end to end, and each text's offsets in them."""
    data, bounds = text_bytes(texts)
    if SPECIAL.encode() in data.tobytes():
        each = [encoding.encode(t or "", allowed_special="all") for t in texts.to_pylist()]
        return (np.array([i for ids in each for i in ids], np.uint32),
                np.concatenate(([0], np.cumsum([len(ids) for ids in each]))).astype(np.int64))
    chunks, numbers, first = distinct_chunks(data, bounds, _token_cuts)
    encode = encoding._core_bpe.encode_ordinary
    each = [encode(chunk) for chunk in chunks]
    ends = np.concatenate(([0], np.cumsum([len(ids) for ids in each]))).astype(np.int64)
    flat = np.fromiter(itertools.chain.from_iterable(each), np.uint32, ends[-1])
    ids, offsets = gathered(flat, ends, numbers)
    return ids, offsets[first]


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def document_pieces(docs: DataFrame, ranks_path: str) -> DataFrame:
    """The pieces that documents are cut into, as token counts and checksums.

    A document is its tokens and an end mark. One longer than
    ``SEQUENCE_TOKENS`` is cut so that all pieces but the first are full.
    """
    ranks = Path(ranks_path).read_bytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for part in text_slices(batches, "text"):
            ids, offsets = token_ids(part.column("text"), encoding)
            ids = ids.astype("<u4")
            rows = []
            for doc, a, b in zip(part.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                own = np.append(ids[a:b], np.uint32(END_OF_DOCUMENT)).astype("<u4")
                stop = (len(own) - 1) % SEQUENCE_TOKENS + 1
                start = number = 0
                while start < len(own):
                    rows.append((doc, number, start, stop - start, zlib.crc32(own[start:stop])))
                    start, stop, number = stop, stop + SEQUENCE_TOKENS, number + 1
            columns = zip(*rows) if rows else ((),) * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(pieces, PIECES)


def best_fit(lengths: np.ndarray, items: np.ndarray, bins: np.ndarray, loads: list[int]) -> None:
    """Put ``items`` in the fullest bins that still hold them, opening bins as needed."""
    room = sorted((SEQUENCE_TOKENS - load, b) for b, load in enumerate(loads) if load < SEQUENCE_TOKENS)
    for item in items.tolist():
        need = int(lengths[item])
        at = bisect.bisect_left(room, (need, -1))
        if at < len(room):
            left, b = room.pop(at)
        else:
            left, b = SEQUENCE_TOKENS, len(loads)
            loads.append(0)
        bins[item] = b
        loads[b] += need
        if left > need:
            bisect.insort(room, (left - need, b))


def crossover(lengths: np.ndarray, mother: np.ndarray, father: np.ndarray,
              rng: np.random.Generator) -> np.ndarray:
    """A packing with well-filled bins of ``father`` whole and the rest after ``mother``.

    Bins of the mother that hold a handed-on piece are dissolved, and their
    other pieces go where they fit best, longest first.
    """
    fill = np.bincount(father, lengths)
    handed = (fill >= WELL_FILLED * SEQUENCE_TOKENS) & (rng.random(len(fill)) < 0.5)
    inside = handed[father]
    broken = np.zeros(mother.max() + 1, bool)
    broken[mother[inside]] = True
    # The mother's least filled bins are dissolved as well, to be filled better.
    broken |= np.bincount(mother, lengths) < (1 - 0.1 * rng.random()) * SEQUENCE_TOKENS
    child = np.full(len(lengths), -1)
    child[inside] = father[inside]
    stay = ~inside & ~broken[mother]
    child[stay] = mother[stay] + len(fill)
    placed = child >= 0
    child[placed] = np.unique(child[placed], return_inverse=True)[1]
    loads = np.bincount(child[placed], lengths[placed]).astype(int).tolist()
    loose = np.flatnonzero(~placed)
    best_fit(lengths, loose[np.argsort(-lengths[loose], kind="stable")], child, loads)
    return child


def fitness(lengths: np.ndarray, bins: np.ndarray) -> tuple[int, float]:
    """Fewer sequences first, then fuller ones; smaller is better."""
    fill = np.bincount(bins, lengths) / SEQUENCE_TOKENS
    return len(fill), -float((fill**2).sum())


def evolve(lengths: np.ndarray, elites: list[np.ndarray], seed: int) -> np.ndarray:
    """The best packing of an island once it has settled.

    Crossovers go on until no packing can have fewer sequences, or until the
    best one has stayed the same for ``PATIENCE`` generations.
    """
    rng = np.random.default_rng(seed)
    fewest = -(-int(lengths.sum()) // SEQUENCE_TOKENS)
    people = [(fitness(lengths, bins), bins) for bins in elites]
    while len(people) < POPULATION and all(fit[0] > fewest for fit, _ in people):
        noise = rng.random(len(lengths)) * (0 if not people else 40)
        bins = np.full(len(lengths), -1)
        best_fit(lengths, np.argsort(-(lengths + noise), kind="stable"), bins, [])
        people.append((fitness(lengths, bins), bins))
    people.sort(key=lambda person: person[0])
    settled = 0
    while people[0][0][0] > fewest and settled < PATIENCE:
        best, mother = people[0]
        father = people[int(rng.integers(1, len(people)))][1]
        for pair in ((mother, father), (father, mother)):
            child = crossover(lengths, *pair, rng)
            fit = fitness(lengths, child)
            if all(fit != other for other, _ in people):  # packings that repeat leave nothing to cross
                people.append((fit, child))
        people = sorted(people, key=lambda person: person[0])[:POPULATION]
        settled = 0 if people[0][0] < best else settled + 1
    return people[0][1]


def _epoch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            lengths = np.array(row["lengths"], np.int64)
            elites = [np.array(e, np.int64) for e in (row["own"], row["guest"]) if e is not None]
            best = evolve(lengths, elites, row["block"] * 1009 + row["island"] * 101 + row["epoch"])
            n, filled = fitness(lengths, best)
            yield pa.RecordBatch.from_pylist(
                [{"block": row["block"], "island": row["island"], "n": n, "filled": filled,
                  "bins": best.tolist()}],
                pa.schema([("block", pa.int64()), ("island", pa.int32()), ("n", pa.int64()),
                           ("filled", pa.float64()), ("bins", pa.list_(pa.int32()))]))


def _packed_blocks(pieces: DataFrame) -> DataFrame:
    """Every piece with its ``block`` and its ``bin`` there, and how full that bin is."""
    blocks = max(1, round(pieces.count() / BLOCK_PIECES))
    dealt = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(blocks))
    held = staged(pieces.withColumn("block", dealt).groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct(*pieces.columns))).alias("pieces")), "blocks")
    lengths = held.select("block", F.col("pieces.length").alias("lengths"))
    islands = lengths.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
    best = None
    for epoch in range(EPOCHS):
        if best is None:
            rows = islands.selectExpr("*", "cast(null as array<int>) own", "cast(null as array<int>) guest")
        else:
            own = best.select("block", "island", F.col("bins").alias("own"))
            guest = best.select("block", ((F.col("island") + 1) % ISLANDS).cast("int").alias("island"),
                                F.col("bins").alias("guest"))
            rows = islands.join(own, ["block", "island"]).join(guest, ["block", "island"])
        rows = rows.withColumn("epoch", F.lit(epoch)).repartition(
            min(2 * blocks, 100_000), "block", "island")
        best = staged(rows.mapInArrow(_epoch, "block long, island int, n long, filled double, bins array<int>"),
                      "packings")
    chosen = best.groupBy("block").agg(F.min_by("bins", F.struct("n", "filled", "island")).alias("bins"))
    return held.join(chosen, "block").select(
        "block", F.explode(F.arrays_zip("pieces", "bins")).alias("at")).select(
        "block", F.col("at.bins").alias("bin"), "at.pieces.*")


def pack(pieces: DataFrame) -> DataFrame:
    """Pieces with the sequence each is packed into and its offset there.

    Takes the columns of ``document_pieces``, with lengths from 1 to
    ``SEQUENCE_TOKENS``, and adds ``sequence_id`` and ``offset``. Sequences are
    gapless from offset 0. Rows that repeat are packed as pieces of their own.
    """
    columns = pieces.columns
    first = staged(_packed_blocks(pieces), "packed")
    fill = first.groupBy("block", "bin").agg(F.sum("length").alias("filled"))
    first = staged(first.join(fill, ["block", "bin"]), "filled")
    full = F.col("filled") >= WELL_FILLED * SEQUENCE_TOKENS
    second = _packed_blocks(first.where(~full).select(columns))
    placed = first.where(full).select(*columns, "block", "bin", F.lit(0).alias("round")).union(
        second.select(*columns, "block", "bin", F.lit(1).alias("round")))
    # A block has far fewer than 2^20 sequences; the lowest bit tells the rounds apart.
    sequence = (F.col("block") * 2**20 + F.col("bin")) * 2 + F.col("round")
    before = Window.partitionBy("sequence_id").orderBy("doc_id", "piece", "ids_crc32").rowsBetween(
        Window.unboundedPreceding, -1)
    return placed.withColumn("sequence_id", sequence).select(
        *columns, "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))


def pack_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Documents packed into as few sequences of ``SEQUENCE_TOKENS`` tokens as possible.

    Takes ``doc_id`` and ``text``; other columns are ignored. ``ranks_path`` is
    the rank file of a byte-level BPE vocabulary. Returns one row per piece:
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset``. A null or empty text is one piece of one token.
    """
    return pack(staged(document_pieces(docs, ranks_path), "pieces"))
