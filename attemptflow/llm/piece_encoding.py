"""SentencePiece BPE encoding by vectorised merge rounds, and decoding.

The texts of a batch become flat numpy arrays of symbols. In each round every
word finds the best-ranked pair of neighbours among its own, the leftmost such
pair is merged in all words at once, and the arrays are compacted; finished
words leave. Distinct words of a batch are encoded once.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F
from sentencepiece import sentencepiece_model_pb2

from attemptflow.llm.text_chunks import SPACE, distinct_chunks, gathered, text_bytes, text_slices

NORMAL, BYTE = 1, 6  # piece types of the model file
BLANK = "▁"     # stands for a blank inside pieces
NO_PAIR = np.int32(2**31 - 1)


class PieceEncoder:
    """Encodes texts with one BPE model whose normalizer leaves text as it is.

    Raises ``ValueError`` for a model with text normalization, without byte
    fallback or with pieces that users defined, which this encoder doesn't cover.
    """

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        norm, kinds = proto.normalizer_spec, {p.type for p in proto.pieces}
        if (norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix
                or not norm.escape_whitespaces or proto.trainer_spec.model_type != 2
                or not proto.trainer_spec.byte_fallback or kinds - {1, 2, 3, BYTE}):
            raise ValueError("only BPE models with byte fallback and without normalization are supported")
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bos, self.eos = self.processor.bos_id(), self.processor.eos_id()
        normal = {p.piece: (i, -p.score) for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.byte_ids = np.zeros(256, np.int64)
        for i, p in enumerate(proto.pieces):
            if p.type == BYTE:
                self.byte_ids[int(p.piece[3:-1], 16)] = i
        # Symbols: every piece under its id, then characters that occur only inside pieces.
        symbols = {piece: i for piece, (i, _) in normal.items()}
        self.n_pieces = len(proto.pieces)
        for char in sorted({c for piece in normal for c in piece} - symbols.keys()):
            symbols[char] = self.n_pieces + len(symbols)
        self.width = np.int64(max(symbols.values()) + 2)
        self.unknown = self.width - 1
        self.char_symbol = np.full(0x110000, self.unknown, np.int64)
        for text, i in symbols.items():
            if len(text) == 1:
                self.char_symbol[ord(text)] = i
        order = {score: rank for rank, score in enumerate(sorted({s for _, s in normal.values()}))}
        self.rank = np.full(self.width, NO_PAIR, np.int32)
        self.blank = normal[BLANK][0]
        self.blank_pieces = {len(p): i for p, (i, _) in normal.items() if not p.strip(BLANK)}
        scores = {normal[BLANK * n][1] for n in self.blank_pieces if n > 1}
        if scores - {max(s for _, s in normal.values())} or any(
                BLANK * 2 in p and p.strip(BLANK) for p in normal):
            raise ValueError("pieces of several blanks have to rank last")
        keys, merged, within, bigrams = [], [], [], set()
        for piece, (i, score) in normal.items():
            self.rank[i] = order[score]
            if not piece.strip(BLANK):
                if len(piece) > 1:
                    bigrams.add((BLANK, BLANK))
                continue
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                bigrams.add((piece[cut - 1], piece[cut]))
                within += [(part, order[score]) for part in (left, right) if part is not None]
                if left is not None and right is not None:
                    keys.append(left * int(self.width) + right)
                    merged.append(i)
        by_key = np.argsort(keys)
        self.pair_keys = np.array(keys, np.int64)[by_key]
        self.pair_merged = np.array(merged, np.int64)[by_key]
        # All places of one best pair may merge in the same round unless a longer
        # piece around the result ranks as well or better and so has to go first.
        self.together = np.ones(self.width, bool)
        for part, rank in within:
            if rank <= self.rank[part]:
                self.together[part] = False
        self.bigrams = np.unique(np.array([ord(a) * 0x110000 + ord(b) for a, b in bigrams], np.int64))
        self.joins_words = any(b == BLANK and a != BLANK for a, b in bigrams)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each neighbouring pair and the piece it merges to."""
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        hit = self.pair_keys[at] == keys
        merged = np.where(hit, self.pair_merged[at], self.unknown)
        return np.where(hit, self.rank[merged], NO_PAIR), merged

    def _merge(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rounds over words that begin at ``starts``; returns final symbols and their first chars."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        word = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(symbols))))
        place = np.arange(len(symbols))
        rank = np.full(len(symbols), NO_PAIR, np.int32)
        merged = np.full(len(symbols), self.unknown)
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner], merged[inner] = self._pairs(symbols[inner], symbols[inner + 1])
        while len(symbols):
            heads = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(rank, heads)
            lengths = np.diff(np.append(heads, len(symbols)))
            open_ = np.repeat(best != NO_PAIR, lengths)
            if not open_.all():
                done.append((place[~open_], symbols[~open_]))
                symbols, word, place = symbols[open_], word[open_], place[open_]
                rank, merged = rank[open_], merged[open_]
                best, lengths = best[best != NO_PAIR], lengths[best != NO_PAIR]
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == np.repeat(best, lengths))
            first = np.append(True, word[hits[1:]] != word[hits[:-1]])
            if not first.all():
                # Of pairs that overlap, every other one from the left can merge.
                run = np.append(True, hits[1:] != hits[:-1] + 1) | first
                since = np.arange(len(hits)) - np.flatnonzero(run)[np.cumsum(run) - 1]
                leader = merged[hits[np.flatnonzero(first)[np.cumsum(first) - 1]]]
                same = self.together[leader] & (merged[hits] == leader)
                hits = hits[first | (same & (since % 2 == 0))]
            symbols[hits] = merged[hits]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            moved = np.cumsum(keep)[hits] - 1
            symbols, word, place, rank, merged = (x[keep] for x in (symbols, word, place, rank, merged))
            changed = np.zeros(len(symbols), bool)
            changed[moved] = changed[np.maximum(moved - 1, 0)] = True
            stale = np.flatnonzero(changed)
            rank[stale], merged[stale] = NO_PAIR, self.unknown
            stale = stale[stale < len(symbols) - 1]
            stale = stale[word[stale] == word[stale + 1]]
            rank[stale], merged[stale] = self._pairs(symbols[stale], symbols[stale + 1])
        places = np.concatenate([p for p, _ in done]) if done else np.zeros(0, np.int64)
        final = np.concatenate([s for _, s in done]) if done else np.zeros(0, np.int64)
        order = np.argsort(places)
        return final[order], places[order]

    def _blank_run(self, length: int) -> list[int]:
        """Lengths of the pieces that a run of blanks merges to, leftmost pair first."""
        run: list[int] = []
        for _ in range(length):
            run.append(1)
            while len(run) > 1 and run[-2] + run[-1] in self.blank_pieces:
                run[-2:] = [run[-2] + run[-1]]
        return run

    def _merge_blanks(self, symbols: np.ndarray, first: np.ndarray, bounds: np.ndarray
                      ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the blanks that are left side by side within a chunk; they rank after all else."""
        single = symbols == self.blank
        follows = single.copy()
        follows[:1] = False
        follows[1:] &= single[:-1]
        follows[np.searchsorted(first, bounds[:-1])] = False
        if not follows.any():
            return symbols, first
        starts = np.flatnonzero(single & ~follows)
        stops = np.flatnonzero(~follows)
        lengths = np.append(stops, len(symbols))[np.searchsorted(stops, starts) + 1] - starts
        keep = ~follows
        for length in np.unique(lengths[lengths > 1]).tolist():
            run = self._blank_run(length)
            at = starts[lengths == length][:, None] + np.concatenate(([0], np.cumsum(run)[:-1]))
            symbols[at] = [self.blank_pieces[n] for n in run]
            keep[at] = True
        return symbols[keep], first[keep]

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of the chunks end to end, and the offsets of each chunk in them."""
        chars = np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32).astype(np.int64)
        bounds = np.concatenate(([0], np.cumsum([len(c) for c in chunks]))).astype(np.int64)
        chars = np.where(chars == SPACE, ord(BLANK), chars)
        # No merge crosses two characters that never stand side by side in a piece.
        pairs = chars[:-1] * 0x110000 + chars[1:]
        at = np.minimum(np.searchsorted(self.bigrams, pairs), len(self.bigrams) - 1)
        cut = np.append(True, self.bigrams[at] != pairs)[:len(chars)]
        cut[bounds[:-1]] = True
        symbols, first = self._merge(self.char_symbol[chars], np.flatnonzero(cut))
        symbols, first = self._merge_blanks(symbols, first, bounds)
        # Characters outside the vocabulary are spelt as their UTF-8 bytes.
        spelt = np.flatnonzero(symbols >= self.n_pieces)
        counts = np.ones(len(symbols), np.int64)
        code = chars[first[spelt]]
        counts[spelt] = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        ends = np.concatenate(([0], np.cumsum(counts)))
        ids = np.repeat(symbols, counts)
        if len(spelt):
            raw = np.frombuffer(code.astype(np.uint32).tobytes().decode("utf-32-le").encode(), np.uint8)
            ids[np.repeat(symbols >= self.n_pieces, counts)] = self.byte_ids[raw]
        return ids, ends[np.searchsorted(first, bounds)]

    def _word_cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Words begin at a blank that doesn't follow another blank, or what may be the sign for one."""
        mark = data == SPACE
        mark[1:] &= (data[:-1] != SPACE) & (data[:-1] != BLANK.encode()[-1])
        return mark & (not self.joins_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, begin and end ids included, and each text's offsets."""
        data, bounds = text_bytes(texts)
        filled = np.flatnonzero(np.diff(bounds) > 0)
        # A text that isn't empty gets a blank in front.
        spaced = np.insert(data, bounds[:-1][filled], SPACE)
        shifted = bounds + np.concatenate(([0], np.cumsum(np.diff(bounds) > 0)))
        chunks, numbers, first = distinct_chunks(spaced, shifted, self._word_cuts)
        ids, ends = self._encode_chunks(chunks) if chunks else (np.zeros(0, np.int64), np.zeros(1, np.int64))
        body, offsets = gathered(ids, ends, numbers)
        text_at = offsets[first]
        framed = self._framed(body, text_at)
        return framed, text_at + 2 * np.arange(len(text_at))

    def _framed(self, body: np.ndarray, text_at: np.ndarray) -> np.ndarray:
        n = len(text_at) - 1
        out = np.empty(len(body) + 2 * n, np.int64)
        starts = text_at[:-1] + 2 * np.arange(n)
        stops = text_at[1:] + 2 * np.arange(n) + 1
        inside = np.ones(len(out), bool)
        inside[starts] = inside[stops] = False
        out[starts], out[stops], out[inside] = self.bos, self.eos, body
        return out

    def decode(self, ids: list[int]) -> str:
        return self.processor.decode(ids)


@functools.lru_cache(maxsize=2)
def _loaded(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


ENCODED = "doc_id long, n_tokens long, ids binary, decoded string"


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Piece ids of every document and the text that they decode to.

    Takes ``doc_id`` and ``text``; other columns are ignored. ``model_path`` is
    a SentencePiece BPE model on the machine that calls this. Returns
    ``doc_id``, ``n_tokens``, ``ids`` (as token files hold them: little-endian
    unsigned 32-bit integers, begin and end ids included) and ``decoded``. A
    null text is an empty one, with just the begin and end ids. Every row gives
    one row, also where a doc_id is null or repeated.
    """
    model = Path(model_path).read_bytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _loaded(model)
        for part in text_slices(batches, "text"):
            ids, offsets = encoder.encode(part.column("text"))
            decoded = [encoder.decode(ids[a:b].tolist()) for a, b in zip(offsets[:-1], offsets[1:])]
            packed = pa.Array.from_buffers(pa.large_binary(), part.num_rows,
                                           [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(offsets)), packed.cast(pa.binary()),
                 pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids", "decoded"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encoded, ENCODED)
