"""Piece ids and packed sequences against the tokenizer libraries."""

import hashlib
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from attemptflow.llm import packing, piece_encoding

FOLDER = Path(os.environ["TOKENIZER_DIR"])
MODEL, RANKS, VOCABULARY = (str(FOLDER / n) for n in (
    "piece_bpe_32k.model", "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"))


def invented():
    """Invented texts of characters that tokenizers treat in special ways."""
    rng = random.Random(3)
    signs = " " * 8 + "aaaeeetthnosr..\n\t\u3000\u2003\xa0\x85▁é漢字😀ABC123\x00'́<s>"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(70))) for _ in range(1500)]
    return texts + [None, "", " ", " " * 3000, "ab" * 3000, "the of and " * 4000, "<s> </s> <unk> <0x0A>",
                    "a  <|endoftext|> b", "a  'll"]


def test_piece_ids_and_decoded_texts_equal_the_library(spark):
    texts = invented()
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in piece_encoding.encode_documents(docs, MODEL).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids, repr(text)[:90]
        assert got[i].n_tokens == len(ids) and got[i].decoded == library.decode(ids)


def test_token_ids_equal_the_library():
    texts = invented()
    ids, offsets = packing.token_ids(pa.array(texts[:1500]), packing._encoding(Path(RANKS).read_bytes()))
    special, at = packing.token_ids(pa.array(texts[1500:]), packing._encoding(Path(RANKS).read_bytes()))
    library = tokenizers.Tokenizer.from_file(VOCABULARY)
    for i, text in enumerate(texts):
        own = ids[offsets[i]:offsets[i + 1]] if i < 1500 else special[at[i - 1500]:at[i - 1499]]
        assert own.tolist() == library.encode(text or "", add_special_tokens=False).ids, repr(text)[:90]


def test_sequences_are_full_gapless_and_hold_every_piece_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_PIECES", 200)
    rng = random.Random(5)
    texts = [None, "", *(" ".join(["word"] * rng.choice((3, 40, 400, 900, 2047, 2048, 5000))) for _ in range(800))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, block int")
    rows = packing.pack_documents(docs, RANKS).toPandas()
    library = tokenizers.Tokenizer.from_file(VOCABULARY)
    for i in (0, 1, 2, 3, 4, 5):
        ids = np.array([*library.encode(texts[i] or "", add_special_tokens=False).ids, 0], "<u4")
        own = rows[rows.doc_id == i].sort_values("piece")
        assert own.length.sum() == len(ids) and own.piece.tolist() == list(range(len(own)))
        assert (own.length.iloc[1:] == packing.SEQUENCE_TOKENS).all()
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(own.start, own.length)]
    assert len(rows[["doc_id", "piece"]].drop_duplicates()) == len(rows) and rows.doc_id.nunique() == len(texts)
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.offset == rows.groupby("sequence_id").length.cumsum() - rows.length).all()
    filled = rows.groupby("sequence_id").length.sum()
    assert filled.max() <= packing.SEQUENCE_TOKENS
    lengths, loads = rows.length.to_numpy(), []
    packing.best_fit(lengths, np.argsort(-lengths), np.full(len(lengths), -1), loads)
    assert len(filled) <= len(loads) + 1  # as few as one packing of everything at once


def test_crossover_hands_on_whole_sequences():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 2049, 300)
    parents = [np.full(300, -1), np.full(300, -1)]
    for bins, order in zip(parents, (np.argsort(-lengths), rng.permutation(300))):
        packing.best_fit(lengths, order, bins, [])
    child = packing.crossover(lengths, *parents, rng)
    assert np.bincount(child, lengths).max() <= packing.SEQUENCE_TOKENS and np.bincount(child).min() > 0


def test_packings_evolve_until_they_settle():
    """Thirds that fill sequences exactly are hard to find; a few crossovers hardly improve on best fit."""
    rng = np.random.default_rng(1)
    a, b = rng.integers(500, 800, 1300), rng.integers(500, 700, 1300)
    lengths = np.stack([a, b, packing.SEQUENCE_TOKENS - a - b], 1).ravel()
    loads = []
    packing.best_fit(lengths, np.argsort(-lengths, kind="stable"), np.full(len(lengths), -1), loads)
    bins = packing.evolve(lengths, [], 5)
    assert np.bincount(bins, lengths).max() <= packing.SEQUENCE_TOKENS
    assert packing.fitness(lengths, bins)[0] <= len(loads) - 4


@pytest.mark.parametrize("job", [lambda d: piece_encoding.encode_documents(d, MODEL),
                                 lambda d: packing.pack_documents(d, RANKS)])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_digest_of_packed_ids_is_that_of_the_bytes(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    ids = sentencepiece.SentencePieceProcessor(model_file=MODEL).encode("a b", add_bos=True, add_eos=True)
    row = piece_encoding.encode_documents(docs, MODEL).selectExpr("sha2(ids, 256) AS h").first()
    assert row.h == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
