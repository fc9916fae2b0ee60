"""Arrow and numpy helpers that treat a batch of texts as one byte array.

Invented or natural prose repeats its words, so tokenizers here encode each
distinct chunk of a batch once and gather the results back per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20
SLICE_BYTES = 16_000_000  # text handled at once inside a task


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of about ``slice_bytes`` of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + slice_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts (null as empty) and the offsets of each text in them."""
    filled = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(filled):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64)[filled.offset:filled.offset + len(filled) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def distinct_chunks(data: np.ndarray, bounds: np.ndarray,
                    cuts: Callable[[np.ndarray, np.ndarray], np.ndarray]
                    ) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct chunks of the texts, each chunk's number among them, and each text's first chunk.

    ``cuts(data, bounds)`` marks the bytes before which a text may be cut;
    chunks never span texts.
    """
    if not len(data):
        return [], np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    mark = cuts(data, bounds)
    mark[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(mark)
    offsets = np.append(starts, len(data)).astype(np.int64)
    chunks = pa.Array.from_buffers(pa.large_string(), len(starts),
                                   [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    coded = chunks.dictionary_encode()
    return (coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().astype(np.int64),
            np.searchsorted(starts, bounds))


def gathered(values: np.ndarray, offsets: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs ``values[offsets[i]:offsets[i + 1]]`` laid end to end for each i in ``order``.

    Returns the values and the offsets of each run in them.
    """
    lengths = np.diff(offsets)[order]
    ends = np.concatenate(([0], np.cumsum(lengths)))
    at = np.arange(ends[-1]) + np.repeat(offsets[:-1][order] - ends[:-1], lengths)
    return values[at], ends
