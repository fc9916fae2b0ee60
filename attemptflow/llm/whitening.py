"""Whitening embeddings with exact covariances from bit planes.

Entries are whole numbers (``integer_vectors``). For every dimension, bit k of
all rows is packed into words: one plane per dimension and bit. The number of
ones that two planes share, times the worth of both bits, adds up to the
dimensions' cross-product. These counts are whole numbers, so the partial
results of any number of tasks add up exactly, and centring them loses no
digits even where a mean is large against the spread around it.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from attemptflow.llm.integer_vectors import exact_type, matrix, whole_vectors

BLOCK_ROWS = 16_384  # rows whose bit planes are held at once


def moments(x: np.ndarray) -> np.ndarray:
    """The row count, column sums and cross-products of ``x`` as one symmetric matrix of Python integers.

    Equals ``y.T @ y`` where ``y`` is ``x`` with a column of ones before it.
    """
    rows, size = x.shape
    low = x.min(axis=0)
    shifted = (x.astype(np.uint64) - low.astype(np.uint64)).T  # wraps around to the true difference
    bits = max(1, int(shifted.max()).bit_length())
    planes = np.zeros((size * bits, -(-rows // 64) * 8), np.uint8)
    for k in range(bits):
        packed = np.packbits((shifted >> np.uint64(k)).astype(np.uint8) & 1, axis=1)
        planes[k::bits, :packed.shape[1]] = packed
    words = planes.view(np.uint64)
    shared = np.zeros((len(words), len(words)), np.int64)
    for i, plane in enumerate(words):
        shared[i, i:] = shared[i:, i] = np.bitwise_count(plane & words[i:]).sum(axis=1)
    kind = exact_type(rows * size << 2 * bits)
    worth = np.array([1 << k for k in range(bits)], kind)
    counts = shared.reshape(size, bits, size, bits).astype(kind)
    products = (counts * worth[:, None, None] * worth).sum(axis=(1, 3)).astype(object)
    ones = shared.diagonal().reshape(size, bits).astype(kind)  # a plane shares all its ones with itself
    sums, low = (ones * worth).sum(axis=1).astype(object), low.astype(object)
    out = np.empty((size + 1, size + 1), object)
    out[0, 0] = rows
    out[0, 1:] = out[1:, 0] = sums + rows * low
    out[1:, 1:] = products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)
    return out


def _by_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch apart by the length of their vectors; empty vectors have no components."""
    lengths = pc.list_value_length(batch.column("x"))
    for length in pc.unique(lengths).to_pylist():
        if length:
            yield batch.filter(pc.equal(lengths, length))


def _partial_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Upper triangles of the ``moments`` of a task's rows, one for each length of vectors."""
    waiting: dict[int, list[np.ndarray]] = {}
    total: dict[int, np.ndarray] = {}

    def count(size: int) -> None:
        total[size] = total.get(size, 0) + moments(np.concatenate(waiting.pop(size)))

    for batch in batches:
        for rows in _by_length(batch):
            x = matrix(rows.column("x"))
            waiting.setdefault(x.shape[1], []).append(x)
            if sum(map(len, waiting[x.shape[1]])) >= BLOCK_ROWS:
                count(x.shape[1])
    for size in list(waiting):
        count(size)
    for size, found in total.items():
        i, j = np.triu_indices(size + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(i), size, np.int32)), pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)),
             pa.array(found[i, j], pa.decimal128(38, 0))], ["size", "i", "j", "total"])


@dataclasses.dataclass(frozen=True)
class Whitening:
    """What whitens vectors of one length."""

    n: int                   # vectors it was fitted on
    sums: np.ndarray         # of every dimension over them, exact
    axes: np.ndarray         # unit eigenvectors of their covariance as columns, by falling variance
    variances: np.ndarray    # along the axes; NaN where there is none
    explained: np.ndarray    # share of each axis in the whole variance
    identity_error: float    # largest entry of the whitened vectors' covariance minus the identity

    @classmethod
    def of(cls, moments: np.ndarray, components: int) -> Whitening:
        """Fitted from the summed ``moments``, centred before anything is rounded."""
        n, sums = moments[0, 0], moments[0, 1:]
        covariance = ((n * moments[1:, 1:] - np.outer(sums, sums)) / (n * n)).astype(np.float64)
        variances, axes = np.linalg.eigh(covariance)
        variances, axes = variances[::-1][:components].copy(), axes[:, ::-1][:, :components]
        axes = axes * np.where(axes[np.abs(axes).argmax(axis=0), range(axes.shape[1])] < 0, -1, 1)
        whole = float(np.trace(covariance))
        variances[variances <= len(sums) * np.finfo(np.float64).eps * whole] = np.nan
        real = ~np.isnan(variances)
        scaled = axes[:, real] / np.sqrt(variances[real])
        error = np.abs(scaled.T @ covariance @ scaled - np.eye(scaled.shape[1])).max(initial=0)
        return cls(n, sums, axes, variances, variances / (whole or np.nan), float(error))

    def apply(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact ``deviation`` of each row, and its whitened components."""
        centre = np.array([s // self.n for s in self.sums], object)
        rest = self.sums - self.n * centre  # the mean is centre + rest / n
        reach = max(abs(int(x.max())), abs(int(x.min()))) + max(abs(c) for c in centre)
        kind = exact_type(len(centre) * reach * max(reach, self.n))
        near, rest = x.astype(kind) - centre.astype(kind), rest.astype(kind)
        square, cross = (near * near).sum(axis=1).astype(object), (near * rest).sum(axis=1).astype(object)
        deviation = self.n * self.n * square - 2 * self.n * cross + sum(int(r)**2 for r in rest)
        centred = near.astype(np.float64) - rest.astype(np.float64) / self.n
        return deviation, centred @ self.axes / np.sqrt(self.variances)


WHITENED = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
            "identity_error double")


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Every vector's first ``components`` whitened components.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. Entries
    become whole numbers x, the floor of 256 times their value, which should
    stay below 2**50 in magnitude. The fit takes each distinct x vector once,
    so copies don't pull the axes. Rows whose vector is null or holds a null or
    a number that isn't finite are left out, and an empty vector has no
    components; repeated rows and a null ``vec_id`` are kept. Vectors of
    different lengths are fitted and whitened apart.

    Returns ``vec_id``, ``component`` from 1 by falling variance, ``n`` (vectors
    in the fit), ``deviation`` (the sum over dimensions of (n * x - sum)**2),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error``. Without variance, as for a single vector, ``whitened``
    and ``explained`` are null.
    """
    rows = whole_vectors(vectors, F.col("vec_id").cast("long").alias("vec_id"))
    # One number per pair of dimensions reaches the driver, however many rows there are.
    sums = (rows.select("x").distinct().mapInArrow(_partial_moments, "size int, i int, j int, total decimal(38,0)")
            .groupBy("size", "i", "j").agg(F.sum("total").alias("total")).collect())
    found: dict[int, np.ndarray] = {}
    for size, i, j, total in sums:
        table = found.setdefault(size, np.zeros((size + 1, size + 1), object))
        table[i, j] = table[j, i] = int(total)
    models = {size: Whitening.of(table, components) for size, table in found.items()}

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _by_length(batch):
                x = matrix(part.column("x"))
                model = models[x.shape[1]]
                deviation, values = model.apply(x)
                count, width = values.shape
                each = pa.array(np.repeat(np.arange(count), width))
                numbers = np.tile(np.arange(width), count)
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id").take(each), pa.array((numbers + 1).astype(np.int32)),
                     pa.array(np.full(len(each), model.n, np.int64)),
                     pa.array(deviation, pa.decimal128(38, 0)).take(each),
                     pa.array(values.ravel(), from_pandas=True),
                     pa.array(model.explained[numbers], from_pandas=True),
                     pa.array(np.full(len(each), model.identity_error))], [f.split()[0] for f in WHITENED.split(", ")])

    return rows.mapInArrow(whitened, WHITENED)
