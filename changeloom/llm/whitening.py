"""Whitened embeddings: uncorrelated coordinates of unit variance along the leading components.

The covariance of all vectors is never formed. A pass over the stored vectors
multiplies it with a block of directions; a Chebyshev polynomial made of such
passes damps the directions that are not wanted, and a small eigenproblem
inside the block then gives components, until the error that remains of each
is as small as rounding allows.

Entries are rounded down to whole steps and shifted, so that sums over any
number of vectors are exact, whatever order they are added in.

Defined results for odd input: vectors that are NULL or hold NULL or
non-finite entries are left out, and so are those of another length than most
(the longer one if lengths tie). Steps beyond 2 ** 50 count as that. Rows that
share an id or a vector each count. Components without variance are left out,
so that equal vectors, or a single one, have no result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.llm.common import stored, table

#: Steps to which entries are rounded down, per unit, and what is added to them.
STEPS, SHIFT = 64, 1_000_000
#: Directions that are iterated beside the wanted ones; the more, the fewer passes.
SPARE = 24
#: Vectors handled at once.
ROWS = 1024
#: Partial results of a pass are added up in this many groups before the driver adds the rest.
GROUPS = 32
#: A component is certified when its residual is this share of the largest variance.
TOLERANCE = 1e-13
#: How far a filter may lift the first direction above the last wanted one before they are made orthogonal again.
MOST_LIFT = 1e8
LONGEST_FILTER = 10


def whole_steps(column: pa.Array, steps: float, shift: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, their entries as whole steps) of an Arrow list column, for each length of valid vectors."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        block = values[np.repeat(sizes == size, sizes)].reshape(-1, size)
        fine = np.isfinite(block).all(axis=1)
        if fine.any():
            scaled = np.floor(steps * block[fine]).clip(-(2.0 ** 50), 2.0 ** 50)
            yield rows[fine], scaled.astype(np.int64) + shift


def _blocks(vectors: DataFrame, vector_col: str, steps: float, shift: int) -> DataFrame:
    """All valid vectors, many to a row: their ``size``, ``n`` and ``entries``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                found = [(x.shape[1], len(x), x.tobytes()) for _, x in
                         whole_steps(batch.column(0).slice(start, ROWS), steps, shift)]
                if found:
                    yield pa.record_batch([pa.array(x) for x in zip(*found, strict=True)], ["size", "n", "entries"])

    return vectors.select(vector_col).mapInArrow(run, "size long, n long, entries binary")


def _summed(blocks: DataFrame, size: int, partial: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``partial`` over all blocks of vectors; each task sends one array."""
    def add(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for x in arrays:
            total = x if total is None else total + x
        if total is not None:
            group = TaskContext.get().partitionId() % GROUPS
            yield pa.record_batch([pa.array([group]), pa.array([total.tobytes()])], ["group", "total"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(partial(np.frombuffer(x.as_buffer(), np.int64).reshape(-1, size))
                   for batch in batches for x in batch.column(0))

    kind = partial(np.zeros((1, size), np.int64))

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(np.frombuffer(x.as_buffer(), kind.dtype) for batch in batches for x in batch.column(1))

    schema = "group long, total binary"
    sums = blocks.select("entries").mapInArrow(first, schema).repartition("group").mapInArrow(second, schema)
    return sum(np.frombuffer(row.total, kind.dtype) for row in sums.collect()).reshape(kind.shape)


class _LowerBound:
    """Bound below all eigenvalues, from a Lanczos recurrence that shares the passes of the block."""

    def __init__(self, size: int, rng: np.random.Generator):
        start = rng.standard_normal(size)
        self.vectors, self.diagonal, self.beside = [start / np.linalg.norm(start)], [], []

    def take(self, image: np.ndarray) -> None:
        """Go on with the product of the matrix and the last vector."""
        self.diagonal.append(float(self.vectors[-1] @ image))
        for _ in range(2):
            for v in self.vectors:
                image = image - (v @ image) * v
        self.beside.append(float(np.linalg.norm(image)))
        if self.beside[-1] > 1e-10 * max(self.diagonal):
            self.vectors.append(image / self.beside[-1])

    @property
    def going(self) -> bool:
        return len(self.vectors) > len(self.diagonal)

    def value(self) -> float:
        inner = np.diag(self.diagonal) + np.diag(self.beside[:-1], 1) + np.diag(self.beside[:-1], -1)
        return max(0.0, float(np.linalg.eigvalsh(inner)[0]) - self.beside[-1])


def leading_components(multiply: Callable[[np.ndarray], np.ndarray], size: int, count: int,
                       spare: int = SPARE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Largest eigenvalues of a covariance, their unit eigenvectors as columns, and its products with these.

    ``multiply`` returns the product of the covariance and a block of columns.
    """
    rng = np.random.default_rng(0)
    count = min(count, size)
    width = min(size, count + spare)
    bound = _LowerBound(size, rng)

    def product(block: np.ndarray) -> np.ndarray:
        if not bound.going:
            return multiply(block)
        both = multiply(np.column_stack([block, bound.vectors[-1]]))
        bound.take(both[:, -1])
        return both[:, :-1]

    basis = np.linalg.qr(rng.standard_normal((size, width)))[0]
    image = product(basis)
    low, errors = 0.0, []
    while True:
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        errors.append(float(np.linalg.norm(image - basis * values, axis=0)[:count].max()))
        goal = TOLERANCE * values[0]
        # Rounding may keep the error just above the goal: it then no longer shrinks.
        stuck = len(errors) > 2 and errors[-1] < 1e-10 * values[0] and errors[-1] > errors[-2] / 2
        if width == size or values[0] <= 0 or errors[-1] <= goal or stuck:
            return values[:count], basis[:, :count], image[:, :count]
        middle, half = (values[-1] + low) / 2, max((values[-1] - low) / 2, 1e-12 * values[0])

        def lift(value: float) -> float:
            t = max((value - middle) / half, 1 + 1e-12)
            return math.log(t + math.sqrt(t * t - 1))

        first, last = lift(values[0]), max(lift(values[count - 1]), 1e-6)
        degree = min(math.log(errors[-1] / goal) / last + 1, math.log(MOST_LIFT) / max(first - last, 1e-6), LONGEST_FILTER)
        before, now = basis, (image - middle * basis) / half
        for _ in range(max(int(degree), 1) - 1):
            before, now = now, 2 * (product(now) - middle * now) / half - before
        basis = np.linalg.qr(now / np.linalg.norm(now, axis=0))[0]
        image = product(basis)
        low = min(bound.value(), float(values[-1]))


def whiten(vectors: DataFrame, id_col: str, vector_col: str, components: int = 32, steps: float = STEPS,
           shift: int = SHIFT) -> DataFrame:
    """One row per valid vector and component, from the largest variance down.

    ``n`` vectors were fitted. ``deviation`` is n * n times the squared
    distance from their mean, exactly (NULL beyond 2 ** 63). ``whitened`` is
    the coordinate, ``explained`` the component's share of all variance, and
    ``identity_error`` how far the covariance of the coordinates is from the
    identity at most.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    schema = (f"{id_col} {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    blocks = stored(_blocks(vectors, vector_col, steps, shift), "whitening-vectors")
    most = blocks.groupBy("size").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if most is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size, n = int(most.size), int(most.n)
    blocks = blocks.where(F.col("size") == size)
    # Sums of high and low halves, so that no order of adding overflows.
    halves = _summed(blocks, size, lambda x: np.stack([(x >> 25).sum(axis=0), (x & (2 ** 25 - 1)).sum(axis=0)]))
    total = [(int(high) << 25) + int(low) for high, low in halves.T]
    whole = np.array([t // n for t in total], np.int64)
    left = np.array([t % n for t in total], np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - left / n

    def covariance_times(block: np.ndarray) -> np.ndarray:
        def partial(x: np.ndarray) -> np.ndarray:
            from_mean = centred(x)
            return from_mean.T @ (from_mean @ block)
        return _summed(blocks, size, partial) / n

    variance = float(_summed(blocks, size, lambda x: np.square(centred(x)).sum(keepdims=True))[0, 0]) / n
    values, axes, images = leading_components(covariance_times, size, components)
    some = values > 1e-12 * max(values[0], 1e-300)
    values, axes, images = values[some], axes[:, some], images[:, some]
    scaled = axes / np.sqrt(values)
    error = float(np.abs(scaled.T @ (images / np.sqrt(values)) - np.eye(len(values))).max(initial=0))
    explained = values / max(variance, 1e-300)
    numbers = np.arange(1, len(values) + 1, dtype=np.int32)

    def deviations(x: np.ndarray) -> pa.Array:
        rough = np.square(n * centred(x)).sum(axis=1)
        if rough.max(initial=0) < 2.0 ** 62:
            return pa.array(np.square(n * (x - whole) - left).sum(axis=1))
        exact = [sum((n * int(a) - b) ** 2 for a, b in zip(row - whole, left.tolist(), strict=True)) for row in x]
        return pa.array([e if e < 2 ** 63 else None for e in exact], pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(numbers)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                for rows, x in whole_steps(part.column(1), steps, shift):
                    if x.shape[1] == size and k:
                        again, m = np.repeat(np.arange(len(x)), k), len(x)
                        yield pa.record_batch([
                            part.column(0).take(pa.array(rows[again])), pa.array(np.tile(numbers, m)),
                            pa.array(np.full(m * k, n)), deviations(x).take(pa.array(again)),
                            pa.array((centred(x) @ scaled).ravel()), pa.array(np.tile(explained, m)),
                            pa.array(np.full(m * k, error))],
                            [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select(id_col, vector_col).mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of all embeddings along their 32 leading components."""
    return whiten(table(spark, folder, "embeddings"), "vec_id", "embedding")
