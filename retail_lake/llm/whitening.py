"""Principal components of a table of vectors, and vectors whitened by them.

The covariance matrix is never built. Each pass over the data gives the product of the covariance
and a few columns: centred rows times the columns, times the centred rows again, summed over all
tasks. A Chebyshev polynomial of the covariance, one pass for each degree, stays small for the
eigenvalues that aren't wanted and grows fast above them. After each polynomial the columns are made
orthogonal (QR) and turned into the best eigenvectors they hold (Rayleigh-Ritz), until the product
of the covariance and each wanted vector shows that it is one to double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_lake.llm.common import free_name, stored

#: Columns beside the wanted ones; they keep eigenvalues close to the last wanted one apart from it.
EXTRA = 16
#: A vector v with eigenvalue e is certified when |Vv - ev| is at most this share of the largest one.
CERTAIN = 2e-14
#: Passes over the data after which the search is given up with an error.
MOST_PASSES = 400
_BLOCK = 8_192  # vectors of a stored block
_BOUND_STEPS = 12


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _packed(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for start in range(0, batch.num_rows, _BLOCK):
            part = _matrix(batch.column(0).slice(start, _BLOCK))
            yield pa.RecordBatch.from_pydict(
                {"n": pa.array([len(part)], pa.int64()), "entries": pa.array([part.tobytes()], pa.binary())}
            )


class _Passes:
    """Sums over all vectors, one Spark job each."""

    def __init__(self, vectors: DataFrame, size: int):
        self._blocks = stored(vectors.mapInArrow(_packed, "n bigint, entries binary"), "vectors")
        self._size = size
        self.made = 0
        self._shift = self._rest = np.zeros(size)
        totals = self._sum(lambda x: np.vstack([x.sum(0), np.full(size, len(x))]), size)
        self.sums, self.n = totals[0], int(totals[1, 0])
        # Whole numbers are taken off first, so that large ones don't blur the small rest.
        self._shift = np.round(self.sums / self.n)
        self._rest = self._sum(lambda x: x.sum(0, keepdims=True), size)[0] / self.n

    @property
    def mean(self) -> tuple[np.ndarray, np.ndarray]:
        return self._shift, self._rest

    def _sum(self, part: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
        """The sum over all blocks of a matrix made of each, `width` columns wide."""
        shift, rest, size = self._shift, self._rest, self._size

        def totals(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in rows:
                for entries in batch.column(1):
                    x = np.frombuffer(entries.as_py()).reshape(-1, size)
                    one = part((x - shift) - rest)
                    total = one if total is None else total + one
            if total is not None:
                cells = [pa.array(np.arange(total.size)), pa.array(total.ravel())]
                yield pa.RecordBatch.from_arrays(cells, names=["cell", "value"])

        cells = self._blocks.mapInArrow(totals, "cell bigint, value double")
        summed = cells.groupBy("cell").agg(F.sum("value")).collect()
        self.made += 1
        return np.array([value for _, value in sorted(summed)]).reshape(-1, width)

    def trace(self) -> float:
        return float(self._sum(lambda x: np.array([[np.vdot(x, x)]]), 1)[0, 0]) / self.n

    def product(self, columns: np.ndarray) -> np.ndarray:
        """The covariance matrix times the columns."""
        return self._sum(lambda x: x.T @ (x @ columns), columns.shape[1]) / self.n

    def covariance(self, columns: np.ndarray) -> np.ndarray:
        """The covariance of the vectors projected on the columns, measured on the projections."""
        k = columns.shape[1]

        def moments(x: np.ndarray) -> np.ndarray:
            projected = x @ columns
            return np.vstack([projected.T @ projected, projected.sum(0)])

        total = self._sum(moments, k) / self.n
        return total[:k] - np.outer(total[k], total[k])


def _least_eigenvalue(passes: _Passes, size: int, random: np.random.Generator) -> float:
    """About the smallest eigenvalue, by a few Lanczos steps."""
    basis = [random.standard_normal(size)]
    basis[0] /= np.linalg.norm(basis[0])
    steps = min(_BOUND_STEPS, size)
    products = []
    for _ in range(steps):
        products.append(passes.product(basis[-1][:, None])[:, 0])
        own = np.array(basis).T
        rest = products[-1] - own @ (own.T @ products[-1])
        rest -= own @ (own.T @ rest)
        length = np.linalg.norm(rest)
        if length <= 1e-12 * np.linalg.norm(products[-1]):
            break
        basis.append(rest / length)
    own = np.array(basis[: len(products)]).T
    values, vectors = np.linalg.eigh(own.T @ np.array(products).T)
    off = np.linalg.norm(np.array(products).T @ vectors[:, 0] - values[0] * (own @ vectors[:, 0]))
    return max(0.0, float(values[0] - off))


def _filtered(passes: _Passes, columns: np.ndarray, first: np.ndarray, low: float, high: float, degree: int) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times the columns; `first` is the covariance times them."""
    middle, half = (high + low) / 2, (high - low) / 2
    before, now = columns, (first - middle * columns) / half
    for _ in range(degree - 1):
        before, now = now, 2 / half * (passes.product(now) - middle * now) - before
        scale = np.abs(now).max(0)  # each column may have its own length
        before, now = before / scale, now / scale
    return now


def _eigenvectors(passes: _Passes, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(7)
    width = min(size, wanted + EXTRA)
    low = _least_eigenvalue(passes, size, random) if width < size else 0.0
    columns = np.linalg.qr(random.standard_normal((size, width)))[0]
    best = np.inf
    while True:
        product = passes.product(columns)
        values, turn = np.linalg.eigh((columns.T @ product + product.T @ columns) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        columns, product = columns @ turn, product @ turn
        off = np.linalg.norm(product - columns * values, axis=0)[:wanted].max() / max(values[0], 1e-300)
        # Sums of very many vectors can keep a little more noise; then it no longer falls.
        if off <= CERTAIN or width == size or (off <= 50 * CERTAIN and off > best / 2):
            return values[:wanted], columns[:, :wanted]
        if passes.made > MOST_PASSES:
            raise RuntimeError(f"components are certain only to {off:.1e} after {passes.made} passes")
        best = min(best, off)
        low = min(low, max(0.0, values[-1]))
        high = max(values[-1], low + 1e-6 * values[0])
        growth = np.arccosh(np.maximum(1, (values[[0, wanted - 1]] - (high + low) / 2) / ((high - low) / 2)))
        # The first component must not drown the last one in rounding errors.
        degree = int(np.clip(16 / max(growth[0] - growth[1], 1e-9), 2, 12))
        columns = np.linalg.qr(_filtered(passes, columns, product, low, high, degree))[0]


@dataclass(frozen=True)
class Whitening:
    """Number and sums of the vectors, and their components by falling eigenvalue, one column each."""

    n: int
    sums: np.ndarray
    mean: tuple[np.ndarray, np.ndarray]
    values: np.ndarray
    components: np.ndarray
    trace: float
    identity_error: float

    def apply(self, df: DataFrame, vector: str, output: str) -> DataFrame:
        """Add an array with the whitened vector: its projection on each component, over the root of the eigenvalue."""
        (shift, rest), scaled = self.mean, self.components / np.sqrt(self.values)
        key = free_name(df, "vector_copy")

        def projected(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rows:
                x = _matrix(batch.column(batch.num_columns - 1)) if batch.num_rows else np.zeros((0, len(shift)))
                white = ((x - shift) - rest) @ scaled
                ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], column], names=[*batch.schema.names[:-1], output])

        schema = T.StructType([*df.schema.fields, T.StructField(output, T.ArrayType(T.DoubleType()))])
        return df.withColumn(key, F.col(vector)).mapInArrow(projected, schema)


def fit_whitening(df: DataFrame, vector: str, components: int = 32) -> Whitening | None:
    """Fit to all vectors of a column; None where there are no vectors.

    Vectors must be arrays of one length without nulls, infinite or undefined entries (see
    `complete`); other lengths raise an error. Repeated vectors count each time. Directions in
    which the vectors don't differ have no components, so there may be fewer than asked for.
    """
    vectors = df.select(F.col(vector).cast("array<double>").alias("vector"))
    sizes = vectors.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if not sizes[0]:
        return None
    if sizes[0] != sizes[1]:
        raise ValueError(f"vectors have from {sizes[0]} to {sizes[1]} entries")
    size = sizes[0]
    passes = _Passes(vectors, size)
    trace = passes.trace()
    values, columns = np.zeros(0), np.zeros((size, 0))
    if trace > 0:
        values, columns = _eigenvectors(passes, size, min(components, size))
        real = values > 1e-12 * trace
        values, columns = values[real], columns[:, real]
    error = 0.0
    if len(values):
        error = float(np.abs(passes.covariance(columns / np.sqrt(values)) - np.eye(len(values))).max())
    return Whitening(passes.n, passes.sums, passes.mean, values, columns, trace, error)


def complete(vector: str) -> F.Column:
    """Whether a vector has entries, and no null, infinite or undefined one."""
    fine = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))
