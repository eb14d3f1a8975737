"""Whiten embeddings with a shifted Cholesky QR decomposition.

The centred vectors are the rows of a tall matrix.  Its small factor R holds
all that principal components need, and comes from sums over rows alone: the
Cholesky factor of the Gram matrix is nearly R, a triangular solve with it
makes the columns nearly orthogonal, and the same steps on the result mend
what rounding left.  A small shift keeps the first factor defined where
columns nearly depend on each other.  The product of the factors is R, and its
singular values keep the accuracy that a covariance matrix would lose.

Vectors are put on a grid of whole numbers first, so that centring is exact
and copies of a vector count once, whatever noise their last digits carry.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.moments import outer_sums
from tessera.llm.storage import materialise
from tessera.sources.tables import read_table

#: Entries of this size and more would leave the range in which whole numbers are exact.
LARGEST = float(1 << 40)
#: Components with less than this share of the largest spread are rounding noise.
NOISE = 1e-12


@dataclass
class Whitening:
    """What whitening needs to know of the vectors it was fitted to.

    The sum of dimension i over the n fitted vectors is n * whole[i] + rest[i].
    `directions` has one unit vector per column; `spreads` are the standard
    deviations along them.
    """
    n: int
    whole: np.ndarray
    rest: np.ndarray
    directions: np.ndarray
    spreads: np.ndarray
    total: float
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the total variance."""
        return self.spreads ** 2 / self.total

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.n

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.directions / self.spreads)

    def deviation(self, x: np.ndarray) -> np.ma.MaskedArray:
        """Sum over dimensions of (n x - sum)², exact; masked where a 64-bit number can't hold it."""
        near = (self.n * self.centred(x)) ** 2
        fits = near.sum(axis=1) < 9.2e18
        exact = self.n * (x[fits] - self.whole) - self.rest
        out = np.ma.masked_all(len(x), dtype=np.int64)
        out[fits] = (exact * exact).sum(axis=1)
        return out


def _grid(vector: Column, scale: int, shift: int) -> Column:
    """Whole-number entries; null for those that have none."""
    return F.transform(vector, lambda c: F.when(F.abs(c) < LARGEST, F.floor(c.cast("double") * scale) + shift))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _solved(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """rows R⁻¹ for each upper triangular R in turn."""
    columns = np.ascontiguousarray(rows.T)
    for r in factors:
        for i in range(len(r)):
            columns[i] = (columns[i] - r[:i, i] @ columns[:i]) / r[i, i]
    return columns.T


def _triangle(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper Cholesky factor of the Gram matrix, shifted where it is needed."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * np.trace(gram))


def fit(vectors: DataFrame, components: int = 16, rounds: int = 8) -> Whitening | None:
    """Fit to a table with one column `x` of whole-number vectors of one length; None if they don't differ."""
    each = vectors.select(F.posexplode("x").alias("i", "x"))
    sums = each.groupBy("i").agg(F.count("x").alias("n"), F.sum(F.col("x").cast("decimal(20,0)")).alias("sum")).orderBy("i").collect()
    if not sums:
        return None
    n = sums[0].n
    whole, rest = (np.array(part, dtype=np.int64) for part in zip(*(divmod(int(s.sum), n) for s in sums), strict=True))
    found = Whitening(n, whole, rest, np.zeros((len(sums), 0)), np.zeros(0), 0.0)

    gram = outer_sums(vectors, lambda batch: [("", found.centred(_matrix(batch.column("x"))))])[""]
    found.total = np.trace(gram) / n
    varied = np.flatnonzero(np.diag(gram))
    if not len(varied):
        return None
    gram, width = gram[np.ix_(varied, varied)], len(varied)
    shift = 11 * width * (n + width + 1) * np.finfo(float).eps * np.trace(gram)
    factors = [_triangle(gram, shift)]
    for _ in range(rounds):
        gram = outer_sums(vectors, lambda batch: [("", _solved(found.centred(_matrix(batch.column("x")))[:, varied], factors))])[""]
        factors.append(_triangle(gram, 0.0))
        if np.abs(gram - np.eye(width)).max() < 1e-8:
            break
    r = np.linalg.multi_dot(factors[::-1]) if len(factors) > 1 else factors[0]
    _, spreads, directions = np.linalg.svd(r)
    kept = np.flatnonzero(spreads > NOISE * spreads[0])[:components]
    found.directions = np.zeros((len(sums), len(kept)))
    found.directions[varied] = directions[kept].T
    found.spreads = spreads[kept] / np.sqrt(n)

    covariance = outer_sums(vectors, lambda batch: [("", found.whiten(_matrix(batch.column("x"))))])[""] / n
    found.identity_error = float(np.abs(covariance - np.eye(len(kept))).max())
    return found


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", *, components: int = 16,
           scale: int = 64, shift: int = 1_000_000) -> tuple[DataFrame, Whitening | None]:
    """Each row's id, `deviation` and `whitened`, an array of up to `components` values, and the fitted whitening.

    A vector's entry c becomes floor(scale * c) + shift.  The fit takes every
    different vector once, so a vector with many copies weighs as much as any
    other; repeated rows all get their values.

    Rows whose vector is null, empty, or holds a null, a value that is not
    finite or one beyond `LARGEST` are dropped, as are those whose length is
    not the most common one (the longer of equally common ones).  Fewer than
    two different vectors have no components: the table is empty then and the
    whitening None.  `deviation` is null where a 64-bit number can't hold it.
    """
    grid = (rows.select(F.col(id_col), _grid(F.col(vector_col), scale, shift).alias("x"))
            .where((F.size("x") > 0) & F.forall("x", lambda c: c.isNotNull())))
    length = grid.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    grid = grid.where(F.size("x") == (length.length if length else 0))
    found = fit(materialise(grid.select("x").distinct(), "different-vectors"), components)

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if found and len(batch):
                x = _matrix(batch.column(1))
                white = found.whiten(x)
                ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1])
                deviation = found.deviation(x)
                yield pa.record_batch([batch.column(0), pa.array(deviation.filled(0), mask=np.ma.getmaskarray(deviation)),
                                       pa.ListArray.from_arrays(ends, white.ravel())], names=[id_col, "deviation", "whitened"])

    kind = rows.schema[id_col].dataType.simpleString()
    return grid.mapInArrow(values, f"`{id_col}` {kind}, deviation long, whitened array<double>"), found


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding's value on each of the 16 strongest whitened components, with the fit's figures."""
    rows, found = whiten(read_table(spark, source_dir, "embeddings"))
    shares = F.array(*map(F.lit, found.explained.tolist() if found else [])).cast("array<double>")
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(found.n if found else 0).cast("long").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("place")).alias("explained"),
                    F.lit(found.identity_error if found else 0.0).alias("identity_error")))
