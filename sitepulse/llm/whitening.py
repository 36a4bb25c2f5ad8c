"""Whitening of embeddings by exact arithmetic on their scatter matrix.

Vectors become whole numbers, so their scatter matrix is exact however many rows and
tasks there are. Its characteristic polynomial is found modulo many primes, each by
reduction to Hessenberg form in a task of its own, and put together by Chinese
remaindering. The polynomial's roots, all real, are isolated by counting sign changes
and bisected to ``BITS`` binary places; each component then comes from inverse
iteration on the matrix less its root. Only sums over all rows reach the driver. The
work on the polynomial grows with about the fourth power of the dimension: seconds for
64 dimensions, too long for thousands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from itertools import islice
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.tasks import map_arrow
from sitepulse.sources.storage import Scratch

#: A component of 1 is this many steps; vectors with entries from ``LARGEST`` up are left out.
STEPS = 64
LARGEST = float(1 << 40)
#: Binary places of roots, and of the arithmetic that finds their components.
BITS = 160


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact sums of all products of two entries of (1, x), as (row, column, total)."""
    total = 0
    for batch in batches:
        rows = np.array(batch.column("x").flatten()).reshape(len(batch), -1)
        rows = np.column_stack([np.ones(len(rows), np.int64), rows])
        most = int(np.abs(rows).max())
        exact = (1 << 53) // most ** 2  # so many products add up in doubles without rounding
        if exact:
            parts = (rows[i:i + exact].astype(float) for i in range(0, len(rows), exact))
            total = total + sum((part.T @ part).astype(np.int64).astype(object) for part in parts)
        else:
            total = total + rows.astype(object).T @ rows.astype(object)
    if np.ndim(total):
        row, column = np.triu_indices(len(total))
        yield pa.RecordBatch.from_pydict({
            "row": pa.array(row, pa.int32()), "column": pa.array(column, pa.int32()),
            "total": pa.array(map(Decimal, total[row, column]), pa.decimal128(38, 0))})


def _primes() -> Iterator[int]:
    """Primes below 2**31, from the greatest down."""
    def composite(n: int, base: int) -> bool:
        twos = (n - 1 & 1 - n).bit_length() - 1
        x = pow(base, n - 1 >> twos, n)
        return x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1))
    return (n for n in range((1 << 31) - 1, 3, -2) if not any(composite(n, base) for base in (2, 3, 5, 7)))


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo the prime ``p``, the constant first."""
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for k in range(1, d - 1):  # clear column k - 1 below row k
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + below[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factor = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factor[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factor % p).sum(1)) % p
    minors = np.zeros((d + 1, d + 1), np.int64)  # polynomials of the leading blocks
    minors[0, 0] = 1
    for k in range(d):
        minors[k + 1, 1:] = minors[k, :-1]
        share, parts = 1, np.empty(k + 1, np.int64)
        for i in range(k, -1, -1):
            parts[i] = int(h[i, k]) * share % p
            share = share * int(h[i, i - 1]) % p if i else 0
        minors[k + 1] = (minors[k + 1] - (parts[:, None] * minors[:k + 1] % p).sum(0)) % p
    return minors[d]


def _remainders(matrix: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            primes = batch.column("prime").to_pylist()
            yield pa.RecordBatch.from_pydict({"prime": primes, "rest": pa.array(
                [polynomial_modulo(matrix, p).tolist() for p in primes], pa.list_(pa.int64()))})
    return run


def _polynomial(spark, matrix: np.ndarray) -> list[int]:
    """The characteristic polynomial of a matrix without negative roots, its constant first."""
    d, trace = len(matrix), int(np.trace(matrix))
    bits = d * log2(1 + trace / d) + 2  # no coefficient is longer, and one bit holds the sign
    primes = list(islice(_primes(), ceil(bits / 30.9)))
    tasks = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(
        min(len(primes), spark.sparkContext.defaultParallelism))
    rests = {r.prime: r.rest for r in map_arrow(tasks, _remainders(matrix), "prime long, rest array<long>").collect()}
    found, modulus = np.zeros(d + 1, object), 1
    for p in primes:
        step = (np.array(rests[p], object) - found) * pow(modulus, -1, p) % p
        found, modulus = found + step * modulus, modulus * p
    return [int(c) - modulus if 2 * c > modulus else int(c) for c in found]


def greatest_roots(polynomial: list[int], most: int) -> list[int]:
    """The ``most`` greatest positive roots times 2**BITS, give or take 1. All roots must be real, none negative."""
    d = len(polynomial) - 1
    scaled = [c << BITS * (d - k) for k, c in enumerate(polynomial)]

    def beyond(a: int) -> int:
        """How many roots exceed ``a``: sign changes of the polynomial moved by ``a``."""
        moved = scaled[::-1]
        for stop in range(d, 0, -1):
            for i in range(1, stop + 1):
                moved[i] += a * moved[i - 1]
        signs = [c > 0 for c in moved if c]
        return sum(x != y for x, y in zip(signs, signs[1:]))

    def positive(a: int) -> bool:
        value = 0
        for c in reversed(scaled):
            value = value * a + c
        return value > 0

    found: list[int] = []
    high = 1 << (-polynomial[d - 1]).bit_length() + BITS  # beyond the sum of all roots
    parts = [(0, high, beyond(0), 0)] if d else []
    while parts and len(found) < most:
        low, high, above_low, above_high = parts.pop()
        count = above_low - above_high
        if count == 1:
            sign = positive(high)
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (low, middle) if positive(middle) == sign else (middle, high)
        if high - low == 1:
            found += [low] * count
        elif count:
            middle = (low + high) // 2
            above = beyond(middle)
            parts += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found[:most]


def null_vectors(matrix: np.ndarray, root: int, count: int) -> np.ndarray:
    """``count`` orthonormal vectors that the matrix only stretches by ``root`` / 2**BITS."""
    d = len(matrix)
    a = matrix * (1 << BITS)
    a[np.diag_indices(d)] -= root
    draw = np.random.default_rng(d)
    b = np.array([[int(v) << BITS - 20 for v in row] for row in draw.integers(1, 1 << 20, (d, count))], object)
    order, lower = np.arange(d), np.zeros((d, d), object)
    for k in range(d):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        for rows in (a, lower, order):
            rows[[k, pivot]] = rows[[pivot, k]]
        a[k, k] = a[k, k] or 1
        lower[k + 1:, k] = (a[k + 1:, k] << BITS) // a[k, k]
        a[k + 1:, k:] -= lower[k + 1:, k, None] * a[k, k:] >> BITS
    for _ in range(3):
        b = b[order]
        for k in range(d):
            b[k + 1:] -= lower[k + 1:, k, None] * b[k] >> BITS
        for k in range(d - 1, -1, -1):
            b[k] = (b[k] << BITS) // a[k, k]
            b[:k] -= a[:k, k, None] * b[k] >> BITS
        b = (b << BITS) // np.abs(b).max(0)
        for i in range(count):  # equal roots: keep their vectors apart
            for j in range(i):
                b[:, i] -= b[:, j] * int(b[:, i] @ b[:, j]) // int(b[:, j] @ b[:, j])
    vectors = (b / (1 << BITS)).astype(float)
    vectors /= np.sqrt((vectors ** 2).sum(0))
    return vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(count)])


def _components(matrix: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            found = null_vectors(matrix, int(row["root"]), row["times"])
            yield pa.RecordBatch.from_pydict({"first": pa.array([row["first"]] * row["times"], pa.int32()),
                                              "vector": pa.array(found.T.tolist(), pa.list_(pa.float64()))})
    return run


@dataclass
class Whitening:
    """Sums over the fitted vectors, and their components by falling variance.

    ``total`` / ``n`` is the mean and ``roots`` / ``n``**2 are the variances, in steps.
    """

    n: int
    total: np.ndarray
    roots: list[float]
    explained: list[float]
    vectors: np.ndarray

    def apply(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """n * x less the total, exact, and the whitened vectors."""
        if len(x) and self.n * (int(np.abs(x).max()) + 1) >= 1 << 62:
            x = x.astype(object)
        apart = x * self.n - self.total
        return apart, apart.astype(float) @ self.vectors / np.sqrt(self.roots)


def fit_whitening(vectors: DataFrame, most: int = 16) -> Whitening:
    """Fit on every row of ``vectors`` (x, an array of whole numbers), up to ``most`` components.

    Components without variance are left out, so there may be fewer, or none.
    """
    spark = vectors.sparkSession
    sums = map_arrow(vectors.select("x"), _sums, "row int, column int, total decimal(38,0)")
    table = {(r["row"], r["column"]): int(r["total"]) for r in sums.groupBy("row", "column").agg(
        F.sum("total").alias("total")).collect()}
    d = max((column for _, column in table), default=0)
    n, total = table.get((0, 0), 0), np.array([table[0, i] for i in range(1, d + 1)], object)
    matrix = np.empty((d, d), object)
    for i in range(d):
        for j in range(i, d):
            matrix[i, j] = matrix[j, i] = n * table[i + 1, j + 1] - total[i] * total[j]
    roots = greatest_roots(_polynomial(spark, matrix), most) if d and np.trace(matrix) else []
    if not roots:
        return Whitening(n, total, [], [], np.empty((d, 0)))
    equal = [(i, str(root), roots.count(root)) for i, root in enumerate(roots) if root not in roots[:i]]
    tasks = spark.createDataFrame(equal, "first int, root string, times int").repartition(len(equal))
    found = sorted((r.first, i, r.vector) for i, r in enumerate(
        map_arrow(tasks, _components(matrix), "first int, vector array<double>").collect()))
    trace = int(np.trace(matrix))
    return Whitening(n, total, [root / (1 << BITS) for root in roots], [root / (trace << BITS) for root in roots],
                     np.array([v for _, _, v in found]).T)


def _spread(model: Whitening):
    """Sums of all products of two entries of (1, whitened)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column("x").flatten()).reshape(len(batch), -1)
            rows = np.column_stack([np.ones(len(x)), model.apply(x)[1]])
            yield pa.RecordBatch.from_pydict({"place": np.arange(rows.shape[1] ** 2), "total": (rows.T @ rows).ravel()})
    return run


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity, at most, in any entry."""
    sums = map_arrow(vectors.select("x"), _spread(model), "place long, total double").groupBy("place").agg(F.sum("total"))
    size = len(model.roots) + 1
    table = np.array([total for _, total in sorted(tuple(r) for r in sums.collect())]).reshape(size, size) / model.n
    return float(np.abs(table[1:, 1:] - np.outer(table[0, 1:], table[0, 1:]) - np.eye(size - 1)).max())


def _whiten(model: Whitening):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column("x").flatten()).reshape(len(batch), -1)
            apart, white = model.apply(x)
            if len(x) and x.shape[1] * float(np.abs(apart).max()) ** 2 >= 1 << 62:
                apart = apart.astype(object)
            squares = (apart ** 2).sum(1)
            if squares.dtype == object:
                squares = [Decimal(int(v)) for v in squares]
            columns = {name: batch.column(name) for name in batch.schema.names if name != "x"}
            yield pa.RecordBatch.from_pydict(columns | {
                "deviation": pa.array(squares).cast(pa.decimal128(38, 0)),
                "white": pa.array(white.tolist(), pa.list_(pa.float64()))})
    return run


def whiten(rows: DataFrame, carry: list[str], vector: str = "embedding", most: int = 16) -> DataFrame:
    """Whiten the vectors of ``rows``: project them on their components and divide by the spread there.

    An entry c counts as the whole number floor(64 * c). The components are fitted to the
    distinct vectors, so copies have no more weight. Returns, for each row and component
    (numbered from 1 by falling variance, at most ``most``), the columns ``carry`` with
    ``n`` (distinct vectors), ``deviation`` (squared distance from the mean, times n
    squared, exact), ``whitened``, ``explained`` (the component's share of all variance)
    and ``identity_error`` (see :func:`identity_error`).

    Rows are left out if their vector is NULL or empty, holds NULL, infinite or huge
    entries (from 2**40), or is not as long as most are. Directions without variance are
    no components: equal vectors, or a single one, give no rows.
    """
    spark, scratch = rows.sparkSession, Scratch(rows.sparkSession, "whitening")
    held = {f"carried_{i}": c for i, c in enumerate(carry)}
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    x = F.transform(vector, lambda c: F.floor(STEPS * c.cast("double")).cast("long"))
    exact = rows.where(usable & (F.size(vector) > 0)).select(*(F.col(c).alias(h) for h, c in held.items()), x.alias("x"))
    lengths = exact.groupBy(F.size("x").alias("length")).agg(F.count(F.lit(1)).alias("rows")) \
        .agg(F.max(F.struct("rows", "length"))["length"]).first()[0]
    exact = exact.where(F.size("x") == (lengths or 0))
    distinct = scratch.save("distinct", exact.select("x").distinct())
    model = fit_whitening(distinct, most)
    error = identity_error(distinct, model) if model.roots else 0.0
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in exact.drop("x").schema)
    done = map_arrow(exact, _whiten(model), f"{schema}, deviation decimal(38,0), white array<double>") if model.roots \
        else spark.createDataFrame([], f"{schema}, deviation decimal(38,0), white array<double>")
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return (done.select("*", F.posexplode("white").alias("place", "whitened"))
            .select(*(F.col(h).alias(c) for h, c in held.items()), (F.col("place") + 1).alias("component"),
                    F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))
