"""Whiten embeddings: project them on their principal components and scale each to variance one.

The scatter matrix is summed over the table in whole numbers, so eigenvalues
and components do not depend on how the rows are spread over tasks. They come
from the matrix's exact characteristic polynomial (``characteristic``): Spark
tasks reduce the matrix modulo one group of primes each, and then find one
component each. The driver holds the matrix, which is as large as the square
of a vector's length, and never any vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.llm import characteristic
from credence.llm.vectors import as_matrix, exact_product, scaled_vectors
from credence.session import materialize, run_folder

PRIMES_PER_TASK = 16


def _scatter(fit_list: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, their sum, and ``n * sum(v v') - sum(v) sum(v)'``: n² times the covariance."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                rows = as_matrix(batch.column("v"))
                rows = np.hstack((np.ones((len(rows), 1), dtype=np.int64), rows))
                total = total + exact_product(rows.T, rows).astype(object)
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            values = pa.array([Decimal(int(x)) for x in total[i, j]], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), values], ["i", "j", "value"])

    sums = fit_list.select("v").mapInArrow(add_up, "i int, j int, value decimal(38,0)").groupBy("i", "j").agg(F.sum("value").alias("value"))
    cells = sums.collect()
    size = max(r["i"] for r in cells) + 1
    total = np.zeros((size, size), dtype=object)
    for r in cells:
        total[r["i"], r["j"]] = total[r["j"], r["i"]] = int(r["value"])
    n, sums = total[0, 0], total[0, 1:]
    return n, sums, n * total[1:, 1:] - np.outer(sums, sums)


def _components(spark, scatter: np.ndarray, count: int) -> tuple[np.ndarray, list[int]]:
    """Unit vectors (one column each) and eigenvalues (times 2^ROOT_BITS) of the largest positive eigenvalues."""
    limit = int(np.trace(scatter)) + 1
    moduli = characteristic.primes((2 * characteristic.coefficient_limit(scatter)).bit_length() // 30 + 1)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("id").to_pylist()
            if at:
                residues = characteristic.polynomials_modulo(scatter, [moduli[i] for i in at])
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(residues.tolist())], ["id", "residues"])

    tasks = -(-len(moduli) // PRIMES_PER_TASK)
    rows = spark.range(0, len(moduli), 1, tasks).mapInArrow(reduce, "id long, residues array<long>").collect()
    residues = np.array([r["residues"] for r in sorted(rows, key=lambda r: r["id"])], dtype=object)
    polynomial = characteristic.from_residues(residues, moduli)
    count = min(count, characteristic.positive_roots(polynomial))
    if not count:
        return np.zeros((len(scatter), 0)), []

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in batch.column("id").to_pylist():
                value, larger = characteristic.root(polynomial, place, limit)
                vector = characteristic.eigenvectors(scatter, value, place - larger)[-1]
                yield pa.RecordBatch.from_pylist([{"id": place, "value": str(value), "vector": vector.tolist()}])

    found = spark.range(1, count + 1, 1, count).mapInArrow(solve, "id long, value string, vector array<double>").collect()
    found.sort(key=lambda r: r["id"])
    return np.array([r["vector"] for r in found]).T, [int(r["value"]) for r in found]


def _identity_error(fit_list: DataFrame, whiten) -> float:
    """Largest difference between the whitened fit list's covariance and the identity."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = whiten(as_matrix(batch.column("v")))[1]
                rows = np.hstack((np.ones((len(rows), 1)), rows))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(rows.shape[1] ** 2, dtype=np.int32)), pa.array((rows.T @ rows).ravel())], ["i", "value"])

    sums = fit_list.select("v").mapInArrow(add_up, "i int, value double").groupBy("i").agg(F.sum("value").alias("value")).orderBy("i")
    values = np.array([r["value"] for r in sums.collect()])
    total = values.reshape(int(len(values) ** 0.5), -1)
    mean = total[0, 1:] / total[0, 0]
    covariance = total[1:, 1:] / total[0, 0] - np.outer(mean, mean)
    return float(np.abs(covariance - np.eye(len(mean))).max())


def whiten_vectors(
    vectors: DataFrame, components: int = 16, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``id, component, n, deviation, whitened, explained, identity_error`` for every row and component.

    Vectors count as ``floor(scale * x)``; a constant added to them would change nothing.
    The covariance is that of the ``n`` distinct vectors. ``deviation`` is the
    squared distance from their sum of ``n`` times the vector, exact.
    ``component`` counts from 1 by falling variance, and ``explained`` is the
    component's share of all variance. ``identity_error``, the same in every
    row, is the largest difference between the covariance of the whitened
    vectors and the identity.

    Only directions in which vectors differ are components, so there may be
    fewer than ``components``, and none for a single distinct vector. Vectors
    that are null, of unusual length or hold null or non-finite components
    are left out. Repeated rows and null ids stay. An empty table gives an
    empty result.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "whitening")
    rows = materialize(scaled_vectors(vectors, scale, id_col, vector_col), f"{folder}/rows")
    schema = (
        f"id {rows.schema['id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), "
        "whitened double, explained double, identity_error double"
    )
    fit_list = materialize(rows.select("v").distinct(), f"{folder}/distinct")
    if fit_list.isEmpty():
        return spark.createDataFrame([], schema)
    n, sums, scatter = _scatter(fit_list)
    axes, values = _components(spark, scatter, components)
    if not values:
        return spark.createDataFrame([], schema)
    trace = int(np.trace(scatter)) << characteristic.ROOT_BITS
    explained = np.array([value / trace for value in values])
    deviations = np.array([(value / (n * n << characteristic.ROOT_BITS)) ** 0.5 for value in values])

    def whiten(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``n * v - sums`` of each row, exact, and the whitened rows."""
        small = n * int(np.abs(v).max(initial=0)) + int(np.abs(sums).max()) < 1 << 62
        centred = v * n - sums.astype(np.int64) if small else v.astype(object) * n - sums
        return centred, (centred / n).astype(np.float64) @ axes / deviations

    error = _identity_error(fit_list, whiten)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            centred, whitened = whiten(as_matrix(batch.column("v")))
            k, rows_here = len(values), batch.num_rows
            size = int(np.abs(centred).max())
            squares = centred * centred if size * size * centred.shape[1] < 1 << 63 else centred.astype(object) ** 2
            squares = pa.array([Decimal(int(x)) for x in squares.sum(axis=1)], pa.decimal128(38, 0))
            each = pa.array(np.repeat(np.arange(rows_here), k))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(each),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows_here)),
                    pa.array(np.full(rows_here * k, n, dtype=np.int64)),
                    squares.take(each),
                    pa.array(whitened.ravel()),
                    pa.array(np.tile(explained, rows_here)),
                    pa.array(np.full(rows_here * k, error)),
                ],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(project, schema)
