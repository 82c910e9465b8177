"""Whitened embeddings: uncorrelated coordinates of equal spread along the main directions.

Every distinct vector counts once when the directions are fitted, so copies don't pull them.
Tasks reduce their centred vectors to a triangular factor by QR, block by block; factors are
reduced again in two levels to one, whose singular values and right vectors give the directions.
The covariance matrix is never formed, which would halve the digits of small directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.llm.bidiagonal import right_singular_vectors
from clickrank.llm.staging import staged

#: Entries are kept as whole numbers of 1/256.
STEPS = 256
#: Tasks that reduce the triangular factors of all others before the last one does.
MERGERS = 32


def _grid(column: str, width: int) -> Column:
    """Entries in whole steps, rounded down; shorter vectors are filled up with zeros."""
    steps = F.transform(column, lambda c: F.floor(c.cast("double") * STEPS))
    return F.concat(steps, F.array_repeat(F.lit(0).cast("long"), width - F.size(column)))


def _matrix(rows: pa.Array, width: int) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _triangle(rows: DataFrame, centre: np.ndarray) -> DataFrame:
    """Per task the rows of a triangular matrix with the same inner products of columns as its rows less ``centre``."""
    width = len(centre)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, width))
        for batch in batches:
            factor = np.linalg.qr(np.vstack([factor, _matrix(batch.column(0), width) - centre]), "r")
        yield pa.RecordBatch.from_arrays([pa.array(list(factor), pa.list_(pa.float64()))], ["row"])

    return rows.mapInArrow(reduce, "row array<double>")


def _coordinates(n: int, sums: list[int], basis: np.ndarray):
    """Column function from steps to the squared distance from the mean times n squared, and the projections on ``basis``."""
    mean = np.array([s / n for s in sums])
    wrapped = np.array([s % (1 << 64) for s in sums], np.uint64).view(np.int64)

    @F.arrow_udf("struct<deviation: bigint, whitened: array<double>>")
    def project(rows: pa.Array) -> pa.Array:
        steps = _matrix(rows, len(mean))
        centred = steps - mean
        # Whole numbers may wrap on the way; the sum is right whenever it fits.
        apart = ((np.int64(n) * steps - wrapped) ** 2).sum(axis=1)
        fits = (centred**2).sum(axis=1) * float(n) ** 2 < 2.0**63
        whitened = pa.array(list(centred @ basis), pa.list_(pa.float64()))
        return pa.StructArray.from_arrays([pa.array(apart, mask=~fits), whitened], ["deviation", "whitened"])

    return project


def whiten(vectors: DataFrame, column: str = "embedding", k: int = 4) -> DataFrame:
    """Each vector's whitened coordinates along the ``k`` directions of largest spread.

    Returns ``vec_id``, ``component`` (from 1, by falling spread), ``n`` (distinct vectors),
    ``deviation`` (squared distance from the mean times n squared, exact; null if it exceeds a
    long), ``whitened``, ``explained`` (the direction's share of the total variance) and
    ``identity_error`` (how far the coordinates' covariance is from the identity at most).
    Vectors that are null or hold null, NaN or infinite entries are left out. Of vectors of
    different lengths, the shorter ones count as ending in zeros. Directions without spread
    are left out, so equal vectors give no rows.
    """
    usable = F.forall(column, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    vectors = vectors.where(F.col(column).isNotNull() & usable)
    width = max(vectors.agg(F.max(F.size(column))).first()[0] or 0, 1)
    steps = vectors.select("vec_id", _grid(column, width).alias("steps"))
    distinct = staged(steps.select("steps").distinct(), "distinct-vectors")
    n = distinct.count()
    entries = distinct.select(F.posexplode("steps").alias("at", "value"))
    totals = entries.groupBy("at").agg(F.sum(F.col("value").cast("decimal(20,0)")).alias("total")).collect()
    sums = [int(total) for _, total in sorted(map(tuple, totals))] or [0] * width
    n = max(n, 1)
    factors, zero = _triangle(distinct, np.array([s / n for s in sums])), np.zeros(width)
    factor = _triangle(_triangle(factors.repartition(MERGERS), zero).repartition(1), zero).toArrow()
    square = np.zeros((width, width))
    rows = _matrix(factor.column("row").combine_chunks(), width)
    square[: len(rows)] = rows
    squares, directions = right_singular_vectors(square, k)
    found = directions.shape[1]
    project = _coordinates(n, sums, directions * np.sqrt(n / squares[:found]))

    fitted = distinct.select(project("steps")["whitened"].alias("w"))
    pairs = [(i, j) for i in range(found) for j in range(i + 1)]
    spreads = [F.covar_pop(F.col("w")[i], F.col("w")[j]) for i, j in pairs]
    measured = fitted.agg(F.count("*"), *spreads).first()[1:]
    error = max((abs(value - (i == j)) for value, (i, j) in zip(measured, pairs)), default=0.0)

    shares = F.array(*[F.lit(float(s)) for s in squares[:found] / (squares.sum() or 1.0)]).cast("array<double>")
    placed = steps.select("vec_id", project("steps").alias("at"))
    return placed.select("vec_id", "at.deviation", F.posexplode("at.whitened").alias("component", "whitened")).select(
        "vec_id",
        (F.col("component") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("component")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
