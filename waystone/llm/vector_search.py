"""Exact top-k inner product search over integer vectors, using vector-approximation files (VA-files).

Based on Weber, Schek and Blott, "A Quantitative Analysis and Performance Study for Similarity-Search Methods in
High-Dimensional Spaces" (1998). Each axis is split into equal-frequency cells, and a vector is quantised to one
byte per axis. A search scans the approximations to bound each distance, defined as the negated inner product.
It then reads exact vectors by ascending lower bound, and stops once no remaining candidate can enter the top k.

The index is a table with one VA-file per block of vectors. A task searches one file for one block of queries
and returns k rows per query, so candidate pairs are never shuffled, even when many vectors are identical.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)

from waystone.operators.skew import get_shuffle_partitions
from waystone.sources.scratch import staged

COMPONENTS_PER_BLOCK = 1 << 19
BOUNDS_PER_BATCH = 1 << 20
# Bounds are widened by this fraction of their terms' magnitude to allow for floating-point rounding error.
ROUNDING_MARGIN = 1e-12

_INDEX_SCHEMA = "block long, ids binary, marks binary, cells binary, vectors binary"
_RESULT_SCHEMA = "query_id long, vec_id long, score long"


def to_fixed_point(embedding: Column, scale: int = 1024) -> Column:
    """Convert each component x to floor(scale * x). Return null for a null vector or a null or non-finite component."""
    is_finite = forall(embedding, lambda x: F.abs(x) < float("inf"))
    return when(
        is_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class VectorIndex:
    """An index of approximation `files` over a set of vectors, with block ids from 0 to `blocks` - 1."""

    files: DataFrame
    blocks: int
    cells_per_axis: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        bits: int = 6,
        block_components: int = COMPONENTS_PER_BLOCK,
    ) -> VectorIndex:
        """Build an index from `vec_id` and `vector` (an integer array), with 2 ** `bits` cells per axis.

        Rows with a null id, vector or component are dropped, as are exact duplicates. Shorter vectors are
        zero-padded. Other columns are ignored.
        """
        if not 1 <= bits <= 8:
            raise ValueError("bits must be from 1 to 8")
        df, num_blocks = _assign_blocks(vectors, block_components)
        files = df.groupBy("block").applyInArrow(
            lambda block: _build_approximation_file(block, 1 << bits), _INDEX_SCHEMA
        )
        return cls(staged(files), num_blocks, 1 << bits)

    def save(self, path: str) -> None:
        """Save the index to a new directory so that later jobs can search it without rebuilding it."""
        self.files.withColumn("cells_per_axis", lit(self.cells_per_axis)).write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        """Load an index written by `save`."""
        files = spark.read.parquet(path)
        last_block, cells_per_axis = files.agg(
            F.max("block"), F.max("cells_per_axis")
        ).first()
        return cls(
            files.drop("cells_per_axis"), (last_block or 0) + 1, cells_per_axis or 1
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        skip_own_id: bool = False,
        block_components: int = COMPONENTS_PER_BLOCK,
    ) -> DataFrame:
        """Return up to `k` highest inner products per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

        Queries follow the same input rules as `build`. Ties are broken by ascending `vec_id`. `skip_own_id`
        excludes vectors with the query's own id. The job fails if a score may overflow 64 bits.
        """
        if k < 1:
            raise ValueError("k must be positive")
        queries, num_query_blocks = _assign_blocks(queries, block_components)
        num_partitions = get_shuffle_partitions(queries)
        cells_per_axis = self.cells_per_axis

        def replicate_and_group(df: DataFrame, replica_col: str, num_replicas: int):
            replicated = df.withColumn(
                replica_col, expr(f"explode(sequence(0L, {num_replicas - 1}L))")
            )
            return replicated.repartition(
                num_partitions, "block", "query_block"
            ).groupBy("block", "query_block")

        candidates = (
            replicate_and_group(self.files, "query_block", num_query_blocks)
            .cogroup(
                replicate_and_group(
                    queries.withColumnRenamed("block", "query_block"),
                    "block",
                    self.blocks,
                )
            )
            .applyInArrow(
                lambda file, batch: _search_block(
                    file, batch, cells_per_axis, k, skip_own_id
                ),
                _RESULT_SCHEMA,
            )
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)


class ApproximationFile:
    """A single index row, deserialised for searching. Its vectors are sorted by id."""

    def __init__(self, row: dict, cells_per_axis: int):
        self.ids = np.frombuffer(row["ids"], "<i8")
        self.vectors = np.frombuffer(row["vectors"], "<i8").reshape(len(self.ids), -1)
        self.vectors_read = 0
        cells = np.frombuffer(row["cells"], np.uint8).reshape(self.vectors.shape)
        boundaries = (
            np.frombuffer(row["marks"], "<i8")
            .reshape(cells_per_axis + 1, -1)
            .astype(float)
        )
        low, high = (
            np.take_along_axis(edges, cells, axis=0)
            for edges in (boundaries[:-1], boundaries[1:])
        )
        self._centres = (low + high) / 2
        self._reaches = (high - low) / 2 + ROUNDING_MARGIN * (
            np.abs(low) + np.abs(high)
        )

    def distance_bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each query-to-vector distance, using only the vectors' cells."""
        queries = queries.astype(float)
        midpoint = -queries @ self._centres.T
        half_width = np.abs(queries) @ self._reaches.T
        return np.ceil(midpoint - half_width), midpoint + half_width

    def nearest(
        self,
        query: np.ndarray,
        indices: np.ndarray,
        lower: np.ndarray,
        upper: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `k` nearest of the candidate `indices` and their exact distances, given one query's bounds."""
        if len(indices) > k:
            indices = indices[
                lower[indices] <= np.partition(upper[indices], k - 1)[k - 1]
            ]
        pending = indices[np.argsort(lower[indices], kind="stable")]
        top_k = indices[:0]
        distances = np.empty(0, np.int64)
        batch_size = k
        while len(pending) and (len(top_k) < k or lower[pending[0]] <= distances[-1]):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            top_k = np.concatenate([top_k, batch])
            distances = np.concatenate([distances, self._distances(query, batch)])
            order = np.lexsort((top_k, distances))[:k]
            top_k, distances = top_k[order], distances[order]
        return top_k, distances

    def _distances(self, query: np.ndarray, indices: np.ndarray) -> np.ndarray:
        vectors = self.vectors[indices]
        self.vectors_read += len(indices)
        if np.abs(vectors @ query.astype(float)).max() >= 2.0**63:
            raise OverflowError(
                "An inner product does not fit 64 bits; use a smaller fixed-point scale"
            )
        return -(vectors @ query)


def _assign_blocks(vectors: DataFrame, block_components: int) -> tuple[DataFrame, int]:
    """Return the distinct valid rows with a hash-assigned `block` id, and the number of blocks."""
    valid_df = vectors.selectExpr(
        "CAST(vec_id AS BIGINT)", "CAST(vector AS ARRAY<BIGINT>)"
    ).filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    num_blocks = (
        valid_df.agg(F.sum(size("vector") + 1)).first()[0] or 0
    ) // block_components + 1
    return (
        valid_df.distinct().withColumn(
            "block", pmod(xxhash64("vec_id", "vector"), num_blocks)
        ),
        num_blocks,
    )


def _to_matrix(vectors: pa.ChunkedArray, min_width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), "<i8")
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _build_approximation_file(block: pa.Table, cells_per_axis: int) -> pa.Table:
    """Build the VA-file for one block. On each axis, cell c spans boundaries c to c + 1, stored in `marks`."""
    block = block.sort_by("vec_id")
    vectors = _to_matrix(block["vector"], min_width=1)
    boundaries = np.sort(vectors, axis=0)[
        np.arange(cells_per_axis + 1) * (len(vectors) - 1) // cells_per_axis
    ]
    cells = np.column_stack(
        [
            np.searchsorted(splits, values)
            for splits, values in zip(boundaries[1:-1].T, vectors.T)
        ]
    )
    arrays = {
        "ids": block["vec_id"].to_numpy(),
        "marks": boundaries,
        "cells": cells.astype(np.uint8),
        "vectors": vectors,
    }
    return pa.table(
        {
            "block": block["block"][:1],
            **{name: [array.tobytes()] for name, array in arrays.items()},
        }
    )


def _search_block(
    files: pa.Table, queries: pa.Table, cells_per_axis: int, k: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's top `k` results from one VA-file. `files` is empty if the block has no vectors."""
    results = [np.empty((3, 0), np.int64)]
    for file in (ApproximationFile(row, cells_per_axis) for row in files.to_pylist()):
        num_vectors, width = file.vectors.shape
        ids, vectors = (
            queries["vec_id"].to_numpy(),
            _to_matrix(queries["vector"], width)[:, :width],
        )
        batch_size = max(1, BOUNDS_PER_BATCH // num_vectors)
        for batch in (
            slice(start, start + batch_size) for start in range(0, len(ids), batch_size)
        ):
            for query_id, query, lower, upper in zip(
                ids[batch], vectors[batch], *file.distance_bounds(vectors[batch])
            ):
                indices = (
                    np.flatnonzero(file.ids != query_id)
                    if skip_own_id
                    else np.arange(num_vectors)
                )
                top_k, distances = file.nearest(query, indices, lower, upper, k)
                results.append(
                    np.stack(
                        [np.full(len(top_k), query_id), file.ids[top_k], -distances]
                    )
                )
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "vec_id", "score"]
    )
