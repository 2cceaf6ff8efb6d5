"""Link 64-bit fingerprints within a small Hamming distance using meet-in-the-middle ball hashing.

Two fingerprints are within a radius if and only if some variant is within half that radius of both. Each
fingerprint therefore emits all such variants, and fingerprints that share a variant are linked.

At radius 4 there are 2,081 variants per fingerprint, far more data than the source text, so they are shuffled
in groups. A *cell* is the bucket of variants sharing a bit prefix. One row represents a fingerprint's variant
group in a cell by storing the number of bit flips left for the suffix, and the cell's task enumerates the
variants. Oversized cells are split on a longer prefix, down to a single variant if necessary. A single variant
cannot match more fingerprints than there are variants per fingerprint. No variants are dropped.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from waystone.llm.batches import run_starts
from waystone.operators.columns import union_all
from waystone.operators.skew import get_shuffle_partitions
from waystone.sources.scratch import staged, stage_with_count

BITS = 64
# Cell prefix length in bits at each successive split.
CELL_DEPTHS = range(12, BITS + 1, 4)
VARIANTS_PER_CELL = 2_000_000


def link_fingerprints(
    fingerprints: DataFrame, radius: int, variants_per_cell: int = VARIANTS_PER_CELL
) -> DataFrame:
    """Return edges (`fingerprint`, `other`) with the same connected components as all pairs within `radius` bits.

    The input must be unique on `fingerprint` and is scanned twice. `variants_per_cell` limits memory per task.
    """
    if radius < 0:
        raise ValueError("radius must not be negative")
    half_radius = math.ceil(radius / 2)
    flip_masks = [
        np.array(_generate_flip_masks(BITS, max_flips), np.uint64)
        for max_flips in range(half_radius + 1)
    ]
    # Variant groups are small but expensive to process, so prevent AQE from coalescing the partitions.
    variant_groups = _partition_variants(
        fingerprints, half_radius, variants_per_cell
    ).repartition(get_shuffle_partitions(fingerprints), "depth", "cell")
    cells = variant_groups.groupBy("depth", "cell")
    return cells.applyInArrow(
        lambda cell: _find_cell_edges(cell, flip_masks, radius),
        "fingerprint long, other long",
    ).distinct()


def _generate_flip_masks(num_bits: int, max_flips: int) -> list[int]:
    """Return all bitmasks of width `num_bits` with at most `max_flips` bits set, in ascending order."""
    bit_combinations = (
        bits
        for num_flips in range(max_flips + 1)
        for bits in combinations(range(num_bits), num_flips)
    )
    return sorted(sum(1 << bit for bit in bits) for bits in bit_combinations)


def _partition_variants(
    fingerprints: DataFrame, half_radius: int, variants_per_cell: int
) -> DataFrame:
    """Partition variants into disjoint groups with `depth`, `cell`, `fingerprint` and `spare` (remaining flips)."""
    pending_df = fingerprints.selectExpr(
        "0 AS depth", "0L AS cell", "fingerprint", f"{half_radius} AS spare"
    )
    completed_dfs = []
    for prev_depth, depth in zip((0, *CELL_DEPTHS), CELL_DEPTHS):
        pending_df = _split_variant_groups(pending_df, prev_depth, depth, half_radius)
        group_sizes = [
            sum(math.comb(BITS - depth, k) for k in range(max_flips + 1))
            for max_flips in range(half_radius + 1)
        ]
        cell_sizes_df = pending_df.groupBy("cell").agg(
            F.sum(lit(group_sizes)[col("spare")]).alias("variants")
        )
        oversized_df, num_oversized = stage_with_count(
            cell_sizes_df.filter(col("variants") > variants_per_cell).select("cell")
        )
        if not num_oversized or depth == BITS:
            break
        completed_dfs.append(pending_df.join(oversized_df, "cell", "left_anti"))
        pending_df = staged(pending_df.join(oversized_df, "cell", "left_semi"))
    return union_all([*completed_dfs, pending_df])


def _split_variant_groups(
    variant_groups: DataFrame, prev_depth: int, depth: int, half_radius: int
) -> DataFrame:
    """Split each variant group by extending its prefix from `prev_depth` to `depth` bits."""
    num_bits = depth - prev_depth
    masks_sql = ", ".join(
        f"array({', '.join(map(str, _generate_flip_masks(num_bits, max_flips)))})"
        for max_flips in range(half_radius + 1)
    )
    fingerprint_bits_sql = (
        f"shiftrightunsigned(fingerprint, {BITS - depth}) & {(1 << num_bits) - 1}"
    )
    return variant_groups.selectExpr(
        "*", f"explode(array({masks_sql})[spare]) AS flip"
    ).selectExpr(
        f"{depth} AS depth",
        f"shiftleft(cell, {num_bits}) | (({fingerprint_bits_sql}) ^ flip) AS cell",
        "fingerprint",
        "spare - bit_count(flip) AS spare",
    )


def _find_cell_edges(
    cell: pa.Table, flip_masks: list[np.ndarray], radius: int
) -> pa.Table:
    """Deduplicate and verify a cell's candidate pairs, then reduce them to at most one edge per fingerprint."""
    fingerprints = cell["fingerprint"].to_numpy().view(np.uint64)
    variants, row_indices = _find_colliding_variants(cell, fingerprints, flip_masks)

    # Pair only with the fingerprint nearest each variant. Any two that match through the variant also match that one.
    sort_order = np.lexsort(
        (np.bitwise_count(variants ^ fingerprints[row_indices]), variants)
    )
    row_indices = row_indices[sort_order]
    is_nearest = run_starts(variants[sort_order])
    nearest_indices = row_indices[is_nearest][np.cumsum(is_nearest) - 1]
    left, right = np.divmod(
        np.unique((nearest_indices * len(cell) + row_indices)[~is_nearest]), len(cell)
    )
    within_radius = np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= radius

    roots = fingerprints[
        _find_component_roots(len(cell), left[within_radius], right[within_radius])
    ]
    is_non_root = roots != fingerprints
    return pa.table(
        {
            "fingerprint": fingerprints[is_non_root].view(np.int64),
            "other": roots[is_non_root].view(np.int64),
        }
    )


def _find_colliding_variants(
    cell: pa.Table, fingerprints: np.ndarray, flip_masks: list[np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Return each occurrence of a variant shared by multiple fingerprints in the cell, with its source row index."""
    suffix_bits = BITS - cell["depth"][0].as_py()
    suffix_mask = np.uint64((1 << suffix_bits) - 1)
    centres = (cell["cell"].to_numpy().view(np.uint64) << suffix_bits) | (
        fingerprints & suffix_mask
    )
    remaining_flips = cell["spare"].to_numpy()
    groups = [
        (np.flatnonzero(remaining_flips == max_flips), masks[masks <= suffix_mask])
        for max_flips, masks in enumerate(flip_masks)
    ]
    variants = np.concatenate(
        [(centres[rows, None] ^ masks).ravel() for rows, masks in groups]
    )
    row_indices = np.concatenate(
        [np.repeat(rows, len(masks)) for rows, masks in groups]
    )

    sorted_variants = np.sort(variants)
    duplicates = sorted_variants[~run_starts(sorted_variants)]
    if not len(duplicates):
        return duplicates, row_indices[:0]
    is_duplicate = (
        duplicates.take(np.searchsorted(duplicates, variants), mode="clip") == variants
    )
    return variants[is_duplicate], row_indices[is_duplicate]


def _find_component_roots(
    num_rows: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest row index in each row's connected component, given edges (`left`, `right`)."""
    roots = np.arange(num_rows)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
