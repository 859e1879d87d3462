"""Executor-side steps of sorted random-projection LSH: hashing vectors and comparing pairs of blocks."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import acos, ceil, comb, cos, log, log2, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from placeweave.functions.evaluation import apply_arrow_udf
from placeweave.operators.components import label_local_components

HASH_BITS = 48
# Number of per-pass hashes in a vector's sketch, which is used instead of the full vector to find candidate pairs.
SKETCH_HASHES = 8
WINDOWS_PER_BLOCK = 16
# Fraction of the false-negative budget allocated to sketch filtering.
_SKETCH_MISS_RATE = 0.001


@dataclass(frozen=True)
class Passes:
    """Parameters for ``count`` LSH passes, each of which buckets vectors by their first ``run_bits`` hash bits.

    Two vectors are a candidate pair if the Hamming distance between their sketches is at most ``sketch_distance``.
    """

    threshold: float
    window: int
    run_bits: int
    count: int
    sketch_distance: int
    seed: int

    @classmethod
    def reaching(
        cls, recall: float, threshold: float, window: int, largest_label: int, seed: int
    ) -> "Passes":
        """Size buckets to fit in a window on average, with enough passes to reach ``recall`` at the threshold."""
        run_bits = min(max(ceil(log2(largest_label / window)), 1), HASH_BITS)
        bit_flip_prob = acos(threshold) / pi
        sketch_miss_prob = (1 - recall) * _SKETCH_MISS_RATE
        num_passes = ceil(
            log(1 - recall - sketch_miss_prob)
            / log(1 - (1 - bit_flip_prob) ** run_bits)
        )
        sketch_distance = _binomial_upper_bound(
            HASH_BITS * min(num_passes, SKETCH_HASHES), bit_flip_prob, sketch_miss_prob
        )
        return cls(threshold, window, run_bits, num_passes, sketch_distance, seed)

    @property
    def block(self) -> int:
        """The block size, in consecutive ranks."""
        return WINDOWS_PER_BLOCK * self.window

    def hashes(self, vector_column: str) -> Column:
        """Return one hash per pass, as an integer that sorts in the lexicographic order of its bits."""

        def hash_vectors(vectors: pa.Array) -> pa.Array:
            hashes = np.empty((len(vectors), self.count), np.int64)
            for indices, unit_vectors in _group_by_dimension(vectors):
                for pass_index in range(self.count):
                    planes = np.random.default_rng(
                        [self.seed, pass_index]
                    ).standard_normal((unit_vectors.shape[1], HASH_BITS))
                    hashes[indices, pass_index] = (unit_vectors @ planes > 0) @ (
                        1 << np.arange(HASH_BITS)
                    )
            return pa.ListArray.from_arrays(
                np.arange(len(vectors) + 1) * self.count, hashes.ravel()
            )

        return apply_arrow_udf(hash_vectors, "array<long>", vector_column)

    def core(self, vector_column: str, pivots: list[list[float]]) -> Column:
        """Return the index of the first pivot within half the threshold angle (less a rounding margin), or -1."""
        min_cosine = cos(acos(self.threshold) / 2) + 1e-9
        pivots_by_dim = {
            matrix.shape[1]: (indices, matrix)
            for indices, matrix in _group_by_dimension(
                pa.array(pivots, pa.list_(pa.float64()))
            )
        }

        def find_first_pivot(vectors: pa.Array) -> pa.Array:
            core_ids = np.full(len(vectors), -1, np.int32)
            for indices, unit_vectors in _group_by_dimension(vectors):
                if unit_vectors.shape[1] in pivots_by_dim:
                    pivot_ids, pivot_vectors = pivots_by_dim[unit_vectors.shape[1]]
                    is_close = unit_vectors @ pivot_vectors.T >= min_cosine
                    core_ids[indices] = np.where(
                        is_close.any(axis=1), pivot_ids[is_close.argmax(axis=1)], -1
                    )
            return pa.array(core_ids)

        return apply_arrow_udf(find_first_pivot, "int", vector_column)

    def screen_blocks(
        self, pass_index: int, left_block: int, right_block: int, rows: pa.Table
    ) -> pa.Table:
        """Filter two blocks by ``sketch`` to the candidate rows that may gain a link in pass ``pass_index``."""
        rows = rows.sort_by("rank")
        sketches = _to_matrix(rows["sketch"].combine_chunks())
        sketch_bytes = (
            sketches.astype("<i8")
            .view(np.uint8)
            .reshape(len(rows), -1, 8)[:, :, : HASH_BITS // 8]
        )
        signs = (
            np.unpackbits(sketch_bytes.reshape(len(rows), -1), axis=1) * np.float32(2)
            - 1
        )
        earlier_buckets = sketches[:, :pass_index] >> (HASH_BITS - self.run_bits)
        is_candidate = np.zeros(len(rows), bool)
        for pairs in self._close_pairs(
            left_block,
            right_block,
            rows,
            signs,
            signs.shape[1] - 2 * self.sketch_distance,
        ):
            is_candidate[pairs[:, _first_shared_pass(earlier_buckets, pairs) < 0]] = (
                True
            )
        return rows.filter(is_candidate)

    def compare_blocks(
        self, pass_index: int, left_block: int, right_block: int, rows: pa.Table
    ) -> pa.Table:
        """Return the links that pass ``pass_index`` finds between two blocks, or within one.

        A ``loose`` row is a link ``(node, other)`` between vectors that never share a bucket, so several passes may
        emit it. Every other row holds the number of ``links`` a node gains from buckets, and a spanning-forest edge.
        """
        rows = rows.sort_by("rank")
        buckets = _to_matrix(rows["hashes"].combine_chunks()) >> (
            HASH_BITS - self.run_bits
        )
        unit_vectors = _normalize_rows(_to_matrix(rows["vector"].combine_chunks()))
        weights = rows["count"].to_numpy()
        link_counts = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        loose_pairs = [np.empty((2, 0), np.int64)]
        for pairs in self._close_pairs(
            left_block, right_block, rows, unit_vectors, self.threshold
        ):
            first_shared = _first_shared_pass(buckets, pairs)
            loose_pairs.append(pairs[:, first_shared < 0])
            edges = pairs[:, first_shared == pass_index]
            np.add.at(link_counts, edges, weights[edges[::-1]])
            roots = label_local_components(*roots[edges], len(rows))[roots]
        linked, (loose_src, loose_dst) = np.flatnonzero(link_counts), np.hstack(
            loose_pairs
        )
        return pa.table(
            {
                "node": rows["node"].take(np.concatenate([linked, loose_src])),
                "other": rows["node"].take(np.concatenate([roots[linked], loose_dst])),
                "links": np.pad(link_counts[linked], (0, len(loose_src))),
                "loose": np.repeat([False, True], [len(linked), len(loose_src)]),
            }
        )

    def _close_pairs(
        self,
        left_block: int,
        right_block: int,
        rows: pa.Table,
        points: np.ndarray,
        min_dot_product: float,
    ) -> Iterator[np.ndarray]:
        """Yield index pairs of similar rows where the second is within ``reach`` of the first, per left-block window.

        The rows must be sorted by rank. Pairs with different labels or in the same core are excluded.
        """
        rank, reach, core = (
            rows[name].to_numpy() for name in ("rank", "reach", "core")
        )
        label = rows["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        group_ids = np.where(core < 0, ~np.arange(len(rows), dtype=np.int32), core)
        left_end, right_start = np.searchsorted(
            rank, [(left_block + 1) * self.block, right_block * self.block]
        )
        for start in range(0, left_end, self.window):
            left = slice(start, min(start + self.window, left_end))
            right = slice(
                max(start, right_start),
                np.searchsorted(rank, reach[left].max(), "right"),
            )
            is_close = (points[left] @ points[right].T >= min_dot_product) & (
                group_ids[left, None] != group_ids[right]
            )
            a, b = np.unravel_index(np.flatnonzero(is_close), is_close.shape)
            a, b = a + left.start, b + right.start
            yield np.stack([a, b])[
                :, (a < b) & (rank[b] <= reach[a]) & (label[a] == label[b])
            ]


def _binomial_upper_bound(trials: int, p: float, alpha: float) -> int:
    """Return the smallest value that a binomial count exceeds with probability at most ``alpha``."""
    reversed_pmf = (
        comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials, 0, -1)
    )
    return sum(tail > alpha for tail in accumulate(reversed_pmf))


def _first_shared_pass(buckets: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Return the first pass in which each pair shares a bucket, or -1."""
    first_pass = np.full(pairs.shape[1], -1)
    unmatched = np.arange(pairs.shape[1])
    for pass_index, pass_buckets in enumerate(buckets.T):
        same_bucket = np.equal(*pass_buckets[pairs[:, unmatched]])
        first_pass[unmatched[same_bucket]], unmatched = (
            pass_index,
            unmatched[~same_bucket],
        )
    return first_pass


def _group_by_dimension(vectors: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the row indices and unit vectors for each distinct vector dimension."""
    lengths = pc.list_value_length(vectors).to_numpy()
    groups = (np.flatnonzero(lengths == length) for length in np.unique(lengths))
    return [
        (indices, _normalize_rows(_to_matrix(vectors.take(indices))))
        for indices in groups
    ]


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
