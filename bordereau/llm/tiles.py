"""Pairwise comparison within tiles, the bounded-size chunks of a MinHash bucket.

Each task receives rows sorted by ``tile``. Pairs exist only as indices within a task and are never
materialized as rows: :func:`screen` returns members, and :func:`confirm` at most one edge each.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from bordereau.llm.minhash import SimilarityConfig
from bordereau.llm.ragged import (
    lengths_to_offsets,
    segment_ids,
    batch_slices,
    concat_ranges,
    run_offsets,
    sums,
)

# Maximum number of pairs and shingles held in memory at once, unless a single tile has more.
_WORKING_SET = 1 << 18


def screen(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield members whose sketch is close enough to another in the tile to need an exact check."""
    min_estimate = similarity.least_estimate()
    for members in _rebatch_by_tile(batches):
        left, right = _find_candidate_pairs(similarity, min_estimate, members)
        yield members.filter(
            np.bincount(np.r_[left, right], minlength=len(members)) > 0
        )


def confirm(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges between components, each verified on the full shingle sets of two members.

    Pairs already connected by other edges in the tile are skipped, so a tile of near-duplicates
    costs one comparison per member.
    """
    min_estimate = similarity.least_estimate()
    for members in _rebatch_by_tile(batches):
        left, right = _find_candidate_pairs(similarity, min_estimate, members)
        shingle_sets = _ShingleSets(*similarity.shingle_sets(members["text"]))
        component = members["component"].to_numpy().copy()
        tile_ends = _tile_end_offsets(members)
        edges = []
        offsets = run_offsets(left)
        for member, start, end in zip(
            left[offsets[:-1]], offsets[:-1], offsets[1:], strict=True
        ):
            candidates = right[start:end]
            candidates = candidates[component[candidates] != component[member]]
            if not len(candidates):
                continue
            matches = candidates[
                similarity.is_met(*shingle_sets.overlap(member, candidates))
            ]
            min_component, *other_components = sorted(
                {component[member], *component[matches]}
            )
            edges += [(min_component, other) for other in other_components]
            remaining = component[member : tile_ends[member]]
            remaining[np.isin(remaining, other_components)] = min_component
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
        )


class _ShingleSets:
    """Dictionary-encoded shingle sets that use a boolean mask for one-to-many intersections."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray):
        self._numbers = pa.array(shingles).dictionary_encode().indices.to_numpy()
        self._bounds = offsets
        self._sizes = np.diff(offsets)
        self._marked = np.zeros(len(shingles), bool)

    def overlap(
        self, query: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of the query set with each candidate set."""
        shingle_ids = self._numbers[self._bounds[query] : self._bounds[query + 1]]
        sizes = self._sizes[candidates]
        self._marked[shingle_ids] = True
        hits = self._marked[
            self._numbers[concat_ranges(self._bounds[candidates], sizes)]
        ]
        self._marked[shingle_ids] = False
        intersection_sizes = np.add.reduceat(
            hits, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return intersection_sizes, len(shingle_ids) + sizes - intersection_sizes


def _find_candidate_pairs(
    similarity: SimilarityConfig, min_estimate: float, members: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs within each tile that could form a new edge, ordered by left index."""
    rows = np.arange(len(members))
    pair_counts = _tile_end_offsets(members) - rows - 1
    left = segment_ids(pair_counts)
    right = concat_ranges(rows + 1, pair_counts)

    component, size, shareable, band = (
        members[name].to_numpy()
        for name in ("component", "n_shingles", "shareable", "band")
    )
    max_intersection = np.minimum(shareable[left], shareable[right])
    keep = similarity.is_met(
        max_intersection, size[left] + size[right] - max_intersection
    )
    keep &= component[left] != component[right]
    left, right = left[keep], right[keep]

    hamming_distance = np.zeros(len(left), np.int64)
    for word in _lists_to_transposed_matrix(members["sketch"]):
        hamming_distance += np.bitwise_count(word[left] ^ word[right])
    keep = similarity.estimate(hamming_distance) >= min_estimate
    left, right = left[keep], right[keep]

    # Deduplicate pairs that collide in several bands by keeping them only in the first.
    for band_index, key in enumerate(
        _lists_to_transposed_matrix(members["bands"])[: band.max()]
    ):
        keep = (key[left] != key[right]) | (band_index >= band[left])
        left, right = left[keep], right[keep]
    return left, right


def _lists_to_transposed_matrix(lists: pa.Array) -> np.ndarray:
    """Convert equal-length lists of 64-bit values to a matrix with one row per list position."""
    return lists.flatten().to_numpy().view(np.uint64).reshape(len(lists), -1).T.copy()


def _tile_end_offsets(members: pa.RecordBatch) -> np.ndarray:
    offsets = run_offsets(members["tile"].to_numpy())
    return np.repeat(offsets[1:], np.diff(offsets))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with a bounded working set, without splitting any tile."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        offsets = run_offsets(rows["tile"].to_numpy())[:-1]
        tile_costs = np.diff(offsets) ** 2 // 2 + sums(
            rows["n_shingles"].to_numpy(), offsets
        )
        for tile_slice in batch_slices(tile_costs, _WORKING_SET):
            yield rows[offsets[tile_slice.start] : offsets[tile_slice.stop]]
        pending = [rows[offsets[-1] :]]
    yield from pending
