"""Compare the profiles within one size-banded tile of the Jaccard join.

Each profile's shingles are hashed into a bitmap sized for the band. A bit set in only one of two bitmaps implies a
shingle present on only one side, so the popcount of their XOR gives an upper bound on the overlap (Sandes et al.,
"Bitmap Filter", 2020). Candidate pairs that pass this filter are verified by intersecting their sorted arrays.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snapledger.llm.tokens import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)

TILE_KEY = ("hub", "band", "low", "high")
TILE_LINKS_SCHEMA = "profile binary, node bigint, root bigint, n_links bigint"

_BITS_PER_SHINGLE = 4


def size_bands(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Bucket set sizes into geometric bands so that sets that can link fall in the same or adjacent bands."""
    growth_factor = max(1 / threshold, Fraction(5, 4))
    edges = [1]
    while edges[-1] <= sizes.max(initial=0):
        edges.append(int(edges[-1] * growth_factor) + 1)
    return np.searchsorted(edges, sizes, "right")


class _SortedSets:
    """One weighted set per tile member, stored as sorted arrays."""

    def __init__(self, items: pa.ChunkedArray, weights: pa.ChunkedArray | None = None):
        self._lengths = pc.list_value_length(items).to_numpy()
        self._bounds = lengths_to_offsets(self._lengths)
        values = pc.list_flatten(items).to_numpy()
        order = np.lexsort((values, parent_indices(self._bounds)))
        self._items = values[order]
        self._weights = (
            np.ones(len(order), np.int32)
            if weights is None
            else pc.list_flatten(weights).to_numpy()[order]
        )
        self.sizes = segment_sums(self._weights, self._bounds)

    def bitmaps(self) -> np.ndarray:
        """Build a row of 64-bit words per set. An item of weight ``w`` sets ``w`` bits, starting at its hash offset."""
        n_bits = 64 * (int(self.sizes.max()) * _BITS_PER_SHINGLE // 64 + 1)
        bits = np.zeros((len(self.sizes), n_bits), bool)
        bits[
            parent_indices(lengths_to_offsets(self.sizes)),
            concat_ranges(self._items % n_bits, self._weights) % n_bits,
        ] = True
        return np.packbits(bits, axis=1).view(np.uint64)

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the weighted intersection size of the probe set with each candidate set."""
        if not self._lengths[probe]:
            return np.zeros(len(candidates), np.int64)
        start, end = self._bounds[probe : probe + 2]
        candidate_idx = concat_ranges(
            self._bounds[candidates], self._lengths[candidates]
        )
        items = self._items[candidate_idx]
        probe_idx = start + np.searchsorted(self._items[start : end - 1], items)
        overlap = np.minimum(self._weights[probe_idx], self._weights[candidate_idx]) * (
            self._items[probe_idx] == items
        )
        return segment_sums(overlap, lengths_to_offsets(self._lengths[candidates]))


def link_tile(members: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the number of linked documents and the smallest reachable node for each member with links in this tile.

    Each pair is evaluated in exactly one tile, determined by its smallest common hub, lower band and two blocks.
    """
    band, low, high = (members[name][0].as_py() for name in ("band", "low", "high"))
    nodes, sizes, copies, blocks = (
        members[name].to_numpy() for name in ("node", "n_shingles", "copies", "block")
    )
    in_own_band = members["own_band"].to_numpy() == band
    shingles = _SortedSets(members["bundles"], members["weights"])
    smaller_hubs = _SortedSets(members["smaller_hubs"])
    bitmaps = shingles.bitmaps()
    min_overlap_ratio = threshold / (1 + threshold)

    def meets_threshold(
        overlaps: np.ndarray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        return (
            overlaps * min_overlap_ratio.denominator
            >= (sizes[probe] + sizes[candidates]) * min_overlap_ratio.numerator
        )

    roots = nodes.copy()
    n_links = np.zeros(len(nodes), np.int64)
    high_rows = np.flatnonzero(blocks == high)
    for probe in np.flatnonzero(blocks == low):
        candidates = high_rows[
            (in_own_band[probe] | in_own_band[high_rows])
            & ((low < high) | (high_rows > probe))
        ]
        hamming = np.bitwise_count(bitmaps[probe] ^ bitmaps[candidates]).sum(
            axis=1, dtype=np.int64
        )
        candidates = candidates[
            meets_threshold(
                (shingles.sizes[probe] + shingles.sizes[candidates] - hamming) // 2,
                probe,
                candidates,
            )
        ]
        if len(candidates):
            candidates = candidates[smaller_hubs.overlaps(probe, candidates) == 0]
            candidates = candidates[
                meets_threshold(shingles.overlaps(probe, candidates), probe, candidates)
            ]
        if len(candidates):
            n_links[probe] += copies[candidates].sum()
            n_links[candidates] += copies[probe]
            merged_roots = np.unique(np.append(roots[candidates], roots[probe]))
            roots[np.isin(roots, merged_roots)] = merged_roots[0]
    links = pa.table(
        {
            "profile": members["profile"],
            "node": nodes,
            "root": roots,
            "n_links": n_links,
        }
    )
    return links.filter(n_links > 0)
