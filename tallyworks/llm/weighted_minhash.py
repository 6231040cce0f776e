"""Weighted Jaccard similarity and weighted MinHash, whose collision probability equals that similarity."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyworks.llm.arrays import (
    lengths_to_offsets,
    hash_integers,
    factorize,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    batch_slices,
    unpack,
)

_FEATURES_PER_SLICE = 1 << 14


class WeightedSets(NamedTuple):
    """Sparse rows of sorted, weighted features. ``own_weights`` is the total weight of features unique to each row."""

    features: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray
    own_weights: np.ndarray

    @classmethod
    def of(cls, profiles: pa.StructArray) -> "WeightedSets":
        features, weights, unique_weights = profiles.flatten()
        return cls(
            unpack(features, np.uint64)[0],
            *unpack(weights, np.float64),
            unique_weights.to_numpy()
        )

    def row(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.bounds[number], self.bounds[number + 1])
        return self.features[span], self.weights[span]

    def totals(self) -> np.ndarray:
        return row_sums(self.weights, self.bounds) + self.own_weights


def _consistent_sample(
    features: np.ndarray, log_weights: np.ndarray, row_starts: np.ndarray, seed: int
) -> np.ndarray:
    """Draw one (feature, level) hash per row using improved consistent weighted sampling (Ioffe, 2010)."""
    first_hash = hash_integers(features, seed)
    second_hash = hash_integers(first_hash)
    uniform = (first_hash.view(np.uint16).astype(np.float32) + 0.5) / 65536
    gamma = -np.log(uniform[::2] * uniform[1::2])
    step = gamma[::2]
    scale = gamma[1::2]
    shift = (second_hash >> 40).astype(np.float32) / 2**24

    level = np.floor(log_weights / step + shift)
    log_cost = np.log(scale) - step * (level - shift + 1)
    # Positive floats sort like their bit patterns, so packing the cost above the hash turns min into an argmin.
    sort_key = (log_cost + 64).view(np.uint32).astype(np.uint64)
    sample_hash = (second_hash + level.astype(np.int64).view(np.uint64)) & 0xFFFFFFFF
    return np.minimum.reduceat(sort_key << 32 | sample_hash, row_starts) & 0xFFFFFFFF


def compute_band_keys(
    sets: WeightedSets, row_ids: np.ndarray, bands: int, band_size: int
) -> np.ndarray:
    """Hash ``band_size`` samples per row and LSH band. A row's unique weight counts as one feature keyed by its id."""
    has_unique = sets.own_weights > 0
    features = np.insert(
        sets.features, sets.bounds[1:][has_unique], hash_integers(row_ids[has_unique])
    )
    log_weights = np.log(
        np.insert(
            sets.weights, sets.bounds[1:][has_unique], sets.own_weights[has_unique]
        ),
        dtype=np.float32,
    )
    offsets = sets.bounds + lengths_to_offsets(has_unique)

    keys = np.tile(hash_integers(np.arange(bands)), (len(row_ids), 1))
    for rows in batch_slices(np.diff(offsets), _FEATURES_PER_SLICE):
        span = slice(offsets[rows.start], offsets[rows.stop])
        for seed in range(bands * band_size):
            sample = _consistent_sample(
                features[span], log_weights[span], offsets[rows] - span.start, seed
            )
            keys[rows, seed // band_size] = hash_integers(
                keys[rows, seed // band_size] + sample
            )
    return keys.view(np.int64)


def compute_weighted_jaccard(left: WeightedSets, right: WeightedSets) -> np.ndarray:
    """Return the weighted Jaccard similarity between corresponding rows of ``left`` and ``right``."""
    overlap = np.zeros(len(left.own_weights))
    for row in range(len(overlap)):
        (left_features, left_weights), (right_features, right_weights) = left.row(
            row
        ), right.row(row)
        _, left_idx, right_idx = np.intersect1d(
            left_features, right_features, assume_unique=True, return_indices=True
        )
        overlap[row] = np.minimum(
            left_weights[left_idx], right_weights[right_idx]
        ).sum()
    return overlap / (left.totals() + right.totals() - overlap)


class _PrefixFilter:
    """Exact prefix filter for candidate pairs (Xiao, Wang, Lin and Yu, 2008), with features sorted rarest first.

    Weight that precedes the first shared feature of two rows cannot overlap. At similarity ``t``, that weight is at
    most ``1 - t`` of either row, and ``(1 - t) / (1 + t)`` of the lighter one. Pages from the same template exceed that
    bound before the template's features begin, so they become candidates only if they share a rare feature.
    """

    def __init__(self, sets: WeightedSets, numbers: np.ndarray, threshold: float):
        rows = offsets_to_row_indices(sets.bounds)
        doc_freqs = np.bincount(numbers)
        self._totals = sets.totals()
        order = np.lexsort([numbers, doc_freqs[numbers], rows])
        cum_weights = np.append(0, np.cumsum(sets.weights[order]))
        # Weight from each feature to the end of its row, plus a tolerance for rounding error in the cumulative sum.
        suffix_weights = (
            cum_weights[sets.bounds[1:]][rows]
            - cum_weights[:-1]
            + 1e-9 * cum_weights[-1]
        )
        prefix = np.flatnonzero(suffix_weights >= threshold * self._totals[rows])
        self._rows = rows[prefix]
        self._features = numbers[order[prefix]]
        self._rest = suffix_weights[prefix]
        self._share = threshold / (1 + threshold)
        self._early = self._rest >= 2 * self._share * self._totals[self._rows]

        self._postings = np.lexsort([~self._early, self._features])
        self._lengths = np.bincount(self._features, minlength=len(doc_freqs))
        self._early_lengths = np.bincount(
            self._features[self._early], minlength=len(doc_freqs)
        )
        self._starts = lengths_to_offsets(self._lengths)

    def partners(self, row: int) -> np.ndarray:
        """Return the candidate matches for ``row``, which may include duplicates and ``row`` itself."""
        span = slice(*np.searchsorted(self._rows, [row, row + 1]))
        features = self._features[span]
        lengths = np.where(
            self._early[span], self._lengths[features], self._early_lengths[features]
        )
        postings = self._postings[concat_ranges(self._starts[features], lengths)]
        rows = self._rows[postings]
        max_overlap = np.minimum(
            self._rest[postings], np.repeat(self._rest[span], lengths)
        )
        return rows[
            max_overlap >= self._share * (self._totals[rows] + self._totals[row])
        ]


def _common_weights(
    sets: WeightedSets, numbers: np.ndarray, dense: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the weighted overlap between each of ``rows`` and the weight vector ``dense``."""
    lengths = sets.bounds[rows + 1] - sets.bounds[rows]
    entries = concat_ranges(sets.bounds[rows], lengths)
    return row_sums(
        np.minimum(dense[numbers[entries]], sets.weights[entries]),
        lengths_to_offsets(lengths),
    )


def find_spanning_edges(
    sets: WeightedSets,
    keys: np.ndarray,
    components: np.ndarray,
    sides: np.ndarray,
    threshold: float,
) -> list[tuple[int, int]]:
    """Return edges connecting components whose rows are similar and share a band key, skipping connected pairs.

    If the rows come from two ``sides``, only rows from opposite sides are compared.
    """
    vocabulary, numbers = factorize(sets.features)
    prefix_filter = _PrefixFilter(sets, numbers, threshold)
    totals = sets.totals()
    dense = np.zeros(len(vocabulary))
    smaller_side = sides if 2 * sides.sum() < len(sides) else ~sides
    pending, components, edges = ~smaller_side, components.copy(), []
    for row in np.flatnonzero(smaller_side if smaller_side.any() else pending):
        pending[row] = False
        candidates = prefix_filter.partners(row)
        candidates = np.unique(
            candidates[
                pending[candidates] & (components[candidates] != components[row])
            ]
        )
        candidates = candidates[(keys[candidates] == keys[row]).any(axis=1)]
        if not len(candidates):
            continue

        span = slice(sets.bounds[row], sets.bounds[row + 1])
        dense[numbers[span]] = sets.weights[span]
        overlap = _common_weights(sets, numbers, dense, candidates)
        dense[numbers[span]] = 0

        matched = np.unique(
            components[
                candidates[
                    overlap >= threshold * (totals[candidates] + totals[row] - overlap)
                ]
            ]
        )
        edges += [(int(components[row]), other) for other in matched.tolist()]
        components[np.isin(components, matched)] = components[row]
    return edges
