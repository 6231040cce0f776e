"""Find passages within a small word-level edit distance of known items, using the CGK embedding and bit-sampling LSH.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a window of words. Each step emits the
current word, and a random bit derived from the step and the word decides whether to advance. Two walks misaligned by an
edit quickly resynchronize, so windows with a small edit distance have embeddings with a small Hamming distance. A few
sampled bits of the embedding then form a hash key that such windows often share (Zhang and Zhang, 2017).

Items with a common prompt also share its keys, creating crowded buckets. These buckets are never enumerated: a text
that hashes to one is searched for each of those items' rarest words instead, with no loss of recall.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from tallyworks.llm.arrays import (
    lengths_to_offsets,
    hash_integers,
    factorize,
    offsets_to_row_indices,
    lookup_indices,
    concat_ranges,
    row_sums,
    runs,
    batch_slices,
)

# Each item uses the largest window size that fits. The embedding's distortion is quadratic in the number of edits, so
# longer items are split into several windows, at least one of which has no more than its proportional share of edits.
WINDOW_SIZES = (5, 10, 20, 40)

SAMPLED_STEPS = 4
TRIALS = 1000
MAX_REPETITIONS = 3000
CROWDED_BUCKET_THRESHOLD = 16


def _byte_planes(words: np.ndarray) -> np.ndarray:
    """Split 64-bit word hashes into eight rows, one per byte position."""
    return np.ascontiguousarray(words.astype("<u8").view(np.uint8).reshape(-1, 8).T)


class SampledWalk:
    """One LSH repetition: a random walk for a given window size, and the steps at which a byte is sampled."""

    def __init__(self, window_size: int, rng: np.random.Generator):
        # A walk averages two steps per word, so samples fewer than three steps apart would usually hit the same word.
        spacing = 2 * np.arange(SAMPLED_STEPS)
        num_choices = max(2 * window_size - spacing[-1], 2 * SAMPLED_STEPS)
        self._steps = (
            np.sort(rng.choice(num_choices, SAMPLED_STEPS, replace=False)) + spacing
        ).tolist()
        self._bytes = rng.integers(8, size=SAMPLED_STEPS).tolist()
        self._bits = rng.integers(64, size=self._steps[-1]).tolist()

    def _moves(
        self, planes: np.ndarray, step: int, at: np.ndarray | slice
    ) -> np.ndarray:
        plane, bit = divmod(self._bits[step], 8)
        return (planes[plane, at] & (1 << bit) != 0).view(np.uint8)

    @staticmethod
    def _keys(samples: Sequence[np.ndarray]) -> np.ndarray:
        keys = samples[0].astype(np.uint32)
        for sample in samples[1:]:
            keys <<= 8
            keys |= sample
        return keys

    def follow(
        self, planes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash keys of the windows at ``starts``, and each walk's position at every sampled step."""
        cursors = starts.copy()
        last_index = planes.shape[1] - 1
        positions = []
        for step in range(self._steps[-1]):
            if step in self._steps:
                positions.append(cursors.copy())
            cursors += self._moves(planes, step, np.minimum(cursors, last_index))
        positions.append(cursors)
        samples = [
            planes[byte, np.minimum(position, last_index)]
            for byte, position in zip(self._bytes, positions)
        ]
        return self._keys(samples), np.array(positions)

    def all_keys(self, planes: np.ndarray) -> np.ndarray:
        """Return, for each word, the hash key of any window whose walk is at that word on the first sampled step.

        Walks that meet never diverge, so one backward pass over the steps embeds all windows at once: each word either
        keeps its later samples or inherits those of the next word.
        """
        samples = planes[self._bytes]
        for sample_index in range(SAMPLED_STEPS - 1, 0, -1):
            for step in reversed(
                range(self._steps[sample_index - 1], self._steps[sample_index])
            ):
                delta = samples[sample_index:, 1:] - samples[sample_index:, :-1]
                delta *= self._moves(planes, step, slice(-1))
                samples[sample_index:, :-1] += delta
        return self._keys(samples)


class _WholeItemHasher:
    """Hashes all words of an item. Used instead of ``SampledWalk`` for items shorter than the smallest window."""

    def __init__(self, length: int):
        self._factors = hash_integers(np.arange(length)).astype(np.uint32) | 1

    def all_keys(self, planes: np.ndarray) -> np.ndarray:
        words = np.ascontiguousarray(planes[:4].T).view(np.uint32).ravel()
        return sum(
            np.roll(words, -shift) * factor
            for shift, factor in enumerate(self._factors)
        )


class _Postings:
    """An inverted index sorted by key. Each posting holds an item id and the key's word offset within that item."""

    def __init__(self, keys: np.ndarray, item_ids: np.ndarray, offsets: np.ndarray):
        order = np.argsort(keys)
        self.keys = keys[order]
        self.items = item_ids[order]
        self._offsets = offsets[order]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first posting and the number of postings for each key."""
        first = np.searchsorted(self.keys, keys)
        return first, np.searchsorted(self.keys, keys, "right") - first

    def listed(
        self, places: np.ndarray, first: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Expand matched postings into three rows: item id, hit position and the item's implied start position."""
        posting_indices = concat_ranges(first, counts)
        places = np.repeat(places, counts)
        return np.array(
            [
                self.items[posting_indices],
                places,
                places - self._offsets[posting_indices],
            ]
        )


class _HashTable:
    """Hash table of item windows for one LSH repetition."""

    def __init__(
        self,
        hasher: SampledWalk | _WholeItemHasher,
        keys: np.ndarray,
        item_ids: np.ndarray,
        offsets: np.ndarray,
    ):
        self._walk = hasher
        self._postings = _Postings(keys, item_ids, offsets)
        self.items = item_ids
        bucket_sizes = np.diff(runs(self._postings.keys)[1])
        self.crowded_items = self._postings.items[
            np.repeat(bucket_sizes > CROWDED_BUCKET_THRESHOLD, bucket_sizes)
        ]
        self._slot_bits = min(len(keys).bit_length() + 8, 20)
        self._taken = np.zeros(1 << self._slot_bits, bool)
        self._taken[self._slots(keys)] = True

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys * np.uint32(0x9E3779B1) >> 32 - self._slot_bits

    def collisions(self, planes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return collisions in ``_Postings.listed`` format and, separately, the positions that hit crowded buckets."""
        keys = self._walk.all_keys(planes)
        positions = np.flatnonzero(self._taken.take(self._slots(keys)))
        first, counts = self._postings.find(keys[positions])
        is_crowded = counts > CROWDED_BUCKET_THRESHOLD
        return (
            self._postings.listed(positions, first, counts * ~is_crowded),
            positions[is_crowded],
        )


def best_match(item: list[int], passage: list[int]) -> tuple[int, int]:
    """Return the minimum edit distance from an item to any span of a passage, and the first such span's last index.

    Uses the exact bit-parallel algorithm of Myers (1999).
    """
    match_masks: dict[int, int] = defaultdict(int)
    for position, word in enumerate(item):
        match_masks[word] |= 1 << position
    all_bits = (1 << len(item)) - 1
    top_bit = len(item) - 1
    vert_pos = all_bits
    vert_neg = 0
    distance = len(item)
    best = (len(item), 0)
    for position, word in enumerate(passage):
        match_or_neg = match_masks.get(word, 0) | vert_neg
        diag_zero = ((match_or_neg & vert_pos) + vert_pos) ^ vert_pos | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos) & all_bits
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> top_bit) - (horiz_neg >> top_bit)
        horiz_pos = horiz_pos << 1 & all_bits
        horiz_neg = horiz_neg << 1 & all_bits
        vert_pos = horiz_neg | ~(diag_zero | horiz_pos) & all_bits
        vert_neg = horiz_pos & diag_zero
        if distance < best[0]:
            best = distance, position
    return best


def _apply_random_edits(
    item: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy of an item with words replaced, inserted or deleted at random positions."""
    positions = rng.choice(len(item), edits, replace=False)
    replaced, inserted, deleted = (
        positions[edit_mask] for edit_mask in rng.integers(3, size=edits) == np.c_[:3]
    )
    pairs = np.stack(
        [item, rng.integers(2**64, size=len(item), dtype=np.uint64)], axis=1
    )
    keep_mask = np.tile([True, False], (len(item), 1))
    keep_mask[replaced], keep_mask[inserted], keep_mask[deleted] = (
        (False, True),
        (True, True),
        (False, False),
    )
    return pairs[keep_mask]


class ItemIndex:
    """An LSH index over items, given as a flat array of word hashes and row offsets.

    For each window size, repetitions are added until they reach ``recall`` on 1,000 synthetic copies with the maximum
    allowed edits, and every item has a key. Recall is higher for copies with fewer edits, and exact copies are always
    found. Items under five words require an exact match, and items under ``min_words`` are not indexed.
    """

    def __init__(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        max_edit_ratio: float,
        recall: float,
        seed: int,
        min_words: int = 1,
    ):
        self._words = words
        self._bounds = offsets
        self._lengths = np.diff(offsets)
        size_class = np.searchsorted(WINDOW_SIZES, self._lengths, "right") - 1
        self._allowed = np.floor(self._lengths * max_edit_ratio + 1e-9).astype(
            np.int64
        ) * (size_class >= 0)
        is_eligible = self._lengths >= min_words
        self.tables = [
            table
            for size_index, window_size in enumerate(WINDOW_SIZES)
            if len(item_ids := np.flatnonzero(is_eligible & (size_class == size_index)))
            for table in self._repetitions(
                item_ids,
                window_size,
                recall,
                np.random.default_rng([seed, window_size]),
            )
        ]
        for length in range(1, WINDOW_SIZES[0]):
            if len(item_ids := np.flatnonzero(is_eligible & (self._lengths == length))):
                keys = (hasher := _WholeItemHasher(length)).all_keys(
                    _byte_planes(words)
                )[offsets[item_ids]]
                self.tables.append(
                    _HashTable(hasher, keys, item_ids, np.zeros_like(item_ids))
                )
        is_crowded = np.zeros(len(self._lengths), bool)
        for table in self.tables:
            is_crowded[table.crowded_items] = True
        self._rare_words = self._rarest_words(np.flatnonzero(is_crowded))

    def _rarest_words(self, item_ids: np.ndarray) -> _Postings:
        """Index each item's k + 1 rarest words, where k is its edit limit, so every match contains at least one."""
        _, codes = factorize(self._words)
        by_rarity = np.lexsort(
            [np.bincount(codes)[codes], offsets_to_row_indices(self._bounds)]
        )
        rare_positions = by_rarity[
            concat_ranges(self._bounds[item_ids], self._allowed[item_ids] + 1)
        ]
        word_item_ids = np.repeat(item_ids, self._allowed[item_ids] + 1)
        return _Postings(
            self._words[rare_positions],
            word_item_ids,
            rare_positions - self._bounds[word_item_ids],
        )

    def _item(self, number: int) -> np.ndarray:
        return self._words[self._bounds[number] : self._bounds[number + 1]]

    def _repetitions(
        self,
        item_ids: np.ndarray,
        window_size: int,
        recall: float,
        rng: np.random.Generator,
    ) -> Iterator[_HashTable]:
        # Windows overlap by half, and the last window is aligned to the end of the item.
        window_counts = (
            -((window_size - self._lengths[item_ids]) // (window_size // 2)) + 1
        )
        window_items = np.repeat(item_ids, window_counts)
        shifts = concat_ranges(np.zeros_like(window_counts), window_counts) * (
            window_size // 2
        )
        starts = self._bounds[window_items] + np.minimum(
            shifts, self._lengths[window_items] - window_size
        )
        planes = _byte_planes(self._words)

        trial_items = rng.choice(item_ids, TRIALS)
        copies = [
            _apply_random_edits(self._item(item_id), self._allowed[item_id], rng)
            for item_id in trial_items
        ]
        trial_planes = _byte_planes(np.concatenate(copies))
        trial_ids = offsets_to_row_indices(lengths_to_offsets(list(map(len, copies))))

        is_found = np.zeros(TRIALS, bool)
        is_indexed = np.zeros(len(self._lengths), bool)
        for _ in range(MAX_REPETITIONS):
            if is_found.mean() >= recall and is_indexed[item_ids].all():
                return
            walk = SampledWalk(window_size, rng)
            keys, positions = walk.follow(planes, starts)
            # A key that samples the same word twice would collide with much of the corpus.
            is_valid = (np.diff(positions, axis=0) > 0).all(axis=0) & (
                positions[-1] < starts + window_size
            )
            if is_valid.any():
                table = _HashTable(
                    walk,
                    keys[is_valid],
                    window_items[is_valid],
                    (positions[0] - self._bounds[window_items])[is_valid],
                )
                (hit_items, hit_positions, _), crowded_hits = table.collisions(
                    trial_planes
                )
                is_found[trial_ids[crowded_hits]] |= np.isin(
                    trial_items[trial_ids[crowded_hits]], table.crowded_items
                )
                hit_trials = trial_ids[hit_positions]
                is_found[hit_trials[trial_items[hit_trials] == hit_items]] = is_indexed[
                    table.items
                ] = True
                yield table
        raise ValueError(
            f"A recall of {recall} is out of reach with so many edits; it stayed at {is_found.mean()}"
        )

    def _collisions(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        planes = _byte_planes(words)
        hits, crowded_hits = zip(*(table.collisions(planes) for table in self.tables))
        text_ids = np.unique(
            np.searchsorted(offsets, np.concatenate(crowded_hits), "right") - 1
        )
        positions = concat_ranges(offsets[text_ids], np.diff(offsets)[text_ids])
        return np.concatenate(
            [
                *hits,
                self._rare_words.listed(
                    positions, *self._rare_words.find(words[positions])
                ),
            ],
            axis=1,
        )

    def _has_enough_words(
        self, words: np.ndarray, item_ids: np.ndarray, *edges: np.ndarray
    ) -> np.ndarray:
        """Return whether each span could match its item, given that every missing item word costs one edit."""
        vocab, codes = factorize(words)
        position_keys = np.sort(codes * np.int64(len(words)) + np.arange(len(words)))
        lengths = self._lengths[item_ids]
        missing_counts = np.zeros(len(item_ids), np.int64)
        for batch in batch_slices(lengths, 1 << 20):
            word_keys = lookup_indices(
                vocab,
                self._words[
                    concat_ranges(self._bounds[item_ids[batch]], lengths[batch])
                ],
            ) * len(words)
            low, high = (
                np.searchsorted(
                    position_keys, word_keys + edge[batch].repeat(lengths[batch])
                )
                for edge in edges
            )
            missing_counts[batch] = row_sums(
                low == high, lengths_to_offsets(lengths[batch]), np.int64
            )
        return missing_counts <= self._allowed[item_ids]

    def _candidates(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return ``(text_id, item_id, start, end)`` for candidate spans around collisions, merging any overlaps."""
        item_ids, positions, starts = self._collisions(words, offsets)
        text_ids = np.searchsorted(offsets, positions, "right") - 1
        order = np.lexsort([starts, item_ids, text_ids])
        text_ids = text_ids[order]
        item_ids = item_ids[order]
        starts = starts[order]
        span_starts = np.maximum(starts - self._allowed[item_ids], offsets[text_ids])
        span_ends = np.minimum(
            starts + self._lengths[item_ids] + self._allowed[item_ids],
            offsets[text_ids + 1],
        )
        is_new_span = np.ones(len(text_ids), bool)
        is_new_span[1:] = (
            (text_ids[1:] != text_ids[:-1])
            | (item_ids[1:] != item_ids[:-1])
            | (span_starts[1:] > span_ends[:-1])
        )
        spans = (
            text_ids[is_new_span],
            item_ids[is_new_span],
            span_starts[is_new_span],
            span_ends[np.roll(is_new_span, -1)],
        )
        is_candidate = self._has_enough_words(words, *spans[1:])
        return zip(*(values[is_candidate].tolist() for values in spans))

    def matches(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> list[dict[int, tuple[int, int]]]:
        """For each text, map every matched item id to the edit distance and last word index of its best match."""
        matches_by_text: list[dict[int, tuple[int, int]]] = [{} for _ in offsets[1:]]
        if self.tables:
            for text_id, item_id, start, end in self._candidates(words, offsets):
                edits, last_index = best_match(
                    self._item(item_id).tolist(), words[start:end].tolist()
                )
                if edits <= self._allowed[item_id]:
                    match = edits, start + last_index - int(offsets[text_id])
                    matches_by_text[text_id][item_id] = min(
                        match, matches_by_text[text_id].get(item_id, match)
                    )
        return matches_by_text
