"""A minimal perfect hash function that maps ``n`` known keys to indices 0 to ``n - 1`` using about 3.3 bits per key.

Keys are hashed into a bit array with two bits per key. Keys that don't collide set their bit, and the rest move on to
the next, smaller level (Limasset, Rizk, Chikhi and Peterlongo, 2017). A key's index is the rank of its bit, and a
lookup probes 1.6 levels on average. The keys themselves aren't stored, so an unknown key may also map to an index.
"""

import numpy as np

from tallyworks.llm.arrays import lengths_to_offsets, hash_integers


def _hash_to_bit_positions(keys: np.ndarray, level: int, num_words: int) -> np.ndarray:
    return (hash_integers(keys, seed=level + 1) % np.uint64(64 * num_words)).astype(
        np.int64
    )


class PerfectHash:
    """``bits`` holds the concatenated bit arrays as 64-bit words, and ``sizes`` the number of words in each level."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self._sizes, self._bits = sizes, bits
        self._ranks = lengths_to_offsets(np.bitwise_count(bits))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        if (np.diff(np.sort(keys)) == 0).any():
            raise ValueError("The keys of a perfect hash function must be distinct")
        levels = []
        while len(keys):
            num_words = -(-len(keys) // 32)
            positions = _hash_to_bit_positions(keys, len(levels), num_words)
            has_single_key = np.bincount(positions, minlength=64 * num_words) == 1
            levels.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
            keys = keys[~has_single_key[positions]]
        return cls(
            np.array(list(map(len, levels)), "<u8"),
            np.concatenate([np.empty(0, "<u8"), *levels]),
        )

    def to_bytes(self) -> bytes:
        """Serialize the level count, level sizes and bit arrays as little-endian 64-bit words."""
        return np.concatenate(
            [np.array([len(self._sizes)], "<u8"), self._sizes, self._bits]
        ).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        words = np.frombuffer(data, "<u8")
        return cls(*np.split(words[1:], [int(words[0])]))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if the key is definitely unknown."""
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, num_words in enumerate(self._sizes.tolist()):
            if not len(pending):
                break
            positions = _hash_to_bit_positions(keys[pending], level, num_words)
            word_idx = word_offset + positions // 64
            mask = np.uint64(1) << (positions % 64).astype(np.uint64)
            found = self._bits[word_idx] & mask != 0
            indices[pending[found]] = (
                self._ranks[word_idx]
                + np.bitwise_count(self._bits[word_idx] & mask - 1)
            )[found]
            pending = pending[~found]
            word_offset = word_offset + num_words
        return indices
