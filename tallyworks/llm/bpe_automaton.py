"""A deterministic finite automaton (DFA) that accepts exactly the token sequences produced by byte-pair encoding.

Construction starts with one state that accepts any sequence of single symbols, then applies each merge as a small
local update (Berglund, Martens and van der Merwe, 2024). The result accepts only one tokenization of each word, so
encoding just follows transitions, with no merging at run time.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

_NONE = -1


def _add_range(boundaries: array, start: int, stop: int) -> array:
    """Merge ``[start, stop)`` into a set of disjoint ranges stored as sorted, alternating starts and stops."""
    low = bisect_left(boundaries, start)
    high = bisect_right(boundaries, stop)
    return (
        boundaries[:low]
        + array("i", [start] * (low % 2 == 0) + [stop] * (high % 2 == 0))
        + boundaries[high:]
    )


def _build_token_states(
    symbols: Sequence[str], merges: Sequence[Sequence[str]]
) -> tuple[dict[str, int], dict[str, array]]:
    """Return the arc id and target state of each reachable token. The target is independent of the source state.

    A state is a row of the transition table, stored as the ranges of arc ids it disallows. Each token reserves the ids
    after its own for the tokens that later merges derive from it, so disallowing an arc in a state also disallows
    those descendants.
    """
    subtree_sizes = dict.fromkeys(symbols, 1) | {
        left + right: 1 for left, right in merges
    }
    if len(subtree_sizes) < len(symbols) + len(merges):
        raise ValueError("Two merges make the same token, which training never does")
    for left, right in reversed(merges):
        subtree_sizes[left] += subtree_sizes[left + right]

    arc_ids, reserved_end, next_arc_id = {}, {}, 0
    for symbol in symbols:
        arc_ids[symbol], next_arc_id = next_arc_id, next_arc_id + subtree_sizes[symbol]
        reserved_end[symbol] = next_arc_id
    state_after = dict.fromkeys(symbols, array("i"))
    known_tokens = set(symbols)

    for left, right in merges:
        if not {left, right} <= known_tokens:
            raise ValueError(
                f"The merge of {left!r} and {right!r} comes before the merge that makes one of them"
            )
        known_tokens.add(merged := left + right)
        if (
            left not in arc_ids
            or right not in arc_ids
            or bisect_right(state_after[left], arc_ids[right]) % 2
        ):
            continue
        # Add an arc for the merged token, and point the left token to a copy of its state that disallows the right.
        state_after[merged] = state_after[right]
        state_after[left] = _add_range(
            state_after[left], arc_ids[right], reserved_end[right]
        )
        reserved_end[merged] = reserved_end[left]
        arc_ids[merged] = reserved_end[left] = (
            reserved_end[left] - subtree_sizes[merged]
        )
    return arc_ids, state_after


class TokenAutomaton:
    """The DFA for a vocabulary and its merges, with a prefix trie for finding candidate tokens in a word."""

    def __init__(self, vocabulary: dict[str, int], merges: Sequence[Sequence[str]]):
        arc_ids, states = _build_token_states(
            [token for token in vocabulary if len(token) == 1], merges
        )
        vocab_size = max(vocabulary.values()) + 1
        self._arc = [0] * vocab_size
        self._state_after = [array("i")] * vocab_size
        self._length = [0] * vocab_size

        # Prefix trie: each node's children and longest matching token, and each token's longest proper prefix token.
        self._next: list[dict[str, int]] = [{}]
        self._longest = [_NONE]
        self._shorter = [_NONE] * vocab_size
        for token in sorted(arc_ids, key=len):
            token_id, node = vocabulary[token], 0
            self._arc[token_id], self._state_after[token_id] = (
                arc_ids[token],
                states[token],
            )
            for symbol in token:
                if symbol not in self._next[node]:
                    self._next[node][symbol] = len(self._next)
                    self._next.append({})
                    self._longest.append(self._longest[node])
                node = self._next[node][symbol]
            self._length[token_id], self._shorter[token_id] = (
                len(token),
                self._longest[node],
            )
            self._longest[node] = token_id

    def encode(self, word: str) -> list[int]:
        """Return the token ids of the word's unique accepted tokenization.

        Uses greedy longest match and backtracks on dead ends. Only one accepted path reaches each position, so the
        running time is linear in the word length.
        """
        children = self._next
        longest_match = self._longest
        shorter_match = self._shorter
        token_lengths = self._length
        arc_ids = self._arc
        state_after = self._state_after
        path: list[int] = []
        position, end = 0, len(word)
        while position < end:
            node, cursor = 0, position
            while cursor < end and (child := children[node].get(word[cursor])):
                node, cursor = child, cursor + 1
            token_id = longest_match[node]
            while (
                token_id == _NONE
                or path
                and bisect_right(state_after[path[-1]], arc_ids[token_id]) % 2
            ):
                if token_id == _NONE:
                    if not path:
                        raise ValueError(f"The vocabulary can't spell {word!r}")
                    token_id = path.pop()
                    position -= token_lengths[token_id]
                token_id = shorter_match[token_id]
            path.append(token_id)
            position += token_lengths[token_id]
        return path
