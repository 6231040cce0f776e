"""Detect license statements in text using a positional inverted index of rare template words."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, array_join, sort_array
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyworks.llm.arrays import offsets_to_row_indices, lookup_indices, runs
from tallyworks.llm.license_templates import (
    SPDX_TEMPLATE,
    NOTICE_TEMPLATES,
    PHRASE_TEMPLATES,
    LicenseTemplate,
)
from tallyworks.llm.texts import make_text_udf, hash_words

MATCHES_TYPE = "array<struct<first_word: bigint, template: int, label: string, coverage: double, evidence: double>>"
SCAN_TYPE = f"struct<n_words: bigint, matches: {MATCHES_TYPE}>"

# Positions are encoded as text index * stride + word index, so a match cannot span two texts.
_TEXT_STRIDE = 1 << 40

# Matched word weight at which evidence reaches 63%. A license name weighs about a third of this, a notice far more.
_MIN_EVIDENCE_WEIGHT = 30

_IN_WORD = "0-9a-z\x80-\U0010ffff"
_IDENTIFIER = r"[a-z0-9](?:[a-z0-9.-]*[a-z0-9])?\+?"
_SPDX_TAG_PATTERN = re.compile(
    rf"(?<![{_IN_WORD}])spdx[^{_IN_WORD}]+license[^{_IN_WORD}]+identifier(?![{_IN_WORD}])"
    rf"(?=:[ \t(]*({_IDENTIFIER}(?:[ \t)]+(?:or|and|with)[ \t(]+{_IDENTIFIER})*))?"
)


def _words(text: str) -> list[int]:
    return hash_words(pc.ascii_lower(pa.array([text])))[0].tolist()


def _parse_spdx_tags(lowercase_text: str) -> Iterator[list[str]]:
    """Yield the license IDs in each SPDX tag, stripping exceptions and ``+``, ``-only`` and ``-or-later`` suffixes."""
    for expression in _SPDX_TAG_PATTERN.findall(lowercase_text):
        names = re.findall(
            _IDENTIFIER, re.sub(rf"[ \t)]with[ \t(]+{_IDENTIFIER}", "", expression)
        )
        yield [
            re.sub(r"(\+|-only|-or-later)\Z", "", name)
            for name in names
            if name not in ("or", "and")
        ]


class _WordPositions:
    """Positional index of the license vocabulary words in a block of texts."""

    def __init__(self, words: np.ndarray, offsets: np.ndarray, vocabulary: np.ndarray):
        word_ids = lookup_indices(vocabulary, words)
        known_indices = np.flatnonzero(word_ids >= 0)
        known_indices = known_indices[
            np.argsort(
                word_ids[known_indices].astype(np.min_scalar_type(len(vocabulary))),
                kind="stable",
            )
        ]
        text_indices = offsets_to_row_indices(offsets)[known_indices]
        positions = text_indices * _TEXT_STRIDE + known_indices - offsets[text_indices]
        unique_words, run_offsets = runs(words[known_indices])
        self.of_word = dict(
            zip(unique_words.tolist(), np.split(positions, run_offsets[1:-1]))
        )

    def of_phrase(self, words: list[int]) -> np.ndarray:
        """Return the start position of each exact occurrence of a phrase."""
        position_lists = [
            self.of_word.get(word, np.empty(0, np.int64)) for word in words
        ]
        rarest_offset = min(
            range(len(words)), key=lambda offset: len(position_lists[offset])
        )
        starts = position_lists[rarest_offset] - rarest_offset
        for offset, positions in enumerate(position_lists):
            starts = starts[_any_between(positions, starts + offset, starts + offset)]
        return starts


def _any_between(
    positions: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray
) -> np.ndarray:
    return np.searchsorted(positions, upper_bounds, "right") > np.searchsorted(
        positions, lower_bounds
    )


class LicenseIndex:
    """Inverted index from each template's rarest words to their offsets in the template.

    Words are weighted by inverse document frequency (IDF) across the templates. Only each template's highest-weighted
    words are indexed: just enough that a passage containing none of them cannot reach ``min_coverage``. This prefix
    filtering therefore produces no false negatives.
    """

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self._words = [_words(template.text) for template in templates]
        self._phrases = [
            [_words(phrase) for phrase in template.key_phrases or [template.text]]
            for template in templates
        ]
        self._excluded = [
            [_words(phrase) for phrase in template.excluded] for template in templates
        ]
        if not all(self._words) or not all(map(all, self._phrases + self._excluded)):
            raise ValueError("Every template and key phrase needs at least one word")
        doc_freqs = Counter(word for words in self._words for word in set(words))
        idf = {
            word: math.log(1 + len(templates) / count)
            for word, count in doc_freqs.items()
        }
        phrase_words = {
            word
            for phrases in self._phrases + self._excluded
            for phrase in phrases
            for word in phrase
        }
        self._vocabulary = np.array(sorted(doc_freqs.keys() | phrase_words), np.uint64)

        # Per-template tolerances: the maximum word displacement and the maximum fraction of missing weight.
        self._slack = [
            2 + len(words) // 10 if template.key_phrases else 0
            for template, words in zip(templates, self._words)
        ]
        self._may_miss = [
            1 - min_coverage + 1e-9 if template.key_phrases else 0
            for template in templates
        ]

        self._shares: list[list[tuple[int, float]]] = []
        self._postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.weights = [sum(idf[word] for word in words) for words in self._words]
        for template_id, words in enumerate(self._words):
            total_weight, cumulative_fraction = self.weights[template_id], 0.0
            weight_fractions = [
                (offset, idf[word] / total_weight) for offset, word in enumerate(words)
            ]
            self._shares.append(sorted(weight_fractions, key=lambda entry: -entry[1]))
            for offset, fraction in self._shares[template_id]:
                if cumulative_fraction <= self._may_miss[template_id]:
                    self._postings[words[offset]].append((template_id, offset))
                cumulative_fraction += fraction

    def _candidates(
        self, positions: _WordPositions
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the ID and candidate start positions of each template with an indexed word in the block."""
        starts_by_template = defaultdict(list)
        for word in positions.of_word.keys() & self._postings.keys():
            for template_id, offset in self._postings[word]:
                starts_by_template[template_id].append(positions.of_word[word] - offset)
        for template_id, starts in starts_by_template.items():
            shifts = np.arange(-self._slack[template_id], self._slack[template_id] + 1)
            yield template_id, runs(
                np.sort(np.concatenate(starts)[:, None] + shifts, axis=None)
            )[0]

    def _intersect(
        self, template_id: int, starts: np.ndarray, positions: _WordPositions
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts that meet the coverage threshold and their coverage, checking the rarest words first."""
        slack = self._slack[template_id]
        missing_fraction = np.zeros(len(starts))
        for offset, fraction in self._shares[template_id]:
            word_positions = positions.of_word.get(
                self._words[template_id][offset], starts[:0]
            )
            missing_fraction += fraction * ~_any_between(
                word_positions, starts + offset - slack, starts + offset + slack
            )
            within_tolerance = missing_fraction <= self._may_miss[template_id]
            starts = starts[within_tolerance]
            missing_fraction = missing_fraction[within_tolerance]
            if not len(starts):
                break
        return starts, 1 - missing_fraction

    def _verified(
        self, template_id: int, starts: np.ndarray, positions: _WordPositions
    ) -> Iterator[tuple[int, int, float]]:
        starts, coverage = self._intersect(template_id, starts, positions)
        slack = self._slack[template_id]
        length = len(self._words[template_id])
        for phrase in self._phrases[template_id] if len(starts) else ():
            has_phrase = _any_between(
                positions.of_phrase(phrase),
                starts - slack,
                starts + length - len(phrase) + slack,
            )
            starts = starts[has_phrase]
            coverage = coverage[has_phrase]
        for phrase in self._excluded[template_id] if len(starts) else ():
            not_excluded = ~_any_between(
                positions.of_phrase(phrase),
                starts - len(phrase) + 1,
                starts + length - 1,
            )
            starts = starts[not_excluded]
            coverage = coverage[not_excluded]
        # Merge starts within the slack of each other into a single match at their median position.
        first_indices = np.flatnonzero(np.diff(starts, prepend=-_TEXT_STRIDE) > slack)
        median_indices = first_indices + np.diff(first_indices, append=len(starts)) // 2
        for start, max_coverage in zip(
            starts[median_indices].tolist(),
            np.maximum.reduceat(coverage, first_indices).tolist(),
        ):
            yield start, template_id, max_coverage

    def matches(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> list[list[tuple[int, int, float]]]:
        """Return each text's matches as (first word index, template ID, coverage) tuples, sorted by position."""
        positions = _WordPositions(words, offsets, self._vocabulary)
        matches = [
            match
            for candidate in self._candidates(positions)
            for match in self._verified(*candidate, positions)
        ]
        matches_by_text: list[list[tuple[int, int, float]]] = [[] for _ in offsets[1:]]
        for start, template_id, coverage in sorted(matches):
            text_index = (start + _TEXT_STRIDE // 2) // _TEXT_STRIDE
            matches_by_text[text_index].append(
                (max(start - text_index * _TEXT_STRIDE, 0), template_id, coverage)
            )
        return matches_by_text


def scan_licenses(
    text: Column | str,
    templates: Sequence[LicenseTemplate] = PHRASE_TEMPLATES + NOTICE_TEMPLATES,
    min_coverage: float = 0.75,
) -> Column:
    """Scan the full text and return a struct of ``n_words`` and all template ``matches``, sorted by position.

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. Each match contains the
    zero-based ``first_word`` index, the ``template`` index, its ``label``, and ``coverage``: the fraction of the
    template's weight matched at or near the expected positions. ``evidence`` grows from 0 to 1 with the matched weight,
    distinguishing a mention from a full notice. An SPDX tag produces one match per license, with evidence 1.

    All overlapping matches are returned. Null or empty text has no matches, and empty input gives empty output. Texts
    are processed independently, so duplicate rows get identical results and no shuffle is needed.
    """
    index = LicenseIndex(templates, min_coverage)
    match_type = to_arrow_type(DataType.fromDDL(MATCHES_TYPE))

    def label_matches(
        text: pa.StringScalar, text_matches: list[tuple[int, int, float]]
    ) -> Iterator[tuple]:
        labels = {
            None,
            *(templates[template_id].label for _, template_id, _ in text_matches),
        }
        spdx_licenses = _parse_spdx_tags(
            text.as_py() if SPDX_TEMPLATE.label in labels else ""
        )
        for first_word, template_id, coverage in text_matches:
            if templates[template_id] == SPDX_TEMPLATE:
                yield from (
                    (first_word, template_id, label, coverage, 1.0)
                    for label in next(spdx_licenses, ())
                )
            elif templates[template_id].needs in labels:
                evidence = -math.expm1(
                    -coverage * index.weights[template_id] / _MIN_EVIDENCE_WEIGHT
                )
                yield first_word, template_id, templates[
                    template_id
                ].label, coverage, evidence

    def scan(texts: pa.StringArray) -> pa.Array:
        words, offsets = hash_words(lowercase_texts := pc.ascii_lower(texts))
        matches = index.matches(words, offsets)
        labeled_matches = [
            text_matches and list(label_matches(lowercase_texts[row], text_matches))
            for row, text_matches in enumerate(matches)
        ]
        columns = [pa.array(np.diff(offsets)), pa.array(labeled_matches, match_type)]
        return pa.StructArray.from_arrays(columns, ["n_words", "matches"])

    return make_text_udf(scan, SCAN_TYPE)(text)


def format_labels(matches: Column) -> Column:
    """Return the distinct match labels as a sorted, comma-separated string, which is empty if there are no matches."""
    return array_join(sort_array(array_distinct(matches["label"])), ",")
