"""Language identification using per-language Bloom filters of n-grams.

The filters are bit-sliced: each slot has one bit per language, so a bitwise AND of an n-gram's slots tests membership
in all languages at once. The prediction is the language with the most hits after correcting for false positives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, desc, lit, struct, when

from tallyworks.llm.arrays import (
    sliding_uint64,
    hash_integers,
    factorize,
    concat_ranges,
    row_sums,
    sum_by_key,
)
from tallyworks.llm.key_counts import count_keys, unpack_counts
from tallyworks.llm.texts import (
    blocks,
    normalize_texts,
    add_boundary_markers,
    share,
    make_text_udf,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

# During counting, each key packs the language index into the bits above the n-gram's bytes.
_LANGUAGE_SHIFT = 48

_NUM_HASHES = 3
_SLOTS_PER_GRAM = 16
_BLOCK_BYTES = 1 << 17


@dataclass(frozen=True)
class ProfilePolicy:
    """Thresholds for including byte n-grams of the given ``lengths`` in a language profile.

    An n-gram needs a relative frequency of at least ``min_share`` in the language, which caps each profile at
    ``1 / min_share`` n-grams regardless of corpus size. That frequency must also be at least ``min_affinity`` times its
    maximum across all languages, which filters out noise from foreign quotations and boilerplate.
    """

    lengths: tuple[int, ...] = (3, 5)
    min_share: float = 1e-5
    min_affinity: float = 0.25

    def __post_init__(self) -> None:
        if not self.lengths or not all(
            1 <= length <= _LANGUAGE_SHIFT // 8 for length in self.lengths
        ):
            raise ValueError("N-grams have from 1 to 6 bytes")


def _extract_ngrams(
    texts: pa.StringArray, lengths: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of n-grams with per-text offsets, taken from lowercased words with one space on each side."""
    data, offsets = add_boundary_markers(normalize_texts(texts), b" ", b" ")
    is_letter = (data - ord("a") < 26) | (data >= 0x80)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    sizes = row_sums(keep_mask, offsets, np.int64)
    ends = np.cumsum(sizes)
    windows = sliding_uint64(np.maximum(data * is_letter, ord(" "))[keep_mask])
    for length in lengths:
        tail_sizes = np.minimum(sizes, length - 1)
        is_ngram = np.ones(len(windows), bool)
        is_ngram[concat_ranges(ends - tail_sizes, tail_sizes)] = False
        offsets = np.append(0, np.cumsum(sizes - tail_sizes))
        for chunk in (
            slice(start, start + (1 << 21)) for start in range(0, len(windows), 1 << 21)
        ):
            ngrams = (windows[chunk] & np.uint64((1 << 8 * length) - 1))[
                is_ngram[chunk]
            ]
            yield ngrams, offsets.clip(0, len(ngrams))
            offsets = offsets - len(ngrams)


def _unpack_ngram(keys: np.ndarray) -> np.ndarray:
    return keys & np.uint64((1 << _LANGUAGE_SHIFT) - 1)


def _unpack_language_index(keys: np.ndarray) -> np.ndarray:
    return (keys >> _LANGUAGE_SHIFT).astype(np.int64)


class LanguageFilters:
    """One Bloom filter per language, stored in byte planes that each pack the slots of eight languages."""

    def __init__(
        self, languages: list[str], keys: np.ndarray, lengths: tuple[int, ...]
    ):
        self.languages, self._lengths = languages, lengths
        lang_ids = _unpack_language_index(keys)
        max_profile_size = int(np.bincount(lang_ids).max(initial=1))
        self._slot_bits = min(
            math.ceil(math.log2(_SLOTS_PER_GRAM * max_profile_size)), 32
        )
        self._planes = np.zeros(
            (-(-len(languages) // 8), 1 << self._slot_bits), np.uint8
        )
        for slots in self._slots(_unpack_ngram(keys)):
            np.bitwise_or.at(
                self._planes,
                (lang_ids // 8, slots),
                (1 << lang_ids % 8).astype(np.uint8),
            )
        bits_set = [
            np.count_nonzero(self._planes[lang_id // 8] & 1 << lang_id % 8)
            for lang_id in range(len(languages))
        ]
        self.false_positive_rates = (
            np.array(bits_set) / self._planes.shape[1]
        ) ** _NUM_HASHES

    def _slots(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        hashes = hash_integers(ngrams)
        stride = hashes << 32
        for _ in range(_NUM_HASHES):
            yield (hashes >> 64 - self._slot_bits).view(np.int64)
            hashes += stride

    def masks(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a bitmask per plane and n-gram of the languages whose filter contains that n-gram."""
        masks = np.full((len(self._planes), len(ngrams)), 0xFF, np.uint8)
        for slots in self._slots(ngrams):
            masks &= self._planes.take(slots, axis=1)
        return masks

    def shares(self, texts: pa.StringArray) -> np.ndarray:
        """Estimate the fraction of each text's n-grams in each language's profile, corrected for false positives."""
        hits = np.zeros((len(texts), len(self.languages)))
        totals = np.zeros((len(texts), 1))
        for ngrams, offsets in _extract_ngrams(texts, self._lengths):
            masks = self.masks(ngrams)
            totals[:, 0] += np.diff(offsets)
            for lang_id in range(len(self.languages)):
                hits[:, lang_id] += row_sums(
                    masks[lang_id // 8] >> lang_id % 8 & 1, offsets, np.uint32
                )
        fp_rates = self.false_positive_rates
        return ((hits / np.maximum(totals, 1) - fp_rates) / (1 - fp_rates)).clip(0, 1)


def _get_top_languages(labelled: DataFrame) -> list[str]:
    ranked = (
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(ranked) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} values, so it can't be naming languages"
        )
    return [row.lang for row in ranked]


def train_language_filters(
    documents: DataFrame, policy: ProfilePolicy = ProfilePolicy()
) -> LanguageFilters:
    """Build the filters from exact n-gram counts over the full ``text`` of every row with a non-null ``lang``.

    Null text is treated as empty, and rows are not deduplicated. With no labelled rows, the result has no languages.
    """
    labelled = documents.select("text", col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    languages = _get_top_languages(labelled)
    if not languages:
        return LanguageFilters([], np.empty(0, np.uint64), policy.lengths)

    def extract_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        lang_prefixes = (
            batch["language"].to_numpy().astype(np.uint64) << _LANGUAGE_SHIFT
        )
        for rows, texts in blocks(batch["text"], 2 << 20):
            for ngrams, offsets in _extract_ngrams(texts, policy.lengths):
                yield ngrams | np.repeat(lang_prefixes[rows], np.diff(offsets))

    def iter_shard_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            unpack_counts(batch.slice(row, 1))
            for batch in batches
            for row in range(len(batch))
        )

    def sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in iter_shard_counts(batches):
            yield pa.record_batch(
                list(sum_by_key(_unpack_language_index(keys), counts)),
                ["language", "grams"],
            )

    indexed = labelled.select(
        "text", (array_position(lit(languages), col("lang")) - 1).alias("language")
    )
    counts_df = count_keys(indexed, extract_keys, _unpack_ngram).table
    totals_by_lang = dict(
        counts_df.mapInArrow(sum_by_language, "language bigint, grams bigint")
        .groupBy("language")
        .sum("grams")
        .collect()
    )
    totals = np.array(
        [totals_by_lang.get(lang_id, 0) for lang_id in range(len(languages))]
    )

    def select_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in iter_shard_counts(batches):
            freqs, (unique_ngrams, codes) = counts / totals[
                _unpack_language_index(keys)
            ], factorize(_unpack_ngram(keys))
            max_freqs = np.zeros(len(unique_ngrams))
            np.maximum.at(max_freqs, codes, freqs)
            is_selected = freqs >= np.maximum(
                policy.min_share, policy.min_affinity * max_freqs[codes]
            )
            yield pa.record_batch({"key": keys[is_selected].view(np.int64)})

    keys = counts_df.mapInArrow(select_ngrams, "key bigint").toArrow()["key"].to_numpy()
    return LanguageFilters(languages, keys.view(np.uint64), policy.lengths)


def _predict_language(documents: DataFrame, filters: LanguageFilters) -> Column:
    undetermined = struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))
    if not filters.languages:
        return undetermined
    broadcast_filters = share(documents.sparkSession, filters)

    def predict(texts: pa.StringArray) -> pa.Array:
        scores = broadcast_filters.value.shares(texts)
        languages = pa.array(broadcast_filters.value.languages, pa.string()).take(
            scores.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [languages, pa.array(scores.max(axis=1))], ["language", "score"]
        )

    prediction = make_text_udf(
        predict, "struct<language: string, score: double>", _BLOCK_BYTES
    )("text")
    return when(_has_letter(), prediction).otherwise(undetermined)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def with_language(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred``, the language predicted from the full ``text``, and ``score``, its n-gram match rate.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if ``filters`` has no languages.
    Ties go to the language with more training documents, then by name. Rows are scored independently, with no shuffle.
    Existing ``lang_pred`` and ``score`` columns are replaced, and empty input produces empty output.
    """
    df = documents.drop("lang_pred", "score")
    predictions = df.select(
        struct("*").alias("row"), _predict_language(df, filters).alias("found")
    )
    return predictions.select(
        "row.*", col("found.language").alias("lang_pred"), "found.score"
    )


def drop_unrecognised(
    documents: DataFrame, filters: LanguageFilters, min_score: float = 0.25
) -> DataFrame:
    """Keep only rows whose text contains a letter and scores at least ``min_score`` for some language.

    Rows are returned unchanged. If ``filters`` has no languages to score against, only texts with no letters are
    dropped.
    """
    if not filters.languages:
        return documents.filter(_has_letter())
    return documents.filter(
        _has_letter() & (_predict_language(documents, filters)["score"] >= min_score)
    )
