"""Tests for token stores: exact round trips, lookup by key and failure recovery."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, repeat
from tokenizers import Tokenizer

from tallyworks.llm import queries, token_store
from tallyworks.llm.library_encoder import LibraryEncoder
from tallyworks.llm.perfect_hash import PerfectHash
from tallyworks.llm.token_files import TokenFiles
from tallyworks.llm.token_store import fetch_tokens, write_tokens
from tallyworks.llm.vocabularies import get_tokenizer_path
from tests.llm.corpus import DOCUMENTS, ODD_TEXTS, random_text
from tests.support import assert_same_rows, make_df, plan_of, tuples


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.WORD_TOKENIZER)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return LibraryEncoder(get_tokenizer_path(queries.WORD_TOKENIZER), by_word=True)


@pytest.mark.parametrize("size", [0, 1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(size):
    keys = np.arange(size) * 2**40 + np.iinfo(np.int64).min
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).numbers(keys)) == list(range(size))
    assert 8 * len(serialized) <= 3.5 * size + 600
    with pytest.raises(ValueError):
        PerfectHash.build(np.append(keys, [7, 7]))


def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of):
    rng = random.Random(1)
    fragments = [*" \n\t  \x00'Σİ́", "s", "LL", "é", "12", *".,÷ß", "<|endoftext|>"]
    texts = (
        ODD_TEXTS[1:]
        + ["".join(rng.choices(fragments, k=10)) for _ in range(3000)]
        + [random_text(rng, 3000)]
    )
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(ids_of, texts))
    with pytest.raises(ValueError, match="white space"):
        LibraryEncoder(get_tokenizer_path(queries.BYTE_TOKENIZER), by_word=True)


@pytest.mark.parametrize(
    "end_id, id_type", [(1, "<u2"), (70_000, "<u4"), (None, "<u2")]
)
def test_documents_round_trip_by_key_and_shards_are_in_key_order(
    wide_spark, tmp_path, encoder, ids_of, end_id, id_type
):
    rng = random.Random(2)
    eos_ids = [end_id] if end_id else []
    texts = ODD_TEXTS + [random_text(rng, rng.randrange(900)) for _ in range(60)]
    keys = [-(2**63), 2**63 - 1, *rng.sample(range(0, 10**6, 2), len(texts) - 2)]
    extra_rows = [(7, "b"), (7, "a"), (7, "a"), (None, "unnamed")]
    docs_df = make_df(
        wide_spark,
        f"{DOCUMENTS}, shard string",
        [(*row, "clash") for row in [*zip(keys, texts), *extra_rows]],
    )
    expected = {key: ids_of(text) + eos_ids for key, text in zip(keys, texts)}
    expected = dict(
        sorted(
            (
                expected
                | {
                    7: [
                        token_id
                        for text in "aab"
                        for token_id in ids_of(text) + eos_ids
                    ]
                }
            ).items()
        )
    )

    store = write_tokens(
        docs_df,
        store_dir := tmp_path / "100% new",
        encoder,
        end_id,
        keys_per_part=2,
        shard_bytes=9000,
    )
    shards = [
        np.fromfile(path, id_type).tolist()
        for path in sorted(store_dir.glob("run-*/kind=ids/*/part-*"))
    ]
    assert end_id or {shard.pop() for shard in shards} == {0}
    assert (
        len(shards) > 8
        and sum(shards, []) == sum(expected.values(), []) + ids_of("unnamed") + eos_ids
    )
    assert (
        len(store) == len(expected)
        and {key: TokenFiles(str(store_dir))[key].tolist() for key in expected}
        == expected
    )
    for missing_key in range(9, 400, 2):
        with pytest.raises(KeyError):
            store[missing_key]

    offsets = dict(zip(expected, accumulate(map(len, expected.values()), initial=0)))
    keys_df = make_df(
        wide_spark, "doc_id bigint", [(key,) for key in [*keys[::3], 7, 7, 9, None]]
    )
    expected_rows = [
        (key, offsets[key], len(expected[key]), expected[key])
        for key in [*keys[::3], 7]
    ]
    assert_same_rows(fetch_tokens(keys_df, store), expected_rows)


def test_store_supports_mount_accessible_only_to_spark(
    spark, tmp_path, mounted, encoder, ids_of
):
    rng = random.Random(3)
    texts = ODD_TEXTS + [random_text(rng, 300) for _ in range(30)]
    docs_df = make_df(spark, DOCUMENTS, enumerate(texts))
    expected = [ids_of(text) + [49_407] for text in texts]
    store = write_tokens(
        docs_df, f"{mounted}/[new]", encoder, 49_407, keys_per_part=9, shard_bytes=5000
    )
    offsets = accumulate(map(len, expected), initial=0)
    assert_same_rows(
        fetch_tokens(docs_df, store),
        zip(range(len(texts)), offsets, map(len, expected), expected),
    )
    assert (
        store[20].tolist()
        == TokenFiles(tmp_path / "[new]")[20].tolist()
        == expected[20]
    )
    assert "dynamicpruning" in plan_of(fetch_tokens(docs_df.limit(1), store))


def test_failed_write_is_not_committed_and_existing_store_is_not_overwritten(
    spark, tmp_path, encoder, monkeypatch
):
    docs_df = spark.range(2).select(
        col("id").alias("doc_id"), repeat(lit("a b "), 1_200_000).alias("text")
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(token_store, "_write_index", lambda *_: 1 / 0)
        write_tokens(docs_df, tmp_path, encoder)
    with pytest.raises(FileNotFoundError):
        TokenFiles(str(tmp_path))
    assert len(write_tokens(docs_df, tmp_path, encoder)[1]) == 2_400_000
    with pytest.raises(FileExistsError):
        write_tokens(docs_df, tmp_path, encoder)


def test_empty_input_creates_empty_store(spark, tmp_path, encoder):
    docs_df = make_df(spark, DOCUMENTS, [(1, "a")])
    store = write_tokens(docs_df.limit(0), tmp_path, encoder)
    assert len(store) == 0 and fetch_tokens(docs_df, store).isEmpty()


def test_offsets_and_checksums_match_reference_on_sample_data(spark, small_dir, ids_of):
    expected, offset = [], 0
    for doc_id, text in sorted(
        tuples(spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id", "text")
    ):
        token_ids = np.array([*ids_of(text), 1], "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert_same_rows(queries.token_store_round_trip(spark, small_dir), expected)
