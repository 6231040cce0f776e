"""Test the token automaton against a reference BPE encoder, and the codec against the ``tokenizers`` library."""

import hashlib
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyworks.llm import queries
from tallyworks.llm.bpe import BytePairCodec
from tallyworks.llm.bpe_automaton import TokenAutomaton
from tallyworks.llm.vocabularies import get_tokenizer_path
from tallyworks.llm.word_cache import ID_LIST_TYPE, WordCache
from tests.llm.corpus import DOCUMENTS, ODD_TEXTS, random_text
from tests.support import assert_same_rows, make_df, plan_of, tuples


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(get_tokenizer_path(queries.BYTE_TOKENIZER)))


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, get_tokenizer_path(queries.BYTE_TOKENIZER))


def reference_bpe_encode(word, merges):
    tokens = list(word)
    while candidates := [
        (merges.index(pair), index)
        for index, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in merges
    ]:
        _, index = min(candidates)
        tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
    return tokens


def test_automaton_matches_reference_for_random_merges():
    rng = random.Random(1)
    for _ in range(600):
        tokens, merges = ["a", "b"], []
        for _ in range(rng.randrange(14)):
            pair = rng.choice(tokens), rng.choice(tokens[:4])
            if "".join(pair) not in tokens:
                merges.append(pair)
                tokens.append("".join(pair))
        automaton = TokenAutomaton(
            {token: token_id for token_id, token in enumerate(tokens)}, merges
        )
        for _ in range(15):
            word = "".join(rng.choices(tokens, k=rng.randrange(7)))
            assert [
                tokens[token_id] for token_id in automaton.encode(word)
            ] == reference_bpe_encode(word, merges)


def test_token_ids_match_library_and_decode_to_original_text(spark, codec, library):
    rng = random.Random(2)
    fragments = [
        *" \n\t 　'",
        "s",
        "ll",
        "The",
        "é",
        "1",
        ".",
        "\U0001f600",
        "࢏",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(2000)]
    texts += [library.decode(rng.choices(range(50_000), k=100)) for _ in range(500)]
    texts += [
        *ODD_TEXTS * 2,
        "a" * 50_001,
        " " * 9_999,
        "-" * 5_000,
        random_text(rng, 2000) * 400,
    ]
    df = make_df(
        spark, f"{DOCUMENTS}, ids string", [(None, text, "clash") for text in texts]
    )
    encoded = df.withColumn("ids", codec.encode("text"))
    result = encoded.select("ids", codec.decode("ids").alias("decoded"))
    actual = result.toArrow()
    expected = [text or "" for text in texts]
    assert actual["ids"].to_pylist() == [
        encoding.ids for encoding in library.encode_batch_fast(expected)
    ]
    assert actual["decoded"].to_pylist() == expected and "Exchange" not in plan_of(
        result
    )


def test_round_trip_handles_null_text_empty_text_and_empty_table(spark, codec, library):
    df = make_df(spark, DOCUMENTS, enumerate(ODD_TEXTS))
    expected = [((library.encode(text or "").ids, text or ""),) for text in ODD_TEXTS]
    assert tuples(df.select(codec.round_trip("text"))) == expected
    assert df.limit(0).select(codec.round_trip("text")).collect() == []


def test_decode_matches_library_for_arbitrary_ids(spark, codec, library):
    rng = random.Random(3)
    id_lists = [
        rng.choices([*range(300), 50_256, 50_257, 99_999], k=rng.randrange(9))
        for _ in range(1000)
    ]
    df = make_df(
        spark, "ids array<int>", [(ids,) for ids in [*id_lists, None, [None, 64, -5]]]
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [text for (text,) in tuples(df.select(codec.decode("ids")))] == [
        *expected,
        "",
        "a",
    ]
    assert df.limit(0).select(codec.encode(codec.decode("ids"))).collect() == []


def test_cache_encodes_all_words_when_capacity_is_exceeded():
    cache = WordCache(
        lambda words: pa.array([list(word.encode()) for word in words], ID_LIST_TYPE),
        max_bytes=2000,
    )
    for seed in range(20):
        texts = [random_text(random.Random(seed % 7), 60), ""]
        assert cache.encode(pa.array(texts)).to_pylist() == [
            list(text.encode()) for text in texts
        ]


def test_rejects_unsupported_tokenizers(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(spark, get_tokenizer_path(queries.WORD_TOKENIZER))
    with pytest.raises(ValueError, match="comes before"):
        TokenAutomaton({"a": 0, "aa": 1, "aaa": 2}, [("aa", "a"), ("a", "a")])
    with pytest.raises(ValueError, match="same token"):
        TokenAutomaton(
            {"a": 0, "aa": 1, "aaa": 2}, [("a", "a"), ("a", "aa"), ("aa", "a")]
        )


def test_sample_data_digests_match_library(spark, small_dir, library):
    expected = []
    for doc_id, text in tuples(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id", "text"
    ):
        ids = library.encode(text, add_special_tokens=False).ids
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, small_dir), expected)
