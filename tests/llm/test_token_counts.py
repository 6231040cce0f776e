"""Tests that token counts match the reference tokenizer libraries."""

import base64
import random
from itertools import pairwise

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyworks.llm import queries
from tallyworks.llm.token_counts import TokenCounter, count_merges, with_token_counts
from tallyworks.llm.vocabularies import get_tokenizer_path
from tests.llm.corpus import ODD_TEXTS, random_text
from tests.support import assert_same_rows, make_df, plan_of, sql_rows, tuples

OTHER_FORMATS = [
    "byte_bpe_50k.tiktoken",
    "byte_bpe_multi_50k.tiktoken",
    "piece_bpe_32k.model",
]


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library_count(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def forgetful_counter(path):
    return TokenCounter(path, cached_words=20)


def reference_merge_count(word, ranks):
    symbols = list(word)
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]:
        _, pos = min(candidates)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return len(word) - len(symbols)


def test_heap_merge_count_matches_naive_bpe_for_random_ranks():
    rng = random.Random(1)
    for _ in range(300):
        tokens, pairs = ["a", "b"], []
        for _ in range(12):
            pairs.append(tuple(rng.choices(tokens, k=2)))
            tokens.append("".join(pairs[-1]))
        rng.shuffle(pairs)
        ranks = {pair: rank for rank, pair in enumerate(pairs)}
        for length in range(0, 30, 3):
            word = "".join(rng.choices("ab", k=length))
            assert count_merges(word, ranks) == reference_merge_count(word, ranks)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"a's \n\t1.é\xa0　", "<|endoftext|>", "ll"])
            | st.characters(codec="utf8")
        )
    )
)
def test_counts_match_reference_for_arbitrary_text(
    forgetful_counter, library_count, fragments
):
    texts = list(map("".join, fragments))
    assert forgetful_counter.count(pa.array(texts, pa.string())).to_pylist() == list(
        map(library_count, texts)
    )


def test_handles_edge_cases_long_texts_duplicates_and_column_collisions(
    spark, path, library_count
):
    texts = [
        *ODD_TEXTS,
        "a" * 200_000,
        " " * 5000,
        random_text(random.Random(2), 50_000),
        " a" * 512,
        " a" * 513,
    ] * 2
    docs_df = make_df(
        spark,
        "doc_id bigint, text string, n_tokens string",
        [(None, text, "old") for text in texts],
    )
    counts_df = with_token_counts(docs_df, path, limit=512)
    assert sorted(counts_df.columns) == [
        "doc_id",
        "n_bytes",
        "n_tokens",
        "over_limit",
        "text",
    ]
    assert_same_rows(
        tuples(counts_df, "text", "n_bytes", "n_tokens", "over_limit"),
        [
            (
                text,
                len((text or "").encode()),
                library_count(text),
                library_count(text) > 512,
            )
            for text in texts
        ],
    )
    assert with_token_counts(docs_df.limit(0), path, limit=512).collect() == []


def test_counts_sample_data_in_single_pass_without_shuffle(
    spark, small_dir, library_count
):
    counts_df = queries.token_counts(spark, small_dir)
    rows = sql_rows("SELECT doc_id, text FROM documents", small_dir)
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, library_count(text)) for doc_id, text in rows],
    )
    assert (
        "Exchange" not in plan_of(counts_df)
        and plan_of(counts_df).count("ArrowEvalPython") == 1
    )


def load_reference_encoder(tokenizer_path):
    if tokenizer_path.suffix == ".model":
        return SentencePieceProcessor(model_file=str(tokenizer_path)).encode
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, tokenizer_path.read_bytes().splitlines())
    }
    split_pattern = (
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    )
    return tiktoken.Encoding(
        tokenizer_path.stem,
        pat_str=split_pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    ).encode_ordinary


@pytest.mark.parametrize("name", OTHER_FORMATS)
def test_other_formats_match_reference_on_random_edge_cases(name):
    rng = random.Random(3)
    tokenizer_path = get_tokenizer_path(name)
    fragments = [
        *"a's \r\n\t\0\x1c\x851.;é\xa0　▁ﬁＡ上😊",
        "<|endoftext|>",
        "<s>",
        "<0x0A>",
        "ll",
        " " * 7,
        "the",
        "ing",
    ]
    counter = TokenCounter(tokenizer_path, cached_words=20)
    encode = load_reference_encoder(tokenizer_path)
    for _ in range(1000):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(20)))
            for _ in range(rng.randrange(5))
        ]
        assert counter.count(pa.array(texts, pa.string())).to_pylist() == [
            len(encode(text)) for text in texts
        ], texts


@pytest.mark.parametrize("name", OTHER_FORMATS)
def test_other_formats_match_reference_on_sample_edge_case_and_long_texts(
    spark, small_dir, name
):
    texts = [
        *(text for (text,) in sql_rows("SELECT text FROM documents", small_dir)),
        *ODD_TEXTS,
        "ab" * 5000,
    ]
    counts_df = with_token_counts(
        make_df(spark, "text string", zip(texts)),
        tokenizer_path := get_tokenizer_path(name),
        limit=512,
    )
    encode = load_reference_encoder(tokenizer_path)
    assert_same_rows(
        counts_df.select("text", "n_tokens"),
        [(text, len(encode(text or ""))) for text in texts],
    )


def test_rejects_unknown_tokenizer_format():
    with pytest.raises(ValueError, match="must end in"):
        TokenCounter("vocabulary.txt")
