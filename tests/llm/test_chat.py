"""Test perspective rotation against a pure-Python reference renderer."""

import random
from collections import defaultdict
from itertools import compress

from tokenizers import Tokenizer

from tallyworks.llm import queries
from tallyworks.llm.chat import TURN_CHARS, WindowPolicy, rotate_perspectives
from tallyworks.llm.chat_tokens import tokenize_with_loss_mask
from tallyworks.llm.library_encoder import LibraryEncoder
from tallyworks.llm.vocabularies import get_tokenizer_path
from tests.llm.corpus import ODD_TEXTS
from tests.support import assert_same_rows, make_df, tuples, write_parquet

TURNS = "conv_id bigint, turn bigint, role string, text string"


def reference_render(rows):
    """Return the rendered text and the text of its loss spans for each conversation and speaker."""
    conversations = defaultdict(list)
    perspectives = {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is None, turn or 0, role is not None, role or "unknown", text or "")
        )
    for conv_id, turns in conversations.items():
        for speaker in {role for *_, has_role, role, _ in turns if has_role} - {
            "system"
        }:
            full_text, loss_texts = "", []
            for *_, role, text in sorted(turns):
                header = {speaker: "assistant", "system": "system"}.get(
                    role, f"user name={role}"
                )
                body = text.replace("<|", "< |") + "<|im_end|>"
                full_text += f"<|im_start|>{header}\n{body}\n"
                loss_texts += [body] * (role == speaker)
            perspectives[conv_id, speaker] = full_text, loss_texts
    return perspectives


def join_parts(rotated):
    perspectives = defaultdict(lambda: ("", []))
    for row in sorted(rotated.collect(), key=lambda row: row.part):
        full_text, loss_texts = perspectives[row.conv_id, row.speaker]
        assert row.loss_spans
        perspectives[row.conv_id, row.speaker] = full_text + row.text, loss_texts + [
            row.text[start:end] for start, end in row.loss_spans
        ]
    return dict(perspectives)


def test_each_of_three_speakers_is_assistant_once(spark):
    # Synthetic conversation.
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "ann", "Tea?"),
        (1, 2, "bo", "Yes"),
        (1, 3, "cy\n<|x", "No"),
    ]
    perspectives = {
        row.speaker: row
        for row in rotate_perspectives(make_df(spark, TURNS, turns[::-1])).collect()
    }
    assert perspectives.keys() == {"ann", "bo", "cy\n<|x"}
    assert perspectives["bo"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user name=ann\nTea?<|im_end|>\n"
        "<|im_start|>assistant\nYes<|im_end|>\n<|im_start|>user name=cy < |x\nNo<|im_end|>\n"
    )
    assert perspectives["bo"].loss_spans == [(102, 115)]
    assert perspectives["ann"].messages[1:3] == [
        ("assistant", None, "Tea?"),
        ("user", "bo", "Yes"),
    ]


def test_edge_case_turns_and_skewed_conversations_match_reference(wide_spark):
    # Synthetic turns, deliberately out of order.
    rng = random.Random(1)
    roles = ["ann", "bo", "assistant", "system", None]
    rows = [
        (
            rng.choice([0] * 60 + [None, *range(30)]),
            rng.choice([None, *range(40)]),
            rng.choice(roles),
            text,
        )
        for text in ODD_TEXTS * 30
    ]
    rows += [
        *rows[:20],
        (0, 39, "latecomer", "hi"),
        (77, 0, "system", "alone"),
        (78, 0, "ann", "long " * 200_000),
    ]
    turns = make_df(
        wide_spark,
        f"{TURNS}, part string, speaker string",
        [(*row, "a", "b") for row in rows],
    )
    assert join_parts(rotate_perspectives(turns)) == (
        reference := reference_render(rows)
    )

    windowed = rotate_perspectives(turns, windows=WindowPolicy(2000, 300))
    actual, expected = (
        {key: value[1] for key, value in result.items()}
        for result in (join_parts(windowed), reference)
    )
    assert actual == expected
    assert (
        max(len(messages) for (messages,) in tuples(windowed, "messages"))
        <= (2000 + 300) / TURN_CHARS + 1
    )


def test_long_conversation_produces_one_example_per_speaker(spark, tmp_path):
    # Synthetic conversation.
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "why " * 150_000),
        (1, 2, "assistant", "Because."),
    ]
    write_parquet(tmp_path / "conversations.parquet", TURNS, rows)
    examples = queries.chat_perspectives(spark, str(tmp_path))
    assert examples.count() == 2 and join_parts(examples) == reference_render(rows)


def test_conversation_with_millions_of_tokens_is_not_split(spark, tmp_path):
    # Synthetic conversation.
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "why " * 4_100_000),
        (1, 2, "assistant", "Because."),
    ]
    write_parquet(tmp_path / "conversations.parquet", TURNS, rows)
    examples = queries.chat_perspectives(spark, str(tmp_path))
    expected = [
        (speaker, 0, 3, len(full_text), sum(map(len, loss_texts)))
        for (_, speaker), (full_text, loss_texts) in reference_render(rows).items()
    ]
    actual = examples.selectExpr(
        "speaker", "part", "n_turns", "length(text)", "loss_chars"
    )
    assert sorted(tuples(actual)) == sorted(expected)


def test_windowing_preserves_conversations_that_fit_one_window(spark):
    # Synthetic turns. The first conversation fills its window exactly.
    rows = [
        (1, 0, "system", "rule"),
        (1, 1, "ann", "turn #1"),
        (1, None, "bob", "turn #2"),
        (None, 0, "cy", None),
    ]
    turns = make_df(spark, TURNS, rows)
    assert_same_rows(
        rotate_perspectives(turns, windows=WindowPolicy(330, 110)),
        rotate_perspectives(turns),
    )


def test_window_repeats_system_turn_and_masks_context(spark):
    # Synthetic turns. Each counts as 110 characters toward the window size, including its speaker and text.
    rows = [
        (1, 0, "system", "rule"),
        *((1, n, ("ann", "bob")[n % 2], f"turn #{n}") for n in range(1, 7)),
    ]
    windowed = rotate_perspectives(
        make_df(spark, TURNS, rows), windows=WindowPolicy(330, 110)
    ).collect()
    actual = {
        (row.part, row.speaker): (
            "".join(message.content[-1] for message in row.messages),
            "".join(row.text[start + 6] for start, _ in row.loss_spans),
        )
        for row in windowed
    }
    assert actual == {
        (0, "ann"): ("e12", "2"),
        (0, "bob"): ("e12", "1"),
        (1, "ann"): ("e2345", "4"),
        (1, "bob"): ("e2345", "35"),
        (2, "ann"): ("e56", "6"),
    }


def test_token_mask_matches_loss_spans(spark):
    # Synthetic turns.
    rows = [
        (1, turn, "ann" if turn % 3 else "bo", text)
        for turn, text in enumerate(ODD_TEXTS)
    ]
    path = get_tokenizer_path(queries.BYTE_TOKENIZER)
    tokens = tokenize_with_loss_mask(spark, "text", "loss_spans", LibraryEncoder(path))
    tokenizer = Tokenizer.from_file(str(path))
    actual = {
        (1, speaker): tokenizer.decode_batch(
            [ids, list(compress(ids, mask))], skip_special_tokens=False
        )
        for speaker, (ids, mask) in tuples(
            rotate_perspectives(make_df(spark, TURNS, rows)).select("speaker", tokens)
        )
    }
    assert actual == {
        key: [full_text, "".join(loss_texts)]
        for key, (full_text, loss_texts) in reference_render(rows).items()
    }


def test_empty_table_produces_no_examples(spark):
    assert rotate_perspectives(make_df(spark, TURNS, [])).isEmpty()


def test_sample_data_matches_reference(spark, medium_dir):
    expected = reference_render(
        tuples(spark.read.parquet(f"{medium_dir}/conversations.parquet"))
    )
    examples = queries.chat_perspectives(spark, medium_dir)
    assert join_parts(examples) == expected
    expected_lengths = {
        (*key, sum(map(len, loss_texts))) for key, (_, loss_texts) in expected.items()
    }
    assert set(tuples(examples, "conv_id", "speaker", "loss_chars")) == expected_lengths
