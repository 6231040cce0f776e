"""Convert multi-party dialogues into training examples, one from each participant's perspective."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    format_string,
    isnull,
    length,
    lit,
    replace,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordering import with_running_sums
from tallyworks.sources.scratch import materialize

# Fixed per-turn overhead added to the speaker and text lengths. This also bounds the number of turns per window.
TURN_CHARS = 100


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering turns. Defaults to ChatML, with ``%s`` as the placeholder for the user's name.

    Turns with the ``narrator`` role belong to no participant. In names and text, ``marker`` is escaped as ``defused``
    to prevent injection of turn delimiters.
    """

    system: str = "<|im_start|>system\n"
    user: str = "<|im_start|>user name=%s\n"
    assistant: str = "<|im_start|>assistant\n"
    end: str = "<|im_end|>"
    after: str = "\n"
    narrator: str = "system"
    unnamed: str = "unknown"
    marker: str = "<|"
    defused: str = "< |"


@dataclass(frozen=True)
class WindowPolicy:
    """Settings for splitting dialogues longer than ``chars`` at turn boundaries into examples of about that size.

    Each later example is prefixed with the dialogue's first system turn and the turns covering the preceding
    ``context_chars`` characters. These context turns are excluded from the loss.
    """

    chars: int
    context_chars: int

    def __post_init__(self) -> None:
        if not 0 < self.context_chars <= self.chars:
            raise ValueError(
                "A window needs some context, but no more than its own size"
            )


def _explode_speakers(turns: Column, template: ChatTemplate) -> Column:
    roles = array_compact(array_distinct(turns["role"]))
    return explode(array_remove(roles, template.narrator)).alias("speaker")


def _whole_dialogues(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    sortable_turn = struct(isnull("turn"), "turn", struct("role", "text").alias("said"))
    dialogues = turns.groupBy("conversation").agg(
        sort_array(collect_list(sortable_turn))["said"].alias("turns")
    )
    perspectives = dialogues.select("*", _explode_speakers(col("turns"), template))
    return perspectives.selectExpr("*", "0L AS part", "0 AS context_turns")


def _windowed_dialogues(
    turns: DataFrame, template: ChatTemplate, windows: WindowPolicy
) -> DataFrame:
    """Split dialogues into windows. Each turn contributes to the loss in the window where it starts.

    Windows are assigned with running sums, so no task has to hold an entire dialogue.
    """
    sort_keys = [asc_nulls_last("turn"), "role", "text"]
    turn_spans = materialize(
        with_running_sums(
            turns, sort_keys, {"end": col("chars")}, within=["conversation"]
        ).selectExpr(
            "conversation", "end - chars AS start", "end", "struct(role, text) AS said"
        )
    )
    start_part_sql = f"start DIV {windows.chars}"
    context_parts_sql = f"sequence(end DIV {windows.chars}, (end + {windows.context_chars - 1}) DIV {windows.chars})"
    windowed_turns = turn_spans.withColumn(
        "part",
        expr(f"explode(array_union(array({start_part_sql}), {context_parts_sql}))"),
    )
    parts = windowed_turns.groupBy("conversation", "part").agg(
        collect_list(struct("start", "said")).alias("placed")
    )
    system_turns = turn_spans.filter(col("said.role") == template.narrator)
    system_prompts = system_turns.groupBy("conversation").agg(
        F.min(struct("start", "said")).alias("opening")
    )

    needs_prompt_sql = f"opening.start < part * {windows.chars} AND NOT array_contains(placed.start, opening.start)"
    return (
        lookup_join(
            parts, materialize(system_prompts), "conversation", "left", store_rows=True
        )
        .withColumn(
            "placed",
            expr(
                f"sort_array(IF({needs_prompt_sql}, array_append(placed, opening), placed))"
            ),
        )
        .withColumn(
            "own",
            expr(f"filter(placed, turn -> turn.start >= part * {windows.chars}).said"),
        )
        .selectExpr(
            "conversation",
            "part",
            "placed.said AS turns",
            "size(placed) - size(own) AS context_turns",
            "own",
        )
        .select("*", _explode_speakers(col("own"), template))
    )


def _turn_to_message(turn: Column, template: ChatTemplate) -> Column:
    """Convert a turn to a chat message, treating ``speaker`` as the assistant."""

    def escape_markers(text: Column) -> Column:
        return replace(text, lit(template.marker), lit(template.defused))

    role = (
        when(turn["role"] == col("speaker"), "assistant")
        .when(turn["role"] == template.narrator, "system")
        .otherwise("user")
    )
    name = translate(
        escape_markers(coalesce(turn["role"], lit(template.unnamed))), "\r\n", "  "
    )
    content = escape_markers(turn["text"])
    return struct(
        role.alias("role"),
        when(role == "user", name).alias("name"),
        content.alias("content"),
    )


def _message_header(message: Column, template: ChatTemplate) -> Column:
    return (
        when(message["role"] == "assistant", template.assistant)
        .when(message["role"] == "system", template.system)
        .otherwise(format_string(template.user, message["name"]))
    )


def _loss_spans(template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["at"] + length(_message_header(message, template))
        end = start + length(message["content"]) + len(template.end)
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        is_target = (message["role"] == "assistant") & (
            acc["seen"] >= col("context_turns")
        )
        spans = when(is_target, extended_spans).otherwise(acc["spans"]).alias("spans")
        return struct(
            (acc["seen"] + 1).alias("seen"),
            (end + len(template.after)).alias("at"),
            spans,
        )

    initial_acc = expr(
        "named_struct('seen', 0, 'at', 0, 'spans', CAST(array() AS array<struct<start: int, end: int>>))"
    )
    return aggregate(
        "messages", initial_acc, accumulate_spans, lambda acc: acc["spans"]
    )


def rotate_perspectives(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    windows: WindowPolicy | None = None,
) -> DataFrame:
    """Render each dialogue once per participant, with that participant as the assistant and the rest as named users.

    ``turns`` must have ``conv_id``, ``turn``, ``text`` and ``role`` (the speaker's name). Each output row has
    ``conv_id``, ``speaker``, ``part``, ``messages``, the rendered ``text`` and ``loss_spans``: zero-based, end-exclusive
    character ranges covering the speaker's content and end markers. Across all perspectives, each participant turn
    contributes to the loss exactly once.

    By default, a dialogue of any length produces one row per speaker, with part 0, so it must fit in a single task.
    With ``windows``, a long dialogue produces one row per part and speaker in that part, and the first
    ``context_turns`` messages are excluded from the loss.

    Null turn numbers sort last, ties are broken by role and text, and duplicate rows are kept. Null text is treated as
    empty. A turn with a null role is attributed to an unnamed user, who gets no perspective. Turns with a null
    ``conv_id`` form one dialogue. Other columns are ignored. Empty input and dialogues without participants produce no
    rows.
    """
    normalized_turns = turns.select(
        struct("conv_id").alias("conversation"),
        "turn",
        "role",
        coalesce("text", lit("")).alias("text"),
    ).withColumn(
        "chars", length("text").cast("bigint") + zeroifnull(length("role")) + TURN_CHARS
    )
    perspectives = (
        _windowed_dialogues(normalized_turns, template, windows)
        if windows
        else _whole_dialogues(normalized_turns, template)
    )

    def render_message(message: Column) -> Column:
        return concat(
            _message_header(message, template),
            message["content"],
            lit(template.end + template.after),
        )

    messages = transform("turns", lambda turn: _turn_to_message(turn, template))
    examples = perspectives.select(
        "conversation.conv_id",
        "speaker",
        "part",
        "context_turns",
        messages.alias("messages"),
    )
    return examples.withColumns(
        {
            "text": array_join(transform("messages", render_message), ""),
            "loss_spans": _loss_spans(template),
        }
    )
