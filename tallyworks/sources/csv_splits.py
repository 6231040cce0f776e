"""Read CSV files of any size in parallel, including values with embedded line breaks and unescaped quotes.

A task can't tell whether its block starts inside quotes, so the first pass builds a state transition table per block:
the end state and the number of completed records for each possible start state. Composing the transitions in file order
gives each block's actual state, and a prefix sum gives its first record number. The second pass parses the records
within each block. The few records that span blocks are reassembled from fragments with a shuffle, so a record may
exceed the block size.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, last, zeroifnull
from pyspark.sql.types import StructType

from tallyworks.session import register_module_by_value
from tallyworks.sources.blocks import (
    block_window,
    iter_blocks,
    join_metadata,
    resolve_quote_states,
)
from tallyworks.sources.csv_quotes import QuoteScanner
from tallyworks.sources.scratch import materialize

UNCLOSED_QUOTE_ERROR = "a quote that is never closed"
MALFORMED_QUOTE_ERROR = "text after a closing quote, or a quote that is never closed"

# Default state for single-block files, which skip the first pass.
_WHOLE_FILE_STATE = {
    "begins_inside": False,
    "first_record": 0,
    "ends_inside": False,
    "never_closed": False,
}

register_module_by_value(__name__)


class RecordChunk(NamedTuple):
    """Complete records from a file, or a parse error in ``problem``. Record numbers start at 0 and skip empty lines."""

    file: str
    first_record: int
    data: bytes
    problem: str | None = None


class _Fragment(NamedTuple):
    """One block's portion of a record that spans multiple blocks."""

    file: str
    record_no: int
    block: int
    data: bytes


def _compute_state_transitions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block, chunks in iter_blocks(batches):
        states, record_counts = [False, True], [0, 0]
        for scanner in map(QuoteScanner, chunks):
            scan_results = list(map(scanner.read, states))
            states = [result.ends_inside for result in scan_results]
            record_counts = [
                count + len(result.record_ends)
                for count, result in zip(record_counts, scan_results)
            ]
        yield pa.RecordBatch.from_pylist(
            [block | {"exits": states, "records": record_counts}]
        )


def _resolve_block_states(lines: DataFrame) -> DataFrame:
    transitions = lines.select("file", "block", "lines").mapInArrow(
        _compute_state_transitions,
        "file string, block bigint, exits array<boolean>, records array<bigint>",
    )
    record_offset = expr("sum(records[INT(begins_inside)])").over(block_window(last=-1))
    return (
        resolve_quote_states(transitions)
        .withColumn("first_record", zeroifnull(record_offset))
        .withColumn(
            "never_closed",
            last("ends_inside").over(block_window(last=Window.unboundedFollowing)),
        )
        .select("file", "block", *_WHOLE_FILE_STATE)
    )


def _split_block(
    block: dict, chunks: Iterator[memoryview]
) -> Iterator[RecordChunk | _Fragment]:
    """Yield a block's complete records in chunks, plus fragments of any records that cross its boundaries."""
    file = block["file"]
    record_no = block["first_record"]
    in_quotes = block["begins_inside"]
    if block["never_closed"]:
        yield RecordChunk(file, record_no, b"", UNCLOSED_QUOTE_ERROR)
        return
    pending, is_continuation = [], in_quotes
    for chunk in chunks:
        ends, in_quotes, misquoted = QuoteScanner(chunk).read(in_quotes)
        if misquoted:
            yield RecordChunk(file, record_no, b"", MALFORMED_QUOTE_ERROR)
        start = 0
        if is_continuation and len(ends):
            yield _Fragment(
                file, record_no, block["block"], b"".join([*pending, chunk[: ends[0]]])
            )
            pending = []
            is_continuation = False
            record_no = record_no + 1
            start = ends[0]
            ends = ends[1:]
        if len(ends):
            yield RecordChunk(
                file, record_no, b"".join([*pending, chunk[start : ends[-1]]])
            )
            pending = []
            record_no = record_no + len(ends)
            start = ends[-1]
        pending.append(chunk[start:])
    if block["ends_inside"]:
        yield _Fragment(file, record_no, block["block"], b"".join(pending))
    elif in_quotes:
        yield RecordChunk(file, record_no, b"", UNCLOSED_QUOTE_ERROR)


def _parts(
    batches: Iterator[pa.RecordBatch], part_type: type
) -> Iterator[RecordChunk | _Fragment]:
    for block, chunks in iter_blocks(batches):
        metadata = {name: value for name, value in block.items() if value is not None}
        yield from (
            part
            for part in _split_block(_WHOLE_FILE_STATE | metadata, chunks)
            if isinstance(part, part_type)
        )


def _extract_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from (
        pa.RecordBatch.from_pylist([fragment._asdict()])
        for fragment in _parts(batches, _Fragment)
    )


def parse_records(
    lines: DataFrame,
    parse: Callable[[RecordChunk], Iterable[pa.RecordBatch]],
    schema: StructType | str,
    *,
    any_cut: bool = True,
) -> DataFrame:
    """Apply ``parse`` to the records in ``StoredFiles.lines``, passing each record exactly once.

    The first pass runs eagerly. If no file is split into multiple blocks, set ``any_cut=False`` to skip it.
    """

    def parse_within_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _parts(batches, RecordChunk):
            yield from parse(chunk)

    def parse_reassembled(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record in (record for batch in batches for record in batch.to_pylist()):
            yield from parse(
                RecordChunk(
                    record["file"], record["record_no"], b"".join(record["parts"])
                )
            )

    if not any_cut:
        return lines.mapInArrow(parse_within_blocks, schema)
    states = materialize(_resolve_block_states(lines.filter("is_cut")))
    records = join_metadata(lines, states, "left").mapInArrow(
        parse_within_blocks, schema
    )
    fragment_blocks = states.filter(
        "(begins_inside OR ends_inside) AND NOT never_closed"
    )
    if fragment_blocks.isEmpty():
        return records
    fragments = join_metadata(lines.filter("is_cut"), fragment_blocks).mapInArrow(
        _extract_fragments, "file string, record_no bigint, block bigint, data binary"
    )
    sorted_parts = expr("sort_array(collect_list(struct(block, data))).data AS parts")
    return records.union(
        fragments.groupBy("file", "record_no")
        .agg(sorted_parts)
        .mapInArrow(parse_reassembled, schema)
    )
