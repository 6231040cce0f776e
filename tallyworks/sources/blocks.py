"""Utilities for processing ``StoredFiles.lines`` by block and propagating state across blocks."""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from tallyworks.operators.joins import fits_broadcast
from tallyworks.session import register_module_by_value

register_module_by_value(__name__)


def iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[memoryview]]]:
    """Yield each block's metadata columns and an iterator over chunks of its lines.

    A batch's lines are already contiguous in memory, so each chunk is a view of the Arrow buffer.
    """

    def iter_chunks() -> Iterator[tuple[dict, memoryview]]:
        for batch in filter(len, batches):
            is_new_block = pc.or_(
                *(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in ("file", "block")
                )
            )
            lines = batch["lines"].cast(pa.large_binary())
            _, offsets_buffer, data = lines.buffers()
            offsets = np.frombuffer(offsets_buffer, np.int64)[lines.offset :]
            for start, stop in pairwise(
                [0, *np.flatnonzero(is_new_block) + 1, len(batch)]
            ):
                (block,) = batch.drop_columns("lines").slice(start, 1).to_pylist()
                yield block, memoryview(data)[offsets[start] : offsets[stop]]

    for block, block_chunks in groupby(iter_chunks(), lambda chunk: chunk[0]):
        yield block, (lines for _, lines in block_chunks)


def join_metadata(
    lines: DataFrame, metadata: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join file-level or block-level metadata to ``lines``, preserving line order within each block.

    A broadcast join preserves the order. If the metadata is too large to broadcast, re-sort after the shuffle.
    """
    join_keys = [name for name in ("file", "block") if name in metadata.columns]
    if fits_broadcast(metadata):
        return lines.join(broadcast(metadata), join_keys, how)
    joined = lines.withColumn("line_no", monotonically_increasing_id()).join(
        metadata, join_keys, how
    )
    return (
        joined.repartition("file", "block")
        .sortWithinPartitions("file", "block", "line_no")
        .drop("line_no")
    )


def block_window(
    first: int = Window.unboundedPreceding, last: int = Window.currentRow
) -> WindowSpec:
    """Return a window partitioned by file and ordered by block, intended for one small row per block."""
    return Window.partitionBy("file").orderBy("block").rowsBetween(first, last)


def resolve_quote_states(transitions: DataFrame) -> DataFrame:
    """Add ``begins_inside`` and ``ends_inside``, which indicate whether each block starts and ends inside quotes.

    ``exits`` holds a block's end states when starting outside and inside quotes. If they are equal, the block resets
    the state to that value. Otherwise it preserves or inverts the incoming state.
    """
    last_reset = F.last(
        expr("IF(exits[0] = exits[1], reversals + INT(exits[0]), NULL)"), True
    ).over(block_window())
    return (
        transitions.withColumn(
            "reversals",
            expr("count_if(exits[0] AND NOT exits[1])").over(block_window()),
        )
        .withColumn("ends_inside", (col("reversals") + zeroifnull(last_reset)) % 2 == 1)
        .withColumn(
            "begins_inside",
            coalesce(F.max("ends_inside").over(block_window(-1, -1)), lit(False)),
        )
        .drop("reversals")
    )
