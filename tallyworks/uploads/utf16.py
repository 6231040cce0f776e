"""Transcode large UTF-16 files to UTF-8, with one task per block.

Blocks are split at a line break byte, which in UTF-16 is only half a code unit and may belong to another character. A
prefix sum of the block lengths determines the byte alignment. The bytes up to each block's first real line break are
then moved to the block where that line starts, so every block holds complete lines and can be decoded independently.
"""

import codecs
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, last, when, zeroifnull

from tallyworks.session import register_module_by_value
from tallyworks.sources.blocks import block_window, join_metadata
from tallyworks.sources.scratch import materialize
from tallyworks.uploads.delimited import decoded
from tallyworks.uploads.files import map_blocks

_BOM_BYTES = len(codecs.BOM_UTF16)

register_module_by_value(__name__)


def _first_line_end(data: bytes, dtype: str, offset: int) -> int | None:
    code_units = np.frombuffer(data[offset:], dtype, max(len(data) - offset, 0) // 2)
    line_breaks = np.flatnonzero((code_units == ord("\n")) | (code_units == ord("\r")))
    return offset + 2 * int(line_breaks[0] + 1) if len(line_breaks) else None


def _measure_block(_: dict, data: bytes) -> Iterator[tuple]:
    """Yield a block's length, a big-endian BOM flag, and its first line's end offset per byte order and alignment."""
    line_ends = [
        _first_line_end(data, dtype, offset)
        for dtype in ("<u2", ">u2")
        for offset in (0, 1)
    ]
    yield len(data), data.startswith(codecs.BOM_UTF16_BE), line_ends


def _find_split_offsets(lines: DataFrame, sizes: DataFrame) -> DataFrame:
    """Find the ``start`` offset of each block's first new line, if any, and the ``origin`` block of the preceding bytes."""
    start_expr = f"IF(block = 0, {_BOM_BYTES}, line_ends[INT(2 * INT(big_endian) + earlier % 2)])"
    origin = last(when(isnotnull("start"), col("block")), True).over(
        block_window(last=-1)
    )
    return (
        map_blocks(
            join_metadata(lines, sizes),
            _measure_block,
            "bytes bigint, big_endian boolean, line_ends array<bigint>",
        )
        .withColumn("big_endian", F.first("big_endian").over(block_window()))
        .withColumn("earlier", zeroifnull(F.sum("bytes").over(block_window(last=-1))))
        .withColumn("start", expr(start_expr))
        .withColumn("origin", origin)
        .join(sizes, "file")
        .selectExpr(
            "file",
            "block",
            "big_endian",
            "start",
            "origin",
            "size - earlier AS remaining",
        )
    )


def _split_block(block: dict, data: bytes) -> Iterator[tuple]:
    # Drop the single line break byte that was appended after the end of the file.
    data = data[: block["remaining"]]
    if block["origin"] is not None:
        yield block["origin"], block["big_endian"], data[: block["start"]]
    if block["start"] is not None:
        yield block["block"], block["big_endian"], data[block["start"] :]


def _transcode_block(group: pa.Table) -> pa.Table:
    first, *_ = fragments = group.sort_by("block").to_pylist()
    text = decoded(
        b"".join(fragment["data"] for fragment in fragments),
        "utf-16-be" if first["big_endian"] else "utf-16-le",
    )
    data = b"\0" if text is None else text.encode()
    lines = data if data.endswith((b"\r", b"\n")) else data + b"\n"
    return pa.table(
        {"file": [first["file"]], "block": [first["block"]], "lines": [lines]}
    )


def transcode_to_utf8(lines: DataFrame, sizes: DataFrame) -> DataFrame:
    """Transcode ``read_upload_lines`` output for the BOM-prefixed UTF-16 files in ``sizes``, returning one row per block.

    A block that can't be decoded becomes a NUL byte, so that its file is still detected as non-text.
    """
    with_offsets = join_metadata(lines, materialize(_find_split_offsets(lines, sizes)))
    fragments = map_blocks(
        with_offsets, _split_block, "origin bigint, big_endian boolean, data binary"
    )
    # Process one group at a time to limit each task's memory use to about one block.
    return fragments.groupBy("file", "origin").applyInArrow(
        _transcode_block, "file string, block bigint, lines binary"
    )
