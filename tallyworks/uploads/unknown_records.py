"""Parse delimited files of unknown dialect into records. Files larger than one block are parsed in parallel.

For each candidate dialect, every block gets a state transition table as in ``csv_splits``, with one difference: a badly
quoted record ends at its first line, so a quote counts as open at the end of a block only if a later block closes it
properly. A lookahead over the file determines this before the tables are composed. The dialects are then scored on all
records, and a final pass parses the file with the best one.
"""

import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    get,
    last,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from tallyworks.operators.joins import lookup_join, union_by_name
from tallyworks.session import register_module_by_value
from tallyworks.sources.blocks import block_window, join_metadata, resolve_quote_states
from tallyworks.sources.scratch import materialize
from tallyworks.uploads.delimited import (
    DIALECT_CANDIDATES,
    UTF16_BOMS,
    Dialect,
    Record,
    decoded,
    iter_records_lenient,
    split_lines,
    plausible_dialects,
    split_unknown,
    score_record_widths,
)
from tallyworks.uploads.files import (
    split_by_size,
    decode_files,
    file_key,
    file_size,
    map_blocks,
    spread,
    read_upload_lines,
)
from tallyworks.uploads.utf16 import transcode_to_utf8

_RECORD_SCHEMA = (
    "encoding string, delimiter string, quote string, escape string, column_count int,"
    " record_no bigint, fields array<string>, badly_quoted boolean"
)

register_module_by_value(__name__)


def _sniff_block(_: dict, data: bytes) -> Iterator[tuple]:
    dialect_indices = [
        DIALECT_CANDIDATES.index(dialect[1:])
        for dialect in plausible_dialects("", data.decode("latin-1"))
    ]
    decodable = [
        decoded(data, encoding) is not None for encoding in ("utf-8", "cp1252")
    ]
    yield data.startswith(UTF16_BOMS), *decodable, dialect_indices, zlib.crc32(data)


def _detect_encodings(lines: DataFrame) -> DataFrame:
    """Return each file's ``encoding`` (null if it isn't text), content ``digest`` and candidate dialect indices."""
    schema = "is_utf16 boolean, is_utf8 boolean, is_cp1252 boolean, plausible array<int>, checksum bigint"
    encoding_expr = """
        CASE WHEN min_by(is_utf16, block) THEN 'utf-16'
             WHEN bool_and(is_utf8) THEN 'utf-8'
             WHEN bool_and(is_cp1252) THEN 'cp1252'
        END AS encoding"""
    candidates_expr = "array_distinct(flatten(collect_set(plausible))) AS plausible"
    aggregations = map(
        expr,
        [
            encoding_expr,
            candidates_expr,
            "bit_xor(xxhash64(block, checksum)) AS digest",
        ],
    )
    return map_blocks(lines, _sniff_block, schema).groupBy("file").agg(*aggregations)


def _parse_record_continuation(lines: list[str], dialect: Dialect) -> Record:
    """Parse the remainder of a record, assuming that ``lines`` starts inside a quoted field."""
    return next(iter_records_lenient([dialect.quote + lines[0], *lines[1:]], dialect))


def _score_lines(lines: list[str], dialect: Dialect, start: int) -> tuple:
    """From line ``start``, return the scores before the first open record, its field count so far, and the remaining scores."""
    records = list(iter_records_lenient(lines, dialect, start))
    first_open = next(
        (index for index, record in enumerate(records) if record.is_open), len(records)
    )
    leading_scores, trailing_scores = (
        [(width, count, float(scores[width])) for width, count in width_counts.items()]
        for width_counts, scores in (
            score_record_widths(part, dialect)
            for part in (records[:first_open], records[first_open:])
        )
    )
    if not trailing_scores:
        return leading_scores, None, trailing_scores
    closed_record = next(
        iter_records_lenient(
            [*lines[records[first_open].stop - 1 :], dialect.quote], dialect
        )
    )
    return leading_scores, len(closed_record.fields), trailing_scores


def _compute_state_transitions(block: dict, data: bytes) -> Iterator[tuple]:
    """Yield the block's scores per dialect, and whether it properly ``closes`` an open quote (null if it stays open)."""
    lines = split_lines(data.decode(block["encoding"]))
    for dialect_index in block["plausible"]:
        dialect = Dialect(block["encoding"], *DIALECT_CANDIDATES[dialect_index])
        outside_scores = _score_lines(lines, dialect, 0)
        if (
            dialect.quote is None
            or (
                remainder := _parse_record_continuation(
                    [*lines, dialect.quote], dialect
                )
            ).is_bad
        ):
            yield dialect_index, dialect.quote is not None, False, 0, outside_scores, None
        else:
            closes = remainder.stop <= len(lines) or None
            yield dialect_index, True, closes, len(
                remainder.fields
            ) - 1, outside_scores, _score_lines(lines, dialect, remainder.stop)


def _resolve_block_states(lines: DataFrame, encodings: DataFrame) -> DataFrame:
    """Per dialect, resolve each block's quote states, scores (``reading``) and first record's starting block (``origin``)."""
    scores_type = "array<struct<width: int, count: bigint, merit: double>>"
    result_type = (
        f"struct<before: {scores_type}, open_fields: int, past: {scores_type}>"
    )
    base_schema = "punctuation int, is_quoted boolean, closes boolean, added_fields int"
    lookahead_window = (
        Window.partitionBy("file")
        .orderBy(desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    open_quotes_expr = "array(outside.open_fields IS NOT NULL, inside.open_fields IS NOT NULL OR closes IS NULL)"
    transitions = (
        map_blocks(
            join_metadata(lines, encodings),
            _compute_state_transitions,
            f"{base_schema}, outside {result_type}, inside {result_type}",
        )
        .withColumn("file", struct("file", "punctuation"))
        .withColumn(
            "closed_later",
            coalesce(last("closes", True).over(lookahead_window), lit(False)),
        )
        .withColumn(
            "exits",
            expr(f"transform({open_quotes_expr}, is_open -> is_open AND closed_later)"),
        )
    )
    origin = last(expr("IF(begins_inside AND closes IS NULL, NULL, block)"), True).over(
        block_window(last=-1)
    )
    block_cols = [
        origin.alias("origin"),
        expr("IF(begins_inside, inside, outside) AS reading"),
        "added_fields",
    ]
    return resolve_quote_states(transitions).select(
        "file.*", "is_quoted", "block", "begins_inside", "ends_inside", *block_cols
    )


def _select_best_dialects(states: DataFrame) -> DataFrame:
    """Return each file's best dialect index (``punctuation``) and ``column_count``, ranked as in ``split_unknown``."""
    group_keys = ["file", "punctuation", "is_quoted"]
    block_scores = states.selectExpr(
        *group_keys,
        "inline(IF(ends_inside, reading.before, reading.before || reading.past))",
    )
    fragment_widths = [
        states.filter("ends_inside").selectExpr(
            *group_keys, "block AS origin", "reading.open_fields AS width"
        ),
        states.filter("begins_inside").selectExpr(
            *group_keys, "origin", "added_fields AS width"
        ),
    ]
    cross_block = (
        union_by_name(fragment_widths)
        .dropna()
        .groupBy(*group_keys, "origin")
        .agg(F.sum("width").cast("int").alias("width"))
    )
    ranking_key = "struct(usual.width > 1, usual.merit / records, is_quoted, usual.width, -punctuation)"
    return (
        union_by_name(
            [
                block_scores,
                cross_block.selectExpr(
                    *group_keys, "width", "1L AS count", "1D AS merit"
                ),
            ]
        )
        .groupBy(*group_keys, "width")
        .agg(F.sum("count").alias("count"), F.round(F.sum("merit"), 3).alias("merit"))
        .groupBy(*group_keys)
        .agg(
            expr("max(struct(count, width, merit)) AS usual"),
            F.sum("count").alias("records"),
        )
        .groupBy("file")
        .agg(
            expr(
                f"max_by(struct(punctuation, usual.width AS column_count), {ranking_key}) AS best"
            )
        )
        .select("file", "best.*")
    )


def _split_block(block: dict, data: bytes) -> Iterator[tuple]:
    """Yield a block's complete records and cross-block record fragments, keyed by the block where each record starts."""
    dialect = Dialect(block["encoding"], *DIALECT_CANDIDATES[block["punctuation"]])
    lines = split_lines(data.decode(dialect.encoding))
    start = 0
    if block["begins_inside"]:
        start = (
            len(lines)
            if (remainder := _parse_record_continuation(lines, dialect)).is_open
            else remainder.stop
        )
        yield block["origin"], None, None, None, "".join(lines[:start])
    for index, record in enumerate(iter_records_lenient(lines, dialect, start)):
        if record.is_open and block["ends_inside"]:
            yield block["block"], index, None, None, "".join(lines[record.stop - 1 :])
            return
        yield block["block"], index, record.fields, record.is_bad, None


def _merge_fragments(
    fragments: list[str], first_place: int, punctuation: int
) -> Iterator[tuple]:
    records = iter_records_lenient(
        split_lines("".join(fragments)), Dialect("", *DIALECT_CANDIDATES[punctuation])
    )
    return (
        (index, record.fields, record.is_bad)
        for index, record in enumerate(records, first_place)
    )


def _parse_numbered_records(lines: DataFrame, states: DataFrame) -> DataFrame:
    """Parse blocks with known encoding, dialect and quote states, and number their records using a prefix sum."""
    record_schema = "place bigint, fields array<string>, badly_quoted boolean"
    schema = f"origin bigint, {record_schema}, fragment string"
    parsed = materialize(map_blocks(join_metadata(lines, states), _split_block, schema))
    sorted_fragments = expr(
        "sort_array(collect_list(struct(block, fragment))).fragment AS fragments"
    )
    cross_block = (
        parsed.filter("fields IS NULL")
        .groupBy("file", "origin")
        .agg(sorted_fragments, F.max("place").alias("first"))
    )
    with_dialect = cross_block.join(
        states.selectExpr("file", "block AS origin", "punctuation"), ["file", "origin"]
    )
    merged = materialize(
        decode_files(
            with_dialect,
            _merge_fragments,
            record_schema,
            inputs=("fragments", "first", "punctuation"),
        )
    )

    records = parsed.filter("fields IS NOT NULL").select(merged.columns).union(merged)
    record_offset = zeroifnull(F.sum("count").over(block_window(last=-1))).alias(
        "earlier"
    )
    record_counts = records.groupBy("file", col("origin").alias("block")).count()
    offsets = materialize(
        record_counts.select("file", col("block").alias("origin"), record_offset)
    )
    with_offsets = lookup_join(records, offsets, ["file", "origin"])
    return with_offsets.selectExpr(
        "file", "earlier + place + 1 AS record_no", "fields", "badly_quoted"
    )


def _split_in_blocks(
    files: DataFrame, keys: list[str], lines: DataFrame, encodings: DataFrame
) -> DataFrame:
    states = materialize(_resolve_block_states(lines, encodings.dropna()))
    detected_formats = encodings.drop("plausible").join(
        _select_best_dialects(states), "file", "left"
    )
    dialect_options = zip(
        ("delimiter", "quote", "escape"), map(list, zip(*DIALECT_CANDIDATES))
    )
    dialect_cols = {
        name: get(lit(values), "punctuation") for name, values in dialect_options
    }
    metadata = materialize(
        files.select(file_key(files), *keys)
        .join(detected_formats, "file")
        .withColumns(dialect_cols)
    )
    selected_states = states.join(
        metadata.select("file", "punctuation", "encoding"), ["file", "punctuation"]
    )
    records = _parse_numbered_records(
        lines, materialize(selected_states.drop("reading"))
    )
    return union_by_name(
        [lookup_join(records, metadata, "file"), metadata.filter("punctuation IS NULL")]
    ).drop("file", "punctuation")


def _split_utf16(
    files: DataFrame, keys: list[str], lines: DataFrame, utf16_files: DataFrame
) -> DataFrame:
    sizes = materialize(
        files.select(file_key(files), file_size(files).alias("size")).join(
            utf16_files, "file", "semi"
        )
    )
    transcoded = materialize(transcode_to_utf8(lines, sizes))
    records = _split_in_blocks(
        files, keys, transcoded, materialize(_detect_encodings(transcoded))
    )
    return records.replace("utf-8", "utf-16", "encoding")


def _split_whole_files(files: DataFrame, keys: list[str]) -> DataFrame:
    with_digest = files.select(*keys, xxhash64("content").alias("digest"), "content")
    return decode_files(spread(with_digest, files), split_unknown, _RECORD_SCHEMA)


def split_unknown_files(files: DataFrame, keys: list[str]) -> DataFrame:
    """Parse files into ``delimited.split_unknown`` rows, adding each file's ``keys`` and content ``digest``."""
    small_files, large_files = split_by_size(files)
    if large_files.isEmpty():
        return _split_whole_files(small_files, keys)
    lines = read_upload_lines(large_files)
    encodings = materialize(_detect_encodings(lines))
    is_utf16 = col("encoding").eqNullSafe("utf-16")
    results = [_split_whole_files(small_files, keys)]
    if not (non_utf16_files := encodings.filter(~is_utf16)).isEmpty():
        results.append(_split_in_blocks(large_files, keys, lines, non_utf16_files))
    if not (utf16_files := encodings.filter(is_utf16)).isEmpty():
        results.append(_split_utf16(large_files, keys, lines, utf16_files))
    return union_by_name(results)
