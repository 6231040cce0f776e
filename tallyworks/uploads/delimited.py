"""Parse a file's in-memory bytes into records. Spark's CSV reader can only do this for files on storage."""

import codecs
import csv
import io
import re
import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from inspect import GEN_CLOSED, getgeneratorstate
from itertools import product
from typing import NamedTuple

from tallyworks.session import register_module_by_value

DELIMITERS = ",;\t|"
QUOTES = "\"'"
UTF16_BOMS = (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)

# Candidate (delimiter, quote, escape) combinations. Ties go to the earlier entry.
DIALECT_CANDIDATES = [
    (delimiter, *quoting)
    for delimiter in DELIMITERS
    for quoting in [*product(QUOTES, (None, "\\")), (None, None)]
]

EMPTY_FILE = "empty file"
NOT_UTF8 = "not UTF-8"
BAD_QUOTING = "bad quoting"

_NUMBER = re.compile(r"[+-]?[\d.,]+")
_MIXED_FIELD_PENALTY = 0.75

register_module_by_value(__name__)


class Dialect(NamedTuple):
    """A file's encoding and CSV options. Without an ``escape`` character, quotes inside a quoted field are doubled."""

    encoding: str = "utf-8-sig"
    delimiter: str = ","
    quote: str | None = '"'
    escape: str | None = None


class Record(NamedTuple):
    """A record ending before line ``stop``. ``is_bad`` marks malformed quoting, ``is_open`` an unterminated quote."""

    fields: list[str]
    stop: int
    is_bad: bool = False
    is_open: bool = False


def _reader(lines: Iterable[str], dialect: Dialect) -> Iterator[list[str]]:
    csv.field_size_limit(sys.maxsize)
    quoting = csv.QUOTE_MINIMAL if dialect.quote else csv.QUOTE_NONE
    _, delimiter, quote, escape = dialect
    return csv.reader(
        lines,
        delimiter=delimiter,
        quotechar=quote,
        escapechar=escape,
        quoting=quoting,
        strict=True,
    )


def iter_records(content: bytes, dialect: Dialect) -> Iterator[list[str]]:
    """Iterate over a file's records, skipping empty lines. Raises on decoding errors and malformed quoting."""
    return filter(
        None,
        _reader(
            io.TextIOWrapper(
                io.BytesIO(content), encoding=dialect.encoding, newline=""
            ),
            dialect,
        ),
    )


def split_csv(
    content: bytes,
) -> Iterator[tuple[int, list[str] | None, list[str] | None, str | None]]:
    """Yield ``(record_no, header, fields, problem)`` for each record of a standard CSV file. The header is record 0.

    A file that can't be fully parsed yields only an error row, which prevents partial loads.
    """
    try:
        error = None if sum(1 for _ in iter_records(content, Dialect())) else EMPTY_FILE
    except UnicodeError:
        error = NOT_UTF8
    except csv.Error:
        error = BAD_QUOTING
    if error:
        yield 0, None, None, error
        return
    records = iter_records(content, Dialect())
    header = next(records)
    yield 0, header, None, None
    for record_no, fields in enumerate(records, start=1):
        yield record_no, header, fields, None


def decoded(content: bytes, encoding: str) -> str | None:
    """Decode ``content``, returning None if decoding fails or the text contains NUL characters."""
    try:
        text = content.decode(encoding)
    except UnicodeError:
        return None
    return None if "\0" in text else text


def plausible_dialects(encoding: str, text: str) -> Iterator[Dialect]:
    """Yield dialects for the comma and each delimiter in ``text``, unquoted and with each quote that opens a field."""
    for delimiter in [char for char in DELIMITERS if char == "," or char in text]:
        for quote in QUOTES:
            if re.search(f"(?:^|[{delimiter}\r\n]){quote}", text):
                yield Dialect(encoding, delimiter, quote)
                if f"\\{quote}" in text:
                    yield Dialect(encoding, delimiter, quote, "\\")
        yield Dialect(encoding, delimiter, None)


def split_lines(text: str) -> list[str]:
    return io.StringIO(text, newline="").readlines()


def iter_records_lenient(
    lines: list[str], dialect: Dialect, start: int = 0
) -> Iterator[Record]:
    """Yield records from line ``start``. On a quoting error, split the record's first line ignoring quotes and resume."""
    while start < len(lines):
        remaining_lines = (lines[i] for i in range(start, len(lines)))
        reader = _reader(remaining_lines, dialect)
        stop = start
        try:
            for fields in reader:
                stop = start + reader.line_num
                if fields:
                    yield Record(fields, stop)
            return
        except csv.Error:
            start, reached_eof = (
                stop + 1,
                getgeneratorstate(remaining_lines) == GEN_CLOSED,
            )
            yield Record(
                lines[stop].rstrip("\r\n").split(dialect.delimiter),
                start,
                True,
                reached_eof,
            )


def _is_quoted(field: str) -> bool:
    return len(field) > 1 and field[0] == field[-1] and field[0] in QUOTES


def score_record_widths(
    records: Iterable[Record], dialect: Dialect
) -> tuple[Counter[int], Counter[int]]:
    """Return record counts and total parse quality scores for a dialect, both keyed by field count.

    A record scores zero if its quoting is malformed or an unquoted dialect leaves a field wrapped in quotes. Otherwise
    it is penalized for the share of fields that contain another delimiter, excluding decimal commas.
    """
    other_delimiters = re.compile(f"[{DELIMITERS.replace(dialect.delimiter, '')}]")
    suspect_chars = (
        other_delimiters
        if dialect.quote
        else re.compile(f"{other_delimiters.pattern}|[{QUOTES}]")
    )
    width_counts, width_scores = Counter(), Counter()
    for fields, _, is_malformed, _ in records:
        width_counts[len(fields)] += 1
        if is_malformed:
            continue
        if not suspect_chars.search("".join(fields)):
            width_scores[len(fields)] += 1
        elif dialect.quote or not any(map(_is_quoted, fields)):
            mixed_count = sum(
                1
                for field in filter(other_delimiters.search, fields)
                if not _NUMBER.fullmatch(field)
            )
            width_scores[len(fields)] += 1 - _MIXED_FIELD_PENALTY * mixed_count / len(
                fields
            )
    return width_counts, width_scores


def _score_dialect(lines: list[str], dialect: Dialect) -> tuple[bool, float, bool, int]:
    """Return a sort key for how well a dialect parses a file. Its last element is the most common field count.

    Prefers dialects that produce multiple columns, then consistent, high-scoring records. Ties favor quoted dialects.
    """
    width_counts, width_scores = score_record_widths(
        iter_records_lenient(lines, dialect), dialect
    )
    _, width = max(
        ((count, width) for width, count in width_counts.items()), default=(0, 0)
    )
    return (
        width > 1,
        width_scores[width] / max(width_counts.total(), 1),
        dialect.quote is not None,
        width,
    )


def split_unknown(content: bytes) -> Iterator[tuple]:
    """Detect a file's dialect and yield ``(*dialect, width, record_no, fields, badly_quoted)`` for each record.

    An empty file yields one row with only its encoding. A binary file yields one row of nulls.
    """
    encodings = (
        ("utf-16",) if content.startswith(UTF16_BOMS) else ("utf-8-sig", "cp1252")
    )
    decode_attempts = ((encoding, decoded(content, encoding)) for encoding in encodings)
    encoding, text = next(
        (attempt for attempt in decode_attempts if attempt[1] is not None), (None, "")
    )
    encoding = encoding and encoding.removesuffix("-sig")
    if not text.strip("\r\n"):
        yield encoding, *[None] * 7
        return
    lines = split_lines(text)
    scores = {
        dialect: _score_dialect(lines, dialect)
        for dialect in plausible_dialects(encoding, text)
    }
    dialect = max(scores, key=scores.get)
    *_, width = scores[dialect]
    for record_no, record in enumerate(iter_records_lenient(lines, dialect), start=1):
        yield *dialect, width, record_no, record.fields, record.is_bad
