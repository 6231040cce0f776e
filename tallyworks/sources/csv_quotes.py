"""Vectorized detection of CSV record and field boundaries.

The only parser state at the start of a line is whether it is inside quotes, and only an odd-length run of quotes can
change it. At the start of a field, such a run toggles the state. Anywhere else it either closes a value or is a literal
quote, as in ``5" pipe``, and both cases reset the state to unquoted.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyworks.session import register_module_by_value

_IS_BREAK = np.isin(np.arange(256), list(b"\r\n"))
_IS_SEPARATOR = np.isin(np.arange(256), list(b",\r\n"))

register_module_by_value(__name__)


class QuoteScanResult(NamedTuple):
    """Record end offsets, the final quote state, and whether unexpected text follows any closing quote."""

    record_ends: np.ndarray
    ends_inside: bool
    misquoted: bool


class QuoteScanner:
    """Index of the quotes and line breaks in complete lines, which can be scanned from either initial quote state."""

    def __init__(self, lines: bytes | memoryview):
        # The last byte is a line break, so index -1 wraps around to act as a separator before the first byte.
        data = self._data = np.frombuffer(lines, np.uint8)
        quotes = self._quotes = np.flatnonzero(data == ord('"'))
        starts = quotes[data[quotes - 1] != ord('"')]
        stops = quotes[data[quotes + 1] != ord('"')] + 1
        self._starts = starts
        self._lengths = stops - starts
        is_odd_run = self._lengths % 2 == 1
        self._starts_field = _IS_SEPARATOR[data[starts - 1]]
        self._ends_field = _IS_SEPARATOR[data[stops]]
        self._flips, self._resets = (
            np.cumsum(is_odd_run & self._starts_field),
            is_odd_run & ~self._starts_field,
        )

        line_breaks = np.flatnonzero((data == ord("\n")) | (data == ord("\r")))
        self._line_ends = line_breaks[~_IS_BREAK[data[line_breaks - 1]]] + 1
        self._runs_before = np.searchsorted(starts, self._line_ends)

    def _inside(self, begins_inside: bool) -> np.ndarray:
        """Return whether the parser is inside quotes at the start and after each run of quotes."""
        flips_at_reset = np.maximum.accumulate(
            np.where(self._resets, self._flips, -int(begins_inside))
        )
        return np.append(begins_inside, (self._flips - flips_at_reset) % 2 == 1)

    def read(self, begins_inside: bool) -> QuoteScanResult:
        in_quotes = self._inside(begins_inside)
        is_closing = (in_quotes[:-1] | self._starts_field) & ~in_quotes[1:]
        record_ends = self._line_ends[~in_quotes[self._runs_before]]
        return QuoteScanResult(
            record_ends,
            bool(in_quotes[-1]),
            bool((is_closing & ~self._ends_field).any()),
        )

    def fields(self) -> pa.ListArray:
        """Return each record's fields as bytes, skipping empty lines. The input must consist of complete records.

        Removing separators and non-literal quotes leaves the values contiguous, matching Arrow's memory layout.
        """
        data = self._data
        in_quotes = self._inside(False)
        run_lengths = self._lengths
        candidates = np.flatnonzero(_IS_SEPARATOR[data])
        runs_before = np.searchsorted(self._starts, candidates)
        is_unquoted = ~in_quotes[runs_before]
        separators = candidates[is_unquoted]
        runs_before = runs_before[is_unquoted]

        is_opening = ~in_quotes[:-1] & self._starts_field
        quotes_to_strip = np.where(
            in_quotes[:-1] | is_opening,
            run_lengths - (run_lengths - is_opening) // 2,
            0,
        )
        is_text = np.ones(len(data), bool)
        is_text[separators] = False
        is_text[self._quotes] = self._quotes >= np.repeat(
            self._starts + quotes_to_strip, run_lengths
        )

        text_offsets = (
            separators
            - np.arange(len(separators))
            - np.append(0, np.cumsum(quotes_to_strip))[runs_before]
        )
        is_break = _IS_BREAK[data[separators]]
        ends_field = ~(is_break & _IS_BREAK[data[separators - 1]])
        field_offsets = np.append(0, text_offsets[ends_field]).astype(np.int32)
        buffers = [None, pa.py_buffer(field_offsets), pa.py_buffer(data[is_text])]
        values = pa.Array.from_buffers(pa.binary(), len(field_offsets) - 1, buffers)
        return pa.ListArray.from_arrays(
            np.append(0, np.flatnonzero(is_break[ends_field]) + 1), values
        )
