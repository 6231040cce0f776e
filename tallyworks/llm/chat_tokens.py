"""Tokenize rendered dialogues and convert their loss spans to token-level loss masks."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tallyworks.llm.arrays import lengths_to_offsets, concat_ranges
from tallyworks.llm.library_encoder import LibraryEncoder
from tallyworks.llm.texts import decode_utf8, share


def tokenize_with_loss_mask(
    spark: SparkSession,
    text: Column | str,
    loss_spans: Column | str,
    encoder: LibraryEncoder,
) -> Column:
    """Return a struct of token ``ids`` and a ``mask`` that is true for tokens inside ``loss_spans``.

    Spans must be in ascending order. The text is encoded one segment at a time, so no token crosses a span boundary.
    Null text is treated as empty, and null spans produce an all-false mask.
    """
    broadcast_encoder = share(spark, encoder)

    @arrow_udf("struct<ids: array<int>, mask: array<boolean>>")
    def encode(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        segments, segment_counts = [], []
        for full_text, spans in zip(
            decode_utf8(texts).fill_null("").to_pylist(), span_lists.to_pylist()
        ):
            boundaries = [
                0,
                *(span[field] for span in spans or () for field in ("start", "end")),
                len(full_text),
            ]
            segments += [full_text[start:end] for start, end in pairwise(boundaries)]
            segment_counts.append(len(boundaries) - 1)
        encoded = broadcast_encoder.value.encode(pa.array(segments, pa.string()))
        is_target = (
            concat_ranges(
                np.zeros(len(segment_counts), np.int64), np.array(segment_counts)
            )
            % 2
            == 1
        )
        mask = np.repeat(is_target, encoded.value_lengths())
        offsets = encoded.offsets.take(lengths_to_offsets(segment_counts))
        columns = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (encoded.values, mask)
        ]
        return pa.StructArray.from_arrays(columns, ["ids", "mask"])

    return encode(text, loss_spans)
