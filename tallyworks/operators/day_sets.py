"""Bitmap aggregation of distinct event days per key, which avoids shuffling one row per day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, sort_array, struct


def collect_day_sets(
    df: DataFrame, keys: Sequence[str], date_col: str, **conditions: str
) -> DataFrame:
    """Collect, per key and named SQL condition, the distinct days that have a matching row.

    Each set is an ascending array of epoch days. Days are shuffled as 64-bit bitmaps, so a key's shuffle size is
    bounded by its date range, regardless of its row count.
    """
    epoch_day = f"unix_date({date_col})"
    bitmaps = (
        df.filter(f"{date_col} IS NOT NULL")
        .groupBy(*keys, expr(f"{epoch_day} & -64 AS start"))
        .agg(
            *(
                expr(f"bit_or(IF({condition}, 1L << ({epoch_day} & 63), 0)) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )
    by_key = bitmaps.groupBy(*keys).agg(
        sort_array(collect_list(struct("start", *conditions))).alias("blocks")
    )

    def decode_bitmaps(name: str) -> str:
        days = f"filter(sequence(block.start, block.start + 63), day -> getbit(block.{name}, day & 63) = 1)"
        return f"flatten(transform(filter(blocks, block -> block.{name} <> 0), block -> {days})) AS {name}"

    return by_key.selectExpr(*keys, *map(decode_bitmaps, conditions))
