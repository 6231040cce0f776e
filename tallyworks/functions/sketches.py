"""Fixed-size sketches that approximate a set of distinct values."""

from pyspark.sql import Column
from pyspark.sql.functions import theta_sketch_agg, when, xxhash64

# A sketch with 2**14 entries is exact up to that many distinct values, and typically within 1% above that.
SKETCH_LOG_SIZE = 14


def theta_sketch(value: Column) -> Column:
    """Aggregate non-null values into a theta sketch that is independent of row order and duplicates.

    Values are hashed first because the sketch supports few input types and ignores empty strings.
    """
    return theta_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_LOG_SIZE)
