"""Exact-size sampling that is independent of row order and partitioning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, log, pmod, struct, to_json, xxhash64

from tallyworks.functions.names import column

_HASH_STEPS = 2**52


def repeatable_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows without replacement, or all rows if there are fewer. Duplicates are sampled separately.

    Each row gets an exponentially distributed sort key from a hash, and the smallest keys are selected. Duplicates are
    counted instead of numbered: the gaps between the sorted keys of n copies are exponential with rates n, n - 1, ...
    (Rényi, 1953). So only the first ``size`` keys per distinct row are generated, as no more could be selected.
    """
    cols = [column(name) for name in df.columns]
    draws = (
        df.groupBy(*cols)
        .agg(count("*").alias("_copies"))
        .withColumn("_draw", expr(f"explode(sequence(1, least(_copies, {size:d})))"))
    )
    draw_hash = xxhash64(lit(seed), to_json(struct(*cols)), "_draw")
    uniform = (pmod(draw_hash, lit(_HASH_STEPS)) + 0.5) / _HASH_STEPS
    gap = -log(uniform) / expr("_copies - _draw + 1")
    running_window = (
        Window.partitionBy(*cols)
        .orderBy("_draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    keyed_draws = draws.withColumn("_wait", F.sum(gap).over(running_window))
    return keyed_draws.orderBy("_wait", *cols).limit(size).select(*cols)
