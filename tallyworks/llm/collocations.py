"""Collocation mining: find phrases whose parts rarely occur separately, such as names, terms and boilerplate."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    expr,
    floor,
    lit,
    log2,
    size,
    struct,
)

from tallyworks.llm.phrase_graph import PhraseGraph, TaskSizing, build_graph
from tallyworks.operators.joins import lookup_join, union_by_name
from tallyworks.operators.ordering import with_running_sums
from tallyworks.session import temporary_settings
from tallyworks.sources.scratch import materialize

_SCORE_MAGNITUDE_BUCKETS = (1_000_000).bit_length()
_COUNTING_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "6m"}


@dataclass(frozen=True)
class CollocationPolicy:
    """Thresholds for candidate phrases, which have 2 to ``max_words`` words and occur at least ``min_count`` times.

    A candidate is dropped as a fragment if a longer candidate containing it accounts for at least
    ``fragment_percent`` percent of its occurrences.
    """

    max_words: int = 3
    min_count: int = 10
    fragment_percent: int = 50


def association_score(joint: str, left: str, right: str) -> Column:
    """Compute ``floor(1000000 * joint^2 / (left * right))``, exact for counts of up to 16 digits."""
    joint, left, right = (
        f"CAST({count_col} AS DECIMAL(16, 0))" for count_col in (joint, left, right)
    )
    return expr(f"({joint} * {joint} * 1000000) DIV ({left} * {right})")


def _candidates(graph: PhraseGraph, fragment_percent: int) -> DataFrame:
    """Return the candidate phrases that are not fragments of a longer phrase.

    Checking one-word extensions is sufficient, because longer extensions cannot be more frequent.
    """
    phrases = union_by_name([graph.edges(), graph.nodes.filter("size >= 2")])
    subphrases = "array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size))"
    cover_counts = phrases.filter("size > 2").selectExpr(
        "lang", f"explode({subphrases}) AS phrase", "count AS cover"
    )
    by_phrase = union_by_name([graph.nodes.filter("size >= 2"), cover_counts]).groupBy(
        "lang", "phrase"
    )
    phrase_stats = by_phrase.agg(
        *(F.max(name).alias(name) for name in ("size", "count", "cover"))
    )
    standalone = phrase_stats.filter(
        f"cover IS NULL OR 100 * cover < {fragment_percent} * count"
    )
    return union_by_name(
        [
            graph.edges(),
            standalone.selectExpr(
                "lang", "phrase", "size", "count", "size AS path_words"
            ),
        ]
    )


def score_phrases(
    graph: PhraseGraph, fragment_percent: int = CollocationPolicy.fragment_percent
) -> DataFrame:
    """Score each candidate by its lowest-scoring split point, breaking ties by the earliest split."""
    splits = _candidates(graph, fragment_percent).selectExpr(
        "*", "explode(sequence(1, size - 1)) AS cut"
    )
    parts = "array(substring_index(phrase, ' ', cut), substring_index(phrase, ' ', cut - size))"
    sides = splits.selectExpr(
        "lang",
        "phrase",
        "count AS a",
        "path_words",
        "cut",
        f"posexplode({parts}) AS (side, part)",
    )
    part_counts = graph.nodes.selectExpr("lang", "phrase AS part", "count")
    return (
        lookup_join(sides, part_counts, ["lang", "part"], store_rows=True)
        .repartition("lang", "phrase")
        .groupBy("lang", "phrase", "a", "path_words", "cut")
        .agg(
            expr("max(IF(side = 0, count, NULL)) AS l"),
            expr("max(IF(side = 1, count, NULL)) AS r"),
        )
        .groupBy("lang", "phrase", "a", "path_words")
        .agg(
            F.min(
                struct(association_score("a", "l", "r").alias("score"), "cut", "l", "r")
            ).alias("weakest")
        )
        .select(
            "lang",
            "phrase",
            "a",
            "weakest.l",
            "weakest.r",
            "weakest.score",
            "weakest.cut",
            "path_words",
        )
    )


def _top_k_per_language(scored: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` phrases per language with their ``rank``, without shuffling a whole language to one task.

    A log-scale histogram of the scores prunes phrases that cannot qualify. The rest are ranked in parallel across
    range partitions.
    """
    bucketed = materialize(scored.withColumn("grade", floor(log2(col("score") + 1))))
    cumulative_counts = [
        count_if(col("grade") >= bucket)
        for bucket in range(1, _SCORE_MAGNITUDE_BUCKETS)
    ]
    cutoff = size(
        F.filter(array(*cumulative_counts), lambda count: count >= top)
    ).alias("lowest")
    candidates = lookup_join(
        bucketed, materialize(bucketed.groupBy("lang").agg(cutoff)), "lang"
    ).filter("grade >= lowest")
    ranked = with_running_sums(
        candidates, [desc("score"), desc("a"), "phrase"], {"rank": lit(1)}, ["lang"]
    )
    return ranked.filter(col("rank") <= top)


def mine_collocations(
    documents: DataFrame,
    top: int,
    policy: CollocationPolicy = CollocationPolicy(),
    sizing: TaskSizing = TaskSizing(),
) -> DataFrame:
    """Return the ``top`` collocations per ``lang``, ranked by ``score``, then count, then ``phrase`` byte order.

    ``a`` is the frequency of the phrase, ``l`` of its first ``cut`` words and ``r`` of the remainder. ``n`` is the
    language's total word count. A score of one million means that neither part occurs without the other. For a
    maximum-length phrase, ``path_words`` is the length of the fixed word sequence it always appears in, so a high value
    indicates boilerplate. For shorter phrases it is the phrase length.

    Counts are exact, cover full texts of any length, and include overlapping occurrences and duplicate rows. Null and
    empty texts contribute no words, and a null language is treated as ``und``. Other columns are ignored. Empty input
    produces no rows, as does a language with no frequent phrases.
    """
    with temporary_settings(documents.sparkSession, _COUNTING_SETTINGS):
        graph = build_graph(documents, policy.max_words, policy.min_count, sizing)
    top_phrases = _top_k_per_language(
        score_phrases(graph, policy.fragment_percent), top
    )
    word_totals = materialize(
        graph.nodes.filter("size = 0").selectExpr("lang", "count AS n")
    )
    with_totals = lookup_join(top_phrases, word_totals, "lang", store_rows=True)
    return with_totals.select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score", "cut", "path_words"
    )
