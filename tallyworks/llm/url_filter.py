"""Classify URLs by explicit allow/block rules and per-host path templates, using only built-in Spark functions."""

from collections.abc import Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract,
    regexp_replace,
    sha2,
    split,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from tallyworks.operators.joins import lookup_join, union_by_name
from tallyworks.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Keywords that indicate gambling, adult, pharmacy spam and advertising URLs.
SPAM_WORDS = (
    "ads",
    "adserver",
    "adult",
    "bet",
    "bets",
    "betting",
    "casino",
    "escort",
    "jackpot",
    "payday",
    "pills",
    "poker",
    "porn",
    "slots",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

_COUNT_COLUMNS = ("pages", "labelled", "bad")

# Pool ids for sibling branches with too few pages or too few labels. Purity bands use ids from 0 up.
_RARE, _UNKNOWN = -1, -2


@dataclass(frozen=True)
class TemplatePolicy:
    """Thresholds for generalizing a host's paths into templates and for blocking a template.

    Sibling segments with fewer than ``min_pages`` pages each collapse into a wildcard if there are at least
    ``min_variants`` of them. Other siblings with at least ``min_labels`` labels are bucketed into ``purity_bands`` by
    their fraction of bad pages, and are merged unless a two-proportion z-test against the rest of their band exceeds
    ``max_z``. A template is blocked if ``(bad + smoothing) / (labelled + 2 * smoothing)`` is at least ``min_purity``,
    which requires five or more bad pages with the defaults.
    """

    min_pages: int = 3
    min_variants: int = 4
    min_labels: int = 3
    purity_bands: int = 5
    max_z: float = 1.96
    smoothing: float = 1.0
    min_purity: float = 0.85


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``. Both are empty if there is no ``://``."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return translate(host, ascii_uppercase, ascii_lowercase), path


def match_longest_rule(url: Column, rules: Mapping[str, str]) -> Column:
    """Return a struct with the ``rule`` and ``verdict`` of the longest matching rule, or null if none matches.

    A rule such as ``example.org/news/`` matches URLs on that host or its subdomains that have the given path prefix.
    Ties are broken in favour of the rule with the longer host.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"A rule's verdict is {ALLOW} or {BLOCK}")
    host, path = parse_host_and_path(url)
    match_exprs = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule), len(rule.partition("/")[0])), reverse=True
    ):
        domain, slash, prefix = rule.partition("/")
        is_match = concat(lit("."), host).endswith(f".{domain}") & path.startswith(
            slash + prefix
        )
        match_exprs.append(
            when(
                is_match,
                struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict")),
            )
        )
    return coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )


def has_spam_word(url: Column) -> Column:
    """Flag URLs that contain a spam keyword, as a weak label for crawls without manual labels.

    Isolated false positives are harmless, because only high-purity templates are blocked.
    """
    return lower(url).rlike(f"(?<![a-z])({'|'.join(SPAM_WORDS)})(?![a-z])")


def _normalize_path_segments(path: Column) -> Column:
    """Split a path into segments, replacing numbers and long hexadecimal ids with placeholders."""
    escaped = regexp_replace(path, "[<*]", r"\\$0")
    normalized = regexp_replace(
        regexp_replace(escaped, "[0-9a-fA-F][0-9a-fA-F-]{15,}", "<id>"), "[0-9]+", "<n>"
    )
    return array_remove(split(normalized, "/"), "")


def _compute_node_id(segments: Column) -> Column:
    """Hash the host and path segments into a fixed-size id for a node at any depth of the host's path tree."""
    return unhex(sha2(concat_ws("/", "host", segments), 224))


def _sum_count_columns(output_prefix: str = "", input_prefix: str = "") -> list[Column]:
    return [
        F.sum(input_prefix + name).alias(output_prefix + name)
        for name in _COUNT_COLUMNS
    ]


def _find_first_merges(leaves_df: DataFrame, policy: TemplatePolicy) -> DataFrame:
    """Return the ``depth`` and ``name`` of the shallowest sibling merge on each leaf's path, if there is one.

    All depths from ``settled`` onward are evaluated in one pass. Only a merge closer to the root could change the
    result for a branch.
    """
    segments_df = leaves_df.select(
        "*", posexplode("template").alias("depth", "segment")
    ).filter("depth >= settled")
    parent_id = _compute_node_id(F.slice("template", lit(1), col("depth"))).alias(
        "parent"
    )
    segments_df = materialize(
        segments_df.select("leaf", "depth", parent_id, "segment", *_COUNT_COLUMNS)
    )
    pool_expr = f"""
        CASE WHEN branch_pages < {policy.min_pages} THEN {_RARE}
             WHEN branch_labelled < {max(policy.min_labels, 1)} THEN {_UNKNOWN}
             ELSE least(branch_bad * {policy.purity_bands} DIV branch_labelled, {policy.purity_bands - 1}) END"""
    branches_df = materialize(
        segments_df.groupBy("parent", "segment")
        .agg(*_sum_count_columns("branch_"))
        .withColumn("pool", expr(pool_expr))
    )
    pools_df = branches_df.groupBy("parent", "pool").agg(
        count("*").alias("siblings"), *_sum_count_columns("pool_", "branch_")
    )

    proportion_diff = "branch_bad / branch_labelled - (pool_bad - branch_bad) / (pool_labelled - branch_labelled)"
    variance = "pool_bad * (1 - pool_bad / pool_labelled) / branch_labelled / (pool_labelled - branch_labelled)"
    wildcard_expr = f"""
        CASE WHEN pool = {_RARE} AND siblings >= {policy.min_variants} THEN '*'
             WHEN pool < 0 OR siblings = 1 THEN NULL
             WHEN pow({proportion_diff}, 2) <= {policy.max_z**2}D * {variance} THEN concat('<alike', pool, '>')
        END AS name"""
    wildcards_df = (
        lookup_join(branches_df, pools_df, ["parent", "pool"])
        .selectExpr("parent", "segment", wildcard_expr)
        .filter("name IS NOT NULL")
    )
    merges_df = lookup_join(
        segments_df, materialize(wildcards_df), ["parent", "segment"]
    )
    return merges_df.groupBy("leaf").agg(F.min(struct("depth", "name")).alias("merge"))


def learn_templates(
    pages_df: DataFrame, is_bad: Column, policy: TemplatePolicy = TemplatePolicy()
) -> DataFrame:
    """Learn per-host path templates from all ``url`` values, to any depth. ``is_bad`` is null for unlabelled pages.

    The result has one row per ``host`` and normalized path (``shape``), with its ``template`` and that template's
    smoothed ``purity``. Pages are pre-aggregated by shape, so the cost of a skewed host depends on its distinct shapes
    rather than its page count. Each iteration processes only the paths merged in the previous one, so the iteration
    count depends on how deeply merges are nested.
    """
    host, path = parse_host_and_path(col("url"))
    shapes_df = pages_df.select(
        host.alias("host"),
        _normalize_path_segments(path).alias("shape"),
        is_bad.alias("is_bad"),
    )
    count_aggs = [
        count("*").alias("pages"),
        count("is_bad").alias("labelled"),
        count_if("is_bad").alias("bad"),
    ]
    leaves_df = shapes_df.groupBy("host", "shape").agg(*count_aggs)
    initial_columns = {
        "leaf": _compute_node_id(col("shape")),
        "template": col("shape"),
        "settled": lit(0),
    }
    active_df = materialize(leaves_df.withColumns(initial_columns))
    converged_dfs = [active_df.limit(0)]
    merged_template = expr(
        "transform(template, (segment, depth) -> IF(depth = merge.depth, merge.name, segment))"
    )
    while not active_df.isEmpty():
        with_merges_df = active_df.join(
            _find_first_merges(active_df, policy), "leaf", "left"
        )
        updates = {"template": merged_template, "settled": col("merge.depth") + 1}
        updated_df = materialize(with_merges_df.withColumns(updates).drop("merge"))
        converged_dfs.append(updated_df.filter("settled IS NULL"))
        active_df = updated_df.filter("settled IS NOT NULL")

    leaves_df = union_by_name(converged_dfs).withColumn(
        "template", concat_ws("/", lit(""), "template")
    )
    purity = (F.sum("bad") + policy.smoothing) / (
        F.sum("labelled") + 2 * policy.smoothing
    )
    templates_df = leaves_df.groupBy("host", "template").agg(purity.alias("purity"))
    return materialize(
        lookup_join(
            leaves_df.select("host", "shape", "template"),
            templates_df,
            ["host", "template"],
        )
    )


def classify_urls(
    pages_df: DataFrame,
    rules: Mapping[str, str],
    is_bad: Column,
    policy: TemplatePolicy = TemplatePolicy(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` columns for each row's ``url``.

    A matching rule determines the verdict. If none matches, the verdict is ``block`` when the template's purity is at
    least ``policy.min_purity``, and ``allow`` otherwise. Templates use rule verdicts as labels, falling back to
    ``is_bad`` where no rule matches.

    URLs that are null or lack ``://`` get an empty host and path, and share one template. Duplicate rows are counted
    and preserved. Existing columns with these six names are overwritten, and empty input gives empty output.
    """
    url = col("url")
    (host, path), rule_match = parse_host_and_path(url), match_longest_rule(url, rules)
    templates_df = learn_templates(
        pages_df, coalesce(rule_match["verdict"] == BLOCK, is_bad), policy
    )

    added_columns = ["host", "path", "rule", "verdict", "template", "purity"]
    url_columns = [
        host.alias("host"),
        path.alias("path"),
        _normalize_path_segments(path).alias("shape"),
    ]
    parsed_df = pages_df.drop(*added_columns).select(
        struct("*").alias("page"), *url_columns, rule_match.alias("ruling")
    )
    template_verdict = when(col("purity") >= policy.min_purity, BLOCK).otherwise(ALLOW)
    return (
        lookup_join(parsed_df, templates_df, ["host", "shape"], "left")
        .withColumns(
            {
                "rule": col("ruling.rule"),
                "verdict": coalesce("ruling.verdict", template_verdict),
            }
        )
        .select("page.*", *added_columns)
    )


def with_labels(pages_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Left join ``is_bad`` labels to pages on ``url``. Missing or conflicting labels become null."""
    resolved_labels_df = labels_df.groupBy("url").agg(
        expr("IF(min(is_bad) = max(is_bad), min(is_bad), NULL) AS is_bad")
    )
    return lookup_join(pages_df.drop("is_bad"), resolved_labels_df, "url", "left")


def evaluate_on_holdout(
    labelled_df: DataFrame,
    policy: TemplatePolicy = TemplatePolicy(),
    num_folds: int = 5,
) -> DataFrame:
    """Compute the ``precision`` and ``recall`` of blocking on a holdout of about ``1 / num_folds`` of labelled URLs.

    ``labelled_df`` is the output of ``with_labels``. A metric is null if its denominator is zero.
    """
    split_df = labelled_df.select(
        "url", "is_bad", (pmod(xxhash64("url"), lit(num_folds)) == 0).alias("held_out")
    )
    classified_df = classify_urls(
        split_df, {}, when(~col("held_out"), col("is_bad")), policy
    )
    true_positives = f"count_if(is_bad AND verdict = '{BLOCK}')"
    return classified_df.filter("held_out AND is_bad IS NOT NULL").selectExpr(
        "count(*) AS pages",
        f"try_divide({true_positives}, count_if(verdict = '{BLOCK}')) AS precision",
        f"try_divide({true_positives}, count_if(is_bad)) AS recall",
    )
