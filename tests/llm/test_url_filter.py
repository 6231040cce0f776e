"""Tests for URL rule matching against reference SQL, and for path template inference on small sites."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tallyworks.llm import duckdb_sql, queries
from tallyworks.llm.url_filter import (
    TemplatePolicy,
    match_longest_rule,
    evaluate_on_holdout,
    classify_urls,
    with_labels,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    by_key,
    make_df,
    plan_of,
    tuples,
    write_parquet,
)

# All URLs in this file are synthetic test data.
ODD_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "https://org",
    "https://org/",
    "HTTP://WWW.Example.ORG/ES/1",
    "http://a.example.org/es/?x=http://b.com/de/",
    "http://notexample.org/es/",
    "http://example.org/en/12#/en/2",
    "http://example.org/en/2",
    "http://example.org:80/es/",
    "http://İ.COM/de/\nx",
    "http://x.com?/de/",
    "http://xcom/de/",
    "http://x.net" + "/deep" * 5000,
]


def select_rule_verdicts(verdicts_df):
    return verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict) AS verdict"
    )


def test_rules_match_sql_on_sample_data_without_python_udfs(spark, medium_dir):
    verdicts_df = queries.url_verdicts(spark, medium_dir)
    assert_matches_sql(
        select_rule_verdicts(verdicts_df), duckdb_sql.URL_RULINGS, medium_dir
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", plan_of(verdicts_df)
    )


@pytest.mark.parametrize("urls", [[], ODD_URLS * 2])
def test_rules_match_sql_on_edge_cases(spark, tmp_path, urls):
    write_parquet(
        tmp_path / "pages.parquet", "page_id bigint, url string", enumerate(urls)
    )
    verdicts_df = queries.url_verdicts(spark, str(tmp_path))
    assert_matches_sql(
        select_rule_verdicts(verdicts_df), duckdb_sql.URL_RULINGS, tmp_path
    )
    assert verdicts_df.where("verdict IS NULL OR purity IS NULL").isEmpty()


def test_templates_generalise_paths_merge_siblings_and_block_bad_urls(wide_spark):
    names = ["ann", "bob", "cy", "di", "ed", "flo"]
    labelled_urls = [(f"a.net/user/{name}/shop", True) for name in names] + [
        (f"a.net/user/{n}/blog", False) for n in names
    ]
    labelled_urls += [
        (f"a.net/{section}/{n}", True)
        for section in ("deals", "offers")
        for n in range(3)
    ]
    labelled_urls += [(f"a.net/news/{n}.html", n % 50 == 0) for n in range(300)]
    labelled_urls += [(f"a.net/forum/{n}", n % 6 == 0) for n in range(300)]
    labelled_urls += [("b.net/deals/1", True)] * 4
    expected = {
        "a.net/user/gus/shop": ("/user/*/shop", "block"),
        "a.net/user/hal/blog": ("/user/*/blog", "allow"),
        "a.net/offers/77/": ("/<alike4>/<n>", "block"),
        "a.net/news/999.html?x": ("/news/<n>.html", "allow"),
        "a.net/news/0a1b2c3d-4e5f-6a7b/*/c/d": (r"/news/<id>/\*/c/d", "allow"),
        "b.net/deals/2": ("/deals/<n>", "allow"),
        "c.net/x": ("/x", "block"),
    }
    rows = [
        (f"http://{url}", is_bad, "clash", 1)
        for url, is_bad in [*labelled_urls, *dict.fromkeys(expected).items()]
    ]
    pages_df = make_df(
        wide_spark, "url string, bad boolean, verdict string, shape int", rows
    )
    verdicts_df = classify_urls(pages_df, {"c.net/": "block"}, col("bad"))
    assert verdicts_df.columns == [
        "url",
        "bad",
        "shape",
        "host",
        "path",
        "rule",
        "verdict",
        "template",
        "purity",
    ]

    actual = tuples(verdicts_df, "url", "bad", "template", "verdict")
    assert len(actual) == len(rows)
    assert {
        url.removeprefix("http://"): tuple(rest)
        for url, is_bad, *rest in actual
        if is_bad is None
    } == expected
    assert (
        by_key(verdicts_df.where("bad IS NULL"), "url", "purity")[
            "http://a.net/offers/77/"
        ]
        == 7 / 8
    )


def reference_sibling_names(labels_by_segment, policy):
    """Map mergeable sibling path segments to template placeholders, based on their pages' labels."""
    groups, placeholders = defaultdict(list), {}
    for segment, labels in labels_by_segment.items():
        known_labels = [label for label in labels if label is not None]
        if len(labels) < policy.min_pages:
            groups["*"].append((segment, known_labels))
        elif len(known_labels) >= policy.min_labels:
            groups[
                min(
                    sum(known_labels) * policy.purity_bands // len(known_labels),
                    policy.purity_bands - 1,
                )
            ].append((segment, known_labels))
    if len(rare_segments := groups.pop("*", [])) >= policy.min_variants:
        placeholders |= {segment: "*" for segment, _ in rare_segments}
    for band, members in groups.items():
        for segment, segment_labels in members if len(members) > 1 else ():
            sibling_labels = [
                label
                for sibling, labels in members
                if sibling != segment
                for label in labels
            ]
            pooled_rate = sum(segment_labels + sibling_labels) / len(
                segment_labels + sibling_labels
            )
            variance = (
                pooled_rate
                * (1 - pooled_rate)
                * (1 / len(segment_labels) + 1 / len(sibling_labels))
            )
            if (
                sum(segment_labels) / len(segment_labels)
                - sum(sibling_labels) / len(sibling_labels)
            ) ** 2 <= policy.max_z**2 * variance:
                placeholders[segment] = f"<alike{band}>"
    return placeholders


def reference_tree(pages, policy, template=""):
    """Recursively compute (url, template, purity) for pages given as (url, remaining segments, label)."""
    known_labels = [
        label for _, segments, label in pages if not segments and label is not None
    ]
    purity = (sum(known_labels) + policy.smoothing) / (
        len(known_labels) + 2 * policy.smoothing
    )
    results = []
    labels_by_segment = defaultdict(list)
    children = defaultdict(list)
    for _, segments, label in (page for page in pages if page[1]):
        labels_by_segment[segments[0]].append(label)
    placeholders = reference_sibling_names(labels_by_segment, policy)
    for url, segments, label in pages:
        if segments:
            children[placeholders.get(segments[0], segments[0])].append(
                (url, segments[1:], label)
            )
        else:
            results.append((url, template, purity))
    return results + [
        row
        for name, child_pages in children.items()
        for row in reference_tree(child_pages, policy, f"{template}/{name}")
    ]


def assert_matches_reference_trees(spark, labelled_urls):
    pages_by_host = defaultdict(list)
    for url, label in labelled_urls:
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        pages_by_host[host.lower()].append(
            (url, re.findall("[^/]+", re.sub("[0-9]+", "<n>", path)), label)
        )
    expected = [
        row
        for pages in pages_by_host.values()
        for row in reference_tree(pages, TemplatePolicy())
    ]
    verdicts_df = classify_urls(
        make_df(spark, "url string, bad boolean", labelled_urls), {}, col("bad")
    )
    assert_same_rows(verdicts_df.select("url", "template", "purity"), expected)
    return {template for _, template, _ in expected}


def test_templates_match_reference_tree_on_random_sites(spark):
    rng, labelled_urls = random.Random(1), []
    for _ in range(3000):
        rare_segments = [
            "".join(rng.choices("ghijkl", k=3)) for _ in range(rng.randrange(6))
        ]
        path = [rng.choice([*"uvwx7", segment]) for segment in rare_segments]
        is_bad = rng.random() < (0.9 if "u" in path else 0.15 if "v" in path else 0.03)
        labelled_urls.append(
            (
                f"http://{rng.choice('aab')}.net/{'/'.join(path)}",
                rng.choice([is_bad] * 3 + [None]),
            )
        )
    templates = assert_matches_reference_trees(spark, labelled_urls)
    assert any(len(re.findall(r"\*|<alike", template)) >= 4 for template in templates)


def test_templates_match_reference_tree_on_sample_data(spark, medium_dir):
    urls = tuples(
        spark.read.parquet(f"{medium_dir}/pages.parquet").where("url LIKE '%://%'"),
        "url",
    )
    assert (
        len(
            assert_matches_reference_trees(
                spark, [(url, "/de/" in url or "/es/" in url) for (url,) in urls]
            )
        )
        > 5
    )


def test_blocks_bad_pages_under_deeply_nested_prefix(spark):
    prefix = "http://a.net" + "/deep" * 300
    rows = [
        (f"{prefix}/{section}/{i}", section == "junk")
        for section in ("junk", "news")
        for i in range(50)
    ]
    verdicts_df = classify_urls(
        make_df(spark, "url string, bad boolean", rows), {}, col("bad")
    )
    assert set(tuples(verdicts_df, "bad", "verdict")) == {
        (True, "block"),
        (False, "allow"),
    }


def test_templates_learned_from_reviews_generalise_to_holdout_urls(spark):
    rng, reviews = random.Random(2), []
    for site in range(20):
        bad_section = rng.choice(sections := ["news", "shop", "tags", "user"])
        for i, section in enumerate(rng.choices(sections, k=400)):
            reviews.append(
                (
                    f"http://site{site}.net/{section}/{i}",
                    (section == bad_section) != (rng.random() < 0.02),
                )
            )
    pages_df = make_df(
        spark, "url string, is_bad string", [(url, "clash") for url, _ in reviews]
    )
    conflicting_review = (reviews[0][0], not reviews[0][1])
    labelled_df = with_labels(
        pages_df,
        make_df(
            spark,
            "url string, is_bad boolean",
            [*reviews[::2], reviews[2], conflicting_review],
        ),
    )
    assert (labelled_df.count(), labelled_df.where("is_bad IS NOT NULL").count()) == (
        8000,
        3999,
    )
    ((holdout_size, precision, recall),) = tuples(evaluate_on_holdout(labelled_df))
    assert 700 < holdout_size < 900 and precision > 0.95 and recall > 0.9


def test_longest_rule_match_breaks_ties_by_host_length(spark):
    rules = {"net/abcd": "allow", "a.net/ab": "block"}
    result_df = spark.range(1).select(
        match_longest_rule(lit("http://a.net/abcde"), rules)
    )
    assert tuples(result_df) == [(("a.net/ab", "block"),)]
