"""Tests for license detection against brute-force phrase search and on reworded notices."""

import math
import random
import re
from collections import Counter
from functools import cache
from itertools import compress

import pyarrow as pa
import pytest
from pyspark.sql.functions import inline

from tallyworks.llm import duckdb_sql, queries
from tallyworks.llm.license_templates import (
    SPDX_TEMPLATE,
    NOTICE_TEMPLATES,
    PHRASE_TEMPLATES,
    LicenseTemplate,
)
from tallyworks.llm.licenses import LicenseIndex, scan_licenses
from tallyworks.llm.texts import hash_words
from tests.llm.corpus import DOCUMENTS, ODD_TEXTS, apply_random_edits, random_text
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    sql_rows,
    tuples,
    write_parquet,
)

MIT_GRANT = next(
    notice.text
    for notice in NOTICE_TEMPLATES
    if notice.label == "mit" and notice.key_phrases
)


@cache
def plain_words(text):
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text),
    )


def matches(index, texts):
    return index.matches(*hash_words(pa.array([text.lower() for text in texts])))


def detect_labels(*texts):
    return [
        {NOTICE_TEMPLATES[i].label for _, i, _ in hits}
        for hits in matches(LicenseIndex(NOTICE_TEMPLATES, 0.75), texts)
    ]


def test_base_phrases_match_sql_on_sample_documents(spark, medium_dir):
    findings_df = queries.license_findings(spark, medium_dir)
    assert_matches_sql(
        findings_df.drop("labels", "score"), duckdb_sql.BASE_LICENSE_PHRASES, medium_dir
    )
    actual = set(tuples(findings_df.selectExpr("base_labels", "labels", "score > 0")))
    expected_labels = {
        ("", "mit"),
        ("gpl", "gpl,gpl-3.0"),
        ("cc-by", "cc-by,cc-by-nc-4.0"),
    }
    assert actual >= {("", "", False), *((*labels, True) for labels in expected_labels)}


@pytest.mark.parametrize("size", [0, 1])
def test_base_phrases_match_sql_on_edge_cases(spark, tmp_path, size):
    rng = random.Random(1)
    fragments = [
        "cc",
        "CC",
        "by",
        "cc by",
        "all rights",
        "reserved",
        "General_Public",
        "license",
        "licenſe",
        "é",
        "1",
    ]
    texts = [
        rng.choice([" ", "-", "\n", " "]).join(rng.choices(fragments, k=12))
        for _ in range(300)
    ]
    texts += [
        "all",
        "rights reserved",
        "cc",
        "by",
        "cc by " * 30_000 + "all rights reserved",
        *ODD_TEXTS,
    ]
    rows = [(doc_id, text, "clash") for doc_id, text in enumerate(texts * size)]
    write_parquet(tmp_path / "documents.parquet", f"{DOCUMENTS}, n_words string", rows)
    findings_df = queries.license_findings(spark, str(tmp_path))
    assert_matches_sql(
        findings_df.drop("labels", "score"), duckdb_sql.BASE_LICENSE_PHRASES, tmp_path
    )


def test_each_notice_matches_only_its_own_license():
    rng = random.Random(2)
    detected = detect_labels(
        *(
            f"{random_text(rng, 9)} {notice.text} {random_text(rng, 9)}"
            for notice in NOTICE_TEMPLATES
        )
    )
    assert all(
        {notice.label} <= labels <= {notice.label, "bsd"}
        for notice, labels in zip(NOTICE_TEMPLATES, detected)
    )


def test_matching_tolerates_rewording_but_requires_key_phrases_and_word_order():
    reworded = (
        MIT_GRANT.replace("any person", "anybody at all")
        .replace("sublicense, ", "")
        .replace(" ", "\n * ")
    )
    negated = MIT_GRANT.replace("is hereby granted", "is hereby not granted")
    scrambled = f"permission is hereby granted {' '.join(sorted(MIT_GRANT.split()))} without restriction"
    halves = MIT_GRANT[:120], MIT_GRANT[120:]
    assert detect_labels(reworded, negated, scrambled, *halves) == [
        {"mit"},
        set(),
        set(),
        set(),
        set(),
    ]


def sliding_search(text, templates):
    """Return the best match weight for each template found in the text, checking every offset."""
    words = plain_words(text)
    bodies = [plain_words(template.text) for template in templates]
    doc_freqs = Counter(word for body in bodies for word in set(body))
    best_weights = {}

    def occurs_between(phrase, first, last):
        return any(
            words[i : i + len(phrase)] == phrase for i in range(max(first, 0), last + 1)
        )

    for template_id, (template, body) in enumerate(zip(templates, bodies)):
        slack, min_coverage = (
            (2 + len(body) // 10, 0.75) if template.key_phrases else (0, 1)
        )
        key_phrases = list(map(plain_words, template.key_phrases or [template.text]))
        weights = [math.log(1 + len(templates) / doc_freqs[word]) for word in body]
        for start in (
            range(-len(body), len(words) + slack)
            if set(sum(key_phrases, [])) <= set(words)
            else ()
        ):
            match_mask = [
                occurs_between([word], start + i - slack, start + i + slack)
                for i, word in enumerate(body)
            ]
            weight, end = sum(compress(weights, match_mask)), start + len(body)
            has_key_phrases = all(
                occurs_between(phrase, start - slack, end - len(phrase) + slack)
                for phrase in key_phrases
            )
            is_excluded = any(
                occurs_between(phrase, start - len(phrase) + 1, end - 1)
                for phrase in map(plain_words, template.excluded)
            )
            if (
                weight >= (min_coverage - 1e-9) * sum(weights)
                and has_key_phrases
                and not is_excluded
            ):
                best_weights[template_id] = max(
                    weight, best_weights.get(template_id, 0)
                )
    return best_weights


def test_rare_word_lookup_matches_sliding_search():
    rng = random.Random(3)
    bodies = [" ".join(rng.choices("abcdefghijklmnop", k=14)) for _ in range(6)]
    templates = [
        LicenseTemplate(str(i), f"{body} key", ("key",))
        for i, body in enumerate(bodies)
    ]
    texts = [
        apply_random_edits(rng, rng.choice(templates).text, rng.randrange(8))
        for _ in range(300)
    ]
    actual = [
        {match[1] for match in row}
        for row in matches(LicenseIndex(templates, 0.75), texts)
    ]
    assert (
        actual == [set(sliding_search(text, templates)) for text in texts]
        and 50 < sum(map(bool, actual)) < 300
    )


def test_labels_and_scores_match_sliding_search_on_sample_and_edited_texts(
    spark, small_dir, tmp_path
):
    rng = random.Random(4)
    templates = PHRASE_TEMPLATES + NOTICE_TEMPLATES
    texts = [
        text
        for (text,) in sql_rows(
            "SELECT text FROM documents WHERE text NOT ILIKE '%spdx%'", small_dir
        )
    ]
    template_texts = [
        template.text
        for template in templates
        if template != SPDX_TEMPLATE
        for _ in range(10 if template.key_phrases else 1)
    ]
    texts += [
        apply_random_edits(
            rng, " ".join(rng.choices(template_texts, k=3)), rng.randrange(6)
        )
        for _ in range(60)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        weights = {
            templates[template_id]: weight
            for template_id, weight in sliding_search(text, templates).items()
        }
        accepted = [
            template
            for template in weights
            if template.needs in {None, *(other.label for other in weights)}
        ]
        score = 1 - math.exp(
            -max((weights[template] for template in accepted), default=0) / 30
        )
        expected.append(
            (doc_id, ",".join(sorted({template.label for template in accepted})), score)
        )
    write_parquet(tmp_path / "documents.parquet", DOCUMENTS, enumerate(texts))
    assert_same_rows(
        queries.license_findings(spark, str(tmp_path)).select(
            "doc_id", "labels", "score"
        ),
        expected,
    )


def test_distinguishes_similar_licenses_and_scores_notices_above_mentions(
    spark, tmp_path
):
    expected = {
        "// SPDX-License-Identifier: Apache-2.0 OR GPL-2.0\nor else": "apache-2.0,gpl-2.0",
        "an SPDX license identifier is e.g. SPDX-License-Identifier: MIT-0.": "mit-0",
        "SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) AND Zlib */": "gpl-2.0,zlib",
        "The name of the Copyright Holder may not be used to endorse or promote products derived from this software"
        " without specific prior written permission.": "",
        "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2 ... the ordinary GNU General Public License, version 2": (
            "gpl,lgpl-2.0"
        ),
        "MOZILLA PUBLIC LICENSE Version 1.1": "mpl-1.1",
        "under the terms of the GNU Free Documentation License, Version 1.3": "gfdl-1.3",
        "CC BY-NC 3.0": "cc-by,cc-by-nc-3.0",
        "shared as CC BY-NC-ND": "cc-by,cc-by-nc-nd",
        "sent cc by mistake": "cc-by",
        MIT_GRANT: "mit",
    }
    write_parquet(tmp_path / "documents.parquet", DOCUMENTS, enumerate(expected))
    findings = (
        queries.license_findings(spark, str(tmp_path)).orderBy("doc_id").collect()
    )
    assert [row.labels for row in findings] == list(expected.values())
    assert (
        findings[-2].score < 0.15
        and findings[-1].score > 0.99
        and findings[0].score == 1
    )


def test_custom_templates_return_same_positions_for_duplicate_rows(spark):
    df = make_df(spark, DOCUMENTS, [(None, "No. No no resale!")] * 2)
    matches_df = df.select(
        inline(scan_licenses("text", [LicenseTemplate("closed", "no no")])["matches"])
    )
    assert (
        tuples(matches_df.drop("evidence"))
        == [(0, 0, "closed", 1), (1, 0, "closed", 1)] * 2
    )
