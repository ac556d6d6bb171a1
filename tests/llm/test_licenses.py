"""Tests for license scanning against brute-force rule matching and pairwise overlap resolution."""

import random
import re

from tallyhouse.llm import queries
from tallyhouse.llm.license_rules import RULES, Priority, Rule
from tallyhouse.llm.licenses import BASE_RULES, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    rows_by_doc_id,
    make_docs_df,
    lower_ascii,
    physical_plan,
)

# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
    "Licensed under the Apache License, Version 2.0": ["apache-2.0"],
    "GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License v3.0": ["agpl-3.0"],
    "General Public License as published by the Free Software Foundation; version 2": [
        "gpl-2.0"
    ],
    "Dual: GPLv3 or MPL-2.0": ["gpl-3.0", "mpl-2.0"],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nd/3.0/": ["cc-by-nd"],
    "Creative Commons Attribution-ShareAlike 4.0": ["cc-by-sa"],
    "Uses the 3-clause BSD license. Tous droits réservés.": [
        "bsd-3-clause",
        "all-rights-reserved",
    ],
    "Er kommt mit der Lizenz. Submit licenses; cc by mail.": [],
}


def matches(words, rules):
    text = " ".join(words)
    for rule_index, rule in enumerate(rules):
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", text):
            first_word, last_word = (
                text.count(" ", 0, offset) for offset in match.span()
            )
            yield first_word, last_word, rule.label, rule.priority, rule_index


def suppresses(other, match):
    if other[3] != match[3]:
        return other[3] > match[3] and other[0] <= match[1] and match[0] <= other[1]
    contains = other[0] <= match[0] and match[1] <= other[1]
    return contains and (other[:2] != match[:2] or other[4] < match[4])


def license_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def assert_base_columns(row, text):
    words = license_words(text)
    base_matches = list(matches(words, BASE_RULES))
    starts = [match[0] for match in base_matches]
    assert (row.n_words, row.n_base) == (len(words), len(base_matches))
    assert (row.first_word, row.last_word) == (
        min(starts, default=None),
        max(starts, default=None),
    )
    assert row.base_labels == ",".join(sorted({match[2] for match in base_matches}))


def test_detects_most_specific_license(spark):
    actual = scan_licenses(make_docs_df(spark, enumerate(NOTICES))).collect()
    assert {
        row.text: [match.label for match in row.detections] for row in actual
    } == NOTICES


def test_random_notice_combinations_match_brute_force_without_prefilter(spark):
    rng = random.Random(0)
    phrases = [
        *NOTICES,
        "mit",
        "MIT_license",
        "apache",
        "license",
        "general public",
        "émit",
        "3",
    ]
    phrases += [rule.pattern for rule in RULES]
    texts = [
        *EDGE_CASE_TEXTS,
        *phrases,
        *(" ".join(rng.choices(phrases, k=9)) for _ in range(60)),
    ]
    for row in scan_licenses(make_docs_df(spark, enumerate(texts))).collect():
        assert_base_columns(row, row.text)
        all_matches = sorted(matches(license_words(row.text), RULES))
        expected = [
            m
            for m in all_matches
            if not any(suppresses(other, m) for other in all_matches)
        ]
        assert row.detections == expected
        labels = {match[2] for match in expected} | set(
            filter(None, row.base_labels.split(","))
        )
        assert row.labels == ",".join(sorted(labels))
        assert (0 < row.score <= 1) if labels else row.score == 0


def test_breaks_ties_by_rule_order_and_always_keeps_base_labels(spark):
    rules = [Rule(label, Priority.TAG, "no", "no mit license") for label in ("z", "a")]
    assert (
        scan_licenses(make_docs_df(spark, [(1, "no MIT license")]), rules)
        .first()
        .labels
        == "mit,z"
    )


def test_handles_document_with_many_notices(spark):
    result_df = scan_licenses(make_docs_df(spark, [(1, "MIT License " * 50_000)]))
    summary = result_df.selectExpr("n_base", "last_word", "size(detections)").first()
    assert summary == (50_000, 99_998, 50_000)


def test_scans_sample_corpus_without_python_udfs_or_shuffle(
    spark, sample_dir, sample_texts
):
    report_df = queries.license_findings(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", physical_plan(report_df))
    actual = rows_by_doc_id(report_df)
    for doc_id, text in sample_texts.items():
        assert_base_columns(actual[doc_id], text)
