"""Tests for license detection using hand-written cases and a brute-force reference."""

import random
import re

from kerbflow.llm.license_signatures import SIGNATURES
from kerbflow.llm.licenses import find_signatures, scan_licenses
from tests.llm.brute_force import compute_base_findings, split_words
from tests.llm.samples import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    uses_python_udf,
)
from tests.rows import collect_sorted_tuples

BASE_COLUMNS = ("n_words", "n_base", "first_word", "last_word", "base_labels")

# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
    "Licensed under the Apache\nLicense, Version 2.0": ["apache-2.0"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU General Public License, version 3 or (at your option) any later": [
        "gpl-3.0-or-later"
    ],
    "the GNU Affero General Public Licence": ["agpl"],
    "CC BY-NC-SA 4.0, or the 3-Clause BSD License": ["cc-by-nc-sa", "bsd-3-clause"],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "This is not licensed under the MIT License. All rights reserved.": [
        "all-rights-reserved"
    ],
    "Tous droits réservés": ["all-rights-reserved"],
    "The Software shall be used for Good, not Evil.": ["json"],
    "Komm mit, der General hat ein permit license plate": [],
    "MİT license, mit license": [],
}


def detections_by_brute_force(text: str) -> list[tuple]:
    """Run every rule without the keyword prefilter and resolve overlapping matches pairwise."""
    normalised = " ".join(split_words(text)) + " "
    matches = [
        (
            normalised.count(" ", 0, match.start()),
            normalised.count(" ", 0, match.end()),
            rule,
            rule_id,
        )
        for rule_id, rule in enumerate(SIGNATURES)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern}) ", normalised)
    ]

    def suppresses(a: tuple, b: tuple) -> bool:
        if a[2].priority != b[2].priority:
            return a[2].priority > b[2].priority and a[0] < b[1] and b[0] < a[1]
        contains = a[0] <= b[0] and b[1] <= a[1]
        return contains and (a[:2] != b[:2] or a[3] < b[3])

    unsuppressed = [
        match
        for match in matches
        if not any(suppresses(other, match) for other in matches)
    ]
    return sorted(
        (start, end, rule.label, rule_id)
        for start, end, rule, rule_id in unsuppressed
        if rule.label
    )


def detections(spark, texts) -> list[list]:
    result_df = scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id")
    return [row.detections for row in result_df.collect()]


def test_every_rule_pattern_contains_its_keyword():
    assert len(SIGNATURES) > 200
    assert [rule for rule in SIGNATURES if rule.keyword not in rule.pattern] == []


def test_prefers_most_specific_detection(spark):
    labels = [
        [detection.label for detection in doc_detections]
        for doc_detections in detections(spark, NOTICES)
    ]
    assert dict(zip(NOTICES, labels, strict=True)) == NOTICES


def test_keyword_prefilter_and_overlap_resolution_match_brute_force(spark):
    rng = random.Random(8)
    fragments = [
        "unlike the",
        "compatible with",
        "or later",
        "mit",
        "license",
        "gpl 2",
        "cc by",
    ]
    parts = [*NOTICES, *fragments]
    texts = [" ".join(rng.choices(parts, k=rng.randint(1, 8))) for _ in range(150)]
    actual = [
        list(map(tuple, doc_detections)) for doc_detections in detections(spark, texts)
    ]
    assert actual == list(map(detections_by_brute_force, texts))


def test_retains_base_labels_for_suppressed_matches(spark):
    texts = [
        "GNU Lesser General Public License v2.1",
        "not licensed under the MIT license",
        "none",
    ]
    result_df = scan_licenses(documents(spark, enumerate(texts)))
    assert not uses_python_udf(result_df)
    assert collect_sorted_tuples(
        result_df, "doc_id", "base_labels", "labels", "score"
    ) == [
        (0, ["gpl"], ["gpl", "lgpl-2.1"], 0.9),
        (1, ["mit"], ["mit"], 0),
        (2, [], [], 0),
    ]


def test_handles_edge_case_rows(spark):
    repeated_notices = f"{prose(20_000, 1)} " + "MIT_license; apache-LICENSE | " * 2000
    rows = (
        make_edge_case_rows()
        + [(None, text) for text in NOTICES] * 2
        + [(30, repeated_notices)]
    )
    result_df = scan_licenses(
        documents(spark, rows, "words", "keyword", "label", "pos")
    )
    assert collect_sorted_tuples(result_df, "doc_id", *BASE_COLUMNS) == sort_rows(
        (doc_id, *compute_base_findings(text)) for doc_id, text in rows
    )


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_groups_duplicate_rows_by_input_partition(spark):
    docs = documents(spark, [(7, "no terms here")] * 90)
    assert collect_sorted_tuples(find_signatures(docs), "origin") == [(0,), (1,), (2,)]
    assert (
        collect_sorted_tuples(scan_licenses(docs), "doc_id", "n_words") == [(7, 3)] * 90
    )
