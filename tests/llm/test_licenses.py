"""Test the license scan against a plain Python reference that runs every rule on every text."""

import re
import string

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import make_doc, make_docs_df, edge_case_docs, read_table_rows
from tickloom.llm import queries
from tickloom.llm.license_rules import RULES, parse_rules
from tickloom.llm.licenses import scan_licenses

BASE_LABELS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_CASE)
    )


def reference_detections(text: str | None) -> list[tuple[int, int, int, bool]]:
    """Return (first word index, last word index, rule index, suppressed) per match, comparing all pairs with no prefilter."""
    normalized_text = " " + " ".join(reference_words(text))
    detections = sorted(
        (
            normalized_text.count(" ", 0, match.start()),
            normalized_text.count(" ", 0, match.end()) - 1,
            rule_index,
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(
            f" (?:{rule.pattern.replace('_', '[^ ]+')})(?![^ ])", normalized_text
        )
    )

    def suppresses(other: tuple, hit: tuple) -> bool:
        if RULES[other[2]].priority != RULES[hit[2]].priority:
            return (
                RULES[other[2]].priority > RULES[hit[2]].priority
                and other[0] <= hit[1]
                and hit[0] <= other[1]
            )
        return (
            other[2] < hit[2]
            if other[:2] == hit[:2]
            else other[0] <= hit[0] and hit[1] <= other[1]
        )

    return [
        (*hit, any(suppresses(other, hit) for other in detections))
        for hit in detections
    ]


def expand_pattern(pattern: str) -> list[str]:
    examples = []

    @settings(
        max_examples=6,
        derandomize=True,
        database=None,
        deadline=None,
        suppress_health_check=list(HealthCheck),
    )
    @given(st.from_regex(pattern.replace("_", "any"), fullmatch=True))
    def collect(example):
        examples.append(example)

    collect()
    return examples


def test_base_phrase_counts_and_positions_match_reference(spark, data_dir):
    expected = []
    for row in read_table_rows(data_dir):
        words = reference_words(row["text"])
        hits = [
            (end - phrase.count(" "), label)
            for end in (
                position for position, word in enumerate(words) if word == "license"
            )
            for phrase, label in BASE_LABELS.items()
            if words[max(0, end - phrase.count(" ")) : end + 1] == phrase.split()
        ]
        positions = [position for position, _ in hits]
        labels = ",".join(sorted({label for _, label in hits}))
        position_range = min(positions, default=None), max(positions, default=None)
        expected.append((row["doc_id"], len(words), len(hits), *position_range, labels))
    result = queries.license_scan(spark, data_dir).toArrow()
    assert_same_rows(result.drop_columns(["labels", "score"]), expected)
    assert {"mit", "cc-by-nc", "proprietary"} <= set(result["labels"].to_pylist())
    assert all(
        bool(row["labels"]) == (0 < row["score"] <= 1) for row in result.to_pylist()
    )


def test_prefilter_preserves_matches_for_every_rule(spark):
    texts = [", and ".join(expand_pattern(rule.pattern)) for rule in RULES]
    scanned = collect_rows(
        scan_licenses(make_docs_df(spark, [make_doc(*row) for row in enumerate(texts)]))
    )
    assert len(scanned) == len(RULES) > 250
    for row in scanned:
        actual = [
            (hit["first"], hit["last"], hit["rule"], hit["suppressed"])
            for hit in row["detections"]
        ]
        assert actual == reference_detections(row["text"]), row["text"]
        assert row["doc_id"] in [hit["rule"] for hit in row["detections"]]


def test_overlapping_detections_resolve_to_most_specific(spark):
    cases = {
        "GNU Lesser General Public License v2.1": ["lgpl"],
        "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
        "Creative Commons Attribution-NonCommercial 4.0": ["cc-by-nc"],
        "// SPDX-License-Identifier: MIT-0": ["mit-0"],
        "It is not released under the MIT License but under the\n * Apache  License, Version 2.0": [
            "apache"
        ],
        "Dual: GPLv3 or BSD-3-Clause. All rights reserved.": [
            "bsd",
            "gpl",
            "proprietary",
        ],
        "Submit license plates; a GPL-compatible hermit license; mit license; MİT license": [],
    }
    scanned = collect_rows(
        scan_licenses(make_docs_df(spark, [make_doc(0, text) for text in cases]))
    )
    assert {row["text"]: row["licenses"] for row in scanned} == cases


def test_custom_rules_resolve_partial_overlaps_by_priority(spark):
    rules = parse_rules("low b a b\ntwin b a b\nnext c b c", 1, 0.25) + parse_rules(
        "high d c d", 2, 0.75
    )
    scanned_df = scan_licenses(
        make_docs_df(spark, [make_doc(0, "a b c"), make_doc(1, "a b c d")]), rules
    )
    expected = [(0, ["low", "next"], 0.25), (1, ["high", "low"], 0.75)]
    assert_same_rows(scanned_df.select("doc_id", "licenses", "score"), expected)


@pytest.mark.parametrize(
    "rows",
    [[], [*edge_case_docs(), make_doc(8, "MIT License. " * 20_000)]],
    ids=["empty", "odd"],
)
def test_scan_handles_edge_cases_without_python_udf_or_shuffle(spark, rows):
    scanned_df = scan_licenses(make_docs_df(spark, rows).coalesce(2)).selectExpr(
        "doc_id", "n_words", "score", "key"
    )
    plan = scanned_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)
    expected = [
        (
            row["doc_id"],
            len(reference_words(row["text"])),
            0.8 * (row["doc_id"] == 8),
            "extra",
        )
        for row in rows
    ]
    assert_same_rows(scanned_df, expected)
