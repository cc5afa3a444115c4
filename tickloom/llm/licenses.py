"""License detection with prioritised signature rules, using built-in Spark expressions and no shuffle.

A keyword prefilter lets most texts skip the rules' regular expressions. In the remaining texts, each word is
prefixed with its index. Every match then includes its own position, so a single pass per rule locates all
occurrences.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    arrays_overlap,
    coalesce,
    concat,
    exists,
    flatten,
    from_json,
    greatest,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from tickloom.llm.groups import with_struct_fields
from tickloom.llm.license_rules import RULES, Rule
from tickloom.llm.text import sanitize_text

UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
POSITION_MARKER_PATTERN = r"(?:<\d+>)"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add `n_words`, all `detections`, and the sorted `licenses` and maximum confidence `score` of unsuppressed ones.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A detection has the
    zero-based indices of its `first` and `last` word, its `rule` as an index into `rules`, and a `label`. It is
    `suppressed` by an overlapping detection of higher priority, or by one of equal priority that contains it;
    for identical spans the earlier rule takes precedence. A null or empty text has no detections and scores 0.
    """
    words = regexp_extract_all(
        translate(sanitize_text(), UPPER_CASE, UPPER_CASE.lower()), lit(WORD_PATTERN), 0
    )

    def scan(words: Column) -> Column:
        return _let(
            _let(_match_rules(words, rules), _resolve_overlaps),
            lambda detections: _summarise_detections(words, detections),
        )

    return with_struct_fields(docs, _let(words, scan))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once, even if `body` uses it inside a higher-order function."""
    return transform(array(value), lambda bound: body(bound))[0]


def _match_rules(words: Column, rules: Sequence[Rule]) -> Column:
    """Apply the rules whose keywords occur in `words` and return their matches, sorted by start position."""
    keywords = split(
        lit(" ".join(sorted({keyword for rule in rules for keyword in rule.keywords}))),
        " ",
    )
    numbered_text = array_join(
        transform(words, lambda word, index: concat(lit("<"), index, lit(">"), word)),
        "",
    )

    def find_matches(matched_keywords: Column) -> Column:
        candidate_rules = F.filter(
            _rules_literal(rules),
            lambda rule: arrays_overlap(rule["keywords"], matched_keywords),
        )
        matches_per_rule = _let(
            numbered_text,
            lambda text: transform(candidate_rules, lambda rule: _matches(text, rule)),
        )
        return when(
            size(matched_keywords) > 0, sort_array(flatten(matches_per_rule))
        ).otherwise(array())

    return _let(array_intersect(words, keywords), find_matches)


def _rules_literal(rules: Sequence[Rule]) -> Column:
    """Encode the rules as a constant array of structs, with patterns that match whole words in numbered text."""
    rows = [
        rule._asdict()
        | {
            "rule": index,
            "pattern": f"{POSITION_MARKER_PATTERN}(?:{_to_numbered_pattern(rule.pattern)})(?![^<])",
        }
        for index, rule in enumerate(rules)
    ]
    rule_schema = "rule: int, label: string, keywords: array<string>, pattern: string, priority: int, confidence: double"
    return from_json(lit(json.dumps(rows)), f"array<struct<{rule_schema}>>")


def _to_numbered_pattern(pattern: str) -> str:
    return pattern.replace("_", "[^<]+").replace(" ", POSITION_MARKER_PATTERN)


def _matches(numbered_text: Column, rule: Column) -> Column:
    def to_detection(match: Column) -> Column:
        return struct(
            regexp_extract(match, r"^<(\d+)", 1).cast("long").alias("first"),
            regexp_extract(match, r"<(\d+)>[^<]*\z", 1).cast("long").alias("last"),
            *(
                rule[name].alias(name)
                for name in ("rule", "label", "priority", "confidence")
            ),
        )

    return transform(
        regexp_extract_all(numbered_text, rule["pattern"], 0), to_detection
    )


def _resolve_overlaps(detections: Column) -> Column:
    """Add a `suppressed` flag to each detection.

    Each rule starts at most one detection per word, so overlapping detections are close together in the sorted
    array. Checking only a bounded window keeps the cost linear for texts with many detections.
    """
    max_span = array_max(
        transform(
            detections, lambda detection: detection["last"] - detection["first"] + 1
        )
    )
    radius = (max_span * size(array_distinct(detections["rule"]))).cast("int")

    def flag_suppressed(radius: Column) -> Column:
        def with_flag(detection: Column, index: Column) -> Column:
            window = sequence(
                greatest(index - radius, lit(0)),
                least(index + radius, size(detections) - 1),
            )
            return detection.withField(
                "suppressed",
                exists(window, lambda i: _suppresses(detections[i], detection)),
            )

        return transform(detections, with_flag)

    return _let(radius, flag_suppressed)


def _suppresses(other: Column, detection: Column) -> Column:
    overlaps = (other["first"] <= detection["last"]) & (
        detection["first"] <= other["last"]
    )
    contains = (other["first"] <= detection["first"]) & (
        detection["last"] <= other["last"]
    )
    is_longer = other["last"] - other["first"] > detection["last"] - detection["first"]
    wins_tie = contains & (is_longer | (other["rule"] < detection["rule"]))
    return overlaps & (other["priority"] > detection["priority"]) | wins_tie & (
        other["priority"] == detection["priority"]
    )


def _summarise_detections(words: Column, detections: Column) -> Column:
    valid_detections = F.filter(
        detections,
        lambda detection: ~detection["suppressed"] & detection["label"].isNotNull(),
    )
    return struct(
        size(words).cast("long").alias("n_words"),
        detections.alias("detections"),
        sort_array(array_distinct(valid_detections["label"])).alias("licenses"),
        coalesce(array_max(valid_detections["confidence"]), lit(0.0)).alias("score"),
    )
