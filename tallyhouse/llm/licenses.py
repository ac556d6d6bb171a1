"""Rule-based license detection using only built-in Spark SQL functions.

Each text's words are intersected with the rule keywords, and only rules whose keyword is present
are evaluated. Matches are converted to word intervals. A match is suppressed by an overlapping
match of higher priority, or by one of equal priority that contains it. All processing is per row,
so there is no shuffle and no Python runs on the executors.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import document_text, with_struct_fields
from tallyhouse.llm.license_rules import RULES, Priority, Rule

# Literal phrases that are always reported and never suppressed by other rules.
BASE_RULES = (
    Rule("mit", Priority.NAME, "license", "mit license"),
    Rule("apache", Priority.NAME, "license", "apache license"),
    Rule("gpl", Priority.NAME, "license", "general public license"),
)

# All ASCII characters except digits and lowercase letters.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_TYPE = (
    "array<struct<label string, priority int, keyword string, regex string, rank int>>"
)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add license detections and summary columns to each document.

    ``detections`` lists the unsuppressed matches with their zero-based first and last word indices.
    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` hold the count, minimum start
    index, maximum start index and labels of the ``BASE_RULES`` matches. ``labels`` also includes
    the detection labels; both label columns are deduplicated, sorted and comma-separated.
    ``score`` is the highest matched priority divided by the maximum ``Priority``. If two matches
    have the same interval and priority, the earlier rule wins.

    Null and empty texts have no words, no labels, null positions and score 0. Long texts are not
    truncated, duplicate rows are preserved, and empty input returns an empty DataFrame. Other
    columns pass through, including nulls, unless overwritten by a result column.
    """
    keywords = _large_literal(
        sorted({rule.keyword for rule in (*rules, *BASE_RULES)}), "array<string>"
    )

    def scan_words(words: Column) -> Column:
        def apply_rules(matched_keywords: Column) -> Column:
            return _let(
                F.when(F.size(matched_keywords) > 0, F.array_join(words, " ")),
                lambda text: _let(
                    F.struct(
                        _find_matches(BASE_RULES, matched_keywords, text).alias("base"),
                        _let(
                            _find_matches(rules, matched_keywords, text),
                            _drop_suppressed_matches,
                        ).alias("detections"),
                    ),
                    lambda matches: _summarize_detections(
                        words, matches["base"], matches["detections"]
                    ),
                ),
            )

        return _let(F.array_intersect(words, keywords), apply_rules)

    lowercase_text = F.translate(document_text(), ascii_uppercase, ascii_lowercase)
    return with_struct_fields(
        docs,
        _let(
            F.array_remove(F.split(lowercase_text, _SEPARATOR_PATTERN), ""), scan_words
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` references it repeatedly or in a loop."""
    return F.transform(F.array(value), body)[0]


def _large_literal(value: list, data_type: str) -> Column:
    """Build a large literal from JSON in one call; the optimizer constant-folds the parsing."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _find_matches(rules: Sequence[Rule], keywords: Column, text: Column) -> Column:
    """Return matches in ``text`` for rules whose keyword is in ``keywords``, sorted by start."""
    rule_records = [
        {
            **rule._asdict(),
            "regex": f"(?<![^ ])(?:{rule.pattern})(?![^ ])",
            "rank": rank,
        }
        for rank, rule in enumerate(rules)
    ]
    matching_rules = F.filter(
        _large_literal(rule_records, _RULE_TYPE),
        lambda rule: F.array_contains(keywords, rule["keyword"])
        & F.rlike(text, rule["regex"]),
    )
    intervals = F.flatten(
        F.transform(matching_rules, lambda rule: _find_match_intervals(rule, text))
    )
    return F.when(F.size(keywords) > 0, F.sort_array(intervals)).otherwise(F.array())


def _find_match_intervals(rule: Column, text: Column) -> Column:
    """Return the word interval of each match of ``rule``.

    Match boundaries are marked with angle brackets, which never occur in normalized text.
    """

    def find_marker_indices(words: Column, marker: str) -> Column:
        return F.array_compact(
            F.transform(words, lambda w, i: F.when(w.contains(marker), i))
        )

    def build_interval(first_word: Column, last_word: Column) -> Column:
        fields = (rule[name].alias(name) for name in ("label", "priority", "rank"))
        return F.struct(
            first_word.alias("first_word"), last_word.alias("last_word"), *fields
        )

    return _let(
        F.split(F.regexp_replace(text, rule["regex"], F.lit("<$0>")), " "),
        lambda words: F.zip_with(
            find_marker_indices(words, "<"),
            find_marker_indices(words, ">"),
            build_interval,
        ),
    )


def _drop_suppressed_matches(matches: Column) -> Column:
    """Filter out matches that are suppressed by another match.

    Each rule has at most one match starting at a given word, so overlapping matches are at most
    (number of rules * longest match) positions apart in the sorted array. Searching only that
    radius keeps the cost linear in the number of matches.
    """
    max_match_length = F.array_max(
        F.transform(matches, lambda m: m["last_word"] - m["first_word"] + 1)
    )

    def filter_matches(radius: Column) -> Column:
        def is_unsuppressed(match: Column, index: Column) -> Column:
            neighbors = F.slice(
                matches, F.greatest(index - radius, F.lit(0)) + 1, 2 * radius + 1
            )
            return ~F.exists(neighbors, lambda other: _suppresses(other, match))

        return F.filter(matches, is_unsuppressed)

    return _let(
        max_match_length * F.size(F.array_distinct(matches["rank"])), filter_matches
    )


def _suppresses(other: Column, match: Column) -> Column:
    left_margin = match["first_word"] - other["first_word"]
    right_margin = other["last_word"] - match["last_word"]
    overlaps = (other["first_word"] <= match["last_word"]) & (
        match["first_word"] <= other["last_word"]
    )
    contains = (F.least(left_margin, right_margin) >= 0) & (
        (left_margin + right_margin > 0) | (other["rank"] < match["rank"])
    )
    return F.when(other["priority"] == match["priority"], contains).otherwise(
        overlaps & (other["priority"] > match["priority"])
    )


def _summarize_detections(
    words: Column, base_matches: Column, detections: Column
) -> Column:
    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    max_priority = F.array_max(
        F.concat(base_matches["priority"], detections["priority"])
    )
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).cast("long").alias("first_word"),
        F.array_max(base_matches["first_word"]).cast("long").alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(F.concat(base_matches["label"], detections["label"])).alias(
            "labels"
        ),
        (F.coalesce(max_priority, F.lit(0)) / int(max(Priority))).alias("score"),
        detections.alias("detections"),
    )
