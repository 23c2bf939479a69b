"""Licence detection using prioritized signature rules, in one pass and without a shuffle.

Words are runs of digits, ASCII letters and non-ASCII characters, with A to Z lowercased, so
punctuation, comment markers and line breaks are ignored. A keyword pre-filter ensures that only
rules whose keyword appears in the text are run. Overlaps are then resolved: a match nested in
another is dropped, so that "lesser general public license" isn't also reported as the GPL, and when
two matches partially overlap or have the same span, the lower-priority one is dropped.

Null text is treated as empty, with no words and no detections. Every input row produces one output
row, regardless of its `doc_id`. Empty input produces an empty result.
"""

from collections import defaultdict
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlight.llm.corpus import select_texts
from firstlight.llm.license_rules import RULES, LicenseRule
from firstlight.llm.spans import nested_literal, find_matches, let, prefix_max_ends

_WORD_CHARACTERS = r"a-z0-9\x{80}-\x{10FFFF}"
_RULE_SCHEMA = "struct<rank: int, label: string, pattern: string, confidence: double>"


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Return (`doc_id`, `n_words`, `matches`, `detections`) for each (`doc_id`, `text`) row.

    `matches` holds all rule matches, and `detections` those left after overlap resolution. Each has
    `start` and `end` word offsets, and its rule's `label`, `confidence` and `rank` in `rules`.
    Earlier rules take priority.
    """
    rules_by_keyword = defaultdict(list)
    for rank, rule in enumerate(rules):
        entry = {
            "label": rule.label,
            "pattern": rule.pattern,
            "confidence": rule.confidence,
        }
        rules_by_keyword[rule.keyword].append({"rank": rank, **entry})
    rule_lookup = nested_literal(
        rules_by_keyword, f"map<string, array<{_RULE_SCHEMA}>>"
    )

    def run_rules(keywords: Column) -> Column:
        candidate_rules = F.flatten(
            F.transform(keywords, lambda keyword: rule_lookup[keyword])
        )
        matches_per_rule = let(
            _normalize_word_separators(F.col("text")),
            lambda text: F.transform(
                candidate_rules, lambda r: _find_rule_matches(text, r)
            ),
        )
        return F.when(
            F.size(keywords) > 0, F.sort_array(F.flatten(matches_per_rule))
        ).otherwise(F.array())

    # Lowercasing all letters is much faster than only A to Z, and preserves word boundaries and
    # keywords. Exact normalization therefore runs only on texts that pass the keyword pre-filter.
    words = F.regexp_extract_all(F.lower("text"), F.lit(f"[{_WORD_CHARACTERS}]++"), 0)
    keywords = F.array_distinct(
        F.filter("words", lambda word: word.isin(*rules_by_keyword))
    )
    return (
        select_texts(docs)
        .withColumn("words", words)
        .select("doc_id", F.size("words").cast("long"), let(keywords, run_rules))
        .toDF("doc_id", "n_words", "matches")
        .withColumn(
            "detections", let(_drop_nested_matches(F.col("matches")), _resolve_overlaps)
        )
    )


def _normalize_word_separators(text: Column) -> Column:
    """Lowercase A to Z and delimit words with single spaces, including one at each end."""
    lowercased = F.concat(
        F.lit(" "), F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(" ")
    )
    return F.regexp_replace(lowercased, f"[^{_WORD_CHARACTERS}]++", " ")


def _find_rule_matches(normalized_text: Column, rule: Column) -> Column:
    """Return a rule's matches as structs that sort by start, then longest first, then priority."""

    def count_words(segment: Column) -> Column:
        return F.regexp_count(segment, F.lit(" "))

    def build_match_struct(match: Column) -> Column:
        return F.struct(
            match["start"].alias("start"),
            (match["start"] - match["end"]).alias("brevity"),
            rule["rank"].alias("rank"),
            match["end"].alias("end"),
            rule["label"].alias("label"),
            rule["confidence"].alias("confidence"),
        )

    return F.transform(
        find_matches(normalized_text, rule["pattern"], count_words), build_match_struct
    )


def _drop_nested_matches(matches: Column) -> Column:
    return let(
        prefix_max_ends(matches),
        lambda max_ends: F.filter(matches, lambda match, i: match["end"] > max_ends[i]),
    )


def _resolve_overlaps(outermost: Column) -> Column:
    """Drop matches that overlap a higher-priority match.

    Starts and ends in `outermost` are strictly increasing, so a match of n words can only overlap
    matches within n array positions of it.
    """

    def should_keep(match: Column, i: Column) -> Column:
        length = match["end"] - match["start"]
        neighbors = F.slice(
            outermost, F.greatest(i + 1 - length, F.lit(1)), 2 * length + 1
        )
        return ~F.exists(
            neighbors,
            lambda other: (other["rank"] < match["rank"])
            & (other["start"] < match["end"])
            & (other["end"] > match["start"]),
        )

    return F.filter(outermost, should_keep)
