"""Find, slice and replace text spans using native Spark expressions.

A span is a struct with zero-based `start` (inclusive) and `end` (exclusive) offsets. All operations
run in near-linear time in the text length, regardless of the number of spans.
"""

import json
from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK_CHARS = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it for many elements."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nested_literal(value: object, data_type: str) -> Column:
    """Build a single literal column from nested lists and dictionaries."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of `values` in log2(n) passes (Hillis-Steele)."""

    def scan_step(items: Column, stride: Column) -> Column:
        return F.transform(
            items,
            lambda item, i: F.when(i < stride, item).otherwise(
                combine(items[i - stride], item)
            ),
        )

    def scan(items: Column) -> Column:
        last_level = F.log2(F.greatest(F.size(items) - 1, F.lit(1)) + 0.5).cast("int")
        strides = F.transform(
            F.sequence(F.lit(0), last_level), lambda k: F.pow(2, k).cast("int")
        )
        return F.aggregate(strides, items, scan_step)

    return let(values, scan)


def find_matches(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = F.length
) -> Column:
    """Return the leftmost non-overlapping matches of `pattern` as spans with their `value`.

    `pattern` must not match the empty string. Offsets are in the units returned by `length_fn`,
    which are code points by default.
    """

    def make_span(value: Column, end: Column) -> Column:
        start = end - length_fn(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        offset_deltas = F.zip_with(
            gaps, values, lambda gap, value: length_fn(gap) + length_fn(value)
        )
        spans = F.zip_with(values, prefix_scan(offset_deltas, add), make_span)
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, pattern, 0), locate_matches)


def prefix_max_ends(spans: Column) -> Column:
    """Return the running maximum of `end`, with a leading 0, for spans sorted by `start`.

    Element i covers the spans before span i, and the last element covers all spans.
    """
    return F.concat(F.array(F.lit(0)), prefix_scan(spans["end"], F.greatest))


def chunk_text(text: Column) -> Column:
    """Split `text` into chunks for `slice_chunks`; `substring` would rescan it from the start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)


def slice_chunks(chunks: Column, start: Column, end: Column) -> Column:
    """Return the code points in [`start`, `end`) of a text split by `chunk_text`."""
    first, last = ((offset / _CHUNK_CHARS).cast("int") for offset in (start, end))
    covering_text = F.array_join(F.slice(chunks, first + 1, last - first + 1), "")
    return F.substr(covering_text, start % _CHUNK_CHARS + 1, end - start)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with its `replacement`. `spans` must be sorted by `start`.

    Overlapping spans are merged and use the first span's replacement.
    """

    def rewrite(chunks: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            gap = slice_chunks(chunks, max_ends[i], span["start"])
            return F.when(
                span["start"] >= max_ends[i], F.concat(gap, span["replacement"])
            )

        tail = slice_chunks(chunks, F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    rewritten = let(
        chunk_text(text),
        lambda chunks: let(
            prefix_max_ends(spans), lambda max_ends: rewrite(chunks, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, rewritten).otherwise(text)


def make_finding(
    match: Column, rank: Column, kind: Column, replacement: Column
) -> Column:
    """Build a span to be replaced. Findings sort by `start`, then by the `rank` of their `kind`."""
    return F.struct(
        match["start"].alias("start"),
        rank.alias("rank"),
        match["end"].alias("end"),
        kind.alias("kind"),
        replacement.alias("replacement"),
    )
