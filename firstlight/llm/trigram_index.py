"""An inverted trigram index that finds candidate texts for a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012): a pattern implies a
Boolean query over trigrams that every matching text satisfies. Patterns and texts are both
lowercased, and only printable ASCII characters (including the space) are used.
"""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from re import _parser as regex_syntax
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlight.llm.spans import let
from firstlight.storage.scratch import cut_lineage

# A subpattern that can match more strings than this is not tracked as an exact set.
_MAX_EXACT_STRINGS = 8
_MASK_BITS = 63


@dataclass(frozen=True)
class TrigramQuery:
    """An "AND" or "OR" over trigrams and subqueries. An empty "AND" matches any text."""

    operator: str
    operands: frozenset["str | TrigramQuery"]

    def trigrams(self) -> set[str]:
        trigram_sets = (
            {x} if isinstance(x, str) else x.trigrams() for x in self.operands
        )
        return set().union(*trigram_sets)

    def sql(self, predicates: Mapping[str, str]) -> str:
        """Render the query as a SQL condition, given a predicate for each trigram."""
        clauses = sorted(
            predicates[x] if isinstance(x, str) else x.sql(predicates)
            for x in self.operands
        )
        return "(" + (f" {self.operator} ".join(clauses) or "true") + ")"


MATCH_ALL = TrigramQuery("AND", frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build the trigram query implied by `pattern`, or `MATCH_ALL` if no trigram is required.

    The pattern must use only regex syntax that both Python and Java support.
    """
    return _as_query(_analyse_sequence(regex_syntax.parse(pattern)))


# Analysis result for a subpattern: the exact set of strings it matches, or else a trigram query.
_RegexInfo = frozenset[str] | TrigramQuery


def _combine_queries(operator: str, queries: Iterable[TrigramQuery]) -> TrigramQuery:
    operands = frozenset(queries)
    if operator == "OR" and MATCH_ALL in operands:
        return MATCH_ALL
    operands -= {MATCH_ALL}
    return (
        next(iter(operands)) if len(operands) == 1 else TrigramQuery(operator, operands)
    )


def _as_query(known: _RegexInfo) -> TrigramQuery:
    """Convert to a query, covering each string with the fewest trigrams to keep the index small."""
    if isinstance(known, TrigramQuery):
        return known

    def build_covering_query(text: str) -> TrigramQuery:
        starts = {*range(0, len(text) - 2, 3), len(text) - 3} if len(text) >= 3 else ()
        return TrigramQuery(
            "AND", frozenset(text[start : start + 3] for start in starts)
        )

    return _combine_queries("OR", map(build_covering_query, known))


def _analyse_sequence(nodes: Iterable[tuple]) -> _RegexInfo:
    segments, exact_strings = [], frozenset([""])
    for info in (_analyse_node(str(opcode), argument) for opcode, argument in nodes):
        if isinstance(info, TrigramQuery):
            segments, exact_strings = [*segments, exact_strings, info], frozenset([""])
        elif len(exact_strings) * len(info) > _MAX_EXACT_STRINGS:
            segments, exact_strings = [*segments, exact_strings], info
        else:
            exact_strings = frozenset(
                prefix + suffix for prefix in exact_strings for suffix in info
            )
    return (
        _combine_queries("AND", map(_as_query, [*segments, exact_strings]))
        if segments
        else exact_strings
    )


def _analyse_node(opcode: str, argument: object) -> _RegexInfo:
    match opcode, argument:
        case "LITERAL", code if 32 <= code < 127:
            return frozenset(chr(code).lower())
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return frozenset([""])
        case "SUBPATTERN", (*_, body):
            return _analyse_sequence(body)
        case "IN", members:
            return _analyse_alternation(
                [_analyse_node(str(member), value) for member, value in members]
            )
        case "BRANCH", (_, branches):
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in branches]
            )
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (0, 1, body):
            return _analyse_alternation([frozenset([""]), _analyse_sequence(body)])
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (min_repeats, _, body):
            return _as_query(_analyse_sequence(list(body) * min(min_repeats, 3)))
    return MATCH_ALL


def _analyse_alternation(branches: list[_RegexInfo]) -> _RegexInfo:
    if all(isinstance(branch, frozenset) for branch in branches):
        exact_strings = frozenset().union(*branches)
        if len(exact_strings) <= _MAX_EXACT_STRINGS:
            return exact_strings
    return _combine_queries("OR", map(_as_query, branches))


@dataclass(frozen=True)
class TrigramIndex:
    """Materialized `postings` (`trigram`, `text_hash`) for the indexed `trigrams`.

    Each file is sorted by trigram, so a search reads only the posting lists it needs. Texts with
    colliding hashes share their postings, which can cause false positives but no false negatives.
    """

    postings: DataFrame
    trigrams: frozenset[str]

    @classmethod
    def build(cls, texts_df: DataFrame, trigrams: Collection[str]) -> Self:
        """Index every (`text_hash`, `text`) row in one scan, without a shuffle."""
        trigram_array = F.lit(sorted(trigrams)).cast("array<string>")
        matches = let(
            F.lower("text"),
            lambda text: F.filter(trigram_array, lambda t: text.contains(t)),
        )
        postings_df = texts_df.select(F.explode(matches).alias("trigram"), "text_hash")
        return cls(
            cut_lineage(postings_df.sortWithinPartitions("trigram")),
            frozenset(trigrams),
        )

    def candidates(self, queries: Mapping[int, TrigramQuery]) -> DataFrame:
        """Return (`text_hash`, `queries`): each matching text and the ids of the queries it matches.

        All posting lists are intersected in one aggregation, which builds a bitmask for each text
        with one bit per list.
        """
        query_trigrams = sorted(
            set().union(*(query.trigrams() for query in queries.values()))
        )
        if not query_trigrams or not self.trigrams.issuperset(query_trigrams):
            raise ValueError(
                "the queries must ask for trigrams, and only for indexed ones"
            )
        bit_expr = f"shiftleft(1L, list % {_MASK_BITS})"
        masks = (
            F.expr(f"bit_or(if(list div {_MASK_BITS} = {i}, {bit_expr}, 0))")
            for i in range(len(query_trigrams) // _MASK_BITS + 1)
        )
        predicates = {
            trigram: f"getbit(masks[{i // _MASK_BITS}], {i % _MASK_BITS}) = 1"
            for i, trigram in enumerate(query_trigrams)
        }
        match_exprs = (
            f"if({query.sql(predicates)}, {query_id}, null)"
            for query_id, query in queries.items()
        )
        list_index = (
            F.array_position(F.lit(query_trigrams), F.col("trigram")).cast("int") - 1
        )
        return (
            self.postings.where(F.col("trigram").isin(query_trigrams))
            .withColumn("list", list_index)
            .groupBy("text_hash")
            .agg(F.array(*masks).alias("masks"))
            .selectExpr(
                "text_hash",
                f"array_compact(array({', '.join(match_exprs)})) AS queries",
            )
            .where(F.size("queries") > 0)
        )
