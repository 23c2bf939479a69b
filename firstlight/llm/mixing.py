"""Source mixing to target weights using pivotal sampling (dependent rounding).

A source's target gives each of its documents a fractional copy count, such as 1.4. The integer part
is guaranteed. The fractional parts are rounded pairwise (Deville and Tillé, "Unequal Probability
Sampling Without Replacement Through a Splitting Method", 1998): each step randomly transfers
expected words from one document to the other until one has all or none of its extra copy. This
preserves each document's expected copy count and the pair's total word count. The unresolved
document (the pivot) carries over to the next step, and on up a reduction tree, until one document
per source remains and is rounded to the nearest copy count. A source therefore misses its target by
at most half of that document's words.

A null source is treated as a separate source. Null and empty texts have no words and are never
sampled. Rows with the same id, source and text are rounded together as one longer document. Random
draws are row hashes, so the mix is deterministic across partitionings and task retries. Empty input
produces an empty mix.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlight.llm.corpus import select_preserving_schema, text_or_empty
from firstlight.llm.spans import let
from firstlight.operators.columns import union_all
from firstlight.operators.joins import join_groups, join_salted
from firstlight.operators.key_filter import (
    KeyFilter,
    word_might_contain,
    key_mask,
    required_word_count,
)
from firstlight.operators.ranking import with_row_index
from firstlight.storage.scratch import cut_lineage

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SAMPLING_KEY = ("pool", "draw")

# Adds a `weight` column to a DataFrame that has one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]


def explicit_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    if min(weights.values(), default=0) < 0:
        raise ValueError("a weight can't be negative")

    def add_weights(sources_df: DataFrame) -> DataFrame:
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources_df.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        return join_groups(sources_df, weights_df, ["source"], "left").fillna(
            {"weight": 0.0}
        )

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign `weights` round-robin to the sources, sorted by code point with null last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = with_row_index(sources_df, [], [F.asc_nulls_last("source")], "rank")
        weight_index = (F.col("rank") % len(weights)).cast("int")
        return ranked_df.withColumn(
            "weight", F.lit(list(map(float, weights)))[weight_index]
        ).drop("rank")

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `volume` times the corpus word count, split by `weighting`.

    Each source is capped at `max_repeats` times its own word count, and any excess is redistributed
    to the others. `fan_in` is the approximate number of documents per node of the reduction tree.
    """

    weighting: Weighting
    volume: float = 1.0
    max_repeats: int = 2
    seed: int = 0
    fan_in: int = 256

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_repeats < 1 or self.fan_in < 2:
            raise ValueError(
                "a recipe needs volume >= 0, max_repeats >= 1 and fan_in >= 2"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return (`doc_id`, `source`, `size`, `source_size`, `target`, `copies`) for each row.

    Sizes and targets are measured in words.
    """
    sizes_df = _compute_document_sizes(docs, config)
    plan_df = join_salted(sizes_df, _round_copy_counts(sizes_df, config), _SAMPLING_KEY)
    return plan_df.select(
        "doc_id", "pool.source", "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row of `docs` according to its copy count from `plan_mix`."""

    def replicate_rows(df: DataFrame) -> DataFrame:
        plan_df = cut_lineage(
            _round_copy_counts(_compute_document_sizes(df, config), config).select(
                *_SAMPLING_KEY, "copies"
            )
        )
        with_copies_df = _with_copy_counts(
            df.select("*", *_sampling_key_columns(config)), plan_df
        )
        return with_copies_df.withColumn(
            "copy", F.explode(F.array_repeat(F.lit(0), "copies"))
        )

    return select_preserving_schema(docs, ["doc_id", "text", "source"], replicate_rows)


def _with_copy_counts(df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Add `copies` from the materialized `plan_df` to `df`, avoiding a shuffle for most texts.

    A Bloom filter holds every (document, copy count) pair. Each row probes it with every distinct
    copy count, at most `max_repeats` + 1. There are no false negatives, so a single hit is correct.
    Ambiguous rows fall back to a join with the plan, as do all rows if it is too large for a filter.
    """
    doc_counts_by_copies = dict(plan_df.groupBy("copies").count().collect())
    doc_count = sum(doc_counts_by_copies.values())
    doc_hash = F.xxhash64(*_SAMPLING_KEY)
    entries_df = plan_df.select(
        doc_hash, key_mask(F.xxhash64(doc_hash, "copies"))
    ).toDF("index", "word")
    bloom_filter = KeyFilter.folded(
        entries_df, doc_count, required_word_count(doc_count)
    )

    def join_with_plan(unresolved_df: DataFrame) -> DataFrame:
        return join_salted(unresolved_df, plan_df.hint("shuffle_hash"), _SAMPLING_KEY)

    if bloom_filter.is_full:
        return join_with_plan(df)
    copy_counts = F.lit(sorted(doc_counts_by_copies)).cast("array<int>")
    candidate_counts = F.filter(
        copy_counts,
        lambda copies: word_might_contain(F.col("word"), F.xxhash64(doc_hash, copies)),
    )
    # Spark doesn't inline generator output, so explode keeps the filter to one reference in the
    # query plan, however often the column is used.
    probed_df = (
        df.withColumn("word", F.explode(F.array(bloom_filter.word_of(doc_hash))))
        .withColumn(
            "copies",
            let(candidate_counts, lambda hits: F.when(F.size(hits) == 1, hits[0])),
        )
        .drop("word")
    )
    ambiguous_df = cut_lineage(probed_df.where(F.isnull("copies")).drop("copies"))
    return probed_df.dropna(subset="copies").unionByName(join_with_plan(ambiguous_df))


def _sampling_key_columns(config: MixConfig) -> list[Column]:
    """Return `pool` (the source, in a struct for null-safe joins) and `draw` (a seeded row hash)."""
    return [
        F.struct(F.col("source").cast("string").alias("source")).alias("pool"),
        F.xxhash64(F.lit(config.seed), "doc_id", text_or_empty()).alias("draw"),
    ]


def _compute_document_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")
    return cut_lineage(
        docs.select("doc_id", *_sampling_key_columns(config), word_count.alias("size"))
    )


def _compute_source_targets(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return (`pool`, `documents`, `source_size`, `target`) for each source.

    Uses water-filling: the words per unit of weight increase until no further source hits its cap.
    """
    sources_df = sizes_df.groupBy("pool").agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    sources_df = cut_lineage(
        config.weighting(cut_lineage(sources_df.select("*", "pool.source")))
    )
    word_cap = F.col("source_size") * config.max_repeats
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= word_cap
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, word_cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))),
        ).first()
        next_level = (
            (total_words * config.volume - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else level
        )
        if next_level <= level:
            target = F.least(F.col("weight") * level, word_cap.cast("double"))
            return sources_df.select(
                "pool", "documents", "source_size", target.alias("target")
            )
        level = next_level


def _round_copy_counts(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return (`pool`, `draw`, `source_size`, `target`, `copies`) for each distinct document."""
    targets_df = _compute_source_targets(sizes_df, config)
    max_doc_count = targets_df.agg(F.max("documents")).first()[0] or 0
    source_columns = ["pool", "source_size", "target"]
    sampling_rate = F.zeroifnull(F.try_divide("target", "source_size"))
    leaf_id = F.pmod("draw", F.ceil(F.col("documents") / config.fan_in))
    unresolved_df = (
        join_salted(sizes_df, targets_df, ["pool"])
        .groupBy(*source_columns, leaf_id.alias("node"), "draw")
        .agg(F.sum("size").cast("double").alias("size"))
        .withColumn("mass", sampling_rate % 1 * F.col("size"))
    )
    resolved_dfs, subtree_size = [], 1
    while subtree_size < max_doc_count:
        candidates = F.sort_array(F.collect_list(F.struct("draw", "size", "mass")))
        node_result = _pivotal_sample(candidates, len(resolved_dfs)).alias("duels")
        nodes_df = cut_lineage(
            unresolved_df.groupBy(*source_columns, "node").agg(node_result)
        )
        resolved_dfs.append(nodes_df.select(*source_columns, F.inline("duels.settled")))
        parent_id = F.expr(f"node div {config.fan_in}").alias("node")
        unresolved_df = nodes_df.select(*source_columns, parent_id, "duels.pivot.*")
        subtree_size *= config.fan_in
    resolved_dfs.append(unresolved_df.drop("node"))
    extra_copy = (2 * F.col("mass") >= F.col("size")).cast("int")
    copies = F.when(
        F.col("size") > 0, F.floor(sampling_rate).cast("int") + extra_copy
    ).otherwise(0)
    return union_all(resolved_dfs).select(
        *source_columns, "draw", copies.alias("copies")
    )


def _pivotal_sample(candidates: Column, tree_level: int) -> Column:
    """Round a node's documents pairwise, returning the unresolved `pivot` and the `settled` rest.

    A document's `mass` is the expected word count of its extra copy: 0 or its `size` once resolved.
    """

    def build_state(pivot: Column, resolved: Column) -> Column:
        return F.struct(pivot.alias("pivot"), resolved.alias("settled"))

    def round_pair(acc: Column, candidate: Column) -> Column:
        pivot = acc["pivot"]
        total_mass = pivot["mass"] + candidate["mass"]

        def transfer_mass(recipient: Column, donor: Column) -> Column:
            def resolve(doc: Column, mass: Column, next_pivot: Column) -> Column:
                resolved = F.array_append(acc["settled"], doc.withField("mass", mass))
                return build_state(
                    next_pivot.withField("mass", total_mass - mass), resolved
                )

            rounded_up = resolve(recipient, recipient["size"], donor)
            rounded_down = resolve(donor, F.lit(0.0), recipient)
            return F.when(total_mass >= recipient["size"], rounded_up).otherwise(
                rounded_down
            )

        gain = F.least(pivot["size"] - pivot["mass"], candidate["mass"])
        loss = F.least(candidate["size"] - candidate["mass"], pivot["mass"])
        uniform_draw = F.shiftrightunsigned(
            F.xxhash64(candidate["draw"], F.lit(tree_level)), 11
        ) / float(1 << 53)
        pivot_gains_mass = uniform_draw * (gain + loss) < loss
        return F.when(pivot_gains_mass, transfer_mass(pivot, candidate)).otherwise(
            transfer_mass(candidate, pivot)
        )

    def reduce_node(node_docs: Column) -> Column:
        initial_state = build_state(node_docs[0], F.slice(node_docs, 1, 0))
        return F.aggregate(
            F.slice(node_docs, 2, F.size(node_docs)), initial_state, round_pair
        )

    return let(candidates, reduce_node)
