"""Graph algorithms as iterative joins. Each iteration is materialized; there is no depth limit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlight.operators.columns import union_all
from firstlight.operators.joins import join_many_to_one, join_salted
from firstlight.operators.key_filter import prefilter_by_keys
from firstlight.storage.scratch import cut_lineage

# Completed search levels are compacted into one table once their number exceeds this.
_MAX_UNCOMPACTED_LEVELS = 32


def drop_hub_links(
    links_df: DataFrame, endpoint_keys: Sequence[Sequence[str]], max_links: int
) -> DataFrame:
    """Drop links with an endpoint whose degree in the original graph exceeds `max_links`."""
    filtered_df = links_df
    for key_cols in endpoint_keys:
        hubs_df = (
            links_df.groupBy(*key_cols)
            .count()
            .where(F.col("count") > max_links)
            .drop("count")
        )
        filtered_df = cut_lineage(
            join_salted(filtered_df, hubs_df, key_cols, "left_anti")
        )
    return filtered_df


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for a two-column edge list, using the minimum node as the label.

    The minimum node itself and isolated nodes are omitted. Alternates the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge count
    never grows, and a chain of length n converges in about log2(n) iterations.
    """
    endpoint_cols = edges_df.columns
    edges_df = edges_df.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges_df = cut_lineage(edges_df.where(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges_df):
        edges_df = cut_lineage(_small_star(_large_star(edges_df)))
    return edges_df.toDF("node", "component")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints_df = edges_df.unpivot([], ["high", "low"], "end", "node")
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("edges"), F.some(F.col("end") == "high").alias("points_down")
    )
    return degrees_df.where(F.col("points_down") & (F.col("edges") > 1)).isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbour_df = (
        edges_df.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    )
    joined_df = join_many_to_one(edges_df, min_neighbour_df, ["low"], "left")
    return joined_df.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbour_df = edges_df.groupBy("high").agg(F.min("low").alias("smallest"))
    leaf_node = F.coalesce(F.nullif("low", "smallest"), "high")
    joined_df = join_many_to_one(edges_df, min_neighbour_df, ["high"])
    return joined_df.select(
        leaf_node.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def find_nearest_sources(links_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Return (`node`, `source`, `hops`) for every node reachable from a `node` in `sources_df`.

    `links_df` maps each `node` to its `token`s, and nodes that share a token are one hop apart. The
    breadth-first search traverses tokens, so it never enumerates neighbour pairs, and each hop
    shuffles only the materialized links adjacent to its frontier. Ties go to the smallest source.
    """
    frontier_df = cut_lineage(
        sources_df.selectExpr("node", "node AS source", "0 AS hops").distinct()
    )
    levels, recent_df = [frontier_df], frontier_df

    def expand_frontier(current_df: DataFrame, from_col: str, to_col: str) -> DataFrame:
        adjacent_df = join_many_to_one(
            prefilter_by_keys(links_df, current_df, [from_col]), current_df, [from_col]
        )
        return adjacent_df.groupBy(to_col).agg(
            F.min("source").alias("source"), F.min("hops").alias("hops")
        )

    while not frontier_df.isEmpty():
        neighbours_df = expand_frontier(
            cut_lineage(expand_frontier(frontier_df, "node", "token")), "token", "node"
        )
        # Links are undirected, so any neighbour already visited is in the last two levels.
        unvisited_df = neighbours_df.join(recent_df, "node", "left_anti").withColumn(
            "hops", F.col("hops") + 1
        )
        previous_frontier_df = frontier_df
        frontier_df = cut_lineage(unvisited_df)
        recent_df = previous_frontier_df.union(frontier_df)
        levels = _compact_levels([*levels, frontier_df])
    return union_all(levels)


def shortest_path_lengths(edges_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the minimum `hops` from each `start` to every other reachable `end`, per group.

    Edges are directed. Each iteration extends the longest known paths and keeps only new pairs.
    While these paths outnumber the edges, as in a dense graph, they are extended by one edge, since
    joining them with all known paths would be cubic. Otherwise, as in a long chain, that join is
    cheap and doubles the search depth. Paths through a hub are salted across several tasks.
    """
    pair_key = [*group_cols, "start", "end"]
    direct_df = edges_df.select(*pair_key, F.lit(1).alias("hops"))
    levels = [direct_df]
    frontier_df = direct_df
    depth = 1
    edge_count = frontier_count = direct_df.count()
    while frontier_count:
        known_df = union_all(levels)
        suffixes_df, stride = (
            (known_df, depth) if frontier_count <= edge_count else (direct_df, 1)
        )
        prefixes_df = frontier_df.select(
            *group_cols, "start", F.col("end").alias("via")
        )
        extended_df = cut_lineage(
            join_salted(
                prefixes_df,
                suffixes_df.withColumnRenamed("start", "via"),
                [*group_cols, "via"],
            )
            .where(F.col("start") != F.col("end"))
            .groupBy(pair_key)
            .agg((F.min("hops") + depth).alias("hops"))
        )
        new_df = cut_lineage(
            extended_df.join(
                prefilter_by_keys(known_df, extended_df, pair_key),
                pair_key,
                "left_anti",
            )
        )
        levels = _compact_levels([*levels, new_df])
        depth += stride
        frontier_df = new_df.where(F.col("hops") == depth)
        frontier_count = frontier_df.count()
    return union_all(levels)


def _compact_levels(levels: list[DataFrame]) -> list[DataFrame]:
    return (
        [cut_lineage(union_all(levels))]
        if len(levels) > _MAX_UNCOMPACTED_LEVELS
        else levels
    )
