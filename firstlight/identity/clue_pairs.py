"""Count and search pairs of installs that share an identifier, without enumerating every pair.

A factory-default serial on n installs produces n * n / 2 pairs, but few distinct match patterns.
Among installs that share an identifier (`clue`), those with the same dates and the same more
frequent identifiers form an equivalence class. Everything a pair shares is available under its
rarest shared identifier, so joining classes instead of installs loses no information.

Each pair has its `shared` identifiers, rarest first, and `pause`, the days between the installs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstlight.operators.columns import pack_struct, union_all
from firstlight.storage.scratch import cut_lineage

# Approximate number of installs per salt block when spreading an identifier's classes across tasks.
_BLOCK_INSTALLS = 256

# An install id with more identifiers than this represents many handsets. Its identifier array is
# too large to copy onto every exploded row, so its pairs are enumerated explicitly.
_LONG_LIST = 128

_INSTALL_COLUMNS = ("mid", "order", "first_day", "last_day", "anchor")


class CandidatePairs:
    """Candidate pairs from a materialized `installs` DataFrame.

    Each install has `clues`, a sorted array of (`count`, `kind`, `id`) structs, as well as a `mid`,
    a unique `order`, a `first_day`, a `last_day` and a nullable `anchor`.
    """

    def __init__(self, installs: DataFrame):
        has_many_identifiers = F.size("clues") > _LONG_LIST
        self._installs = installs.where(~has_many_identifiers)
        self._members = self._installs.select(
            "*", F.posexplode("clues").alias("i", "clue")
        ).select(
            *_INSTALL_COLUMNS,
            "clue",
            F.slice("clues", F.col("i") + 2, _LONG_LIST).alias("commoner"),
            F.isnotnull("anchor").alias("trusted"),
        )
        anchored_installs = self._installs.dropna(subset="anchor")
        later, earlier = (
            _pack_join_side(anchored_installs, side, "anchor")
            for side in ("later", "earlier")
        )
        same_anchor_pairs = _compare_pairs(
            later.join(earlier, "anchor").where(_is_ordered_pair())
        )
        self._listed = cut_lineage(
            same_anchor_pairs.union(
                _get_pairs_involving(installs, has_many_identifiers)
            )
        )

    def labelled(self) -> DataFrame:
        """Count pairs in which both installs have an anchor, by `shared`, `pause` and `label`."""
        members = self._members.where("trusted")
        pair_counts = union_all(
            [_count_cross_day_pairs(members), _count_same_day_pairs(members)]
        )
        pair_counts = pair_counts.groupBy("shared", "pause").agg(
            F.sum("pairs").alias("pairs")
        )
        # Subtract double counts: each pair was also counted under its next shared identifier, with
        # the first one missing from `shared`.
        net_counts = pair_counts.selectExpr(
            "pause",
            "false AS label",
            "stack(2, shared, pairs, slice(shared, 2, size(shared)), -pairs) AS (shared, pairs)",
        )
        enumerated_pairs = self._listed.dropna(subset="label")
        return (
            union_all(
                [
                    net_counts.where(F.size("shared") > 0),
                    enumerated_pairs.selectExpr(
                        "shared", "pause", "label", "1L AS pairs"
                    ),
                    enumerated_pairs.where("tallied").selectExpr(
                        "shared", "pause", "false label", "-1L pairs"
                    ),
                ]
            )
            .groupBy("shared", "pause", "label")
            .agg(F.sum("pairs").alias("pairs"))
            .where(F.col("pairs") > 0)
        )

    def search(self, filter_pairs: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return the distinct candidate pairs that share an anchor or pass `filter_pairs`.

        The result may also contain other pairs. `filter_pairs` filters on `shared`, `pause` and
        whether both installs are `trusted`.
        """
        later_keys, earlier_keys = (
            ("commoner", "trusted", day) for day in ("first_day", "last_day")
        )
        classes = (
            self._members.select("clue", *keys).distinct()
            for keys in (later_keys, earlier_keys)
        )
        both_trusted = F.col("later.trusted") & F.col("earlier.trusted")
        class_pairs = filter_pairs(
            _join_class_pairs(*classes).withColumn("trusted", both_trusted)
        )
        candidates = cut_lineage(class_pairs.select("clue", "later", "earlier"))
        for side, columns in (("later", later_keys), ("earlier", earlier_keys)):
            members = self._members.select(
                "clue",
                pack_struct(["clue", *columns]).alias(side),
                pack_struct(["mid", "order"]).alias("_"),
            )
            candidates = (
                candidates.join(members, ["clue", side])
                .drop(side)
                .withColumnRenamed("_", side)
            )
        pairs = (
            candidates.where(_is_ordered_pair())
            .selectExpr("later.mid", "earlier.mid AS other")
            .distinct()
        )
        pairs = pairs.join(_pack_join_side(self._installs, "later", "mid"), "mid")
        pairs = pairs.selectExpr("later", "other AS mid")
        pairs = _compare_pairs(
            pairs.join(_pack_join_side(self._installs, "earlier", "mid"), "mid")
        )
        return pairs.where("label IS NOT TRUE").union(self._listed).drop("tallied")


def _count_cross_day_pairs(members: DataFrame) -> DataFrame:
    later = members.groupBy("clue", "commoner", "first_day").count()
    earlier = members.groupBy("clue", "commoner", "first_day", "last_day").count()
    return (
        _join_class_pairs(later, earlier)
        .where("earlier.first_day < later.first_day")
        .selectExpr("shared", "pause", "later.count * earlier.count AS pairs")
    )


def _count_same_day_pairs(members: DataFrame) -> DataFrame:
    """For each install, count the later installs in each class that have the same `first_day`."""
    join_keys = ["clue", "first_day"]
    classes = members.select(*join_keys, F.col("commoner").alias("theirs")).distinct()
    later_window = (
        Window.partitionBy(*join_keys, "theirs")
        .orderBy(F.desc("order"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pair_counts = members.join(classes, join_keys).select(
        _shared_identifiers("commoner", "theirs").alias("shared"),
        (F.col("first_day") - F.col("last_day")).alias("pause"),
        F.count(F.when(F.col("commoner") == F.col("theirs"), 1))
        .over(later_window)
        .alias("pairs"),
    )
    return pair_counts.where(F.col("pairs") > 0)


def _join_class_pairs(later: DataFrame, earlier: DataFrame) -> DataFrame:
    # This join has a high fan-out, so the partition count must not be based on the input size.
    num_partitions = int(later.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = F.least(
        F.ceil(F.col("clue.count") / _BLOCK_INSTALLS), F.lit(num_partitions)
    )
    block_ids = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    return (
        _pack_join_side(later, "later", "clue")
        .withColumn("block", F.pmod(F.xxhash64("later"), num_blocks))
        .repartition(num_partitions, "clue", "block")
        .join(
            _pack_join_side(earlier, "earlier", "clue").withColumn("block", block_ids),
            ["clue", "block"],
        )
        .withColumns(
            {
                "shared": _shared_identifiers("later.commoner", "earlier.commoner"),
                "pause": _gap_days(),
            }
        )
    )


def _get_pairs_involving(installs: DataFrame, condition: Column) -> DataFrame:
    """Return every pair in which at least one install satisfies `condition`."""
    install_identifiers = installs.select(
        F.explode("clues").alias("clue"),
        pack_struct(_INSTALL_COLUMNS).alias("one"),
        condition.alias("chosen"),
    )
    pairs = (
        install_identifiers.where("chosen")
        .join(install_identifiers.toDF("clue", "other", "also"), "clue")
        .where("NOT also OR other.order < one.order")
        .groupBy(
            F.expr("if(other.order < one.order, one, other) AS later"),
            F.expr("if(other.order < one.order, other, one) AS earlier"),
        )
        .agg(F.sort_array(F.collect_list("clue")).alias("shared"))
    )
    return _select_pair_columns(pairs, tallied=False)


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    compared_pairs = pairs.withColumn(
        "shared", F.array_intersect("later.clues", "earlier.clues")
    )
    return _select_pair_columns(
        compared_pairs.where(F.size("shared") > 0), tallied=True
    )


def _select_pair_columns(pairs: DataFrame, tallied: bool) -> DataFrame:
    return pairs.select(
        "later.mid",
        F.col("earlier.mid").alias("previous_mid"),
        F.col("earlier.last_day").alias("previous_end"),
        _drop_ids(F.col("shared")).alias("shared"),
        _gap_days().alias("pause"),
        (F.col("later.anchor") == F.col("earlier.anchor")).alias("label"),
        F.lit(tallied).alias("tallied"),
    )


def _pack_join_side(df: DataFrame, alias: str, join_key: str) -> DataFrame:
    return df.select(join_key, pack_struct(df.columns).alias(alias))


def _shared_identifiers(*identifier_columns: str) -> Column:
    return _drop_ids(F.concat(F.array("clue"), F.array_intersect(*identifier_columns)))


def _drop_ids(identifiers: Column) -> Column:
    return F.transform(identifiers, lambda identifier: identifier.dropFields("id"))


def _gap_days() -> Column:
    return F.col("later.first_day") - F.col("earlier.last_day")


def _is_ordered_pair() -> Column:
    return F.col("earlier.order") < F.col("later.order")
