"""Find the segments of the daily result that best explain day-over-day changes in activations.

A segment is a conjunction of conditions on different dimensions. Its score is its contribution to
the daily change in excess of what its size predicts. A greedy search starts from the best single
condition in the data and keeps adding the best next one while that improves the score and isolates
rows with a significantly different change. The segment's activations are then excluded, so the next
segment explains only the remainder.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlight.functions.clock import to_epoch_day, format_epoch_day, explode_day_range
from firstlight.model import DIMENSIONS, PUBLISHED_DIMENSIONS, PUBLISHED_NAMES
from firstlight.operators.columns import union_all
from firstlight.operators.dedup import first_per_key, last_per_key
from firstlight.plans.published import RESULT_KEY, count_new_devices
from firstlight.plans.runs import clean_new_devices
from firstlight.sources.inputs import Inputs
from firstlight.storage.scratch import cut_lineage

REMAINDER_LABEL = "(rest)"

# Each day is explained once per measure.
_GROUP_KEY = ["day", "measure"]

# Critical value of the G-test at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.83


def explain_shifts(
    counts: DataFrame,
    dimensions: Sequence[str] = PUBLISHED_DIMENSIONS,
    measures: Sequence[str] = ("imei_sum", "mid_sum"),
    segments_per_day: int = 3,
) -> DataFrame:
    """Return up to `segments_per_day` segments per measure and day, skipping the first day.

    A segment's counts exclude rows covered by higher-ranked segments. Each day ends with a
    `REMAINDER_LABEL` row for the unexplained part, so the changes sum to the daily total.
    """
    aligned_counts = cut_lineage(_align_with_previous_day(counts, dimensions, measures))
    daily_totals = remaining_totals = cut_lineage(
        _compute_daily_totals(counts, aligned_counts, measures)
    )
    selected_segments = []
    for rank in range(1, segments_per_day + 1):
        best_segments = _find_best_segments(aligned_counts, remaining_totals)
        selected_segments.append(
            best_segments.select(
                *_GROUP_KEY, "segment", "now", "before", "score", F.lit(rank)
            )
        )
        aligned_counts, remaining_totals = _exclude_covered_rows(
            best_segments, aligned_counts, remaining_totals
        )
    remainder_columns = (
        F.lit([REMAINDER_LABEL]),
        "all_now",
        "all_before",
        F.lit(0.0),
        F.lit(segments_per_day + 1),
    )
    column_names = (*_GROUP_KEY, "segment", "now", "before", "score", "segment_rank")
    ranked = union_all(
        df.toDF(*column_names)
        for df in (
            *selected_segments,
            remaining_totals.select(*_GROUP_KEY, *remainder_columns),
        )
    )
    change = F.col("now") - F.col("before")
    day_change = F.col("all_now") - F.col("all_before")
    return ranked.join(_broadcast_group_rows(daily_totals), _GROUP_KEY).select(
        format_epoch_day("day").alias("pt"),
        "measure",
        "segment_rank",
        F.array_join("segment", " & ").alias("segment"),
        F.col("before").alias("activations_before"),
        F.col("now").alias("activations"),
        change.alias("change"),
        day_change.alias("day_change"),
        F.try_divide(change, day_change).alias("share_of_change"),
        "score",
    )


def _align_with_previous_day(
    counts: DataFrame, dimensions: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Emit each count with its `conditions` twice: as `now` on its day and `before` on the next."""
    conditions = (
        F.expr(f"coalesce('{name}=' || {name}, '{name} is null')")
        for name in dimensions
    )
    return (
        counts.select(
            to_epoch_day("pt").alias("day"),
            F.array(*conditions).alias("conditions"),
            *measures,
        )
        .unpivot(["day", "conditions"], list(measures), "measure", "count")
        .where(F.col("count") > 0)
        .withColumn("shift", F.explode(F.lit([0, 1])))
        .selectExpr(
            "day + shift AS day",
            "measure",
            "conditions",
            "count * (1 - shift) AS now",
            "count * shift AS before",
        )
    )


def _compute_daily_totals(
    counts: DataFrame, aligned_counts: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Compute `all_now` and `all_before` for every calendar day after the first, zero-filling gaps."""
    day_range = counts.agg(
        F.min(to_epoch_day("pt")).alias("first"),
        F.max(to_epoch_day("pt")).alias("last"),
    )
    days = day_range.withColumn("day", explode_day_range("first", "last")).where(
        F.col("day") > F.col("first")
    )
    groups = days.select("day", F.explode(F.lit(list(measures))).alias("measure"))
    totals = (
        aligned_counts.groupBy(_GROUP_KEY)
        .sum("now", "before")
        .toDF(*_GROUP_KEY, "all_now", "all_before")
    )
    return groups.join(totals, _GROUP_KEY, "left").fillna(0)


def _find_best_segments(aligned_counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Build each group's best segment, one condition per pass. A uniform change yields none."""
    root_segments = totals.selectExpr(
        "*",
        "cast(array() AS array<string>) AS segment",
        "all_now AS now",
        "all_before AS before",
        "0D AS score",
    )
    refinements = [cut_lineage(_refine_segments(aligned_counts, root_segments))]
    while not refinements[-1].isEmpty():
        refinements.append(
            cut_lineage(_refine_segments(aligned_counts, refinements[-1]))
        )
    return cut_lineage(last_per_key(union_all(refinements), _GROUP_KEY, ["score"]))


def _refine_segments(aligned_counts: DataFrame, segments: DataFrame) -> DataFrame:
    """Extend each segment with its best next condition, dropping those that can't be improved."""
    candidates = (
        aligned_counts.join(
            _broadcast_group_rows(segments.select(*_GROUP_KEY, "segment")), _GROUP_KEY
        )
        .where(_is_covered())
        .withColumn("condition", F.explode("conditions"))
        .groupBy(*_GROUP_KEY, "condition")
        .agg(F.sum("now").alias("part_now"), F.sum("before").alias("part_before"))
        .join(_broadcast_group_rows(segments), _GROUP_KEY)
    )
    current = F.col("part_now").cast("double")
    previous = F.col("part_before").cast("double")
    total_change = F.col("all_now") - F.col("all_before")
    total_volume = F.col("all_now") + F.col("all_before")
    excess_change = (
        current - previous - total_change * (current + previous) / total_volume
    )
    score = F.round(
        F.when(total_change < 0, -excess_change).otherwise(excess_change), 6
    )
    g_statistic = _g_statistic(
        current, previous, F.col("now") - current, F.col("before") - previous
    )
    improved_segments = candidates.where(
        (score > F.col("score"))
        & ((F.size("segment") == 0) | (g_statistic >= _SIGNIFICANCE_THRESHOLD))
    ).withColumns(
        {
            "segment": F.array_append("segment", F.col("condition")),
            "now": F.col("part_now"),
            "before": F.col("part_before"),
            "score": score,
            "loss": -score,
        }
    )
    return first_per_key(improved_segments, _GROUP_KEY, ["loss", "condition"]).select(
        segments.columns
    )


def _exclude_covered_rows(
    segments: DataFrame, aligned_counts: DataFrame, totals: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return `aligned_counts` and `totals` with the rows covered by `segments` excluded."""
    joined = aligned_counts.join(
        _broadcast_group_rows(segments.select(*_GROUP_KEY, "segment")),
        _GROUP_KEY,
        "left",
    )
    remaining_totals = totals.join(
        _broadcast_group_rows(segments.select(*_GROUP_KEY, "now", "before")),
        _GROUP_KEY,
        "left",
    ).select(
        *_GROUP_KEY,
        (F.col("all_now") - F.zeroifnull("now")).alias("all_now"),
        (F.col("all_before") - F.zeroifnull("before")).alias("all_before"),
    )
    uncovered = joined.where(F.isnull("segment") | ~_is_covered()).drop("segment")
    return uncovered, cut_lineage(remaining_totals)


def _is_covered() -> Column:
    return F.forall(
        "segment", lambda condition: F.array_contains("conditions", condition)
    )


def _g_statistic(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Compute the G-test statistic for independence in the contingency table [[a, b], [c, d]]."""

    def sum_xlogx(*counts: Column) -> Column:
        return sum(count * F.log(F.greatest(count, F.lit(1.0))) for count in counts)

    return 2 * (
        sum_xlogx(a, b, c, d, a + b + c + d) - sum_xlogx(a + b, c + d, a + c, b + d)
    )


def _broadcast_group_rows(df: DataFrame) -> DataFrame:
    """Broadcast a DataFrame that has at most one row per calendar day and measure."""
    return F.broadcast(df)


def explain_activation_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three segments driving each day's change in new handsets and new installs."""
    new_devices = clean_new_devices(Inputs(spark, data_dir), *DIMENSIONS)
    counts = count_new_devices(
        new_devices.withColumnsRenamed(PUBLISHED_NAMES), RESULT_KEY
    )
    return explain_shifts(cut_lineage(counts))
