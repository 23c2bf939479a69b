"""Classifiers for categorical features: logistic regression (binary) and voting (multiclass).

The regression uses feature hashing, so it needs no vocabulary and no special handling of null or
unseen values. Identical examples are first aggregated into one weighted row, so the optimizer
iterates over distinct feature combinations instead of all reports.
"""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlight.operators.dedup import last_per_key
from firstlight.operators.joins import join_salted
from firstlight.storage.scratch import cut_lineage

log = logging.getLogger(__name__)

# Labelled reports through this day are used for training; later reports are scored.
LAST_TRAINING_DAY = "2017-02-20"

_HASH_BUCKETS = 2**13
_MAX_ITERATIONS = 30
_REG_PARAM = 1e-3


def encode_categorical_features(features: Mapping[str, Column]) -> Column:
    """Build the `traits` array: one "name=value" string per feature, or just the name if null."""
    encoded = (
        F.concat_ws("=", F.lit(name), value.cast("string"))
        for name, value in features.items()
    )
    return F.array(*encoded).alias("traits")


def score_by_categorical_features(examples: DataFrame, df: DataFrame) -> DataFrame:
    """Train on the boolean `label` of `examples` and add its probability to `df` as `score`."""
    scored = score_by_feature_vector(
        _hash_features(_aggregate_weighted_examples(examples)), _hash_features(df)
    )
    return scored.drop("traits")


def score_by_feature_vector(examples: DataFrame, df: DataFrame) -> DataFrame:
    """Train on `examples`, weighted by `weight`, and score `df` by its `features` vector.

    Every score is 0.5 if there are no training examples.
    """
    return fit_scorer(examples)(df)


def fit_scorer(examples: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Fit the model once and return a function that replaces `features` with `score`."""
    if examples.isEmpty():
        return lambda df: df.drop("features").withColumn("score", F.lit(0.5))
    training_df = examples.withColumn("label", F.col("label").cast("double"))
    model = LogisticRegression(
        family="binomial",
        weightCol="weight",
        maxIter=_MAX_ITERATIONS,
        regParam=_REG_PARAM,
        standardization=False,
    ).fit(training_df)
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        log.warning(
            "the regression was still improving after %d passes", _MAX_ITERATIONS
        )

    def score(df: DataFrame) -> DataFrame:
        passthrough_columns = [name for name in df.columns if name != "features"]
        return model.transform(df).select(
            *passthrough_columns, vector_to_array("probability")[1].alias("score")
        )

    return score


def classify_by_categorical_features(
    examples: DataFrame,
    df: DataFrame,
    feature_sets: Sequence[Sequence[str]],
    output_column: str,
) -> DataFrame:
    """Predict the most likely string `label` for each row of `df`, or null if `examples` is empty.

    For each feature set, the examples that match a row on those features vote for a label, and the
    set with the highest confidence determines the prediction. Confidence is smoothed to penalize
    small samples. The model is a frequency table, so it supports any number of classes.
    """

    def select_features(names: Sequence[str]) -> Column:
        return F.filter(
            "traits", lambda feature: F.substring_index(feature, "=", 1).isin(*names)
        )

    feature_subset = F.explode(
        F.array(*map(select_features, [*feature_sets, ()]))
    ).alias("view")
    votes = (
        _aggregate_weighted_examples(examples)
        .select(feature_subset, "label", "weight")
        .groupBy("view", "label")
    )
    top_labels = (
        votes.agg(F.sum("weight").alias("votes"))
        .groupBy("view")
        .agg(
            F.max_by("label", F.struct("votes", "label")).alias(output_column),
            (F.max("votes") / (F.sum("votes") + 1)).alias("sureness"),
        )
    )
    df = cut_lineage(df)
    lookup_keys = cut_lineage(
        df.select("traits").distinct().select("traits", feature_subset)
    )
    predictions = last_per_key(
        join_salted(lookup_keys, top_labels, ["view"]),
        ["traits"],
        ["sureness", output_column],
    )
    return join_salted(
        df, predictions.select("traits", output_column), ["traits"], "left"
    ).drop("traits")


def _aggregate_weighted_examples(examples: DataFrame) -> DataFrame:
    return cut_lineage(
        examples.groupBy("traits", "label").agg(F.count("*").alias("weight"))
    )


def _hash_features(df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_HASH_BUCKETS
    )
    return hashing_tf.transform(df)
