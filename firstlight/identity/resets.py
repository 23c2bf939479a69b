"""Link installs across a factory reset when the IMEI is cloned or missing.

Installs with trusted IMEIs provide ground-truth labels for which installs share a handset. A model
trained on those labels learns how predictive a shared serial, address or SIM is, along with the
typical timing of a reset. It then predicts links for installs without a trusted IMEI.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlight.functions.clock import to_epoch_day
from firstlight.functions.formats import is_non_empty
from firstlight.functions.identifiers import classify_imei
from firstlight.identity.clue_pairs import CandidatePairs
from firstlight.identity.handsets import with_handset
from firstlight.learning.classifiers import fit_scorer
from firstlight.model import CLONE_INSTALL_THRESHOLD, PRODUCT_KEY, REPORT
from firstlight.operators.columns import pack_struct
from firstlight.operators.dedup import last_per_key
from firstlight.operators.joins import join_salted
from firstlight.operators.key_filter import prefilter_by_keys
from firstlight.operators.ranking import top_n_per_group
from firstlight.sources.inputs import Inputs
from firstlight.storage.scratch import cut_lineage

# Identifiers that may survive a reset: serials, MAC and IP addresses, both SIMs and the push token.
IDENTIFIER_COLUMNS = ("sn", "esn", "mac", "ip", "imsi", "sim2_imsi", "gcmid")


def summarize_installs(reports: DataFrame) -> DataFrame:
    """Return one row per install with its first report, `last_day` and IMEI `anchor`.

    The anchor is the smallest install ID with the same IMEI. It is null if the IMEI is invalid,
    appears on too many installs, or is shared by installs that overlap in time or differ in hardware.
    """
    valid_imeis = [
        F.when(classify_imei(slot) == "valid", F.col(slot))
        for slot in ("imei", "imei2")
    ]
    serials = [F.when(is_non_empty(name), F.col(name)) for name in ("sn", "mac")]
    hardware_ids = F.array(
        *(agg_func(serial) for serial in serials for agg_func in (F.min, F.max))
    )
    installs = cut_lineage(
        reports.groupBy("mid")
        .agg(
            F.min(pack_struct((*REPORT, *PRODUCT_KEY))).alias("first"),
            F.max(to_epoch_day("pt")).alias("last_day"),
            F.max(F.greatest(*valid_imeis)).alias("imei"),
            F.array_compact(hardware_ids).alias("hardware"),
        )
        .select("mid", "first.*", "last_day", "imei", "hardware")
    )
    # Cap each IMEI at the clone threshold so that hot keys such as factory defaults stay cheap.
    capped_installs = top_n_per_group(
        installs.dropna(subset="imei"),
        ["imei"],
        ["mid"],
        CLONE_INSTALL_THRESHOLD,
        "place",
    )
    active_period = F.struct(
        to_epoch_day("pt").alias("first_day"), "last_day", "hardware"
    )
    trusted_imeis = (
        capped_installs.groupBy("imei")
        .agg(
            F.min("mid").alias("anchor"),
            F.sort_array(F.collect_list(active_period)).alias("lives"),
        )
        .where(
            (F.size("lives") < CLONE_INSTALL_THRESHOLD)
            & _are_sequential(F.col("lives"))
        )
        .drop("lives")
    )
    return join_salted(installs, trusted_imeis, ["imei"], "left").drop(
        "imei", "hardware"
    )


def _are_sequential(periods: Column) -> Column:
    def conflicts_with_previous(period: Column, i: Column) -> Column:
        previous = F.get(periods, i - 1)
        both_have_hardware = (F.size(period["hardware"]) > 0) & (
            F.size(previous["hardware"]) > 0
        )
        hardware_differs = both_have_hardware & ~F.arrays_overlap(
            period["hardware"], previous["hardware"]
        )
        return (period["first_day"] < previous["last_day"]) | hardware_differs

    return F.size(F.filter(periods, conflicts_with_previous)) == 0


def score_candidate_links(
    reports: DataFrame, installs: DataFrame, min_score: float | None = None
) -> DataFrame:
    """Return (install, earlier install) candidate pairs with a `score` and, if known, a `label`.

    Each install is paired with every earlier install of the same product that shares an identifier.
    The more installs share an identifier, the lower its weight. A factory default or a public IP is
    weak evidence alone but can matter with another identifier and the right timing, so those pairs
    are scored too. With `min_score`, only pairs labelled true, or unlabelled and scoring above the
    threshold, are enumerated.

    Each training pair takes the `weight` of its rarest shared identifier. A large group therefore
    contributes in proportion to its installs rather than its pairs, and doesn't overwhelm the
    signal from rare identifiers.
    """
    pairs = CandidatePairs(with_shared_identifiers(reports, installs))
    features = _build_features(installs.count())
    weight = F.col("pairs") / (F.col("shared")[0]["count"] - 1)
    examples = pairs.labelled().select(
        features.alias("features"), "label", weight.alias("weight")
    )
    scorer = fit_scorer(cut_lineage(examples))

    def with_score(df: DataFrame) -> DataFrame:
        return scorer(df.withColumn("features", features)).drop("shared", "pause")

    if min_score is None:
        return with_score(pairs.search(lambda classes: classes))
    exceeds_min_score = F.col("score") > min_score
    candidates = pairs.search(
        lambda classes: with_score(classes.where("NOT trusted")).where(
            exceeds_min_score
        )
    )
    return with_score(candidates).where(F.coalesce("label", exceeds_min_score))


def with_shared_identifiers(reports: DataFrame, installs: DataFrame) -> DataFrame:
    """Return installs that share identifiers within a product, listed rarest first in `clues`."""
    identifier_key = (*PRODUCT_KEY, "clue", "value")
    identifiers = reports.unpivot(
        "mid", list(IDENTIFIER_COLUMNS), "clue", "value"
    ).where(is_non_empty("value"))
    products = installs.select("mid", *PRODUCT_KEY)
    identifiers = cut_lineage(
        join_salted(cut_lineage(identifiers.distinct()), products, ["mid"])
    )
    shared = identifiers.groupBy(*identifier_key).count().where(F.col("count") > 1)
    shared = cut_lineage(shared.withColumn("id", F.monotonically_increasing_id()))
    identifier_type = F.array_position(
        F.lit(list(IDENTIFIER_COLUMNS)), F.col("clue")
    ).alias("kind")
    shared_per_install = (
        join_salted(
            prefilter_by_keys(identifiers, shared, identifier_key),
            shared,
            identifier_key,
        )
        .groupBy("mid")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("count", identifier_type, "id"))
            ).alias("clues")
        )
    )
    sort_key = pack_struct((*REPORT, "mid")).alias("order")
    first_day = to_epoch_day("pt").alias("first_day")
    active_periods = installs.select("mid", sort_key, first_day, "last_day", "anchor")
    return cut_lineage(active_periods.join(shared_per_install, "mid"))


def _build_features(install_count: int) -> Column:
    """Vectorize the weight and rarity of each type's rarest `shared` identifier, plus `pause`."""
    counts = F.col("shared.count")
    gap_days = F.col("pause")
    positions = (
        F.array_position("shared.kind", i + 1).cast("int")
        for i in range(len(IDENTIFIER_COLUMNS))
    )
    weights = [
        F.coalesce(1 / (F.get(counts, position - 1) - 1), F.lit(0.0))
        for position in positions
    ]
    # The model is linear in log odds, so use the log inverse frequency of a chance match.
    # This doesn't apply to concurrently active installs: clones share even the rarest identifiers.
    population_size = F.when(gap_days >= 0, install_count).otherwise(0)
    rarities = (F.log1p(weight * population_size) for weight in weights)
    timing_features = (
        (gap_days < 0).cast("double"),
        (gap_days == 0).cast("double"),
        F.log1p(F.abs(gap_days)),
    )
    return array_to_vector(F.array(*weights, *rarities, *timing_features))


def link_resets(reports: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return one row per install with its `handset` and the install it most likely replaced.

    `score` is the model's probability for that link. Trusted IMEIs on both sides override the model.
    Each install has at most one successor, so a shared install ID can't merge many handsets.
    """
    reports = reports.where(is_non_empty("mid"))
    installs = cut_lineage(summarize_installs(reports))
    accepted_links = score_candidate_links(reports, installs, min_score)
    # A handset's earlier installs score similarly, so round the scores and break ties by recency.
    binned_links = accepted_links.drop("label").withColumn("grade", F.round("score", 1))
    best_links = last_per_key(
        binned_links, ["mid"], ["grade", "previous_end", "score", "previous_mid"]
    )
    links = cut_lineage(last_per_key(best_links, ["previous_mid"], ["score", "mid"]))
    handset_edges = links.select("mid", "previous_mid").union(
        installs.select("mid", "anchor")
    )
    return (
        with_handset(installs, handset_edges)
        .join(links, "mid", "left")
        .select(
            "mid",
            "handset",
            F.isnotnull("anchor").alias("imei_trusted"),
            "previous_mid",
            "score",
        )
    )


def link_reset_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every install to a handset, even when its IMEI is cloned or missing."""
    columns = (*REPORT, *PRODUCT_KEY, "mid", "imei", "imei2", *IDENTIFIER_COLUMNS)
    return link_resets(Inputs(spark, data_dir).reports(*columns))
