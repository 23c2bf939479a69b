"""Reports on dual-SIM carrier pairs and carrier churn."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlight.functions.formats import extract_first_match, is_non_empty
from firstlight.model import DEVICE_KEY, REPORT
from firstlight.operators.columns import pack_struct
from firstlight.operators.dedup import aggregate_per_key
from firstlight.operators.dictionary import get_latest_entries, look_up
from firstlight.operators.ranking import with_total
from firstlight.plans.clean import name_carriers
from firstlight.plans.new_devices import activations
from firstlight.sources.inputs import Inputs
from firstlight.storage.scratch import cut_lineage

_SIM_CARRIER_COLUMNS = ("sim1_carrier", "sim2_carrier")


def count_carrier_pairs(new_handsets: DataFrame) -> DataFrame:
    """Count activations per carrier pair; `lift` is the ratio to the count expected by chance."""
    dual_sim = new_handsets.where(
        is_non_empty("sim1_carrier") & is_non_empty("sim2_carrier")
    )
    pairs = cut_lineage(
        dual_sim.groupBy(*_SIM_CARRIER_COLUMNS).agg(F.count("*").alias("activations"))
    )
    observed_share = F.col("activations") / F.col("with_first")
    expected_share = F.col("with_second") / pairs.agg(F.sum("activations")).scalar()
    return (
        pairs.transform(with_total, "activations", ["sim1_carrier"], "with_first")
        .transform(with_total, "activations", ["sim2_carrier"], "with_second")
        .withColumns(
            {"share_of_first": observed_share, "lift": observed_share / expected_share}
        )
        .drop("with_first", "with_second")
    )


def compute_carrier_churn(reports: DataFrame, carrier_names: DataFrame) -> DataFrame:
    """Count devices retained, gained and lost per carrier, using their earliest and latest SIM."""
    carrier_code = extract_first_match("imsi", r"\A(\d{5})\d{10}\z", 1).alias("code")
    first_last_carriers = (
        aggregate_per_key(
            reports.select(*DEVICE_KEY, *REPORT, carrier_code).dropna(),
            DEVICE_KEY,
            F.min_by("code", pack_struct(REPORT)).alias("first"),
            F.max_by("code", pack_struct(REPORT)).alias("last"),
        )
        .withColumn("stayed", F.col("first") == F.col("last"))
        .unpivot("stayed", ["first", "last"], "end", "carrier_code")
    )
    is_retained = F.col("stayed")
    is_latest = F.col("end") == "last"
    churn = first_last_carriers.groupBy("carrier_code").agg(
        F.count_if(is_retained & is_latest).alias("kept"),
        F.count_if(~is_retained & is_latest).alias("gained"),
        F.count_if(~is_retained & ~is_latest).alias("lost"),
    )
    enriched = look_up(
        churn, get_latest_entries(carrier_names), "carrier_code", "carrier_name"
    )
    net = F.col("gained") - F.col("lost")
    return enriched.select(
        "carrier_code", "carrier_name", "kept", "gained", "lost", net.alias("net")
    )


def dual_sim_carrier_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the carrier pairs on dual-SIM handsets at activation."""
    inputs = Inputs(spark, data_dir)
    new_handsets = activations(inputs, "brands", "sim1_carrier", "secondoperator")
    return count_carrier_pairs(
        name_carriers(new_handsets, inputs.dictionary("carrier_names"))
    )


def carrier_gains_and_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute device churn per carrier across all delivered days."""
    inputs = Inputs(spark, data_dir)
    reports = inputs.reports(*DEVICE_KEY, *REPORT, "imsi")
    return compute_carrier_churn(reports, inputs.dictionary("carrier_names"))
