"""Language identification by Bayesian fusion of text and metadata signals.

    posterior  ∝  host prior × P(text | language) × P(declared | language) × P(suffix | language)

For long texts the likelihood dominates, even over a wrong declaration; short texts rely on metadata.
The host prior is estimated from the corpus: each text casts a soft vote from its likelihoods. A
host's votes are smoothed towards those of the other hosts in its domain, which are smoothed towards
the whole corpus. A text's own vote is excluded from its host's total to avoid double counting.

A null or unknown declaration, suffix (TLD) or host is ignored. A text that is null, empty or has no
letters is labeled from the other signals but isn't accepted. Ties go to the language that sorts
first. Duplicate rows each vote and each produce an output row. Empty input gives empty output.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlight.llm.corpus import (
    limit_arrow_batch_size,
    select_preserving_schema,
    text_key,
    text_or_empty,
)
from firstlight.llm.language_model import LanguageModel
from firstlight.llm.spans import nested_literal, let
from firstlight.operators.joins import join_salted, join_sparse
from firstlight.storage.scratch import cut_lineage

# Country-code TLDs that have one dominant language.
COUNTRY_TLDS_BY_LANGUAGE = {
    "ar": "ae eg jo sa",
    "cs": "cz",
    "da": "dk",
    "de": "at de li",
    "el": "gr",
    "en": "au ie nz uk us",
    "es": "ar bo cl cr cu ec es mx pe py uy ve",
    "fi": "fi",
    "fr": "ci fr mc sn",
    "hu": "hu",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "no": "no",
    "pl": "pl",
    "pt": "ao br pt",
    "ro": "ro",
    "ru": "ru",
    "sv": "se",
    "th": "th",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn tw",
}

_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b[^<>]*?content-language["']?\s+content\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = r"^(?:[A-Za-z][\w+.-]*+:)?//(?:[^/?#@]*+@)?([^/?#:]*[^/?#:.])"
_DOMAIN_PATTERN = (
    r"(?<![^.])[^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++)\z"
)


@dataclass(frozen=True)
class FusionConfig:
    """Signal weights and acceptance thresholds for language identification.

    A declaration or a TLD is `declared_odds` or `suffix_odds` times as likely under its language
    as under any other. `smoothing` is the weight of the parent prior, as a pseudo-count of texts.
    """

    declared_odds: float = 20.0
    suffix_odds: float = 5.0
    smoothing: float = 10.0
    min_confidence: float = 0.5
    min_familiarity: float = 0.35


def extract_page_signals(pages: DataFrame) -> DataFrame:
    """Extract (`page_id`, `text`, `declared`, `host`) from the `url` and `html` of web pages."""
    html = text_or_empty("html")
    declarations = (
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in _LANGUAGE_DECLARATION_PATTERNS
    )
    return pages.select(
        "page_id",
        F.regexp_replace(html, _MARKUP_PATTERN, " ").alias("text"),
        F.lower(F.coalesce(*declarations)).alias("declared"),
        F.nullif(
            F.lower(F.regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1)), F.lit("")
        ).alias("host"),
    )


def extract_document_signals(
    docs: DataFrame, id_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Extract signals from plain documents, with a null `declared` and `source` as the host."""
    declared = F.lit(None).cast("string")
    host = F.col("source").cast("string")
    return docs.select(*id_cols, text_or_empty(), declared, host).toDF(
        *id_cols, "text", "declared", "host"
    )


def identify_languages(
    signals: DataFrame,
    id_cols: Sequence[str],
    model: LanguageModel,
    config: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Return (*`id_cols`, `language`, `confidence`, `accepted`) from `text`, `declared` and `host`.

    `confidence` is the posterior probability of `language`. A text is accepted if it meets both the
    confidence and familiarity thresholds; the latter rejects languages the model wasn't trained on.
    """
    limit_arrow_batch_size(signals.sparkSession)
    scores = model.score(text_or_empty()).alias("scores")
    scored = cut_lineage(
        signals.select(F.struct(*id_cols).alias("ids"), "declared", "host", scores)
    )
    is_familiar = F.col("scores.familiarity") >= config.min_familiarity
    log_likelihoods = F.col("scores.log_likelihoods")
    vote = F.transform(
        _softmax(log_likelihoods), lambda prob: prob * is_familiar.cast("int")
    )
    df = _with_prior(
        scored.withColumn("vote", vote), len(model.languages), config.smoothing
    )

    languages = F.lit(list(model.languages))
    language_by_tld = {
        tld: language
        for language, tlds in COUNTRY_TLDS_BY_LANGUAGE.items()
        for tld in tlds.split()
    }
    tld = F.regexp_extract("host", r"\.([a-z]++)\z", 1)
    df = df.withColumn(
        "implied", nested_literal(language_by_tld, "map<string, string>")[tld]
    )

    def log_posterior(prior: Column, i: Column) -> Column:
        def signal_log_odds(col_name: str, odds: float) -> Column:
            return F.when(F.col(col_name) == languages[i], math.log(odds)).otherwise(
                0.0
            )

        log_odds = signal_log_odds("declared", config.declared_odds) + signal_log_odds(
            "implied", config.suffix_odds
        )
        return F.log(prior) + log_likelihoods[i] + log_odds

    df = df.withColumn("posterior", _softmax(F.transform("prior", log_posterior)))
    confidence = F.array_max("posterior")
    best_position = F.array_position("posterior", confidence).cast("int")
    return df.select(
        "ids.*",
        F.element_at(languages, best_position).alias("language"),
        F.round(confidence, 6).alias("confidence"),
        (is_familiar & (confidence >= config.min_confidence)).alias("accepted"),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    config: FusionConfig = FusionConfig(),
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows of `docs` accepted as one of the `wanted` languages (default: any)."""

    def filter_accepted(df: DataFrame) -> DataFrame:
        join_key = F.struct(
            text_key().alias("text"), F.col("source").cast("string").alias("source")
        )
        keyed = df.withColumn("origin", join_key)
        signals = extract_document_signals(keyed, ["origin"])
        is_accepted = F.col("accepted") & F.col("language").isin(
            *(wanted or model.languages)
        )
        rejected = identify_languages(signals, ["origin"], model, config).where(
            ~is_accepted
        )
        rejected_keys = cut_lineage(rejected.select("origin").distinct())
        return join_sparse(keyed, rejected_keys, ["origin"], "left_anti")

    return select_preserving_schema(docs, ["text", "source"], filter_accepted)


def _with_prior(df: DataFrame, num_languages: int, smoothing: float) -> DataFrame:
    """Add each row's `prior` over the languages, estimated from the other rows' `vote` values."""

    def sum_votes(votes_col: str, output_col: str) -> Column:
        return F.array(
            *(F.sum(F.col(votes_col)[i]) for i in range(num_languages))
        ).alias(output_col)

    def smooth_votes(total_col: str, excluded_col: str, parent_prior: Column) -> Column:
        other_votes = F.zip_with(
            total_col,
            excluded_col,
            lambda total, excluded: F.greatest(total - excluded, F.lit(0.0)),
        )
        return _normalize(
            F.zip_with(
                other_votes, parent_prior, lambda count, prob: count + smoothing * prob
            )
        )

    domain = F.coalesce(F.regexp_substr("host", F.lit(_DOMAIN_PATTERN)), "host")
    hosts = cut_lineage(
        df.groupBy("host")
        .agg(sum_votes("vote", "host_votes"))
        .withColumn("domain", domain)
    )
    corpus_votes = hosts.agg(sum_votes("host_votes", "votes")).first().votes
    corpus_prior = _normalize(F.lit([(votes or 0.0) + 1.0 for votes in corpus_votes]))
    domains = hosts.groupBy("domain").agg(sum_votes("host_votes", "domain_votes"))
    parent_priors = join_salted(hosts, domains, ["domain"]).select(
        "host",
        "host_votes",
        smooth_votes("domain_votes", "host_votes", corpus_prior).alias("parent"),
    )
    prior = F.coalesce(
        smooth_votes("host_votes", "vote", F.col("parent")), corpus_prior
    )
    return join_salted(df, cut_lineage(parent_priors), ["host"], "left").withColumn(
        "prior", prior
    )


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return let(
            total, lambda denominator: F.transform(values, lambda x: x / denominator)
        )

    return let(weights, divide_by_sum)


def _softmax(logits: Column) -> Column:
    def shifted_exp(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda max_logit: F.transform(values, lambda x: F.exp(x - max_logit)),
        )

    return _normalize(let(logits, shifted_exp))
