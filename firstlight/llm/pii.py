"""Redact PII and the quasi-identifier terms that could re-identify it.

Email addresses, IP addresses, card numbers and phone numbers are the protected entities. Masking an
entity is not enough if a co-occurring term, such as a name, still identifies it. Following Sánchez
and Batet, "C-sanitized: A Privacy Model for Document Redaction and Sanitization" (2016), disclosure
risk is estimated from corpus-wide statistics:

    disclosure(term, entity) = PMI(entity; term) / IC(entity)
                             = 1 - log p(entity | term) / log p(entity)

A term and an entity co-occur if they appear anywhere in the same text. Disclosure is 1 for a term
that occurs only with the entity, and 0 for one that is independent of it. A term at or above the
threshold is generalised to its stem, such as "kow*", or removed if the stem also reaches the
threshold.

Null text is treated as empty and has no spans. Each input row produces one output row, regardless
of `doc_id`, and identical texts get identical spans. Probabilities are computed over distinct
texts, so duplicates do not affect scores. Empty input produces an empty result.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlight.llm.corpus import text_key, select_texts
from firstlight.llm.spans import (
    find_matches,
    make_finding,
    let,
    prefix_max_ends,
    replace_spans,
)
from firstlight.operators.joins import join_salted, join_sparse
from firstlight.operators.key_filter import KeyFilter, prefilter_by_keys
from firstlight.storage.scratch import cut_lineage

_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = f"{_TERM_CHARACTER}{{3,}}+"
_REDACTION_PLACEHOLDER = "[REMOVED]"
_SHINGLE_TERMS = 3
_MINHASH_SHINGLES = 4


class EntityKind(NamedTuple):
    """A PII type: matches of `pattern` that pass `valid`, identified by their `canonical` form.

    `clue` is a character class present in every match, used as a cheap prefilter to skip most texts.
    """

    name: str
    clue: str
    pattern: str
    valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])[digit.cast("int")]
        return F.when(index % 2 == 1, doubled).otherwise(digit.cast("int"))

    reversed_digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0))
    checksum = F.aggregate(
        F.transform(reversed_digits, luhn_value), F.lit(0), lambda acc, x: acc + x
    )
    return F.length(_extract_digits(value)).between(12, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# Matching starts only at the beginning of a character run and never backtracks, so it stays linear.
_EMAIL_PATTERN = r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ENTITY_KINDS = (
    EntityKind("email", "@", _EMAIL_PATTERN, F.isnotnull, F.lower),
    EntityKind("ip", "0-9", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip, F.lower),
    EntityKind("card", "0-9", r"[0-9](?:[ -]?[0-9]){11,}+", _is_card, _extract_digits),
    EntityKind("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, _extract_digits),
)


@dataclass(frozen=True)
class RedactionPolicy:
    """Term redaction settings. Terms scoring at least `max_disclosure` for an entity are redacted
    from all texts containing that entity. A term's stem is its first `stem_chars` characters.

    A term is also redacted corpus-wide if the association appears in at least `min_witnesses`
    unrelated texts and is statistically significant.
    """

    max_disclosure: float = 0.9
    min_witnesses: int = 3
    stem_chars: int = 3


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Redact PII, returning (`doc_id`, `spans`, `sanitised`) for each (`doc_id`, `text`) row.

    `spans` lists all entities, plus any disclosing terms outside them (kind "term"), with offsets
    in code points. `sanitised` is the text with each span replaced.
    """
    texts = select_texts(docs).withColumn("text_key", text_key())
    distinct_texts = _deduplicate_texts(texts)
    term_spans = _find_term_spans(
        distinct_texts, _find_terms_to_redact(distinct_texts, policy)
    )

    def make_entity_finding(kind: EntityKind, match: Column) -> Column:
        rank = ENTITY_KINDS.index(kind)
        placeholder = f"[{kind.name.upper()}]"
        return make_finding(match, F.lit(rank), F.lit(kind.name), F.lit(placeholder))

    def drop_covered_terms(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans, lambda s, i: (s["kind"] != "term") | (s["end"] > max_ends[i])
            )

        return let(prefix_max_ends(spans), filter_spans)

    findings = F.concat(
        _extract_entities(F.col("text"), make_entity_finding),
        F.coalesce("term_spans", F.array()),
    )
    return (
        join_sparse(texts, term_spans, ["text_key"])
        .withColumn("spans", let(F.sort_array(findings), drop_covered_terms))
        .select(
            "doc_id",
            "spans",
            replace_spans(F.col("text"), F.col("spans")).alias("sanitised"),
        )
    )


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Return distinct (`text_key`, `text`) rows, shuffling only the possible duplicates."""
    texts = texts.select("text_key", "text")
    key_hash = F.xxhash64("text_key")
    duplicate_keys = cut_lineage(
        texts.groupBy("text_key").count().where(F.col("count") > 1)
    )
    maybe_duplicate = KeyFilter.of(duplicate_keys, key_hash).might_contain(key_hash)
    return texts.where(~maybe_duplicate).unionByName(
        cut_lineage(texts.where(maybe_duplicate).distinct())
    )


def _extract_entities(
    text: Column, map_match: Callable[[EntityKind, Column], Column]
) -> Column:
    """Return an array of `map_match(kind, match)` for each entity in `text`, ordered by kind."""

    def extract_kind(kind: EntityKind) -> Column:
        matches = find_matches(text, F.lit(kind.pattern))
        valid_matches = F.filter(matches, lambda match: kind.valid(match["value"]))
        return F.transform(valid_matches, lambda match: map_match(kind, match))

    is_candidate = text.rlike(
        f"[{''.join(dict.fromkeys(kind.clue for kind in ENTITY_KINDS))}]"
    )
    return F.when(is_candidate, F.concat(*map(extract_kind, ENTITY_KINDS))).otherwise(
        F.array()
    )


def _extract_terms(text: Column) -> Column:
    """Extract the terms in `text`, preserving case and duplicates."""
    return F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0)


def _distinct_terms(text: Column) -> Column:
    return F.array_distinct(
        F.transform(_extract_terms(text), lambda term: F.lower(term))
    )


def _stem(term: Column, policy: RedactionPolicy) -> Column:
    return F.concat(F.substring(term, 1, policy.stem_chars), F.lit("*"))


def _terms_and_stems(text: Column, policy: RedactionPolicy) -> Column:
    def append_stems(terms: Column) -> Column:
        return F.concat(
            terms, F.array_distinct(F.transform(terms, lambda t: _stem(t, policy)))
        )

    return let(_distinct_terms(text), append_stems)


def _minhash_signature(text: Column) -> Column:
    """Compute a hashed bottom-k MinHash signature, which near-duplicate texts usually share."""

    def hash_shingles(term_hashes: Column) -> Column:
        offsets = range(_SHINGLE_TERMS)
        return F.transform(
            term_hashes,
            lambda _, i: F.xxhash64(*(F.get(term_hashes, i + k) for k in offsets)),
        )

    term_hashes = F.transform(
        _extract_terms(text), lambda term: F.xxhash64(F.lower(term))
    )
    sorted_hashes = F.sort_array(F.array_distinct(let(term_hashes, hash_shingles)))
    return F.xxhash64(F.slice(sorted_hashes, 1, _MINHASH_SHINGLES))


def _find_texts_with_entities(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return (`text_key`, `entities`, `terms`, `witness`) for each text containing an entity.

    `witness` is the text's MinHash signature, used to avoid counting near duplicates separately.
    """

    def hash_entity(kind: EntityKind, match: Column) -> Column:
        return F.xxhash64(F.lit(kind.name), kind.canonical(match["value"]))

    def build_features(entities: Column) -> Column:
        features = F.struct(
            F.array_distinct(entities).alias("entities"),
            _terms_and_stems(F.col("text"), policy).alias("terms"),
            _minhash_signature(F.col("text")).alias("witness"),
        )
        return F.when(F.size(entities) > 0, F.array(features))

    return texts.select(
        "text_key",
        F.inline(let(_extract_entities(F.col("text"), hash_entity), build_features)),
    )


def _compute_document_frequencies(
    texts: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return the document frequency of each term and stem as (`term`, `documents`)."""
    term = F.explode(_terms_and_stems(F.col("text"), policy)).alias("term")
    return texts.select(term).groupBy("term").agg(F.count("*").alias("documents"))


def _count_entity_mentions(entity_texts: DataFrame) -> DataFrame:
    """Return (`text_key`, `entities`), with each entity's text count (`mentions`) and the total
    term count of those texts (`volume`).

    Entities that occur in exactly the same texts have the same scores, so only one representative
    is kept. A long list of addresses then costs no more than a single address.
    """
    term_count = F.size("terms").alias("size")
    entity = F.explode("entities").alias("entity")
    mentions = cut_lineage(entity_texts.select("text_key", term_count, entity))
    entity_stats = mentions.groupBy("entity").agg(
        F.count("*").alias("mentions"),
        F.sum("size").alias("volume"),
        F.bit_xor(F.xxhash64("text_key")).alias("texts"),
    )
    representatives = entity_stats.groupBy("texts", "mentions", "volume").agg(
        F.min("entity").alias("entity")
    )
    return (
        join_salted(mentions, representatives, ["entity"])
        .groupBy("text_key")
        .agg(F.collect_list(F.struct("entity", "mentions", "volume")).alias("entities"))
    )


def _exceeds_max_disclosure(
    pair_count: Column, mentions: Column, num_texts: int, policy: RedactionPolicy
) -> Column:
    """Check whether a term in `documents` of `num_texts` texts reaches the disclosure threshold."""
    disclosure = 1 - F.log(pair_count / F.col("documents")) / F.log(
        mentions / (num_texts + 1)
    )
    return disclosure >= policy.max_disclosure


def _find_cooccurring_terms(
    entity_texts: DataFrame,
    doc_freqs: DataFrame,
    num_texts: int,
    policy: RedactionPolicy,
) -> DataFrame:
    """Return one row per text, `entity` and co-occurring `term`, pruning terms that are too common.

    Disclosure is highest when a term appears in every text containing the entity. Pairs whose upper
    bound is below the threshold are never generated, which does not affect the result.
    """

    def can_disclose(mentions: Column) -> Column:
        return _exceeds_max_disclosure(mentions, mentions, num_texts, policy)

    entities = cut_lineage(_count_entity_mentions(entity_texts))
    max_mentions = entities.agg(F.max(F.array_max("entities.mentions"))).scalar()
    terms = entity_texts.select("text_key", "witness", F.explode("terms").alias("term"))
    rare_terms = cut_lineage(
        join_salted(terms, doc_freqs.where(can_disclose(max_mentions)), ["term"])
    )
    candidate_entities = F.filter(
        "entities", lambda entity: can_disclose(entity["mentions"])
    )
    return join_salted(rare_terms, entities, ["text_key"]).select(
        *rare_terms.columns, F.inline(candidate_entities)
    )


def _is_significant(corpus_volume: Column) -> Column:
    """Check whether a term-entity association is significant, correcting for multiple comparisons.

    Among the `volume` terms of long texts, a few always recur by chance. The Chernoff bound on that
    probability is exp(-log_likelihood_ratio), so fewer than one false positive is expected above
    log(`volume`).
    """

    def weighted_log_ratio(count: Column, expected_rate: Column) -> Column:
        return F.when(
            count > 0, count * F.log(count / F.col("documents") / expected_rate)
        ).otherwise(0.0)

    pair_count = F.col("together")
    expected_rate = F.col("volume") / (corpus_volume + 1)
    log_likelihood_ratio = weighted_log_ratio(
        pair_count, expected_rate
    ) + weighted_log_ratio(F.col("documents") - pair_count, 1 - expected_rate)
    return (pair_count > expected_rate * F.col("documents")) & (
        log_likelihood_ratio > F.log("volume")
    )


def _find_disclosing_pairs(
    cooccurrences: DataFrame, num_texts: int, policy: RedactionPolicy
) -> DataFrame:
    """Return counts for (`entity`, `term`) pairs, including stems, that reach `max_disclosure`."""
    return (
        cooccurrences.groupBy("entity", "term", "mentions", "volume", "documents")
        .agg(
            F.count("*").alias("together"),
            F.count_distinct("witness").alias("witnesses"),
        )
        .where(
            _exceeds_max_disclosure(
                F.col("together"), F.col("mentions"), num_texts, policy
            )
        )
    )


def _find_terms_to_redact(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return (`text_key`, `term`, `replacement`) for each term to redact from distinct `texts`."""
    num_texts = texts.count()
    doc_freqs = cut_lineage(_compute_document_frequencies(texts, policy))
    entity_texts = cut_lineage(_find_texts_with_entities(texts, policy))
    cooccurrences = cut_lineage(
        _find_cooccurring_terms(entity_texts, doc_freqs, num_texts, policy)
    )
    disclosing_pairs = cut_lineage(
        _find_disclosing_pairs(cooccurrences, num_texts, policy)
    )
    is_stem = F.col("term").endswith("*")
    redactions = join_salted(
        cooccurrences, disclosing_pairs.where(~is_stem), ["entity", "term"]
    )
    redactions = redactions.select("text_key", "term")

    is_significant = _is_significant(doc_freqs.agg(F.sum("documents")).scalar())
    global_terms = disclosing_pairs.where(
        ~is_stem & (F.col("witnesses") >= policy.min_witnesses) & is_significant
    )
    if not global_terms.isEmpty():
        global_terms = global_terms.select("term").distinct()
        occurrences = texts.select(
            "text_key", F.explode(_extract_terms(F.col("text"))).alias("term")
        )
        occurrences = prefilter_by_keys(
            occurrences.withColumn("term", F.lower("term")), global_terms, ["term"]
        )
        redactions = redactions.unionByName(
            join_salted(cut_lineage(occurrences.distinct()), global_terms, ["term"])
        )

    stemmed = cut_lineage(redactions.distinct()).withColumn(
        "stem", _stem(F.col("term"), policy)
    )
    disclosing_stems = (
        disclosing_pairs.where(is_stem)
        .select("term", F.lit(_REDACTION_PLACEHOLDER))
        .toDF("stem", "removal")
    )
    with_removals = join_salted(stemmed, disclosing_stems.distinct(), ["stem"], "left")
    replacement = F.coalesce("removal", "stem").alias("replacement")
    return cut_lineage(with_removals.select("text_key", "term", replacement))


def _find_term_spans(texts: DataFrame, redactions: DataFrame) -> DataFrame:
    """Return (`text_key`, `term_spans`) locating every occurrence of each text's terms to redact."""
    match = F.explode(find_matches(F.col("text"), F.lit(_TERM_PATTERN))).alias("match")
    occurrences = prefilter_by_keys(texts, redactions, ["text_key"]).select(
        "text_key", match
    )
    occurrences = occurrences.withColumn("term", F.lower("match.value"))
    span = make_finding(
        F.col("match"), F.lit(len(ENTITY_KINDS)), F.lit("term"), F.col("replacement")
    )
    return cut_lineage(
        prefilter_by_keys(occurrences, redactions, ["text_key", "term"])
        .distinct()
        .join(redactions, ["text_key", "term"])
        .groupBy("text_key")
        .agg(F.collect_list(span).alias("term_spans"))
    )
