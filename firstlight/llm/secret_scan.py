"""Detect and redact credentials, using a trigram index to prefilter texts.

Each rule's pattern runs only on the candidate texts returned by the index. A rule with no required
trigram runs on all texts. Only candidate texts are shuffled.

Null text is treated as empty and has no spans. Each input row produces one output row, regardless
of `doc_id`. Spans from different rules may overlap. Empty input produces an empty result.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlight.llm.corpus import select_texts
from firstlight.llm.spans import (
    nested_literal,
    find_matches,
    make_finding,
    replace_spans,
)
from firstlight.llm.trigram_index import MATCH_ALL, TrigramIndex, build_trigram_query
from firstlight.operators.joins import join_sparse
from firstlight.storage.scratch import cut_lineage


class SecretRule(NamedTuple):
    """A detection rule that reports the leftmost non-overlapping matches of `pattern`.

    Matches whose capture `group` is shorter than `min_length` are discarded.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Documented formats of common credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{1,40}-----|(?:\s++[A-Za-z0-9+/=]{16,}+)*+)",
    ),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{10,}+\.eyJ[\w-]{10,}+\.[\w-]{10,}+"),
    SecretRule("url_password", r"://[^\s:/@]{1,100}:[^\s/@]{3,200}@"),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("aws_session", r"\bASIA[A-Z0-9]{16}\b(?<![A-Z]{16})"),
    SecretRule("azure_storage", r"AccountKey=[A-Za-z0-9+/]{40,}=*"),
    SecretRule("google_api", r"\bAIza[\w-]{35}"),
    SecretRule("github", r"\bgh[opsu]_[A-Za-z0-9]{36,}|\bgithub_pat_\w{50,}"),
    SecretRule("gitlab", r"\bglpat-[\w-]{20,}"),
    SecretRule("slack", r"\bxox[abp]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("sendgrid", r"\bSG\.[\w-]{22}\.[\w-]{43}"),
    SecretRule("npm", r"\bnpm_[A-Za-z0-9]{36}"),
    SecretRule("pypi", r"\bpypi-[\w-]{50,}"),
    SecretRule("hugging_face", r"\bhf_[A-Za-z]{34}\b"),
)

_RULE_SCHEMA = "struct<kind: string, pattern: string, group: int, min_length: int>"


def scan_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Redact secrets, returning (`doc_id`, `spans`, `redacted`) for each (`doc_id`, `text`) row.

    `spans` use code point offsets and are sorted by start, then by the rule's index in `rules`.
    """
    texts = select_texts(docs).withColumn("text_hash", F.xxhash64("text"))
    queries = dict(enumerate(build_trigram_query(rule.pattern) for rule in rules))
    indexed_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    rule_ids = nested_literal(
        [rule_id for rule_id in queries if rule_id not in indexed_queries], "array<int>"
    )
    if indexed_queries:
        trigrams = set().union(
            *(query.trigrams() for query in indexed_queries.values())
        )
        candidates = cut_lineage(
            TrigramIndex.build(texts, trigrams).candidates(indexed_queries)
        )
        texts = join_sparse(texts, candidates, ["text_hash"])
        rule_ids = F.concat(rule_ids, F.coalesce("queries", F.array()))
    rule_lookup = nested_literal(
        [rule._asdict() for rule in rules], f"array<{_RULE_SCHEMA}>"
    )
    findings = F.transform(
        rule_ids,
        lambda rule_id: _find_valid_matches(
            F.col("text"), rule_lookup[rule_id], rule_id
        ),
    )
    return texts.withColumn("spans", F.sort_array(F.flatten(findings))).select(
        "doc_id",
        "spans",
        replace_spans(F.col("text"), F.col("spans")).alias("redacted"),
    )


def _find_valid_matches(text: Column, rule: Column, rank: Column) -> Column:
    def meets_min_length(match: Column) -> Column:
        group = F.call_function(
            "regexp_extract", match["value"], rule["pattern"], rule["group"]
        )
        return F.length(group) >= rule["min_length"]

    matches = F.filter(find_matches(text, rule["pattern"]), meets_min_length)
    return F.transform(
        matches,
        lambda match: make_finding(match, rank, rule["kind"], F.lit("[SECRET]")),
    )
