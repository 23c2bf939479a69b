"""Tests for secret scanning. All keys, tokens and passwords are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from firstlight.llm import queries
from firstlight.llm.secret_scan import RULES, SecretRule, scan_secrets
from firstlight.llm.trigram_index import (
    MATCH_ALL,
    TrigramIndex,
    TrigramQuery,
    build_trigram_query,
)
from tests.llm.support import (
    make_documents,
    make_numbered_documents,
    prose,
    write_table,
    with_clashing_columns,
)

BASE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}

EXAMPLES = {
    "assign": "Api_Key' = 'made-up",
    "access": "AKIA" + "X1" * 8,
    "hex": "0f" * 12,
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nmade-up\n-----END RSA PRIVATE KEY-----",
    "jwt": ".".join(["eyJ" + "x" * 12] * 3),
    "url_password": "://someone:made-up@",
    "bearer": "Bearer " + "x" * 20,
    "aws_session": "ASIA" + "X1" * 8,
    "azure_storage": "AccountKey=" + "x" * 40,
    "google_api": "AIza" + "x" * 35,
    "github": "ghp_" + "x" * 36,
    "gitlab": "glpat-" + "x" * 20,
    "slack": "xoxb-" + "x" * 10,
    "stripe": "sk_live_" + "x" * 16,
    "sendgrid": f"SG.{'x' * 22}.{'x' * 43}",
    "npm": "npm_" + "x" * 36,
    "pypi": "pypi-" + "x" * 50,
    "hugging_face": "hf_" + "x" * 34,
}


def reference_report(text: str) -> tuple:
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            BASE_RULES.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    formatted_spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    counts = Counter(kind for _, _, kind, _ in spans)
    return (
        *(counts[kind] for kind in BASE_RULES),
        hashlib.sha256(formatted_spans.encode()).hexdigest(),
        formatted_spans,
    )


def matches_query(query: TrigramQuery | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return {"AND": all, "OR": any}[query.operator](
        matches_query(operand, text) for operand in query.operands
    )


def test_query_matches_full_scan(spark, corpus_rows, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"=: \"'é😀\n",
        "token",
        "PassWd",
        "apikey",
        "API_KEY",
        "ſecret",
        "toKen",
        "abc",
    ]
    fragments += ["AKIA", "ABCD1234", "0123456789ab"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(2000)]
    texts += ["token=token: abcdefg", "secret=abcdef " * 5000]
    rows = [*corpus_rows, *enumerate(texts, 10_000)]
    input_dir = write_table(
        with_clashing_columns(make_documents(spark, rows)), tmp_path
    )
    actual = Counter(row[:6] for row in queries.secrets(spark, input_dir).collect())
    assert actual == Counter((row[0], *reference_report(row[1] or "")) for row in rows)


def test_every_rule_detects_and_redacts_its_example(spark):
    assert list(EXAMPLES) == [rule.kind for rule in RULES]
    texts = [f"é {example} after" for example in EXAMPLES.values()]
    result_rows = sorted(scan_secrets(make_numbered_documents(spark, texts)).collect())
    assert [[span.kind for span in row.spans] for row in result_rows] == [
        [kind] for kind in EXAMPLES
    ]
    assert {row.redacted for row in result_rows} == {"é [SECRET] after"}


def test_rules_without_trigrams_do_not_require_index(spark):
    result_df = scan_secrets(
        make_numbered_documents(spark, ["pin 1234."]), [SecretRule("pin", "[0-9]{4}")]
    )
    assert result_df.first().redacted == "pin [SECRET]."


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{24,}", "ab", "abc|d", "(abc)*", "[^abc]{3}", "a.c"]
)
def test_pattern_without_required_trigrams_yields_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


@pytest.mark.parametrize(
    "pattern",
    [
        RULES[0].pattern,
        "a(bc|d+e)?fgh",
        "(ab){2,}c",
        "x[yz]{3}[^a]w+end",
        "[ab][cd][ef][gh]é?ijk",
    ],
)
@settings(max_examples=60, deadline=None, database=None)
@given(data=st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    query = build_trigram_query(pattern)
    assert not matches_query(query, "unrelated")
    assert matches_query(query, data.draw(st.from_regex(re.compile(pattern, re.ASCII))))


def test_index_returns_exactly_the_texts_matching_each_query(spark):
    texts = [*EXAMPLES.values(), *map(prose, range(20)), "tok and ken, apart"]
    rule_queries = {
        i: q
        for i, r in enumerate(RULES)
        if (q := build_trigram_query(r.pattern)) != MATCH_ALL
    }
    df = make_numbered_documents(spark, texts).withColumn("text_hash", F.col("doc_id"))
    index = TrigramIndex.build(
        df, set().union(*(q.trigrams() for q in rule_queries.values()))
    )
    expected = {
        i: [rule_id for rule_id, q in rule_queries.items() if matches_query(q, text)]
        for i, text in enumerate(texts)
    }
    assert dict(index.candidates(rule_queries).collect()) == {
        i: rule_ids for i, rule_ids in expected.items() if rule_ids
    }
    with pytest.raises(ValueError, match="indexed"):
        index.candidates({0: build_trigram_query("unheard")})
