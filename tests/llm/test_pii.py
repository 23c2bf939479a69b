"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from firstlight.llm import queries
from firstlight.llm.pii import sanitise
from tests.llm.support import (
    make_documents,
    make_numbered_documents,
    prose,
    write_table,
    with_clashing_columns,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
# Skip texts that lack these characters: the naive regexes cannot match and take quadratic time to fail.
REQUIRED_SUBSTRINGS = {"email": "@", "ip": "."}


def reference_report(text: str) -> tuple:
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, is_valid)) in enumerate(PII_RULES.items())
        if REQUIRED_SUBSTRINGS.get(kind, "") in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )
    formatted_spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    counts = Counter(kind for _, _, kind, _ in spans)
    return (
        *(counts[kind] for kind in PII_RULES),
        hashlib.sha256(formatted_spans.encode()).hexdigest(),
        formatted_spans,
    )


def test_detected_entities_match_reference_regexes(spark, corpus_rows, tmp_path):
    rng = random.Random(0)
    fragments = [*"a_.@-+() 😀\n", ".", "1", "00", "255", "256", "x@y.z", "1.2.3"]
    fragments += ["4111 1111", "+49 30"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.2.3.4", "+4111111111119"]
    texts += [
        "a@b" + ".c" * 9000,
        " ".join(f"user{i}@host.example" for i in range(5000)),
    ]
    rows = [*corpus_rows, *enumerate(texts, 10_000)]
    input_dir = write_table(
        with_clashing_columns(make_documents(spark, rows)), tmp_path
    )
    actual = Counter(
        (
            *row[:6],
            ",".join(s for s in row.spans.split(",") if not s.startswith("term:")),
        )
        for row in queries.personal_data(spark, input_dir).collect()
    )
    assert actual == Counter((row[0], *reference_report(row[1] or "")) for row in rows)


def test_identifying_terms_are_generalised_or_removed(spark):
    texts = [f"{prose(i)} please write to the market or call" for i in range(200)]
    texts_with_email = [
        f"{prose(i, 300)} {'.' * 60} write to Marwick at mw@mail.example"
        for i in range(9)
    ]
    near_duplicates = [
        f"{prose('copy', 2000)} {i} {'.' * 60} Tolliver 10.0.0.1" for i in range(9)
    ]
    cases = {
        "Ask Marwick, or MARWICK's aunt": "Ask mar*, or mar*'s aunt",
        "call Zyx😀 +1 (555) 010-0199 please": "call [REMOVED]😀 [PHONE] please",
        "İsmailog\u0306lu 10.0.0.2": "[REMOVED] [IP]",
        "Tolliver is named in a text without personal data": None,
    }
    result_rows = sanitise(
        make_numbered_documents(
            spark, [*texts, *texts_with_email, *near_duplicates, *cases]
        )
    ).collect()
    sanitised = [row.sanitised for row in sorted(result_rows)]
    assert sanitised[:200] == texts
    assert all(
        text.endswith("... write to mar* at [EMAIL]") for text in sanitised[200:209]
    )
    assert sanitised[218:] == [
        expected or original for original, expected in cases.items()
    ]


def sanitised_texts(spark, texts: list[str]) -> list[str]:
    return [
        row.sanitised
        for row in sorted(sanitise(make_numbered_documents(spark, texts)).collect())
    ]


@pytest.mark.parametrize("size", [200, 4000])
def test_term_identifying_frequent_entity_is_masked_across_corpus_sizes(spark, size):
    words = [*prose("vocabulary", 40).split(), "market"]
    bodies = [" ".join(random.Random(i).sample(words, len(words))) for i in range(size)]
    texts_with_email = [
        f"{body} Marwick mw@mail.example" for body in bodies[: size // 10]
    ]
    duplicates = [f"{body} ask Marwick" for body in bodies[: size // 100]] * 30
    sanitised = sanitised_texts(spark, [*bodies, *texts_with_email, *duplicates])
    assert sanitised[:size] == bodies
    assert all(
        text.endswith((" mar* [EMAIL]", " ask mar*")) for text in sanitised[size:]
    )


def test_name_is_masked_regardless_of_distance_from_entity(spark):
    texts = [f"{prose(i)} market" for i in range(200)]
    adjacent_mentions = [f"{prose(i)} Marwick mw@mail.example" for i in range(2)]
    distant_mentions = [f"Marwick {prose(i)} mw@mail.example" for i in range(2, 10)]
    rare_mentions = [f"Marlowe {prose(i)} 10.0.0.3" for i in range(10, 13)]
    texts_with_names = [
        *adjacent_mentions,
        *distant_mentions,
        *rare_mentions,
        "Marlowe",
        f"Marsden {prose(13)} 10.0.0.4",
    ]
    sanitised = sanitised_texts(spark, [*texts, *texts_with_names])
    assert sanitised[:200] == texts
    assert all("mar*" in text and "Mar" not in text for text in sanitised[200:])


def test_masked_terms_match_brute_force_scoring(spark):
    rng = random.Random(0)
    entities_by_doc = [set() for _ in range(150)]
    for octet in range(60):
        for entities in rng.sample(entities_by_doc[:50], rng.randint(1, 2)):
            entities.add(f"10.0.0.{octet}")
    texts = [
        " ".join([prose(i), *sorted(entities)])
        for i, entities in enumerate(entities_by_doc)
    ]
    terms_by_doc = [set(re.findall("[a-z]{3,}", text)) for text in texts]
    doc_freqs = Counter(
        item for items in [*terms_by_doc, *entities_by_doc] for item in items
    )
    cooccurrences = Counter(
        (t, e) for ts, es in zip(terms_by_doc, entities_by_doc) for t in ts for e in es
    )

    def compute_disclosure_score(term: str, entity: str) -> float:
        p_entity_given_term = cooccurrences[term, entity] / doc_freqs[term]
        return 1 - math.log(p_entity_given_term) / math.log(
            doc_freqs[entity] / (len(texts) + 1)
        )

    for i, spans, _ in sanitise(make_numbered_documents(spark, texts)).collect():
        masked_terms = {
            texts[i][span.start : span.end] for span in spans if span.kind == "term"
        }
        assert masked_terms == {
            t
            for t in terms_by_doc[i]
            for e in entities_by_doc[i]
            if compute_disclosure_score(t, e) >= 0.9
        }
