import random
import re
from collections import Counter

import pytest

from firstlight.llm import queries
from firstlight.llm.license_rules import RULES, LicenseRule
from firstlight.llm.license_scan import scan_licenses
from tests.llm.support import (
    make_documents,
    make_numbered_documents,
    get_executed_plan,
    write_table,
    with_clashing_columns,
)

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "the GNU Lesser\n * General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License": ["agpl"],
    "GNU General Public License as published by the Free Software Foundation, either version 3 "
    "of the License, or (at your option) any later version.": ["gpl-3.0-or-later"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Licensed under CC BY-NC-SA 4.0. All rights reserved.": [
        "cc-by-nc-sa",
        "all-rights-reserved",
    ],
    "Creative Commons Attribution-ShareAlike 3.0": ["cc-by-sa"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "Neither the name of Nobody nor the names of its contributors may be used to endorse or "
    "promote products": ["bsd-3-clause"],
    "Tous droits réservés.": ["all-rights-reserved"],
    "Er kam mit der Bahn. The general public has a driving license. Apache 2 helicopters.": [],
}


def reference_report(text: str) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start, word in enumerate(words)
        if phrase.startswith(word)
        and words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    first = min(starts, default=None)
    last = max(starts, default=None)
    return len(words), len(matches), first, last, ",".join(labels)


def test_base_phrase_results_match_naive_search(spark, corpus_rows, tmp_path):
    rng = random.Random(0)
    words = "MIT mit Apache general public Public license LICENSE lesser licensed LİCENSE é".split()
    words.append("2")
    separators = [" ", " ", " ", "-", "_\n# ", " ", ""]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(30))
        for _ in range(1000)
    ]
    rows = [
        *corpus_rows,
        *enumerate([*texts, *NOTICES, "MIT license, " * 20_000], 10_000),
    ]
    input_dir = write_table(
        with_clashing_columns(make_documents(spark, rows)), tmp_path
    )
    result_df = queries.licenses(spark, input_dir)
    result_rows = result_df.collect()
    assert Counter(r[:6] for r in result_rows) == Counter(
        (r[0], *reference_report(r[1] or "")) for r in rows
    )
    for row in result_rows:
        labels = row.labels.split(",")
        assert labels == sorted(set(labels)) and set(row.base_labels.split(",")) <= {
            *labels,
            "",
        }
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(result_df))


def test_most_specific_signature_takes_precedence(spark):
    result_rows = sorted(
        scan_licenses(make_numbered_documents(spark, NOTICES)).collect()
    )
    assert [
        [detection.label for detection in row.detections] for row in result_rows
    ] == list(NOTICES.values())


def test_overlaps_resolve_by_containment_then_rule_priority(spark):
    signatures = dict(
        inner="<b>", first="<a> b c", same="a b <c>", late="c <d>", next="<e>"
    )
    rules = [
        LicenseRule(label, signature, 1.0) for label, signature in signatures.items()
    ]
    row = scan_licenses(
        make_numbered_documents(spark, ["x a b c d e b"]), rules
    ).first()
    assert len(row.matches) == 6
    assert [
        (detection.label, detection.start, detection.end)
        for detection in row.detections
    ] == [
        ("first", 1, 4),
        ("next", 5, 6),
        ("inner", 6, 7),
    ]


def test_no_signature_can_match_without_its_keyword():
    assert len(set(RULES)) == len(RULES) > 200
    for rule in RULES:
        top_level_pattern = rule.signature
        while "(" in top_level_pattern:
            top_level_pattern = re.sub(
                r"\([^()]*\)(\?|\{.*?\}\??)?", " ", top_level_pattern
            )
        assert (
            "|" not in top_level_pattern
            and f"<{rule.keyword}>" in top_level_pattern.split()
        ), rule


def test_rejects_signature_without_keyword():
    with pytest.raises(ValueError, match="keyword"):
        LicenseRule("mit", "mit license", 1.0)
