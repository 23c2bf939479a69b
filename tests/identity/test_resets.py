"""Tests for linking installs to handsets, using ground truth that is withheld from the job."""

import random
from collections import Counter
from itertools import combinations

import pytest

from firstlight.identity.clue_pairs import CandidatePairs
from firstlight.identity.resets import (
    IDENTIFIER_COLUMNS,
    score_candidate_links,
    summarize_installs,
    link_reset_devices,
)
from firstlight.model import PRODUCT_KEY, REPORT
from firstlight.sources.inputs import Inputs
from firstlight.storage.scratch import cut_lineage
from tests.support.tables import group_by_key, report, make_valid_imei, write_inputs


def make_handset_reports(handset: int, rng: random.Random) -> list[dict]:
    """Generate synthetic reports for up to three installs. Even-numbered handsets have no usable IMEI."""
    imei = (
        make_valid_imei(handset)
        if handset % 2
        else rng.choice([make_valid_imei(0), None, ""])
    )
    serial = f"SN{handset}" if handset % 7 else "0123456789ABCDEF"
    first_day = rng.randrange(7, 16)
    return [
        report(
            handset * 10 + report_index,
            f"2017-02-{first_day + report_index * 2:02d}",
            imei=imei,
            mid=f"{handset:03d}-{report_index // 2}",
            sn=serial,
            mac=f"mac{handset}" if rng.random() < 0.9 else None,
            ip=f"10.0.0.{rng.randrange(40)}",
        )
        for report_index in range(2 * rng.randint(1, 3))
    ]


def make_edge_case_reports() -> list[dict]:
    """Generate four concurrently active clones, and a reset with an intervening same-serial install."""
    clones = [
        {
            "mid": f"clone{n}",
            "imei": make_valid_imei(5000),
            "sn": f"C{n}",
            "mac": f"c{n}",
            "day": day,
        }
        for n in range(4)
        for day in range(7, 15)
    ]
    install_specs = {
        "reset-0": (7, 10, "r"),
        "between": (8, 20, "b"),
        "reset-1": (12, 14, None),
    }
    resets = [
        {"mid": mid, "imei": None, "sn": "R", "mac": mac, "day": day}
        for mid, (*days, mac) in install_specs.items()
        for day in days
    ]
    return [
        report(10**6 + i, f"2017-02-{fields['day']:02d}", ip=fields["mid"], **fields)
        for i, fields in enumerate(clones + resets)
    ]


@pytest.fixture(scope="module")
def linked(spark, tmp_path_factory) -> dict:
    rng = random.Random(0)
    reports = [
        row for handset in range(300) for row in make_handset_reports(handset, rng)
    ]
    reports += make_edge_case_reports()
    data_dir = write_inputs(tmp_path_factory.mktemp("resets"), device_v4=reports)
    return {row.mid: row for row in link_reset_devices(spark, data_dir).collect()}


def test_links_resets_without_trusted_imei(linked):
    held_out = [
        row for mid, row in linked.items() if mid[0].isdigit() and not row.imei_trusted
    ]
    assert {row.mid[:3] for row in held_out} == {
        f"{handset:03d}" for handset in range(0, 300, 2)
    }
    assert all(row.handset[:3] == row.mid[:3] for row in held_out)
    assert sum(row.handset.endswith("-0") for row in held_out) >= 0.95 * len(held_out)


def test_clones_resolve_to_separate_handsets(linked):
    clones = [linked[f"clone{i}"] for i in range(4)]
    assert all(row.handset == row.mid and not row.imei_trusted for row in clones)


def test_links_reset_across_intervening_install(linked):
    assert (linked["reset-1"].handset, linked["between"].handset) == (
        "reset-0",
        "between",
    )


def test_high_frequency_identifier_pairs_each_install_with_all_earlier_ones(
    spark, tmp_path
):
    # Synthetic installs whose only identifier is a factory-default serial number.
    mids = [f"{i:03d}" for i in range(70)]
    rows = [
        report(i, "2017-02-07", imei=None, mid=mid, sn="FACTORY")
        for i, mid in enumerate(mids)
    ]
    inputs = Inputs(spark, write_inputs(tmp_path, device_v4=rows))
    reports = inputs.reports(
        *REPORT, *PRODUCT_KEY, "mid", "imei", "imei2", *IDENTIFIER_COLUMNS
    )
    pairs = score_candidate_links(reports, summarize_installs(reports)).select(
        "previous_mid", "mid"
    )
    assert sorted(map(tuple, pairs.collect())) == list(combinations(mids, 2))


def test_each_install_has_one_handset_and_at_most_one_successor(
    spark, awkward_dir, fleet
):
    result = link_reset_devices(spark, awkward_dir).toArrow()
    mids = {row["mid"] for row in fleet.reports() if row["mid"]}
    assert sorted(result["mid"].to_pylist()) == sorted(mids)
    rows = result.to_pylist()
    assert all(
        len(successors) == 1
        for successors in group_by_key(rows, ["previous_mid"]).values()
    )
    for (handset,), members in group_by_key(rows, ["handset"]).items():
        assert handset == min(row["mid"] for row in members)


def test_high_frequency_identifier_pairs_are_not_shuffled(
    spark, tmp_path, shuffled_bytes
):
    # Synthetic installs sharing one factory-default serial number; half of them have no IMEI.
    imeis = [make_valid_imei(i) if i % 2 else None for i in range(1500)]
    rows = [
        report(i, imei=imei, mid=f"m{i}", sn="FACTORY") for i, imei in enumerate(imeis)
    ]
    data_dir = write_inputs(tmp_path, device_v4=rows)
    num_pairs = len(rows) * (len(rows) - 1) / 2
    assert (
        shuffled_bytes(lambda: link_reset_devices(spark, data_dir).collect())
        < 2 * num_pairs
    )


def test_candidate_pair_counts_and_search_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("firstlight.identity.clue_pairs._LONG_LIST", 4)
    monkeypatch.setattr("firstlight.identity.clue_pairs._BLOCK_INSTALLS", 8)
    rng = random.Random(0)
    values_by_install = [rng.sample(range(9), rng.randint(1, 5)) for _ in range(120)]
    value_counts = Counter(value for values in values_by_install for value in values)
    installs = []
    for mid, values in enumerate(values_by_install):
        day = rng.randrange(3)
        anchor = rng.choice([None, mid // 3, mid // 3])
        identifiers = sorted(
            (value_counts[value], value % 3 + 1, value) for value in values
        )
        installs.append(
            (mid, day * 1000 + mid, day, day + rng.randrange(3), anchor, identifiers)
        )
    expected_counts, expected_pairs = Counter(), set()
    for earlier, later in combinations(
        sorted(installs, key=lambda install: install[1]), 2
    ):
        if shared := tuple(
            identifier[:2] for identifier in later[5] if identifier in earlier[5]
        ):
            gap_days = later[2] - earlier[3]
            label = None if None in (later[4], earlier[4]) else later[4] == earlier[4]
            expected_counts[shared, gap_days, label] += label is not None
            if label or (len(shared) == 2 and gap_days >= 0):
                expected_pairs.add((later[0], earlier[0], shared))

    schema = """mid int, order int, first_day int, last_day int, anchor int,
        clues array<struct<count: long, kind: long, id: long>>"""
    candidates = CandidatePairs(cut_lineage(spark.createDataFrame(installs, schema)))
    actual_counts = {
        (tuple(row[0]), *row[1:3]): row.pairs for row in candidates.labelled().collect()
    }
    assert actual_counts == +expected_counts
    predicate = "size(shared) = 2 AND pause >= 0"
    actual_pairs = (
        candidates.search(lambda df: df.where(predicate))
        .where(f"label OR {predicate}")
        .collect()
    )
    assert sorted(
        (row.mid, row.previous_mid, tuple(row.shared)) for row in actual_pairs
    ) == sorted(expected_pairs)
