"""Tests for SimHash fingerprints and pigeonhole search against brute-force references."""

import random
from itertools import product

import numpy as np
import pytest
import xxhash

from tests.compare import collect_rows
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tillsight.llm import drop_near_duplicates, near_duplicate_groups, pigeonhole


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    digests = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    bits = [bit for bit in range(64) if 2 * (digests >> bit & 1).sum() > len(digests)]
    return signed(sum(1 << bit for bit in bits))


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


def brute_force_similar_pairs(fingerprints, distance):
    pairs = product(fingerprints.items(), repeat=2)
    return [
        (a, b) for (a, x), (b, y) in pairs if ((x ^ y) % 2**64).bit_count() <= distance
    ]


def reference_connected_components(ids, edges):
    component_ids = {node: node for node in ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def generate_skewed_fingerprints(count):
    """Generate chains of similar fingerprints, often flipping the same few bits to skew buckets."""
    rng = random.Random(1)
    fingerprints = [0, rng.getrandbits(64), rng.getrandbits(64)]
    while len(fingerprints) < count:
        bits = rng.sample(range(rng.choice([10, 64, 64])), rng.randint(1, 5))
        fingerprints.append(rng.choice(fingerprints) ^ sum(1 << bit for bit in bits))
    return dict(enumerate(map(signed, set(fingerprints))))


@pytest.mark.parametrize(
    ("distance", "partitions", "crowd"),
    [(2, 3, 10**6), (2, 2, 10**6), (2, 3, 8), (1, 1, 2), (3, 4, 100), (5, 4, 10**6)],
)
def test_search_components_match_brute_force(
    spark, monkeypatch, distance, partitions, crowd
):
    monkeypatch.setattr(pigeonhole, "_partition_count", lambda *_: partitions)
    monkeypatch.setattr(pigeonhole, "MAX_BUCKET_ROWS", crowd)
    monkeypatch.setattr(pigeonhole, "_ROW_COST", 0.01)
    fingerprints = generate_skewed_fingerprints(500)
    fingerprints_df = make_df(spark, fingerprints.items(), id=int, fingerprint=int)
    actual = reference_connected_components(
        fingerprints,
        collect_rows(pigeonhole.find_near_duplicate_edges(fingerprints_df, distance)),
    )
    assert actual == reference_connected_components(
        fingerprints, brute_force_similar_pairs(fingerprints, distance)
    )


def test_thresholds_minimise_cost_with_full_recall():
    costs = np.random.default_rng(0).exponential(size=(3, 50, 5)).cumsum(axis=2)
    thresholds = pigeonhole.allocate_thresholds(list(costs))
    allocations = [units for units in product(range(5), repeat=3) if sum(units) == 4]
    for query, actual in enumerate(thresholds.T):
        assert tuple(actual + 1) == min(
            allocations, key=lambda u: costs[range(3), query, u].sum()
        )
    assert (thresholds == -1).any()


def test_correlated_bits_share_a_partition():
    group_ids = np.arange(64) % 4
    groups = pigeonhole.group_correlated_bits(
        -0.9 * (group_ids[:, None] == group_ids), 4
    )
    assert sorted(sorted(group) for group in groups) == [
        list(range(n, 64, 4)) for n in range(4)
    ]


def test_groups_match_brute_force_on_edge_cases(spark):
    base = generate_text(0, 400).split()
    texts = [" ".join([*base[:n], "edit", *base[n + 1 :]]) for n in range(0, 400, 10)]
    texts += [generate_text(n, 30) for n in range(20)] + [
        generate_text(1, 30).replace(" ", "\t \n")
    ] * 30
    texts += [
        None,
        "",
        " \v\f",
        "One",
        "oNE",
        "É",
        "é",
        "two words",
        "a\N{NO-BREAK SPACE}b",
    ]
    texts = dict(enumerate([*texts, generate_text(99, 400_000)], -3))
    docs_df = make_documents_df(spark, [*texts.items(), (5, texts[5]), (None, "stray")])

    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    groups = reference_connected_components(
        fingerprints, brute_force_similar_pairs(fingerprints, 2)
    )
    assert len(set(groups.values())) < len(set(fingerprints.values()))
    expected = [
        (doc_id, fingerprints[doc_id], group) for doc_id, group in groups.items()
    ]
    assert (
        collect_rows(near_duplicate_groups(with_conflicting_columns(docs_df)))
        == expected
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, huge):
    rows = [
        (3, "a b c"),
        (2, "A B C"),
        (2, "A B C"),
        (4, None),
        (5, ""),
        (6, "x"),
        (6, "y"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, [*rows, (None, "z")]))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df, "doc_id", "fingerprint") == [
        (2, "extra"),
        (4, "extra"),
        (6, "extra"),
    ]


def test_empty_input_returns_no_groups(spark):
    assert collect_rows(near_duplicate_groups(make_documents_df(spark, []))) == []
