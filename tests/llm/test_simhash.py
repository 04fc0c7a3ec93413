"""Tests for SimHash fingerprints, Golay keys and near-duplicate grouping against brute-force references."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from tests.frames import row_multiset, create_df
from tests.llm.corpora import (
    NO_BROADCAST_CONF,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tillhouse.llm.golay import codeword_indices, fuzzy_keys
from tillhouse.llm.queries import near_duplicates
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprint,
    link_fingerprints,
    group_near_duplicates,
)
from tillhouse.scratch import Workspace


def reference_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            component_by_node |= dict.fromkeys(
                merged := component_by_node[a] | component_by_node[b], merged
            )
    return component_by_node


def brute_force_groups(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = [value for _, value in doc_fingerprints]
    components = reference_components(
        fingerprints, find_pairs_within_distance(fingerprints, 2)
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = (
            other_id
            for other_id, value in doc_fingerprints
            if value in components[fingerprint] and other_id is not None
        )
        yield doc_id, fingerprint, min(member_ids, default=None)


def test_fingerprint_is_bitwise_majority_of_shingle_hashes():
    for text in (
        None,
        "",
        " \x0b",
        "One",
        "a B",
        "a b c d",
        "É é\xa0x\x1fy z",
        generate_text(1, 40_000),
    ):
        assert compute_fingerprint(text) == to_signed_int64(reference_fingerprint(text))


def test_golay_code_is_perfect():
    assert set(
        np.bincount(codeword_indices(np.arange(2**23, dtype=np.int32)), minlength=4096)
    ) == {2048}


def test_fingerprints_within_hamming_distance_two_share_a_key():
    error_masks = np.array(
        [
            to_signed_int64(1 << first_bit | 1 << second_bit)
            for first_bit in range(64)
            for second_bit in range(first_bit + 1)
        ]
    )
    for base_fingerprint in [
        0,
        -1,
        *(to_signed_int64(Random(seed).getrandbits(64)) for seed in range(30)),
    ]:
        _, base_keys = fuzzy_keys(np.array([base_fingerprint]))
        positions, keys = fuzzy_keys(error_masks ^ base_fingerprint)
        assert len(base_keys) <= 33
        assert len(set(positions[np.isin(keys, base_keys)])) == len(error_masks)


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(0, 8), (1, 1), (2, 1), (2, 8), (2, 10_000)]
)
def test_connected_components_are_independent_of_max_bucket_size(
    spark, distance, max_bucket
):
    rng = Random(distance)
    fingerprints = [to_signed_int64(rng.getrandbits(64)) for _ in range(8)]
    for _ in range(600):
        flipped_bits = rng.sample(range(64), rng.randint(1, 3))
        fingerprints.append(
            rng.choice(fingerprints)
            ^ to_signed_int64(sum(1 << bit for bit in flipped_bits))
        )
    with Workspace(spark) as workspace:
        distinct_df = create_df(spark, "fingerprint bigint", *zip(set(fingerprints)))
        edges = link_fingerprints(
            distinct_df, distance, workspace, max_bucket
        ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_groups_near_duplicates_transitively_without_broadcast(spark, configure):
    configure(NO_BROADCAST_CONF)
    words = generate_text("drifting", 1200).split()
    rows = [(n, generate_text("copied", 40)) for n in range(100, 300)]
    for doc_id in range(60):
        words[20 * doc_id] = "changed"
        rows.append((doc_id, " ".join(words)))
    expected = list(brute_force_groups(rows))
    assert any(
        a[2] == b[2] and (a[1] ^ b[1]).bit_count() > 2
        for a, b in combinations(expected, 2)
    )
    assert row_multiset(
        group_near_duplicates(create_documents_df(spark, *rows))
    ) == Counter(
        (doc_id, to_signed_int64(fingerprint), group_id)
        for doc_id, fingerprint, group_id in expected
    )
    assert row_multiset(
        drop_near_duplicates(create_documents_df(spark, *rows)), "doc_id"
    ) == Counter({(group_id,) for _, _, group_id in expected})


def test_handles_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (None, generate_text("negative", 30))]
    docs_df = with_conflicting_columns(create_documents_df(spark, *rows), "fingerprint")
    expected = Counter(
        (doc_id, to_signed_int64(fingerprint), group_id)
        for doc_id, fingerprint, group_id in brute_force_groups(rows)
    )
    assert row_multiset(group_near_duplicates(docs_df)) == expected

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [900, 903, 904, 905, 906, 907, 907, None, -5]
    assert row_multiset(deduplicated_df, "doc_id", "fingerprint", "key") == Counter(
        (doc_id, "fingerprint", "key") for doc_id in expected_ids
    )


def test_handles_empty_input_and_rejects_unsupported_distance(spark):
    assert group_near_duplicates(create_documents_df(spark)).isEmpty()
    with pytest.raises(ValueError, match="max_distance"):
        group_near_duplicates(create_documents_df(spark), max_distance=3)


def test_sample_documents_match_reference(spark, samples):
    expected = brute_force_groups(
        read_sample_rows(samples, "documents", "doc_id", "text")
    )
    assert row_multiset(near_duplicates(spark, str(samples / "sf0.001"))) == Counter(
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    )
